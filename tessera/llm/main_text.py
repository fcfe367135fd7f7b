"""The main text of web pages, from one pass over parser events.

A page becomes lines of text at its block elements.  Elements that hold no
article by name (menus, headers, footers, forms, asides, scripts, or a class,
id or role that says so) are left out, unless the page's article or main element
stands in them.  For the other lines the
ratio of text outside links to tags is smoothed with a Gaussian over their
neighbours, and lines above a threshold form clusters.  The article element
around most of the clusters' text is the content region, or else the innermost
element around all lines of prose.  All of its lines are kept, however short; only
outside an article or main element are three or more lines of links in a row
taken for a menu.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tessera.sources import read_table

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements that begin and end a line of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td
tfoot th thead tr ul""".split())

#: Blocks that can hold other blocks; only these are kept track of.
HOLDERS = BLOCKS - frozenset("p h1 h2 h3 h4 h5 h6 hr li dt dd td th tr".split())

#: Elements that surround an article.
SURROUNDINGS = frozenset("aside dialog footer form menu nav".split())

#: Elements whose text is never part of an article.
SILENT = frozenset("""audio button canvas datalist embed head iframe input label map math noembed noframes noscript object
option script select style svg template textarea title video""".split())

#: Words that begin a name for what an element has or belongs to, not for what it is.
STATES = frozenset("category format has hide is language no not show single tag template type with without".split())

#: Words before "header" that make it the head of an article, not of the page.
OF_TEXT = frozenset("article content entry post story title".split())

#: Marks that say by themselves what stands in an element, whatever words follow.
ALWAYS = frozenset("""ad ads adsense advert advertisement advertising adverts breadcrumb breadcrumbs captcha comment comments cookie cookies
newsletter promo promoted recommended related sponsor sponsored taboola""".split())

#: Marks of what readers wrote; it can be longer than the article.
OF_READERS = frozenset("comment commentlist comments discussion disqus replies reply respond responses".split())

#: Ends of words written as one, such as topnav.
ENDINGS = ("nav", "navbar", "menu", "footer", "sidebar", "comments", "breadcrumbs")

#: Words that say only where or in what form a marked element stands.
PLAIN = frozenset("""area bar block bottom box button buttons container form global icons inner item items left link links
list outer page posts primary secondary section site top visually wrap wrapper""".split())

#: Words of which a class, id or role consists, besides plain ones, that marks what surrounds an article.
MARKED = frozenset("""ad ads adsense advert advertisement advertising adverts alert announcement banner breadcrumb breadcrumbs
captcha comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion
disqus dropdown footer gdpr header hidden login masthead menu menubar menus modal nav navbar navigation newsletter notice
notices notification overlay pager pagination paywall popup promo promoted promotion recommended related reply respond
replies responses search share sharing shoutbox sidebar signup skip social sponsor sponsored subscribe subscription tabs taboola
toolbar topbar widget widgets""".split())

#: Lines with this much smoothed text a tag are prose, whatever the rest of the page holds.
PROSE = 20

_WORD = re.compile(r"[a-z]+")
_CUT_OFF = re.compile(r"<(?:!--(?:(?!-->).)*|[A-Za-z/!?][^<>]*)\Z", re.S)
_OF_ARTICLES = frozenset("comment comments reply ad ads related promo".split())  # marks that count on an article element
_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")


@lru_cache(maxsize=10_000)
def _marks(name: str) -> int:
    """Whether one class, id or role names surroundings: 2 surely, 1 by one of its words, 0 not.

    In names such as main-nav or right-sidebar-wrapper the last word that is
    not plain says what the element is; in sponsored-content the first one does.
    """
    words = _WORD.findall(name.lower())
    if not words:
        return 0
    if not MARKED.isdisjoint(words) and MARKED | PLAIN >= set(words):
        return 2
    if words[0] in STATES:
        return 0
    last = next((k for k in range(len(words) - 1, -1, -1) if words[k] not in PLAIN or words[k] in MARKED), 0)
    if words[last] == "header" and not OF_TEXT.isdisjoint(words[:last]):
        return 0
    return int(words[last] in MARKED or words[last].endswith(ENDINGS) or words[0] in ALWAYS)


class _Lines(HTMLParser):
    """Collects the lines of a page with their tag and link counts and place."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int]] = []  # elements around the current place: name and number
        self.names: Counter[str] = Counter()  # how often each name stands in ``open``
        self.parent: list[int] = [0]
        self.kind: list[str] = [""]
        self.marked: list[int] = [0]
        self.lines: list[tuple[str, int, int, int, bool]] = []  # text, tags, characters in links, element, heading
        self.out: int | None = None  # length of ``open`` where text began to be left out
        self.text: list[str] = []
        self.tags = self.linked = self.link = 0
        self.heading = False

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers are not needed, and counting them takes time."""
        return j

    def close_from(self, k: int) -> None:
        """End the open elements from the ``k``-th on."""
        self.names.subtract(name for name, _ in self.open[k:])
        del self.open[k:]

    def summed(self, amounts: list[float]) -> list[float]:
        """For each element, the amounts of it and of all elements in it.

        Elements are numbered from the outside in, so one pass from the last is enough.
        """
        total = list(amounts)
        for element in range(len(total) - 1, 0, -1):
            total[self.parent[element]] += total[element]
        return total

    def around(self, elements: list[int]) -> int:
        """The innermost element around all of ``elements``, 0 for the page."""
        held = [0] * len(self.kind)
        for element in elements:
            held[element] += 1
        return max((e for e, n in enumerate(self.summed(held)) if n == len(elements)), default=0) if elements else 0

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.tags, self.linked, self.open[-1][1] if self.open else 0, self.heading))
        self.text, self.tags, self.linked, self.heading = [], 0, 0, False

    @staticmethod
    def _surrounds(tag: str, attrs: list[tuple[str, str | None]], inside_article: bool) -> int:
        """As for names: 2 if the element surely surrounds an article, 1 if a word says so, else 0."""
        if tag in SURROUNDINGS or tag == "header" and not inside_article:
            return 2
        if tag in ("html", "body", "article", "main") or tag in _HEADINGS:
            names = [n for k, v in attrs if k in ("class", "id") and v for n in v.split()] if tag == "article" else []
            return 2 * any(_marks(n) == 2 and not _OF_ARTICLES.isdisjoint(_WORD.findall(n.lower())) for n in names)
        found = 0
        for key, value in attrs:
            if key == "hidden" or key == "aria-hidden" and value == "true":
                return 2
            if key == "style" and value and re.search(r"display\s*:\s*none", value.lower()):
                return 2
            if key in ("class", "id", "role") and value:
                for name in value.split():
                    # An article's own header holds its title.
                    if not (inside_article and name.lower() == "header"):
                        mark = _marks(name)
                        # What readers wrote is left out however long it is.
                        found = max(found, 2 if mark and not OF_READERS.isdisjoint(_WORD.findall(name.lower())) else mark)
        return found

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        if tag in ("article", "main"):
            if self.out is not None and self.open[self.out][0] not in SILENT:
                self.out = None
            menu = next((k for k, (_, n) in enumerate(self.open) if self.marked[n]), None)
            if menu is not None and self.open[menu][0] in ("nav", "header"):
                # An article never stands in a menu: the menu's end tag is missing.
                self.close_from(menu)
        inside_article = self.names["article"] > 0 or self.names["main"] > 0
        surrounds = self._surrounds(tag, attrs, inside_article)
        # Within a line, text is left out at once; blocks are judged when the whole page is known.
        outside = self.out is None and (tag in SILENT or surrounds and tag not in BLOCKS)
        if tag in HOLDERS or surrounds or outside or self.names[tag] > 0:
            self.parent.append(self.open[-1][1] if self.open else 0)
            self.kind.append(tag)
            self.marked.append(surrounds if tag in BLOCKS else 0)
            if outside:
                self.out = len(self.open)
            self.open.append((tag, len(self.kind) - 1))
            self.names[tag] += 1
        if self.out is None:
            self.tags += 1
            self.link += tag == "a"
            self.heading |= tag in _HEADINGS

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        for k in range(len(self.open) - 1, -1, -1) if self.names[tag] > 0 else ():
            if self.open[k][0] == tag:
                self.close_from(k)
                if self.out is not None and self.out >= k:
                    self.out = None
                break
        if tag == "a" and self.link:
            self.link -= 1

    def handle_data(self, data: str) -> None:
        if self.out is None:
            self.text.append(data)
            if self.link:
                self.linked += len(data)


    def kept(self) -> list[tuple[str, int, int, int, bool]]:
        """The lines outside surroundings; elements around the page's article are none."""
        size = [0] * len(self.kind)
        for text, _, linked, element, _ in self.lines:
            size[element] += len(text) - linked
        size = self.summed(size)
        for element, mark in enumerate(self.marked):
            # A word in a name is no proof against most of the page's prose.
            if mark == 1 and size[element] > size[0] / 2:
                self.marked[element] = 0

        def left_out() -> list[bool]:
            out = [False] * len(self.kind)
            for element in range(1, len(out)):
                out[element] = self.marked[element] > 0 or out[self.parent[element]]
            return out

        out = left_out()
        for kind in ("main", "article"):
            found = [e for e, name in enumerate(self.kind) if name == kind and not self.marked[e] and size[e] > 0]
            if found and all(out[e] for e in found):
                element = max(found, key=size.__getitem__)
                # A teaser beside the text of a main element is not the page's article.
                if kind == "article" and sum(len(line[0]) - line[2] for line in self.lines if not out[line[3]] and self._in_main(line[3])) > size[element]:
                    break
                while element:
                    self.marked[element] = 0
                    element = self.parent[element]
                out = left_out()
        return [line for line in self.lines if not out[line[3]]]

    def _in_main(self, element: int) -> bool:
        while element and self.kind[element] != "main":
            element = self.parent[element]
        return bool(element)


def _smoothed(ratio: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    reach = np.arange(-3, 4)
    bell = np.exp(-(reach**2) / (2 * sigma**2))
    return np.convolve(np.pad(ratio, 3, mode="edge"), bell / bell.sum(), mode="valid")


def main_text(html: str | None) -> str:
    """Text of a page's article: one line a block, empty if there is none."""
    if not html:
        return ""
    page = _Lines()
    page.feed(_CUT_OFF.sub("", html))
    page.close()
    page.end_line()
    lines = page.kept()
    if not lines:
        return ""
    ratio = np.array([max(len(text) - linked, 0) / (tags + 1) for text, tags, linked, _, _ in lines])
    high = _smoothed(ratio)
    usual = min(high.mean(), high.max() / 2)
    rich = high >= usual
    own_text = [0] * len(page.kind)
    for (text, _, linked, element, _), chosen in zip(lines, rich, strict=True):
        own_text[element] += (len(text) - linked) * bool(chosen)
    held = page.summed(own_text)
    # Elements are numbered from the outside in, so the last with most text is the innermost.
    region = max((e for e, n in enumerate(held) if n >= 0.6 * held[0] and (n or not e)), default=0)
    around = region
    while around and page.kind[around] not in ("article", "main"):
        around = page.parent[around]
    whole = bool(around)
    # One long paragraph lifts the threshold, so all prose counts where no article element sets the bounds.
    region = around or page.around([line[3] for line, n in zip(lines, high, strict=True) if n >= min(usual, PROSE)])

    inside = [not region] * len(page.kind)
    for element in range(1, len(inside)):
        inside[element] = element == region or inside[page.parent[element]]
    own = [k for k, line in enumerate(lines) if inside[line[3]]]
    if not whole and own:
        # The title and what follows it can stand before the element that holds the paragraphs.
        title = [k for k in range(own[0]) if lines[k][4]]
        own = [*range(title[-1] if title else own[0], own[0]), *own]
    if whole:
        return "\n".join(lines[k][0] for k in own)
    links = [lines[k][2] >= 0.9 * len(lines[k][0]) for k in own]
    menu = set()
    for k in range(len(own) - 2):
        if all(links[k:k + 3]):
            menu.update(own[k:k + 3])
    return "\n".join(lines[k][0] for k in own if k not in menu)


@F.arrow_udf(StringType())
def extract(html: pa.Array) -> pa.Array:
    return pa.array([main_text(page.as_py()) for page in html], pa.string())


def main_texts(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """Add the main text of each page as column ``into`` (replacing one of that name).

    White space inside a block becomes one space; blocks are joined by a line
    break.  Null and empty pages, and pages without text, give an empty text.
    Pages are worked on one by one: repeated rows get equal texts, and an empty
    table stays empty.
    """
    return pages.withColumn(into, extract(pages[html]))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = main_texts(read_table(spark, root, "pages", ["page_id", "url", "html"]))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
