"""Scalar column functions: tags, weather strings, dates, durations and text."""

from __future__ import annotations

import html
import re
import unicodedata
from collections.abc import Iterable
from html.entities import html5

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Latin letters with diacritics and their base letters, position by position.
_BASES = {chr(c): unicodedata.normalize("NFD", chr(c))[0] for c in [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)]}
ACCENTED = "".join(c for c, base in _BASES.items() if c != base and base.isascii())
UNACCENTED = "".join(_BASES[c] for c in ACCENTED)

# Diacritics written as characters of their own, after the letter.
COMBINING = "".join(map(chr, range(0x300, 0x370)))

# Character references as pages write them: decimal, hexadecimal or by name.
_REFERENCE = re.compile(r"&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]*);")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fresh(taken: Iterable[str], *names: str) -> list[str]:
    """Column names starting with ``names`` that do not clash with ``taken``."""
    used = {t.lower() for t in taken}
    out = []
    for name in names:
        while name.lower() in used:
            name += "_"
        used.add(name.lower())
        out.append(name)
    return out


def parse_tags(c: Column | str, lower: bool = True) -> Column:
    """``<a><b>`` to ``[a, b]``; null or empty text gives an empty array."""
    c = _col(c)
    items = F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(r"<([^<>]+)>"), 1)
    return F.transform(items, lambda t: F.lower(t)) if lower else items


def utc_timestamp(c: Column | str) -> Column:
    """Zone-less timestamps read as UTC wall-clock time."""
    return _col(c).cast("timestamp")


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Signed difference in hours, exact to the microsecond."""
    return (F.unix_micros(utc_timestamp(later)) - F.unix_micros(utc_timestamp(earlier))) / F.lit(3.6e9)


def year_month(c: Column | str) -> Column:
    """``yyyy-MM`` of a timestamp."""
    return F.date_format(_col(c), "yyyy-MM")


def parse_decimal_comma(c: Column | str) -> Column:
    """``"12,5"`` to 12.5; blank, ``Ip``, ``Acum`` and any other text to null."""
    text = F.translate(F.trim(_col(c)), ",", ".")
    valid = text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
    return F.when(valid, text.try_cast("double"))


def combine_day_hour(day: Column | str, hour: Column | str) -> Column:
    """Date plus ``HH:MM`` or ``HH`` (hour 0-23, minute 0-59) to a UTC timestamp.

    ``24``, ``Varias``, blanks and malformed values give null.
    """
    h = F.trim(_col(hour))
    shaped = h.rlike(r"^[0-9]{1,2}(:[0-9]{2})?$")
    parts = F.split(h, ":")
    hh = F.element_at(parts, 1).try_cast("int")
    mm = F.coalesce(F.try_element_at(parts, F.lit(2)).try_cast("int"), F.lit(0))
    d = _col(day)
    ok = shaped & hh.between(0, 23) & mm.between(0, 59) & d.isNotNull()
    ts = F.try_make_timestamp(F.year(d), F.month(d), F.dayofmonth(d), hh, mm, F.lit(0))
    return F.when(ok, ts)


def iso_duration_seconds(c: Column | str) -> Column:
    """``PT#H#M#S`` to seconds; anything else (day parts, empty, null) is 0."""
    text = F.coalesce(F.trim(_col(c)), F.lit(""))
    pattern = r"^PT(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?$"
    ok = text.rlike(pattern) & (text != "PT")

    def part(i: int) -> Column:
        return F.coalesce(F.nullif(F.regexp_extract(text, pattern, i), F.lit("")).try_cast("bigint"), F.lit(0))

    return F.when(ok, part(1) * 3600 + part(2) * 60 + part(3)).otherwise(F.lit(0)).cast("bigint")


def normalize_date(c: Column | str) -> Column:
    """The calendar date as written in RFC 822 or ISO 8601 text; zone ignored.

    ``Sun, 16 Jun 2024 05:29:45 +0000`` and ``2024-06-16T05:29:45Z`` both give
    2024-06-16; unreadable text gives null.
    """
    text = F.trim(_col(c))
    iso = F.regexp_extract(text, r"^([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    rfc = F.regexp_extract(text, r"^(?:[A-Za-z]{3},\s*)?([0-9]{1,2}\s+[A-Za-z]{3}\s+[0-9]{4})", 1)
    rfc_norm = F.regexp_replace(rfc, r"\s+", " ")
    return F.coalesce(
        F.try_to_date(F.nullif(iso, F.lit("")), "yyyy-MM-dd"),
        F.try_to_date(F.nullif(rfc_norm, F.lit("")), "d MMM yyyy"),
    )


def normalize_whitespace(c: Column | str) -> Column:
    """Null to empty, collapse whitespace runs to one space, trim."""
    return F.trim(F.regexp_replace(F.coalesce(_col(c), F.lit("")), r"\s+", " "))


def decode_entities(c: Column | str) -> Column:
    """Decode HTML character references, each once; unknown names stay as written."""
    @F.pandas_udf("string")
    def decode(texts: pd.Series) -> pd.Series:
        # The standard names number over two thousand, so the parser's own table is used.
        known = lambda m: html.unescape(m[0]) if m[0][1] == "#" or m[0][1:] in html5 else m[0]
        return texts.map(lambda t: _REFERENCE.sub(known, t), na_action="ignore")

    c = _col(c)
    return F.when(c.contains("&"), decode(c)).otherwise(c)


def strip_html(c: Column | str) -> Column:
    """Remove markup (tags, comments, script and style bodies), then decode entities."""
    text = _col(c)
    text = F.regexp_replace(text, r"(?is)<(script|style)\b.*?</\1\s*>", " ")
    text = F.regexp_replace(text, r"(?s)<!--.*?-->", " ")
    text = F.regexp_replace(text, r"(?s)<[^>]*>", " ")
    return decode_entities(text)


def fold_accents(c: Column | str) -> Column:
    """Replace Latin letters with diacritics by their base letter and drop combining marks."""
    return F.translate(_col(c), ACCENTED + COMBINING, UNACCENTED)


def cut(c: Column | str, edges: list[float], labels: list[str]) -> Column:
    """Right-closed bins ``(e0, e1], (e1, e2], ...``; outside values give null."""
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per bin")
    c = _col(c)
    out = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (c > lo) & (c <= hi)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out
