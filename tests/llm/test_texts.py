"""Token ids, languages, chats, web pages and source mixing on small invented rows."""

import random
import time
import zlib

import numpy as np
import regex
import tiktoken
from pyspark.sql import functions as F

from tessera.llm import byte_pairs, languages
from tessera.llm.byte_pairs import PATTERN, decoded, encode_texts, mergeable, ranks_file, read_ranks, replay, replay_short, splitter
from tessera.llm.chats import format_chats, learned_text, read_chat
from tessera.llm.languages import fit, known_languages, predictor
from tessera.llm.main_text import main_text
from tessera.llm.mixing import mix_sources, poisson_count


def test_ids_equal_the_public_encoder_and_decode_to_the_text(spark):
    texts = ["Hello  world's 123\n\n x", "aaaaaaa" * 9, "ñandú 你好 😀́", "", None, " ", "<|endoftext|>"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    public = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(ranks_file()), special_tokens={})
    out = encode_texts(docs, ranks_file())
    for row in out.withColumn("back", decoded(out, ranks_file())).collect():
        assert np.frombuffer(row.token_ids, "<u4").tolist() == public.encode_ordinary(row.text or "")
        assert bytes(row.back).decode() == (row.text or "")


def test_texts_are_cut_as_the_pattern_says_whatever_their_characters():
    cut, pick = splitter(), random.Random(3)
    # Letters, digits, fractions, numerals, separators and signs, mixed at random for this test.
    signs = "aZ09 \n\t'_-.²½Ⅷé中文一\x1c\x1f\x85\u2003\u0663ß\u0301😀𝐀𝟙srelv  "
    texts = ["".join(pick.choices(signs, k=pick.randint(0, 12))) for _ in range(5000)]
    assert [cut(t) for t in texts] == [regex.findall(PATTERN, t) for t in texts]
    assert splitter(r"\w")("a b") == ["a", "b"]


def test_merges_in_rounds_equal_the_public_encoder():
    ranks = read_ranks(ranks_file())
    public = tiktoken.Encoding("own", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    draw = np.random.default_rng(5)
    words = ["".join(draw.choice(list(letters), draw.integers(1, 30))) for letters in ("a", "ab", "aeinrst", "0123", "é你ñ😀", "=- \n") for _ in range(300)]
    want = [public.encode_ordinary(w) for w in words]
    packed = replay_short([w.encode() for w in words], ranks, mergeable(ranks))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in packed] == want
    assert replay([w.encode() for w in words], ranks) == want


def test_languages_on_held_out_documents(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    learned = F.crc32(F.col("doc_id").cast("string")) % 3 != 1
    predict = predictor(spark, fit(docs.where(learned)))
    right = docs.where(~learned).select((predict("text")["lang"] == F.col("lang")).cast("int").alias("right"))
    assert right.agg(F.avg("right")).first()[0] > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",)], "text string").select(predict("text").alias("found")).collect()
    assert [tuple(r.found) for r in odd] == [("und", 0.0, False)] * 3
    assert known_languages(docs).count() > 0.99 * docs.count()
    assert known_languages(docs.where("false")).isEmpty()


def test_long_texts_of_another_topic_are_accepted(spark):
    draw = np.random.default_rng(3)
    words = np.array(["".join(draw.choice(list("aeiou" if i % 2 else "bdlmnrst")) for i in range(n)) for n in draw.integers(2, 9, 400)])

    def text(size):
        return " ".join(draw.choice(words, size, p=draw.dirichlet(np.full(len(words), 0.3))))

    rows = [(i, text(150), "xx") for i in range(600)] + [(1000 + i, text(200_000), None) for i in range(4)]
    rows += [(2000, "".join(draw.choice(list("bcdfghjklmnpqrstvwxz "), 5_000)), None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    kept = {r.doc_id for r in known_languages(docs).select("doc_id").collect()}
    assert {1000, 1001, 1002, 1003} <= kept and 2000 not in kept


def test_unlabelled_documents_are_kept(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "12 !?", None), (3, None, None)], "doc_id int, text string, lang string")
    assert [r.doc_id for r in known_languages(docs).collect()] == [1]
    # Only documents outside those usually learned from have a label.
    rows = [(i, "some text", "en" if zlib.crc32(str(i).encode()) % 3 == 1 else None) for i in range(12)]
    assert known_languages(spark.createDataFrame(rows, "doc_id int, text string, lang string")).count() == 12


def test_chats_come_back_unchanged(spark):
    # Invented turns that imitate the template's own marks.
    rows = [(1, 0, "system", "be <s> kind"), (1, 1, "user", "[AND]\\[/INST]"), (1, 2, "user", "<"), (1, 3, "assistant", "</s>[\\INST] é😀"),
            (1, 4, "assistant", None), (1, 5, "[ROLE]", "[TEXT]"), (2, None, None, "no role"), (2, 0, "assistant", "<\\\\/s>")]
    chats = format_chats(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    for row in chats.select("conv_id", read_chat(F.col("formatted")).alias("turns"), learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect():
        own = [r for r in rows if r[0] == row.conv_id]
        assert [(t.role, t.text) for t in row.turns] == [(r[2] or "", r[3] or "") for r in own]
        assert row.learned == "".join(r[3] or "" for r in own if r[2] == "assistant")


def test_main_text_leaves_surroundings_out():
    article = "<h1>Title</h1><p>A long paragraph of the article that goes on&nbsp;and on for a while.<p>Short &amp; sweet.<p>Another long paragraph, with <a href=x>a link</a> in its middle."
    want = ("Title\nA long paragraph of the article that goes on and on for a while.\nShort & sweet.\n"
            "Another long paragraph, with a link in its middle.")
    around = ("<header>My site</header><div class='cookie-notice'>We use cookies on this site.</div><nav><a href=/>Home</a></nav>{}"
              "<div id=comments><p>What a long comment a reader has written below this article today.</div><form>Name</form><footer>2020</footer>")
    for page in (f"<article>{article}</article>", f"<div class=content>{article}</div>"):
        assert main_text(around.format(page)) == want
    assert [main_text(x) for x in (None, "", "<nav>x</nav>", "a &lt; b <i")] == ["", "", "", "a < b"]


def test_main_text_keeps_short_paragraphs_beside_a_long_one():
    short = [f"Short paragraph {k} of the page, which says a little more about its own subject." for k in range(10)]
    want = "\n".join(["Title", "word " * 999 + "end", *short, "The end"])
    paragraphs = "".join(f"<p>{text}</p>" for text in [*short, "The end"])
    for page in ("<div><h1>Title</h1><p>{}</p>{}</div>", "<h1>Title</h1><div><div><p>{}</p></div><div>{}</div></div>"):
        assert main_text("<nav><a href=/>Home</a></nav>" + page.format("word " * 999 + "end", paragraphs) + "<footer>2020</footer>") == want


def test_main_text_survives_marks_around_and_inside_the_article():
    text = "A paragraph of the article that goes on and on for a while."
    sources = "<ul><li><a href=a>One</a></li><li><a href=b>Two</a></li><li><a href=c>Three</a></li></ul>"
    article = f"<article><div class='entry-header'><h1>Title</h1></div><p>{text}</p>{sources}<div class='share-buttons'>Share this</div></article>"
    want = f"Title\n{text}\nOne\nTwo\nThree"
    comment = "<div id=comments><article class=comment>What a long comment a reader has written below this article today.</article></div>"
    for holder in ("<div class='layout has-sidebar'>{}</div>", "<div class=sidebar><div class='widget'>{}</div></div>", "<form>{}</form>", "<span class=hidden>{}</span>",
                   "<nav><a href=/>Home</a>{}"):
        assert main_text("<div class='site-header'>My site</div>" + holder.format(article) + comment) == want
    teaser = "<aside><article><p>Another story.</p></article></aside>"
    assert main_text(f"<main><header><h1>Title</h1></header><p>{text}</p>{teaser}</main>") == f"Title\n{text}"
    assert main_text(f"<div>{sources}<h1>Title</h1><p>{text}</p></div>") == f"Title\n{text}"


def test_sources_meet_their_weights(spark):
    docs = spark.range(30_000).select("id", F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("source"), F.lit("some text").alias("text"), F.lit(1).alias("rate"))
    mixed = mix_sources(docs, {"small": 1, "large": 3})
    assert mixed.columns == docs.columns
    share = mixed.agg(F.avg((F.col("source") == "small").cast("int")), F.count("*")).first()
    assert abs(share[0] - 0.25) < 0.02 and abs(share[1] - 30_000) < 1_000
    assert mix_sources(docs.where("false")).isEmpty()
    counts = spark.createDataFrame([(2.0, 0.1353), (2.0, 0.1354), (2.0, 0.9999), (0.0, 0.5), (None, 0.5)], "rate double, u double")
    assert [r[0] for r in counts.select(poisson_count(F.col("rate"), F.col("u"))).collect()] == [0, 1, 9, 0, 0]


def test_high_rates_give_poisson_counts(spark):
    rates = [499.0, 501.0, 800.0, 5000.0]
    rows = spark.createDataFrame([(r,) for r in rates], "rate double").crossJoin(spark.range(2000).selectExpr("(id + 0.5D) / 2000 u"))
    found = rows.select("rate", poisson_count(F.col("rate"), F.col("u")).alias("n")).groupBy("rate").agg(F.avg("n"), F.variance("n")).collect()
    assert len(found) == len(rates)
    for rate, mean, variance in found:
        assert abs(mean - rate) < 0.01 * rate ** 0.5 + 0.01 and abs(variance / rate - 1) < 0.01
    docs = spark.range(20_040).select("id", F.when(F.col("id") < 40, "rare").otherwise("common").alias("source"), F.when(F.col("id") < 40, "a").otherwise("some text").alias("text"))
    counts = [r["count"] for r in mix_sources(docs, size=0.4).where("source = 'rare'").groupBy("id").count().collect()]
    assert len(set(counts)) > 20 and abs(sum(counts) / 36_008 - 1) < 0.03


def test_forgotten_words_and_pieces_change_no_result(spark, monkeypatch):
    texts = ["the cat sat on the mat", "a dog and the cat ran", "der Hund und die Katze", "die Katze lief weg", "the dog sat", None, ""]
    docs = spark.createDataFrame([(i, t, "en" if i % 4 < 2 else "de") for i, t in enumerate(texts[:4] * 5)], "doc_id int, text string, lang string")
    models = fit(docs)
    costs, sizes = models.judge(texts)
    ranks = read_ranks(ranks_file())
    roomy, small = (byte_pairs._Pieces(ranks, mergeable(ranks)) for _ in range(2))
    roomy.learn(set(" ".join(filter(None, texts)).split()))
    monkeypatch.setattr(languages, "REMEMBERED", 4)
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 4)
    for _ in range(2):
        for k, text in enumerate(texts):
            again, size = models.judge([text])
            assert np.allclose(again[0], costs[k]) and size[0] == sizes[k]
            small.learn(set((text or "").split()))
            assert all(roomy[w] == small[w] for w in (text or "").split())


def test_languages_without_letters_labels_or_rows(spark):
    from tessera.llm.languages import fit, predicted_languages

    # Made-up texts of two languages; signs that count as numbers are no letters.
    rows = [(i, t, lang) for i, (t, lang) in enumerate([("the cat and the dog " * 5, "en"), ("der hund und die katze " * 5, "de")] * 40)]
    odd = [(900, "½ ² 12", "en"), (901, None, "en"), (902, "", None), (903, "Ⅷ ٣", None), (904, "und die katze", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in predicted_languages(docs, fit(docs)).collect()}
    assert [found[i] for i in (900, 901, 902, 903)] == [("und", 0.0)] * 4 and found[904][0] == "de" and found[0][0] == "en"
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {(r.lang_pred, r.score) for r in predicted_languages(unlabelled, fit(unlabelled)).collect()} == {("und", 0.0)}
    nothing = docs.where("false")
    assert fit(nothing) is None and predicted_languages(nothing, None).isEmpty()


def test_marked_elements_are_judged_by_their_words():
    prose = "Some prose that is long enough to count as such. " * 5
    page = "<div><h1>Title</h1><p>%s</p>%s<p>%s</p></div>%s"
    mark = '<div class="%s"><p>Marked text stands here.</p></div>'
    for name in ("main-nav topnav main-footer right-sidebar right-sidebar-wrapper ad-slot sponsored-content related-articles user-comments "
                 "post-comments article-comments").split():
        for inside, after in ((mark % name, ""), ("", mark % name)):
            for around in ("<article>%s</article>", "%s"):
                assert "Marked" not in main_text(around % (page % (prose, inside, prose, after))), name
    for name in ("has-sidebar", "entry-header", "category-social", "article-header"):
        assert "Marked" in main_text("<article>%s</article>" % (page % (prose, mark % name, prose, ""))), name
    # A word in the name of the element that holds the page's prose is no proof; comments are left out at any length.
    assert main_text(f'<div class="content-with-menu-sidebar"><p>{prose}</p></div>').startswith("Some prose")
    assert main_text(f'<div><p>{prose}</p></div><div class="user-comments"><p>{"Reader text. " * 90}</p></div>').count("Reader") == 0


def test_deeply_nested_pages_take_linear_time():
    start = time.process_time()
    assert main_text("<div>x " * 20_000).count("x") == 20_000
    assert time.process_time() - start < 10


def test_more_languages_hardly_cost_more_searches():
    # Random letters, made up for the test, stand for the words of five languages.
    rng = np.random.default_rng(1)
    words = ["".join(w) for w in rng.choice(list("abcdefghijklmnop"), (60_000, 7))]
    models = {}
    for k in range(5):
        rows, counts = np.unique(languages.sequences(words[k * 8_000:(k + 1) * 8_000], 5)[0], axis=0, return_counts=True)
        models[f"l{k}"] = languages.Model(rows, counts.astype(float))
    texts = [" ".join(words[k:k + 300]) for k in range(0, len(words), 300)]

    def judge(names: list[str]) -> tuple[np.ndarray, float]:
        found, start = languages.Languages({n: models[n] for n in names}), time.process_time()
        return found.judge(texts)[0], time.process_time() - start

    alone = [judge([n])[0][:, 0] for n in models]
    np.testing.assert_allclose(judge(list(models))[0], np.stack(alone, axis=1), rtol=1e-12)
    four = list(models)[:4]
    assert min(judge(four)[1] for _ in range(3)) < 2.2 * min(judge(four[:1])[1] for _ in range(3))
