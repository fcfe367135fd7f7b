"""Similar questions: every pair compared in plain Python."""

from __future__ import annotations

import html
import math
import re
from collections import Counter

import duckdb

from tessera.operators.similar import most_similar, question_text
from tessera.plans import forum as plan


def _brute(given, known, k=5):
    """Similarities of all pairs of ``{id: text}``, best first."""
    count = lambda text: Counter(re.findall(r"\w{2,}", text.lower()))
    known = {i: count(t) for i, t in known.items()}
    df = Counter(t for c in known.values() for t in c)
    weigh = lambda c: {t: n * (math.log((1 + len(known)) / (1 + df[t])) + 1) for t, n in c.items() if df[t] >= 2}
    size = lambda v: math.sqrt(sum(x * x for x in v.values()))
    vectors = {i: weigh(c) for i, c in known.items()}
    out = []
    for q, text in given.items():
        v = weigh(count(text))
        sims = [(round(sum(x * w.get(t, 0) for t, x in v.items()) / (size(v) * size(w)), 6), i) for i, w in vectors.items() if v and w]
        best = sorted((-s, i) for s, i in sims if s > 0)[:k]
        out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(best)]
    return sorted(out)


def _same(got, want):
    got = sorted(map(tuple, got.collect()))
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert all(abs(a[3] - b[3]) < 2e-6 for a, b in zip(got, want))


def test_ties_copies_and_texts_without_known_terms(spark):
    # Made-up texts: 2 and 3 are equal, 4 is stored twice, 'único' is in one text only.
    known = {1: "Leer un CSV con Spark", 2: "ordenar una lista", 3: "ordenar una lista", 4: "leer una lista de Spark", 5: "", 6: "único"}
    given = {10: "LISTA: ordenar, ordenar", 11: "único", 12: "", 13: "spark csv leer"}
    schema = "id long, text string"
    table = spark.createDataFrame([*known.items(), (4, known[4])], schema)
    asked = spark.createDataFrame(list(given.items()), schema)
    want = _brute(given, known)
    assert [r[:3] for r in want if r[0] == 10][:2] == [(10, 1, 2), (10, 2, 3)]
    _same(most_similar(asked, table), want)
    _same(most_similar(asked, table, given_rows=1, known_rows=2), want)
    assert most_similar(asked, table.limit(0)).isEmpty() and most_similar(asked.limit(0), table).isEmpty()


def test_markup_and_references_are_not_text(spark):
    rows = spark.createDataFrame([("A &amp; B", "<p class='x'>uno</p>dos &lt;b&gt;"), (None, "tres")], "Title string, Body string")
    assert [" ".join(r[0].split()) for r in rows.select(question_text()).collect()] == ["A & B uno dos <b>", "tres"]


def test_new_questions_of_the_forum(spark, odd):
    text = lambda title, body: html.unescape(f"{title or ''} " + re.sub("<[^>]*>", " ", body))
    posts, edits = f"'{odd}/posts.parquet'", f"'{odd}/post_edits.parquet'"
    known = {i: text(t, b) for i, t, b in duckdb.sql(f"SELECT Id, Title, Body FROM {posts} WHERE PostTypeId = 1").fetchall()}
    latest = f"""SELECT PostId, Title, Body, PostTypeId FROM {edits} WHERE PostId NOT IN (SELECT Id FROM {posts})
                 QUALIFY row_number() OVER (PARTITION BY PostId ORDER BY LastEditDate DESC, edit_id DESC) = 1"""
    given = {i: text(t, b) for i, t, b, kind in duckdb.sql(latest).fetchall() if kind == 1}
    want = _brute(given, known)
    assert want
    _same(plan.similar_question_check(spark, odd), want)
