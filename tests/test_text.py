"""News corpus, extraction, search and vector jobs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import corpus as co
from tessera.operators import vectors as vo
from tessera.plans import text as plan
from tests.conftest import assert_same

TABLES = ["articles", "crawled_pages"]

CASES = [
    (plan.article_corpus_load, plan.ARTICLE_CORPUS_LOAD_SQL),
    (plan.term_counts, plan.TERM_COUNTS_SQL),
    (plan.top_terms, plan.TOP_TERMS_SQL),
    (plan.top_tfidf_terms, plan.TOP_TFIDF_TERMS_SQL),
    (plan.bm25_weights, plan.BM25_WEIGHTS_SQL),
    (plan.word_count, plan.WORD_COUNT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_corpus_job_matches_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql, TABLES)


def test_extraction_jobs_run_on_odd_pages(spark, odd):
    assert plan.rss_extract(spark, odd).count() > 0
    j = plan.jsonld_extract(spark, odd)
    assert j.where(F.col("content") == "").count() == 0
    a = plan.html_article_extract(spark, odd)
    assert a.select("url").distinct().count() == a.count()
    links = plan.outgoing_links(spark, odd)
    assert links.where(~F.col("link").startswith("http")).count() == 0


def test_search_jobs_run(spark, odd):
    lex = plan.lexical_search(spark, odd)
    assert lex.count() > 0
    assert plan.news_search(spark, odd).count() <= 10
    assert plan.spelling_suggestions(spark, odd).where(F.col("distance") > 2).count() == 0
    hl = plan.search_highlight(spark, odd).where(F.size("fragments") > 0).first()
    assert hl is None or "<mark>" in " ".join(hl["fragments"])


def test_exact_knn_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    docs = [(f"d{i:03d}", rng.normal(size=8).astype(np.float32).tolist()) for i in range(120)]
    docs.append(("dzero", [0.0] * 8))
    ddf = spark.createDataFrame(docs, "doc_id string, vector array<float>")
    qdf = ddf.select(F.col("doc_id").alias("query_id"), "vector").limit(30)
    got = {(r["query_id"], r["rank"]): r["doc_id"] for r in vo.knn(ddf, qdf, 5, rows_per_block=16).collect()}
    mat = np.array([v for _, v in docs[:-1]], dtype=np.float64)
    unit = mat / np.linalg.norm(mat, axis=1, keepdims=True)
    keys = [d for d, _ in docs[:-1]]
    for qid, _ in [(r["query_id"], 0) for r in qdf.collect()]:
        sims = unit @ unit[keys.index(qid)]
        best = sorted(range(len(keys)), key=lambda j: (-sims[j], keys[j]))[:5]
        assert [got[(qid, r)] for r in range(1, 6)] == [keys[j] for j in best]


def test_approximate_knn_recall(spark, odd):
    docs = plan._vector_docs(spark, odd)
    queries = docs.select(F.col("doc_id").alias("query_id"), "vector")
    truth = vo.knn(docs, queries, 50).groupBy("query_id").agg(F.collect_set("doc_id").alias("t"))
    approx = vo.knn_approx(docs, queries, 50).groupBy("query_id").agg(F.collect_set("doc_id").alias("a"))
    rec = truth.join(approx, "query_id", "left").select(
        (F.size(F.array_intersect("t", F.coalesce("a", F.array().cast("array<string>")))) / F.size("t")).alias("r"))
    assert rec.agg(F.avg("r")).first()[0] >= 0.9


def test_large_cells_are_searched_in_parts(spark):
    # Both cells are visited, a third of all vectors are copies; the parts together must give the exact answer.
    rng = np.random.default_rng(5)
    same = rng.normal(size=6).tolist()
    docs = spark.createDataFrame([(f"d{i:03d}", same if i % 3 == 0 else rng.normal(size=6).tolist()) for i in range(150)],
                                 "doc_id string, vector array<double>")
    asked = docs.withColumnRenamed("doc_id", "query_id")
    got = vo.knn_approx(docs, asked, 60, cells=2, rows_per_block=20)
    rows = {(r["query_id"], r["rank"]): r for r in got.collect()}
    assert len(rows) == 150 * 60
    assert [rows["d000", k]["doc_id"] for k in range(1, 51)] == [f"d{i:03d}" for i in range(0, 150, 3)]
    want = {(r["query_id"], r["rank"]): r["cosine"] for r in vo.knn(docs, asked, 60).collect()}
    assert all(abs(r["cosine"] - want[at]) < 1e-9 for at, r in rows.items())


def test_vector_jobs_run(spark, odd):
    emb = plan.article_embedding(spark, odd).first()
    assert abs(np.linalg.norm(emb["content_vector"]) - 1.0) < 1e-5
    pca = plan.channel_vector_pca(spark, odd).first()
    assert len(pca["coords"]) == 32


def test_diacritics_of_any_latin_letter_are_folded(spark):
    from tessera.functions import fold_accents

    words = ["Škoda žena ý", "cafe\u0301 man\u0303ana", "Việt Łódź", "ñandú", "", None]
    rows = spark.createDataFrame(list(enumerate(words)), "id int, word string")
    assert [r.w for r in rows.select("id", fold_accents("word").alias("w")).orderBy("id").collect()] == [
        "Skoda zena y", "cafe manana", "Viet Łodz", "nandu", "", None]


def test_terms_unseen_when_fitting_do_not_count(spark):
    # One known document; the new one holds an unknown word, which must not lengthen it.
    counts = lambda rows: spark.createDataFrame(rows, "doc_id string, term string, count long")
    stats = co.fit_bm25(counts([("a", "x", 2), ("a", "y", 1)]), 1)
    weigh = lambda rows: {r.term: r.weight for r in co.bm25_transform(counts(rows), stats, norm=None).collect()}
    assert weigh([("b", "x", 2), ("b", "new", 9)]) == weigh([("b", "x", 2)])
