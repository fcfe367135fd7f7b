"""Ready-made news and web jobs: extraction, corpus weights, search and vectors.

Extraction jobs read ``crawled_pages``; corpus, search and vector jobs read
``articles``.  Search jobs share one stored index of the whole corpus and run
the query texts below unless others are given.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import corpus as co
from tessera.operators import search as so
from tessera.operators import vectors as vo
from tessera.operators import web
from tessera.plans.common import load, output_dir, staged
from tessera.session import lasting_path
from tessera.sources import materialize, table_path, write_csv, write_json_lines
from tessera.sources.files import files_version, move_path, path_exists


_CORPUS_CTE = r"""
l AS (SELECT * FROM (SELECT DISTINCT url, title, content, date, document_type, scraped_at FROM articles)
      QUALIFY row_number() OVER (PARTITION BY url ORDER BY scraped_at DESC) = 1),
c AS (SELECT md5(url) AS doc_id, url, title, content,
             coalesce(TRY_CAST(try_strptime(regexp_extract(trim(date), '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1),
                                            '%Y-%m-%d') AS DATE),
                      TRY_CAST(try_strptime(regexp_replace(regexp_extract(trim(date),
                                 '^(?:[A-Za-z]{3},\s*)?([0-9]{1,2}\s+[A-Za-z]{3}\s+[0-9]{4})', 1), '\s+', ' ', 'g'),
                                            '%d %b %Y') AS DATE)) AS date,
             document_type, scraped_at FROM l)
"""

_COUNTS_CTE = _CORPUS_CTE + r""",
t AS (SELECT doc_id, unnest(regexp_extract_all(lower(coalesce(title, '') || ' ' || coalesce(content, '')),
                                               '[\p{L}\p{M}\p{N}_]{2,}')) AS term FROM c),
cnt AS (SELECT doc_id, term, count(*) AS count FROM t GROUP BY 1, 2),
kept AS (SELECT * FROM cnt WHERE term IN (SELECT term FROM cnt GROUP BY term HAVING count(*) >= 2))
"""

ARTICLE_CORPUS_LOAD_SQL = f"""
WITH {_CORPUS_CTE}
SELECT * FROM c
"""

TERM_COUNTS_SQL = f"""
WITH {_COUNTS_CTE}
SELECT doc_id, term, count FROM kept
"""

TOP_TERMS_SQL = f"""
WITH {_COUNTS_CTE}
SELECT (row_number() OVER (ORDER BY total DESC, term))::INTEGER AS rank, term, total
FROM (SELECT term, sum(count)::BIGINT AS total FROM kept GROUP BY term)
ORDER BY total DESC, term LIMIT 100
"""

TOP_TFIDF_TERMS_SQL = f"""
WITH {_COUNTS_CTE},
n AS (SELECT count(*) AS n FROM c),
dfs AS (SELECT term, count(*) AS df FROM kept GROUP BY term),
w AS (SELECT k.doc_id, k.term, k.count * (ln((1.0 + n.n) / (1.0 + dfs.df)) + 1.0) AS w
      FROM kept k JOIN dfs USING (term), n),
nw AS (SELECT term, w / sqrt(sum(w * w) OVER (PARTITION BY doc_id)) AS weight FROM w),
m AS (SELECT term, sum(weight) / (SELECT n FROM n) AS mean_weight FROM nw GROUP BY term)
SELECT (row_number() OVER (ORDER BY mean_weight DESC, term))::INTEGER AS rank, term, mean_weight
FROM m ORDER BY mean_weight DESC, term LIMIT 10
"""

BM25_WEIGHTS_SQL = f"""
WITH {_COUNTS_CTE},
n AS (SELECT count(*) AS n FROM c),
dl AS (SELECT doc_id, sum(count) AS dl FROM kept GROUP BY doc_id),
av AS (SELECT sum(count)::DOUBLE / (SELECT n FROM n) AS avdl FROM kept),
dfs AS (SELECT term, count(*) AS df FROM kept GROUP BY term),
w AS (SELECT k.doc_id, k.term,
             (2.2 * k.count) / (k.count + 1.2 * (0.25 + 0.75 * dl.dl / av.avdl))
             * (ln((1.0 + n.n) / (1.0 + dfs.df)) + 1.0) AS w
      FROM kept k JOIN dl USING (doc_id) JOIN dfs USING (term), av, n)
SELECT doc_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY doc_id)) AS weight FROM w
"""

WORD_COUNT_SQL = r"""
SELECT word, count(*) AS occurrences
FROM (SELECT unnest(regexp_split_to_array(coalesce(content, ''), '[ \t\n\r\f\x0B]+')) AS word FROM articles)
WHERE word <> '' GROUP BY word
"""

PAGES = "crawled_pages"
ARTICLES = "articles"

# Default query texts of the search jobs.
DEFAULT_QUERY = "error en la consulta del servidor"
DEFAULT_PHRASE = "valor de la variable"
DEFAULT_MUST = ("consulta",)
DEFAULT_SHOULD = ("servidor", "datos")
DEFAULT_MUST_NOT = ("python",)
DEFAULT_DATE_RANGE = ("2024-03-01", "2025-03-31")
DEFAULT_WILDCARD = "serv*"
DEFAULT_FUZZY = "servidro consluta tabal"


def rss_extract(spark: SparkSession, root: str) -> DataFrame:
    """One article row per RSS item; also written as JSON lines."""
    out = output_dir(spark, "rss_extract")
    table = materialize(web.extract_rss(load(spark, root, PAGES)), out + "/table")
    write_json_lines(table, out + "/articles.jsonl")
    return table


def jsonld_extract(spark: SparkSession, root: str) -> DataFrame:
    """Articles from ld+json blocks of HTML pages."""
    return web.extract_jsonld(load(spark, root, PAGES))


def html_article_extract(spark: SparkSession, root: str) -> DataFrame:
    """Title, publication time and paragraph text of article pages."""
    return web.extract_articles(web.parse_pages(load(spark, root, PAGES)))


def outgoing_links(spark: SparkSession, root: str, contains: str | None = "/noticia/",
                   exclude_rel: str | None = None) -> DataFrame:
    """Absolute outgoing links of article pages, filtered by path and rel."""
    return web.extract_links(web.parse_pages(load(spark, root, PAGES)), contains, exclude_rel)


def corpus(spark: SparkSession, root: str, vectors: bool = False) -> DataFrame:
    """The deduplicated article corpus (latest copy per url), with vectors only if asked."""
    cols = ["title", "content", "date", "document_type"] + (["title_embedding", "content_embedding"] if vectors else [])
    return co.load_corpus(load(spark, root, ARTICLES), cols)


CORPUS_COLUMNS = ("doc_id", "url", "title", "content", "date", "document_type", "scraped_at")


def article_corpus_load(spark: SparkSession, root: str) -> DataFrame:
    """Latest copy per url keyed by the url's MD5, dates normalised; written as Parquet."""
    table = corpus(spark, root).select(*CORPUS_COLUMNS)
    return materialize(table, output_dir(spark, "article_corpus"))


def news_corpus_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Merge the articles found in fetched pages into the scraped corpus, latest copy per url.

    Found articles are delivered as JSON documents, which other collectors can
    add to, and loaded from there.
    """
    out = output_dir(spark, "news_corpus")
    write_json_lines(web.found_articles(load(spark, root, PAGES)), out + "/found", options=co.JSON_TIMES)
    merged = co.merge_articles(load(spark, root, ARTICLES), co.read_json_docs(spark, [out + "/found"], lines=True))
    return materialize(merged.select(*CORPUS_COLUMNS), out + "/corpus")


def _counts(spark: SparkSession, root: str, stopwords: Sequence[str] = (), min_df: int = 2) -> tuple[DataFrame, int]:
    """Term counts written once to the work area (they feed several aggregates) and the document count."""
    c = staged(corpus(spark, root).select("doc_id", "title", "content"), "corpus_text")
    return staged(co.term_counts(c, stopwords, min_df), "term_counts"), c.count()


def term_counts(spark: SparkSession, root: str) -> DataFrame:
    """Document-term counts with rare terms (fewer than 2 documents) removed."""
    return _counts(spark, root)[0]


def top_terms(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The ``n`` most frequent terms of the corpus."""
    return co.top_terms(_counts(spark, root)[0], n)


def top_tfidf_terms(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Terms with the highest mean normalised TF-IDF over all documents."""
    counts, n_docs = _counts(spark, root)
    return co.top_mean_tfidf(co.tfidf(counts, n_docs), n_docs, n)


def bm25_weights(spark: SparkSession, root: str) -> DataFrame:
    """BM25 term weights per document, statistics fitted on the whole corpus."""
    counts, n_docs = _counts(spark, root)
    return co.bm25_transform(counts, co.fit_bm25(counts, n_docs))


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of each whitespace-separated word over all article rows."""
    return co.word_count(load(spark, root, ARTICLES, "content"))


def index(spark: SparkSession, root: str) -> so.Index:
    """The search index of the corpus below ``root``.

    It is written when a search first needs it, and again when the files of
    ``articles`` have changed; all other searches read the stored tables.
    """
    articles = table_path(root, ARTICLES)
    path = lasting_path(spark, "search_index", articles + files_version(spark, articles))
    if not path_exists(spark, path):
        built = output_dir(spark, "search_index")
        so.store_index(so.build_index(corpus(spark, root, vectors=True)), built)
        # Moved when it is whole; if another job was faster, its index serves as well.
        move_path(spark, built, path)
    return so.read_index(spark, path)


def _query(spark: SparkSession, root: str, text: str) -> tuple[DataFrame, list[str], so.Index]:
    """Analysed terms of one query text, as a table and a list, and the index of these terms."""
    qterms = so.query_terms(spark, [("q", text)])
    terms = [r["term"] for r in qterms.select("term").distinct().collect()]
    return qterms, terms, index(spark, root).only(terms)


def build_postings(spark: SparkSession, root: str) -> DataFrame:
    """Positional postings; field lengths and per-field statistics are written beside them."""
    ix = so.store_index(so.build_index(corpus(spark, root)), output_dir(spark, "postings"))
    return ix.postings.select("field", "term", "doc_id", "tf", "positions")


def lexical_search(spark: SparkSession, root: str, query: str = DEFAULT_QUERY, operator: str = "or") -> DataFrame:
    """BM25 ranking of documents for a text query, title boosted twice."""
    qterms, _, ix = _query(spark, root, query)
    return so.match(ix, qterms, operator).select("doc_id", "score")


def phrase_search(spark: SparkSession, root: str, phrase: str = DEFAULT_PHRASE) -> DataFrame:
    """Documents and fields containing the phrase as consecutive terms."""
    pterms, _, ix = _query(spark, root, phrase)
    return so.match_phrase(ix, pterms).select("doc_id", "field", "occurrences")


def bool_search(spark: SparkSession, root: str) -> DataFrame:
    """Documents meeting must, should and must-not clauses inside a date range."""
    _, _, ix = _query(spark, root, " ".join(DEFAULT_MUST + DEFAULT_SHOULD + DEFAULT_MUST_NOT))
    return so.bool_search(ix, spark, DEFAULT_MUST, DEFAULT_SHOULD, DEFAULT_MUST_NOT,
                          date_from=DEFAULT_DATE_RANGE[0], date_to=DEFAULT_DATE_RANGE[1])


def wildcard_search(spark: SparkSession, root: str, pattern: str = DEFAULT_WILDCARD) -> DataFrame:
    """Documents with a term matching a wildcard pattern."""
    return so.match_wildcard(index(spark, root), pattern)


def fuzzy_search(spark: SparkSession, root: str, text: str = DEFAULT_FUZZY) -> DataFrame:
    """Documents containing a term within the automatic edit distance of a query term."""
    return so.match_fuzzy(index(spark, root), so.query_terms(spark, [("q", text)])).select(
        "doc_id", "query_term", "matched_term", "distance")


def spelling_suggestions(spark: SparkSession, root: str, text: str = DEFAULT_FUZZY) -> DataFrame:
    """Per query term, more frequent corpus terms within two edits."""
    return so.suggest(index(spark, root), so.query_terms(spark, [("q", text)])).select(
        "query_term", "suggestion", "distance", "df")


def search_highlight(spark: SparkSession, root: str, query: str = DEFAULT_QUERY) -> DataFrame:
    """Every hit of the query with its marked title and up to three marked content fragments."""
    qterms, terms, ix = _query(spark, root, query)
    hits = so.match(ix, qterms).select("doc_id", "score").join(ix.documents.select("doc_id", "title", "content"), "doc_id")
    return so.highlight(hits, terms).select("doc_id", "score", "title_highlight", "fragments")


def news_search(spark: SparkSession, root: str, query: str = DEFAULT_QUERY, page: int = 1, size: int = 10,
                sort: str = "date") -> DataFrame:
    """One page of the full search: dates, sort, highlight, fuzzy re-rank and suggestions."""
    return so.news_search(index(spark, root), spark, query, DEFAULT_DATE_RANGE[0], DEFAULT_DATE_RANGE[1], page, size, sort)


def _vector_docs(spark: SparkSession, root: str) -> DataFrame:
    """Title vectors of the corpus, written once: searches count them and cluster them in several passes."""
    docs = corpus(spark, root, vectors=True).select("doc_id", "date", F.col("title_embedding").alias("vector"))
    return staged(vo.usable(docs, "vector"), "corpus_vectors")


def knn_search(spark: SparkSession, root: str, k: int = 5, queries: DataFrame | None = None) -> DataFrame:
    """Exact k nearest articles by title vector for each row of ``queries`` (query_id, vector).

    Without ``queries``, every article is looked up by its own vector.
    """
    docs = _vector_docs(spark, root)
    hits = vo.knn(docs, docs.withColumnRenamed("doc_id", "query_id") if queries is None else queries, k)
    return hits.select("query_id", "rank", "doc_id", (F.col("cosine") + 1.0).alias("score"))


def approx_knn_search(spark: SparkSession, root: str, k: int = 50, date_from: str | None = None,
                      date_to: str | None = None, queries: DataFrame | None = None) -> DataFrame:
    """Approximate 50 nearest articles by title vector, optionally within a date range."""
    docs = _vector_docs(spark, root)
    queries = docs.withColumnRenamed("doc_id", "query_id") if queries is None else queries
    if date_from:
        docs = docs.where(F.col("date") >= F.lit(date_from).cast("date"))
    if date_to:
        docs = docs.where(F.col("date") <= F.lit(date_to).cast("date"))
    hits = vo.knn_approx(docs, queries, k)
    return hits.select("query_id", "rank", "doc_id", (F.col("cosine") + 1.0).alias("score"))


def hybrid_search(spark: SparkSession, root: str) -> DataFrame:
    """Answer all readers' searches by their words, vectors and dates in one plan."""
    return so.hybrid_search(index(spark, root), load(spark, root, "search_queries"))


def search_mode_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Where keyword, vector and hybrid search rank the article that a reader was after.

    A summary per mode (share of targets among the first ten, mean reciprocal
    rank) is written as a report.
    """
    ix = index(spark, root)
    queries = load(spark, root, "search_queries").where("wanted_url is not null").withColumn("wanted", F.md5(F.encode("wanted_url", "UTF-8")))
    ranks = staged(so.compare_modes(ix, queries), "search_ranks")
    write_csv(so.mode_report(ranks), output_dir(spark, "search_mode_report"))
    return ranks


def article_embedding(spark: SparkSession, root: str) -> DataFrame:
    """Title and content of every article encoded into unit vectors by the hashing encoder."""
    c = corpus(spark, root).select("doc_id", "title", "content")
    return vo.embed(c, ["title", "content"], vo.HashingEncoder(32)).select(
        "doc_id", "title_vector", "content_vector")


def channel_vector_pca(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """Principal-component coordinates of the corpus content vectors."""
    docs = staged(corpus(spark, root, vectors=True).select("doc_id", F.col("content_embedding").alias("vector"))
                  .where(F.col("vector").isNotNull()), "pca_vectors")
    return vo.pca_coordinates(docs, "vector", k)
