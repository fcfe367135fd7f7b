"""Article corpus: loading, term counts, TF-IDF and BM25 weights.

Counts stay in long form ``(doc_id, term, count)``; nothing is densified.
Document frequencies are aggregated per term and joined back, so a term
found in every document is one row per map task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import normalize_date

# Declared schema of scraped article documents (JSON or Parquet).
ARTICLE_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("document_type", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("scraped_at", T.TimestampType()),
    T.StructField("title_embedding", T.ArrayType(T.FloatType())),
    T.StructField("content_embedding", T.ArrayType(T.FloatType())),
])

# Unicode word characters: letters, combining marks, digits and underscore.
WORD = r"[\p{L}\p{M}\p{N}_]"


# Timestamps in JSON documents, to the microsecond.
JSON_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def read_json_docs(spark, paths: Sequence[str], lines: bool = False) -> DataFrame:
    """JSON documents with the declared schema: one object per file, or with ``lines`` one per line.

    Fields that a document lacks are null; unreadable documents are left out.
    """
    reader = spark.read.schema(ARTICLE_SCHEMA).options(**JSON_TIMES).option("mode", "DROPMALFORMED")
    return reader.option("multiLine", str(not lines).lower()).json(list(paths))


def conform(df: DataFrame, schema: T.StructType = ARTICLE_SCHEMA) -> DataFrame:
    """Project ``df`` onto ``schema``: missing fields become typed nulls."""
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def load_corpus(articles: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per url, the latest scrape (last write wins), keyed by MD5 of the url.

    ``date`` is read as the calendar date written in RFC 822 or ISO text.
    ``columns`` limits the carried payload (``scraped_at`` always decides),
    so vectors are only shuffled by jobs that use them.
    """
    a = conform(articles)
    payload = [c for c in a.columns if c != "url" and (columns is None or c in columns or c == "scraped_at")]
    latest = a.groupBy("url").agg(F.max_by(F.struct(*payload), F.col("scraped_at")).alias("a"))
    out = latest.select(F.md5(F.encode("url", "UTF-8")).alias("doc_id"), "url", "a.*")
    return out.withColumn("date", normalize_date("date"))


def merge_articles(articles: DataFrame, found: DataFrame) -> DataFrame:
    """One row per url of both tables: the latest copy; of equally late ones the smallest title, then content.

    Merging the result with the same articles again gives the same rows.
    """
    columns = ("url", "title", "content", "date", "document_type", "scraped_at")
    both = conform(articles).select(*columns).unionByName(conform(found).select(*columns)).withColumn("date", normalize_date("date"))
    # The smallest struct: latest first, then by text.
    late = F.struct((-F.unix_micros("scraped_at")).alias("age"), "title", "content", "date", "document_type", "scraped_at")
    kept = both.groupBy("url").agg(F.min(late).alias("a"))
    return kept.select(F.md5(F.encode("url", "UTF-8")).alias("doc_id"), "url", "a.title", "a.content", "a.date", "a.document_type", "a.scraped_at")


def term_counts(corpus: DataFrame, stopwords: Sequence[str] = (), min_df: int = 2) -> DataFrame:
    """Document-term counts of lower-cased tokens of 2+ word characters in title and content.

    Terms found in fewer than ``min_df`` documents are dropped.
    """
    text = F.lower(F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("content", F.lit(""))))
    tokens = corpus.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(WORD + "{2,}"), 0)).alias("term"))
    if stopwords:
        tokens = tokens.where(~F.col("term").isin(list(stopwords)))
    counts = tokens.groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("count"))
    if min_df <= 1:
        return counts
    df = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df")).where(F.col("df") >= min_df)
    return counts.join(df.select("term"), "term", "left_semi").select("doc_id", "term", "count")


def top_terms(counts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` terms with the largest total count (ties by term)."""
    totals = counts.groupBy("term").agg(F.sum("count").cast("bigint").alias("total"))
    top = totals.orderBy(F.desc("total"), F.asc("term")).limit(n)
    w = Window.orderBy(F.desc("total"), F.asc("term"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "term", "total")


@dataclass(frozen=True)
class Bm25Stats:
    """Statistics fixed at fit time: document count, mean length, document frequencies."""

    n_docs: int
    avdl: float
    df: DataFrame


def smooth_idf(n_docs: int) -> F.Column:
    """``ln((1 + N) / (1 + df)) + 1`` of column ``df``."""
    return F.log((F.lit(1.0 + n_docs)) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)


def fit_bm25(counts: DataFrame, n_docs: int) -> Bm25Stats:
    """Fit corpus statistics from long counts over ``n_docs`` documents.

    Document length counts only kept terms; documents without kept terms
    have length 0 and still count in ``n_docs`` and the mean.
    """
    row = counts.agg(F.sum("count").alias("total")).first()
    avdl = float(row["total"] or 0) / n_docs if n_docs else 0.0
    df = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return Bm25Stats(n_docs=n_docs, avdl=avdl, df=df)


def _l2_normalize(weights: DataFrame, col: str = "weight") -> DataFrame:
    """Scale each document's weights to unit Euclidean length (a window over one document)."""
    n = F.sqrt(F.sum(F.col(col) * F.col(col)).over(Window.partitionBy("doc_id")))
    return weights.withColumn(col, F.when(n > 0, F.col(col) / n).otherwise(F.lit(0.0)))


def bm25_transform(counts: DataFrame, stats: Bm25Stats, k: float = 1.2, b: float = 0.75,
                   use_idf: bool = True, sublinear_tf: bool = False, norm: str | None = "l2") -> DataFrame:
    """BM25 weight per (doc, term) with statistics from :func:`fit_bm25`.

    ``(k + 1) tf / (tf + k (1 - b + b dl / avdl))``, times the smoothed idf,
    then each document scaled to unit length.  Terms unseen at fit time are
    dropped first, so they count neither in a document's length nor in its
    norm.  Both are window sums over one document's terms (a bounded group).
    """
    known = counts.join(stats.df.select("term", smooth_idf(stats.n_docs).alias("_idf")), "term")
    tf = F.col("count").cast("double")
    if sublinear_tf:
        tf = F.lit(1.0) + F.log(tf)
    avdl = stats.avdl if stats.avdl > 0 else 1.0
    dl = F.sum("count").over(Window.partitionBy("doc_id"))
    sat = (F.lit(k + 1.0) * tf) / (tf + F.lit(k) * (F.lit(1.0 - b) + F.lit(b) * dl / F.lit(avdl)))
    w = known.select("doc_id", "term", (sat * F.col("_idf") if use_idf else sat).alias("weight"))
    return _l2_normalize(w) if norm == "l2" else w


def tfidf(counts: DataFrame, n_docs: int) -> DataFrame:
    """L2-normalised ``count x idf`` with the smoothed idf."""
    df = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    w = counts.join(df.select("term", smooth_idf(n_docs).alias("_idf")), "term")
    return _l2_normalize(w.select("doc_id", "term", (F.col("count") * F.col("_idf")).alias("weight")))


def top_mean_tfidf(weights: DataFrame, n_docs: int, n: int = 10) -> DataFrame:
    """Terms with the largest mean weight over all ``n_docs`` documents."""
    means = weights.groupBy("term").agg((F.sum("weight") / F.lit(float(n_docs))).alias("mean_weight"))
    top = means.orderBy(F.desc("mean_weight"), F.asc("term")).limit(n)
    w = Window.orderBy(F.desc("mean_weight"), F.asc("term"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "term", "mean_weight")


# Whitespace that separates words in word_count.
SPACES = r"[ \t\n\r\f\x0B]+"


def word_count(articles: DataFrame, col: str = "content") -> DataFrame:
    """Occurrences of each whitespace-separated piece of ``col`` over every row."""
    words = articles.select(F.explode(F.split(F.coalesce(F.col(col), F.lit("")), SPACES)).alias("word"))
    return words.where(F.col("word") != "").groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
