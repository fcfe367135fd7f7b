"""Texts most similar to given ones, by the cosine of their TF-IDF weights.

The weights are fitted on the known texts.  Given and known texts are compared
in blocks: every pair of blocks is one task of bounded size, which hands on only
the best few known texts of each given one.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import decode_entities
from tessera.operators.corpus import WORD, smooth_idf
from tessera.sources import staged

# Texts in a block: a task weighs a table of given texts x their terms, a slice of known texts at a time.
GIVEN_ROWS = 512
KNOWN_ROWS = 16_384
_SLICE = 256

_FOUND = "_q long, _d long, similarity double"


def question_text(title: str = "Title", body: str = "Body") -> Column:
    """Title and body without markup, character references decoded."""
    return decode_entities(F.concat_ws(" ", F.coalesce(F.col(title), F.lit("")), F.regexp_replace(body, "<[^>]*>", " ")))


def _counts(texts: DataFrame) -> DataFrame:
    words = F.regexp_extract_all(F.lower("text"), F.lit(WORD + "{2,}"), 0)
    return texts.select("id", F.explode(words).alias("term")).groupBy("id", "term").agg(F.count(F.lit(1)).alias("n"))


def _vectors(counts: DataFrame, terms: DataFrame) -> DataFrame:
    """``(id, terms, weights)`` with weights of unit length over the known terms."""
    weighed = counts.join(terms, "term").select("id", "term_id", (F.col("n") * F.col("idf")).alias("w"))
    # One text's distinct terms: bounded by its length.
    rows = weighed.groupBy("id").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("size"), F.collect_list(F.struct("term_id", "w")).alias("v"))
    return rows.select("id", F.col("v.term_id").alias("terms"), F.transform("v.w", lambda w: w / F.col("size")).alias("weights"))


def _in_blocks(vectors: DataFrame, rows: int) -> tuple[DataFrame, int]:
    blocks = max(1, math.ceil(vectors.count() / rows))
    return vectors.withColumn("_block", F.pmod(F.xxhash64("id"), F.lit(blocks))), blocks


def _table(rows: pd.DataFrame, columns: np.ndarray) -> np.ndarray:
    """Rows x ``columns`` (sorted term ids) of weights; other terms are left out."""
    out = np.zeros((len(rows), len(columns)))
    for i, (terms, weights) in enumerate(zip(rows["terms"], rows["weights"])):
        at = np.searchsorted(columns, terms)
        at[at == len(columns)] = 0
        shared = columns[at] == terms
        out[i, at[shared]] = np.asarray(weights)[shared]
    return out


def most_similar(given: DataFrame, known: DataFrame, k: int = 5, min_df: int = 2, given_rows: int = GIVEN_ROWS,
                 known_rows: int = KNOWN_ROWS) -> DataFrame:
    """The ``k`` known texts most similar to each given one: ``(question_id, rank, similar_id, similarity)``.

    Both tables are ``(id, text)``.  Terms are runs of two or more word characters,
    lower-cased; those in fewer than ``min_df`` known texts are ignored.  Texts
    without a common term are never similar; equal similarities go by the smaller
    id.  Rows of ``known`` that are copies of each other count as one text.
    """
    # A copy multiplies all counts of its text alike, which leaves the text's direction as it is.
    counts = staged(_counts(known), "known_terms")
    total = known.select("id").distinct().count()
    found = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df")).where(F.col("df") >= min_df)
    terms = staged(found.select("term", F.monotonically_increasing_id().alias("term_id"), smooth_idf(total).alias("idf")), "terms")
    queries, query_blocks = _in_blocks(staged(_vectors(_counts(given), terms), "given_vectors"), given_rows)
    others, other_blocks = _in_blocks(staged(_vectors(counts, terms), "known_vectors"), known_rows)

    def best(q: pd.DataFrame, d: pd.DataFrame) -> pd.DataFrame:
        if q.empty or d.empty:
            return pd.DataFrame({"_q": [], "_d": [], "similarity": []})
        columns = np.unique(np.concatenate(q["terms"].to_list()))
        asked = _table(q, columns).T
        ids, rows = d["id"].to_numpy(), []
        sims = np.vstack([_table(d.iloc[i:i + _SLICE], columns) @ asked for i in range(0, len(d), _SLICE)]).round(6)
        for i, query in enumerate(q["id"]):
            first = np.lexsort((ids, -sims[:, i]))[:k]
            rows += [(query, ids[j], sims[j, i]) for j in first if sims[j, i] > 0]
        return pd.DataFrame(rows, columns=["_q", "_d", "similarity"])

    asked = queries.withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))))
    compared = others.withColumn("_other", F.col("_block").cast("int")).withColumn(
        "_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long"))))
    partial = asked.groupBy("_block", "_other").cogroup(compared.groupBy("_block", "_other")).applyInPandas(best, _FOUND)
    order = Window.partitionBy("_q").orderBy(F.desc("similarity"), "_d")
    top = partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.select(F.col("_q").alias("question_id"), "rank", F.col("_d").alias("similar_id"), "similarity")
