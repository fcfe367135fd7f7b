"""Dense vectors: exact and approximate nearest neighbours, encoding and PCA.

Vectors are ``array<float>`` columns.  Exact search pairs blocks of queries
with blocks of documents (a grid of bounded groups), scores each group with
one matrix product inside the task and keeps a partial top-k; a windowed
top-k then merges the partial lists.  Approximate search assigns documents
to k-means cells and compares each query only with the documents of its
nearest cells.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources import spread, staged

# Rows per block in the exact-search grid.
BLOCK_ROWS = 4096


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length arrays, evaluated in the JVM."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0),
                       lambda acc, v: acc + v)


def norm(a: Column) -> Column:
    return F.sqrt(dot(a, a))


def usable(df: DataFrame, vec: str) -> DataFrame:
    """Rows whose vector is present and not all zeros."""
    return df.where(F.col(vec).isNotNull() & (F.size(vec) > 0) & (norm(F.col(vec)) > 0))


def _blocks(n: int, rows_per_block: int) -> int:
    return max(1, math.ceil(n / rows_per_block))


def _grid(docs: DataFrame, queries: DataFrame, doc_key: str, query_key: str, vec: str, dated: bool, rows_per_block: int, *keep: str):
    """Queries and documents in blocks, every pair of blocks grouped together."""
    days = lambda c: F.unix_date(c).cast("double") if dated else F.lit(None).cast("double")
    d = usable(docs, vec).select(F.col(doc_key).cast("string").alias("_d"), F.col(vec).alias("_v"), days("date").alias("_at"))
    q = usable(queries, vec).select(F.col(query_key).cast("string").alias("_q"), F.col(vec).alias("_v"),
                                    days("date_from").alias("_from"), days("date_to").alias("_to"), *keep)
    nd = _blocks(d.count(), rows_per_block)
    nq = _blocks(q.count(), rows_per_block)
    d = d.withColumn("_db", F.pmod(F.xxhash64("_d"), F.lit(nd))).withColumn(
        "_qb", F.explode(F.sequence(F.lit(0), F.lit(nq - 1))))
    q = q.withColumn("_qb", F.pmod(F.xxhash64("_q"), F.lit(nq))).withColumn(
        "_db", F.explode(F.sequence(F.lit(0), F.lit(nd - 1))))
    return q.groupBy("_qb", "_db").cogroup(d.groupBy("_qb", "_db"))


def _cosines(qp: pd.DataFrame, dp: pd.DataFrame) -> np.ndarray:
    """Cosine of each query with each document in double precision; -inf outside the query's dates."""
    qm = np.vstack(qp["_v"].map(lambda v: np.asarray(v, dtype=np.float64)).to_list())
    dm = np.vstack(dp["_v"].map(lambda v: np.asarray(v, dtype=np.float64)).to_list())
    qm /= np.linalg.norm(qm, axis=1, keepdims=True)
    dm /= np.linalg.norm(dm, axis=1, keepdims=True)
    sims = qm @ dm.T
    at = dp["_at"].to_numpy(np.float64)[None, :]
    low, high = qp["_from"].to_numpy(np.float64)[:, None], qp["_to"].to_numpy(np.float64)[:, None]
    # A comparison with a missing date is false.
    sims[~((np.isnan(low) | (at >= low)) & (np.isnan(high) | (at <= high)))] = -np.inf
    return sims


def knn(docs: DataFrame, queries: DataFrame, k: int = 5, doc_key: str = "doc_id", query_key: str = "query_id",
        vec: str = "vector", exclude_self: bool = False, rows_per_block: int = BLOCK_ROWS, dated: bool = False) -> DataFrame:
    """Exact ``k`` nearest documents per query by cosine similarity.

    Returns ``(query_id, rank, doc_id, cosine)``; ties go to the smaller
    document key.  ``exclude_self`` drops a document whose key equals the
    query key.  With ``dated``, only documents whose ``date`` lies between the
    query's ``date_from`` and ``date_to`` (null: open) take part.  Both tables
    are hashed into blocks; every (query block, document block) pair is one
    group of bounded size.
    """
    def score_block(qp: pd.DataFrame, dp: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"_q": pd.Series([], dtype=str), "_d": pd.Series([], dtype=str),
                              "cosine": pd.Series([], dtype=float)})
        if qp.empty or dp.empty:
            return empty
        sims = _cosines(qp, dp)
        dkeys = dp["_d"].to_numpy()
        qkeys = qp["_q"].to_numpy()
        order_keys = np.argsort(dkeys, kind="stable")
        rank_of_key = np.empty(len(dkeys), dtype=np.int64)
        rank_of_key[order_keys] = np.arange(len(dkeys))
        out_q, out_d, out_s = [], [], []
        for i in range(len(qkeys)):
            s = sims[i].copy()
            if exclude_self:
                s[dkeys == qkeys[i]] = -np.inf
            keep = min(k, int(np.isfinite(s).sum()))
            if keep == 0:
                continue
            idx = np.lexsort((rank_of_key, -s))[:keep]
            out_q.extend([qkeys[i]] * keep)
            out_d.extend(dkeys[idx].tolist())
            out_s.extend(s[idx].tolist())
        if not out_q:
            return empty
        return pd.DataFrame({"_q": out_q, "_d": out_d, "cosine": out_s})

    partial = _grid(docs, queries, doc_key, query_key, vec, dated, rows_per_block).applyInPandas(
        score_block, "_q string, _d string, cosine double")
    w = Window.partitionBy("_q").orderBy(F.desc("cosine"), F.asc("_d"))
    top = partial.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.select(F.col("_q").alias(query_key), F.col("rank").cast("int"), F.col("_d").alias(doc_key), "cosine")


def count_nearer(docs: DataFrame, queries: DataFrame, least: str, margin: float = 1e-9, doc_key: str = "doc_id",
                 query_key: str = "query_id", vec: str = "vector", rows_per_block: int = BLOCK_ROWS) -> DataFrame:
    """Per query, how many documents in its dates have a cosine more than ``margin`` above column ``least``: ``(query_id, nearer)``."""
    def count_block(qp: pd.DataFrame, dp: pd.DataFrame) -> pd.DataFrame:
        if qp.empty or dp.empty:
            return pd.DataFrame({"_q": pd.Series([], dtype=str), "nearer": pd.Series([], dtype=int)})
        above = _cosines(qp, dp) > qp[least].to_numpy()[:, None] + margin
        return pd.DataFrame({"_q": qp["_q"], "nearer": above.sum(axis=1)})

    counts = _grid(docs, queries, doc_key, query_key, vec, True, rows_per_block, least).applyInPandas(count_block, "_q string, nearer long")
    return counts.groupBy(F.col("_q").alias(query_key)).agg(F.sum("nearer").alias("nearer"))


def _unit(vec: str) -> Column:
    n = norm(F.col(vec))
    return F.transform(F.col(vec), lambda x: x.cast("double") / n)


def knn_approx(docs: DataFrame, queries: DataFrame, k: int = 50, candidates: int = 500, cells: int | None = None,
               doc_key: str = "doc_id", query_key: str = "query_id", vec: str = "vector",
               seed: int = 7, rows_per_block: int = BLOCK_ROWS // 2) -> DataFrame:
    """Approximate ``k`` nearest documents per query with k-means cells.

    Documents are clustered (MLlib k-means on unit vectors, about
    sqrt(N) cells); each query visits its nearest cells until about
    ``candidates`` documents are expected, and the visited documents are
    scored exactly, cell by cell.  Returned scores are exact cosines.
    """
    d = usable(docs, vec).select(F.col(doc_key).cast("string").alias("_d"), _unit(vec).alias("_u"))
    q = usable(queries, vec).select(F.col(query_key).cast("string").alias("_q"), _unit(vec).alias("_u"))
    n = d.count()
    if n == 0:
        return q.select(F.col("_q").alias(query_key), F.lit(None).cast("int").alias("rank"),
                        F.lit(None).cast("string").alias(doc_key), F.lit(None).cast("double").alias("cosine")).limit(0)
    n_cells = max(2, min(cells or round(math.sqrt(n)), n))
    model = KMeans(k=n_cells, seed=seed, featuresCol="_f", predictionCol="_cell", maxIter=20).fit(
        spread(d, "_d").select(array_to_vector("_u").alias("_f")))
    centers = np.array(model.clusterCenters())
    probe = min(len(centers), max(1, math.ceil(candidates * len(centers) / n)))

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def nearest_cells(vectors: pd.Series) -> pd.Series:
        if vectors.empty:
            return vectors
        # Squared distance to each centre less the query's own square, which is the same for all.
        far = (centers ** 2).sum(axis=1) - 2.0 * np.vstack(vectors.to_list()) @ centers.T
        return pd.Series(list(np.argsort(far, axis=1, kind="stable")[:, :probe].astype(np.int32)))

    # Cells of many documents are cut into parts, and those that many queries visit are searched by several tasks.
    assigned = model.transform(d.withColumn("_f", array_to_vector("_u"))).select("_d", "_u", "_cell")
    visits = q.select("_q", "_u", F.explode(nearest_cells("_u")).alias("_cell"))
    assigned, visits = staged(assigned, "cell_documents"), staged(visits, "cell_visits")
    parts = lambda df, name: df.groupBy("_cell").agg(F.ceil(F.count(F.lit(1)) / rows_per_block).cast("int").alias(name))
    sizes = F.broadcast(parts(assigned, "_dn").join(parts(visits, "_qn"), "_cell"))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    some = lambda key, count: F.pmod(F.xxhash64(key), F.col(count)).cast("int")
    block = ["_cell", "_db", "_qb"]
    dv = assigned.join(sizes, "_cell").withColumn("_db", some("_d", "_dn")).withColumn("_qb", every("_qn")).select(*block, "_d", "_u")
    qv = visits.join(sizes, "_cell").withColumn("_qb", some("_q", "_qn")).withColumn("_db", every("_dn")).select(*block, "_q", "_u")

    def search_cell(qp: pd.DataFrame, dp: pd.DataFrame) -> pd.DataFrame:
        if qp.empty or dp.empty:
            return pd.DataFrame({"_q": pd.Series([], dtype=str), "_d": pd.Series([], dtype=str), "cosine": pd.Series([], dtype=float)})
        dp = dp.sort_values("_d")
        keys, asked = dp["_d"].to_numpy(), qp["_q"].to_numpy()
        qm, dm = np.vstack(qp["_u"].to_list()), np.vstack(dp["_u"].to_list())
        sims = np.zeros((len(qm), len(dm)))
        # Summed component by component, equal vectors get equal cosines, which keep the order of the keys.
        for x, y in zip(qm.T, dm.T):
            sims += x[:, None] * y
        best = np.argsort(-sims, axis=1, kind="stable")[:, :k]
        return pd.DataFrame({"_q": np.repeat(asked, best.shape[1]), "_d": keys[best.ravel()],
                             "cosine": np.take_along_axis(sims, best, axis=1).ravel()})

    scored = qv.groupBy(*block).cogroup(dv.groupBy(*block)).applyInPandas(search_cell, "_q string, _d string, cosine double")
    w = Window.partitionBy("_q").orderBy(F.desc("cosine"), F.asc("_d"))
    top = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.select(F.col("_q").alias(query_key), F.col("rank").cast("int"), F.col("_d").alias(doc_key), "cosine")


class HashingEncoder:
    """Deterministic bag-of-words encoder: signed feature hashing to ``dim`` unit vectors.

    A stand-in for a learned text encoder; any callable taking a list of
    texts and returning an ``(n, dim)`` array can replace it.
    """

    def __init__(self, dim: int = 32) -> None:
        self.dim = dim

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        out = np.zeros((len(texts), self.dim), dtype=np.float64)
        for i, text in enumerate(texts):
            for tok in re.findall(r"[^\W_]+", (text or "").lower()):
                h = zlib.crc32(tok.encode("utf-8"))
                out[i, h % self.dim] += 1.0 if (h >> 16) & 1 else -1.0
        norms = np.linalg.norm(out, axis=1, keepdims=True)
        return np.divide(out, norms, out=np.zeros_like(out), where=norms > 0)


def embed(df: DataFrame, cols: Sequence[str], encoder: Callable[[Sequence[str]], np.ndarray],
          suffix: str = "_vector", batch_size: int = 128) -> DataFrame:
    """Encode text columns into unit vectors in Arrow batches; null text is empty."""
    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def encode(texts: pd.Series) -> pd.Series:
        vals = texts.fillna("").tolist()
        parts = [encoder(vals[i:i + batch_size]) for i in range(0, len(vals), batch_size)] or [np.zeros((0, 1))]
        mat = np.vstack(parts) if vals else np.zeros((0, 1))
        return pd.Series([row.astype(np.float32).tolist() for row in mat])

    out = df
    for c in cols:
        out = out.withColumn(f"{c}{suffix}", encode(F.col(c)))
    return out


def pca_coordinates(df: DataFrame, vec: str = "vector", k: int = 50, key: str = "doc_id") -> DataFrame:
    """Coordinates on the top ``min(k, dim)`` principal components of centred vectors."""
    d = df.where(F.col(vec).isNotNull() & (F.size(vec) > 0)).select(key, F.col(vec).cast("array<double>").alias("_v"))
    dim = len(d.select("_v").first()[0])
    mean = d.select(F.posexplode("_v").alias("i", "x")).groupBy("i").agg(F.avg("x").alias("m")).orderBy("i")
    mu = [r["m"] for r in mean.collect()]
    centred = d.select(key, F.zip_with("_v", F.array(*[F.lit(m) for m in mu]), lambda a, b: a - b).alias("_c"))
    feats = centred.select(key, array_to_vector("_c").alias("_f"))
    model = PCA(k=min(k, dim), inputCol="_f", outputCol="_p").fit(feats)
    return model.transform(feats).select(key, vector_to_array("_p").alias("coords"))


def mean_vectors(df: DataFrame, key: str, vec: str) -> DataFrame:
    """Element-wise mean vector per ``key`` over non-zero vectors."""
    v = usable(df, vec).select(key, F.posexplode(F.col(vec)).alias("i", "x"))
    per = v.groupBy(key, "i").agg(F.avg("x").alias("m"))
    return per.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("i", "m"))).alias("s")).select(
        key, F.transform("s", lambda s: s["m"]).alias("vector"))
