"""Near-duplicate embeddings by quantised random projections.

Vectors are scaled to length one, where cosine similarity fixes the Euclidean
distance.  In each of ``tables`` tables a vector is projected on ``width``
Gaussian directions, shifted and rounded to steps of ``step``; close vectors
mostly land in the same cell.  All vectors of a cell and label are compared in
double precision, in blocks of bounded size, and a pair is counted in the
first table where it meets, so no list of pairs is ever made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.hashing import mix, span_names
from tessera.llm.shared import components, staged
from tessera.sources import read_table

_U = np.uint64

#: Vectors of a cell that one task compares with as many others at a time.
BLOCK = 256


def unit(vectors: list[np.ndarray | None]) -> np.ndarray:
    """Rows of length one, in double precision; unusable vectors become zeros."""
    rows = np.array(vectors, np.float64)
    with np.errstate(all="ignore"):
        top = np.abs(rows).max(axis=1, keepdims=True)
        rows = rows / top
        rows = rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))
    return np.where(np.isfinite(rows).all(axis=1, keepdims=True), rows, 0.0)


def cells(rows: np.ndarray, tables: int, width: int, step: float) -> np.ndarray:
    """Name of each row's cell in every table."""
    draw = np.random.default_rng([rows.shape[1], tables, width])
    lines, shift = draw.standard_normal((rows.shape[1], tables * width)), draw.uniform(0, step, tables * width)
    places = np.floor((rows @ lines + shift) / step).astype(np.int64).view(_U).reshape(-1)
    at = np.arange(len(rows) * tables) * width
    return (span_names(mix(places, 23), at, at + width, 7) + np.tile(np.arange(tables, dtype=_U), len(rows)) * _U(0x9E3779B97F4A7C15)).reshape(len(rows), tables)


def _locate(tables: int, width: int, step: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(1).to_pylist()
            sizes = np.array([len(v) if v and None not in v else 0 for v in vectors])
            for size in np.unique(sizes[sizes > 0]):
                of = np.flatnonzero(sizes == size)
                rows = unit([vectors[i] for i in of])
                of, rows = of[rows.any(axis=1)], rows[rows.any(axis=1)]
                named = cells(rows, tables, width, step)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(of)), batch.column(2).take(pa.array(of)),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(of) + 1) * tables, pa.int32()), pa.array(named.reshape(-1).view(np.int64)))],
                    names=["node", "label", "cells"])

    return run


def _compare(least: float, tables: int, width: int, step: float):
    """Links between the blocks of one group: their weight for each vector, and
    for each a partner that leads towards the smallest of its group."""

    def run(group: pa.Table) -> pa.Table:
        node, block = group.column("node").to_numpy(), group.column("block").to_numpy()
        weight, table = group.column("weight").to_numpy(), group.column("table").to_numpy()[0]
        rows = unit(group.column("embedding").to_pylist())
        linked = rows @ rows.T >= least
        np.fill_diagonal(linked, False)
        if group.column("low")[0] != group.column("high")[0]:
            linked &= block[:, None] != block[None, :]
        pair = np.argwhere(linked)
        named = cells(rows, tables, width, step)
        new = ~(named[pair[:, 0], :table] == named[pair[:, 1], :table]).any(axis=1)
        count = np.bincount(pair[new, 0], weights=weight[pair[new, 1]], minlength=len(node)).astype(np.int64)
        to, before = np.arange(len(node)), None
        while before is None or (to != before).any():
            before = to
            to = np.minimum(to, np.where(linked, to[None, :], len(node)).min(axis=1))
        keep = np.flatnonzero(linked.any(axis=1))
        return pa.table({"node": node[keep], "links": count[keep], "to": node[to[keep]]})

    return run


def near_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label", least: float = 0.98,
                 tables: int = 60, width: int = 12, step: float = 1.2) -> DataFrame:
    """Links between vectors of one label with a cosine of at least ``least``.

    Returns a row for each row of ``vectors``: its id, ``n_links`` (other rows
    linked directly), ``component_id`` (smallest id that links reach, its own
    included) and ``kept`` (whether that is its own id).  Rows with a null
    label, and vectors that are null, zero or hold null or non-finite
    components, link with nothing; vectors of different length do not link.
    Repeated rows are linked copies.  With the defaults a pair at the
    threshold is missed with a probability of about one in 70,000; for much
    lower thresholds raise ``step``.
    """
    node = F.xxhash64(F.col("label"), F.col("embedding"))
    given = vectors.select(vectors[vec_id].alias("id"), vectors[embedding].alias("embedding"), vectors[label].alias("label"))
    usable = given.where("label is not null and embedding is not null").withColumn("node", node)
    same = staged(usable.groupBy("node", "label", "embedding").agg(F.count("*").alias("weight"), F.min("id").alias("least_id")), "vectors")
    located = same.select("node", "embedding", "label").mapInArrow(
        _locate(tables, width, step), f"node long, label {dict(given.dtypes)['label']}, cells array<long>")
    located = staged(located.select("node", F.posexplode("cells").alias("table", "cell"), "label").select(
        "node", "table", F.xxhash64("label", "cell", "table").alias("cell")), "cells")
    crowded = located.groupBy("cell").count().where("count > 1").select("cell", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    met = (located.join(crowded, "cell").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .select("cell", "table", "node", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
           .join(same.select("node", "embedding", "weight"), "node"))
    found = staged(met.groupBy("cell", "low", "high").applyInArrow(_compare(least, tables, width, step), "node long, links long, to long"), "links")
    usable_nodes = located.select("node").distinct().withColumn("usable", F.lit(True))
    groups = components(found.select(F.col("node").alias("a"), F.col("to").alias("b")).distinct())
    nodes = (same.select("node", "weight", "least_id").join(usable_nodes, "node")
             .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
             .join(groups.withColumnRenamed("id", "node"), "node", "left")
             .select("node", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links"), "least_id", F.coalesce("component", "node").alias("component")))
    nodes = staged(nodes, "nodes")
    smallest = nodes.groupBy("component").agg(F.min("least_id").alias("smallest"))
    rows = given.select("id", F.when(F.col("label").isNotNull() & F.col("embedding").isNotNull(), node).alias("node"))
    return (rows.join(nodes.join(smallest, "component"), "node", "left")
            .withColumn("component_id", F.coalesce("smallest", "id"))
            .select(F.col("id").alias(vec_id), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), "component_id",
                    F.col("id").eqNullSafe(F.col("component_id")).alias("kept")))


def near_vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate embeddings of each label and the vector that stands for them."""
    return near_vectors(read_table(spark, root, "embeddings"))
