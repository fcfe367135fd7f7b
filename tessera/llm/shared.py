"""Helpers shared by the corpus operators: staging, text batches, components."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import work_path
from tessera.sources import materialize


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and return the written table.

    Lost executors then cost a re-read of files, not the whole lineage.
    """
    return materialize(df, work_path(df.sparkSession, name))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes | None]:
    """The UTF-8 bytes of a string column, null as None."""
    return column.cast(pa.large_binary()).to_pylist()


def row_key(*columns: Column) -> Column:
    """A 64-bit name of a row's identifying values; nulls count as a value."""
    return F.xxhash64(*[x for c in columns for x in (c.isNull(), c)])


def components(links: DataFrame, name: str = "components") -> DataFrame:
    """Smallest id reachable for every id that occurs in ``links`` (a, b: long).

    Each pass points every node at its neighbour of the lowest hashed order and
    replaces links by links between the nodes pointed at.  The hashed order
    keeps chains short, so the number of passes grows with the logarithm of
    the largest component.  Every pass is joins and aggregations over written
    tables.  Returns (id, component); self links keep an id with itself.
    """
    links = links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a is not null and b is not null")
    edges = staged(links.distinct(), name)
    members = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct().select("id", F.col("id").alias("root"))
    edges = edges.where("a <> b")
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        order = lambda c: F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("v"))
        towards = staged(both.groupBy("a").agg(F.least(order("a"), F.min(order("b")))["v"].alias("to"))
                         .select(F.col("a").alias("node"), "to"), name)
        members = staged(members.join(towards, members.root == towards.node, "left")
                         .select("id", F.coalesce("to", "root").alias("root")), name)
        edges = staged(edges.join(towards.select(F.col("node").alias("a"), F.col("to").alias("to_a")), "a")
                       .join(towards.select(F.col("node").alias("b"), F.col("to").alias("to_b")), "b")
                       .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
                       .where("a <> b").distinct(), name)
    least = members.groupBy("root").agg(F.min("id").alias("component"))
    return members.join(least, "root").select("id", "component")
