"""Batches merged into stored tables that are kept in ranges of their key.

A stored table has one folder for each range of an integer key.  A merge reads
the ranges that the batch touches and replaces only those; all other files stay
as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.relational import upsert
from tessera.sources import staged

# Ids kept in one folder: for posts, a file of about 150 MB.
RANGE_WIDTH = 100_000

_RANGE = "key_range"


def _range(key: str, width: int) -> Column:
    return F.floor(F.col(key) / width).cast("long")


def latest_change(batch: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Per key, the row with the largest ``order`` values, compared one after another."""
    others = [c for c in batch.columns if c != key]
    # An aggregate, not a window: each task keeps one row per key, however often a key changed.
    last = batch.groupBy(key).agg(F.max_by(F.struct(*others), F.struct(*order)).alias("_last"))
    return last.select(key, "_last.*")


def store_in_ranges(df: DataFrame, path: str, key: str, width: int = RANGE_WIDTH) -> str:
    """Write ``df`` at ``path`` with one folder for each ``width`` values of ``key``."""
    placed = df.withColumn(_RANGE, _range(key, width))
    placed.repartition(_RANGE).write.mode("errorifexists").partitionBy(_RANGE).parquet(path)
    return path


def merge_into_ranges(spark: SparkSession, path: str, changes: DataFrame, key: str, width: int = RANGE_WIDTH) -> DataFrame:
    """Insert the keys of ``changes`` that the table lacks and update the others.

    ``changes`` has one row per key; columns it lacks keep their stored values.
    The merged ranges are written aside first, so a merge that fails before its
    last step leaves the table as it was, and merging again gives the same table.
    """
    stored = spark.read.parquet(path)
    changes = staged(changes.withColumn(_RANGE, _range(key, width)), "changes")
    touched = stored.join(changes.select(_RANGE).distinct(), _RANGE, "left_semi")
    merged = staged(upsert(touched.drop(_RANGE), changes.drop(_RANGE), [key]), "merged_ranges")
    placed = merged.select(*[F.col(c).cast(t) for c, t in stored.drop(_RANGE).dtypes]).withColumn(_RANGE, _range(key, width))
    (placed.repartition(_RANGE).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(_RANGE).parquet(path))
    return spark.read.parquet(path).drop(_RANGE)
