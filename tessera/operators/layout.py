"""Physical layout of written tables: clustered query tables, compaction, Z-order.

These jobs never modify their input: each writes a new folder, and a caller
switches readers to it.  Files keep contiguous key ranges so Parquet
row-group statistics let later scans skip most of the data for a lookup.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.files import _hadoop_fs


def write_clustered(df: DataFrame, path: str, partition_key: Sequence[str], clustering: Sequence[str],
                    num_files: int | None = None) -> str:
    """Write a query table: one row per full key, files ordered by key.

    Rows with a null key part are dropped.  Range partitioning runs over the
    whole key (partition key then clustering columns), so one very large
    partition key still splits over several files while keeping order.
    """
    keys = list(partition_key) + list(clustering)
    clean = df.dropna(subset=keys).dropDuplicates(keys)
    n = num_files or df.sparkSession.sparkContext.defaultParallelism
    laid = clean.repartitionByRange(n, *[F.col(k) for k in keys]).sortWithinPartitions(*keys)
    laid.write.mode("errorifexists").parquet(path)
    return path


def file_ranges(df: DataFrame, key: str) -> DataFrame:
    """Smallest and largest ``key`` in each file of a table just read: ``(file, low, high)``."""
    return df.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.min(key).alias("low"), F.max(key).alias("high"))


def read_key(spark: SparkSession, path: str, ranges: DataFrame, key: str, value) -> DataFrame:
    """Rows of a clustered table with ``key`` equal to ``value``, in stored order.

    Only files whose range holds the value are opened; inside them the row
    groups' statistics skip the rest.
    """
    files = [r.file for r in ranges.where(F.lit(value).between(F.col("low"), F.col("high"))).select("file").collect()]
    stored = spark.read.schema(spark.read.parquet(path).schema).parquet(*files) if files else spark.read.parquet(path).limit(0)
    return stored.where(F.col(key) == value)


def files_for(size: int, target_mb: int = 128) -> int:
    """Number of files of about ``target_mb`` for ``size`` bytes."""
    return max(1, round(size / (target_mb * 1024 * 1024)))


def folder_bytes(spark, path: str) -> int:
    """Total size in bytes of the files below ``path``."""
    fs, p = _hadoop_fs(spark, path)
    return int(fs.getContentSummary(p).getLength())


def _scaled_bits(c: Column, lo: Column, hi: Column, bits: int) -> Column:
    span = F.greatest(hi - lo, F.lit(1e-12))
    top = (1 << bits) - 1
    scaled = F.floor((c.cast("double") - lo) / span * top)
    return F.least(F.greatest(F.coalesce(scaled, F.lit(0)), F.lit(0)), F.lit(top)).cast("long")


def z_value(df: DataFrame, cols: Sequence[str], bits: int = 16) -> Column:
    """Morton code interleaving ``bits`` bits of each column scaled to its range.

    The column ranges come from one aggregate row; nulls sort first.
    """
    stats = df.agg(*[F.min(c).cast("double").alias(f"lo_{i}") for i, c in enumerate(cols)],
                   *[F.max(c).cast("double").alias(f"hi_{i}") for i, c in enumerate(cols)]).first()
    scaled = [_scaled_bits(F.col(c), F.lit(stats[f"lo_{i}"] or 0.0), F.lit(stats[f"hi_{i}"] or 0.0), bits)
              for i, c in enumerate(cols)]
    z = F.lit(0).cast("long")
    k = len(cols)
    for bit in range(bits):
        for i, s in enumerate(scaled):
            b = F.shiftright(s, bit).bitwiseAND(F.lit(1))
            z = z.bitwiseOR(F.shiftleft(b, bit * k + i))
    return z


def rewrite_layout(df: DataFrame, path: str, cluster_by: Sequence[str] = (), target_mb: int = 128,
                   input_bytes: int | None = None, bits: int = 16) -> str:
    """Rewrite ``df`` as about ``input_bytes / target_mb`` files at ``path``.

    With ``cluster_by`` rows are range-partitioned and sorted on the
    Z-order value of those columns, so each file covers a compact box of
    their values.  Rows are kept exactly, repeated rows included.
    """
    n = files_for(input_bytes or 0, target_mb)
    if cluster_by:
        laid = df.withColumn("_z", z_value(df, cluster_by, bits))
        laid = laid.repartitionByRange(n, "_z", *cluster_by).sortWithinPartitions("_z", *cluster_by).drop("_z")
    else:
        laid = df.repartition(n)
    laid.write.mode("errorifexists").parquet(path)
    return path
