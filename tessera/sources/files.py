"""Sinks: Parquet, CSV and JSON lines, optionally as one named file.

Single-file output is opt-in: it funnels the result through one task, so it
is meant for reports, not for large intermediate tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import work_path


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return fs.exists(hpath)


def move_path(spark: SparkSession, path: str, target: str) -> bool:
    """Rename ``path`` to ``target`` unless that exists; returns whether it was moved."""
    fs, hpath = _hadoop_fs(spark, target)
    fs.mkdirs(hpath.getParent())
    return not fs.exists(hpath) and fs.rename(_hadoop_fs(spark, path)[1], hpath)


def files_version(spark: SparkSession, path: str) -> str:
    """A text that changes when files of the table at ``path`` are added, removed or rewritten."""
    found = []
    for file in spark.read.parquet(path).inputFiles():
        fs, hpath = _hadoop_fs(spark, file)
        status = fs.getFileStatus(hpath)
        found.append(f"{file}:{status.getLen()}:{status.getModificationTime()}")
    return "\n".join(sorted(found))


def write_parquet(df: DataFrame, path: str, compression: str = "snappy",
                  partition_by: list[str] | None = None,
                  mode: str = "errorifexists") -> str:
    """Write ``df`` as Parquet; refuses to replace an existing folder by default."""
    writer = df.write.mode(mode).option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def materialize(df: DataFrame, path: str, view: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage and return the re-read table.

    The returned DataFrame starts a fresh lineage at the written files, so
    later jobs and failed tasks never recompute the upstream plan.  With
    ``view`` the table is also exposed to SQL.
    """
    write_parquet(df, path)
    out = df.sparkSession.read.parquet(path)
    if view:
        out.createOrReplaceTempView(view)
    return out


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work area and return the re-read table."""
    return materialize(df, work_path(df.sparkSession, name))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Rows spread evenly over all cores, by ``keys`` if there are any.

    Learners pass over their rows many times; a table of few megabytes would
    otherwise stay in one partition and keep one core busy.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def write_csv(df: DataFrame, path: str, sep: str = ",", header: bool = True,
              single_file: bool = False) -> str:
    """Write delimited text as it is; ``single_file`` yields exactly one file at ``path``."""
    options = {"header": str(header).lower(), "sep": sep,
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    if single_file:
        return write_single_file(df, path, "csv", options)
    df.write.mode("errorifexists").options(**options).csv(path)
    return path


def write_json_lines(df: DataFrame, path: str, partition_by: list[str] | None = None,
                     single_file: bool = False, options: dict[str, str] | None = None) -> str:
    """Write JSON lines, one object per row."""
    if single_file:
        return write_single_file(df, path, "json", options or {})
    writer = df.write.mode("errorifexists").options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)
    return path


def write_single_file(df: DataFrame, path: str, fmt: str, options: dict[str, str]) -> str:
    """Write ``df`` as one file named ``path`` keeping its row order.

    The rows are written by one task into a staging folder next to ``path``;
    the part file is then renamed through the Hadoop file system, so this
    works on any shared file system, not only the driver's disk.
    """
    spark = df.sparkSession
    staging = path.rstrip("/") + ".staging"
    writer = df.coalesce(1).write.mode("errorifexists")
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.format(fmt).save(staging)
    fs, staging_path = _hadoop_fs(spark, staging)
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    parts = [s.getPath() for s in fs.listStatus(staging_path)
             if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    if not fs.rename(parts[0], target):
        raise RuntimeError(f"could not move {parts[0]} to {path}")
    # The staging folder was created above by this call, so removing it is safe.
    fs.delete(staging_path, True)
    return path
