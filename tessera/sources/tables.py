"""Scan Parquet tables kept one per name in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` below ``root`` (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read a Parquet file or multi-file directory.

    Selecting ``columns`` here keeps the projection next to the scan so only
    those columns are decoded (``ReadSchema`` in the plan).
    """
    df = spark.read.parquet(table_path(root, name))
    if columns:
        df = df.select(*columns)
    return df
