"""Helpers shared by the ready-made jobs: loading tables and output folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import work_path
from tessera.sources import read_table, staged

__all__ = ["COMMENTS", "POSTS", "USERS", "VOTES", "load", "output_dir", "staged"]

POSTS = "posts"
USERS = "users"
COMMENTS = "comments"
VOTES = "votes"


def load(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """Read table ``name`` below ``root``, keeping only ``columns`` if given."""
    return read_table(spark, root, name, list(columns) or None)


def output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder in the shared work area for one job's written output."""
    return work_path(spark, job)
