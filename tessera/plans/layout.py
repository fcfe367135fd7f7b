"""Ready-made layout job: rewrite the posts table as few clustered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.layout import folder_bytes, rewrite_layout
from tessera.plans.common import POSTS, load, output_dir
from tessera.sources import table_path


def posts_layout_rewrite(spark: SparkSession, root: str, target_mb: int = 128) -> DataFrame:
    """Copy posts to a new folder as about size/target files, Z-ordered on (PostTypeId, OwnerUserId)."""
    size = folder_bytes(spark, table_path(root, POSTS))
    out = output_dir(spark, "posts_layout")
    rewrite_layout(load(spark, root, POSTS), out, ["PostTypeId", "OwnerUserId"], target_mb, size)
    return spark.read.parquet(out)
