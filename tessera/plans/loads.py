"""Ready-made loads of text files: a dump that mixes record kinds, and college features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import cut
from tessera.plans.common import output_dir
from tessera.sources import materialize, write_csv, write_parquet
from tessera.sources.csv import POSTS_SCHEMA, USERS_SCHEMA, RecordKind, read_feature_csv, split_records

DUMP_KINDS = {"P": RecordKind(POSTS_SCHEMA, ("Id", "PostTypeId")), "U": RecordKind(USERS_SCHEMA)}


def load_mixed_dump(spark: SparkSession, path: str) -> DataFrame:
    """Posts and users from files that mix their lines.

    Both tables are written with all their columns, bad lines with a reason
    beside them.  Returns a short row for each good line.
    """
    out = output_dir(spark, "mixed_dump")
    tables, bad = split_records(spark, path, DUMP_KINDS)
    write_parquet(bad, out + "/bad_lines")
    posts, users = materialize(tables["P"], out + "/posts"), materialize(tables["U"], out + "/users")
    return posts.select(F.lit("P").alias("kind"), F.col("Id").alias("id"), F.col("PostTypeId").alias("post_type_id"), F.col("OwnerUserId").alias("owner_user_id")).unionByName(
        users.select(F.lit("U").alias("kind"), F.col("Id").alias("id"), F.col("DisplayName").alias("display_name"), F.col("Reputation").alias("reputation")),
        allowMissingColumns=True)


def load_colleges(spark: SparkSession, path: str) -> DataFrame:
    """College features with a mark for elite ones: more than half of the new students from the top tenth of their class."""
    table = read_feature_csv(spark, path, "name").withColumn("elite", cut("top10perc", [0, 50, 100], ["No", "Yes"]))
    out = output_dir(spark, "colleges")
    table = materialize(table, out + "/table")
    write_csv(table.groupBy("elite").agg(F.count(F.lit(1)).alias("colleges")), out + "/report")
    return table
