"""Block-wise ranks with tiny blocks must equal Spark's single-window ranks."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators.ranking import cumulative_before, numeric_block, prefix_block, row_numbers, value_ranks


def test_row_numbers_across_many_blocks_match_window(spark):
    # Made-up groups: one hot group with most rows, several small ones, repeated order values.
    df = spark.range(0, 3000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise((F.col("id") % 5).cast("string")).alias("g"),
        (F.col("id") * 7919 % 13).alias("score"), F.col("id").alias("uid"))
    got = row_numbers(df, ["g"], [("score", False)], "uid", block=numeric_block("uid", width=16), out="rn")
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy(F.desc("score"), "uid")))
    assert got.select("g", "uid", "rn").exceptAll(want.select("g", "uid", "rn")).count() == 0
    assert got.count() == df.count()


def test_global_row_numbers_with_string_blocks(spark):
    df = spark.range(0, 2000).select(F.md5(F.col("id").cast("string")).alias("h"))
    got = row_numbers(df, [], [], "h", block=prefix_block("h", 1), out="rn")
    want = df.withColumn("rn", F.row_number().over(Window.orderBy("h")))
    assert got.exceptAll(want).count() == 0


def test_value_ranks_with_few_buckets_match_rank(spark):
    df = spark.range(0, 1500).select(F.col("id").alias("k"), ((F.col("id") * 37 % 101) - 50.5).alias("v"))
    got = value_ranks(df, "v", out="r", buckets=4)
    want = df.withColumn("r", F.rank().over(Window.orderBy("v")).cast("bigint"))
    assert got.select("k", "r").exceptAll(want.select("k", "r")).count() == 0
    desc = value_ranks(df, "v", out="r", ascending=False, buckets=3)
    want_desc = df.withColumn("r", F.rank().over(Window.orderBy(F.desc("v"))).cast("bigint"))
    assert desc.select("k", "r").exceptAll(want_desc.select("k", "r")).count() == 0


def test_cumulative_before_sums_smaller_values(spark):
    per = spark.createDataFrame([(float(v), v % 3) for v in range(200)], "s double, neg long")
    got = {r["s"]: r["neg_before"] for r in cumulative_before(per, "s", ["neg"], buckets=5).collect()}
    running = 0
    for v in range(200):
        assert got[float(v)] == running
        running += v % 3
