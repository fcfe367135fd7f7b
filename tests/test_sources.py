"""Sources, sinks, layout rewrites and incremental loads: write, read back, compare."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tessera.operators.layout import write_clustered
from tessera.plans.layout import posts_layout_rewrite
from tessera.sources import write_csv
from tessera.sources.csv import POSTS_SCHEMA, read_forum_csv, write_posts_csv
from tessera.streaming import ingest_weather, read_weather_target

HEADER = ",".join(f.name for f in POSTS_SCHEMA.fields)


def test_csv_reader_drops_exactly_the_malformed_lines(spark, odd):
    folder = tempfile.mkdtemp(prefix="csv-") + "/posts"
    posts = spark.read.parquet(f"{odd}/posts.parquet").limit(50)
    write_posts_csv(posts, folder)
    # Made-up bad lines: short, non-numeric type id, too many fields; plus one good line with a quoted comma.
    good = ('900000009,,0,"a, ""quoted"" body",,0,,CC BY-SA 4.0,2020-01-01 00:00:00.000000,,'
            '2020-01-01 00:00:00.000000,,,,,5,,1,1,"<x>",,')
    lines = [HEADER, "900000001,,2",
             "900000002,,0,b,,0,,CC,2020-01-01 00:00:00.000000,,2020-01-01 00:00:00.000000,,,,,5,,x,1,,,",
             "900000003,,0,b,,0,,CC,2020-01-01 00:00:00.000000,,2020-01-01 00:00:00.000000,,,,,5,,1,1,,,,extra",
             good]
    with open(os.path.join(folder, "extra.csv"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    out = read_forum_csv(spark, folder)
    assert out.count() == 51
    row = out.where(F.col("Id") == 900000009).first()
    assert row["Body"] == 'a, "quoted" body' and row["Tags"] == "<x>" and row["Title"] is None


def test_single_file_csv_keeps_order(spark):
    path = tempfile.mkdtemp(prefix="one-") + "/out.csv"
    df = spark.range(100).select((F.col("id") * 7 % 100).alias("v")).orderBy("v")
    write_csv(df, path, single_file=True)
    with open(path) as fh:
        assert [int(x) for x in fh.read().split()[1:]] == list(range(100))


def test_layout_rewrite_keeps_every_row(spark, odd):
    out = posts_layout_rewrite(spark, odd, target_mb=1)
    src = spark.read.parquet(f"{odd}/posts.parquet")
    assert out.schema == src.schema
    assert out.exceptAll(src).count() == 0 and src.exceptAll(out).count() == 0


def test_clustered_table_has_one_row_per_key(spark):
    df = spark.createDataFrame([(1, 2, "a"), (1, 2, "a"), (1, None, "b"), (2, 1, "c")], "p long, c long, v string")
    path = tempfile.mkdtemp(prefix="cl-") + "/t"
    write_clustered(df, path, ["p"], ["c"], num_files=2)
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(1, 2, "a"), (2, 1, "c")]


def test_weather_ingest_resumes_without_duplicates(spark, odd):
    work = tempfile.mkdtemp(prefix="ing-")
    table = pq.read_table(f"{odd}/weather_raw.parquet")
    landing, target, ckpt = (os.path.join(work, d) for d in ("landing", "target", "ckpt"))
    os.makedirs(landing)
    step = -(-table.num_rows // 4)
    for i in range(2):
        pq.write_table(table.slice(i * step, step), os.path.join(landing, f"b{i}.parquet"))
    ingest_weather(spark, landing, target, ckpt)
    first = read_weather_target(spark, target).count()
    for i in range(2, 4):
        pq.write_table(table.slice(i * step, step), os.path.join(landing, f"b{i}.parquet"))
    pq.write_table(table.slice(0, step), os.path.join(landing, "b0-again.parquet"))
    ingest_weather(spark, landing, target, ckpt)
    out = read_weather_target(spark, target)
    keys = spark.read.parquet(f"{odd}/weather_raw.parquet").select("indicativo", "fecha").distinct().count()
    assert first < out.count() == keys
    assert out.select("station", "date").distinct().count() == keys
