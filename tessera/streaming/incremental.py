"""Resumable file-stream loads into Parquet tables.

Both jobs read new files from a landing folder with a declared schema,
process each micro-batch with ``foreachBatch`` and record source progress
in a checkpoint, so a stopped job resumes where it left off.  Every batch
writes only its own ``batch=<id>`` folder with overwrite: a batch that is
delivered again after a failure replaces its earlier output instead of
adding to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.forum import answers_by_question
from tessera.operators.weather import RAW_FIELDS, clean_weather
from tessera.sources.files import _hadoop_fs

WEATHER_KEY = ("station", "date")
ANSWER_KEY = ("parent_id", "creation_date", "answer_id")

# Declared schema of raw weather batches: every field is text.
RAW_WEATHER_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in RAW_FIELDS])


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def _committed(spark: SparkSession, target: str, batch_id: int) -> DataFrame | None:
    """Rows written by earlier batches (this batch's own folder excluded)."""
    if not _exists(spark, target):
        return None
    fs, p = _hadoop_fs(spark, target)
    if not [s for s in fs.listStatus(p) if s.getPath().getName().startswith("batch=")]:
        return None
    return spark.read.parquet(target).where(F.col("batch") != batch_id)


def _run(stream_df: DataFrame, handler, checkpoint: str) -> None:
    query = (stream_df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def ingest_weather(spark: SparkSession, landing: str, target: str, checkpoint: str, fmt: str = "parquet",
                   files_per_batch: int = 1) -> None:
    """Append each new raw weather file, cleaned, to ``target`` exactly once.

    Station-days already in the target (repeated rows, re-sent files) are
    skipped, so the target keeps one row per (station, date); late rows
    simply land on their own date.
    """
    raw = (spark.readStream.schema(RAW_WEATHER_SCHEMA).format(fmt).option("maxFilesPerTrigger", files_per_batch)
           .load(landing))

    def handle(batch: DataFrame, batch_id: int) -> None:
        cleaned = clean_weather(batch).dropDuplicates(list(WEATHER_KEY))
        seen = _committed(batch.sparkSession, target, batch_id)
        if seen is not None:
            cleaned = cleaned.join(seen.select(*WEATHER_KEY), list(WEATHER_KEY), "left_anti")
        cleaned.write.mode("overwrite").parquet(f"{target.rstrip('/')}/batch={batch_id}")

    _run(raw, handle, checkpoint)


def read_weather_target(spark: SparkSession, target: str) -> DataFrame:
    """The loaded station-day table without the batch column."""
    return spark.read.parquet(target).drop("batch")


def maintain_answers_view(spark: SparkSession, landing: str, view: str, checkpoint: str,
                          schema: T.StructType, fmt: str = "parquet", files_per_batch: int = 1) -> None:
    """Upsert each new file of posts into a per-question answers view.

    A batch writes its answers (one row per key) to its own folder; the
    view's value for a key is the one written by the latest batch, which
    :func:`read_batches_view` resolves.  Writes cost the batch, not the view.
    """
    posts = spark.readStream.schema(schema).format(fmt).option("maxFilesPerTrigger", files_per_batch).load(landing)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = answers_by_question(batch)
        rows.write.mode("overwrite").parquet(f"{view.rstrip('/')}/batch={batch_id}")

    _run(posts, handle, checkpoint)


def read_batches_view(spark: SparkSession, view: str, key: Sequence[str] = ANSWER_KEY) -> DataFrame:
    """Current view: for each key, the row of the latest batch that wrote it."""
    rows = spark.read.parquet(view)
    values = [c for c in rows.columns if c not in key and c != "batch"]
    latest = rows.groupBy(*key).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return latest.select(*key, "_v.*")


def compact_view(spark: SparkSession, view: str, out: str, key: Sequence[str] = ANSWER_KEY) -> str:
    """Rewrite the resolved view as one plain table at a new path."""
    resolved = read_batches_view(spark, view, key)
    resolved.repartitionByRange(*[F.col(k) for k in key]).sortWithinPartitions(*key).write.parquet(out)
    return out
