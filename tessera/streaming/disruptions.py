"""A log of disruptions per transport line, kept current while trips arrive.

A disruption is a run of consecutive trips of a line that were not operated or
came in severely late.  A late-arriving trip can split, join or extend runs, so
the log is kept in pieces: the runs of one line within one month.  A batch works
out anew only the pieces it has trips for; runs that go on over the end of a
month are put together when the log is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.bi import severe
from tessera.streaming.incremental import _run

_FACTS = ("trip_id", "line", "planned_departure", "operated", "arrival_delay_min")

_RUN = ("first_trip_id", "started_at", "ended_at", "trips", "not_operated", "worst_delay")


def _month() -> Column:
    return F.trunc(F.col("planned_departure").cast("date"), "month")


def monthly_runs(trips: DataFrame) -> DataFrame:
    """Per line and month with trips, its runs of disrupted trips: ``(line, month, runs)``.

    ``opens`` and ``closes`` tell whether a run holds the month's first and last
    trip.  Months without disruptions have an empty list: they end a run.
    """
    order = Window.partitionBy("line", "month").orderBy("planned_departure", "trip_id")
    disrupted = ~F.col("operated") | severe()
    seen = trips.dropDuplicates(["trip_id"]).select(*_FACTS, _month().alias("month"), disrupted.alias("disrupted"))
    placed = seen.select("*", F.lag("trip_id").over(order).isNull().alias("opens"), F.lead("trip_id").over(order).isNull().alias("closes"),
                         F.count_if(~F.col("disrupted")).over(order).alias("run"))
    # Disrupted trips with the same number of undisturbed ones before them follow each other.
    runs = placed.groupBy("line", "month", "run").agg(
        F.min_by(F.when(F.col("disrupted"), F.col("trip_id")), F.when(F.col("disrupted"), F.struct("planned_departure", "trip_id"))).alias("first_trip_id"),
        F.min(F.when(F.col("disrupted"), F.col("planned_departure"))).alias("started_at"),
        F.max(F.when(F.col("disrupted"), F.col("planned_departure"))).alias("ended_at"),
        F.count_if("disrupted").alias("trips"), F.count_if(~F.col("operated")).alias("not_operated"),
        F.max(F.when(F.col("disrupted") & F.col("operated"), F.col("arrival_delay_min"))).alias("worst_delay"),
        F.bool_or(F.col("disrupted") & F.col("opens")).alias("opens"), F.bool_or(F.col("disrupted") & F.col("closes")).alias("closes"))
    # One line's disruptions within one month: a list bounded by the timetable.
    return runs.groupBy("line", "month").agg(
        F.collect_list(F.when(F.col("trips") > 0, F.struct(*_RUN, "opens", "closes"))).alias("runs"))


def join_months(pieces: DataFrame) -> DataFrame:
    """One row per run, from the runs of each month; those that meet at the end of a month become one."""
    before = F.lag("month").over(Window.partitionBy("line").orderBy("month"))
    runs = pieces.select("line", "month", before.alias("month_before"), "runs").select("line", "month", "month_before", F.inline("runs"))
    # Only runs at the ends of a month can go on, at most two a month; the others stay apart by month.
    runs = runs.withColumn("inner_month", F.when(~F.col("opens") & ~F.col("closes"), F.col("month")))
    order = Window.partitionBy("line", "inner_month").orderBy("started_at", "first_trip_id")
    goes_on = F.col("opens") & F.lag("closes", 1, False).over(order) & (F.lag("month").over(order) == F.col("month_before"))
    runs = runs.withColumn("goes_on", F.coalesce(goes_on, F.lit(False)))
    runs = runs.withColumn("run", F.count_if(~F.col("goes_on")).over(order))
    return runs.groupBy("line", "inner_month", "run").agg(
        F.min_by("first_trip_id", "month").alias("first_trip_id"), F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"), F.sum("trips").alias("trips"), F.sum("not_operated").alias("not_operated"),
        F.max("worst_delay").alias("worst_delay")).select("line", *_RUN)


def maintain_disruptions(spark: SparkSession, landing: str, log: str, checkpoint: str, schema: T.StructType,
                         fmt: str = "parquet", files_per_batch: int = 1) -> None:
    """Take each new file of trips into the log at ``log``; a stopped job resumes where it left off.

    Every batch writes only folders of its own, so one that runs again replaces
    what it wrote.  Trips sent twice count once.
    """
    trips_path, runs_path = f"{log.rstrip('/')}/trips", f"{log.rstrip('/')}/runs"
    trips = spark.readStream.schema(schema).format(fmt).option("maxFilesPerTrigger", files_per_batch).load(landing)
    facts = trips.select(*_FACTS, _month().alias("month"))
    stored = facts.schema.add("batch", T.LongType())

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        own = f"{trips_path}/batch={batch_id}"
        batch.repartition("month").write.mode("overwrite").partitionBy("month").parquet(own)
        touched = session.read.schema(facts.schema).parquet(own).select("line", "month").distinct()
        # A list of calendar months, so that only their folders are read.
        months = [r["month"] for r in touched.select("month").distinct().collect()]
        known = session.read.schema(stored).parquet(trips_path).where(F.col("month").isin(months))
        pieces = monthly_runs(known.join(touched, ["line", "month"], "left_semi"))
        pieces.write.mode("overwrite").parquet(f"{runs_path}/batch={batch_id}")

    _run(facts, handle, checkpoint)


def read_disruptions(spark: SparkSession, log: str) -> DataFrame:
    """The current log: ``(line, first_trip_id, started_at, ended_at, trips, not_operated, worst_delay)``."""
    pieces = spark.read.parquet(f"{log.rstrip('/')}/runs")
    return join_months(pieces.groupBy("line", "month").agg(F.max_by("runs", "batch").alias("runs")))
