"""Transport indicators and dimensional modelling over trips and stock snapshots.

Facts are the raw ``trips`` (one row per planned trip) and
``stock_snapshots`` (one row per component and day).  Indicators are
conditional aggregates; dimensions are built with windows over small,
pre-reduced inputs, never over one whole line or component history at once
where that can be avoided.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import year_month

TRIP_COLUMNS = ("trip_id", "line", "line_name", "itinerary", "vehicle_id", "planned_departure", "operated",
                "departure_delay_min", "arrival_delay_min", "capacity", "min_passengers", "max_passengers",
                "avg_passengers")

# Time-of-day slots of a departure hour: [start, end) hours and their names.
DAY_SLOTS = ((0, 6, "night"), (6, 12, "morning"), (12, 18, "afternoon"), (18, 24, "evening"))


def distinct_trips(trips: DataFrame) -> DataFrame:
    """Trips with identical repeated rows removed."""
    return trips.select(*TRIP_COLUMNS).distinct()


def _share(cond: Column) -> Column:
    return F.avg(F.when(cond, 1.0).otherwise(0.0))


def on_time(col: str = "departure_delay_min", tolerance: float = 5.0) -> Column:
    return F.coalesce(F.col(col).between(-tolerance, tolerance), F.lit(False))


def severe(col: str = "arrival_delay_min", minutes: float = 15.0) -> Column:
    return F.coalesce(F.col(col) > minutes, F.lit(False))


def punctuality(trips: DataFrame, by: tuple[str, ...] = ("line", "month")) -> DataFrame:
    """On-time share (|departure delay| <= 5), severe share (arrival > 15),
    mean delays; operated trips only, null delays fail the share tests."""
    t = distinct_trips(trips).where(F.col("operated")).withColumn("month", year_month("planned_departure"))
    return t.groupBy(*by).agg(
        F.count(F.lit(1)).alias("trips"), _share(on_time()).alias("on_time_share"),
        _share(severe()).alias("severe_share"), F.avg("arrival_delay_min").alias("mean_arrival_delay"),
        F.avg("departure_delay_min").alias("mean_departure_delay"))


def service_quality(trips: DataFrame, by: tuple[str, ...] = ("line", "month"), crowded: float = 0.9) -> DataFrame:
    """Planned trips, operated share, occupancy, crowding and passenger variability."""
    t = distinct_trips(trips).withColumn("month", year_month("planned_departure"))
    counted = (F.col("operated") & F.col("avg_passengers").isNotNull() & F.col("max_passengers").isNotNull()
               & F.col("min_passengers").isNotNull())
    occ = F.when(counted, F.col("avg_passengers") / F.col("capacity"))
    crowd = F.when(counted, F.when(F.col("max_passengers") > F.lit(crowded) * F.col("capacity"), 1.0).otherwise(0.0))
    var = F.when(counted & (F.col("max_passengers") > 0),
                 (F.col("max_passengers") - F.col("min_passengers")) / F.col("max_passengers"))
    return t.groupBy(*by).agg(
        F.count(F.lit(1)).alias("planned"), _share(F.col("operated")).alias("operated_share"),
        F.avg(occ).alias("mean_occupancy"), F.avg(crowd).alias("crowded_share"), F.avg(var).alias("variability"))


def iso_week_start(ts: str) -> Column:
    """Monday of the ISO week of ``ts``."""
    return F.to_date(F.date_trunc("week", F.col(ts)))


def kpi_status(trips: DataFrame, goal: float = 0.85) -> DataFrame:
    """Weekly on-time share per line against a goal, the previous week and
    the same ISO week one year before."""
    t = distinct_trips(trips).where(F.col("operated")).withColumn("week_start", iso_week_start("planned_departure"))
    weekly = t.groupBy("line", "week_start").agg(_share(on_time()).alias("share"))
    weekly = weekly.select("line", "week_start", "share",
                           F.year(F.date_add("week_start", 3)).alias("iso_year"),
                           F.weekofyear("week_start").alias("iso_week"))
    prev_w = weekly.select("line", F.date_add("week_start", 7).alias("week_start"), F.col("share").alias("prev_week"))
    prev_y = weekly.select("line", (F.col("iso_year") + 1).alias("iso_year"), "iso_week",
                           F.col("share").alias("prev_year"))
    out = weekly.join(prev_w, ["line", "week_start"], "left").join(prev_y, ["line", "iso_year", "iso_week"], "left")
    return out.select("line", F.col("iso_year").cast("int"), F.col("iso_week").cast("int"), "share",
                      (F.col("share") >= goal).alias("meets_goal"), "prev_week", "prev_year")


def day_type(d: Column) -> Column:
    """``weekday``, ``saturday`` or ``sunday``."""
    dow = F.dayofweek(d)
    return F.when(dow == 1, "sunday").when(dow == 7, "saturday").otherwise("weekday")


def day_slot(ts: Column) -> Column:
    h = F.hour(ts)
    out = None
    for lo, hi, name in DAY_SLOTS:
        cond = (h >= lo) & (h < hi)
        out = F.when(cond, name) if out is None else out.when(cond, name)
    return out


def trip_dashboard(trips: DataFrame, worst_n: int = 5) -> DataFrame:
    """Monthly yes/no incident shares per time slot and day type, with the
    month's ``worst_n`` lines by on-time share (lowest first).

    Shares: punctual (operated, |departure delay| <= 5), severe delay
    (arrival > 15), operated, and saturated (maximum load above capacity).
    """
    t = distinct_trips(trips).withColumn("month", year_month("planned_departure"))
    slots = t.groupBy("month", day_slot(F.col("planned_departure")).alias("slot"),
                      day_type(F.to_date("planned_departure")).alias("day_type")).agg(
        F.count(F.lit(1)).alias("trips"),
        _share(F.col("operated") & on_time()).alias("punctual_share"),
        _share(F.col("operated") & severe()).alias("severe_share"),
        _share(F.col("operated")).alias("operated_share"),
        _share(F.coalesce(F.col("max_passengers") > F.col("capacity"), F.lit(False))).alias("saturated_share"))
    per_line = t.where(F.col("operated")).groupBy("month", "line").agg(_share(on_time()).alias("line_share"))
    w = Window.partitionBy("month").orderBy(F.asc("line_share"), F.asc("line"))
    worst = (per_line.withColumn("k", F.row_number().over(w)).where(F.col("k") <= worst_n)
             .groupBy("month").agg(F.array_sort(F.collect_list(F.struct("k", "line"))).alias("w"))
             .select("month", F.transform("w", lambda s: s["line"]).alias("worst_lines")))
    return slots.join(worst, "month", "left")


def _latest_on_or_before(snapshots: DataFrame, as_of: Column) -> DataFrame:
    s = snapshots.where(F.col("day") <= as_of)
    latest = s.groupBy("component").agg(F.max_by(F.struct(*[c for c in s.columns if c != "component"]),
                                                  F.col("day")).alias("s"))
    return latest.select("component", "s.*")


def inventory_kpis(snapshots: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Per workshop, from each component's latest snapshot on or before ``as_of``:
    stock value, class-A value share, class-A stock-outs, share of components
    without outflow in the last 365 days and mean 30-day outflow / stock."""
    s = snapshots.distinct()
    day = F.lit(as_of).cast("date") if as_of else F.lit(s.agg(F.max("day")).first()[0]).cast("date")
    latest = _latest_on_or_before(s, day)
    window = s.where((F.col("day") <= day) & (F.col("day") > F.date_sub(day, 365)))
    flows = window.groupBy(F.col("component").alias("c")).agg(
        F.sum("qty_out").alias("out_365"),
        F.sum(F.when(F.col("day") > F.date_sub(day, 30), F.col("qty_out")).otherwise(0)).alias("out_30"))
    j = latest.join(flows, latest["component"] == flows["c"], "left")
    value = F.col("stock") * F.col("unit_cost")
    is_a = F.coalesce(F.col("abc_class") == "A", F.lit(False))
    g = j.groupBy("workshop").agg(
        F.sum(value).alias("value"), F.sum(F.when(is_a, value).otherwise(0.0)).alias("a_value"),
        F.count_if(is_a & (F.col("stock") == 0)).alias("stockouts"),
        _share(F.coalesce(F.col("out_365"), F.lit(0)) == 0).alias("idle_share"),
        F.avg(F.when(F.col("stock") > 0, F.coalesce(F.col("out_30"), F.lit(0)) / F.col("stock"))).alias("mean_risk"))
    return g.select("workshop", "value", F.try_divide(F.col("a_value"), F.col("value")).alias("class_a_share"),
                    "stockouts", "idle_share", "mean_risk")


def line_versions(trips: DataFrame) -> DataFrame:
    """Type-2 line dimension: a version per run of identical (line_name, itinerary).

    Change points are found inside (line, day) blocks first, then between
    the last trip of a block and the first of the next, so the sort never
    needs a whole line's history in one task.
    """
    t = trips.select("trip_id", "line", "line_name", "itinerary", "planned_departure").distinct() \
        .withColumn("day", F.to_date("planned_departure"))
    attrs = F.struct("line_name", "itinerary")
    in_day = Window.partitionBy("line", "day").orderBy("planned_departure", "trip_id")
    t = t.withColumn("prev", F.lag(attrs).over(in_day))
    ends = t.groupBy("line", "day").agg(
        F.min_by(attrs, F.struct("planned_departure", "trip_id")).alias("first"),
        F.max_by(attrs, F.struct("planned_departure", "trip_id")).alias("last"))
    across = Window.partitionBy("line").orderBy("day")
    ends = ends.withColumn("prev_block", F.lag("last").over(across)).select("line", "day", "prev_block")
    t = t.join(ends, ["line", "day"]).withColumn("prev", F.coalesce("prev", "prev_block"))
    starts = t.where(F.col("prev").isNull() | (F.col("prev") != attrs)).select(
        "line", "line_name", "itinerary", F.col("planned_departure").alias("valid_from"), "trip_id")
    w = Window.partitionBy("line").orderBy("valid_from", "trip_id")
    v = starts.withColumn("version", F.row_number().over(w)).withColumn("valid_to", F.lead("valid_from").over(w))
    return v.select("line", F.col("version").cast("int"), "line_name", "itinerary",
                    F.col("valid_from").cast("timestamp"), F.col("valid_to").cast("timestamp"),
                    F.col("valid_to").isNull().alias("is_current"))


def join_valid(facts: DataFrame, versions: DataFrame, key: str = "line", ts: str = "planned_departure") -> DataFrame:
    """Facts joined to the dimension version valid at ``ts`` (from <= ts < to)."""
    v = versions.withColumnRenamed(key, "_k")
    t = F.col(ts).cast("timestamp")
    cond = (facts[key] == v["_k"]) & (v["valid_from"] <= t) & (v["valid_to"].isNull() | (t < v["valid_to"]))
    return facts.join(v, cond, "inner").drop("_k")


def trips_with_line_version(trips: DataFrame) -> DataFrame:
    """Each distinct trip with the version of its line valid at departure."""
    t = trips.select("trip_id", "line", "planned_departure").distinct()
    versions = line_versions(trips).select("line", "version", "valid_from", "valid_to")
    return join_valid(t, versions).select("trip_id", "line", "version",
                                          F.col("planned_departure").cast("timestamp"))


def component_history(snapshots: DataFrame) -> DataFrame:
    """ABC class changes per component: its first day and every day the class
    differs from the previous non-null one."""
    s = snapshots.where(F.col("abc_class").isNotNull()).select("component", "day", "abc_class").distinct()
    w = Window.partitionBy("component").orderBy("day")
    prev = F.lag("abc_class").over(w)
    return s.withColumn("prev", prev).where(F.col("prev").isNull() | (F.col("prev") != F.col("abc_class"))).select(
        "component", F.col("day").alias("changed_on"), "abc_class")


def component_current(snapshots: DataFrame, history: DataFrame) -> DataFrame:
    """Type-4 current table: latest class, workshop and supplier, and since when."""
    s = snapshots.where(F.col("abc_class").isNotNull())
    latest = s.groupBy("component").agg(
        F.max_by(F.struct("abc_class", "workshop", "supplier"), F.col("day")).alias("s"))
    since = history.groupBy("component").agg(F.max("changed_on").alias("since"))
    return latest.join(since, "component").select("component", "s.abc_class", "s.workshop", "s.supplier", "since")


def date_dimension(start: Column, end: Column, spark_df: DataFrame) -> DataFrame:
    """One row per calendar day in [start, end] with calendar attributes."""
    days = spark_df.select(F.explode(F.sequence(start, end, F.expr("INTERVAL 1 DAY"))).alias("date"))
    return days.select(
        F.date_format("date", "yyyyMMdd").cast("int").alias("date_key"), "date",
        F.year("date").alias("year"), F.month("date").alias("month"), F.dayofmonth("date").alias("day"),
        F.weekofyear("date").alias("iso_week"),
        (((F.dayofweek("date") + 5) % 7) + 1).alias("weekday"), day_type(F.col("date")).alias("day_type"))


def time_of_day(trips: DataFrame, slots: Sequence[tuple[int, int, str]] = DAY_SLOTS) -> DataFrame:
    """One row for each of the 1,440 minutes of the day, with its slot and the trips planned in it.

    ``slots`` cover the day: first hour, hour after the last, and name.
    """
    minute = F.hour("planned_departure") * 60 + F.minute("planned_departure")
    planned = trips.select("trip_id", minute.alias("m")).distinct().groupBy("m").agg(F.count(F.lit(1)).alias("n"))
    slot = F.coalesce(*[F.when(F.col("hour").between(first, end - 1), name) for first, end, name in slots])
    day = trips.sparkSession.range(24 * 60).select(F.col("id").cast("int").alias("m")).join(planned, "m", "left")
    return day.select(F.floor(F.col("m") / 60).cast("int").alias("hour"), (F.col("m") % 60).alias("minute"), F.coalesce("n", F.lit(0)).alias("planned_trips")).select(
        (F.col("hour") * 100 + F.col("minute")).alias("time_key"), "hour", "minute", slot.alias("time_slot"), "planned_trips")


def trip_dates(trips: DataFrame) -> DataFrame:
    """Date dimension spanning the planned departures."""
    span = trips.agg(F.to_date(F.min("planned_departure")).alias("lo"), F.to_date(F.max("planned_departure")).alias("hi"))
    return date_dimension(F.col("lo"), F.col("hi"), span)


def snowflake_trip_facts(trips: DataFrame) -> DataFrame:
    """Reporting fact: trips with their valid line version, date attributes and vehicle.

    The vehicle dimension holds each vehicle's largest stated capacity and
    its trip count; the date dimension covers the trip period.
    """
    t = distinct_trips(trips)
    versions = line_versions(trips).select("line", "version", "line_name", "itinerary", "valid_from", "valid_to")
    dated = join_valid(t.drop("line_name", "itinerary"), versions).drop("valid_from", "valid_to")
    dates = trip_dates(trips).select("date_key", "date", "day_type", "iso_week")
    vehicles = t.groupBy("vehicle_id").agg(F.max("capacity").alias("vehicle_capacity"),
                                           F.count(F.lit(1)).alias("vehicle_trips"))
    with_day = dated.join(dates, F.to_date("planned_departure") == F.col("date"), "inner")
    return with_day.join(vehicles, "vehicle_id", "left").select(
        "trip_id", "date_key", "day_type", "iso_week", "line", "version", "line_name", "itinerary", "vehicle_id",
        "vehicle_capacity", "vehicle_trips", F.col("planned_departure").cast("timestamp"), "operated",
        "departure_delay_min", "arrival_delay_min", "capacity", "min_passengers", "max_passengers", "avg_passengers")


def append_new_rows(df: DataFrame, path: str, key: tuple[str, ...]) -> DataFrame:
    """Append to the table at ``path`` the rows of ``df`` whose key it lacks; returns the full table.

    Running the same change set again adds nothing, so a history table can
    be appended to on every run.
    """
    spark = df.sparkSession
    from tessera.sources.files import _hadoop_fs

    fs, p = _hadoop_fs(spark, path)
    if fs.exists(p):
        existing = spark.read.parquet(path).select(*key)
        df = df.join(existing, list(key), "left_anti")
    df.write.mode("append").parquet(path)
    return spark.read.parquet(path)
