"""Daily station weather: typed cleaning and joins with forum activity.

Raw weather arrives as strings (decimal commas, ``Ip`` for trace rain,
``Varias`` for several hours).  ``clean_weather`` turns every field into a
typed value in one projection; the station-day table is small (one row per
station and day), so joins against posts broadcast it after a size check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import combine_day_hour, hours_between, parse_decimal_comma, parse_tags
from tessera.operators.forum import ANSWER, QUESTION, distinct_rows

# Numeric fields of a station-day record, in record order.
NUMERIC_FIELDS = ("altitud", "tmed", "prec", "tmin", "tmax", "dir", "velmedia", "racha", "sol",
                  "presmax", "presmin", "hrmedia", "hrmax", "hrmin")

# Time-of-day fields of a station-day record, in record order.
HOUR_FIELDS = ("horatmin", "horatmax", "horaracha", "horapresmax", "horapresmin", "horahrmax", "horahrmin")

RAW_FIELDS = ("fecha", "indicativo", "nombre", "provincia") + NUMERIC_FIELDS + HOUR_FIELDS


def clean_weather(raw: DataFrame) -> DataFrame:
    """One typed row per (station, date); identical repeated rows once."""
    day = F.try_to_date(F.trim(F.col("fecha")), "yyyy-MM-dd")
    cols = [F.col("indicativo").alias("station"), day.alias("date"), F.lower(F.col("nombre")).alias("name")]
    cols += [parse_decimal_comma(f).alias(f) for f in NUMERIC_FIELDS]
    cols += [combine_day_hour(day, F.col(h)).alias(h) for h in HOUR_FIELDS]
    return raw.select(*RAW_FIELDS).distinct().select(*cols)


def station_daily_mean(weather: DataFrame) -> DataFrame:
    """Per date: reporting stations and the mean of tmed, prec, tmin, tmax."""
    return weather.groupBy("date").agg(
        F.count(F.lit(1)).alias("stations"), F.avg("tmed").alias("tmed"), F.avg("prec").alias("prec"),
        F.avg("tmin").alias("tmin"), F.avg("tmax").alias("tmax"))


def first_station(raw: DataFrame) -> str:
    """The smallest station code present (the default single station)."""
    return raw.agg(F.min("indicativo")).first()[0]


def station_days(weather: DataFrame, station: str) -> DataFrame:
    """The cleaned rows of one station, keyed by ``day``."""
    return weather.where(F.col("station") == station).withColumnRenamed("date", "day")


def join_on_day(posts: DataFrame, days: DataFrame, ts: str = "CreationDate") -> DataFrame:
    """Inner join rows with the station-day row of their UTC calendar day."""
    small = days
    return posts.join(small, F.to_date(F.col(ts)) == small["day"], "inner")


def posts_by_rain(posts: DataFrame, weather: DataFrame, station: str, mm: float = 20.0) -> DataFrame:
    """Posts on days with more than ``mm`` of rain against the other days."""
    p = distinct_rows(posts, "Id", "CreationDate")
    days = station_days(weather, station).select("day", "prec")
    joined = join_on_day(p, days)
    return joined.groupBy((F.coalesce(F.col("prec"), F.lit(0.0)) > mm).alias("rainy")).agg(
        F.count(F.lit(1)).alias("posts"))


def score_by_temperature(posts: DataFrame, weather: DataFrame, station: str, width: float = 5.0) -> DataFrame:
    """Mean answer score and count per ``width``-degree band of the day's mean temperature."""
    a = distinct_rows(posts.where(F.col("PostTypeId") == ANSWER), "Id", "CreationDate", "Score")
    days = station_days(weather, station).where(F.col("tmed").isNotNull()).select("day", "tmed")
    joined = join_on_day(a, days)
    band = (F.floor(F.col("tmed") / F.lit(width)) * F.lit(width)).cast("double")
    return joined.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("answers"), F.avg("Score").alias("mean_score"))


def tag_weather_summary(posts: DataFrame, weather: DataFrame, station: str, mm: float = 20.0,
                        hot: float = 25.0, working_days_only: bool = True,
                        yearly_holidays: Sequence[str] = ()) -> DataFrame:
    """Question volume, mean score and mean hours to first answer per tag and weather class.

    Questions are dated by their UTC day and joined to the station's row of
    that day.  Classes: ``rainy`` when rain (null as 0) exceeds ``mm``,
    otherwise ``hot`` when the mean temperature reaches ``hot``, otherwise
    ``mild``; days without a temperature and no rain are ``unknown``.  With
    ``working_days_only`` only Monday-Friday questions outside the given
    yearly holidays count.
    """
    q = distinct_rows(posts.where(F.col("PostTypeId") == QUESTION), "Id", "CreationDate", "Score", "Tags")
    if working_days_only:
        day = F.to_date("CreationDate")
        keep = F.dayofweek(day).between(2, 6)
        if yearly_holidays:
            keep = keep & ~F.date_format(day, "MM-dd").isin(list(yearly_holidays))
        q = q.where(keep)
    a = distinct_rows(posts.where((F.col("PostTypeId") == ANSWER) & F.col("ParentId").isNotNull()),
                      "Id", "ParentId", "CreationDate")
    first = a.groupBy(F.col("ParentId").alias("fid")).agg(F.min("CreationDate").alias("first_at"))
    days = station_days(weather, station).select("day", "prec", "tmed")
    joined = join_on_day(q, days).join(first, F.col("Id") == F.col("fid"), "left")
    prec = F.coalesce(F.col("prec"), F.lit(0.0))
    klass = (F.when(prec > mm, "rainy").when(F.col("tmed") >= hot, "hot")
             .when(F.col("tmed").isNotNull(), "mild").otherwise("unknown"))
    tagged = joined.select(F.explode(F.array_distinct(parse_tags("Tags"))).alias("tag"), klass.alias("weather_class"),
                           "Score", hours_between("first_at", "CreationDate").alias("hours"))
    return tagged.groupBy("tag", "weather_class").agg(
        F.count(F.lit(1)).alias("questions"), F.avg("Score").alias("mean_score"),
        F.avg("hours").alias("mean_first_answer_hours"))
