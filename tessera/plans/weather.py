"""Ready-made weather jobs over ``weather_raw`` and the forum ``posts``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import weather as wo
from tessera.plans.common import POSTS, load

# Fixed-date national holidays in Spain (month-day), recurring every year.
SPANISH_FIXED_HOLIDAYS = ("01-01", "01-06", "05-01", "08-15", "10-12", "11-01", "12-06", "12-08", "12-25")

WEATHER_RAW = "weather_raw"

_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_HOUR = r"^([0-9]{1,2})(:([0-9]{2}))?$"


def _number_sql(f: str) -> str:
    text = f"replace(trim({f}), ',', '.')"
    return f"CASE WHEN regexp_matches({text}, '{_NUMBER}') THEN TRY_CAST({text} AS DOUBLE) END AS {f}"


def _hour_sql(f: str) -> str:
    hh = f"TRY_CAST(regexp_extract(trim({f}), '{_HOUR}', 1) AS INTEGER)"
    mm = f"coalesce(TRY_CAST(nullif(regexp_extract(trim({f}), '{_HOUR}', 3), '') AS INTEGER), 0)"
    ok = f"regexp_matches(trim({f}), '{_HOUR}') AND {hh} BETWEEN 0 AND 23 AND {mm} BETWEEN 0 AND 59"
    day = "TRY_CAST(try_strptime(trim(fecha), '%Y-%m-%d') AS DATE)"
    return (f"CASE WHEN {ok} AND {day} IS NOT NULL THEN CAST({day} AS TIMESTAMP) + to_hours({hh}) "
            f"+ to_minutes({mm}) END AS {f}")


_CLEAN_COLUMNS = ",\n       ".join(
    ["indicativo AS station", "TRY_CAST(try_strptime(trim(fecha), '%Y-%m-%d') AS DATE) AS date",
     "lower(nombre) AS name"]
    + [_number_sql(f) for f in wo.NUMERIC_FIELDS] + [_hour_sql(h) for h in wo.HOUR_FIELDS])

WEATHER_CLEAN_SQL = f"""
SELECT {_CLEAN_COLUMNS}
FROM (SELECT DISTINCT * FROM weather_raw)
"""


def weather_clean(spark: SparkSession, root: str) -> DataFrame:
    """Typed daily station weather, one row per station and date."""
    return wo.clean_weather(load(spark, root, WEATHER_RAW))


STATION_DAILY_MEAN_SQL = f"""
SELECT date, count(*) AS stations, avg(tmed) AS tmed, avg(prec) AS prec, avg(tmin) AS tmin, avg(tmax) AS tmax
FROM ({WEATHER_CLEAN_SQL}) GROUP BY date
"""


def station_daily_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each weather measure over the stations reporting that day."""
    return wo.station_daily_mean(wo.clean_weather(load(spark, root, WEATHER_RAW)))


_STATION = "(SELECT min(indicativo) FROM weather_raw)"

POSTS_BY_RAIN_SQL = f"""
WITH w AS (SELECT * FROM ({WEATHER_CLEAN_SQL}) WHERE station = {_STATION}),
p AS (SELECT DISTINCT Id, CreationDate FROM posts)
SELECT coalesce(w.prec, 0) > 20 AS rainy, count(*) AS posts
FROM p JOIN w ON w.date = CAST(p.CreationDate AS DATE) GROUP BY 1
"""


def posts_by_rain(spark: SparkSession, root: str, station: str | None = None, mm: float = 20.0) -> DataFrame:
    """Post counts on rainy and dry days for one station (default: smallest code)."""
    raw = load(spark, root, WEATHER_RAW)
    station = station or wo.first_station(raw)
    return wo.posts_by_rain(load(spark, root, POSTS), wo.clean_weather(raw), station, mm)


ANSWER_SCORE_BY_TEMPERATURE_SQL = f"""
WITH w AS (SELECT * FROM ({WEATHER_CLEAN_SQL}) WHERE station = {_STATION} AND tmed IS NOT NULL),
a AS (SELECT DISTINCT Id, CreationDate, Score FROM posts WHERE PostTypeId = 2)
SELECT (floor(w.tmed / 5) * 5)::DOUBLE AS band, count(*) AS answers, avg(a.Score) AS mean_score
FROM a JOIN w ON w.date = CAST(a.CreationDate AS DATE) GROUP BY 1
"""


def answer_score_by_temperature(spark: SparkSession, root: str, station: str | None = None,
                                width: float = 5.0) -> DataFrame:
    """Mean answer score and count per five-degree band of the day's mean temperature."""
    raw = load(spark, root, WEATHER_RAW)
    station = station or wo.first_station(raw)
    return wo.score_by_temperature(load(spark, root, POSTS), wo.clean_weather(raw), station, width)


def tag_weather_summary(spark: SparkSession, root: str, station: str | None = None) -> DataFrame:
    """Question volume, score and response time per tag and weather class, working days only."""
    raw = load(spark, root, WEATHER_RAW)
    station = station or wo.first_station(raw)
    return wo.tag_weather_summary(load(spark, root, POSTS), wo.clean_weather(raw), station,
                                  yearly_holidays=SPANISH_FIXED_HOLIDAYS)
