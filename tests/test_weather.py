"""Weather jobs against reference SQL, and the string parsers on planted values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.functions import combine_day_hour, parse_decimal_comma
from tessera.plans import weather as plan
from tests.conftest import assert_same

TABLES = ["posts", "weather_raw"]

CASES = [
    (plan.weather_clean, plan.WEATHER_CLEAN_SQL),
    (plan.station_daily_mean, plan.STATION_DAILY_MEAN_SQL),
    (plan.posts_by_rain, plan.POSTS_BY_RAIN_SQL),
    (plan.answer_score_by_temperature, plan.ANSWER_SCORE_BY_TEMPERATURE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_weather_job_matches_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql, TABLES)


def test_decimal_comma_and_sentinels(spark):
    df = spark.createDataFrame([("12,5",), (" 0,0 ",), ("Ip",), ("Acum",), ("",), (None,), ("-3,1",), ("1,2,3",)], "v string")
    got = [r[0] for r in df.select(parse_decimal_comma("v")).collect()]
    assert got == [12.5, 0.0, None, None, None, None, -3.1, None]


def test_hours_combine_with_the_day(spark):
    df = spark.createDataFrame([("05:42",), ("00",), ("24",), ("Varias",), ("",), ("23:59",), ("12:60",)], "h string")
    day = F.lit(dt.date(2020, 2, 29))
    got = [r[0] for r in df.select(combine_day_hour(day, F.col("h"))).collect()]
    assert got[0] == dt.datetime(2020, 2, 29, 5, 42)
    assert got[1] == dt.datetime(2020, 2, 29, 0, 0)
    assert got[2:5] == [None, None, None]
    assert got[5] == dt.datetime(2020, 2, 29, 23, 59)
    assert got[6] is None


def test_tag_weather_summary_counts_every_working_day_question(spark, odd):
    out = plan.tag_weather_summary(spark, odd)
    assert set(out.columns) == {"tag", "weather_class", "questions", "mean_score", "mean_first_answer_hours"}
    classes = {r[0] for r in out.select("weather_class").distinct().collect()}
    assert classes <= {"rainy", "hot", "mild", "unknown"}
    assert out.where(F.col("questions") <= 0).count() == 0
