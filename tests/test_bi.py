"""Transport indicator and dimension jobs against reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators import bi as ops
from tessera.plans import bi as plan
from tests.conftest import assert_same

TABLES = ["trips", "stock_snapshots"]

CASES = [
    (plan.punctuality_kpis, plan.PUNCTUALITY_KPIS_SQL),
    (plan.service_quality_kpis, plan.SERVICE_QUALITY_KPIS_SQL),
    (plan.kpi_status, plan.KPI_STATUS_SQL),
    (plan.inventory_kpis, plan.INVENTORY_KPIS_SQL),
    (plan.line_scd2, plan.LINE_SCD2_SQL),
    (plan.trips_with_line_version, plan.TRIPS_WITH_LINE_VERSION_SQL),
    (plan.component_scd4, plan.COMPONENT_SCD4_SQL),
    (plan.date_dimension, plan.DATE_DIMENSION_SQL),
    (plan.time_of_day_dimension, plan.TIME_OF_DAY_DIMENSION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_bi_job_matches_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql, TABLES)


def test_boundary_delays_and_versions(spark):
    # Made-up trips: delays of exactly 5 and 15 minutes, a cancelled trip, a rename mid-day.
    rows = [
        (1, "L1", "Centro", "A-B", "v1", dt.datetime(2024, 1, 1, 8), True, 5.0, 15.0, 50, 1, 10, 5.0),
        (2, "L1", "Centro", "A-B", "v1", dt.datetime(2024, 1, 1, 9), True, -5.1, 15.1, 50, 1, 10, 5.0),
        (3, "L1", "Centro Sur", "A-B", "v1", dt.datetime(2024, 1, 1, 10), True, 0.0, 0.0, 50, 1, 10, 5.0),
        (4, "L1", "Centro", "A-B", "v1", dt.datetime(2024, 1, 2, 10), False, None, None, 50, None, None, None),
    ]
    schema = ("trip_id long, line string, line_name string, itinerary string, vehicle_id string, "
              "planned_departure timestamp, operated boolean, departure_delay_min double, arrival_delay_min double, "
              "capacity int, min_passengers int, max_passengers int, avg_passengers double")
    trips = spark.createDataFrame(rows, schema)
    p = ops.punctuality(trips).first()
    assert p["trips"] == 3 and abs(p["on_time_share"] - 2 / 3) < 1e-12 and abs(p["severe_share"] - 1 / 3) < 1e-12
    v = ops.line_versions(trips).orderBy("version").collect()
    assert [r["line_name"] for r in v] == ["Centro", "Centro Sur", "Centro"]
    assert v[0]["valid_to"] == dt.datetime(2024, 1, 1, 10) and v[-1]["is_current"]
    tv = {r["trip_id"]: r["version"] for r in ops.trips_with_line_version(trips).collect()}
    assert tv == {1: 1, 2: 1, 3: 2, 4: 3}


def test_dashboard_and_snowflake_cover_every_trip(spark, odd):
    trips = spark.read.parquet(f"{odd}/trips.parquet")
    n = trips.select("trip_id").distinct().count()
    dash = plan.trip_dashboard(spark, odd)
    assert dash.agg(F.sum("trips")).first()[0] == n
    assert dash.where(F.size("worst_lines") > 5).count() == 0
    assert plan.snowflake_trip_facts(spark, odd).count() == n


def test_history_append_adds_only_new_changes(spark, odd):
    import tempfile

    snaps = spark.read.parquet(f"{odd}/stock_snapshots.parquet")
    hist = ops.component_history(snaps)
    path = tempfile.mkdtemp(prefix="hist-") + "/history"
    first = ops.append_new_rows(hist, path, ("component", "changed_on")).count()
    again = ops.append_new_rows(hist, path, ("component", "changed_on")).count()
    assert first == again == hist.count()


def test_component_history_lasts_over_runs(spark, odd):
    from tessera.session import lasting_path

    plan.component_scd4(spark, odd)
    stored = spark.read.parquet(lasting_path(spark, "component_history", odd))
    first = sorted(map(tuple, stored.collect()))
    plan.component_scd4(spark, odd)
    again = spark.read.parquet(lasting_path(spark, "component_history", odd))
    assert sorted(map(tuple, again.collect())) == first == sorted(map(tuple, ops.component_history(spark.read.parquet(f"{odd}/stock_snapshots.parquet")).collect()))
