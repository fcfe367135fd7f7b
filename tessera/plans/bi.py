"""Ready-made transport indicator and dimension jobs over ``trips`` and ``stock_snapshots``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import bi
from tessera.plans.common import load, output_dir, staged
from tessera.session import lasting_path
from tessera.sources import materialize

TRIPS = "trips"
STOCK = "stock_snapshots"

PUNCTUALITY_KPIS_SQL = """
SELECT line, strftime(planned_departure, '%Y-%m') AS month, count(*) AS trips,
       avg(CASE WHEN departure_delay_min BETWEEN -5 AND 5 THEN 1.0 ELSE 0.0 END) AS on_time_share,
       avg(CASE WHEN arrival_delay_min > 15 THEN 1.0 ELSE 0.0 END) AS severe_share,
       avg(arrival_delay_min) AS mean_arrival_delay, avg(departure_delay_min) AS mean_departure_delay
FROM (SELECT DISTINCT * FROM trips) WHERE operated GROUP BY 1, 2
"""


def punctuality_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Punctuality indicators per line and month."""
    return bi.punctuality(load(spark, root, TRIPS))


SERVICE_QUALITY_KPIS_SQL = """
WITH t AS (SELECT *, operated AND avg_passengers IS NOT NULL AND max_passengers IS NOT NULL
                     AND min_passengers IS NOT NULL AS counted
           FROM (SELECT DISTINCT * FROM trips))
SELECT line, strftime(planned_departure, '%Y-%m') AS month, count(*) AS planned,
       avg(CASE WHEN operated THEN 1.0 ELSE 0.0 END) AS operated_share,
       avg(CASE WHEN counted THEN avg_passengers / capacity END) AS mean_occupancy,
       avg(CASE WHEN counted THEN CASE WHEN max_passengers > 0.9 * capacity THEN 1.0 ELSE 0.0 END END) AS crowded_share,
       avg(CASE WHEN counted AND max_passengers > 0
                THEN (max_passengers - min_passengers)::DOUBLE / max_passengers END) AS variability
FROM t GROUP BY 1, 2
"""


def service_quality_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Occupancy, crowding, fulfilment and passenger variability per line and month."""
    return bi.service_quality(load(spark, root, TRIPS))


KPI_STATUS_SQL = """
WITH w AS (SELECT line, CAST(date_trunc('week', planned_departure) AS DATE) AS ws,
                  avg(CASE WHEN departure_delay_min BETWEEN -5 AND 5 THEN 1.0 ELSE 0.0 END) AS share
           FROM (SELECT DISTINCT * FROM trips) WHERE operated GROUP BY 1, 2),
k AS (SELECT line, ws, share, isoyear(ws) AS iso_year, week(ws) AS iso_week FROM w)
SELECT k.line, k.iso_year::INTEGER AS iso_year, k.iso_week::INTEGER AS iso_week, k.share,
       k.share >= 0.85 AS meets_goal, pw.share AS prev_week, py.share AS prev_year
FROM k LEFT JOIN k pw ON pw.line = k.line AND pw.ws = CAST(k.ws - INTERVAL 7 DAY AS DATE)
LEFT JOIN k py ON py.line = k.line AND py.iso_year = k.iso_year - 1 AND py.iso_week = k.iso_week
"""


def kpi_status(spark: SparkSession, root: str, goal: float = 0.85) -> DataFrame:
    """Weekly on-time share per line against a goal, the previous week and the previous year."""
    return bi.kpi_status(load(spark, root, TRIPS), goal)


def trip_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Monthly incident shares by time slot and day type, with the five worst lines."""
    return bi.trip_dashboard(load(spark, root, TRIPS))


INVENTORY_KPIS_SQL = """
WITH s AS (SELECT DISTINCT * FROM stock_snapshots),
d AS (SELECT max(day) AS as_of FROM s),
l AS (SELECT s.* FROM s, d WHERE s.day <= d.as_of
      QUALIFY row_number() OVER (PARTITION BY component ORDER BY day DESC) = 1),
f AS (SELECT component, sum(qty_out) AS out_365,
             sum(CASE WHEN day > as_of - 30 THEN qty_out ELSE 0 END) AS out_30
      FROM s, d WHERE day <= as_of AND day > as_of - 365 GROUP BY component)
SELECT workshop, sum(stock * unit_cost) AS value,
       sum(CASE WHEN abc_class = 'A' THEN stock * unit_cost ELSE 0 END) / nullif(sum(stock * unit_cost), 0)
           AS class_a_share,
       count(*) FILTER (WHERE abc_class = 'A' AND stock = 0) AS stockouts,
       avg(CASE WHEN coalesce(out_365, 0) = 0 THEN 1.0 ELSE 0.0 END) AS idle_share,
       avg(CASE WHEN stock > 0 THEN coalesce(out_30, 0)::DOUBLE / stock END) AS mean_risk
FROM l LEFT JOIN f USING (component) GROUP BY workshop
"""


def inventory_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Inventory indicators per workshop as of the last snapshot day."""
    return bi.inventory_kpis(load(spark, root, STOCK))


_VERSIONS_CTE = """
t AS (SELECT DISTINCT trip_id, line, line_name, itinerary, planned_departure FROM trips),
p AS (SELECT *, lag(line_name) OVER w AS pn, lag(itinerary) OVER w AS pi FROM t
      WINDOW w AS (PARTITION BY line ORDER BY planned_departure, trip_id)),
s AS (SELECT line, line_name, itinerary, planned_departure AS valid_from, trip_id FROM p
      WHERE pn IS NULL OR pn <> line_name OR pi <> itinerary),
v AS (SELECT line, (row_number() OVER w2)::INTEGER AS version, line_name, itinerary, valid_from,
             lead(valid_from) OVER w2 AS valid_to
      FROM s WINDOW w2 AS (PARTITION BY line ORDER BY valid_from, trip_id))
"""

LINE_SCD2_SQL = f"""
WITH {_VERSIONS_CTE}
SELECT line, version, line_name, itinerary, valid_from, valid_to, valid_to IS NULL AS is_current FROM v
"""


def line_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 line dimension: a new version whenever a line's name or itinerary changes."""
    return bi.line_versions(load(spark, root, TRIPS))


TRIPS_WITH_LINE_VERSION_SQL = f"""
WITH {_VERSIONS_CTE}
SELECT DISTINCT t.trip_id, t.line, v.version, t.planned_departure
FROM t JOIN v ON v.line = t.line AND v.valid_from <= t.planned_departure
             AND (v.valid_to IS NULL OR t.planned_departure < v.valid_to)
"""


def trips_with_line_version(spark: SparkSession, root: str) -> DataFrame:
    """Trip facts joined to the line version valid at their planned departure."""
    return bi.trips_with_line_version(load(spark, root, TRIPS))


COMPONENT_SCD4_SQL = """
WITH s AS (SELECT DISTINCT component, day, abc_class, workshop, supplier FROM stock_snapshots
           WHERE abc_class IS NOT NULL),
h AS (SELECT component, day, abc_class, lag(abc_class) OVER (PARTITION BY component ORDER BY day) AS prev FROM s),
changes AS (SELECT component, day AS changed_on FROM h WHERE prev IS NULL OR prev <> abc_class),
latest AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY component ORDER BY day DESC) = 1)
SELECT l.component, l.abc_class, l.workshop, l.supplier, max(c.changed_on) AS since
FROM latest l JOIN changes c USING (component) GROUP BY 1, 2, 3, 4
"""


def component_scd4(spark: SparkSession, root: str) -> DataFrame:
    """Type-4 component dimension: returns the current table.

    New class changes are appended to one history table per source, which later
    runs over the same source go on with.
    """
    snaps = load(spark, root, STOCK)
    changes = staged(bi.component_history(snaps), "component_changes")
    bi.append_new_rows(changes, lasting_path(spark, "component_history", root), ("component", "changed_on"))
    return materialize(bi.component_current(snaps, changes), output_dir(spark, "component_current"))


DATE_DIMENSION_SQL = """
SELECT strftime(d, '%Y%m%d')::INTEGER AS date_key, d AS date, year(d)::INTEGER AS year, month(d)::INTEGER AS month,
       day(d)::INTEGER AS day, week(d)::INTEGER AS iso_week, isodow(d)::INTEGER AS weekday,
       CASE isodow(d) WHEN 6 THEN 'saturday' WHEN 7 THEN 'sunday' ELSE 'weekday' END AS day_type
FROM (SELECT CAST(unnest(generate_series(min(planned_departure)::DATE, max(planned_departure)::DATE,
                                         INTERVAL 1 DAY)) AS DATE) AS d FROM trips)
"""


def date_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Calendar dimension over the trip period with day type and week data."""
    return bi.trip_dates(load(spark, root, TRIPS, "planned_departure"))


def snowflake_trip_facts(spark: SparkSession, root: str) -> DataFrame:
    """Trips joined to the valid line version, the date dimension and the vehicle dimension."""
    return bi.snowflake_trip_facts(load(spark, root, TRIPS))


TIME_OF_DAY_DIMENSION_SQL = """
WITH n AS (SELECT hour(planned_departure) * 60 + minute(planned_departure) AS m, count(DISTINCT trip_id) AS n FROM trips GROUP BY 1)
SELECT (m // 60 * 100 + m % 60)::INTEGER AS time_key, (m // 60)::INTEGER AS hour, (m % 60)::INTEGER AS minute,
       CASE WHEN m < 360 THEN 'night' WHEN m < 720 THEN 'morning' WHEN m < 1080 THEN 'afternoon' ELSE 'evening' END AS time_slot, coalesce(n, 0) AS planned_trips
FROM range(1440) t(m) LEFT JOIN n USING (m)
"""


def time_of_day_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Minutes of the day with their time slot and the number of trips planned in them."""
    return bi.time_of_day(load(spark, root, TRIPS, "trip_id", "planned_departure"))
