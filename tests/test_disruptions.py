"""Runs of disrupted trips: months put together, late and repeated files, restarts."""

from __future__ import annotations

import datetime as dt

from tessera.session import work_path
from tessera.streaming import maintain_disruptions, read_disruptions

SCHEMA = "trip_id long, line string, planned_departure timestamp_ntz, operated boolean, arrival_delay_min double"


def _log(spark, path):
    return sorted((r.line, r.first_trip_id, r.started_at, r.ended_at, r.trips, r.not_operated, r.worst_delay) for r in read_disruptions(spark, path).collect())


def test_late_trips_join_and_split_runs(spark):
    at = lambda month, day: dt.datetime(2024, month, day, 8)
    late = lambda i, month, day, delay=20.0: (i, "L1", at(month, day), True, delay)
    work = work_path(spark, "disruptions_test")
    landing, log, checkpoint = f"{work}/landing", f"{work}/log", f"{work}/checkpoint"

    def arrive(rows):
        batch = spark.createDataFrame(rows, SCHEMA)
        batch.coalesce(1).write.mode("append").parquet(landing)
        maintain_disruptions(spark, landing, log, checkpoint, batch.schema)
        return _log(spark, log)

    # Made-up trips: a run over the end of January, one of a single trip, and delays that are not enough.
    first = [late(1, 1, 30), (2, "L1", at(1, 31), False, None), late(3, 2, 1, 40.0), late(4, 2, 2, 15.0), late(5, 2, 3, None), late(6, 4, 1, 16.0)]
    january = ("L1", 1, at(1, 30), at(2, 1), 3, 1, 40.0)
    april = ("L1", 6, at(4, 1), at(4, 1), 1, 0, 16.0)
    assert arrive(first) == [january, april]
    # The same file again changes nothing.
    assert arrive(first) == [january, april]
    # A punctual trip on 31 January, an hour after the one left out, splits the run at the end of the month.
    after = at(1, 31) + dt.timedelta(hours=1)
    split = [("L1", 1, at(1, 30), at(1, 31), 2, 1, 20.0), ("L1", 3, at(2, 1), at(2, 1), 1, 0, 40.0), april]
    assert arrive([(7, "L1", after, True, 0.0)]) == split
    # A month without disruptions keeps its neighbours apart; a whole disrupted month joins them.
    whole = [late(8, 5, 1), late(9, 6, 1), late(10, 8, 1), (11, "L1", at(7, 1), True, 1.0)]
    assert arrive(whole) == split[:2] + [("L1", 6, at(4, 1), at(6, 1), 3, 0, 20.0), ("L1", 10, at(8, 1), at(8, 1), 1, 0, 20.0)]
    assert arrive([]) == _log(spark, log)
