"""Stored tables: merged batches, repairs, lookups by key and sign-up cohorts."""

from __future__ import annotations

import datetime as dt

import pytest

from tessera.operators.layout import file_ranges, read_key, write_clustered
from tessera.operators.merges import latest_change, merge_into_ranges, store_in_ranges
from tessera.operators.repair import repair_posts, repair_report
from tessera.plans import forum as plan
from tessera.session import work_path
from tests.conftest import assert_same

TABLES = ["posts", "post_edits", "users", "comments"]

CASES = [
    (plan.posts_upsert_merge, plan.POSTS_UPSERT_MERGE_SQL),
    (plan.posts_repair, plan.POSTS_REPAIR_SQL),
    (plan.questions_by_owner_table, plan.QUESTIONS_BY_OWNER_TABLE_SQL),
    (plan.user_retention_cohorts, plan.USER_RETENTION_COHORTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql, TABLES)


def _files(df):
    return {r[0] for r in df.select("_metadata.file_path").distinct().collect()}


def test_merging_replaces_only_touched_ranges_and_can_be_repeated(spark):
    # Made-up posts in four ranges of ten ids; the batch edits one range and opens a new one.
    stored = spark.createDataFrame([(i, f"old {i}", i) for i in range(40)], "Id long, Title string, Score int")
    day = lambda d: dt.datetime(2024, 1, d)
    batch = spark.createDataFrame([(1, 15, "first", day(1)), (2, 15, "tie a", day(2)), (3, 15, "tie b", day(2)), (4, 99, None, day(1))],
                                  "edit_id long, Id long, Title string, at timestamp")
    path = store_in_ranges(stored, work_path(spark, "merge_test"), "Id", 10)
    before = _files(spark.read.parquet(path))
    changes = latest_change(batch, "Id", ["at", "edit_id"]).select("Id", "Title")
    want = sorted([(i, "tie b" if i == 15 else f"old {i}", i) for i in range(40)] + [(99, None, None)])
    assert sorted(map(tuple, merge_into_ranges(spark, path, changes, "Id", 10).collect())) == want
    kept = before & _files(spark.read.parquet(path))
    assert len(kept) == 3 and not any("key_range=1/" in f for f in kept)
    assert sorted(map(tuple, merge_into_ranges(spark, path, changes, "Id", 10).collect())) == want


def test_repair_sets_orphans_aside_and_is_stable(spark):
    rows = [(1, 1, None, 5, 10), (2, 1, None, None, 11), (3, 1, None, 0, None), (10, 2, 1, None, None), (10, 2, 1, None, None),
            (11, 2, 1, None, None), (12, 2, 99, None, None), (13, 2, None, None, None), (14, 2, 10, None, None), (20, 4, None, 7, 8)]
    posts = spark.createDataFrame(rows, "Id long, PostTypeId int, ParentId long, AnswerCount int, AcceptedAnswerId long")
    checked = repair_posts(posts)
    assert {r.repair: r.posts for r in repair_report(checked).collect()} == {"orphan": 3, "recounted": 2, "unaccepted": 1}
    good = checked.where("not orphan").select(posts.columns)
    want = [(1, 1, None, 2, 10), (2, 1, None, 0, None), (3, 1, None, 0, None), (10, 2, 1, None, None), (11, 2, 1, None, None), (20, 4, None, 7, 8)]
    assert sorted(map(tuple, good.collect())) == want
    again = repair_posts(good)
    assert {r.posts for r in repair_report(again).collect()} == {0} and sorted(map(tuple, again.select(posts.columns).collect())) == want


def test_lookup_opens_only_files_that_hold_the_key(spark):
    table = spark.range(400).selectExpr("id % 40 as owner", "id as at")
    path = work_path(spark, "lookup_test")
    write_clustered(table, path, ["owner"], ["at"], 8)
    ranges = file_ranges(spark.read.parquet(path), "owner")
    assert ranges.count() == 8
    found = read_key(spark, path, ranges, "owner", 7)
    assert [tuple(r) for r in found.orderBy("at").collect()] == [(7, k) for k in range(7, 400, 40)]
    assert len(found.inputFiles()) <= 2
    assert read_key(spark, path, ranges, "owner", 77).isEmpty()
