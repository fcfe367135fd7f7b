"""Hand-computed forum edge cases on made-up posts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tessera.functions import parse_tags
from tessera.operators import forum as fo

POSTS_DDL = ("Id long, PostTypeId int, ParentId long, AcceptedAnswerId long, OwnerUserId long, "
             "CreationDate timestamp, Score int, Tags string, AnswerCount int")


def _posts(spark, rows):
    return spark.createDataFrame(rows, POSTS_DDL)


def _q(i, month, tags, owner=1, accepted=None, day=1):
    return (i, 1, None, accepted, owner, dt.datetime(2020, month, day, 12), 1, tags, 0)


def _a(i, parent, month, owner=2, day=2, hour=12):
    return (i, 2, parent, None, owner, dt.datetime(2020, month, day, hour), 1, None, None)


def test_trends_skip_empty_months_and_round_half_even(spark):
    # Made-up activity: tag x has questions in months 1, 2, 4 (gap in 3); tag y only in month 5.
    rows = [_q(1, 1, "<x>"), _q(2, 2, "<x>"), _q(3, 2, "<x>"), _q(4, 4, "<x>"), _q(5, 5, "<y>"),
            _a(10, 4, 4), _a(11, 4, 4)]
    t = {r["tag"]: r for r in fo.tag_trends(fo.tag_monthly_activity(_posts(spark, rows))).collect()}
    # x: activity 1, 2, 2 (one question + two half answers); deltas +1, 0; mean 0.5.
    assert set(t) == {"x"}
    assert t["x"]["months_used"] == 2 and t["x"]["mean_delta"] == 0.5 and t["x"]["trend"] == "CRECIMIENTO"


def test_trend_uses_last_six_deltas_and_half_even(spark):
    # Made-up activity for tag z over 8 months: counts 1,2,1,2,1,2,1,1 -> deltas +1,-1,+1,-1,+1,-1,0.
    counts = [1, 2, 1, 2, 1, 2, 1, 1]
    rows, i = [], 0
    for m, n in enumerate(counts, start=1):
        for _ in range(n):
            i += 1
            rows.append(_q(i, m, "<z>"))
    r = fo.tag_trends(fo.tag_monthly_activity(_posts(spark, rows))).first()
    # Last six deltas: -1,+1,-1,+1,-1,0 -> mean -1/6, label from the unrounded mean.
    assert r["months_used"] == 6 and r["trend"] == "DECLIVE" and r["mean_delta"] == -0.2
    df = spark.createDataFrame([(0.25,), (0.35,), (-0.25,)], "m double")
    assert [x[0] for x in df.select(F.bround("m", 1)).collect()] == [0.2, 0.4, -0.2]


def test_tag_parsing_keeps_symbols_and_drops_empty(spark):
    df = spark.createDataFrame([("<C#><c++><.net>",), ("",), (None,), ("<x><x>",)], "Tags string")
    got = [r[0] for r in df.select(parse_tags("Tags")).collect()]
    assert got == [["c#", "c++", ".net"], [], [], ["x", "x"]]


def test_time_to_answer_first_and_accepted(spark):
    # Made-up thread: question 1 accepts its second answer; question 2 accepts an answer of another question.
    rows = [_q(1, 1, "<x>", accepted=11), _q(2, 1, "<x>", accepted=10), _a(10, 1, 1, hour=13),
            _a(11, 1, 1, day=1, hour=18), _q(3, 1, "<x>")]
    got = {r["question_id"]: r for r in fo.time_to_answer(_posts(spark, rows)).collect()}
    assert got[1]["first_answer_hours"] == 6.0 and got[1]["accepted_answer_hours"] == 6.0
    assert got[2]["first_answer_hours"] is None and got[2]["accepted_answer_hours"] is None
    assert got[3]["mean_first_hours"] == 6.0 and got[3]["mean_accepted_hours"] == 6.0


def test_top_k_breaks_ties_by_larger_parent(spark):
    # Made-up answers: parents 5 and 7 both have two answers, parent 9 one.
    rows = [_a(100 + i, p, 1) for i, p in enumerate([5, 5, 7, 7, 9])]
    top = [tuple(r) for r in fo.top_answered(_posts(spark, rows), 2).collect()]
    assert top == [(1, 7, 2), (2, 5, 2)]
    ordered = [tuple(r) for r in fo.answer_counts_sorted(_posts(spark, rows)).collect()]
    assert ordered == [(1, 5, 2), (2, 7, 2), (3, 9, 1)]
