"""Forum jobs against their reference SQL run in DuckDB, on clean and odd tables."""

from __future__ import annotations

import pytest

from tessera.plans import forum as plan
from tests.conftest import assert_same, rows_of

FORUM = ["posts", "users", "comments", "votes"]

CASES = [
    (plan.answers_per_question, plan.ANSWERS_PER_QUESTION_SQL),
    (plan.answer_counts_sorted, plan.ANSWER_COUNTS_SORTED_SQL),
    (plan.top_answered_questions, plan.TOP_ANSWERED_QUESTIONS_SQL),
    (plan.questions_by_tag_year, plan.QUESTIONS_BY_TAG_YEAR_SQL),
    (plan.question_answer_stats, plan.QUESTION_ANSWER_STATS_SQL),
    (plan.question_info, plan.QUESTION_INFO_SQL),
    (plan.user_year_activity, plan.USER_YEAR_ACTIVITY_SQL),
    (plan.tag_year_question_rank, plan.TAG_YEAR_QUESTION_RANK_SQL),
    (plan.user_tag_yearly_change, plan.USER_TAG_YEARLY_CHANGE_SQL),
    (plan.technology_trends, plan.TECHNOLOGY_TRENDS_SQL),
    (plan.duplicate_post_ids, plan.DUPLICATE_POST_IDS_SQL),
    (plan.orphan_references, plan.ORPHAN_REFERENCES_SQL),
    (plan.answer_counter_mismatches, plan.ANSWER_COUNTER_MISMATCHES_SQL),
    (plan.forum_time_span, plan.FORUM_TIME_SPAN_SQL),
    (plan.popular_questions_filter, plan.POPULAR_QUESTIONS_FILTER_SQL),
    (plan.question_owner_reputation, plan.QUESTION_OWNER_REPUTATION_SQL),
    (plan.questions_with_owner_names, plan.QUESTIONS_WITH_OWNER_NAMES_SQL),
    (plan.event_facts, plan.EVENT_FACTS_SQL),
    (plan.time_to_first_question, plan.TIME_TO_FIRST_QUESTION_SQL),
    (plan.time_to_answer, plan.TIME_TO_ANSWER_SQL),
    (plan.user_answer_ratio, plan.USER_ANSWER_RATIO_SQL),
    (plan.answer_ratio_histogram, plan.ANSWER_RATIO_HISTOGRAM_SQL),
    (plan.users_per_tag, plan.USERS_PER_TAG_SQL),
    (plan.questions_per_user_histogram, plan.QUESTIONS_PER_USER_HISTOGRAM_SQL),
    (plan.answers_per_user_histogram, plan.ANSWERS_PER_USER_HISTOGRAM_SQL),
    (plan.reciprocal_pairs, plan.RECIPROCAL_PAIRS_SQL),
    (plan.user_daily_activity, plan.USER_DAILY_ACTIVITY_SQL),
    (plan.question_score_stats_by_month, plan.QUESTION_SCORE_STATS_BY_MONTH_SQL),
    (plan.answers_by_question_table, plan.ANSWERS_BY_QUESTION_TABLE_SQL),
    (plan.user_name_lookup, plan.USER_NAME_LOOKUP_SQL),
    (plan.working_day_posts, plan.WORKING_DAY_POSTS_SQL),
    (plan.responsiveness_rank, plan.RESPONSIVENESS_RANK_SQL),
    (plan.tag_link_count, plan.TAG_LINK_COUNT_SQL),
    (plan.users_per_tag_rows, plan.USERS_PER_TAG_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_tables(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql, FORUM)


@pytest.mark.parametrize("job,sql", CASES[:8], ids=[c[0].__name__ for c in CASES[:8]])
def test_job_matches_sql_on_small_tables(spark, small, job, sql):
    assert_same(job(spark, small), small, sql, FORUM)


def test_tags_per_user_map_is_sorted_and_counts_questions(spark, odd):
    from tests.conftest import duck_rows

    got = {r["user_id"]: r["tags"] for r in plan.tags_per_user(spark, odd).collect()}
    want = duck_rows(odd, """
        SELECT OwnerUserId, tag, count(*) FROM (
          SELECT DISTINCT Id, OwnerUserId,
                 unnest(list_distinct(regexp_extract_all(lower(coalesce(Tags, '')), '<([^<>]+)>', 1))) AS tag
          FROM (SELECT DISTINCT Id, OwnerUserId, Tags FROM posts WHERE PostTypeId = 1 AND OwnerUserId IS NOT NULL))
        GROUP BY 1, 2""", FORUM)
    flat = sorted((u, t, n) for u, m in got.items() for t, n in m.items())
    assert flat == sorted(want)
    from pyspark.sql import functions as F

    keys = plan.tags_per_user(spark, odd).select(F.map_keys("tags").alias("k"))
    assert keys.where(F.col("k") != F.array_sort("k")).count() == 0


def test_answer_counts_sorted_positions_are_dense(spark, odd):
    rows = plan.answer_counts_sorted(spark, odd).collect()
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))


def test_ratio_bands_follow_the_nine_point_rule(spark):
    from tessera.operators.forum import RATIO_BANDS, ratio_band
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(0.0,), (0.005,), (0.09,), (0.5,), (0.905,), (0.995,), (1.0,)], "ratio double")
    got = [r[0] for r in df.select(ratio_band(F.col("ratio"))).collect()]
    assert got == ["0%", "1-9%", "10-18%", "46-54%", "91-99%", "91-99%", "100%"]
    assert len(RATIO_BANDS) == 13
    assert rows_of(df.limit(0)) == []
