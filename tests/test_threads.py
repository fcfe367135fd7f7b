"""Nested question threads: pages of bounded size that together hold every post and comment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tessera.operators.threads import thread_pages
from tessera.plans import forum as plan
from tests.conftest import assert_same


def test_long_threads_are_kept_in_pages(spark):
    # Made-up thread: question 1 with five answers, one of them stored twice and one with five comments; 9 answers nothing known.
    at = lambda k: dt.datetime(2024, 1, 1) + dt.timedelta(hours=k)
    posts = [(1, 1, None, at(0), "Title"), (2, 1, None, at(0), None)] + [(10 + k, 2, 1, at(9 - k), None) for k in range(5)] + [(10, 2, 1, at(9), None), (9, 2, 77, at(1), None)]
    posts = spark.createDataFrame(posts, "Id long, PostTypeId int, ParentId long, CreationDate timestamp_ntz, Title string").selectExpr(
        "*", "1L OwnerUserId", "0 Score", "concat('body ', Id) Body")
    comments = [(100 + k, 12, at(20 - k)) for k in range(5)] + [(200, 1, at(1)), (201, 9, at(1))]
    comments = spark.createDataFrame(comments, "Id long, PostId long, CreationDate timestamp_ntz").selectExpr("*", "1L UserId", "0 Score", "'text' Text")
    pages = {(r.question_id, r.page): [(p.post_id, p.body, [c.comment_id for c in p.comments]) for p in r.posts] for r in thread_pages(posts, comments, 2).collect()}
    assert pages == {
        (1, 0): [(1, "body 1", [200]), (14, "body 14", [])],
        (1, 1): [(13, "body 13", []), (12, "body 12", [104, 103])],
        (1, 2): [(12, None, [102, 101]), (12, None, [100])],
        (1, 3): [(11, "body 11", []), (10, "body 10", [])],
        (2, 0): [(2, "body 2", [])]}


def test_all_threads_hold_every_post_and_comment(spark, odd):
    threads = plan.question_threads(spark, odd)
    posts = threads.select("question_id", F.inline("posts"))
    known = "(SELECT Id FROM posts WHERE PostTypeId = 1)"
    post_sql = f"SELECT DISTINCT coalesce(ParentId, Id) AS q, Id, Title, Body FROM posts WHERE PostTypeId = 1 OR (PostTypeId = 2 AND ParentId IN {known})"
    assert_same(posts.where("body is not null").select("question_id", "post_id", "title", "body"), odd, post_sql, ["posts"])
    comment_sql = f"SELECT DISTINCT c.Id, PostId, Text FROM comments c JOIN ({post_sql}) p ON p.Id = PostId"
    assert_same(posts.select("post_id", F.inline("comments")).select("comment_id", "post_id", "text"), odd, comment_sql, ["posts", "comments"])
    folder = threads.inputFiles()[0].rsplit("/table/", 1)[0]
    some = threads.first()
    assert [r.page for r in plan.thread_of_question(spark, folder, some.question_id).collect()] == [0]
