"""Questions as documents: answers nested below their question, comments below their post.

A thread of any length is kept in pages: each is one row with a bounded number
of posts, and each post on it has a bounded number of comments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import utc_timestamp
from tessera.operators.forum import ANSWER, QUESTION
from tessera.operators.ranking import sorted_positions
from tessera.sources import staged

# Posts on a page, and comments below one of its posts.
PAGE = 100


def _page(size: int):
    return F.floor((F.col("position") - 1) / size).cast("int")


def _comment_parts(comments: DataFrame, size: int) -> DataFrame:
    """``(post_id, part, comments)``: each post's comments by time, ``size`` to a part."""
    rows = comments.select("Id", "PostId", "CreationDate", "UserId", "Score", "Text").distinct()
    placed = sorted_positions(rows, ["PostId"], [F.col("CreationDate"), F.col("Id")])
    one = F.struct("position", F.col("Id").alias("comment_id"), utc_timestamp("CreationDate").alias("created_at"),
                   F.col("UserId").alias("user_id"), F.col("Score").alias("score"), F.col("Text").alias("text"))
    return placed.groupBy(F.col("PostId").alias("post_id"), _page(size).alias("part")).agg(F.sort_array(F.collect_list(one)).alias("comments"))


def thread_pages(posts: DataFrame, comments: DataFrame, size: int = PAGE) -> DataFrame:
    """Every question's thread: ``(question_id, page, posts)``.

    ``posts`` holds the question, then its answers by time.  A post with over
    ``size`` comments is listed once for each ``size`` of them, with its body the
    first time only.  Answers to questions that do not exist are in no thread.
    """
    parts = staged(_comment_parts(comments, size), "comment_parts")
    thread = F.when(F.col("PostTypeId") == QUESTION, F.col("Id")).otherwise(F.col("ParentId"))
    # Places are found on keys alone; bodies join them afterwards.
    keys = posts.where(F.col("PostTypeId").isin(QUESTION, ANSWER)).select(thread.alias("question_id"), F.col("Id").alias("post_id"), "PostTypeId", "CreationDate").distinct()
    asked = keys.where(F.col("PostTypeId") == QUESTION).select("question_id")
    listed = keys.join(asked, "question_id", "left_semi").join(parts.select("post_id", "part"), "post_id", "left").fillna(0, ["part"])
    placed = sorted_positions(listed, ["question_id"], [F.col(c) for c in ("PostTypeId", "CreationDate", "post_id", "part")])
    texts = posts.dropDuplicates(["Id"]).select(F.col("Id").alias("post_id"), "OwnerUserId", "Score", "Title", "Body")
    full = placed.join(texts, "post_id").join(parts, ["post_id", "part"], "left")
    none = F.array().cast(parts.schema["comments"].dataType)
    one = F.struct("position", "post_id", utc_timestamp("CreationDate").alias("created_at"), F.col("OwnerUserId").alias("owner_user_id"),
                   F.col("Score").alias("score"), F.col("Title").alias("title"), F.when(F.col("part") == 0, F.col("Body")).alias("body"),
                   F.coalesce("comments", none).alias("comments"))
    return full.groupBy("question_id", _page(size).alias("page")).agg(F.sort_array(F.collect_list(one)).alias("posts"))
