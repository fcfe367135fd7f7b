"""Repair of the posts table before analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.forum import ANSWER, QUESTION, distinct_rows


def repair_posts(posts: DataFrame) -> DataFrame:
    """One row per post with true counters, and what was wrong with it.

    Questions get their real number of answers and lose accepted answers that
    do not answer them.  Three columns are added: ``orphan`` (an answer whose
    question does not exist), ``recounted`` and ``unaccepted`` (the counter or
    the accepted answer changed).  All other values stay as stored.

    The facts about a post are joined by its id, so whole posts move once.
    """
    narrow = distinct_rows(posts, "Id", "PostTypeId", "ParentId", "AcceptedAnswerId")
    asked = narrow.where(F.col("PostTypeId") == QUESTION).select(F.col("Id").alias("question"), "AcceptedAnswerId")
    given = (narrow.where(F.col("PostTypeId") == ANSWER).select(F.col("Id").alias("answer"), F.col("ParentId").alias("question"))
             .join(asked.select("question"), "question", "left_semi"))
    zero, one = F.lit(0), F.lit(1)
    counted = given.groupBy(F.col("question").alias("Id")).agg(F.count(one).alias("answers")).select("Id", "answers", zero.alias("accepts"), zero.alias("answers_one"))
    accepts = (asked.join(given.withColumnRenamed("answer", "AcceptedAnswerId"), ["question", "AcceptedAnswerId"])
               .select(F.col("question").alias("Id"), zero.alias("answers"), one.alias("accepts"), zero.alias("answers_one")))
    answering = given.select(F.col("answer").alias("Id"), zero.alias("answers"), zero.alias("accepts"), one.alias("answers_one"))
    facts = counted.union(accepts).union(answering).groupBy("Id").agg(
        F.sum("answers").cast("int").alias("_answers"), F.max("accepts").alias("_accepts"), F.max("answers_one").alias("_answering"))
    known = posts.dropDuplicates(["Id"]).join(facts, "Id", "left").na.fill(0, ["_answers", "_accepts", "_answering"])
    is_question = F.coalesce(F.col("PostTypeId") == QUESTION, F.lit(False))
    flags = {"orphan": F.coalesce(F.col("PostTypeId") == ANSWER, F.lit(False)) & (F.col("_answering") == 0),
             "recounted": is_question & ~F.col("AnswerCount").eqNullSafe(F.col("_answers")),
             "unaccepted": is_question & F.col("AcceptedAnswerId").isNotNull() & (F.col("_accepts") == 0)}
    mended = {"AnswerCount": F.when(is_question, F.col("_answers")).otherwise(F.col("AnswerCount")),
              "AcceptedAnswerId": F.when(is_question & (F.col("_accepts") == 0), F.lit(None)).otherwise(F.col("AcceptedAnswerId"))}
    return known.select(*[mended.get(c, F.col(c)).alias(c) for c in posts.columns], *[flag.alias(name) for name, flag in flags.items()])


def repair_report(repaired: DataFrame) -> DataFrame:
    """How many posts each repair changed or set aside: ``(repair, posts)``."""
    sums = repaired.agg(*[F.count_if(c).alias(c) for c in ("orphan", "recounted", "unaccepted")])
    return sums.unpivot([], ["orphan", "recounted", "unaccepted"], "repair", "posts")
