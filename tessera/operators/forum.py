"""Question-and-answer forum analytics over the dump tables.

Inputs are the raw ``posts``, ``users``, ``comments`` and ``votes`` tables
(dump column names).  The raw tables may repeat rows; rows equal in ``Id``
are identical copies, so every operator first projects the columns it needs
(including ``Id``) and drops duplicate projected rows, which costs one
narrow-row shuffle instead of moving whole posts.

Scale notes that apply throughout:

* counts are aggregated *before* they are joined, so hot keys (a prolific
  account, a popular question) shrink to one row per map task first;
* joins of big tables are left to the planner; adaptive execution splits
  skewed partitions and broadcasts a side only after measuring it;
* ranks that could fall in a huge group use :mod:`tessera.operators.ranking`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import hours_between, parse_tags, utc_timestamp, year_month
from tessera.operators.ranking import row_numbers
from tessera.sources import staged

QUESTION = 1
ANSWER = 2


def distinct_rows(df: DataFrame, *cols: str) -> DataFrame:
    """Project ``cols`` and keep one copy of identical rows."""
    return df.select(*cols).distinct()


def questions(posts: DataFrame, *cols: str) -> DataFrame:
    """Distinct question rows (``PostTypeId`` 1) projected to ``cols``."""
    return distinct_rows(posts.where(F.col("PostTypeId") == QUESTION), *cols)


def answers(posts: DataFrame, *cols: str) -> DataFrame:
    """Distinct answer rows (``PostTypeId`` 2) projected to ``cols``."""
    return distinct_rows(posts.where(F.col("PostTypeId") == ANSWER), *cols)


def question_tags(posts: DataFrame, *cols: str, owned: bool = False) -> DataFrame:
    """One row per (question, distinct lower-cased tag) with extra ``cols``."""
    base = posts.where(F.col("PostTypeId") == QUESTION)
    if owned:
        base = base.where(F.col("OwnerUserId").isNotNull())
    q = distinct_rows(base, "Id", "Tags", *cols)
    return q.select("Id", *cols, F.explode(F.array_distinct(parse_tags("Tags"))).alias("tag"))


def with_totals(df: DataFrame, **aggs: Column) -> DataFrame:
    """Attach whole-table aggregates as constant columns.

    The aggregate is one row, computed as its own small job and attached as
    literals, so no single-partition window or cartesian join is needed.
    """
    row = df.agg(*[expr.alias(name) for name, expr in aggs.items()]).first()
    out = df
    for name in aggs:
        out = out.withColumn(name, F.lit(row[name]).cast("double"))
    return out


# ---------------------------------------------------------------- counts

def answer_counts(posts: DataFrame) -> DataFrame:
    """Answers per parent id, orphans included; unanswered questions absent."""
    a = answers(posts.where(F.col("ParentId").isNotNull()), "Id", "ParentId")
    return a.groupBy(F.col("ParentId").alias("parent_id")).agg(F.count(F.lit(1)).alias("answers"))


def answer_counts_sorted(posts: DataFrame) -> DataFrame:
    """Every answered parent id with its position in one total order.

    Order: answers descending, then parent id ascending.  Positions are
    computed block-wise so the numbering is spread over many tasks.
    """
    counted = answer_counts(posts)
    ranked = row_numbers(counted, [], [("answers", False)], "parent_id", out="position")
    return ranked.select("position", "parent_id", "answers").orderBy("position")


def top_answered(posts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` parent ids with most answers; ties by parent id descending."""
    top = answer_counts(posts).orderBy(F.desc("answers"), F.desc("parent_id")).limit(k)
    w = Window.orderBy(F.desc("answers"), F.desc("parent_id"))
    return top.select(F.row_number().over(w).alias("rank"), "parent_id", "answers")


def questions_by_tag_year(posts: DataFrame) -> DataFrame:
    """Questions per (year, tag); a tag repeated on one question counts twice."""
    q = questions(posts, "Id", "CreationDate", "Tags")
    tagged = q.select(F.year("CreationDate").alias("year"), F.explode(parse_tags("Tags")).alias("tag"))
    return tagged.groupBy("year", "tag").agg(F.count(F.lit(1)).alias("questions"))


def answer_stats(posts: DataFrame) -> DataFrame:
    """Every question with its answer count and total answer score (0 if none)."""
    q = questions(posts, "Id")
    a = answers(posts, "Id", "ParentId", "Score")
    per_parent = a.groupBy("ParentId").agg(
        F.count(F.lit(1)).alias("answer_count"),
        F.sum(F.coalesce(F.col("Score"), F.lit(0))).cast("bigint").alias("score_total"))
    joined = q.join(per_parent, q["Id"] == per_parent["ParentId"], "left")
    return joined.select(
        F.col("Id").alias("question_id"),
        F.coalesce("answer_count", F.lit(0)).cast("bigint").alias("answer_count"),
        F.coalesce("score_total", F.lit(0)).cast("bigint").alias("score_total"))


def question_info(posts: DataFrame) -> DataFrame:
    """Question id, owner and four-digit creation year (a string)."""
    q = questions(posts, "Id", "OwnerUserId", "CreationDate")
    return q.select(F.col("Id").alias("question_id"), F.col("OwnerUserId").alias("owner_user_id"),
                    F.date_format("CreationDate", "yyyy").alias("year"))


def user_year_activity(posts: DataFrame, users: DataFrame, comments: DataFrame) -> DataFrame:
    """Per (display name, year): questions, answers and comments drawn.

    Namesakes merge because the group is the stored display name.
    ``mean_answers`` is rounded half-up to two decimals from the exact ratio.
    """
    q = questions(posts.where(F.col("OwnerUserId").isNotNull()), "Id", "OwnerUserId", "CreationDate")
    n_answers = answer_counts(posts).withColumnRenamed("parent_id", "qid")
    n_comments = distinct_rows(comments, "Id", "PostId").groupBy(F.col("PostId").alias("qid")).agg(
        F.count(F.lit(1)).alias("comments"))
    u = users.select(F.col("Id").alias("uid"), F.col("DisplayName").alias("display_name"))
    per_q = (q.join(u, q["OwnerUserId"] == u["uid"], "inner")
             .join(n_answers, q["Id"] == n_answers["qid"], "left").drop("qid")
             .join(n_comments, q["Id"] == n_comments["qid"], "left")
             .select("display_name", F.year("CreationDate").alias("year"),
                     F.coalesce("answers", F.lit(0)).alias("answers"),
                     F.coalesce("comments", F.lit(0)).alias("comments")))
    g = per_q.groupBy("display_name", "year").agg(
        F.count(F.lit(1)).alias("questions"),
        F.sum("answers").cast("bigint").alias("total_answers"),
        F.sum("comments").cast("bigint").alias("total_comments"),
        F.max("answers").cast("bigint").alias("max_answers"))
    mean = F.round(F.col("total_answers").cast("decimal(20,0)") / F.col("questions").cast("decimal(20,0)"), 2)
    return g.select("display_name", "year", "questions", "total_answers", "total_comments",
                    mean.cast("double").alias("mean_answers"), "max_answers")


def tag_year_question_rank(posts: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Rank each year's questions carrying a listed tag by answer count.

    Ties break by question id, so ranks are unique.  Ranking is block-wise,
    so a tag-year holding most questions still spreads over many tasks.
    """
    wanted = sorted({t.strip().lower() for t in tags if t and t.strip()})
    qt = question_tags(posts, "CreationDate").where(F.col("tag").isin(wanted))
    counts = answer_counts(posts)
    joined = qt.join(counts, qt["Id"] == counts["parent_id"], "left").select(
        "tag", F.year("CreationDate").alias("year"), F.col("Id").alias("question_id"),
        F.coalesce("answers", F.lit(0)).cast("bigint").alias("answers"))
    ranked = row_numbers(joined, ["tag", "year"], [("answers", False)], "question_id", out="rank")
    return ranked.select("tag", "year", "question_id", "answers", F.col("rank").cast("int").alias("rank"))


def user_tag_yearly_change(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Questions per (display name, tag, year) and the change from the
    previous observed year of that (name, tag); the first year's change is 0."""
    qt = question_tags(posts, "OwnerUserId", "CreationDate", owned=True)
    u = users.select(F.col("Id").alias("uid"), F.col("DisplayName").alias("display_name"))
    named = qt.join(u, qt["OwnerUserId"] == u["uid"], "inner")
    g = named.groupBy("display_name", "tag", F.year("CreationDate").alias("year")).agg(
        F.count(F.lit(1)).alias("questions"))
    w = Window.partitionBy("display_name", "tag").orderBy("year")
    prev = F.lag("questions").over(w)
    return g.withColumn("change", (F.col("questions") - F.coalesce(prev, F.col("questions"))).cast("bigint"))


def tag_monthly_activity(posts: DataFrame, answer_weight: float = 0.5) -> DataFrame:
    """Per (tag, month): 1 per question plus ``answer_weight`` per answer.

    An answer is dated by its own creation month and tagged by its question.
    """
    qt = question_tags(posts, "CreationDate")
    asked = qt.select("tag", year_month("CreationDate").alias("month"), F.lit(1.0).alias("w"))
    a = answers(posts.where(F.col("ParentId").isNotNull()), "Id", "ParentId", "CreationDate")
    tags_of = qt.select(F.col("Id").alias("qid"), "tag")
    answered = a.join(tags_of, a["ParentId"] == tags_of["qid"], "inner").select(
        "tag", year_month("CreationDate").alias("month"), F.lit(float(answer_weight)).alias("w"))
    return asked.unionByName(answered).groupBy("tag", "month").agg(F.sum("w").alias("activity"))


def tag_trends(activity: DataFrame, last_n: int = 6) -> DataFrame:
    """Growth label per tag from the mean of its last ``last_n`` monthly deltas.

    Deltas compare consecutive *observed* months (empty months are skipped);
    a tag seen in one month has no delta and no row.
    """
    by_month = Window.partitionBy("tag").orderBy("month")
    deltas = activity.withColumn("delta", F.col("activity") - F.lag("activity").over(by_month)).where(
        F.col("delta").isNotNull())
    latest = Window.partitionBy("tag").orderBy(F.desc("month"))
    last = deltas.withColumn("k", F.row_number().over(latest)).where(F.col("k") <= last_n)
    g = last.groupBy("tag").agg(F.avg("delta").alias("mean"), F.count(F.lit(1)).cast("int").alias("months_used"))
    trend = (F.when(F.col("mean") > 0, "CRECIMIENTO").when(F.col("mean") < 0, "DECLIVE").otherwise("ESTABLE"))
    return g.select("tag", trend.alias("trend"), F.bround("mean", 1).alias("mean_delta"), "months_used")


def duplicate_ids(df: DataFrame, key: str = "Id") -> DataFrame:
    """Keys carried by more than one row, with the number of rows."""
    return (df.groupBy(F.col(key).alias("id")).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


def orphan_references(posts: DataFrame, users: DataFrame, comments: DataFrame,
                      votes: DataFrame) -> DataFrame:
    """Non-null references whose parent row does not exist."""
    post_ids = distinct_rows(posts, "Id")
    question_ids = distinct_rows(posts.where(F.col("PostTypeId") == QUESTION), "Id")
    user_ids = users.select("Id")

    def missing(child: DataFrame, child_id: str, ref: str, parents: DataFrame, relation: str) -> DataFrame:
        c = distinct_rows(child.where(F.col(ref).isNotNull()), child_id, ref)
        keys = parents.select(F.col("Id").alias("_parent"))
        gone = c.join(keys, c[ref] == keys["_parent"], "left_anti")
        return gone.select(F.lit(relation).alias("relation"), F.col(child_id).alias("child_id"),
                           F.col(ref).alias("missing_id"))

    parts = [
        missing(posts.where(F.col("PostTypeId") == ANSWER), "Id", "ParentId", question_ids, "answer_parent"),
        missing(posts.where(F.col("PostTypeId") == QUESTION), "Id", "AcceptedAnswerId", post_ids,
                "accepted_answer"),
        missing(posts, "Id", "OwnerUserId", user_ids, "post_owner"),
        missing(comments, "Id", "PostId", post_ids, "comment_post"),
        missing(votes, "Id", "PostId", post_ids, "vote_post"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def answer_counter_mismatches(posts: DataFrame) -> DataFrame:
    """Answered questions whose stored ``AnswerCount`` (null as 0) is wrong."""
    q = questions(posts, "Id", "AnswerCount")
    counts = answer_counts(posts)
    j = q.join(counts, q["Id"] == counts["parent_id"], "inner")
    stored = F.coalesce(F.col("AnswerCount"), F.lit(0)).cast("int")
    return j.where(stored != F.col("answers")).select(
        F.col("Id").alias("question_id"), stored.alias("stored"), F.col("answers").alias("actual"))


def time_span(posts: DataFrame, ts: str = "CreationDate") -> DataFrame:
    """Earliest and latest value of ``ts``."""
    return posts.agg(utc_timestamp(F.min(ts)).alias("first"), utc_timestamp(F.max(ts)).alias("last"))


def popular_questions(posts: DataFrame, min_views: int = 500, min_answers: int = 2,
                      min_score: int = 5, max_score: int = 50) -> DataFrame:
    """Questions with views > ``min_views``, stored answers > ``min_answers``
    and score in [``min_score``, ``max_score``]; nulls fail every test."""
    base = posts.where((F.col("PostTypeId") == QUESTION) & (F.col("ViewCount") > min_views)
                       & (F.col("AnswerCount") > min_answers)
                       & F.col("Score").between(min_score, max_score))
    return distinct_rows(base, "Id", "ViewCount", "AnswerCount", "Score").select(
        F.col("Id").alias("question_id"), F.col("ViewCount").alias("views"),
        F.col("AnswerCount").alias("answer_count"), F.col("Score").alias("score"))


def question_owner_reputation(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Questions with a known owner, with the owner's reputation and name."""
    q = questions(posts.where(F.col("OwnerUserId").isNotNull()), "Id", "OwnerUserId")
    u = users.select(F.col("Id").alias("uid"), "Reputation", "DisplayName")
    return q.join(u, q["OwnerUserId"] == u["uid"], "inner").select(
        F.col("Id").alias("question_id"), F.col("Reputation").alias("reputation"),
        F.col("DisplayName").alias("display_name"))


def questions_with_owner_names(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Owned questions with the owner's display name (null when unknown)."""
    q = questions(posts.where(F.col("OwnerUserId").isNotNull()),
                  "Id", "OwnerUserId", "CreationDate", "Score", "Title")
    u = users.select(F.col("Id").alias("uid"), F.col("DisplayName").alias("display_name"))
    return q.join(u, q["OwnerUserId"] == u["uid"], "left").select(
        F.col("Id").alias("question_id"), F.col("OwnerUserId").alias("owner_user_id"),
        utc_timestamp("CreationDate").alias("creation_date"), F.col("Score").alias("score"),
        F.col("Title").alias("title"), "display_name")


def event_facts(posts: DataFrame, comments: DataFrame, votes: DataFrame, users: DataFrame) -> DataFrame:
    """All forum events in one table.

    ``event_type``: 1 question, 2 answer, 3 comment, 4 vote, 5 sign-up.
    Columns that do not apply to an event are null.
    """
    q = questions(posts, "Id", "AcceptedAnswerId", "OwnerUserId", "CreationDate").select(
        F.lit(1).alias("event_type"), "CreationDate", F.col("Id").alias("post_id"),
        F.col("AcceptedAnswerId").alias("accepted_answer_id"), F.col("OwnerUserId").alias("user_id"))
    a = answers(posts, "Id", "ParentId", "OwnerUserId", "CreationDate").select(
        F.lit(2).alias("event_type"), "CreationDate", F.col("Id").alias("post_id"),
        F.col("ParentId").alias("parent_id"), F.col("OwnerUserId").alias("user_id"))
    c = distinct_rows(comments, "Id", "PostId", "UserId", "CreationDate").select(
        F.lit(3).alias("event_type"), "CreationDate", F.col("Id").alias("comment_id"),
        F.col("PostId").alias("post_id"), F.col("UserId").alias("user_id"))
    v = distinct_rows(votes, "Id", "PostId", "UserId", "CreationDate").select(
        F.lit(4).alias("event_type"), "CreationDate", F.col("Id").alias("vote_id"),
        F.col("PostId").alias("post_id"), F.col("UserId").alias("user_id"))
    s = distinct_rows(users, "Id", "CreationDate").select(
        F.lit(5).alias("event_type"), "CreationDate", F.col("Id").alias("user_id"))
    out = q.unionByName(a, allowMissingColumns=True)
    for part in (c, v, s):
        out = out.unionByName(part, allowMissingColumns=True)
    return out.select(
        F.col("event_type").cast("tinyint"), utc_timestamp("CreationDate").alias("creation_date"),
        F.col("post_id").cast("bigint"), F.col("parent_id").cast("bigint"),
        F.col("accepted_answer_id").cast("bigint"), F.col("user_id").cast("bigint"),
        F.col("comment_id").cast("bigint"), F.col("vote_id").cast("bigint"))


def time_to_first_question(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Hours from sign-up to each user's first question, and the means."""
    return first_question_totals(first_question_lags(posts, users))


def first_question_totals(lags: DataFrame) -> DataFrame:
    """Attach the mean lag in hours and days to per-user lag rows."""
    return with_totals(lags, mean_lag_hours=F.avg("lag_hours"), mean_lag_days=F.avg("lag_hours") / F.lit(24.0))


def first_question_lags(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Per user with a question: hours from sign-up to the first question (negatives kept)."""
    first = questions(posts.where(F.col("OwnerUserId").isNotNull()), "Id", "OwnerUserId", "CreationDate") \
        .groupBy("OwnerUserId").agg(F.min("CreationDate").alias("first_q"))
    u = users.select(F.col("Id").alias("user_id"), F.col("CreationDate").alias("signed_up"))
    return first.join(u, first["OwnerUserId"] == u["user_id"], "inner").select(
        "user_id", hours_between("first_q", "signed_up").alias("lag_hours"))


def time_to_answer(posts: DataFrame) -> DataFrame:
    """Hours from each question to its first and to its accepted answer, with both means."""
    return answer_lag_totals(answer_lags(posts))


def answer_lag_totals(lags: DataFrame) -> DataFrame:
    """Attach the means of both lags (each over its non-null rows)."""
    return with_totals(lags, mean_first_hours=F.avg("first_answer_hours"),
                       mean_accepted_hours=F.avg("accepted_answer_hours"))


def answer_lags(posts: DataFrame) -> DataFrame:
    """Per question: hours to the first answer and to the accepted answer.

    First answers are pre-aggregated per parent (so a hot question is one
    row before the join); the accepted answer joins on its unique id.
    """
    q = questions(posts, "Id", "AcceptedAnswerId", "CreationDate")
    a = answers(posts.where(F.col("ParentId").isNotNull()), "Id", "ParentId", "CreationDate")
    first = a.groupBy(F.col("ParentId").alias("fid")).agg(F.min("CreationDate").alias("first_at"))
    acc = a.select(F.col("Id").alias("aid"), F.col("ParentId").alias("apid"),
                   F.col("CreationDate").alias("accepted_at"))
    j = (q.join(first, q["Id"] == first["fid"], "left")
         .join(acc, (q["AcceptedAnswerId"] == acc["aid"]) & (q["Id"] == acc["apid"]), "left"))
    return j.select(F.col("Id").alias("question_id"),
                    hours_between("first_at", "CreationDate").alias("first_answer_hours"),
                    hours_between("accepted_at", "CreationDate").alias("accepted_answer_hours"))


def answer_ratio(users: DataFrame, posts: DataFrame, fill_zero: bool = True) -> DataFrame:
    """Per user: posts, answers and answers / posts (0 without posts)."""
    p = distinct_rows(posts.where(F.col("OwnerUserId").isNotNull()), "Id", "OwnerUserId", "PostTypeId")
    per_owner = p.groupBy("OwnerUserId").agg(
        F.count(F.lit(1)).alias("total_posts"),
        F.count_if(F.col("PostTypeId") == ANSWER).alias("answers"))
    u = users.select(F.col("Id").alias("user_id"))
    j = u.join(per_owner, u["user_id"] == per_owner["OwnerUserId"], "left")
    total = F.col("total_posts")
    ans = F.col("answers")
    if fill_zero:
        total = F.coalesce(total, F.lit(0))
        ans = F.coalesce(ans, F.lit(0))
    ratio = F.try_divide(ans.cast("double"), total.cast("double"))
    if fill_zero:
        ratio = F.coalesce(ratio, F.lit(0.0))
    return j.select("user_id", total.cast("bigint").alias("total_posts"),
                    ans.cast("bigint").alias("answers"), ratio.alias("ratio"))


# Answer-share bands in display order: 0%, thirteen-wide steps of nine points, 100%.
RATIO_BANDS = ["0%"] + [f"{s}-{s + 8}%" for s in range(1, 92, 9)] + ["100%"]


def ratio_band(ratio: Column) -> Column:
    """Band label of a share in [0, 1] (see ``RATIO_BANDS``)."""
    p = ratio * F.lit(100.0)
    start = (F.floor(p / 9) * 9 + 1).cast("int")
    label = F.when(start > 91, F.lit("91-99%")).otherwise(
        F.concat(start.cast("string"), F.lit("-"), (start + 8).cast("string"), F.lit("%")))
    return F.when(p == 0, "0%").when(p == 100, "100%").otherwise(label)


def answer_ratio_histogram(ratios: DataFrame) -> DataFrame:
    """Users per answer-share band; all 13 bands present, empty ones 0."""
    counted = ratios.groupBy(ratio_band(F.col("ratio")).alias("band")).agg(F.count(F.lit(1)).alias("users"))
    bands = ratios.sparkSession.createDataFrame([(b, i) for i, b in enumerate(RATIO_BANDS)], "band string, pos int")
    # The band list has a fixed 13 rows, so broadcasting it is always safe.
    return F.broadcast(bands).join(counted, "band", "left").select(
        "band", F.coalesce("users", F.lit(0)).cast("bigint").alias("users"), "pos").orderBy("pos").drop("pos")


def tags_per_user(posts: DataFrame) -> DataFrame:
    """Owner to a map of tag to the number of their questions carrying it."""
    qt = question_tags(posts, "OwnerUserId", owned=True)
    per = qt.groupBy("OwnerUserId", "tag").agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy(F.col("OwnerUserId").alias("user_id")).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("tag", "n")))).alias("tags"))


def users_per_tag_rows(posts: DataFrame) -> DataFrame:
    """Distinct (tag, asker) rows: the unbounded form of :func:`users_per_tag`."""
    qt = question_tags(posts, "OwnerUserId", owned=True)
    return qt.select("tag", F.col("OwnerUserId").alias("user_id")).distinct()


def users_per_tag(posts: DataFrame) -> DataFrame:
    """Tag to the ascending array of distinct askers and its length."""
    rows = users_per_tag_rows(posts)
    return rows.groupBy("tag").agg(F.array_sort(F.collect_list("user_id")).alias("users")).select(
        "tag", "users", F.size("users").cast("bigint").alias("n_users"))


def questions_per_user_histogram(posts: DataFrame) -> DataFrame:
    """How many askers asked exactly n questions, for each n >= 1."""
    q = questions(posts.where(F.col("OwnerUserId").isNotNull()), "Id", "OwnerUserId")
    per_user = q.groupBy("OwnerUserId").agg(F.count(F.lit(1)).alias("questions"))
    return per_user.groupBy("questions").agg(F.count(F.lit(1)).alias("users"))


def answers_per_user_histogram(posts: DataFrame, users: DataFrame) -> DataFrame:
    """How many users gave exactly n answers, n = 0 included."""
    a = answers(posts.where(F.col("OwnerUserId").isNotNull()), "Id", "OwnerUserId")
    per_user = a.groupBy("OwnerUserId").agg(F.count(F.lit(1)).alias("n"))
    u = users.select("Id")  # user ids are unique
    j = u.join(per_user, u["Id"] == per_user["OwnerUserId"], "left")
    return j.groupBy(F.coalesce("n", F.lit(0)).cast("bigint").alias("answers")).agg(
        F.count(F.lit(1)).alias("users"))


def answered_edges(posts: DataFrame) -> DataFrame:
    """Distinct (answerer, asker) pairs: ``answerer`` answered a question of ``asker``."""
    a = answers(posts.where(F.col("OwnerUserId").isNotNull() & F.col("ParentId").isNotNull()),
                "Id", "ParentId", "OwnerUserId")
    q = questions(posts.where(F.col("OwnerUserId").isNotNull()), "Id", "OwnerUserId").select(
        F.col("Id").alias("qid"), F.col("OwnerUserId").alias("asker"))
    return a.join(q, a["ParentId"] == q["qid"], "inner").select(
        F.col("OwnerUserId").alias("answerer"), "asker").distinct()


def reciprocal_pairs(posts: DataFrame) -> DataFrame:
    """Unordered pairs (a < b) of users who answered each other's questions."""
    e = answered_edges(posts).where(F.col("answerer") != F.col("asker"))
    rev = e.select(F.col("answerer").alias("r_asker"), F.col("asker").alias("r_answerer"))
    both = e.join(rev, (e["answerer"] == rev["r_answerer"]) & (e["asker"] == rev["r_asker"]), "left_semi")
    return both.where(F.col("answerer") < F.col("asker")).select(
        F.col("answerer").alias("user_a"), F.col("asker").alias("user_b"))


def user_daily_activity(posts: DataFrame) -> DataFrame:
    """Questions asked and answers given per (user, UTC day)."""
    p = distinct_rows(posts.where(F.col("OwnerUserId").isNotNull() & F.col("PostTypeId").isin(QUESTION, ANSWER)),
                      "Id", "OwnerUserId", "PostTypeId", "CreationDate")
    return p.groupBy(F.col("OwnerUserId").alias("user_id"), F.to_date("CreationDate").alias("activity_date")).agg(
        F.count_if(F.col("PostTypeId") == QUESTION).alias("questions_asked"),
        F.count_if(F.col("PostTypeId") == ANSWER).alias("answers_given"))


def question_score_stats_by_month(posts: DataFrame) -> DataFrame:
    """Per month: question count and max, min and mean (double) score."""
    q = questions(posts, "Id", "CreationDate", "Score")
    return q.groupBy(year_month("CreationDate").alias("month")).agg(
        F.count(F.lit(1)).alias("questions"), F.max("Score").alias("max_score"),
        F.min("Score").alias("min_score"), F.avg("Score").alias("mean_score"))


def answers_by_question(posts: DataFrame) -> DataFrame:
    """Answer rows keyed by (parent_id, creation_date, answer_id), one per key."""
    a = answers(posts, "Id", "ParentId", "CreationDate", "OwnerUserId", "Score")
    keyed = a.where(F.col("Id").isNotNull() & F.col("ParentId").isNotNull() & F.col("CreationDate").isNotNull())
    out = keyed.select(F.col("ParentId").alias("parent_id"), utc_timestamp("CreationDate").alias("creation_date"),
                       F.col("Id").alias("answer_id"), F.col("OwnerUserId").alias("owner_user_id"),
                       F.col("Score").alias("score"))
    return out.dropDuplicates(["parent_id", "creation_date", "answer_id"])


def match_folded(df: DataFrame, col: str, value: str) -> DataFrame:
    """Rows whose ``col`` equals ``value`` ignoring case and accents.

    Uses the case- and accent-insensitive Unicode collation; whitespace
    stays significant.
    """
    return df.where(F.collate(F.col(col), "UNICODE_CI_AI") == F.collate(F.lit(value), "UNICODE_CI_AI"))


def user_name_lookup(users: DataFrame, name: str) -> DataFrame:
    """Users whose display name equals ``name`` ignoring case and accents."""
    return match_folded(users, "DisplayName", name).select(
        F.col("Id").alias("user_id"), F.col("DisplayName").alias("display_name"),
        F.col("Reputation").alias("reputation"))


def working_day_posts(posts: DataFrame, holidays: Sequence = (), yearly: Sequence[str] = ()) -> DataFrame:
    """Posts with score >= 0 created Monday to Friday (UTC) outside holidays.

    ``holidays`` are dates; ``yearly`` are ``MM-dd`` days that recur every
    year.  Both lists are parameters of bounded size, evaluated in-line.
    """
    p = distinct_rows(posts.where(F.col("Score") >= 0), "Id", "PostTypeId", "CreationDate", "Score")
    day = F.to_date("CreationDate")
    keep = F.dayofweek(day).between(2, 6)
    if holidays:
        keep = keep & ~day.isin([F.lit(h).cast("date") for h in holidays])
    if yearly:
        keep = keep & ~F.date_format(day, "MM-dd").isin(list(yearly))
    return p.where(keep).select(F.col("Id").alias("post_id"), F.col("PostTypeId").alias("post_type_id"),
                                utc_timestamp("CreationDate").alias("creation_date"), F.col("Score").alias("score"))


def responsiveness(posts: DataFrame) -> DataFrame:
    """Per answerer: answers to existing questions and mean response hours."""
    a = answers(posts.where(F.col("OwnerUserId").isNotNull()), "Id", "ParentId", "OwnerUserId", "CreationDate")
    q = questions(posts, "Id", "CreationDate").select(F.col("Id").alias("qid"), F.col("CreationDate").alias("asked"))
    j = a.join(q, a["ParentId"] == q["qid"], "inner")
    return j.groupBy(F.col("OwnerUserId").alias("user_id")).agg(
        F.count(F.lit(1)).alias("answers"), F.avg(hours_between("CreationDate", "asked")).alias("mean_hours"))


def questions_by_owner(posts: DataFrame) -> DataFrame:
    """One row per owned question, keyed by owner, creation time and question id."""
    stored = {"owner_user_id": "OwnerUserId", "creation_date": "CreationDate", "question_id": "Id", "title": "Title", "body": "Body",
              "tags": "Tags", "score": "Score", "view_count": "ViewCount", "answer_count": "AnswerCount", "accepted_answer_id": "AcceptedAnswerId"}
    owned = posts.where((F.col("PostTypeId") == QUESTION) & F.col("OwnerUserId").isNotNull() & F.col("CreationDate").isNotNull())
    return owned.dropDuplicates(["Id"]).select(
        *[F.col(c).alias(name) for name, c in stored.items()], F.year("CreationDate").alias("year"),
        F.month("CreationDate").alias("month"), year_month("CreationDate").alias("year_month"))


def retention_cohorts(users: DataFrame, posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per sign-up month, how many of its users wrote something in each later month.

    Months are counted as integers.  Activity is reduced to distinct (user,
    month) pairs before it meets the users, so prolific accounts cost a few
    rows.  Months without activity are kept, up to the last month with a
    sign-up or activity.
    """
    month = lambda c: (F.year(c) * 12 + F.month(c) - 1)
    joined = users.select(F.col("Id").alias("user_id"), month("CreationDate").alias("cohort"))
    wrote = (posts.where(F.col("PostTypeId").isin(QUESTION, ANSWER)).select(F.col("OwnerUserId").alias("user_id"), month("CreationDate").alias("active"))
             .unionByName(comments.select(F.col("UserId").alias("user_id"), month("CreationDate").alias("active"))).distinct())
    active = wrote.join(joined, "user_id").groupBy("cohort", "active").agg(F.countDistinct("user_id").alias("active_users"))
    sizes = joined.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    # One row per month, so both sides of the last joins are small.
    active, sizes = staged(active, "active_cohorts"), staged(sizes, "cohorts")
    last = active.select(F.col("active").alias("m")).union(sizes.select("cohort")).agg(F.max("m")).first()[0]
    months = sizes.withColumn("active", F.explode(F.sequence("cohort", F.lit(last).cast("int"))))
    filled = months.join(active, ["cohort", "active"], "left").withColumn("active_users", F.coalesce("active_users", F.lit(0)))
    label = F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1)
    return filled.select(label.alias("cohort_month"), (F.col("active") - F.col("cohort")).alias("month_number"), "cohort_size",
                         "active_users", (F.col("active_users") / F.col("cohort_size")).alias("retention"))
