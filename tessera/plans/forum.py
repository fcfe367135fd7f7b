"""Ready-made forum jobs over a folder of dump tables.

Each job takes ``(spark, root)`` where ``root`` holds ``posts.parquet``,
``users.parquet``, ``comments.parquet`` and ``votes.parquet``, and returns a
DataFrame.  Jobs whose results feed later jobs also write them to the shared
work area.  Where plain SQL can state the result, the SQL is kept here as a
constant named for what it computes; it runs on any engine that exposes the
tables as views under their names and is used to test the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import forum as fo
from tessera.operators import similar
from tessera.operators.layout import file_ranges, files_for, folder_bytes, read_key, write_clustered
from tessera.operators.merges import RANGE_WIDTH, latest_change, merge_into_ranges, store_in_ranges
from tessera.operators.ranking import value_ranks
from tessera.operators.repair import repair_posts, repair_report
from tessera.operators.threads import thread_pages
from tessera.plans.common import COMMENTS, POSTS, USERS, VOTES, load, output_dir, staged
from tessera.sources import materialize, table_path, write_csv, write_parquet
from tessera.sources.csv import POSTS_SCHEMA

# Tags studied by the per-tag ranking job unless others are given.
DEFAULT_STUDY_TAGS = ("python", "javascript", "java")

# Display name looked up by the name-lookup job unless another is given.
DEFAULT_LOOKUP_NAME = "noemi molina"

ANSWERS_PER_QUESTION_SQL = """
SELECT ParentId AS parent_id, count(*) AS answers
FROM (SELECT DISTINCT Id, ParentId FROM posts WHERE PostTypeId = 2 AND ParentId IS NOT NULL)
GROUP BY ParentId
"""


def answers_per_question(spark: SparkSession, root: str) -> DataFrame:
    """Answers per parent id, including parents that no longer exist."""
    return fo.answer_counts(load(spark, root, POSTS))


ANSWER_COUNTS_SORTED_SQL = """
SELECT row_number() OVER (ORDER BY answers DESC, parent_id ASC) AS position, parent_id, answers
FROM (SELECT ParentId AS parent_id, count(*) AS answers
      FROM (SELECT DISTINCT Id, ParentId FROM posts WHERE PostTypeId = 2 AND ParentId IS NOT NULL)
      GROUP BY ParentId)
ORDER BY position
"""


def answer_counts_sorted(spark: SparkSession, root: str) -> DataFrame:
    """All answered parent ids in one total order by answer count."""
    return fo.answer_counts_sorted(load(spark, root, POSTS))


TOP_ANSWERED_QUESTIONS_SQL = """
SELECT row_number() OVER (ORDER BY answers DESC, parent_id DESC)::INTEGER AS rank, parent_id, answers
FROM (SELECT ParentId AS parent_id, count(*) AS answers
      FROM (SELECT DISTINCT Id, ParentId FROM posts WHERE PostTypeId = 2 AND ParentId IS NOT NULL)
      GROUP BY ParentId)
ORDER BY answers DESC, parent_id DESC
LIMIT 20
"""


def top_answered_questions(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` parent ids with the most answers (ties: larger id first)."""
    return fo.top_answered(load(spark, root, POSTS), k)


QUESTIONS_BY_TAG_YEAR_SQL = """
SELECT year(CreationDate) AS year, tag, count(*) AS questions
FROM (SELECT unnest(regexp_extract_all(lower(coalesce(Tags, '')), '<([^<>]+)>', 1)) AS tag,
             CreationDate
      FROM (SELECT DISTINCT Id, CreationDate, Tags FROM posts WHERE PostTypeId = 1))
GROUP BY 1, 2
"""


def questions_by_tag_year(spark: SparkSession, root: str) -> DataFrame:
    """Number of questions per year and tag."""
    return fo.questions_by_tag_year(load(spark, root, POSTS))


QUESTION_ANSWER_STATS_SQL = """
SELECT q.Id AS question_id, coalesce(a.n, 0)::BIGINT AS answer_count, coalesce(a.s, 0)::BIGINT AS score_total
FROM (SELECT DISTINCT Id FROM posts WHERE PostTypeId = 1) q
LEFT JOIN (SELECT ParentId, count(*) AS n, sum(coalesce(Score, 0)) AS s
           FROM (SELECT DISTINCT Id, ParentId, Score FROM posts WHERE PostTypeId = 2)
           GROUP BY ParentId) a ON a.ParentId = q.Id
"""


def question_answer_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per question, answer count and total answer score; written as Parquet."""
    stats = fo.answer_stats(load(spark, root, POSTS))
    return materialize(stats, output_dir(spark, "question_answer_stats"))


QUESTION_INFO_SQL = """
SELECT Id AS question_id, OwnerUserId AS owner_user_id, strftime(CreationDate, '%Y') AS year
FROM (SELECT DISTINCT Id, OwnerUserId, CreationDate FROM posts WHERE PostTypeId = 1)
"""


def question_info(spark: SparkSession, root: str) -> DataFrame:
    """Question id, owner and creation year; written as Parquet."""
    info = fo.question_info(load(spark, root, POSTS))
    return materialize(info, output_dir(spark, "question_info"))


USER_YEAR_ACTIVITY_SQL = """
WITH q AS (SELECT DISTINCT Id, OwnerUserId, CreationDate FROM posts
           WHERE PostTypeId = 1 AND OwnerUserId IS NOT NULL),
a AS (SELECT ParentId, count(*) AS n FROM (SELECT DISTINCT Id, ParentId FROM posts
      WHERE PostTypeId = 2 AND ParentId IS NOT NULL) GROUP BY ParentId),
c AS (SELECT PostId, count(*) AS n FROM (SELECT DISTINCT Id, PostId FROM comments) GROUP BY PostId),
per_q AS (SELECT u.DisplayName AS display_name, year(q.CreationDate) AS year,
                 coalesce(a.n, 0) AS answers, coalesce(c.n, 0) AS comments
          FROM q JOIN users u ON u.Id = q.OwnerUserId
          LEFT JOIN a ON a.ParentId = q.Id LEFT JOIN c ON c.PostId = q.Id)
SELECT display_name, year, count(*) AS questions, sum(answers)::BIGINT AS total_answers,
       sum(comments)::BIGINT AS total_comments,
       round(sum(answers)::DECIMAL(38, 10) / count(*), 2)::DOUBLE AS mean_answers,
       max(answers)::BIGINT AS max_answers
FROM per_q GROUP BY display_name, year
"""


def user_year_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per display name and year: questions, answers and comments drawn; also a headed CSV."""
    result = fo.user_year_activity(load(spark, root, POSTS), load(spark, root, USERS),
                                   load(spark, root, COMMENTS))
    out = output_dir(spark, "user_year_activity")
    table = materialize(result, out + "/table")
    write_csv(table.orderBy("display_name", "year"), out + "/csv")
    return table


TAG_YEAR_QUESTION_RANK_SQL = """
WITH q AS (SELECT DISTINCT Id, CreationDate, Tags FROM posts WHERE PostTypeId = 1),
qt AS (SELECT DISTINCT Id, CreationDate,
              unnest(list_distinct(regexp_extract_all(lower(coalesce(Tags, '')), '<([^<>]+)>', 1))) AS tag FROM q),
a AS (SELECT ParentId, count(*) AS n FROM (SELECT DISTINCT Id, ParentId FROM posts
      WHERE PostTypeId = 2 AND ParentId IS NOT NULL) GROUP BY ParentId)
SELECT tag, year(CreationDate) AS year, Id AS question_id, coalesce(a.n, 0)::BIGINT AS answers,
       row_number() OVER (PARTITION BY tag, year(CreationDate)
                          ORDER BY coalesce(a.n, 0) DESC, Id ASC)::INTEGER AS rank
FROM qt LEFT JOIN a ON a.ParentId = qt.Id
WHERE tag IN ('python', 'javascript', 'java')
"""


def tag_year_question_rank(spark: SparkSession, root: str,
                           tags: Sequence[str] = DEFAULT_STUDY_TAGS) -> DataFrame:
    """For listed tags, rank each year's questions by answers; also one ordered CSV file."""
    ranked = fo.tag_year_question_rank(load(spark, root, POSTS), tags)
    out = output_dir(spark, "tag_year_question_rank")
    table = materialize(ranked, out + "/table")
    write_csv(table.orderBy("tag", "year", "rank"), out + "/ranking.csv", single_file=True)
    return table


USER_TAG_YEARLY_CHANGE_SQL = """
WITH qt AS (SELECT DISTINCT Id, OwnerUserId, CreationDate,
                   unnest(list_distinct(regexp_extract_all(lower(coalesce(Tags, '')), '<([^<>]+)>', 1))) AS tag
            FROM (SELECT DISTINCT Id, OwnerUserId, CreationDate, Tags FROM posts
                  WHERE PostTypeId = 1 AND OwnerUserId IS NOT NULL)),
g AS (SELECT u.DisplayName AS display_name, tag, year(qt.CreationDate) AS year, count(*) AS questions
      FROM qt JOIN users u ON u.Id = qt.OwnerUserId GROUP BY 1, 2, 3)
SELECT display_name, tag, year, questions,
       (questions - coalesce(lag(questions) OVER (PARTITION BY display_name, tag ORDER BY year),
                             questions))::BIGINT AS change
FROM g
"""


def user_tag_yearly_change(spark: SparkSession, root: str) -> DataFrame:
    """Questions per display name, tag and year, with the change from the previous observed year."""
    return fo.user_tag_yearly_change(load(spark, root, POSTS), load(spark, root, USERS))


TECHNOLOGY_TRENDS_SQL = """
WITH qt AS (SELECT DISTINCT Id, CreationDate,
                   unnest(list_distinct(regexp_extract_all(lower(coalesce(Tags, '')), '<([^<>]+)>', 1))) AS tag
            FROM (SELECT DISTINCT Id, CreationDate, Tags FROM posts WHERE PostTypeId = 1)),
a AS (SELECT DISTINCT Id, ParentId, CreationDate FROM posts WHERE PostTypeId = 2 AND ParentId IS NOT NULL),
ev AS (SELECT tag, strftime(CreationDate, '%Y-%m') AS month, 1.0 AS w FROM qt
       UNION ALL
       SELECT qt.tag, strftime(a.CreationDate, '%Y-%m') AS month, 0.5 AS w FROM a JOIN qt ON qt.Id = a.ParentId),
act AS (SELECT tag, month, sum(w) AS activity FROM ev GROUP BY 1, 2),
d AS (SELECT tag, month, activity - lag(activity) OVER (PARTITION BY tag ORDER BY month) AS delta FROM act),
l AS (SELECT tag, delta, row_number() OVER (PARTITION BY tag ORDER BY month DESC) AS k
      FROM d WHERE delta IS NOT NULL)
SELECT tag,
       CASE WHEN avg(delta) > 0 THEN 'CRECIMIENTO' WHEN avg(delta) < 0 THEN 'DECLIVE' ELSE 'ESTABLE' END AS trend,
       round_even(avg(delta), 1)::DOUBLE AS mean_delta, count(*)::INTEGER AS months_used
FROM l WHERE k <= 6 GROUP BY tag
"""


def technology_trends(spark: SparkSession, root: str) -> DataFrame:
    """Growth, decline or stable label per tag from its last six monthly changes; also TSV."""
    posts = load(spark, root, POSTS)
    trends = fo.tag_trends(fo.tag_monthly_activity(posts))
    out = output_dir(spark, "technology_trends")
    table = materialize(trends, out + "/table")
    write_csv(table, out + "/tsv", sep="\t", header=False)
    return table


DUPLICATE_POST_IDS_SQL = """
SELECT Id AS id, count(*) AS rows FROM posts GROUP BY Id HAVING count(*) > 1
"""


def duplicate_post_ids(spark: SparkSession, root: str) -> DataFrame:
    """Post ids carried by more than one row."""
    return fo.duplicate_ids(load(spark, root, POSTS, "Id"))


ORPHAN_REFERENCES_SQL = """
WITH p AS (SELECT DISTINCT Id, PostTypeId, ParentId, AcceptedAnswerId, OwnerUserId FROM posts)
SELECT DISTINCT 'answer_parent' AS relation, Id AS child_id, ParentId AS missing_id FROM p
 WHERE PostTypeId = 2 AND ParentId IS NOT NULL
   AND ParentId NOT IN (SELECT Id FROM p WHERE PostTypeId = 1)
UNION ALL
SELECT DISTINCT 'accepted_answer', Id, AcceptedAnswerId FROM p
 WHERE PostTypeId = 1 AND AcceptedAnswerId IS NOT NULL AND AcceptedAnswerId NOT IN (SELECT Id FROM p)
UNION ALL
SELECT DISTINCT 'post_owner', Id, OwnerUserId FROM p
 WHERE OwnerUserId IS NOT NULL AND OwnerUserId NOT IN (SELECT Id FROM users)
UNION ALL
SELECT DISTINCT 'comment_post', Id, PostId FROM comments WHERE PostId NOT IN (SELECT Id FROM p)
UNION ALL
SELECT DISTINCT 'vote_post', Id, PostId FROM votes WHERE PostId NOT IN (SELECT Id FROM p)
"""


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """References to posts or users that do not exist."""
    return fo.orphan_references(load(spark, root, POSTS), load(spark, root, USERS),
                                load(spark, root, COMMENTS), load(spark, root, VOTES))


ANSWER_COUNTER_MISMATCHES_SQL = """
SELECT q.Id AS question_id, coalesce(q.AnswerCount, 0)::INTEGER AS stored, a.n AS actual
FROM (SELECT DISTINCT Id, AnswerCount FROM posts WHERE PostTypeId = 1) q
JOIN (SELECT ParentId, count(*) AS n FROM (SELECT DISTINCT Id, ParentId FROM posts
      WHERE PostTypeId = 2 AND ParentId IS NOT NULL) GROUP BY ParentId) a ON a.ParentId = q.Id
WHERE coalesce(q.AnswerCount, 0) <> a.n
"""


def answer_counter_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Answered questions whose stored answer counter differs from the real count."""
    return fo.answer_counter_mismatches(load(spark, root, POSTS))


FORUM_TIME_SPAN_SQL = """
SELECT min(CreationDate) AS first, max(CreationDate) AS last FROM posts
"""


def forum_time_span(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest post creation time."""
    return fo.time_span(load(spark, root, POSTS, "CreationDate"))


POPULAR_QUESTIONS_FILTER_SQL = """
SELECT DISTINCT Id AS question_id, ViewCount AS views, AnswerCount AS answer_count, Score AS score
FROM posts
WHERE PostTypeId = 1 AND ViewCount > 500 AND AnswerCount > 2 AND Score BETWEEN 5 AND 50
"""


def popular_questions_filter(spark: SparkSession, root: str) -> DataFrame:
    """Questions within the default view, answer and score ranges."""
    return fo.popular_questions(load(spark, root, POSTS))


QUESTION_OWNER_REPUTATION_SQL = """
SELECT q.Id AS question_id, u.Reputation AS reputation, u.DisplayName AS display_name
FROM (SELECT DISTINCT Id, OwnerUserId FROM posts WHERE PostTypeId = 1) q
JOIN users u ON u.Id = q.OwnerUserId
"""


def question_owner_reputation(spark: SparkSession, root: str) -> DataFrame:
    """Each question joined to its owner's reputation and name."""
    return fo.question_owner_reputation(load(spark, root, POSTS), load(spark, root, USERS))


QUESTIONS_WITH_OWNER_NAMES_SQL = """
SELECT q.Id AS question_id, q.OwnerUserId AS owner_user_id, q.CreationDate AS creation_date,
       q.Score AS score, q.Title AS title, u.DisplayName AS display_name
FROM (SELECT DISTINCT Id, OwnerUserId, CreationDate, Score, Title FROM posts
      WHERE PostTypeId = 1 AND OwnerUserId IS NOT NULL) q
LEFT JOIN users u ON u.Id = q.OwnerUserId
"""


def questions_with_owner_names(spark: SparkSession, root: str) -> DataFrame:
    """Denormalised questions carrying their owner's display name."""
    return fo.questions_with_owner_names(load(spark, root, POSTS), load(spark, root, USERS))


EVENT_FACTS_SQL = """
SELECT 1::TINYINT AS event_type, CreationDate AS creation_date, Id AS post_id, NULL::BIGINT AS parent_id,
       AcceptedAnswerId AS accepted_answer_id, OwnerUserId AS user_id, NULL::BIGINT AS comment_id,
       NULL::BIGINT AS vote_id
FROM (SELECT DISTINCT Id, AcceptedAnswerId, OwnerUserId, CreationDate FROM posts WHERE PostTypeId = 1)
UNION ALL
SELECT 2, CreationDate, Id, ParentId, NULL, OwnerUserId, NULL, NULL
FROM (SELECT DISTINCT Id, ParentId, OwnerUserId, CreationDate FROM posts WHERE PostTypeId = 2)
UNION ALL
SELECT 3, CreationDate, PostId, NULL, NULL, UserId, Id, NULL
FROM (SELECT DISTINCT Id, PostId, UserId, CreationDate FROM comments)
UNION ALL
SELECT 4, CreationDate, PostId, NULL, NULL, UserId, NULL, Id
FROM (SELECT DISTINCT Id, PostId, UserId, CreationDate FROM votes)
UNION ALL
SELECT 5, CreationDate, NULL, NULL, NULL, Id, NULL, NULL FROM (SELECT DISTINCT Id, CreationDate FROM users)
"""


def event_facts(spark: SparkSession, root: str) -> DataFrame:
    """One fact table of forum events, written for later queries."""
    facts = fo.event_facts(load(spark, root, POSTS), load(spark, root, COMMENTS),
                           load(spark, root, VOTES), load(spark, root, USERS))
    return materialize(facts, output_dir(spark, "event_facts"))


TIME_TO_FIRST_QUESTION_SQL = """
WITH f AS (SELECT OwnerUserId, min(CreationDate) AS first_q
           FROM (SELECT DISTINCT Id, OwnerUserId, CreationDate FROM posts
                 WHERE PostTypeId = 1 AND OwnerUserId IS NOT NULL) GROUP BY OwnerUserId),
l AS (SELECT u.Id AS user_id, (epoch_us(f.first_q) - epoch_us(u.CreationDate)) / 3.6e9 AS lag_hours
      FROM f JOIN users u ON u.Id = f.OwnerUserId)
SELECT user_id, lag_hours, avg(lag_hours) OVER () AS mean_lag_hours,
       avg(lag_hours) OVER () / 24.0 AS mean_lag_days
FROM l
"""


def time_to_first_question(spark: SparkSession, root: str) -> DataFrame:
    """Per user, hours from sign-up to first question, and the means over users.

    The per-user rows are written once, then read for the means and the result.
    """
    lags = staged(fo.first_question_lags(load(spark, root, POSTS), load(spark, root, USERS)), "first_question_lags")
    return fo.first_question_totals(lags)


TIME_TO_ANSWER_SQL = """
WITH q AS (SELECT DISTINCT Id, AcceptedAnswerId, CreationDate FROM posts WHERE PostTypeId = 1),
a AS (SELECT DISTINCT Id, ParentId, CreationDate FROM posts WHERE PostTypeId = 2 AND ParentId IS NOT NULL),
f AS (SELECT ParentId, min(CreationDate) AS first_at FROM a GROUP BY ParentId),
r AS (SELECT q.Id AS question_id,
             (epoch_us(f.first_at) - epoch_us(q.CreationDate)) / 3.6e9 AS first_answer_hours,
             (epoch_us(acc.CreationDate) - epoch_us(q.CreationDate)) / 3.6e9 AS accepted_answer_hours
      FROM q LEFT JOIN f ON f.ParentId = q.Id
      LEFT JOIN a acc ON acc.Id = q.AcceptedAnswerId AND acc.ParentId = q.Id)
SELECT *, avg(first_answer_hours) OVER () AS mean_first_hours,
       avg(accepted_answer_hours) OVER () AS mean_accepted_hours
FROM r
"""


def time_to_answer(spark: SparkSession, root: str) -> DataFrame:
    """Per question, hours to the first and to the accepted answer, and their means.

    The per-question rows are written once, then read for the means and the result.
    """
    return fo.answer_lag_totals(staged(fo.answer_lags(load(spark, root, POSTS)), "answer_lags"))


USER_ANSWER_RATIO_SQL = """
WITH p AS (SELECT OwnerUserId, count(*) AS total_posts, count(*) FILTER (WHERE PostTypeId = 2) AS answers
           FROM (SELECT DISTINCT Id, OwnerUserId, PostTypeId FROM posts WHERE OwnerUserId IS NOT NULL)
           GROUP BY OwnerUserId)
SELECT u.Id AS user_id, coalesce(p.total_posts, 0)::BIGINT AS total_posts, coalesce(p.answers, 0)::BIGINT AS answers,
       coalesce(p.answers::DOUBLE / p.total_posts::DOUBLE, 0.0) AS ratio
FROM users u LEFT JOIN p ON p.OwnerUserId = u.Id
"""


def user_answer_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Per user: posts, answers, and answers as a share of posts."""
    return fo.answer_ratio(load(spark, root, USERS), load(spark, root, POSTS))


ANSWER_RATIO_HISTOGRAM_SQL = """
WITH p AS (SELECT OwnerUserId, count(*) AS total_posts, count(*) FILTER (WHERE PostTypeId = 2) AS answers
           FROM (SELECT DISTINCT Id, OwnerUserId, PostTypeId FROM posts WHERE OwnerUserId IS NOT NULL)
           GROUP BY OwnerUserId),
r AS (SELECT coalesce(p.answers::DOUBLE / p.total_posts::DOUBLE, 0.0) * 100.0 AS pct
      FROM users u LEFT JOIN p ON p.OwnerUserId = u.Id),
b AS (SELECT CASE WHEN pct = 0 THEN '0%' WHEN pct = 100 THEN '100%'
                  WHEN floor(pct / 9) * 9 + 1 > 91 THEN '91-99%'
                  ELSE (floor(pct / 9) * 9 + 1)::INTEGER || '-' || (floor(pct / 9) * 9 + 9)::INTEGER || '%'
             END AS band FROM r),
bands AS (SELECT '0%' AS band UNION ALL SELECT (s * 9 + 1) || '-' || (s * 9 + 9) || '%' FROM range(0, 11) t(s)
          UNION ALL SELECT '100%')
SELECT bands.band, count(b.band) AS users FROM bands LEFT JOIN b ON b.band = bands.band GROUP BY bands.band
"""


def answer_ratio_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Users per band of answer share, with empty bands as zero."""
    return fo.answer_ratio_histogram(fo.answer_ratio(load(spark, root, USERS), load(spark, root, POSTS)))


def tags_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Per user, a map from tag to the number of their questions carrying it."""
    return fo.tags_per_user(load(spark, root, POSTS))


USERS_PER_TAG_SQL = """
SELECT tag, list_sort(list(DISTINCT OwnerUserId)) AS users, count(DISTINCT OwnerUserId) AS n_users
FROM (SELECT OwnerUserId,
             unnest(regexp_extract_all(lower(coalesce(Tags, '')), '<([^<>]+)>', 1)) AS tag
      FROM (SELECT DISTINCT Id, OwnerUserId, Tags FROM posts WHERE PostTypeId = 1 AND OwnerUserId IS NOT NULL))
GROUP BY tag
"""


def users_per_tag(spark: SparkSession, root: str) -> DataFrame:
    """Per tag, the distinct users who asked questions with it."""
    return fo.users_per_tag(load(spark, root, POSTS))


QUESTIONS_PER_USER_HISTOGRAM_SQL = """
SELECT questions, count(*) AS users
FROM (SELECT OwnerUserId, count(*) AS questions
      FROM (SELECT DISTINCT Id, OwnerUserId FROM posts WHERE PostTypeId = 1 AND OwnerUserId IS NOT NULL)
      GROUP BY OwnerUserId)
GROUP BY questions
"""


def questions_per_user_histogram(spark: SparkSession, root: str) -> DataFrame:
    """How many askers asked each number of questions."""
    return fo.questions_per_user_histogram(load(spark, root, POSTS))


ANSWERS_PER_USER_HISTOGRAM_SQL = """
SELECT coalesce(a.n, 0)::BIGINT AS answers, count(*) AS users
FROM users u
LEFT JOIN (SELECT OwnerUserId, count(*) AS n
           FROM (SELECT DISTINCT Id, OwnerUserId FROM posts WHERE PostTypeId = 2 AND OwnerUserId IS NOT NULL)
           GROUP BY OwnerUserId) a ON a.OwnerUserId = u.Id
GROUP BY 1
"""


def answers_per_user_histogram(spark: SparkSession, root: str) -> DataFrame:
    """How many users gave each number of answers, including users with none."""
    return fo.answers_per_user_histogram(load(spark, root, POSTS), load(spark, root, USERS))


RECIPROCAL_PAIRS_SQL = """
WITH e AS (SELECT DISTINCT a.OwnerUserId AS answerer, q.OwnerUserId AS asker
           FROM (SELECT DISTINCT Id, ParentId, OwnerUserId FROM posts WHERE PostTypeId = 2) a
           JOIN (SELECT DISTINCT Id, OwnerUserId FROM posts WHERE PostTypeId = 1) q ON q.Id = a.ParentId
           WHERE a.OwnerUserId IS NOT NULL AND q.OwnerUserId IS NOT NULL AND a.OwnerUserId <> q.OwnerUserId)
SELECT e.answerer AS user_a, e.asker AS user_b
FROM e JOIN e r ON r.answerer = e.asker AND r.asker = e.answerer
WHERE e.answerer < e.asker
"""


def reciprocal_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Unordered pairs of users who have each answered a question of the other."""
    return fo.reciprocal_pairs(load(spark, root, POSTS))


USER_DAILY_ACTIVITY_SQL = """
SELECT OwnerUserId AS user_id, CAST(CreationDate AS DATE) AS activity_date,
       count(*) FILTER (WHERE PostTypeId = 1) AS questions_asked,
       count(*) FILTER (WHERE PostTypeId = 2) AS answers_given
FROM (SELECT DISTINCT Id, OwnerUserId, PostTypeId, CreationDate FROM posts
      WHERE OwnerUserId IS NOT NULL AND PostTypeId IN (1, 2))
GROUP BY 1, 2
"""


def user_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Questions asked and answers given per user and day."""
    return fo.user_daily_activity(load(spark, root, POSTS))


QUESTION_SCORE_STATS_BY_MONTH_SQL = """
SELECT strftime(CreationDate, '%Y-%m') AS month, count(*) AS questions, max(Score) AS max_score,
       min(Score) AS min_score, avg(Score)::DOUBLE AS mean_score
FROM (SELECT DISTINCT Id, CreationDate, Score FROM posts WHERE PostTypeId = 1)
GROUP BY 1
"""


def question_score_stats_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Maximum, minimum and mean question score and question count per month."""
    return fo.question_score_stats_by_month(load(spark, root, POSTS))


ANSWERS_BY_QUESTION_TABLE_SQL = """
SELECT DISTINCT ParentId AS parent_id, CreationDate AS creation_date, Id AS answer_id,
       OwnerUserId AS owner_user_id, Score AS score
FROM posts WHERE PostTypeId = 2 AND ParentId IS NOT NULL AND Id IS NOT NULL AND CreationDate IS NOT NULL
"""


def answers_by_question_table(spark: SparkSession, root: str) -> DataFrame:
    """Answers keyed by question, stored clustered by (parent_id, creation_date, answer_id)."""
    table = fo.answers_by_question(load(spark, root, POSTS))
    path = output_dir(spark, "answers_by_question_table")
    write_clustered(table, path, ["parent_id"], ["creation_date", "answer_id"])
    return spark.read.parquet(path)


USER_NAME_LOOKUP_SQL = """
SELECT Id AS user_id, DisplayName AS display_name, Reputation AS reputation
FROM users WHERE lower(strip_accents(DisplayName)) = lower(strip_accents('noemi molina'))
"""


def user_name_lookup(spark: SparkSession, root: str, name: str = DEFAULT_LOOKUP_NAME) -> DataFrame:
    """Users whose display name equals ``name`` ignoring case and accents."""
    return fo.user_name_lookup(load(spark, root, USERS, "Id", "DisplayName", "Reputation"), name)


WORKING_DAY_POSTS_SQL = """
SELECT DISTINCT Id AS post_id, PostTypeId AS post_type_id, CreationDate AS creation_date, Score AS score
FROM posts
WHERE Score >= 0 AND isodow(CreationDate) <= 5
"""


def working_day_posts(spark: SparkSession, root: str,
                      yearly_holidays: Sequence[str] = ()) -> DataFrame:
    """Posts with non-negative score created Monday to Friday outside the given holidays (``MM-dd``)."""
    return fo.working_day_posts(load(spark, root, POSTS), yearly=yearly_holidays)


RESPONSIVENESS_RANK_SQL = """
WITH a AS (SELECT DISTINCT Id, ParentId, OwnerUserId, CreationDate FROM posts
           WHERE PostTypeId = 2 AND OwnerUserId IS NOT NULL),
q AS (SELECT DISTINCT Id, CreationDate FROM posts WHERE PostTypeId = 1),
r AS (SELECT a.OwnerUserId AS user_id, count(*) AS answers,
             avg((epoch_us(a.CreationDate) - epoch_us(q.CreationDate)) / 3.6e9) AS mean_hours
      FROM a JOIN q ON q.Id = a.ParentId GROUP BY 1)
SELECT user_id, answers, mean_hours,
       CASE WHEN count(*) OVER () = 1 THEN 0.0
            ELSE (rank() OVER (ORDER BY mean_hours) - 1)::DOUBLE / (count(*) OVER () - 1) END AS pct_rank
FROM r
"""


def responsiveness_rank(spark: SparkSession, root: str) -> DataFrame:
    """Per answerer, mean response time and its percent rank among answerers."""
    per_user = staged(fo.responsiveness(load(spark, root, POSTS)), "responsiveness")
    ranked = value_ranks(per_user, "mean_hours", out="r")
    n = per_user.count()
    pct = F.lit(0.0) if n <= 1 else (F.col("r") - 1) / F.lit(float(n - 1))
    return ranked.select("user_id", "answers", "mean_hours", pct.cast("double").alias("pct_rank"))


# Tags whose question links the tag-link count reports unless another pattern is given.
DEFAULT_TAG_PATTERN = r"java|c\+\+"

TAG_LINK_COUNT_SQL = r"""
SELECT count(*) AS links
FROM (SELECT DISTINCT Id, unnest(list_distinct(regexp_extract_all(lower(coalesce(Tags, '')), '<([^<>]+)>', 1))) AS tag
      FROM (SELECT DISTINCT Id, Tags FROM posts WHERE PostTypeId = 1))
WHERE regexp_full_match(tag, 'java|c\+\+')
"""


def tag_link_count(spark: SparkSession, root: str, pattern: str = DEFAULT_TAG_PATTERN) -> DataFrame:
    """Number of question-tag links whose whole tag matches a pattern (default java or c++)."""
    qt = fo.question_tags(load(spark, root, POSTS))
    return qt.where(F.col("tag").rlike(f"^(?:{pattern})$")).agg(F.count(F.lit(1)).alias("links"))


USERS_PER_TAG_ROWS_SQL = """
SELECT DISTINCT tag, OwnerUserId AS user_id
FROM (SELECT OwnerUserId, unnest(regexp_extract_all(lower(coalesce(Tags, '')), '<([^<>]+)>', 1)) AS tag
      FROM (SELECT DISTINCT Id, OwnerUserId, Tags FROM posts WHERE PostTypeId = 1 AND OwnerUserId IS NOT NULL))
"""


def users_per_tag_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (tag, asker) rows: the per-tag asker lists without one unbounded array per tag."""
    return fo.users_per_tag_rows(load(spark, root, POSTS))


_EDITED = ("PostTypeId", "ParentId", "OwnerUserId", "CreationDate", "Title", "Body", "Tags", "LastEditDate", "LastEditorUserId")

POSTS_UPSERT_MERGE_SQL = f"""
WITH p AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY Id) = 1),
e AS (SELECT * FROM post_edits QUALIFY row_number() OVER (PARTITION BY PostId ORDER BY LastEditDate DESC, edit_id DESC) = 1)
SELECT coalesce(p.Id, e.PostId) AS Id, {", ".join(
    f"CASE WHEN e.PostId IS NULL THEN p.{f.name} ELSE e.{f.name} END AS {f.name}" if f.name in _EDITED else f"p.{f.name}"
    for f in POSTS_SCHEMA.fields[1:])}
FROM p FULL JOIN e ON e.PostId = p.Id
"""


def posts_upsert_merge(spark: SparkSession, root: str, width: int = RANGE_WIDTH) -> DataFrame:
    """Merge a batch of edited posts into the stored posts: the last edit of each post wins."""
    posts = load(spark, root, POSTS)
    path = store_in_ranges(posts.dropDuplicates(["Id"]), output_dir(spark, "posts_by_range"), "Id", width)
    edits = latest_change(load(spark, root, "post_edits"), "PostId", ["LastEditDate", "edit_id"])
    merged = merge_into_ranges(spark, path, edits.drop("edit_id").withColumnRenamed("PostId", "Id"), "Id", width)
    return merged.select(*posts.columns)


POSTS_REPAIR_SQL = f"""
WITH p AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY Id) = 1),
a AS (SELECT p.Id, p.ParentId FROM p JOIN p q ON q.Id = p.ParentId AND q.PostTypeId = 1 WHERE p.PostTypeId = 2),
n AS (SELECT ParentId, count(*)::INTEGER AS n FROM a GROUP BY 1)
SELECT {", ".join(
    {"AnswerCount": "CASE WHEN p.PostTypeId = 1 THEN coalesce(n.n, 0) ELSE p.AnswerCount END AS AnswerCount",
     "AcceptedAnswerId": "CASE WHEN p.PostTypeId = 1 AND k.Id IS NULL THEN NULL ELSE p.AcceptedAnswerId END AS AcceptedAnswerId"}
    .get(f.name, f"p.{f.name}") for f in POSTS_SCHEMA.fields)}
FROM p LEFT JOIN n ON n.ParentId = p.Id LEFT JOIN a k ON k.Id = p.AcceptedAnswerId AND k.ParentId = p.Id
WHERE p.PostTypeId <> 2 OR p.Id IN (SELECT Id FROM a)
"""


def posts_repair(spark: SparkSession, root: str) -> DataFrame:
    """Posts with true counters and valid accepted answers; orphan answers and a report are written beside them."""
    out = output_dir(spark, "posts_repair")
    checked = staged(repair_posts(load(spark, root, POSTS)), "posts_checked")
    flags = ("orphan", "recounted", "unaccepted")
    write_parquet(checked.where("orphan").drop(*flags), out + "/orphan_answers")
    write_csv(repair_report(checked), out + "/report")
    return materialize(checked.where("not orphan").drop(*flags), out + "/posts")


QUESTIONS_BY_OWNER_TABLE_SQL = """
SELECT DISTINCT OwnerUserId AS owner_user_id, CreationDate AS creation_date, Id AS question_id, Title AS title, Body AS body, Tags AS tags,
       Score AS score, ViewCount AS view_count, AnswerCount AS answer_count, AcceptedAnswerId AS accepted_answer_id,
       year(CreationDate)::INTEGER AS year, month(CreationDate)::INTEGER AS month, strftime(CreationDate, '%Y-%m') AS year_month
FROM posts WHERE PostTypeId = 1 AND OwnerUserId IS NOT NULL
"""


def questions_by_owner_table(spark: SparkSession, root: str) -> DataFrame:
    """Questions stored by owner and creation time, with the key range of each file for lookups."""
    out = output_dir(spark, "questions_by_owner")
    write_clustered(fo.questions_by_owner(load(spark, root, POSTS)), out + "/table", ["owner_user_id"], ["creation_date", "question_id"],
                    files_for(folder_bytes(spark, table_path(root, POSTS))))
    table = spark.read.parquet(out + "/table")
    write_parquet(file_ranges(table, "owner_user_id"), out + "/ranges")
    return table


def questions_of_owner(spark: SparkSession, folder: str, owner: int) -> DataFrame:
    """One owner's questions, oldest first, from a ``folder`` that :func:`questions_by_owner_table` wrote."""
    return read_key(spark, folder + "/table", spark.read.parquet(folder + "/ranges"), "owner_user_id", owner).orderBy("creation_date", "question_id")


USER_RETENTION_COHORTS_SQL = """
WITH u AS (SELECT Id, year(CreationDate) * 12 + month(CreationDate) - 1 AS c FROM users),
w AS (SELECT DISTINCT u.Id, u.c, m FROM u JOIN (
        SELECT OwnerUserId AS who, year(CreationDate) * 12 + month(CreationDate) - 1 AS m FROM posts WHERE PostTypeId IN (1, 2)
        UNION ALL SELECT UserId, year(CreationDate) * 12 + month(CreationDate) - 1 FROM comments) ON who = u.Id),
months AS (SELECT c, n, unnest(range(c, (SELECT greatest(max(c), (SELECT max(m) FROM w)) FROM u) + 1)) AS m
           FROM (SELECT c, count(*) AS n FROM u GROUP BY c))
SELECT printf('%04d-%02d', (months.c // 12)::INTEGER, (months.c % 12 + 1)::INTEGER) AS cohort_month, (months.m - months.c)::INTEGER AS month_number,
       any_value(n) AS cohort_size, count(w.Id) AS active_users, count(w.Id) / any_value(n) AS retention
FROM months LEFT JOIN w ON w.c = months.c AND w.m = months.m GROUP BY months.c, months.m
"""


def user_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Per sign-up month, how many of its users are still writing in each later month."""
    return fo.retention_cohorts(load(spark, root, USERS, "Id", "CreationDate"), load(spark, root, POSTS, "PostTypeId", "OwnerUserId", "CreationDate"),
                                load(spark, root, COMMENTS, "UserId", "CreationDate"))


def similar_question_check(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """For each question written since the dump, the ``k`` most similar questions in it, to notice duplicates."""
    posts = load(spark, root, POSTS, "Id", "PostTypeId", "Title", "Body")
    edits = load(spark, root, "post_edits", "edit_id", "PostId", "PostTypeId", "Title", "Body", "LastEditDate")
    unseen = edits.join(posts.select(F.col("Id").alias("PostId")), "PostId", "left_anti")
    new = latest_change(unseen, "PostId", ["LastEditDate", "edit_id"]).where(F.col("PostTypeId") == 1)
    known = posts.where(F.col("PostTypeId") == 1)
    return similar.most_similar(new.select(F.col("PostId").alias("id"), similar.question_text().alias("text")),
                                known.select(F.col("Id").alias("id"), similar.question_text().alias("text")), k)


def question_threads(spark: SparkSession, root: str) -> DataFrame:
    """Questions with their answers and all comments nested, stored in the order of question ids."""
    posts = load(spark, root, POSTS, "Id", "PostTypeId", "ParentId", "CreationDate", "OwnerUserId", "Score", "Title", "Body")
    out = output_dir(spark, "question_threads")
    size = folder_bytes(spark, table_path(root, POSTS)) + folder_bytes(spark, table_path(root, COMMENTS))
    write_clustered(thread_pages(posts, load(spark, root, COMMENTS)), out + "/table", ["question_id"], ["page"], files_for(size))
    table = spark.read.parquet(out + "/table")
    write_parquet(file_ranges(table, "question_id"), out + "/ranges")
    return table


def thread_of_question(spark: SparkSession, folder: str, question: int) -> DataFrame:
    """One question's thread, page by page, from a ``folder`` that :func:`question_threads` wrote."""
    return read_key(spark, folder + "/table", spark.read.parquet(folder + "/ranges"), "question_id", question).orderBy("page")
