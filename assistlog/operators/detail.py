"""Row-level drill-downs: one row per query, per assistant turn or per search.

None of them shuffles: they are projections of the typed activity rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assistlog.functions import sql_text as _sql
from assistlog.operators.grounding import SOURCE_COUNT_CTES as _SOURCE_COUNT_CTES
from assistlog.functions.text import folded
from assistlog.operators.events import (
    answer_state,
    answer_text,
    mask_sensitive,
    query_events,
    query_scalar,
    question_text,
    search_events,
    source_count,
    turn_events,
)

QUESTION_COLUMNS = ["timestamp", "day", "engine_id", "user_id", "question_text", "answer_text", "trace"]


def user_activity_detail(activity: DataFrame) -> DataFrame:
    """One row per query: user, method, answer state (``''`` when missing), number of cited
    sources and severity."""
    payload = F.col("payload")
    return query_events(activity).select(
        "timestamp",
        "day",
        "user_id",
        "method",
        F.coalesce(answer_state(payload), F.lit("")).alias("state"),
        source_count(payload).alias("source_count"),
        "severity",
    )


def user_questions(activity: DataFrame) -> DataFrame:
    """One row per assistant turn with the question and the answer text shown.  Masked
    turns stay, with NULL text."""
    payload = F.col("payload")
    return turn_events(activity).select(
        "timestamp",
        "day",
        "engine_id",
        "user_id",
        question_text(payload).alias("question_text"),
        answer_text(payload).alias("answer_text"),
        "trace",
    )


def knowledge_gaps(activity: DataFrame) -> DataFrame:
    """Questions with at least one answer that cites no source: how often each is asked, by how many users,
    and how often without a source.  Questions that differ only in case, white space or the composition of letters are one."""
    payload = F.col("payload")
    turns = turn_events(activity).select(
        question_text(payload).alias("question"), "user_id", (source_count(payload) == 0).alias("unsourced")
    )
    # Equal questions are counted together before Python sees them.
    asked = turns.where("question is not null").groupBy("question", "user_id").agg(F.count(F.lit(1)).alias("asked"), F.count_if("unsourced").alias("unsourced"))
    return (
        asked.withColumn("question", folded(F.col("question")))
        .where("question <> ''")
        .groupBy("question")
        .agg(F.sum("asked").alias("asked"), F.count_distinct("user_id").alias("users"), F.sum("unsourced").alias("unsourced"))
        .where("unsourced > 0")
    )


def masked_question_detail(activity: DataFrame) -> DataFrame:
    """The question-and-answer drill-down with user and texts masked."""
    return mask_sensitive(user_questions(activity), enabled=True)


def search_queries(activity: DataFrame) -> DataFrame:
    """One row per search with its query text (NULL when the query is not a scalar)."""
    return search_events(activity).select(
        "timestamp",
        "day",
        "engine_id",
        "user_id",
        query_scalar(F.col("payload")).alias("query_text"),
        "trace",
    )


# -- DuckDB reference SQL over the raw tables (see assistlog.functions.sql_text) ----------------


_PARTS = "'$.request.query.parts'"
_SEGS = "'$.groundedContent.textGroundingMetadata.segments'"

USER_ACTIVITY_DETAIL_SQL = f"""{_sql.ARCHIVED_ACTIVITY},
rows AS (SELECT row_number() OVER () AS rid, * FROM activity WHERE method IN ('Search', 'StreamAssist')),
{_SOURCE_COUNT_CTES}
SELECT timestamp, day, user_id, method, coalesce({_sql.scalar('j', '$.response.answer.state')}, '') AS state,
       source_count, severity
FROM counted"""

# Question and answer text of each assistant turn (``rid``) of ``turns``.
QA_TEXT_CTES = f"""parts AS (
  SELECT rid, unnest(json_extract(j, '$.request.query.parts[*]')) AS p,
         generate_subscripts(json_extract(j, '$.request.query.parts[*]'), 1) AS pi
  FROM turns WHERE json_type(j, {_PARTS}) = 'ARRAY'
),
q AS (
  SELECT rid, string_agg({_sql.string('p', '$.text')}, chr(10) ORDER BY pi) AS question_text
  FROM parts WHERE {_sql.string('p', '$.text')} IS NOT NULL GROUP BY rid
),
reps AS (
  SELECT rid, unnest(json_extract(j, '$.response.answer.replies[*]')) AS r,
         generate_subscripts(json_extract(j, '$.response.answer.replies[*]'), 1) AS ri
  FROM turns WHERE json_type(j, '$.response.answer.replies') = 'ARRAY'
),
segs AS (
  SELECT rid, ri, unnest(json_extract(r, '$.groundedContent.textGroundingMetadata.segments[*]')) AS s,
         generate_subscripts(json_extract(r, '$.groundedContent.textGroundingMetadata.segments[*]'), 1) AS si
  FROM reps WHERE json_type(r, {_SEGS}) = 'ARRAY'
),
g AS (
  SELECT rid, string_agg({_sql.string('s', '$.text')}, ''
                         ORDER BY TRY_CAST({_sql.scalar('s', '$.startIndex')} AS BIGINT) NULLS FIRST, ri, si) AS grounded
  FROM segs WHERE {_sql.string('s', '$.text')} IS NOT NULL GROUP BY rid
),
plain AS (SELECT rid, max({_sql.string('r', '$.groundedContent.content.text')}) AS plain FROM reps GROUP BY rid),
qa AS (
  SELECT turns.*, q.question_text, coalesce(g.grounded, plain.plain) AS answer_text
  FROM turns LEFT JOIN q USING (rid) LEFT JOIN g USING (rid) LEFT JOIN plain USING (rid)
)"""

USER_QUESTIONS_SQL = f"""{_sql.ARCHIVED_ACTIVITY},
turns AS (SELECT row_number() OVER () AS rid, * FROM activity WHERE method = 'StreamAssist'),
{QA_TEXT_CTES}
SELECT timestamp, day, engine_id, user_id, question_text, answer_text, trace FROM qa"""

MASKED_QUESTION_DETAIL_SQL = f"""WITH uq AS ({USER_QUESTIONS_SQL})
SELECT timestamp, day, engine_id,
       CASE WHEN user_id IS NOT NULL THEN '<elided>' END AS user_id,
       CASE WHEN question_text IS NOT NULL THEN '<elided>' END AS question_text,
       CASE WHEN answer_text IS NOT NULL THEN '<elided>' END AS answer_text, trace
FROM uq"""

SEARCH_QUERIES_SQL = f"""{_sql.ARCHIVED_ACTIVITY}
SELECT timestamp, day, engine_id, user_id, {_sql.scalar('j', '$.request.query')} AS query_text, trace
FROM activity WHERE method = 'Search'"""

_SPACE = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

_REFS = "'$.groundedContent.textGroundingMetadata.references'"

KNOWLEDGE_GAPS_SQL = f"""{_sql.ARCHIVED_ACTIVITY},
turns AS (SELECT row_number() OVER () AS rid, * FROM activity WHERE method = 'StreamAssist'),
{QA_TEXT_CTES},
cited AS (
  SELECT rid, sum(json_array_length(r, {_REFS})) AS sources FROM reps WHERE json_type(r, {_REFS}) = 'ARRAY' GROUP BY rid
),
asked AS (
  SELECT trim(regexp_replace(nfc_normalize(lower(qa.question_text)), '{_SPACE}', ' ', 'g')) AS question, user_id, coalesce(sources, 0) AS sources
  FROM qa LEFT JOIN cited USING (rid)
)
SELECT question, count(*) AS asked, count(DISTINCT user_id) AS users, count(*) FILTER (WHERE sources = 0) AS unsourced
FROM asked WHERE question <> '' GROUP BY question HAVING unsourced > 0"""
