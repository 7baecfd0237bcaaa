"""Grounding views: how often answers cite sources, and which sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assistlog.functions import sql_text as _sql
from assistlog.functions.json import json_scalar
from assistlog.functions.numeric import pct, round_ratio
from assistlog.functions.text import uri_host
from assistlog.operators.events import reply_references, replies, source_count, turn_events

UNKNOWN_SOURCE = "(unknown)"


def citation_source(reference) -> F.Column:
    """A citation's source: its non-empty domain, else the host of its URI, else unknown."""
    meta = "$.documentMetadata"
    domain = F.nullif(json_scalar(reference, f"{meta}.domain"), F.lit(""))
    return F.coalesce(domain, uri_host(json_scalar(reference, f"{meta}.uri")), F.lit(UNKNOWN_SOURCE))


def grounding_top_sources(activity: DataFrame) -> DataFrame:
    """Citations per source over all answers of every method."""
    return (
        activity.select(F.explode(replies(F.col("payload"))).alias("reply"))
        .select(F.explode(reply_references(F.col("reply"))).alias("ref"))
        .groupBy(citation_source(F.col("ref")).alias("source"))
        .agg(F.count(F.lit(1)).alias("citations"))
    )


def grounding_coverage_daily(activity: DataFrame) -> DataFrame:
    """Per day: assistant answers, answers citing at least one source, their share and the
    mean number of sources per answer (zeros included)."""
    return (
        turn_events(activity)
        .select("day", source_count(F.col("payload")).alias("source_count"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("answers"),
            F.count_if(F.col("source_count") > 0).alias("grounded_answers"),
            F.sum("source_count").alias("_sources"),
        )
        .select(
            "day",
            "answers",
            "grounded_answers",
            pct("grounded_answers", "answers").alias("grounded_pct"),
            round_ratio("_sources", "answers").alias("avg_sources_per_answer"),
        )
    )


# -- DuckDB reference SQL over the raw tables (see assistlog.functions.sql_text) ----------------

_REPLIES = "'$.response.answer.replies'"
_REFS = "'$.groundedContent.textGroundingMetadata.references'"

# Per assistant turn (``rid``) of ``activity``: the number of citations over its replies.
SOURCE_COUNT_CTES = f"""reps AS (
  SELECT rid, unnest(json_extract(j, '$.response.answer.replies[*]')) AS r
  FROM rows WHERE json_type(j, {_REPLIES}) = 'ARRAY'
),
sc AS (
  SELECT rid, sum(CASE WHEN json_type(r, {_REFS}) = 'ARRAY' THEN json_array_length(r, {_REFS}) ELSE 0 END) AS n
  FROM reps GROUP BY rid
),
counted AS (SELECT rows.*, CAST(coalesce(sc.n, 0) AS BIGINT) AS source_count FROM rows LEFT JOIN sc USING (rid))"""

GROUNDING_TOP_SOURCES_SQL = f"""{_sql.ARCHIVED_ACTIVITY},
reps AS (SELECT unnest(json_extract(j, '$.response.answer.replies[*]')) AS r FROM activity WHERE json_type(j, {_REPLIES}) = 'ARRAY'),
refs AS (
  SELECT unnest(json_extract(r, '$.groundedContent.textGroundingMetadata.references[*]')) AS ref
  FROM reps WHERE json_type(r, {_REFS}) = 'ARRAY'
)
SELECT coalesce(nullif({_sql.scalar('ref', '$.documentMetadata.domain')}, ''),
                {_sql.host(_sql.scalar('ref', '$.documentMetadata.uri'))}, '(unknown)') AS source,
       count(*) AS citations
FROM refs GROUP BY ALL"""

GROUNDING_COVERAGE_DAILY_SQL = f"""{_sql.ARCHIVED_ACTIVITY},
rows AS (SELECT row_number() OVER () AS rid, * FROM activity WHERE method = 'StreamAssist'),
{SOURCE_COUNT_CTES},
g AS (SELECT day, count(*) AS answers, count(*) FILTER (WHERE source_count > 0) AS grounded_answers,
             sum(source_count) AS sources FROM counted GROUP BY day)
SELECT day, answers, grounded_answers, {_sql.pct('grounded_answers', 'answers')} AS grounded_pct,
       {_sql.round_ratio('sources', 'answers')} AS avg_sources_per_answer
FROM g"""
