"""Usage and reliability views over typed activity rows (``events.activity_rows``).

A query is a search or an assistant turn; a turn is a ``StreamAssist`` call.  NULL keys
form their own group.  All aggregates are partial-then-final, so a hot day or a heavy user
is combined on the map side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assistlog.functions import sql_text as _sql
from assistlog.functions.calendar import utc_hour, utc_weekday
from assistlog.functions.numeric import pct, round_ratio
from assistlog.operators.events import answer_state, query_events, turn_events
from assistlog.schema import FAILURE_SEVERITIES, SEARCH_METHOD, TURN_METHOD


def daily_queries(activity: DataFrame) -> DataFrame:
    """Queries served per app (engine) and day."""
    return query_events(activity).groupBy("day", "engine_id").agg(F.count(F.lit(1)).alias("queries"))


def daily_queries_by_method(activity: DataFrame) -> DataFrame:
    """Queries per day and method: searches versus assistant turns."""
    return query_events(activity).groupBy("day", "method").agg(F.count(F.lit(1)).alias("calls"))


def daily_agent_calls(activity: DataFrame) -> DataFrame:
    """Assistant turns per day, each counted once whether it names agents or not."""
    return turn_events(activity).groupBy("day").agg(F.count(F.lit(1)).alias("agent_calls"))


def queries_per_user(activity: DataFrame) -> DataFrame:
    """Each user's turns, searches and total queries."""
    method = F.col("method")
    return query_events(activity).groupBy("user_id").agg(
        F.count_if(method == TURN_METHOD).alias("agent_calls"),
        F.count_if(method == SEARCH_METHOD).alias("searches"),
        F.count(F.lit(1)).alias("total_queries"),
    )


def daily_active_users(activity: DataFrame) -> DataFrame:
    """Exact distinct users, queries and queries per user per day.  NULL users count as
    queries only; the masked ``<elided>`` principal is one user."""
    return (
        query_events(activity)
        .groupBy("day")
        .agg(F.count_distinct("user_id").alias("active_users"), F.count(F.lit(1)).alias("queries"))
        .withColumn("queries_per_user", round_ratio("queries", "active_users"))
    )


def daily_failure_rate(activity: DataFrame) -> DataFrame:
    """Failed share of all activity rows per day; every method counts."""
    return (
        activity.groupBy("day")
        .agg(
            F.count_if(F.col("severity").isin(FAILURE_SEVERITIES)).alias("failures"),
            F.count(F.lit(1)).alias("total"),
        )
        .withColumn("failure_pct", pct("failures", "total"))
    )


def streamassist_state(activity: DataFrame, missing: str = "UNKNOWN") -> DataFrame:
    """Assistant turns per day and answer state; a missing state is ``missing``."""
    state = F.coalesce(answer_state(F.col("payload")), F.lit(missing))
    return turn_events(activity).groupBy("day", state.alias("state")).agg(F.count(F.lit(1)).alias("n"))


def hourly_heatmap(activity: DataFrame) -> DataFrame:
    """Queries by UTC weekday name and hour of day; empty cells are absent."""
    return (
        query_events(activity)
        .groupBy(utc_weekday("timestamp").alias("weekday"), utc_hour("timestamp").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("queries"))
    )


# -- DuckDB reference SQL over the raw tables (see assistlog.functions.sql_text) ----------------

_QUERY = "method IN ('Search', 'StreamAssist')"

DAILY_QUERIES_SQL = f"""{_sql.ARCHIVED_ACTIVITY}
SELECT day, engine_id, count(*) AS queries FROM activity WHERE {_QUERY} GROUP BY day, engine_id"""

DAILY_QUERIES_BY_METHOD_SQL = f"""{_sql.ARCHIVED_ACTIVITY}
SELECT day, method, count(*) AS calls FROM activity WHERE {_QUERY} GROUP BY day, method"""

DAILY_AGENT_CALLS_SQL = f"""{_sql.ARCHIVED_ACTIVITY}
SELECT day, count(*) AS agent_calls FROM activity WHERE method = 'StreamAssist' GROUP BY day"""

QUERIES_PER_USER_SQL = f"""{_sql.ARCHIVED_ACTIVITY}
SELECT user_id,
       count(*) FILTER (WHERE method = 'StreamAssist') AS agent_calls,
       count(*) FILTER (WHERE method = 'Search') AS searches,
       count(*) AS total_queries
FROM activity WHERE {_QUERY} GROUP BY user_id"""

DAILY_ACTIVE_USERS_SQL = f"""{_sql.ARCHIVED_ACTIVITY},
per_day AS (SELECT day, count(DISTINCT user_id) AS active_users, count(*) AS queries
            FROM activity WHERE {_QUERY} GROUP BY day)
SELECT day, active_users, queries, {_sql.round_ratio('queries', 'active_users')} AS queries_per_user FROM per_day"""

DAILY_FAILURE_RATE_SQL = f"""{_sql.ARCHIVED_ACTIVITY},
per_day AS (SELECT day, count(*) FILTER (WHERE severity IN ('ERROR', 'CRITICAL', 'ALERT', 'EMERGENCY')) AS failures,
                   count(*) AS total FROM activity GROUP BY day)
SELECT day, failures, total, {_sql.pct('failures', 'total')} AS failure_pct FROM per_day"""

STREAMASSIST_STATE_SQL = f"""{_sql.ARCHIVED_ACTIVITY}
SELECT day, coalesce({_sql.scalar('j', '$.response.answer.state')}, 'UNKNOWN') AS state, count(*) AS n
FROM activity WHERE method = 'StreamAssist' GROUP BY ALL"""

HOURLY_HEATMAP_SQL = f"""{_sql.ARCHIVED_ACTIVITY}
SELECT strftime(timezone('UTC', timestamp), '%A') AS weekday, CAST(hour(timezone('UTC', timestamp)) AS BIGINT) AS hour_of_day,
       count(*) AS queries
FROM activity WHERE {_QUERY} GROUP BY ALL"""
