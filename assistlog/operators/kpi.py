"""Ad-hoc KPI queries straight over the raw logs.

They skip the archive: no deduplication, no window and no end-user filter, so repeated
log rows count twice and the guardrail figures include self-traffic.  Each returns an
ordered frame, ready to print.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assistlog.functions import sql_text as _sql
from assistlog.operators import security, usage
from assistlog.operators.events import activity_rows, guardrail_checks, query_events


def kpi_daily_queries(raw: DataFrame) -> DataFrame:
    return (
        query_events(activity_rows(raw)).groupBy("day").agg(F.count(F.lit(1)).alias("queries")).orderBy("day")
    )


def kpi_queries_by_method(raw: DataFrame) -> DataFrame:
    return usage.daily_queries_by_method(activity_rows(raw)).orderBy("day", "method")


def kpi_agent_calls(raw: DataFrame) -> DataFrame:
    return usage.daily_agent_calls(activity_rows(raw)).orderBy("day")


def top_by_total(per_user: DataFrame, n: int) -> DataFrame:
    """The ``n`` users with the most queries; ties by user id, NULL last.  Spark keeps the
    top ``n`` of every partition and merges them, so no full sort happens."""
    return per_user.orderBy(F.col("total_queries").desc(), F.col("user_id").asc_nulls_last()).limit(n)


def kpi_top_users(raw: DataFrame, n: int = 50) -> DataFrame:
    return top_by_total(usage.queries_per_user(activity_rows(raw)), n)


def kpi_active_users(raw: DataFrame) -> DataFrame:
    return usage.daily_active_users(activity_rows(raw)).orderBy("day")


def kpi_failure_rate(raw: DataFrame) -> DataFrame:
    return usage.daily_failure_rate(activity_rows(raw)).orderBy("day")


def kpi_answer_state(raw: DataFrame) -> DataFrame:
    return usage.streamassist_state(activity_rows(raw)).orderBy("day", "state")


def kpi_guardrail_block(raw: DataFrame) -> DataFrame:
    return security.model_armor_block(guardrail_checks(raw), end_users_only=False).orderBy("day", "operation")


def kpi_guardrail_threats(raw: DataFrame) -> DataFrame:
    return security.model_armor_threats(guardrail_checks(raw), end_users_only=False).orderBy("day")


def kpi_hourly_heatmap(raw: DataFrame) -> DataFrame:
    return usage.hourly_heatmap(activity_rows(raw)).orderBy("hour_of_day", "weekday")


# -- DuckDB reference SQL over the raw tables (see assistlog.functions.sql_text) ----------------

_QUERY = "method IN ('Search', 'StreamAssist')"

KPI_DAILY_QUERIES_SQL = f"""{_sql.RAW_ACTIVITY}
SELECT day, count(*) AS queries FROM activity WHERE {_QUERY} GROUP BY day ORDER BY day"""

KPI_QUERIES_BY_METHOD_SQL = f"""{_sql.RAW_ACTIVITY}
SELECT day, method, count(*) AS calls FROM activity WHERE {_QUERY} GROUP BY ALL ORDER BY day, method NULLS FIRST"""

KPI_AGENT_CALLS_SQL = f"""{_sql.RAW_ACTIVITY}
SELECT day, count(*) AS agent_calls FROM activity WHERE method = 'StreamAssist' GROUP BY day ORDER BY day"""

KPI_TOP_USERS_SQL = f"""{_sql.RAW_ACTIVITY}
SELECT user_id, count(*) FILTER (WHERE method = 'StreamAssist') AS agent_calls,
       count(*) FILTER (WHERE method = 'Search') AS searches, count(*) AS total_queries
FROM activity WHERE {_QUERY} GROUP BY user_id
ORDER BY total_queries DESC, user_id ASC NULLS LAST LIMIT 50"""

KPI_ACTIVE_USERS_SQL = f"""{_sql.RAW_ACTIVITY},
g AS (SELECT day, count(DISTINCT user_id) AS active_users, count(*) AS queries FROM activity WHERE {_QUERY} GROUP BY day)
SELECT day, active_users, queries, {_sql.round_ratio('queries', 'active_users')} AS queries_per_user FROM g ORDER BY day"""

KPI_FAILURE_RATE_SQL = f"""{_sql.RAW_ACTIVITY},
g AS (SELECT day, count(*) FILTER (WHERE severity IN ('ERROR', 'CRITICAL', 'ALERT', 'EMERGENCY')) AS failures,
             count(*) AS total FROM activity GROUP BY day)
SELECT day, failures, total, {_sql.pct('failures', 'total')} AS failure_pct FROM g ORDER BY day"""

KPI_ANSWER_STATE_SQL = f"""{_sql.RAW_ACTIVITY}
SELECT day, coalesce({_sql.scalar('j', '$.response.answer.state')}, 'UNKNOWN') AS state, count(*) AS n
FROM activity WHERE method = 'StreamAssist' GROUP BY ALL ORDER BY day, state NULLS FIRST"""

KPI_GUARDRAIL_BLOCK_SQL = f"""{_sql.RAW_CHECKS},
g AS (SELECT day, operation, count(*) FILTER (WHERE matched) AS blocked, count(*) AS inspected FROM checks GROUP BY ALL)
SELECT day, operation, blocked, inspected, {_sql.pct('blocked', 'inspected')} AS block_pct FROM g ORDER BY day, operation NULLS FIRST"""

KPI_GUARDRAIL_THREATS_SQL = f"""{_sql.RAW_CHECKS}
SELECT day, {", ".join(f"count(*) FILTER (WHERE {t}) AS {t}" for t in security.CATEGORY_THREATS)}
FROM checks GROUP BY day ORDER BY day"""

KPI_HOURLY_HEATMAP_SQL = f"""{_sql.RAW_ACTIVITY}
SELECT strftime(timezone('UTC', timestamp), '%A') AS weekday, CAST(hour(timezone('UTC', timestamp)) AS BIGINT) AS hour_of_day,
       count(*) AS queries
FROM activity WHERE {_QUERY} GROUP BY ALL ORDER BY hour_of_day, weekday NULLS FIRST"""
