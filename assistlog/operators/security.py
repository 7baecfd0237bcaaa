"""Guardrail views over typed checks (``events.guardrail_checks``).

The dashboard views apply the end-user filter; the ad-hoc KPIs over raw logs do not, so
their counts include the platform's own model traffic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assistlog.functions import sql_text as _sql
from assistlog.functions.numeric import pct
from assistlog.operators.events import end_user_checks
from assistlog.schema import END_USER_CLIENT_PREFIX, SELF_TRAFFIC_CLIENT, THREAT_TYPES

CATEGORY_THREATS = THREAT_TYPES[:5]


def _checks(checks: DataFrame, end_users_only: bool) -> DataFrame:
    return end_user_checks(checks) if end_users_only else checks


def model_armor_block(checks: DataFrame, end_users_only: bool = True) -> DataFrame:
    """Checks and filter matches per day and operation.  "Blocked" here means a filter
    matched, whatever the verdict."""
    return (
        _checks(checks, end_users_only)
        .groupBy("day", "operation")
        .agg(F.count_if("matched").alias("blocked"), F.count(F.lit(1)).alias("inspected"))
        .withColumn("block_pct", pct("blocked", "inspected"))
    )


def model_armor_threats(checks: DataFrame, end_users_only: bool = True) -> DataFrame:
    """Matches per day for five threat categories, counted independently."""
    return _checks(checks, end_users_only).groupBy("day").agg(
        *[F.count_if(t).alias(t) for t in CATEGORY_THREATS]
    )


def model_armor_threats_long(checks: DataFrame, end_users_only: bool = True) -> DataFrame:
    """Matches per day and threat type as rows: six per day, zeros included."""
    wide = _checks(checks, end_users_only).groupBy("day").agg(*[F.count_if(t).alias(t) for t in THREAT_TYPES])
    return wide.unpivot("day", THREAT_TYPES, "threat_type", "threat_count")


def model_armor_by_client(checks: DataFrame, end_users_only: bool = True) -> DataFrame:
    """Checks and matches per day, client type, operation and policy template."""
    return (
        _checks(checks, end_users_only)
        .groupBy("day", "client_name", "operation", "template_id")
        .agg(F.count_if("matched").alias("blocked"), F.count(F.lit(1)).alias("inspected"))
        .withColumn("block_pct", pct("blocked", "inspected"))
    )


def model_armor_verdict_daily(checks: DataFrame, end_users_only: bool = True) -> DataFrame:
    """Checks, block verdicts and prompt-injection matches per day and operation.  A match
    without a block verdict is not blocked here."""
    return _checks(checks, end_users_only).groupBy("day", "operation").agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if("blocked_verdict").alias("blocked"),
        F.count_if("prompt_injection").alias("injection_attempts"),
    )


def guardrail_self_traffic_daily(checks: DataFrame) -> DataFrame:
    """Daily checks split into end-user, the platform's own model traffic and unlabelled or
    other clients, with the self-traffic share: a rising share means the classifier's own
    calls are feeding the guardrail."""
    client = F.col("client_name")
    end_user = F.coalesce(client.startswith(END_USER_CLIENT_PREFIX), F.lit(False))
    own = F.coalesce(client == SELF_TRAFFIC_CLIENT, F.lit(False))
    return (
        checks.groupBy("day")
        .agg(
            F.count_if(end_user).alias("end_user_checks"),
            F.count_if(own).alias("self_checks"),
            F.count_if(~end_user & ~own).alias("other_checks"),
            F.count(F.lit(1)).alias("_all"),
        )
        .withColumn("self_pct", pct("self_checks", "_all"))
        .drop("_all")
    )


# -- DuckDB reference SQL over the raw tables (see assistlog.functions.sql_text) ----------------

MODEL_ARMOR_BLOCK_SQL = f"""{_sql.ARCHIVED_CHECKS},
g AS (SELECT day, operation, count(*) FILTER (WHERE matched) AS blocked, count(*) AS inspected FROM end_user GROUP BY ALL)
SELECT day, operation, blocked, inspected, {_sql.pct('blocked', 'inspected')} AS block_pct FROM g"""

MODEL_ARMOR_THREATS_SQL = f"""{_sql.ARCHIVED_CHECKS}
SELECT day, {", ".join(f"count(*) FILTER (WHERE {t}) AS {t}" for t in CATEGORY_THREATS)}
FROM end_user GROUP BY day"""

MODEL_ARMOR_THREATS_LONG_SQL = "\nUNION ALL\n".join(
    f"""SELECT day, '{t}' AS threat_type, count(*) FILTER (WHERE {t}) AS threat_count FROM end_user GROUP BY day"""
    for t in THREAT_TYPES
)
MODEL_ARMOR_THREATS_LONG_SQL = f"{_sql.ARCHIVED_CHECKS}\n{MODEL_ARMOR_THREATS_LONG_SQL}"

MODEL_ARMOR_BY_CLIENT_SQL = f"""{_sql.ARCHIVED_CHECKS},
g AS (SELECT day, client_name, operation, template_id, count(*) FILTER (WHERE matched) AS blocked, count(*) AS inspected
      FROM end_user GROUP BY ALL)
SELECT day, client_name, operation, template_id, blocked, inspected, {_sql.pct('blocked', 'inspected')} AS block_pct FROM g"""

MODEL_ARMOR_VERDICT_DAILY_SQL = f"""{_sql.ARCHIVED_CHECKS}
SELECT day, operation, count(*) AS checks, count(*) FILTER (WHERE blocked_verdict) AS blocked,
       count(*) FILTER (WHERE prompt_injection) AS injection_attempts
FROM end_user GROUP BY ALL"""

GUARDRAIL_CHECKS_SQL = f"""{_sql.RAW_CHECKS}
SELECT * FROM checks"""

END_USER_GUARDRAIL_CHECKS_SQL = f"""{_sql.RAW_CHECKS}
SELECT * FROM checks WHERE starts_with(client_name, 'GEMINI_ENTERPRISE')"""

GUARDRAIL_SELF_TRAFFIC_DAILY_SQL = f"""{_sql.RAW_CHECKS},
g AS (SELECT day,
             count(*) FILTER (WHERE coalesce(starts_with(client_name, 'GEMINI_ENTERPRISE'), false)) AS end_user_checks,
             count(*) FILTER (WHERE coalesce(client_name = 'VERTEX_AI', false)) AS self_checks,
             count(*) FILTER (WHERE NOT coalesce(starts_with(client_name, 'GEMINI_ENTERPRISE'), false)
                                AND NOT coalesce(client_name = 'VERTEX_AI', false)) AS other_checks,
             count(*) AS n
      FROM checks GROUP BY day)
SELECT day, end_user_checks, self_checks, other_checks, {_sql.pct('self_checks', 'n')} AS self_pct FROM g"""
