"""Report calculations over the metric views: scorecards, leaderboards, a pivot, shares
and the report controls.

Scorecard ratios are unrounded fractions recomputed from sums; averaging daily
percentages would weight small days like large ones.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assistlog.operators import agents as _agents
from assistlog.operators import classify as _classify
from assistlog.operators import detail as _detail
from assistlog.operators import grounding as _grounding
from assistlog.operators import security as _security
from assistlog.operators import usage as _usage
from assistlog.functions.calendar import weekday_order
from assistlog.operators.kpi import top_by_total
from assistlog.schema import NEGATIVE, NEUTRAL, POSITIVE
from assistlog.sources.archive import to_micros, ts_literal


def _ratio(n, d):
    return F.try_divide(F.col(n).cast("double"), F.col(d).cast("double"))


def scorecard_totals(
    daily_queries: DataFrame, daily_agent_calls: DataFrame, daily_active_users: DataFrame, model_armor_block: DataFrame
) -> DataFrame:
    """Total queries, agent calls, user-days (summed daily actives) and guardrail matches.

    The four inputs are stacked into one column set and summed in a single global
    aggregate; empty inputs give 0."""
    parts = [
        daily_queries.select(F.col("queries").alias("total_queries")),
        daily_agent_calls.select(F.col("agent_calls").alias("agent_calls")),
        daily_active_users.select(F.col("active_users").alias("user_days")),
        model_armor_block.select(F.col("blocked").alias("blocked")),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    cols = ["total_queries", "agent_calls", "user_days", "blocked"]
    return stacked.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in cols])


def scorecard_unique_users(queries_per_user: DataFrame) -> DataFrame:
    """True distinct users over the window (unlike summed daily actives)."""
    return queries_per_user.agg(F.count_distinct("user_id").alias("unique_users"))


def scorecard_failure_rate(daily_failure_rate: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Overall failure fraction with an alert flag above ``threshold``."""
    return (
        daily_failure_rate.agg(F.sum("failures").alias("failures"), F.sum("total").alias("total"))
        .withColumn("failure_rate", _ratio("failures", "total"))
        .withColumn("alert", F.col("failure_rate") > F.lit(threshold))
    )


def scorecard_grounding(grounding_coverage_daily: DataFrame) -> DataFrame:
    """Overall grounded share and the mean of the daily sources-per-answer values."""
    return grounding_coverage_daily.agg(
        F.sum("answers").alias("answers"),
        F.sum("grounded_answers").alias("grounded_answers"),
        F.avg("avg_sources_per_answer").alias("mean_daily_sources"),
    ).select("answers", "grounded_answers", _ratio("grounded_answers", "answers").alias("grounded_rate"), "mean_daily_sources")


def scorecard_queries_per_user(daily_active_users: DataFrame) -> DataFrame:
    """Queries per active user-day over the window."""
    return daily_active_users.agg(
        F.sum("queries").alias("queries"), F.sum("active_users").alias("user_days")
    ).withColumn("queries_per_user", _ratio("queries", "user_days"))


def scorecard_injection_rate(model_armor_verdict_daily: DataFrame) -> DataFrame:
    """Prompt-injection matches as a fraction of all checks."""
    return model_armor_verdict_daily.agg(
        F.sum("checks").alias("checks"), F.sum("injection_attempts").alias("injection_attempts")
    ).withColumn("injection_rate", _ratio("injection_attempts", "checks"))


def scorecard_negative_rate(sentiment_daily: DataFrame) -> DataFrame:
    """Negative share of labelled sentiments; unlabelled rows are left out."""
    return sentiment_daily.agg(
        F.sum("negative").alias("_neg"),
        (F.sum("positive") + F.sum("neutral") + F.sum("negative")).alias("_all"),
    ).select(_ratio("_neg", "_all").alias("negative_rate"))


def scorecard_latency_slo(latency_daily: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Worst-day p95, the latest day's mean p95 and whether it breaches ``threshold``.

    Percentiles of different days are never averaged together: the rows are reduced per
    day first, then the latest day is picked with ``max_by``."""
    per_day = latency_daily.groupBy("day").agg(F.max("p95_sec").alias("_worst"), F.avg("p95_sec").alias("_mean"))
    return per_day.agg(
        F.max("_worst").alias("worst_p95_sec"),
        F.max("day").alias("latest_day"),
        F.max_by("_mean", "day").alias("latest_p95_sec"),
    ).withColumn("breach", F.col("latest_p95_sec") > F.lit(threshold))


def heatmap_pivot(hourly_heatmap: DataFrame) -> DataFrame:
    """Weekday-by-hour matrix with ``weekday_order`` Monday = 1 to Sunday = 7; one
    conditional sum per hour, in a single aggregate."""
    hour = F.col("hour_of_day")
    cells = [F.sum(F.when(hour == h, F.col("queries"))).alias(f"h{h:02d}") for h in range(24)]
    return hourly_heatmap.groupBy("weekday").agg(*cells).select(
        "weekday", weekday_order("weekday").alias("weekday_order"), *[f"h{h:02d}" for h in range(24)]
    )


def top_sources(grounding_top_sources: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` most cited sources; ties by source in code-point order."""
    return grounding_top_sources.orderBy(F.col("citations").desc(), F.col("source").asc()).limit(n)


def top_users(queries_per_user: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` heaviest users; ties by user id, NULL last."""
    return top_by_total(queries_per_user, n)


def agent_interest_vs_usage(agent_page_views: DataFrame, agent_usage_daily: DataFrame) -> DataFrame:
    """Per agent: agent-page views, calls and peak daily users, to find agents that are
    viewed but unused.  Both sides are reduced to one row per agent before the join."""
    views = (
        agent_page_views.where(F.col("agent_id").isNotNull())
        .groupBy("agent_id")
        .agg(F.sum(F.when(F.col("page_type") == "agent", F.col("views"))).alias("page_views"))
    )
    calls = (
        agent_usage_daily.where(F.col("agent_id").isNotNull())
        .groupBy("agent_id")
        .agg(F.sum("calls").alias("calls"), F.max("users").alias("peak_daily_users"))
    )
    return views.join(calls, "agent_id", "full").select(
        "agent_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["page_views", "calls", "peak_daily_users"]],
    )


def threat_totals(threats_long: DataFrame) -> DataFrame:
    """Total matches per threat type over the window, largest first."""
    return (
        threats_long.groupBy("threat_type")
        .agg(F.sum("threat_count").alias("total"))
        .orderBy(F.col("total").desc(), F.col("threat_type").asc())
    )


def state_share(streamassist_state: DataFrame) -> DataFrame:
    """Each answer state's share of its day's turns.  The input has one row per day and
    state, so the per-day window holds a handful of rows."""
    day = Window.partitionBy("day")
    return streamassist_state.withColumn("share", F.col("n") / F.sum("n").over(day))


def client_mix(model_armor_by_client: DataFrame) -> DataFrame:
    """Inspections and matches per day and client type, with the unweighted mean block
    percentage of that day's and client's rows."""
    return model_armor_by_client.groupBy("day", "client_name").agg(
        F.sum("inspected").alias("inspected"),
        F.sum("blocked").alias("blocked"),
        F.avg("block_pct").alias("mean_block_pct"),
    )


def content_totals(topic_distribution: DataFrame, intent_distribution: DataFrame) -> DataFrame:
    """Total labelled questions per topic and per intent over all days."""
    topics = topic_distribution.groupBy(F.lit("topic").alias("kind"), F.col("topic").alias("label")).agg(
        F.sum("n").alias("total")
    )
    intents = intent_distribution.groupBy(F.lit("intent").alias("kind"), F.col("intent").alias("label")).agg(
        F.sum("n").alias("total")
    )
    return topics.unionByName(intents)


def user_drilldown(user_activity_detail: DataFrame, user_id: str | None = None) -> DataFrame:
    """Queries and mean cited sources per user, method and day; optionally one user."""
    rows = user_activity_detail if user_id is None else user_activity_detail.where(F.col("user_id") == user_id)
    return rows.groupBy("user_id", "method", "day").agg(
        F.count(F.lit(1)).alias("records"), F.avg("source_count").alias("avg_source_count")
    )


def search_questions(user_questions: DataFrame, needle: str) -> DataFrame:
    """Turns whose question or answer contains ``needle`` (exact, case-sensitive), newest
    first."""
    hit = F.coalesce(F.col("question_text").contains(needle), F.lit(False)) | F.coalesce(
        F.col("answer_text").contains(needle), F.lit(False)
    )
    return user_questions.where(hit).orderBy(F.col("timestamp").desc())


def apply_controls(
    view: DataFrame,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
    date_column: str = "day",
    **equals,
) -> DataFrame:
    """Report controls: a date range ``start <= day < end`` and equality filters such as
    ``user_id=...``.  A control naming a column the view lacks is ignored, as a report
    filter only applies to charts that have its field."""
    if date_column in view.columns:
        if start is not None:
            view = view.where(F.col(date_column) >= ts_literal(to_micros(start)))
        if end is not None:
            view = view.where(F.col(date_column) < ts_literal(to_micros(end)))
    for column, value in equals.items():
        if column in view.columns and value is not None:
            view = view.where(F.col(column) == F.lit(value))
    return view


SENTIMENT_COLUMNS = {"positive": POSITIVE, "neutral": NEUTRAL, "negative": NEGATIVE}


# -- DuckDB reference SQL over the raw tables (see assistlog.functions.sql_text) ----------------



def _sql_sum(c: str) -> str:
    return f"CAST(sum({c}) AS BIGINT)"


def _sql_ratio(n: str, d: str) -> str:
    return f"(CAST({n} AS DOUBLE) / nullif(CAST({d} AS DOUBLE), 0))"


SCORECARD_TOTALS_SQL = f"""WITH q AS ({_usage.DAILY_QUERIES_SQL}), a AS ({_usage.DAILY_AGENT_CALLS_SQL}),
u AS ({_usage.DAILY_ACTIVE_USERS_SQL}), b AS ({_security.MODEL_ARMOR_BLOCK_SQL})
SELECT (SELECT CAST(coalesce(sum(queries), 0) AS BIGINT) FROM q) AS total_queries,
       (SELECT CAST(coalesce(sum(agent_calls), 0) AS BIGINT) FROM a) AS agent_calls,
       (SELECT CAST(coalesce(sum(active_users), 0) AS BIGINT) FROM u) AS user_days,
       (SELECT CAST(coalesce(sum(blocked), 0) AS BIGINT) FROM b) AS blocked"""

SCORECARD_UNIQUE_USERS_SQL = f"""WITH p AS ({_usage.QUERIES_PER_USER_SQL})
SELECT count(DISTINCT user_id) AS unique_users FROM p"""

SCORECARD_FAILURE_RATE_SQL = f"""WITH d AS ({_usage.DAILY_FAILURE_RATE_SQL}),
s AS (SELECT {_sql_sum('failures')} AS failures, {_sql_sum('total')} AS total FROM d)
SELECT failures, total, {_sql_ratio('failures', 'total')} AS failure_rate, {_sql_ratio('failures', 'total')} > 0.05 AS alert FROM s"""

SCORECARD_GROUNDING_SQL = f"""WITH d AS ({_grounding.GROUNDING_COVERAGE_DAILY_SQL}),
s AS (SELECT {_sql_sum('answers')} AS answers, {_sql_sum('grounded_answers')} AS grounded_answers,
             avg(avg_sources_per_answer) AS mean_daily_sources FROM d)
SELECT answers, grounded_answers, {_sql_ratio('grounded_answers', 'answers')} AS grounded_rate, mean_daily_sources FROM s"""

SCORECARD_QUERIES_PER_USER_SQL = f"""WITH d AS ({_usage.DAILY_ACTIVE_USERS_SQL}),
s AS (SELECT {_sql_sum('queries')} AS queries, {_sql_sum('active_users')} AS user_days FROM d)
SELECT queries, user_days, {_sql_ratio('queries', 'user_days')} AS queries_per_user FROM s"""

SCORECARD_INJECTION_RATE_SQL = f"""WITH d AS ({_security.MODEL_ARMOR_VERDICT_DAILY_SQL}),
s AS (SELECT {_sql_sum('checks')} AS checks, {_sql_sum('injection_attempts')} AS injection_attempts FROM d)
SELECT checks, injection_attempts, {_sql_ratio('injection_attempts', 'checks')} AS injection_rate FROM s"""

SCORECARD_LATENCY_SLO_SQL = f"""WITH d AS ({_agents.RESPONSE_LATENCY_DAILY_EXACT_SQL}),
s AS (SELECT max(p95_sec) AS worst_p95_sec, max(day) AS latest_day FROM d)
SELECT worst_p95_sec, latest_day, (SELECT avg(p95_sec) FROM d WHERE d.day = s.latest_day) AS latest_p95_sec,
       (SELECT avg(p95_sec) FROM d WHERE d.day = s.latest_day) > 30.0 AS breach
FROM s"""

SCORECARD_NEGATIVE_RATE_SQL = f"""WITH d AS ({_classify.SENTIMENT_DAILY_SQL})
SELECT {_sql_ratio('sum(negative)', 'sum(positive) + sum(neutral) + sum(negative)')} AS negative_rate FROM d"""

HEATMAP_PIVOT_SQL = f"""WITH h AS ({_usage.HOURLY_HEATMAP_SQL})
SELECT weekday,
       CAST(list_position(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'], weekday) AS BIGINT) AS weekday_order,
       {", ".join(f"CAST(sum(queries) FILTER (WHERE hour_of_day = {h}) AS BIGINT) AS h{h:02d}" for h in range(24))}
FROM h GROUP BY weekday"""

TOP_SOURCES_SQL = f"""WITH s AS ({_grounding.GROUNDING_TOP_SOURCES_SQL})
SELECT source, citations FROM s ORDER BY citations DESC, source ASC LIMIT 15"""

TOP_USERS_SQL = f"""WITH p AS ({_usage.QUERIES_PER_USER_SQL})
SELECT * FROM p ORDER BY total_queries DESC, user_id ASC NULLS LAST LIMIT 20"""

AGENT_INTEREST_VS_USAGE_SQL = f"""WITH pv AS ({_agents.AGENT_PAGE_VIEWS_SQL}), au AS ({_agents.AGENT_USAGE_DAILY_SQL}),
v AS (SELECT agent_id, sum(views) FILTER (WHERE page_type = 'agent') AS page_views FROM pv WHERE agent_id IS NOT NULL GROUP BY agent_id),
c AS (SELECT agent_id, sum(calls) AS calls, max(users) AS peak_daily_users FROM au WHERE agent_id IS NOT NULL GROUP BY agent_id)
SELECT coalesce(v.agent_id, c.agent_id) AS agent_id, CAST(coalesce(page_views, 0) AS BIGINT) AS page_views,
       CAST(coalesce(calls, 0) AS BIGINT) AS calls, CAST(coalesce(peak_daily_users, 0) AS BIGINT) AS peak_daily_users
FROM v FULL OUTER JOIN c ON v.agent_id = c.agent_id"""

THREAT_TOTALS_SQL = f"""WITH t AS ({_security.MODEL_ARMOR_THREATS_LONG_SQL})
SELECT threat_type, {_sql_sum('threat_count')} AS total FROM t GROUP BY threat_type ORDER BY total DESC, threat_type ASC"""

STATE_SHARE_SQL = f"""WITH s AS ({_usage.STREAMASSIST_STATE_SQL})
SELECT day, state, n, CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY day) AS share FROM s"""

CLIENT_MIX_SQL = f"""WITH c AS ({_security.MODEL_ARMOR_BY_CLIENT_SQL})
SELECT day, client_name, {_sql_sum('inspected')} AS inspected, {_sql_sum('blocked')} AS blocked, avg(block_pct) AS mean_block_pct
FROM c GROUP BY day, client_name"""

CONTENT_TOTALS_SQL = f"""WITH t AS ({_classify.TOPIC_DISTRIBUTION_SQL}), i AS ({_classify.INTENT_DISTRIBUTION_SQL})
SELECT 'topic' AS kind, topic AS label, {_sql_sum('n')} AS total FROM t GROUP BY topic
UNION ALL
SELECT 'intent' AS kind, intent AS label, {_sql_sum('n')} AS total FROM i GROUP BY intent"""

USER_DRILLDOWN_SQL = f"""WITH d AS ({_detail.USER_ACTIVITY_DETAIL_SQL})
SELECT user_id, method, day, count(*) AS records, avg(source_count) AS avg_source_count FROM d GROUP BY ALL"""

SEARCH_QUESTIONS_SQL = f"""WITH q AS ({_detail.USER_QUESTIONS_SQL})
SELECT * FROM q WHERE contains(question_text, 'VPN') OR contains(answer_text, 'VPN') ORDER BY timestamp DESC"""

FILTERED_USER_QUESTIONS_SQL = f"""WITH q AS ({_detail.USER_QUESTIONS_SQL})
SELECT * FROM q WHERE day >= TIMESTAMPTZ '2026-11-03 00:00:00+00' AND day < TIMESTAMPTZ '2026-12-01 00:00:00+00'
  AND user_id = 'svc-report-runner@acme-corp.example'"""
