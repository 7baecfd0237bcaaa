"""Agent usage and latency views.

Latency comes from agent trace spans: the latest request and the latest response of each
trace.  Traces are aggregated to one row each before they meet the activity rows, so the
join is one-to-one and a trace with many spans never skews it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assistlog.functions import sql_text as _sql
from assistlog.functions.numeric import round_ratio
from assistlog.functions.calendar import utc_day
from assistlog.functions.json import json_array, json_scalar
from assistlog.operators.events import (
    activity_rows,
    engine_from_user_event,
    latency_ms,
    trace_events,
    trace_turns,
)
from assistlog.schema import REQUEST_EVENT, RESPONSE_EVENT, TRACE_LOG_MARKER, USER_EVENT_METHOD

# percentile_approx accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def agent_usage_daily(activity: DataFrame) -> DataFrame:
    """Agent calls and distinct callers per day, app and agent: each element of the agents
    a request names is one call, whatever the method.  Requests naming none add nothing."""
    specs = json_array(F.col("payload"), "$.request.agentsSpec.agentSpecs")
    return (
        activity.select("day", "engine_id", "user_id", F.explode(specs).alias("spec"))
        .select("day", "engine_id", "user_id", json_scalar(F.col("spec"), "$.agentId").alias("agent_id"))
        .groupBy("day", "engine_id", "agent_id")
        .agg(F.count(F.lit(1)).alias("calls"), F.count_distinct("user_id").alias("users"))
    )


def agent_page_views(activity: DataFrame) -> DataFrame:
    """Views of agent pages per day, app, agent and page type.  The app of a UI event comes
    only from the event's own engine field."""
    payload = F.col("payload")
    info = "$.request.userEvent.agentspaceInfo"
    return (
        activity.where(F.col("method") == USER_EVENT_METHOD)
        .select(
            "day",
            engine_from_user_event(payload).alias("engine_id"),
            json_scalar(payload, f"{info}.agentInfo.agentId").alias("agent_id"),
            json_scalar(payload, f"{info}.agentspacePageType").alias("page_type"),
            "user_id",
        )
        .where(F.col("agent_id").isNotNull())
        .groupBy("day", "engine_id", "agent_id", "page_type")
        .agg(F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("users"))
    )


def complete_responses(turns: DataFrame) -> DataFrame:
    """Traces with a request and a later (or equal) response, with latency and the day of
    the response."""
    return turns.where(
        F.col("req_ts").isNotNull() & F.col("resp_ts").isNotNull() & (F.col("resp_ts") >= F.col("req_ts"))
    ).select(
        utc_day("resp_ts").alias("day"),
        "agent_id",
        latency_ms(F.col("req_ts"), F.col("resp_ts")).alias("latency_ms"),
    )


def response_latency_daily(turns: DataFrame) -> DataFrame:
    """Daily approximate median and 95th-percentile response latency per agent, in seconds.

    ``percentile_approx`` keeps a mergeable sketch per group, so the aggregate is partial on
    the map side and its memory does not grow with the group."""
    q = F.percentile_approx("latency_ms", [0.5, 0.95], QUANTILE_ACCURACY)
    return (
        complete_responses(turns)
        .groupBy("day", "agent_id")
        .agg(F.count(F.lit(1)).alias("responses"), q.alias("_q"))
        .select(
            "day",
            "agent_id",
            "responses",
            round_ratio(F.col("_q")[0], 1000).alias("p50_sec"),
            round_ratio(F.col("_q")[1], 1000).alias("p95_sec"),
        )
    )


def response_latency_daily_exact(turns: DataFrame) -> DataFrame:
    """Daily exact discrete median and 95th percentile per agent (the smallest latency whose
    share of values at or below it reaches q), in seconds.

    Latencies are first counted per (day, agent, millisecond), so the sorted window that
    finds the ranks sees one row per distinct value, never one row per trace."""
    hist = complete_responses(turns).groupBy("day", "agent_id", "latency_ms").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("day", "agent_id")
    running = group.orderBy("latency_ms").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = hist.select(
        "day",
        "agent_id",
        "latency_ms",
        "n",
        F.sum("n").over(running).alias("at_or_below"),
        F.sum("n").over(group).alias("total"),
    )
    below, total, ms = F.col("at_or_below"), F.col("total"), F.col("latency_ms")
    return ranked.groupBy("day", "agent_id").agg(
        F.sum("n").alias("responses"),
        round_ratio(F.min(F.when(below * 2 >= total, ms)), 1000).alias("p50_sec"),
        round_ratio(F.min(F.when(below * 100 >= total * 95, ms)), 1000).alias("p95_sec"),
    )


def user_agent_trace(logs: DataFrame) -> DataFrame:
    """Turns and mean latency per day, user and agent, joining each agent trace to the user
    whose activity row carries the same trace id.

    Trace spans are the rows of any log under a ``gen_ai`` service path.  The day is the
    request's, else the response's.  Incomplete traces count as turns; the mean covers
    traces with both times, negative latencies included."""
    spans = trace_events(logs, F.col("log_name").contains(TRACE_LOG_MARKER))
    turns = trace_turns(spans)
    users = (
        activity_rows(logs).where(F.col("trace").isNotNull()).groupBy("trace").agg(F.max("user_id").alias("user_id"))
    )
    both = F.col("req_ts").isNotNull() & F.col("resp_ts").isNotNull()
    return (
        turns.join(users, "trace", "inner")
        .select(
            utc_day(F.coalesce("req_ts", "resp_ts")).alias("day"),
            "user_id",
            "agent_id",
            both.alias("_both"),
            F.when(both, latency_ms(F.col("req_ts"), F.col("resp_ts"))).alias("_ms"),
        )
        .groupBy("day", "user_id", "agent_id")
        .agg(
            F.count(F.lit(1)).alias("turns"),
            F.sum("_ms").alias("_sum_ms"),
            F.count_if("_both").alias("_n"),
        )
        .select("day", "user_id", "agent_id", "turns", round_ratio("_sum_ms", F.col("_n") * 1000).alias("avg_latency_sec"))
    )


# -- DuckDB reference SQL over the raw tables (see assistlog.functions.sql_text) ----------------

_SPANS = """spans AS (
  SELECT trace, timestamp,
         {event} AS event_name,
         {agent} AS agent_id
  FROM archived WHERE ({where}) AND trace IS NOT NULL
),
turns AS (
  SELECT trace, max(agent_id) AS agent_id,
         max(timestamp) FILTER (WHERE event_name = 'gen_ai.user.message') AS req_ts,
         max(timestamp) FILTER (WHERE event_name = 'gen_ai.choice') AS resp_ts,
         count(*) FILTER (WHERE event_name = 'gen_ai.user.message') AS requests
  FROM spans GROUP BY trace
)"""


def _spans(where: str) -> str:
    return _SPANS.format(
        event=_sql.scalar("lj", '$."event.name"'), agent=_sql.scalar("rj", "$.agent_id"), where=where
    )


_FAMILY_SPANS = _spans("suffix(log_name, 'gen_ai.user.message') OR suffix(log_name, 'gen_ai.choice')")

AGENT_USAGE_DAILY_SQL = f"""{_sql.ARCHIVED_ACTIVITY},
specs AS (
  SELECT day, engine_id, user_id, unnest(json_extract(j, '$.request.agentsSpec.agentSpecs[*]')) AS spec
  FROM activity WHERE json_type(j, '$.request.agentsSpec.agentSpecs') = 'ARRAY'
)
SELECT day, engine_id, {_sql.scalar('spec', '$.agentId')} AS agent_id, count(*) AS calls, count(DISTINCT user_id) AS users
FROM specs GROUP BY ALL"""

AGENT_PAGE_VIEWS_SQL = f"""{_sql.ARCHIVED_ACTIVITY},
v AS (
  SELECT day, {_sql.segment(_sql.scalar('j', '$.request.userEvent.engine'), 'engines')} AS engine_id,
         {_sql.scalar('j', '$.request.userEvent.agentspaceInfo.agentInfo.agentId')} AS agent_id,
         {_sql.scalar('j', '$.request.userEvent.agentspaceInfo.agentspacePageType')} AS page_type, user_id
  FROM activity WHERE method = 'WriteUserEvent'
)
SELECT day, engine_id, agent_id, page_type, count(*) AS views, count(DISTINCT user_id) AS users
FROM v WHERE agent_id IS NOT NULL GROUP BY ALL"""

TRACE_TURNS_SQL = f"""WITH {_sql.ARCHIVED},
{_FAMILY_SPANS}
SELECT trace, agent_id, req_ts, resp_ts FROM turns"""

RESPONSE_LATENCY_DAILY_EXACT_SQL = f"""WITH {_sql.ARCHIVED},
{_FAMILY_SPANS},
c AS (
  SELECT {_sql.day('resp_ts')} AS day, agent_id, {_sql.latency_ms('req_ts', 'resp_ts')} AS ms
  FROM turns WHERE req_ts IS NOT NULL AND resp_ts IS NOT NULL AND resp_ts >= req_ts
),
r AS (
  SELECT day, agent_id, ms, row_number() OVER (PARTITION BY day, agent_id ORDER BY ms) AS rn,
         count(*) OVER (PARTITION BY day, agent_id) AS n
  FROM c
)
SELECT day, agent_id, max(n) AS responses,
       {_sql.round_ratio('min(ms) FILTER (WHERE rn * 2 >= n)', '1000')} AS p50_sec,
       {_sql.round_ratio('min(ms) FILTER (WHERE rn * 100 >= n * 95)', '1000')} AS p95_sec
FROM r GROUP BY day, agent_id"""

USER_AGENT_TRACE_SQL = f"""WITH {_sql.ARCHIVED},
{_sql.activity('archived')},
{_spans("contains(log_name, '%2Fgen_ai')")},
u AS (SELECT trace, max(user_id) AS user_id FROM activity WHERE trace IS NOT NULL GROUP BY trace),
x AS (
  SELECT {_sql.day('coalesce(req_ts, resp_ts)')} AS day, user_id, agent_id,
         CASE WHEN req_ts IS NOT NULL AND resp_ts IS NOT NULL THEN {_sql.latency_ms('req_ts', 'resp_ts')} END AS ms
  FROM turns JOIN u USING (trace)
)
SELECT day, user_id, agent_id, count(*) AS turns, {_sql.round_ratio('sum(ms)', 'count(ms) * 1000')} AS avg_latency_sec
FROM x GROUP BY ALL"""


def trace_completeness_daily(logs: DataFrame) -> DataFrame:
    """Per day and agent: traces, complete ones, and the ways the others are broken (no
    response, no request, a response stamped before its request, repeated requests).

    The latency views silently leave broken traces out; this view says how many.  The day
    is the request's, else the response's."""
    spans = trace_events(logs)
    event = F.col("event_name")
    per_trace = spans.groupBy("trace").agg(
        F.max("agent_id").alias("agent_id"),
        F.max(F.when(event == REQUEST_EVENT, F.col("timestamp"))).alias("req_ts"),
        F.max(F.when(event == RESPONSE_EVENT, F.col("timestamp"))).alias("resp_ts"),
        F.count_if(event == REQUEST_EVENT).alias("requests"),
    )
    req, resp = F.col("req_ts"), F.col("resp_ts")
    return per_trace.groupBy(utc_day(F.coalesce(req, resp)).alias("day"), "agent_id").agg(
        F.count(F.lit(1)).alias("traces"),
        F.count_if(req.isNotNull() & resp.isNotNull() & (resp >= req)).alias("complete"),
        F.count_if(req.isNotNull() & resp.isNull()).alias("missing_response"),
        F.count_if(req.isNull() & resp.isNotNull()).alias("missing_request"),
        F.count_if(req.isNotNull() & resp.isNotNull() & (resp < req)).alias("response_before_request"),
        F.count_if(F.col("requests") > 1).alias("repeated_requests"),
    )


TRACE_COMPLETENESS_DAILY_SQL = f"""WITH {_sql.ARCHIVED},
{_FAMILY_SPANS}
SELECT {_sql.day('coalesce(req_ts, resp_ts)')} AS day, agent_id, count(*) AS traces,
       count(*) FILTER (WHERE req_ts IS NOT NULL AND resp_ts IS NOT NULL AND resp_ts >= req_ts) AS complete,
       count(*) FILTER (WHERE req_ts IS NOT NULL AND resp_ts IS NULL) AS missing_response,
       count(*) FILTER (WHERE req_ts IS NULL AND resp_ts IS NOT NULL) AS missing_request,
       count(*) FILTER (WHERE req_ts IS NOT NULL AND resp_ts IS NOT NULL AND resp_ts < req_ts) AS response_before_request,
       count(*) FILTER (WHERE requests > 1) AS repeated_requests
FROM turns GROUP BY ALL"""
