"""Reports on how agents are taken up and served: adoption per agent, and the service report of a date range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assistlog.functions import sql_text as _sql
from assistlog.functions.json import json_array, json_scalar
from assistlog.functions.numeric import idiv, round_ratio
from assistlog.functions.quantiles import quantile_reached
from assistlog.operators.events import activity_rows, latency_ms, source_count, trace_events, trace_turns
from assistlog.schema import COPY_ORDER, ELIDED, FAILURE_SEVERITIES, LOG_KEY, TRACE_REQUEST_SUFFIX, TRACE_RESPONSE_SUFFIX, TURN_METHOD, USER_EVENT_METHOD
from assistlog.sources.archive import first_copies, with_copy_order

LEVEL = ["level", "engine_id", "agent_id"]


def called_agents(payload: Column) -> Column:
    """The agent ids that a request names, in order, repeats and NULLs left out."""
    specs = F.coalesce(json_array(payload, "$.request.agentsSpec.agentSpecs"), F.array())
    ids = F.transform(specs, lambda spec: json_scalar(spec, "$.agentId"))
    return F.array_distinct(F.filter(ids, lambda agent: agent.isNotNull()))


def agent_adoption(activity: DataFrame) -> DataFrame:
    """Per agent: users who opened its page, users who called it, viewers who called it at or after their first view, and the
    median of the seconds in between.

    Masked and missing users are left out.  Repeated rows change nothing."""
    payload, info = F.col("payload"), "$.request.userEvent.agentspaceInfo"
    is_view = (F.col("method") == USER_EVENT_METHOD) & (json_scalar(payload, f"{info}.agentspacePageType") == "agent")
    viewed = F.when(is_view, json_scalar(payload, f"{info}.agentInfo.agentId"))
    hit = lambda agent, view: F.struct(agent.alias("agent_id"), F.lit(view).alias("is_view"))
    hits = F.concat(F.array(hit(viewed, True)), F.transform(called_agents(payload), lambda agent: hit(agent, False)))
    events = activity.where(F.col("user_id") != ELIDED).select("user_id", "timestamp", F.inline(hits)).where("agent_id is not null").checkpoint(eager=True)

    pair = ["agent_id", "user_id"]
    users = events.groupBy(*pair).agg(F.min(F.when(F.col("is_view"), F.col("timestamp"))).alias("first_view"), F.bool_or(~F.col("is_view")).alias("called"))
    # Single calls meet one row per user, so a busy account's calls can be split over tasks.
    later = events.where("not is_view").join(users.select(*pair, "first_view"), pair).where("timestamp >= first_view")
    later = later.groupBy(*pair).agg(F.min("timestamp").alias("first_call"))
    wait = idiv(F.unix_micros("first_call") - F.unix_micros("first_view"), F.lit(1_000_000))
    counts = users.join(later, pair, "left").groupBy("agent_id", wait.alias("wait")).agg(
        F.count("first_view").alias("viewers"), F.count_if("called").alias("callers"), F.count("first_call").alias("converted")
    )
    return counts.withColumn("wait", quantile_reached(["agent_id"], "wait", "converted", 50)).groupBy("agent_id").agg(
        *(F.sum(c).alias(c) for c in ("viewers", "callers", "converted")), F.min("wait").alias("median_sec_to_call")
    )


def service_report(archive: DataFrame) -> DataFrame:
    """Assistant turns of the given archive rows: one row for all, one per app, and one per app and agent called.

    ``users`` are distinct, ``failed`` turns have a failure severity, ``grounded`` ones cite a source, and ``p95_sec`` is the exact 95th
    percentile of the turns' latencies, each read from the agent spans of the turn's trace.  Without turns there is one row of
    zeros.  Fields are read before repeated rows are dropped, so no payload is shuffled."""
    copies, payload = with_copy_order(archive), F.col("payload")
    typed = activity_rows(copies).select(
        *LOG_KEY, COPY_ORDER, "method", "engine_id", "user_id", "trace",
        F.col("severity").isin(FAILURE_SEVERITIES).cast("int").alias("failed"),
        (source_count(payload) > 0).cast("int").alias("grounded"),
        called_agents(payload).alias("agents"),
    )
    turns = first_copies(typed).where(F.col("method") == TURN_METHOD)
    log = F.col("log_name")
    spans = copies.where(log.endswith(TRACE_REQUEST_SUFFIX) | log.endswith(TRACE_RESPONSE_SUFFIX)).select(*LOG_KEY, COPY_ORDER, "trace", "labels", "resource")
    spans = trace_turns(trace_events(first_copies(spans)))
    latency = spans.where("resp_ts >= req_ts").select("trace", latency_ms(F.col("req_ts"), F.col("resp_ts")).alias("latency_ms"))

    level = lambda name, engine, agent: F.struct(F.lit(name).alias("level"), engine.cast("string").alias("engine_id"), agent.cast("string").alias("agent_id"))
    engine, none = F.col("engine_id"), F.lit(None)
    levels = F.concat(F.array(level("all", none, none), level("app", engine, none)), F.transform("agents", lambda agent: level("agent", engine, agent)))
    facts = turns.join(latency, "trace", "left").select(F.lit(1).alias("turns"), "user_id", "failed", "grounded", "latency_ms", F.inline(levels))
    nothing = archive.sparkSession.range(1).select(F.lit("all").alias("level"), *(F.lit(0).alias(c) for c in ("turns", "failed", "grounded")))
    cells = facts.unionByName(nothing, allowMissingColumns=True).groupBy(*LEVEL, "user_id", "latency_ms").agg(*(F.sum(c).alias(c) for c in ("turns", "failed", "grounded")))
    cells = cells.checkpoint(eager=True)

    counts = cells.groupBy(*LEVEL).agg(F.sum("turns").alias("turns"), F.count_distinct("user_id").alias("users"), F.sum("failed").alias("failed"), F.sum("grounded").alias("grounded"))
    timed = cells.where("latency_ms is not null").groupBy(*LEVEL, "latency_ms").agg(F.sum("turns").alias("turns"))
    timed = timed.select(*LEVEL, quantile_reached(LEVEL, "latency_ms", "turns", 95).alias("p95")).groupBy(*LEVEL).agg(F.min("p95").alias("p95"))
    # Both have one row per level; stacking joins them where app ids are NULL too.
    both = counts.unionByName(timed, allowMissingColumns=True).groupBy(*LEVEL)
    return both.agg(*(F.max(c).alias(c) for c in ("turns", "users", "failed", "grounded")), round_ratio(F.max("p95"), 1000).alias("p95_sec"))


# -- DuckDB reference SQL over the raw tables (see assistlog.functions.sql_text) ----------------

_ARCHIVE = f"""WITH stored AS (
  SELECT *, {_sql.valid('json_payload')} AS j, {_sql.valid('labels')} AS lj FROM log_archive
)"""
_AGENTS = "unnest(json_extract(j, '$.request.agentsSpec.agentSpecs[*]'))"
_IS_LIST = "json_type(j, '$.request.agentsSpec.agentSpecs') = 'ARRAY'"
_INFO = "$.request.userEvent.agentspaceInfo"

AGENT_ADOPTION_SQL = f"""{_ARCHIVE},
{_sql.activity('stored')},
named AS (SELECT * FROM activity WHERE user_id IS NOT NULL AND user_id <> '<elided>'),
views AS (
  SELECT user_id, {_sql.scalar('j', _INFO + '.agentInfo.agentId')} AS agent_id, min(timestamp) AS first_view FROM named
  WHERE method = 'WriteUserEvent' AND {_sql.scalar('j', _INFO + '.agentspacePageType')} = 'agent' GROUP BY ALL
),
specs AS (SELECT user_id, timestamp, {_AGENTS} AS spec FROM named WHERE {_IS_LIST}),
calls AS (SELECT user_id, timestamp, {_sql.scalar('spec', '$.agentId')} AS agent_id FROM specs),
firsts AS (
  SELECT agent_id, user_id, (epoch_us(min(c.timestamp)) - epoch_us(any_value(first_view))) // 1000000 AS wait
  FROM views v JOIN calls c USING (agent_id, user_id) WHERE c.timestamp >= first_view GROUP BY ALL
)
SELECT agent_id,
       (SELECT count(*) FROM views v WHERE v.agent_id = a.agent_id) AS viewers,
       (SELECT count(DISTINCT user_id) FROM calls c WHERE c.agent_id = a.agent_id) AS callers,
       (SELECT count(*) FROM firsts f WHERE f.agent_id = a.agent_id) AS converted,
       (SELECT quantile_disc(wait, 0.5) FROM firsts f WHERE f.agent_id = a.agent_id) AS median_sec_to_call
FROM (SELECT agent_id FROM views UNION SELECT agent_id FROM calls) a WHERE agent_id IS NOT NULL"""

_REFERENCES = "$.response.answer.replies[*].groundedContent.textGroundingMetadata.references[*]"

SERVICE_REPORT_SQL = f"""{_ARCHIVE},
once AS (
  SELECT *, {_sql.valid('resource.labels')} AS rj FROM stored
  WHERE timestamp >= TIMESTAMPTZ '2026-11-03 00:00:00+00' AND timestamp < {_sql.NOW}
  QUALIFY row_number() OVER (PARTITION BY log_name, timestamp, insert_id ORDER BY receive_timestamp) = 1
),
{_sql.activity('once')},
spans AS (
  SELECT trace, max(timestamp) FILTER (WHERE {_sql.scalar('lj', '$."event.name"')} = 'gen_ai.user.message') AS req,
         max(timestamp) FILTER (WHERE {_sql.scalar('lj', '$."event.name"')} = 'gen_ai.choice') AS resp
  FROM once WHERE suffix(log_name, 'gen_ai.user.message') OR suffix(log_name, 'gen_ai.choice') GROUP BY trace
),
turns AS (
  SELECT row_number() OVER () AS id, engine_id, user_id, j, severity IN ('ERROR', 'CRITICAL', 'ALERT', 'EMERGENCY') AS failed,
         len(json_extract(j, '{_REFERENCES}')) > 0 AS grounded,
         CASE WHEN resp >= req THEN {_sql.latency_ms('req', 'resp')} END AS ms
  FROM activity LEFT JOIN spans USING (trace) WHERE method = 'StreamAssist'
),
specs AS (SELECT id, {_AGENTS} AS spec FROM turns WHERE {_IS_LIST}),
agents AS (SELECT DISTINCT id, {_sql.scalar('spec', '$.agentId')} AS agent_id FROM specs),
levels AS (
  SELECT 'app' AS level, engine_id, NULL AS agent_id, turns.* EXCLUDE (engine_id, j) FROM turns
  UNION ALL SELECT 'agent', engine_id, agent_id, turns.* EXCLUDE (engine_id, j) FROM turns JOIN agents USING (id) WHERE agent_id IS NOT NULL
),
figures AS (
  SELECT level, engine_id, agent_id, count(*) AS turns, count(DISTINCT user_id) AS users, count_if(failed) AS failed,
         count_if(grounded) AS grounded, quantile_disc(ms, 0.95) AS p95 FROM levels GROUP BY level, engine_id, agent_id
  UNION ALL SELECT 'all', NULL, NULL, count(*), count(DISTINCT user_id), count_if(failed), count_if(grounded), quantile_disc(ms, 0.95) FROM turns
)
SELECT * EXCLUDE (p95), {_sql.round_ratio('p95', '1000')} AS p95_sec FROM figures"""
