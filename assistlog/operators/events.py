"""Typed tables of the log families.

Each family is selected by its ``log_name`` suffix, its JSON payload is parsed once into a
VARIANT, and the fields the reports need are read by path with scalar-only semantics (see
``assistlog.functions.json``).  The ``*_rows`` functions keep the parsed ``payload`` for the
views that read nested arrays; the public functions project the documented columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assistlog.functions import sql_text as _sql
from assistlog.functions.calendar import utc_day
from assistlog.functions.json import json_array, json_scalar, json_string, label_value, with_json
from assistlog.functions.text import path_segment
from assistlog.schema import (
    COPY_ORDER,
    ACTIVITY_SUFFIX,
    BLOCK_VERDICT,
    CLIENT_LABEL_KEY,
    ELIDED,
    END_USER_CLIENT_PREFIX,
    GUARDRAIL_SUFFIX,
    MATCH_FOUND,
    PARTITION_COLUMN,
    QUERY_METHODS,
    REQUEST_EVENT,
    RESPONSE_EVENT,
    SEARCH_METHOD,
    TRACE_REQUEST_SUFFIX,
    TRACE_RESPONSE_SUFFIX,
    TURN_METHOD,
)

ACTIVITY_COLUMNS = ["timestamp", "day", "user_id", "method", "severity", "trace", "engine_id"]


def engine_from_name(payload: Column) -> Column:
    return path_segment(json_scalar(payload, "$.logMetadata.name"), "engines")


def engine_from_user_event(payload: Column) -> Column:
    return path_segment(json_scalar(payload, "$.request.userEvent.engine"), "engines")


def activity_rows(logs: DataFrame) -> DataFrame:
    """Activity rows with user, method, engine and the parsed ``payload``."""
    payload = F.col("payload")
    rows = logs.where(F.col("log_name").endswith(ACTIVITY_SUFFIX)).select(
        "timestamp",
        utc_day("timestamp").alias("day"),
        "severity",
        "trace",
        "log_name",
        "insert_id",
        "receive_timestamp",
        "json_payload",
        *(c for c in logs.columns if c in (COPY_ORDER, PARTITION_COLUMN)),
    )
    return (
        with_json(rows, "json_payload")
        .withColumns(
            {
                "user_id": json_scalar(payload, "$.userIamPrincipal"),
                "method": json_scalar(payload, "$.logMetadata.methodName"),
                "engine_id": F.coalesce(engine_from_name(payload), engine_from_user_event(payload)),
            }
        )
    )


def activity_events(logs: DataFrame) -> DataFrame:
    """One typed row per activity log row: timestamp, day, user, method, severity, trace
    and the app (engine) it ran in."""
    return activity_rows(logs).select(*ACTIVITY_COLUMNS)


def query_events(activity: DataFrame) -> DataFrame:
    """Queries: searches and assistant turns."""
    return activity.where(F.col("method").isin(QUERY_METHODS))


def turn_events(activity: DataFrame) -> DataFrame:
    """Assistant turns (``StreamAssist``)."""
    return activity.where(F.col("method") == TURN_METHOD)


def search_events(activity: DataFrame) -> DataFrame:
    return activity.where(F.col("method") == SEARCH_METHOD)


def answer_state(payload: Column) -> Column:
    return json_scalar(payload, "$.response.answer.state")


def replies(payload: Column) -> Column:
    return json_array(payload, "$.response.answer.replies")


def reply_references(reply: Column) -> Column:
    return json_array(reply, "$.groundedContent.textGroundingMetadata.references")


def source_count(payload: Column) -> Column:
    """Citations over all replies of an answer; 0 when replies or references are missing."""
    counts = F.transform(
        F.coalesce(replies(payload), F.array()), lambda r: F.coalesce(F.size(reply_references(r)), F.lit(0))
    )
    return F.aggregate(counts, F.lit(0).cast("long"), lambda acc, n: acc + n)


def with_source_count(activity: DataFrame) -> DataFrame:
    return activity.withColumn("source_count", source_count(F.col("payload")))


def question_text(payload: Column) -> Column:
    """The JSON-string ``text`` fields of ``request.query.parts[]`` in order, joined with a
    newline; NULL when there are none (a masked ``{}`` query included)."""
    parts = F.coalesce(json_array(payload, "$.request.query.parts"), F.array())
    texts = F.filter(F.transform(parts, lambda p: json_string(p, "$.text")), lambda t: t.isNotNull())
    return F.when(F.size(texts) > 0, F.array_join(texts, "\n"))


def query_scalar(payload: Column) -> Column:
    """``request.query`` when it is a JSON scalar (a search string), else NULL."""
    return json_scalar(payload, "$.request.query")


def answer_text(payload: Column) -> Column:
    """The answer an assistant turn showed.

    Grounded segments of all replies with string text, ordered by ``startIndex`` read as an
    integer (missing or non-integer first; ties keep reply then segment order) and joined
    without a separator.  With no such segment, the greatest plain ``content.text`` of the
    replies by code-point order.  NULL when neither exists."""
    reps = F.coalesce(replies(payload), F.array())

    def reply_segments(reply: Column, reply_pos: Column) -> Column:
        segs = F.coalesce(json_array(reply, "$.groundedContent.textGroundingMetadata.segments"), F.array())
        return F.transform(
            segs,
            lambda s, seg_pos: F.struct(
                json_scalar(s, "$.startIndex").try_cast("long").alias("start"),
                reply_pos.alias("reply_pos"),
                seg_pos.alias("seg_pos"),
                json_string(s, "$.text").alias("text"),
            ),
        )

    segments = F.filter(F.flatten(F.transform(reps, reply_segments)), lambda s: s["text"].isNotNull())
    grounded = F.array_join(F.transform(F.array_sort(segments), lambda s: s["text"]), "")
    plain = F.array_max(F.transform(reps, lambda r: json_string(r, "$.groundedContent.content.text")))
    return F.when(F.size(segments) > 0, grounded).otherwise(plain)


def with_question_text(activity: DataFrame) -> DataFrame:
    return activity.withColumn("question_text", question_text(F.col("payload")))


def with_answer_text(activity: DataFrame) -> DataFrame:
    return activity.withColumn("answer_text", answer_text(F.col("payload")))


def mask_sensitive(detail: DataFrame, enabled: bool = True, columns=("user_id", "question_text", "answer_text")) -> DataFrame:
    """Replace personal columns with ``<elided>`` where not NULL, for viewers without access."""
    if not enabled:
        return detail
    present = [c for c in columns if c in detail.columns]
    return detail.withColumns({c: F.when(F.col(c).isNotNull(), F.lit(ELIDED)) for c in present})


# -- guardrail ---------------------------------------------------------------------------------

GUARDRAIL_COLUMNS = [
    "timestamp",
    "day",
    "operation",
    "client_name",
    "template_id",
    "matched",
    "blocked_verdict",
    "dangerous",
    "harassment",
    "hate_speech",
    "sexually_explicit",
    "csam",
    "prompt_injection",
]

_THREAT_PATHS = {
    "dangerous": "$.sanitizationResult.filterResults.rai.raiFilterResult.raiFilterTypeResults.dangerous.matchState",
    "harassment": "$.sanitizationResult.filterResults.rai.raiFilterResult.raiFilterTypeResults.harassment.matchState",
    "hate_speech": "$.sanitizationResult.filterResults.rai.raiFilterResult.raiFilterTypeResults.hate_speech.matchState",
    "sexually_explicit": "$.sanitizationResult.filterResults.rai.raiFilterResult.raiFilterTypeResults.sexually_explicit.matchState",
    "csam": "$.sanitizationResult.filterResults.csam.csamFilterFilterResult.matchState",
    "prompt_injection": "$.sanitizationResult.filterResults.pi_and_jailbreak.piAndJailbreakFilterResult.matchState",
}


def _is(value: Column, expected: str) -> Column:
    return F.coalesce(value == F.lit(expected), F.lit(False))


def guardrail_checks(logs: DataFrame) -> DataFrame:
    """One typed row per guardrail check: operation, client, policy template, whether a
    filter matched, whether the verdict blocked, and one flag per threat type (never NULL)."""
    payload = F.col("payload")
    copy_columns = ["log_name", "insert_id", COPY_ORDER] if COPY_ORDER in logs.columns else []
    rows = logs.where(F.col("log_name").endswith(GUARDRAIL_SUFFIX)).select(
        "timestamp",
        utc_day("timestamp").alias("day"),
        label_value("labels", CLIENT_LABEL_KEY).alias("client_name"),
        label_value(F.col("resource.labels"), "template_id").alias("template_id"),
        "json_payload",
        *copy_columns,
    )
    return (
        with_json(rows, "json_payload")
        .select(
            "timestamp",
            "day",
            json_scalar(payload, "$.operationType").alias("operation"),
            "client_name",
            "template_id",
            _is(json_scalar(payload, "$.sanitizationResult.filterMatchState"), MATCH_FOUND).alias("matched"),
            _is(json_scalar(payload, "$.sanitizationResult.sanitizationVerdict"), BLOCK_VERDICT).alias(
                "blocked_verdict"
            ),
            *[_is(json_scalar(payload, path), MATCH_FOUND).alias(name) for name, path in _THREAT_PATHS.items()],
            *copy_columns,
        )
    )


def end_user_checks(checks: DataFrame) -> DataFrame:
    """Checks of real end-user clients.  The platform's own model calls pass through the
    guardrail too and would otherwise swamp every rate; unlabelled checks are dropped."""
    return checks.where(F.col("client_name").startswith(END_USER_CLIENT_PREFIX))


# -- agent traces ------------------------------------------------------------------------------


def trace_events(logs: DataFrame, log_filter: Column | None = None) -> DataFrame:
    """Trace spans with a trace id: role label, agent id and time.

    By default the request and response families are selected by suffix; ``log_filter``
    replaces that test."""
    if log_filter is None:
        log_filter = F.col("log_name").endswith(TRACE_REQUEST_SUFFIX) | F.col("log_name").endswith(
            TRACE_RESPONSE_SUFFIX
        )
    return logs.where(log_filter & F.col("trace").isNotNull()).select(
        "trace",
        "timestamp",
        label_value("labels", "event.name").alias("event_name"),
        label_value(F.col("resource.labels"), "agent_id").alias("agent_id"),
    )


def trace_turns(spans: DataFrame) -> DataFrame:
    """One row per trace: an agent id and the latest request and response times.

    The role comes from the span's ``event.name`` label, not from its log name."""
    event = F.col("event_name")
    return spans.groupBy("trace").agg(
        F.max("agent_id").alias("agent_id"),
        F.max(F.when(event == REQUEST_EVENT, F.col("timestamp"))).alias("req_ts"),
        F.max(F.when(event == RESPONSE_EVENT, F.col("timestamp"))).alias("resp_ts"),
    )


def latency_ms(req_ts: Column, resp_ts: Column) -> Column:
    """Whole milliseconds from request to response, truncated toward zero."""
    return F.call_function("div", F.unix_micros(resp_ts) - F.unix_micros(req_ts), F.lit(1000))


# -- DuckDB reference SQL over the raw tables (see assistlog.functions.sql_text) ----------------

ACTIVITY_EVENTS_SQL = f"""{_sql.ARCHIVED_ACTIVITY}
SELECT timestamp, day, user_id, method, severity, trace, engine_id FROM activity"""
