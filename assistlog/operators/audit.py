"""Audits of the raw logs that justify the archive's design."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assistlog.functions import sql_text as _sql
from assistlog.schema import (
    ACTIVITY_SUFFIX,
    API_ERRORS_SUFFIX,
    CLIENT_LABEL_KEY,
    ELIDED,
    END_USER_CLIENT_PREFIX,
    GUARDRAIL_SUFFIX,
    LOG_KEY,
    SELF_TRAFFIC_CLIENT,
    TRACE_REQUEST_SUFFIX,
    TRACE_RESPONSE_SUFFIX,
)
from assistlog.functions.calendar import utc_day
from assistlog.functions.json import map_label
from assistlog.operators.events import latency_ms

ARCHIVED_SOURCES = ["activity", "trace_request", "trace_response", "api_errors", "guardrail_end_user"]


def duplicate_key_audit(logs: DataFrame) -> DataFrame:
    """How far ``insert_id`` repeats and how many full log keys collide.

    ``identical_key_groups`` counts repeated keys whose rows agree in every column but
    ``receive_timestamp``.  Rows are compared by a SHA-256 digest of their other columns, so
    only the key and 32 bytes per distinct row version cross the shuffle."""
    rows = logs.where(F.col("insert_id").isNotNull())
    others = [c for c in logs.columns if c not in LOG_KEY and c != "receive_timestamp"]
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in others])), 256)
    ids = rows.groupBy("insert_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("timestamp").alias("n_ts"),
        F.count_distinct("log_name").alias("n_logs"),
    )
    id_stats = ids.agg(
        F.count_if(F.col("n") > 1).alias("repeated_ids"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("rows_with_repeated_id"),
        F.count_if(F.col("n_ts") >= 2).alias("ids_across_timestamps"),
        F.count_if(F.col("n_logs") >= 2).alias("ids_across_logs"),
    )
    versions = rows.groupBy(*LOG_KEY, digest.alias("_digest")).agg(F.count(F.lit(1)).alias("n"))
    keys = versions.groupBy(*LOG_KEY).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("versions"))
    key_stats = keys.agg(
        F.count_if(F.col("n") > 1).alias("repeated_keys"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("rows_in_repeated_keys"),
        F.count_if((F.col("n") > 1) & (F.col("versions") == 1)).alias("identical_key_groups"),
    )
    # Both sides are single-row global aggregates; stacking and summing joins them.
    stacked = id_stats.unionByName(key_stats, allowMissingColumns=True)
    cols = [
        "repeated_ids",
        "rows_with_repeated_id",
        "ids_across_timestamps",
        "ids_across_logs",
        "repeated_keys",
        "rows_in_repeated_keys",
        "identical_key_groups",
    ]
    return stacked.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in cols])


def guardrail_client_kind(client: F.Column) -> F.Column:
    """End-user client, the platform's own model traffic, or any other guardrail client."""
    return (
        F.when(F.coalesce(client.startswith(END_USER_CLIENT_PREFIX), F.lit(False)), "guardrail_end_user")
        .when(F.coalesce(client == SELF_TRAFFIC_CLIENT, F.lit(False)), "guardrail_self")
        .otherwise("guardrail_other")
    )


def log_source_kind(logs: DataFrame) -> F.Column:
    name = F.col("log_name")
    guardrail = map_label("labels", CLIENT_LABEL_KEY, guardrail_client_kind)
    return (
        F.when(name.endswith(ACTIVITY_SUFFIX), "activity")
        .when(name.endswith(TRACE_REQUEST_SUFFIX), "trace_request")
        .when(name.endswith(TRACE_RESPONSE_SUFFIX), "trace_response")
        .when(name.endswith(API_ERRORS_SUFFIX), "api_errors")
        .when(name.endswith(GUARDRAIL_SUFFIX), F.coalesce(guardrail, F.lit("guardrail_other")))
        .otherwise("other")
    )


def log_volume_audit(logs: DataFrame) -> DataFrame:
    """Rows and payload characters per log source and whether the archive keeps them."""
    size = F.coalesce(F.length("json_payload"), F.lit(0)) + F.coalesce(F.length("text_payload"), F.lit(0))
    return (
        logs.select(log_source_kind(logs).alias("source"), size.cast("long").alias("_chars"))
        .groupBy("source")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("_chars").alias("payload_chars"))
        .withColumn("archived", F.col("source").isin(ARCHIVED_SOURCES))
    )


def _unrepeated(pairs: list[tuple[str, object]]) -> dict[str, object]:
    found = dict(pairs)
    if len(found) < len(pairs):
        raise ValueError("a key is repeated")
    return found


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is no JSON value")


def _value_type(value: object) -> str:
    if isinstance(value, str):
        return "masked" if value == ELIDED else "string"
    return {dict: "object", list: "array", bool: "boolean", type(None): "null"}.get(type(value), "number")


def payload_fields(text: str) -> set[tuple[str, str]]:
    """Path and type of every value below the root of a JSON text; none for text that is no JSON or repeats a key within an object."""
    try:
        opened = [("", json.loads(text, object_pairs_hook=_unrepeated, parse_constant=_refuse, parse_int=float))]
    except (ValueError, RecursionError):
        return set()
    found = set()
    while opened:
        above, value = opened.pop()
        inside = value.items() if isinstance(value, dict) else (("*", v) for v in value) if isinstance(value, list) else ()
        for key, below in inside:
            path = f"{above}/{key}".encode("utf-8", "replace").decode()
            found.add((path, _value_type(below)))
            opened.append((path, below))
    return found


def _count_fields(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per source, path and type of each batch."""
    for batch in batches:
        seen = {}
        for source, at, text in zip(batch["source"], batch["at"], batch["json_payload"]):
            for field in payload_fields(text):
                n, first, last = seen.get((source, *field), (0, at, at))
                seen[source, *field] = n + 1, min(first, at), max(last, at)
        yield pd.DataFrame([(*key, *counts) for key, counts in seen.items()], columns=["source", "path", "value_type", "n", "first", "last"])


def payload_field_history(logs: DataFrame) -> DataFrame:
    """Every field that each log source's payloads have held: its path, type, rows, and first and last day.

    A path names the keys from the root, ``*`` for any place in an array; the type tells masked text from other text.  Fields that a
    producer renames, moves or masks show as one path that ends and another that begins.  Payloads nest to any depth, which SQL
    functions can't walk in one pass, so tasks walk them in Python and send on only counts."""
    rows = logs.where("json_payload is not null").select(log_source_kind(logs).alias("source"), F.unix_micros("timestamp").alias("at"), "json_payload")
    counted = rows.mapInPandas(_count_fields, "source string, path string, value_type string, n long, first long, last long")
    return counted.groupBy("source", "path", "value_type").agg(
        F.sum("n").alias("rows"),
        utc_day(F.timestamp_micros(F.min("first"))).alias("first_day"),
        utc_day(F.timestamp_micros(F.max("last"))).alias("last_day"),
    )


def receive_delay_audit(logs: DataFrame, lookback_hours: float = 3) -> DataFrame:
    """How late log rows arrive, per log source: rows, rows received more than the archive
    run's lookback after they were logged (a run that rescans only that far could miss
    them), rows received before they were logged (clock skew), and the largest delay in
    whole milliseconds.  Rows without both times count only in ``rows``."""
    delay = latency_ms(F.col("timestamp"), F.col("receive_timestamp"))
    bound = int(lookback_hours * 3_600_000)
    return (
        logs.select(log_source_kind(logs).alias("source"), delay.alias("_delay_ms"))
        .groupBy("source")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_delay_ms") > bound).alias("late_rows"),
            F.count_if(F.col("_delay_ms") < 0).alias("received_before_logged"),
            F.max("_delay_ms").alias("max_delay_ms"),
        )
        .withColumn("archived", F.col("source").isin(ARCHIVED_SOURCES))
    )


def missed_rows(logs: DataFrame, lookback_hours: float = 3) -> DataFrame:
    """What hourly archive runs with this lookback would never store, per log source and day: distinct log keys,
    those missed, and the smallest lookback in whole seconds that would have stored them all.

    ``logs`` are the rows the archive keeps.  A row is seen by the first run at or after its receipt.  The very first run
    stores all it sees; each later one looks back from the latest time stored so far, capped at its own hour.  The latest
    row seen is always stored, whatever the lookback, so every run's watermark is the running maximum of all
    times seen before it: one row per hour, and no run has to be replayed.  Rows without a time or a receipt are left out."""
    hour = F.call_function("div", F.unix_micros("receive_timestamp") + 3_599_999_999, F.lit(3_600_000_000))
    rows = logs.where(F.col("timestamp").isNotNull() & F.col("receive_timestamp").isNotNull())
    rows = rows.select(log_source_kind(logs).alias("source"), *LOG_KEY, F.unix_micros("timestamp").alias("_at"), hour.alias("_hour"))
    before = F.max("latest").over(Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1))
    runs = rows.groupBy("_hour").agg(F.max("_at").alias("latest"))
    runs = runs.select("_hour", F.when(before.isNotNull(), F.least(before, F.col("_hour") * 3_600_000_000)).alias("_watermark"))
    behind = F.greatest(F.coalesce(F.col("_watermark") - F.col("_at"), F.lit(0)), F.lit(0))
    keys = rows.join(runs, "_hour").groupBy("source", *LOG_KEY).agg(F.min(behind).alias("_behind"))
    return keys.groupBy("source", utc_day("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col("_behind") > int(lookback_hours * 3_600_000_000)).alias("missed_keys"),
        F.max(F.call_function("div", F.col("_behind") + 999_999, F.lit(1_000_000))).alias("needed_lookback_sec"),
    )


# -- DuckDB reference SQL over the raw tables (see assistlog.functions.sql_text) ----------------

_OTHERS = "severity, trace, span_id, labels, resource, json_payload, text_payload"

DUPLICATE_KEY_AUDIT_SQL = f"""WITH rows AS (SELECT * FROM assistant_logs WHERE insert_id IS NOT NULL),
ids AS (SELECT insert_id, count(*) AS n, count(DISTINCT timestamp) AS n_ts, count(DISTINCT log_name) AS n_logs
        FROM rows GROUP BY insert_id),
keys AS (SELECT log_name, timestamp, insert_id, count(*) AS n, count(DISTINCT ({_OTHERS})) AS versions
         FROM rows GROUP BY log_name, timestamp, insert_id)
SELECT (SELECT count(*) FILTER (WHERE n > 1) FROM ids) AS repeated_ids,
       (SELECT CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) FROM ids) AS rows_with_repeated_id,
       (SELECT count(*) FILTER (WHERE n_ts >= 2) FROM ids) AS ids_across_timestamps,
       (SELECT count(*) FILTER (WHERE n_logs >= 2) FROM ids) AS ids_across_logs,
       (SELECT count(*) FILTER (WHERE n > 1) FROM keys) AS repeated_keys,
       (SELECT CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) FROM keys) AS rows_in_repeated_keys,
       (SELECT count(*) FILTER (WHERE n > 1 AND versions = 1) FROM keys) AS identical_key_groups"""

LOG_VOLUME_AUDIT_SQL = f"""WITH {_sql.RAW},
s AS (
  SELECT CASE
           WHEN suffix(log_name, 'gemini_enterprise_user_activity') THEN 'activity'
           WHEN suffix(log_name, 'gen_ai.user.message') THEN 'trace_request'
           WHEN suffix(log_name, 'gen_ai.choice') THEN 'trace_response'
           WHEN suffix(log_name, 'api_errors') THEN 'api_errors'
           WHEN suffix(log_name, 'sanitize_operations') THEN
             CASE WHEN coalesce(starts_with({_sql.scalar('lj', _sql.CLIENT.strip("'"))}, 'GEMINI_ENTERPRISE'), false) THEN 'guardrail_end_user'
                  WHEN coalesce({_sql.scalar('lj', _sql.CLIENT.strip("'"))} = 'VERTEX_AI', false) THEN 'guardrail_self'
                  ELSE 'guardrail_other' END
           ELSE 'other' END AS source,
         coalesce(length(json_payload), 0) + coalesce(length(text_payload), 0) AS chars
  FROM raw
)
SELECT source, count(*) AS rows, CAST(sum(chars) AS BIGINT) AS payload_chars,
       source IN ('activity', 'trace_request', 'trace_response', 'api_errors', 'guardrail_end_user') AS archived
FROM s GROUP BY source"""


def archive_volume_by_day(archive: DataFrame) -> DataFrame:
    """Rows and payload characters per archived day and log source, to size partitions
    and plan retention."""
    size = F.coalesce(F.length("json_payload"), F.lit(0)) + F.coalesce(F.length("text_payload"), F.lit(0))
    return (
        archive.select("log_date", log_source_kind(archive).alias("source"), size.cast("long").alias("_chars"))
        .groupBy("log_date", "source")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("_chars").alias("payload_chars"))
    )


ARCHIVE_VOLUME_BY_DAY_SQL = f"""WITH {_sql.ARCHIVE_ALL},
s AS (
  SELECT log_date, CASE
           WHEN suffix(log_name, 'gemini_enterprise_user_activity') THEN 'activity'
           WHEN suffix(log_name, 'gen_ai.user.message') THEN 'trace_request'
           WHEN suffix(log_name, 'gen_ai.choice') THEN 'trace_response'
           WHEN suffix(log_name, 'api_errors') THEN 'api_errors'
           ELSE 'guardrail_end_user' END AS source,
         coalesce(length(json_payload), 0) + coalesce(length(text_payload), 0) AS chars
  FROM archive_all
)
SELECT log_date, source, count(*) AS rows, CAST(sum(chars) AS BIGINT) AS payload_chars FROM s GROUP BY ALL"""

RECEIVE_DELAY_AUDIT_SQL = f"""WITH {_sql.RAW},
s AS (
  SELECT CASE
           WHEN suffix(log_name, 'gemini_enterprise_user_activity') THEN 'activity'
           WHEN suffix(log_name, 'gen_ai.user.message') THEN 'trace_request'
           WHEN suffix(log_name, 'gen_ai.choice') THEN 'trace_response'
           WHEN suffix(log_name, 'api_errors') THEN 'api_errors'
           WHEN suffix(log_name, 'sanitize_operations') THEN
             CASE WHEN coalesce(starts_with({_sql.scalar('lj', _sql.CLIENT.strip("'"))}, 'GEMINI_ENTERPRISE'), false) THEN 'guardrail_end_user'
                  WHEN coalesce({_sql.scalar('lj', _sql.CLIENT.strip("'"))} = 'VERTEX_AI', false) THEN 'guardrail_self'
                  ELSE 'guardrail_other' END
           ELSE 'other' END AS source,
         {_sql.latency_ms('timestamp', 'receive_timestamp')} AS delay_ms
  FROM raw
)
SELECT source, count(*) AS rows, count(*) FILTER (WHERE delay_ms > 10800000) AS late_rows,
       count(*) FILTER (WHERE delay_ms < 0) AS received_before_logged, max(delay_ms) AS max_delay_ms,
       source IN ('activity', 'trace_request', 'trace_response', 'api_errors', 'guardrail_end_user') AS archived
FROM s GROUP BY source"""

ARCHIVE_MISSED_ROWS_SQL = f"""WITH {_sql.RAW},
seen AS (
  SELECT CASE
           WHEN suffix(log_name, 'gemini_enterprise_user_activity') THEN 'activity'
           WHEN suffix(log_name, 'gen_ai.user.message') THEN 'trace_request'
           WHEN suffix(log_name, 'gen_ai.choice') THEN 'trace_response'
           WHEN suffix(log_name, 'api_errors') THEN 'api_errors'
           ELSE 'guardrail_end_user' END AS source,
         log_name, timestamp, insert_id, epoch_us(timestamp) AS at, (epoch_us(receive_timestamp) + 3599999999) // 3600000000 AS run
  FROM raw WHERE {_sql.ALLOWED}
),
rows AS (
  SELECT s.*, CASE WHEN run = (SELECT min(run) FROM seen) THEN 0
                   ELSE greatest(least((SELECT max(e.at) FROM seen e WHERE e.run < s.run), s.run * 3600000000) - s.at, 0) END AS behind
  FROM seen s
),
keys AS (SELECT source, timestamp, min(behind) AS behind FROM rows GROUP BY source, log_name, timestamp, insert_id)
SELECT source, {_sql.day('timestamp')} AS day, count(*) AS keys, count(*) FILTER (WHERE behind > 10800000000) AS missed_keys,
       max((behind + 999999) // 1000000) AS needed_lookback_sec
FROM keys GROUP BY ALL"""
