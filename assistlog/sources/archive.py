"""The log archive: an append-only, day-partitioned Parquet copy of the log families the
dashboards read, one row per log key.

Raw log storage keeps only a few weeks and holds mostly unrelated services, so every report
reads the archive instead.  An archive run keeps the allow-listed families, rescans a few
hours behind the archive's watermark (so late rows and gaps between runs are swept up),
keeps the first-received copy of each key and inserts only keys the archive lacks.  Reruns
insert nothing.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assistlog.functions import sql_text as _sql
from pyspark.sql import types as T

from assistlog.functions.calendar import utc_date
from assistlog.functions.json import label_value
from assistlog.schema import (
    ACTIVITY_SUFFIX,
    API_ERRORS_SUFFIX,
    CLIENT_LABEL_KEY,
    COPY_ORDER,
    END_USER_CLIENT_PREFIX,
    GUARDRAIL_SUFFIX,
    LOG_KEY,
    PARTITION_COLUMN,
    TRACE_REQUEST_SUFFIX,
    TRACE_RESPONSE_SUFFIX,
)
from assistlog.sources.logs import with_declared_types
from assistlog.sources.store import NO_VALUE, TableBusy, TableStore, conform

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
ARCHIVED_SUFFIXES = [ACTIVITY_SUFFIX, TRACE_REQUEST_SUFFIX, TRACE_RESPONSE_SUFFIX, API_ERRORS_SUFFIX]


def to_micros(moment: dt.datetime) -> int:
    """Epoch microseconds of an aware datetime (naive ones are taken as UTC)."""
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    delta = moment - EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def ts_literal(micros: int) -> Column:
    """A timestamp literal from epoch microseconds, independent of the session time zone."""
    return F.timestamp_micros(F.lit(micros))


def end_user_client(labels: Column | str = "labels") -> Column:
    """True when the guardrail client label names an end-user client; NULL label is False."""
    return F.coalesce(
        label_value(labels, CLIENT_LABEL_KEY).startswith(END_USER_CLIENT_PREFIX), F.lit(False)
    )


def allow_list(logs: DataFrame) -> DataFrame:
    """Rows the archive stores: activity, both trace families, API errors and end-user
    guardrail checks.  Suffix tests are literal, so look-alike log names do not pass; the
    platform's own model traffic through the guardrail is dropped."""
    name = F.col("log_name")
    keep = None
    for suffix in ARCHIVED_SUFFIXES:
        keep = name.endswith(suffix) if keep is None else keep | name.endswith(suffix)
    keep = keep | (name.endswith(GUARDRAIL_SUFFIX) & end_user_client())
    return logs.where(keep)


def with_copy_order(logs: DataFrame) -> DataFrame:
    """Adds the rank by which copies of a log entry are preferred: first received, then by a hash of
    the content, so that reruns and streams keep the same copy."""
    content = [F.col(c) for c in ("json_payload", "labels", "severity", "trace", "span_id", "text_payload") if c in logs.columns]
    received = F.coalesce(F.unix_micros("receive_timestamp"), F.lit((1 << 63) - 1))
    return logs.withColumn(COPY_ORDER, F.struct(received.alias("received"), F.xxhash64(*content).alias("content")))


def first_copies(rows: DataFrame, key: list[str] = LOG_KEY) -> DataFrame:
    """One row per log key, by ``copy_order``.  NULL key parts are equal.

    The rank filter lets Spark keep one row per key within each input partition before the
    shuffle, so a key with many copies costs one row per partition on the wire."""
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(COPY_ORDER))
    return rows.withColumn("_copy", rank).where(F.col("_copy") == 1).drop("_copy", COPY_ORDER)


def dedup_logs(logs: DataFrame, key: list[str] = LOG_KEY) -> DataFrame:
    """One row per log key; the earliest received copy wins."""
    return first_copies(with_copy_order(logs), key)


def with_log_date(logs: DataFrame) -> DataFrame:
    """Adds the partition column: the UTC date of ``timestamp``."""
    return logs.withColumn(PARTITION_COLUMN, utc_date("timestamp"))


def archive_rows(logs: DataFrame) -> DataFrame:
    """What a first run into an empty archive stores: allow-listed, deduplicated, dated."""
    return with_log_date(dedup_logs(allow_list(logs)))


def since(logs: DataFrame, bound_micros: int | None) -> DataFrame:
    """Rows with ``timestamp >= bound``, all rows without a bound; on a dated table the
    partition filter prunes days."""
    if bound_micros is None:
        return logs
    cond = F.col("timestamp") >= ts_literal(bound_micros)
    if PARTITION_COLUMN in logs.columns:
        bound_day = dt.date(1970, 1, 1) + dt.timedelta(microseconds=bound_micros)
        cond = cond & (F.col(PARTITION_COLUMN) >= F.lit(bound_day))
    return logs.where(cond)


def on_days(logs: DataFrame, start: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
    """Rows of the UTC days from that of ``start`` to the last one that begins before ``end``; other days of a dated table are not read."""
    day = F.col(PARTITION_COLUMN) if PARTITION_COLUMN in logs.columns else utc_date("timestamp")
    if start is not None:
        logs = logs.where(day >= F.lit((EPOCH + dt.timedelta(microseconds=to_micros(start))).date()))
    if end is not None:
        logs = logs.where(day <= F.lit((EPOCH + dt.timedelta(microseconds=to_micros(end) - 1)).date()))
    return logs


def archive_watermark(archive: DataFrame, now: dt.datetime) -> int:
    """Latest archived ``timestamp`` capped at ``now``, or the epoch for an empty archive,
    in epoch microseconds.  One small aggregate job returns it to the driver, where it
    becomes a literal the scans can prune on."""
    latest = archive.agg(F.max(F.unix_micros("timestamp")).alias("m")).first()["m"]
    if latest is None:
        return 0
    return min(int(latest), to_micros(now))


def lookback_rows(logs: DataFrame, watermark_micros: int, lookback_hours: float = 3) -> DataFrame:
    """Raw rows the next archive run rescans: ``timestamp >= watermark - lookback``.

    There is no upper bound, so after a pause every row since the gap is included."""
    return since(logs, watermark_micros - int(lookback_hours * 3_600_000_000))


def new_rows(candidates: DataFrame, archive: DataFrame, bound_micros: int | None = None) -> DataFrame:
    """Candidates whose key matches no archived row at or after the bound (NULL-safe)."""
    keys = since(archive, bound_micros).select(*[F.col(k).alias(f"_a_{k}") for k in LOG_KEY])
    cond = None
    for k in LOG_KEY:
        term = F.col(k).eqNullSafe(F.col(f"_a_{k}"))
        cond = term if cond is None else cond & term
    return candidates.join(keys, cond, "left_anti")


def log_source(archive: DataFrame, now: dt.datetime, window_days: int = 90) -> DataFrame:
    """The dashboards' source: archived rows from ``window_days`` before ``now`` on.

    The bound is an instant, so the oldest day is partial; future-dated rows stay.  A window
    of 0 means no bound.  The filter also names the partition column, so days before the
    window are never read."""
    if window_days < 0:
        raise ValueError("window_days must not be negative")
    if window_days == 0:
        return archive
    return since(archive, to_micros(now) - window_days * 86_400_000_000)


def log_source_all(archive: DataFrame) -> DataFrame:
    """The archive's whole stored history, for audits and export."""
    return archive


def among(day: Column, days: list[dt.date | None]) -> Column:
    """True for the given days, None among them standing for NULL."""
    return day.isin([d for d in days if d is not None]) | (day.isNull() & F.lit(None in days))


class ArchiveStore(TableStore):
    """The archive on disk: Parquet partitioned by ``log_date``, clustered by log name and
    time.  Besides the ``TableStore`` files, ``_pending_bound.json`` records the lookback
    bound of a run that has not finished."""

    def __init__(self, spark: SparkSession, path: str, **options):
        super().__init__(spark, path, partition_by=PARTITION_COLUMN, cluster_by=("log_name", "timestamp"), **options)

    @property
    def _bound_file(self) -> str:
        return self.files.child("_pending_bound.json")

    def init(self, like: DataFrame) -> None:
        """Create an empty archive with the columns of ``like`` plus ``log_date``; no-op if
        the archive exists."""
        schema = T.StructType(
            [f for f in like.schema.fields if f.name != PARTITION_COLUMN]
            + [T.StructField(PARTITION_COLUMN, T.DateType())]
        )
        self.create(schema)

    def watermark(self, now: dt.datetime) -> int | None:
        """Latest stored timestamp capped at ``now``, None for an archive without dated rows;
        only the newest day is scanned."""
        days = [dt.date.fromisoformat(v) for v in self.partition_values() if v != NO_VALUE]
        if not days:
            return None
        newest = self.read().where(F.col(PARTITION_COLUMN) == F.lit(max(days)))
        return archive_watermark(newest, now)

    def pending_bound(self) -> tuple[int | None] | None:
        """The bound of an unfinished run, in a tuple because a first run has the bound None."""
        if not self.files.exists(self._bound_file):
            return None
        return (json.loads(self.files.read(self._bound_file))["bound_micros"],)

    def on_days_of(self, rows: DataFrame) -> DataFrame:
        """The stored rows of the days that occur in ``rows``; no other partition is read."""
        days = [r[0] for r in rows.select(PARTITION_COLUMN).distinct().collect()]
        return self.read().where(among(F.col(PARTITION_COLUMN), days))

    def merge(self, logs: DataFrame, now: dt.datetime, lookback_hours: float = 3) -> DataFrame:
        """One archive run; returns the inserted rows.

        A first run stores every allow-listed row, whatever its date.  Columns that the archive
        lacks are added to it.  The bound is fixed before anything is written and recorded; a run that fails after
        that leaves the record behind and the next run reuses its bound, so rows of a partial
        append are matched and the rest inserted.  The inserted rows are checkpointed once,
        so the append and the returned frame see the same rows and the raw logs are not
        scanned twice.
        """
        self.init(logs)
        token = self.lock()
        try:
            self.widen(logs.schema)
            pending = self.pending_bound()
            if pending is None:
                watermark = self.watermark(now)
                bound = None if watermark is None else watermark - int(lookback_hours * 3_600_000_000)
                self.files.write(self._bound_file, json.dumps({"bound_micros": bound}))
            else:
                bound = pending[0]
            candidates = archive_rows(since(logs, bound))
            inserted = conform(new_rows(candidates, self.read(), bound), self.schema())
            inserted = inserted.checkpoint(eager=True)
            self.append(inserted, token)
            self.files.delete(self._bound_file)
            return inserted
        finally:
            self.unlock(token)


ArchiveBusy = TableBusy

__all__ = [
    "ArchiveBusy",
    "ArchiveStore",
    "allow_list",
    "archive_rows",
    "archive_watermark",
    "dedup_logs",
    "end_user_client",
    "log_source",
    "log_source_all",
    "lookback_rows",
    "new_rows",
    "since",
    "to_micros",
    "ts_literal",
    "with_declared_types",
    "with_log_date",
]


# -- DuckDB reference SQL over the raw tables (see assistlog.functions.sql_text) ----------------

_COLUMNS = ("timestamp, receive_timestamp, log_name, insert_id, severity, trace, span_id, labels, resource, "
            "json_payload, text_payload")

ARCHIVE_ALLOW_LIST_SQL = f"""WITH {_sql.RAW}
SELECT {_COLUMNS} FROM raw WHERE {_sql.ALLOWED}"""

ARCHIVE_DEDUP_SQL = f"""SELECT {_COLUMNS} FROM assistant_logs
QUALIFY row_number() OVER (PARTITION BY log_name, timestamp, insert_id ORDER BY receive_timestamp, json_payload NULLS LAST,
        labels NULLS LAST, severity NULLS LAST, trace NULLS LAST, span_id NULLS LAST, text_payload NULLS LAST) = 1"""

ARCHIVE_BACKFILL_SQL = f"""WITH {_sql.ARCHIVE_ALL}
SELECT {_COLUMNS}, log_date FROM archive_all"""

RECENT_LOG_WINDOW_SQL = f"""WITH {_sql.ARCHIVE_ALL}
SELECT {_COLUMNS}, log_date FROM archive_all WHERE timestamp >= TIMESTAMPTZ '2026-11-17 00:00:00+00'"""

ARCHIVE_HISTORY_SQL = f"""SELECT {_COLUMNS}, log_date FROM log_archive"""

ARCHIVE_LOOKBACK_ROWS_SQL = f"""WITH w AS (
  SELECT coalesce(least(max(timestamp), {_sql.NOW}), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS watermark FROM log_archive
)
SELECT {_COLUMNS} FROM assistant_logs, w WHERE timestamp >= w.watermark - INTERVAL 3 HOUR"""
