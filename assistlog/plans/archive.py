"""Archive jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assistlog.operators import audit
from assistlog.plans.params import DEFAULT_PARAMS, ReportParams
from assistlog.session import scratch_dir
from assistlog.sources.archive import (
    ArchiveStore,
    allow_list,
    archive_rows,
    archive_watermark,
    dedup_logs,
    log_source,
    log_source_all,
    lookback_rows,
)
from assistlog.sources.logs import LogTables


def archive_allow_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows of the families the archive stores, repeats included."""
    return allow_list(LogTables(spark, data_dir).raw_logs())


def archive_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows collapsed to one per log key, the first received copy winning."""
    return dedup_logs(LogTables(spark, data_dir).raw_logs())


def archive_lookback_rows(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Raw rows the next archive run rescans: from the lookback before the watermark on."""
    tables = LogTables(spark, data_dir)
    watermark = archive_watermark(tables.log_archive(), params.now)
    return lookback_rows(tables.raw_logs(), watermark, params.lookback_hours)


def archive_missed_rows(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Per log source and day, the rows that hourly archive runs would never store, and the lookback that would have stored them."""
    return audit.missed_rows(allow_list(LogTables(spark, data_dir).raw_logs()), params.lookback_hours)


def archive_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored archive's whole history, as stored."""
    return log_source_all(LogTables(spark, data_dir).log_archive())


def recent_log_window(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Archived rows of the last ``recent_days`` days before ``now``, the oldest day partial."""
    archived = archive_rows(LogTables(spark, data_dir).raw_logs())
    return log_source(archived, params.now, params.recent_days)


def run_archive(
    spark: SparkSession, raw_logs: DataFrame, archive_path: str, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """One archive run of ``raw_logs`` into the archive at ``archive_path`` (created when
    missing); returns the inserted rows."""
    return ArchiveStore(spark, archive_path).merge(raw_logs, params.now, params.lookback_hours)


def archive_backfill(
    spark: SparkSession, data_dir: str, archive_path: str | None = None, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """First archive run into a new archive; returns the archive's rows after the run.

    Without ``archive_path`` the archive goes to a new folder under the session's shared
    checkpoint folder."""
    path = archive_path or scratch_dir(spark, "archive")
    run_archive(spark, LogTables(spark, data_dir).raw_logs(), path, params)
    return ArchiveStore(spark, path).read()


def archive_stream(
    spark: SparkSession,
    data_dir: str,
    archive_path: str | None = None,
    checkpoint: str | None = None,
    params: ReportParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Runs the streaming archive job over the raw log files until they are consumed and
    returns the archive's rows.  Rerunning with the same checkpoint adds nothing."""
    from assistlog.streaming.jobs import read_log_stream, run_to_end, stream_archive

    base = scratch_dir(spark, "archive-stream")
    archive_path = archive_path or f"{base}/archive"
    checkpoint = checkpoint or f"{base}/checkpoint"
    tables = LogTables(spark, data_dir)
    stream = read_log_stream(spark, tables.path("assistant_logs"))
    run_to_end(stream_archive(spark, stream, archive_path, checkpoint))
    return ArchiveStore(spark, archive_path).read()
