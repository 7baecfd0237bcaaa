"""Jobs over the stored archive's whole history, and the daily early warning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assistlog.operators import audit, history, service
from assistlog.operators.events import activity_rows
from assistlog.plans.dashboard import Dashboard
from assistlog.plans.params import DEFAULT_PARAMS, ReportParams
from assistlog.schema import PARTITION_COLUMN
from assistlog.session import scratch_dir
from assistlog.sources.archive import among, dedup_logs
from assistlog.sources.logs import LogTables


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly retention of each week's new users over the archive's whole history."""
    return history.user_retention_cohorts(activity_rows(LogTables(spark, data_dir).log_archive()))


def question_history_export(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Writes every question of the stored archive, one folder per month, and returns what was written.

    Without ``output`` the export goes to a new folder under the session's shared checkpoint folder."""
    output = output or scratch_dir(spark, "question-history")
    rows = history.question_history(activity_rows(dedup_logs(LogTables(spark, data_dir).log_archive())))
    rows.repartition("month").write.partitionBy("month").parquet(output)
    return spark.read.schema(rows.schema).parquet(output).select(*rows.columns)


def topic_answer_quality(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """How well the assistant answers, per app and topic, over the reporting window."""
    dashboard = Dashboard.from_tables(spark, data_dir, params)
    return history.topic_answer_quality(dashboard.activity, dashboard.topics)


def early_warning_daily(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Six dashboard metrics per day beside their mean of the week before."""
    tables = LogTables(spark, data_dir)
    view = Dashboard.from_archive(dedup_logs(tables.log_archive()), tables.content_topics(), params).view
    metrics = {
        "queries": (view("daily_queries"), F.sum("queries")),
        "failure_pct": (view("daily_failure_rate"), F.max("failure_pct")),
        "p95_sec": (view("response_latency_daily_exact"), F.max("p95_sec")),
        "grounded_pct": (view("grounding_coverage_daily"), F.max("grounded_pct")),
        "guardrail_blocked": (view("model_armor_block"), F.sum("blocked")),
        "negative_pct": (view("sentiment_daily"), F.max("negative_pct")),
    }
    return history.with_baseline(history.daily_metrics(metrics))


def agent_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who went from an agent's page to calling it, and how soon, over the archive's whole history."""
    return service.agent_adoption(activity_rows(LogTables(spark, data_dir).log_archive()))


def payload_field_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of the archived payloads with its type, rows and days."""
    return audit.payload_field_history(LogTables(spark, data_dir).log_archive())


def archived_between(archive: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Archived rows with ``start <= timestamp < end``.

    The days that hold such rows are looked up first, by time alone, and no other day's payloads are read.  That also
    finds rows stored under a wrong day."""
    rows = archive.where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)))
    days = [r[0] for r in rows.select(PARTITION_COLUMN).distinct().collect()]
    return rows.where(among(F.col(PARTITION_COLUMN), days)) if days else rows.limit(0)


def service_report(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS, start: dt.datetime | None = None) -> DataFrame:
    """Usage, failures, grounding and latency from ``start`` to the reporting clock, overall, per app and per agent called.

    Without ``start`` the report covers the days of the dashboard's date control."""
    start = start or params.now - dt.timedelta(days=params.control_days)
    return service.service_report(archived_between(LogTables(spark, data_dir).log_archive(), start, params.now))
