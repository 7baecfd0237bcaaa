"""Jobs straight over the raw log feed: typed guardrail checks, ad-hoc KPIs, audits and
the question side of the labelling job.  None of them deduplicates or windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assistlog.operators import audit, classify, kpi, label_audit, security
from assistlog.operators.events import end_user_checks
from assistlog.operators.events import guardrail_checks as typed_checks
from assistlog.plans.params import DEFAULT_PARAMS, ReportParams
from assistlog.sources.logs import LogTables


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return LogTables(spark, data_dir).raw_logs()


def guardrail_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed guardrail checks from the raw logs, every client included."""
    return typed_checks(_raw(spark, data_dir))


def end_user_guardrail_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guardrail checks of end-user clients only."""
    return end_user_checks(typed_checks(_raw(spark, data_dir)))


def guardrail_self_traffic_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily checks split into end-user, self-traffic and other clients."""
    return security.guardrail_self_traffic_daily(typed_checks(_raw(spark, data_dir)))


def kpi_daily_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queries per day from the raw logs, ordered by day."""
    return kpi.kpi_daily_queries(_raw(spark, data_dir))


def kpi_queries_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queries per day and method from the raw logs."""
    return kpi.kpi_queries_by_method(_raw(spark, data_dir))


def kpi_agent_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assistant turns per day from the raw logs."""
    return kpi.kpi_agent_calls(_raw(spark, data_dir))


def kpi_top_users(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """The heaviest users by total queries from the raw logs."""
    return kpi.kpi_top_users(_raw(spark, data_dir), params.kpi_top_users)


def kpi_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active users and queries per user per day from the raw logs."""
    return kpi.kpi_active_users(_raw(spark, data_dir))


def kpi_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily failure rate of all activity rows from the raw logs."""
    return kpi.kpi_failure_rate(_raw(spark, data_dir))


def kpi_answer_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assistant turns per day and answer state from the raw logs."""
    return kpi.kpi_answer_state(_raw(spark, data_dir))


def kpi_guardrail_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guardrail checks and matches per day and operation, self-traffic included."""
    return kpi.kpi_guardrail_block(_raw(spark, data_dir))


def kpi_guardrail_threats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily guardrail matches per threat category, self-traffic included."""
    return kpi.kpi_guardrail_threats(_raw(spark, data_dir))


def kpi_hourly_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queries by weekday and hour from the raw logs, ordered by hour."""
    return kpi.kpi_hourly_heatmap(_raw(spark, data_dir))


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far insert ids repeat and how many full log keys collide."""
    return audit.duplicate_key_audit(_raw(spark, data_dir))


def log_volume_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and payload size per log source, and whether the archive keeps them."""
    return audit.log_volume_audit(_raw(spark, data_dir))


def receive_delay_audit(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Per log source, how many rows arrive later than the archive run's lookback."""
    return audit.receive_delay_audit(_raw(spark, data_dir), params.lookback_hours)


def classification_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """User questions the labelling job may send to the model."""
    return classify.classification_candidates(_raw(spark, data_dir))


def unclassified_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate questions without a stored label, found before any model call."""
    tables = LogTables(spark, data_dir)
    return classify.unclassified(classify.classification_candidates(tables.raw_logs()), tables.content_topics())


def classification_prompts(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Prompts for the labelling model: the instruction followed by the cut question."""
    return classify.build_prompts(unclassified_questions(spark, data_dir), params.max_question_chars)


def parse_model_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic, intent and sentiment parsed from recorded model replies."""
    return classify.parse_labels(LogTables(spark, data_dir).model_replies())


def question_length_profile(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Question lengths and how many the prompt limit cuts."""
    return classify.question_length_profile(classify.classification_candidates(_raw(spark, data_dir)), params.max_question_chars)


def archive_volume_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and payload size per archived day and log source."""
    from assistlog.sources.archive import archive_rows

    return audit.archive_volume_by_day(archive_rows(_raw(spark, data_dir)))


def label_coverage_daily(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Share of each day's questions with a stored label, and the age of the oldest one without."""
    tables = LogTables(spark, data_dir)
    return label_audit.label_coverage_daily(tables.raw_logs(), tables.content_topics(), params.now)


def label_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored labels beside those of the recorded model replies to the same questions."""
    tables = LogTables(spark, data_dir)
    return label_audit.label_model_comparison(tables.content_topics(), tables.model_replies())
