"""Each job against its independently written DuckDB reference SQL."""

from __future__ import annotations

import os

import pytest

from assistlog.operators import agents, audit, classify, detail, errors, events, grounding, kpi, label_audit, reports, security, service, usage
from assistlog.plans import archive, history, raw, views
from assistlog.sources import archive as archive_sql
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import data_dir, duck

CASES = {
    "activity_events": (views.activity_events, events.ACTIVITY_EVENTS_SQL),
    "trace_completeness_daily": (views.trace_completeness_daily, agents.TRACE_COMPLETENESS_DAILY_SQL),
    "api_error_daily": (views.api_error_daily, errors.API_ERROR_DAILY_SQL),
    "receive_delay_audit": (raw.receive_delay_audit, audit.RECEIVE_DELAY_AUDIT_SQL),
    "archive_volume_by_day": (raw.archive_volume_by_day, audit.ARCHIVE_VOLUME_BY_DAY_SQL),
    "question_length_profile": (raw.question_length_profile, classify.QUESTION_LENGTH_PROFILE_SQL),
    "daily_queries": (views.daily_queries, usage.DAILY_QUERIES_SQL),
    "daily_queries_by_method": (views.daily_queries_by_method, usage.DAILY_QUERIES_BY_METHOD_SQL),
    "daily_agent_calls": (views.daily_agent_calls, usage.DAILY_AGENT_CALLS_SQL),
    "queries_per_user": (views.queries_per_user, usage.QUERIES_PER_USER_SQL),
    "daily_active_users": (views.daily_active_users, usage.DAILY_ACTIVE_USERS_SQL),
    "daily_failure_rate": (views.daily_failure_rate, usage.DAILY_FAILURE_RATE_SQL),
    "streamassist_state": (views.streamassist_state, usage.STREAMASSIST_STATE_SQL),
    "hourly_heatmap": (views.hourly_heatmap, usage.HOURLY_HEATMAP_SQL),
    "model_armor_block": (views.model_armor_block, security.MODEL_ARMOR_BLOCK_SQL),
    "model_armor_threats": (views.model_armor_threats, security.MODEL_ARMOR_THREATS_SQL),
    "model_armor_threats_long": (views.model_armor_threats_long, security.MODEL_ARMOR_THREATS_LONG_SQL),
    "model_armor_by_client": (views.model_armor_by_client, security.MODEL_ARMOR_BY_CLIENT_SQL),
    "model_armor_verdict_daily": (views.model_armor_verdict_daily, security.MODEL_ARMOR_VERDICT_DAILY_SQL),
    "guardrail_checks": (raw.guardrail_checks, security.GUARDRAIL_CHECKS_SQL),
    "end_user_guardrail_checks": (raw.end_user_guardrail_checks, security.END_USER_GUARDRAIL_CHECKS_SQL),
    "guardrail_self_traffic_daily": (raw.guardrail_self_traffic_daily, security.GUARDRAIL_SELF_TRAFFIC_DAILY_SQL),
    "agent_usage_daily": (views.agent_usage_daily, agents.AGENT_USAGE_DAILY_SQL),
    "agent_page_views": (views.agent_page_views, agents.AGENT_PAGE_VIEWS_SQL),
    "trace_turns": (views.trace_turns, agents.TRACE_TURNS_SQL),
    "response_latency_daily_exact": (views.response_latency_daily_exact, agents.RESPONSE_LATENCY_DAILY_EXACT_SQL),
    "user_agent_trace": (views.user_agent_trace, agents.USER_AGENT_TRACE_SQL),
    "grounding_top_sources": (views.grounding_top_sources, grounding.GROUNDING_TOP_SOURCES_SQL),
    "grounding_coverage_daily": (views.grounding_coverage_daily, grounding.GROUNDING_COVERAGE_DAILY_SQL),
    "user_activity_detail": (views.user_activity_detail, detail.USER_ACTIVITY_DETAIL_SQL),
    "user_questions": (views.user_questions, detail.USER_QUESTIONS_SQL),
    "masked_question_detail": (views.masked_question_detail, detail.MASKED_QUESTION_DETAIL_SQL),
    "knowledge_gaps": (views.knowledge_gaps, detail.KNOWLEDGE_GAPS_SQL),
    "archive_missed_rows": (archive.archive_missed_rows, audit.ARCHIVE_MISSED_ROWS_SQL),
    "search_queries": (views.search_queries, detail.SEARCH_QUERIES_SQL),
    "kpi_daily_queries": (raw.kpi_daily_queries, kpi.KPI_DAILY_QUERIES_SQL),
    "kpi_queries_by_method": (raw.kpi_queries_by_method, kpi.KPI_QUERIES_BY_METHOD_SQL),
    "kpi_agent_calls": (raw.kpi_agent_calls, kpi.KPI_AGENT_CALLS_SQL),
    "kpi_top_users": (raw.kpi_top_users, kpi.KPI_TOP_USERS_SQL),
    "kpi_active_users": (raw.kpi_active_users, kpi.KPI_ACTIVE_USERS_SQL),
    "kpi_failure_rate": (raw.kpi_failure_rate, kpi.KPI_FAILURE_RATE_SQL),
    "kpi_answer_state": (raw.kpi_answer_state, kpi.KPI_ANSWER_STATE_SQL),
    "kpi_guardrail_block": (raw.kpi_guardrail_block, kpi.KPI_GUARDRAIL_BLOCK_SQL),
    "kpi_guardrail_threats": (raw.kpi_guardrail_threats, kpi.KPI_GUARDRAIL_THREATS_SQL),
    "kpi_hourly_heatmap": (raw.kpi_hourly_heatmap, kpi.KPI_HOURLY_HEATMAP_SQL),
    "duplicate_key_audit": (raw.duplicate_key_audit, audit.DUPLICATE_KEY_AUDIT_SQL),
    "log_volume_audit": (raw.log_volume_audit, audit.LOG_VOLUME_AUDIT_SQL),
    "classification_candidates": (raw.classification_candidates, classify.CLASSIFICATION_CANDIDATES_SQL),
    "unclassified_questions": (raw.unclassified_questions, classify.UNCLASSIFIED_QUESTIONS_SQL),
    "classification_prompts": (raw.classification_prompts, classify.CLASSIFICATION_PROMPTS_SQL),
    "parse_model_replies": (raw.parse_model_replies, classify.PARSE_MODEL_REPLIES_SQL),
    "label_coverage_daily": (raw.label_coverage_daily, label_audit.LABEL_COVERAGE_DAILY_SQL),
    "label_model_comparison": (raw.label_model_comparison, label_audit.LABEL_MODEL_COMPARISON_SQL),
    "agent_adoption": (history.agent_adoption, service.AGENT_ADOPTION_SQL),
    "service_report": (history.service_report, service.SERVICE_REPORT_SQL),
    "topic_distribution": (views.topic_distribution, classify.TOPIC_DISTRIBUTION_SQL),
    "intent_distribution": (views.intent_distribution, classify.INTENT_DISTRIBUTION_SQL),
    "sentiment_daily": (views.sentiment_daily, classify.SENTIMENT_DAILY_SQL),
    "classified_rows_recent": (views.classified_rows_recent, classify.CLASSIFIED_ROWS_RECENT_SQL),
    "archive_allow_list": (archive.archive_allow_list, archive_sql.ARCHIVE_ALLOW_LIST_SQL),
    "archive_dedup": (archive.archive_dedup, archive_sql.ARCHIVE_DEDUP_SQL),
    "archive_backfill": (archive.archive_backfill, archive_sql.ARCHIVE_BACKFILL_SQL),
    "archive_stream": (archive.archive_stream, archive_sql.ARCHIVE_BACKFILL_SQL),
    "recent_log_window": (archive.recent_log_window, archive_sql.RECENT_LOG_WINDOW_SQL),
    "archive_history": (archive.archive_history, archive_sql.ARCHIVE_HISTORY_SQL),
    "archive_lookback_rows": (archive.archive_lookback_rows, archive_sql.ARCHIVE_LOOKBACK_ROWS_SQL),
    "scorecard_totals": (views.scorecard_totals, reports.SCORECARD_TOTALS_SQL),
    "scorecard_unique_users": (views.scorecard_unique_users, reports.SCORECARD_UNIQUE_USERS_SQL),
    "scorecard_failure_rate": (views.scorecard_failure_rate, reports.SCORECARD_FAILURE_RATE_SQL),
    "scorecard_grounding": (views.scorecard_grounding, reports.SCORECARD_GROUNDING_SQL),
    "scorecard_queries_per_user": (views.scorecard_queries_per_user, reports.SCORECARD_QUERIES_PER_USER_SQL),
    "scorecard_injection_rate": (views.scorecard_injection_rate, reports.SCORECARD_INJECTION_RATE_SQL),
    "scorecard_latency_slo": (views.scorecard_latency_slo, reports.SCORECARD_LATENCY_SLO_SQL),
    "scorecard_negative_rate": (views.scorecard_negative_rate, reports.SCORECARD_NEGATIVE_RATE_SQL),
    "heatmap_pivot": (views.heatmap_pivot, reports.HEATMAP_PIVOT_SQL),
    "top_sources": (views.top_sources, reports.TOP_SOURCES_SQL),
    "top_users": (views.top_users, reports.TOP_USERS_SQL),
    "agent_interest_vs_usage": (views.agent_interest_vs_usage, reports.AGENT_INTEREST_VS_USAGE_SQL),
    "threat_totals": (views.threat_totals, reports.THREAT_TOTALS_SQL),
    "state_share": (views.state_share, reports.STATE_SHARE_SQL),
    "client_mix": (views.client_mix, reports.CLIENT_MIX_SQL),
    "content_totals": (views.content_totals, reports.CONTENT_TOTALS_SQL),
    "user_drilldown": (views.user_drilldown, reports.USER_DRILLDOWN_SQL),
    "search_questions": (views.search_questions, reports.SEARCH_QUESTIONS_SQL),
    "filtered_user_questions": (views.filtered_user_questions, reports.FILTERED_USER_QUESTIONS_SQL),
}

# Results whose row order is part of the answer.
ORDERED = {
    "kpi_daily_queries", "kpi_queries_by_method", "kpi_agent_calls", "kpi_top_users", "kpi_active_users",
    "kpi_failure_rate", "kpi_answer_state", "kpi_guardrail_block", "kpi_guardrail_threats",
    "classified_rows_recent", "top_sources", "top_users", "threat_totals",
}


SCALES = [s for s in ["sf0.01", "odd"] if os.path.isdir(data_dir(s))]


@pytest.fixture(scope="module")
def connections():
    return {scale: duck(scale) for scale in SCALES}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, connections, name, scale):
    job, sql = CASES[name]
    df = job(spark, data_dir(scale))
    names, expected = duck_rows(connections[scale], sql)
    assert df.columns == names
    assert_same_rows(spark_rows(df), expected, ordered=name in ORDERED)
