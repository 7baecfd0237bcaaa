"""Saved dashboard reports over a folder of tables, one function per view.

Each takes ``(spark, data_dir)`` and optional ``params``; see ``Dashboard`` for how the
reporting window and the typed tables are shared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assistlog.plans.dashboard import Dashboard
from assistlog.plans.params import DEFAULT_PARAMS, ReportParams


def activity_events(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Typed activity rows of the reporting window: user, method, engine and severity."""
    return Dashboard.from_tables(spark, data_dir, params).view("activity_events")

def daily_queries(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Queries served per app and day."""
    return Dashboard.from_tables(spark, data_dir, params).view("daily_queries")

def daily_queries_by_method(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Queries per day and method, searches versus assistant turns."""
    return Dashboard.from_tables(spark, data_dir, params).view("daily_queries_by_method")

def daily_agent_calls(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Assistant turns per day, whether or not they name an agent."""
    return Dashboard.from_tables(spark, data_dir, params).view("daily_agent_calls")

def queries_per_user(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Each user's assistant turns, searches and total queries over the window."""
    return Dashboard.from_tables(spark, data_dir, params).view("queries_per_user")

def daily_active_users(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Distinct active users, queries and queries per user for each day."""
    return Dashboard.from_tables(spark, data_dir, params).view("daily_active_users")

def daily_failure_rate(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Failed share of all activity rows per day."""
    return Dashboard.from_tables(spark, data_dir, params).view("daily_failure_rate")

def streamassist_state(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Assistant turns per day by answer state."""
    return Dashboard.from_tables(spark, data_dir, params).view("streamassist_state")

def hourly_heatmap(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Queries by weekday and hour of day."""
    return Dashboard.from_tables(spark, data_dir, params).view("hourly_heatmap")

def model_armor_block(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """End-user guardrail checks and filter matches per day and operation."""
    return Dashboard.from_tables(spark, data_dir, params).view("model_armor_block")

def model_armor_threats(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Daily end-user guardrail matches per threat category, prompt injection excluded."""
    return Dashboard.from_tables(spark, data_dir, params).view("model_armor_threats")

def model_armor_threats_long(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Daily end-user guardrail matches per threat type as rows, six types."""
    return Dashboard.from_tables(spark, data_dir, params).view("model_armor_threats_long")

def model_armor_by_client(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """End-user guardrail checks and matches by client type and policy template."""
    return Dashboard.from_tables(spark, data_dir, params).view("model_armor_by_client")

def model_armor_verdict_daily(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """End-user checks, block verdicts and prompt-injection matches per day and operation."""
    return Dashboard.from_tables(spark, data_dir, params).view("model_armor_verdict_daily")

def agent_usage_daily(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Agent calls and distinct callers per day, app and agent."""
    return Dashboard.from_tables(spark, data_dir, params).view("agent_usage_daily")

def agent_page_views(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Views of agent pages per day, app, agent and page type."""
    return Dashboard.from_tables(spark, data_dir, params).view("agent_page_views")

def trace_turns(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """One row per agent trace: its agent and the latest request and response times."""
    return Dashboard.from_tables(spark, data_dir, params).view("trace_turns")

def response_latency_daily(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Daily approximate median and 95th-percentile response latency per agent."""
    return Dashboard.from_tables(spark, data_dir, params).view("response_latency_daily")

def response_latency_daily_exact(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Daily exact median and 95th-percentile response latency per agent."""
    return Dashboard.from_tables(spark, data_dir, params).view("response_latency_daily_exact")

def user_agent_trace(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Turns and mean latency per day, user and agent."""
    return Dashboard.from_tables(spark, data_dir, params).view("user_agent_trace")

def grounding_top_sources(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Citations per cited source over all answers."""
    return Dashboard.from_tables(spark, data_dir, params).view("grounding_top_sources")

def grounding_coverage_daily(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Share of answers citing sources and mean sources per answer, per day."""
    return Dashboard.from_tables(spark, data_dir, params).view("grounding_coverage_daily")

def user_activity_detail(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """One row per query: user, method, answer state, cited sources and severity."""
    return Dashboard.from_tables(spark, data_dir, params).view("user_activity_detail")

def user_questions(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """One row per assistant turn with the question and the answer text."""
    return Dashboard.from_tables(spark, data_dir, params).view("user_questions")

def masked_question_detail(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """The question-and-answer drill-down with personal text masked."""
    return Dashboard.from_tables(spark, data_dir, params).view("masked_question_detail")

def knowledge_gaps(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Questions that the assistant answers without citing sources, and how often and by how many users each is asked."""
    return Dashboard.from_tables(spark, data_dir, params).view("knowledge_gaps")

def search_queries(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """One row per search with its query text."""
    return Dashboard.from_tables(spark, data_dir, params).view("search_queries")

def topic_distribution(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Labelled questions per day and topic."""
    return Dashboard.from_tables(spark, data_dir, params).view("topic_distribution")

def intent_distribution(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Labelled questions per day and intent."""
    return Dashboard.from_tables(spark, data_dir, params).view("intent_distribution")

def sentiment_daily(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Daily positive, neutral and negative counts and the negative share."""
    return Dashboard.from_tables(spark, data_dir, params).view("sentiment_daily")

def classified_rows_recent(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Stored label rows for the latest days that have any."""
    return Dashboard.from_tables(spark, data_dir, params).view("classified_rows_recent")

def scorecard_totals(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Total queries, agent calls, user-days and guardrail matches over the window."""
    return Dashboard.from_tables(spark, data_dir, params).view("scorecard_totals")

def scorecard_unique_users(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """True number of distinct users over the window."""
    return Dashboard.from_tables(spark, data_dir, params).view("scorecard_unique_users")

def scorecard_failure_rate(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Overall failure rate with an alert flag above the threshold."""
    return Dashboard.from_tables(spark, data_dir, params).view("scorecard_failure_rate")

def scorecard_grounding(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Overall grounded share and mean of daily sources per answer."""
    return Dashboard.from_tables(spark, data_dir, params).view("scorecard_grounding")

def scorecard_queries_per_user(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Queries per active user-day over the window."""
    return Dashboard.from_tables(spark, data_dir, params).view("scorecard_queries_per_user")

def scorecard_injection_rate(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Prompt-injection rate over the window."""
    return Dashboard.from_tables(spark, data_dir, params).view("scorecard_injection_rate")

def scorecard_latency_slo(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Worst-day p95, the latest day's p95 and whether it breaches the threshold."""
    return Dashboard.from_tables(spark, data_dir, params).view("scorecard_latency_slo")

def scorecard_negative_rate(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Negative share of labelled sentiments over all days."""
    return Dashboard.from_tables(spark, data_dir, params).view("scorecard_negative_rate")

def heatmap_pivot(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Weekday-by-hour matrix of queries, Monday to Sunday."""
    return Dashboard.from_tables(spark, data_dir, params).view("heatmap_pivot")

def top_sources(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """The most cited sources."""
    return Dashboard.from_tables(spark, data_dir, params).view("top_sources")

def top_users(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """The heaviest users of the window."""
    return Dashboard.from_tables(spark, data_dir, params).view("top_users")

def agent_interest_vs_usage(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Per agent: page views against calls and peak daily users."""
    return Dashboard.from_tables(spark, data_dir, params).view("agent_interest_vs_usage")

def threat_totals(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Total end-user guardrail matches per threat type, largest first."""
    return Dashboard.from_tables(spark, data_dir, params).view("threat_totals")

def state_share(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Each answer state's share of a day's assistant turns."""
    return Dashboard.from_tables(spark, data_dir, params).view("state_share")

def client_mix(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Business versus non-business inspections per day with the mean block percentage."""
    return Dashboard.from_tables(spark, data_dir, params).view("client_mix")

def content_totals(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Total labelled questions per topic and per intent."""
    return Dashboard.from_tables(spark, data_dir, params).view("content_totals")

def user_drilldown(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Queries and mean cited sources per user, method and day."""
    return Dashboard.from_tables(spark, data_dir, params).view("user_drilldown")

def search_questions(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Turns whose question or answer contains the search string, newest first."""
    return Dashboard.from_tables(spark, data_dir, params).view("search_questions")

def filtered_user_questions(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """The drill-down under the report controls: the last days and one user."""
    return Dashboard.from_tables(spark, data_dir, params).view("filtered_user_questions")


def trace_completeness_daily(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Per day and agent: complete traces and how the others are broken."""
    return Dashboard.from_tables(spark, data_dir, params).view("trace_completeness_daily")

def api_error_daily(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Data-store errors per day, store, error code and severity, with failing resources."""
    return Dashboard.from_tables(spark, data_dir, params).view("api_error_daily")
