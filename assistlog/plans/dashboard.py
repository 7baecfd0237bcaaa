"""The dashboard's views and reports over a folder of tables.

The views read the archived logs of the reporting window.  Here the archive is derived
from the raw feed exactly as a first archive run would store it (allow-list, one row per
log key, dated), so the views can be recomputed from raw logs alone; with a stored archive
use ``Dashboard.from_archive``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from assistlog.operators import agents, classify, detail, errors, grounding, reports, security, usage
from assistlog.operators.events import ACTIVITY_COLUMNS, activity_rows, guardrail_checks as typed_checks
from assistlog.operators.events import end_user_checks, trace_events, trace_turns as typed_turns
from assistlog.plans.params import DEFAULT_PARAMS, ReportParams
from assistlog.sources.activity import ActivityTable
from assistlog.sources.archive import ArchiveStore, allow_list, archive_rows, first_copies, log_source, on_days, with_copy_order, with_log_date
from assistlog.sources.logs import LogTables


class Dashboard:
    """Typed tables of the reporting window, built once and shared by the views."""

    def __init__(
        self,
        archived: DataFrame,
        topics: DataFrame | None,
        params: ReportParams = DEFAULT_PARAMS,
        copies: DataFrame | None = None,
        typed: DataFrame | None = None,
    ):
        """``copies`` are the archived rows before repeats are dropped.  Typed tables are then read from
        them, and repeats dropped afterwards, so only the fields that a view uses are shuffled.
        ``typed`` are the archive's activity rows with parsed payloads, as ``ActivityTable`` keeps them."""
        self.copies = copies
        self.typed = typed
        self.archived = archived
        self.topics = topics
        self.params = params

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> "Dashboard":
        tables = LogTables(spark, data_dir)
        raw = tables.raw_logs()
        copies = with_copy_order(with_log_date(allow_list(raw)))
        return cls(archive_rows(raw), tables.content_topics(), params, copies)

    @classmethod
    def from_archive(cls, archive: DataFrame, topics: DataFrame | None, params: ReportParams = DEFAULT_PARAMS):
        return cls(archive, topics, params)

    @classmethod
    def from_store(cls, store: ArchiveStore, topics: DataFrame | None, params: ReportParams = DEFAULT_PARAMS) -> "Dashboard":
        """Over a stored archive and its table of parsed activity, which is brought up to date first."""
        table = ActivityTable.beside(store)
        table.follow(store)
        return cls(store.read(), topics, params, typed=table.read())

    def during(self, start: dt.datetime | None, end: dt.datetime | None) -> "Dashboard":
        """The same reports over a range of days; a stored archive reads no other day."""
        some = lambda rows: None if rows is None else on_days(rows, start, end)
        return Dashboard(some(self.archived), self.topics, self.params, some(self.copies), some(self.typed))

    @cached_property
    def logs(self) -> DataFrame:
        return log_source(self.archived, self.params.now, self.params.window_days)

    def _typed(self, read: Callable[[DataFrame], DataFrame]) -> DataFrame:
        if self.copies is None:
            return read(self.logs)
        return first_copies(read(log_source(self.copies, self.params.now, self.params.window_days)))

    @cached_property
    def activity(self) -> DataFrame:
        if self.typed is not None:
            return log_source(self.typed, self.params.now, self.params.window_days)
        return self._typed(activity_rows)

    @cached_property
    def checks(self) -> DataFrame:
        return end_user_checks(self._typed(typed_checks))

    @cached_property
    def turns(self) -> DataFrame:
        return typed_turns(trace_events(self.logs))

    # views ----------------------------------------------------------------------------------
    def view(self, name: str) -> DataFrame:
        """A view by its name (without the ``v_`` prefix)."""
        return getattr(self, f"_{name}")()

    def _activity_events(self):
        return self.activity.select(*ACTIVITY_COLUMNS)

    def _daily_queries(self):
        return usage.daily_queries(self.activity)

    def _daily_queries_by_method(self):
        return usage.daily_queries_by_method(self.activity)

    def _daily_agent_calls(self):
        return usage.daily_agent_calls(self.activity)

    def _queries_per_user(self):
        return usage.queries_per_user(self.activity)

    def _daily_active_users(self):
        return usage.daily_active_users(self.activity)

    def _daily_failure_rate(self):
        return usage.daily_failure_rate(self.activity)

    def _streamassist_state(self):
        return usage.streamassist_state(self.activity)

    def _hourly_heatmap(self):
        return usage.hourly_heatmap(self.activity)

    def _model_armor_block(self):
        return security.model_armor_block(self.checks)

    def _model_armor_threats(self):
        return security.model_armor_threats(self.checks)

    def _model_armor_threats_long(self):
        return security.model_armor_threats_long(self.checks)

    def _model_armor_by_client(self):
        return security.model_armor_by_client(self.checks)

    def _model_armor_verdict_daily(self):
        return security.model_armor_verdict_daily(self.checks)

    def _agent_usage_daily(self):
        return agents.agent_usage_daily(self.activity)

    def _agent_page_views(self):
        return agents.agent_page_views(self.activity)

    def _trace_turns(self):
        return self.turns

    def _response_latency_daily(self):
        return agents.response_latency_daily(self.turns)

    def _response_latency_daily_exact(self):
        return agents.response_latency_daily_exact(self.turns)

    def _trace_completeness_daily(self):
        return agents.trace_completeness_daily(self.logs)

    def _api_error_daily(self):
        return errors.api_error_daily(errors.api_error_events(self.logs))

    def _user_agent_trace(self):
        return agents.user_agent_trace(self.logs)

    def _grounding_top_sources(self):
        return grounding.grounding_top_sources(self.activity)

    def _grounding_coverage_daily(self):
        return grounding.grounding_coverage_daily(self.activity)

    def _user_activity_detail(self):
        return detail.user_activity_detail(self.activity)

    def _user_questions(self):
        return detail.user_questions(self.activity)

    def _knowledge_gaps(self):
        return detail.knowledge_gaps(self.activity)

    def _masked_question_detail(self):
        return detail.masked_question_detail(self.activity)

    def _search_queries(self):
        return detail.search_queries(self.activity)

    # label views read the whole label table: no window applies
    def _topic_distribution(self):
        return classify.topic_distribution(self.topics)

    def _intent_distribution(self):
        return classify.intent_distribution(self.topics)

    def _sentiment_daily(self):
        return classify.sentiment_daily(self.topics)

    # reports --------------------------------------------------------------------------------
    def _scorecard_totals(self):
        return reports.scorecard_totals(
            self._daily_queries(), self._daily_agent_calls(), self._daily_active_users(), self._model_armor_block()
        )

    def _scorecard_unique_users(self):
        return reports.scorecard_unique_users(self._queries_per_user())

    def _scorecard_failure_rate(self):
        return reports.scorecard_failure_rate(self._daily_failure_rate(), self.params.failure_threshold)

    def _scorecard_grounding(self):
        return reports.scorecard_grounding(self._grounding_coverage_daily())

    def _scorecard_queries_per_user(self):
        return reports.scorecard_queries_per_user(self._daily_active_users())

    def _scorecard_injection_rate(self):
        return reports.scorecard_injection_rate(self._model_armor_verdict_daily())

    def _scorecard_latency_slo(self):
        return reports.scorecard_latency_slo(self._response_latency_daily_exact(), self.params.latency_threshold_sec)

    def _scorecard_negative_rate(self):
        return reports.scorecard_negative_rate(self._sentiment_daily())

    def _heatmap_pivot(self):
        return reports.heatmap_pivot(self._hourly_heatmap())

    def _top_sources(self):
        return reports.top_sources(self._grounding_top_sources(), self.params.top_sources)

    def _top_users(self):
        return reports.top_users(self._queries_per_user(), self.params.top_users)

    def _agent_interest_vs_usage(self):
        return reports.agent_interest_vs_usage(self._agent_page_views(), self._agent_usage_daily())

    def _threat_totals(self):
        return reports.threat_totals(self._model_armor_threats_long())

    def _state_share(self):
        return reports.state_share(self._streamassist_state())

    def _client_mix(self):
        return reports.client_mix(self._model_armor_by_client())

    def _content_totals(self):
        return reports.content_totals(self._topic_distribution(), self._intent_distribution())

    def _classified_rows_recent(self):
        return classify.classified_rows_recent(self.topics, self.params.recent_label_days)

    def _user_drilldown(self):
        return reports.user_drilldown(self._user_activity_detail())

    def _search_questions(self):
        return reports.search_questions(self._user_questions(), self.params.search_needle)

    def _filtered_user_questions(self):
        start = self.params.now - dt.timedelta(days=self.params.control_days)
        return reports.apply_controls(
            self.during(start, self.params.now)._user_questions(), start=start, end=self.params.now, user_id=self.params.drilldown_user
        )


# Names of the views a dashboard publishes, in the order a refresh computes them.
VIEW_NAMES = [
    "daily_queries",
    "daily_queries_by_method",
    "daily_agent_calls",
    "queries_per_user",
    "daily_active_users",
    "daily_failure_rate",
    "streamassist_state",
    "hourly_heatmap",
    "model_armor_block",
    "model_armor_threats",
    "model_armor_threats_long",
    "model_armor_by_client",
    "model_armor_verdict_daily",
    "agent_usage_daily",
    "agent_page_views",
    "response_latency_daily",
    "user_agent_trace",
    "grounding_top_sources",
    "grounding_coverage_daily",
    "user_activity_detail",
    "user_questions",
    "search_queries",
]
LABEL_VIEW_NAMES = ["topic_distribution", "intent_distribution", "sentiment_daily"]
SCORECARD_NAMES = [
    "scorecard_totals",
    "scorecard_unique_users",
    "scorecard_failure_rate",
    "scorecard_grounding",
    "scorecard_queries_per_user",
    "scorecard_injection_rate",
    "scorecard_latency_slo",
    "scorecard_negative_rate",
]
