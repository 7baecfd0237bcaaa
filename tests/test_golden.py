"""Golden cases on hand-built rows: archive rules, views and labelling."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from assistlog.operators import agents, audit, classify, detail, errors, grounding, kpi, reports, security, usage
from assistlog.operators.events import activity_rows, guardrail_checks, trace_events, trace_turns
from assistlog.sources.archive import (
    ArchiveStore,
    allow_list,
    archive_rows,
    dedup_logs,
    log_source,
    to_micros,
)
from assistlog.sources.logs import LogTables, read_logs
from tests.builders import (
    ACTIVITY,
    API_ERRORS,
    GUARD,
    OTHER,
    REQUEST,
    RESPONSE,
    activity,
    client,
    frame,
    guard,
    row,
    ts,
)

NOW = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)


def new_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


# -- archive -------------------------------------------------------------------------------------


def test_insert_id_alone_is_not_a_key(spark):
    logs = frame(spark, [row(ACTIVITY, ts(2), "x"), row(ACTIVITY, ts(3), "x"), row(REQUEST, ts(2), "x")])
    assert dedup_logs(logs).count() == 3


def test_earliest_received_copy_wins(spark):
    t = ts(2)
    logs = frame(
        spark,
        [
            row(ACTIVITY, t, "x", severity="LATE", received=t + dt.timedelta(seconds=2)),
            row(ACTIVITY, t, "x", severity="EARLY", received=t + dt.timedelta(seconds=1)),
        ],
    )
    assert [r.severity for r in dedup_logs(logs).collect()] == ["EARLY"]


def test_null_insert_ids_are_one_key(spark):
    logs = frame(spark, [row(ACTIVITY, ts(2), None), row(ACTIVITY, ts(2), None)])
    assert dedup_logs(logs).count() == 1


def test_allow_list_keeps_five_families(spark):
    logs = frame(
        spark,
        [
            row(ACTIVITY, ts(2), "a"),
            row(REQUEST, ts(2), "b"),
            row(RESPONSE, ts(2), "c"),
            row(API_ERRORS, ts(2), "d"),
            row(GUARD, ts(2), "e", labels=client("GEMINI_ENTERPRISE_BUSINESS")),
            row(GUARD, ts(2), "f", labels=client("VERTEX_AI")),
            row(GUARD, ts(2), "g"),
            row(OTHER, ts(2), "h"),
            row(ACTIVITY + "_v2", ts(2), "i"),
            row(ACTIVITY.replace("gemini_enterprise_user_activity", "gemini.enterprise.user.activity"), ts(2), "j"),
            row(API_ERRORS + "_summary", ts(2), "k"),
        ],
    )
    assert sorted(r.insert_id for r in allow_list(logs).collect()) == list("abcde")


def test_archive_runs_are_idempotent_and_heal_gaps(spark):
    path = new_dir() + "/archive"
    first = frame(spark, [row(ACTIVITY, ts(2, 10), "a"), row(ACTIVITY, ts(2, 12), "b"), row(OTHER, ts(2), "z")])
    store = ArchiveStore(spark, path)
    assert store.merge(first, NOW).count() == 2
    assert store.merge(first, NOW).count() == 0
    # Watermark 12:00: a row at 09:00 is inside the 3-hour lookback, one at 08:59:59 is not.
    late = frame(spark, [row(ACTIVITY, ts(2, 9), "c"), row(ACTIVITY, ts(2, 8, 59, 59), "d")])
    assert [r.insert_id for r in store.merge(late, NOW).collect()] == ["c"]
    # Two days without a run: everything after the watermark is inserted.
    gap = frame(spark, [row(ACTIVITY, ts(3, h), f"g{h}") for h in range(0, 24, 6)] + [row(ACTIVITY, ts(4), "g99")])
    assert store.merge(gap, NOW).count() == 5
    assert store.read().count() == 8
    assert sorted(store.partition_values()) == ["2026-11-02", "2026-11-03", "2026-11-04"]


def test_null_insert_id_is_archived_once(spark):
    path = new_dir() + "/archive"
    logs = frame(spark, [row(ACTIVITY, ts(2), None)])
    store = ArchiveStore(spark, path)
    store.merge(logs, NOW)
    store.merge(logs, NOW)
    assert store.read().count() == 1


def test_extra_columns_pass_through(spark):
    logs = frame(spark, [row(ACTIVITY, ts(2), "a")]).withColumn("extra", F.lit("kept"))
    path = new_dir() + "/archive"
    store = ArchiveStore(spark, path)
    store.merge(logs, NOW)
    assert [r.extra for r in store.read().collect()] == ["kept"]


def test_rerun_after_failed_append_reuses_bound(spark):
    path = new_dir() + "/archive"
    store = ArchiveStore(spark, path)
    store.merge(frame(spark, [row(ACTIVITY, ts(2, 12), "a")]), NOW)
    # A run recorded its bound and died before finishing; the next run reuses that bound.
    bound = to_micros(ts(1, 0))
    store.files.write(store.files.child("_pending_bound.json"), '{"bound_micros": %d}' % bound)
    inserted = store.merge(frame(spark, [row(ACTIVITY, ts(1, 6), "old"), row(ACTIVITY, ts(2, 12), "a")]), NOW)
    assert [r.insert_id for r in inserted.collect()] == ["old"]
    assert store.pending_bound() is None


def test_one_writer_at_a_time(spark):
    store = ArchiveStore(spark, new_dir() + "/archive", lease_sec=2)
    store.init(frame(spark, []))
    token = store.lock()
    with pytest.raises(RuntimeError):
        store.lock()
    store.unlock(token)
    store.unlock(store.lock())


def test_run_after_a_killed_one(spark):
    store = ArchiveStore(spark, new_dir() + "/archive", lease_sec=1)
    rows = frame(spark, [row(ACTIVITY, ts(2, 12), "a"), row(ACTIVITY, ts(2, 13), "b")])
    store.merge(rows.where("insert_id = 'a'"), NOW)
    # What a killed run leaves: its lock, its bound and part of its rows.
    store.files.create_new(store.files.child("_writer.lock"), "dead")
    store.files.write(store.files.child("_pending_bound.json"), '{"bound_micros": %d}' % to_micros(ts(2, 9)))
    assert [r.insert_id for r in store.merge(rows, NOW).collect()] == ["b"]
    assert store.merge(rows, NOW).count() == 0


def test_column_added_after_creation_is_stored(spark):
    store = ArchiveStore(spark, new_dir() + "/archive")
    store.merge(frame(spark, [row(ACTIVITY, ts(2, 12), "a")]), NOW)
    store.merge(frame(spark, [row(ACTIVITY, ts(2, 13), "b")]).withColumn("region", F.lit("eu")), NOW)
    assert {r.insert_id: r.region for r in store.read().collect()} == {"a": None, "b": "eu"}


def test_first_run_keeps_rows_of_any_date(spark):
    old = dt.datetime(1950, 1, 1, tzinfo=dt.timezone.utc)
    logs = frame(spark, [row(ACTIVITY, old, "old"), row(ACTIVITY, None, "undated", received=ts(2)), row(ACTIVITY, ts(2), "new")])
    store = ArchiveStore(spark, new_dir() + "/archive")
    assert store.merge(logs, NOW).count() == 3
    assert store.merge(logs, NOW).count() == 0
    assert store.read().count() == 3


def test_repeated_json_keys_read_alike_everywhere(spark):
    folder = new_dir()
    payload = '{"userIamPrincipal": "first", "userIamPrincipal": "last"}'
    frame(spark, [row(ACTIVITY, ts(2), "a", payload)]).write.parquet(f"{folder}/assistant_logs.parquet")
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    for read in (lambda: read_logs(spark, f"{folder}/assistant_logs.parquet"), lambda: LogTables(spark, folder).raw_logs()):
        assert [r.user_id for r in activity_rows(read()).collect()] == ["last"]


def test_window_bound_is_an_instant(spark):
    edge = NOW - dt.timedelta(days=90)
    logs = archive_rows(frame(spark, [row(ACTIVITY, edge, "in"), row(ACTIVITY, edge - dt.timedelta(microseconds=1), "out")]))
    assert [r.insert_id for r in log_source(logs, NOW, 90).collect()] == ["in"]
    assert log_source(logs, NOW, 0).count() == 2
    with pytest.raises(ValueError):
        log_source(logs, NOW, -1)


# -- usage -----------------------------------------------------------------------------------


def test_engine_id_falls_back_to_user_event(spark):
    user_event = activity("WriteUserEvent", request={"userEvent": {"engine": "projects/1/engines/fallback"}})
    logs = frame(
        spark,
        [
            row(ACTIVITY, ts(2), "a", activity("Search", engine="named")),
            row(ACTIVITY, ts(2), "b", user_event),
            row(ACTIVITY, ts(2), "c", activity("Search", engine=None)),
        ],
    )
    got = {r.insert_id: r.engine_id for r in activity_rows(logs).collect()}
    assert got == {"a": "named", "b": "fallback", "c": None}


def test_null_users_count_as_queries_only(spark):
    logs = frame(spark, [row(ACTIVITY, ts(2, 1, i), f"n{i}", activity("Search", user=None)) for i in range(3)])
    (r,) = usage.daily_active_users(activity_rows(logs)).collect()
    assert (r.active_users, r.queries, r.queries_per_user) == (0, 3, None)


def test_failure_rate_counts_every_method(spark):
    logs = frame(
        spark,
        [
            row(ACTIVITY, ts(2, 1), "a", activity("WriteUserEvent"), severity="ERROR"),
            row(ACTIVITY, ts(2, 2), "b", activity("Search"), severity="WARNING"),
            row(ACTIVITY, ts(2, 3), "c", activity("StreamAssist"), severity="INFO"),
        ],
    )
    act = activity_rows(logs)
    (r,) = usage.daily_failure_rate(act).collect()
    assert (r.failures, r.total, r.failure_pct) == (1, 3, 33.33)
    assert sum(x.queries for x in usage.daily_queries(act).collect()) == 2


def test_missing_state_is_unknown_in_states_and_empty_in_detail(spark):
    logs = frame(spark, [row(ACTIVITY, ts(2), "a", activity("StreamAssist", response={"answer": {}}))])
    act = activity_rows(logs)
    assert [r.state for r in usage.streamassist_state(act).collect()] == ["UNKNOWN"]
    assert [r.state for r in detail.user_activity_detail(act).collect()] == [""]


def test_weekday_names_and_hours_are_utc(spark):
    logs = frame(spark, [row(ACTIVITY, ts(2, 23, 30), "a", activity("Search"))])
    (r,) = usage.hourly_heatmap(activity_rows(logs)).collect()
    assert (r.weekday, r.hour_of_day) == ("Monday", 23)
    (p,) = reports.heatmap_pivot(usage.hourly_heatmap(activity_rows(logs))).collect()
    assert (p.weekday_order, p.h23, p.h00) == (1, 1, None)


# -- agents ----------------------------------------------------------------------------------


def test_agents_named_by_a_turn_are_separate_calls(spark):
    named = activity("StreamAssist", request={"agentsSpec": {"agentSpecs": [{"agentId": "a"}, {"agentId": "1234567890123456789"}]}})
    logs = frame(spark, [row(ACTIVITY, ts(2, 1), "t1", named), row(ACTIVITY, ts(2, 2), "t2", activity("StreamAssist"))])
    act = activity_rows(logs)
    calls = {r.agent_id: r.calls for r in agents.agent_usage_daily(act).collect()}
    assert calls == {"a": 1, "1234567890123456789": 1}
    assert [r.agent_calls for r in usage.daily_agent_calls(act).collect()] == [2]


def test_page_views_need_an_agent_id(spark):
    def view(agent):
        info = {"agentspacePageType": "agent"}
        if agent:
            info["agentInfo"] = {"agentId": agent}
        return activity("WriteUserEvent", request={"userEvent": {"engine": "projects/1/engines/e1", "agentspaceInfo": info}})

    logs = frame(spark, [row(ACTIVITY, ts(2, 1), "v1", view("a")), row(ACTIVITY, ts(2, 2), "v2", view(None))])
    rows = agents.agent_page_views(activity_rows(logs)).collect()
    assert [(r.engine_id, r.agent_id, r.views) for r in rows] == [("e1", "a", 1)]


def _span(log, t, trace, event, agent="ag", iid=None):
    return row(log, t, iid or f"{trace}-{event}-{t.second}", "{}", labels={"event.name": event}, resource_labels={"agent_id": agent}, trace=trace)


def test_latency_uses_latest_request_and_response(spark):
    t0 = ts(2, 10)
    spans = [
        _span(REQUEST, t0, "t1", "gen_ai.user.message"),
        _span(REQUEST, t0 + dt.timedelta(seconds=2), "t1", "gen_ai.user.message"),
        _span(RESPONSE, t0 + dt.timedelta(seconds=5), "t1", "gen_ai.choice"),
    ]
    turns = trace_turns(trace_events(frame(spark, spans)))
    (r,) = agents.response_latency_daily_exact(turns).collect()
    assert (r.responses, r.p50_sec, r.p95_sec) == (1, 3.0, 3.0)


def test_exact_quantiles_of_one_to_twenty_seconds(spark):
    spans = []
    for i in range(1, 21):
        t = ts(2, 1, i)
        spans += [_span(REQUEST, t, f"t{i}", "gen_ai.user.message"), _span(RESPONSE, t + dt.timedelta(seconds=i), f"t{i}", "gen_ai.choice")]
    turns = trace_turns(trace_events(frame(spark, spans)))
    (r,) = agents.response_latency_daily_exact(turns).collect()
    assert (r.responses, r.p50_sec, r.p95_sec) == (20, 10.0, 19.0)
    (a,) = agents.response_latency_daily(turns).collect()
    assert a.p50_sec in (9.0, 10.0, 11.0) and a.p95_sec in (18.0, 19.0, 20.0)


def test_user_agent_trace_days_incomplete_and_negative_traces(spark):
    def turn(trace, t, user):
        return row(ACTIVITY, t, f"a-{trace}", activity("StreamAssist", user=user), trace=trace)

    late = ts(2, 23, 59, 59)
    logs = frame(
        spark,
        [
            # Crosses midnight: the latency view uses the response's day, this one the request's.
            _span(REQUEST, late, "x2", "gen_ai.user.message"),
            _span(RESPONSE, late + dt.timedelta(seconds=2), "x2", "gen_ai.choice"),
            turn("x2", late, "u1"),
            # No response: a turn with no latency.
            _span(REQUEST, ts(4, 1), "x3", "gen_ai.user.message"),
            turn("x3", ts(4, 1), "u3"),
            # Response stamped one second before the request.
            _span(REQUEST, ts(5, 1, 0, 1), "x4", "gen_ai.user.message"),
            _span(RESPONSE, ts(5, 1, 0, 0), "x4", "gen_ai.choice"),
            turn("x4", ts(5, 1), "u4"),
            # No activity row: only in the latency view.
            _span(REQUEST, ts(6, 1), "x5", "gen_ai.user.message"),
            _span(RESPONSE, ts(6, 1, 0, 1), "x5", "gen_ai.choice"),
        ],
    )
    got = {r.user_id: (r.day.day, r.turns, r.avg_latency_sec) for r in agents.user_agent_trace(logs).collect()}
    assert got == {"u1": (2, 1, 2.0), "u3": (4, 1, None), "u4": (5, 1, -1.0)}
    latency = agents.response_latency_daily_exact(trace_turns(trace_events(logs))).collect()
    assert sorted(r.day.day for r in latency) == [3, 6]


# -- guardrail -------------------------------------------------------------------------------


def test_self_traffic_is_excluded_from_views_but_not_kpis(spark):
    logs = frame(
        spark,
        [
            row(GUARD, ts(2, 1), "b", guard(), labels=client("GEMINI_ENTERPRISE_BUSINESS")),
            row(GUARD, ts(2, 2), "n", guard(), labels=client("GEMINI_ENTERPRISE_NON_BUSINESS")),
            row(GUARD, ts(2, 3), "v", guard(), labels=client("VERTEX_AI")),
            row(GUARD, ts(2, 4), "u", guard()),
        ],
    )
    checks = guardrail_checks(logs)
    assert [r.inspected for r in security.model_armor_block(checks).collect()] == [2]
    assert [r.inspected for r in kpi.kpi_guardrail_block(logs).collect()] == [4]
    (s,) = security.guardrail_self_traffic_daily(checks).collect()
    assert (s.end_user_checks, s.self_checks, s.other_checks, s.self_pct) == (2, 1, 1, 25.0)


def test_match_without_block_verdict(spark):
    logs = frame(spark, [row(GUARD, ts(2), "m", guard(match="MATCH_FOUND"), labels=client("GEMINI_ENTERPRISE_BUSINESS"))])
    checks = guardrail_checks(logs)
    assert [r.blocked for r in security.model_armor_block(checks).collect()] == [1]
    assert [r.blocked for r in security.model_armor_verdict_daily(checks).collect()] == [0]


def test_threats_long_has_six_rows_with_zeros(spark):
    payload = guard(match="MATCH_FOUND", threats=("dangerous", "prompt_injection"))
    logs = frame(spark, [row(GUARD, ts(2), "t", payload, labels=client("GEMINI_ENTERPRISE_BUSINESS"))])
    got = {r.threat_type: r.threat_count for r in security.model_armor_threats_long(guardrail_checks(logs)).collect()}
    assert got == {"dangerous": 1, "harassment": 0, "hate_speech": 0, "sexually_explicit": 0, "csam": 0, "prompt_injection": 1}


# -- questions and answers ---------------------------------------------------------------------


def _turn(query, replies=None):
    payload = activity("StreamAssist", request={"query": query})
    if replies is not None:
        payload["response"] = {"answer": {"state": "SUCCEEDED", "replies": replies}}
    return payload


def test_question_parts_join_with_newlines_and_mask_gives_null(spark):
    logs = frame(
        spark,
        [
            row(ACTIVITY, ts(2, 1), "p", _turn({"parts": [{"text": "a"}, {"inlineData": {}}, {"text": "b"}]})),
            row(ACTIVITY, ts(2, 2), "m", _turn({})),
            row(ACTIVITY, ts(2, 3), "s", activity("Search", request={"query": "search text"})),
        ],
    )
    act = activity_rows(logs)
    got = {r.timestamp.hour: r.question_text for r in detail.user_questions(act).collect()}
    assert got == {1: "a\nb", 2: None}
    assert [r.query_text for r in detail.search_queries(act).collect()] == ["search text"]
    candidates = {r.question_text for r in classify.classification_candidates(logs).collect()}
    assert candidates == {"a\nb", "search text"}


def test_answer_segments_sort_by_integer_start_over_replies(spark):
    replies = [
        {"groundedContent": {"textGroundingMetadata": {"segments": [{"startIndex": "10", "text": "C"}, {"text": "A"}]}}},
        {"groundedContent": {"textGroundingMetadata": {"segments": [{"startIndex": "9", "text": "B"}]}}},
    ]
    plain = [{"groundedContent": {"content": {"text": "pear"}}}, {"groundedContent": {"content": {"text": "apple"}}}]
    logs = frame(
        spark,
        [
            row(ACTIVITY, ts(2, 1), "s", _turn({"parts": [{"text": "q"}]}, replies)),
            row(ACTIVITY, ts(2, 2), "p", _turn({"parts": [{"text": "q"}]}, plain)),
            row(ACTIVITY, ts(2, 3), "e", _turn({"parts": [{"text": "q"}]}, [{"groundedContent": {}}])),
        ],
    )
    got = {r.timestamp.hour: r.answer_text for r in detail.user_questions(activity_rows(logs)).collect()}
    assert got == {1: "ABC", 2: "pear", 3: None}


def test_citation_sources_and_counts(spark):
    refs = [
        {"documentMetadata": {"domain": "a.example"}},
        {"documentMetadata": {"domain": "", "uri": " https://user@b.example:8080/x "}},
        {"documentMetadata": {}},
    ]
    replies = [{"groundedContent": {"textGroundingMetadata": {"references": refs}}}, {"groundedContent": {}}]
    logs = frame(spark, [row(ACTIVITY, ts(2), "r", _turn({"parts": [{"text": "q"}]}, replies))])
    act = activity_rows(logs)
    sources = {r.source: r.citations for r in grounding.grounding_top_sources(act).collect()}
    assert sources == {"a.example": 1, "b.example": 1, "(unknown)": 1}
    assert [r.source_count for r in detail.user_activity_detail(act).collect()] == [3]
    (g,) = grounding.grounding_coverage_daily(act).collect()
    assert (g.answers, g.grounded_answers, g.grounded_pct, g.avg_sources_per_answer) == (1, 1, 100.0, 3.0)


# -- labelling -------------------------------------------------------------------------------


def test_reply_parsing_tolerates_fences_and_prose(spark):
    replies = spark.createDataFrame(
        [
            (ts(2, 1), "m", '{"topic": "IT", "intent": "질문", "sentiment": "중립"}'),
            (ts(2, 2), "m", '  ```JSON\n{"topic": "HR", "intent": "요청", "sentiment": "긍정"}\n```  '),
            (ts(2, 3), "m", "Sure! The topic is IT."),
            (ts(2, 4), "m", '{"topic": "IT"} and more text'),
            (ts(2, 5), "m", '{"topic": {"x": 1}, "intent": 7, "sentiment": null}'),
        ],
        "timestamp timestamp, model string, reply string",
    )
    got = {r.timestamp.hour: (r.topic, r.intent, r.sentiment) for r in classify.parse_labels(replies).collect()}
    assert got == {
        1: ("IT", "질문", "중립"),
        2: ("HR", "요청", "긍정"),
        3: (None, None, None),
        4: (None, None, None),
        5: (None, "7", None),
    }


def test_prompts_keep_the_first_2000_characters(spark):
    question = "가" * 2500
    cands = spark.createDataFrame([(ts(2), ts(2), question)], "timestamp timestamp, day timestamp, question_text string")
    (p,) = classify.build_prompts(cands).collect()
    assert p.prompt == classify.INSTRUCTION + "가" * 2000


def test_old_questions_are_still_unclassified(spark):
    cands = spark.createDataFrame(
        [(ts(1), ts(1), "old"), (ts(5), ts(5), "known")], "timestamp timestamp, day timestamp, question_text string"
    )
    topics = spark.createDataFrame([(ts(5), ts(5), "t", "질문", "중립")], "timestamp timestamp, day timestamp, topic string, intent string, sentiment string")
    assert [r.question_text for r in classify.unclassified(cands, topics).collect()] == ["old"]


def test_masked_and_empty_searches(spark):
    logs = frame(
        spark,
        [
            row(ACTIVITY, ts(2, 1), "m", activity("Search", request={"query": "<elided>"})),
            row(ACTIVITY, ts(2, 2), "e", activity("Search", request={"query": ""})),
        ],
    )
    assert [r.question_text for r in classify.classification_candidates(logs).collect()] == [""]


def test_negative_share_with_and_without_unlabelled_rows(spark):
    topics = spark.createDataFrame(
        [(ts(2), ts(2), "t", "질문", s) for s in ["긍정", "부정", None]],
        "timestamp timestamp, day timestamp, topic string, intent string, sentiment string",
    )
    daily = classify.sentiment_daily(topics)
    assert [r.negative_pct for r in daily.collect()] == [33.33]
    assert [r.negative_rate for r in reports.scorecard_negative_rate(daily).collect()] == [0.5]


def test_api_errors_per_store_code_and_severity(spark):
    store = {"data_store_id": "kb-1"}
    err = lambda code, doc: {"error": {"code": code, "message": "import failed"}, "resourceName": doc}
    rows = [
        row(API_ERRORS, ts(3, 1), "a", err(3, "doc-1"), resource_labels=store, severity="ERROR"),
        row(API_ERRORS, ts(3, 2), "b", err(3, "doc-1"), resource_labels=store, severity="ERROR"),
        row(API_ERRORS, ts(3, 5), "c", err(3, "doc-2"), resource_labels=store, severity="ERROR"),
        # A second copy of key "c": the archive keeps one.
        row(API_ERRORS, ts(3, 5), "c", err(3, "doc-2"), resource_labels=store, severity="ERROR", received=ts(3, 6)),
        row(API_ERRORS, ts(3, 7), "d", err(8, "doc-3"), resource_labels=store, severity="WARNING"),
        # No resource labels, and an object where the code should be.
        row(API_ERRORS, ts(4, 1), "e", {"error": {"code": {"n": 1}}}, severity="ERROR"),
        row(OTHER, ts(3, 1), "f", err(3, "doc-9"), resource_labels=store, severity="ERROR"),
    ]
    logs = log_source(archive_rows(frame(spark, rows)), NOW)
    got = errors.api_error_daily(errors.api_error_events(logs))
    result = {
        (r.day.day, r.data_store_id, r.error_code, r.severity): (r.errors, r.resources, r.first_error.hour, r.last_error.hour)
        for r in got.collect()
    }
    assert result == {
        (3, "kb-1", "3", "ERROR"): (3, 2, 1, 5),
        (3, "kb-1", "8", "WARNING"): (1, 1, 7, 7),
        (4, None, None, "ERROR"): (1, 0, 1, 1),
    }


def test_receive_delay_counts_late_and_early_rows(spark):
    rows = [
        row(ACTIVITY, ts(3, 1), "a", activity("Search"), received=ts(3, 1, 0, 1)),
        row(ACTIVITY, ts(3, 1), "b", activity("Search"), received=ts(3, 4, 0, 1)),
        row(ACTIVITY, ts(3, 1), "c", activity("Search"), received=ts(3, 4)),
        row(ACTIVITY, ts(3, 1), "d", activity("Search"), received=ts(3, 0, 59)),
        row(OTHER, ts(3, 1), "e", None, received=ts(5, 1)),
    ]
    got = {r.source: r for r in audit.receive_delay_audit(frame(spark, rows), lookback_hours=3).collect()}
    assert (got["activity"].rows, got["activity"].late_rows, got["activity"].received_before_logged) == (4, 1, 1)
    assert got["activity"].max_delay_ms == 3 * 3_600_000 + 1000
    assert (got["other"].late_rows, got["other"].max_delay_ms, got["other"].archived) == (1, 48 * 3_600_000, False)


def test_guardrail_source_kinds(spark):
    two_documents = '{"modelarmor.googleapis.com/client_name": "GEMINI_ENTERPRISE"} {}'
    rows = [
        row(GUARD, ts(3, 1), "a", guard(), labels=client("GEMINI_ENTERPRISE_WEB")),
        row(GUARD, ts(3, 2), "b", guard(), labels=client("VERTEX_AI")),
        row(GUARD, ts(3, 3), "c", guard(), labels=client("SOMETHING_ELSE")),
        row(GUARD, ts(3, 4), "d", guard()),
        row(GUARD, ts(3, 5), "e", guard(), labels={"modelarmor.googleapis.com/client_name": {"nested": "GEMINI_ENTERPRISE"}}),
        row(OTHER, ts(3, 6), "f", None),
    ]
    df = frame(spark, rows)
    # Labels text with two documents does not parse as one and counts as another client.
    df = df.unionByName(frame(spark, [row(GUARD, ts(3, 7), "g", guard())]).withColumn("labels", F.lit(two_documents)))
    got = {r.source: r.rows for r in audit.log_volume_audit(df).collect()}
    assert got == {"guardrail_end_user": 1, "guardrail_self": 1, "guardrail_other": 4, "other": 1}
