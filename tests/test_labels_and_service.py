"""Repair of stored labels, payload fields over time, and reports of a date range.

All log rows, users, questions and model replies are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from assistlog.operators.audit import payload_field_history, payload_fields
from assistlog.operators.classify import PandasModel
from assistlog.operators.events import activity_rows
from assistlog.operators.label_audit import label_coverage_daily
from assistlog.operators.service import agent_adoption, service_report
from assistlog.plans.history import archived_between
from assistlog.plans.labels import LabelStore, repair_labels
from assistlog.schema import REPLIES_SCHEMA, TOPICS_SCHEMA
from assistlog.sources.archive import ArchiveStore, with_log_date
from assistlog.sources.upkeep import Change
from tests.builders import ACTIVITY, API_ERRORS, REQUEST, RESPONSE, activity, frame, row, ts


def question(day, text="how?", **more):
    return row(ACTIVITY, ts(day), f"q{day}", activity("Search", request={"query": text}), **more)


def label(day, *labels):
    return (ts(day), ts(day, 0), *(labels or (None, None, None)))


def label_store(spark, rows):
    store = LabelStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/labels", lease_sec=2)
    store.init()
    store.append(spark.createDataFrame(rows, TOPICS_SCHEMA))
    return store


def stored(store):
    return sorted((r.timestamp.day, r.day.day, r.topic or "", r.intent or "") for r in store.read().collect())


LABELS = [label(1), label(1), label(4, "a", "x", "s"), label(4, "a", "x", "s"), label(4, "b", None, None), label(4), label(5), label(6), label(7, "gone", "x", "s"), label(8)]


def test_label_repair(spark):
    store = label_store(spark, LABELS)
    logs = [frame(spark, [question(d) for d in (4, 5, 9)] + [row(API_ERRORS, ts(2), "e")]), frame(spark, [question(6), question(8, "<elided>")])]
    replies = spark.createDataFrame([(ts(5), "m", '{"topic": "r"}'), (ts(5), "m", '{"topic": "r"}'), (ts(4), "m", '{"topic": "no"}'), (ts(6), "m", "?")], REPLIES_SCHEMA)
    assert repair_labels(store, logs, replies) == Change(added=1, removed=5)
    want = [(1, 1, "", ""), (4, 4, "a", "x"), (4, 4, "b", ""), (5, 5, "r", ""), (6, 6, "", ""), (8, 8, "", "")]
    assert stored(store) == want
    files = store.read().inputFiles()
    assert repair_labels(store, logs, replies) == Change(0, 0) and store.read().inputFiles() == files

    model = PandasModel(lambda prompts: ['{"topic": "new", "intent": "i"}'] * len(prompts))
    assert repair_labels(store, logs, replies, model) == Change(1, 1)
    assert model.calls.value == 1  # only question 6 has a text and no label
    assert stored(store) == [*want[:4], (6, 6, "new", "i"), want[5]]


def test_a_label_repair_that_fails_loses_nothing(spark, monkeypatch):
    store = label_store(spark, LABELS)
    before = stored(store)
    write = LabelStore._write

    def cut_short(self, rows, folder):
        write(self, rows, folder)
        raise KeyboardInterrupt

    monkeypatch.setattr(LabelStore, "_write", cut_short)
    with pytest.raises(KeyboardInterrupt):
        repair_labels(store, [frame(spark, [question(4)])], spark.createDataFrame([], REPLIES_SCHEMA))
    assert stored(store) == before


def test_label_repair_without_logs_keeps_every_question(spark):
    store = label_store(spark, LABELS)
    repair_labels(store, [frame(spark, [])], spark.createDataFrame([], REPLIES_SCHEMA))
    assert [r[0] for r in stored(store)] == [1, 4, 4, 5, 6, 7, 8]


def test_label_coverage(spark):
    logs = frame(spark, [question(4), question(4), question(5), question(6, "<elided>"), row(ACTIVITY, ts(5), None, activity("Search", request={"query": ""}))])
    days = label_coverage_daily(logs, spark.createDataFrame([label(4), label(4)], TOPICS_SCHEMA), ts(5, 11, 59, 59, 500_000)).orderBy("day").collect()
    assert [tuple(r)[1:] for r in days] == [(1, 1, 100.0, None), (2, 0, 0.0, -1)]


def test_payload_fields():
    assert payload_fields('{"a": [1, {"b": null}, {"b": "<elided>"}], "c": {"d": true}, "e": "x"}') == {
        ("/a", "array"), ("/a/*", "number"), ("/a/*", "object"), ("/a/*/b", "null"), ("/a/*/b", "masked"),
        ("/c", "object"), ("/c/d", "boolean"), ("/e", "string"),
    }
    assert payload_fields('{"n": ' + "9" * 5000 + "}") == {("/n", "number")}
    for text in ("", "{", "7", "[]", '{"a": 1} 2', '{"a": NaN}', '{"x": {"a": 1, "a": 2}}', "[" * 100_000):
        assert payload_fields(text) == set()


def test_payload_field_history(spark):
    rows = [row(ACTIVITY, ts(d), None, p) for d, p in [(3, {"a": [1, 2]}), (5, {"a": "x"}), (9, {"a": [3]}), (10, None), (11, '{"a": [')]]
    found = payload_field_history(frame(spark, rows + [row(API_ERRORS, ts(1), "e", {"a": 1})])).collect()
    assert {(r.source, r.path, r.value_type): (r["rows"], r.first_day.day, r.last_day.day) for r in found} == {
        ("activity", "/a", "array"): (2, 3, 9), ("activity", "/a/*", "number"): (2, 3, 9), ("activity", "/a", "string"): (1, 5, 5), ("api_errors", "/a", "number"): (1, 1, 1),
    }


def call(at, i, user, agents, engine="app1", **more):
    specs = {"agentsSpec": {"agentSpecs": [{"agentId": a} for a in agents]}}
    return row(ACTIVITY, at, i, activity("StreamAssist", user=user, engine=engine, request=specs), **more)


def view(at, user, agent="A"):
    info = {"agentInfo": {"agentId": agent}, "agentspacePageType": "agent"}
    return row(ACTIVITY, at, f"{user}-{at}", activity("WriteUserEvent", user=user, request={"userEvent": {"agentspaceInfo": info}}))


def test_agent_adoption(spark):
    rows = [view(ts(3), "u"), view(ts(4), "u"), call(ts(2), "c1", "u", ["A"]), call(ts(3, 12, 0, 9, 999_999), "c2", "u", ["A"]), call(ts(5), "c3", "u", ["A"])]
    rows += [view(ts(3), "v"), call(ts(3), "c4", "v", ["A", "B"]), view(ts(3), "w"), call(ts(1), "c5", "w", ["A"]), view(ts(3), "<elided>"), view(ts(3), None, "C")]
    found = agent_adoption(activity_rows(frame(spark, rows + rows[:3]))).collect()
    assert sorted(map(tuple, found)) == [("A", 3, 3, 2, 0), ("B", 0, 1, 0, None)]


def spans(trace, start, seconds):
    times = (REQUEST, "gen_ai.user.message", start), (RESPONSE, "gen_ai.choice", start + dt.timedelta(seconds=seconds))
    return [row(log, at, trace, {}, labels={"event.name": name}, trace=trace) for log, name, at in times]


def test_service_report(spark):
    rows = [call(ts(3), "1", "u", ["A", "A", "B"], trace="t1"), call(ts(4), "2", "v", [], trace="t2", severity="ERROR"), call(ts(4), "3", "u", ["A"], engine=None)]
    rows += spans("t1", ts(3), 2) + spans("t2", ts(4), 7.25)
    late = call(ts(4), "2", "other", ["Z"], received=ts(9))  # a later copy of a stored row
    want = {
        ("all", None, None): (3, 2, 1, 0, 7.25), ("app", "app1", None): (2, 2, 1, 0, 7.25), ("app", None, None): (1, 1, 0, 0, None),
        ("agent", "app1", "A"): (1, 1, 0, 0, 2.0), ("agent", "app1", "B"): (1, 1, 0, 0, 2.0), ("agent", None, "A"): (1, 1, 0, 0, None),
    }
    assert {tuple(r)[:3]: tuple(r)[3:] for r in service_report(frame(spark, rows + [late])).collect()} == want
    assert [tuple(r) for r in service_report(frame(spark, [])).collect()] == [("all", None, None, 0, 0, 0, 0, None)]


def test_a_date_range_reads_only_its_days(spark):
    store = ArchiveStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/archive")
    store.init(frame(spark, []))
    store.append(with_log_date(frame(spark, [question(d) for d in range(1, 10)])))
    store.append(frame(spark, [row(ACTIVITY, ts(4), "misfiled", "{}")]).withColumn("log_date", F.lit(dt.date(2026, 10, 1))))
    found = archived_between(store.read(), ts(4), ts(6))
    assert sorted(r.insert_id for r in found.collect()) == ["misfiled", "q4", "q5"]
    plan = found._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters:")[1].split("PushedFilters")[0]
    assert all(day in filters for day in ("2026-11-04", "2026-11-05", "2026-10-01")) and "2026-11-06" not in filters
    assert archived_between(store.read(), ts(20), ts(21)).count() == 0
