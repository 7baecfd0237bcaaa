"""Reports over a stored archive and its table of parsed activity.  All log rows are made up for the tests."""

from __future__ import annotations

import dataclasses
import datetime as dt
import tempfile

import pytest

from assistlog.__main__ import main
from assistlog.plans.dashboard import VIEW_NAMES, Dashboard
from assistlog.plans.params import DEFAULT_PARAMS
from assistlog.sources.activity import ActivityTable
from assistlog.sources.archive import ArchiveStore
from assistlog.sources.logs import LogTables
from assistlog.sources.upkeep import erase_user
from tests.builders import ACTIVITY, activity, frame, row, ts
from tests.conftest import data_dir
from tests.test_plans import plan

NOW = DEFAULT_PARAMS.now


def new_store(spark) -> ArchiveStore:
    return ArchiveStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/archive")


@pytest.fixture(scope="module")
def stored(spark):
    store = new_store(spark)
    store.merge(LogTables(spark, data_dir("sf0.01")).raw_logs(), NOW)
    return store


@pytest.mark.parametrize("name", ["daily_queries", "user_questions", "grounding_coverage_daily", "agent_page_views", "filtered_user_questions"])
def test_stored_reports_equal_those_from_raw_logs(spark, stored, name):
    got = Dashboard.from_store(stored, None).view(name)
    want = Dashboard.from_tables(spark, data_dir("sf0.01")).view(name)
    assert got.columns == want.columns and sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_no_activity_view_parses_payloads(spark, stored):
    dashboard = Dashboard.from_store(stored, None)
    for name in VIEW_NAMES:
        if "model_armor" not in name and name not in ("response_latency_daily", "user_agent_trace"):
            assert "parseJson" not in plan(dashboard.view(name))


def partitions_read(df) -> int:
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(leaves.apply(k).metrics().apply("numPartitions").value() for k in range(leaves.size()))


def test_a_date_range_reads_only_its_days(spark):
    store = new_store(spark)
    store.merge(frame(spark, [row(ACTIVITY, ts(d), f"a{d}", activity("StreamAssist")) for d in range(1, 29)]), NOW)
    dashboard = Dashboard.from_store(store, None)
    assert partitions_read(dashboard.view("user_questions")) == 28
    assert partitions_read(dashboard.during(ts(10, 5), ts(13, 0)).view("user_questions")) == 3
    few = Dashboard.from_store(store, None, dataclasses.replace(DEFAULT_PARAMS, control_days=7))
    assert partitions_read(few.view("filtered_user_questions")) == 5


def test_parsed_activity_follows_every_change(spark):
    store, user = new_store(spark), "me@example.com"
    rows = [row(ACTIVITY, ts(d), f"a{d}", activity("Search", user=user if d == 2 else "x@example.com")) for d in (1, 2, 3)]
    store.merge(frame(spark, rows), NOW)
    table = ActivityTable.beside(store)
    assert table.follow(store) == ["2026-11-01", "2026-11-02", "2026-11-03"] and table.follow(store) == []
    store.merge(frame(spark, [row(ACTIVITY, ts(3, 13), "new", activity("Search"))]), NOW)
    assert table.follow(store) == ["2026-11-03"] and table.read().count() == 4
    erase_user(store, user)
    assert table.follow(store) == ["2026-11-02"]
    assert table.read().where(f"user_id = '{user}'").count() == 0 and table.read().count() == 3


def test_report_over_a_stored_archive(spark, stored):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/report"
    assert main(["--now", "2026-12-01T00:00:00Z", "report", "daily_queries", "--archive", stored.path, "--days", "5", "--out", out]) == 0
    days = [r.day for r in spark.read.parquet(out).collect()]
    assert days and min(days) >= dt.datetime(2026, 11, 26)
