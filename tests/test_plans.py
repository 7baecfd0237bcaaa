"""Physical plan properties that matter at scale."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re
import tempfile

from assistlog.operators.events import activity_rows
from assistlog.operators import usage
from assistlog.plans import archive, raw, views
from assistlog.sources.archive import ArchiveStore, log_source
from tests.builders import ACTIVITY, activity, frame, row, ts
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow", "FlatMapGroupsInPandas")


def plan(df, mode: str = "simple") -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_dedup_limits_copies_before_the_shuffle(spark):
    text = plan(archive.archive_dedup(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_repeats_are_dropped_without_shuffling_payloads(spark):
    for job in (views.daily_queries, views.model_armor_block, views.response_latency_daily_exact):
        text = plan(job(spark, data_dir("sf0.01")), "formatted")
        shuffled = re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]", text)
        assert any("copy_order" in columns for columns in shuffled)
        assert not any("payload" in columns for columns in shuffled)


def test_family_and_window_filters_reach_the_scan(spark):
    text = plan(views.daily_queries(spark, data_dir("sf0.01")))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "StringEndsWith(log_name,gemini_enterprise_user_activity)" in scan
    assert "GreaterThanOrEqual(timestamp" in scan
    kpi_scan = [line for line in plan(raw.kpi_daily_queries(spark, data_dir("sf0.01"))).splitlines() if "FileScan" in line][0]
    assert "ReadSchema: struct<timestamp:timestamp,log_name:string,json_payload:string>" in kpi_scan


def test_payload_is_parsed_once(spark):
    text = plan(raw.kpi_queries_by_method(spark, data_dir("sf0.01")))
    assert text.count("parseJson") == 1


def test_no_python_in_the_views(spark):
    for job in (views.user_questions, views.user_agent_trace, views.response_latency_daily_exact, raw.parse_model_replies):
        text = plan(job(spark, data_dir("sf0.01")))
        assert not any(node in text for node in PYTHON_NODES)


def test_stored_archive_prunes_days(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/archive"
    store = ArchiveStore(spark, path)
    logs = frame(spark, [row(ACTIVITY, ts(d), f"a{d}", activity("Search")) for d in range(1, 29)])
    store.merge(logs, dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc))
    windowed = log_source(store.read(), dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc), 14)
    text = plan(usage.daily_queries(activity_rows(windowed)))
    assert "PartitionFilters: [isnotnull(log_date" in text and "log_date#" in text
    assert windowed.count() == 12
