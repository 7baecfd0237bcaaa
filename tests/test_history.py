"""History analyses on hand-built rows, and the published views by name."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from assistlog.operators.events import activity_rows
from assistlog.operators.history import topic_answer_quality, user_retention_cohorts, with_baseline
from assistlog.plans import views
from assistlog.plans.catalog import published_views_check
from assistlog.plans.history import early_warning_daily, question_history_export
from tests.builders import ACTIVITY, activity, frame, row, ts
from tests.conftest import data_dir


def asked(day, user, method="Search", **more):
    return row(ACTIVITY, ts(day), f"{user}{day}", activity(method, user=user, **more))


def test_retention_by_week_of_first_query(spark):
    # 2 November 2026 is a Monday.
    rows = [asked(2, "a"), asked(8, "a"), asked(9, "a"), asked(3, "b"), asked(16, "b"), asked(9, "c"), asked(9, "<elided>"), asked(2, None)]
    got = {(r.cohort_week.day, r.week.day): (r.cohort_users, r.active_users, r.retained_pct) for r in user_retention_cohorts(activity_rows(frame(spark, rows))).collect()}
    assert got == {(2, 2): (2, 2, 100.0), (2, 9): (2, 1, 50.0), (2, 16): (2, 1, 50.0), (9, 9): (1, 1, 100.0)}


def test_topic_quality_counts_repeated_labels_once(spark):
    turns = activity_rows(frame(spark, [asked(2, "a", "StreamAssist"), asked(3, "b", "StreamAssist"), asked(4, "c", "StreamAssist")]))
    labels = [(ts(2), "IT", "부정"), (ts(2), "IT", "중립"), (ts(2), None, None), (ts(3), "IT", "중립")]
    topics = spark.createDataFrame(labels, "timestamp timestamp, topic string, sentiment string")
    got = {r.topic: tuple(r)[2:] for r in topic_answer_quality(turns, topics).collect()}
    assert got == {"IT": (2, 2, 0, 2, 1), None: (1, 1, 0, 1, 0)}


def test_baseline_is_the_mean_of_the_week_before(spark):
    rows = [(ts(d, 0), "m", float(v)) for d, v in ((1, 10), (2, 20), (8, 60), (9, 0), (20, 5))]
    got = with_baseline(spark.createDataFrame(rows, "day timestamp, metric string, value double")).orderBy("day").collect()
    assert [r.baseline for r in got] == [None, 10.0, 15.0, 40.0, None]


def test_one_month_of_the_export_reads_alone(spark):
    output = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "export")
    rows = question_history_export(spark, data_dir("sf0.001"), output)
    month = rows.agg({"month": "max"}).first()[0]
    assert isinstance(month, dt.date)
    assert spark.read.parquet(f"{output}/month={month}").count() == rows.where(rows.month == month).count() > 0


def test_published_views_hold_what_their_reports_return(spark):
    rows = {r.view_name: r for r in published_views_check(spark, data_dir("sf0.001")).collect()}
    assert len(rows) == 27 and {"v_log_source", "v_log_source_all"} <= rows.keys()
    for name in ("daily_queries", "queries_per_user", "user_agent_trace", "user_questions"):
        assert rows[f"v_{name}"]["rows"] == getattr(views, name)(spark, data_dir("sf0.001")).count()
    day = spark.sql("SELECT max(day) FROM v_daily_queries").first()[0]
    assert rows["v_daily_queries"].latest_day == day and rows["v_queries_per_user"].latest_day is None


def test_early_warning_has_all_metrics(spark):
    rows = early_warning_daily(spark, data_dir("sf0.001")).collect()
    assert {r.metric for r in rows} == {"queries", "failure_pct", "p95_sec", "grounded_pct", "guardrail_blocked", "negative_pct"}
    assert len(rows) == len({(r.day, r.metric) for r in rows})
