"""Properties over whole test tables: views that count the same thing agree, and the
archive does not depend on how an in-order feed is cut into runs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from assistlog.operators import security
from assistlog.plans import raw, views
from assistlog.sources import ArchiveStore, LogTables
from assistlog.sources.archive import allow_list
from tests.conftest import data_dir
from tests.test_plans import plan

NOW = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)
SCALES = [s for s in ["sf0.01", "odd"] if os.path.isdir(data_dir(s))]


def total(df, column: str) -> int:
    return df.agg(F.coalesce(F.sum(column), F.lit(0)).alias("t")).first()["t"]


@pytest.mark.parametrize("scale", SCALES)
def test_query_counts_agree_across_views(spark, scale):
    d = data_dir(scale)
    totals = {
        "daily_queries": total(views.daily_queries(spark, d), "queries"),
        "daily_queries_by_method": total(views.daily_queries_by_method(spark, d), "calls"),
        "queries_per_user": total(views.queries_per_user(spark, d), "total_queries"),
        "daily_active_users": total(views.daily_active_users(spark, d), "queries"),
        "hourly_heatmap": total(views.hourly_heatmap(spark, d), "queries"),
    }
    assert len(set(totals.values())) == 1, totals
    assert totals["daily_queries"] > 0


@pytest.mark.parametrize("scale", SCALES)
def test_threat_rows_agree_with_threat_columns(spark, scale):
    d = data_dir(scale)
    wide = views.model_armor_threats(spark, d)
    long = views.model_armor_threats_long(spark, d)
    stacked = wide.unpivot("day", security.CATEGORY_THREATS, "threat_type", "threat_count")
    picked = long.where(F.col("threat_type").isin(security.CATEGORY_THREATS))
    assert stacked.exceptAll(picked).count() == 0
    assert picked.exceptAll(stacked).count() == 0


def test_in_order_runs_build_the_same_archive(spark):
    logs = LogTables(spark, data_dir("sf0.01")).raw_logs()
    bounds = logs.agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    cuts = [lo + (hi - lo) * k / 4 for k in range(1, 4)]

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    whole = ArchiveStore(spark, f"{root}/whole")
    whole.merge(logs, NOW)

    stepped = ArchiveStore(spark, f"{root}/stepped")
    start = None
    for end in cuts + [None]:
        ts = F.col("timestamp")
        cond = F.lit(True)
        if start is not None:
            cond = cond & (ts >= F.lit(start))
        if end is not None:
            cond = cond & (ts < F.lit(end))
        stepped.merge(logs.where(cond), NOW)
        start = end

    a, b = whole.read(), stepped.read()
    assert a.count() > 0
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def test_allow_list_parses_labels_once(spark):
    logs = LogTables(spark, data_dir("sf0.01")).raw_logs()
    # The scan line repeats the predicate as its data filters; count the Filter node only.
    filters = [line for line in plan(allow_list(logs)).splitlines() if line.lstrip("+- *()0123456789").startswith("Filter")]
    assert len(filters) == 1 and filters[0].count("parseJson") == 1


def test_source_kinds_parse_labels_once(spark):
    text = plan(raw.log_volume_audit(spark, data_dir("sf0.01")))
    projects = [line for line in text.splitlines() if "parseJson" in line and "FileScan" not in line]
    assert projects and all(line.count("parseJson") == 1 for line in projects)
