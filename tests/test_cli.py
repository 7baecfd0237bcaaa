"""The command line: a saved report written as Parquet, and an archive run repeated."""

from __future__ import annotations

import os
import tempfile

from assistlog.__main__ import main
from assistlog.plans import views
from tests.conftest import data_dir


def test_report_writes_the_view(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/daily_queries"
    assert main(["--now", "2026-12-01T00:00:00Z", "report", "daily_queries", "--data", data_dir("sf0.01"), "--out", out]) == 0
    written = spark.read.parquet(out)
    expected = views.daily_queries(spark, data_dir("sf0.01"))
    assert written.count() > 0
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0


def test_repeated_archive_run_inserts_nothing(spark, capsys):
    archive = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/archive"
    raw = os.path.join(data_dir("sf0.01"), "assistant_logs.parquet")
    args = ["--now", "2026-12-01T00:00:00Z", "archive", "--raw", raw, "--archive", archive]
    main(args)
    first = capsys.readouterr().out
    main(args)
    second = capsys.readouterr().out
    assert "inserted 0 rows" not in first and "inserted 0 rows" in second
