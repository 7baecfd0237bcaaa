"""Writing jobs: the labelling run and the streaming archive and labelling jobs.

Input rows are made up for the tests and written to a new folder per test."""

from __future__ import annotations

import json
import tempfile

from pyspark.sql import functions as F

from assistlog.operators.classify import PandasModel, RecordedModel
from assistlog.plans.labels import LabelStore, classify_merge
from assistlog.plans.params import ReportParams
from assistlog.sources.archive import ArchiveStore, archive_rows
from assistlog.streaming.jobs import read_log_stream, run_to_end, stream_archive, stream_classify
from tests.builders import ACTIVITY, GUARD, OTHER, REQUEST, activity, client, frame, guard, row, ts

PARAMS = ReportParams()


def new_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def fixed_model(prompts, **options):
    return [json.dumps({"topic": "IT", "intent": "질문", "sentiment": "중립"}) for _ in prompts]


def question_rows():
    rows = []
    for i in range(6):
        t = ts(2, 1, i)
        rows.append(row(ACTIVITY, t, f"q{i}", activity("Search", request={"query": f"question {i}"})))
    # A repeated log entry and a masked question.
    rows.append(row(ACTIVITY, ts(2, 1, 0), "q0", activity("Search", request={"query": "question 0"}), received=ts(2, 2)))
    rows.append(row(ACTIVITY, ts(2, 3), "m", activity("Search", request={"query": "<elided>"})))
    return rows


def test_labelling_run_then_rerun_calls_no_model(spark):
    logs = frame(spark, question_rows())
    path = new_dir() + "/topics"
    model = PandasModel(fixed_model)
    inserted = classify_merge(spark, logs, path, model, PARAMS)
    assert inserted.count() == 6
    assert model.calls.value == 6
    again = PandasModel(fixed_model)
    assert classify_merge(spark, logs, path, again, PARAMS).count() == 0
    assert again.calls.value == 0
    stored = LabelStore(spark, path).read()
    assert stored.count() == 6
    assert "question_text" not in stored.columns


def test_failed_calls_are_retried_by_the_next_run(spark):
    logs = frame(spark, question_rows())
    ts_values = [r.timestamp for r in logs.select("timestamp").distinct().collect()]
    # Recorded replies for all but one question; that one counts as a failed call.
    replies = spark.createDataFrame(
        [(t, "m", '{"topic": "a", "intent": "기타", "sentiment": "부정"}') for t in ts_values[1:]],
        "timestamp timestamp, model string, reply string",
    )
    path = new_dir() + "/topics"
    first = classify_merge(spark, logs, path, RecordedModel(replies), PARAMS).count()
    second = classify_merge(spark, logs, path, PandasModel(fixed_model), PARAMS).count()
    assert first + second == 6 and second == 1


def test_one_bad_prompt_loses_only_its_own_label(spark):
    def picky(prompts, **options):
        if any("question 3" in p for p in prompts):
            raise ValueError("refused")
        return fixed_model(prompts)

    path = new_dir() + "/topics"
    assert classify_merge(spark, frame(spark, question_rows()), path, PandasModel(picky), PARAMS).count() == 5


def _write_batches(spark, rows, folder, parts):
    for i, chunk in enumerate(parts):
        frame(spark, [rows[j] for j in chunk]).coalesce(1).write.mode("overwrite").parquet(f"{folder}/batch={i}")


def _log_rows():
    rows = []
    for i in range(12):
        t = ts(2 + i % 3, 1, i)
        rows.append(row(ACTIVITY, t, f"a{i}", activity("Search", request={"query": f"q{i}"})))
        rows.append(row(REQUEST, t, f"r{i}", "{}", labels={"event.name": "gen_ai.user.message"}, trace=f"t{i}"))
    rows.append(row(GUARD, ts(2), "g1", guard(), labels=client("GEMINI_ENTERPRISE_BUSINESS")))
    rows.append(row(GUARD, ts(2), "g2", guard(), labels=client("VERTEX_AI")))
    rows.append(row(OTHER, ts(2), "o"))
    # A copy received later, and a row arriving days late in the last file.
    rows.append(row(ACTIVITY, ts(2, 1, 0), "a0", activity("Search", request={"query": "q0"}), received=ts(3)))
    rows.append(row(ACTIVITY, ts(1, 0), "late", activity("Search", request={"query": "late"}), received=ts(9)))
    return rows


def _stream_source(spark, rows):
    folder = new_dir() + "/raw"
    n = len(rows)
    _write_batches(spark, rows, folder, [range(0, n // 2), range(n // 2, n - 1), range(n - 1, n)])
    return folder


def _keys(df):
    return sorted((r.log_name, r.timestamp, r.insert_id) for r in df.select("log_name", "timestamp", "insert_id").collect())


def test_stream_archive_matches_batch_and_survives_restart(spark):
    rows = _log_rows()
    source = _stream_source(spark, rows)
    archive = new_dir() + "/archive"
    checkpoint = new_dir() + "/checkpoint"
    stream = read_log_stream(spark, source, max_files_per_trigger=1)
    run_to_end(stream_archive(spark, stream, archive, checkpoint))
    expected = _keys(archive_rows(frame(spark, rows)))
    assert _keys(ArchiveStore(spark, archive).read()) == expected
    # A restart from the checkpoint, and a replay from a fresh checkpoint, add nothing.
    run_to_end(stream_archive(spark, read_log_stream(spark, source), archive, checkpoint))
    run_to_end(stream_archive(spark, read_log_stream(spark, source), archive, new_dir() + "/checkpoint"))
    assert _keys(ArchiveStore(spark, archive).read()) == expected


def test_stream_classify_labels_each_question_once(spark):
    rows = _log_rows()
    source = _stream_source(spark, rows)
    topics = new_dir() + "/topics"
    checkpoint = new_dir() + "/checkpoint"
    stream = read_log_stream(spark, source, max_files_per_trigger=1)
    run_to_end(stream_classify(spark, stream, topics, PandasModel(fixed_model), checkpoint, PARAMS))
    stored = LabelStore(spark, topics).read()
    questions = 13
    assert stored.count() == questions
    assert stored.select("timestamp").distinct().count() == questions
    run_to_end(stream_classify(spark, read_log_stream(spark, source), topics, PandasModel(fixed_model), new_dir() + "/c2", PARAMS))
    assert LabelStore(spark, topics).read().count() == questions
    assert stored.where(F.col("topic") != "IT").count() == 0
