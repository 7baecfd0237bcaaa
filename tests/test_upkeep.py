"""Repairing an archive, erasing a person from it, and what happens to runs that are cut short.

All log rows and user names are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from assistlog.schema import LOG_COLUMNS
from assistlog.sources.archive import ArchiveStore, archive_rows, with_log_date
from assistlog.sources.upkeep import Change, erase_user, repair_archive
from tests.builders import ACTIVITY, GUARD, OTHER, REQUEST, RESPONSE, activity, client, frame, guard, row, ts


def new_archive(spark, rows) -> ArchiveStore:
    store = ArchiveStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/archive", lease_sec=2)
    store.init(frame(spark, []))
    if rows:
        store.append(with_log_date(frame(spark, rows)))
    return store


def stored(store):
    return sorted((r.log_date, r.timestamp, r.log_name, str(r.insert_id), r.receive_timestamp, str(r.json_payload)) for r in store.read().collect())


def files_of(store, day):
    return [f for f in store.read().inputFiles() if f"log_date={day}" in f]


def feed():
    rows = [row(ACTIVITY, ts(d, 3), f"a{d}", activity("Search", request={"query": f"q{d}"})) for d in range(1, 9)]
    rows += [row(ACTIVITY, ts(2, 3), "a2", "{}", received=ts(2, 9)), row(ACTIVITY, ts(4), None, "{}"), row(OTHER, ts(5), "o")]
    return rows + [row(GUARD, ts(6), "g", guard(), labels=client("GEMINI_ENTERPRISE_BUSINESS")), row(GUARD, ts(6), "self", guard(), labels=client("VERTEX_AI"))]


def test_repair_adds_missed_rows_and_drops_repeats(spark):
    gone = row(ACTIVITY, ts(1, 1), "gone", "{}")  # no longer in the raw logs
    late = row(ACTIVITY, ts(3, 3), "a3", '{"late": 1}', received=ts(3, 8))  # stored copies win over the raw one
    later = row(ACTIVITY, ts(3, 3), "a3", '{"later": 1}', received=ts(3, 9))
    store = new_archive(spark, [gone, later, late, row(ACTIVITY, ts(4), None, "{}"), row(ACTIVITY, ts(4), None, "{}"), feed()[7]])
    before = files_of(store, "2026-11-08")
    assert repair_archive(store, frame(spark, feed())) == Change(added=7, removed=2)
    want = {(r.timestamp, r.log_name, str(r.insert_id)): r for r in archive_rows(frame(spark, feed())).collect()}
    rows = stored(store)
    assert {r[1:4] for r in rows} == {*want, (gone[0].replace(tzinfo=None), ACTIVITY, "gone")} and len(rows) == len(want) + 1
    assert [r[5] for r in rows if r[3] == "a3"] == ['{"late": 1}']
    assert all(r[0] == r[1].date() for r in rows)
    assert files_of(store, "2026-11-08") == before  # that day was right and stays as it is
    folders = store.snapshot()
    assert repair_archive(store, frame(spark, feed())) == Change(0, 0)
    assert store.snapshot() == folders and stored(store) == rows


def test_repair_moves_rows_to_their_own_day(spark):
    store = new_archive(spark, [])
    wrong = frame(spark, feed()[:2] + [feed()[0]]).withColumn("log_date", F.lit(dt.date(2026, 10, 1)))
    store.append(wrong)
    assert repair_archive(store, frame(spark, [])) == Change(0, 1)
    assert [(r[0].day, r[3]) for r in stored(store)] == [(1, "a1"), (2, "a2")]


def people():
    me, other = activity("StreamAssist", user=" Me@Example.com "), activity("StreamAssist", user="other@example.com")
    rows = [row(ACTIVITY, ts(1), "1", me, trace="t1"), row(ACTIVITY, ts(2), "2", me), row(ACTIVITY, ts(2), "3", other, trace="t2"), row(ACTIVITY, ts(3), "4", other)]
    rows += [row(REQUEST, ts(1), "5", "{}", trace="t1"), row(RESPONSE, ts(4), "6", "{}", trace="t1"), row(REQUEST, ts(2), "7", "{}", trace="t2")]
    rows += [row(RESPONSE, ts(2), "8", "{}"), row(ACTIVITY, ts(1), "9", activity("Search", user="<elided>")), row(ACTIVITY, ts(1), "10", None)]
    return rows + [row(GUARD, ts(1), "11", guard(), trace="t1"), row(ACTIVITY, ts(2), "3", other, trace="t2")]


def test_an_erased_person_is_in_no_file_that_is_read(spark):
    store = new_archive(spark, people())
    third = files_of(store, "2026-11-03")
    assert erase_user(store, "me@example.COM") == Change(0, 4)
    assert sorted(r[3] for r in stored(store)) == sorted(["3", "3", "4", "7", "8", "9", "10", "11"])
    held = spark.read.parquet(*store.read().inputFiles())
    assert not held.where("lower(json_payload) like '%me@example%' or insert_id in ('1', '2', '5', '6')").count()
    assert files_of(store, "2026-11-03") == third
    assert len(store.replaced()) == 3
    snapshot = store.snapshot()
    assert erase_user(store, "me@example.com") == Change(0, 0) and store.snapshot() == snapshot
    with pytest.raises(ValueError):
        erase_user(store, "<elided>")


def test_archive_runs_go_on_after_a_change(spark):
    store = new_archive(spark, people())
    erase_user(store, "me@example.com")
    before = stored(store)
    new = row(ACTIVITY, ts(5), "new", activity("Search"))
    assert store.merge(frame(spark, [new]), ts(6)).count() == 1
    assert store.merge(frame(spark, [new]), ts(6)).count() == 0
    assert [r for r in stored(store) if r[3] != "new"] == before


@pytest.mark.parametrize("change", [lambda s, logs: repair_archive(s, logs), lambda s, logs: erase_user(s, "me@example.com")])
def test_a_run_killed_before_the_switch_changes_nothing(spark, monkeypatch, change):
    store = new_archive(spark, people() + people()[:1])
    before = stored(store)
    create = store.files.create_new
    monkeypatch.setattr(store.files, "create_new", lambda path, text: create(path, text[:9] if "_snapshot" in path else text) and ("_snapshot" not in path or 1 / 0))
    with pytest.raises(ZeroDivisionError):
        change(store, frame(spark, feed()))
    monkeypatch.undo()
    assert stored(store) == before
    assert change(store, frame(spark, feed())) != Change(0, 0)
    assert change(store, frame(spark, feed())) == Change(0, 0)


def test_columns_keep_their_order(spark):
    store = new_archive(spark, people())
    erase_user(store, "me@example.com")
    assert store.read().columns == [*LOG_COLUMNS, "log_date"]
