"""Rows that archive runs miss, against a replay of every run, and questions without sources.

All log rows, users and questions are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from assistlog.operators.audit import missed_rows
from assistlog.operators.classify import parse_labels
from assistlog.operators.detail import knowledge_gaps
from assistlog.operators.events import activity_rows
from tests.builders import ACTIVITY, API_ERRORS, activity, frame, row, ts

HOUR = dt.timedelta(hours=1)


def replayed(rows, lookback):
    """The keys that hourly runs over ``rows`` store."""
    stored, latest, run = set(), None, min(r[1] for r in rows).replace(minute=0, second=0, microsecond=0)
    while run <= max(r[1] for r in rows) + HOUR:
        seen = [r for r in rows if r[1] <= run]
        bound = None if latest is None else min(latest, run) - lookback
        new = [r for r in seen if bound is None or r[0] >= bound]
        stored |= {(r[2], r[0], r[3]) for r in new}
        latest = max([r[0] for r in new] + ([latest] if latest else []), default=None)
        run += HOUR
    return stored


@pytest.mark.parametrize("seed", range(3))
def test_missed_rows_are_those_of_a_replay(spark, seed):
    pick = random.Random(seed)
    rows = []
    for k in range(60):
        at = ts(pick.randrange(2, 5), pick.randrange(24), pick.randrange(60), pick.randrange(60), pick.randrange(10**6))
        delay = dt.timedelta(seconds=pick.choice([1, 30, -7200, 4000, 9000, 20_000, 90_000]))
        rows += [row(pick.choice([ACTIVITY, API_ERRORS]), at, pick.choice([None, f"i{k}"]), "{}", received=at + delay)]
    rows += [r[:1] + (r[1] + 9 * HOUR,) + r[2:] for r in rows[:10]]
    keys, stored = {(r[2], r[0], r[3]) for r in rows}, {}
    groups = defaultdict(set)
    for name, at, i in keys:
        groups["activity" if name == ACTIVITY else "api_errors", at.date()].add((name, at, i))
    for r in missed_rows(frame(spark, rows), 1.5).collect():
        group = groups.pop((r.source, r.day.date()))
        assert r["keys"] == len(group) and r.missed_keys == len(group - replayed(rows, 1.5 * HOUR))
        need = dt.timedelta(seconds=r.needed_lookback_sec)
        assert group <= replayed(rows, need)
        assert r.needed_lookback_sec == 0 or not group <= replayed(rows, need - dt.timedelta(seconds=1))
    assert not groups


def test_a_late_row_is_reported_with_the_lookback_it_needs(spark):
    rows = [row(ACTIVITY, ts(2, 1), "first"), row(ACTIVITY, ts(2, 9, 30), "last"), row(ACTIVITY, ts(2, 5, 30), "late", received=ts(2, 11))]
    (got,) = missed_rows(frame(spark, rows)).collect()
    assert (got["keys"], got.missed_keys, got.needed_lookback_sec) == (3, 1, 4 * 3600)


def ask(text, user, sources=0):
    reply = {"groundedContent": {"textGroundingMetadata": {"references": [{}] * sources}}}
    return activity("StreamAssist", user=user, request={"query": {"parts": [{"text": text}]}}, response={"answer": {"replies": [reply]}})


def test_equal_questions_fall_together(spark):
    texts = [("Caf\u00e9  Wi-Fi?", "a", 0), ("cafe\u0301\u3000wi-fi? ", "b", 2), ("CAF\u00c9 WI-FI?", None, 0), ("\ucc38\uace0", "a", 0), ("\u110e\u1161\u11b7\u1100\u1169", "a", 1), ("sourced", "a", 1), (" ", "a", 0)]
    rows = [row(ACTIVITY, ts(2, k), f"{k}", ask(*t)) for k, t in enumerate(texts)] + [row(ACTIVITY, ts(3), "m", activity("StreamAssist", request={"query": {}}))]
    got = {tuple(r) for r in knowledge_gaps(activity_rows(frame(spark, rows))).collect()}
    assert got == {("caf\u00e9 wi-fi?", 3, 2, 2), ("\ucc38\uace0", 2, 1, 1)}


def test_label_numbers_keep_their_spelling(spark):
    long = "\\n1" * 50_000
    replies = [r'{"topic": 1.50, "intent": 1e3, "sentiment": "7 \" 8"}', '{"topic": -0.0, "intent": true, "sentiment": 100.0}', '{"topic": 01}', '{"topic": "' + long + '"}']
    rows = spark.createDataFrame([(ts(2), r) for r in replies], "timestamp timestamp, reply string")
    got = [(r.topic, r.intent, r.sentiment) for r in parse_labels(rows).collect()]
    assert got[:3] == [("1.50", "1e3", '7 " 8'), ("-0.0", "true", "100.0"), (None, None, None)]
    assert got[3][0] == "\n1" * 50_000
