"""Audits of the stored labels: how much of each day they cover, and how another model would label the same questions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assistlog.functions import sql_text as _sql
from assistlog.functions.calendar import utc_day, whole_seconds
from assistlog.functions.numeric import pct
from assistlog.operators.classify import CANDIDATE_ROWS_SQL, STRIPPED_REPLY_SQL, candidate_rows, parse_labels
from assistlog.schema import LOG_KEY

LABELS = ["topic", "intent", "sentiment"]


def label_coverage_daily(raw: DataFrame, topics: DataFrame, now: dt.datetime) -> DataFrame:
    """Per day: questions, those whose time has a stored label row, their share, and the age in seconds of the oldest one without.

    Repeated log rows are one question; masked questions are none.  The age is NULL when all are labelled, and
    negative for a question dated after ``now``."""
    questions = candidate_rows(raw).select(*LOG_KEY).distinct().groupBy("timestamp").agg(F.count("*").alias("n"))
    known = topics.groupBy("timestamp").agg(F.lit(True).alias("known"))
    open_ = F.col("known").isNull()
    days = questions.join(known, "timestamp", "left").groupBy(utc_day("timestamp").alias("day")).agg(
        F.sum("n").alias("questions"),
        F.sum(F.when(open_, 0).otherwise(F.col("n"))).alias("labelled"),
        F.min(F.when(open_, F.col("timestamp"))).alias("oldest"),
    )
    age = whole_seconds("oldest", F.lit(now)).alias("oldest_unlabelled_sec")
    return days.select("day", "questions", "labelled", pct("labelled", "questions").alias("labelled_pct"), age)


def _by_label(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """One row per key, label name and value; NULL values are kept."""
    each = F.array(*(F.struct(F.lit(name).alias("label"), F.col(name).alias(value)) for name in LABELS))
    return rows.select(*keys, F.inline(each)).distinct()


def label_model_comparison(topics: DataFrame, replies: DataFrame) -> DataFrame:
    """How often each stored label meets each label that a model's ``replies`` give to the same questions, matched by time.

    ``share_pct`` is the part of the stored value's questions that got the new value.  A question with several
    stored or new labels counts for each pair, but once however often its rows repeat."""
    stored = _by_label(topics, ["timestamp"], "stored_value")
    new = _by_label(parse_labels(replies, keep=["model"]), ["timestamp", "model"], "new_value")
    pairs = stored.join(new, ["timestamp", "label"]).groupBy("model", "label", "stored_value", "new_value").agg(F.count("*").alias("questions"))
    whole = F.sum("questions").over(Window.partitionBy("model", "label", "stored_value"))
    return pairs.withColumn("share_pct", pct("questions", whole))


# -- DuckDB reference SQL over the raw tables (see assistlog.functions.sql_text) ----------------

LABEL_COVERAGE_DAILY_SQL = f"""{CANDIDATE_ROWS_SQL},
asked AS (SELECT DISTINCT log_name, timestamp, insert_id FROM candidates),
marked AS (SELECT timestamp, timestamp IN (SELECT timestamp FROM content_topics) AS known FROM asked)
SELECT {_sql.day('timestamp')} AS day, count(*) AS questions, count_if(known) AS labelled, {_sql.pct('count_if(known)', 'count(*)')} AS labelled_pct,
       CAST(floor((epoch_us({_sql.NOW}) - epoch_us(min(timestamp) FILTER (WHERE NOT known))) / 1000000) AS BIGINT) AS oldest_unlabelled_sec
FROM marked GROUP BY ALL"""

_PAIRS = " UNION ".join(f"SELECT n.timestamp, model, '{c}' AS label, s.{c} AS stored_value, {_sql.scalar('doc', '$.' + c)} AS new_value FROM n JOIN content_topics s USING (timestamp)" for c in LABELS)

LABEL_MODEL_COMPARISON_SQL = f"""WITH n AS (SELECT timestamp, model, {_sql.valid(STRIPPED_REPLY_SQL)} AS doc FROM model_replies),
pairs AS ({_PAIRS}),
c AS (SELECT model, label, stored_value, new_value, count(*) AS questions FROM pairs GROUP BY ALL)
SELECT *, {_sql.pct('questions', 'sum(questions) OVER (PARTITION BY model, label, stored_value)')} AS share_pct FROM c"""
