"""Analyses over the archive's history and across several dashboard views."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assistlog.functions.calendar import utc_date
from assistlog.functions.numeric import pct
from assistlog.operators.events import query_events, query_scalar, question_text, source_count, turn_events
from assistlog.schema import ELIDED, FAILURE_SEVERITIES, NEGATIVE

BASELINE_DAYS = 7


def user_retention_cohorts(activity: DataFrame) -> DataFrame:
    """Of the users whose first query fell in one week, how many ask in each later week.

    Weeks start on Monday, UTC.  Rows without a user, or with a masked one, are left out."""
    named = query_events(activity).where(F.col("user_id").isNotNull() & (F.col("user_id") != ELIDED))
    weeks = named.select("user_id", F.trunc(utc_date("timestamp"), "week").alias("week")).distinct()
    cohorts = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    active = weeks.join(cohorts, "user_id").groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active_users"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_users"))
    return active.join(sizes, "cohort_week").select(
        "cohort_week", "week", "cohort_users", "active_users", pct("active_users", "cohort_users").alias("retained_pct")
    )


def question_history(activity: DataFrame) -> DataFrame:
    """Who asked what: one row per search or assistant turn, with its month.  Masked questions stay."""
    text = F.coalesce(query_scalar(F.col("payload")), question_text(F.col("payload")))
    month = F.trunc(utc_date("timestamp"), "month").alias("month")
    return query_events(activity).select(
        month, "timestamp", "user_id", "engine_id", "method", text.alias("question_text"), "trace"
    )


def topic_answer_quality(activity: DataFrame, topics: DataFrame) -> DataFrame:
    """Per app and topic: assistant turns, users, failed turns, turns without sources and negative questions.

    A label belongs to the turns with its timestamp; repeated labels count once."""
    negative = F.max(F.coalesce(F.col("sentiment") == NEGATIVE, F.lit(False))).alias("negative")
    labels = topics.groupBy("timestamp", "topic").agg(negative)
    turns = turn_events(activity).select(
        "timestamp",
        "engine_id",
        "user_id",
        F.col("severity").isin(FAILURE_SEVERITIES).alias("failed"),
        (source_count(F.col("payload")) == 0).alias("ungrounded"),
    )
    return turns.join(labels, "timestamp").groupBy("engine_id", "topic").agg(
        F.count(F.lit(1)).alias("turns"),
        F.count_distinct("user_id").alias("users"),
        *(F.count_if(F.col(c)).alias(c) for c in ("failed", "ungrounded", "negative")),
    )


def with_baseline(metrics: DataFrame, days: int = BASELINE_DAYS) -> DataFrame:
    """``day, metric, value`` rows with the mean of the metric over the ``days`` days before each."""
    seconds = F.unix_seconds("day")
    before = Window.partitionBy("metric").orderBy(seconds).rangeBetween(-days * 86_400, -1)
    return metrics.select("day", "metric", "value", F.avg("value").over(before).alias("baseline"))


def daily_metrics(views: dict[str, tuple[DataFrame, F.Column]]) -> DataFrame:
    """One row per day and metric that has a value; each metric is an aggregate over the rows of a view."""
    rows = [
        view.groupBy("day").agg(value.cast("double").alias("value")).select("day", F.lit(name).alias("metric"), "value")
        for name, (view, value) in views.items()
    ]
    return reduce(DataFrame.unionByName, rows).where(F.col("value").isNotNull() & F.col("day").isNotNull())
