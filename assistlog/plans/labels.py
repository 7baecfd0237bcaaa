"""The labelling run: new user questions in, topic, intent and sentiment rows appended to
the label table.

Order matters for cost: known questions are dropped before any model call, the model's
output is checkpointed once (so no later action repeats a paid call), parsing happens in
the JVM, and the rows are checked against a fresh read of the label table just before the
append.  Label rows hold no question text.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assistlog.operators.classify import (
    LABEL_COLUMNS,
    TextModel,
    build_prompts,
    generate_text,
    label_candidates,
    parse_labels,
)
from assistlog.functions.calendar import utc_day
from assistlog.operators.events import activity_rows, query_events
from assistlog.operators.label_audit import LABELS
from assistlog.plans.params import DEFAULT_PARAMS, ReportParams
from assistlog.schema import TOPICS_SCHEMA
from assistlog.sources.store import TableStore
from assistlog.sources.upkeep import Change


class LabelStore(TableStore):
    """The label table: ``timestamp, day, topic, intent, sentiment``, append-only."""

    def __init__(self, spark: SparkSession, path: str, **options):
        super().__init__(spark, path, **options)

    def init(self) -> None:
        self.create(TOPICS_SCHEMA)


def label_questions(
    raw_logs: DataFrame,
    topics: DataFrame,
    model: TextModel,
    params: ReportParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Label rows for questions of ``raw_logs`` that ``topics`` lacks, without writing.

    The model output is checkpointed before parsing; a NULL reply is a failed call and gives
    no row, so the next run retries it.  An unparseable reply gives a row of NULL labels."""
    prompts = build_prompts(label_candidates(raw_logs, topics), params.max_question_chars)
    replies = generate_text(prompts, model).select("timestamp", "day", "reply").checkpoint(eager=True)
    return parse_labels(replies.where(F.col("reply").isNotNull())).select(*LABEL_COLUMNS)


def classify_merge(
    spark: SparkSession,
    raw_logs: DataFrame,
    topics_path: str,
    model: TextModel,
    params: ReportParams = DEFAULT_PARAMS,
) -> DataFrame:
    """One labelling run into the label table at ``topics_path`` (created when missing);
    returns the appended rows.  A rerun makes no model call and appends nothing."""
    store = LabelStore(spark, topics_path)
    store.init()
    token = store.lock()
    try:
        labels = label_questions(raw_logs, store.read(), model, params)
        fresh = store.read().select("timestamp").where(F.col("timestamp").isNotNull()).distinct()
        inserted = labels.join(fresh, "timestamp", "left_anti").checkpoint(eager=True)
        store.append(inserted, token)
        return inserted
    finally:
        store.unlock(token)


def repair_labels(
    store: LabelStore,
    logs: Sequence[DataFrame],
    recorded: DataFrame,
    model: TextModel | None = None,
    params: ReportParams = DEFAULT_PARAMS,
) -> Change:
    """Removes repeated label rows and those that describe no question in ``logs``, and retries questions that got no label.

    Rows older than all logs stay, since their questions may have been deleted.  A question without any label takes those of its
    ``recorded`` model replies; if they hold none, ``model`` is asked, where one is given and the logs still have the text.
    What is left open keeps one row of NULL labels.  The table switches to the repaired rows at once, and only if they differ."""
    labelled = reduce(lambda a, b: a | b, (F.col(c).isNotNull() for c in LABELS))
    rows_of = lambda frame: frame.select("timestamp", *LABELS).where(labelled).distinct()
    union = lambda frames: reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    token = store.lock()
    try:
        stored = store.read().select(*LABEL_COLUMNS)
        first = union([log.select("timestamp") for log in logs]).agg(F.unix_micros(F.min("timestamp")).alias("first")).first()["first"]
        asked = union([query_events(activity_rows(log)).select("timestamp") for log in logs]).distinct().withColumn("asked", F.lit(True))
        is_old = F.lit(True) if first is None else F.col("timestamp") < F.timestamp_micros(F.lit(first))
        triples = stored.where("timestamp is not null").select("timestamp", *LABELS).distinct()
        kept = triples.join(asked, "timestamp", "left").where(F.col("asked") | is_old).drop("asked").checkpoint(eager=True)

        unlabelled = kept.groupBy("timestamp").agg(F.bool_or(labelled).alias("done")).where("not done").select("timestamp").checkpoint(eager=True)
        found = rows_of(parse_labels(recorded.join(unlabelled, "timestamp", "left_semi"))).checkpoint(eager=True)
        if model is not None:
            silent = unlabelled.join(found, "timestamp", "left_anti")
            retried = union([log.join(silent, "timestamp", "left_semi") for log in logs])
            found = found.unionByName(rows_of(label_questions(retried, found, model, params))).checkpoint(eager=True)
        still_open = unlabelled.join(found, "timestamp", "left_anti")
        repaired = union([kept.where(labelled), found, still_open]).withColumn("day", utc_day("timestamp")).select(*LABEL_COLUMNS).checkpoint(eager=True)

        change = Change(repaired.exceptAll(stored).count(), stored.exceptAll(repaired).count())
        if change != Change(0, 0):
            store.replace(repaired, [], token)
        return change
    finally:
        store.unlock(token)
