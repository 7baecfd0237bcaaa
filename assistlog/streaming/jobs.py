"""Streaming archive and labelling.

Both jobs read raw log files as a stream with a declared schema and do their work in
``foreachBatch``: the checkpoint records which files each batch consumed, and the batch
body is idempotent (it inserts only keys the target lacks), so a restart that replays a
batch adds nothing twice.  No streaming state is kept: the target tables are the state,
which is why late rows of any age are still archived.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assistlog.operators.classify import TextModel
from assistlog.plans.labels import LabelStore, label_questions
from assistlog.plans.params import DEFAULT_PARAMS, ReportParams
from assistlog.schema import LOG_SCHEMA
from assistlog.sources.archive import ArchiveStore, archive_rows, new_rows
from assistlog.sources.files import FileStore
from assistlog.sources.logs import keep_last_of_repeated_keys, parquet_schema, with_declared_types
from assistlog.sources.store import conform


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder or glob as given; a single file
    becomes a glob that matches only that file."""
    if FileStore(spark, path).is_file(path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet log files under ``path`` as a stream, with the declared envelope schema
    (plus any further column of the existing files)."""
    keep_last_of_repeated_keys(spark)
    found = parquet_schema(spark, path)
    reader = spark.readStream.schema(with_declared_types(LOG_SCHEMA, found))
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def _start(stream: DataFrame, body, checkpoint: str, trigger: dict | None, name: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(body).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def archive_batch(spark: SparkSession, archive_path: str, batch: DataFrame) -> None:
    """Archive one batch: allow-list, one row per key, insert keys the archive lacks.

    Only the archive's days that occur in the batch are read, so rows of any lateness are
    inserted and one very late row costs one more day."""
    store = ArchiveStore(spark, archive_path)
    store.init(batch)
    rows = archive_rows(batch).persist()
    token = store.lock()
    try:
        store.widen(batch.schema)
        fresh = new_rows(rows, store.on_days_of(rows))
        store.append(conform(fresh, store.schema()), token)
    finally:
        store.unlock(token)
        rows.unpersist()


def stream_archive(
    spark: SparkSession,
    log_stream: DataFrame,
    archive_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Keeps the archive current from a stream of raw log rows.  ``trigger`` defaults to
    ``availableNow`` (consume what exists, then stop); pass ``{"processingTime": "1 hour"}``
    for a standing hourly job."""
    return _start(
        log_stream, lambda batch, _id: archive_batch(spark, archive_path, batch), checkpoint, trigger, name
    )


def classify_batch(
    spark: SparkSession, topics_path: str, model: TextModel, params: ReportParams, batch: DataFrame
) -> None:
    """Label one batch's questions against the label table as it stands and append."""
    store = LabelStore(spark, topics_path)
    store.init()
    token = store.lock()
    try:
        labels = label_questions(batch, store.read(), model, params)
        fresh = store.read().select("timestamp").where(F.col("timestamp").isNotNull()).distinct()
        store.append(labels.join(fresh, "timestamp", "left_anti"), token)
    finally:
        store.unlock(token)


def stream_classify(
    spark: SparkSession,
    log_stream: DataFrame,
    topics_path: str,
    model: TextModel,
    checkpoint: str,
    params: ReportParams = DEFAULT_PARAMS,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Labels new questions as activity logs arrive; the label table ends as batch runs
    would leave it.  A replayed batch finds its questions labelled and calls no model."""
    return _start(
        log_stream,
        lambda batch, _id: classify_batch(spark, topics_path, model, params, batch),
        checkpoint,
        trigger,
        name,
    )


def run_to_end(query: StreamingQuery, timeout_sec: float | None = None) -> None:
    """Waits for an ``availableNow`` query to finish and re-raises its error, if any."""
    query.awaitTermination(timeout_sec)
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


__all__ = [
    "archive_batch",
    "classify_batch",
    "read_log_stream",
    "run_to_end",
    "stream_archive",
    "stream_classify",
]

