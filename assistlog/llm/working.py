"""Working tables of a job, kept under the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assistlog.session import scratch_dir

BROADCAST_ROWS = 1_000_000
BATCH_BYTES = 4 << 20
BATCH_ROWS = 1_000


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back, so that a lost executor never repeats its lineage."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession) -> None:
    """Keeps what a task exchanges with Python at a time to some megabytes, however long the texts are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def small(rows: DataFrame) -> DataFrame:
    """``rows`` marked for broadcast while they are few: at most ``BROADCAST_ROWS`` rows of ids and numbers,
    some tens of megabytes.  Beyond that they are left to a shuffle join."""
    return F.broadcast(rows) if rows.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else rows


def only_ids(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` occurs in ``ids``; few ids filter long texts where they are read."""
    return rows.join(small(ids), column, "left_semi")
