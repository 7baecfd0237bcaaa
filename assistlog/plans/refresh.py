"""The hourly refresh: archive new raw logs, then recompute every view and scorecard."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assistlog.plans.dashboard import LABEL_VIEW_NAMES, SCORECARD_NAMES, VIEW_NAMES, Dashboard
from assistlog.plans.params import DEFAULT_PARAMS, ReportParams
from assistlog.sources.archive import ArchiveStore


def refresh_dashboard(
    spark: SparkSession,
    raw_logs: DataFrame,
    archive_path: str,
    topics: DataFrame,
    output_dir: str,
    params: ReportParams = DEFAULT_PARAMS,
    concurrency: int = 8,
) -> DataFrame:
    """Merges ``raw_logs`` into the archive, then writes every view and scorecard of the
    reporting window as a Parquet table under ``output_dir`` (replacing the previous
    refresh).  Returns one row per table with the rows archived by this run and the rows
    of each output.

    Activity comes from the archive's table of parsed payloads, and the other typed tables are
    checkpointed once in the cluster's shared folder, so no view parses a payload and a lost executor takes nothing with it."""
    store = ArchiveStore(spark, archive_path)
    inserted = store.merge(raw_logs, params.now, params.lookback_hours)
    dashboard = Dashboard.from_store(store, topics, params)
    dashboard.checks = dashboard.checks.checkpoint()
    dashboard.turns = dashboard.turns.checkpoint()
    names = VIEW_NAMES + LABEL_VIEW_NAMES + SCORECARD_NAMES

    def write(name: str):
        view = dashboard.view(name)
        view.write.mode("overwrite").parquet(f"{output_dir.rstrip('/')}/{name}")
        return view.schema

    # The small views are written as concurrent jobs, so the cluster is not idle between them.
    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        schemas = dict(zip(names, pool.map(write, names)))
    counts = [inserted.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("archive_inserted").alias("table_name"), "row_count")]
    for name in names:
        written = spark.read.schema(schemas[name]).parquet(f"{output_dir.rstrip('/')}/{name}")
        counts.append(written.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    return reduce(DataFrame.unionByName, counts)
