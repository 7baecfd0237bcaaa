"""Session settings and the shared working folder of a job."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for.  AQE coalesces the many small shuffle partitions of
# daily aggregates and splits skewed ones (a hot day, user or trace).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = "local[*]", app_name: str = "assistlog", **conf: str) -> SparkSession:
    """A session with the recommended settings; ``conf`` entries override them.  With
    ``master=None`` the master is left to the launcher (``spark-submit`` on a cluster)."""
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs keep their working tables there, so an executor lost mid-run never takes
    intermediate results with it.  The folder must be set by the caller.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_dir(spark).rstrip('/')}/assistlog-{name}-{uuid.uuid4().hex[:12]}"
