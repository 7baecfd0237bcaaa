"""Changes to an archive that is already stored: repair from the raw logs, and erasure of one person.

Both first find the days that they have to change, from narrow columns, and then rewrite only those
days.  The table's snapshot switches to the new files at once, so a run that is killed loses no row.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assistlog.functions.calendar import utc_date
from assistlog.functions.json import json_scalar, with_json
from assistlog.schema import ACTIVITY_SUFFIX, COPY_ORDER, ELIDED, LOG_KEY, PARTITION_COLUMN, TRACE_REQUEST_SUFFIX, TRACE_RESPONSE_SUFFIX
from assistlog.sources.archive import ArchiveStore, allow_list, among, with_copy_order


class Change(NamedTuple):
    """Rows that a run added to the archive and removed from it."""

    added: int
    removed: int


def _ranked(archive: DataFrame, found: DataFrame, order: Column) -> DataFrame:
    """Stored and found rows with ``copy``, 1 for the one of each key that the archive keeps: a stored row if
    there is one, else a found one, and the first by ``order``.  ``was`` is the day under which a row is stored."""
    stored = archive.withColumnRenamed(PARTITION_COLUMN, "was").withColumn("stored", F.lit(True))
    rows = stored.unionByName(found.withColumn("stored", F.lit(False)), allowMissingColumns=True)
    return rows.withColumn("copy", F.row_number().over(Window.partitionBy(*LOG_KEY).orderBy(F.desc("stored"), order)))


def repair_archive(store: ArchiveStore, logs: DataFrame) -> Change:
    """Adds every allow-listed row of ``logs`` whose key the archive lacks, however old it is, and removes repeats.

    A stored row is never exchanged for a raw one.  Rows stored under a wrong day move to the UTC date of
    their time.  A second repair finds nothing to do and writes nothing."""
    store.init(logs)
    token = store.lock()
    try:
        store.widen(logs.schema)
        key = [*LOG_KEY, "receive_timestamp"]
        ranked = _ranked(store.read().select(*key, PARTITION_COLUMN), allow_list(logs).select(*key), F.asc_nulls_last("receive_timestamp"))
        day, kept = utc_date("timestamp"), F.col("copy") == 1
        added, removed = kept & ~F.col("stored"), ~kept & F.col("stored")
        moved = kept & F.col("stored") & ~F.col("was").eqNullSafe(day)
        # A change touches the key's own day and, for stored rows, the day under which they are found.
        touched = F.when(F.col("stored"), F.array(day, F.col("was"))).otherwise(F.array(day))
        changed = ranked.where(added | removed | moved).select(added.alias("added"), removed.alias("removed"), touched.alias("touched"))
        changed = changed.groupBy("touched").agg(F.count_if("added").alias("added"), F.count_if("removed").alias("removed")).collect()
        days = list({d for r in changed for d in r.touched})
        if days:
            found = with_copy_order(allow_list(logs.where(among(day, days))))
            rows = _ranked(with_copy_order(store.read().where(among(F.col(PARTITION_COLUMN), days))), found, F.col(COPY_ORDER))
            store.replace(rows.where("copy = 1").withColumn(PARTITION_COLUMN, day), days, token)
        return Change(sum(r.added for r in changed), sum(r.removed for r in changed))
    finally:
        store.unlock(token)


def _plain(name: Column) -> Column:
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


def erase_user(store: ArchiveStore, user_id: str) -> Change:
    """Removes a person's activity and the agent spans of the same traces from the archive; all other rows stay as they are.

    Names are compared without case and outer white space.  Masked rows belong to nobody.  The rows are out of
    every later read at once; ``store.replaced()`` names the files that still hold them, for removal by the store's
    own clean-up.  Raw logs that still hold the person would bring the rows back with the next repair."""
    if user_id.strip().lower() in ("", ELIDED):
        raise ValueError("a masked or empty name stands for nobody")
    log = F.col("log_name")
    is_activity, is_span = log.endswith(ACTIVITY_SUFFIX), log.endswith(TRACE_REQUEST_SUFFIX) | log.endswith(TRACE_RESPONSE_SUFFIX)
    own = F.coalesce(_plain(json_scalar(F.col("payload"), "$.userIamPrincipal")) == _plain(F.lit(user_id)), F.lit(False))
    token = store.lock()
    try:
        archive = store.read()
        mine = with_json(archive.where(is_activity), "json_payload").where(own).select("trace", PARTITION_COLUMN).checkpoint(eager=True)
        traces = mine.select("trace").where(F.col("trace").isNotNull()).distinct()
        spans = archive.where(is_span).join(traces, "trace", "left_semi").select("trace", PARTITION_COLUMN)
        changed = mine.unionByName(spans).groupBy(PARTITION_COLUMN).count().collect()
        days = [r[PARTITION_COLUMN] for r in changed]
        if days:
            rows = archive.where(among(F.col(PARTITION_COLUMN), days))
            others = [
                with_json(rows.where(is_activity), "json_payload").where(~own).drop("payload"),
                rows.where(is_span).join(traces, "trace", "left_anti").select(*rows.columns),
                rows.where(~F.coalesce(is_activity | is_span, F.lit(False))),
            ]
            store.replace(reduce(DataFrame.unionByName, others), days, token)
        return Change(0, sum(r["count"] for r in changed))
    finally:
        store.unlock(token)
