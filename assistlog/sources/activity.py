"""The archive's activity rows with their payloads parsed, kept beside the archive.

Reports over months of logs spend most of their time on parsing the same JSON again.  This table
holds each payload as a VARIANT, along with the fields that every report uses.  It follows the archive
day by day: a day whose files have changed is built anew, whatever changed it, be it an archive run, a repair or an erasure.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assistlog.operators.events import activity_rows
from assistlog.schema import PARTITION_COLUMN
from assistlog.sources.archive import ArchiveStore, among
from assistlog.sources.store import NO_VALUE, TableStore


def typed_rows(archive: DataFrame) -> DataFrame:
    return activity_rows(archive).drop("json_payload")


def files_by_day(archive: ArchiveStore) -> dict[str, str]:
    """A digest of the names of each archived day's files."""
    names = defaultdict(list)
    for path in archive.read().inputFiles():
        names[re.search(f"{PARTITION_COLUMN}=([^/]+)", path)[1]].append(path)
    return {day: hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest() for day, paths in names.items()}


class ActivityTable(TableStore):
    def __init__(self, spark: SparkSession, path: str, **options):
        super().__init__(spark, path, partition_by=PARTITION_COLUMN, cluster_by=("timestamp",), **options)

    @classmethod
    def beside(cls, archive: ArchiveStore) -> "ActivityTable":
        return cls(archive.spark, f"{archive.path}_activity")

    def follow(self, archive: ArchiveStore) -> list[str]:
        """Brings the table up to the archive as it stands; returns the days that were built anew."""
        self.create(typed_rows(archive.read()).schema)
        token = self.lock()
        try:
            found, built = files_by_day(archive), self.snapshot().get("built", {})
            changed = sorted(day for day in {*found, *built} if found.get(day) != built.get(day))
            if changed:
                days = [None if day == NO_VALUE else dt.date.fromisoformat(day) for day in changed]
                self.replace(typed_rows(archive.read().where(among(F.col(PARTITION_COLUMN), days))), days, token, built=found)
            return changed
        finally:
            self.unlock(token)
