"""Sources and sinks: raw log scans, label tables and the deduplicated log archive."""

from assistlog.sources.archive import (
    ArchiveStore,
    allow_list,
    archive_watermark,
    dedup_logs,
    log_source,
    log_source_all,
    lookback_rows,
    new_rows,
    with_log_date,
)
from assistlog.sources.logs import LogTables, read_logs

__all__ = [
    "ArchiveStore",
    "LogTables",
    "allow_list",
    "archive_watermark",
    "dedup_logs",
    "log_source",
    "log_source_all",
    "lookback_rows",
    "new_rows",
    "read_logs",
    "with_log_date",
]
