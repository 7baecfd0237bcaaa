"""Parameters of the saved reports."""

from __future__ import annotations

import dataclasses
import datetime as dt

UTC = dt.timezone.utc


@dataclasses.dataclass(frozen=True)
class ReportParams:
    """The reporting clock and the settings of the saved dashboard.

    ``now`` is the instant the reports are computed for; the windows, the archive
    watermark cap and the date controls are measured from it.
    """

    now: dt.datetime = dt.datetime(2026, 12, 1, tzinfo=UTC)
    window_days: int = 90
    recent_days: int = 14
    lookback_hours: float = 3
    control_days: int = 28
    drilldown_user: str = "svc-report-runner@acme-corp.example"
    search_needle: str = "VPN"
    failure_threshold: float = 0.05
    latency_threshold_sec: float = 30.0
    top_users: int = 20
    top_sources: int = 15
    kpi_top_users: int = 50
    recent_label_days: int = 10
    max_question_chars: int = 2000


DEFAULT_PARAMS = ReportParams()
