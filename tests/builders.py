"""Hand-built raw log rows for golden cases.  All values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from assistlog.schema import LOG_SCHEMA

UTC = dt.timezone.utc
BASE = "projects/p/logs/"
ACTIVITY = BASE + "assist%2Fgemini_enterprise_user_activity"
REQUEST = BASE + "agents%2Fgen_ai.user.message"
RESPONSE = BASE + "agents%2Fgen_ai.choice"
GUARD = BASE + "guard%2Fsanitize_operations"
API_ERRORS = BASE + "assist%2Fapi_errors"
OTHER = BASE + "run%2Frequests"


def ts(day: int, hour: int = 12, minute: int = 0, second: int = 0, micro: int = 0) -> dt.datetime:
    return dt.datetime(2026, 11, day, hour, minute, second, micro, tzinfo=UTC)


def row(
    log_name: str,
    timestamp: dt.datetime,
    insert_id: str | None = "i1",
    payload: dict | str | None = None,
    labels: dict | None = None,
    resource_labels: dict | None = None,
    severity: str = "INFO",
    trace: str | None = None,
    received: dt.datetime | None = None,
) -> tuple:
    text = payload if isinstance(payload, str) or payload is None else json.dumps(payload, ensure_ascii=False)
    return (
        timestamp,
        received or timestamp + dt.timedelta(seconds=1),
        log_name,
        insert_id,
        severity,
        trace,
        None,
        None if labels is None else json.dumps(labels),
        ("r", None if resource_labels is None else json.dumps(resource_labels)),
        text,
        None,
    )


def frame(spark, rows):
    return spark.createDataFrame(rows, LOG_SCHEMA)


def activity(method: str, user: str | None = "u@example.com", engine: str | None = "app1", **fields) -> dict:
    meta = {"methodName": method}
    if engine is not None and method != "WriteUserEvent":
        meta["name"] = f"projects/1/locations/global/collections/c/engines/{engine}/servingConfigs/s"
    payload = {"logMetadata": meta}
    if user is not None:
        payload["userIamPrincipal"] = user
    payload.update(fields)
    return payload


def guard(operation="SANITIZE_USER_PROMPT", match="NO_MATCH_FOUND", verdict="ALLOW", threats=()) -> dict:
    def m(name):
        return {"matchState": "MATCH_FOUND" if name in threats else "NO_MATCH_FOUND"}

    return {
        "operationType": operation,
        "sanitizationResult": {
            "filterMatchState": match,
            "sanitizationVerdict": f"MODEL_ARMOR_SANITIZATION_VERDICT_{verdict}",
            "filterResults": {
                "rai": {"raiFilterResult": {"raiFilterTypeResults": {
                    t: m(t) for t in ["dangerous", "harassment", "hate_speech", "sexually_explicit"]
                }}},
                "csam": {"csamFilterFilterResult": m("csam")},
                "pi_and_jailbreak": {"piAndJailbreakFilterResult": m("prompt_injection")},
            },
        },
    }


def client(name: str | None) -> dict | None:
    return None if name is None else {"modelarmor.googleapis.com/client_name": name}
