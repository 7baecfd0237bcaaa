"""Building blocks of the DuckDB reference SQL that tests compare the jobs against.

The reference queries are written independently of the DataFrame code, over the raw
tables registered as views under their names (``assistant_logs``, ``log_archive``,
``content_topics``, ``model_replies``).  These helpers spell the shared rules once: scalar
JSON reads, the UTC day, the exact rounding and the log families.
"""

from __future__ import annotations


def scalar(doc: str, path: str) -> str:
    """Text of a JSON scalar at ``path`` of document ``doc``; NULL for objects and arrays."""
    return (
        f"(CASE WHEN json_type({doc}, '{path}') NOT IN ('OBJECT', 'ARRAY') "
        f"THEN json_extract_string({doc}, '{path}') END)"
    )


def string(doc: str, path: str) -> str:
    """The value at ``path`` only when it is a JSON string."""
    return f"(CASE WHEN json_type({doc}, '{path}') = 'VARCHAR' THEN json_extract_string({doc}, '{path}') END)"


def valid(doc: str) -> str:
    return f"(CASE WHEN json_valid({doc}) THEN {doc} END)"


def day(ts: str) -> str:
    """Midnight UTC of ``ts`` as a timestamp with time zone."""
    return f"to_timestamp(((epoch_us({ts}) // 86400000000) * 86400)::DOUBLE)"


def round_ratio(n: str, d: str, scale: int = 1) -> str:
    """``round(scale * n / d, 2)`` half away from zero, NULL when ``d`` is 0."""
    num = f"(({n}) * {scale})"
    return (
        f"(CASE WHEN ({d}) <> 0 THEN (sign({num}) * ((200 * abs({num}) + ({d})) // (2 * ({d}))))::DOUBLE / 100 END)"
    )


def pct(a: str, b: str) -> str:
    return round_ratio(a, b, 100)


def segment(path_expr: str, marker: str) -> str:
    return f"nullif(regexp_extract({path_expr}, '/{marker}/([^/]*)', 1), '')"


CLIENT = "'$.\"modelarmor.googleapis.com/client_name\"'"
NOW = "TIMESTAMPTZ '2026-12-01 00:00:00+00'"
WINDOW_START = "TIMESTAMPTZ '2026-09-02 00:00:00+00'"

# Raw rows with their JSON columns checked once.
RAW = f"""raw AS (
  SELECT *, {valid('json_payload')} AS j, {valid('labels')} AS lj, {valid('resource.labels')} AS rj
  FROM assistant_logs
)"""

ALLOWED = f"""(suffix(log_name, 'gemini_enterprise_user_activity') OR suffix(log_name, 'gen_ai.user.message')
    OR suffix(log_name, 'gen_ai.choice') OR suffix(log_name, 'api_errors')
    OR (suffix(log_name, 'sanitize_operations') AND coalesce(starts_with({scalar('lj', CLIENT.strip("'"))}, 'GEMINI_ENTERPRISE'), false)))"""

# The archive a first run stores, restricted to the 90-day reporting window.
ARCHIVED = f"""{RAW},
archived AS (
  SELECT * FROM raw
  WHERE {ALLOWED} AND timestamp >= {WINDOW_START}
  QUALIFY row_number() OVER (PARTITION BY log_name, timestamp, insert_id ORDER BY receive_timestamp, json_payload NULLS LAST, labels NULLS LAST, severity NULLS LAST, trace NULLS LAST, span_id NULLS LAST, text_payload NULLS LAST) = 1
)"""


def activity(source: str) -> str:
    """Typed activity rows of ``source``."""
    return f"""activity AS (
  SELECT timestamp, {day('timestamp')} AS day, severity, trace, log_name, insert_id, receive_timestamp, json_payload, j,
         {scalar('j', '$.userIamPrincipal')} AS user_id,
         {scalar('j', '$.logMetadata.methodName')} AS method,
         coalesce({segment(scalar('j', '$.logMetadata.name'), 'engines')},
                  {segment(scalar('j', '$.request.userEvent.engine'), 'engines')}) AS engine_id
  FROM {source}
  WHERE suffix(log_name, 'gemini_enterprise_user_activity')
)"""


def threat(name: str, path: str) -> str:
    return f"coalesce({scalar('j', path)} = 'MATCH_FOUND', false) AS {name}"


_RAI = "$.sanitizationResult.filterResults.rai.raiFilterResult.raiFilterTypeResults"


def guardrail(source: str) -> str:
    """Typed guardrail checks of ``source``."""
    return f"""checks AS (
  SELECT timestamp, {day('timestamp')} AS day,
         {scalar('j', '$.operationType')} AS operation,
         {scalar('lj', CLIENT.strip("'"))} AS client_name,
         {scalar('rj', '$.template_id')} AS template_id,
         coalesce({scalar('j', '$.sanitizationResult.filterMatchState')} = 'MATCH_FOUND', false) AS matched,
         coalesce({scalar('j', '$.sanitizationResult.sanitizationVerdict')} = 'MODEL_ARMOR_SANITIZATION_VERDICT_BLOCK', false) AS blocked_verdict,
         {threat('dangerous', _RAI + '.dangerous.matchState')},
         {threat('harassment', _RAI + '.harassment.matchState')},
         {threat('hate_speech', _RAI + '.hate_speech.matchState')},
         {threat('sexually_explicit', _RAI + '.sexually_explicit.matchState')},
         {threat('csam', '$.sanitizationResult.filterResults.csam.csamFilterFilterResult.matchState')},
         {threat('prompt_injection', '$.sanitizationResult.filterResults.pi_and_jailbreak.piAndJailbreakFilterResult.matchState')}
  FROM {source}
  WHERE suffix(log_name, 'sanitize_operations')
)"""


# The archive a first run stores, without a window: allow-listed, one row per key, dated.
ARCHIVE_ALL = f"""{RAW},
archive_all AS (
  SELECT * EXCLUDE (j, lj, rj), CAST(timezone('UTC', timestamp) AS DATE) AS log_date FROM raw
  WHERE {ALLOWED}
  QUALIFY row_number() OVER (PARTITION BY log_name, timestamp, insert_id ORDER BY receive_timestamp, json_payload NULLS LAST, labels NULLS LAST, severity NULLS LAST, trace NULLS LAST, span_id NULLS LAST, text_payload NULLS LAST) = 1
)"""

STRIP = r"regexp_replace({}, '^\s+|\s+$', '', 'g')"
HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)"


def host(uri: str) -> str:
    return f"nullif(regexp_extract({STRIP.format(uri)}, '{HOST_PATTERN}', 1), '')"


def latency_ms(req: str, resp: str) -> str:
    return f"((epoch_us({resp}) - epoch_us({req})) // 1000)"


# Archived activity of the reporting window, and the end-user checks of it.
ARCHIVED_ACTIVITY = f"WITH {ARCHIVED},\n{activity('archived')}"
ARCHIVED_CHECKS = (
    f"WITH {ARCHIVED},\n{guardrail('archived')},\n"
    "end_user AS (SELECT * FROM checks WHERE starts_with(client_name, 'GEMINI_ENTERPRISE'))"
)
RAW_ACTIVITY = f"WITH {RAW},\n{activity('raw')}"
RAW_CHECKS = f"WITH {RAW},\n{guardrail('raw')}"
