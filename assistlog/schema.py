"""Schemas of the log envelope and the label tables, and the vocabulary the jobs rely on."""

from __future__ import annotations

from pyspark.sql import types as T

# The log envelope as the log service delivers it.  JSON columns stay strings at rest.
RESOURCE_TYPE = T.StructType(
    [T.StructField("type", T.StringType()), T.StructField("labels", T.StringType())]
)
LOG_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("receive_timestamp", T.TimestampType()),
        T.StructField("log_name", T.StringType()),
        T.StructField("insert_id", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("trace", T.StringType()),
        T.StructField("span_id", T.StringType()),
        T.StructField("labels", T.StringType()),
        T.StructField("resource", RESOURCE_TYPE),
        T.StructField("json_payload", T.StringType()),
        T.StructField("text_payload", T.StringType()),
    ]
)
LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]

# The archive adds the UTC date of ``timestamp`` as its partition column.
PARTITION_COLUMN = "log_date"
ARCHIVE_SCHEMA = T.StructType(LOG_SCHEMA.fields + [T.StructField(PARTITION_COLUMN, T.DateType())])

# A log entry is identified by these three columns; ``insert_id`` alone repeats.
LOG_KEY = ["log_name", "timestamp", "insert_id"]

TOPICS_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("day", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("intent", T.StringType()),
        T.StructField("sentiment", T.StringType()),
    ]
)
REPLIES_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("model", T.StringType()),
        T.StructField("reply", T.StringType()),
    ]
)

# Log family suffixes of ``log_name``; tests are literal and case-sensitive.
ACTIVITY_SUFFIX = "gemini_enterprise_user_activity"
TRACE_REQUEST_SUFFIX = "gen_ai.user.message"
TRACE_RESPONSE_SUFFIX = "gen_ai.choice"
API_ERRORS_SUFFIX = "api_errors"
GUARDRAIL_SUFFIX = "sanitize_operations"
# Trace rows as the user-to-agent join selects them: any log under a gen_ai service path.
TRACE_LOG_MARKER = "%2Fgen_ai"

# Values of the trace label ``event.name`` that give a span its role.
REQUEST_EVENT = "gen_ai.user.message"
RESPONSE_EVENT = "gen_ai.choice"

# Guardrail client label: end-user clients start with the prefix; the platform's own
# batch model traffic carries the self-traffic value.
CLIENT_LABEL_KEY = "modelarmor.googleapis.com/client_name"
END_USER_CLIENT_PREFIX = "GEMINI_ENTERPRISE"
SELF_TRAFFIC_CLIENT = "VERTEX_AI"

# Activity methods: a query is a search or an assistant turn.
SEARCH_METHOD = "Search"
TURN_METHOD = "StreamAssist"
USER_EVENT_METHOD = "WriteUserEvent"
QUERY_METHODS = [SEARCH_METHOD, TURN_METHOD]

# Severities that count as a failure (WARNING does not).
FAILURE_SEVERITIES = ["ERROR", "CRITICAL", "ALERT", "EMERGENCY"]

# Guardrail values.
MATCH_FOUND = "MATCH_FOUND"
BLOCK_VERDICT = "MODEL_ARMOR_SANITIZATION_VERDICT_BLOCK"
THREAT_TYPES = [
    "dangerous",
    "harassment",
    "hate_speech",
    "sexually_explicit",
    "csam",
    "prompt_injection",
]

# The placeholder a masked field holds.
ELIDED = "<elided>"

# Label vocabulary of the classifier: intents (question, request, small talk, complaint,
# other) and sentiments (positive, neutral, negative).
INTENTS = ["질문", "요청", "잡담", "불만", "기타"]
SENTIMENTS = ["긍정", "중립", "부정"]
POSITIVE, NEUTRAL, NEGATIVE = SENTIMENTS

# Full English weekday names, Monday first; the index plus one is the report order.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Column that ranks the copies of a log entry until repeats are dropped.
COPY_ORDER = "copy_order"
