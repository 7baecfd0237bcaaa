"""API errors: the data-store import failures the platform logs.

The archive keeps this family, so an operator can see which data stores fail to ingest
documents, with which error codes, and whether a failure is one document or many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assistlog.functions import sql_text as _sql
from assistlog.functions.calendar import utc_day
from assistlog.functions.json import json_scalar, label_value, with_json
from assistlog.schema import API_ERRORS_SUFFIX


def api_error_events(logs: DataFrame) -> DataFrame:
    """Typed API-error rows: day, severity, data store, error code and message, and the
    resource (document) that failed.  Fields that are absent or not JSON scalars are NULL;
    the code stays the text of the JSON scalar."""
    errors = with_json(logs.where(F.col("log_name").endswith(API_ERRORS_SUFFIX)), "json_payload")
    return errors.select(
        "timestamp",
        utc_day("timestamp").alias("day"),
        "severity",
        label_value(F.col("resource.labels"), "data_store_id").alias("data_store_id"),
        json_scalar(F.col("payload"), "$.error.code").alias("error_code"),
        json_scalar(F.col("payload"), "$.error.message").alias("error_message"),
        json_scalar(F.col("payload"), "$.resourceName").alias("resource_name"),
    )


def api_error_daily(errors: DataFrame) -> DataFrame:
    """Errors per day, data store, error code and severity: rows, distinct failing
    resources, and the first and last error time.  Partial aggregates combine map-side,
    so a data store that fails all day long costs no more than a quiet one."""
    return errors.groupBy("day", "data_store_id", "error_code", "severity").agg(
        F.count(F.lit(1)).alias("errors"),
        F.count_distinct("resource_name").alias("resources"),
        F.min("timestamp").alias("first_error"),
        F.max("timestamp").alias("last_error"),
    )


API_ERROR_DAILY_SQL = f"""WITH {_sql.ARCHIVED},
errors AS (
  SELECT timestamp, {_sql.day('timestamp')} AS day, severity,
         {_sql.scalar('rj', '$.data_store_id')} AS data_store_id,
         {_sql.scalar('j', '$.error.code')} AS error_code,
         {_sql.scalar('j', '$.resourceName')} AS resource_name
  FROM archived WHERE suffix(log_name, 'api_errors')
)
SELECT day, data_store_id, error_code, severity, count(*) AS errors, count(DISTINCT resource_name) AS resources,
       min(timestamp) AS first_error, max(timestamp) AS last_error
FROM errors GROUP BY ALL"""
