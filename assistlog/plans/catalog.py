"""Publishing the dashboard's views for SQL users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assistlog.plans.dashboard import LABEL_VIEW_NAMES, VIEW_NAMES, Dashboard
from assistlog.plans.params import DEFAULT_PARAMS, ReportParams

PREFIX = "v_"


def publish_views(spark: SparkSession, dashboard: Dashboard, prefix: str = PREFIX) -> list[str]:
    """Registers every dashboard view, the label views and the two log sources as
    temporary views named ``<prefix><name>``.  Safe to repeat: views are replaced."""
    names = []
    dashboard.logs.createOrReplaceTempView(f"{prefix}log_source")
    dashboard.archived.createOrReplaceTempView(f"{prefix}log_source_all")
    names += [f"{prefix}log_source", f"{prefix}log_source_all"]
    view_names = VIEW_NAMES + (LABEL_VIEW_NAMES if dashboard.topics is not None else [])
    for name in view_names:
        dashboard.view(name).createOrReplaceTempView(f"{prefix}{name}")
        names.append(f"{prefix}{name}")
    return names


def register_views(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Publishes the views of a folder of tables and returns one row per view with its
    row count, computed through SQL over the published names."""
    names = publish_views(spark, Dashboard.from_tables(spark, data_dir, params))
    query = " UNION ALL ".join(f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {n}" for n in names)
    return spark.sql(query)


PUBLISHED = """daily_queries daily_queries_by_method daily_agent_calls queries_per_user daily_active_users daily_failure_rate
streamassist_state model_armor_block model_armor_threats model_armor_threats_long model_armor_by_client model_armor_verdict_daily
hourly_heatmap agent_usage_daily agent_page_views response_latency_daily user_agent_trace grounding_top_sources grounding_coverage_daily
user_activity_detail user_questions search_queries topic_distribution intent_distribution sentiment_daily""".split()


def published_views_check(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Publishes the views and queries each by name: its number of rows and its latest day, to find empty or stale ones."""
    publish_views(spark, Dashboard.from_tables(spark, data_dir, params))
    queries = []
    for name in (PREFIX + n for n in ["log_source", "log_source_all", *PUBLISHED]):
        day = "max(day)" if "day" in spark.table(name).columns else "CAST(NULL AS timestamp)"
        queries.append(f"SELECT '{name}' AS view_name, count(*) AS rows, {day} AS latest_day FROM {name}")
    return spark.sql(" UNION ALL ".join(queries))
