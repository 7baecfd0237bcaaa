"""Spark analytics for the logs of an enterprise AI assistant and its content guardrail.

The package keeps a deduplicated, day-partitioned Parquet archive of raw log entries and
computes usage, reliability, guardrail, agent, latency and grounding metrics from it, plus
question-and-answer drill-downs, report scorecards and model-assigned topic, intent and
sentiment labels.  Every operator is a function from DataFrames to DataFrames:

* ``assistlog.sources``   reading raw logs and label tables, the archive job and its windows
* ``assistlog.functions`` column helpers (JSON paths, UTC calendar, exact rounding, URL hosts)
* ``assistlog.operators`` typed log families, metric views, ad-hoc KPIs, reports, labelling
* ``assistlog.plans``     whole jobs over a folder of tables: saved reports, merges, refresh
* ``assistlog.streaming`` the archive and labelling jobs as Structured Streaming queries
"""

__version__ = "0.1.0"
