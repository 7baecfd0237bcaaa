"""Command line: run a saved report, an archive run or a refresh on a folder of tables.

    python -m assistlog report daily_queries --data /data/assistant [--out /reports/daily_queries]
    python -m assistlog report daily_queries --archive /warehouse/log_archive [--days 28]
    python -m assistlog archive --raw /logs/raw --archive /warehouse/log_archive
    python -m assistlog refresh --raw /logs/raw --archive /warehouse/log_archive \\
        --topics /warehouse/content_topics --out /reports
    python -m assistlog list

Set ``--checkpoint`` (or ``spark.checkpoint.dir``) to a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from assistlog.plans import archive as archive_plans
from assistlog.plans import catalog, raw, views
from assistlog.plans.params import ReportParams

REPORTS = {
    name: getattr(module, name)
    for module in (views, raw)
    for name in dir(module)
    if not name.startswith("_") and callable(getattr(module, name))
    and getattr(getattr(module, name), "__module__", "") == module.__name__
}
REPORTS.update(
    {
        "archive_allow_list": archive_plans.archive_allow_list,
        "archive_dedup": archive_plans.archive_dedup,
        "archive_lookback_rows": archive_plans.archive_lookback_rows,
        "archive_history": archive_plans.archive_history,
        "recent_log_window": archive_plans.recent_log_window,
        "register_views": catalog.register_views,
    }
)


def _session(args):
    from assistlog.session import build_session

    spark = build_session(args.master)
    if args.checkpoint:
        spark.sparkContext.setCheckpointDir(args.checkpoint)
    return spark


def _params(args) -> ReportParams:
    if args.now:
        return ReportParams(now=dt.datetime.fromisoformat(args.now.replace("Z", "+00:00")))
    return ReportParams(now=dt.datetime.now(dt.timezone.utc))


def _stored_view(spark, args, params: ReportParams):
    from assistlog.plans.dashboard import Dashboard
    from assistlog.sources import ArchiveStore

    topics = spark.read.parquet(args.topics) if args.topics else None
    dashboard = Dashboard.from_store(ArchiveStore(spark, args.archive), topics, params)
    if args.days is not None:
        dashboard = dashboard.during(params.now - dt.timedelta(days=args.days), None)
    return dashboard.view(args.name)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="assistlog")
    parser.add_argument("--master", default=None, help="Spark master (default: the one the launcher sets)")
    parser.add_argument("--checkpoint", default=None)
    parser.add_argument("--now", default=None, help="reporting clock, ISO 8601 (default: current time)")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    rep = sub.add_parser("report")
    rep.add_argument("name", choices=sorted(REPORTS))
    source = rep.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help="folder of tables; the archive is derived from the raw logs")
    source.add_argument("--archive", help="stored archive; only for the dashboard's views")
    rep.add_argument("--topics", default=None, help="label table, for label views over a stored archive")
    rep.add_argument("--days", type=int, default=None, help="with --archive: only the last so many days")
    rep.add_argument("--out", default=None)
    arc = sub.add_parser("archive")
    arc.add_argument("--raw", required=True)
    arc.add_argument("--archive", required=True)
    ref = sub.add_parser("refresh")
    ref.add_argument("--raw", required=True)
    ref.add_argument("--archive", required=True)
    ref.add_argument("--topics", required=True)
    ref.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(REPORTS)))
        return 0
    spark = _session(args)
    params = _params(args)
    if args.command == "report":
        if args.archive:
            df = _stored_view(spark, args, params)
        else:
            fn = REPORTS[args.name]
            takes_params = "params" in inspect.signature(fn).parameters
            df = fn(spark, args.data, params) if takes_params else fn(spark, args.data)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(50, truncate=False)
    elif args.command == "archive":
        from assistlog.sources import ArchiveStore, read_logs

        inserted = ArchiveStore(spark, args.archive).merge(read_logs(spark, args.raw), params.now, params.lookback_hours)
        print(f"inserted {inserted.count()} rows")
    elif args.command == "refresh":
        from assistlog.plans.refresh import refresh_dashboard
        from assistlog.sources import read_logs

        topics = spark.read.parquet(args.topics)
        refresh_dashboard(spark, read_logs(spark, args.raw), args.archive, topics, args.out, params).show(100, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
