"""Command line for the storing jobs, for a scheduler to launch (``spark-submit`` with this
module as the application, or ``python -m tidemark`` for a local session):

    python -m tidemark daily-run --tables /data/marketplace --store /shared/gmv
    python -m tidemark backfill --tables ... --store ... --dates 2023-01-31,2023-02-28
    python -m tidemark rebuild --tables ... --store ... --first 2023-01-01 --last 2023-03-31
    python -m tidemark compact|zorder|retention --tables ... --store ...
    python -m tidemark stream --tables /landing --store /shared/gmv-stream

The session comes from the launcher; ``--store`` must be shared storage on a cluster. Each command
prints one line with what it stored.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from tidemark.plans import jobs, maintenance
from tidemark.streaming import gmv_stream


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def _dates(text: str) -> list[dt.date]:
    return [_date(t) for t in text.split(",") if t]


def parser() -> argparse.ArgumentParser:
    """Arguments of every command."""
    p = argparse.ArgumentParser(prog="tidemark", description="GMV jobs over change-data-capture logs")
    sub = p.add_subparsers(dest="command", required=True)

    def command(name: str, help_text: str) -> argparse.ArgumentParser:
        c = sub.add_parser(name, help=help_text)
        c.add_argument("--tables", required=True, help="folder holding the logs and the stored history")
        c.add_argument("--store", required=True, help="store folder of snapshots and history")
        return c

    c = command("daily-run", "snapshot of D-1, stored and merged into the history")
    c.add_argument("--run-day", type=_date, default=None, help="run day (default today)")
    c = command("backfill", "recompute the snapshots of past dates")
    c.add_argument("--dates", type=_dates, default=None, help="comma-separated snapshot dates")
    c.add_argument("--chunk", type=int, default=jobs.DEFAULT_CHUNK_DAYS, help="dates per job")
    c = command("rebuild", "replay every day of a range into the type 2 history")
    c.add_argument("--first", type=_date, default=jobs.DEFAULT_REBUILD[0])
    c.add_argument("--last", type=_date, default=jobs.DEFAULT_REBUILD[1])
    c.add_argument("--chunk", type=int, default=jobs.DEFAULT_CHUNK_DAYS, help="dates per backfill")
    c = command("compact", "rewrite the history into fewer, larger files")
    c.add_argument("--rows-per-file", type=int, default=maintenance.DEFAULT_ROWS_PER_FILE)
    command("zorder", "lay the history out by Z-order of reference date and subsidiary")
    c = command("retention", "expire versions closed on or before a horizon")
    c.add_argument("--horizon", type=_date, required=True)
    c = command("stream", "fold the log files available now into the streaming GMV series")
    c.add_argument("--max-files-per-trigger", type=int, default=None)
    return p


def run(spark: SparkSession, args: argparse.Namespace) -> str:
    """Run one parsed command and describe what it stored."""
    t, s = args.tables, args.store
    if args.command == "daily-run":
        out = jobs.gmv_daily_run(spark, t, run_day=args.run_day, store_root=s)
    elif args.command == "backfill":
        out = jobs.gmv_backfill(spark, t, dates=args.dates, store_root=s, chunk_size=args.chunk)
    elif args.command == "rebuild":
        out = jobs.history_rebuild(spark, t, args.first, args.last, store_root=s, chunk_days=args.chunk)
    elif args.command == "compact":
        out = maintenance.compact_partitions(spark, t, rows_per_file=args.rows_per_file, store_root=s)
    elif args.command == "zorder":
        out = maintenance.cluster_zorder(spark, t, store_root=s)
    elif args.command == "retention":
        out = maintenance.snapshot_retention(spark, t, args.horizon, store_root=s)
    else:
        out = gmv_stream.gmv_streaming(spark, t, store_root=s, max_files_per_trigger=args.max_files_per_trigger)
    return f"{args.command}: {out.count()} rows stored under {s}"


def main(argv: list[str] | None = None) -> None:
    """Entry point of ``python -m tidemark``."""
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tidemark-{args.command}").getOrCreate()
    print(run(spark, args))


if __name__ == "__main__":
    main()
