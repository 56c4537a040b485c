"""The storing GMV jobs: daily snapshot, merge into the type 2 history, the scheduled run,
backfills and full rebuilds.

Every job writes under a store folder (:class:`tidemark.sources.store.HistoryStore`). When the
caller names none, a fresh folder under the session's ``spark.checkpoint.dir`` is used and the
stored history is seeded from the ``gmv_history`` table of ``tables_dir``. Each job returns what it
stored, read back, so the result reflects the data on disk rather than the plan that wrote it.
Writing and reading back also cuts the lineage between the steps of the iterative jobs.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import date_lit, run_timestamp
from tidemark.operators.gmv import build_snapshot
from tidemark.operators.scd2 import backfill_snapshots, fold_snapshots, merge_snapshot, without_runs_since
from tidemark.plans.logs import dates_values, islands_sql, snapshots_sql
from tidemark.plans.quality import duplicate_current_keys
from tidemark.session import configure, new_run_folder
from tidemark.schemas import HISTORY, HISTORY_COLUMNS
from tidemark.sources.runs import RunLog, read_run_log
from tidemark.sources.store import HistoryStore, read_history_dataset, table_name_for, write_history_dataset
from tidemark.sources.store import history_table_ddl as ddl_for_history
from tidemark.sources.tables import Tables, tables_at

log = logging.getLogger(__name__)

DEFAULT_MERGE_DATE = dt.date(2024, 6, 30)
DEFAULT_MERGE_TS = dt.datetime(2024, 7, 1, 6, 0)
DEFAULT_REBUILD = (dt.date(2023, 1, 1), dt.date(2023, 3, 31))
DEFAULT_RUN_DATES = (dt.date(2024, 1, 31), dt.date(2024, 1, 15), dt.date(2024, 2, 29))
DEFAULT_FAULTY = dt.date(2023, 6, 30)
# Snapshot dates computed per backfill. A backfill costs about the same whatever the number of dates it
# covers, since its work follows the logs' versions, so fewer and longer ones do less work overall.
DEFAULT_CHUNK_DAYS = 92


def default_backfill_dates() -> list[dt.date]:
    """Month ends of 2023 and 2024-06-30."""
    ends = [dt.date(2023, m + 1, 1) - dt.timedelta(days=1) for m in range(1, 12)] + [dt.date(2023, 12, 31)]
    return ends + [dt.date(2024, 6, 30)]


def open_store(spark: SparkSession, purpose: str, store_root: str | None) -> HistoryStore:
    """The store at ``store_root``, or a fresh one under the session's work folder."""
    configure(spark)
    return HistoryStore(spark, store_root or new_run_folder(spark, purpose))


def seeded_store(spark: SparkSession, tables: Tables, purpose: str, store_root: str | None) -> HistoryStore:
    """A store whose history table exists, starting from the given history table when empty.

    A history stored in a folder is adopted where it lies (and never written); one read from the
    catalog is copied in.
    """
    store = open_store(spark, purpose, store_root)
    if store.current_location() is None:
        location = tables.location(HISTORY)
        if location is not None:
            store.adopt_history(location)
        else:
            store.import_history(tables.history())
    return store


def _chunks(dates: list[dt.date], size: int) -> list[list[dt.date]]:
    return [dates[i : i + size] for i in range(0, len(dates), size)]


# ---------------------------------------------------------------------------------------------
# Daily snapshot
# ---------------------------------------------------------------------------------------------


def store_snapshot(store: HistoryStore, tables: Tables, snapshot_date: dt.date, run_ts: dt.datetime) -> int:
    """Build the snapshot of ``snapshot_date`` from the logs and replace its partition; its number of rows."""
    snap = build_snapshot(tables.purchase(), tables.product_item(), tables.extra_info(), snapshot_date, run_ts)
    return store.write_snapshot(snap, snapshot_date)


def stored_snapshot(store: HistoryStore, snapshot_date: dt.date) -> DataFrame:
    """The stored snapshot of ``snapshot_date``."""
    return store.read_snapshots().where(F.col("snapshot_date") == date_lit(snapshot_date))


def gmv_snapshot(
    spark: SparkSession,
    tables_dir: str,
    snapshot_date: dt.date | None = None,
    run_ts: dt.datetime | None = None,
    store_root: str | None = None,
) -> DataFrame:
    """The daily job: GMV as known on ``snapshot_date`` (default yesterday), stored as its partition."""
    run_ts = run_ts or dt.datetime.now()
    snapshot_date = snapshot_date or (dt.date.today() - dt.timedelta(days=1))
    store = open_store(spark, "snapshots", store_root)
    store_snapshot(store, tables_at(spark, tables_dir), snapshot_date, run_ts)
    return stored_snapshot(store, snapshot_date)


# ---------------------------------------------------------------------------------------------
# Merge and the scheduled run
# ---------------------------------------------------------------------------------------------


class RejectedRun(ValueError):
    """A run for a date that is not later than every date already in the history."""


def already_merged(store: HistoryStore, snapshot_date: dt.date) -> bool:
    """True for a retry of the date merged last; any other date not later than every stored snapshot
    and every merged one is rejected."""
    merged = store.last_merged_snapshot()
    if merged == snapshot_date:
        return True
    latest = max((d for d in (merged, store.latest_stored_snapshot()) if d is not None), default=None)
    if latest is not None and snapshot_date <= latest:
        raise RejectedRun(f"snapshot {snapshot_date} is not later than the stored {latest}")
    return False


def merge_into_store(store: HistoryStore, snapshot_date: dt.date, run_ts: dt.datetime) -> int:
    """Merge the stored snapshot of ``snapshot_date`` into the history, write the result anew and
    switch to it; the number of rows that the history then has.

    Rows are rebalanced by partition before the write: small partitions get one file each, large ones are
    split over tasks.
    """
    merged = merge_snapshot(store.read_history(), stored_snapshot(store, snapshot_date), snapshot_date, run_ts)
    return store.replace_history(merged.hint("rebalance", "snapshot_date"), last_snapshot=snapshot_date).rows


def scd2_merge(
    spark: SparkSession,
    tables_dir: str,
    snapshot_date: dt.date = DEFAULT_MERGE_DATE,
    run_ts: dt.datetime = DEFAULT_MERGE_TS,
    store_root: str | None = None,
) -> DataFrame:
    """Fold the snapshot of ``snapshot_date`` into the stored history.

    The snapshot is stored first and merged from its stored partition, so the log pipeline runs
    once even though the merge reads the snapshot twice.
    """
    tables = tables_at(spark, tables_dir)
    store = seeded_store(spark, tables, "merge", store_root)
    if not already_merged(store, snapshot_date):
        store_snapshot(store, tables, snapshot_date, run_ts)
        merge_into_store(store, snapshot_date, run_ts)
    return store.read_history()


def run_daily(store: HistoryStore, tables: Tables, snapshot_date: dt.date, run_ts: dt.datetime) -> None:
    """Snapshot, merge and check one day, and log every step in the store's run log.

    A run that is rejected or fails is logged up to the step that did not succeed. A retry of the date
    merged last only repeats the check.
    """
    with RunLog(store, snapshot_date) as run:
        with run.step("check_date"):
            merged = already_merged(store, snapshot_date)
        if not merged:
            with run.step("snapshot") as step:
                step.row_count = store_snapshot(store, tables, snapshot_date, run_ts)
            with run.step("merge") as step:
                step.row_count = merge_into_store(store, snapshot_date, run_ts)
        with run.step("check") as step:
            report = duplicate_current_keys(store.read_history())
            step.row_count = store.write_check("duplicate_current", report, snapshot_date)
    if step.row_count:
        log.warning("history has %d keys with more than one current version after %s", step.row_count, snapshot_date)


def gmv_daily_run(
    spark: SparkSession,
    tables_dir: str,
    run_day: dt.date | None = None,
    run_ts: dt.datetime | None = None,
    store_root: str | None = None,
) -> DataFrame:
    """The scheduled run for D-1: snapshot, store it, merge it, check for duplicate current keys."""
    run_day = run_day or dt.date.today()
    run_ts = run_ts or dt.datetime.now()
    snapshot_date = run_day - dt.timedelta(days=1)
    tables = tables_at(spark, tables_dir)
    store = seeded_store(spark, tables, "daily", store_root)
    run_daily(store, tables, snapshot_date, run_ts)
    return store.read_history()


def run_log(
    spark: SparkSession, tables_dir: str, dates: Sequence[dt.date] = DEFAULT_RUN_DATES, store_root: str | None = None
) -> DataFrame:
    """Do the daily run of each of ``dates`` in turn and return the run log: time, rows and outcome of
    every step. A rejected run changes nothing, and the next still goes ahead."""
    tables = tables_at(spark, tables_dir)
    store = seeded_store(spark, tables, "runs", store_root)
    for snapshot_date in dates:
        try:
            run_daily(store, tables, snapshot_date, run_timestamp(snapshot_date))
        except RejectedRun as rejected:
            log.warning("%s", rejected)
    return read_run_log(store)


def history_table_ddl(
    spark: SparkSession,
    tables_dir: str,
    table: str | None = None,
    store_root: str | None = None,
) -> DataFrame:
    """Create the partitioned history table with its data dictionary if missing, over the given
    history, and return the table.

    The rows are written first, to a new folder, so a load that fails leaves no table behind.
    """
    store = open_store(spark, "table", store_root)
    table = table or table_name_for("gmv_history", f"{store.root}/table")
    if not spark.catalog.tableExists(table):
        location = f"{store.root}/table/{uuid.uuid4().hex[:12]}"
        write_history_dataset(tables_at(spark, tables_dir).history(), location)
        spark.sql(ddl_for_history(table, location))
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    return spark.table(table).select(*HISTORY_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Backfill and rebuilds
# ---------------------------------------------------------------------------------------------


def store_backfill(store: HistoryStore, tables: Tables, dates: list[dt.date], chunk_size: int) -> None:
    """Recompute and store the snapshots of ``dates``, ``chunk_size`` dates per job."""
    for chunk in _chunks(sorted(set(dates)), chunk_size):
        snaps = backfill_snapshots(tables.purchase(), tables.product_item(), tables.extra_info(), chunk)
        store.write_snapshots(snaps, chunk)


def gmv_backfill(
    spark: SparkSession,
    tables_dir: str,
    dates: list[dt.date] | None = None,
    store_root: str | None = None,
    chunk_size: int = DEFAULT_CHUNK_DAYS,
) -> DataFrame:
    """Snapshots of many past dates, each from the events known by then, stored and read back."""
    dates = sorted(set(default_backfill_dates() if dates is None else dates))
    store = open_store(spark, "backfill", store_root)
    store_backfill(store, tables_at(spark, tables_dir), dates, chunk_size)
    return store.read_snapshots().where(F.col("snapshot_date").isin([date_lit(d) for d in dates]))


def scd2_history(
    spark: SparkSession,
    tables_dir: str,
    dates: list[dt.date] | None = None,
    store_root: str | None = None,
) -> DataFrame:
    """Type 2 history rebuilt from stored snapshots; the snapshots are only read.

    The snapshots of ``dates`` are produced by the backfill first when the store lacks them.
    """
    dates = sorted(set(default_backfill_dates() if dates is None else dates))
    store = open_store(spark, "history", store_root)
    if not dates:
        return store.read_history()
    stored = set(store.recorded_snapshot_dates())
    missing = [d for d in dates if d not in stored]
    if missing:
        store_backfill(store, tables_at(spark, tables_dir), missing, DEFAULT_CHUNK_DAYS)
    snaps = store.read_snapshots().where(F.col("snapshot_date").isin([date_lit(d) for d in dates]))
    store.replace_history(fold_snapshots(snaps, dates), last_snapshot=dates[-1])
    return store.read_history()


def history_rebuild(
    spark: SparkSession,
    tables_dir: str,
    first: dt.date = DEFAULT_REBUILD[0],
    last: dt.date = DEFAULT_REBUILD[1],
    store_root: str | None = None,
    chunk_days: int = DEFAULT_CHUNK_DAYS,
) -> DataFrame:
    """Replay the daily job for every day of ``[first, last]``, building the history from the logs.

    The snapshots of ``chunk_days`` days at a time are computed in one backfill and stored. They are then
    merged day by day, and the history is stored (and the table switched) after every day. A rerun with
    the same store resumes after the last day merged, with the same result, and computes no stored
    snapshot again.
    """
    tables = tables_at(spark, tables_dir)
    store = open_store(spark, "rebuild", store_root)
    done = store.last_merged_snapshot()
    start = first if done is None else max(first, done + dt.timedelta(days=1))
    days = [start + dt.timedelta(days=i) for i in range((last - start).days + 1)]
    for chunk in _chunks(days, max(1, chunk_days)):
        stored = set(store.recorded_snapshot_dates())
        store_backfill(store, tables, [d for d in chunk if d not in stored], len(chunk))
        for day in chunk:
            merge_into_store(store, day, run_timestamp(day))
    return store.read_history()


def history_reprocess(
    spark: SparkSession, tables_dir: str, first_faulty: dt.date = DEFAULT_FAULTY, store_root: str | None = None
) -> DataFrame:
    """Undo every run from ``first_faulty`` on and replay those runs from the change logs.

    The replayed dates are the history's own snapshot dates. Their snapshots are recomputed in one
    backfill and replace the stored ones; other stored snapshots stay. What earlier runs wrote keeps
    its values, repeated rows included. The first replayed date is merged by itself, since earlier runs
    can have left a key's current rows in disagreement; the others are folded in one pass. The table
    is switched once, at the end, and readable as it was until then.
    """
    tables = tables_at(spark, tables_dir)
    store = seeded_store(spark, tables, "reprocess", store_root)
    history = store.read_history()
    # One row per run.
    dates = [r[0] for r in history.where(F.col("snapshot_date") >= date_lit(first_faulty)).select("snapshot_date").distinct().collect()]
    dates.sort()
    restored = without_runs_since(history, first_faulty)
    if dates:
        store_backfill(store, tables, dates, DEFAULT_CHUNK_DAYS)
        merged = merge_snapshot(restored, stored_snapshot(store, dates[0]), dates[0], run_timestamp(dates[0]))
        first = f"{store.root}/replay/{uuid.uuid4().hex[:12]}"
        write_history_dataset(merged, first)
        snapshots = store.read_snapshots().where(F.col("snapshot_date").isin([date_lit(d) for d in dates[1:]]))
        restored = fold_snapshots(snapshots, dates[1:], read_history_dataset(spark, first)) if dates[1:] else read_history_dataset(spark, first)
    store.replace_history(restored, last_snapshot=dates[-1] if dates else None)
    return store.read_history()


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the default parameters
# ---------------------------------------------------------------------------------------------

BACKFILL_SQL = snapshots_sql(dates_values(default_backfill_dates()))

HISTORY_FROM_SNAPSHOTS_SQL = islands_sql(BACKFILL_SQL, dates_values(default_backfill_dates()))

_REBUILD_DAYS = (
    "(SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2023-03-31', INTERVAL 1 DAY)) AS DATE) AS snapshot_date)"
)
REBUILD_SQL = islands_sql(snapshots_sql(_REBUILD_DAYS), _REBUILD_DAYS)

MERGE_SQL = f"""
WITH s AS ({snapshots_sql(dates_values([DEFAULT_MERGE_DATE]))}),
c AS (SELECT * FROM gmv_history WHERE is_current),
m AS (
  SELECT c.*, EXISTS (
    SELECT 1 FROM s WHERE s.reference_date IS NOT DISTINCT FROM c.reference_date AND s.subsidiary = c.subsidiary
      AND s.gmv_daily IS NOT DISTINCT FROM c.gmv_daily AND s.gmv_accumulated IS NOT DISTINCT FROM c.gmv_accumulated
      AND s.transaction_count IS NOT DISTINCT FROM c.transaction_count) AS keep
  FROM c
)
SELECT * FROM gmv_history WHERE NOT is_current
UNION ALL
SELECT sk_gmv, reference_date, subsidiary, gmv_daily, gmv_accumulated, transaction_count, snapshot_date, valid_from,
       valid_to, is_current, created_at, updated_at FROM m WHERE keep
UNION ALL
SELECT sk_gmv, reference_date, subsidiary, gmv_daily, gmv_accumulated, transaction_count, snapshot_date, valid_from,
       DATE '2024-06-30', FALSE, created_at, TIMESTAMP '2024-07-01 06:00:00' FROM m WHERE NOT keep
UNION ALL
SELECT * FROM s WHERE NOT EXISTS (
  SELECT 1 FROM c WHERE s.reference_date IS NOT DISTINCT FROM c.reference_date AND s.subsidiary = c.subsidiary
    AND s.gmv_daily IS NOT DISTINCT FROM c.gmv_daily AND s.gmv_accumulated IS NOT DISTINCT FROM c.gmv_accumulated
    AND s.transaction_count IS NOT DISTINCT FROM c.transaction_count)
"""
