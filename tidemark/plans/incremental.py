"""The daily job done incrementally: each run reads only the log days that came since the last one.

Beside the snapshots, the store keeps the latest image per key of all three logs as of the last
processed day. A run folds the new log days into that state, stores the outcome as a new copy and
makes the snapshot from it. A newly read image that is older than the stored one loses, by the same order
that ranks all images, so it doesn't matter in how many runs a day is reached.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import date_lit
from tidemark.operators.cdc import known_by, latest_of
from tidemark.operators.consolidate import EXTRA_COLUMNS, ITEM_COLUMNS, PURCHASE_COLUMNS
from tidemark.operators.gmv import daily_gmv, stamp_snapshot, with_running_gmv
from tidemark.plans.jobs import open_store, stored_snapshot
from tidemark.plans.logs import dates_values, snapshots_sql
from tidemark.schemas import EXTRA_INFO, LOG_SCHEMAS, PRODUCT_ITEM, PURCHASE
from tidemark.sources.copies import Copies, Copy
from tidemark.sources.store import HistoryStore
from tidemark.sources.tables import Tables, tables_at

DEFAULT_PROCESSED = dt.date(2023, 11, 30)
DEFAULT_DATE = dt.date(2023, 12, 31)
DEFAULT_TS = dt.datetime(2024, 1, 1, 6, 0)
STATE_COLUMNS = {PURCHASE: PURCHASE_COLUMNS, PRODUCT_ITEM: ITEM_COLUMNS, EXTRA_INFO: EXTRA_COLUMNS}


class LatestStates:
    """The latest purchases, items and subsidiaries of a store as of its last processed log day."""

    def __init__(self, store: HistoryStore):
        self.spark, self.folder = store.spark, f"{store.root}/latest-state"
        self.copies = Copies(store.spark, f"{self.folder}/_switches")

    def processed(self) -> dt.date | None:
        """The last log day in the state, or None before the first run."""
        newest = self.copies.newest()
        return None if newest is None else newest.up_to

    def read(self, name: str) -> DataFrame:
        """The latest images of log ``name``."""
        schema = LOG_SCHEMAS[name]
        fields = ", ".join(f"{c} {schema[c].dataType.simpleString()}" for c in STATE_COLUMNS[name])
        newest = self.copies.newest()
        if newest is None:
            return self.spark.createDataFrame([], fields)
        return self.spark.read.schema(fields).parquet(f"{newest.location}/{name}")

    def advance(self, tables: Tables, day: dt.date) -> None:
        """Fold the log days after the last processed one, up to ``day``, into the state.

        A retried run for the last processed day leaves the state as it is; an earlier day is rejected.
        """
        since = self.processed()
        if since is not None and day <= since:
            if day < since:
                raise ValueError(f"the log is already processed up to {since}, later than {day}")
            return
        number = self.copies.next_number()
        location = f"{self.folder}/v{number:06d}-{uuid.uuid4().hex[:8]}"
        for name, columns in STATE_COLUMNS.items():
            arrived = known_by(tables.read(name), day)
            if since is not None:
                arrived = arrived.where(F.col("transaction_date") > date_lit(since))
            latest_of(name, self.read(name).unionByName(arrived.select(*columns))).write.parquet(f"{location}/{name}")
        self.copies.publish(Copy(number, location, up_to=day), written_here=True)


def advance_snapshot(store: HistoryStore, tables: Tables, snapshot_date: dt.date, run_ts: dt.datetime) -> int:
    """Process the log up to ``snapshot_date`` and store that day's snapshot; its number of rows."""
    states = LatestStates(store)
    states.advance(tables, snapshot_date)
    daily = daily_gmv(*[states.read(name) for name in STATE_COLUMNS])
    return store.write_snapshot(stamp_snapshot(with_running_gmv(daily), snapshot_date, run_ts), snapshot_date)


def gmv_incremental(
    spark: SparkSession,
    tables_dir: str,
    processed: dt.date = DEFAULT_PROCESSED,
    snapshot_date: dt.date = DEFAULT_DATE,
    run_ts: dt.datetime = DEFAULT_TS,
    store_root: str | None = None,
) -> DataFrame:
    """The snapshot of ``snapshot_date`` from the stored latest state and the log days since.

    A store without a state first gets that of day ``processed`` from the whole logs.
    """
    tables, store = tables_at(spark, tables_dir), open_store(spark, "incremental-gmv", store_root)
    states = LatestStates(store)
    if states.processed() is None:
        states.advance(tables, processed)
    advance_snapshot(store, tables, snapshot_date, run_ts)
    return stored_snapshot(store, snapshot_date)


# Reference SQL (DuckDB) for the default parameters: the snapshot made from the whole logs.
INCREMENTAL_SQL = snapshots_sql(dates_values([DEFAULT_DATE]))
