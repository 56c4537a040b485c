"""Parquet storage of snapshots and of the type 2 history.

Two datasets live under one store folder:

* ``snapshots/``: one immutable partition per daily run, partitioned by ``snapshot_date``. Writing
  a snapshot replaces only its own partition, so rerunning a date is idempotent; an empty snapshot
  clears its partition and no other. Every written date is also recorded in ``_snapshot_dates/``.
* ``history/``: the type 2 table. Each rewrite goes to a new location under ``history/``; the
  table becomes that location only when a switch file naming it is created in ``_switches/``
  (:class:`tidemark.sources.copies.Copies`). Until then readers keep seeing the previous version, and
  a failed rewrite leaves no trace in the table.

Plain Parquet has no transactional log, so switches (and written snapshot dates) are small marker
files, listed through the file system without running Spark jobs. A single partition is replaced by
overwriting its own folder, which clears it even when the new rows are none.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import date_lit
from tidemark.schemas import HISTORY_COLUMNS, HISTORY_SCHEMA
from tidemark.sources.copies import Copies, Copy
from tidemark.sources.files import exists, names_in, write_text

# Data dictionary of the history table, carried as column comments by its DDL.
HISTORY_COMMENTS = {
    "sk_gmv": "surrogate key: reference date, subsidiary and snapshot date joined by _",
    "reference_date": "order date of the purchases, the business date of the GMV",
    "subsidiary": "subsidiary of the purchases; nao_informado when unknown",
    "gmv_daily": "sum of the latest item value over released purchases of the day",
    "gmv_accumulated": "running GMV of the subsidiary up to the day, never reset",
    "transaction_count": "released purchases of the day",
    "snapshot_date": "day of knowledge the run captured (D-1 of the run); partition column",
    "valid_from": "first knowledge date of the version, inclusive",
    "valid_to": "knowledge date the version ended, exclusive; null while current",
    "is_current": "true while the version is the latest of its key",
    "created_at": "when a run inserted the version",
    "updated_at": "when the version last changed (its close)",
}


def history_table_ddl(table: str, location: str) -> str:
    """``CREATE TABLE IF NOT EXISTS`` for the history: Snappy Parquet partitioned by snapshot date."""
    cols = ",\n  ".join(
        f"`{f.name}` {f.dataType.simpleString()} COMMENT '{HISTORY_COMMENTS[f.name]}'" for f in HISTORY_SCHEMA.fields
    )
    return (
        f"CREATE TABLE IF NOT EXISTS {table} (\n  {cols}\n) USING parquet OPTIONS (compression 'snappy') "
        f"PARTITIONED BY (snapshot_date) LOCATION '{location}' "
        f"COMMENT 'Daily GMV per subsidiary with its type 2 version history'"
    )


def table_name_for(prefix: str, location: str) -> str:
    """A catalog table name that is stable for one location."""
    return f"{prefix}_{hashlib.sha1(location.encode()).hexdigest()[:16]}"


def write_history_dataset(df: DataFrame, location: str, max_records_per_file: int | None = None) -> int:
    """Write history rows as Snappy Parquet partitioned by ``snapshot_date`` to a new location; the
    number of rows, counted as they are written."""
    written = Observation()
    rows = df.select(*HISTORY_COLUMNS).observe(written, F.count(F.lit(1)).alias("rows"))
    writer = rows.write.mode("errorifexists").option("compression", "snappy")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    writer.partitionBy("snapshot_date").parquet(location)
    return written.get["rows"]


def read_history_dataset(spark: SparkSession, location: str) -> DataFrame:
    """Read a partitioned history dataset with the declared schema, columns in declared order."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(location).select(*HISTORY_COLUMNS)


class HistoryStore:
    """Snapshots and versioned history of one GMV table, under the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.snapshots_path = f"{self.root}/snapshots"
        self.snapshot_dates_path = f"{self.root}/_snapshot_dates"
        self.history_path = f"{self.root}/history"
        self.copies = Copies(spark, f"{self.root}/_switches")

    # -- snapshots ---------------------------------------------------------------------------

    def write_snapshot(self, snapshot: DataFrame, snapshot_date: dt.date) -> int:
        """Replace partition ``snapshot_date`` with the rows of ``snapshot`` (possibly none); their number."""
        rows = snapshot.where(F.col("snapshot_date") == date_lit(snapshot_date))
        count = self._replace_partition(rows.select(*HISTORY_COLUMNS), self.snapshots_path, snapshot_date)
        self._record_snapshots([snapshot_date])
        return count

    @staticmethod
    def _replace_partition(rows: DataFrame, dataset: str, snapshot_date: dt.date) -> int:
        written = Observation()
        rows = rows.drop("snapshot_date").observe(written, F.count(F.lit(1)).alias("rows"))
        folder = f"{dataset}/snapshot_date={snapshot_date.isoformat()}"
        rows.write.mode("overwrite").option("compression", "snappy").parquet(folder)
        return written.get["rows"]

    def write_snapshots(self, snapshots: DataFrame, dates: list[dt.date]) -> None:
        """Replace the partitions of ``dates`` with the matching rows of ``snapshots``.

        All non-empty dates are written in one dynamic partition overwrite; a date without rows
        then gets its partition cleared on its own.
        """
        dates = sorted(set(dates))
        rows = snapshots.where(F.col("snapshot_date").isin([date_lit(d) for d in dates])).select(*HISTORY_COLUMNS)
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", "snappy")
            .partitionBy("snapshot_date")
            .parquet(self.snapshots_path)
        )
        present = {
            r[0] for r in self.read_snapshots().where(F.col("snapshot_date").isin([date_lit(d) for d in dates]))
            .select("snapshot_date").distinct().collect()
        }
        for d in dates:
            if d not in present:
                self.write_snapshot(self.spark.createDataFrame([], HISTORY_SCHEMA), d)
        self._record_snapshots(dates)

    def read_snapshots(self, up_to: dt.date | None = None) -> DataFrame:
        """Stored snapshot rows, optionally only partitions up to ``up_to`` (pruned at the scan)."""
        if not exists(self.spark, self.snapshots_path):
            return self.spark.createDataFrame([], HISTORY_SCHEMA)
        df = read_history_dataset(self.spark, self.snapshots_path)
        return df if up_to is None else df.where(F.col("snapshot_date") <= date_lit(up_to))

    def _record_snapshots(self, dates: list[dt.date]) -> None:
        for d in dates:
            marker = f"{self.snapshot_dates_path}/{d.isoformat()}"
            if not exists(self.spark, marker):
                write_text(self.spark, marker, "")

    def recorded_snapshot_dates(self) -> list[dt.date]:
        """Snapshot dates ever written, empty ones included, ascending."""
        return sorted(dt.date.fromisoformat(n) for n in names_in(self.spark, self.snapshot_dates_path) if n[:1].isdigit())

    # -- history -----------------------------------------------------------------------------

    def current_location(self) -> str | None:
        """Location the history table points at, or None before the first switch."""
        newest = self.copies.newest()
        return None if newest is None else newest.location

    def last_merged_snapshot(self) -> dt.date | None:
        """Snapshot date recorded with the last switch: the latest date folded into the table."""
        newest = self.copies.newest()
        return None if newest is None else newest.up_to

    def read_history(self) -> DataFrame:
        """The history table as of its last switch; empty before any."""
        loc = self.current_location()
        if loc is None:
            return self.spark.createDataFrame([], HISTORY_SCHEMA)
        return read_history_dataset(self.spark, loc)

    def replace_history(
        self,
        rows: DataFrame,
        max_records_per_file: int | None = None,
        layout=None,
        last_snapshot: dt.date | None = None,
        published_on: dt.date | None = None,
    ) -> Copy:
        """Write ``rows`` to a new location, then switch the table to it; return the new copy.

        ``layout`` optionally rearranges rows before the write (repartition, sort) without
        changing them.
        """
        number = self.copies.next_number()
        location = f"{self.history_path}/v{number:06d}-{uuid.uuid4().hex[:8]}"
        out = rows.select(*HISTORY_COLUMNS)
        if layout is not None:
            out = layout(out)
        count = write_history_dataset(out, location, max_records_per_file)
        copy = Copy(number, location, last_snapshot or self.last_merged_snapshot(), published_on, count)
        self.copies.publish(copy, written_here=True)
        return copy

    def register(self, table: str) -> None:
        """Point catalog table ``table`` at the current history, so that SQL users read the table
        as of its last switch.

        The table is external: its catalog entry is recreated over the new location and its
        partitions recovered from the files; no data file is touched.
        """
        loc = self.current_location()
        if loc is None:
            raise ValueError("the history table has no version yet")
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self.spark.sql(history_table_ddl(table, loc))
        self.spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        self.spark.sql(f"REFRESH TABLE {table}")

    def write_check(self, check: str, rows: DataFrame, snapshot_date: dt.date) -> int:
        """Store the result of check ``check`` for a run, replacing an earlier result of that run; its
        number of rows."""
        return self._replace_partition(rows, f"{self.root}/checks/{check}", snapshot_date)

    def adopt_history(self, location: str) -> None:
        """Make an existing history dataset the first version of this store's table, in place.

        The dataset is only read; every later version is written to a new location.
        """
        self.copies.publish(Copy(0, location))

    def import_history(self, history: DataFrame) -> Copy:
        """Store an existing history table as the first version of this store's table."""
        return self.replace_history(history)

    def latest_stored_snapshot(self) -> dt.date | None:
        """Greatest snapshot date present in the history table."""
        loc = self.current_location()
        if loc is None:
            return None
        return self.read_history().agg(F.max("snapshot_date")).first()[0]
