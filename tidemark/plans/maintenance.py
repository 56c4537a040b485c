"""Maintenance of the stored history: partition writes, schema evolution, compaction, Z-order
clustering and retention.

Rewrites never modify files in place: they write the new layout to a new location and then switch
the history table to it (see :class:`tidemark.sources.store.HistoryStore`), so a failed rewrite
leaves the table readable as it was. All rows are kept by the layout jobs; only retention drops
rows, by its rule.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import date_lit, ts_lit, zorder_value
from tidemark.operators.gmv import build_snapshot
from tidemark.operators.rank import dense_ranks
from tidemark.plans.jobs import default_backfill_dates, open_store, seeded_store
from tidemark.plans.logs import dates_values, snapshots_sql
from tidemark.schemas import HISTORY_COLUMNS, HISTORY_SCHEMA
from tidemark.sources.copies import Copies
from tidemark.sources.store import HistoryStore, read_history_dataset
from tidemark.sources.tables import tables_at

DEFAULT_WRITE_DATE = dt.date(2023, 12, 31)
DEFAULT_WRITE_TS = dt.datetime(2024, 1, 1, 6, 0)
DEFAULT_EVOLUTION_DATE = dt.date(2024, 6, 30)
DEFAULT_EVOLUTION_TS = dt.datetime(2024, 7, 1, 6, 0)
DEFAULT_ROWS_PER_FILE = 100_000
DEFAULT_ZORDER_COLUMNS = ("reference_date", "subsidiary")
DEFAULT_RETENTION_HORIZON = dt.date(2023, 6, 30)
DEFAULT_PUBLISHED = tuple(default_backfill_dates()[:12])
DEFAULT_TODAY = dt.date(2023, 12, 31)
DEFAULT_AGE_DAYS = 90


# ---------------------------------------------------------------------------------------------
# Layout functions
# ---------------------------------------------------------------------------------------------


def in_file_groups(rows_per_file: int):
    """A layout function cutting every ``snapshot_date`` partition into groups of at most
    ``rows_per_file`` rows, each sent to its own writer task.

    A row's position within its partition is counted without a global sort: rows are numbered
    inside each (partition, input split) by their order in the split, and each split is offset by
    the rows of that partition in earlier splits (a window over one count per split). Groups are
    positions // ``rows_per_file``. With ``maxRecordsPerFile = rows_per_file`` a partition of r rows
    then lands in exactly ceil(r / rows_per_file) files, and no task holds more than a few groups,
    however large a partition grows.
    """

    def layout(rows: DataFrame) -> DataFrame:
        tagged = rows.withColumn("_split", F.spark_partition_id()).withColumn("_seq", F.monotonically_increasing_id())
        counts = tagged.groupBy("snapshot_date", "_split").agg(F.count(F.lit(1)).alias("_n"))
        before = Window.partitionBy("snapshot_date").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
        offsets = counts.select("snapshot_date", "_split", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
        local = F.row_number().over(Window.partitionBy("snapshot_date", "_split").orderBy("_seq")) - 1
        numbered = tagged.withColumn("_local", local).join(offsets, ["snapshot_date", "_split"])
        group = F.floor((F.col("_offset") + F.col("_local")) / F.lit(rows_per_file)).alias("_group")
        return numbered.withColumn("_group", group).repartition("snapshot_date", "_group").select(*HISTORY_COLUMNS)

    return layout


def column_ranks(rows: DataFrame, columns: list[str], work_path: str) -> tuple[DataFrame, int]:
    """Attach ``_rank_<c>``, the dense rank of each column's value (nulls first), and return the
    number of bits the largest rank needs. Ranks are computed distributedly
    (:func:`tidemark.operators.rank.dense_ranks`) from each column's distinct values."""
    out = rows
    widest = 1
    for c in columns:
        ranked = dense_ranks(rows, c, f"{work_path}/{c}", f"_rank_{c}")
        out = out.join(ranked, out[c].eqNullSafe(ranked["value"]), "left").drop("value")
        widest = max(widest, ranked.count())
    return out, max(1, math.ceil(math.log2(widest + 1)))


def zorder_layout(columns: list[str], work_path: str, files_per_partition: int | None = None):
    """A layout function ordering rows within each ``snapshot_date`` by the Z-order of ``columns``.

    ``work_path`` is a new folder for the sorted distinct values the ranks come from.
    """

    def layout(rows: DataFrame) -> DataFrame:
        ranked, bits = column_ranks(rows, columns, work_path)
        z = zorder_value([F.col(f"_rank_{c}") for c in columns], bits).alias("_z")
        with_z = ranked.withColumn("_z", z)
        n = files_per_partition or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return (
            with_z.repartitionByRange(n, "snapshot_date", "_z")
            .sortWithinPartitions("snapshot_date", "_z")
            .select(*HISTORY_COLUMNS)
        )

    return layout


def retained(history: DataFrame, horizon: dt.date) -> DataFrame:
    """Versions still open, or closed after ``horizon``; the rule reads ``valid_to`` only."""
    return history.where(F.col("valid_to").isNull() | (F.col("valid_to") > date_lit(horizon)))


# ---------------------------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------------------------


def _store_with_history_as_snapshots(spark: SparkSession, tables_dir: str, store_root: str | None) -> HistoryStore:
    store = open_store(spark, "snapshot-write", store_root)
    if store.read_snapshots().limit(1).count() == 0:
        (
            tables_at(spark, tables_dir).history().write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("snapshot_date").parquet(store.snapshots_path)
        )
    return store


def snapshot_write(
    spark: SparkSession,
    tables_dir: str,
    snapshot_date: dt.date = DEFAULT_WRITE_DATE,
    run_ts: dt.datetime = DEFAULT_WRITE_TS,
    store_root: str | None = None,
) -> DataFrame:
    """Write the snapshot of ``snapshot_date`` into the partitioned history dataset, replacing only
    its own partition, and read the whole dataset back."""
    t = tables_at(spark, tables_dir)
    store = _store_with_history_as_snapshots(spark, tables_dir, store_root)
    snap = build_snapshot(t.purchase(), t.product_item(), t.extra_info(), snapshot_date, run_ts)
    store.write_snapshot(snap, snapshot_date)
    return store.read_snapshots()


def schema_evolution_read(
    spark: SparkSession,
    tables_dir: str,
    snapshot_date: dt.date = DEFAULT_EVOLUTION_DATE,
    run_ts: dt.datetime = DEFAULT_EVOLUTION_TS,
    job_version: str = "v2",
    store_root: str | None = None,
) -> DataFrame:
    """Store a new snapshot carrying an added ``job_version`` column beside the stored history and
    read both as one table, columns matched by name; older rows read null in the new column."""
    t = tables_at(spark, tables_dir)
    store = open_store(spark, "evolution", store_root)
    path = f"{store.root}/evolving"
    t.history().write.mode("errorifexists").partitionBy("snapshot_date").parquet(path)
    snap = build_snapshot(t.purchase(), t.product_item(), t.extra_info(), snapshot_date, run_ts)
    (
        snap.withColumn("job_version", F.lit(job_version))
        .write.mode("append").partitionBy("snapshot_date").parquet(path)
    )
    both = spark.read.option("mergeSchema", "true").parquet(path)
    return both.select(*[F.col(f.name).cast(f.dataType) for f in HISTORY_SCHEMA.fields], "job_version")


def compact_partitions(
    spark: SparkSession,
    tables_dir: str,
    rows_per_file: int = DEFAULT_ROWS_PER_FILE,
    store_root: str | None = None,
) -> DataFrame:
    """Rewrite the history into at most ceil(r / m) files per partition, none above m rows."""
    store = seeded_store(spark, tables_at(spark, tables_dir), "compact", store_root)
    store.replace_history(store.read_history(), max_records_per_file=rows_per_file, layout=in_file_groups(rows_per_file))
    return store.read_history()


def cluster_zorder(
    spark: SparkSession,
    tables_dir: str,
    columns: tuple[str, ...] = DEFAULT_ZORDER_COLUMNS,
    store_root: str | None = None,
) -> DataFrame:
    """Rewrite the history with rows laid out by Z-order of ``columns`` within each partition."""
    store = seeded_store(spark, tables_at(spark, tables_dir), "zorder", store_root)
    work = f"{store.root}/zorder-ranks/{uuid.uuid4().hex[:12]}"
    store.replace_history(store.read_history(), layout=zorder_layout(list(columns), work))
    return store.read_history()


def snapshot_retention(
    spark: SparkSession,
    tables_dir: str,
    horizon: dt.date = DEFAULT_RETENTION_HORIZON,
    store_root: str | None = None,
) -> DataFrame:
    """Drop versions closed on or before ``horizon``; write the rest anew and switch to it."""
    store = seeded_store(spark, tables_at(spark, tables_dir), "retention", store_root)
    store.replace_history(retained(store.read_history(), horizon))
    return store.read_history()


def storage_expiry(
    spark: SparkSession,
    tables_dir: str,
    published_on: Sequence[dt.date] = DEFAULT_PUBLISHED,
    today: dt.date = DEFAULT_TODAY,
    age_days: int = DEFAULT_AGE_DAYS,
) -> DataFrame:
    """Store the history as retained on each of ``published_on``, then delete the copies that were
    superseded more than ``age_days`` before ``today``; one row per copy.

    The newest copy is the table and always stays. Each copy's rows are counted when it is written.
    """
    store, history = open_store(spark, "expiry", None), tables_at(spark, tables_dir).history()
    for day in published_on:
        store.replace_history(retained(history, day), published_on=day)
    store.copies.expire(today, age_days)
    return copy_report(spark, store.copies)


def copy_report(spark: SparkSession, copies: Copies) -> DataFrame:
    """One row per copy ever published, deleted ones included."""
    found = copies.all()
    superseded = [copy.published_on for copy in found[1:]] + [None]
    rows = [(c.number + 1, c.published_on, end, c.rows, copies.is_deleted(c)) for c, end in zip(found, superseded)]
    return spark.createDataFrame(rows, "copy_number bigint, published_on date, superseded_on date, row_count bigint, deleted boolean")


def repaired(history: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """One row per version (key and ``valid_from``), each ending where the next begins at the latest.

    Of a version's rows the last created stays, other columns breaking ties. It ends at the earliest
    end that any of them has, and is current only if it has none.
    """
    key = ["reference_date", "subsidiary", "valid_from"]
    ranked = ["created_at", "updated_at", "gmv_daily", "gmv_accumulated", "transaction_count", "snapshot_date", "sk_gmv", "valid_to", "is_current"]
    versions = history.groupBy(*key).agg(F.max(F.struct(*ranked)).alias("row"), F.min("valid_to").alias("first_end"))
    following = F.lead("valid_from").over(Window.partitionBy("reference_date", "subsidiary").orderBy("valid_from"))
    ended = versions.withColumn("end", F.least("first_end", following))
    current = F.col("end").isNull()
    same = F.col("row.valid_to").eqNullSafe(F.col("end")) & F.col("row.is_current").eqNullSafe(current)
    changed = {
        "valid_to": F.col("end"),
        "is_current": current,
        "updated_at": F.when(same, F.col("row.updated_at")).otherwise(ts_lit(run_ts)),
    }
    return ended.select(*[F.col(c) if c in key else changed.get(c, F.col(f"row.{c}")).alias(c) for c in HISTORY_COLUMNS])


def history_repair(
    spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_WRITE_TS, store_root: str | None = None
) -> DataFrame:
    """Make the history pass its integrity checks: write it repaired and switch the table to it."""
    store = seeded_store(spark, tables_at(spark, tables_dir), "repair", store_root)
    store.replace_history(repaired(store.read_history(), run_ts))
    return store.read_history()


def file_ranges(location: str, spark: SparkSession, column: Column | str) -> DataFrame:
    """Per data file of a stored history: rows and the minimum and maximum of ``column``."""
    c = F.col(column) if isinstance(column, str) else column
    df = read_history_dataset(spark, location)
    return df.groupBy(F.input_file_name().alias("file")).agg(
        F.count(F.lit(1)).alias("rows"), F.min(c).alias("lo"), F.max(c).alias("hi")
    )


# Reference SQL (DuckDB) for the default parameters.
ALL_HISTORY_SQL = "SELECT * FROM gmv_history"

RETAINED_SQL = "SELECT * FROM gmv_history WHERE valid_to IS NULL OR valid_to > DATE '2023-06-30'"

REPAIRED_SQL = """
WITH ranked AS (
  SELECT *, min(valid_to) OVER version AS first_end,
         row_number() OVER (version ORDER BY created_at DESC, updated_at DESC, gmv_daily DESC NULLS LAST,
           gmv_accumulated DESC NULLS LAST, transaction_count DESC, snapshot_date DESC, sk_gmv DESC,
           valid_to DESC NULLS LAST, is_current DESC) AS place
  FROM gmv_history WINDOW version AS (PARTITION BY reference_date, subsidiary, valid_from)
), ended AS (
  SELECT *, least(first_end, lead(valid_from) OVER (PARTITION BY reference_date, subsidiary ORDER BY valid_from)) AS ends
  FROM ranked WHERE place = 1
)
SELECT sk_gmv, reference_date, subsidiary, gmv_daily, gmv_accumulated, transaction_count, snapshot_date, valid_from,
       ends AS valid_to, ends IS NULL AS is_current, created_at,
       CASE WHEN valid_to IS NOT DISTINCT FROM ends AND is_current = (ends IS NULL) THEN updated_at
            ELSE TIMESTAMP '2024-01-01 06:00:00' END AS updated_at
FROM ended
"""

EXPIRED_COPIES_SQL = """
WITH copies AS (
  SELECT row_number() OVER (ORDER BY day) AS copy_number, day AS published_on, lead(day) OVER (ORDER BY day) AS superseded_on
  FROM (SELECT CAST(last_day(m) AS DATE) AS day FROM generate_series(DATE '2023-01-01', DATE '2023-12-01', INTERVAL 1 MONTH) AS months(m))
)
SELECT copy_number, published_on, superseded_on,
       (SELECT count(*) FROM gmv_history WHERE valid_to IS NULL OR valid_to > published_on) AS row_count,
       coalesce(superseded_on < DATE '2023-12-31' - 90, FALSE) AS deleted
FROM copies
"""

SNAPSHOT_WRITE_SQL = f"""
SELECT * FROM gmv_history WHERE snapshot_date <> DATE '2023-12-31'
UNION ALL
SELECT * FROM ({snapshots_sql(dates_values([DEFAULT_WRITE_DATE]))})
"""

SCHEMA_EVOLUTION_SQL = f"""
SELECT *, CAST(NULL AS VARCHAR) AS job_version FROM gmv_history
UNION ALL
SELECT *, 'v2' FROM ({snapshots_sql(dates_values([DEFAULT_EVOLUTION_DATE]))})
"""
