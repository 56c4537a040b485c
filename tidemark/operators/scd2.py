"""Type 2 slowly changing history of the daily GMV series.

The business key is ``(reference_date, subsidiary)`` (a null date is a value of its own) and the
versioned measures are ``gmv_daily``, ``gmv_accumulated`` and ``transaction_count``, nulls equal.
A version covers knowledge dates from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

Three ways to build history, all with the same result on clean input:

* :func:`merge_snapshot` folds one new daily snapshot into a stored history (one full pass of
  two key joins; dirty stored rows are carried as they are).
* :func:`fold_snapshots` folds an ordered batch of snapshots at once with a gaps-and-islands pass
  per key, the batch form of repeated merges.
* :func:`backfill_snapshots` recomputes many past snapshots in one job from the raw logs, each
  from only the events known by its date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import (
    all_equal_null_safe,
    date_lit,
    run_timestamp_col,
    surrogate_key,
    ts_lit,
)
from tidemark.operators.consolidate import EXTRA_COLUMNS, ITEM_COLUMNS, PURCHASE_COLUMNS
from tidemark.operators.cdc import image_order
from tidemark.operators.gmv import with_running_gmv
from tidemark.schemas import (
    DEFAULT_SUBSIDIARY,
    EXTRA_INFO,
    HISTORY_COLUMNS,
    HISTORY_KEY,
    HISTORY_MEASURES,
    LOG_KEYS,
    LOG_TIE_BREAKS,
    MONEY,
    PRODUCT_ITEM,
    PURCHASE,
)


# ---------------------------------------------------------------------------------------------
# Reading the history
# ---------------------------------------------------------------------------------------------


def current_versions(history: DataFrame) -> DataFrame:
    """Rows flagged current; the end date is not consulted."""
    return history.where(F.col("is_current"))


def stored_up_to(history: DataFrame, t: dt.date | str) -> DataFrame:
    """Rows written by runs up to ``t``; on a table partitioned by snapshot date this prunes."""
    return history.where(F.col("snapshot_date") <= date_lit(t))


def visible_as_of(history: DataFrame, t: dt.date | str) -> DataFrame:
    """Versions visible on knowledge date ``t``: written by then, started, and not yet ended.

    The ``snapshot_date`` term is redundant with ``valid_from`` on clean history but lets the scan
    skip every partition written after ``t``.
    """
    td = date_lit(t)
    return history.where(
        (F.col("snapshot_date") <= td)
        & (F.col("valid_from") <= td)
        & (F.col("valid_to").isNull() | (F.col("valid_to") > td))
    )


def key_match(left: DataFrame, right: DataFrame) -> Column:
    """Null-safe equality of the business key between two aliased frames."""
    return all_equal_null_safe([left[k] for k in HISTORY_KEY], [right[k] for k in HISTORY_KEY])


# ---------------------------------------------------------------------------------------------
# Merging one snapshot
# ---------------------------------------------------------------------------------------------


def merge_snapshot(history: DataFrame, snapshot: DataFrame, snapshot_date: dt.date, run_ts: dt.datetime) -> DataFrame:
    """Fold the snapshot of ``snapshot_date`` into ``history``.

    A current row whose measures differ from its key's snapshot row, or whose key is missing from
    the snapshot, is closed at ``snapshot_date``. A snapshot row is inserted unless some current row
    of its key already has equal measures. Every other row passes unchanged, repeats included.
    Merging the same snapshot twice changes nothing. The caller checks that ``snapshot_date`` is
    later than every stored one.
    """
    d = date_lit(snapshot_date)
    ts = ts_lit(run_ts)
    h = history.select(*HISTORY_COLUMNS)
    s = snapshot.select(*HISTORY_KEY, *HISTORY_MEASURES)

    current = h.where(F.col("is_current"))
    others = h.where(~F.col("is_current") | F.col("is_current").isNull())

    # Each current row, with whether its key's snapshot row carries equal measures.
    cur = current.alias("c")
    snap = s.alias("s")
    assessed = cur.join(snap, key_match(cur, snap), "left").select(
        *[F.col(f"c.{c}") for c in HISTORY_COLUMNS],
        all_equal_null_safe(
            [F.col(f"c.{m}") for m in HISTORY_MEASURES], [F.col(f"s.{m}") for m in HISTORY_MEASURES]
        ).alias("_keep"),
    )
    closing = ~F.col("_keep")
    changed = {
        "valid_to": F.when(closing, d).otherwise(F.col("valid_to")),
        "is_current": F.when(closing, F.lit(False)).otherwise(F.col("is_current")),
        "updated_at": F.when(closing, ts).otherwise(F.col("updated_at")),
    }
    assessed_rows = assessed.select(*[changed.get(c, F.col(c)).alias(c) for c in HISTORY_COLUMNS])

    # Snapshot rows that no current row already represents.
    full = snapshot.select(*HISTORY_COLUMNS).alias("n")
    same = current.select(*HISTORY_KEY, *HISTORY_MEASURES).alias("c")
    inserted = full.join(
        same,
        key_match(full, same)
        & all_equal_null_safe([F.col(f"n.{m}") for m in HISTORY_MEASURES], [F.col(f"c.{m}") for m in HISTORY_MEASURES]),
        "left_anti",
    )
    return others.unionByName(assessed_rows).unionByName(inserted)


def without_runs_since(history: DataFrame, first_faulty: dt.date) -> DataFrame:
    """``history`` as it was before the run of ``first_faulty``.

    Rows inserted by runs from that date on are left out, and versions that those runs closed are open
    again, last changed when they were created.
    """
    d = date_lit(first_faulty)
    earlier = history.where(F.coalesce(F.col("snapshot_date") < d, F.lit(True))).select(*HISTORY_COLUMNS)
    reopened = F.coalesce(F.col("valid_to") >= d, F.lit(False))
    changed = {
        "valid_to": F.when(~reopened, F.col("valid_to")),
        "is_current": reopened | F.col("is_current"),
        "updated_at": F.when(reopened, F.col("created_at")).otherwise(F.col("updated_at")),
    }
    return earlier.select(*[changed.get(c, F.col(c)).alias(c) for c in HISTORY_COLUMNS])


# ---------------------------------------------------------------------------------------------
# Folding many snapshots at once (gaps and islands)
# ---------------------------------------------------------------------------------------------


# Of each current row of a history, what its key and measures don't tell.
_STORED_ROWS = (
    "array<struct<sk_gmv:string,valid_from:date,created_at:timestamp_ntz,updated_at:timestamp_ntz,snapshot_date:date>>"
)


def _dates_array(dates: list[dt.date]) -> Column:
    return F.array(*[date_lit(d) for d in dates])


def fold_snapshots(
    snapshots: DataFrame,
    dates: list[dt.date],
    history: DataFrame | None = None,
) -> DataFrame:
    """History after merging the snapshots of ``dates`` (ascending, distinct) one by one.

    ``snapshots`` holds rows of all those dates (``snapshot_date`` tells which) with one row per key
    and date. ``history``, if given, must be older than every date, and a key's current rows must
    agree in their measures, as they do after any merge; repeated ones end together. A key opens a version where it first appears, and again wherever its measures
    differ from the previous date's or it returns after an absence; a version ends at the first
    date that does not continue it. ``created_at`` is the run time of the opening date and
    ``updated_at`` that of the closing date.

    Every key is handled in its own window partition holding at most ``len(dates) + 1`` rows, so
    the work spreads over keys and no partition grows with the data volume.
    """
    dates = sorted(set(dates))
    n = len(dates)
    arr = _dates_array(dates)
    idx_of = F.array_position(arr, F.col("snapshot_date")).cast("int") - 1

    points = snapshots.select(
        *HISTORY_KEY, *HISTORY_MEASURES, idx_of.alias("_idx"), F.array().cast(_STORED_ROWS).alias("_stored")
    )
    passthrough = None
    if history is not None:
        h = history.select(*HISTORY_COLUMNS)
        open_rows = h.where(F.col("is_current"))
        passthrough = h.where(~F.col("is_current") | F.col("is_current").isNull())
        stored = F.struct("sk_gmv", "valid_from", "created_at", "updated_at", "snapshot_date")
        points = open_rows.groupBy(*HISTORY_KEY, *HISTORY_MEASURES).agg(
            F.lit(-1).alias("_idx"), F.collect_list(stored).cast(_STORED_ROWS).alias("_stored")
        ).unionByName(points)

    w = Window.partitionBy(*HISTORY_KEY).orderBy("_idx")
    prev_same = all_equal_null_safe(
        [F.lag(m).over(w) for m in HISTORY_MEASURES], [F.col(m) for m in HISTORY_MEASURES]
    )
    starts = points.withColumn(
        "_start",
        F.when(F.lag("_idx").over(w).isNull(), 1)
        .when(F.lag("_idx").over(w) != F.col("_idx") - 1, 1)
        .when(~prev_same, 1)
        .otherwise(0),
    )
    islands = starts.withColumn("_island", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    first = F.min_by(F.struct(*HISTORY_MEASURES, "_stored"), F.col("_idx"))
    versions = islands.groupBy(*HISTORY_KEY, "_island").agg(
        F.min("_idx").alias("_first"), F.max("_idx").alias("_last"), first.alias("_v")
    ).withColumn("_old", F.explode_outer("_v._stored"))

    end_idx = F.col("_last") + 1
    valid_to = F.when(end_idx < n, F.element_at(arr, end_idx + 1))
    opened_here = F.col("_first") >= 0
    valid_from = F.when(opened_here, F.element_at(arr, F.col("_first") + 1)).otherwise(F.col("_old.valid_from"))
    created = F.when(opened_here, run_timestamp_col(valid_from)).otherwise(F.col("_old.created_at"))
    snap = F.when(opened_here, valid_from).otherwise(F.col("_old.snapshot_date"))
    updated = (
        F.when(valid_to.isNotNull(), run_timestamp_col(valid_to))
        .when(opened_here, created)
        .otherwise(F.col("_old.updated_at"))
    )
    sk = F.when(opened_here, surrogate_key("reference_date", "subsidiary", valid_from)).otherwise(F.col("_old.sk_gmv"))
    result = versions.select(
        sk.alias("sk_gmv"),
        "reference_date",
        "subsidiary",
        *[F.col(f"_v.{m}").alias(m) for m in HISTORY_MEASURES],
        snap.alias("snapshot_date"),
        valid_from.alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        created.alias("created_at"),
        updated.alias("updated_at"),
    ).select(*HISTORY_COLUMNS)
    return result if passthrough is None else passthrough.unionByName(result)


# ---------------------------------------------------------------------------------------------
# Recomputing many snapshots from the logs
# ---------------------------------------------------------------------------------------------


def _bucket_calendar(spark: SparkSession, dates: list[dt.date]) -> DataFrame:
    """Map every calendar day after the first date up to the last to the index of the first
    snapshot date on or after it. Its size is the span of the dates in days, fixed by the caller."""
    arr = _dates_array(dates)
    first, last = dates[0], dates[-1]
    span = (last - first).days
    day = F.date_add(date_lit(first), F.col("id").cast("int"))
    return spark.range(1, span + 1).select(
        day.alias("transaction_date"),
        F.size(F.filter(arr, lambda x: x < day)).alias("_bucket"),
    )


def _image_buckets(
    log: DataFrame, name: str, columns: list[str], dates: list[dt.date], calendar: DataFrame
) -> DataFrame:
    """Newest image of each key per snapshot index ``_start`` at which the key has new images.

    Each row joins the first snapshot index that can see it; per key and index only the newest
    image survives, computed as a partial aggregate so that hot keys are reduced before the
    shuffle. The image stays in force until the key's next ``_start``; a key seen once is seen at
    every later index.
    """
    key = LOG_KEYS[name]
    rows = log.where(F.col("transaction_date") <= date_lit(dates[-1])).select("transaction_date", *columns)
    # Days up to the first snapshot are not in the calendar and belong to index 0.
    bucketed = rows.join(F.broadcast(calendar), "transaction_date", "left").drop("transaction_date")
    bucketed = bucketed.withColumn("_bucket", F.coalesce("_bucket", F.lit(0)))
    payload = [c for c in columns if c != key]
    order = image_order(bucketed.select(*columns), key, LOG_TIE_BREAKS[name], "transaction_datetime")
    newest = bucketed.groupBy(key, "_bucket").agg(F.max(F.struct(*order)).alias("_w"))
    # A late delivery may carry an older image, which must not replace the one in force.
    known = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    winners = newest.withColumn("_w", F.max("_w").over(known))
    return winners.select(key, *[F.col(f"_w.{c}").alias(c) for c in payload], F.col("_bucket").alias("_start"))


def _released_segments(purchases: DataFrame, extra: DataFrame, n: int) -> DataFrame:
    """Intervals ``[_start, _end)`` over which a purchase's consolidated fields (item, order date,
    release, subsidiary) stay the same, kept where the purchase is released.

    Purchase and extra-info images of one purchase are merged by a sweep over their start indexes:
    each side's payload is carried forward to the next start of either side. When both sides start
    at one index, the first of the two rows spans nothing and is dropped. Extra info seen before
    its purchase yields no segment. The window holds at most two rows per purchase and index.
    """
    p_type = "struct<prod_item_id:bigint,order_date:date,release_date:date>"
    e_type = "struct<subsidiary:string>"
    p = purchases.select(
        "purchase_id", "_start", F.lit(0).alias("_side"),
        F.struct("prod_item_id", "order_date", "release_date").alias("_p"), F.lit(None).cast(e_type).alias("_e"),
    )
    e = extra.select(
        "purchase_id", "_start", F.lit(1).alias("_side"),
        F.lit(None).cast(p_type).alias("_p"), F.struct("subsidiary").alias("_e"),
    )
    w = Window.partitionBy("purchase_id").orderBy("_start", "_side")
    carried = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    segments = p.unionByName(e).select(
        "_start",
        F.coalesce(F.lead("_start").over(w), F.lit(n)).alias("_end"),
        F.last("_p", ignorenulls=True).over(carried).alias("_p"),
        F.last("_e", ignorenulls=True).over(carried).alias("_e"),
    )
    return segments.where((F.col("_start") < F.col("_end")) & F.col("_p.release_date").isNotNull()).select(
        "_start",
        "_end",
        F.col("_p.prod_item_id").alias("prod_item_id"),
        F.col("_p.order_date").alias("reference_date"),
        F.coalesce(F.col("_e.subsidiary"), F.lit(DEFAULT_SUBSIDIARY)).alias("subsidiary"),
    )


def _item_values(items: DataFrame) -> DataFrame:
    """Value changes of each item: ``(prod_item_id, _idx, _value)`` at every index where the item
    got a newer image, plus a null value at index 0 when the item appears later, so that an item's
    value is known at every index from its events."""
    w = Window.partitionBy("prod_item_id").orderBy("_start")
    versions = items.select(
        "prod_item_id", "purchase_value", "_start", F.lag("_start").over(w).isNull().alias("_first")
    )
    known = versions.select("prod_item_id", F.col("_start").alias("_idx"), F.col("purchase_value").alias("_value"))
    before = versions.where(F.col("_first") & (F.col("_start") > 0)).select(
        "prod_item_id", F.lit(0).alias("_idx"), F.lit(None).cast(MONEY).alias("_value")
    )
    return known.unionByName(before)


def _group_changes(segments: DataFrame, values: DataFrame, n: int) -> DataFrame:
    """Changes of (value sum, valued count, purchases) per (date, subsidiary) group and index.

    Segments are first reduced to coverage changes per (item, group, index): how many released
    purchases of the group point at the item from that index on. That is a partial aggregate, so
    an item shared by many purchases becomes at most one row per group and index. The item's
    value changes then join each (item, group) it covers, and a sweep per (item, group), over at
    most two rows per snapshot index, carries count and value forward; the group's measures from
    that item are count x value, and only their changes are emitted. No segment is ever paired
    with an item version.
    """
    g = ["prod_item_id", "reference_date", "subsidiary"]
    starts = segments.select(*g, F.col("_start").alias("_idx"), F.lit(1).cast("long").alias("_dc"))
    ends = segments.where(F.col("_end") < n).select(*g, F.col("_end").alias("_idx"), F.lit(-1).cast("long").alias("_dc"))
    coverage = starts.unionByName(ends).groupBy(*g, "_idx").agg(F.sum("_dc").alias("_dc"))
    pairs = coverage.select(*g).distinct()
    value_type = "struct<v:decimal(18,2)>"
    count_events = coverage.select(*g, "_idx", "_dc", F.lit(None).cast(value_type).alias("_val"), F.lit(0).alias("_kind"))
    value_events = pairs.join(values, "prod_item_id").select(
        *g, "_idx", F.lit(0).cast("long").alias("_dc"), F.struct(F.col("_value").alias("v")).alias("_val"), F.lit(1).alias("_kind")
    )
    w = Window.partitionBy(*g).orderBy("_idx", "_kind")
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = count_events.unionByName(value_events).select(
        *g,
        "_idx",
        F.sum("_dc").over(so_far).alias("_count"),
        F.last("_val", ignorenulls=True).over(so_far).alias("_val"),
        F.coalesce(F.lead("_idx").over(w), F.lit(n)).alias("_next"),
    )
    # The state at the end of each index: the last event row of that index.
    at_end = swept.where(F.col("_next") != F.col("_idx"))
    value = F.col("_val.v")
    levels = at_end.select(
        *g,
        "_idx",
        F.when(value.isNotNull(), F.col("_count") * value).otherwise(F.lit(0)).cast("decimal(38,2)").alias("_v"),
        F.when(value.isNotNull(), F.col("_count")).otherwise(F.lit(0)).cast("long").alias("_nn"),
        F.col("_count").cast("long").alias("_c"),
    )
    wl = Window.partitionBy(*g).orderBy("_idx")
    return levels.select(
        "reference_date",
        "subsidiary",
        "_idx",
        (F.col("_v") - F.coalesce(F.lag("_v").over(wl), F.lit(0))).cast("decimal(38,2)").alias("_v"),
        (F.col("_nn") - F.coalesce(F.lag("_nn").over(wl), F.lit(0))).alias("_nn"),
        (F.col("_c") - F.coalesce(F.lag("_c").over(wl), F.lit(0))).alias("_c"),
    )


def backfill_snapshots(
    purchase: DataFrame,
    product_item: DataFrame,
    extra_info: DataFrame,
    dates: list[dt.date],
) -> DataFrame:
    """Snapshots of every date in ``dates``, each built from log rows with ``transaction_date <= d``.

    Equals :func:`tidemark.operators.gmv.build_snapshot` run once per date with
    ``run_ts = run_timestamp(d)``, in one job whose work grows with the number of versions rather
    than with (purchases x dates):

    1. each log becomes the newest image per key and snapshot index where the key changed;
    2. purchase and subsidiary versions are swept into released segments per purchase;
    3. segments become coverage changes per (item, date, subsidiary), which meet the item's value
       changes in a sweep per (item, group) (:func:`_group_changes`);
    4. running sums of the resulting changes per group give the group's measures at every index,
       expanded only over indexes where the group exists.
    """
    dates = sorted(set(dates))
    n = len(dates)
    spark = purchase.sparkSession
    calendar = _bucket_calendar(spark, dates)
    arr = _dates_array(dates)

    p = _image_buckets(purchase, PURCHASE, PURCHASE_COLUMNS, dates, calendar)
    i = _image_buckets(product_item, PRODUCT_ITEM, ITEM_COLUMNS, dates, calendar)
    e = _image_buckets(extra_info, EXTRA_INFO, EXTRA_COLUMNS, dates, calendar)

    item_changes = _group_changes(_released_segments(p, e, n), _item_values(i), n)
    changes = item_changes.groupBy("reference_date", "subsidiary", "_idx").agg(
        F.sum("_v").alias("_v"), F.sum("_nn").alias("_nn"), F.sum("_c").alias("_c")
    )
    wg = Window.partitionBy("reference_date", "subsidiary").orderBy("_idx")
    running = wg.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = changes.select(
        "reference_date",
        "subsidiary",
        F.col("_idx").alias("_at"),
        F.coalesce(F.lead("_idx").over(wg), F.lit(n)).alias("_until"),
        F.sum("_v").over(running).alias("_v"),
        F.sum("_nn").over(running).alias("_nn"),
        F.sum("_c").over(running).alias("_c"),
    ).where(F.col("_c") > 0)
    daily = levels.select(
        F.explode(F.sequence(F.col("_at"), F.col("_until") - 1)).alias("_idx"),
        "reference_date",
        "subsidiary",
        F.when(F.col("_nn") > 0, F.col("_v")).cast(MONEY).alias("gmv_daily"),
        F.col("_c").cast("long").alias("transaction_count"),
    )
    series = with_running_gmv(daily, ["_idx"])
    snap = F.element_at(arr, F.col("_idx") + 1)
    ts = run_timestamp_col(snap)
    return series.select(
        surrogate_key("reference_date", "subsidiary", snap).alias("sk_gmv"),
        "reference_date",
        "subsidiary",
        "gmv_daily",
        "gmv_accumulated",
        "transaction_count",
        snap.alias("snapshot_date"),
        snap.alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"),
        ts.alias("created_at"),
        ts.alias("updated_at"),
    )
