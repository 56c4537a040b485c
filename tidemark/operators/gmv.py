"""Gross merchandise value: daily series, running totals and the stamped snapshot.

GMV of a day is the sum of the latest item value over the purchases whose latest image is
released, grouped by the purchase's order date and its subsidiary. A released purchase whose item
is unknown still counts as a transaction but adds no value; a group whose values are all unknown
keeps a null GMV rather than zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import date_lit, surrogate_key, ts_lit
from tidemark.operators.cdc import known_by, released
from tidemark.operators.consolidate import attach_subsidiary, item_values, latest_states
from tidemark.schemas import HISTORY_COLUMNS, MONEY


def daily_gmv(purchases: DataFrame, items: DataFrame, extra: DataFrame) -> DataFrame:
    """``reference_date, subsidiary, gmv_daily, transaction_count`` over released purchases, from the
    latest states."""
    sold = attach_subsidiary(released(purchases.select("purchase_id", "prod_item_id", "order_date", "release_date")), extra)
    return item_values(sold.withColumnRenamed("order_date", "reference_date"), items, ["reference_date", "subsidiary"])


def producer_daily_gmv(purchases: DataFrame, items: DataFrame) -> DataFrame:
    """``reference_date, producer_id, gmv_daily, transaction_count`` over released purchases."""
    sold = released(purchases.select("producer_id", "prod_item_id", F.col("order_date").alias("reference_date"), "release_date"))
    return item_values(sold, items, ["reference_date", "producer_id"])


def with_running_gmv(daily: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Add ``gmv_accumulated``: the subsidiary's running GMV by reference date, null date first.

    The window runs per subsidiary over an already aggregated series (days x subsidiaries), so its
    few, small partitions are cheap.
    """
    w = (
        Window.partitionBy(*(extra_keys or []), "subsidiary")
        .orderBy(F.col("reference_date").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn("gmv_accumulated", F.sum("gmv_daily").over(w).cast(MONEY)).select(
        *(extra_keys or []), "reference_date", "subsidiary", "gmv_daily", "gmv_accumulated", "transaction_count"
    )


def stamp_snapshot(series: DataFrame, snapshot_date: dt.date | Column, run_ts: dt.datetime | Column) -> DataFrame:
    """Stamp a running GMV series as one current snapshot, in history column order."""
    d = snapshot_date if isinstance(snapshot_date, Column) else date_lit(snapshot_date)
    ts = run_ts if isinstance(run_ts, Column) else ts_lit(run_ts)
    return series.select(
        surrogate_key("reference_date", "subsidiary", d).alias("sk_gmv"),
        "reference_date",
        "subsidiary",
        "gmv_daily",
        "gmv_accumulated",
        "transaction_count",
        d.alias("snapshot_date"),
        d.alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"),
        ts.alias("created_at"),
        ts.alias("updated_at"),
    ).select(*HISTORY_COLUMNS)


def gmv_series(purchase: DataFrame, product_item: DataFrame, extra_info: DataFrame) -> DataFrame:
    """The running daily GMV series over the latest state of the three logs."""
    return with_running_gmv(daily_gmv(*latest_states(purchase, product_item, extra_info)))


def build_snapshot(
    purchase: DataFrame,
    product_item: DataFrame,
    extra_info: DataFrame,
    snapshot_date: dt.date,
    run_ts: dt.datetime,
) -> DataFrame:
    """The daily job's output for ``snapshot_date``: only events known by that day count."""
    logs = [known_by(df, snapshot_date) for df in (purchase, product_item, extra_info)]
    return stamp_snapshot(gmv_series(*logs), snapshot_date, run_ts)


def gmv_changes(
    purchase: DataFrame, product_item: DataFrame, extra_info: DataFrame, before: dt.date, after: dt.date
) -> DataFrame:
    """``reference_date, subsidiary, cause, purchases, gmv_change`` between what was known on two dates.

    A purchase is ``new`` if no image of it was known before, ``released`` or ``withdrawn`` if it counts
    on one date only, ``moved_out`` of its old group and ``moved_in`` to its new one, or ``revalued``.
    A group's changes add up to the difference of its daily GMV, a missing value being zero. Purchases
    are counted per pair of groups and items before they meet the item values.
    """

    def state(day: dt.date, suffix: str) -> tuple[DataFrame, DataFrame]:
        purchases, items, extra = latest_states(*[known_by(df, day) for df in (purchase, product_item, extra_info)])
        grouped = attach_subsidiary(purchases.select("purchase_id", "prod_item_id", "order_date", "release_date"), extra)
        value = F.col("purchase_value").alias(f"value_{suffix}")
        return grouped.select(
            "purchase_id",
            F.col("prod_item_id").alias(f"item_{suffix}"),
            F.col("order_date").alias(f"date_{suffix}"),
            F.col("subsidiary").alias(f"subsidiary_{suffix}"),
            F.col("release_date").isNotNull().alias(f"sold_{suffix}"),
        ), items.select(F.col("prod_item_id").alias(f"item_{suffix}"), value)

    (old, old_items), (new, new_items) = state(before, "old"), state(after, "new")
    both = new.join(old, "purchase_id", "left").where("sold_new or sold_old")
    counted = both.groupBy(*[c for c in both.columns if c != "purchase_id"]).agg(F.count(F.lit(1)).alias("purchases"))
    valued = counted.join(old_items, "item_old", "left").join(new_items, "item_new", "left")

    was, now = (F.coalesce(f"value_{suffix}", F.lit(0).cast(MONEY)) for suffix in ("old", "new"))

    def entry(cause: str, suffix: str, change: Column) -> Column:
        return F.struct(
            F.col(f"date_{suffix}").alias("reference_date"),
            F.col(f"subsidiary_{suffix}").alias("subsidiary"),
            F.lit(cause).alias("cause"),
            change.cast(MONEY).alias("change"),
        )

    moved = ~(F.col("date_old").eqNullSafe(F.col("date_new")) & F.col("subsidiary_old").eqNullSafe(F.col("subsidiary_new")))
    entries = (
        F.when(F.col("sold_old").isNull(), F.array(entry("new", "new", now)))
        .when(~F.col("sold_old"), F.array(entry("released", "new", now)))
        .when(~F.col("sold_new"), F.array(entry("withdrawn", "old", -was)))
        .when(moved, F.array(entry("moved_out", "old", -was), entry("moved_in", "new", now)))
        .when(was != now, F.array(entry("revalued", "new", now - was)))
    )
    return (
        valued.select("purchases", F.explode(entries).alias("entry"))
        .groupBy("entry.reference_date", "entry.subsidiary", "entry.cause")
        .agg(F.sum("purchases").alias("purchases"), F.sum(F.col("entry.change") * F.col("purchases")).cast(MONEY).alias("gmv_change"))
    )


def strict_daily_gmv(purchase: DataFrame, product_item: DataFrame, extra_info: DataFrame) -> DataFrame:
    """Daily GMV counting only released purchases that have both an item and extra info.

    The subsidiary is taken as stored, with no default, so a null subsidiary is its own group.
    """
    p, i, e = latest_states(purchase, product_item, extra_info)
    sold = released(p.select("purchase_id", "prod_item_id", F.col("order_date").alias("reference_date"), "release_date")).join(
        e.select("purchase_id", "subsidiary"), "purchase_id"
    )
    return item_values(sold, i, ["reference_date", "subsidiary"], how="inner").drop("transaction_count")
