"""Joins of the three latest states into one row per purchase.

The purchase and extra-info states both come out of an aggregation on ``purchase_id``, so their
join reuses that hash partitioning instead of shuffling again; only the item join re-shuffles the
purchases, on ``prod_item_id``. Both joins are left joins: a purchase is never lost because its
item or its subsidiary is missing. No side is broadcast by hint, since every state grows with the
number of purchases; adaptive execution picks a broadcast at run time when a side is small.
The purchases of a widely shared item are dealt over several tasks, each with its copy of the item
(:func:`spread_over_items`). Reports that only add up values count the purchases of an item first
(:func:`item_values`), so such an item reaches the join as one row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import subsidiary_or_default
from tidemark.operators.cdc import latest_extra_info, latest_items, latest_purchases
from tidemark.schemas import MONEY

# Columns each reduction needs: time, key and tie-breaks, plus what the consumers read.
PURCHASE_COLUMNS = [
    "transaction_datetime",
    "purchase_id",
    "buyer_id",
    "prod_item_id",
    "order_date",
    "release_date",
    "producer_id",
    "purchase_total_value",
    "purchase_status",
]
ITEM_COLUMNS = ["transaction_datetime", "prod_item_id", "product_id", "item_quantity", "purchase_value"]
EXTRA_COLUMNS = ["transaction_datetime", "purchase_id", "subsidiary"]
# An item with more than one in this many purchase images is dealt over several tasks.
SLICES = 1000


def latest_states(purchase: DataFrame, product_item: DataFrame, extra_info: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Latest purchase, item and extra-info states, pruned to the columns the joins use."""
    return (
        latest_purchases(purchase.select(*PURCHASE_COLUMNS)),
        latest_items(product_item.select(*ITEM_COLUMNS)),
        latest_extra_info(extra_info.select(*EXTRA_COLUMNS)),
    )


def shared_items(purchase: DataFrame) -> DataFrame:
    """``prod_item_id`` and ``_copies`` of the items in more than one in ``SLICES`` images of the log.

    Fewer than ``SLICES`` items can exceed that share, whatever the size of the log, so the result is
    safe to broadcast. An item gets one copy for each such share it has.
    """
    share = F.count(F.lit(1)) * SLICES / purchase.agg(F.count(F.lit(1))).scalar()
    return purchase.where(F.col("prod_item_id").isNotNull()).groupBy("prod_item_id").agg(F.ceil(share).cast("int").alias("_copies")).where("_copies > 1")


def spread_over_items(purchases: DataFrame, items: DataFrame, shared: DataFrame, how: str = "left") -> DataFrame:
    """``purchases`` joined with ``items`` on ``prod_item_id``, without one task per widely shared item.

    The purchases of an item in ``shared`` are dealt over its copies; those without an item id match
    nothing and are dealt over all tasks.
    """
    shared = F.broadcast(shared)
    copies = F.when(F.col("prod_item_id").isNull(), F.lit(SLICES)).otherwise(F.coalesce("_copies", F.lit(1)))
    dealt = purchases.join(shared, "prod_item_id", "left").withColumn(
        "_slice", F.pmod(F.xxhash64("purchase_id"), copies).cast("int")
    )
    copied = items.join(shared, "prod_item_id", "left").withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), F.coalesce("_copies", F.lit(1)) - 1))
    )
    return dealt.drop("_copies").join(copied.drop("_copies"), ["prod_item_id", "_slice"], how).drop("_slice")


def attach_items(purchases: DataFrame, items: DataFrame, shared: DataFrame) -> DataFrame:
    """Every purchase with its latest item's product, quantity and value (null when unknown)."""
    i = items.select("prod_item_id", "product_id", "item_quantity", "purchase_value")
    return spread_over_items(purchases, i, shared)


def item_values(purchases: DataFrame, items: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """``keys``, ``gmv_daily`` and ``transaction_count`` over ``purchases`` by their items' values.

    Purchases are counted per item and group before they meet the items. A purchase whose item or
    value is unknown counts without adding value (``how="inner"`` leaves out unknown items); a group without any value has a null sum.
    """
    counted = purchases.groupBy("prod_item_id", *keys).agg(F.count(F.lit(1)).alias("_purchases"))
    valued = counted.join(items.select("prod_item_id", "purchase_value"), "prod_item_id", how)
    return valued.groupBy(*keys).agg(
        F.sum(F.col("purchase_value") * F.col("_purchases")).cast(MONEY).alias("gmv_daily"),
        F.sum("_purchases").alias("transaction_count"),
    )


def join_purchase_item(purchase: DataFrame, product_item: DataFrame) -> DataFrame:
    """One row per purchase of the latest state, with its latest item's columns attached."""
    p = latest_purchases(purchase.select(*PURCHASE_COLUMNS))
    i = latest_items(product_item.select(*ITEM_COLUMNS))
    return attach_items(p, i, shared_items(purchase)).select(
        "purchase_id",
        "prod_item_id",
        "producer_id",
        "order_date",
        "release_date",
        "product_id",
        "item_quantity",
        "purchase_value",
    )


def attach_subsidiary(purchases: DataFrame, extra: DataFrame) -> DataFrame:
    """Every purchase with its latest subsidiary, defaulted when absent or null."""
    e = extra.select("purchase_id", F.col("subsidiary").alias("_subsidiary"))
    return purchases.join(e, "purchase_id", "left").withColumn(
        "subsidiary", subsidiary_or_default("_subsidiary")
    ).drop("_subsidiary")


def default_subsidiary(purchase: DataFrame, extra_info: DataFrame) -> DataFrame:
    """``purchase_id, subsidiary`` for every purchase of the latest state."""
    p = latest_purchases(purchase.select(*PURCHASE_COLUMNS)).select("purchase_id")
    e = latest_extra_info(extra_info.select(*EXTRA_COLUMNS))
    return attach_subsidiary(p, e).select("purchase_id", "subsidiary")


def consolidate_states(
    purchases: DataFrame, items: DataFrame, extra: DataFrame, purchase_log: DataFrame | None = None
) -> DataFrame:
    """``purchase_id, order_date, release_date, purchase_value, subsidiary`` from latest states.

    Widely shared items are looked for in ``purchase_log``, by default in ``purchases`` themselves.
    """
    p = purchases.select("purchase_id", "prod_item_id", "order_date", "release_date")
    with_subsidiary = attach_subsidiary(p, extra)
    shared = shared_items(purchases if purchase_log is None else purchase_log)
    return attach_items(with_subsidiary, items, shared).select(
        "purchase_id", "order_date", "release_date", "purchase_value", "subsidiary"
    )


def consolidate_purchases(purchase: DataFrame, product_item: DataFrame, extra_info: DataFrame) -> DataFrame:
    """One consolidated row per purchase from the latest state of all three logs."""
    return consolidate_states(*latest_states(purchase, product_item, extra_info), purchase_log=purchase)
