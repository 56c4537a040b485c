"""Reduction of change-data-capture logs to their latest state.

Each log row is a whole image of one entity. The latest state keeps, per natural key, the image
with the greatest ``transaction_datetime``; images at the same instant are ordered by a list of
tie-break columns, greater values winning and nulls losing. Images that remain tied are exact
copies, so the result does not depend on input order.

The reduction is an aggregation, ``max(struct(order..., rest...))`` per key, rather than a
``row_number`` window: the aggregate is computed partially on every map task before the shuffle,
so a key that holds a large share of the log (a recurring purchase) ships one row per task
instead of all its images to a single reducer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.schemas import EXTRA_INFO, LOG_KEYS, LOG_TIE_BREAKS, PRODUCT_ITEM, PURCHASE

_WINNER = "_latest"


def image_order(df: DataFrame, key: str, tie_breaks: list[str], time_col: str) -> list[str]:
    """Column order that ranks the images of one key: time, tie-breaks, then every other column."""
    first = [time_col, *tie_breaks]
    return first + [c for c in df.columns if c not in first and c != key]


def ranked_image(df: DataFrame, key: str, tie_breaks: list[str], time_col: str) -> Column:
    """A struct whose natural ordering (nulls lowest) ranks images of one key, newest greatest."""
    return F.struct(*[F.col(c) for c in image_order(df, key, tie_breaks, time_col)])


def latest_images(
    df: DataFrame,
    key: str,
    tie_breaks: list[str],
    time_col: str = "transaction_datetime",
) -> DataFrame:
    """One row per ``key``: the newest whole image, ties broken by ``tie_breaks`` descending.

    Null keys form one group, like any other value.
    """
    winner = ranked_image(df, key, tie_breaks, time_col)
    reduced = df.groupBy(key).agg(F.max(winner).alias(_WINNER))
    return reduced.select(*[(F.col(key) if c == key else F.col(f"{_WINNER}.{c}")).alias(c) for c in df.columns])


def known_by(df: DataFrame, as_of: dt.date | str | Column, date_col: str = "transaction_date") -> DataFrame:
    """Rows of a log already emitted at the end of day ``as_of``; pushed down to the scan."""
    bound = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")
    return df.where(F.col(date_col) <= bound)


def latest_purchases(purchase: DataFrame) -> DataFrame:
    """Latest image of every purchase."""
    return latest_images(purchase, LOG_KEYS[PURCHASE], LOG_TIE_BREAKS[PURCHASE])


def latest_items(product_item: DataFrame) -> DataFrame:
    """Latest image of every item."""
    return latest_images(product_item, LOG_KEYS[PRODUCT_ITEM], LOG_TIE_BREAKS[PRODUCT_ITEM])


def latest_extra_info(extra_info: DataFrame) -> DataFrame:
    """Latest subsidiary image of every purchase present in the extra-info log, orphans included."""
    return latest_images(extra_info, LOG_KEYS[EXTRA_INFO], LOG_TIE_BREAKS[EXTRA_INFO])


def latest_of(name: str, df: DataFrame) -> DataFrame:
    """Latest state of the log called ``name``."""
    return latest_images(df, LOG_KEYS[name], LOG_TIE_BREAKS[name])


def purchases_as_of(purchase: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The latest state of every purchase as known at the end of day ``as_of``."""
    return latest_purchases(known_by(purchase, as_of))


def released(purchases: DataFrame) -> DataFrame:
    """Purchases whose (latest) image carries a release date, whatever that date is."""
    return purchases.where(F.col("release_date").isNotNull())


def in_date_range(df: DataFrame, column: str, lo: dt.date | str, hi: dt.date | str) -> DataFrame:
    """Rows whose ``column`` lies in ``[lo, hi]``, compared as whole dates; nulls fall outside."""
    c = F.col(column).cast("date")
    return df.where(c.between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
