"""Producer and product revenue rankings over the latest purchase and item states.

Revenue is the latest item value of each purchase. Rankings are exact top-k: ties go to the lower
id (nulls last) so that exactly ``min(k, candidates)`` rows come back. A global top-k becomes a
``TakeOrderedAndProject`` (each task keeps its best k, one task merges them); a per-group top-k is
a ``row_number`` filter, which Spark turns into a group limit applied before and after the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.cdc import known_by
from tidemark.operators.consolidate import join_purchase_item as attach_latest_items
from tidemark.schemas import MONEY
from tidemark.sources.tables import tables_at

DEFAULT_YEAR = 2021
DEFAULT_TOP_PRODUCERS = 50
DEFAULT_TOP_PRODUCTS = 2
DEFAULT_CLOSING = dt.date(2022, 1, 31)


def producers_by_released_revenue(purchases_with_items: DataFrame, year: int, k: int) -> DataFrame:
    """The ``k`` producers with most revenue released in ``year``."""
    lo, hi = dt.date(year, 1, 1), dt.date(year, 12, 31)
    in_year = purchases_with_items.where(F.col("release_date").between(F.lit(lo), F.lit(hi)))
    revenue = in_year.groupBy("producer_id").agg(F.sum("purchase_value").cast(MONEY).alias("total_revenue"))
    return revenue.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("producer_id").asc_nulls_last()).limit(k)


def products_per_producer(purchases_with_items: DataFrame, k: int) -> DataFrame:
    """Each producer's ``k`` products of highest revenue, released or not."""
    revenue = purchases_with_items.groupBy("producer_id", "product_id").agg(
        F.sum("purchase_value").cast(MONEY).alias("total_revenue")
    )
    w = Window.partitionBy("producer_id").orderBy(
        F.col("total_revenue").desc_nulls_last(), F.col("product_id").asc_nulls_last()
    )
    return (
        revenue.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= k)
        .select("producer_id", "product_id", "total_revenue")
        .orderBy(F.col("producer_id").asc_nulls_last(), F.col("total_revenue").desc_nulls_last())
    )


def top_producers(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR, k: int = DEFAULT_TOP_PRODUCERS) -> DataFrame:
    """Top ``k`` producers by revenue released in ``year``."""
    t = tables_at(spark, tables_dir)
    return producers_by_released_revenue(attach_latest_items(t.purchase(), t.product_item()), year, k)


def top_products_per_producer(spark: SparkSession, tables_dir: str, k: int = DEFAULT_TOP_PRODUCTS) -> DataFrame:
    """Each producer's top ``k`` products by all-time revenue."""
    t = tables_at(spark, tables_dir)
    return products_per_producer(attach_latest_items(t.purchase(), t.product_item()), k)


def top_producers_as_of(
    spark: SparkSession,
    tables_dir: str,
    year: int = DEFAULT_YEAR,
    k: int = DEFAULT_TOP_PRODUCERS,
    closing: dt.date = DEFAULT_CLOSING,
) -> DataFrame:
    """Top producers of ``year`` as the logs stood at the end of ``closing``."""
    t = tables_at(spark, tables_dir)
    joined = attach_latest_items(known_by(t.purchase(), closing), known_by(t.product_item(), closing))
    return producers_by_released_revenue(joined, year, k)


# Reference SQL (DuckDB) for the default parameters.
_LATEST = """
WITH p AS (
  SELECT DISTINCT ON (purchase_id) * FROM purchase {cut}
  ORDER BY purchase_id, transaction_datetime DESC, release_date DESC NULLS LAST,
           order_date DESC NULLS LAST, prod_item_id DESC NULLS LAST, purchase_status DESC NULLS LAST,
           buyer_id DESC NULLS LAST, producer_id DESC NULLS LAST, purchase_total_value DESC NULLS LAST
), i AS (
  SELECT DISTINCT ON (prod_item_id) * FROM product_item {cut}
  ORDER BY prod_item_id, transaction_datetime DESC, purchase_value DESC NULLS LAST,
           product_id DESC NULLS LAST, item_quantity DESC NULLS LAST
), j AS (
  SELECT p.producer_id, p.release_date, i.product_id, i.purchase_value
  FROM p LEFT JOIN i ON p.prod_item_id = i.prod_item_id
)
"""

_TOP_PRODUCERS = """
SELECT producer_id, CAST(SUM(purchase_value) AS DECIMAL(18,2)) AS total_revenue
FROM j WHERE release_date BETWEEN DATE '2021-01-01' AND DATE '2021-12-31'
GROUP BY producer_id
ORDER BY total_revenue DESC NULLS LAST, producer_id ASC NULLS LAST
LIMIT 50
"""

TOP_PRODUCERS_SQL = _LATEST.format(cut="") + _TOP_PRODUCERS
TOP_PRODUCERS_AS_OF_SQL = _LATEST.format(cut="WHERE transaction_date <= DATE '2022-01-31'") + _TOP_PRODUCERS

TOP_PRODUCTS_PER_PRODUCER_SQL = _LATEST.format(cut="") + """
, r AS (
  SELECT producer_id, product_id, CAST(SUM(purchase_value) AS DECIMAL(18,2)) AS total_revenue
  FROM j GROUP BY producer_id, product_id
)
SELECT producer_id, product_id, total_revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY producer_id
                               ORDER BY total_revenue DESC NULLS LAST, product_id ASC NULLS LAST) AS rk
  FROM r
) WHERE rk <= 2
"""
