"""Queries over the three change logs: scans, latest states, joins and the daily GMV series.

Each query is a function of ``(spark, tables_dir, parameters...)`` that reads the logs with their
declared schemas and returns a lazy DataFrame. The ``*_SQL`` constants state the same results in
DuckDB SQL over views named after the tables; the test suite compares the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import cdc, consolidate, gmv
from tidemark.sources.tables import tables_at

# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB). Latest state: newest image per key, ties by the tie-break columns
# descending with nulls last; exact copies collapse with DISTINCT ON.
# ---------------------------------------------------------------------------------------------

LATEST_PURCHASE_SQL = """
SELECT DISTINCT ON (purchase_id) *
FROM purchase
ORDER BY purchase_id, transaction_datetime DESC, release_date DESC NULLS LAST,
         order_date DESC NULLS LAST, prod_item_id DESC NULLS LAST, purchase_status DESC NULLS LAST,
         buyer_id DESC NULLS LAST, producer_id DESC NULLS LAST, purchase_total_value DESC NULLS LAST
"""

LATEST_ITEM_SQL = """
SELECT DISTINCT ON (prod_item_id) *
FROM product_item
ORDER BY prod_item_id, transaction_datetime DESC, purchase_value DESC NULLS LAST,
         product_id DESC NULLS LAST, item_quantity DESC NULLS LAST
"""

LATEST_EXTRA_INFO_SQL = """
SELECT DISTINCT ON (purchase_id) *
FROM purchase_extra_info
ORDER BY purchase_id, transaction_datetime DESC, subsidiary DESC NULLS LAST
"""

PURCHASE_AS_OF_SQL = """
SELECT DISTINCT ON (purchase_id) *
FROM purchase
WHERE transaction_date <= DATE '2023-03-31'
ORDER BY purchase_id, transaction_datetime DESC, release_date DESC NULLS LAST,
         order_date DESC NULLS LAST, prod_item_id DESC NULLS LAST, purchase_status DESC NULLS LAST,
         buyer_id DESC NULLS LAST, producer_id DESC NULLS LAST, purchase_total_value DESC NULLS LAST
"""

SCAN_PURCHASE_SQL = "SELECT * FROM purchase"

RELEASED_PURCHASES_SQL = f"SELECT * FROM ({LATEST_PURCHASE_SQL}) WHERE release_date IS NOT NULL"

ORDER_DATE_RANGE_SQL = """
SELECT * FROM purchase WHERE order_date BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
"""

JOIN_PURCHASE_ITEM_SQL = f"""
SELECT p.purchase_id, p.prod_item_id, p.producer_id, p.order_date, p.release_date,
       i.product_id, i.item_quantity, i.purchase_value
FROM ({LATEST_PURCHASE_SQL}) p
LEFT JOIN ({LATEST_ITEM_SQL}) i ON p.prod_item_id = i.prod_item_id
"""

DEFAULT_SUBSIDIARY_SQL = f"""
SELECT p.purchase_id, COALESCE(e.subsidiary, 'nao_informado') AS subsidiary
FROM ({LATEST_PURCHASE_SQL}) p
LEFT JOIN ({LATEST_EXTRA_INFO_SQL}) e ON p.purchase_id = e.purchase_id
"""

CONSOLIDATED_PURCHASES_SQL = f"""
SELECT p.purchase_id, p.order_date, p.release_date, i.purchase_value,
       COALESCE(e.subsidiary, 'nao_informado') AS subsidiary
FROM ({LATEST_PURCHASE_SQL}) p
LEFT JOIN ({LATEST_ITEM_SQL}) i ON p.prod_item_id = i.prod_item_id
LEFT JOIN ({LATEST_EXTRA_INFO_SQL}) e ON p.purchase_id = e.purchase_id
"""

DAILY_GMV_SQL = f"""
SELECT order_date AS reference_date, subsidiary,
       CAST(SUM(purchase_value) AS DECIMAL(18,2)) AS gmv_daily,
       CAST(COUNT(*) AS BIGINT) AS transaction_count
FROM ({CONSOLIDATED_PURCHASES_SQL})
WHERE release_date IS NOT NULL
GROUP BY order_date, subsidiary
"""

RUNNING_GMV_SQL = f"""
SELECT reference_date, subsidiary, gmv_daily,
       CAST(SUM(gmv_daily) OVER (PARTITION BY subsidiary ORDER BY reference_date ASC NULLS FIRST
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2))
           AS gmv_accumulated,
       transaction_count
FROM ({DAILY_GMV_SQL})
"""

PRODUCER_DAILY_GMV_SQL = f"""
SELECT order_date AS reference_date, producer_id,
       CAST(SUM(purchase_value) AS DECIMAL(18,2)) AS gmv_daily,
       CAST(COUNT(*) AS BIGINT) AS transaction_count
FROM ({JOIN_PURCHASE_ITEM_SQL})
WHERE release_date IS NOT NULL
GROUP BY order_date, producer_id
"""

STAMPED_SNAPSHOT_SQL = f"""
SELECT concat_ws('_', strftime(reference_date, '%Y-%m-%d'), subsidiary, '2024-06-30') AS sk_gmv,
       reference_date, subsidiary, gmv_daily, gmv_accumulated, transaction_count,
       DATE '2024-06-30' AS snapshot_date, DATE '2024-06-30' AS valid_from,
       CAST(NULL AS DATE) AS valid_to, TRUE AS is_current,
       TIMESTAMP '2024-07-01 06:00:00' AS created_at, TIMESTAMP '2024-07-01 06:00:00' AS updated_at
FROM ({RUNNING_GMV_SQL})
"""

STRICT_DAILY_GMV_SQL = f"""
SELECT p.order_date AS reference_date, e.subsidiary,
       CAST(SUM(i.purchase_value) AS DECIMAL(18,2)) AS gmv_daily
FROM ({LATEST_PURCHASE_SQL}) p
JOIN ({LATEST_ITEM_SQL}) i ON p.prod_item_id = i.prod_item_id
JOIN ({LATEST_EXTRA_INFO_SQL}) e ON p.purchase_id = e.purchase_id
WHERE p.release_date IS NOT NULL
GROUP BY p.order_date, e.subsidiary
"""

# Defaults of the parameterised queries over the logs.
DEFAULT_AS_OF = dt.date(2023, 3, 31)
DEFAULT_RANGE = (dt.date(2023, 1, 1), dt.date(2023, 1, 31))
DEFAULT_STAMP_DATE = dt.date(2024, 6, 30)
DEFAULT_STAMP_TS = dt.datetime(2024, 7, 1, 6, 0)


def cdc_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The purchase log read with its declared schema, every row kept as stored."""
    return tables_at(spark, tables_dir).purchase()


def cdc_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest whole image of every purchase."""
    return cdc.latest_purchases(tables_at(spark, tables_dir).purchase())


def cdc_latest_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest whole image of every item."""
    return cdc.latest_items(tables_at(spark, tables_dir).product_item())


def cdc_latest_extra_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest subsidiary image of every purchase id in the extra-info log."""
    return cdc.latest_extra_info(tables_at(spark, tables_dir).extra_info())


def purchase_as_of(spark: SparkSession, tables_dir: str, t: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Latest state of every purchase as known at the end of day ``t``."""
    return cdc.purchases_as_of(tables_at(spark, tables_dir).purchase(), t)


def filter_released(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases whose latest image is released."""
    return cdc.released(cdc.latest_purchases(tables_at(spark, tables_dir).purchase()))


def filter_date_range(
    spark: SparkSession, tables_dir: str, lo: dt.date = DEFAULT_RANGE[0], hi: dt.date = DEFAULT_RANGE[1]
) -> DataFrame:
    """Purchase log rows whose order date lies in ``[lo, hi]``."""
    return cdc.in_date_range(tables_at(spark, tables_dir).purchase(), "order_date", lo, hi)


def join_purchase_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every latest purchase with its latest item attached."""
    t = tables_at(spark, tables_dir)
    return consolidate.join_purchase_item(t.purchase(), t.product_item())


def default_subsidiary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every latest purchase with its subsidiary, defaulted when unknown."""
    t = tables_at(spark, tables_dir)
    return consolidate.default_subsidiary(t.purchase(), t.extra_info())


def consolidate_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One consolidated row per purchase from the latest state of all three logs."""
    t = tables_at(spark, tables_dir)
    return consolidate.consolidate_purchases(t.purchase(), t.product_item(), t.extra_info())


def gmv_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily GMV and released-purchase count per order date and subsidiary."""
    t = tables_at(spark, tables_dir)
    return gmv.daily_gmv(*consolidate.latest_states(t.purchase(), t.product_item(), t.extra_info()))


def producer_gmv_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily GMV and released-purchase count per order date and producer, for revenue shares."""
    t = tables_at(spark, tables_dir)
    purchases, items, _ = consolidate.latest_states(t.purchase(), t.product_item(), t.extra_info())
    return gmv.producer_daily_gmv(purchases, items)


def gmv_accumulated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily GMV series with each subsidiary's running GMV."""
    t = tables_at(spark, tables_dir)
    return gmv.gmv_series(t.purchase(), t.product_item(), t.extra_info())


def scd2_stamp(
    spark: SparkSession,
    tables_dir: str,
    snapshot_date: dt.date = DEFAULT_STAMP_DATE,
    run_ts: dt.datetime = DEFAULT_STAMP_TS,
) -> DataFrame:
    """The running series over every log row, stamped as the current snapshot of ``snapshot_date``."""
    t = tables_at(spark, tables_dir)
    return gmv.stamp_snapshot(gmv.gmv_series(t.purchase(), t.product_item(), t.extra_info()), snapshot_date, run_ts)


def gmv_inner_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict daily GMV: released purchases with both an item and extra info."""
    t = tables_at(spark, tables_dir)
    return gmv.strict_daily_gmv(t.purchase(), t.product_item(), t.extra_info())


def snapshots_sql(dates_relation: str) -> str:
    """Reference SQL (DuckDB) of the stamped snapshots of every date in ``dates_relation`` (a
    relation with one ``snapshot_date`` column), each from the log rows known by that date and
    stamped with the scheduled run time, 06:00 on the following day."""
    return f"""
WITH dates AS (SELECT DISTINCT snapshot_date FROM {dates_relation}),
p AS (
  SELECT DISTINCT ON (d.snapshot_date, x.purchase_id) d.snapshot_date, x.*
  FROM purchase x JOIN dates d ON x.transaction_date <= d.snapshot_date
  ORDER BY d.snapshot_date, x.purchase_id, x.transaction_datetime DESC, x.release_date DESC NULLS LAST,
           x.order_date DESC NULLS LAST, x.prod_item_id DESC NULLS LAST, x.purchase_status DESC NULLS LAST,
           x.buyer_id DESC NULLS LAST, x.producer_id DESC NULLS LAST, x.purchase_total_value DESC NULLS LAST
), i AS (
  SELECT DISTINCT ON (d.snapshot_date, x.prod_item_id) d.snapshot_date, x.*
  FROM product_item x JOIN dates d ON x.transaction_date <= d.snapshot_date
  ORDER BY d.snapshot_date, x.prod_item_id, x.transaction_datetime DESC, x.purchase_value DESC NULLS LAST,
           x.product_id DESC NULLS LAST, x.item_quantity DESC NULLS LAST
), e AS (
  SELECT DISTINCT ON (d.snapshot_date, x.purchase_id) d.snapshot_date, x.*
  FROM purchase_extra_info x JOIN dates d ON x.transaction_date <= d.snapshot_date
  ORDER BY d.snapshot_date, x.purchase_id, x.transaction_datetime DESC, x.subsidiary DESC NULLS LAST
), g AS (
  SELECT p.snapshot_date, p.order_date AS reference_date, COALESCE(e.subsidiary, 'nao_informado') AS subsidiary,
         CAST(SUM(i.purchase_value) AS DECIMAL(18,2)) AS gmv_daily, CAST(COUNT(*) AS BIGINT) AS transaction_count
  FROM p
  LEFT JOIN i ON p.snapshot_date = i.snapshot_date AND p.prod_item_id = i.prod_item_id
  LEFT JOIN e ON p.snapshot_date = e.snapshot_date AND p.purchase_id = e.purchase_id
  WHERE p.release_date IS NOT NULL
  GROUP BY p.snapshot_date, p.order_date, COALESCE(e.subsidiary, 'nao_informado')
), a AS (
  SELECT *, CAST(SUM(gmv_daily) OVER (PARTITION BY snapshot_date, subsidiary ORDER BY reference_date ASC NULLS FIRST
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS gmv_accumulated
  FROM g
)
SELECT concat_ws('_', strftime(reference_date, '%Y-%m-%d'), subsidiary, strftime(snapshot_date, '%Y-%m-%d')) AS sk_gmv,
       reference_date, subsidiary, gmv_daily, gmv_accumulated, transaction_count,
       snapshot_date, snapshot_date AS valid_from, CAST(NULL AS DATE) AS valid_to, TRUE AS is_current,
       CAST(snapshot_date + INTERVAL 1 DAY + INTERVAL 6 HOUR AS TIMESTAMP) AS created_at,
       CAST(snapshot_date + INTERVAL 1 DAY + INTERVAL 6 HOUR AS TIMESTAMP) AS updated_at
FROM a
"""


def dates_values(dates: list[dt.date]) -> str:
    """A DuckDB relation listing ``dates`` as ``snapshot_date``."""
    rows = ", ".join(f"(DATE '{d.isoformat()}')" for d in dates)
    return f"(SELECT * FROM (VALUES {rows}) t(snapshot_date))"


def islands_sql(snapshots: str, dates_relation: str) -> str:
    """Reference SQL (DuckDB) of the type 2 history folded from ``snapshots`` taken on the dates of
    ``dates_relation``: a version per run of consecutive dates with equal measures."""
    return f"""
WITH dl AS (
  SELECT snapshot_date AS d, CAST(row_number() OVER (ORDER BY snapshot_date) - 1 AS INTEGER) AS idx
  FROM (SELECT DISTINCT snapshot_date FROM {dates_relation})
), x AS (
  SELECT s.*, dl.idx FROM ({snapshots}) s JOIN dl ON s.snapshot_date = dl.d
), f AS (
  SELECT *, CASE WHEN lag(idx) OVER w IS NULL OR lag(idx) OVER w <> idx - 1
                   OR lag(gmv_daily) OVER w IS DISTINCT FROM gmv_daily
                   OR lag(gmv_accumulated) OVER w IS DISTINCT FROM gmv_accumulated
                   OR lag(transaction_count) OVER w IS DISTINCT FROM transaction_count THEN 1 ELSE 0 END AS st
  FROM x WINDOW w AS (PARTITION BY reference_date, subsidiary ORDER BY idx)
), isl AS (
  SELECT *, SUM(st) OVER (PARTITION BY reference_date, subsidiary ORDER BY idx ROWS UNBOUNDED PRECEDING) AS island FROM f
), v AS (
  SELECT reference_date, subsidiary, island, MIN(idx) AS first_idx, MAX(idx) AS last_idx,
         arg_min(struct_pack(g := gmv_daily), idx).g AS gmv_daily,
         arg_min(struct_pack(g := gmv_accumulated), idx).g AS gmv_accumulated,
         arg_min(transaction_count, idx) AS transaction_count
  FROM isl GROUP BY reference_date, subsidiary, island
)
SELECT concat_ws('_', strftime(v.reference_date, '%Y-%m-%d'), v.subsidiary, strftime(a.d, '%Y-%m-%d')) AS sk_gmv,
       v.reference_date, v.subsidiary, v.gmv_daily, v.gmv_accumulated, v.transaction_count,
       a.d AS snapshot_date, a.d AS valid_from, b.d AS valid_to, b.d IS NULL AS is_current,
       CAST(a.d + INTERVAL 1 DAY + INTERVAL 6 HOUR AS TIMESTAMP) AS created_at,
       CAST(COALESCE(b.d, a.d) + INTERVAL 1 DAY + INTERVAL 6 HOUR AS TIMESTAMP) AS updated_at
FROM v JOIN dl a ON a.idx = v.first_idx LEFT JOIN dl b ON b.idx = v.last_idx + 1
"""


DEFAULT_CHANGE_DATES = (dt.date(2023, 3, 31), dt.date(2023, 6, 30))


def gmv_change_causes(
    spark: SparkSession,
    tables_dir: str,
    before: dt.date = DEFAULT_CHANGE_DATES[0],
    after: dt.date = DEFAULT_CHANGE_DATES[1],
) -> DataFrame:
    """Why daily GMV as known on ``after`` differs from that known on ``before``, split by cause."""
    t = tables_at(spark, tables_dir)
    return gmv.gmv_changes(t.purchase(), t.product_item(), t.extra_info(), before, after)


def _known_purchases_sql(day: dt.date) -> str:
    """The consolidated purchases from log rows up to ``day``."""
    logs = ", ".join(
        f"{name} AS (SELECT * FROM main.{name} WHERE transaction_date <= DATE '{day}')"
        for name in ("purchase", "product_item", "purchase_extra_info")
    )
    return f"WITH {logs} SELECT *, COALESCE(purchase_value, 0) AS v FROM ({CONSOLIDATED_PURCHASES_SQL})"


CHANGE_CAUSES_SQL = f"""
WITH o AS ({_known_purchases_sql(DEFAULT_CHANGE_DATES[0])}),
n AS ({_known_purchases_sql(DEFAULT_CHANGE_DATES[1])}),
sold_before AS (SELECT * FROM o WHERE release_date IS NOT NULL),
sold_after AS (SELECT * FROM n WHERE release_date IS NOT NULL),
kept AS (
  SELECT b.order_date AS old_date, b.subsidiary AS old_subsidiary, b.v AS old_v, a.order_date, a.subsidiary, a.v,
         b.order_date IS DISTINCT FROM a.order_date OR b.subsidiary IS DISTINCT FROM a.subsidiary AS moved
  FROM sold_before b JOIN sold_after a USING (purchase_id)
),
entries AS (
  SELECT order_date, subsidiary, 'new' AS cause, v FROM sold_after WHERE purchase_id NOT IN (SELECT purchase_id FROM o)
  UNION ALL
  SELECT order_date, subsidiary, 'released', v FROM sold_after
  WHERE purchase_id IN (SELECT purchase_id FROM o WHERE release_date IS NULL)
  UNION ALL
  SELECT order_date, subsidiary, 'withdrawn', -v FROM sold_before
  WHERE purchase_id NOT IN (SELECT purchase_id FROM sold_after)
  UNION ALL SELECT old_date, old_subsidiary, 'moved_out', -old_v FROM kept WHERE moved
  UNION ALL SELECT order_date, subsidiary, 'moved_in', v FROM kept WHERE moved
  UNION ALL SELECT order_date, subsidiary, 'revalued', v - old_v FROM kept WHERE NOT moved AND v <> old_v
)
SELECT order_date AS reference_date, subsidiary, cause, COUNT(*) AS purchases, CAST(SUM(v) AS DECIMAL(18,2)) AS gmv_change
FROM entries GROUP BY ALL
"""
