"""Profiles of the change logs: hot keys, arrival lag, withdrawn releases, subsidiary moves and
the trace of one purchase.

Per-key questions are answered with aggregates that Spark computes partially before the shuffle,
so a key holding a large share of a log (the recurring purchase) never lands whole on one task.
Where an order within a key matters (consecutive subsidiary changes), the key's images are split
by day and the days are joined back through one summary row each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.cdc import ranked_image
from tidemark.schemas import EXTRA_INFO, LOG_KEYS, LOG_TIE_BREAKS, PRODUCT_ITEM, PURCHASE
from tidemark.sources.tables import tables_at

DEFAULT_HOT_KEYS = 10
DEFAULT_TRACED_PURCHASE = 900000001

# Lag buckets of purchase images, in days from order date to emission: (label, low, high).
LAG_BUCKETS = [
    ("negative", None, -1),
    ("0", 0, 0),
    ("1-7", 1, 7),
    ("8-30", 8, 30),
    ("31-90", 31, 90),
    ("91-365", 91, 365),
    ("over_365", 366, None),
]
UNKNOWN_LAG = "unknown"


def hot_keys(logs: list[tuple[str, DataFrame]], k: int) -> DataFrame:
    """Per log, the ``k`` natural keys with most images and their share of the log's rows."""
    counts, totals = None, None
    for name, df in logs:
        key = LOG_KEYS[name]
        c = df.groupBy(F.col(key).alias("natural_key")).agg(F.count(F.lit(1)).alias("images")).withColumn(
            "source", F.lit(name)
        )
        # An ordered limit per log leaves k rows to number, however many keys there are.
        c = c.orderBy(F.col("images").desc(), F.col("natural_key").asc_nulls_last()).limit(k)
        t = df.agg(F.count(F.lit(1)).alias("_rows")).withColumn("source", F.lit(name))
        counts = c if counts is None else counts.unionByName(c)
        totals = t if totals is None else totals.unionByName(t)
    w = Window.partitionBy("source").orderBy(F.col("images").desc(), F.col("natural_key").asc_nulls_last())
    top = counts.withColumn("key_rank", F.row_number().over(w))
    # One row per log: a broadcast whose size is fixed by the number of logs.
    return top.join(F.broadcast(totals), "source").select(
        "source",
        F.col("key_rank").cast("long"),
        F.col("natural_key").cast("long"),
        F.col("images").cast("long"),
        (F.col("images") / F.col("_rows")).cast("double").alias("share"),
    )


def lag_profile(purchase: DataFrame) -> DataFrame:
    """Rows and distinct purchases per arrival-lag bucket; all buckets always present."""
    lag = F.datediff("transaction_date", "order_date")
    bucket = F.when(lag.isNull(), F.lit(UNKNOWN_LAG))
    for label, lo, hi in LAG_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (lag >= lo)
        if hi is not None:
            cond = cond & (lag <= hi)
        bucket = bucket.when(cond, F.lit(label))
    per = purchase.groupBy(bucket.alias("lag_bucket")).agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("purchase_id").alias("purchases")
    )
    labels = [label for label, _, _ in LAG_BUCKETS] + [UNKNOWN_LAG]
    spark = purchase.sparkSession
    all_buckets = spark.range(1).select(
        F.posexplode(F.array(*[F.lit(x) for x in labels])).alias("_pos", "lag_bucket")
    )
    # Eight labels against at most eight aggregated rows.
    filled = F.broadcast(all_buckets).join(per, "lag_bucket", "left")
    total = F.sum(F.coalesce(F.col("row_count"), F.lit(0))).over(Window.partitionBy())
    return filled.select(
        "lag_bucket",
        F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.col("purchases"), F.lit(0)).cast("long").alias("purchases"),
        F.coalesce(F.col("row_count") / F.when(total > 0, total), F.lit(0.0)).cast("double").alias("share"),
        "_pos",
    ).orderBy("_pos").drop("_pos")


def withdrawn_releases(purchase: DataFrame) -> DataFrame:
    """Purchases released in some image but not in their newest one."""
    image = ranked_image(purchase, LOG_KEYS[PURCHASE], LOG_TIE_BREAKS[PURCHASE], "transaction_datetime")
    per = purchase.groupBy("purchase_id").agg(
        F.max(image).alias("_newest"),
        F.max(F.when(F.col("release_date").isNotNull(), image)).alias("_released"),
    )
    return per.where(F.col("_newest.release_date").isNull() & F.col("_released").isNotNull()).select(
        "purchase_id",
        F.col("_newest.order_date").alias("order_date"),
        F.col("_released.release_date").alias("last_release_date"),
        F.col("_released.transaction_datetime").alias("released_at"),
        F.col("_newest.transaction_datetime").alias("withdrawn_at"),
        F.col("_newest.purchase_status").alias("purchase_status"),
    )


def reassignments(extra_info: DataFrame) -> DataFrame:
    """Purchases whose subsidiary changed between consecutive extra-info images.

    Images are ordered by time, then subsidiary ascending with null first. The order never crosses
    back over a day, so the sequence of one purchase splits into days: a window per (purchase, day)
    counts the changes inside each day and keeps the day's first and last image, and a second
    window over those day summaries (one row per day) adds a change wherever a day starts with a
    different subsidiary than the previous day ended with. No task ever holds more than one day
    of one purchase's images, however many images a recurring purchase has. Exact repeats of
    (purchase, time, subsidiary) sit next to each other and never count as a change, so a partial
    aggregate collapses them first.
    """
    # The day of the image itself: an image may be delivered under another log date.
    extra_info = extra_info.withColumn("transaction_date", F.to_date("transaction_datetime"))
    distinct_images = extra_info.groupBy("purchase_id", "transaction_date", "transaction_datetime", "subsidiary").agg(
        F.count(F.lit(1)).alias("_n")
    )
    in_day = Window.partitionBy("purchase_id", "transaction_date").orderBy(
        "transaction_datetime", F.col("subsidiary").asc_nulls_first()
    )
    flagged = distinct_images.withColumn(
        "_change",
        F.when(F.row_number().over(in_day) == 1, 0)
        .when(F.lag("subsidiary").over(in_day).eqNullSafe(F.col("subsidiary")), 0)
        .otherwise(1),
    )
    order = F.struct("transaction_datetime", F.col("subsidiary").isNotNull(), "subsidiary")
    image = F.struct("subsidiary", "transaction_datetime")
    days = flagged.groupBy("purchase_id", "transaction_date").agg(
        F.sum("_n").alias("_images"),
        F.sum("_change").alias("_changes"),
        F.min_by(image, order).alias("_first"),
        F.max_by(image, order).alias("_last"),
    )
    across = Window.partitionBy("purchase_id").orderBy("transaction_date")
    prev_last = F.lag("_last").over(across)
    boundary = F.when(prev_last.isNull(), 0).when(
        prev_last["subsidiary"].eqNullSafe(F.col("_first.subsidiary")), 0
    ).otherwise(1)
    per_day = days.withColumn("_changes", F.col("_changes") + boundary)
    per = per_day.groupBy("purchase_id").agg(
        F.sum("_images").cast("long").alias("images"),
        F.sum("_changes").cast("long").alias("changes"),
        F.min_by("_first", "transaction_date").alias("_first"),
        F.max_by("_last", "transaction_date").alias("_last"),
    )
    return per.where(F.col("changes") >= 1).select(
        "purchase_id",
        "images",
        "changes",
        F.col("_first.subsidiary").alias("first_subsidiary"),
        F.col("_first.transaction_datetime").alias("first_at"),
        F.col("_last.subsidiary").alias("latest_subsidiary"),
        F.col("_last.transaction_datetime").alias("latest_at"),
    )


def trace(purchase: DataFrame, product_item: DataFrame, extra_info: DataFrame, purchase_id: int) -> DataFrame:
    """Every image of one purchase across the three logs, in time order."""
    pid = F.lit(purchase_id).cast("long")
    p = purchase.where(F.col("purchase_id") == pid)
    from_purchase = p.select(
        F.lit(PURCHASE).alias("source"), "transaction_datetime", "purchase_id", "prod_item_id", "order_date",
        "release_date", "purchase_status", F.lit(None).cast("string").alias("subsidiary"),
        F.lit(None).cast("decimal(18,2)").alias("purchase_value"),
    )
    from_extra = extra_info.where(F.col("purchase_id") == pid).select(
        F.lit(EXTRA_INFO).alias("source"), "transaction_datetime", "purchase_id",
        F.lit(None).cast("long").alias("prod_item_id"), F.lit(None).cast("date").alias("order_date"),
        F.lit(None).cast("date").alias("release_date"), F.lit(None).cast("string").alias("purchase_status"),
        "subsidiary", F.lit(None).cast("decimal(18,2)").alias("purchase_value"),
    )
    items_of_purchase = p.where(F.col("prod_item_id").isNotNull()).select("prod_item_id").distinct()
    from_items = product_item.join(items_of_purchase, "prod_item_id", "left_semi").select(
        F.lit(PRODUCT_ITEM).alias("source"), "transaction_datetime", pid.alias("purchase_id"), "prod_item_id",
        F.lit(None).cast("date").alias("order_date"), F.lit(None).cast("date").alias("release_date"),
        F.lit(None).cast("string").alias("purchase_status"), F.lit(None).cast("string").alias("subsidiary"),
        "purchase_value",
    )
    return from_purchase.unionByName(from_extra).unionByName(from_items).orderBy("transaction_datetime", "source")


def cdc_hot_keys(spark: SparkSession, tables_dir: str, k: int = DEFAULT_HOT_KEYS) -> DataFrame:
    """Top ``k`` keys by image count in each log."""
    t = tables_at(spark, tables_dir)
    return hot_keys([(PURCHASE, t.purchase()), (PRODUCT_ITEM, t.product_item()), (EXTRA_INFO, t.extra_info())], k)


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late purchase images arrive relative to their order date."""
    return lag_profile(tables_at(spark, tables_dir).purchase())


def release_withdrawals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases whose release was withdrawn in their newest image."""
    return withdrawn_releases(tables_at(spark, tables_dir).purchase())


def subsidiary_reassignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases whose subsidiary changed over their extra-info images."""
    return reassignments(tables_at(spark, tables_dir).extra_info())


def purchase_trace(spark: SparkSession, tables_dir: str, purchase_id: int = DEFAULT_TRACED_PURCHASE) -> DataFrame:
    """Every image of one purchase across the three logs."""
    t = tables_at(spark, tables_dir)
    return trace(t.purchase(), t.product_item(), t.extra_info(), purchase_id)


# Reference SQL (DuckDB).
HOT_KEYS_SQL = """
WITH c AS (
  SELECT 'purchase' AS source, purchase_id AS natural_key, COUNT(*) AS images, SUM(COUNT(*)) OVER () AS total FROM purchase GROUP BY purchase_id
  UNION ALL SELECT 'product_item', prod_item_id, COUNT(*), SUM(COUNT(*)) OVER () FROM product_item GROUP BY prod_item_id
  UNION ALL SELECT 'purchase_extra_info', purchase_id, COUNT(*), SUM(COUNT(*)) OVER () FROM purchase_extra_info GROUP BY purchase_id
), r AS (
  SELECT *, row_number() OVER (PARTITION BY source ORDER BY images DESC, natural_key ASC NULLS LAST) AS key_rank FROM c
)
SELECT source, CAST(key_rank AS BIGINT) AS key_rank, CAST(natural_key AS BIGINT) AS natural_key,
       CAST(images AS BIGINT) AS images, CAST(images AS DOUBLE) / CAST(total AS DOUBLE) AS share
FROM r WHERE key_rank <= 10
"""

LAG_PROFILE_SQL = """
WITH b AS (
  SELECT purchase_id, CASE
    WHEN order_date IS NULL THEN 'unknown'
    WHEN transaction_date - order_date < 0 THEN 'negative'
    WHEN transaction_date - order_date = 0 THEN '0'
    WHEN transaction_date - order_date <= 7 THEN '1-7'
    WHEN transaction_date - order_date <= 30 THEN '8-30'
    WHEN transaction_date - order_date <= 90 THEN '31-90'
    WHEN transaction_date - order_date <= 365 THEN '91-365'
    ELSE 'over_365' END AS lag_bucket
  FROM purchase
), labels AS (
  SELECT * FROM (VALUES ('negative'), ('0'), ('1-7'), ('8-30'), ('31-90'), ('91-365'), ('over_365'), ('unknown')) t(lag_bucket)
), agg AS (
  SELECT lag_bucket, COUNT(*) AS n, COUNT(DISTINCT purchase_id) AS p FROM b GROUP BY lag_bucket
)
SELECT l.lag_bucket, CAST(COALESCE(n, 0) AS BIGINT) AS row_count, CAST(COALESCE(p, 0) AS BIGINT) AS purchases,
       COALESCE(CAST(n AS DOUBLE) / (SELECT COUNT(*) FROM purchase), 0.0) AS share
FROM labels l LEFT JOIN agg a ON l.lag_bucket = a.lag_bucket
"""

_RANKED_PURCHASES = """
SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY transaction_datetime DESC, release_date DESC NULLS LAST,
         order_date DESC NULLS LAST, prod_item_id DESC NULLS LAST, purchase_status DESC NULLS LAST,
         buyer_id DESC NULLS LAST, producer_id DESC NULLS LAST, purchase_total_value DESC NULLS LAST) AS rk
FROM purchase
"""

WITHDRAWN_RELEASES_SQL = f"""
WITH r AS ({_RANKED_PURCHASES}),
newest AS (SELECT * FROM r WHERE rk = 1 AND release_date IS NULL),
rel AS (SELECT DISTINCT ON (purchase_id) * FROM r WHERE release_date IS NOT NULL ORDER BY purchase_id, rk)
SELECT n.purchase_id, n.order_date, rel.release_date AS last_release_date, rel.transaction_datetime AS released_at,
       n.transaction_datetime AS withdrawn_at, n.purchase_status
FROM newest n JOIN rel ON n.purchase_id = rel.purchase_id
"""

REASSIGNMENTS_SQL = """
WITH o AS (
  SELECT purchase_id, transaction_datetime, subsidiary,
         row_number() OVER (PARTITION BY purchase_id ORDER BY transaction_datetime, subsidiary ASC NULLS FIRST) AS pos,
         COUNT(*) OVER (PARTITION BY purchase_id) AS images
  FROM purchase_extra_info
), c AS (
  SELECT *, CASE WHEN pos = 1 THEN 0
                 WHEN lag(subsidiary) OVER (PARTITION BY purchase_id ORDER BY pos) IS NOT DISTINCT FROM subsidiary THEN 0
                 ELSE 1 END AS ch
  FROM o
)
SELECT purchase_id, CAST(MAX(images) AS BIGINT) AS images, CAST(SUM(ch) AS BIGINT) AS changes,
       arg_min(struct_pack(s := subsidiary), pos).s AS first_subsidiary, arg_min(transaction_datetime, pos) AS first_at,
       arg_max(struct_pack(s := subsidiary), pos).s AS latest_subsidiary, arg_max(transaction_datetime, pos) AS latest_at
FROM c GROUP BY purchase_id HAVING SUM(ch) >= 1
"""

TRACE_SQL = """
SELECT 'purchase' AS source, transaction_datetime, purchase_id, prod_item_id, order_date, release_date,
       purchase_status, CAST(NULL AS VARCHAR) AS subsidiary, CAST(NULL AS DECIMAL(18,2)) AS purchase_value
FROM purchase WHERE purchase_id = 900000001
UNION ALL
SELECT 'purchase_extra_info', transaction_datetime, purchase_id, NULL, NULL, NULL, NULL, subsidiary, NULL
FROM purchase_extra_info WHERE purchase_id = 900000001
UNION ALL
SELECT 'product_item', transaction_datetime, 900000001, prod_item_id, NULL, NULL, NULL, NULL, purchase_value
FROM product_item WHERE prod_item_id IN (SELECT prod_item_id FROM purchase WHERE purchase_id = 900000001 AND prod_item_id IS NOT NULL)
"""
