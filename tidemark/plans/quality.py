"""Data-quality checks on the history and the change logs, and run monitoring.

Integrity checks return the offending keys or rows, so an empty result means healthy. Counting
checks return one row per rule or per log, always all of them, so that a dashboard sees zeros.
Nothing here collects rows to the driver or pairs rows within a group: overlaps are counted with
a sweep over interval start and end events, which is linear in the versions of a key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import all_equal_null_safe, date_lit, run_timestamp
from tidemark.operators.cdc import latest_purchases
from tidemark.operators.consolidate import shared_items, spread_over_items
from tidemark.operators.gmv import build_snapshot
from tidemark.operators.scd2 import current_versions, key_match
from tidemark.plans.logs import dates_values, snapshots_sql
from tidemark.schemas import EXTRA_INFO, HISTORY_KEY, HISTORY_MEASURES, PRODUCT_ITEM, PURCHASE
from tidemark.sources.tables import Tables, tables_at

DEFAULT_RECONCILE_DATE = dt.date(2023, 12, 31)
DEFAULT_RUN_DATE = dt.date(2024, 6, 30)
ANOMALY_WINDOW_DAYS = 7
ANOMALY_DEVIATIONS = 3.0


# ---------------------------------------------------------------------------------------------
# History integrity
# ---------------------------------------------------------------------------------------------


def duplicate_current_keys(history: DataFrame) -> DataFrame:
    """Business keys with more than one current version."""
    return (
        current_versions(history)
        .groupBy(*HISTORY_KEY)
        .agg(F.count(F.lit(1)).alias("qtd_registros_correntes"))
        .where(F.col("qtd_registros_correntes") > 1)
    )


def repeated_surrogate_keys(history: DataFrame) -> DataFrame:
    """Surrogate keys stored in more than one row, compared as stored text."""
    return history.groupBy("sk_gmv").agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)


def _violated(rule: Column) -> Column:
    return ~F.coalesce(rule, F.lit(False))


def row_rules() -> list[tuple[str, Column]]:
    """Declared row rules of the history: name and the predicate a healthy row satisfies."""
    return [
        ("subsidiary_not_null", F.col("subsidiary").isNotNull()),
        ("reference_date_not_null", F.col("reference_date").isNotNull()),
        ("count_positive", F.col("transaction_count") > 0),
        ("valid_from_is_snapshot", F.col("valid_from") == F.col("snapshot_date")),
        ("interval_ordered", F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))),
        ("current_matches_end", F.col("is_current") == F.col("valid_to").isNull()),
    ]


def rule_violations(history: DataFrame, rules: list[tuple[str, Column]] | None = None) -> DataFrame:
    """One row per rule with the number of rows breaking it; a null test counts as broken."""
    rules = row_rules() if rules is None else rules
    counts = history.agg(*[F.count_if(_violated(pred)).alias(name) for name, pred in rules])
    stacked = ", ".join(f"'{name}', `{name}`" for name, _ in rules)
    return counts.select(F.expr(f"stack({len(rules)}, {stacked}) AS (rule_name, violations)")).select(
        "rule_name", F.col("violations").cast("long")
    )


def overlapping_versions(history: DataFrame) -> DataFrame:
    """Keys with at least one pair of versions sharing a knowledge day.

    Each non-empty version ``[valid_from, valid_to)`` becomes a +1 event at its start and a -1
    event at its end (none when open). Sorted per key by time, ends before starts at the same
    day, the running sum before a start event is the number of versions still open there, each
    of which overlaps it; summing those over start events counts overlapping pairs exactly.
    """
    keyed = history.select(*HISTORY_KEY, "valid_from", "valid_to")
    versions = keyed.groupBy(*HISTORY_KEY).agg(F.count(F.lit(1)).alias("versions"))
    live = keyed.where(F.col("valid_from").isNotNull() & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))))
    starts = live.select(*HISTORY_KEY, F.col("valid_from").alias("_at"), F.lit(1).alias("_kind"), F.lit(1).alias("_step"))
    ends = live.where(F.col("valid_to").isNotNull()).select(
        *HISTORY_KEY, F.col("valid_to").alias("_at"), F.lit(0).alias("_kind"), F.lit(-1).alias("_step")
    )
    # Starts at the same day may come in any order: together they add the same sum.
    w = Window.partitionBy(*HISTORY_KEY).orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, -1)
    events = starts.unionByName(ends).withColumn("_open_before", F.coalesce(F.sum("_step").over(w), F.lit(0)))
    pairs = (
        events.where(F.col("_kind") == 1)
        .groupBy(*HISTORY_KEY)
        .agg(F.sum("_open_before").cast("long").alias("overlapping_pairs"))
        .where(F.col("overlapping_pairs") > 0)
    )
    v, p = versions.alias("v"), pairs.alias("p")
    return p.join(v, key_match(p, v), "inner").select(
        F.col("p.reference_date").alias("reference_date"),
        F.col("p.subsidiary").alias("subsidiary"),
        F.col("v.versions").cast("long").alias("versions"),
        "overlapping_pairs",
    )


def reconcile(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Keys where the stored current history and a recomputed snapshot disagree."""
    s = stored.select(*HISTORY_KEY, *HISTORY_MEASURES).alias("s")
    r = recomputed.select(*HISTORY_KEY, *HISTORY_MEASURES).alias("r")
    joined = s.join(r, key_match(s, r), "full").withColumn("_s", F.col("s.subsidiary").isNotNull()).withColumn(
        "_r", F.col("r.subsidiary").isNotNull()
    )
    # Subsidiary is never null on either side, so its presence tells which side exists.
    agree = all_equal_null_safe([F.col(f"s.{m}") for m in HISTORY_MEASURES], [F.col(f"r.{m}") for m in HISTORY_MEASURES])
    status = F.when(~F.col("_r"), "only_stored").when(~F.col("_s"), "only_recomputed").otherwise("different")
    return joined.where(~(F.col("_s") & F.col("_r") & agree)).select(
        F.coalesce(F.col("s.reference_date"), F.col("r.reference_date")).alias("reference_date"),
        F.coalesce(F.col("s.subsidiary"), F.col("r.subsidiary")).alias("subsidiary"),
        status.alias("status"),
        F.col("s.gmv_daily").alias("stored_gmv_daily"),
        F.col("r.gmv_daily").alias("recomputed_gmv_daily"),
        F.col("s.gmv_accumulated").alias("stored_gmv_accumulated"),
        F.col("r.gmv_accumulated").alias("recomputed_gmv_accumulated"),
        F.col("s.transaction_count").alias("stored_transaction_count"),
        F.col("r.transaction_count").alias("recomputed_transaction_count"),
    )


# ---------------------------------------------------------------------------------------------
# Change-log checks and monitoring
# ---------------------------------------------------------------------------------------------


def orphan_references(purchase: DataFrame, product_item: DataFrame, extra_info: DataFrame) -> DataFrame:
    """Purchases whose item never arrived and extra info about purchases never seen."""
    latest = latest_purchases(purchase)
    known_items = product_item.select("prod_item_id").distinct()
    missing_items = (
        latest.where(F.col("prod_item_id").isNotNull())
        .transform(lambda named: spread_over_items(named, known_items, shared_items(purchase), "left_anti"))
        .select(F.lit("purchase_item").alias("relation"), "purchase_id", "prod_item_id")
    )
    known_purchases = purchase.select("purchase_id").distinct()
    unknown_purchases = (
        extra_info.select("purchase_id")
        .distinct()
        .join(known_purchases, "purchase_id", "left_anti")
        .select(F.lit("extra_info_purchase").alias("relation"), "purchase_id", F.lit(None).cast("long").alias("prod_item_id"))
    )
    return missing_items.unionByName(unknown_purchases)


def _logs(tables: Tables) -> list[tuple[str, DataFrame]]:
    return [(PURCHASE, tables.purchase()), (PRODUCT_ITEM, tables.product_item()), (EXTRA_INFO, tables.extra_info())]


def delivery_metrics(logs: list[tuple[str, DataFrame]], run_date: dt.date) -> DataFrame:
    """Per log: rows delivered on ``run_date``, rows known by then, latest day seen and its lag."""
    d = date_lit(run_date)
    out = None
    for name, df in logs:
        td = F.col("transaction_date")
        row = df.where(td <= d).agg(
            F.count_if(td == d).cast("long").alias("rows_in_run"),
            F.count(F.lit(1)).cast("long").alias("rows_known"),
            F.max(td).alias("latest_date"),
        ).select(
            F.lit(name).alias("source"),
            "rows_in_run",
            "rows_known",
            "latest_date",
            F.datediff(d, F.col("latest_date")).cast("int").alias("lag_days"),
        )
        out = row if out is None else out.unionByName(row)
    return out


def volume_anomalies(logs: list[tuple[str, DataFrame]], window_days: int = ANOMALY_WINDOW_DAYS, deviations: float = ANOMALY_DEVIATIONS) -> DataFrame:
    """Per log and calendar day, the day's row count against the previous ``window_days`` days.

    Days without rows count as zero, so the calendar is generated from each log's first to last
    day. Counting is a partial aggregate; the windows then run over one row per day and log.
    """
    daily = None
    for name, df in logs:
        c = df.groupBy("transaction_date").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("source"), F.col("transaction_date").alias("log_date"), "row_count"
        )
        daily = c if daily is None else daily.unionByName(c)
    spans = daily.groupBy("source").agg(F.min("log_date").alias("_lo"), F.max("log_date").alias("_hi"))
    calendar = spans.select("source", F.explode(F.sequence("_lo", "_hi")).alias("log_date"))
    filled = calendar.join(daily, ["source", "log_date"], "left").withColumn(
        "row_count", F.coalesce(F.col("row_count"), F.lit(0)).cast("long")
    )
    w = Window.partitionBy("source").orderBy("log_date").rowsBetween(-window_days, -1)
    # Exact integer moments of the previous days, so that the flag does not depend on rounding:
    # |x - S/n| > k * sqrt((nQ - S^2) / (n(n-1)))  <=>  (nx - S)^2 (n-1) > k^2 n (nQ - S^2).
    wide = "decimal(38,0)"
    n = F.count("row_count").over(w).cast(wide)
    s = F.sum("row_count").over(w).cast(wide)
    q = F.sum(F.col("row_count").cast(wide) * F.col("row_count").cast(wide)).over(w).cast(wide)
    stats = filled.select("source", "log_date", "row_count", n.alias("_n"), s.alias("_s"), q.alias("_q"))
    spread = F.col("_n") * F.col("_q") - F.col("_s") * F.col("_s")
    mean = F.when(F.col("_n") > 0, F.col("_s").cast("double") / F.col("_n").cast("double"))
    std = F.when(F.col("_n") > 1, F.sqrt(spread.cast("double") / (F.col("_n") * (F.col("_n") - 1)).cast("double")))
    gap = F.col("_n") * F.col("row_count").cast(wide) - F.col("_s")
    k2 = F.lit(deviations * deviations).cast("decimal(38,6)")
    exceeds = (gap * gap * (F.col("_n") - 1)).cast("decimal(38,6)") > k2 * (F.col("_n") * spread).cast("decimal(38,6)")
    flag = F.coalesce(F.when(F.col("_n") > 1, exceeds), F.lit(False))
    stats = stats.withColumn("mean_prev7", mean.cast("double")).withColumn("stddev_prev7", std.cast("double"))
    return stats.select("source", "log_date", "row_count", "mean_prev7", "stddev_prev7", flag.alias("is_anomaly"))


# ---------------------------------------------------------------------------------------------
# Queries
# ---------------------------------------------------------------------------------------------


def check_duplicate_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business keys with more than one current version."""
    return duplicate_current_keys(tables_at(spark, tables_dir).history())


def check_unique_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surrogate keys stored more than once."""
    return repeated_surrogate_keys(tables_at(spark, tables_dir).history())


def check_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of each declared row rule."""
    return rule_violations(tables_at(spark, tables_dir).history())


def check_history_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose version intervals overlap."""
    return overlapping_versions(tables_at(spark, tables_dir).history())


def check_orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References between the logs that point at nothing."""
    t = tables_at(spark, tables_dir)
    return orphan_references(t.purchase(), t.product_item(), t.extra_info())


def history_reconcile(spark: SparkSession, tables_dir: str, snapshot_date: dt.date = DEFAULT_RECONCILE_DATE) -> DataFrame:
    """Keys where the stored current history disagrees with a recomputation at ``snapshot_date``."""
    t = tables_at(spark, tables_dir)
    fresh = build_snapshot(t.purchase(), t.product_item(), t.extra_info(), snapshot_date, run_timestamp(snapshot_date))
    return reconcile(current_versions(t.history()), fresh)


def run_metrics(spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Delivery metrics of the three logs for ``run_date``."""
    return delivery_metrics(_logs(tables_at(spark, tables_dir)), run_date)


def volume_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily delivered volume per log, flagged when far from the previous week's."""
    return volume_anomalies(_logs(tables_at(spark, tables_dir)))


# Reference SQL (DuckDB).
DUPLICATE_CURRENT_SQL = """
SELECT reference_date, subsidiary, CAST(COUNT(*) AS BIGINT) AS qtd_registros_correntes
FROM gmv_history WHERE is_current GROUP BY reference_date, subsidiary HAVING COUNT(*) > 1
"""

REPEATED_SK_SQL = """
SELECT sk_gmv, CAST(COUNT(*) AS BIGINT) AS row_count FROM gmv_history GROUP BY sk_gmv HAVING COUNT(*) > 1
"""

RULE_VIOLATIONS_SQL = """
SELECT rule_name, CAST(violations AS BIGINT) AS violations FROM (
  SELECT 1 AS o, 'subsidiary_not_null' AS rule_name, COUNT(*) FILTER (WHERE NOT COALESCE(subsidiary IS NOT NULL, FALSE)) AS violations FROM gmv_history
  UNION ALL SELECT 2, 'reference_date_not_null', COUNT(*) FILTER (WHERE NOT COALESCE(reference_date IS NOT NULL, FALSE)) FROM gmv_history
  UNION ALL SELECT 3, 'count_positive', COUNT(*) FILTER (WHERE NOT COALESCE(transaction_count > 0, FALSE)) FROM gmv_history
  UNION ALL SELECT 4, 'valid_from_is_snapshot', COUNT(*) FILTER (WHERE NOT COALESCE(valid_from = snapshot_date, FALSE)) FROM gmv_history
  UNION ALL SELECT 5, 'interval_ordered', COUNT(*) FILTER (WHERE NOT COALESCE(valid_to IS NULL OR valid_to > valid_from, FALSE)) FROM gmv_history
  UNION ALL SELECT 6, 'current_matches_end', COUNT(*) FILTER (WHERE NOT COALESCE(is_current = (valid_to IS NULL), FALSE)) FROM gmv_history
) ORDER BY o
"""

# Brute force over all pairs of a key; fine for a test oracle, not for the job itself.
OVERLAPPING_VERSIONS_SQL = """
WITH h AS (
  SELECT row_number() OVER () AS rid, reference_date, subsidiary, valid_from, valid_to FROM gmv_history
), live AS (
  SELECT * FROM h WHERE valid_to IS NULL OR valid_to > valid_from
), pairs AS (
  SELECT a.reference_date, a.subsidiary, COUNT(*) AS n
  FROM live a JOIN live b
    ON a.reference_date IS NOT DISTINCT FROM b.reference_date AND a.subsidiary = b.subsidiary AND a.rid < b.rid
  WHERE a.valid_from < COALESCE(b.valid_to, DATE '9999-12-31') AND b.valid_from < COALESCE(a.valid_to, DATE '9999-12-31')
  GROUP BY a.reference_date, a.subsidiary
), v AS (
  SELECT reference_date, subsidiary, COUNT(*) AS versions FROM gmv_history GROUP BY reference_date, subsidiary
)
SELECT p.reference_date, p.subsidiary, CAST(v.versions AS BIGINT) AS versions, CAST(p.n AS BIGINT) AS overlapping_pairs
FROM pairs p JOIN v ON p.reference_date IS NOT DISTINCT FROM v.reference_date AND p.subsidiary = v.subsidiary
"""

ORPHAN_REFERENCES_SQL = """
WITH p AS (
  SELECT DISTINCT ON (purchase_id) * FROM purchase
  ORDER BY purchase_id, transaction_datetime DESC, release_date DESC NULLS LAST,
           order_date DESC NULLS LAST, prod_item_id DESC NULLS LAST, purchase_status DESC NULLS LAST,
           buyer_id DESC NULLS LAST, producer_id DESC NULLS LAST, purchase_total_value DESC NULLS LAST
)
SELECT 'purchase_item' AS relation, purchase_id, prod_item_id FROM p
WHERE prod_item_id IS NOT NULL AND prod_item_id NOT IN (SELECT prod_item_id FROM product_item WHERE prod_item_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'extra_info_purchase', purchase_id, CAST(NULL AS BIGINT) FROM purchase_extra_info
WHERE purchase_id NOT IN (SELECT purchase_id FROM purchase)
"""

DELIVERY_METRICS_SQL = """
SELECT source, CAST(rows_in_run AS BIGINT) AS rows_in_run, CAST(rows_known AS BIGINT) AS rows_known,
       latest_date, CAST(DATE '2024-06-30' - latest_date AS INTEGER) AS lag_days
FROM (
  SELECT 'purchase' AS source, COUNT(*) FILTER (WHERE transaction_date = DATE '2024-06-30') AS rows_in_run,
         COUNT(*) FILTER (WHERE transaction_date <= DATE '2024-06-30') AS rows_known,
         MAX(transaction_date) FILTER (WHERE transaction_date <= DATE '2024-06-30') AS latest_date FROM purchase
  UNION ALL
  SELECT 'product_item', COUNT(*) FILTER (WHERE transaction_date = DATE '2024-06-30'),
         COUNT(*) FILTER (WHERE transaction_date <= DATE '2024-06-30'),
         MAX(transaction_date) FILTER (WHERE transaction_date <= DATE '2024-06-30') FROM product_item
  UNION ALL
  SELECT 'purchase_extra_info', COUNT(*) FILTER (WHERE transaction_date = DATE '2024-06-30'),
         COUNT(*) FILTER (WHERE transaction_date <= DATE '2024-06-30'),
         MAX(transaction_date) FILTER (WHERE transaction_date <= DATE '2024-06-30') FROM purchase_extra_info
)
"""

VOLUME_ANOMALY_SQL = """
WITH d AS (
  SELECT 'purchase' AS source, transaction_date AS log_date, COUNT(*) AS n FROM purchase GROUP BY 2
  UNION ALL SELECT 'product_item', transaction_date, COUNT(*) FROM product_item GROUP BY 2
  UNION ALL SELECT 'purchase_extra_info', transaction_date, COUNT(*) FROM purchase_extra_info GROUP BY 2
), c AS (
  SELECT source, CAST(unnest(generate_series(MIN(log_date), MAX(log_date), INTERVAL 1 DAY)) AS DATE) AS log_date
  FROM d GROUP BY source
), f AS (
  SELECT c.source, c.log_date, CAST(COALESCE(d.n, 0) AS BIGINT) AS row_count
  FROM c LEFT JOIN d ON c.source = d.source AND c.log_date = d.log_date
), s AS (
  SELECT *, CAST(COUNT(row_count) OVER w AS HUGEINT) AS n, CAST(SUM(row_count) OVER w AS HUGEINT) AS sx,
         CAST(SUM(CAST(row_count AS HUGEINT) * row_count) OVER w AS HUGEINT) AS sq
  FROM f WINDOW w AS (PARTITION BY source ORDER BY log_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT source, log_date, row_count,
       CASE WHEN n > 0 THEN CAST(sx AS DOUBLE) / CAST(n AS DOUBLE) END AS mean_prev7,
       CASE WHEN n > 1 THEN sqrt(CAST(n * sq - sx * sx AS DOUBLE) / CAST(n * (n - 1) AS DOUBLE)) END AS stddev_prev7,
       COALESCE(n > 1 AND (n * row_count - sx) * (n * row_count - sx) * (n - 1) > 9 * n * (n * sq - sx * sx), FALSE) AS is_anomaly
FROM s
"""

RECONCILE_SQL_TEMPLATE = """
WITH s AS (SELECT reference_date, subsidiary, gmv_daily, gmv_accumulated, transaction_count FROM gmv_history WHERE is_current),
r AS ({recomputed})
SELECT COALESCE(s.reference_date, r.reference_date) AS reference_date, COALESCE(s.subsidiary, r.subsidiary) AS subsidiary,
       CASE WHEN r.subsidiary IS NULL THEN 'only_stored' WHEN s.subsidiary IS NULL THEN 'only_recomputed' ELSE 'different' END AS status,
       s.gmv_daily AS stored_gmv_daily, r.gmv_daily AS recomputed_gmv_daily,
       s.gmv_accumulated AS stored_gmv_accumulated, r.gmv_accumulated AS recomputed_gmv_accumulated,
       s.transaction_count AS stored_transaction_count, r.transaction_count AS recomputed_transaction_count
FROM s FULL OUTER JOIN r ON s.reference_date IS NOT DISTINCT FROM r.reference_date AND s.subsidiary = r.subsidiary
WHERE NOT (s.subsidiary IS NOT NULL AND r.subsidiary IS NOT NULL
           AND s.gmv_daily IS NOT DISTINCT FROM r.gmv_daily AND s.gmv_accumulated IS NOT DISTINCT FROM r.gmv_accumulated
           AND s.transaction_count IS NOT DISTINCT FROM r.transaction_count)
"""

RECONCILE_SQL = RECONCILE_SQL_TEMPLATE.format(
    recomputed=f"SELECT reference_date, subsidiary, gmv_daily, gmv_accumulated, transaction_count "
    f"FROM ({snapshots_sql(dates_values([DEFAULT_RECONCILE_DATE]))})"
)
