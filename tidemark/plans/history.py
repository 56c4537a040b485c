"""Reports over the stored type 2 GMV history.

Current-state reports read rows flagged ``is_current``; time-travel reports read the versions
visible on a knowledge date, which also lets a table partitioned by ``snapshot_date`` skip every
partition written later. Every report works on the history as stored, dirty rows included: a
repeated row counts each time it appears. Output column names are the ones the business reports
use (Portuguese labels).

The ``*_SQL`` constants state the same results in DuckDB SQL over a view ``gmv_history``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import date_lit, month_label
from tidemark.operators.scd2 import current_versions, key_match, stored_up_to, visible_as_of
from tidemark.schemas import HISTORY_COLUMNS, MONEY
from tidemark.sources.tables import tables_at

DEFAULT_AS_OF = dt.date(2023, 3, 31)
DEFAULT_PERIOD = (dt.date(2023, 1, 1), dt.date(2023, 1, 31))
DEFAULT_COMPARE = (dt.date(2023, 1, 31), dt.date(2023, 6, 30))
DEFAULT_KEY = (dt.date(2023, 1, 20), "nacional")
DEFAULT_VERSION = 1
DEFAULT_TOP_DAYS = 10

TOTAL_CATEGORY = "TOTAL GERAL"
SUBSIDIARY_CATEGORY = "POR SUBSIDIÁRIA"

# ---------------------------------------------------------------------------------------------
# DataFrame functions
# ---------------------------------------------------------------------------------------------


def daily_view(rows: DataFrame) -> DataFrame:
    """Current daily GMV report columns."""
    return rows.select(
        F.col("reference_date").alias("data_referencia"),
        F.col("subsidiary").alias("subsidiaria"),
        F.col("gmv_daily").alias("gmv_diario"),
        F.col("gmv_accumulated").alias("gmv_acumulado"),
        F.col("transaction_count").alias("qtd_transacoes"),
        F.col("snapshot_date").alias("data_snapshot"),
    ).orderBy("data_referencia", "subsidiaria")


def monthly(rows: DataFrame) -> DataFrame:
    """GMV and purchases per calendar month and subsidiary."""
    return (
        rows.groupBy(month_label("reference_date").alias("ano_mes"), F.col("subsidiary").alias("subsidiaria"))
        .agg(
            F.sum("gmv_daily").cast(MONEY).alias("gmv_mensal"),
            F.sum("transaction_count").cast("long").alias("qtd_transacoes"),
        )
        .orderBy("ano_mes", "subsidiaria")
    )


def lifetime_totals(rows: DataFrame) -> DataFrame:
    """Lifetime GMV, purchases, first and last day per subsidiary."""
    return (
        rows.groupBy(F.col("subsidiary").alias("subsidiaria"))
        .agg(
            F.sum("gmv_daily").cast(MONEY).alias("gmv_total"),
            F.sum("transaction_count").cast("long").alias("total_transacoes"),
            F.min("reference_date").alias("primeira_transacao"),
            F.max("reference_date").alias("ultima_transacao"),
        )
        .orderBy(F.col("gmv_total").desc_nulls_last(), "subsidiaria")
    )


def in_period(rows: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Rows whose reference date lies in ``[lo, hi]``."""
    return rows.where(F.col("reference_date").between(date_lit(lo), date_lit(hi)))


def as_of_view(history: DataFrame, lo: dt.date, hi: dt.date, t: dt.date) -> DataFrame:
    """A period's daily GMV as known on ``t``."""
    return (
        in_period(visible_as_of(history, t), lo, hi)
        .select(
            F.col("reference_date").alias("data_referencia"),
            F.col("subsidiary").alias("subsidiaria"),
            F.col("gmv_daily").alias("gmv_diario"),
            F.col("gmv_accumulated").alias("gmv_acumulado"),
            F.col("snapshot_date").alias("data_snapshot"),
            F.col("valid_from").alias("valido_de"),
            F.col("valid_to").alias("valido_ate"),
        )
        .orderBy("data_referencia", "subsidiaria")
    )


def compare_views(old: DataFrame, new: DataFrame, old_name: str, new_name: str) -> DataFrame:
    """Pair two daily views on the business key (nulls equal); unmatched rows pair with nulls.

    ``diferenca`` is new minus old with a missing or null side counting as zero.
    """
    o = old.select("reference_date", "subsidiary", "gmv_daily").alias("o")
    n = new.select("reference_date", "subsidiary", "gmv_daily").alias("n")
    joined = o.join(n, key_match(o, n), "full")
    return joined.select(
        F.coalesce(F.col("o.reference_date"), F.col("n.reference_date")).alias("data_referencia"),
        F.coalesce(F.col("o.subsidiary"), F.col("n.subsidiary")).alias("subsidiaria"),
        F.col("o.gmv_daily").alias(old_name),
        F.col("n.gmv_daily").alias(new_name),
        (F.coalesce(F.col("n.gmv_daily"), F.lit(0)) - F.coalesce(F.col("o.gmv_daily"), F.lit(0)))
        .cast(MONEY)
        .alias("diferenca"),
    ).orderBy("data_referencia", "subsidiaria")


def monthly_running(rows: DataFrame) -> DataFrame:
    """Monthly GMV per subsidiary with a running total that never resets."""
    months = rows.groupBy(F.col("subsidiary").alias("subsidiaria"), month_label("reference_date").alias("ano_mes")).agg(
        F.sum("gmv_daily").cast(MONEY).alias("gmv_mensal")
    )
    w = (
        Window.partitionBy("subsidiaria")
        .orderBy(F.col("ano_mes").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return months.withColumn("gmv_acumulado_mensal", F.sum("gmv_mensal").over(w).cast(MONEY)).orderBy(
        "subsidiaria", "ano_mes"
    )


def best_days(rows: DataFrame, k: int) -> DataFrame:
    """Each subsidiary's ``k`` best days by daily GMV (nulls last; ties to the earlier day)."""
    w = Window.partitionBy("subsidiary").orderBy(
        F.col("gmv_daily").desc_nulls_last(),
        F.col("reference_date").asc_nulls_last(),
        F.col("transaction_count").asc_nulls_last(),
    )
    ranked = rows.select("reference_date", "subsidiary", "gmv_daily", "transaction_count").withColumn(
        "ranking", F.row_number().over(w)
    )
    return (
        ranked.where(F.col("ranking") <= k)
        .select(
            F.col("ranking").cast("long").alias("ranking"),
            F.col("reference_date").alias("data_referencia"),
            F.col("subsidiary").alias("subsidiaria"),
            F.col("gmv_daily").alias("gmv_diario"),
            F.col("transaction_count").alias("qtd_transacoes"),
        )
        .orderBy("subsidiaria", "ranking")
    )


def summary(rows: DataFrame) -> DataFrame:
    """One grand-total row (always present) and one row per subsidiary.

    Days are distinct reference dates, so the subsidiaries' days need not add up to the total's;
    that is why the report is a union of two aggregates rather than a rollup.
    """
    measures = [
        F.sum("gmv_daily").cast(MONEY).alias("gmv_total"),
        F.sum("transaction_count").cast("long").alias("total_transacoes"),
        F.count_distinct("reference_date").cast("long").alias("dias_com_transacao"),
    ]
    total = rows.agg(*measures).select(
        F.lit(TOTAL_CATEGORY).alias("categoria"), F.lit(None).cast("string").alias("subsidiaria"), "*"
    )
    per = rows.groupBy(F.col("subsidiary").alias("subsidiaria")).agg(*measures).select(
        F.lit(SUBSIDIARY_CATEGORY).alias("categoria"), "*"
    )
    return per.unionByName(total).orderBy("categoria", F.col("gmv_total").desc_nulls_last(), "subsidiaria")


def inventory(history: DataFrame) -> DataFrame:
    """One row per stored snapshot date with its version number and row counts."""
    per = history.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("is_current")).alias("current_rows"),
        F.count_if(F.col("valid_to").isNull()).alias("open_rows"),
        F.count_distinct(F.struct("reference_date", "subsidiary")).alias("key_count"),
    )
    # One row per run: the unpartitioned window ranks a list whose size is the number of runs.
    w = Window.orderBy("snapshot_date")
    return per.select(
        "snapshot_date",
        (F.row_number().over(w) - 1).cast("long").alias("version_number"),
        *[F.col(c).cast("long") for c in ["row_count", "current_rows", "open_rows", "key_count"]],
    )


def snapshot_date_of_version(history: DataFrame, n: int) -> dt.date | None:
    """The ``n``-th distinct snapshot date in ascending order (from 0), or None.

    Only the partition column is read, so on a partitioned table this is a listing, and the one
    date it returns lets the following scan prune to a single partition.
    """
    if n < 0:
        return None
    row = history.select("snapshot_date").distinct().orderBy("snapshot_date").offset(n).limit(1).first()
    return None if row is None else row[0]


def rows_of_version(history: DataFrame, n: int) -> DataFrame:
    """Rows of the ``n``-th stored snapshot date; none when there are not that many."""
    d = snapshot_date_of_version(history, n)
    if d is None:
        return history.where(F.lit(False))
    return history.where(F.col("snapshot_date") == date_lit(d))


def restatements(history: DataFrame) -> DataFrame:
    """Per run date and subsidiary: versions opened, versions closed and net daily GMV restated."""
    value = F.coalesce(F.col("gmv_daily"), F.lit(0)).cast(MONEY)
    opened = history.select(
        F.col("valid_from").alias("snapshot_date"), "subsidiary",
        F.lit(1).alias("_ins"), F.lit(0).alias("_cls"), value.alias("_delta"),
    )
    closed = history.where(F.col("valid_to").isNotNull()).select(
        F.col("valid_to").alias("snapshot_date"), "subsidiary",
        F.lit(0).alias("_ins"), F.lit(1).alias("_cls"), (-value).alias("_delta"),
    )
    return (
        opened.unionByName(closed)
        .groupBy("snapshot_date", "subsidiary")
        .agg(
            F.sum("_ins").cast("long").alias("inserted_rows"),
            F.sum("_cls").cast("long").alias("closed_rows"),
            F.sum("_delta").cast(MONEY).alias("gmv_daily_change"),
        )
    )


def restatement_lag(history: DataFrame) -> DataFrame:
    """Per subsidiary and month of reference date: versions stored, keys, keys stated more than
    once, the first and last knowledge date a version of the month started, and how many days
    after the month's end that last change came. A null reference date is its own month."""
    per_key = history.groupBy("subsidiary", "reference_date").agg(
        F.count(F.lit(1)).alias("_versions"), F.min("valid_from").alias("_first"), F.max("valid_from").alias("_last")
    )
    months = per_key.groupBy("subsidiary", month_label("reference_date").alias("month")).agg(
        F.sum("_versions").cast("long").alias("versions"),
        F.count(F.lit(1)).cast("long").alias("keys"),
        F.count_if(F.col("_versions") > 1).cast("long").alias("restated_keys"),
        F.min("_first").alias("first_stated"),
        F.max("_last").alias("last_stated"),
        F.max(F.last_day("reference_date")).alias("_month_end"),
    )
    return months.select(
        "subsidiary",
        "month",
        "versions",
        "keys",
        "restated_keys",
        "first_stated",
        "last_stated",
        F.datediff("last_stated", "_month_end").cast("int").alias("days_open_after_month_end"),
    ).orderBy("subsidiary", "month")


# ---------------------------------------------------------------------------------------------
# Queries
# ---------------------------------------------------------------------------------------------


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables_at(spark, tables_dir).history()


def filter_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows flagged current."""
    return current_versions(_history(spark, tables_dir))


def filter_as_of(spark: SparkSession, tables_dir: str, t: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """History versions visible on knowledge date ``t``."""
    return visible_as_of(_history(spark, tables_dir), t)


def snapshot_read(spark: SparkSession, tables_dir: str, t: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """History rows written by runs up to ``t``."""
    return stored_up_to(_history(spark, tables_dir), t)


def snapshot_version_read(spark: SparkSession, tables_dir: str, n: int = DEFAULT_VERSION) -> DataFrame:
    """History rows of the ``n``-th stored snapshot date (from 0)."""
    return rows_of_version(_history(spark, tables_dir), n)


def snapshot_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored snapshot dates with version numbers and row counts."""
    return inventory(_history(spark, tables_dir))


def gmv_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current daily GMV per subsidiary."""
    return daily_view(current_versions(_history(spark, tables_dir)))


def gmv_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current GMV and released purchases per month and subsidiary."""
    return monthly(current_versions(_history(spark, tables_dir)))


def gmv_monthly_as_of(spark: SparkSession, tables_dir: str, t: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Monthly GMV per subsidiary as the history showed it on ``t``."""
    return monthly(visible_as_of(_history(spark, tables_dir), t))


def gmv_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime current GMV per subsidiary with first and last day."""
    return lifetime_totals(current_versions(_history(spark, tables_dir)))


def gmv_as_of(
    spark: SparkSession,
    tables_dir: str,
    lo: dt.date = DEFAULT_PERIOD[0],
    hi: dt.date = DEFAULT_PERIOD[1],
    t: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """A period's daily GMV as known on ``t``."""
    return as_of_view(_history(spark, tables_dir), lo, hi, t)


def gmv_view_diff(
    spark: SparkSession,
    tables_dir: str,
    lo: dt.date = DEFAULT_PERIOD[0],
    hi: dt.date = DEFAULT_PERIOD[1],
    t: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """A period's daily GMV as known on ``t`` against the current view, key by key."""
    h = _history(spark, tables_dir)
    old = in_period(visible_as_of(h, t), lo, hi)
    new = in_period(current_versions(h), lo, hi)
    return compare_views(old, new, "gmv_visao_marco", "gmv_visao_atual")


def gmv_as_of_compare(
    spark: SparkSession,
    tables_dir: str,
    lo: dt.date = DEFAULT_PERIOD[0],
    hi: dt.date = DEFAULT_PERIOD[1],
    t1: dt.date = DEFAULT_COMPARE[0],
    t2: dt.date = DEFAULT_COMPARE[1],
) -> DataFrame:
    """A period's daily GMV as known on two dates, key by key."""
    h = _history(spark, tables_dir)
    return compare_views(
        in_period(visible_as_of(h, t1), lo, hi), in_period(visible_as_of(h, t2), lo, hi), "gmv_t1", "gmv_t2"
    )


def version_history(
    spark: SparkSession,
    tables_dir: str,
    reference_date: dt.date = DEFAULT_KEY[0],
    subsidiary: str = DEFAULT_KEY[1],
) -> DataFrame:
    """Every stored version of one business key, oldest first."""
    h = _history(spark, tables_dir)
    rows = h.where((F.col("reference_date") == date_lit(reference_date)) & (F.col("subsidiary") == F.lit(subsidiary)))
    return rows.select(*[c for c in HISTORY_COLUMNS if c != "transaction_count"]).orderBy("valid_from")


def gmv_monthly_accumulated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current monthly GMV per subsidiary with a running total across years."""
    return monthly_running(current_versions(_history(spark, tables_dir)))


def top_gmv_days(spark: SparkSession, tables_dir: str, k: int = DEFAULT_TOP_DAYS) -> DataFrame:
    """Each subsidiary's ``k`` best current days."""
    return best_days(current_versions(_history(spark, tables_dir)), k)


def gmv_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grand total and per-subsidiary summary of current GMV."""
    return summary(current_versions(_history(spark, tables_dir)))


def gmv_restatement_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each subsidiary's months kept being restated after they ended."""
    return restatement_lag(_history(spark, tables_dir))


def restatement_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions inserted and closed, and daily GMV restated, per run date and subsidiary."""
    return restatements(_history(spark, tables_dir))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the default parameters
# ---------------------------------------------------------------------------------------------

CURRENT_ROWS_SQL = "SELECT * FROM gmv_history WHERE is_current"

VISIBLE_AS_OF_SQL = """
SELECT * FROM gmv_history
WHERE snapshot_date <= DATE '2023-03-31' AND valid_from <= DATE '2023-03-31'
  AND (valid_to IS NULL OR valid_to > DATE '2023-03-31')
"""

STORED_UP_TO_SQL = "SELECT * FROM gmv_history WHERE snapshot_date <= DATE '2023-03-31'"

VERSION_ROWS_SQL = """
SELECT * FROM gmv_history
WHERE snapshot_date = (SELECT snapshot_date FROM (SELECT DISTINCT snapshot_date FROM gmv_history)
                       ORDER BY snapshot_date LIMIT 1 OFFSET 1)
"""

INVENTORY_SQL = """
SELECT snapshot_date,
       CAST(row_number() OVER (ORDER BY snapshot_date) - 1 AS BIGINT) AS version_number,
       CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) FILTER (WHERE is_current) AS BIGINT) AS current_rows,
       CAST(COUNT(*) FILTER (WHERE valid_to IS NULL) AS BIGINT) AS open_rows,
       CAST(COUNT(DISTINCT (reference_date, subsidiary)) AS BIGINT) AS key_count
FROM gmv_history GROUP BY snapshot_date
"""

CURRENT_DAILY_SQL = """
SELECT reference_date AS data_referencia, subsidiary AS subsidiaria, gmv_daily AS gmv_diario,
       gmv_accumulated AS gmv_acumulado, transaction_count AS qtd_transacoes,
       snapshot_date AS data_snapshot
FROM gmv_history WHERE is_current
ORDER BY data_referencia NULLS FIRST, subsidiaria
"""

_MONTHLY = """
SELECT strftime(reference_date, '%Y-%m') AS ano_mes, subsidiary AS subsidiaria,
       CAST(SUM(gmv_daily) AS DECIMAL(18,2)) AS gmv_mensal,
       CAST(SUM(transaction_count) AS BIGINT) AS qtd_transacoes
FROM gmv_history WHERE {where}
GROUP BY ano_mes, subsidiaria ORDER BY ano_mes NULLS FIRST, subsidiaria
"""
MONTHLY_SQL = _MONTHLY.format(where="is_current")
MONTHLY_AS_OF_SQL = _MONTHLY.format(
    where="snapshot_date <= DATE '2023-03-31' AND valid_from <= DATE '2023-03-31' "
    "AND (valid_to IS NULL OR valid_to > DATE '2023-03-31')"
)

LIFETIME_TOTALS_SQL = """
SELECT subsidiary AS subsidiaria, CAST(SUM(gmv_daily) AS DECIMAL(18,2)) AS gmv_total,
       CAST(SUM(transaction_count) AS BIGINT) AS total_transacoes,
       MIN(reference_date) AS primeira_transacao, MAX(reference_date) AS ultima_transacao
FROM gmv_history WHERE is_current GROUP BY subsidiary
"""

AS_OF_VIEW_SQL = """
SELECT reference_date AS data_referencia, subsidiary AS subsidiaria, gmv_daily AS gmv_diario,
       gmv_accumulated AS gmv_acumulado, snapshot_date AS data_snapshot,
       valid_from AS valido_de, valid_to AS valido_ate
FROM gmv_history
WHERE reference_date BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
  AND snapshot_date <= DATE '2023-03-31' AND valid_from <= DATE '2023-03-31'
  AND (valid_to IS NULL OR valid_to > DATE '2023-03-31')
ORDER BY data_referencia NULLS FIRST, subsidiaria
"""

_COMPARE = """
WITH o AS (
  SELECT reference_date, subsidiary, gmv_daily FROM gmv_history
  WHERE reference_date BETWEEN DATE '2023-01-01' AND DATE '2023-01-31' AND {old}
), n AS (
  SELECT reference_date, subsidiary, gmv_daily FROM gmv_history
  WHERE reference_date BETWEEN DATE '2023-01-01' AND DATE '2023-01-31' AND {new}
)
SELECT COALESCE(o.reference_date, n.reference_date) AS data_referencia,
       COALESCE(o.subsidiary, n.subsidiary) AS subsidiaria,
       o.gmv_daily AS {old_name}, n.gmv_daily AS {new_name},
       CAST(COALESCE(n.gmv_daily, 0) - COALESCE(o.gmv_daily, 0) AS DECIMAL(18,2)) AS diferenca
FROM o FULL OUTER JOIN n
  ON o.reference_date IS NOT DISTINCT FROM n.reference_date AND o.subsidiary IS NOT DISTINCT FROM n.subsidiary
ORDER BY data_referencia NULLS FIRST, subsidiaria
"""


def _visible(t: str) -> str:
    return f"snapshot_date <= DATE '{t}' AND valid_from <= DATE '{t}' AND (valid_to IS NULL OR valid_to > DATE '{t}')"


VIEW_DIFF_SQL = _COMPARE.format(
    old=_visible("2023-03-31"), new="is_current", old_name="gmv_visao_marco", new_name="gmv_visao_atual"
)
AS_OF_COMPARE_SQL = _COMPARE.format(
    old=_visible("2023-01-31"), new=_visible("2023-06-30"), old_name="gmv_t1", new_name="gmv_t2"
)

VERSION_HISTORY_SQL = """
SELECT sk_gmv, reference_date, subsidiary, gmv_daily, gmv_accumulated, snapshot_date, valid_from,
       valid_to, is_current, created_at, updated_at
FROM gmv_history WHERE reference_date = DATE '2023-01-20' AND subsidiary = 'nacional'
ORDER BY valid_from
"""

MONTHLY_RUNNING_SQL = """
WITH m AS (
  SELECT subsidiary AS subsidiaria, strftime(reference_date, '%Y-%m') AS ano_mes,
         CAST(SUM(gmv_daily) AS DECIMAL(18,2)) AS gmv_mensal
  FROM gmv_history WHERE is_current GROUP BY subsidiaria, ano_mes
)
SELECT subsidiaria, ano_mes, gmv_mensal,
       CAST(SUM(gmv_mensal) OVER (PARTITION BY subsidiaria ORDER BY ano_mes ASC NULLS FIRST
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2))
           AS gmv_acumulado_mensal
FROM m ORDER BY subsidiaria, ano_mes NULLS FIRST
"""

BEST_DAYS_SQL = """
WITH r AS (
  SELECT reference_date, subsidiary, gmv_daily, transaction_count,
         row_number() OVER (PARTITION BY subsidiary ORDER BY gmv_daily DESC NULLS LAST,
                            reference_date ASC NULLS LAST, transaction_count ASC NULLS LAST) AS ranking
  FROM gmv_history WHERE is_current
)
SELECT CAST(ranking AS BIGINT) AS ranking, reference_date AS data_referencia, subsidiary AS subsidiaria,
       gmv_daily AS gmv_diario, transaction_count AS qtd_transacoes
FROM r WHERE ranking <= 10 ORDER BY subsidiaria, ranking
"""

SUMMARY_SQL = """
SELECT 'TOTAL GERAL' AS categoria, CAST(NULL AS VARCHAR) AS subsidiaria,
       CAST(SUM(gmv_daily) AS DECIMAL(18,2)) AS gmv_total,
       CAST(SUM(transaction_count) AS BIGINT) AS total_transacoes,
       CAST(COUNT(DISTINCT reference_date) AS BIGINT) AS dias_com_transacao
FROM gmv_history WHERE is_current
UNION ALL
SELECT 'POR SUBSIDIÁRIA', subsidiary, CAST(SUM(gmv_daily) AS DECIMAL(18,2)),
       CAST(SUM(transaction_count) AS BIGINT), CAST(COUNT(DISTINCT reference_date) AS BIGINT)
FROM gmv_history WHERE is_current GROUP BY subsidiary
ORDER BY categoria, gmv_total DESC NULLS LAST, subsidiaria NULLS FIRST
"""

RESTATEMENTS_SQL = """
WITH e AS (
  SELECT valid_from AS snapshot_date, subsidiary, 1 AS ins, 0 AS cls, COALESCE(gmv_daily, 0) AS delta
  FROM gmv_history
  UNION ALL
  SELECT valid_to, subsidiary, 0, 1, -COALESCE(gmv_daily, 0) FROM gmv_history WHERE valid_to IS NOT NULL
)
SELECT snapshot_date, subsidiary, CAST(SUM(ins) AS BIGINT) AS inserted_rows,
       CAST(SUM(cls) AS BIGINT) AS closed_rows, CAST(SUM(delta) AS DECIMAL(18,2)) AS gmv_daily_change
FROM e GROUP BY snapshot_date, subsidiary
"""

RESTATEMENT_LAG_SQL = """
WITH k AS (
  SELECT subsidiary, reference_date, COUNT(*) AS n, MIN(valid_from) AS f, MAX(valid_from) AS l
  FROM gmv_history GROUP BY subsidiary, reference_date
)
SELECT subsidiary, strftime(reference_date, '%Y-%m') AS month, CAST(SUM(n) AS BIGINT) AS versions,
       CAST(COUNT(*) AS BIGINT) AS keys, CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS restated_keys,
       MIN(f) AS first_stated, MAX(l) AS last_stated,
       CAST(MAX(l) - MAX(last_day(reference_date)) AS INTEGER) AS days_open_after_month_end
FROM k GROUP BY subsidiary, strftime(reference_date, '%Y-%m')
"""
