"""The daily GMV series kept up to date while the three change logs stream in.

The three file streams are unioned into one micro-batch stream (each row tagged with its log), so
one checkpoint covers all of them. There is no watermark: a correction that arrives months late
still restates its day.

Each micro-batch touches only the purchases it can change: purchases with new images, purchases
with new subsidiary images, and purchases whose item got a new image. For those alone the
consolidated row is built twice, from the stored latest states before the batch and after it.
The old rows' contributions (value, valued count, purchase) are subtracted from their (date,
subsidiary) groups and the new rows' added, which restates exactly what changed: a purchase whose
release is withdrawn, or whose date or subsidiary changes, leaves its old group, and a group left
with no purchase disappears. The daily aggregates are small (days x subsidiaries); the running
GMV is recomputed from them on every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.cdc import latest_of
from tidemark.operators.consolidate import consolidate_states
from tidemark.operators.gmv import with_running_gmv
from tidemark.schemas import EXTRA_INFO, LOG_SCHEMAS, MONEY, PRODUCT_ITEM, PURCHASE
from tidemark.session import configure, new_run_folder
from tidemark.sources.tables import log_stream
from tidemark.streaming.state import BatchState, LatestState

SERIES_SCHEMA = T.StructType(
    [
        T.StructField("reference_date", T.DateType()),
        T.StructField("subsidiary", T.StringType()),
        T.StructField("gmv_daily", MONEY),
        T.StructField("gmv_accumulated", MONEY),
        T.StructField("transaction_count", T.LongType()),
    ]
)

# Per (date, subsidiary): sum of known values, number of known values, number of purchases.
DAILY_SCHEMA = T.StructType(
    [
        T.StructField("reference_date", T.DateType()),
        T.StructField("subsidiary", T.StringType()),
        T.StructField("value_sum", T.DecimalType(38, 2)),
        T.StructField("valued", T.LongType()),
        T.StructField("purchases", T.LongType()),
    ]
)

LOGS = [PURCHASE, PRODUCT_ITEM, EXTRA_INFO]
DEFAULT_COMPACT_EVERY = 8


def _tagged(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    """One stream of all three logs: a ``_log`` tag and one struct column per log."""
    out = None
    for name in LOGS:
        cols = [F.lit(name).alias("_log")]
        for other in LOGS:
            schema = LOG_SCHEMAS[other]
            if other == name:
                cols.append(F.struct(*[F.col(f.name) for f in schema.fields]).alias(other))
            else:
                cols.append(F.lit(None).cast(schema).alias(other))
        s = log_stream(spark, source_dir, name, max_files_per_trigger).select(*cols)
        out = s if out is None else out.unionByName(s)
    return out


def contributions(consolidated: DataFrame, sign: int) -> DataFrame:
    """Each released purchase's share of its group's measures, signed."""
    r = consolidated.where(F.col("release_date").isNotNull())
    return r.select(
        F.col("order_date").alias("reference_date"),
        "subsidiary",
        (F.coalesce(F.col("purchase_value"), F.lit(0)) * F.lit(sign)).cast("decimal(38,2)").alias("value_sum"),
        (F.col("purchase_value").isNotNull().cast("long") * F.lit(sign)).alias("valued"),
        F.lit(sign).cast("long").alias("purchases"),
    )


def apply_changes(daily: DataFrame, changes: DataFrame) -> DataFrame:
    """Add signed contributions to the daily aggregates; groups left with no purchase disappear."""
    return (
        daily.unionByName(changes)
        .groupBy("reference_date", "subsidiary")
        .agg(
            F.sum("value_sum").cast("decimal(38,2)").alias("value_sum"),
            F.sum("valued").cast("long").alias("valued"),
            F.sum("purchases").cast("long").alias("purchases"),
        )
        .where(F.col("purchases") > 0)
    )


def series_of(daily: DataFrame) -> DataFrame:
    """The running GMV series from the daily aggregates."""
    d = daily.select(
        "reference_date",
        "subsidiary",
        F.when(F.col("valued") > 0, F.col("value_sum")).cast(MONEY).alias("gmv_daily"),
        F.col("purchases").alias("transaction_count"),
    )
    return with_running_gmv(d)


def _empty(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], LOG_SCHEMAS[name])


def start_gmv_stream(
    spark: SparkSession,
    source_dir: str,
    store_root: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    compact_every: int = DEFAULT_COMPACT_EVERY,
) -> StreamingQuery:
    """Start keeping the GMV series under ``store_root`` up to date with the logs' new files."""
    states = {name: LatestState(spark, f"{store_root}/state/{name}", name, compact_every) for name in LOGS}
    daily_state = BatchState(spark, f"{store_root}/daily", DAILY_SCHEMA)
    series_state = BatchState(spark, f"{store_root}/series", SERIES_SCHEMA)

    def fold(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            present = {r["_log"] for r in batch.select("_log").distinct().collect()}
            new = {
                name: batch.where(F.col("_log") == name).select(f"{name}.*") if name in present else _empty(spark, name)
                for name in LOGS
            }
            listings = {name: states[name].listing(before=batch_id) for name in LOGS}
            if not any(listings[name][0] for name in LOGS):
                # Nothing stored yet: the batch's own latest images are the whole state.
                first = consolidate_states(*[latest_of(name, new[name]) for name in LOGS])
                daily_state.commit(apply_changes(daily_state.read_or_empty(before=batch_id), contributions(first, 1)), batch_id)
                for name in present:
                    states[name].add(new[name], batch_id, listings[name])
                series_state.commit(series_of(daily_state.read_or_empty(before=batch_id + 1)), batch_id)
                return
            stored = {name: states[name].rows(listing=listings[name]) for name in LOGS}

            item_ids = new[PRODUCT_ITEM].select("prod_item_id").distinct()
            via_items = (
                stored[PURCHASE].unionByName(new[PURCHASE]).join(item_ids, "prod_item_id", "left_semi").select("purchase_id")
            )
            affected = (
                new[PURCHASE].select("purchase_id")
                .unionByName(new[EXTRA_INFO].select("purchase_id"))
                .unionByName(via_items)
                .distinct()
            )

            def before_and_after(name: str, key: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
                old_rows = stored[name].join(keys, key, "left_semi")
                new_rows = old_rows.unionByName(new[name].join(keys, key, "left_semi"))
                return latest_of(name, old_rows), latest_of(name, new_rows)

            p_old, p_new = before_and_after(PURCHASE, "purchase_id", affected)
            e_old, e_new = before_and_after(EXTRA_INFO, "purchase_id", affected)
            needed = p_old.select("prod_item_id").unionByName(p_new.select("prod_item_id")).distinct()
            i_old, i_new = before_and_after(PRODUCT_ITEM, "prod_item_id", needed)

            changes = contributions(consolidate_states(p_new, i_new, e_new), 1).unionByName(
                contributions(consolidate_states(p_old, i_old, e_old), -1)
            )
            daily = apply_changes(daily_state.read_or_empty(before=batch_id), changes)
            daily_state.commit(daily, batch_id)
            for name in present:
                states[name].add(new[name], batch_id, listings[name])
            series_state.commit(series_of(daily_state.read_or_empty(before=batch_id + 1)), batch_id)
        finally:
            batch.unpersist()

    writer = (
        _tagged(spark, source_dir, max_files_per_trigger)
        .writeStream.foreachBatch(fold)
        .option("checkpointLocation", f"{store_root}/checkpoints/gmv")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_series(spark: SparkSession, store_root: str) -> DataFrame:
    """The GMV series after the last committed micro-batch."""
    return BatchState(spark, f"{store_root}/series", SERIES_SCHEMA).read_or_empty()


def gmv_streaming(
    spark: SparkSession,
    tables_dir: str,
    store_root: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every log file available now and return the up-to-date GMV series."""
    configure(spark)
    store_root = store_root or new_run_folder(spark, "gmv-stream")
    start_gmv_stream(spark, tables_dir, store_root, max_files_per_trigger).awaitTermination()
    return current_series(spark, store_root)
