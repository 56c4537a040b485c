"""Incremental latest state of a change log, kept by Spark as the state of a streaming aggregation.

The aggregation is the one that reduces a whole log, so the state never depends on arrival order or
batch boundaries: an older image arriving late loses to the newer one already kept, and an exact copy
changes nothing. Files read and state reached live together in the stream's checkpoint, which makes
a retried batch harmless and lets a stopped fold resume where it left off. There is no watermark, so
no key is ever forgotten. The state is read back from the checkpoint as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.cdc import latest_of
from tidemark.schemas import LOG_KEYS, LOG_SCHEMAS, PURCHASE
from tidemark.session import configure, new_run_folder
from tidemark.sources.files import exists
from tidemark.sources.tables import log_stream


def _checkpoint(store_root: str, name: str) -> str:
    return f"{store_root}/checkpoints/{name}"


def start_fold(
    spark: SparkSession,
    source_dir: str,
    name: str,
    store_root: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start folding new files of log ``name`` into its latest state under ``store_root``.

    The state itself is the result, so the changes of each batch go nowhere else.
    """
    newest = latest_of(name, log_stream(spark, source_dir, name, max_files_per_trigger))
    writer = newest.writeStream.outputMode("update").format("noop").option("checkpointLocation", _checkpoint(store_root, name))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_state(spark: SparkSession, store_root: str, name: str) -> DataFrame:
    """The latest image per key of log ``name``, as of the last finished batch; empty before any."""
    schema, key = LOG_SCHEMAS[name], LOG_KEYS[name]
    checkpoint = _checkpoint(store_root, name)
    if not exists(spark, f"{checkpoint}/state"):
        return spark.createDataFrame([], schema)
    state = spark.read.format("statestore").load(checkpoint)
    return state.select(*[F.col(f"key.{c}" if c == key else f"value.max.{c}").alias(c) for c in schema.names])


def cdc_incremental(
    spark: SparkSession,
    tables_dir: str,
    name: str = PURCHASE,
    store_root: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Fold every file of log ``name`` available now into its latest state and return the state."""
    configure(spark)
    store_root = store_root or new_run_folder(spark, "incremental")
    start_fold(spark, tables_dir, name, store_root, max_files_per_trigger).awaitTermination()
    return latest_state(spark, store_root, name)
