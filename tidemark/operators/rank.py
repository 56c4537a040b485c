"""Distributed dense ranking of a column's distinct values.

Ranking with ``row_number`` over an unpartitioned window sends every value to one task. Here the
distinct values are range-partitioned by a sort, stored once together with their range-partition
id (so that a second pass sees the same partitions), numbered within each partition by a window
partitioned by that id, and shifted by the number of values in all earlier partitions. Only the
per-partition counts, one row per partition, travel to the driver.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_ranks(df: DataFrame, column: str, work_path: str, rank_name: str = "rank") -> DataFrame:
    """``(value, rank)`` for every distinct value of ``column`` of ``df``: ranks 0, 1, ... in
    ascending order, null first. ``work_path`` is a new folder for the sorted values."""
    spark = df.sparkSession
    (
        df.select(F.col(column).alias("value"))
        .distinct()
        .orderBy(F.col("value").asc_nulls_first())
        .withColumn("_part", F.spark_partition_id())
        .write.mode("errorifexists")
        .parquet(work_path)
    )
    stored = spark.read.parquet(work_path)
    counts = sorted((r["_part"], r["n"]) for r in stored.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect())
    starts = [0, *accumulate(n for _, n in counts)][:-1]
    offsets = spark.createDataFrame([(p, s) for (p, _), s in zip(counts, starts)], "_part int, _offset long")
    w = Window.partitionBy("_part").orderBy(F.col("value").asc_nulls_first())
    numbered = stored.withColumn("_local", F.row_number().over(w) - 1)
    # One row per range partition: its size is fixed by the number of partitions.
    return numbered.join(F.broadcast(offsets), "_part").select(
        "value", (F.col("_offset") + F.col("_local")).cast("long").alias(rank_name)
    )
