"""Mix the sources of a corpus to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, served up to ``max_copies`` times over.
A document copy finishes at the virtual time at which its source, served in proportion to its
target, has delivered it: the source's running words divided by the source's target. Sorting all
copies by that time interleaves the sources in their target proportions at every point, and the mix
ends at time 1, where every source has delivered its target and the total budget is spent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.words import count_words, read_table, stored

# Slices of a source's shuffled order. Running sums are taken per slice, so no task holds a source.
SLICES = 16384
KEY = ("_source", "_no_source")


def _source_key(source: Column) -> list[Column]:
    return [F.coalesce(source, F.lit("")).alias(KEY[0]), source.isNull().alias(KEY[1])]


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), growth: float = 1.5, max_copies: int = 2
) -> DataFrame:
    """Each source's size and target, from rows of (``_source``, ``_no_source``, ``size``).

    Sources in code point order, null last, take the weights in turn and share ``growth`` times all
    sizes. No target exceeds ``max_copies`` times its source; what is over goes to the others by
    weight until none exceeds its limit. An empty source has target 0. The windows here run over
    one row per source.
    """
    order = Window.orderBy(KEY[1], KEY[0])
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights) + 1)
    sources = sizes.groupBy(*KEY).agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    # Sources reach their limit in the order of limit by weight. With the first k at their limits,
    # the others get `level` words per unit of weight; the next one is capped if it would get more.
    limit = F.col("source_size") * float(max_copies)
    before = Window.orderBy(limit / F.col("weight"), *KEY).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * float(growth) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    shares = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    capped = F.col("level") * F.col("weight") > limit
    return (
        sources.withColumn("level", left / shares)
        .withColumn("final", F.max(F.when(~capped, F.col("level"))).over(everything))
        .select(*KEY, "source_size", F.when(capped, limit).otherwise(F.col("final") * F.col("weight")).alias("target"))
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    growth: float = 1.5,
    max_copies: int = 2,
    seed: int = 42,
    id_column: str = "doc_id",
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``finish_times``.

    ``docs`` has ``source``, the id column, and either ``size`` (words) or ``text``. There is one
    finish time per copy of the row that the mix takes, none if it takes none; a copy counts if at
    least half of it lies within its source's target. Rows are shuffled by a hash of their id, so
    reruns agree; rows with equal ids count one by one. A row without words has size 0 and is taken
    once, so that filtering by size stays a separate decision. An empty table gives an empty mix.
    """
    if "size" not in docs.columns:
        docs = docs.withColumn("size", count_words(F.col("text")))
    shuffled = F.xxhash64(F.col(id_column), F.lit(seed))
    docs = docs.select("*", *_source_key(F.col("source")), shuffled.alias("_order")).withColumn(
        "_slice", F.shiftrightunsigned("_order", 50)
    )
    slices = stored(docs.groupBy(*KEY, "_slice").agg(F.sum("size").alias("size")), "mix-slices")
    earlier = Window.partitionBy(*KEY).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(*KEY, "_slice", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("_before")).join(
        F.broadcast(source_targets(slices, weights, growth, max_copies)), [*KEY]
    )
    running = Window.partitionBy(*KEY, "_slice").orderBy("_order", id_column, "size").rowsBetween(Window.unboundedPreceding, 0)
    served = docs.join(offsets, [*KEY, "_slice"]).withColumn("_served", F.sum("size").over(running) + F.col("_before"))
    finish = F.transform(
        F.sequence(F.lit(0), F.lit(max_copies - 1)),
        lambda copy: (F.col("_served") + copy * F.col("source_size")).cast("double"),
    )
    taken = F.filter(finish, lambda end: (F.col("size") > 0) & (end - F.col("size") / 2 <= F.col("target")))
    times = F.when(F.col("size") > 0, F.transform(taken, lambda end: end / F.col("target"))).otherwise(
        F.array(F.coalesce(F.try_divide(F.col("_served").cast("double"), F.col("target")), F.lit(0.0)))
    )
    return served.withColumn("finish_times", times).drop(*KEY, "_order", "_slice", "_before", "_served")


def in_training_order(mixed: DataFrame) -> DataFrame:
    """One row per copy that the mix takes, range-sorted by finish time over the whole table."""
    copies = mixed.withColumn("finish_time", F.explode("finish_times")).drop("finish_times")
    return copies.repartitionByRange("finish_time").sortWithinPartitions("finish_time")


def mixed_corpus(docs: DataFrame, id_column: str = "doc_id", **settings) -> DataFrame:
    """The mix itself: the rows of ``docs`` as often as the mix takes them, in training order."""
    packed = docs.select(id_column, "source", count_words(F.col("text")).alias("size"), F.struct("*").alias("document"))
    return in_training_order(mix_sources(packed, id_column=id_column, **settings)).select("document.*")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from every document, with its source's size and target."""
    docs = read_table(spark, tables_dir, "documents")
    sized = docs.select("doc_id", "source", count_words(F.col("text")).alias("size"))
    mixed = mix_sources(stored(sized, "document-sizes"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.size("finish_times") * F.col("size")).alias("taken")
    )
