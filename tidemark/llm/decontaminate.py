"""Find benchmark passages in documents by a prefix-filtered join on rare words.

Every run of ten consecutive words of a benchmark item is a window (a shorter item is one window).
A document holds a window only if it holds the window's rarest word, so that word, rare by its
count in the whole corpus, is the window's prefix. Documents are joined to the prefixes alone;
around each hit, bounds on position and length decide whether the window can fit there, and an
exact comparison of the words decides whether it occurs. Everything runs as built-in expressions.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import read_table, split_words, stored

WINDOW = 10
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Most rows of a table sent whole to every task; a larger one is joined by shuffling.
BROADCAST_ROWS = 1_000_000


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df``, to be broadcast only if it was counted and found small enough."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def benchmark_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """(``words``, ``content``, ``item_ids``): the distinct windows of ``items`` and who has them."""
    words = F.col("item_words")
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - window + 1, F.lit(1)))
    return (
        items.select("item_id", split_words(_lower_ascii(F.col("text")), SEPARATORS).alias("item_words"))
        .where(F.size(words) > 0)
        .select("item_id", F.explode(F.transform(starts, lambda i: F.slice(words, i, window))).alias("words"))
        .groupBy("words")
        .agg(F.collect_set(F.col("item_id").cast("string")).alias("item_ids"))
        .withColumn("content", F.array_join("words", " "))
    )


def find_benchmark_passages(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, id_column: str = "doc_id"
) -> DataFrame:
    """(id, ``hit_words``, ``item_ids``) for each document that holds a window of an item.

    ``hit_words`` counts the document's words inside any occurrence of a window; ``item_ids`` lists
    the items whose windows occur, as sorted strings. An item without an id still marks words. Null
    and blank texts hold nothing. Rows of ``docs`` with equal ids count as one document that holds
    what either holds.
    """
    windows = stored(benchmark_windows(items, window), "benchmark-windows")
    texts = docs.select(F.col(id_column).alias("id"), split_words(F.col("text"), SEPARATORS).alias("doc_words"))

    # Full lower-casing merges at least the words that are equal with A-Z in lower case.
    vocabulary = windows.select(F.explode("words").alias("word")).select(F.lower("word").alias("word")).distinct()
    counts = (
        texts.select(F.explode("doc_words").alias("word"))
        .select(F.lower("word").alias("word"))
        .join(_broadcast_if_small(vocabulary), "word")
        .groupBy("word")
        .count()
    )
    placed = windows.select("content", "item_ids", F.size("words").alias("length"), F.posexplode("words").alias("at", "word"))
    ranked = placed.withColumn("word", F.lower("word")).join(stored(counts, "word-counts"), "word", "left")
    rarest = F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "at")
    prefixes = stored(
        ranked.groupBy("content", "length", "item_ids")
        .agg(F.min(rarest).alias("rarest"))
        .where("rarest.count > 0")
        .select("content", "length", "item_ids", "rarest.word", "rarest.at"),
        "window-prefixes",
    )

    # `from` is the place of the first word of `context`, which holds all windows around a hit.
    around = texts.select("id", "doc_words", F.posexplode("doc_words").alias("pos", "doc_word"))
    first = F.greatest(F.col("pos") - (window - 1), F.lit(0))
    hits = (
        around.withColumn("word", F.lower("doc_word"))
        .join(_broadcast_if_small(prefixes.select("word").distinct()), "word")
        .select("id", "word", "pos", first.alias("from"), F.slice("doc_words", first + 1, 2 * window - 1).alias("context"))
    )
    start = F.col("pos") - F.col("at")
    inside = (start >= 0) & (start - F.col("from") + F.col("length") <= F.size("context"))
    passage = F.array_join(F.slice("context", start - F.col("from") + 1, F.col("length")), " ")
    found = (
        hits.join(_broadcast_if_small(prefixes), "word")
        .where(inside)
        .where(_lower_ascii(passage) == F.col("content"))
        .select("id", start.alias("start"), "length", "item_ids")
    )
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)))
    return (
        found.groupBy("id")
        .agg(
            F.collect_set(F.struct("start", "length")).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"),
        )
        .select(F.col("id").alias(id_column), F.size(F.array_distinct(covered)).cast("long").alias("hit_words"), "item_ids")
    )


def without_benchmark_passages(docs: DataFrame, items: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``docs`` without the documents that hold a window of a benchmark item."""
    held = stored(find_benchmark_passages(docs, items, id_column=id_column).select(id_column), "contaminated")
    return docs.join(held, id_column, "left_anti")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words are benchmark passages and of how many items."""
    docs = read_table(spark, tables_dir, "documents")
    found = stored(find_benchmark_passages(docs, read_table(spark, tables_dir, "benchmark")), "benchmark-hits")
    sized = docs.select("doc_id", F.size(split_words(F.col("text"), SEPARATORS)).cast("long").alias("n_words"))
    ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    n_hit = F.coalesce("hit_words", F.lit(0).cast("long"))
    return sized.join(found, "doc_id", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
