"""Find the licences in a text: Dice coefficient of word pairs against licence templates.

Texts and templates are normalised to lower-case words. The coefficient of two sets of pairs is
twice their overlap over the sum of their sizes, so a template of n pairs cannot reach a threshold t
in a text that has fewer than n t / (2 - t) of them: that bound leaves few templates per text. Each
of these is compared with every window of its own length that starts at one of its pairs, so a
notice is found wherever it stands in a text. Everything runs as built-in expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.license_texts import TEMPLATES
from tidemark.llm.words import let, read_table, split_words

LEAST_DICE = 0.7
NOT_WORDS = r"[^\p{L}\p{N}.]+|\.(?!\p{N})"


def _pairs(text: Column) -> Column:
    """The pairs of adjoining words, in order."""
    return let(
        split_words(F.lower(text), NOT_WORDS),
        lambda words: F.transform(
            F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), lambda w, i: F.concat_ws(" ", w, F.get(words, i + 1))
        ),
    )


def _shared(some: Column, others: Column) -> Column:
    return F.size(F.array_intersect(some, others))


def _windows(pairs: Column, template: Column, least_dice: float) -> Column:
    """Each window of ``pairs`` like ``template``: its coefficient, and the first pair in and after it."""

    def window(start: Column) -> Column:
        inside = F.slice(pairs, start + 1, template["length"])
        dice = 2 * _shared(inside, template["pairs"]) / (F.size(F.array_distinct(inside)) + F.size(template["pairs"]))
        return F.struct(
            dice.alias("dice"), template["length"].alias("length"), template["license"].alias("license"),
            template["number"].alias("template"), start.alias("start"), (start + template["length"]).alias("end"),
        )

    starts = F.filter(F.sequence(F.lit(0), F.size(pairs) - 1), lambda i: F.array_contains(template["pairs"], F.get(pairs, i)))
    alike = F.filter(F.transform(starts, window), lambda found: found["dice"] >= least_dice)
    return let(alike, lambda windows: F.aggregate(windows, F.slice(windows, 1, 0), _with_next))


def _with_next(kept: Column, found: Column) -> Column:
    """``kept`` and the next window of the same template; where it overlaps the last, only the better."""
    last = F.get(kept, F.size(kept) - 1)
    without_last = F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(0)))
    apart = F.coalesce(found["start"] >= last["end"], F.lit(True))
    return F.when(apart, F.array_append(kept, found)).when(found["dice"] > last["dice"], F.array_append(without_last, found)).otherwise(kept)


def _best_of_overlapping(found: DataFrame) -> DataFrame:
    """Of a text's windows that overlap, directly or through others, the most alike; then the longest."""
    in_order = Window.partitionBy("id", "text_hash").orderBy("start", "end", "template")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = found.withColumn("apart", F.coalesce(F.col("start") >= reached, F.lit(True)).cast("int"))
    groups = apart.withColumn("place", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    best = groups.groupBy("id", "text_hash", "place").agg(F.max(F.struct("dice", "length", "license")).alias("best"))
    return best.select("id", "best.*")


def find_licenses(
    docs: DataFrame,
    templates: list[tuple[str, str]] = TEMPLATES,
    least_dice: float = LEAST_DICE,
    id_column: str = "doc_id",
) -> DataFrame:
    """(id, ``license``, ``dice``): each text's licences and their best coefficient.

    ``templates`` holds pairs of a licence and a text of two words or more. Where windows of several
    templates overlap, the most alike counts. Null and blank texts, and texts like no template, have no
    row; rows of equal ids count as one text.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame(list(templates), "license string, text string").select("license", _pairs(F.col("text")).alias("pairs"))
    known = [(r.license, len(r.pairs), list(dict.fromkeys(r.pairs))) for r in known.collect() if r.pairs]
    if not known:
        return docs.select(id_column, F.lit("").alias("license"), F.lit(0.0).alias("dice")).limit(0)
    needed = [math.ceil(len(pairs) * least_dice / (2 - least_dice) - 1e-9) for _, _, pairs in known]
    table = F.array(*[
        F.struct(
            F.lit(name).alias("license"), F.lit(i).alias("number"), F.lit(length).alias("length"),
            F.lit(least).alias("needed"), F.array(*map(F.lit, pairs)).alias("pairs"),
        )
        for i, ((name, length, pairs), least) in enumerate(zip(known, needed))
    ])
    every_pair = F.array(*map(F.lit, dict.fromkeys(pair for _, _, pairs in known for pair in pairs)))

    def matches(pairs: Column) -> Column:
        likely = let(
            F.array_intersect(pairs, every_pair),
            lambda common: F.filter(table, lambda t: (F.size(common) >= t["needed"]) & (_shared(common, t["pairs"]) >= t["needed"])),
        )
        return F.flatten(F.transform(likely, lambda t: _windows(pairs, t, least_dice)))

    text = F.coalesce("text", F.lit(""))
    found = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_hash"), F.explode(let(_pairs(text), matches)).alias("found"))
    found = found.select("id", "text_hash", "found.*").distinct()
    return _best_of_overlapping(found).groupBy(F.col("id").alias(id_column), "license").agg(F.max("dice").alias("dice"))


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences found in every document, with the best coefficient of each."""
    docs = read_table(spark, tables_dir, "documents")
    found = find_licenses(docs).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("license", "dice"))).alias("licenses"))
    none = F.array().cast("array<struct<license:string,dice:double>>")
    return docs.select("doc_id").join(found, "doc_id", "left").select("doc_id", F.coalesce("licenses", none).alias("licenses"))
