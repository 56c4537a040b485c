"""Rule-based quality filter: simple text statistics, then a hashed n-gram likelihood ratio.

Words and word pairs are hashed into buckets. One multinomial over the buckets is fitted to trusted
documents and one to the whole corpus; a text's score is the mean over its n-grams of the log ratio
of the two. N-grams too rare to be expected in trusted text score near 0, so the scale of the score
does not hang on how much trusted text there is. Every document is then kept or dropped by a fixed threshold, without random draws.
Everything runs as built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import let, read_table, split_words, stored

BUCKETS = 1 << 16
REPEAT_WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
LEAST_SCORE = -0.2
SMOOTHING = 5.0
# Most trusted documents that the trusted multinomial is fitted to; their ids are broadcast.
TRUSTED_SAMPLE = 10_000


def _pair_bucket(word: Column, following: Column) -> Column:
    """Bucket of a word and the one after it (null at the end); half the buckets hold pairs."""
    return F.pmod(F.xxhash64(word, following), F.lit(BUCKETS // 2)).cast("int") + BUCKETS // 2


def _word_bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS // 2)).cast("int")


def bucket_log_ratios(
    docs: DataFrame, trusted_ids: DataFrame, id_column: str = "doc_id", trusted_sample: int = TRUSTED_SAMPLE
) -> DataFrame:
    """One row with ``log_ratios``: per bucket the log of its trusted over its corpus probability.

    The corpus side counts all texts, the trusted side the texts of up to ``trusted_sample`` of the
    trusted ids, chosen by a hash of them. A bucket's trusted count is compared with the one expected from its share
    of the corpus, with ``SMOOTHING`` added to both: a bucket says little until some trusted n-grams
    are expected in it. The counts leave each task as one row per bucket. Without trusted documents
    every ratio is 0.
    """
    trusted = trusted_ids.select(id_column).distinct().orderBy(F.xxhash64(id_column), id_column).limit(trusted_sample)
    words = docs.join(F.broadcast(trusted.withColumn("trusted", F.lit(1))), id_column, "left").select(
        F.coalesce("trusted", F.lit(0)).alias("trusted"), split_words(F.col("text")).alias("words")
    )
    placed = words.select("trusted", "words", F.posexplode("words").alias("at", "word"))
    following = F.get("words", F.col("at") + 1)
    counts = (
        placed.select("trusted", F.explode(F.array(_word_bucket(F.col("word")), _pair_bucket(F.col("word"), following))).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("n"), F.sum("trusted").alias("n_trusted"))
    )
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    filled = every.join(counts, "bucket", "left").select("bucket", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n", "n_trusted")])
    table = filled.agg(
        F.sort_array(F.collect_list(F.struct("bucket", "n", "n_trusted"))).alias("counts"),
        F.coalesce(F.try_divide(F.sum("n_trusted"), F.sum("n")), F.lit(0.0)).alias("share"),
    )
    ratio = lambda c: F.log((c["n_trusted"] + SMOOTHING) / (c["n"] * F.col("share") + SMOOTHING))
    return table.select(F.transform("counts", ratio).alias("log_ratios"))


def _covered(hashes: Column) -> Column:
    """How many words the windows cover that have an equal one elsewhere in the text."""
    width = F.lit(REPEAT_WINDOW)

    def starts(ordered: Column) -> Column:
        def equal(row: Column, i: Column) -> Column:
            return F.coalesce(F.get(ordered, i)["hash"] == row["hash"], F.lit(False))

        repeated = F.filter(ordered, lambda row, i: equal(row, i - 1) | equal(row, i + 1))
        return F.sort_array(F.transform(repeated, lambda row: row["at"]))

    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    return F.aggregate(
        let(ordered, starts),
        F.struct(F.lit(0).alias("n"), (-width).alias("last")),
        lambda sum, at: F.struct((sum["n"] + F.least(at - sum["last"], width)).alias("n"), at.alias("last")),
        lambda sum: sum["n"],
    )


def _repeated_words(words: Column) -> Column:
    """How many words lie in five-word windows that the text has twice or more."""
    at = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    hashes = let(words, lambda w: F.transform(at, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(REPEAT_WINDOW)])))
    repeats = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), _covered(h)).otherwise(0))
    return F.when(F.size(words) > REPEAT_WINDOW, repeats).otherwise(0)


def text_statistics(docs: DataFrame, log_ratios: DataFrame) -> DataFrame:
    """``docs`` with word, symbol and repetition counts and ``log_ratio``, the mean over n-grams.

    ``log_ratios`` is the row of :func:`bucket_log_ratios`, of a fixed size.

    Null and blank texts have zero counts and log ratio 0.
    """
    words = F.col("_words")
    buckets = F.concat(F.transform(words, _word_bucket), let(words, lambda all: F.transform(all, lambda w, i: _pair_bucket(w, F.get(all, i + 1)))))
    total = F.aggregate(buckets, F.lit(0.0), lambda sum, bucket: sum + F.get("_log_ratios", bucket))
    lines = F.col("_lines")
    return (
        docs.withColumn("_words", split_words(F.col("text")))
        .withColumn("_lines", F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
        .withColumn("_log_ratios", log_ratios.scalar())
        .withColumns(
            {
                "n_words": F.size(words).cast("long"),
                "word_chars": F.length(F.array_join(words, "")).cast("long"),
                "n_symbols": F.regexp_count(F.coalesce("text", F.lit("")), F.lit("[#*$%&|<>]")).cast("long"),
                "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
                "n_repeat_words": _repeated_words(words).cast("long"),
                "log_ratio": F.coalesce(F.try_divide(total, 2 * F.size(words)), F.lit(0.0)),
            }
        )
        .drop("_words", "_lines", "_log_ratios")
    )


def judge_quality(docs: DataFrame, trusted_ids: DataFrame, least_score: float = LEAST_SCORE, id_column: str = "doc_id") -> DataFrame:
    """:func:`text_statistics` with ``base_failed`` and ``kept``.

    The base rules fail texts of fewer than ten words and texts of which over a fifth of the words
    repeat; the others are kept if their log ratio reaches ``least_score``.
    """
    ratios = stored(bucket_log_ratios(docs, trusted_ids, id_column), "log-ratios")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    judged = text_statistics(docs, ratios).withColumn("base_failed", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= least_score))


def documents_by_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of every document, trusting those labelled as good."""
    trusted = read_table(spark, tables_dir, "labels").where("quality = 1").select("doc_id")
    judged = judge_quality(read_table(spark, tables_dir, "documents").select("doc_id", "text"), trusted)
    return judged.drop("text").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "log_ratio"
    )
