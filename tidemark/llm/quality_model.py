"""Document quality from a factorisation machine.

Inputs are hashed words, hashed word shapes (which letters, digits and marks a word is made of),
and a few structure statistics. Besides a weight each input has a short vector, and every pair of
inputs adds the product of their vectors. The sum over all pairs is half the square of the sum less
the sum of the squares, so scoring takes time linear in the inputs.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.labelled import held_out, training_sample
from tidemark.llm.words import read_table

WORD_BUCKETS = 2048
SHAPE_BUCKETS = 256
STATISTICS = 6
INPUTS = WORD_BUCKETS + SHAPE_BUCKETS + STATISTICS
FACTORS = 8
THRESHOLD = 0.7
KNOWN_WORDS = 700_000

UPPER, LOWER, DIGITS = re.compile(r"[^\W\d_a-zß-öø-ÿ]+"), re.compile(r"[^\W\d_]+"), re.compile(r"\d+")


def word_shape(word: str) -> str:
    """Runs of capitals, other letters and digits as one sign each; other characters as they are."""
    return DIGITS.sub("0", LOWER.sub("a", UPPER.sub("\x01", word))).replace("\x01", "A")


class TextInputs:
    """Turns texts into input vectors, remembering each word's buckets."""

    def __init__(self) -> None:
        self.buckets: dict[bytes, int] = {}

    def _bucket(self, word: bytes) -> int:
        found = self.buckets.get(word)
        if found is None:
            if len(self.buckets) > KNOWN_WORDS:
                self.buckets.clear()
            text = word.decode("utf-8", "replace")
            shape = zlib.crc32(word_shape(text).encode()) % SHAPE_BUCKETS
            found = self.buckets[word] = zlib.crc32(text.lower().encode("utf-8", "replace")) % WORD_BUCKETS * SHAPE_BUCKETS + shape
        return found

    def vector(self, text: bytes | None) -> np.ndarray:
        """Square roots of the shares of each bucket, then the structure statistics, all 0 to 1."""
        out = np.zeros(INPUTS, np.float32)
        words = (text or b"").split()
        if not words:
            return out
        n = len(words)
        both = np.fromiter(map(self._bucket, words), np.int64, n)
        out[:WORD_BUCKETS] = np.bincount(both // SHAPE_BUCKETS, minlength=WORD_BUCKETS)
        out[WORD_BUCKETS:-STATISTICS] = np.bincount(both % SHAPE_BUCKETS, minlength=SHAPE_BUCKETS)
        out[:-STATISTICS] = np.sqrt(out[:-STATISTICS] / n)
        lines = [line for line in text.split(b"\n") if line.strip()]
        distinct = len(set(words))
        out[-STATISTICS:] = (
            min(1.0, np.log1p(n) / 12),
            min(1.0, np.log1p(len(text)) / 15),
            min(1.0, (len(text) / n) / 30),
            len(set(lines)) / len(lines),
            min(1.0, distinct / (3 * n**0.75)),
            np.count_nonzero(both[1:] == both[:-1]) / n,
        )
        return out


class FactorisationMachine:
    """Weights, factors and constant of a trained model."""

    def __init__(self, constant: float, weights: np.ndarray, factors: np.ndarray):
        self.constant, self.weights, self.factors = constant, weights, factors

    def scores(self, inputs: np.ndarray) -> np.ndarray:
        sums = inputs @ self.factors
        pairs = 0.5 * ((sums**2).sum(axis=1) - (inputs**2) @ (self.factors**2).sum(axis=1))
        return 1 / (1 + np.exp(-np.clip(self.constant + inputs @ self.weights + pairs, -50, 50)))


def train_machine(inputs: np.ndarray, labels: np.ndarray, passes: int = 200, rate: float = 0.05, decay: float = 1e-4) -> FactorisationMachine:
    """Fit by Adam on the mean log loss, both classes weighing the same. Repeatable.

    With labels of one class only, or none, the model leans towards that class or scores one half.
    """
    random = np.random.default_rng(7)
    state = [np.zeros(1, np.float32), np.zeros(INPUTS, np.float32), (0.05 * random.standard_normal((INPUTS, FACTORS))).astype(np.float32)]
    first, second = [np.zeros_like(x) for x in state], [np.zeros_like(x) for x in state]
    share = np.where(labels == 1, 0.5 / max(1, (labels == 1).sum()), 0.5 / max(1, (labels == 0).sum()))
    squares = inputs**2
    for step in range(1, passes + 1 if len(labels) else 1):
        model = FactorisationMachine(float(state[0][0]), state[1], state[2])
        error = ((model.scores(inputs) - labels) * share).astype(np.float32)
        sums = inputs @ state[2]
        slopes = [
            error.sum(keepdims=True),
            error @ inputs + decay * state[1],
            inputs.T @ (error[:, None] * sums) - (error @ squares)[:, None] * state[2] + decay * state[2],
        ]
        for i, slope in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope**2
            state[i] = state[i] - rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return FactorisationMachine(float(state[0][0]), state[1], state[2])


def score_quality(docs: DataFrame, model: FactorisationMachine, id_column: str = "doc_id") -> DataFrame:
    """The id column and ``score`` (0 to 1) of every row; blank texts score the model's constant."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inputs = TextInputs()
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for at in range(0, batch.num_rows, 500):
                rows = np.stack([inputs.vector(t.as_py()) for t in texts[at : at + 500]])
                yield pa.RecordBatch.from_arrays([batch.column(0)[at : at + 500], pa.array(model.scores(rows).astype(float))], names=[id_column, "score"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, "text").mapInArrow(score, f"`{id_column}` {kind}, score double")


def learn_quality(docs: DataFrame, labels: DataFrame) -> FactorisationMachine:
    """The model fitted to a bounded sample of the documents that ``labels.quality`` marks."""
    texts, known = training_sample(docs, labels, "quality")
    inputs = TextInputs()
    rows = np.stack([inputs.vector(t) for t in texts]) if texts else np.zeros((0, INPUTS), np.float32)
    return train_machine(rows, np.array(known, np.float32))


def documents_by_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents")
    scored = score_quality(docs, learn_quality(docs, read_table(spark, tables_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
