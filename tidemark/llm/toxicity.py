"""Toxic spans and document scores from a linear-chain conditional random field.

Each line of a text is a chain of words that are toxic or not. A word's features are the word and
its beginnings of three to seven letters; the field also weighs which state follows which. Only
documents are labelled, so the field is fitted to what a label says: no word of a clean document is
toxic, and at least one word of a toxic document is. No word needs a set amount of evidence; the
penalty on weights keeps words of few documents from weighing as much as words of many.

Forward-backward gives every word's probability of being toxic. The document's score is that of its
most toxic word, and adjoining words above one half form the offending spans.
"""

from __future__ import annotations

import re
from array import array
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.labelled import held_out, training_sample
from tidemark.llm.words import read_table, runs_of_texts

THRESHOLD = 0.3
BEGINNINGS = range(3, 8)
PENALTY = 0.03
KNOWN_WORDS = 100_000
TEXT_BYTES = 512 << 10
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
NOT_LETTERS = re.compile(r"[\W\d_]+")


def word_features(word: bytes) -> tuple[str, ...]:
    """The word's letters in lower case, and their beginnings."""
    letters = NOT_LETTERS.sub("", word.decode("utf-8", "replace").lower())
    return (letters, *[letters[:n] + "~" for n in BEGINNINGS if n < len(letters)])


class Chains:
    """Chains of given lengths, stored by position so that one step serves all of them at once."""

    def __init__(self, lengths: np.ndarray):
        rank = np.empty(len(lengths), np.int64)
        rank[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
        position = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        self.active = np.bincount(position) if len(position) else np.zeros(0, np.int64)
        self.starts = np.cumsum(self.active) - self.active
        #: Place of every word, given chain after chain, in the stored order.
        self.place = self.starts[position] + np.repeat(rank, lengths) if len(position) else position

    def log_odds(self, scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward and backward log odds of the toxic state; their sum gives the marginals.

        ``scores`` are the words' log weights for the toxic state in stored order, ``moves[i, j]``
        the log weight of state j after state i.
        """
        ahead, back = scores.copy(), np.zeros_like(scores)
        steps = list(zip(self.starts.tolist(), self.active.tolist()))
        for (before, _), (at, n) in zip(steps, steps[1:]):
            odds = ahead[before : before + n]
            ahead[at : at + n] += np.logaddexp(odds + moves[1, 1], moves[0, 1]) - np.logaddexp(odds + moves[1, 0], moves[0, 0])
        for (before, _), (at, n) in zip(steps[-2::-1], steps[:0:-1]):
            odds = scores[at : at + n] + back[at : at + n]
            back[before : before + n] = np.logaddexp(odds + moves[1, 1], moves[1, 0]) - np.logaddexp(odds + moves[0, 1], moves[0, 0])
        return ahead, back


def _chance(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -50, 50)))


class WordScores(dict):
    """Log weight for the toxic state by word, worked out when a word is first seen."""

    def __init__(self, weights: dict[str, float], constant: float):
        super().__init__()
        self.weights, self.constant = weights, constant

    def __missing__(self, word: bytes) -> float:
        score = self[word] = self.constant + sum(self.weights.get(f, 0.0) for f in word_features(word))
        return score


class ToxicField:
    """The trained field: weights by feature, a constant, and the weights of state changes."""

    def __init__(self, weights: dict[str, float], constant: float, moves: np.ndarray):
        self.scores, self.moves = WordScores(weights, constant), moves

    def marginals(self, texts: list[bytes | None]) -> list[np.ndarray]:
        """The probability of being toxic of every word of every text."""
        lines = [[line.split() for line in (t or b"").split(b"\n")] for t in texts]
        lengths = np.array([len(line) for text in lines for line in text], np.int64)
        chains = Chains(lengths)
        if len(self.scores) > KNOWN_WORDS:
            self.scores.clear()
        scores = np.empty(int(lengths.sum()))
        scores[chains.place] = np.fromiter(map(self.scores.__getitem__, chain.from_iterable(chain.from_iterable(lines))), float, len(scores))
        ahead, back = chains.log_odds(scores, self.moves)
        chances = _chance(ahead + back)[chains.place]
        return np.split(chances, np.cumsum([sum(map(len, text)) for text in lines])[:-1])


def _first_weights(documents: tuple[np.ndarray, np.ndarray], toxic: np.ndarray, owners: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Half the log odds by which a feature's documents are more often toxic than others, or 0.

    ``documents`` holds the documents and the words of all distinct pairs of them. Three documents of the usual mix are
    added to each feature's own, so that few documents give a small weight.
    """
    n_features, n_words = features.max(initial=-1) + 1, owners.max(initial=-1) + 1
    share = toxic.mean()
    if not 0 < share < 1:
        return np.zeros(n_features)
    counts = []
    for label, usual in ((False, 1 - share), (True, share)):
        words = np.bincount(documents[1][toxic[documents[0]] == label], minlength=n_words)
        counts.append((np.bincount(features, words[owners], n_features) + 3 * usual) / usual)
    return 0.5 * np.maximum(0, np.log(counts[1] / counts[0]))


def train_field(texts: list[bytes], labels: list[int], passes: int = 40) -> ToxicField:
    """Fit the field to the documents' labels by gradient ascent on their likelihood.

    Without toxic texts every word scores near 0.
    """
    known: dict[bytes, int] = {}
    words, lengths, line_texts = array("i"), array("i"), array("i")
    for at, text in enumerate(texts):
        for line in filter(None, map(bytes.split, text.split(b"\n"))):
            words.extend(known.setdefault(word, len(known)) for word in line)
            lengths.append(len(line))
            line_texts.append(at)
    names: dict[str, int] = {}
    owners, features = array("i"), array("i")
    for word, at in known.items():
        for feature in word_features(word):
            owners.append(at)
            features.append(names.setdefault(feature, len(names)))
    owners, features, lengths = (np.array(a, np.int64) for a in (owners, features, lengths))
    chains, n, toxic = Chains(lengths), len(words), np.array(labels, np.int64) == 1
    word, text_of = np.empty(n, np.int64), np.empty(n, np.int64)
    word[chains.place], text_of[chains.place] = np.array(words), np.repeat(np.array(line_texts), lengths)
    first = len(lengths)
    precedes = np.concatenate([np.zeros(0, np.int64), *[np.arange(a, a + m) for a, m in zip(chains.starts[:-1], chains.active[1:])]])

    constant, moves = -6.0, np.zeros((2, 2))
    weights = np.zeros(0)
    if n:
        weights = _first_weights(np.divmod(np.unique(text_of * len(known) + word), len(known)), toxic, owners, features)
    squares, constant_squares, move_squares = np.full(len(names), 1e-2), 1e-2, np.full((2, 2), 1e-2)
    for _ in range(passes if n else 0):
        scores = constant + np.bincount(owners, weights[features], len(known))[word]
        ahead, back = chains.log_odds(scores, moves)
        # Log odds that a word is toxic if those before it are clean: their chances multiply to
        # that of a wholly clean text.
        enter = scores + back
        alone = enter.copy()
        alone[first:] += moves[0, 1] - moves[0, 0]
        clean = np.bincount(text_of, np.logaddexp(0, alone), len(texts))
        # A toxic text's label rules out that it is clean, which raises all chances by this share.
        pull = np.where(toxic, 1 / np.maximum(np.expm1(np.minimum(clean, 50)), 1e-9), -1.0)
        error = _chance(ahead + back) * pull[text_of]
        slope = np.bincount(features, np.bincount(word, error, len(known))[owners], len(names)) - PENALTY * weights
        joint = np.stack([moves[i, j] + i * ahead[precedes] + j * enter[first:] for i in (0, 1) for j in (0, 1)])
        joint = np.exp(joint - joint.max(axis=0, initial=-np.inf))
        joint /= joint.sum(axis=0)
        joint[0] -= 1
        move_slope = (joint @ pull[text_of[first:]]).reshape(2, 2) - 0.01 * moves
        squares += slope**2
        constant_squares += error.sum() ** 2
        move_squares += move_slope**2
        weights += 0.3 * slope / np.sqrt(squares)
        constant += 0.3 * error.sum() / np.sqrt(constant_squares)
        moves += 0.2 * move_slope / np.sqrt(move_squares)
    kept = {name: float(weights[i]) for name, i in names.items() if abs(weights[i]) > 0.01}
    return ToxicField(kept, float(constant), moves)


def _spans(text: bytes, chances: np.ndarray) -> list[dict[str, int]]:
    """Character offsets of each run of words that are toxic rather than not."""
    toxic = np.flatnonzero(chances > 0.5)
    if not len(toxic):
        return []
    places = [m.span() for m in WORD.finditer(text)]
    runs = np.split(toxic, np.flatnonzero(np.diff(toxic) > 1) + 1)
    return [{"start": len(text[: places[r[0]][0]].decode("utf-8", "replace")), "end": len(text[: places[r[-1]][1]].decode("utf-8", "replace"))} for r in runs]


def toxicity_of(text: str | Column, field: ToxicField) -> Column:
    """A struct of ``score`` (0 to 1) and ``spans``, the toxic passages' character offsets.

    A null or blank text scores 0 and has no spans.
    """

    @F.arrow_udf("struct<score:double,spans:array<struct<start:int,end:int>>>")
    def score(batch: pa.Array) -> pa.Array:
        scores, spans = [], []
        for first, last in runs_of_texts(batch, TEXT_BYTES):
            texts = batch[first:last].cast(pa.binary()).to_pylist()
            chances = field.marginals(texts)
            scores += [float(c.max(initial=0.0)) for c in chances]
            spans += [_spans(t or b"", c) for t, c in zip(texts, chances)]
        places = pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), places], names=["score", "spans"])

    return score(text)


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicField:
    """The field fitted to a bounded sample of the documents that ``labels.toxic`` marks."""
    return train_field(*training_sample(docs, labels, "toxic"))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without those whose score reaches ``threshold``."""
    return docs.where(toxicity_of("text", learn_toxicity(docs, labels))["score"] < threshold)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score, verdict and offending spans of every document."""
    docs = read_table(spark, tables_dir, "documents")
    field = learn_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return docs.select("doc_id", held_out().alias("held_out"), toxicity_of("text", field).alias("found")).select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= THRESHOLD).cast("int").alias("predicted"), "found.spans"
    )
