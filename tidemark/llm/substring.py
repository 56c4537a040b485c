"""Remove passages that repeat anywhere in a corpus, found by recompression.

Recompression shortens a word sequence in rounds. The first round names every run of one word, and
each round gives every symbol a side and names each pair of a left symbol followed by a right one.
Names and sides are hashes of what they stand for, hence the same in every document without any
table of names: equal passages turn into equal symbols, save for a few at their ends that depend on
the words around them. Each symbol therefore keeps its reach, the words that decided it.

A passage of ``window`` words is owned by the symbol of least hash whose reach lies inside it. Equal
passages have owners of equal reach, so a symbol whose reach occurs once in the corpus clears all
its windows at once, and about one symbol per fifteen words is compared instead of every window.
Owners of shared reach are then verified, first by everything their windows cover, which settles
copies, and, where that differs, window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import read_table, stored

WINDOW = 35
ROUNDS = 5
KNOWN_WORDS = 700_000
WORDS_AT_ONCE = 1_000_000
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all others, one to one."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class WordNames(dict):
    """64-bit names of words."""

    def __missing__(self, word: bytes) -> int:
        name = self[word] = xxhash.xxh64_intdigest(word)
        return name


class Words:
    """The words of several texts in a row, by name."""

    def __init__(self, texts: list[list[bytes]], names: WordNames):
        if len(names) > KNOWN_WORDS:
            names.clear()
        lengths = np.array([len(t) for t in texts], np.int64)
        self.ends = np.cumsum(lengths)
        self.starts = self.ends - lengths
        self.text = np.repeat(np.arange(len(texts)), lengths)
        self.names = np.fromiter((n for t in texts for n in map(names.__getitem__, t)), np.uint64, int(lengths.sum()))
        n = len(self.names)
        powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, BASE)]))
        self.back = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, INVERSE)]))
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(_mix(self.names) * powers[:-1])])

    def passage(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the words from ``first`` to before ``end``."""
        return _mix((self.sums[end] - self.sums[first]) * self.back[first] + (end - first).astype(np.uint64))


def symbols(words: Words, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Name, first and end of reach of every symbol after recompression.

    Reaches that hang on the start or end of a text stretch beyond it, so no window holds them.
    """
    names, text = words.names, words.text
    new = np.ones(len(names), bool)
    new[1:] = (names[1:] != names[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    end = np.append(first[1:], len(names))
    text, names = text[first], _mix(names[first] + _mix((end - first).astype(np.uint64)))
    low, high = first - 1, end + 1  # a run ends where another word begins
    for number in range(rounds):
        together = text[1:] == text[:-1]
        right = (_mix(names + np.uint64(number + 1)) >> np.uint64(17)) & np.uint64(1) == 1
        joins = np.append(~right[:-1] & right[1:] & together, False)
        joined = np.insert(joins[:-1], 0, False)[: len(names)]
        # A symbol left alone was decided by its neighbour on the side where it looked for one.
        after = np.where(np.append(together, False), np.append(high[1:], 0), words.ends[text] + 1)
        before = np.where(np.insert(together, 0, False), np.insert(low[:-1], 0, 0), words.starts[text] - 1)
        high, low = np.where(~right, np.maximum(high, after), high), np.where(right & ~joined, np.minimum(low, before), low)
        at = np.flatnonzero(joins)
        names = names.copy()
        names[at] = _mix(names[at] * BASE + _mix(names[at + 1] + np.uint64(number)))
        names, text, low, high = names[~joined], text[~joined], low[~joined], high[~joined]
    return names, low, high


def owners(words: Words, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(reach hash, extent hash, first window, last window) of every symbol that owns windows.

    A window inside a long run of one word holds no symbol's reach and is its own owner; of equal
    ones in a row the first two are given.
    """
    names, low, high = symbols(words)
    at = np.flatnonzero(np.arange(len(words.names)) + window <= words.ends[words.text]) if len(words.names) else np.zeros(0, np.int64)
    first = np.searchsorted(low, at, "left")
    last = np.searchsorted(high, at + window, "right") - 1
    held = last >= first

    # Least hash over each range of symbols, by minima over ranges of 1, 2, 4, ... symbols.
    order = (_mix(names + np.uint64(99)) & ~np.uint64(0xFFFFFF)) | np.arange(len(names), dtype=np.uint64) & np.uint64(0xFFFFFF)
    minima = [order]
    while 2 ** len(minima) <= window + 2:
        half = 2 ** (len(minima) - 1)
        minima.append(np.minimum(minima[-1], np.append(minima[-1][half:], np.full(min(half, len(order)), ~np.uint64(0)))[: len(order)]))
    a, b = first[held], last[held]
    level = np.frexp((b - a + 1).astype(float))[1] - 1
    least = np.empty(len(a), np.uint64)
    for k in np.unique(level):
        here = level == k
        least[here] = np.minimum(minima[k][a[here]], minima[k][b[here] - 2**k + 1])
    owner = (least & np.uint64(0xFFFFFF)).astype(np.int64)

    owned = at[held]
    cut = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(owned, prepend=-2) != 1))
    final = np.append(cut[1:], len(owner)) - 1
    begin, until, owner = owned[cut], owned[final[: len(cut)]], owner[cut]
    reach, extent = words.passage(low[owner], high[owner]), words.passage(begin, until + window)

    alone = at[~held]
    own = words.passage(alone, alone + window)
    third = np.zeros(len(alone), bool)
    third[2:] = (own[2:] == own[:-2]) & (alone[2:] - alone[:-2] == 2)
    alone, own = alone[~third], own[~third]
    return tuple(np.concatenate(pair) for pair in ((reach, own), (extent, own), (begin, alone), (until, alone)))


def _in_parts(texts: list[bytes | None], most: int = WORDS_AT_ONCE) -> Iterator[tuple[int, list[list[bytes]]]]:
    """Runs of split texts with about ``most`` words each, and the place of each run's first text."""
    part, size, first = [], 0, 0
    for i, text in enumerate(texts):
        part.append((text or b"").split())
        size += len(part[-1])
        if size >= most:
            yield first, part
            part, size, first = [], 0, i + 1
    if part:
        yield first, part


def repeated_ranges(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(``row``, ``ranges``): the starts, first to last, of each row's windows that occur elsewhere.

    ``docs`` has ``row``, a hash of the whole row, and ``text``. Windows within a run of one word
    longer than a window may be missing: they repeat by themselves.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = WordNames()
        for batch in batches:
            rows = batch.column("row").to_numpy()
            for first, texts in _in_parts(batch.column("text").cast(pa.binary()).to_pylist()):
                words = Words(texts, names)
                reach, extent, begin, until = owners(words, window)
                text = words.text[begin]
                columns = [rows[first + text], reach.view(np.int64), extent.view(np.int64), (begin - words.starts[text]).astype(np.int32), (until - begin).astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["row", "reach", "extent", "first", "more"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = WordNames()
        for batch in batches:
            for first, texts in _in_parts(batch.column("text").cast(pa.binary()).to_pylist()):
                words = Words(texts, names)
                asked = batch.column("asked")[first : first + len(texts)]
                owner = np.repeat(np.arange(len(texts)), asked.value_lengths().to_numpy())
                flat = asked.flatten()
                reach, begin, more, copies = (flat.field(i).to_numpy() for i in range(4))
                which = np.repeat(np.arange(len(owner)), more + 1)
                start = begin[which] + np.arange(len(which)) - np.repeat(np.cumsum(more + 1) - more - 1, more + 1)
                at = words.starts[owner[which]] + start
                columns = [batch.column("row").to_numpy()[first + owner[which]], reach[which], words.passage(at, at + window).view(np.int64), start.astype(np.int32), copies[which]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["row", "reach", "content", "first", "single"])

    owned = stored(docs.where("text is not null").mapInArrow(find, "row long, reach long, extent long, first int, more int"), "passage-owners")
    reaches = stored(owned.groupBy("reach").count().where("count > 1").select("reach"), "shared-reaches")
    shared = stored(owned.join(reaches, "reach"), "shared-passages")
    kinds = stored(
        shared.groupBy("reach", "extent").agg(F.count("*").alias("copies"), F.min(F.struct("row", "first", "more")).alias("head")), "passage-kinds"
    )
    copied = shared.join(stored(kinds.where("copies > 1").select("reach", "extent"), "copied-passages"), ["reach", "extent"])

    # Of passages that share a reach but differ further out, one of each kind is compared in full.
    differing = stored(kinds.groupBy("reach").count().where("count > 1").select("reach"), "differing-reaches")
    heads = kinds.join(differing, "reach").select("head.row", F.struct("reach", "head.first", "head.more", (F.col("copies") == 1).cast("int").alias("single")).alias("ask"))
    asked = stored(heads.groupBy("row").agg(F.collect_list("ask").alias("asked")), "compared-passages")
    texts = docs.join(asked, "row").select("row", "text", "asked").dropDuplicates(["row"])
    windows = stored(texts.mapInArrow(compare, "row long, reach long, content long, first int, single int"), "compared-windows")
    equal = stored(windows.groupBy("reach", "content").count().where("count > 1").select("reach", "content"), "equal-windows")
    partly = windows.where("single = 1").join(equal, ["reach", "content"]).select("row", "first", F.lit(0).alias("more"))

    ranges = copied.select("row", "first", "more").unionByName(partly)
    return stored(ranges.groupBy("row").agg(F.collect_set(F.struct("first", "more")).alias("ranges")), "repeated-ranges")


def remove_repeats(docs: DataFrame, window: int = WINDOW, id_column: str = "doc_id") -> DataFrame:
    """The id column, ``kept_text``, ``n_words`` and ``n_removed`` of every row.

    A word goes if any run of ``window`` words around it starts anywhere else too, in the same text
    or another; all copies go, the first included. What is left is joined by single spaces. Null,
    blank and short texts lose nothing. Rows that are equal throughout are copies of each other.
    """
    docs = docs.select(id_column, "text", F.xxhash64(id_column, "text").alias("row"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept_texts, totals, removed = [], [], []
            for text, ranges in zip(batch.column("text").cast(pa.binary()), batch.column("ranges")):
                words = (text.as_py() or b"").split()
                edges = np.zeros(len(words) + 1, np.int64)
                for r in ranges.as_py() or ():
                    edges[r["first"]] += 1
                    edges[r["first"] + r["more"] + window] -= 1
                gone = np.cumsum(edges[:-1]) > 0
                if len(set(words)) < len(words) - window + 1:
                    change = np.flatnonzero([a != b for a, b in zip(words, words[1:])]) + 1
                    for a, b in zip([0, *change.tolist()], [*change.tolist(), len(words)]):
                        gone[a:b] |= b - a > window
                kept = words if not gone.any() else [words[i] for i in np.flatnonzero(~gone).tolist()]
                kept_texts.append(b" ".join(kept))
                totals.append(len(words))
                removed.append(len(words) - len(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept_texts, pa.binary()).cast(pa.string()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())],
                names=[id_column, "kept_text", "n_words", "n_removed"],
            )

    kind = docs.schema[id_column].dataType.simpleString()
    marked = docs.join(repeated_ranges(docs, window), "row", "left").select(id_column, "text", "ranges")
    return marked.mapInArrow(cut, f"`{id_column}` {kind}, kept_text string, n_words long, n_removed long")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document are repeated passages, and a digest of the others."""
    cut = remove_repeats(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
