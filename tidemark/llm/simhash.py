"""Near-duplicate documents by SimHash, with tables of distances to reference fingerprints.

Each fingerprint is stored with its Hamming distances to fixed reference fingerprints, the pivots.
By the triangle inequality two fingerprints that differ in at most d bits have distances to any
pivot that differ by at most d, so a pair whose largest difference exceeds d is discarded from the
tables, and only survivors are compared bit by bit.

Pairs are looked up by blocks: the 64 bits are cut into blocks, of which at least all but d are
equal in any pair to be found, so each fingerprint is filed under every choice of that many blocks.
Copies are collapsed to one row per fingerprint first. A dense group would still give a pair for
any two members of a drawer, so each member is first compared with the drawer's head alone. Two
members close to the head are connected through it; only members far from it are compared with the
rest of the drawer.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.graph import component_roots
from tidemark.llm.words import LOWER_ASCII, read_table, stored

HASH_SEED = 42
SHINGLES_AT_ONCE = 200_000
# Reference fingerprints spread over the 64-bit space by hashing their numbers.
PIVOTS = [int(np.uint64(xxhash.xxh64_intdigest(str(i), HASH_SEED)).astype(np.int64)) for i in range(8)]


def _shingle_hashes(text: bytes | None, length: int) -> list[int]:
    """The hash of each run of ``length`` words, or of the whole text if it has fewer words."""
    words = (text or b"").translate(LOWER_ASCII).split()
    if not words:
        return []
    joined = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = np.concatenate([[0], spaces + 1])
    ends = np.concatenate([spaces, [len(joined)]])
    span = min(length, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], HASH_SEED) for a, b in zip(starts[: len(words) - span].tolist(), ends[span:].tolist())]


def _majority_bits(hashes: list[list[int]]) -> np.ndarray:
    """Per list the 64-bit integer of the bits set in more than half of its hashes."""
    counts = np.zeros((len(hashes), 64), np.int64)
    lengths = np.array([len(h) for h in hashes], np.int64)
    first = 0
    while first < len(hashes):
        last = first + max(1, int(np.searchsorted(np.cumsum(lengths[first:]), SHINGLES_AT_ONCE)))
        filled = np.flatnonzero(lengths[first:last]) + first
        if len(filled):
            flat = np.fromiter((h for i in filled for h in hashes[i]), np.uint64, int(lengths[first:last].sum()))
            bits = np.unpackbits(flat.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            offsets = np.concatenate([[0], np.cumsum(lengths[filled])])
            for i, a, b in zip(filled.tolist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                counts[i] = bits[a:b].sum(axis=0, dtype=np.int32)
        first = last
    majority = (counts * 2 > lengths[:, None]).astype(np.uint8)
    return np.packbits(majority, axis=1, bitorder="little").view(np.int64).ravel()


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_column: str = "doc_id") -> DataFrame:
    """The id column and ``bits``, the 64-bit SimHash of ``text``.

    A-Z count as lower case. A text of fewer words than a shingle is one shingle; a null or blank
    text has fingerprint 0.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for at in range(0, batch.num_rows, 200):
                hashes = [_shingle_hashes(t.as_py(), shingle_words) for t in texts[at : at + 200]]
                bits = pa.array(_majority_bits(hashes))
                yield pa.RecordBatch.from_arrays([batch.column(0)[at : at + 200], bits], names=[id_column, "bits"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, "text").mapInArrow(sign, f"`{id_column}` {kind}, bits long")


def blocks_for(prints: int, most_bits: int) -> int:
    """The fewest blocks whose drawers tell eight times ``prints`` fingerprints apart.

    Unrelated fingerprints then seldom share a drawer, however large the table is.
    """
    blocks = most_bits + 2
    while 64 * (blocks - most_bits) // blocks < (8 * prints).bit_length() - 1:
        blocks += 1
    return blocks


def _drawers(most_bits: int, blocks: int) -> Column:
    """The keys a fingerprint is filed under: each choice of ``blocks - most_bits`` of its blocks."""
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << (cuts[i + 1] - cuts[i])) - 1) << cuts[i] for i in chosen) for chosen in combinations(range(blocks), blocks - most_bits)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    return F.explode(
        F.array(*[F.struct(F.lit(i).cast("short").alias("choice"), F.col("bits").bitwiseAND(F.lit(m)).alias("kept")) for i, m in enumerate(signed)])
    )


def _with_pivot_distances(prints: DataFrame) -> DataFrame:
    return prints.select(
        "*", *[F.bit_count(F.col("bits").bitwiseXOR(F.lit(p))).cast("byte").alias(f"to_pivot_{i}") for i, p in enumerate(PIVOTS)]
    )


def _close(most_bits: int) -> Column:
    """Whether ``l`` and ``r`` differ in few bits: pivot tables first, then the bits themselves."""
    close = F.lit(True)
    for i in range(len(PIVOTS)):
        close = close & (F.abs(F.col(f"l.to_pivot_{i}") - F.col(f"r.to_pivot_{i}")) <= most_bits)
    return close & (F.bit_count(F.col("l.bits").bitwiseXOR(F.col("r.bits"))) <= most_bits)


def fingerprint_groups(prints: DataFrame, most_bits: int = 4, blocks: int | None = None) -> DataFrame:
    """(``bits``, ``root``): each distinct fingerprint of ``prints`` that links to a smaller one, and
    the smallest reachable from it over steps of at most ``most_bits`` differing bits.

    ``blocks`` sets how selective the drawers are, never which links are found: with n blocks a
    fingerprint is filed n over ``most_bits`` times under about 64 (n - most_bits) / n bits. By default
    it follows from the number of distinct fingerprints.
    """
    table = stored(_with_pivot_distances(prints.select("bits").distinct()), "pivot-distances")
    filed = table.withColumn("drawer", _drawers(most_bits, blocks or blocks_for(table.count(), most_bits)))

    # The head is the least fingerprint after flipping bits that differ between choices of blocks,
    # so that a group gets different heads in different drawers. A drawer of one has no pairs.
    flips = F.xxhash64("drawer.choice")
    least = filed.groupBy("drawer").agg(F.min(F.col("bits").bitwiseXOR(flips)).alias("least"), F.count("*").alias("members"))
    heads = stored(least.where("members > 1").select("drawer", F.col("least").bitwiseXOR(flips).alias("bits")), "drawer-heads")
    heads = _with_pivot_distances(heads)
    members = stored(
        filed.alias("l").join(heads.alias("r"), "drawer").select("l.*", F.col("r.bits").alias("head"), _close(most_bits).alias("near_head")),
        "drawer-members",
    )
    to_heads = members.where("near_head").select(F.col("bits").alias("a"), F.col("head").alias("b"))
    to_others = (
        members.where("not near_head").alias("l")
        .join(members.alias("r"), (F.col("l.drawer") == F.col("r.drawer")) & (F.col("l.bits") != F.col("r.bits")) & _close(most_bits))
        .select(F.col("l.bits").alias("a"), F.col("r.bits").alias("b"))
    )
    return component_roots(to_heads.unionByName(to_others)).withColumnRenamed("node", "bits")


def near_duplicate_components(
    docs: DataFrame, shingle_words: int = 4, most_bits: int = 4, id_column: str = "doc_id"
) -> DataFrame:
    """The id column, ``bits`` and ``component_id``, the smallest id among all documents reachable
    over fingerprints that differ in at most ``most_bits`` bits.

    Every row comes back once, repeated ids included. Blank texts have fingerprint 0 and link like
    any other. Null ids are ignored when the smallest is chosen.
    """
    prints = stored(fingerprints(docs, shingle_words, id_column), "fingerprints")
    smallest = prints.groupBy("bits").agg(F.min(id_column).alias("first_id"))
    roots = fingerprint_groups(prints, most_bits)
    members = smallest.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    components = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_bits = stored(members.join(components, "root").select("bits", "component_id"), "components")
    return prints.join(by_bits, "bits").select(id_column, "bits", "component_id")


def without_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, most_bits: int = 4, id_column: str = "doc_id"
) -> DataFrame:
    """``docs`` with only the document of least id of each near-duplicate group.

    Rows of equal ids stay or go together; a row without an id stays.
    """
    found = near_duplicate_components(docs, shingle_words, most_bits, id_column)
    others = stored(found.where(F.col(id_column) != F.col("component_id")).select(id_column).distinct(), "near-duplicates")
    return docs.join(others, id_column, "left_anti")


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicate_components(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
