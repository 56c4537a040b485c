"""Write a corpus as token ids in Parquet, and read parts of it back.

One row per document: its id, its place in the token stream, and its ids as a list column, in
a set order over all files, by default that of the document ids. The ids are dictionary-encoded (two bytes for a vocabulary
of 50,000), row groups and pages have set sizes, and every file carries Parquet's page index, so a
reader that selects documents by id skips the other pages, and one that needs only the metadata
columns never touches the ids.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.words import read_table, runs_of_texts
from tidemark.session import configure, new_run_folder

END_OF_DOCUMENT = 2
ROW_GROUP_BYTES = 64 << 20
PAGE_BYTES = 256 << 10
PIECES_AT_ONCE = 5_000
TEXT_BYTES = 2 << 20
RUNS_AT_ONCE = 8
# Characters that normalisation does no more to than put letters into lower case.
PLAIN = r"^[\x00-\x7F\xC0-\xD6\xD8-\xF6\xF8-\xFF]*$"


def _strings(array: pa.StringArray) -> list[str]:
    """``array``, which holds no null, as a list; much faster than ``to_pylist`` for short strings."""
    return array.to_numpy(zero_copy_only=False).tolist()


class WordEncoder:
    """Encodes words with a tokenizer that drops white space and never merges over it.

    Under such a tokenizer a text's ids are its words' ids in a row, so each distinct word of a run of
    texts is encoded once. Words are normalised and parted from the full stops and commas after them, and
    of the pieces that are left again each distinct one is encoded. Pieces of letters alone are encoded
    many in one run and told apart by the marked ends of their last tokens. All this asks for a tokenizer
    that lowers the letters of ASCII and Latin-1 and keeps other ASCII characters, parts letters from
    punctuation and marks the ends of words. A word that holds one of its added tokens is left to it whole.
    Nothing is kept from one call to the next.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

        self.tokenizer = Tokenizer.from_file(path)
        model = self.tokenizer.model
        self.pieces, self.letters = Tokenizer(model), Tokenizer(model)
        self.pieces.pre_tokenizer = self.tokenizer.pre_tokenizer
        self.letters.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        self.added = "|".join(re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values())
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(model.end_of_word_suffix)]] = True

    def encode_words(self, words: pa.StringArray) -> pa.BinaryArray:
        """The ids of every word, as little-endian 32-bit integers."""
        normal, other = pc.utf8_lower(words), pc.invert(pc.match_substring_regex(words, PLAIN))
        normal = pc.replace_with_mask(normal, other, pa.array(self._normalised(_strings(words.filter(other))), pa.string()))
        closed = pc.or_(pc.ends_with(normal, "."), pc.ends_with(normal, ","))
        parted = pc.extract_regex(normal.filter(closed), r"(?s)^(?P<stem>.*[\pL\pN])(?P<end>[.,]+)$")
        stems = pc.coalesce(pc.struct_field(parted, "stem"), normal.filter(closed))
        ends = self._codes(pc.fill_null(pc.struct_field(parted, "end"), ""))
        codes = self._codes(pc.replace_with_mask(normal, closed, stems))
        codes = pc.replace_with_mask(codes, closed, pc.binary_join_element_wise(codes.filter(closed), ends, b""))
        if self.added:
            whole = pc.match_substring_regex(words, self.added)
            codes = pc.replace_with_mask(codes, whole, self._each(self.tokenizer, words.filter(whole)))
        return codes

    def _normalised(self, words: list[str]) -> list[str]:
        text, normalizer = " ".join(words), self.tokenizer.normalizer
        # Other white space than ASCII can lie within a word, which then has to be treated alone.
        if not words or re.search(r"[^\S ]", text):
            return [normalizer.normalize_str(word) for word in words]
        return normalizer.normalize_str(text).split(" ")

    @staticmethod
    def _each(tokenizer, pieces: pa.StringArray) -> pa.BinaryArray:
        codes = []
        # What the tokenizer returns takes many times the memory of the ids, so only some pieces' is held at once.
        for at in range(0, max(1, len(pieces)), PIECES_AT_ONCE):
            found = tokenizer.encode_batch_fast(_strings(pieces[at : at + PIECES_AT_ONCE]), add_special_tokens=False)
            codes.append(pa.array([struct.pack(f"<{len(ids)}I", *ids) for ids in (f.ids for f in found)], pa.binary()))
        return pa.concat_arrays(codes)

    def _codes(self, pieces: pa.StringArray) -> pa.BinaryArray:
        pieces = pieces.dictionary_encode()
        distinct = pieces.dictionary
        letters = pc.utf8_is_alpha(distinct)
        codes = pa.concat_arrays([self._letters(distinct.filter(letters)), self._each(self.pieces, distinct.filter(pc.invert(letters)))])
        # Pieces of letters come first in ``codes``, the others after them.
        place = np.empty(len(distinct), np.int64)
        place[np.argsort(~letters.to_numpy(zero_copy_only=False), kind="stable")] = np.arange(len(distinct))
        return codes.take(pa.array(place).take(pieces.indices))

    def _letters(self, pieces: pa.StringArray) -> pa.BinaryArray:
        runs = [" ".join(_strings(pieces[at : at + PIECES_AT_ONCE])) for at in range(0, len(pieces), PIECES_AT_ONCE)]
        found = [np.array(self.letters.encode_batch_fast([run], add_special_tokens=False)[0].ids, "<u4") for run in runs]
        ids = np.concatenate([np.zeros(0, "<u4"), *found])
        bounds = np.concatenate([[0], np.flatnonzero(self.ends[ids]) + 1])
        if len(bounds) != len(pieces) + 1:
            raise ValueError("the tokenizer does not mark the end of every word")
        return pa.Array.from_buffers(pa.binary(), len(pieces), [None, pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(ids)])


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a worker process, which works on its task's core alone.

    The tokenizer would otherwise start a thread for each core of the machine, and each keeps memory.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(path)


def split_texts(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Where each text's words start, with the end of the last text, and all texts' words."""
    # Arrow splits at ASCII white space alone, as every tokenizer would.
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    return split.offsets.to_numpy(), split.flatten().dictionary_encode()


def encode_texts(encoder: WordEncoder, runs: list[tuple[np.ndarray, pa.DictionaryArray]], end_id: int) -> Iterator[pa.ListArray]:
    """For each of ``runs`` (see :func:`split_texts`) its texts' ids, each list closed by ``end_id``.

    Each distinct word of all runs is encoded once, and its ids are put in place run by run.
    """
    words = pa.chunked_array([words for _, words in runs]).unify_dictionaries()
    codes = encoder.encode_words(words.chunk(0).dictionary)
    for (starts, _), run in zip(runs, words.chunks, strict=True):
        placed = codes.take(run.indices)
        places = np.frombuffer(placed.buffers()[1], np.int32, len(placed) + 1) // 4
        bounds = places[starts]
        ids = np.frombuffer(placed.buffers()[2] or b"", "<i4", int(places[-1]))
        closed = np.insert(ids, bounds[1:], end_id)
        yield pa.ListArray.from_arrays(pa.array(bounds + np.arange(len(bounds)), pa.int32()), pa.array(closed, pa.int32()))


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = END_OF_DOCUMENT,
    id_column: str = "doc_id",
    order: Sequence[Column] = (),
) -> None:
    """Encode ``docs`` (the id column and ``text``) and write them to the new folder ``path``.

    Documents follow each other in ascending ``order``, by default that of their ids.
    ``tokenizer_file`` must drop white space (see :class:`WordEncoder`). Every document ends with
    ``end_id``; a null or empty text has only that. Rows with equal ids stay side by side, each a
    document of its own. An empty table gives an empty dataset.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, tuple[np.ndarray, pa.DictionaryArray]]]:
        for batch in batches:
            for first, last in runs_of_texts(batch.column("text"), TEXT_BYTES):
                # A slice of the ids would keep the whole batch in memory.
                yield batch.column(0).take(pa.array(np.arange(first, last))), split_texts(batch.column("text")[first:last])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        written, runs = 0, split(batches)
        while some := list(islice(runs, RUNS_AT_ONCE)):
            for (ids, _), tokens in zip(some, encode_texts(encoder, [words for _, words in some], end_id), strict=True):
                offsets = tokens.offsets.to_numpy().astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(written + offsets[:-1]), pa.array(np.diff(offsets)), tokens],
                    names=[id_column, "start_in_shard", "n_tokens", "tokens"],
                )
                written += int(offsets[-1])
        # The worker process outlives the task; what the task's texts took goes back to the system.
        pa.default_memory_pool().release_unused()

    configure(docs.sparkSession)
    kind = docs.schema[id_column].dataType.simpleString()
    places = {f"_order_{i}": column for i, column in enumerate(order or [F.col(id_column)])}
    placed = docs.select(id_column, "text", *[column.alias(name) for name, column in places.items()])
    in_order = placed.repartitionByRange(*places).sortWithinPartitions(*places).select(id_column, "text")
    encoded = in_order.mapInArrow(encode, f"`{id_column}` {kind}, start_in_shard long, n_tokens long, tokens array<int>")
    (
        encoded.withColumn("shard", F.spark_partition_id())
        .write.option("parquet.block.size", ROW_GROUP_BYTES)
        .option("parquet.page.size", PAGE_BYTES)
        .option("parquet.enable.dictionary", "true")
        .parquet(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The written documents with ``start``, the number of ids of all documents before each.

    A shard's first position comes from the lengths of the shards before it: one row per file.
    """
    files = spark.read.parquet(path)
    lengths = files.groupBy("shard").agg(F.sum("n_tokens").alias("length"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = lengths.select("shard", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("base"))
    return files.join(F.broadcast(bases), "shard").withColumn("start", F.col("base") + F.col("start_in_shard")).drop(
        "base", "shard", "start_in_shard"
    )


def with_checksums(tokens: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``tokens`` with the CRC-32 of each row's ids as little-endian 32-bit integers, for the ids."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            ids = np.asarray(lists.values, "<u4")
            cuts = lists.offsets.to_pylist()
            sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(cuts, cuts[1:])]
            kept = [batch.column(name) for name in (id_column, "start", "n_tokens")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sums, pa.int64())], names=[id_column, "start", "n_tokens", "ids_crc32"])

    kind = tokens.schema[id_column].dataType.simpleString()
    rows = tokens.select(id_column, "start", "n_tokens", "tokens")
    return rows.mapInArrow(check, f"`{id_column}` {kind}, start long, n_tokens long, ids_crc32 long")


def tokenizer_path(folder: str | None = None) -> str:
    """The word-level tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenized_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's place, length and checksum in the token files written from the corpus."""
    path = new_run_folder(spark, "tokens")
    write_tokens(read_table(spark, tables_dir, "documents"), path, tokenizer_path(tokenizer_dir))
    return with_checksums(read_tokens(spark, path))
