"""Rearrange documents for training a model to fill in their middle.

A text is stored as independent zstandard frames of a set size, each with the number of lines and
characters before it. A place in the text, given as a number of lines, is found by searching those
counts and decompressing the one frame that holds it. The rearranged text is then streamed frame by
frame in its new order, so the same frames serve any number of transformations, and a digest never
needs the whole text.

A rearranged text marks its parts: ``<P>`` prefix, ``<S>`` suffix, ``<M>`` middle, the middle last
(form ``psm``), or with the suffix first (``spm``). Texts that are empty or hold a marker themselves
stay as they are (``plain``).
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import read_table, stored

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
FRAME_BYTES = 64 << 10
LEVEL = 1
FRAMES = "n long, marked boolean, frames array<struct<lines:long,chars:long,bytes:long,data:binary>>"
OUTPUT = "prefix_chars long, middle_chars long, output binary, output_sha256 string"
FRAME_TYPE = pa.list_(pa.struct([("lines", pa.int64()), ("chars", pa.int64()), ("bytes", pa.int64()), ("data", pa.binary())]))


def count_characters(data: bytes) -> int:
    """Code points that start in ``data``, a piece of UTF-8."""
    return int(np.count_nonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80))


def to_frames(text: bytes, pack: zstandard.ZstdCompressor, frame_bytes: int = FRAME_BYTES) -> list[dict]:
    """Compressed frames of ``text``, each with the line ends, characters and bytes before it."""
    frames, lines, chars = [], 0, 0
    for at in range(0, len(text), frame_bytes):
        piece = text[at : at + frame_bytes]
        frames.append({"lines": lines, "chars": chars, "bytes": at, "data": pack.compress(piece)})
        lines += piece.count(b"\n")
        chars += count_characters(piece)
    return frames


def store_frames(docs: DataFrame, id_column: str = "doc_id", frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """The id column, ``n`` (lines), ``marked`` (whether the text holds a marker) and ``frames`` of every text.

    A line ends after its line feed or with the text. A null text is empty and has no frames. Rows
    of equal ids stay apart. The frames are written to the shared folder and read back.
    """

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=LEVEL)
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for at in range(0, batch.num_rows, 500):
                rows = [t.as_py() or b"" for t in texts[at : at + 500]]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[at : at + 500],
                        pa.array([t.count(b"\n") + (t[-1:] not in (b"", b"\n")) for t in rows], pa.int64()),
                        pa.array([any(m in t for m in (PREFIX, SUFFIX, MIDDLE)) for t in rows]),
                        pa.array([to_frames(t, pack, frame_bytes) for t in rows], FRAME_TYPE),
                    ],
                    names=[id_column, "n", "marked", "frames"],
                )

    kind = docs.schema[id_column].dataType.simpleString()
    return stored(docs.select(id_column, "text").mapInArrow(store, f"`{id_column}` {kind}, {FRAMES}"), "text-frames")


class FramedText:
    """A stored text, read by ranges; one frame is decompressed at a time."""

    def __init__(self, frames: list[dict], unpack: zstandard.ZstdDecompressor):
        self.frames, self.unpack = frames, unpack

    def after_lines(self, n: int) -> tuple[int, int]:
        """Bytes and characters before the end of line ``n``, or of the text if it has fewer line ends."""
        if n == 0:
            return 0, 0
        frame = self.frames[max(0, bisect_left(self.frames, n, key=lambda f: f["lines"]) - 1)]
        data, end = self.unpack.decompress(frame["data"]), 0
        for _ in range(n - frame["lines"]):
            end = data.find(b"\n", end) + 1 or len(data)
        return frame["bytes"] + end, frame["chars"] + count_characters(data[:end])

    def pieces(self, start: int, end: int | None = None) -> Iterator[bytes]:
        """The bytes from ``start`` to ``end``, frame by frame."""
        first = max(0, bisect_left(self.frames, start + 1, key=lambda f: f["bytes"]) - 1)
        for frame in self.frames[first:]:
            if end is not None and frame["bytes"] >= end:
                return
            yield self.unpack.decompress(frame["data"])[max(0, start - frame["bytes"]) : None if end is None else end - frame["bytes"]]


def rearranged(text: FramedText, form: str, first_cut: int, second_cut: int) -> tuple[int | None, int | None, Iterator[bytes]]:
    """Characters of prefix and middle (None if plain), and the output in pieces."""
    if form == "plain":
        return None, None, text.pieces(0)
    (start, before), (end, until) = text.after_lines(first_cut), text.after_lines(second_cut)

    def stream() -> Iterator[bytes]:
        prefix, suffix = (PREFIX, text.pieces(0, start)), (SUFFIX, text.pieces(end))
        for marker, part in ([prefix, suffix] if form == "psm" else [suffix, prefix]) + [(MIDDLE, text.pieces(start, end))]:
            yield marker
            yield from part

    return before, until - before, stream()


def choose_forms(framed: DataFrame, seed: int = 7, rate: int = 100, suffix_first: int = 50, id_column: str = "doc_id") -> DataFrame:
    """``framed`` with ``form``, ``first_cut`` and ``second_cut`` (in lines), drawn by a hash of the id.

    ``rate`` per cent of the texts that can be are rearranged, ``suffix_first`` per cent of those in
    form ``spm``. Texts with equal ids and numbers of lines are cut alike; a null id hashes as empty text.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))).cast("binary"), 256)
    draws = [F.conv(F.substring("_digest", 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    cuts = [draw % (F.col("n") + 1) for draw in draws[:2]]
    plain = (F.col("n") == 0) | F.col("marked") | (draws[2] % 100 >= rate)
    form = F.when(plain, "plain").when(draws[3] % 100 < suffix_first, "spm").otherwise("psm")
    return framed.withColumn("_digest", digest).select(
        "*", form.alias("form"), F.least(*cuts).alias("first_cut"), F.greatest(*cuts).alias("second_cut")
    ).drop("_digest")


def rearrange(chosen: DataFrame, id_column: str = "doc_id", with_output: bool = True) -> DataFrame:
    """The rearranged texts of the rows of :func:`choose_forms`: the id column, ``n``, ``form``,
    ``prefix_chars``, ``middle_chars``, ``output`` (UTF-8) and ``output_sha256``.

    Without ``with_output`` only the digest is made, and no text is ever held whole.
    """

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows, made = batch.slice(at, 500), []
                for frames, form, first, second in zip(*(rows.column(c) for c in ("frames", "form", "first_cut", "second_cut"))):
                    before, middle, pieces = rearranged(FramedText(frames.as_py(), unpack), form.as_py(), first.as_py(), second.as_py())
                    digest, parts = hashlib.sha256(), []
                    for piece in pieces:
                        digest.update(piece)
                        if with_output:
                            parts.append(piece)
                    made.append((before, middle, b"".join(parts) if with_output else None, digest.hexdigest()))
                kinds = (pa.int64(), pa.int64(), pa.binary(), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in (id_column, "n", "form")), *(pa.array(c, k) for c, k in zip(zip(*made), kinds))],
                    names=[id_column, "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"],
                )

    kind = chosen.schema[id_column].dataType.simpleString()
    columns = chosen.select(id_column, "n", "form", "first_cut", "second_cut", "frames")
    return columns.mapInArrow(stream, f"`{id_column}` {kind}, n long, form string, {OUTPUT}")


def original_text(output: Column, form: Column) -> Column:
    """The text that was rearranged to ``output``, from its markers and form alone."""
    parts = F.split(output, "<[PSM]>")
    first, second = F.get(parts, F.lit(1)), F.get(parts, F.lit(2))
    middle = F.get(parts, F.lit(3))
    return F.when(form == "plain", output).when(form == "psm", F.concat(first, middle, second)).otherwise(F.concat(second, middle, first))


def infilling_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form, part lengths and digests of every document's rearranged and restored text."""
    made = rearrange(choose_forms(store_frames(read_table(spark, tables_dir, "documents"))))
    restored = original_text(F.col("output").cast("string"), F.col("form"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", F.sha2(restored.cast("binary"), 256).alias("restored_sha256")
    )
