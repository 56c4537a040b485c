"""Fill-in-middle texts against a version that cuts whole strings; all texts are made up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
import zstandard

from tidemark.llm import infilling

DOCS = "doc_id long, text string, n string, form int, output double"


def texts():
    rng = random.Random(8)
    lines = ["one", "zwei ü", "三つ目の行", "", "x" * 50, "< P> <<", "\r", "\u2028 a"]
    made = ["\n".join(rng.choices(lines, k=rng.randint(1, 30))) + "\n" * rng.randint(0, 2) for _ in range(60)]
    return made + [None, "", "\n", "no line end", "a <P> b\nc\n", "<M>", "é\n" * 90_000, "long line " * 20_000 + "\nend<"]


def whole_string_version(doc_id, text):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    n, digest = len(units), hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text):
        return n, "plain", None, None, text
    first, second = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:first]), "".join(units[first:second]), "".join(units[second:])
    form = "spm" if h[3] % 100 < 50 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return n, form, len(prefix), len(middle), output


@pytest.mark.parametrize("frame_bytes", [7, 64 << 10])
def test_equals_whole_string_version(spark, frame_bytes):
    given = texts() if frame_bytes > 7 else [t for t in texts() if len(t or "") < 5000]
    docs = spark.createDataFrame([(i, t, "x", 1, 0.5) for i, t in enumerate(given)], DOCS).repartition(3)
    chosen = infilling.choose_forms(infilling.store_frames(docs, frame_bytes=frame_bytes))
    made = infilling.rearrange(chosen)
    made = made.withColumn("restored", infilling.original_text(made.output.cast("string"), made.form)).collect()
    digests = {r.doc_id: r for r in infilling.rearrange(chosen, with_output=False).collect()}
    assert len(made) == len(given)
    for r in made:
        n, form, prefix, middle, output = whole_string_version(r.doc_id, given[r.doc_id])
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, bytes(r.output).decode()) == (n, form, prefix, middle, output)
        assert r.output_sha256 == digests[r.doc_id].output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert digests[r.doc_id].output is None
        assert r.restored == (given[r.doc_id] or "")


def test_a_cut_decompresses_one_frame():
    text = "".join(f"line {i}\n" for i in range(5000)).encode()
    frames = infilling.to_frames(text, zstandard.ZstdCompressor(), 1000)
    reads = []

    class Counting:
        def decompress(self, data):
            reads.append(data)
            return zstandard.ZstdDecompressor().decompress(data)

    framed = infilling.FramedText(frames, Counting())
    assert framed.after_lines(3210) == (len("".join(f"line {i}\n" for i in range(3210))),) * 2
    assert len(reads) == 1


def test_null_and_repeated_ids_and_no_rows(spark):
    rows = [(None, "a\nb\n", "", 0, 0.0), (4, "a\nb\n", "", 0, 0.0), (4, "a\nb\n", "", 0, 0.0)]
    made = infilling.rearrange(infilling.choose_forms(infilling.store_frames(spark.createDataFrame(rows, DOCS))))
    assert made.count() == 3 and made.where("doc_id = 4").distinct().count() == 1
    assert infilling.rearrange(infilling.choose_forms(infilling.store_frames(spark.createDataFrame([], DOCS)))).count() == 0
