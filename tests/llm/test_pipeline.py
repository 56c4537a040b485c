"""The corpus pipeline over a small corpus, its outcome compared row by row. All texts are made up."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tidemark.llm.tokens import tokenizer_path

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def write(spark, folder, documents, labels, benchmark):
    spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in documents], DOCS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


def corpus():
    rng = random.Random(9)
    words = [f"{a}{b}{c}{d}" for a in "bdfgk" for b in "aeiou" for c in "lmnr" for d in "aeiou"]
    item = " ".join(rng.choices(words, k=20))
    documents, labels = [], []
    for i in range(240):
        text, toxic = rng.choices(words, k=60), i % 5 == 0
        if toxic:
            text[10:10] = ["vilest", "vilest"]
        if i % 40 == 3:
            text += item.split()
        documents.append((i, " ".join(text), "web" if i % 3 else "books"))
        labels.append((i, 1, int(toxic)))
    copies = [(1000 + i, documents[i][1], "web") for i in (1, 2, 7)]
    return documents + copies + [(2000, None, None), (2001, "", None), (None, "bala " * 20, "web")], labels, [("q1", item)]


def test_stages_take_effect_in_turn(spark, tmp_path):
    documents, labels, benchmark = corpus()
    write(spark, tmp_path, documents, labels, benchmark)
    made = corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect()
    # The null text and the empty one are copies of each other.
    gone = {i for i in range(240) if i % 5 == 0 or i % 40 == 3} | {1001, 1002, 1007, 2001}
    texts = {i: text for i, text, _ in documents}
    assert {r.doc_id for r in made} == set(texts) - gone
    tokenizer, start = Tokenizer.from_file(tokenizer_path()), 0
    for row in made:
        assert (row.start, row.n_tokens) == (start, len(row.tokens))
        assert row.tokens == tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [2]
        start += row.n_tokens
    # Sources stay interleaved, and a document's two copies apart.
    sources = {i: source for i, _, source in documents}
    first_half = [sources[r.doc_id] for r in made[: len(made) // 2]]
    assert 0.3 < first_half.count("books") / [sources[r.doc_id] for r in made].count("books") < 0.7
    assert all(a.doc_id != b.doc_id for a, b in zip(made, made[1:]))


def test_stages_without_documents(spark, tmp_path):
    write(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_over_odd_rows(spark, tmp_path, name, stage):
    odd = [(1, None, None), (None, "a b c", None), (None, None, "web"), (4, "word " * 50_000, "web"), (4, "word " * 50_000, "web"), (5, "\n\t ", "")]
    write(spark, tmp_path, odd, [(1, 1, 0), (4, 1, 0), (None, None, None)], [(None, None), ("q", "")])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    made = stage(spark, docs, str(tmp_path))
    assert {r.doc_id for r in made.collect()} >= {None, 4}
    assert name == "tokens" or made.columns == docs.columns
