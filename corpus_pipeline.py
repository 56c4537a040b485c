"""Turn raw documents into token ids for training, stage by stage.

Toxic documents, near copies and documents that hold benchmark passages go; the rest is mixed to
the sources' target weights and written as token ids. Every stage is stored before the next, so a
run that loses executors repeats at most the stage it was in.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontaminate import without_benchmark_passages
from tidemark.llm.mixing import mixed_corpus
from tidemark.llm.simhash import without_near_duplicates
from tidemark.llm.tokens import read_tokens, tokenizer_path, write_tokens
from tidemark.llm.toxicity import without_toxic
from tidemark.llm.words import read_table, stored
from tidemark.session import new_run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` without toxic ones, as far as ``labels`` tells; null and blank texts stay."""
    return without_toxic(docs, read_table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` with the document of least id of each near-duplicate group.

    Null and blank texts are alike. Rows of one id stay or go together; rows without an id stay.
    """
    return without_near_duplicates(docs, shingle_words=4, most_bits=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` without those that hold a passage of ``benchmark``."""
    return without_benchmark_passages(docs, read_table(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` in training order, each as often as its source's weight asks for, at most twice."""
    return mixed_corpus(docs)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of ``docs``, in the order of their rows in the files that they are read from."""
    path = new_run_folder(spark, "tokens")
    stored_order = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    write_tokens(docs, path, tokenizer_path(), order=stored_order)
    return read_tokens(spark, path)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents in ``tables_dir``: one row of token ids per document copy."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
