"""Shared column expressions and helpers for texts and words.

Words are runs of characters other than ASCII white space, unchanged. A null text has none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import configure, new_run_folder
from tidemark.sources.tables import dataset_path

WHITE_SPACE = r"[\x20\x09-\x0D]+"
LOWER_ASCII = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def split_words(text: Column, separators: str = WHITE_SPACE) -> Column:
    """The text's words as an array, in order; empty for a null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def count_words(text: Column) -> Column:
    return F.size(split_words(text)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, computed once per row however often ``body`` uses it.

    A lambda that refers to an outer column would compute that column for every element again if
    the optimiser replaced the column by its expression.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def runs_of_texts(texts: pa.Array, most_bytes: int) -> Iterator[tuple[int, int]]:
    """Start and end of runs of ``texts`` with about ``most_bytes`` each; a longer text is a run of its own."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)) // most_bytes
    cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(texts)]
    return ((start, end) for start, end in zip(cuts, cuts[1:]) if end > start)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(dataset_path(spark, tables_dir, name))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps then start from files that every executor can read, so a lost executor never
    forces the work before this point to be repeated.
    """
    spark: SparkSession = df.sparkSession
    path = new_run_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
