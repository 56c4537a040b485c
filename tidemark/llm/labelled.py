"""Training rows for text classifiers: a bounded sample of labelled documents, with some held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Most labelled rows taken per class; they are fitted on the driver.
SAMPLE_PER_CLASS = 1000


def held_out(id_column: str = "doc_id") -> Column:
    """A fixed quarter of the ids, kept from training for measuring accuracy."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")) % 4 == 2


def training_sample(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int = SAMPLE_PER_CLASS, id_column: str = "doc_id"
) -> tuple[list[bytes], list[int]]:
    """Texts and labels of up to ``per_class`` rows of each class, chosen by a hash of their ids."""
    known = labels.where(~held_out(id_column) & F.col(label).isin(0, 1)).select(id_column, F.col(label).alias("label"))
    order = F.xxhash64(id_column)
    chosen = known.where("label = 0").orderBy(order).limit(per_class).union(known.where("label = 1").orderBy(order).limit(per_class))
    # Two small classes of ids: at most 2 * per_class rows are broadcast.
    rows = docs.select(id_column, F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), id_column).collect()
    rows.sort(key=lambda r: r[id_column])
    return [bytes(r["text"] or b"") for r in rows], [r["label"] for r in rows]
