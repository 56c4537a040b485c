"""Typed readers for the change logs and the stored history.

A ``Tables`` object names where the inputs live: a directory holding one Parquet dataset per
table (``<root>/<name>.parquet`` or ``<root>/<name>``), or a catalog database. Either way the
result carries the declared schema, so downstream code never depends on inference. Columns the
schema does not name are dropped; columns it names but the data lacks read as null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.schemas import EXTRA_INFO, HISTORY, LOG_SCHEMAS, PRODUCT_ITEM, PURCHASE, TABLE_SCHEMAS
from tidemark.sources.files import exists, is_folder


def dataset_path(spark: SparkSession, root: str, name: str) -> str:
    """``<root>/<name>.parquet`` when it exists, else ``<root>/<name>`` when that exists."""
    root = root.rstrip("/")
    with_suffix = f"{root}/{name}.parquet"
    if exists(spark, with_suffix) or not exists(spark, f"{root}/{name}"):
        return with_suffix
    return f"{root}/{name}"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of table ``name`` in declared order, cast to declared types."""
    schema = TABLE_SCHEMAS[name]
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            c = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                c = c.cast(field.dataType)
        else:
            c = F.lit(None).cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


@dataclass(frozen=True)
class Tables:
    """Location of the input tables: a directory of Parquet datasets or a catalog database."""

    spark: SparkSession
    root: str | None = None
    database: str | None = None

    def location(self, name: str) -> str | None:
        """Path of table ``name`` when the tables live in a folder; None for catalog tables."""
        return None if self.root is None else dataset_path(self.spark, self.root, name)

    def read(self, name: str) -> DataFrame:
        """Table ``name`` in its declared schema."""
        schema = TABLE_SCHEMAS[name]
        if self.root is not None:
            return self.spark.read.schema(schema).parquet(dataset_path(self.spark, self.root, name))
        table = f"{self.database}.{name}" if self.database else name
        return conform(self.spark.table(table), name)

    def purchase(self) -> DataFrame:
        return self.read(PURCHASE)

    def product_item(self) -> DataFrame:
        return self.read(PRODUCT_ITEM)

    def extra_info(self) -> DataFrame:
        return self.read(EXTRA_INFO)

    def history(self) -> DataFrame:
        return self.read(HISTORY)


def tables_at(spark: SparkSession, root: str) -> Tables:
    """The tables stored as Parquet datasets in folder ``root``."""
    return Tables(spark, root=root)


def log_stream(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of the change log ``name`` with its declared schema.

    When the log is a folder, ``<source_dir>/<name>.parquet`` or ``<source_dir>/<name>`` as for
    batch reads, new files are picked up anywhere below it (an upstream writer may land a whole
    folder per delivery); otherwise the log is the file ``<name>.parquet``.
    """
    reader = spark.readStream.schema(LOG_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    folder = dataset_path(spark, source_dir, name)
    if is_folder(spark, folder):
        return reader.option("recursiveFileLookup", "true").parquet(folder)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)
