"""File-system metadata through Hadoop's FileSystem API, so that local folders, HDFS and object
stores behave alike. These calls run on the driver and start no Spark job. They read and write small
marker files and listings only; data is never read here, but folders of it can be deleted."""

from __future__ import annotations

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, location: str):
    """The Hadoop ``Path`` of ``location`` and the file system holding it."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, location: str) -> bool:
    """Whether ``location`` exists."""
    path, fs = hadoop_path(spark, location)
    return bool(fs.exists(path))


def is_folder(spark: SparkSession, location: str) -> bool:
    """Whether ``location`` exists and is a folder."""
    path, fs = hadoop_path(spark, location)
    return bool(fs.exists(path) and fs.getFileStatus(path).isDirectory())


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder``; empty when it does not exist."""
    path, fs = hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(path)]


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create the file ``location`` holding ``text``; fails if it exists."""
    path, fs = hadoop_path(spark, location)
    out = fs.create(path, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, location: str) -> str:
    """The text held by the file ``location``."""
    path, fs = hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def delete(spark: SparkSession, location: str) -> bool:
    """Delete the file or folder ``location`` with all it holds; False if there was none.

    Callers pass only what their own job or store wrote.
    """
    path, fs = hadoop_path(spark, location)
    return bool(fs.delete(path, True))
