"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import stored


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node points at one node only, which itself points at none."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("into"))
    )
    nodes = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
    return nodes.where("out > 1 or (out = 1 and into = 1)").agg(F.count("*")).first()[0] == 0


def _to_smallest(directed: DataFrame, keep) -> DataFrame:
    """Point each node's neighbours, as chosen by ``keep``, at the smallest node among them.

    The minimum is a partial aggregate, and neighbours join one row per node.
    """
    smallest = directed.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    moved = directed.join(smallest, "a").where(keep).select(F.col("b").alias("a"), F.col("root").alias("b"))
    own = smallest.where("root < a").select("a", F.col("root").alias("b"))
    return moved.unionByName(own).where("a > b").distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of ``edges`` but the roots, the smallest of their component.

    ``edges`` has long columns ``a`` and ``b``; direction, repeats and loops don't matter. Alternate
    passes connect each node's larger neighbours, then its smaller ones, to the smallest, which
    turns every component into a star around its smallest node in a logarithmic number of passes.
    Each pass is stored, so a lost executor repeats one pass at most.
    """
    edges = stored(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    while not _all_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_smallest(both, F.col("b") > F.col("a"))
        edges = stored(_to_smallest(larger, F.col("b") != F.col("root")), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
