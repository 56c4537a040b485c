"""Exact k-means over integer vectors that skips most distances by bounds from past centroids.

Every vector remembers its squared distance to each centroid and the round in which that distance
was worked out. All centroids of all rounds are kept, so a remembered distance is still good to
within the centroid's whole displacement since that round: the length of the summed moves, which is
shorter than the sum of the moves' lengths where a centroid turns back. A vector whose own centroid
stays nearer than all others under these bounds keeps its cluster unseen. Any other is first
measured against its own centroid, then against those that the bounds cannot rule out. The result
equals plain k-means, ties included.

Vectors and their memory lie in rows of one Arrow batch each. A round reads the rows of the last
one, writes new ones and then deletes the old, so a lost executor repeats part of one round, and
storage holds two rounds at most. New centroids come from the vectors that changed cluster alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.words import read_table
from tidemark.session import new_run_folder
from tidemark.sources.files import delete

CLUSTERS = 8
ROUNDS = 10
SCALE = 1024
# Components are held within this size, so that every squared distance fits 64 bits.
LARGEST = 1 << 27
# Relative slack for the rounding of square roots, on the side of measuring again.
SLACK = 1e-9
BLOCK = "ids array<long>, vectors binary, clusters binary, squares binary, measured binary, changes binary"
NAMES = [field.split()[0] for field in BLOCK.split(", ")]


def whole_vectors(embedding: Column, dimensions: int) -> Column:
    """Whether ``embedding`` has exactly ``dimensions`` components, none null or non-finite."""
    finite = F.forall(embedding, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce((F.size(embedding) == dimensions) & finite, F.lit(False))


def as_integers(embedding: Column, scale: int = SCALE) -> Column:
    """Components times ``scale``, rounded down and held within ``LARGEST``."""
    held = lambda x: F.least(F.greatest(F.floor(x.cast("double") * scale), F.lit(-LARGEST)), F.lit(LARGEST)).cast("int")
    return F.transform(embedding, held)


def _squares(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    apart = vectors - centroid
    return np.einsum("ij,ij->i", apart, apart)


class Memory:
    """The vectors of one row with their clusters and remembered distances."""

    def __init__(self, vectors: np.ndarray, clusters: np.ndarray, squares: np.ndarray, measured: np.ndarray):
        self.vectors, self.clusters, self.squares, self.measured = vectors, clusters, squares, measured

    def measure(self, rows: np.ndarray, cluster: int, history: np.ndarray) -> None:
        """Work out the distance of ``rows`` to the latest centroid of ``cluster``."""
        if len(rows):
            self.squares[rows, cluster] = _squares(self.vectors[rows].astype(np.int64), history[-1, cluster])
            self.measured[rows, cluster] = len(history) - 1

    def reassign(self, history: np.ndarray) -> None:
        """Move every vector to the nearest of the latest centroids, the smaller number on a tie.

        ``history`` holds the centroids of every round so far.
        """
        now, k = len(history) - 1, history.shape[1]
        moved = np.sqrt(((history - history[-1]).astype(float) ** 2).sum(axis=2)) * (1 + SLACK)
        every = np.arange(len(self.vectors))
        if now == 0:
            for cluster in range(k):
                self.measure(every, cluster, history)
        else:
            drift = moved[self.measured, np.arange(k)]
            known = np.sqrt(self.squares)
            least = known * (1 - SLACK) - drift
            own = known[every, self.clusters] * (1 + SLACK) + drift[every, self.clusters]
            least[every, self.clusters] = np.inf
            doubtful = np.flatnonzero(own >= least.min(axis=1))
            for cluster in range(k):
                self.measure(doubtful[self.clusters[doubtful] == cluster], cluster, history)
            own = np.sqrt(self.squares[doubtful, self.clusters[doubtful]]) * (1 + SLACK)
            for cluster in range(k):
                self.measure(doubtful[own >= least[doubtful, cluster]], cluster, history)
            every = doubtful
        # Of the doubtful vectors only distances of this round compare; the others are farther.
        fresh = np.where(self.measured[every] == now, self.squares[every], np.iinfo(np.int64).max)
        self.clusters[every] = fresh.argmin(axis=1)


def _changes(vectors: np.ndarray, before: np.ndarray | None, after: np.ndarray, k: int) -> np.ndarray:
    """Per cluster the change of its count and of its vectors' sum."""
    change = np.zeros((k, vectors.shape[1] + 1), np.int64)
    moved = np.arange(len(after)) if before is None else np.flatnonzero(before != after)
    for cluster in np.unique(after[moved]).tolist():
        joined = moved[after[moved] == cluster]
        change[cluster] += [len(joined), *vectors[joined].sum(axis=0, dtype=np.int64)]
    for cluster in np.unique(before[moved]).tolist() if before is not None else ():
        left = moved[before[moved] == cluster]
        change[cluster] -= [len(left), *vectors[left].sum(axis=0, dtype=np.int64)]
    return change


def _unpack(row: dict, dimensions: int, k: int) -> Memory:
    array = lambda name, kind, *shape: np.frombuffer(row[name].as_buffer(), kind).reshape(-1, *shape).copy()
    return Memory(
        np.frombuffer(row["vectors"].as_buffer(), "<i4").reshape(-1, dimensions),
        array("clusters", np.uint16).ravel(),
        array("squares", "<i8", k),
        array("measured", np.uint16, k),
    )


def _assign_round(blocks: DataFrame, history: np.ndarray) -> DataFrame:
    k, dimensions = history.shape[1:]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch.column(name)[at] for name in batch.schema.names}
                if len(history) == 1:
                    n = len(row["ids"])
                    vectors = np.frombuffer(row["vectors"].as_buffer(), "<i4").reshape(n, dimensions)
                    memory = Memory(vectors, np.zeros(n, np.uint16), np.zeros((n, k), "<i8"), np.zeros((n, k), np.uint16))
                    before = None
                else:
                    memory = _unpack(row, dimensions, k)
                    before = memory.clusters.copy()
                memory.reassign(history)
                changes = _changes(memory.vectors, before, memory.clusters, k)
                packed = [a.tobytes() for a in (memory.clusters, memory.squares, memory.measured, changes)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids")[at : at + 1], batch.column("vectors")[at : at + 1], *[pa.array([p], pa.binary()) for p in packed]], NAMES
                )

    return blocks.mapInArrow(assign, BLOCK)


def _summed_changes(blocks: DataFrame, k: int, dimensions: int) -> list[list[int]]:
    """The changes of all rows added up: count and sum of every cluster, as exact integers."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(k * (dimensions + 1), np.int64)
        for batch in batches:
            for change in batch.column("changes"):
                total += np.frombuffer(change.as_buffer(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "change"])

    totals = [0] * (k * (dimensions + 1))
    # A row per cluster and component comes back, whatever the number of vectors.
    for place, change in blocks.select("changes").mapInArrow(add, "place long, change long").groupBy("place").agg(F.sum("change")).collect():
        totals[place] = change
    return [totals[i : i + dimensions + 1] for i in range(0, len(totals), dimensions + 1)]


def _packed(vectors: DataFrame, dimensions: int) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("id"))
                flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype("<i4")
                yield pa.RecordBatch.from_arrays([ids, pa.array([flat.tobytes()], pa.binary())], ["ids", "vectors"])

    return vectors.mapInArrow(pack, "ids array<long>, vectors binary")


def cluster_vectors(
    embeddings: DataFrame,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    dimensions: int = 64,
    seed: int = 3,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> tuple[DataFrame, list[list[int]]]:
    """(``id``, ``cluster``, ``distance``) of every vector, and the centroids' integer components.

    Vectors of another length, or with null or non-finite components, are left out; the others are
    taken as integers (:func:`as_integers`). The first centroids are the vectors whose ids hash
    lowest with ``seed``, equal ids in order of their components; with fewer vectors than
    ``clusters`` there are as many centroids as vectors. A null id hashes as empty text. Repeated
    rows count one by one. An empty cluster keeps its centroid. Without vectors there are no rows.
    """
    spark: SparkSession = embeddings.sparkSession
    ids, vector = F.col(id_column).cast("long"), F.col(vector_column)
    kept = embeddings.where(whole_vectors(vector, dimensions)).select(ids.alias("id"), as_integers(vector).alias("vector"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256)
    first = [row.vector for row in kept.orderBy(digest, "vector").limit(clusters).collect()]
    if not first:
        return kept.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).limit(0), []

    k, history = len(first), np.array([first], np.int64)
    folder, totals = new_run_folder(spark, "clusters"), [[0] * (dimensions + 1) for _ in first]
    blocks, before = _packed(kept, dimensions), None
    for number in range(rounds + 1):
        path = f"{folder}/round-{number}"
        _assign_round(blocks, history).write.parquet(path)
        blocks = spark.read.schema(BLOCK).parquet(path)
        if before:
            delete(spark, before)
        before = path
        if number < rounds:
            totals = [[a + b for a, b in zip(*rows)] for rows in zip(totals, _summed_changes(blocks, k, dimensions))]
            means = [[s // n for s in sums] if n else old for (n, *sums), old in zip(totals, history[-1].tolist())]
            history = np.concatenate([history, np.array([means], np.int64)])

    last = history[-1]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                found = np.frombuffer(batch.column("clusters")[at].as_buffer(), np.uint16)
                vectors = np.frombuffer(batch.column("vectors")[at].as_buffer(), "<i4").reshape(len(found), dimensions)
                distances = _squares(vectors.astype(np.int64), last[found])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids")[at].values, pa.array(found.astype(np.int32)), pa.array(distances)], ["id", "cluster", "distance"]
                )

    return blocks.select("ids", "vectors", "clusters").mapInArrow(unpack, "id long, cluster int, distance long"), last.tolist()


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster and squared distance of every whole embedding, with the inertia of its cluster and of all."""
    found, centroids = cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids)]
    # One row per cluster.
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    sums = sums.join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    sums = sums.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    return found.join(F.broadcast(sums), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
