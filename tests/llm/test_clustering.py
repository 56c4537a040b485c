"""Bounded k-means against the plain algorithm over small vectors made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from tidemark.llm import clustering

SCHEMA = "vec_id long, embedding array<float>, cluster string, id int"


def plain_kmeans(rows, k=8, rounds=10):
    """(id, cluster, distance) of the rows and the centroids, with every distance worked out."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for i, members in groups.items():
            centroids[i] = [sum(column) // len(members) for column in zip(*members)]
    return sorted((-1 if i is None else i, nearest(v)[1], nearest(v)[0]) for i, v in kept), centroids


def vectors(n, spread, seed):
    rng = random.Random(seed)
    single = lambda x: math.floor(x * 4096) / 4096
    centres = [[rng.uniform(-0.5, 0.5) for _ in range(64)] for _ in range(12)]
    return [(i, [single(x + rng.gauss(0, spread)) for x in rng.choice(centres)]) for i in range(n)]


def found(spark, rows, parts=3):
    df = spark.createDataFrame([(i, v, "x", 7) for i, v in rows], SCHEMA).repartition(parts)
    result, centroids = clustering.cluster_vectors(df)
    return sorted((-1 if r.id is None else r.id, r.cluster, r.distance) for r in result.collect()), centroids


@pytest.mark.parametrize("spread", [0.02, 0.3])
def test_equals_plain_kmeans(spark, spread):
    rows = vectors(400, spread, 1)
    rows += [(None, rows[3][1]), (5, rows[5][1]), (5, rows[9][1]), (900, None), (901, [0.5] * 63), (902, [0.5] * 63 + [None])]
    rows += [(903, [float("nan")] * 64), (904, [float("inf")] + [0.0] * 63), (905, [])]
    rows += [(1000 + i, rows[7][1]) for i in range(200)]
    assert found(spark, rows) == plain_kmeans(rows)


def test_equal_distances_go_to_the_smaller_number(spark):
    rows = [(i, [float(i % 4 == j) for j in range(64)]) for i in range(40)]
    assert found(spark, rows) == plain_kmeans(rows)


def test_few_vectors_and_none(spark):
    rows = vectors(3, 0.1, 2)
    assert found(spark, rows) == plain_kmeans(rows)
    assert found(spark, [(1, None)]) == ([], [])


def test_registered_query_adds_up(spark, sf0001):
    rows = clustering.clustered_embeddings(spark, sf0001).collect()
    assert {r.inertia for r in rows} == {sum(r.distance for r in rows)}
    want, centroids = plain_kmeans([(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()])
    assert sorted((r.vec_id, r.cluster, r.distance) for r in rows) == want
    for r in rows:
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
        assert r.cluster_inertia == sum(d for _, c, d in want if c == r.cluster)
