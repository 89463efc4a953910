"""Clusters around centroids against plain integers."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from lexitide.llm import centroid_clusters


def brute_force(rows, k, rounds, dims, scale, seed):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if v and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    kept = [(i, v) for i, v in kept if max(map(abs, v)) <= 2**27]
    draw = sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in draw[:k]]

    def assign():
        distances = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids] for _, v in kept]
        return [(d.index(min(d)), min(d)) for d in distances]

    for _ in range(rounds):
        nearest = assign()
        for j in range(len(centroids)):
            own = [v for (_, v), (c, _) in zip(kept, nearest) if c == j]
            if own:
                centroids[j] = [sum(column) // len(own) for column in zip(*own)]
    return [(i, *found) for (i, _), found in zip(kept, assign())], centroids


@pytest.mark.parametrize("k, rounds", [(4, 5), (1, 2), (3, 0), (90, 3)])
def test_clusters_are_those_of_plain_integers(spark, k, rounds):
    draw = random.Random(k)
    rows = [(i, [draw.choice([-1.0, 0.0, 0.5, 3.25]) + draw.random() / 8 for _ in range(5)]) for i in range(60)]
    rows += [(i, [1.0, 1.0, 1.0, 1.0, 1.0]) for i in range(100, 130)]  # copies
    rows += rows[:3]
    odd = [None, [], [1.0] * 4, [1.0] * 6, [1.0, None, 1.0, 1.0, 1.0], [math.nan] * 5, [math.inf, 0.0, 0.0, 0.0, 0.0], [1e30] * 5, [-500_000.0] * 5]
    rows += [(200 + i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], "id long, v array<double>, cluster int, key string").repartition(5)
    found, centroids = centroid_clusters.clusters(table, "id", "v", k=k, rounds=rounds, dims=5, seed="s")
    expected, means = brute_force(rows, k, rounds, 5, 256, "s")
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert centroids.tolist() == means


def test_clusters_of_an_empty_table(spark):
    found, centroids = centroid_clusters.clusters(spark.createDataFrame([], "id long, v array<float>"), "id", "v")
    assert found.columns == ["id", "cluster", "distance"] and found.isEmpty() and len(centroids) == 0


def test_embedding_clusters_add_up(spark, scratch):
    draw = random.Random(1)
    rows = [(i, [draw.uniform(-1, 1) for _ in range(64)]) for i in range(50)] + [(50, None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    stored = [tuple(r) for r in spark.read.parquet(f"{scratch}/embeddings.parquet").collect()]
    found, centroids = brute_force(stored, 40, 5, 64, 256, "2")
    inertia = {j: sum(d for _, c, d in found if c == j) for j in range(40)}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    expected = [(i, c, d, inertia[c], sum(inertia.values()), digests[c]) for i, c, d in found]
    assert sorted(map(tuple, centroid_clusters.embedding_clusters(spark, scratch).collect())) == sorted(expected)
