import hashlib
import os

import numpy as np
import pytest

from foldwise.llm.clustering import Search, cluster_vectors, embedding_clusters, squared


def _by_hand(rows, width, clusters, rounds, scale):
    """Plain k-means that computes every distance; ``rows`` are pairs of id and vector."""
    rows = [(i, [int(np.floor(scale * float(x))) for x in v]) for i, v in rows
            if i is not None and v is not None and len(v) == width and all(x is not None and np.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(rows, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:clusters]]
    points = np.array([v for _, v in rows], np.int64).reshape(-1, width)

    def assigned():
        apart = np.stack([((points - np.array(c)) ** 2).sum(axis=1) for c in centroids], axis=1)
        return apart.argmin(axis=1), apart.min(axis=1)

    for _ in range(rounds if rows else 0):
        near, _ = assigned()
        for c in range(len(centroids)):
            mine = points[near == c]
            if len(mine):
                centroids[c] = [int(s) // len(mine) for s in mine.sum(axis=0)]
    near, distance = assigned() if rows else ([], [])
    return sorted((i, int(c), int(d)) for (i, _), c, d in zip(rows, near, distance)), centroids


@pytest.mark.parametrize("clusters,spread", [(1, 1.0), (8, 1.0), (20, 0.05), (8, 0.0)])
def test_equals_plain_k_means(spark, clusters, spread):
    random = np.random.default_rng(clusters)
    centres = random.normal(size=(12, 5))
    cells = (centres[random.integers(0, 12, 3000)] + spread * random.normal(size=(3000, 5))).round(2)
    rows = [(i, v) for i, v in enumerate(cells.tolist())]
    rows += [(5000, None), (5001, [1.0] * 4), (5002, [1.0, None, 0.0, 0.0, 0.0]), (5003, [float("nan")] * 5), (5004, [float("inf")] * 5), (None, [0.0] * 5), (5005, [])]
    found, centroids = cluster_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4), clusters, 6, 5, 100)
    want, want_centroids = _by_hand(rows, 5, clusters, 6, 100)
    assert centroids.tolist() == want_centroids
    assert sorted(map(tuple, found.collect())) == want


def test_bounds_leave_out_most_distances():
    random = np.random.default_rng(1)
    x = (random.normal(size=(2000, 8)) * 1000).astype(np.int32)
    before = x[:16].astype(np.int64)
    near, second, upper, lower = np.zeros(2000, np.int32), np.ones(2000, np.int32), np.full(2000, np.inf), np.full(2000, -np.inf)
    Search(before, None).update(x, near, second, upper, lower)
    after, bound = before + 1, upper.copy()
    Search(after, before).update(x, near, second, upper, lower)
    apart = np.stack([squared(x, c) for c in after], axis=1)
    assert (near == apart.argmin(axis=1)).all()
    searched = upper <= np.sqrt(apart.min(axis=1)) * (1 + 1e-9)
    assert searched.mean() < 0.2 and (upper >= np.sqrt(apart.min(axis=1))).all() and bound.shape == upper.shape


def test_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<double>, cluster string"
    found, _ = cluster_vectors(spark.createDataFrame([(1, [0.5, 0.5], "a"), (2, [0.5, 0.5], "b"), (3, [9.0, 0.0], "c")], schema), width=2, scale=10)
    assert sorted(map(tuple, found.collect())) == _by_hand([(1, [0.5, 0.5]), (2, [0.5, 0.5]), (3, [9.0, 0.0])], 2, 8, 10, 10)[0]
    assert cluster_vectors(spark.createDataFrame([], schema))[0].count() == 0


def test_embeddings(spark, sf001):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(os.path.join(sf001, "embeddings.parquet")).collect()]
    want, centroids = _by_hand(rows, 64, 8, 10, 1024)
    found = embedding_clusters(spark, sf001)
    assert found.dtypes == [("vec_id", "bigint"), ("cluster", "int"), ("distance", "bigint"), ("cluster_inertia", "bigint"), ("inertia", "bigint"), ("centroid_sha256", "string")]
    found = found.collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in found) == want
    for r in found:
        assert r.cluster_inertia == sum(d for _, c, d in want if c == r.cluster)
        assert r.inertia == sum(d for _, _, d in want)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
