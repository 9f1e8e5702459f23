"""k-means against a plain version in Python integers, and the bounds that spare comparisons."""

import hashlib
import math

import numpy as np

from cardwatch.llm.centroid_clusters import Simplex, cluster_vectors, nearest, squared_distances

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance string"


def _plain(rows, clusters=8, rounds=10):
    points = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v in rows}
    start = sorted(points, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:clusters]
    centroids = [points[i] for i in start]

    def assign():
        far = {i: [sum((a - b) ** 2 for a, b in zip(p, c)) for c in centroids] for i, p in points.items()}
        return {i: (d.index(min(d)), min(d)) for i, d in far.items()}

    for _ in range(rounds):
        now = assign()
        for k in range(len(centroids)):
            own = [points[i] for i, (c, _) in now.items() if c == k]
            if own:
                centroids[k] = [sum(x) // len(own) for x in zip(*own)]
    return assign(), centroids


def _vectors(n, seed=0):
    rng = np.random.default_rng(seed)
    middles = rng.normal(size=(5, 64))
    return [(i, (middles[i % 5] + rng.normal(size=64) * 0.4).astype(np.float32).tolist()) for i in range(n)]


def test_clusters_equal_the_plain_version(spark):
    rows = _vectors(160)
    rows += [(1000 + i, v) for i, v in rows[:10]]  # equal vectors
    odd = [(2000, None), (2001, [1.0] * 63), (2002, [None] + [1.0] * 63), (2003, [math.nan] + [1.0] * 63), (2004, [math.inf] * 64)]
    frame = spark.createDataFrame([(i, v, "c", "d") for i, v in rows + odd], SCHEMA)
    assigned, centroids = cluster_vectors(frame)
    want, middle = _plain(rows)
    assert {r["id"]: (r["cluster"], r["distance"]) for r in assigned.collect()} == want
    assert centroids.tolist() == middle


def test_few_equal_and_no_vectors(spark):
    same = spark.createDataFrame([(i, [0.5] * 64, "c", "d") for i in range(3)], SCHEMA)
    assigned, centroids = cluster_vectors(same)
    assert [(r["cluster"], r["distance"]) for r in assigned.collect()] == [(0, 0)] * 3 and len(centroids) == 3
    assert cluster_vectors(same.limit(0))[0].collect() == []


def test_bounds_enclose_distances_and_spare_comparisons():
    rng = np.random.default_rng(2)
    points = rng.integers(-3000, 3000, (6, 64))
    vectors = np.repeat(points, 50, axis=0) + rng.integers(-90, 90, (300, 64))
    simplex = Simplex.of(points)
    apexes, tops = simplex.apexes(vectors), simplex.apexes(points[::-1] + 5)
    true = squared_distances(vectors, points[::-1] + 5)
    flat = ((apexes[:, None, :-1] - tops[None, :, :-1]) ** 2).sum(axis=2)
    assert (flat + (apexes[:, None, -1] - tops[None, :, -1]) ** 2 <= true * (1 + 1e-9) + 1).all()
    assert (flat + (apexes[:, None, -1] + tops[None, :, -1]) ** 2 >= true * (1 - 1e-9) - 1).all()
    cluster, distance, compared = nearest(vectors, apexes, points, simplex)
    assert (distance == squared_distances(vectors, points).min(axis=1)).all() and compared < 2 * len(vectors)
    # A pivot within the space of those before it adds nothing.
    assert len(Simplex.of(np.array([points[0], points[0], points[1]])).pivots) == 2
