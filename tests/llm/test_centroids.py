"""Clusters against plain loops over all centroids."""

from hashlib import sha256

import numpy as np
import pytest

from verdigris.llm import centroids


@pytest.mark.parametrize("spread", [1, 300, 1 << 20])
def test_nearest_equals_a_full_search(spread):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-spread, spread + 1, (400, 6))
    # Repeated centroids tie, and constant vectors have no spread.
    found = np.concatenate((vectors[:9], vectors[:3], np.full((2, 6), spread)))
    vectors[50:60] = spread // 2
    distances = ((vectors[:, None] - found) ** 2).sum(2)
    best, distance = centroids.nearest(vectors, found)
    assert (best == distances.argmin(1)).all() and (distance == distances.min(1)).all()


def test_rounds(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(i % 5, 0.6, 4).tolist()) for i in range(200)]
    odd = [(900, None), (901, [1.0, 2.0]), (902, [1.0, None, 2.0, 3.0]), (903, [float("nan")] * 4), (904, [float("inf")] * 4), (905, [1e9] * 4)]
    df = spark.createDataFrame([*rows, rows[7], (None, [0.5] * 4), *odd], "id long, v array<double>").repartition(3)
    kept = [*rows, rows[7], (None, [0.5] * 4)]
    steps = np.floor(1024 * np.array([v for _, v in kept])).astype(int)
    order = sorted((k for k, (i, _) in enumerate(kept) if i is not None), key=lambda k: sha256(f"3:{kept[k][0]}".encode()).hexdigest())
    found = steps[order[:8]].copy()
    for _ in range(10):
        cluster = ((steps[:, None] - found) ** 2).sum(2).argmin(1)
        for k in set(cluster.tolist()):
            found[k] = [int(s) // int((cluster == k).sum()) for s in steps[cluster == k].sum(0)]
    distance = ((steps[:, None] - found) ** 2).sum(2)
    got, last = centroids.cluster_vectors(df, "id", "v", size=4)
    key = lambda r: (r[0] is None, r)
    assert (last == found).all()
    assert sorted(map(tuple, got.collect()), key=key) == sorted(((i, int(c), int(d)) for (i, _), c, d in zip(kept, distance.argmin(1), distance.min(1))), key=key)


def test_few_vectors(spark):
    df = spark.createDataFrame([(1, [0.0, 1.0]), (2, [3.0, 1.0])], "id long, v array<float>")
    got, found = centroids.cluster_vectors(df, "id", "v", size=2)
    assert sorted(r["distance"] for r in got.collect()) == [0, 0] and len(found) == 2
    got, found = centroids.cluster_vectors(df.limit(0), "id", "v", size=2)
    assert got.collect() == [] and len(found) == 0
