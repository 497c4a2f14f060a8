"""Cluster vectors around centroids with exact integers, skipping centroids that can't be nearest."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdigris.storage import materialize

#: Components are kept in steps of 1 / SCALE.
SCALE = 1024
#: Largest component in steps; beyond it, squared distances of 64 components could pass 64 bits.
LARGEST = 1 << 27


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every vector and its squared distance; ties go to the smaller number.

    Centroids stand in the order of their components' sums.  Each vector starts
    at its own sum and moves outwards, always to the closer sum.  With ``size``
    components, size * distance is at least gap**2 for sums that lie ``gap``
    apart, and at least gap**2 + spread_gap**2 if their root spreads lie
    ``spread_gap`` apart.  So a vector is done when the next gap is too wide, and a
    centroid is passed over when both together are.  What is left is compared exactly.
    """
    size = vectors.shape[1]

    def sum_and_spread(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sums, root spreads, and how far rounding can move those."""
        total, squares = x.sum(1), size * (x.astype(float) ** 2).sum(1)
        return total, np.sqrt(np.maximum(squares - total.astype(float) ** 2, 0)), 1e-7 * np.sqrt(squares)

    totals, spreads, slacks = sum_and_spread(centroids)
    order = np.argsort(totals, kind="stable")
    totals, spreads, centroids = totals[order], spreads[order], centroids[order]
    total, spread, slack = sum_and_spread(vectors)
    slack = slack + slacks.max()
    best = np.full(len(vectors), len(order))
    distance = np.full(len(vectors), np.iinfo(np.int64).max)
    left = np.searchsorted(totals, total) - 1
    right = left + 1
    active = np.arange(len(vectors))
    while len(active):
        wide = np.inf
        low, high = left[active], right[active]
        below = np.where(low >= 0, total[active] - totals[np.maximum(low, 0)], wide)
        above = np.where(high < len(order), totals[np.minimum(high, len(order) - 1)] - total[active], wide)
        down = below <= above
        gap = np.where(down, below, above)
        # A little slack keeps rounding from rejecting an equally near centroid.
        most = size * distance[active].astype(float) * (1 + 1e-9) + 1
        going = gap**2 <= most
        active, down, gap, most = active[going], down[going], gap[going], most[going]
        place = np.where(down, left[active], right[active])
        left[active[down]] -= 1
        right[active[~down]] += 1
        spread_gap = np.maximum(np.abs(spread[active] - spreads[place]) - slack[active], 0)
        close = gap**2 + spread_gap**2 <= most
        rows, place = active[close], place[close]
        step = vectors[rows] - centroids[place]
        exact = np.einsum("ij,ij->i", step, step)
        better = (exact < distance[rows]) | (exact == distance[rows]) & (order[place] < best[rows])
        best[rows[better]], distance[rows[better]] = order[place[better]], exact[better]
    return best, distance


def _steps(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(batch["steps"].to_pylist()), np.int32).reshape(-1, size).astype(np.int64)


def integer_vectors(df: DataFrame, key: str, vector: str, size: int) -> DataFrame:
    """(key, steps): the vectors with ``size`` finite components, each as floor(1024 * x), packed as 32-bit integers."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.floor(SCALE * batch["vector"].flatten().to_numpy(zero_copy_only=False).astype(float)).reshape(-1, size)
            fits = (np.abs(values) <= LARGEST).all(1)
            steps = [row.tobytes() for row in values[fits].astype(np.int32)]
            yield pa.RecordBatch.from_arrays([batch["key"].filter(pa.array(fits)), pa.array(steps, pa.binary())], ["key", "steps"])

    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    given = df.select(F.col(key).alias("key"), values.alias("vector")).where((F.size(vector) == size) & finite)
    return given.mapInArrow(pack, T.StructType([given.schema["key"], T.StructField("steps", T.BinaryType())]))


def first_centroids(vectors: DataFrame, n: int, size: int, seed: str) -> np.ndarray:
    """The vectors of the ``n`` keys with the smallest SHA-256 of ``seed:key``, in that order."""
    name = F.concat_ws(":", F.lit(seed), F.col("key").cast("string"))
    rows = vectors.where("key is not null").orderBy(F.sha2(name, 256), "steps").limit(n).collect()
    return np.array([np.frombuffer(r["steps"], np.int32) for r in rows], np.int64).reshape(-1, size)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floored means of each centroid's vectors; a centroid without vectors stays."""
    size = centroids.shape[1]

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), size + 1), np.int64)
        for batch in batches:
            steps = _steps(batch, size)
            cluster, _ = nearest(steps, centroids)
            for k in np.unique(cluster):
                sums[k] += [*steps[cluster == k].sum(0), (cluster == k).sum()]
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(range(len(sums)), pa.int32()), "sums": sums.tolist()})

    each = vectors.mapInArrow(add, "cluster int, sums array<long>").select("cluster", F.posexplode("sums").alias("at", "sum"))
    rows = each.groupBy("cluster", "at").agg(F.sum(F.col("sum").cast("decimal(38,0)")).alias("sum")).collect()
    total = {(r["cluster"], r["at"]): int(r["sum"]) for r in rows}
    moved = centroids.copy()
    for k in range(len(centroids)):
        if n := total.get((k, size), 0):
            moved[k] = [total[k, i] // n for i in range(size)]
    return moved


def cluster_vectors(df: DataFrame, key: str, vector: str, size: int, n: int = 8, rounds: int = 10, seed: str = "3") -> tuple[DataFrame, np.ndarray]:
    """Assign every vector to one of ``n`` centroids: (key, cluster, distance), and the centroids.

    Distances are squared, in steps of 1/1024 for each component.  Vectors of
    another size, or with a null or non-finite component, are left out, and so are
    those with a component beyond 131,072, whose distances would pass 64 bits.
    Null keys start no centroid.  Fewer vectors than ``n`` make fewer centroids, and
    none give an empty result.  Repeated rows count each time.

    Each round reads the packed vectors once and sends one row of sums for each
    task and centroid.  Rounds end early when no centroid moves.
    """
    vectors = materialize(integer_vectors(df, key, vector, size), "integer-vectors")
    centroids = first_centroids(vectors, n, size, seed)
    if len(centroids):
        for _ in range(rounds):
            before, centroids = centroids, _moved(vectors, centroids)
            if (centroids == before).all():
                break
    return vectors.mapInArrow(_assign(centroids), T.StructType([vectors.schema["key"], *T.StructType.fromDDL("cluster int, distance long")])), centroids


def _assign(centroids: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(centroids):
                cluster, distance = nearest(_steps(batch, centroids.shape[1]), centroids)
                yield pa.RecordBatch.from_arrays([batch["key"], pa.array(cluster, pa.int32()), pa.array(distance)], ["key", "cluster", "distance"])

    return assign


def digest(centroid: np.ndarray) -> str:
    """SHA-256 of a centroid's components as decimal integers, joined by commas."""
    return sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()
