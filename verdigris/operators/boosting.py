"""Gradient-boosted trees for two classes on sparse rows.

Trees are grown a level at a time.  Each task sums the weights and gradients of
its rows by node and feature value, touching only the values that a row has;
rows without a value are what is left of the node's totals.  The sums are added
up by ranges of features, and only the best split of each range reaches the
driver.  So a pass takes time for the non-zero values, not for rows x features.
Values are put into bins once; after that, a task holds nothing but the numbers
of its rows in the order of their bins.

The loss is the logistic one, ``2 log(1 + exp(-2 y f))`` with y = 1 or -1.  The
first tree is fitted to y, every other to the gradient, and counts a tenth.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdigris.operators.layout import sparse_columns

STEP = 0.1
BINS = 32
#: Feature ranges whose sums are added up by different tasks.
RANGES = 16
#: Scores start from all trees every so many rounds, and from those scores in between.
ROUNDS_BETWEEN = 10


@dataclass
class Tree:
    """Node ``i`` sends rows with a value in bins up to ``split[i]`` to ``2 i + 1``, others to ``2 i + 2``; -1: no split."""

    split: np.ndarray
    value: np.ndarray

    @classmethod
    def of_depth(cls, depth: int) -> Tree:
        size = 2 ** (depth + 1) - 1
        return cls(np.full(size, -1), np.zeros(size))


class Splits:
    """All candidate splits: bins of values, numbered by feature, each up to a threshold or the feature's last."""

    def __init__(self, by_feature: dict[int, np.ndarray], n_features: int):
        cuts = [by_feature.get(f, np.zeros(0)) for f in range(n_features)]
        self.starts = np.cumsum([0, *[len(c) + 1 for c in cuts]])
        self.feature = np.repeat(np.arange(n_features), np.diff(self.starts))
        self.upper = np.concatenate([np.zeros(0), *[np.append(c, np.inf) for c in cuts]])
        self.zero = self.bins(np.arange(n_features), np.zeros(n_features))
        self.edges = np.linspace(0, n_features, RANGES + 1).astype(int)

    def bins(self, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        out = self.starts[features]
        while (above := values > self.upper[out]).any():
            out = out + above
        return out


@dataclass
class Rows:
    """Rows in the order of their bins: those with a value in bin ``b`` are ``row[starts[b]:starts[b + 1]]``."""

    starts: np.ndarray
    row: np.ndarray
    sign: np.ndarray
    weight: np.ndarray
    score: np.ndarray

    @classmethod
    def pack(cls, counts, indices, values, sign, weight, splits: Splits) -> Rows:
        bins = splits.bins(indices, values)
        row = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        starts = np.concatenate([[0], np.cumsum(np.bincount(bins, minlength=len(splits.upper)))])
        return cls(starts, row[np.argsort(bins, kind="stable")], sign, weight, np.zeros(len(counts)))

    def nodes(self, tree: Tree, splits: Splits) -> np.ndarray:
        """The node that each row reaches."""
        node = np.zeros(len(self.score), int)
        first = 0
        while (inner := first + np.flatnonzero(tree.split[first:2 * first + 1] >= 0)).size:
            cut = tree.split[inner]
            feature = splits.feature[cut]
            # All rows go where a zero goes; then those on the other side of the threshold are set right.
            low = splits.zero[feature] <= cut
            usual = np.arange(len(tree.split))
            usual[inner] = 2 * inner + np.where(low, 1, 2)
            moved = usual[node]
            begin = self.starts[np.where(low, cut + 1, splits.starts[feature])]
            end = self.starts[np.where(low, splits.starts[feature + 1], cut + 1)]
            for i, a, b, child in zip(inner, begin, end, 2 * inner + np.where(low, 2, 1)):
                rows = self.row[a:b]
                moved[rows[node[rows] == i]] = child
            node, first = moved, 2 * first + 1
        return node


def _scored(rows: Rows, trees: Sequence[Tree], splits: Splits, first: int = 0) -> Rows:
    """Add the values of ``trees``, of which the first is number ``first`` of the model."""
    score = rows.score.copy()
    for i, tree in enumerate(trees, first):
        score += (STEP if i else 1.0) * tree.value[rows.nodes(tree, splits)]
    return replace(rows, score=score)


def thresholds(rows: DataFrame) -> dict[int, np.ndarray]:
    """Per feature, the middles between its values, zero included; between 32 quantiles if it has more values."""
    n = rows.count()
    given = rows.select(F.inline(F.arrays_zip("indices", "values"))).where("values != 0")
    counts = given.groupBy("indices", "values").agg(F.count("*").alias("n"))
    first = Window.partitionBy("indices").orderBy("values")
    few = counts.withColumn("place", F.row_number().over(first)).where(F.col("place") <= BINS)
    quantiles = F.percentile_approx("values", [i / BINS for i in range(BINS + 1)], 10_000)
    many = few.where(F.col("place") == BINS).select("indices")
    values = few.groupBy("indices").agg(F.collect_list("values").alias("values")).join(
        given.join(F.broadcast(many), "indices").groupBy("indices").agg(quantiles.alias("quantiles")), "indices", "left")
    filled = {r["indices"]: r["n"] for r in counts.groupBy("indices").agg(F.sum("n").alias("n")).collect()}
    out = {}
    for r in values.collect():
        known = np.unique(r["quantiles"] or r["values"])
        known = np.union1d(known, [0.0]) if filled[r["indices"]] < n else known
        if len(known) > 1:
            out[r["indices"]] = (known[1:] + known[:-1]) / 2
    return out


def _sums(rows: Rows, tree: Tree, level: int, first: bool, splits: Splits) -> Iterator[tuple[int, np.ndarray]]:
    """Weights and weighted targets by open node and bin, for each range of features; the last column has the node's totals."""
    opened = _open_nodes(tree, level)
    width = len(opened)
    # Rows in closed nodes count for nothing in the first open one.
    place = np.zeros(len(tree.split), int)
    place[opened] = np.arange(width)
    inside = np.zeros(len(tree.split))
    inside[opened] = 1.0
    node = rows.nodes(tree, splits)
    weight, node = rows.weight * inside[node], place[node]
    target = rows.sign if first else 4 * rows.sign / (1 + np.exp(2 * rows.sign * rows.score))
    stats = (weight, weight * target)
    totals = np.stack([np.bincount(node, s, width) for s in stats])
    filled = np.diff(rows.starts)
    for k, (a, b) in enumerate(zip(splits.starts[splits.edges[:-1]], splits.starts[splits.edges[1:]])):
        owner = rows.row[rows.starts[a]:rows.starts[b]]
        cell = node[owner] * (b - a) + np.repeat(np.arange(b - a), filled[a:b])
        sums = np.stack([np.bincount(cell, s[owner], width * (b - a)).reshape(width, b - a) for s in stats])
        yield k, np.concatenate([sums, totals[:, :, None]], axis=2)


def _open_nodes(tree: Tree, level: int) -> np.ndarray:
    """Nodes of a level that rows reach."""
    if not level:
        return np.zeros(1, int)
    above = np.arange(2 ** (level - 1) - 1, 2**level - 1)
    return (2 * above[tree.split[above] >= 0, None] + [1, 2]).ravel()


def _best(item: tuple[int, np.ndarray], splits: Splits) -> list[tuple]:
    """(place among open nodes, gain, bin, left mean, right mean) of each node's best split in one range of features."""
    k, sums = item
    features = np.arange(splits.edges[k], splits.edges[k + 1])
    if not len(features):
        return []
    total, own = sums[:, :, -1:], sums[:, :, :-1].copy()
    starts = splits.starts[features] - splits.starts[features[0]]
    own[:, :, splits.zero[features] - splits.starts[features[0]]] += total - np.add.reduceat(own, starts, axis=2)
    n_cuts = np.diff(splits.starts)[features] - 1
    left = np.zeros((*total.shape[:2], len(features)))
    best, cut, means = np.zeros(left.shape[1:]), np.zeros(left.shape[1:], int), np.zeros(left.shape)
    for i in range(n_cuts.max()):
        some = np.flatnonzero(n_cuts > i)
        left[:, :, some] += own[:, :, starts[some] + i]
        low, high = left[:, :, some], total - left[:, :, some]
        fits = np.minimum(low[0], high[0]) > 1e-9 * total[0]
        with np.errstate(all="ignore"):
            gain = (low[1] ** 2 / low[0] + high[1] ** 2 / high[0] - total[1] ** 2 / total[0]) / total[0]
            sides = np.stack([low[1] / low[0], high[1] / high[0]])
        # Rounded, so that the order of additions doesn't decide between equal splits.
        gain = np.where(fits, np.round(gain, 11), 0)
        better = gain > best[:, some]
        best[:, some] = np.where(better, gain, best[:, some])
        cut[:, some] = np.where(better, i, cut[:, some])
        means[:, :, some] = np.where(better, sides, means[:, :, some])
    top = best.argmax(1)
    return [(n, float(best[n, f]), int(splits.starts[features[f]] + cut[n, f]), *means[:, n, f].tolist())
            for n, f in enumerate(top) if best[n, f] > 0]


class BoostedTrees:
    """Fitted trees; ``transform`` adds ``probability`` of class 1."""

    def __init__(self, trees: list[Tree], splits: Splits):
        self.trees, self.splits = trees, splits

    def transform(self, df: DataFrame, features: str = "features") -> DataFrame:
        trees, splits = self.trees, self.splits

        @F.pandas_udf("double")
        def probability(indices: pd.Series, values: pd.Series) -> pd.Series:
            if not len(indices):
                return pd.Series([], dtype=float)
            counts = indices.map(len).to_numpy()
            none = np.zeros(len(counts))
            rows = Rows.pack(counts, np.concatenate(indices.to_numpy()).astype(int), np.concatenate(values.to_numpy()), none, none, splits)
            return pd.Series(1 / (1 + np.exp(-2 * _scored(rows, trees, splits).score)))

        return df.withColumn("probability", probability(*sparse_columns(features)))


def fit_boosted_trees(train: DataFrame, rounds: int = 100, depth: int = 6) -> BoostedTrees:
    """Fit ``rounds`` trees to (features, label, weight), with labels 0 and 1."""
    rows = train.select(*sparse_columns("features"), (F.col("label") * 2.0 - 1).alias("sign"), F.col("weight").cast("double"))
    size = F.unwrap_udt("features")
    n_features = train.select(F.max(F.coalesce(size["size"], F.size(size["values"])))).first()[0] or 0
    candidates = Splits(thresholds(rows), n_features)
    splits = train.sparkSession.sparkContext.broadcast(candidates)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if given := list(batches):
            whole = pa.Table.from_batches(given).combine_chunks()
            lists = whole["indices"].combine_chunks()
            parts = {"counts": lists.value_lengths().to_numpy(zero_copy_only=False), "indices": lists.flatten().to_numpy(),
                     "values": whole["values"].combine_chunks().flatten().to_numpy(), "sign": whole["sign"].to_numpy(), "weight": whole["weight"].to_numpy()}
            yield pa.RecordBatch.from_pydict({name: pa.array([part.tobytes()], pa.binary()) for name, part in parts.items()})

    def unpack(row) -> Rows:
        ints, floats = [np.frombuffer(row[c], np.int32) for c in ("counts", "indices")], [np.frombuffer(row[c]) for c in ("values", "sign", "weight")]
        return Rows.pack(*ints, *floats, splits.value)

    def scored(rows, trees: Sequence[Tree], first: int):
        return rows.map(lambda r: _scored(r, trees, splits.value, first)).persist(StorageLevel.MEMORY_AND_DISK)

    packed = rows.mapInArrow(pack, "counts binary, indices binary, values binary, sign binary, weight binary")
    # A pass is short, so more tasks than cores would mostly wait for their start; a task adds up its blocks before it sends them.
    data = packed.rdd.map(unpack).coalesce(train.sparkSession.sparkContext.defaultParallelism).persist(StorageLevel.MEMORY_AND_DISK)
    trees, n_parts, start, base = [], data.getNumPartitions(), 0, data
    for i in range(rounds):
        # Scores are never more than two steps from the stored rows, so a lost task repeats those and not every round.
        if i - start == ROUNDS_BETWEEN:
            if base is not data:
                base.unpersist()
            start, base = i, scored(data, tuple(trees), 0)
        state = scored(base, tuple(trees[start:]), start) if i > start else base
        tree = Tree.of_depth(depth)
        for level in range(depth):
            sums = state.flatMap(lambda r, t=tree, n=level, first=not i: _sums(r, t, n, first, splits.value))
            if n_parts > 1:
                sums = sums.reduceByKey(np.add, min(RANGES, -(-n_parts // 3)))
            found = sums.flatMap(lambda s: _best(s, splits.value)).collect()
            opened = _open_nodes(tree, level)
            for place, _, cut, left, right in sorted(found, key=lambda s: (s[1], -s[2])):
                at = opened[place]
                tree.split[at], tree.value[2 * at + 1], tree.value[2 * at + 2] = cut, left, right
            if not found:
                break
        if i == 0 and tree.split[0] < 0:
            total = train.agg(F.try_divide(F.sum((F.col("label") * 2 - 1) * F.col("weight")), F.sum("weight"))).first()[0]
            tree.value[0] = total or 0.0
        trees.append(tree)
        if state is not base:
            state.unpersist()
    if base is not data:
        base.unpersist()
    data.unpersist()
    splits.unpersist()
    return BoostedTrees(trees, candidates)
