"""Source mixes, shards and running totals."""

import pytest
from pyspark.sql import functions as F

from verdigris.llm import mixing, sharding
from verdigris.llm.components import connected_components


@pytest.fixture(scope="module")
def rows(spark):
    """A source with half of all rows, a null source, an empty one, and repeated rows."""
    source = F.when(F.col("id") % 2 == 0, "a").when(F.col("id") % 7 == 0, None).when(F.col("id") == 1, "empty").otherwise(F.concat(F.lit("s"), F.col("id") % 3))
    size = F.when(F.col("id") == 1, 0).otherwise(F.col("id") % 50)
    table = spark.range(3000).select("id", source.alias("source"), size.cast("long").alias("size"), F.lit("x").alias("shard"))
    return table.unionByName(table.where("id < 20"))


def test_mix_meets_targets(spark, rows):
    got = mixing.mix(rows, "source", "size", (3, 1, 2)).cache()
    total, of = rows.agg(F.sum("size")).first()[0], {}
    for r in got.groupBy("source").agg(F.first("source_size").alias("size"), F.first("target").alias("target"), F.sum(F.col("size") * F.col("times")).alias("taken")).collect():
        of[r.source] = r
        assert r.target <= 2 * r.size + 1e-6 and abs(r.taken - r.target) <= 60
    assert sum(r.target for r in of.values()) == pytest.approx(1.5 * total)
    assert got.count() == rows.count() and got.agg(F.max("times")).first()[0] <= 2
    again = mixing.mix(rows.repartition(5), "source", "size", (3, 1, 2))
    assert sorted((r.id, r.times) for r in again.collect()) == sorted((r.id, r.times) for r in got.collect())
    assert mixing.mix(rows.limit(0), "source", "size", (3, 1, 2)).count() == 0


def test_targets_equal_repeated_resharing(spark):
    """Made-up sources: some are full at once, others only after the first excess is dealt out."""
    sizes = {"a": 10, "b": 900, "c": 100, "d": 0, "e": 500, "f": 260, None: 40}
    weight = dict(zip(sizes, [3, 1, 2] * 3))
    target, left, budget = {}, set(sizes), 1.5 * sum(sizes.values())
    while left:
        level = (budget - sum(target.values())) / sum(weight[s] for s in left)
        full = {s for s in left if level * weight[s] > 2 * sizes[s]}
        target |= {s: 2 * sizes[s] for s in full} if full else {s: level * weight[s] for s in left}
        left -= full or left
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long").repartition(3)
    got = {r.source: r.target for r in mixing.source_targets(table, (3, 1, 2), 1.5, 2).collect()}
    assert got == pytest.approx(target)


def test_new_shard_takes_rows_only_into_itself(spark, rows):
    tree = sharding.even_tree(24)
    got = sharding.shard_rows(rows, "id", tree, sharding.with_new_region(tree)).collect()
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
        assert r.grown_shard in (r.shard, 24)
    assert set(slots) == set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 60 <= sum(r.grown_shard == 24 for r in got) <= 190


def test_changed_weight_moves_rows_only_through_its_subtree(spark):
    old = sharding.even_tree(16)
    new = {region: {rack: dict(shards) for rack, shards in racks.items()} for region, racks in old.items()}
    new["region0"]["rack0"][2] = 3.0
    keys = spark.range(4000).select(sharding.place(F.col("id"), old).alias("old"), sharding.place(F.col("id"), new).alias("new"))
    moved = [tuple(r) for r in keys.where("old != new").collect()]
    assert moved and all(b < 8 for _, b in moved) and not any(a >= 8 and b >= 8 for a, b in moved)
    counts = {r.new: r["count"] for r in keys.groupBy("new").count().collect()}
    assert counts[2] > 2 * counts[9]


def test_components(spark):
    links = [(1, 2), (3, 2), (4, 3), (10, 11), (12, 12), *((20, k) for k in range(21, 60))]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "node long, other long")).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 10: 10, 11: 10, **{k: 20 for k in range(20, 60)}}
