"""Place rows in shards with a weighted hash tree of regions, racks and shards."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdigris.llm.totals import running_total

#: region -> rack -> shard -> weight
Tree = dict[str, dict[str, dict[int, float]]]


def even_tree(shards: int, per_rack: int = 4, racks: int = 2) -> Tree:
    """A tree of ``shards`` equal shards, numbered from 0, filling racks and regions in order."""
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // per_rack
        tree.setdefault(f"region{rack // racks}", {}).setdefault(f"rack{rack}", {})[shard] = 1.0
    return tree


def with_new_region(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own, so that rows move only into it."""
    shard = 1 + max(s for racks in tree.values() for shards in racks.values() for s in shards)
    return tree | {f"region-of-{shard}": {f"rack-of-{shard}": {shard: weight}}}


def place(key: Column, tree: Tree) -> Column:
    """The shard of ``key``: descend from region to rack to shard by weighted hash draws.

    At each level every child draws -ln(u) / weight from a hash of the key and
    the child's name, and the smallest draw wins, so a child gets rows in
    proportion to its weight.  A draw depends on nothing else: when weights
    change in one subtree, rows only enter or leave that subtree or move inside
    it, and all others stay.  Nodes of weight 0 get no rows.
    """
    weights = {region: {rack: sum(shards.values()) for rack, shards in racks.items()} for region, racks in tree.items()}
    by_region = {
        region: _draw(key, {rack: (weights[region][rack], _draw(key, {s: (w, F.lit(s)) for s, w in shards.items()})) for rack, shards in racks.items()})
        for region, racks in tree.items()
    }
    return _draw(key, {region: (sum(weights[region].values()), inner) for region, inner in by_region.items()})


def _draw(key: Column, children: dict) -> Column:
    children = {name: x for name, x in children.items() if x[0] > 0}
    if len(children) < 2:
        return next((inner for _, inner in children.values()), F.lit(None).cast("int"))

    def drawn(name: object, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(str(name))), 11) + 1) / F.lit(2.0**53)
        return -F.log(uniform) / F.lit(float(weight))

    draws = {name: drawn(name, weight) for name, (weight, _) in children.items()}
    least = F.least(*draws.values())
    names = list(children)
    return reduce(
        lambda rest, name: F.when(draws[name] == least, children[name][1]).otherwise(rest),
        reversed(names[:-1]),
        children[names[-1]][1],
    )


def shard_rows(df: DataFrame, key: str, tree: Tree, grown: Tree | None = None) -> DataFrame:
    """Add ``shard``, ``slot`` (gapless from 0 in each shard) and ``grown_shard`` (the shard in ``grown``).

    Equal keys share a shard, null keys too.  Slots follow a hash of the whole
    row, so a rerun gives the same slots; repeats of one row are interchangeable.
    Columns of these three names are replaced; map columns aren't supported.
    """
    df = df.drop("shard", "slot", "grown_shard")
    placed = df.withColumns(
        {
            "_order": F.xxhash64(*df.columns),
            "shard": place(F.col(key), tree),
            "grown_shard": place(F.col(key), grown) if grown else F.lit(None).cast("int"),
        }
    )
    return running_total(placed, "shard", "_order", F.lit(1), "slot").withColumn("slot", F.col("slot") - 1).drop("_order")
