"""Mix sources to target weights by weighted fair queueing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdigris.llm.totals import range_totals, running_total
from verdigris.storage import materialize

SLICES = 1024


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, passes: int) -> DataFrame:
    """Add ``target`` to a table of (source, source_size).

    The budget is ``share`` times all sizes.  Sources sorted by code point, null
    last, take ``weights`` in turn.  A target stops at ``passes`` times the
    source's size and its excess goes to the others by weight.  With the sources
    in order of the level at which they fill up, the common level is
    the first one that the next source doesn't reach.  One row for each source
    passes through one task.
    """
    in_turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_rank") % len(weights) + 1).cast("int"))
    full = F.col("source_size") * passes
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("_full_at", "_rank")
    earlier, onwards = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        sizes.withColumn("_rank", F.row_number().over(by_name) - 1)
        .withColumn("_weight", in_turn)
        .withColumn("_full_at", full / F.col("_weight"))
        .withColumn("_budget", F.sum("source_size").over(everything) * share)
        .withColumn("_level", (F.col("_budget") - F.coalesce(F.sum(full).over(earlier), F.lit(0))) / F.sum("_weight").over(onwards))
        .withColumn("_common", F.min(F.when(F.col("_level") <= F.col("_full_at"), F.struct("_full_at", "_rank", "_level"))).over(everything)["_level"])
        .withColumn("target", F.coalesce(F.least(F.col("_common") * F.col("_weight"), full.cast("double")), full.cast("double")))
        .select("source", "source_size", "target")
    )


def mix(df: DataFrame, source: str, size: str, weights: Sequence[float], share: float = 1.5, passes: int = 2) -> DataFrame:
    """Add ``source_size``, ``target`` and ``times``: how often the mix takes each row.

    Every source queues its rows in a hash-shuffled order, ``passes`` times over.
    A queued row finishes at the source's cumulative size divided by its target;
    half of its own size is taken off, so that rounding to whole rows is even.
    All queues are served in order of finish time until the budget is used up:
    time slices are summed over all sources, and the slice where the total
    passes the budget is cut again into finer ones.  So every source ends within
    about half a row of its target.  Null sources form a source; rows of size 0
    finish with the row before them.  Reruns take the same rows.  Columns of the
    added names are replaced.
    """
    df = df.drop("source_size", "target", "times")
    queued = df.withColumns({"_order": F.xxhash64(*df.columns), "_source": F.col(source)})
    narrow = materialize(queued.select("_source", "_order", F.col(size).alias("_size")), "mix-sizes")
    ranges = materialize(range_totals(narrow, "_source", "_order", F.col("_size")), "mix-ranges")
    sizes = ranges.groupBy(F.col("_source").alias("source")).agg(F.sum("_sum").alias("source_size"))
    targets = materialize(source_targets(sizes, weights, share, passes), "mix-targets")

    def finish(rows: DataFrame, value: str) -> DataFrame:
        """Add the finish time of each pass over a row."""
        of = targets.select(F.col("source").alias("_name"), "source_size", "target")
        done = running_total(rows, "_source", "_order", F.col(value), "_done", ranges)
        each = [F.try_divide(F.col("_done") - F.col(value) / 2 + F.col("source_size") * k, F.col("target")) for k in range(passes)]
        return done.join(F.broadcast(of), F.col("_source").eqNullSafe(F.col("_name"))).withColumn("_finish", F.array(*each))

    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    times = finish(narrow, "_size").select("_size", F.explode("_finish").alias("_at"))
    last = _cut(materialize(times, "mix-times"), budget)
    taken = F.size(F.filter("_finish", lambda at: at <= F.lit(last)))
    return finish(queued, size).withColumn("times", taken).drop("_order", "_source", "_name", "_done", "_finish")


def _cut(times: DataFrame, budget: float) -> float:
    """The latest time, to 2**-20, by which no more than ``budget`` has finished."""
    start, width, used = 0.0, 1.0 / SLICES, 0.0
    for _ in range(2):
        # Slices hold their upper end.  Times after 2 wait for rows far beyond any target.
        slot = F.ceil((F.col("_at") - F.lit(start)) / F.lit(width))
        within = times.where((F.col("_at") > start) & (F.col("_at") <= start + width * SLICES * (2 if start == 0 else 1)))
        for k, total in sorted(within.groupBy(slot.alias("k")).agg(F.sum("_size")).collect()):
            if used + total > budget * (1 + 1e-12):
                start += (k - 1) * width
                break
            used += total
        else:
            return start + width * SLICES * (2 if start == 0 else 1)
        width /= SLICES
    return start


def mixed_rows(df: DataFrame, source: str, size: Column, weights: Sequence[float], share: float = 1.5, passes: int = 2) -> DataFrame:
    """The mix itself: every row as often as it is taken, with the columns of ``df``."""
    whole = df.select(F.struct(*df.columns).alias("_doc"), F.col(source).alias("_from"), size.alias("_words"))
    taken = mix(whole, "_from", "_words", weights, share, passes).where("times > 0")
    return taken.select(F.explode(F.array_repeat("_doc", F.col("times"))).alias("_doc")).select("_doc.*")
