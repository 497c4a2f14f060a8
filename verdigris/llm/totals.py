"""Running totals over groups of any size, without putting a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A group is cut into 2**10 ranges of its shuffled order.
RANGE_BITS = 10


def running_total(df: DataFrame, group: str, order: str, value: Column, name: str, ranges: DataFrame | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of ``group`` up to and including this one.

    ``order`` is a column of 64-bit hashes that spreads the rows evenly.  Its
    leading bits cut each group into 1,024 ranges; the ranges are summed first,
    and only rows of one range are sorted together.  Rows with equal hashes
    should be repeats of one row, whose order doesn't matter.  Null groups form
    a group.  ``ranges`` may hold the sums from an earlier call of
    ``range_totals``.  The sums are broadcast: 1,024 rows for each group, so
    groups must be few (shards, sources), however large they are.
    """
    before = (ranges if ranges is not None else range_totals(df, group, order, value)).select(
        F.col(group).alias("_group"), F.col("_range").alias("_of"), "_before"
    )
    within = Window.partitionBy(group, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    ranged = df.withColumn("_range", leading_bits(order))
    return (
        ranged.join(F.broadcast(before), ranged[group].eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_of")))
        .withColumn(name, F.col("_before") + F.sum(value).over(within))
        .drop("_group", "_of", "_before", "_range")
    )


def range_totals(df: DataFrame, group: str, order: str, value: Column) -> DataFrame:
    """For each range of each group: its own sum and the sum of the ranges before it."""
    sums = df.groupBy(group, leading_bits(order).alias("_range")).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    return sums.withColumn("_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))


def leading_bits(order: str) -> Column:
    # A signed shift keeps the ranges in the order of the signed hashes.
    return F.shiftright(F.col(order), 64 - RANGE_BITS)
