"""Statistics over small groups of measures: correlations, densities, quantiles.

All of them take a table of points (one row per observation) and reduce it
with hash aggregations that run partially before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def measure_pairs(measures):
    """Every two measures, in the given order: (a, b), (a, c), (b, c)."""
    return [(x, y) for i, x in enumerate(measures) for y in measures[i + 1:]]


def long_pairs(points: DataFrame, keys, pairs) -> DataFrame:
    """One row per point and pair: ``(*keys, x, y, xv, yv)``."""
    items = [
        F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"),
                 F.col(x).cast("double").alias("xv"), F.col(y).cast("double").alias("yv"))
        for x, y in pairs
    ]
    return points.select(*keys, F.inline(F.array(*items)))


def long_measures(points: DataFrame, keys, measures) -> DataFrame:
    """One row per point and non-null measure: ``(*keys, measure, value)``."""
    items = [F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]
    return points.select(*keys, F.inline(F.array(*items))).where(F.col("value").isNotNull())


def pearson(points: DataFrame, group_cols, pairs) -> DataFrame:
    """Pearson r and its t statistic for each pair of measures within each group.

    ``n`` counts rows where both values are present.  ``r`` is null when
    n < 2 or either variance is 0; ``t = r * sqrt((n - 2) / (1 - r^2))`` is
    null when r is null, n < 3 or |r| = 1.
    """
    long = long_pairs(points, group_cols, pairs)
    stats = long.groupBy(*group_cols, "x", "y").agg(
        F.regr_count("yv", "xv").alias("n"),
        F.regr_sxx("yv", "xv").alias("sxx"),
        F.regr_syy("yv", "xv").alias("syy"),
        F.regr_sxy("yv", "xv").alias("sxy"),
    )
    n = F.col("n")
    raw_r = F.when((n >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0),
                   F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    # Clamp rounding excursions past +-1; least/greatest skip nulls, so keep null r null.
    r = F.when(raw_r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw_r)))
    with_r = stats.select(*group_cols, "x", "y", "n", r.alias("r"))
    t = F.when((n >= 3) & (F.abs(F.col("r")) < 1),
               F.col("r") * F.sqrt((n - 2) / (F.lit(1.0) - F.col("r") * F.col("r"))))
    return with_r.select(*group_cols, "x", "y", "n", "r", t.alias("t"))


def two_factor_regression(points: DataFrame, group_cols, y: str, x1: str, x2: str) -> DataFrame:
    """Least squares ``y = intercept + b_x1 * x1 + b_x2 * x2`` within each group, from centred moments.

    Only points with all three values count, and ``n`` says how many.  ``r2`` is
    the share of y's variance that the fit explains, and ``vif`` how much the
    correlation of x1 and x2 inflates the variance of their coefficients.  All
    are null when n < 4 or when x1 and x2 don't vary independently; ``r2`` is
    also null when y is constant.
    """
    whole = F.col(y).isNotNull() & F.col(x1).isNotNull() & F.col(x2).isNotNull()
    used = points.select(*group_cols, *[F.when(whole, F.col(c).cast("double")).alias(name) for c, name in ((y, "y"), (x1, "a"), (x2, "b"))])
    varies = lambda c: F.coalesce(F.min(c) < F.max(c), F.lit(False))
    m = used.groupBy(*group_cols).agg(
        F.count("y").alias("n"), F.avg("y").alias("y"), F.avg("a").alias("a"), F.avg("b").alias("b"),
        F.regr_sxx("y", "a").alias("saa"), F.regr_sxx("y", "b").alias("sbb"), F.regr_syy("y", "a").alias("syy"),
        F.regr_sxy("b", "a").alias("sab"), F.regr_sxy("y", "a").alias("say"), F.regr_sxy("y", "b").alias("sby"),
        varies("y").alias("y_varies"), (varies("a") & varies("b")).alias("both_vary"),
    )
    # 1 - r^2; what rounding leaves of an exact correlation counts as one.
    apart = 1 - (F.col("sab") / F.col("saa")) * (F.col("sab") / F.col("sbb"))
    m = m.withColumn("apart", F.when((F.col("n") >= 4) & F.col("both_vary"), apart))
    m = m.withColumn("apart", F.when(F.col("apart") > 1e-12, F.least("apart", F.lit(1.0))))
    slope = lambda own, other, sown, sother: (F.col(own) - F.col("sab") / F.col(sother) * F.col(other)) / F.col(sown) / F.col("apart")
    m = m.withColumns({"b1": slope("say", "sby", "saa", "sbb"), "b2": slope("sby", "say", "sbb", "saa")})
    explained = (F.col("b1") * F.col("say") + F.col("b2") * F.col("sby")) / F.col("syy")
    return m.select(
        *group_cols, "n", (F.col("y") - F.col("b1") * F.col("a") - F.col("b2") * F.col("b")).alias("intercept"),
        F.col("b1").alias(f"b_{x1}"), F.col("b2").alias(f"b_{x2}"),
        F.when(F.col("apart").isNotNull() & F.col("y_varies"), F.greatest(F.lit(0.0), F.least(F.lit(1.0), explained))).alias("r2"),
        (1 / F.col("apart")).alias("vif"),
    )


def gaussian_density(points: DataFrame, measures, grid: int = 512) -> DataFrame:
    """Gaussian kernel density of each measure on ``grid`` points from min to max.

    Bandwidth ``0.9 * min(sd, IQR / 1.34) * n^-0.2`` (``sd`` alone when the
    IQR is 0), quartiles interpolated linearly; a measure with n < 2 or no
    spread gives no rows.  Each value adds its kernel to every grid point
    and the sums are aggregated per (measure, grid point), combining on the
    map side, so no measure's values are ever gathered in one place; the
    per-measure statistics (one row per measure) are broadcast to the values.
    """
    long = long_measures(points, [], measures)
    stats = long.groupBy("measure").agg(
        F.count("*").alias("n"),
        F.stddev_samp("value").alias("sd"),
        F.percentile("value", [0.25, 0.75]).alias("q"),
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
    ).where((F.col("n") >= 2) & (F.col("sd") > 0))
    iqr = F.col("q")[1] - F.col("q")[0]
    spread = F.when(iqr > 0, F.least(F.col("sd"), iqr / 1.34)).otherwise(F.col("sd"))
    bands = stats.select(
        "measure", "n", "lo",
        (F.lit(0.9) * spread * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("bw"),
        ((F.col("hi") - F.col("lo")) / F.lit(grid - 1)).alias("step"),
    )
    spread_out = long.join(F.broadcast(bands), "measure").select(
        "measure", "n", "bw", "value",
        F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("point_idx"),
        "lo", "step",
    ).withColumn("x", F.col("lo") + F.col("point_idx") * F.col("step"))
    inv_root_2pi = 1.0 / math.sqrt(2.0 * math.pi)
    kernel = F.exp(F.lit(-0.5) * ((F.col("x") - F.col("value")) / F.col("bw")) ** 2) * F.lit(inv_root_2pi)
    sums = spread_out.groupBy("measure", "point_idx", "x", "n", "bw").agg(F.sum(kernel).alias("kernel_sum"))
    density = F.col("kernel_sum") / (F.col("n") * F.col("bw"))
    return sums.select("measure", F.col("point_idx").cast("int"), "x", density.alias("density"))


def approx_quartiles(points: DataFrame, group_cols, measures, accuracy: int = 10000) -> DataFrame:
    """Approximate q25, q50, q75 of each measure within each group (rank error about n / accuracy)."""
    long = long_measures(points, group_cols, measures)
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return long.groupBy(*group_cols, "measure").agg(q.alias("q")).select(
        *group_cols, "measure", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75")
    )


def unit_scale(value: Column, lo: Column, hi: Column) -> Column:
    """Place ``value`` on 0-1 between ``lo`` and ``hi``; null when the range is empty."""
    return F.when(value.isNotNull() & (hi != lo), (value - lo) / (hi - lo))
