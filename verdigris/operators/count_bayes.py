"""Weighted naive Bayes models fitted from counts, many at a time.

A multinomial model on TF-IDF values needs three sums for each term: its
occurrences in either class and the rows that hold it.  Counted once by part of
the data (a fold, a year), they give the model of any set of parts by addition,
without reading the rows again.  ``models_of`` tells which models a part, and a
term, take part in.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdigris.sources.sinks import write_table

#: Margins this close to 0 are rounding, and predict class 0.
EVEN = 1e-9
#: Parts in which a model's most frequent terms are found before they are ranked together.
PARTS = 64


def part_counts(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Counts of ``rows`` (part, label, tokens): (part, term, tf1, tf0, df), and (part, n1, n0) rows."""
    one = lambda condition: F.when(condition, F.lit(1)).otherwise(F.lit(0)).cast("long")
    entry = lambda tf, df: lambda t: F.struct(t.alias("term"), F.lit(tf).alias("tf"), F.lit(df).alias("df"))
    entries = F.concat(F.transform("tokens", entry(1, 0)), F.transform(F.array_distinct("tokens"), entry(0, 1)))
    terms = rows.select("part", "label", F.inline(entries)).groupBy("part", "term").agg(
        F.sum(F.col("tf") * one(F.col("label") == 1)).alias("tf1"), F.sum(F.col("tf") * one(F.col("label") == 0)).alias("tf0"), F.sum("df").cast("long").alias("df")
    )
    sizes = rows.groupBy("part").agg(F.count_if(F.col("label") == 1).alias("n1"), F.count_if(F.col("label") == 0).alias("n0"))
    return terms, sizes


def fit_models(counts: tuple[DataFrame, DataFrame], terms_in: Callable[[Column, Column], Column], rows_in: Callable[[Column], Column],
               smoothing: Sequence[float] = (3.0,), size: int = 5000) -> tuple[DataFrame, DataFrame]:
    """Fit every model that ``terms_in(part, term)`` and ``rows_in(part)`` name, as arrays of model ids.

    Returns (model, term, idf, log_odds) for the ``size`` most frequent terms of
    each model, and (model, n1, n0, prior).  ``log_odds`` and ``prior`` are arrays
    with one number for each ``smoothing``.  Rows weigh the other class's share,
    so both classes weigh the same; with one class only, nothing speaks for either.
    """
    terms, parts = counts
    sizes = parts.select(F.explode(rows_in(F.col("part"))).alias("model"), "n1", "n0").groupBy("model").agg(F.sum("n1").alias("n1"), F.sum("n0").alias("n0"))
    summed = terms.select(F.explode(terms_in(F.col("part"), F.col("term"))).alias("model"), "term", "tf1", "tf0", "df").groupBy("model", "term").agg(
        *[F.sum(c).alias(c) for c in ("tf1", "tf0", "df")]
    )
    order = (F.desc(F.col("tf1") + F.col("tf0")), F.asc("term"))
    top = lambda rows, *by: rows.withColumn("_place", F.row_number().over(Window.partitionBy("model", *by).orderBy(*order))).where(F.col("_place") <= size).drop("_place")
    vocabulary = top(top(summed, F.pmod(F.hash("term"), F.lit(PARTS))))

    n = F.col("n1") + F.col("n0")
    idf = F.log((n + 1.0) / (F.col("df") + 1.0))
    weighted = vocabulary.join(F.broadcast(sizes), "model").withColumn("idf", idf).select(
        "model", "term", "idf", (F.col("tf1") * F.col("idf") * F.col("n0") / n).alias("s1"), (F.col("tf0") * F.col("idf") * F.col("n1") / n).alias("s0")
    )
    totals = weighted.groupBy("model").agg(F.sum("s1").alias("t1"), F.sum("s0").alias("t0"), F.count("*").alias("v"))
    share = lambda s, t, a: F.log((F.col(s) + a) / (F.col(t) + a * F.col("v")))
    log_odds = F.array(*[share("s1", "t1", a) - share("s0", "t0", a) for a in smoothing])
    # Balanced classes have equal priors.
    priors = sizes.withColumn("prior", F.array(*[F.lit(0.0) for _ in smoothing]))
    return weighted.join(F.broadcast(totals), "model").select("model", "term", "idf", log_odds.alias("log_odds")), priors


def save_models(models: tuple[DataFrame, DataFrame], path: str) -> tuple[DataFrame, DataFrame]:
    """Write fitted models to a new folder, one partition for each, and return them as written."""
    write_table(models[0], f"{path}/terms", mode="error", partition_by=["model"])
    write_table(models[1], f"{path}/priors", mode="error")
    return load_models(models[0].sparkSession, path)


def load_models(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    terms = spark.read.schema("term string, idf double, log_odds array<double>, model int").parquet(f"{path}/terms")
    return terms, spark.read.schema("model int, n1 long, n0 long, prior array<double>").parquet(f"{path}/priors")


def score_rows(rows: DataFrame, models: tuple[DataFrame, DataFrame], keys: Sequence[str]) -> DataFrame:
    """(*keys, model, smoothing, margin, prediction) of ``rows`` (*keys, models, tokens) under each of their ``models``.

    ``keys`` name a row, and ``smoothing`` is the place of its value among those
    fitted.  Rows without a known term get the prior.  A model has a capped
    vocabulary, so all of them are broadcast.
    """
    terms, priors = models
    flat = rows.select(*keys, "tokens", F.explode("models").alias("model")).select(*keys, "model", F.explode_outer("tokens").alias("term"))
    n = len(priors.select("prior").first()["prior"]) if priors.head(1) else 1
    values = terms.select("model", "term", *[(F.col("idf") * F.col("log_odds")[i]).alias(f"_v{i}") for i in range(n)])
    sums = flat.join(F.broadcast(values), ["model", "term"], "left").groupBy(*keys, "model").agg(*[F.coalesce(F.sum(f"_v{i}"), F.lit(0.0)).alias(f"_v{i}") for i in range(n)])
    each = F.array(*[(F.col(f"_v{i}") + F.col("prior")[i]).alias(f"m{i}") for i in range(n)])
    scored = sums.join(F.broadcast(priors.select("model", "prior")), "model").select(*keys, "model", F.posexplode(each).alias("smoothing", "margin"))
    return scored.withColumn("prediction", (F.col("margin") > EVEN).cast("int"))
