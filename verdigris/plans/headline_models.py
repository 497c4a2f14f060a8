"""Choosing, testing and using the headline classifier, and how the words of climate headlines change.

Cross-validation, the backtest by year and coverage by outlet fit naive Bayes models from one table of term counts by fold or year
(see ``verdigris.operators.count_bayes``), save them, and score with what was saved.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdigris.functions.stopwords import ENGLISH_STOP_WORDS
from verdigris.functions.text import clean_headline
from verdigris.operators import classifiers
from verdigris.operators.count_bayes import fit_models, part_counts, save_models, score_rows
from verdigris.plans import headlines as hl
from verdigris.storage import fresh_dir, materialize

FOLDS = 3
SMOOTHING = (1, 3, 10)
#: (remove stop words, drop empty tokens), by number.
PREPARATIONS = ((False, False), (False, True), (True, False), (True, True))
#: The preparation and smoothing of the batch classifier.
USUAL = PREPARATIONS.index((True, False))


def prepared_for(term, preparation: int):
    """Whether a preparation keeps ``term``."""
    stop_words, empty = PREPARATIONS[preparation]
    dropped = [*(ENGLISH_STOP_WORDS if stop_words else ()), *([""] if empty else ())]
    return ~term.isin(*dropped) if dropped else F.lit(True)


def all_tokens(clean: DataFrame) -> DataFrame:
    """Space-split tokens with stop words and empty ones; what a model doesn't know has no weight."""
    return hl.with_tokens(clean, stop_words=())


def fold(headline, seed: int = hl.SPLIT_SEED):
    """The cross-validation fold of a cleaned headline, from the hash that also splits off the test rows."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), headline))
    return (F.conv(F.substring(digest, 9, 8), 16, 10).cast("long") % FOLDS).cast("int")


def tune_headline_classifier(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Cross-validated counts and metrics of twelve settings of the naive Bayes classifier; the best model is saved.

    Each fold is scored by models of the other folds.  ``best`` marks the largest
    F1, and the first best setting is fitted on all training headlines and saved
    under ``model_dir``, as model ``PREPARATIONS`` number + 100.
    """
    model_dir = model_dir or fresh_dir(spark, "tuned-classifier")
    train = hl.split_headlines(spark, data_dir).where(F.col("split") == "train")
    rows = materialize(all_tokens(train.withColumn("part", fold(F.col("headline")))).select(*hl.ROW_KEY, "label", "part", "tokens"), "folds")
    counts = tuple(materialize(c, "fold-counts") for c in part_counts(rows))
    numbers = range(len(PREPARATIONS))

    # Model p * FOLDS + f leaves fold f out; model 100 + p has all folds.
    def models(part, keeps=lambda p: F.lit(True)):
        without = [F.when((part != f) & keeps(p), F.lit(p * FOLDS + f)) for p in numbers for f in range(FOLDS)]
        return F.array_compact(F.array(*without, *[F.when(keeps(p), F.lit(100 + p)) for p in numbers]))

    fitted = fit_models(counts, lambda part, term: models(part, lambda p: prepared_for(term, p)), models, SMOOTHING, hl.VOCABULARY_SIZE)
    fitted = tuple(materialize(m, "fold-models") for m in fitted)
    tested = rows.withColumn("models", F.array(*[F.lit(p * FOLDS) + F.col("part") for p in numbers]))
    scored = score_rows(tested, tuple(m.where("model < 100") for m in fitted), [*hl.ROW_KEY, "label"])
    setting = scored.withColumn("preparation", F.floor(F.col("model") / FOLDS).cast("int"))
    found = {(r["preparation"], r["smoothing"]): r for r in classifiers.with_metrics(classifiers.confusion(setting, ["preparation", "smoothing"])).collect()}
    most = max((r["f1"] for r in found.values()), default=0.0)
    out = [(*PREPARATIONS[p], SMOOTHING[a], *[r[c] for c in ("tp", "fp", "fn", "tn", "precision", "recall", "f1")], r["f1"] == most) for (p, a), r in sorted(found.items())]
    if found:
        p, a = min(k for k, r in found.items() if r["f1"] == most)
        one = lambda name: F.array(F.col(name)[a]).alias(name)
        best = fitted[0].where(F.col("model") == 100 + p).select("model", "term", "idf", one("log_odds"))
        save_models((best, fitted[1].where(F.col("model") == 100 + p).select("model", "n1", "n0", one("prior"))), model_dir)
    return spark.createDataFrame(
        out, "remove_stop_words boolean, drop_empty_tokens boolean, smoothing int, tp long, fp long, fn long, tn long, precision double, recall double, f1 double, best boolean"
    )


def dated_headlines(news: DataFrame) -> DataFrame:
    """Cleaned headlines with the ``year`` in which their feed first delivered them."""
    known = news.where(F.col("feed").isin(*hl.FEED_LABELS)).select("feed", F.lower("headline").alias("raw_lower"), "ingested_at")
    first = known.groupBy(*hl.ROW_KEY).agg(F.year(F.min("ingested_at")).alias("year"))
    clean = first.withColumn("headline", clean_headline(F.col("raw_lower"))).where("headline != ''")
    return clean.withColumn("label", hl.feed_label(F.col("feed")))


def backtest_headline_classifier(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """For every year but the first: how a model of all earlier years does on the year's new headlines.

    Models are numbered by year and saved under ``model_dir``; the year is scored
    with what was saved.  Later headlines never change a model or a row.
    """
    model_dir = model_dir or fresh_dir(spark, "yearly-classifiers")
    news = hl.read_headlines(spark, data_dir, ("feed", "headline", "ingested_at"))
    dated = all_tokens(dated_headlines(news)).select(*hl.ROW_KEY, "label", F.col("year").alias("part"), "tokens")
    rows = materialize(dated, "dated-headlines")
    terms, sizes = (materialize(c, "year-counts") for c in part_counts(rows))
    years = sorted(r["part"] for r in sizes.select("part").collect())
    later = lambda part: F.filter(F.lit(years), lambda y: y > part)
    none = F.array().cast("array<int>")
    keeps = lambda part, term: F.when(prepared_for(term, USUAL), later(part)).otherwise(none)
    models = save_models(fit_models((terms, sizes), keeps, later, (3,), hl.VOCABULARY_SIZE), model_dir)
    tested = rows.where(F.col("part") > years[0] if years else F.lit(False)).withColumn("models", F.array("part"))
    counts = classifiers.confusion(score_rows(tested, models, [*hl.ROW_KEY, "label"]), ["model"])
    trained = models[1].select("model", (F.col("n1") + F.col("n0")).alias("n_train"))
    out = classifiers.with_metrics(counts).join(F.broadcast(trained), "model")
    n_test = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    return out.select(F.col("model").alias("year"), "n_train", n_test.alias("n_test"), "tp", "fp", "fn", "tn", "precision", "recall", "f1")


def climate_coverage_by_outlet(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """How many of each outlet's general headlines the classifier takes for climate news, by year of publication.

    Rows delivered twice count once; the same headline under another article
    counts again.  Every different cleaned headline is scored once.
    """
    clean = hl.split_headlines(spark, data_dir).where(F.col("split") == "train").withColumn("part", F.lit(0))
    counts = tuple(materialize(c, "training-counts") for c in part_counts(all_tokens(clean)))
    only = lambda part: F.array(F.lit(0))
    keeps = lambda part, term: F.when(prepared_for(term, USUAL), only(part)).otherwise(F.array().cast("array<int>"))
    models = save_models(fit_models(counts, keeps, only, (3,), hl.VOCABULARY_SIZE), model_dir or fresh_dir(spark, "coverage-classifier"))
    news = hl.read_headlines(spark, data_dir, None).where(F.col("feed") == "general").distinct()
    told = news.select("outlet", F.year("published_at").alias("year"), clean_headline(F.lower("headline")).alias("headline")).where("headline != ''")
    grouped = materialize(told.groupBy("outlet", "year", "headline").agg(F.count("*").alias("n")), "outlet-headlines")
    texts = all_tokens(grouped.select("headline").distinct()).withColumn("models", only(None))
    climate = score_rows(texts, models, ["headline"]).where("prediction = 1").select("headline", F.lit(1).alias("climate"))
    counted = grouped.join(climate, "headline", "left").groupBy("outlet", "year").agg(
        F.sum("n").alias("n_headlines"), F.coalesce(F.sum(F.when(F.col("climate") == 1, F.col("n"))), F.lit(0)).cast("long").alias("n_climate")
    )
    return counted.withColumn("climate_share", F.col("n_climate") / F.col("n_headlines"))


def calibrate_headline_classifier(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """The share of climate headlines among test headlines, as a function that rises with the classifier's margin.

    An isotonic regression over the margins, rounded to three decimals, is saved
    under ``model_dir``; ``IsotonicRegressionModel.load`` reads it for scoring jobs.
    One row for each step of the function.
    """
    scored = hl.headline_naive_bayes(spark, data_dir).select(F.round("margin", 3).alias("margin"), "label")
    margins = materialize(scored.groupBy("margin").agg(
        F.count("*").alias("n"), F.sum("label").cast("long").alias("n_climate")), "margins")
    if margins.isEmpty():
        steps = margins.withColumn("calibrated", F.lit(None).cast("double"))
    else:
        rates = margins.withColumn("rate", F.col("n_climate") / F.col("n"))
        regression = IsotonicRegression(featuresCol="margin", labelCol="rate", weightCol="n", predictionCol="calibrated")
        model = regression.fit(rates)
        model.save(model_dir or fresh_dir(spark, "calibrated-classifier"))
        steps = model.transform(rates)
    bounds = [F.min("margin").alias("min_margin"), F.max("margin").alias("max_margin")]
    sums = [F.sum(c).alias(c) for c in ("n", "n_climate")]
    pooled = steps.groupBy("calibrated").agg(*bounds, *sums).withColumn("probability", F.col("n_climate") / F.col("n"))
    # Pools of the same share may differ in the last bit of their fitted value.
    distinct = pooled.groupBy("probability").agg(F.min("min_margin").alias("min_margin"), F.max("max_margin").alias("max_margin"), *sums)
    step = F.row_number().over(Window.orderBy("probability"))
    return distinct.select(step.alias("step"), "min_margin", "max_margin", "n", "n_climate", "probability")


def vocabulary_shift(words: DataFrame) -> DataFrame:
    """How the share of headlines with each word changes from one year to the next.

    ``words`` has a ``year`` and the distinct ``words`` of each headline.  ``z`` is the
    change in standard errors of a difference between two shares.
    """
    sizes = words.groupBy("year").agg(F.count("*").alias("size"))
    counts = words.select("year", F.explode("words").alias("word")).groupBy("year", "word").agg(F.count("*").alias("n"))
    none = F.lit(0).cast("long")
    this = counts.select("year", "word", "n", none.alias("before"))
    following = counts.select(F.col("year") + 1, "word", none, "n")
    both = this.union(following).groupBy("year", "word").agg(F.sum("n").alias("n"), F.sum("before").alias("before"))
    years = sizes.join(sizes.select((F.col("year") + 1).alias("year"), F.col("size").alias("size_before")), "year")
    change = F.col("n") / F.col("size") - F.col("before") / F.col("size_before")
    total = F.col("size") + F.col("size_before")
    p = (F.col("n") + F.col("before")) / total
    error = F.sqrt(p * (1 - p) * (1 / F.col("size") + 1 / F.col("size_before")))
    return both.join(years, "year").select(
        "year", "word", F.col("n").alias("n_headlines"), (F.col("n") / F.col("size")).alias("share"), change.alias("change"),
        F.when(F.col("n") + F.col("before") < total, change / error).alias("z"),
    )


def climate_vocabulary_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that climate headlines take up or drop from one year to the next, and whether it is more than chance."""
    news = hl.read_headlines(spark, data_dir, ("feed", "headline", "published_at")).where(F.col("feed") == "climate")
    dated = news.groupBy("feed", F.lower("headline").alias("raw_lower")).agg(F.year(F.min("published_at")).alias("year"))
    clean = dated.where("year is not null").withColumn("headline", clean_headline(F.col("raw_lower"))).where("headline != ''")
    return vocabulary_shift(materialize(
        hl.with_tokens(clean, drop_empty_tokens=True).select("year", F.array_distinct("tokens").alias("words")), "dated-words"))
