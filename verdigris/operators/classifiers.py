"""Class-weighted binary classifiers on sparse features, and their scores.

Models are MLlib estimators, except boosted trees (``boosting``), which MLlib
grows over dense rows; each exposes a score column with a fixed
meaning so that predictions follow it exactly:

* naive Bayes: ``margin`` = log-score of class 1 minus that of class 0;
* logistic regression and boosted trees: ``probability`` of class 1;
* linear SVM: ``margin`` = the linear score of class 1.

Features are persisted while a model iterates over them and released after.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml.classification import LinearSVC, LogisticRegression, NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdigris.operators.boosting import fit_boosted_trees

MODELS = ("logistic_regression", "boosted_trees", "linear_svm", "naive_bayes")


def estimator(name: str):
    """The MLlib estimator of each linear model, with the settings of the headline study."""
    common = dict(featuresCol="features", labelCol="label", weightCol="weight")
    if name == "logistic_regression":
        return LogisticRegression(maxIter=50, regParam=0.2, elasticNetParam=0.0, **common)
    if name == "linear_svm":
        return LinearSVC(maxIter=100, regParam=0.3, **common)
    if name == "naive_bayes":
        return NaiveBayes(modelType="multinomial", smoothing=3.0, **common)
    raise ValueError(f"unknown model {name!r}")


def fit_all(names, train: DataFrame, boosting_rounds: int = 100) -> dict:
    """Fit each named model on ``train``, caching its features once for all fits.

    Naive Bayes has no model (None) if the balancing weights sum to 0, which
    they do when training holds one class only: no term then speaks for a class.
    """
    cached = train.select("features", "label", "weight").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        weighted = "naive_bayes" not in names or cached.agg(F.sum("weight")).first()[0]
        # Trees take many short passes, which leave cores free for the other fits.
        with ThreadPoolExecutor() as pool:
            others = {name: pool.submit(estimator(name).fit, cached) for name in names
                      if name != "boosted_trees" and (weighted or name != "naive_bayes")}
            models = {"boosted_trees": fit_boosted_trees(cached, boosting_rounds, depth=6)} if "boosted_trees" in names else {}
            return {name: others[name].result() if name in others else models.get(name) for name in names}
    finally:
        cached.unpersist()


def fit(name: str, train: DataFrame, **kwargs):
    return fit_all([name], train, **kwargs)[name]


def term_log_odds(model, size: int) -> list[float]:
    """Naive Bayes log-probability of each of ``size`` terms in class 1 minus that in class 0."""
    if model is None:
        return [0.0] * size
    theta = model.theta.toArray()
    return (theta[1] - theta[0]).tolist()


def balanced_prior_log_odds(n1: int, n0: int, smoothing: float = 3.0) -> float:
    """Naive Bayes prior log-odds of class 1 when each row weighs the other class's share.

    Class 1 then carries ``n1 * n0 / n`` of weight and class 0 ``n0 * n1 / n``;
    both totals are formed by the same float operations, so equal classes
    give exactly 0 rather than the rounding noise of a running weight sum.
    """
    n = n1 + n0
    if n == 0:
        return 0.0
    w1 = (n1 * n0) / n
    w0 = (n0 * n1) / n
    total = w1 + w0 + 2 * smoothing
    return math.log((w1 + smoothing) / total) - math.log((w0 + smoothing) / total)


def score(name: str, model, rows: DataFrame, prior_log_odds: float | None = None) -> DataFrame:
    """Add ``prediction`` and the model's score column to ``rows``.

    For naive Bayes, ``prior_log_odds`` replaces the model's own prior
    difference (see ``balanced_prior_log_odds``), keeping its per-term part.
    Without a model, the margin is the prior alone.
    """
    if model is None:
        return rows.withColumn("margin", F.lit(float(prior_log_odds or 0.0))).withColumn("prediction", (F.col("margin") > 0).cast("int"))
    out = model.transform(rows)
    if name == "naive_bayes":
        raw = vector_to_array("rawPrediction")
        margin = raw[1] - raw[0]
        if prior_log_odds is not None:
            pi = model.pi.toArray()
            margin = margin - F.lit(float(pi[1] - pi[0])) + F.lit(float(prior_log_odds))
        return out.withColumn("margin", margin).withColumn(
            "prediction", (F.col("margin") > 0).cast("int"))
    if name == "linear_svm":
        return out.withColumn("margin", vector_to_array("rawPrediction")[1]).withColumn(
            "prediction", (F.col("margin") > 0).cast("int"))
    if name == "logistic_regression":
        out = out.withColumn("probability", vector_to_array("probability")[1])
    return out.withColumn(
        "prediction", (F.col("probability") > 0.5).cast("int"))


def confusion(scored: DataFrame, group_cols=()) -> DataFrame:
    """``tp, fp, fn, tn`` of label 1 in one pass."""
    label, pred = F.col("label"), F.col("prediction")
    return scored.groupBy(*group_cols).agg(
        F.count_if((label == 1) & (pred == 1)).alias("tp"),
        F.count_if((label == 0) & (pred == 1)).alias("fp"),
        F.count_if((label == 1) & (pred == 0)).alias("fn"),
        F.count_if((label == 0) & (pred == 0)).alias("tn"),
    )


def with_metrics(counts: DataFrame) -> DataFrame:
    """Precision, recall and F1 of label 1; each 0 when its denominator is 0."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    precision = F.coalesce(F.try_divide(tp, tp + fp), F.lit(0.0))
    recall = F.coalesce(F.try_divide(tp, tp + fn), F.lit(0.0))
    out = counts.withColumn("precision", precision).withColumn("recall", recall)
    p, r = F.col("precision"), F.col("recall")
    return out.withColumn("f1", F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0)))
