"""Fits that don't depend on partitions, saved models, and training data without variety."""

import random
import tempfile

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from verdigris.operators import classifiers, terms
from verdigris.operators.layout import fixed_layout
from verdigris.plans import headlines as hl
from verdigris.streaming import headlines as hs


def at_partitions(spark, counts, job):
    out = []
    for n in counts:
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        try:
            out.append(job(n))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "4")
    return out


def test_boosted_trees_are_equal_at_1_and_7_partitions(spark):
    # Over 10,000 rows, where trees choose their splits from a sample.
    def job(n):
        rows = spark.range(0, 12_000, 1, n).select("id", *[(F.crc32(F.concat_ws(":", "id", F.lit(k))) % 97).cast("double").alias(f"x{k}") for k in range(4)])
        rows = rows.withColumns({"label": (F.col("x0") + F.col("x1") > 90 + F.col("x2") / 4).cast("int"), "weight": F.lit(1.0)})
        train = VectorAssembler(inputCols=[f"x{k}" for k in range(4)], outputCol="features").transform(rows)
        model = classifiers.fit("boosted_trees", fixed_layout(train, ["id"]), boosting_rounds=3)
        return {r["id"]: r["probability"] for r in classifiers.score("boosted_trees", model, train).select("id", "probability").collect()}

    one, seven = at_partitions(spark, (1, 7), job)
    assert one == pytest.approx(seven, abs=1e-9)


def test_sparse_trees_equal_those_over_dense_rows(spark):
    rng = random.Random(5)
    rows = [(i, Vectors.sparse(40, {rng.randrange(40): rng.choice([0.7, 1.4]) for _ in range(6)}), rng.choice([0.3, 0.7])) for i in range(400)]
    train = spark.createDataFrame([(i, x, int(x[0] + x[1] + x[2] > 0.7 or i % 9 == 0), w) for i, x, w in rows], ["id", "features", "label", "weight"]).coalesce(1)
    got = classifiers.score("boosted_trees", classifiers.fit("boosted_trees", train, boosting_rounds=3), train)
    dense = GBTClassifier(maxIter=3, maxDepth=6, weightCol="weight").fit(train).transform(train)
    wanted = {r["id"]: r["p"] for r in dense.select("id", vector_to_array("probability")[1].alias("p")).collect()}
    assert {r["id"]: r["probability"] for r in got.collect()} == pytest.approx(wanted, abs=1e-9)


def test_rounds_of_trees_take_few_tasks(spark):
    train = spark.range(0, 400, 1, 40).select(array_to_vector(F.array(F.col("id") % 7 * 1.0, F.col("id") % 5 * 1.0)).alias("features"),
                                              (F.col("id") % 3 == 0).cast("int").alias("label"), F.lit(1.0).alias("weight"))
    status = spark.sparkContext.statusTracker()

    def tasks(rounds):
        spark.sparkContext.setJobGroup(f"trees {rounds}", "")
        classifiers.fit("boosted_trees", train, boosting_rounds=rounds)
        stages = {i for job in status.getJobIdsForGroup(f"trees {rounds}") for i in status.getJobInfo(job).stageIds}
        return sum(info.numCompletedTasks for info in map(status.getStageInfo, stages) if info)

    # At most two stages for each of the six levels of a tree, with no more tasks than cores.
    assert 0 < tasks(3) - tasks(1) <= 2 * 6 * 2 * spark.sparkContext.defaultParallelism


def test_partitions_stay_few_on_large_tables(spark):
    assert fixed_layout(spark.range(1000), ["id"], rows_per_partition=5).rdd.getNumPartitions() == 96


def test_saved_scorer_is_used_as_it_was(spark, small_dir):
    path = tempfile.mkdtemp(prefix="scorer-") + "/model"
    vocabulary, model, prior = hs.fit_batch_scorer(spark, small_dir)
    hs.save_scorer(spark, path, vocabulary, model, prior + 1000)
    # Such a prior makes every headline climate news, so no new fit took place.
    assert {r["prediction"] for r in hs.score_headline_stream(spark, small_dir, model_path=path).collect()} == {1}


@pytest.mark.parametrize("model,score", [("naive_bayes", "margin"), ("logistic_regression", "probability"), ("linear_svm", "margin")])
def test_every_test_headline_is_scored_and_counted(spark, small_dir, model, score):
    tokens = hl.prepared(spark, small_dir)
    scored = hl.scored_test_rows(tokens, [model])[model]
    rows = scored.collect()
    assert sorted((r["feed"], r["raw_lower"]) for r in rows) == sorted((r["feed"], r["raw_lower"]) for r in tokens.where("split = 'test'").collect())
    assert all(r["prediction"] == (r[score] > (0.5 if score == "probability" else 0)) for r in rows)
    assert score == "margin" or all(0 <= r[score] <= 1 for r in rows)
    cells = classifiers.confusion(scored).first()
    pairs = [(r["label"], r["prediction"]) for r in rows]
    assert [cells[c] for c in ("tp", "fp", "fn", "tn")] == [pairs.count(p) for p in ((1, 1), (0, 1), (1, 0), (0, 0))]


def test_one_class_has_no_evidence(spark):
    # Headlines made up for the test; the general feed is empty.
    climate = spark.createDataFrame([(f"warming seas number{'abcdefghij'[i % 10] * (3 + i // 10)}",) for i in range(40)], "Headline string")
    out = hl.compare_classifiers(climate, climate.limit(0), models=["naive_bayes"]).first()
    assert out["tp"] == out["fp"] == out["tn"] == 0 and out["fn"] > 0


def test_choice_of_stop_words_and_empty_tokens(spark):
    rows = spark.createDataFrame([("the  warm sea",)], "headline string")
    assert hl.with_tokens(rows).first()["tokens"] == ["", "warm", "sea"]
    assert hl.with_tokens(rows, ["sea"], drop_empty_tokens=True).first()["tokens"] == ["the", "warm"]


def test_term_counts_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, ["a", "b", "a"]), (1, ["a"]), (2, []), (3, None)], "id long, tokens array<string>")
    assert sorted(map(tuple, terms.term_stats(docs).collect())) == [("a", 3, 2), ("b", 1, 1)]
    long = terms.VocabularyModel(["a", "b"], [0.0, 2.0]).long_form(docs.where("tokens is not null"), ["id"])
    assert sorted(map(tuple, long.collect())) == [(1, "a", 1, 0.0), (1, "a", 2, 0.0), (1, "b", 1, 2.0)]
