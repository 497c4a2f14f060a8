"""Models fitted from counts against separate fits of the batch classifier."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from verdigris.operators import classifiers
from verdigris.operators.count_bayes import load_models
from verdigris.plans import headline_models as hm
from verdigris.plans import headlines as hl
from verdigris.streaming.headlines import score_headline_stream

CELLS = ("tp", "fp", "fn", "tn")


def separate_fit(rows, tested):
    """Confusion counts of the batch classifier, trained on the rows that aren't ``tested``."""
    split = F.when(tested, "test").otherwise("train")
    tokens = hl.with_tokens(rows).withColumn("split", split)
    scored = hl.scored_test_rows(tokens, ["naive_bayes"])["naive_bayes"]
    even = scored.withColumn("prediction", (F.col("margin") > 1e-9).cast("int"))
    return [classifiers.confusion(even).first()[c] for c in CELLS]


def test_folds_equal_separate_fits(spark, small_dir):
    path = tempfile.mkdtemp(prefix="tuned-") + "/model"
    got = hm.tune_headline_classifier(spark, small_dir, path).collect()
    train = hl.split_headlines(spark, small_dir).where("split = 'train'").withColumn("fold", hm.fold(F.col("headline"))).drop("split").cache()
    assert len(got) == 12 and all(sum(r[c] for c in CELLS) == train.count() for r in got)
    folds = [separate_fit(train, F.col("fold") == k) for k in range(3)]
    usual = next(r for r in got if (r["remove_stop_words"], r["drop_empty_tokens"], r["smoothing"]) == (True, False, 3))
    assert [usual[c] for c in CELLS] == [sum(x) for x in zip(*folds)]
    assert {r["f1"] for r in got if r["best"]} == {max(r["f1"] for r in got)}
    terms, priors = load_models(spark, path)
    assert priors.count() == 1 and 0 < terms.count() <= hl.VOCABULARY_SIZE


def test_later_years_change_nothing(spark, small_dir):
    news = hl.read_headlines(spark, small_dir, ("feed", "headline", "ingested_at"))
    got = {r["year"]: r for r in hm.backtest_headline_classifier(spark, small_dir).collect()}
    years = sorted(got)
    for a, b in zip(years, years[1:]):
        assert got[b]["n_train"] == got[a]["n_train"] + got[a]["n_test"]
    year = years[3]
    until = hm.dated_headlines(news).where(F.col("year") <= year)
    assert [got[year][c] for c in CELLS] == separate_fit(until, F.col("year") == year)
    early = tempfile.mkdtemp(prefix="early-")
    news.where(F.col("ingested_at") < dt.datetime(year + 1, 1, 1)).write.parquet(f"{early}/news_headlines.parquet")
    again = {r["year"]: r for r in hm.backtest_headline_classifier(spark, early).collect()}
    assert again == {y: r for y, r in got.items() if y <= year}


def test_coverage_counts_the_streams_predictions(spark, small_dir):
    scored = score_headline_stream(spark, small_dir).where("feed = 'general'").select("headline", "prediction").distinct()
    news = hl.read_headlines(spark, small_dir, None).where("feed = 'general'").distinct()
    rows = news.withColumn("headline", hl.clean_headline(F.lower("headline"))).join(scored, "headline")
    wanted = {(r["outlet"], r["y"]): (r["n"], r["c"]) for r in rows.groupBy("outlet", F.year("published_at").alias("y")).agg(F.count("*").alias("n"), F.sum("prediction").alias("c")).collect()}
    got = hm.climate_coverage_by_outlet(spark, small_dir).collect()
    assert {(r["outlet"], r["year"]): (r["n_headlines"], r["n_climate"]) for r in got} == wanted
