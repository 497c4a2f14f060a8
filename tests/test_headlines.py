"""Headline preparation, features and naive Bayes against plain-Python versions."""

import hashlib
import math
from collections import Counter

import numpy as np
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from verdigris.operators import classifiers
from verdigris.plans import headlines as hl


def feeds(spark, rows):
    """Feed rows made up for the test."""
    return spark.createDataFrame([(i, f, h) for i, (f, h) in enumerate(rows)],
                                 "article_id long, feed string, headline string")


def test_worked_cleaning(spark):
    news = feeds(spark, [("climate", "Net-Zero by 2050: UN Plan"), ("climate", "CO2 is up"), ("climate", "2050"),
                         ("climate", None), ("climate", "Don't panic"), ("climate", "DON'T PANIC"),
                         ("climate", "Don't panic!"), ("sports", "ignored feed")])
    lowered = hl.distinct_lowered(news)
    assert lowered.count() == 6
    clean = {r["raw_lower"]: r["headline"] for r in hl.cleaned(lowered).collect()}
    assert clean == {"net-zero by 2050: un plan": "netzero    plan", "co2 is up": "  ",
                     "don't panic": "dont panic", "don't panic!": "dont panic"}
    tokens = {r["raw_lower"]: r["tokens"] for r in hl.with_tokens(hl.with_split(hl.cleaned(lowered))).collect()}
    assert tokens["net-zero by 2050: un plan"] == ["netzero", "", "", "", "plan"]
    assert tokens["co2 is up"] == []
    assert tokens["don't panic"] == ["dont", "panic"]


def test_split_is_md5_of_text(spark, small_dir):
    rows = hl.split_headlines(spark, small_dir).collect()
    for r in rows:
        h = int(hashlib.md5(f"27:{r['headline']}".encode()).hexdigest()[:8], 16)
        assert r["split"] == ("train" if h < 0.8 * 2 ** 32 else "test")
    again = hl.split_headlines(spark, small_dir).repartition(7).collect()
    assert sorted(rows) == sorted(again)


def test_vocabulary_matches_counter(spark, small_dir):
    tokens = hl.prepared(spark, small_dir)
    vocab = hl.vocabulary(tokens).orderBy("idx").collect()
    train = [r["tokens"] for r in tokens.where("split = 'train'").collect()]
    tf = Counter(t for row in train for t in row)
    df = Counter(t for row in train for t in set(row))
    expected = sorted(tf, key=lambda t: (-tf[t], t.encode()))[:5000]
    assert [r["term"] for r in vocab] == expected
    n = len(train)
    for r in vocab[:50]:
        assert r["tf"] == tf[r["term"]] and r["df"] == df[r["term"]]
        assert math.isclose(r["idf"], math.log((n + 1) / (df[r["term"]] + 1)), rel_tol=1e-12)


def test_stop_words_are_sparks_list(spark):
    from verdigris.functions.stopwords import ENGLISH_STOP_WORDS

    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")


def test_class_weights_balance(spark, small_dir):
    rows = {r["label"]: r for r in hl.headline_class_weights(spark, small_dir).collect()}
    assert math.isclose(rows[0]["share"] + rows[1]["share"], 1.0)
    assert math.isclose(rows[1]["n"] * rows[1]["weight"], rows[0]["n"] * rows[0]["weight"])


def test_naive_bayes_matches_closed_form(spark, small_dir):
    tokens = hl.prepared(spark, small_dir)
    vocab = hl.vocabulary(tokens)
    terms = [r["term"] for r in vocab.orderBy("idx").collect()]
    feats = hl.weighted_features(tokens, vocab)
    train = feats.where("split = 'train'")
    model = classifiers.fit("naive_bayes", train)
    scored = classifiers.score("naive_bayes", model, feats.where("split = 'test'")).collect()

    a, V = 3.0, len(terms)
    rows = train.select("label", "weight", "features").collect()
    X = np.array([r["features"].toArray() for r in rows])
    w = np.array([r["weight"] for r in rows])
    y = np.array([r["label"] for r in rows])
    W = w.sum()
    prior = {c: math.log((w[y == c].sum() + a) / (W + 2 * a)) for c in (0, 1)}
    S = {c: (w[y == c][:, None] * X[y == c]).sum(0) for c in (0, 1)}
    theta = {c: np.log((S[c] + a) / (S[c].sum() + V * a)) for c in (0, 1)}
    for r in scored:
        x = r["features"].toArray()
        margin = (prior[1] + x @ theta[1]) - (prior[0] + x @ theta[0])
        assert math.isclose(r["margin"], margin, rel_tol=1e-9, abs_tol=1e-9)
        assert r["prediction"] == int(margin > 0)


def test_confusion_laws(spark, small_dir):
    counts = {r["model"]: r for r in hl.compare_headline_classifiers(spark, small_dir).collect()}
    assert set(counts) == set(classifiers.MODELS)
    test_rows = hl.split_headlines(spark, small_dir).where("split = 'test'")
    n_test, n_pos = test_rows.count(), test_rows.where("label = 1").count()
    for r in counts.values():
        assert r["tp"] + r["fp"] + r["fn"] + r["tn"] == n_test
        assert r["tp"] + r["fn"] == n_pos
        assert 0 <= r["precision"] <= 1 and 0 <= r["recall"] <= 1
        # Held-out quality: every weighted model clearly beats chance on both classes.
        balanced = 0.5 * (r["tp"] / (r["tp"] + r["fn"]) + r["tn"] / (r["tn"] + r["fp"]))
        assert balanced > 0.6
    nb = hl.headline_naive_bayes(spark, small_dir).groupBy().agg(
        F.count_if((F.col("label") == 1) & (F.col("prediction") == 1)).alias("tp")).first()["tp"]
    assert nb == counts["naive_bayes"]["tp"]


def test_ingest_labels_and_quarantines(spark, small_dir):
    got = hl.ingest_headline_feeds(spark, small_dir)
    raw = spark.read.parquet(f"{small_dir}/news_headlines.parquet")
    known = raw.where(F.col("feed").isin("climate", "general"))
    assert got.count() == known.count()
    assert got.where("(feed = 'climate') != (label = 1)").count() == 0
    assert sorted(got.select("article_id", "feed", "headline").collect()) == \
        sorted(known.select("article_id", "feed", "headline").collect())


def test_approx_vocabulary_size(spark, small_dir):
    tokens = hl.prepared(spark, small_dir).collect()
    got = {r["feed"]: r for r in hl.approx_headline_vocabulary_size(spark, small_dir).collect()}
    for feed in ("climate", "general"):
        rows = [r for r in tokens if r["feed"] == feed]
        exact = len({t for r in rows for t in r["tokens"]})
        assert got[feed]["exact_rows"] == len(rows)
        assert abs(got[feed]["approx_terms"] - exact) <= 0.05 * exact


def test_compare_two_text_tables(spark):
    # Two small feeds made up for the test.
    places = ["arctic", "alps", "delta", "coast", "plains", "valley", "island", "desert", "forest", "harbor"]
    climate = [(f"carbon emissions rise over {a} and {b} heatwave",) for a in places for b in places if a != b]
    general = [(f"football club from {a} beats {b} tonight",) for a in places for b in places if a != b]
    climate.append(("Solar farm grows",))
    general.append((None,))
    positive = spark.createDataFrame(climate, "Headline string")
    negative = spark.createDataFrame(general, "Headline string")
    rows = {r["model"]: r for r in hl.compare_classifiers(positive, negative, models=["naive_bayes"]).collect()}
    r = rows["naive_bayes"]
    assert r["tp"] + r["fn"] + r["fp"] + r["tn"] > 0 and r["f1"] > 0.9


def test_rows_without_vocabulary_terms_score_as_the_prior(spark, small_dir):
    from verdigris.operators import classifiers

    # With balancing weights both classes carry n1 * n0 / n of weight: even odds.
    assert classifiers.balanced_prior_log_odds(3, 7) == 0.0
    assert classifiers.balanced_prior_log_odds(1234, 98765) == 0.0
    rows = hl.headline_naive_bayes(spark, small_dir).collect()
    tokens = {(r["feed"], r["raw_lower"]): r["tokens"] for r in hl.prepared(spark, small_dir).collect()}
    vocab = {r["term"] for r in hl.headline_vocabulary(spark, small_dir).collect()}
    empty = [r for r in rows if not set(tokens[(r["feed"], r["raw_lower"])]) & vocab]
    assert all(r["margin"] == 0.0 and r["prediction"] == 0 for r in empty)


def test_misclassified_terms_brute_force(spark, small_dir):
    import numpy as np

    from verdigris.operators import classifiers

    got = {(r["error"], r["term"]): r for r in hl.headline_misclassified_terms(spark, small_dir).collect()}
    tokens = hl.prepared(spark, small_dir)
    vocab = hl.vocabulary(tokens)
    terms_in_order = [r["term"] for r in vocab.orderBy("idx").collect()]
    feats, prior = hl.weighted_features_and_prior(tokens, vocab)
    model = classifiers.fit("naive_bayes", feats.where("split = 'train'"))
    theta = model.theta.toArray()
    odds = theta[1] - theta[0]
    scored = classifiers.score("naive_bayes", model, feats.where("split = 'test'"), prior).collect()
    expected = {}
    for r in scored:
        if r["label"] == r["prediction"]:
            continue
        error = "false_positive" if r["label"] == 0 else "false_negative"
        x = r["features"].toArray()
        for j in np.nonzero(x)[0]:
            c = x[j] * odds[j]
            if (error == "false_positive" and c > 0) or (error == "false_negative" and c < 0):
                rows, push = expected.get((error, terms_in_order[j]), (0, 0.0))
                expected[(error, terms_in_order[j])] = (rows + 1, push + abs(c))
    assert set(got) == set(expected)
    for key, (rows, push) in expected.items():
        assert got[key]["rows"] == rows and abs(got[key]["push"] - push) <= 1e-9 * max(1.0, push)
