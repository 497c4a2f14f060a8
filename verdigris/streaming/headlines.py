"""Headlines as they arrive: scoring with the batch model, and first-arrival de-duplication."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayesModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdigris.functions.text import clean_headline
from verdigris.operators import classifiers, terms
from verdigris.operators.latest import UpsertTable, batch_name
from verdigris.plans import headlines as hl
from verdigris.storage import fresh_dir, materialize
from verdigris.streaming.common import run_available, table_stream


def fit_batch_scorer(spark: SparkSession, data_dir: str):
    """Vocabulary, idf, naive Bayes model and prior log-odds fitted on the training headlines."""
    tokens = materialize(hl.prepared(spark, data_dir))
    vocab = materialize(hl.vocabulary(tokens), "vocabulary")
    feats, prior = hl.weighted_features_and_prior(tokens, vocab)
    model = classifiers.fit("naive_bayes", feats.where(F.col("split") == "train"))
    return terms.VocabularyModel.from_frame(vocab), model, prior


def save_scorer(spark: SparkSession, path: str, vocab_model: terms.VocabularyModel, model, prior: float) -> None:
    """Write a fitted scorer to a new folder, for ``score_headline_stream`` to read."""
    if model is None:
        raise ValueError("the training headlines hold one class; there is no model to save")
    vocab_model.save(spark, f"{path}/vocabulary")
    model.save(f"{path}/naive-bayes")
    spark.createDataFrame([(float(prior),)], "prior double").coalesce(1).write.parquet(f"{path}/prior")


def load_scorer(spark: SparkSession, path: str):
    """What ``fit_batch_scorer`` returned before it was saved."""
    prior = spark.read.parquet(f"{path}/prior").first()["prior"]
    return terms.VocabularyModel.load(spark, f"{path}/vocabulary"), NaiveBayesModel.load(f"{path}/naive-bayes"), prior


def score_headline_stream(spark: SparkSession, data_dir: str, sink_path: str | None = None,
                          checkpoint: str | None = None, source_dir: str | None = None,
                          model_path: str | None = None) -> DataFrame:
    """Score every arriving headline with the batch naive Bayes model.

    The model is read from ``model_path`` (see ``save_scorer``), so a stream that
    is stopped and resumed keeps its model; without a path it is fitted first.

    Rows are cleaned and tokenised like the training rows (without
    de-duplication), rows of an unknown feed or with an empty cleaned text
    give no output, and scored rows are appended to a Parquet sink whose
    commit log makes every row appear exactly once across restarts.
    """
    vocab_model, model, prior = load_scorer(spark, model_path) if model_path else fit_batch_scorer(spark, data_dir)
    run_dir = fresh_dir(spark, "headline-scores")
    sink_path = sink_path or f"{run_dir}/sink"
    news = table_stream(spark, source_dir or data_dir, "news_headlines").select("article_id", "feed", "headline")
    rows = news.where(F.col("feed").isin(*hl.FEED_LABELS)).select(
        "article_id", "feed", clean_headline(F.lower("headline")).alias("headline"),
        hl.feed_label(F.col("feed")).alias("label"),
    ).where(F.col("headline").isNotNull() & (F.col("headline") != ""))
    scored = classifiers.score("naive_bayes", model, vocab_model.transform(hl.with_tokens(rows)), prior)
    out = scored.select("article_id", "feed", "headline", "label", F.col("prediction").cast("int"))
    run_available(out.writeStream.format("parquet").option("path", sink_path).outputMode("append"),
                  checkpoint or f"{run_dir}/checkpoint")
    return spark.read.parquet(sink_path)


DEDUPE_ORDER = ("ingested_at", "article_id")
#: Micro-batches between compactions; each micro-batch reads the survivors of all before it.
COMPACT_EVERY = 50


def update_survivors(spark: SparkSession, data_dir: str, table_path: str, checkpoint: str) -> UpsertTable:
    """Fold the headlines that ``checkpoint`` hasn't seen into the survivor table, and return the table.

    The survivor of a key is the row with the earliest ``ingested_at``
    (then smallest ``article_id``), whatever order rows arrive in.  Each
    micro-batch is reduced to its own survivors, and those that are new or
    earlier than the kept row are added to the survivor table, so no row is
    dropped for lateness and a replayed micro-batch changes nothing.
    """
    table = UpsertTable(spark, table_path, hl.ROW_KEY, DEDUPE_ORDER, keep="first")
    news = table_stream(spark, data_dir, "news_headlines").where(F.col("headline").isNotNull()).select(
        "feed", F.lower("headline").alias("raw_lower"), "article_id", "ingested_at"
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_name(spark, batch_id), only_better=True)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            table.compact()

    run_available(news.writeStream.foreachBatch(merge), checkpoint)
    return table


def dedupe_headline_stream(spark: SparkSession, data_dir: str, table_path: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """Keep the earliest arrival of each lower-cased headline per feed."""
    run_dir = fresh_dir(spark, "headline-dedupe")
    table = update_survivors(spark, data_dir, table_path or f"{run_dir}/table", checkpoint or f"{run_dir}/checkpoint")
    none_yet = hl.read_headlines(spark, data_dir, None).select(
        "feed", F.lower("headline").alias("raw_lower"), "article_id", "ingested_at").limit(0)
    return table.current_or(none_yet).select("feed", "raw_lower", "article_id", "ingested_at")
