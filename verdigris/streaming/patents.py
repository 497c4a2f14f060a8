"""Patent records as they arrive, assigned to the topics fitted in batch."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdigris.operators import kmeans, terms
from verdigris.plans import patents as pt
from verdigris.storage import fresh_dir, materialize
from verdigris.streaming.common import run_available, table_stream


def fit_topic_centres(spark: SparkSession, data_dir: str, k: int = pt.TOPICS):
    """Vocabulary model and dense centre matrix of the batch k-means topics."""
    bigrams = materialize(pt.corpus_bigrams(spark, data_dir))
    vocab = materialize(pt.vocabulary(bigrams))
    feats, vocab_model = pt.topic_features(bigrams, vocab)
    try:
        model = kmeans.best_of_starts(feats, k, pt.STARTS, pt.SEED, pt.MAX_ITER)
        assigned = kmeans.renumbered(model.transform(feats).select("doc_id", "features", "raw_cluster"))
        matrix = kmeans.member_means(assigned, k, len(vocab_model.terms))
    finally:
        feats.unpersist()
    return vocab_model, matrix


def save_topics(spark: SparkSession, path: str, vocab_model: terms.VocabularyModel, matrix: np.ndarray) -> None:
    """Write fitted topics to a new folder, for ``assign_patent_topics_stream`` to read."""
    vocab_model.save(spark, f"{path}/vocabulary")
    kmeans.centre_rows(spark, matrix).coalesce(1).write.parquet(f"{path}/centres")


def load_topics(spark: SparkSession, path: str) -> tuple[terms.VocabularyModel, np.ndarray]:
    """What ``fit_topic_centres`` returned before it was saved."""
    centres = spark.read.parquet(f"{path}/centres").orderBy("cluster").collect()
    return terms.VocabularyModel.load(spark, f"{path}/vocabulary", normalize=True), np.array([r["centre"] for r in centres])


def assign_patent_topics_stream(spark: SparkSession, data_dir: str, sink_path: str | None = None,
                                checkpoint: str | None = None, source_dir: str | None = None,
                                model_path: str | None = None) -> DataFrame:
    """Nearest batch topic centre of each arriving record, appended to a sink table.

    Records are cleaned and turned into unit TF-IDF vectors with the fixed
    vocabulary and idf (unknown bigrams ignored); the nearest of the k
    centres is found per Arrow batch with NumPy, ties to the lower cluster
    number.  Topics are read from ``model_path`` (see ``save_topics``), so a
    resumed stream keeps them; without a path they are fitted first.
    """
    vocab_model, matrix = load_topics(spark, model_path) if model_path else fit_topic_centres(spark, data_dir)
    run_dir = fresh_dir(spark, "patent-topics-stream")
    sink_path = sink_path or f"{run_dir}/sink"
    records = table_stream(spark, source_dir or data_dir, "patent_records").select("record_id", *pt.TEXT_FIELDS)
    texts = pt.cleaned_texts(records).withColumnRenamed("record_id", "doc_id")
    vectors = vocab_model.transform(pt.bigram_lists(texts), tokens="bigrams")
    out = vectors.select(F.col("doc_id").alias("record_id"),
                         kmeans.nearest_centre(F.col("features"), matrix).alias("cluster"))
    run_available(out.writeStream.format("parquet").option("path", sink_path).outputMode("append"),
                  checkpoint or f"{run_dir}/checkpoint")
    return spark.read.parquet(sink_path)
