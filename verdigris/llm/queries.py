"""Corpus jobs over the shared tables: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdigris.llm import centroids, collocations, decontamination, extraction, languages, licenses, mixing, passages, personal_data, quality, sharding, simhash, substrings
from verdigris.llm.words import count_words
from verdigris.sources.tables import read_table
from verdigris.storage import materialize

SHARDS = 24
#: Weights that the sources take in turn.
SOURCE_WEIGHTS = (3, 1, 2)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard, its slot there, and its shard once there is one more shard.

    The size is the text's UTF-8 bytes plus 8; a null text has no bytes.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law")
    )
    tree = sharding.even_tree(SHARDS)
    return sharding.shard_rows(docs, "doc_id", tree, sharding.with_new_region(tree))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of 150% of all words takes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", count_words(F.col("text")).alias("size"))
    mixed = mixing.mix(docs, "source", "size", SOURCE_WEIGHTS)
    return mixed.select("doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality measures, and whether the rules keep it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    measured = materialize(quality.text_measures(docs).drop("text"), "text-measures")
    cutoffs = quality.rule_cutoffs(measured, read_table(spark, data_dir, "labels"))
    return quality.judge(measured, cutoffs).drop("n_lines")


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words that also stand in a benchmark item, in runs of 13."""
    found = decontamination.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        F.col("doc").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"), "n_near",
    )


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in every document: counts and a digest of the certain patterns, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["base"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number_of(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = map(number_of, personal_data.KINDS)
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without runs of 35 words that stand anywhere else."""
    left = passages.remove_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash and the smallest id among its near-duplicates."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"), "doc_id")
    return groups.select(F.col("key").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def label_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from four fifths of the documents."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    model = languages.learn_languages(docs.where("not held_out"))
    return languages.label_languages(docs.select("doc_id", "held_out", "text"), model)


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = extraction.extract_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def remove_earlier_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 50-byte strings of documents with smaller ids."""
    left = substrings.remove_earlier_substrings(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words most belong together."""
    found = collocations.collocations(read_table(spark, data_dir, "documents"))
    return found.withColumnRenamed("group", "lang")


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's cluster and its squared distance to the centroid, with sums over the cluster and over all."""
    assigned, found = centroids.cluster_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", size=64)
    assigned = materialize(assigned, "clusters")
    totals = {r["cluster"]: int(r["total"]) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    rows = [(k, totals.get(k, 0), sum(totals.values()), centroids.digest(c)) for k, c in enumerate(found)]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.withColumnRenamed("key", "vec_id").join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's licences: places of phrases that name one, and notices found by their rarest words."""
    found = licenses.find_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    labels = lambda of: F.transform(of, lambda x: x["label"])
    listed = lambda names: F.array_join(F.array_sort(F.array_distinct(names)), ",")
    starts = F.transform("phrases", lambda x: x["start"])
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        listed(labels("phrases")).alias("base_labels"), listed(F.concat(labels("phrases"), labels("notices"))).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max(F.transform("notices", lambda x: x["score"])), F.lit(0.0))).alias("score"),
    )
