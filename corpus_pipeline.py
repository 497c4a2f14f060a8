"""Prepare a training corpus: filter, de-duplicate, decontaminate, mix and shard documents.

Each stage takes what the one before it kept.  Between stages the documents are
written as Parquet, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdigris.llm import decontamination, mixing, quality, sharding, simhash
from verdigris.llm.queries import SHARDS, SOURCE_WEIGHTS
from verdigris.llm.words import count_words
from verdigris.sources.tables import read_table
from verdigris.storage import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the base checks or a rule with a certified cutoff."""
    return quality.keep_good_documents(docs, read_table(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take every source to its target share; a document taken twice gives two rows."""
    return mixing.mixed_rows(docs, "source", count_words(F.col("text")), SOURCE_WEIGHTS)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's shard, its slot there, and its shard once there is one more."""
    tree = sharding.even_tree(SHARDS)
    return sharding.shard_rows(docs, "doc_id", tree, sharding.with_new_region(tree))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
