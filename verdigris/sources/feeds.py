"""Headline feeds delivered as CSV exports.

Each feed is a CSV file (or folder of files) with a header row.  Reading
with a declared schema avoids a schema-inference pass over the data.  Large
files are split between tasks unless quoted fields may span lines.  ``label_feeds`` stacks a positive and a negative
feed into one labelled table, keeping every row as delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_feed_csv(spark: SparkSession, path: str, schema: str | None = None, multi_line: bool = False,
                  escape: str = '"') -> DataFrame:
    """Rows of a CSV export with a header; every column a string unless ``schema`` says otherwise.

    Set ``multi_line`` for files whose quoted fields hold line breaks; each file
    is then read by one task.
    """
    reader = spark.read.option("header", True).option("multiLine", multi_line).option("escape", escape)
    return reader.schema(schema).csv(path) if schema else reader.csv(path)


def label_feeds(positive: DataFrame, negative: DataFrame, text_col: str = "Headline") -> DataFrame:
    """``(headline, label)``: the positive feed as 1, the negative feed as 0, all rows kept."""
    pos = positive.select(F.col(f"`{text_col}`").alias("headline"), F.lit(1).alias("label"))
    neg = negative.select(F.col(f"`{text_col}`").alias("headline"), F.lit(0).alias("label"))
    return pos.unionByName(neg)
