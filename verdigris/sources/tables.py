"""Parquet input tables.

Every job reads its inputs by name from a data folder holding one Parquet
dataset per table (``<data_dir>/<name>.parquet``).  Readers select only the
columns a job needs so that the scan's ``ReadSchema`` stays narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns=None) -> DataFrame:
    """Read table ``name`` from ``data_dir``, optionally keeping only ``columns``."""
    df = spark.read.parquet(table_path(data_dir, name))
    if columns:
        df = df.select(*columns)
    return df
