"""Writers for result tables, quarantines and text exports.

Each writer returns the rows as read back from storage, so that callers see
exactly what was written and later steps start from the written files
instead of the full lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> DataFrame:
    """Write ``df`` as Parquet and return the written table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as a JSON-lines text dataset and return it read back with the same schema."""
    df.write.mode(mode).json(path)
    return df.sparkSession.read.schema(df.schema).json(path)
