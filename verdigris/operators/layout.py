"""A physical order of rows that depends on the rows alone, and the parts of sparse vectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_PARTITION = 50_000
#: Every task of every pass reports to the driver, so larger tables get larger partitions.
MOST_PARTITIONS = 96


def fixed_layout(df: DataFrame, keys, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Deal ``df`` out by ``keys``, which name each row, and sort every partition by them.

    Estimators that draw samples (k-means starts, split candidates of trees) take
    them by partition and position.  Here both follow from the keys and the
    number of rows, whatever the session's parallelism or the input's files.
    """
    n = df.select(F.count("*")).first()[0]
    return df.repartition(min(MOST_PARTITIONS, max(1, -(-n // rows_per_partition))), *keys).sortWithinPartitions(*keys)


def sparse_columns(features: str) -> tuple[Column, Column]:
    """The ``indices`` and ``values`` of a vector column, dense vectors included."""
    vector = F.unwrap_udt(features)
    places = F.when(F.size(vector["values"]) > 0, F.sequence(F.lit(0), F.size(vector["values"]) - 1)).otherwise(F.array().cast("array<int>"))
    return F.coalesce(vector["indices"], places).alias("indices"), vector["values"].alias("values")
