"""Repeatable train/test assignment that does not depend on partitioning.

``randomSplit`` draws per partition, so the same seed gives different splits
when the input is partitioned differently.  Here a row's side is a pure
function of its text: the first eight hex digits of ``md5(seed ':' text)``
read as an unsigned 32-bit integer, compared with ``fraction * 2^32``.  Rows
with the same text always land on the same side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_bucket(text: Column, seed: int) -> Column:
    digest = F.md5(F.concat(F.lit(f"{seed}:"), text))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def hash_split(text: Column, seed: int = 27, train_fraction: float = 0.8) -> Column:
    """'train' or 'test' for each row, from its text alone."""
    threshold = train_fraction * 2.0 ** 32
    return F.when(hash_bucket(text, seed) < F.lit(threshold), F.lit("train")).otherwise(F.lit("test"))
