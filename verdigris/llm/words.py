"""Words of a text as Spark columns, and bounded slices of texts for Arrow functions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"
NOT_SPACES = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_words(text: Column, between: str = SPACES) -> Column:
    """The words of ``text`` in order; an empty array for null and for texts without words."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), between), "")


def count_words(text: Column) -> Column:
    """Number of space-separated words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(NOT_SPACES)), F.lit(0)).cast("long")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(text, UPPER, LOWER)


def bounded(batches: Iterable[pa.RecordBatch], column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds at most ``most`` bytes of text, or one longer text."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        end = np.cumsum(size, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = end[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(end, before + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
