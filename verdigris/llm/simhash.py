"""Near-duplicate documents by SimHash fingerprints, compared as bit planes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdigris.llm.components import connected_components
from verdigris.storage import materialize

BITS = 64
#: Fingerprints are cut into eight blocks; those within two bits agree in six of them.
BLOCKS = 8
SEED = 42


def fingerprint(text: str | None, shingle: int) -> int:
    """One bit for each position that is set in over half of the hashes of word shingles."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(words) - shingle + 1)
    spans = zip(starts[:last].tolist(), ends[min(shingle, len(words)) - 1 :].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans), np.uint64, last)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > last, bitorder="little").tobytes(), "little", signed=True)


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """The 64-bit SimHash of a text's lower-cased word shingles, as a signed long.

    Repeated shingles count each time.  A text with fewer words than a shingle
    is one shingle; a null or empty text has fingerprint 0.
    """

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of(text)


def close_pairs(values: np.ndarray, last: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (i, j) of places in ``values`` with i < j <= last[i] that differ in ``radius`` or fewer bits.

    ``last`` is where the group of i ends.  Bit b of all values stands together
    in plane b.  For each step k, every value is compared with the one k places
    on: the planes' differences are added into bitwise counters with carry, 64
    pairs to a word, until all pairs have passed the radius or the planes end.
    """
    planes = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T.copy()
    size = (int(radius) + 1).bit_length()
    i = np.arange(len(values))
    step = 0
    while True:
        step += 1
        i = i[i + step <= last[i]]
        if not len(i):
            return
        counters = np.zeros((size, (len(i) + 7) // 8), np.uint8)
        over = np.zeros(counters.shape[1], np.uint8)
        if len(i) % 8:
            over[-1] = 0xFF >> (len(i) % 8)
        for plane in planes:
            carry = np.packbits(plane[i] ^ plane[i + step])
            for digit in counters:
                digit ^= carry
                carry &= ~digit
            over |= carry | _above(counters, radius)
            if (over == 0xFF).all():
                break
        else:
            near = np.flatnonzero(np.unpackbits(~over)[: len(i)])
            yield i[near], i[near] + step


def _above(counters: np.ndarray, radius: int) -> np.ndarray:
    """Where the bitwise counters hold a number over ``radius``."""
    above, equal = np.zeros_like(counters[0]), np.full_like(counters[0], 0xFF)
    for k in reversed(range(len(counters))):
        if radius >> k & 1:
            equal &= counters[k]
        else:
            above |= equal & counters[k]
            equal &= ~counters[k]
    return above


def _roots(buckets: Iterable[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """For every fingerprint that is close to another of its bucket: a link to the first of its chain there."""
    for batch in buckets:
        lists = batch["members"]
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        root = np.arange(len(values))
        for i, j in close_pairs(values.view(np.uint64), np.repeat(np.cumsum(sizes) - 1, sizes), radius):
            for a, b in zip(*(x[root[i] != root[j]].tolist() for x in (i, j))):
                while root[a] != a:
                    a = root[a]
                while root[b] != b:
                    b = root[b]
                root[max(a, b)] = min(a, b)
            while (root != root[root]).any():
                root = root[root]
        linked = np.flatnonzero(root != np.arange(len(root)))
        yield pa.RecordBatch.from_arrays([pa.array(values[linked]), pa.array(values[root[linked]])], ["node", "other"])


def link_fingerprints(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Group distinct fingerprints (column ``fingerprint``) that are linked by steps of ``radius`` bits: (fingerprint, root).

    Fingerprints that agree in all but ``radius`` of eight blocks meet in a
    bucket for each choice of blocks.  For two bits a bucket fixes 48 of 64
    bits, so it holds at most 65,536 distinct fingerprints, whatever the number
    of documents.  A bucket returns one link for each member, not all pairs.
    Fingerprints without a close one are left out.
    """
    if not 0 < radius < BLOCKS - 1:
        raise ValueError("radius must be from 1 to 6 bits")
    width = BITS // BLOCKS
    block = lambda k: ((1 << width) - 1) << (k * width)
    masks = [sum(map(block, kept)) for kept in combinations(range(BLOCKS), BLOCKS - radius)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keys = F.array(*[F.struct(F.lit(k).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for k, m in enumerate(signed)])
    buckets = (
        prints.select("fingerprint", F.explode(keys).alias("key"))
        .groupBy("key.choice", "key.bits").agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1).select("members")
    )
    links = buckets.mapInArrow(lambda batches: _roots(batches, radius), "node long, other long").distinct()
    return connected_components(links).withColumnsRenamed({"node": "fingerprint", "component": "root"})


def near_duplicates(df: DataFrame, key: str, text: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """(key, fingerprint, component): documents linked by fingerprints within ``radius`` bits.

    ``component`` is the smallest key that can be reached, null keys aside.
    Exact copies share a fingerprint, so groups are found between distinct
    fingerprints only.  Every input row gives one row.
    """
    rows = materialize(df.select(F.col(key).alias("key"), fingerprints(F.col(text), shingle).alias("fingerprint")), "fingerprints")
    first = materialize(rows.groupBy("fingerprint").agg(F.min("key").alias("first")), "distinct-fingerprints")
    roots = link_fingerprints(first.select("fingerprint"), radius)
    rooted = materialize(first.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")), "fingerprint-groups")
    least = rooted.groupBy("root").agg(F.min("first").alias("component"))
    return rows.join(rooted.join(least, "root").select("fingerprint", "component"), "fingerprint").select("key", "fingerprint", "component")


def drop_near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """Keep one row of every group of near-duplicates: that with the smallest key.

    Repeats of that row go too, and a group whose keys are all null keeps one row.
    """
    row_id = F.struct(F.col(key).isNull().alias("none"), F.col(key).alias("key"), F.xxhash64(*df.columns).alias("row"))
    marked = df.withColumn("_id", row_id)
    kept = near_duplicates(marked, "_id", text, shingle, radius).select(F.col("component").alias("_id")).distinct()
    # Both steps deal rows out by the same column, so texts are sent once.
    return marked.join(kept, "_id", "left_semi").dropDuplicates(["_id"]).drop("_id")
