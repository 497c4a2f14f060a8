"""Remove passages that repeat anywhere in a corpus, by Rabin-Karp hashes of word windows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdigris.llm.words import bounded
from verdigris.storage import materialize

#: Bytes of text whose window hashes are counted together in one task.
TEXT_PER_BUCKET = 8 << 20
#: Odd multipliers modulo 2**64: for bytes in a word, and two for words in a window.
BYTE_BASE, WORD_BASE, BUCKET_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F
REMOVED = "n_words long, n_removed long, removed array<struct<start:int,end:int>>"


@cache
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    both = []
    for b in (base, pow(base, -1, 1 << 64)):
        steps = np.full(size, b, np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def rolling(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Rabin-Karp hashes of the runs [start, end) of ``values``, from one running sum."""
    power, inverse = _powers(base, 1 << max(10, len(values).bit_length()))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * power[: len(values)], dtype=np.uint64)))
    return (sums[ends] - sums[starts]) * inverse[starts]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread all bits of 64-bit hashes over all others."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


class Words:
    """The words of several texts: where each stands in ``data``, and which words belong to which text."""

    def __init__(self, texts: list[str | None]):
        raw = [(t or "").encode() for t in texts]
        self.data = b"\n".join([*raw, b""])
        codes = np.frombuffer(self.data, np.uint8)
        space = (codes == 32) | (codes >= 9) & (codes <= 13)
        edge = np.flatnonzero(np.diff(space, prepend=True))
        self.starts, self.ends = edge[::2], edge[1::2]
        self.until = np.searchsorted(self.starts, np.cumsum([len(r) + 1 for r in raw]))
        self.codes = codes

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, hash and bucket hash of every window of ``size`` words inside one text."""
        words = mixed(rolling(self.codes.astype(np.uint64) + np.uint64(1), self.starts, self.ends, BYTE_BASE))
        last = np.repeat(self.until, np.diff(self.until, prepend=0))
        first = np.flatnonzero(np.arange(len(words)) + size <= last)
        return first, *(mixed(rolling(words, first, first + size, base)) for base in (WORD_BASE, BUCKET_BASE))


def packed(rows: pa.RecordBatch | pa.Table) -> bytes:
    """Rows as one compressed Arrow stream."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write(rows)
    return sink.getvalue().to_pybytes()


def unpacked(rows: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(rows.as_buffer()).read_all()


def in_chunks(df: DataFrame, text: str, most: int = 2 << 20) -> DataFrame:
    """Write ``df`` as chunks of rows with up to ``most`` bytes of text, or one longer text: (_chunk, size, packed).

    Texts are sent to their hashes more than once, and compressed chunks take
    less room on the way than rows do.  ``size`` is in bytes of text.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for k, batch in enumerate(bounded(batches, text, most)):
            size = pc.sum(pc.binary_length(batch[text])).as_py() or 0
            yield pa.RecordBatch.from_pydict({"_chunk": [first + k], "size": [size], "packed": [packed(batch)]})

    return materialize(df.mapInArrow(pack, "_chunk long, size long, packed binary"), "chunks")


def each_chunk(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """The number and the rows of every chunk."""
    for batch in batches:
        for chunk, rows in zip(batch["_chunk"].to_pylist(), batch["packed"]):
            yield chunk, unpacked(rows)


def repeated_hashes(hashes: DataFrame, kind: type = np.uint64) -> DataFrame:
    """Which hashes stand in more than one chunk: (_chunk, hashes) for rows (bucket, _chunk, hashes).

    A row packs the distinct hashes that one chunk has in one bucket, as numbers
    of type ``kind``.  So a passage shared by very many documents is sent once for each
    chunk, and buckets stay even.
    """

    def count(table: pa.Table) -> pa.Table:
        packed = [np.frombuffer(x.as_buffer(), kind) for x in table["hashes"]]
        values = np.concatenate(packed)
        _, same, times = np.unique(values, return_inverse=True, return_counts=True)
        repeated = np.split(times[same] > 1, np.cumsum([len(x) for x in packed])[:-1])
        some = [i for i, x in enumerate(repeated) if x.any()]
        return pa.table({"_chunk": table["_chunk"].take(pa.array(some, pa.int64())), "hashes": pa.array([packed[i][repeated[i]].tobytes() for i in some], pa.binary())})

    return hashes.groupBy("bucket").applyInArrow(count, "_chunk long, hashes binary")


def packed_by_bucket(chunk: int, values: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket that ``values`` fall in."""
    order = np.lexsort((values, buckets))
    values, buckets = values[order], buckets[order]
    new = np.concatenate(([True], (values[1:] != values[:-1]) | (buckets[1:] != buckets[:-1]))) if len(values) else np.zeros(0, bool)
    values, buckets = values[new], buckets[new]
    numbers, starts = np.unique(buckets, return_index=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(numbers.astype(np.int32)), pa.array(np.full(len(numbers), chunk)), pa.array([x.tobytes() for x in np.split(values, starts[1:])][: len(numbers)], pa.binary())],
        ["bucket", "_chunk", "hashes"],
    )


def remove_repeated_passages(df: DataFrame, text: str = "text", window: int = 35) -> DataFrame:
    """Take every word out of ``text`` that lies in a window of words found twice or more.

    A window is ``window`` consecutive words of one text, and it is repeated if
    the same words also start anywhere else, in the same text too.  The kept
    words are joined by single spaces.  Adds ``n_words``, ``n_removed`` and
    ``removed``, the maximal runs of removed words.  Columns of these names are
    replaced.  Null texts have no words and become empty.

    All windows are hashed with a rolling hash and counted in buckets of one to
    four million hashes; a window counts as repeated if 64 bits of one hash and the
    bucket from another agree.  Then each chunk of texts gets its repeated
    hashes back and merges them into runs.
    """
    given = df.drop("n_words", "n_removed", "removed")
    chunks = in_chunks(given, text)
    buckets = (chunks.agg(F.sum("size")).first()[0] or 0) // TEXT_PER_BUCKET + 1

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in each_chunk(batches):
            _, values, other = Words(texts[text].to_pylist()).windows(window)
            yield packed_by_bucket(chunk, values, other % np.uint64(buckets))

    found = materialize(repeated_hashes(chunks.mapInArrow(send, "bucket int, _chunk long, hashes binary")), "repeated-windows")
    kept = [c for c in given.columns if c != text]

    def cut(chunk: pa.Table, hashes: pa.Table) -> pa.Table:
        texts = unpacked(chunk["packed"][0])
        words = Words(texts[text].to_pylist())
        first, values, _ = words.windows(window)
        _, same, times = np.unique(values, return_inverse=True, return_counts=True)
        elsewhere = np.frombuffer(b"".join(hashes["hashes"].to_pylist()), np.uint64)
        at = first[(times[same] > 1) | np.isin(values, elsewhere, kind="sort")]
        change = np.bincount(at, minlength=len(words.starts) + 1) - np.bincount(at + window, minlength=len(words.starts) + 1)
        gone = np.cumsum(change)[: len(words.starts)] > 0
        out, start = {"text": [], "n_words": [], "n_removed": [], "removed": []}, 0
        for end in words.until:
            mine = gone[start:end]
            edges = np.flatnonzero(np.diff(mine, prepend=False, append=False))
            left = np.flatnonzero(~mine) + start
            out["text"].append(b" ".join([words.data[a:b] for a, b in zip(words.starts[left].tolist(), words.ends[left].tolist())]).decode())
            out["n_words"].append(len(mine))
            out["n_removed"].append(int(mine.sum()))
            out["removed"].append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
            start = end
        runs = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        made = [pa.array(out["text"], pa.string()), pa.array(out["n_words"], pa.int64()), pa.array(out["n_removed"], pa.int64()), pa.array(out["removed"], runs)]
        return pa.Table.from_arrays([*[texts[c] for c in kept], *made], [*kept, text, "n_words", "n_removed", "removed"])

    schema = T.StructType([*given.select(*kept).schema, T.StructField(text, T.StringType()), *T.StructType.fromDDL(REMOVED)])
    return chunks.groupBy("_chunk").cogroup(found.groupBy("_chunk")).applyInArrow(cut, schema)
