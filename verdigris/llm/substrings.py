"""Remove byte strings that an earlier document holds, by sorted suffixes of shared regions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdigris.llm.passages import each_chunk, in_chunks, mixed, packed, packed_by_bucket, repeated_hashes, unpacked
from verdigris.storage import materialize

#: Length of the strings compared, and of the shorter ones that mark where they may repeat.
LENGTH, MARK = 50, 16
#: Steps whose doubling spans all marks of a string.
SPAN_STEPS = (1, 2, 4, 8, 16, LENGTH - MARK - 31)
#: Suffixes are ranked by their first 32 bytes; two such ranks, 18 bytes apart, cover 50.
RANKED = 32
#: Bytes of text for each bucket of hashes, and for each shard of suffixes.
BUCKET_BYTES, SHARD_BYTES = 16 << 20, 4 << 20
#: One text in so many is read to find marks common enough to fill a shard.
COMMON_FROM = 64
NOT_ZERO = np.uint64(0x9E3779B97F4A7C15)
LAST_ID = np.iinfo(np.int64).max
REGIONS = "shard int, _chunk long, rows binary, ids binary, starts binary, sizes binary, data binary, covered binary"
SPANS = "_chunk long, spans binary"


class Regions:
    """Runs of 50-byte strings of several texts that share a mark.

    The mark of a string is the smallest hash among its 35 substrings of 16
    bytes.  Equal strings have equal marks, and a mark mostly serves a run of
    neighbouring strings.

    Short marks repeat by chance in a large corpus, so they alone don't show
    which regions to compare.  Of the 34 bytes around a mark in a string, at least
    16 stand before it or at least 16 after it.  So a shared string also shares
    the mark with the 16 bytes before it, or with those after it.  ``wide`` holds the hashes
    of both for each place of a mark, and ``owners`` the regions of those places.

    A mark in very many different surroundings would fill a shard by itself.  The
    regions of such common marks are cut into their strings, and each string goes
    to a shard by all of its bytes.
    """

    def __init__(self, texts: list[str | None]):
        raw = [(t or "").encode() for t in texts]
        self.data = b"".join([*raw, bytes(LENGTH)])
        ends = np.cumsum([len(r) for r in raw], dtype=np.int64)
        self.offsets = ends - [len(r) for r in raw]
        eight = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))
        # The constant keeps a run of NUL bytes from hashing to 0, which stands for no string.
        self.hashes = hashes = mixed(mixed(eight[:-8] + NOT_ZERO) + eight[8:])
        least = hashes
        for step in SPAN_STEPS:
            least = np.minimum(least[:-step], least[step:])
        inside = np.zeros(len(least) + 1, np.int8)
        room = ends - self.offsets >= LENGTH
        inside[self.offsets[room]] += 1
        np.subtract.at(inside, ends[room] - LENGTH + 1, 1)
        valid = np.cumsum(inside[:-1]) > 0
        new = np.concatenate(([True], least[1:] != least[:-1])) | np.concatenate(([True], ~valid[:-1]))
        new[self.offsets[room]] = True
        edges = np.flatnonzero(new | ~valid)
        self.starts = edges[valid[edges]]
        after = np.append(edges[1:], len(valid))
        self.sizes = after[valid[edges]] - self.starts + LENGTH - 1
        self.marks = least[self.starts]
        self.rows = np.searchsorted(ends, self.starts, side="right")

        # A place holds a mark if its hash is the least of any string around it.
        most = np.concatenate((np.zeros(LENGTH - MARK, np.uint64), np.where(valid, least, np.uint64(0))))
        for step in SPAN_STEPS:
            most = np.maximum(most[:-step], most[step:])
        places = np.flatnonzero((most == hashes[: len(most)]) & (most > 0))
        before, mark, after = (hashes[np.maximum(places + by, 0)] for by in (-MARK, 0, MARK))
        self.wide = np.concatenate((mixed(mixed(before) + mark), mixed(mixed(mark) + after)))
        owner = np.searchsorted(self.starts, places, side="right") - 1
        others = np.flatnonzero(self.marks[owner] != mark)
        while len(others):
            owner[others] -= 1
            others = others[self.marks[owner[others]] != mark[others]]
        self.owners = np.concatenate((owner, owner))

    def pieces(self, some: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """What the regions ``some`` send: start, size, row, and a key that equal strings share."""
        is_common = np.isin(self.marks[some], common)
        times = np.where(is_common, self.sizes[some] - LENGTH + 1, 1)
        at = np.repeat(np.arange(len(some)), times)
        starts = self.starts[some][at] + np.arange(len(at)) - np.repeat(np.cumsum(times) - times, times)
        keys = self.marks[some][at]
        single = is_common[at]
        whole = np.zeros(single.sum(), np.uint64)
        for step in (0, MARK, 2 * MARK, LENGTH - MARK):
            whole = mixed(whole + self.hashes[starts[single] + step])
        keys[single] = whole
        return starts, np.where(single, LENGTH, self.sizes[some][at]), self.rows[some][at], keys


def byte_ranks(data: np.ndarray) -> np.ndarray:
    """Rank every suffix by its first 32 bytes; equal ranks mean equal bytes.

    Larsson and Sadakane's refinement: suffixes sorted by h bytes are sorted by
    2h with the ranks of the suffixes h further on, and only groups that are
    still tied are sorted again.  ``data`` ends with 32 bytes of padding.
    """
    size = len(data) - RANKED
    keys = np.ndarray((size,), ">u8", data.tobytes(), strides=(1,)).astype(np.uint64)
    order = np.argsort(keys)
    keys = keys[order]
    group = np.maximum.accumulate(np.where(np.diff(keys, prepend=keys[:1]) != 0, np.arange(size), 0))
    rank = np.zeros(len(data), np.int64)
    rank[order] = group
    depth = 8
    while depth < RANKED:
        same = np.concatenate(([False], group[1:] == group[:-1], [False]))
        at = np.flatnonzero(same[1:] | same[:-1])
        part = order[at]
        pairs = group[at] * len(data) + rank[part + depth]
        by = np.argsort(pairs)
        pairs, order[at] = pairs[by], part[by]
        group[at] = at[np.maximum.accumulate(np.where(np.diff(pairs, prepend=pairs[:1]) != 0, np.arange(len(at)), 0))]
        rank[order] = group
        depth *= 2
    return rank


def earliest_holders(pieces: list[bytes], ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each 50-byte string of ``pieces``: the smallest id of a piece that holds it; and where each piece's strings begin."""
    sizes = np.array([len(p) for p in pieces])
    counts = sizes - LENGTH + 1
    rank = byte_ranks(np.frombuffer(b"".join([*pieces, bytes(RANKED)]), np.uint8))
    first = np.cumsum(counts) - counts
    at = np.arange(counts.sum()) + np.repeat(np.cumsum(sizes) - sizes - first, counts)
    _, same = np.unique(rank[at] * len(rank) + rank[at + LENGTH - RANKED], return_inverse=True)
    least = np.full(same.max() + 1, LAST_ID)
    np.minimum.at(least, same, np.repeat(ids, counts))
    return least[same], first


def _match(table: pa.Table) -> pa.Table:
    """All spans known to one shard that stand in a document with a smaller id: (row, start, end) by chunk."""
    covered = [np.frombuffer(x.as_buffer(), np.int64).reshape(-1, 3) for x in table["covered"]]
    chunks = np.repeat(table["_chunk"].to_numpy(), [len(x) for x in covered])
    spans = np.concatenate([_earlier(table), np.column_stack([chunks, np.concatenate(covered)])])
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    numbers, split = np.unique(spans[:, 0], return_index=True)
    return pa.table({"_chunk": pa.array(numbers, pa.int64()), "spans": pa.array([x[:, 1:].tobytes() for x in np.split(spans, split[1:])][: len(numbers)], pa.binary())})


def _earlier(table: pa.Table) -> np.ndarray:
    """(chunk, row, start, end) of what one shard's regions share with a smaller id."""
    joined = lambda name: np.frombuffer(b"".join(table[name].to_pylist()), np.int64)
    rows, ids, starts, sizes = map(joined, ("rows", "ids", "starts", "sizes"))
    if not len(rows):
        return np.zeros((0, 4), np.int64)
    chunks = np.repeat(table["_chunk"].to_numpy(), [len(x.as_buffer()) // 8 for x in table["rows"]])
    data, ends = b"".join(table["data"].to_pylist()), np.cumsum(sizes)
    distinct: dict[bytes, int] = {}
    piece = np.array([distinct.setdefault(data[a:b], len(distinct)) for a, b in zip((ends - sizes).tolist(), ends.tolist())])
    first_id = np.full(len(distinct), LAST_ID)
    np.minimum.at(first_id, piece, ids)
    holders, begins = earliest_holders(list(distinct), first_id)
    # A piece of a later document is covered whole; in the first, only strings that another piece has earlier.
    later = ids > first_id[piece]
    found = [np.stack([chunks, rows, starts, starts + sizes], 1)[later]]
    earlier = holders < np.repeat(first_id, np.diff(np.append(begins, len(holders))))
    edge = np.diff(np.concatenate(([False], earlier, [False])).astype(np.int8))
    edge_at = np.flatnonzero(edge)
    cuts = begins[(begins > 0)]
    cuts = cuts[earlier[cuts] & earlier[cuts - 1]]
    a, b = np.sort(np.append(edge_at[::2], cuts)), np.sort(np.append(edge_at[1::2], cuts))
    owner = np.searchsorted(begins, a, side="right") - 1
    firsts = np.flatnonzero(~later)
    firsts = firsts[np.argsort(piece[firsts], kind="stable")]
    low, high = np.searchsorted(piece[firsts], owner), np.searchsorted(piece[firsts], owner, side="right")
    run = np.repeat(np.arange(len(a)), high - low)
    who = firsts[np.arange(len(run)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[run]] if len(run) else run
    begin = starts[who] + a[run] - begins[owner[run]]
    found.append(np.stack([chunks[who], rows[who], begin, begin + (b - a)[run] + LENGTH - 1], 1))
    return np.concatenate(found)


def with_copies(chunks: DataFrame, text: str) -> DataFrame:
    """Add ``_copy`` to the rows of all chunks: whether a row with a smaller ``_id`` has the same text of 50 bytes or more.

    Only digests are compared; then every chunk gets the numbers of its copies.
    """

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in each_chunk(batches):
            raw = [(t or "").encode() for t in texts[text].to_pylist()]
            long = np.array([k for k, r in enumerate(raw) if len(r) >= LENGTH], np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(long), chunk)), pa.array(long), texts["_id"].combine_chunks().take(pa.array(long)), pa.array([sha256(raw[k]).digest() for k in long], pa.binary())],
                ["_chunk", "_row", "_id", "digest"],
            )

    def mark(chunk: pa.Table, copies: pa.Table) -> pa.Table:
        texts = unpacked(chunk["packed"][0])
        flags = np.isin(np.arange(len(texts)), copies["_row"].to_numpy())
        return chunk.set_column(chunk.column_names.index("packed"), "packed", pa.array([packed(texts.append_column("_copy", pa.array(flags)))], pa.binary()))

    known = materialize(chunks.mapInArrow(digests, "_chunk long, _row long, _id long, digest binary"), "digests")
    first = known.groupBy("digest").agg(F.min("_id").alias("first"), F.max("_id").alias("last")).where("first < last")
    copies = known.join(first, "digest").where("_id > first").select("_chunk", "_row")
    return materialize(chunks.groupBy("_chunk").cogroup(copies.groupBy("_chunk")).applyInArrow(mark, chunks.schema), "marked-chunks")


def first_texts(texts: pa.Table, text: str) -> list[str | None]:
    """The texts, with nothing in place of copies."""
    return [None if copy else t for t, copy in zip(texts[text].to_pylist(), texts["_copy"].to_pylist())]


def common_marks(chunks: DataFrame, text: str, total: int) -> np.ndarray:
    """Marks whose regions would fill a shard, or a millionth of the corpus if that is more.

    They are estimated from one text in 64.  That only decides how strings travel:
    all strings of a mark take the same way, and all are compared.  As regions hold
    under five times the corpus, at most five million marks of 8 bytes are returned.
    """
    every = COMMON_FROM

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in each_chunk(batches):
            dealt = mixed(np.arange(texts.num_rows, dtype=np.uint64) + mixed(np.array([chunk], np.uint64))) % np.uint64(every) == 0
            if not dealt.any():
                continue
            found = Regions(first_texts(texts.filter(pa.array(dealt)), text))
            marks, same = np.unique(found.marks, return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(marks.view(np.int64)), pa.array(np.bincount(same, found.sizes, len(marks)).astype(np.int64))], ["mark", "size"])

    sizes = chunks.mapInArrow(count, "mark long, size long").groupBy("mark").agg(F.sum("size").alias("size"))
    rows = sizes.where(F.col("size") * every >= max(SHARD_BYTES, total >> 20)).select("mark").toArrow()
    return rows["mark"].to_numpy().astype(np.int64).view(np.uint64)


def remove_earlier_substrings(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Take every byte out of ``text`` that lies in a 50-byte string which also starts in a row with a smaller key.

    ``key`` is a long; null keys come after all others and don't precede each
    other, nor do rows with equal keys.  Adds ``kept`` (the remaining bytes,
    which may cut characters), ``n_bytes``, ``n_removed`` and ``n_spans`` (the
    maximal removed runs), and drops ``text``.  Null texts are empty.

    Later copies of a whole text are removed at once and not looked at again, and
    of equal regions in a chunk only that of the smallest key goes on, so a large
    group of copies isn't gathered.  Most strings are ruled out because the 32
    bytes at their mark stand nowhere else; hashes of 32 bits are enough for that,
    as a chance match only adds a region to compare.  The other regions go to the
    shard of their mark, so equal strings meet; there equal regions are joined and
    the rest is compared by sorted suffixes.  Marks in very many different
    surroundings are spread over shards by whole strings.  So what one task must
    hold is a string's regions, one for each chunk of 2 MB that has it.
    """
    given = df.drop("kept", "n_bytes", "n_removed", "n_spans").withColumn("_id", F.coalesce(F.col(key), F.lit(int(LAST_ID))))
    chunks = with_copies(in_chunks(given, text), text)
    total = chunks.agg(F.sum("size")).first()[0] or 0
    buckets, shards = total // BUCKET_BYTES + 1, total // SHARD_BYTES + 1
    common = common_marks(chunks, text, total)

    def short(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(32)).astype(np.uint32)

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in each_chunk(batches):
            wide = Regions(first_texts(texts, text)).wide
            yield packed_by_bucket(chunk, short(wide), wide % np.uint64(buckets))

    sent = chunks.mapInArrow(send, "bucket int, _chunk long, hashes binary")
    repeated = materialize(repeated_hashes(sent, np.uint32), "repeated-marks")

    def share(one: pa.Table, hashes: pa.Table) -> pa.Table:
        chunk, texts = one["_chunk"][0].as_py(), unpacked(one["packed"][0])
        found = Regions(first_texts(texts, text))
        wide = short(found.wide)
        _, same, times = np.unique(wide, return_inverse=True, return_counts=True)
        elsewhere = np.frombuffer(b"".join(hashes["hashes"].to_pylist()), np.uint32)
        some = np.unique(found.owners[(times[same] > 1) | np.isin(wide, elsewhere, kind="sort")])
        starts, sizes, rows, keys = found.pieces(some, common)
        ids, begins = texts["_id"].to_numpy()[rows], starts - found.offsets[rows]
        distinct: dict[bytes, int] = {}
        piece = np.array([distinct.setdefault(found.data[a : a + n], len(distinct)) for a, n in zip(starts.tolist(), sizes.tolist())], np.int64)
        least = np.full(len(distinct), LAST_ID)
        np.minimum.at(least, piece, ids)
        later = ids > least[piece]
        covered = np.stack([rows, begins, begins + sizes], 1)[later].astype(np.int64)
        shard = (keys % np.uint64(shards)).astype(np.int32)
        order = np.flatnonzero(~later)
        order = order[np.argsort(shard[order], kind="stable")]
        numbers, split = np.unique(shard[order], return_index=True)
        by_shard = np.split(order, split[1:])[: len(numbers)]
        packed = [[c[x].astype(np.int64).tobytes() for x in by_shard] for c in (rows, ids, begins, sizes)]
        data = [b"".join([found.data[a : a + n] for a, n in zip(starts[x].tolist(), sizes[x].tolist())]) for x in by_shard]
        # Spans known here take the same way as the others, in a row of their own.
        shards_of, none = [*numbers.tolist(), chunk % shards], [b""]
        return pa.table([pa.array(shards_of, pa.int32()), pa.array([chunk] * len(shards_of), pa.int64()), *[pa.array(x + none, pa.binary()) for x in (*packed, data)],
                         pa.array([b""] * len(numbers) + [covered.tobytes()], pa.binary())], ["shard", "_chunk", "rows", "ids", "starts", "sizes", "data", "covered"])

    regions = chunks.groupBy("_chunk").cogroup(repeated.groupBy("_chunk")).applyInArrow(share, REGIONS)
    spans = materialize(regions.groupBy("shard").applyInArrow(_match, SPANS), "earlier-spans")
    kept = [c for c in given.columns if c not in (text, "_id")]

    def cut(chunk: pa.Table, found: pa.Table) -> pa.Table:
        texts = unpacked(chunk["packed"][0])
        spans = np.frombuffer(b"".join(found["spans"].to_pylist()), np.int64).reshape(-1, 3)
        spans = spans[np.argsort(spans[:, 0], kind="stable")]
        out = {"kept": [], "n_bytes": [], "n_removed": [], "n_spans": []}
        for row, (value, copy) in enumerate(zip(texts[text].to_pylist(), texts["_copy"].to_pylist())):
            raw = np.frombuffer((value or "").encode(), np.uint8)
            mine = spans[slice(*np.searchsorted(spans[:, 0], [row, row + 1]))]
            change = np.bincount(mine[:, 1], minlength=len(raw) + 1) - np.bincount(mine[:, 2], minlength=len(raw) + 1)
            gone = (np.cumsum(change)[:-1] > 0) | copy
            out["kept"].append(raw[~gone].tobytes())
            out["n_bytes"].append(len(raw))
            out["n_removed"].append(int(gone.sum()))
            out["n_spans"].append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
        return pa.table([*[texts[c] for c in kept], pa.array(out.pop("kept"), pa.binary()), *[pa.array(x, pa.int64()) for x in out.values()]], [*kept, "kept", *out])

    schema = T.StructType([*given.select(*kept).schema, *T.StructType.fromDDL("kept binary, n_bytes long, n_removed long, n_spans long")])
    return chunks.groupBy("_chunk").cogroup(spans.groupBy("_chunk")).applyInArrow(cut, schema)
