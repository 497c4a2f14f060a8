"""Mine phrases whose words belong together, from a weighted de Bruijn graph of word triples."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdigris.llm.components import connected_components
from verdigris.llm.passages import mixed, packed, unpacked
from verdigris.llm.words import bounded
from verdigris.storage import materialize

#: Bytes of text whose edges are added up before they are sent, and whose edges meet in one bucket.
TEXT_PER_SLICE, TEXT_PER_BUCKET = 8 << 20, 4 << 20
#: A phrase doesn't reach over these characters.
PIECE_ENDS, GAPS = b".,;:!?\n\x0b\x0c\r", b" \t"
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
KIND = bytes(2 if c in PIECE_ENDS else 1 if c in GAPS else 0 for c in range(256))
#: Parts in which the best phrases of a group are found before they are ranked together.
PARTS = 64


def edges(texts: list[str], group: str, buckets: int) -> tuple[pa.Table, np.ndarray]:
    """Distinct edges of the texts' graph with their weights, and the bucket of each.

    A node is two words in a row, and an edge leads to the next word.  After the
    last words of a piece come edges to nothing, so that a node's outgoing edges
    add up to its occurrences: "a b c" gives "a b" > "c", "b c" > "" and "c " > "".
    """
    data = "\n".join(texts).encode().translate(LOWER)
    kind = np.frombuffer(data.translate(KIND), np.uint8)
    borders = np.flatnonzero(np.diff(kind > 0, prepend=True, append=True))
    starts, ends = borders[::2], borders[1::2]
    offsets = np.concatenate((np.zeros(1, np.int32), np.cumsum(ends - starts, dtype=np.int32)))
    letters = data.translate(None, PIECE_ENDS + GAPS)
    words = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]).dictionary_encode()
    # Numbers follow the words' order, so edges come out sorted and pack well; 0 is nothing.
    order = pc.array_sort_indices(words.dictionary).to_numpy()
    number = np.empty(len(order), np.int32)
    number[order] = np.arange(1, len(order) + 1)
    names = pa.concat_arrays([pa.array([""]), words.dictionary.take(pa.array(order))])
    first = number[words.indices.to_numpy()]
    piece = np.cumsum(kind == 2, dtype=np.int32)[starts]
    goes_on = np.concatenate((piece[1:] == piece[:-1], [False]))[: len(first)]
    second = np.where(goes_on, np.roll(first, -1), np.int32(0))
    third = np.where(goes_on, np.roll(second, -1), np.int32(0))
    del data, kind, borders, starts, ends, letters, words, piece, goes_on
    nodes, node = np.unique(first * np.int64(len(names)) + second, return_inverse=True)
    found, weight = np.unique(node * np.int64(len(names)) + third, return_counts=True)
    del first, second
    node, third = found // len(names), names.take(pa.array(found % len(names)))
    a, b = nodes // len(names), nodes % len(names)
    hashes = pd.util.hash_array(names.to_numpy(zero_copy_only=False), categorize=False)
    bucket = mixed(mixed(hashes[a] + np.uint64(crc32(group.encode()))) + hashes[b]) % np.uint64(buckets)
    node_names = pc.binary_join_element_wise(names.take(pa.array(a)), names.take(pa.array(b)), " ")
    table = pa.table({"group": pa.repeat(group, len(found)), "node": node_names.take(pa.array(node)), "next": third, "weight": weight.astype(np.int64)})
    return table, bucket[node]


def phrase_counts(docs: DataFrame, group: str, text: str, least: int) -> DataFrame:
    """(group, size, phrase, count): single words, and phrases of two and three words found ``least`` times.

    Every task adds up the edges of a slice of texts and sends them packed by the
    node they leave, so a frequent node costs a few edges for each slice.  The
    edges that leave a node give its count, and the nodes that begin with a word
    give the count of the word.
    """
    texts = docs.select(F.coalesce(F.col(group).cast("string"), F.lit("und")).alias("group"), F.col(text).alias("text")).where("text is not null")
    buckets = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // TEXT_PER_BUCKET + 1

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text", TEXT_PER_SLICE):
            groups = batch["group"].dictionary_encode()
            of, texts = groups.indices.to_numpy(), batch["text"]
            parts = [edges(texts.filter(pa.array(of == k)).to_pylist(), name, buckets) for k, name in enumerate(groups.dictionary.to_pylist())]
            bucket = np.concatenate([b for _, b in parts])
            order = np.argsort(bucket, kind="stable")
            rows = pa.concat_tables([t for t, _ in parts]).take(pa.array(order))
            del parts
            numbers, starts = np.unique(bucket[order], return_index=True)
            for k, start, end in zip(numbers.tolist(), starts.tolist(), [*starts[1:].tolist(), len(order)]):
                yield pa.RecordBatch.from_pydict({"bucket": pa.array([k], pa.int32()), "packed": [packed(rows.slice(start, end - start).combine_chunks())]})

    def count(sent: pa.Table) -> pa.Table:
        total = lambda rows, keys: rows.group_by(keys, use_threads=False).aggregate([("weight", "sum")]).rename_columns({"weight_sum": "weight"})
        edge = total(pa.concat_tables([unpacked(x) for x in sent["packed"]]), ["group", "node", "next"])
        node = total(edge, ["group", "node"])
        word = total(node.set_column(node.schema.get_field_index("node"), "node", pc.replace_substring_regex(node["node"], r" .*$", "")), ["group", "node"])
        edge = edge.filter(pc.and_(pc.greater_equal(edge["weight"], least), pc.not_equal(edge["next"], "")))
        node = node.filter(pc.and_(pc.greater_equal(node["weight"], least), pc.invert(pc.ends_with(node["node"], " "))))
        sizes = ((1, word, word["node"]), (2, node, node["node"]), (3, edge, pc.binary_join_element_wise(edge["node"], edge["next"], " ")))
        return pa.concat_tables([pa.table({"group": t["group"], "size": pa.array(np.full(len(t), n, np.int32)), "phrase": phrase, "count": t["weight"]}) for n, t, phrase in sizes])

    sent = texts.mapInArrow(send, "bucket int, packed binary")
    return materialize(sent.groupBy("bucket").applyInArrow(count, "group string, size int, phrase string, count long"), "phrase-counts")


def _words(phrase: str, first: int, n: int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, n), " ")


def unbranched_paths(triples: DataFrame) -> DataFrame:
    """(group, phrase, path, path_words) of the edges on longer paths.

    Where one frequent edge enters a node and one leaves it, both belong to one
    path: a set phrase.  A path is named by its smallest edge.
    """
    edge, node = F.struct("group", "phrase"), lambda first: _words("phrase", first, 2)
    ends = triples.select("group", "phrase", F.inline(F.array(
        F.struct(node(1).alias("node"), edge.alias("leaves"), F.lit(None).cast("struct<group:string,phrase:string>").alias("enters")),
        F.struct(node(2).alias("node"), F.lit(None).cast("struct<group:string,phrase:string>").alias("leaves"), edge.alias("enters")),
    )))
    through = ends.groupBy("group", "node").agg(F.count("leaves").alias("n_out"), F.count("enters").alias("n_in"), F.max("leaves").alias("other"), F.max("enters").alias("node_"))
    links = through.where("n_in = 1 and n_out = 1").select(F.col("node_").alias("node"), "other")
    paths = materialize(connected_components(links), "paths")
    sizes = paths.groupBy("component").agg((F.count(F.lit(1)) + 2).alias("path_words"))
    return paths.join(sizes, "component").select("node.group", "node.phrase", F.col("component.phrase").alias("path"), "path_words")


def collocations(docs: DataFrame, group: str = "lang", text: str = "text", least: int = 10, inside_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two and three words of every group whose words most belong together.

    Texts are lower-cased (A-Z), cut into pieces at punctuation and line ends, and
    into words at spaces.  A phrase found ``a`` times, at least ``least``, is cut
    after each of its words into parts found ``l`` and ``r`` times; the smallest
    floor(1000000 * a * a / (l * r)) is its score, in exact arithmetic.  A pair
    inside a frequent triple that has at least ``inside_percent`` of its
    occurrences is left out.

    Returns ``group``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of
    the group), ``score``, ``path`` and ``path_words``: the unbranched path of
    frequent triples that the phrase lies on, and how many words it has.  Texts
    of a null group count as group "und"; null and empty texts have no words,
    and repeated rows count each time.
    """
    counts = phrase_counts(docs, group, text, least)
    # A word can come from several buckets; longer phrases can't.
    words = materialize(counts.where("size = 1").groupBy("group", "phrase").agg(F.sum("count").alias("count")), "word-counts")
    frequent = counts.where("size > 1")
    parts = words.where(F.col("count") >= least).unionByName(frequent.where("size = 2").drop("size"))
    cuts = frequent.select(
        "group", "phrase", "size", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")
    ).select("*", F.expr("substring_index(phrase, ' ', k)").alias("left"), F.expr("substring_index(phrase, ' ', k - size)").alias("right"))
    side = lambda of, name: parts.select("group", F.col("phrase").alias(of), F.col("count").alias(name))
    exact = lambda name: F.col(name).cast("decimal(15,0)")
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * exact("a") * exact("a"), exact("l") * exact("r"))
    scored = (
        cuts.join(side("left", "l"), ["group", "left"]).join(side("right", "r"), ["group", "right"])
        .groupBy("group", "phrase", "size", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
        .select("group", "phrase", "size", "a", "cut.l", "cut.r", "cut.score")
    )
    triples = frequent.where("size = 3")
    inside = triples.select("group", "count", F.explode(F.array(_words("phrase", 1, 2), _words("phrase", 2, 2))).alias("phrase"))
    held = inside.groupBy("group", "phrase").agg(F.max("count").alias("held"))
    kept = scored.join(held, ["group", "phrase"], "left").where(F.coalesce(100 * F.col("held") < inside_percent * F.col("a"), F.lit(True)))

    best = (F.desc("score"), F.desc("a"), F.asc("phrase"))
    some = Window.partitionBy("group", F.pmod(F.hash("phrase"), F.lit(PARTS))).orderBy(*best)
    shortlist = kept.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= top)
    ranked = shortlist.withColumn("rank", F.row_number().over(Window.partitionBy("group").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    totals = words.groupBy("group").agg(F.sum("count").alias("n"))
    out = ranked.join(totals, "group").join(unbranched_paths(triples), ["group", "phrase"], "left")
    return out.select("group", "rank", "phrase", "a", "l", "r", "n", "score", F.coalesce("path", "phrase").alias("path"), F.coalesce("path_words", "size").cast("long").alias("path_words"))
