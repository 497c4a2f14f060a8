"""Find benchmark passages in a corpus through a positional inverted index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdigris.llm.words import lower_ascii, split_words
from verdigris.storage import materialize

#: Everything that isn't a digit, an ASCII letter or a character beyond ASCII.
BETWEEN_TERMS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 13
#: Terms looked up in one pass over the corpus; more terms take more passes.
TERMS_PER_PASS = 50_000
#: Windows are broadcast in blocks of so many bytes, with one pass over the index for each.
BYTES_PER_BLOCK = 32 << 20


def term_list(text: str):
    return split_words(lower_ascii(F.col(text)), BETWEEN_TERMS)


def benchmark_windows(benchmark: DataFrame, item: str, text: str) -> DataFrame:
    """Distinct (item, window): every run of 13 terms of an item, or all terms of a shorter one."""
    terms = benchmark.select(F.col(item).cast("string").alias("item"), term_list(text).alias("terms")).where(F.size("terms") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("terms") - WINDOW + 1, F.lit(1)))
    return terms.select("item", F.explode(F.transform(starts, lambda at: F.slice("terms", at, WINDOW))).alias("window")).distinct()


def _blocks(windows: DataFrame) -> int:
    """How many blocks hold ``windows`` with their lookups, at 600 bytes for a window besides its terms."""
    size = F.octet_length(F.array_join("window", "")) + 600
    return (windows.agg(F.sum(size)).first()[0] or 0) // BYTES_PER_BLOCK + 1


def _passes(terms: list[str]) -> list[str]:
    """SQL lists of terms; a term holds no quote or backslash, because those separate terms."""
    blocks = [terms[i : i + TERMS_PER_PASS] for i in range(0, len(terms), TERMS_PER_PASS)] or [[""]]
    return [",".join(f"'{t}'" for t in block) for block in blocks]


def find_passages(docs: DataFrame, benchmark: DataFrame, doc: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text", near: int = 11) -> tuple[DataFrame, DataFrame]:
    """Look for every benchmark window in every document.

    Returns the documents (``row``, ``doc``, ``n_words``) and the matches
    (``row``, ``item``, ``start``, ``length``, ``exact``).  The terms of all
    windows are counted over the whole corpus, and each window is looked up by
    its rarest terms there: a 13-term one by one term more than may be missing, so
    that at least one is left in every near copy.  The index holds one posting for
    every place of such a term: document row, position, and the terms at the
    offsets that a window around it can reach.  Joined on the term, the lists of
    the other terms are intersected at their adjusted offsets: all terms in place
    is an exact match; at least ``near`` terms of a 13-term window within its
    reach, each as often as they stand there, is a proximity match.  Proximity
    matches of one window that start within its reach of each other or of an exact
    match are the same passage and count once.

    A benchmark is a query set: its vocabulary goes to the driver and into the
    scans as lists of at most 50,000 terms, one pass for each.  Its windows are
    broadcast to the postings in blocks of 32 MB, so postings stay where they are.  Null and empty
    texts have no terms and match nothing; repeated rows are separate rows.
    """
    windows = materialize(benchmark_windows(benchmark, item, item_text), "benchmark-windows")
    vocabulary = [r[0] for r in windows.select(F.explode("window").alias("term")).distinct().orderBy("term").collect()]
    read = docs.select(term_list(text).alias("terms"))
    counts = [read.select(F.explode(F.expr(f"filter(terms, t -> t IN ({some}))")).alias("term")).groupBy("term").count() for some in _passes(vocabulary)]
    frequency = materialize(_union(counts), "term-counts")

    places = windows.select("item", "window", F.posexplode("window").alias("offset", "term")).join(frequency, "term", "left")
    known = places.where("count is not null").groupBy("item", "window").agg(F.array_sort(F.collect_list(F.struct("count", "term", "offset"))).alias("known"))
    once = F.filter("known", lambda x, i: (i == 0) | (x["term"] != F.get("known", i - 1)["term"]))
    whole = F.size("window") == WINDOW
    sought = materialize(
        known.where(F.size("known") >= F.when(whole, min(near, WINDOW)).otherwise(F.size("window")))
        .select("item", "window", F.slice(once, 1, F.when(whole, max(WINDOW - near, 0) + 1).otherwise(1)).alias("by"),
                (F.size("window") - F.size(F.array_distinct("window"))).alias("repeats"), F.monotonically_increasing_id().alias("id")),
        "sought-windows",
    )
    lookups = sought.select("id", F.posexplode("by").alias("rank", "by")).select("id", "rank", "by.term", "by.offset")
    wanted = [r[0] for r in lookups.select("term").distinct().orderBy("term").collect()]

    # Row numbers come from the partition, so they are fixed by writing them.
    numbered = docs.select(F.col(doc).alias("doc"), term_list(text).alias("terms"))
    found = " || ".join(f"filter(sequence(1, size(terms)), i -> terms[i - 1] IN ({some}))" for some in _passes(wanted))
    reach = WINDOW - 1
    posting = lambda at: F.struct(
        F.element_at("terms", at).alias("term"), at.alias("position"),
        F.slice("terms", F.greatest(at - reach, F.lit(1)), F.least(at, F.lit(WINDOW)) + reach).alias("around"),
    )
    index = materialize(
        numbered.withColumn("n_words", F.size("terms").cast("long"))
        .withColumn("places", F.when(F.col("n_words") > 0, F.expr(found)))
        .select(F.monotonically_increasing_id().alias("row"), "doc", "n_words", F.transform("places", posting).alias("postings")),
        "term-index",
    )
    postings = index.select("row", F.explode("postings").alias("posting")).select("row", "posting.*")
    own = F.least("position", F.lit(WINDOW)) - F.col("offset")
    fits = (own >= 1) & (F.slice("around", F.greatest(own, F.lit(1)), F.size("window")) == F.col("window"))
    times = lambda terms, term: F.size(terms) - F.size(F.array_remove(terms, term))
    shared = F.size(F.array_intersect("around", "window"))
    with_repeats = F.aggregate(F.array_distinct("window"), F.lit(0), lambda n, t: n + F.least(times(F.col("window"), t), times(F.col("around"), t)))
    close = whole & (shared + F.col("repeats") >= near) & F.when(F.col("repeats") == 0, True).otherwise(with_repeats >= near)
    blocks = _blocks(sought)
    block = lambda df, k: F.broadcast(df.where(F.col("id") % blocks == k))
    met = _union([postings.join(block(lookups, k), "term").join(block(sought.drop("by"), k), "id") for k in range(blocks)])
    hits = (
        met.withColumn("exact", fits)
        .where(F.when(F.col("exact"), F.col("rank") == 0).otherwise(close))
        .select("row", "item", "id", (F.col("position") - F.col("offset")).alias("start"), F.size("window").alias("length"), "exact")
    )
    of = Window.partitionBy("row", "id").orderBy("start")
    matches = (
        hits.withColumns({"copied": F.max("exact").over(of.rangeBetween(-reach, reach)), "before": F.lag("start").over(of)})
        .where(F.col("exact") | ~F.col("copied") & (F.col("before").isNull() | (F.col("start") - F.col("before") > reach)))
        .select("row", "item", "start", "length", "exact")
    )
    return index.select("row", "doc", "n_words"), matches


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def contamination(docs: DataFrame, benchmark: DataFrame, **columns) -> DataFrame:
    """For each document row: ``doc``, ``n_words``, ``n_hit`` words inside exact matches, their ``items`` (sorted), and ``n_near``.

    A word counts once however many matches cover it.  Every matched word is a
    row before it is counted, so a passage shared by many documents spreads with them.
    """
    rows, matches = find_passages(docs, benchmark, **columns)
    matches = materialize(matches, "passages")
    exact = matches.where("exact")
    words = (
        exact.groupBy("row", "start", "length").agg(F.count(F.lit(1)))
        .select("row", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("at"))
        .groupBy("row", "at").agg(F.count(F.lit(1))).groupBy("row").agg(F.count(F.lit(1)).alias("n_hit"))
    )
    items = matches.groupBy("row").agg(
        F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("item")))).alias("items"),
        F.count(F.when(~F.col("exact"), 1)).alias("n_near"),
    )
    none = F.array().cast("array<string>")
    return (
        rows.join(words, "row", "left").join(items, "row", "left")
        .select("doc", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), F.coalesce("items", none).alias("items"),
                F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"))
    )


def contaminated(least_percent: int = 5):
    """True where benchmark passages make up at least ``least_percent`` of the words."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= least_percent * F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` without those that ``contaminated`` flags; repeats of a flagged row go too."""
    marked = docs.withColumn("_row", F.xxhash64(*docs.columns))
    rows = marked.select(F.struct(F.col(key).alias("key"), "_row").alias("id"), text)
    flagged = contamination(rows, benchmark, doc="id", text=text).where(contaminated())
    # Written first, so that its size is known and texts are only moved if it is too large to broadcast.
    flagged = materialize(flagged.select(F.col("doc.key").alias("_key"), F.col("doc._row").alias("_flagged")), "contaminated")
    return marked.join(flagged, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_row") == F.col("_flagged")), "left_anti").drop("_row")
