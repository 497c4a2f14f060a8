"""Text operators against plain Python, over small made-up rows with nulls, repeats and odd texts."""

import collections
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from verdigris.llm import decontamination, extraction, languages, passages, personal_data, quality, queries, simhash, substrings

SPACES = re.compile(r"[\x20\x09-\x0D]+")


def split(text):
    return [w for w in SPACES.split(text or "") if w]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["alpha", "beta", "gämma", "delta x", "of", "the", "zug", "über", "e", "12"]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared, long = prose(60), prose(3000)
    rows = [prose(rng.randrange(1, 120)) for _ in range(30)]
    rows += [f"{prose(9)} {shared} {prose(7)}" for _ in range(4)] + [long, long, f"{long} end", "\t".join(split(shared)), shared + shared]
    return [None, "", " \n\t ", "x", "a\n\na\nb\nb\n", "word " * 400, *rows]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Two columns have names that the operators use themselves."""
    rows = [(i if i != 7 else None, t, "kept", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[9]], "doc_id long, text string, source string, n_words long").repartition(3)


def test_repeated_passages(docs, texts):
    all_texts = [*texts, texts[9]]
    seen = collections.Counter(tuple(w[i : i + 35]) for w in map(split, all_texts) for i in range(len(w) - 34))

    def left(text):
        words = split(text)
        gone = {k for i in range(len(words) - 34) if seen[tuple(words[i : i + 35])] > 1 for k in range(i, i + 35)}
        return len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)

    got = passages.remove_repeated_passages(docs).collect()
    assert sorted((r.n_words, r.n_removed, r.text) for r in got) == sorted(map(left, all_texts))
    assert all(sum(s.end - s.start for s in r.removed) == r.n_removed and r.source == "kept" for r in got)


def without_earlier(rows):
    """(n_bytes, n_removed, n_spans, kept) of every (id, bytes), by comparing all 50-byte strings."""
    first = {}
    for i, raw in sorted(rows):
        for k in range(len(raw) - 49):
            first.setdefault(raw[k : k + 50], i)

    def left(i, raw):
        gone = {b for k in range(len(raw) - 49) if first[raw[k : k + 50]] < i for b in range(k, k + 50)}
        spans = sum(b - 1 not in gone for b in gone)
        return len(raw), len(gone), spans, bytes(c for b, c in enumerate(raw) if b not in gone)

    return sorted(left(*r) for r in rows)


def cut(docs):
    return sorted((r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in substrings.remove_earlier_substrings(docs).collect())


def test_earlier_substrings(docs, texts):
    last = 1 << 62
    rows = [(i if i != 7 else last, (t or "").encode()) for i, t in enumerate(texts)]
    assert cut(docs) == without_earlier([*rows, rows[9]])


def test_a_phrase_in_many_surroundings_is_spread(spark, monkeypatch):
    """Made-up texts around one phrase; each surrounding stands in two of them."""
    monkeypatch.setattr(substrings, "COMMON_FROM", 1)
    monkeypatch.setattr(substrings, "SHARD_BYTES", 20_000)
    rng = random.Random(3)
    letters = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(n))
    around = [f"{letters(25)} all of this is one common phrase {letters(25)}" for _ in range(600)]
    texts = [f"{letters(9)}{x}{letters(9)}" for x in around * 2] + ["-" * 300] * 2 + ["-" * 400]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    chunks = substrings.with_copies(substrings.in_chunks(docs.withColumn("_id", F.col("doc_id")), "text"), "text")
    common = substrings.common_marks(chunks, "text", sum(map(len, texts)))
    assert 0 < len(common) < 30
    found = substrings.Regions(texts[:600])
    keys = found.pieces(np.flatnonzero(np.isin(found.marks, common)), common)[3]
    assert collections.Counter(keys.tolist()).most_common(1)[0][1] < 0.2 * len(texts) < len(keys)
    assert cut(docs) == without_earlier([(i, t.encode()) for i, t in enumerate(texts)])


def test_shared_strings_with_nul_bytes(spark):
    """Made-up texts with NUL padding share 60 bytes and nothing else."""
    shared = "0123456789" + "\0" * 40 + "abcdefghij"
    rows = spark.createDataFrame([(1, f"first {shared} one"), (2, f"Second:{shared}, two")], "doc_id long, text string")
    got = {r.doc_id: bytes(r.kept) for r in substrings.remove_earlier_substrings(rows).collect()}
    assert got == {1: f"first {shared} one".encode(), 2: b"Second:, two"}


def test_text_measures_and_verdict(spark, docs, texts):
    def measures(text):
        words = split(text)
        grams = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if grams[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if split(x)]
        return len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)

    measured = quality.text_measures(docs)
    assert sorted((r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) for r in measured.collect()) == sorted(map(measures, [*texts, texts[9]]))
    none = spark.createDataFrame([], "doc_id long, quality int")
    judged = quality.judge(measured, quality.rule_cutoffs(measured, none)).collect()
    assert len(judged) == len(texts) + 1 and all(r.kept == (not r.base_failed) for r in judged)
    assert quality.keep_good_documents(docs, none).columns == docs.columns


def test_permitted_failures_is_the_exact_binomial_bound(spark):
    from math import comb

    def bound(n, rate, risk):
        total, k = 0.0, -1
        while (total := total + comb(n, k + 1) * rate ** (k + 1) * (1 - rate) ** (n - k - 1)) <= risk:
            k += 1
        return k

    sizes = [0, 10, 500, 1500, 4000]
    got = spark.createDataFrame([(n,) for n in sizes], "n long").select("n", quality.permitted_failures(F.col("n"), 0.01, 0.01).alias("k")).collect()
    assert {r.n: r.k for r in got} == {n: bound(n, 0.01, 0.01) for n in sizes}


def test_few_labels_still_give_a_cutoff(spark):
    """Of 1,200 words: good documents with up to 5 symbols, and bad ones with 600 that no other rule tells apart."""
    bad = F.col("doc_id") % 10 == 0
    rows = spark.range(300).select(
        F.col("id").alias("doc_id"), F.lit(1200).alias("n_words"), F.lit(6000).alias("word_chars"), F.lit(9).alias("n_lines"), F.lit(0).alias("n_dup_lines"),
        F.lit(0).alias("n_repeat_words")).withColumn("n_symbols", F.when(bad, 600).otherwise(F.col("doc_id") % 6))
    labels = rows.select("doc_id", F.when(bad, 0).otherwise(1).alias("quality"))
    judged = quality.judge(rows, quality.rule_cutoffs(rows, labels)).where(~F.col("kept"))
    assert sorted(r.doc_id for r in judged.collect()) == list(range(0, 300, 10))
    few = labels.where("doc_id < 220")
    assert quality.rule_cutoffs(rows, few).count() == 0


def test_near_duplicates(spark, docs, texts):
    got = simhash.near_duplicates(docs, "doc_id").collect()
    prints = {r.key: r.fingerprint for r in got}
    group = {p: {p} for p in prints.values()}
    for a in prints.values():
        for b in prints.values():
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 2 and group[a] is not group[b]:
                group[a] |= group[b]
                for p in group[b]:
                    group[p] = group[a]
    least = {p: min((k for k, q in prints.items() if k is not None and q in g), default=None) for p, g in group.items()}
    assert len(got) == len(texts) + 1 and all(r.component == least[r.fingerprint] for r in got)
    assert prints[0] == prints[1] == prints[2] == 0
    kept = simhash.drop_near_duplicates(docs)
    assert kept.count() == len(set(least.values())) and kept.columns == docs.columns
    named = docs.withColumnsRenamed({"source": "key", "n_words": "row"})
    assert simhash.drop_near_duplicates(named).count() == kept.count()


def test_fingerprints_bit_by_bit(spark, docs, texts):
    def bits(text):
        words = split((text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), seed=42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    got = docs.select(simhash.fingerprints(F.col("text")).alias("f")).collect()
    assert sorted(r.f & (2**64 - 1) for r in got) == sorted(map(bits, [*texts, texts[9]]))


def test_near_fingerprints_of_large_groups(spark):
    """A chain of fingerprints, each two bits from the next, is one group; a far one stays out."""
    chain = [0]
    for k in range(0, 40, 2):
        chain.append(chain[-1] ^ (3 << k))
    rows = spark.createDataFrame([(x,) for x in [*chain, 0x7F << 50]], "fingerprint long")
    got = simhash.link_fingerprints(rows).collect()
    assert {r.fingerprint for r in got} == set(chain) and len({r.root for r in got}) == 1


def test_benchmark_passages(spark, docs, texts):
    items = [(1, texts[-1][:300]), (2, "Zug ÜBER"), (3, None), (4, "never seen words"), (5, " ".join(split(texts[9])[:20]))]
    bench = spark.createDataFrame(items, "item_id int, text string")
    terms = lambda t: [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if w]

    def hits(text):
        words, hit, found = terms(text), set(), set()
        for item, phrase in items:
            wanted = terms(phrase)
            for k in range(max(1, len(wanted) - 12)) if wanted else ():
                window = wanted[k : k + 13]
                for i in range(len(words) - len(window) + 1):
                    if words[i : i + len(window)] == window:
                        hit |= set(range(i, i + len(window)))
                        found.add(str(item))
        return len(words), len(hit), sorted(found)

    got = decontamination.contamination(docs, bench).collect()
    assert sorted((r.n_words, r.n_hit, r["items"]) for r in got) == sorted(map(hits, [*texts, texts[9]]))
    flagged = sum(h > 0 and 20 * h >= n for n, h, _ in map(hits, [*texts, texts[9]]))
    assert decontamination.drop_contaminated(docs, bench).count() == len(texts) + 1 - flagged
    assert decontamination.contamination(docs, bench.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


@pytest.mark.parametrize("block", [32 << 20, 1000])
def test_near_copies_of_benchmark_passages(spark, monkeypatch, block):
    """A near copy lacks the rarest term, or one that no document has, or repeats terms; each counts once.

    The windows are broadcast in one block or in several.
    """
    monkeypatch.setattr(decontamination, "BYTES_PER_BLOCK", block)
    a, b, c = [f"a{k:02}" for k in range(13)], [f"b{k:02}" for k in range(13)], "c c c c d e f g h i j k l".split()
    bench = spark.createDataFrame([(1, " ".join(a)), (2, " ".join(b)), (3, " ".join(c))], "item_id int, text string")
    texts = [["x", *a[1:]], a, [*b[:5], "x", *b[6:]], [*c[:12], "x"], c[3:], [*a[:10], "x", "x", "x"]]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc: (r.n_hit, r.n_near) for r in decontamination.contamination(docs, bench).collect()}
    assert got == {0: (0, 1), 1: (13, 0), 2: (0, 1), 3: (0, 1), 4: (0, 0), 5: (0, 0)}


def test_personal_data(spark):
    # Made-up addresses and numbers.
    text = "é write a.b@x.org, 10.0.0.256 or 10.0.0.25; card 4111 1111 1111 1111 +49 (30) 123-4567. a@b c@d.e@f.gg"
    rows = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "plain words")], "doc_id long, text string")
    got = {r.doc_id: [(s.kind, text[s.start : s.end]) for s in r.spans if s.base] for r in personal_data.find_personal_data(rows).collect()}
    assert got == {1: [("email", "a.b@x.org"), ("email", "c@d.e"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 123-4567")], 2: [], 3: [], 4: []}


def test_labelers_that_agree_win():
    truth = personal_data.estimate_truth({(0, 26): 90, (0, 13): 10, (0, 0): 50})
    assert truth[0, 26] > 0.95 and truth[0, 0] < 0.05 and personal_data.estimate_truth({}) == {}


def test_languages_by_span(spark):
    english, german, greek = "the cat sat with this thing ", "der Hund und die Katze sind nicht ", "και το σπίτι είναι μεγάλο "
    known = spark.createDataFrame([(english * 9, "en"), (german * 9, "de"), (greek * 9, "el"), (None, "en"), ("x", None)], "text string, lang string")
    model = languages.learn_languages(known)
    rows = spark.createDataFrame([(1, english * 3 + german * 6), (2, greek), (3, None), (4, "12 !?")], "id int, text string")
    got = {r.id: r for r in languages.label_languages(rows, model).collect()}
    assert [s.lang for s in got[1].spans] == ["en", "de"] and got[1].lang_pred == "de" and got[1].spans[0].end == 18
    assert (got[2].lang_pred, got[2].score) == ("el", 1.0)
    assert (got[3].lang_pred, got[4].lang_pred, got[3].score) == ("und", "und", 0.0)
    empty = languages.learn_languages(known.limit(0))
    assert {r.lang_pred for r in languages.label_languages(rows, empty).collect()} == {"und"}


def test_languages_of_held_out_documents(spark, mid_dir):
    got = queries.label_languages(spark, mid_dir).where("held_out").select("doc_id", "lang_pred")
    known = spark.read.parquet(f"{mid_dir}/documents.parquet").where("lang is not null and text rlike '[a-zA-Z]'").select("doc_id", "lang")
    n, right = got.join(known, "doc_id").agg(F.count("*"), F.count_if(F.col("lang") == F.col("lang_pred"))).first()
    assert n > 100 and right >= 0.98 * n


def test_page_text(spark):
    page = ("<html><body><nav><p>Menu</p></nav><div class='main-7'><h1>Title</h1><p>One &amp; <b>two</b>\n three.<br>Four"
            "<p>Five</div><div class=comments><p>A long reader comment that isn't part of it at all, however long</div>"
            "<script>var x = '<p>no</p>';</script><footer>&copy;</footer></body></html>")
    rows = spark.createDataFrame([(1, "http://a.example/1", page), (2, None, page), (3, "http://a.example/2", None), (4, "http://b.example", "plain &lt;text"), (5, "x", "")], "id int, url string, html string")
    got = {r.id: r.text for r in extraction.extract_main_text(rows).collect()}
    assert got == {1: "Title\nOne & two three. Four\nFive", 2: "Title\nOne & two three. Four\nFive", 3: "", 4: "plain <text", 5: ""}


def page_text(page):
    return extraction.main_text(page, None).split("\n")


@pytest.mark.parametrize("outer", ["article", "main", "div"])
def test_a_title_beside_the_body_belongs_to_the_article(outer):
    long = "word " * 600
    page = f"<body><{outer}><h1>Title</h1><div class=entry-content><p>{long}</div><section><p>Short end</section></{outer}><table><td><a href=x>Other page</a></table>"
    assert page_text(page) == ["Title", long.strip(), "Short end"]
    votes = extraction.container_scores(extraction.blocks(page))
    assert extraction._best(votes) == f"body/{outer}"


@pytest.mark.parametrize("attributes", ["class='overflow-hidden'", "style='overflow:hidden'", "class='content no-sidebar'", "class=with-comments", "title='hidden menu'"])
@pytest.mark.parametrize("tag", ["div", "body"])
def test_wrappers_that_only_mention_side_parts_are_kept(tag, attributes):
    assert page_text(f"<{tag} {attributes}><p>Text of the page</p><div class='site-footer'>Imprint</div><div hidden>Unseen</div><div class='hidden'>Unseen</div></{tag}>") == ["Text of the page"]


def test_nothing_around_the_article_is_dropped():
    for inner in ("article", "main"):
        assert page_text(f"<form><div class='sidebar'><{inner}><p>Text of the page</{inner}><p>More</div></form>")[0] == "Text of the page"
    comments = "<div class=comments><article><p>First!</article><article><p>Second</article></div>"
    assert page_text(f"<div><p>Text of the page</div>{comments}") == ["Text of the page"]


@pytest.mark.parametrize("page,text", [
    ("<html><head><title>t</title><body><article><p>Hello world</p></article>", ["Hello world"]),
    ("<title>t</title><meta charset=utf-8><p>Hello world", ["Hello world"]),
    ("<p title='it's'>Hello, it's fine</p><p>More</p>", ["Hello, it's fine", "More"]),
    ("<p title='a > b'>Hello</p>", ["Hello"]),
    ("<p>Hello <button>Like</p><p>rest of page</p><button><div>Share</div></button>", ["Hello", "rest of page"]),
    ("<p>Hello <button><b>Like</b></button> you<select><option>1</select></p><p>rest</p>", ["Hello you", "rest"]),
])
def test_sloppy_markup(page, text):
    assert page_text(page) == text


def test_sections_of_an_article():
    kept = ["class='side-effects'", "id='search'", "class='notice-period'", "id='related-work'"]
    beside = ["class='related-posts'", "id='comments'", "class='comment-list'", "class='ad'", "class='share-buttons'", "class='ad-slot top'", "role='search'"]
    for tag in ("div", "section"):
        parts = "".join(f"<{tag} {a}><p>{a[7:-1]}</p></{tag}>" for a in kept + beside)
        assert len(page_text(f"<article><h1>Title</h1>{parts}</article>")) == 1 + len(kept)


def test_spans_of_a_text_full_of_them(spark):
    # Made-up addresses and numbers; two megabytes take seconds, and spans don't overlap doubtful ones.
    text = "a1@b.cd 555-123-4567 me [at] host.org +49 170 1234567 " * 40_000
    spans = personal_data.find_spans(text)
    assert len(spans) == 160_000
    ordered = sorted((x["start"], x["end"]) for x in spans)
    assert all(b <= c for (_, b), (c, _) in zip(ordered, ordered[1:]))
    named = spark.createDataFrame([("x", 1)], "text string, found int")
    assert personal_data.find_personal_data(named).columns == ["found", "spans"]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert passages.remove_repeated_passages(none).count() == 0
    assert substrings.remove_earlier_substrings(none).count() == 0
    assert simhash.drop_near_duplicates(none).count() == 0
    assert personal_data.find_personal_data(none).count() == 0
