"""Phrase scores against counts in plain Python, over made-up texts."""

import collections
import random
import re

from verdigris.llm import collocations

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def best_phrases(rows, least, top):
    counts, total = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(UPPER)):
            words = [w for w in re.split("[ \t]+", piece) if w]
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        held = collections.Counter()
        for p, a in frequent.items():
            for inner in (p[:2], p[1:]) if len(p) == 3 else ():
                held[inner] = max(held[inner], a)
        found = []
        for p, a in frequent.items():
            if 100 * held[p] < 50 * a:
                score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(out)


def test_best_phrases(spark, monkeypatch):
    # Small slices, so that words and pairs meet from several buckets.
    monkeypatch.setattr(collocations, "TEXT_PER_SLICE", 2000)
    monkeypatch.setattr(collocations, "TEXT_PER_BUCKET", 2000)
    rng = random.Random(3)
    words = ["New", "york", "city", "über", "a", "a", "x-1", "of", "sea", "naïve"]
    rows = [(rng.choice(["en", "de", None]), "".join(rng.choice(words) + rng.choice([" ", " ", "\t ", ". ", "\n", "\x0b"]) for _ in range(80))) for _ in range(60)]
    rows += [("en", "new york city hall stands here"), ("en", None), ("en", ""), (None, " ,.\n"), ("fr", "seul")] * 11 + [("de", "a " * 3000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, count int").repartition(3)
    for top in (2000, 7):
        got = collocations.collocations(docs, top=top).collect()
        assert sorted(tuple(r)[:8] for r in got) == best_phrases(rows, 10, top)
    assert collocations.collocations(docs.limit(0)).collect() == []


def test_unbranched_path_is_a_set_phrase(spark):
    docs = spark.createDataFrame([("en", "all that glitters is not gold")] * 12 + [("en", "is not it")] * 12, "lang string, text string")
    got = {r["phrase"]: (r["path"], r["path_words"]) for r in collocations.collocations(docs).collect()}
    # "is not" goes on in two ways, so the path ends there.
    assert got["that glitters is"] == got["glitters is not"] == ("all that glitters", 5) and got["is not gold"] == ("is not gold", 3)
