"""Find personal data: certain patterns, and doubtful spans judged by labelers that vote."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdigris.llm.words import bounded
from verdigris.storage import materialize

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Forms that may be personal data or something else.
DOUBTFUL = {
    "email": re.compile(r"(?<![\w.+-])[\w.+-]{1,64}\x20?[(\[]at[)\]]\x20?[\w-]{1,63}(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[\w-]{1,63}){1,5}", re.I),
    "ip": re.compile(r"(?<![\w:])(?:[0-9a-f]{1,4}:){7}[0-9a-f]{1,4}(?![\w:])", re.I),
    "card": re.compile(r"(?<![\w.-])[0-9]{4}[\x20-][0-9]{6}[\x20-][0-9]{5}(?![\w-])"),
    "phone": re.compile(r"(?<![\w.+-])(?:00[1-9][0-9]{7,12}|\([0-9]{3}\)\x20?[0-9]{3}[\x20.-][0-9]{4}|[0-9]{3}[.-][0-9]{3}[.-][0-9]{4})(?![\w-])"),
}
#: Words that stand before such data in English, German, French and Spanish text.
CUES = {
    "email": ("mail", "contact", "kontakt", "write", "correo", "courriel"),
    "ip": ("ip", "host", "server", "address", "adresse", "login"),
    "card": ("card", "karte", "carte", "tarjeta", "visa", "amex", "payment"),
    "phone": ("phone", "tel", "call", "mobile", "fax", "anruf", "appel", "llame"),
}
#: Words before numbers that identify things, not people.
COUNTER_CUES = ("isbn", "version", "order", "invoice", "serial", "part", "model", "page", "no.", "nr.")
#: Common endings of mail hosts, first digits of card issuers, and country codes.
TOP_DOMAINS = frozenset("com org net edu gov info io de fr es uk eu ch at us ca au jp in br example test".split())
ISSUERS = ("4", "5", "34", "37", "6011", "65", "35", "2")
COUNTRY_CODES = tuple("1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 54 55 56 57 60 61 62 63 64 65 66 81 82 84 86 90 91".split())
FEATURES = 4096
SPAN = "struct<kind:string,start:int,end:int,base:boolean>"
FOUND = "_found array<struct<kind:int,start:int,end:int,base:boolean,votes:int,features:array<int>>>"

FOUND_ARROW = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_()), ("votes", pa.int32()), ("features", pa.list_(pa.int32()))]))


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def certain_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """(kind, start, end) of the matches of the four patterns that pass their checks, by kind, then start."""
    last = 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            last = m.end()
            yield 0, start, last
    for m in IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in m[0].split("."))):
            yield 1, *m.span()
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(d := _digits(m[0])) <= 19 and _luhn(d):
            yield 2, *m.span()
    for m in PHONE.finditer(text):
        if 8 <= len(_digits(m[0])) <= 15:
            yield 3, *m.span()


def _votes(kind: int, span: str, before: str, strict: bool) -> int:
    """The votes of three labelers as one base-3 number; each says no (0), nothing (1) or yes (2).

    The pattern labeler trusts strict forms, the gazetteer knows endings,
    issuers and country codes, and the context labeler reads the text before the span.
    """
    digits = _digits(span)
    pattern = 2 if strict else 1
    if kind == 0:
        gazetteer = 2 if re.split(r"[^a-z]+", span.lower())[-1] in TOP_DOMAINS else 0
    elif kind == 1:
        gazetteer = 0 if digits in ("0000", "127001", "255255255255") else 1
    elif kind == 2:
        gazetteer = 2 if digits.startswith(ISSUERS) and _luhn(digits) else 0
    else:
        gazetteer = 2 if digits.removeprefix("00").startswith(COUNTRY_CODES) or len(digits) == 10 else 0
    context = 0 if any(c in before for c in COUNTER_CUES) else 2 if any(c in before for c in CUES[KINDS[kind]]) else 1
    return pattern * 9 + gazetteer * 3 + context


def _features(kind: int, span: str, before: str, after: str) -> list[int]:
    """Numbers of what the span classifier sees: the span's shape and length, and its neighbours."""
    shape = re.sub(r"(.)\1+", r"\1", re.sub(r"[^\W\d_]", "a", re.sub(r"[0-9]", "9", span)))[:24]
    word = (before.split() or [""])[-1]
    seen = ("shape", shape), ("size", len(span) // 4), ("before", word), ("next", after[:1])
    return sorted({crc32(repr((kind, x)).encode()) % FEATURES for x in seen})


def find_spans(text: str | None) -> list[dict]:
    """All certain spans of a text, and the doubtful ones that don't overlap them, with votes and features."""
    if not text:
        return []
    spans = [(k, a, b, True) for k, a, b in certain_spans(text)]
    taken = bytearray(len(text))
    for _, a, b, _ in spans:
        taken[a:b] = b"\1" * (b - a)
    for k, kind in enumerate(KINDS):
        for m in DOUBTFUL[kind].finditer(text):
            a, b = m.span()
            if taken.find(1, a, b) < 0:
                taken[a:b] = b"\1" * (b - a)
                spans.append((k, a, b, False))
    out = []
    for k, a, b, base in sorted(spans):
        before, after = text[max(0, a - 40) : a].lower(), text[b : b + 2]
        out.append({"kind": k, "start": a, "end": b, "base": base, "votes": _votes(k, text[a:b], before, base), "features": _features(k, text[a:b], before, after)})
    return out


def estimate_truth(counts: dict[tuple[int, int], int], rounds: int = 50) -> dict[tuple[int, int], float]:
    """The probability that a span is personal data, for each (kind, votes), by expectation-maximisation.

    Labelers err independently given the truth.  Starting from the mean vote,
    each round estimates every labeler's reliability and each kind's share of
    true spans from the probabilities, then the probabilities from those.
    """
    cases = sorted(counts)
    n = np.array([counts[c] for c in cases], float)
    votes = np.array([[v // 9, v // 3 % 3, v % 3] for _, v in cases], int).reshape(-1, 3)
    kind = np.array([k for k, _ in cases], int)
    truth = np.clip(votes.mean(1) / 2, 0.05, 0.95)
    for _ in range(rounds):
        odds = np.zeros(len(cases))
        for k in set(kind.tolist()):
            at = kind == k
            odds[at] = np.log(((n * truth)[at].sum() + 1) / ((n * (1 - truth))[at].sum() + 1))
        for labeler in votes.T:
            # One imagined right vote and a tenth of a wrong one keep "yes" meaning yes.
            right = np.bincount(labeler, n * truth, 3) + [0.1, 1, 1]
            wrong = np.bincount(labeler, n * (1 - truth), 3) + [1, 1, 0.1]
            odds += np.log(right / right.sum() / (wrong / wrong.sum()))[labeler]
        truth = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return dict(zip(cases, truth.tolist()))


def find_personal_data(df: DataFrame, text: str = "text", least: float = 0.9) -> DataFrame:
    """Add ``spans``, the personal data in ``text``, and drop ``text``.

    A span has a kind, a start and an end in code points (end exclusive) and
    ``base``: whether one of the four certain patterns found it; those always
    stay.  Doubtful forms are added if the span classifier gives them a
    probability of at least ``least``.  It is a naive Bayes model over all
    spans of the corpus, weighted by the probabilities that the labelers' votes
    give.  Spans are sorted by kind as in ``KINDS``, then start.  Null and empty
    texts have none.  A column ``spans`` is replaced.

    The driver gets vote counts (at most 108) and feature sums (at most 4,096).
    """
    rest = df.drop("spans")
    kept = [c for c in rest.columns if c != text]

    def annotate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, text):
            found = pa.array([find_spans(t) for t in batch[text].to_pylist()], FOUND_ARROW)
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in kept], found], [*kept, "_found"])

    rows = materialize(rest.mapInArrow(annotate, T.StructType([*rest.select(*kept).schema, *T.StructType.fromDDL(FOUND)])), "spans")
    spans = rows.select(F.explode("_found").alias("s")).select("s.*")
    truth = estimate_truth({(r["kind"], r["votes"]): r["count"] for r in spans.groupBy("kind", "votes").count().collect()})
    weights = np.zeros(FEATURES)
    prior = 0.0
    if truth:
        cases = F.create_map(*[F.lit(x) for (k, v), p in truth.items() for x in (k * 27 + v, p)])
        judged = spans.withColumn("p", cases[F.col("kind") * 27 + F.col("votes")])
        yes, no = judged.agg(F.sum("p"), F.sum(1 - F.col("p"))).first()
        prior = float(np.log((yes + 1) / (no + 1)))
        for r in judged.select("p", F.explode("features").alias("f")).groupBy("f").agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no")).collect():
            weights[r["f"]] = np.log((r["yes"] + 0.5) / (yes + 1) / ((r["no"] + 0.5) / (no + 1)))
    return _with_classifier(rows, kept, weights, float(np.log(least / (1 - least))) - prior)


def _with_classifier(rows: DataFrame, kept: list[str], weights: np.ndarray, threshold: float) -> DataFrame:
    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))
        for batch in batches:
            spans = [[{"kind": KINDS[s["kind"]], "start": s["start"], "end": s["end"], "base": s["base"]}
                      for s in found if s["base"] or weights[s["features"]].sum() >= threshold] for found in batch["_found"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in kept], pa.array(spans, span)], [*kept, "spans"])

    return rows.mapInArrow(choose, T.StructType([*rows.select(*kept).schema, *T.StructType.fromDDL(f"spans array<{SPAN}>")]))
