"""Label the languages inside a text, learned from labelled documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdigris.llm.words import bounded

#: First code point of each run of letters of one script; scripts are numbered in order.
SCRIPT_STARTS = {
    "latin": 0x0000, "greek": 0x0370, "cyrillic": 0x0400, "armenian": 0x0530, "hebrew": 0x0590, "arabic": 0x0600,
    "indic": 0x0900, "thai": 0x0E00, "tibetan": 0x0F00, "georgian": 0x10A0, "hangul jamo": 0x1100, "ethiopic": 0x1200,
    "other": 0x13A0, "latin extended": 0x1E00, "greek extended": 0x1F00, "symbols": 0x2000, "kana": 0x3040, "han": 0x3400,
    "other bmp": 0xA000, "hangul": 0xAC00, "forms": 0xE000, "beyond": 0x10000,
}
#: Letter trigrams are counted in so many classes.
TRIGRAMS = 1 << 16
UNKNOWN = "und"
#: A language is a candidate for a script that has at least this share of its letters.
LEAST_SCRIPT_SHARE = 0.001
LABELS = "lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>"


@cache
def _scripts() -> np.ndarray:
    """The number of every code point's script, from 1; 0 if it isn't a letter."""
    starts = np.array(list(SCRIPT_STARTS.values()))
    of = np.searchsorted(starts, np.arange(0x110000), side="right").astype(np.uint8)
    of[[not chr(c).isalpha() for c in range(0x110000)]] = 0
    return of


def _letters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram class and script of every character of the joined texts, and where each text ends."""
    lowered = [(t or "").lower() + " " for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    script = _scripts()[codes]
    c = np.where(script > 0, codes, 0).astype(np.uint64)
    mixed = c * np.uint64(0x9E3779B97F4A7C15)
    mixed[1:] += c[:-1] * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed[:-1] += c[1:] * np.uint64(0x165667B19E3779F9)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(48)).astype(np.int64), script, np.cumsum([len(t) for t in lowered])


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of trigram classes, then of scripts, for each language of one partition."""
    counts: dict[str, np.ndarray] = {}
    for batch in bounded(batches, "text"):
        features, script, ends = _letters(batch["text"].to_pylist())
        langs = batch["lang"].to_pylist()
        names = sorted(set(langs))
        of = np.repeat(np.searchsorted(names, langs), np.diff(ends, prepend=0))
        for k, name in enumerate(names):
            at = (of == k) & (script > 0)
            mine = counts.setdefault(name, np.zeros(TRIGRAMS + 256, np.int64))
            mine += np.concatenate([np.bincount(features[at], minlength=TRIGRAMS), np.bincount(script[at], minlength=256)])
    for name, mine in counts.items():
        at = np.flatnonzero(mine)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(mine[at])], ["lang", "feature", "n"])


class LanguageModel:
    """Log-probabilities of trigram classes (one row for each language) and the scripts each language uses."""

    def __init__(self, langs: list[str], counts: np.ndarray):
        self.langs = langs
        grams, scripts = counts[:, :TRIGRAMS], counts[:, TRIGRAMS:]
        self.score = np.log((grams + 0.5) / (grams.sum(1, keepdims=True) + 0.5 * TRIGRAMS)).astype(np.float32).T.copy()
        self.uses = (scripts >= LEAST_SCRIPT_SHARE * np.maximum(1, scripts.sum(1, keepdims=True))).T.copy()


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows (text, lang); null texts and languages don't count.

    Every partition sends its sums, Spark adds them, and the driver gets at most
    65,792 numbers for each language.
    """
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    sums = rows.mapInArrow(_count, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(sums["lang"].unique())
    counts = np.zeros((len(langs), TRIGRAMS + 256))
    counts[np.searchsorted(langs, sums["lang"].to_numpy(dtype=object)) if langs else [], sums["feature"].to_numpy(dtype=np.int64)] = sums["n"]
    return LanguageModel(langs, counts)


def best_paths(scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """The best label of every word, when a change of label inside a text costs ``penalty``.

    ``scores`` has a row for each word; a text's words stand together.  Viterbi's
    recursion takes the n-th words of all texts at once, longest texts first.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(1, (lengths[0] if len(lengths) else 0) + 1), side="right")
    stays = np.ones(scores.shape, bool)
    came = np.zeros(len(scores), np.int16)
    total = np.zeros((len(lengths), scores.shape[1]), np.float64)
    label = np.zeros(len(scores), np.int16)
    for n, count in enumerate(active):
        at, sums = starts[:count] + n, total[:count]
        if n:
            best = sums.argmax(1)
            switched = sums[np.arange(count), best] - penalty
            came[at], stays[at] = best, sums >= switched[:, None]
            np.maximum(sums, switched[:, None], out=sums)
        sums += scores[at]
    now = total.argmax(1)
    for n in range(len(active) - 1, -1, -1):
        at, mine = starts[: active[n]] + n, now[: active[n]]
        label[at] = mine
        if n:
            now[: active[n]] = np.where(stays[at, mine], mine, came[at])
    return label


def _label(batch: pa.RecordBatch, model: LanguageModel, penalty: float) -> list[pa.Array]:
    features, script, ends = _letters(batch["text"].to_pylist())
    letter = script > 0
    first = np.flatnonzero(letter & ~np.concatenate(([False], letter[:-1])))
    texts = len(ends)
    spans = pa.array([[] for _ in range(texts)], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])))
    if not len(first) or not model.langs:
        return [pa.array([UNKNOWN] * texts), pa.array(np.zeros(texts)), spans]
    at = np.flatnonzero(letter)
    word_starts = np.searchsorted(at, first)
    scores = np.add.reduceat(model.score[features[at]], word_starts, axis=0)
    uses = model.uses[script[first]]
    scores[~uses & uses.any(1, keepdims=True)] = -1e6
    size = np.diff(np.append(word_starts, len(at)))
    words = np.searchsorted(first, ends)
    starts = np.concatenate(([0], words[:-1]))
    label = best_paths(scores, starts, words - starts, penalty)
    text = np.repeat(np.arange(texts), words - starts)
    share = np.bincount(text * len(model.langs) + label, size, texts * len(model.langs)).reshape(texts, -1)
    letters, top = share.sum(1), share.argmax(1)
    langs = np.array(model.langs, object)
    changed = np.flatnonzero(np.concatenate(([True], (label[1:] != label[:-1]) | (text[1:] != text[:-1]))))
    until = np.append(changed[1:], len(label))
    own = starts[text[changed]]
    runs = pa.StructArray.from_arrays([pa.array((changed - own).astype(np.int32)), pa.array((until - own).astype(np.int32)), pa.array(langs[label[changed]], pa.string())], ["start", "end", "lang"])
    spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(changed, np.append(starts, len(label))).astype(np.int32)), runs)
    return [pa.array(np.where(letters > 0, langs[top], UNKNOWN), pa.string()), pa.array(np.where(letters > 0, share.max(1) / np.maximum(letters, 1), 0.0)), spans]


def label_languages(df: DataFrame, model: LanguageModel, text: str = "text", penalty: float = 12.0) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` to ``df``, whose column ``text`` is dropped.

    Words are runs of letters.  The script of a word leaves only the languages
    written in it, each scores the word by its trigrams, and the cheapest path
    through the text pays ``penalty`` for each change of language.  ``spans``
    holds the runs of one language, as word numbers; ``lang_pred`` has most
    letters and ``score`` is its share of them.  A null text, or one without a
    letter, is ``und`` with score 0.  Ties go to the first language by name.
    """
    rest = df.drop("lang_pred", "score", "spans").withColumnRenamed(text, "text") if text != "text" else df.drop("lang_pred", "score", "spans")
    kept = [c for c in rest.columns if c != "text"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in kept], *_label(batch, model, penalty)], [*kept, "lang_pred", "score", "spans"])

    return rest.mapInArrow(run, T.StructType([*rest.select(*kept).schema, *T.StructType.fromDDL(LABELS)]))
