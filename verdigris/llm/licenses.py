"""Find licence notices through a positional index of their rarest words."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdigris.llm.decontamination import term_list


class Template(NamedTuple):
    """The words of a notice, and phrases without which it isn't one."""

    label: str
    text: str
    phrases: tuple[str, ...]


#: Short phrases that name a licence by themselves.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Opening sentences and usual short notices of common licences, in lower case without punctuation.
TEMPLATES = (
    Template("mit", "released under the mit license", ("mit license",)),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction", ("free of charge", "without restriction")),
    Template("apache-2.0", "licensed under the apache license version 2 0", ("apache license", "2 0")),
    Template("apache-2.0", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", ("apache license", "in compliance with the license")),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", ("source and binary forms", "conditions are met")),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", ("with or without fee",)),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", ("gnu general public license",)),
    Template("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license", ("lesser general public license",)),
    Template("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", ("mozilla public license", "2 0")),
    Template("cc-by", "this work is licensed under a creative commons attribution 4 0 international license", ("creative commons attribution", "4 0 international")),
    Template("cc-by-nc", "licensed under cc by nc 4 0", ("cc by nc",)),
    Template("cc-by-sa", "licensed under cc by sa 4 0", ("cc by sa",)),
)
#: Words that may be put in or left out between two words of a notice.
SHIFT = 3


def word_weights(terms: DataFrame, words: Sequence[str]) -> dict[str, float]:
    """The inverse document frequency of each of ``words`` over all rows of ``terms``."""
    held = terms.select(F.explode(F.array_append(F.array_intersect("_terms", F.lit(list(words))), "")).alias("word"))
    rows = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}
    return {w: math.log((rows.get("", 0) + 2) / (rows.get(w, 0) + 1)) for w in words}


def rarest(words: Sequence[str], weights: Mapping[str, float], least: float) -> list[str]:
    """The highest-weighted of ``words``, of which every text with a share of ``least`` of the weight has two."""
    order = sorted(set(words), key=lambda w: (-weights[w], w))
    missing = (1 - least) * sum(weights[w] for w in order)
    for n in range(2, len(order)):
        if sum(weights[w] for w in order[1:n]) > missing:
            return order[:n]
    return order


def find_licenses(df: DataFrame, text: str = "text", phrases: Mapping[str, str] = PHRASES, templates: Sequence[Template] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """Add ``n_words``, ``phrases`` (label, start) and ``notices`` (label, start, score), and drop ``text``.

    ``phrases`` holds every place where the words of one of ``phrases`` stand
    in a row, and ``notices`` the best match of every label among ``templates``.
    Words are counted from 0.

    The words of all notices are weighted by their rarity in the corpus.  A
    text's rarest licence words are looked up; each tells where a notice would
    begin, and where two of them agree within three words, the notice is compared:
    its score is the share of its weight that stands there.  Notices below
    ``least``, or without one of their key phrases, are left out.  Enough words
    are looked up to find every notice that can reach ``least``.

    Null and empty texts have no words and no licences; repeated rows are
    separate rows.  Columns of the names above are replaced, and names that begin with "_" are for internal use.  The driver gets
    one count for each word of the templates.
    """
    given = df.drop("n_words", "phrases", "notices").withColumn("_terms", term_list(text))
    kept = [c for c in given.columns if c not in (text, "_terms")]
    notices = [t.text.split() for t in templates]
    named = [p.split() for p in phrases]
    weights = word_weights(given, sorted({w for words in (*notices, *named) for w in words}))

    # One scan finds the places of all words that are looked up.
    anchors = [min(words, key=lambda w: (-weights[w], w)) for words in named]
    looked_up = [(t, w) for t, words in enumerate(notices) for w in rarest(words, weights, least)]
    wanted = F.lit(sorted({*anchors, *(w for _, w in looked_up)}))
    postings: dict[str, list[tuple[int, int]]] = {w: [] for _, w in looked_up}
    for t, w in looked_up:
        postings[w] += [(t, at) for at, word in enumerate(notices[t]) if word == w]
    term = lambda at: F.get("_terms", at)
    is_wanted = lambda at: term(at).isin(*sorted({*anchors, *postings}))
    places = F.when(F.arrays_overlap("_terms", wanted), F.filter(F.sequence(F.lit(0), F.size("_terms") - 1), is_wanted))
    indexed = given.withColumn("_places", F.coalesce(places, F.array().cast("array<int>")))

    def standing(words: list[str], anchor: str, label: str) -> Column:
        starts = F.transform(F.filter("_places", lambda at: term(at) == anchor), lambda at: at - words.index(anchor))
        whole = F.filter(starts, lambda at: (at >= 0) & (F.slice("_terms", F.greatest(at, F.lit(0)) + 1, len(words)) == F.lit(words)))
        return F.transform(whole, lambda at: F.struct(F.lit(label).alias("label"), at.alias("start")))

    # A word's postings, as the places in a notice that it can stand for.
    index = F.create_map(*[x for w, of in postings.items() for x in (F.lit(w), F.array(*[F.struct(F.lit(t).alias("notice"), F.lit(at).alias("at")) for t, at in of]))])
    starts = F.flatten(F.transform(
        F.filter("_places", lambda at: term(at).isin(*postings)),
        lambda at: F.transform(index[term(at)], lambda p: F.struct(p["notice"].alias("notice"), (at - p["at"]).alias("start"), term(at).alias("word"))),
    ))
    before = lambda i: F.get("_starts", F.greatest(i - 1, F.lit(0)))
    agree = lambda x, i: (i > 0) & (before(i)["notice"] == x["notice"]) & (x["start"] - before(i)["start"] <= SHIFT) & (before(i)["word"] != x["word"])
    whole = [F.struct(
        F.lit(t.label).alias("label"), F.lit(sorted(set(words))).alias("words"), F.lit(len(words)).alias("size"),
        F.lit(sum(weights[w] for w in set(words))).alias("weight"), F.lit([f" {p} " for p in t.phrases]).alias("phrases"),
    ) for t, words in zip(templates, notices)]
    weight = F.create_map(*[F.lit(x) for w in sorted({w for words in notices for w in words}) for x in (w, weights[w])])

    def compared(x: Column) -> Column:
        notice = F.get(F.array(*whole), x["notice"])
        first = F.greatest(x["start"] - SHIFT, F.lit(0))
        return F.struct(notice["label"].alias("label"), first.alias("start"), notice.alias("notice"), F.slice("_terms", first + 1, notice["size"] + 2 * SHIFT).alias("there"))

    def scored(x: Column) -> Column:
        found = F.aggregate(F.array_intersect(x["notice"]["words"], x["there"]), F.lit(0.0), lambda total, w: total + weight[w])
        return F.struct(x["label"].alias("label"), F.least(F.lit(1.0), found / x["notice"]["weight"]).alias("score"), x["start"].alias("start"))

    has_phrases = lambda x: F.forall(x["notice"]["phrases"], lambda p: F.concat(F.lit(" "), F.array_join(x["there"], " "), F.lit(" ")).contains(p))
    matches = F.filter(F.transform(F.filter(F.transform(F.filter("_starts", agree), compared), has_phrases), scored), lambda x: x["score"] >= least)
    best = lambda x, i: F.coalesce(F.get("_matches", i + 1)["label"] != x["label"], F.lit(True))
    return (
        indexed.withColumn("_starts", F.array_sort(starts)).withColumn("_matches", F.array_sort(matches))
        .select(
            *kept, F.size("_terms").cast("long").alias("n_words"),
            F.concat(*[standing(words, anchor, label) for words, anchor, label in zip(named, anchors, phrases.values())]).alias("phrases"),
            F.filter("_matches", best).alias("notices"),
        )
    )
