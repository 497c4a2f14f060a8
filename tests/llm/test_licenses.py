"""Licence phrases and notices in made-up texts."""

import pytest

from verdigris.llm import licenses

MIT = licenses.TEMPLATES[1].text


@pytest.fixture(scope="module")
def found(spark):
    filler = "the sea and a house of stone with no words in it "
    texts = {
        "none": None, "empty": "", "prose": filler * 30, "long": filler * 20_000 + "All rights reserved",
        "base": "CC BY, cc-by! General\nPublic License; all rights reserved",
        "mit": f"{filler * 5}{MIT.upper()} {filler}", "edited": filler + MIT.replace("charge", "charge 2024").replace("associated ", ""),
        "half": " ".join(MIT.split()[:14]), "no phrase": MIT.replace("without restriction", "with restriction"),
        "scattered": " so they say ".join(MIT.split()), "both": f"Licensed under the Apache License, Version 2.0. {filler} Licensed under CC BY-NC 4.0.",
    }
    rows = [(k, t, 1, "x") for k, t in texts.items()] + [("prose", filler * 30, 1, "x")] * 40
    df = spark.createDataFrame(rows, "id string, text string, n_words int, terms_of string").repartition(3)
    return {r["id"]: r for r in licenses.find_licenses(df).collect()}


def test_phrases(found):
    assert [(x["label"], x["start"]) for x in found["base"]["phrases"]] == [("cc-by", 0), ("cc-by", 2), ("gpl", 4), ("reserved", 7)]
    assert [x["start"] for x in found["long"]["phrases"]] == [240_000] and found["long"]["n_words"] == 240_003
    assert [x["label"] for x in found["both"]["phrases"]] == ["cc-by"]
    assert all(found[k]["phrases"] == [] for k in ("none", "empty", "prose", "mit"))


def test_notices(found):
    labels = {k: [x["label"] for x in r["notices"]] for k, r in found.items()}
    assert labels.pop("mit") == labels.pop("edited") == ["mit"] and labels.pop("both") == ["apache-2.0", "cc-by-nc"]
    assert not any(labels.values())
    assert found["mit"]["notices"][0]["score"] == pytest.approx(1) and 0.8 <= found["edited"]["notices"][0]["score"] < 1
    assert found["none"]["n_words"] == found["empty"]["n_words"] == 0


def test_empty_table_and_replaced_columns(spark):
    df = spark.createDataFrame([], "text string, notices int, terms int, places string")
    out = licenses.find_licenses(df)
    assert out.collect() == [] and out.columns == ["terms", "places", "n_words", "phrases", "notices"]


def test_looked_up_words_reach_every_notice():
    weights = {"a": 5.0, "b": 4.0, "c": 3.0, "d": 1.0, "e": 0.5}
    words = licenses.rarest("e d c b a a".split(), weights, 0.6)
    # Losing all but one of them costs more than two fifths of the weight.
    assert words == ["a", "b", "c"] and sum(weights[w] for w in words[1:]) > 0.4 * sum(weights.values())
