"""Footprint rules: the questionnaire's own assertions, worked cases, odd answers."""

import math
import re

import pytest
from pyspark.sql import functions as F

from verdigris.functions.numbers import plain_decimal, round2
from verdigris.plans import footprints as fp

COLUMNS = "answer_id long, respondent_id long, region_code string, submitted_at timestamp, " \
          "received_at timestamp, home_energy string, transport string, amount string, " \
          "recycling string, export_answer string, report_name string"


def answers(spark, rows):
    """Questionnaire answers made up for the test, one per tuple."""
    full = [(i + 1, i + 1, "R01", None, None, *r, "yes", f"r{i}") for i, r in enumerate(rows)]
    return spark.createDataFrame(full, COLUMNS)


def test_questionnaire_assertions(spark):
    df = fp.assess(answers(spark, [("electricity", "car", "0", "none")]))
    row = df.first()
    assert row["home"] == 5455.25
    assert row["transport_value"] == 10372.18
    sentences = fp._sentences(df).first()
    assert sentences["home_sentence"] == \
        "Your estimated yearly carbon emissions footprint from home energy is 5,455.25 lbs CO2"
    assert sentences["transport_sentence"] == \
        "Your estimated yearly carbon emissions from transportation are 10,372.18 lbs CO2"


WORKED = [
    (("electricity", "car", "0", "none"), (5455.25, 10372.18, 691.50, 16518.93), (33.02, 62.79, 4.19)),
    (("Natural Gas", "Bus", "10", "metal,plastic,glass,paper"), (3070.86, 2327.52, 400.58, 5798.96), (52.96, 40.14, 6.91)),
    (("propane", "train", "5", "metal,metal"), (2243.45, 678.86, 602.12, 3524.43), (63.65, 19.26, 17.08)),
    (("fuel oil", "car", "5000", "none,paper"), (4848.18, 4550.00, 550.90, 9949.08), (48.73, 45.73, 5.54)),
    (("propane", "bus", "0", "NONE"), (2243.45, 0.00, 691.50, 2934.95), (76.44, 0.00, 23.56)),
    (("electricity", "car", "-100", "glass"), (5455.25, -91.00, 666.12, 6030.37), (90.46, -1.51, 11.05)),
]


@pytest.mark.parametrize("answer,amounts,shares", WORKED)
def test_worked_footprints(spark, answer, amounts, shares):
    row = fp.footprints(answers(spark, [answer])).first()
    assert row["valid"] and row["errors"] is None
    got = (row["home"], row["transport"], row["waste"], row["total"])
    assert [round(x, 2) for x in got] == list(amounts)
    assert (row["home_share"], row["transport_share"], row["waste_share"]) == shares


INVALID = [
    (("coal", "car", "1", "none"), "home_energy"),
    ((" propane", "car", "1", "none"), "home_energy"),
    (("propane", "bike", "1", "none"), "transport"),
    (("propane", "car", "many", "none"), "amount"),
    (("propane", "car", "1,000", "none"), "amount"),
    (("propane", "car", "1d", "none"), "amount"),
    (("propane", "car", "nan", "none"), "amount"),
    (("propane", "car", "inf", "none"), "amount"),
    (("propane", "car", "", "none"), "amount"),
    (("propane", "car", " 5", "none"), "amount"),
    (("propane", "car", "1e400", "none"), "amount"),
    (("propane", "car", "١٢", "none"), "amount"),
    (("propane", "car", "1", "metal, glass"), "recycling"),
    (("propane", "car", "1", "metal,"), "recycling"),
    (("propane", "car", "1", ""), "recycling"),
    (("propane", "car", "1", "cardboard"), "recycling"),
    ((None, None, None, None), "home_energy,transport,amount,recycling"),
]


@pytest.mark.parametrize("answer,errors", INVALID)
def test_invalid_answers(spark, answer, errors):
    row = fp.footprints(answers(spark, [answer])).first()
    assert row["valid"] is False
    assert row["errors"] == errors
    assert row["total"] is None and row["home_share"] is None


@pytest.mark.parametrize("amount,value", [("0", 0.0), ("-100", -100.0), ("0.5", 0.5), ("1e3", 1000.0),
                                          (".5", 0.5), ("+7", 7.0), ("5.", 5.0), ("2E-1", 0.2)])
def test_amounts_accepted(spark, amount, value):
    row = fp.assess(answers(spark, [("propane", "train", amount, "none")])).first()
    assert row["amount_ok"] and row["amount_value"] == value


def test_recycling_credit_by_substring(spark):
    df = fp.assess(answers(spark, [("propane", "car", "1", "none,plastic"), ("propane", "car", "1", "metal,metal"),
                                   ("propane", "car", "1", "cardboard")]))
    credits = {r["answer_id"]: r["credit"] for r in df.collect()}
    assert credits == {1: -35.56, 2: -89.38, 3: 0.0}


def test_rounding_uses_binary_value(spark):
    df = spark.createDataFrame([(2.675,), (0.125,), (-91.0,), (1234567.125,)], "x double")
    got = [r[0] for r in df.select(round2(F.col("x"))).collect()]
    assert got == [round(2.675, 2), round(0.125, 2), -91.0, round(1234567.125, 2)]


@pytest.mark.parametrize("x", [10372.18, 691.5, 0.0, -91.0, 12345678.9, 1e16, 0.0001, 123456789012.25, -0.5])
def test_plain_decimal_matches_python(spark, x):
    got = spark.createDataFrame([(x,)], "x double").select(plain_decimal(F.col("x"))).first()[0]
    expected = repr(x)
    if "e" in expected:
        expected = format(x, "f")
        expected = expected.rstrip("0") + ("0" if expected.rstrip("0").endswith(".") else "")
        if "." not in expected:
            expected += ".0"
    assert got == expected


def test_report_text(spark):
    df = fp.render_reports(fp.assess(answers(spark, [("electricity", "car", "0", "none")])))
    report = df.first()["report"]
    assert report == (
        "Your total estimated carbon emissions footprint is 16,518.93 lbs CO2\nBreakdown:\n"
        "Based on your selection (electricity), your yearly home energy carbon emissions are 5455.25 lbs of CO2, "
        "which is equal to 33.02% of your total carbon footprint.\n"
        "Based on your selection (car), your yearly transportation carbon emissions are 10372.18 lbs of CO2, "
        "which is equal to 62.79% of your total carbon footprint.\n"
        "Based on your selection (baseline waste emissions for one person with no recycling), your yearly waste "
        "carbon emissions are 691.5 lbs of CO2, which is equal to 4.19% of your total carbon footprint.\n"
    )


# A plain-Python statement of the questionnaire rules, used as a brute-force oracle.
HOME = {"natural gas": 3070.86, "electricity": 5455.25, "fuel oil": 4848.18, "propane": 2243.45}
MODE = {"car": 0.91, "bus": 0.6, "train": 0.35}
CREDITS = [("metal", -89.38), ("plastic", -35.56), ("glass", -25.38), ("paper", -140.6)]
NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def python_footprint(home, mode, amount, recycling):
    ok_home = home is not None and home.lower() in HOME
    ok_mode = mode is not None and mode.lower() in MODE
    ok_amount = amount is not None and NUMBER.fullmatch(amount) is not None and math.isfinite(float(amount))
    items = None if recycling is None else set(recycling.lower().split(","))
    ok_rec = items is not None and all(i in ("metal", "plastic", "glass", "paper", "none") for i in items)
    if not (ok_home and ok_mode and ok_amount and ok_rec):
        return None
    a = float(amount)
    m = mode.lower()
    transport = (11398.0 if a == 0 else a) * MODE["car"] if m == "car" else (a * (3.73 * 2)) * 52 * MODE[m]
    r = recycling.lower()
    credit = 0 if r == "none" else sum(v for k, v in CREDITS if k in r)
    waste = 691.5 + credit
    return (HOME[home.lower()] + transport) + waste


def test_whole_table_matches_python_rules(spark, small_dir):
    df = fp.footprints(fp.read_answers(spark, small_dir)).select("answer_id", "total")
    got = {r["answer_id"]: r["total"] for r in df.collect()}
    raw = spark.read.parquet(f"{small_dir}/footprint_answers.parquet").collect()
    expected = {r["answer_id"]: python_footprint(r["home_energy"], r["transport"], r["amount"], r["recycling"])
                for r in raw}
    assert got == expected


def test_latest_per_respondent_is_order_free(spark, small_dir):
    assessed = fp.assess(fp.read_answers(spark, small_dir))
    once = fp.current_footprints(assessed)
    twice = fp.current_footprints(assessed.unionByName(assessed).repartition(7))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_approx_quantiles_rank_bounds(spark, small_dir):
    from tests.test_electricity import within_rank

    valid = fp.footprints(fp.read_answers(spark, small_dir)).where("valid").select("region_code", "total").collect()
    for r in fp.approx_footprint_quantiles(spark, small_dir).collect():
        totals = [v["total"] for v in valid if v["region_code"] == r["region_code"]]
        assert r["n"] == len(totals)
        assert within_rank(totals, r["p50"], 0.5) and within_rank(totals, r["p90"], 0.9)
