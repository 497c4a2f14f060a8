"""Forecasts, shares, accuracy over time, cohorts, calibration and word shifts against plain Python, over made-up rows."""

import datetime as dt
import json
import math
import random
import tempfile
from collections import defaultdict

import numpy as np
import pytest

from verdigris.plans import electricity_outlook as eo
from verdigris.plans import footprints as fp
from verdigris.plans import headline_models as hm


def save(spark, root, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")


def test_forecast_equals_numpy(spark):
    rng = random.Random(4)
    points = [("a", t, math.exp(3 + 0.01 * t + (t % 12) / 7 + rng.gauss(0, 0.1))) for t in range(50) if rng.random() < 0.8 or t < 12]
    points += [("short", t, 5.0) for t in range(12)] + [("gap", t, 2.0 + t) for t in range(40) if t % 12 != 3]
    got = {(r["k"], r["t"]): r["forecast"] for r in eo.seasonal_forecast(spark.createDataFrame(points, "k string, t long, value double"), range(50, 62), ["k"]).collect()}
    t, y = np.array([(t, math.log(v)) for k, t, v in points if k == "a"]).T
    design = lambda t: np.column_stack([np.asarray(t) % 12 == m for m in range(12)] + [t]).astype(float)
    fit = np.linalg.lstsq(design(t), y, rcond=None)[0]
    assert [got["a", m] for m in range(50, 62)] == pytest.approx(np.exp(design(np.arange(50, 62)) @ fit), rel=1e-9)
    # One value for each month shows no trend, and a month without values no level.
    assert all(got["short", m] is None for m in range(50, 62))
    assert [m for m in range(50, 62) if got["gap", m] is None] == [51]


def test_backtest_forecasts_the_last_year(spark):
    root = tempfile.mkdtemp(prefix="panel-")
    sales = lambda t: 10.0 * 1.01 ** t * (1 + t % 12) * (2 if t >= 24 else 1)
    rows = [(f"{2001 + t // 12}-{t % 12 + 1:02d}", s, "RES", None, None, sales(t), None) for t in range(36) for s in ("TX", "DC")] * 2
    save(spark, root, "retail_electricity", rows, "period string, stateid string, sectorid string, price double, revenue double, sales double, customers long")
    frame = spark.read.parquet(f"{root}/retail_electricity.parquet")
    frame.selectExpr("*", "'c' as price_units").write.parquet(f"{root}/panel/retail_electricity.parquet")
    save(spark, f"{root}/panel", "areas", [("TX", "state"), ("DC", "district")], "stateid string, area_type string")
    got = eo.forecast_electricity_sales(spark, f"{root}/panel").orderBy("period").collect()
    assert [r["period"] for r in got] == [f"2004-{m:02d}" for m in range(1, 13)] and {r["stateid"] for r in got} == {"TX"}
    # Sales doubled a year ago, so a forecast from before is half of them.
    assert all(r["backtest_error"] == pytest.approx(0.5) for r in got)


def test_generation_mix(spark):
    root = tempfile.mkdtemp(prefix="mix-")
    rec = lambda fuel, mwh, state="TX", period="2020": {"period": period, "location": state, "fueltypeid": fuel, "generation": mwh}
    pages = [[rec("SUN", 1), rec("COL", "3"), rec("GAS", 9), rec(None, 5)], [rec("SUN", 2), rec("SUN", 1), rec("GAS", None)], [rec("SUN", 0, "UT"), rec("SUN", 7, "US"), rec("SUN", 5, period="2020-01")]]
    at = dt.datetime(2024, 1, 1)
    save(spark, root, "power_responses", [(i, "electric-power-operational-data", "", at, 200, json.dumps({"response": {"data": d}})) for i, d in enumerate(pages)],
         "response_id long, dataset string, request string, fetched_at timestamp_ntz, status int, body string")
    save(spark, root, "areas", [("TX", "state"), ("UT", "state"), ("US", "nation")], "stateid string, area_type string")
    assert sorted(map(tuple, eo.state_generation_mix(spark, root).collect())) == [
        ("2020", "TX", "COL", 3.0, 0.75), ("2020", "TX", "SUN", 1.0, 0.25), ("2020", "UT", "SUN", 0.0, None), ("2020-01", "TX", "SUN", 5.0, 1.0)]


def test_accuracy_equals_a_look_at_every_month(spark):
    rng = random.Random(8)
    day = lambda: dt.datetime(2023, 11, 1) + dt.timedelta(days=rng.choice([0, 30, 61, rng.randrange(200)]))
    rows = []
    for state in "ABCDEFGH":
        times = sorted({day() for _ in range(4)})
        for begin, end in zip(times, [*times[1:], None]):
            rows.append(("2020", state, rng.choice("x") + "y", begin, end, *[rng.choice([None, 0.0, 2.0, 3.0]) for _ in range(3)], rng.choice([None, 4, 5])))
    history = spark.createDataFrame(rows, "period string, stateid string, sectorid string, valid_from timestamp_ntz, valid_to timestamp_ntz, price double, revenue double, sales double, customers long")
    starts = [r[3] for r in rows]
    want = {}
    for as_of in (dt.datetime(2023 + m // 12, m % 12 + 1, 1) for m in range(10, 24)):
        if not min(starts) < as_of <= max(starts):
            continue
        for i, measure in enumerate(("price", "revenue", "sales", "customers"), 5):
            now = {r[1]: r[i] for r in rows if r[4] is None}
            old = {r[1]: r[i] for r in rows if r[3] <= as_of and (r[4] is None or as_of < r[4]) and r[i] is not None}
            both = [(o, now[k]) for k, o in old.items() if now[k] is not None]
            changes = [abs(n - o) / o for o, n in both if o]
            if old:
                want[as_of, measure] = (len(old), sum(v is not None for v in now.values()), sum(o != n for o, n in both), pytest.approx(sum(changes) / len(changes)) if changes else None)
    got = {(r["as_of"], r["measure"]): tuple(r)[3:] for r in eo.vintage_accuracy(history).collect()}
    assert len(want) > 10 and got == want


def test_reduction_options_and_cohorts(spark):
    root = tempfile.mkdtemp(prefix="answers-")
    rng = random.Random(2)
    day = lambda m, d=5: dt.datetime(2023 + m // 12, m % 12 + 1, d)
    rows = [(1, 1, day(1), "Electricity", "CAR", "0", "none"), (2, 2, day(2), "propane", "train", "3", "metal,plastic,glass,paper"), (3, 3, day(2), "propane", "car", "-5", "paper")]
    rows += [(i, rng.randrange(4, 12), day(rng.randrange(15), rng.randrange(1, 28)), rng.choice(["propane", "fuel oil", "coal"]), "bus", "2", "none") for i in range(4, 70)]
    save(spark, root, "footprint_answers", [(i, who, "R", at, at, *told, "no", None) for i, who, at, *told in rows] * 2,
         "answer_id long, respondent_id long, region_code string, submitted_at timestamp_ntz, received_at timestamp_ntz, home_energy string, transport string, amount string, recycling string, export_answer string, report_name string")
    options = {r["respondent_id"]: r for r in fp.footprint_reduction_options(spark, root).collect()}
    assert tuple(options[1])[2:6] == (3211.8, 6382.88, 290.92, "transport") and options[1]["lowest_total"] == pytest.approx(6633.33)
    assert tuple(options[2])[2:6] == (0.0, 0.0, 0.0, "none") and options[2]["lowest_total"] == options[2]["total"]
    assert tuple(options[3])[2:6] == (0.0, 0.0, 150.32, "recycling")

    total = {r["answer_id"]: r["total"] for r in fp.footprints_of_table(spark, root).where("valid").collect()}
    quarter = lambda at: at.year * 4 + (at.month - 1) // 3
    latest = defaultdict(dict)
    for i, who, at, *_ in sorted(rows, key=lambda r: (r[2], r[0])):
        if i in total:
            latest[who][quarter(at)] = total[i]
    changes = defaultdict(list)
    for answers in latest.values():
        first = min(answers)
        for q, t in answers.items():
            changes[first, q - first].append((t, t - answers[first]))
    want = {k: (len(changes[k[0], 0]), len(v), *map(pytest.approx, np.mean(v, axis=0))) for k, v in changes.items()}
    got = {(quarter(r["cohort"]), r["quarters_since"]): tuple(r)[2:] for r in fp.footprint_progress_by_cohort(spark, root).collect()}
    assert len(want) > 8 and got == want


def test_calibration_is_the_best_rising_function(spark, small_dir):
    steps = hm.calibrate_headline_classifier(spark, small_dir).orderBy("step").collect()
    sums = defaultdict(lambda: [0, 0])
    for r in hm.hl.headline_naive_bayes(spark, small_dir).selectExpr("round(margin, 3) as m", "label").collect():
        sums[r["m"]][0] += 1
        sums[r["m"]][1] += int(r["label"])
    pools = []
    for margin, (n, ones) in sorted(sums.items()):
        pools.append([margin, margin, n, ones])
        while len(pools) > 1 and pools[-2][3] * pools[-1][2] >= pools[-1][3] * pools[-2][2]:
            low, high = pools[-2], pools.pop()
            pools[-1] = [low[0], high[1], low[2] + high[2], low[3] + high[3]]
    assert [tuple(r) for r in steps] == [(i, *p, p[3] / p[2]) for i, p in enumerate(pools, 1)]


def test_vocabulary_shift(spark):
    heads = [(2001, ["a", "b"]), (2001, ["a"]), (2002, ["a", "c"]), (2002, ["a"]), (2002, ["a", "b"]), (2004, ["a"])]
    got = {(r["year"], r["word"]): tuple(r)[2:] for r in hm.vocabulary_shift(spark.createDataFrame(heads, "year int, words array<string>")).collect()}
    z = lambda p, change: pytest.approx(change / math.sqrt(p * (1 - p) * (1 / 3 + 1 / 2)))
    assert got == {
        (2002, "a"): (3, 1.0, 0.0, None),
        (2002, "b"): (1, pytest.approx(1 / 3), pytest.approx(-1 / 6), z(0.4, -1 / 6)),
        (2002, "c"): (1, pytest.approx(1 / 3), pytest.approx(1 / 3), z(0.2, 1 / 3)),
    }
