"""Regressions, differences and the revision history of electricity values, over made-up records."""

import datetime as dt
import json
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from verdigris.operators import stats
from verdigris.plans import electricity as el


def test_regression_equals_numpy(spark):
    rng = random.Random(1)
    groups = {"big": [(rng.gauss(9, 2), rng.gauss(5e3, 900), rng.gauss(2e6, 3e5)) for _ in range(50)], "four": [(1.0, 2.0, 5.0), (2.0, 3.0, 4.0), (4.0, 7.0, 1.0), (3.0, 1.0, 1.0)]}
    odd = {"three": groups["four"][:3], "constant": [(float(i), 4.0, float(i * i)) for i in range(9)], "exact": [(float(i * i), float(i), 3.0 * i + 1) for i in range(9)], "none": [(1.0, None, 2.0)]}
    flat = {"flat": [(7.0, b, c) for _, b, c in groups["big"]]}
    rows = [(g, *p) for of in (groups, odd, flat) for g, points in of.items() for p in points]
    got = {r["g"]: r for r in stats.two_factor_regression(spark.createDataFrame(rows, "g string, y double, a double, b double"), ["g"], "y", "a", "b").collect()}
    for g, points in groups.items():
        y, a, b = np.array(points).T
        x = np.column_stack((np.ones(len(y)), a, b))
        fit = np.linalg.lstsq(x, y, rcond=None)[0]
        r2, r = 1 - ((y - x @ fit) ** 2).sum() / ((y - y.mean()) ** 2).sum(), np.corrcoef(a, b)[0, 1]
        assert list(got[g])[1:] == pytest.approx([len(y), *fit, r2, 1 / (1 - r * r)], rel=1e-6)
    assert all(list(got[g])[2:] == [None] * 5 for g in odd) and got["none"]["n"] == 0
    assert got["flat"]["r2"] is None and got["flat"]["b_a"] == pytest.approx(0, abs=1e-12)


def test_every_reason_for_a_difference(spark):
    key = "period string, stateid string, sectorid string, price double, revenue double, sales double, customers long"
    panel = spark.createDataFrame([("2001-01", "TX", "RES", 8.0, None, 3.0, 5)] * 2 + [("2001-01", "UT", "RES", 1.0, 1.0, 1.0, 1)], key)
    current = spark.createDataFrame([("2001-01", "TX", "RES", 8.0005, 2.0, 3.001, None, 1), ("2001-02", "TX", "RES", None, None, 4.0, None, 2)], f"{key}, response_id long")
    got = {(r["period"], r["measure"]): (r["panel_value"], r["current_value"], r["reason"], r["response_id"]) for r in el.differences(panel, current).collect()}
    assert got == {("2001-01", "revenue"): (None, 2.0, "no value", 1), ("2001-01", "sales"): (3.0, 3.001, "revised", 1), ("2001-02", "sales"): (None, 4.0, "no record", 2)}


def test_history_equals_a_replay(spark):
    rng = random.Random(6)
    at = lambda k: dt.datetime(2024, 1, 1) + dt.timedelta(days=k)
    pages = []
    for i in range(24):
        data = [{"period": rng.choice(["2019-01", "2020"]), "stateid": rng.choice("AB"), "sectorid": "RES", "price": rng.choice([1, "1", 2, None])} for _ in range(3)]
        pages.append((i, "retail-sales", "", at(i // 2), 200, json.dumps({"response": {"data": data}})))
    table = spark.createDataFrame(pages, "response_id long, dataset string, request string, fetched_at timestamp_ntz, status int, body string").cache()
    values = lambda df: sorted((r["period"], r["stateid"], r["price"]) for r in df.collect())
    path = tempfile.mkdtemp(prefix="history-") + "/table"
    # The early pages arrive last, and some arrive twice.
    for some in ("response_id >= 9", "response_id < 9 or response_id > 20"):
        history = el.add_to_history(table.where(some), path)
    whole = sorted(map(str, history.collect()))
    assert whole == sorted(map(str, el.add_to_history(table, path + "-at-once").collect()))
    assert history.where("valid_to is null").count() == history.select(*el.KEY).distinct().count()
    for day in (0, 4, 11):
        known = history.where((F.col("valid_from") <= F.lit(at(day))) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(at(day)))))
        replay = el.latest_revisions(el.api_pages.retail_records(table.where(F.col("fetched_at") <= F.lit(at(day)))))
        assert values(known) == values(replay)
