"""Electricity jobs: worked correlations, API page parsing, resampling against pandas."""

import json
import math

import numpy as np
import pandas as pd
import pytest

from verdigris.operators import stats
from verdigris.plans import electricity as el
from verdigris.sources import api_pages

# Annual state values made up for the test.
POINTS = [
    ("2019", "AL", "RES", 10.0, 100.0, 1000.0, 1000),
    ("2019", "CA", "RES", 20.0, 400.0, 2000.0, 3000),
    ("2019", "NY", "RES", 15.0, 450.0, 3000.0, 2000),
    ("2019", "TX", "RES", 12.0, 600.0, 5000.0, 6000),
]
SCHEMA = "period string, stateid string, sectorid string, price double, revenue double, sales double, customers long"


def test_worked_correlations(spark):
    df = spark.createDataFrame(POINTS, SCHEMA)
    rows = {(r["x"], r["y"]): r for r in stats.pearson(df, [], stats.measure_pairs(el.EXPLORED)).collect()}
    assert round(rows[("price", "revenue")]["r"], 4) == 0.3153
    assert round(rows[("price", "customers")]["r"], 4) == 0.0355
    assert round(rows[("revenue", "customers")]["r"], 4) == 0.8464
    r = rows[("revenue", "customers")]["r"]
    assert rows[("revenue", "customers")]["t"] == pytest.approx(r * math.sqrt(2 / (1 - r * r)))
    assert all(row["n"] == 4 for row in rows.values())


def test_correlation_nulls_and_constants(spark):
    rows = [("2019", s, "RES", 5.0, float(i), 1.0, None) for i, s in enumerate(["A", "B", "C"])]
    df = spark.createDataFrame(rows, SCHEMA)
    out = {(r["x"], r["y"]): r for r in stats.pearson(df, [], stats.measure_pairs(el.EXPLORED)).collect()}
    assert out[("price", "revenue")]["n"] == 3 and out[("price", "revenue")]["r"] is None
    assert out[("revenue", "customers")]["n"] == 0 and out[("revenue", "customers")]["t"] is None


def test_density_integrates_to_one(spark):
    df = spark.createDataFrame(POINTS, SCHEMA)
    dens = stats.gaussian_density(df, ["price"]).orderBy("point_idx").toPandas()
    assert len(dens) == 512 and dens["point_idx"].tolist() == list(range(512))
    values = np.array([10.0, 20.0, 15.0, 12.0])
    sd = values.std(ddof=1)
    q75, q25 = np.percentile(values, [75, 25])
    bw = 0.9 * min(sd, (q75 - q25) / 1.34) * len(values) ** -0.2
    x = dens["x"].to_numpy()
    expected = np.exp(-0.5 * ((x[:, None] - values[None, :]) / bw) ** 2).sum(1) / (len(values) * bw * math.sqrt(2 * math.pi))
    assert np.allclose(dens["density"], expected, rtol=1e-12)
    assert x[0] == 10.0 and x[-1] == pytest.approx(20.0)


# Saved pages made up for the test: quoted numbers, a cut-off body, an error page.
PAGES = [
    (1, "retail-sales", 200, json.dumps({"apiVersion": "2", "response": {"data": [
        {"period": "2019", "stateid": "AL", "sectorid": "RES", "price": "10", "revenue": 100, "sales": "1000",
         "customers": 1000, "price-units": "cents"},
        {"period": "2019", "stateid": "CA", "sectorid": "RES", "price": 20.0, "revenue": "x", "customers": "3000"},
    ]}})),
    (2, "retail-sales", 200, '{"response": {"data": [{"period": "2019"'),
    (3, "retail-sales", 503, '{"error": "busy"}'),
    (4, "retail-sales", 200, '{"response": {"total": 0}}'),
    (5, "facility-fuel", 200, '{"response": {"data": [{"period": "2019", "location": "AL", "generation": "5.5"}]}}'),
]


def test_api_pages(spark):
    pages = spark.createDataFrame(
        [(i, d, "q", None, s, b) for i, d, s, b in PAGES],
        "response_id long, dataset string, request string, fetched_at timestamp, status int, body string")
    recs = {(r["response_id"], r["position"]): r for r in api_pages.retail_records(pages).collect()}
    assert set(recs) == {(1, 0), (1, 1)}
    assert recs[(1, 0)]["price"] == 10.0 and recs[(1, 0)]["revenue"] == 100.0 and recs[(1, 0)]["customers"] == 1000
    assert recs[(1, 0)]["price_units"] == "cents"
    assert recs[(1, 1)]["revenue"] is None and recs[(1, 1)]["sales"] is None and recs[(1, 1)]["customers"] == 3000
    bad = {r["response_id"]: r["reason"] for r in api_pages.quarantine(
        api_pages.parsed_pages(pages, ["retail-sales"])).collect()}
    assert bad == {2: "invalid json", 3: "status 503", 4: "no response.data"}
    gen = api_pages.generation_records(pages).collect()
    assert len(gen) == 1 and gen[0]["generation"] == 5.5


PERIOD_OF = {
    "monthly": lambda p: p,
    "quarterly": lambda p: p.str[:4] + "-Q" + ((p.str[5:7].astype(int) + 2) // 3).astype(str),
    "annual": lambda p: p.str[:4],
}


@pytest.mark.parametrize("frequency", ["monthly", "quarterly", "annual"])
def test_resample_matches_pandas(spark, small_dir, frequency):
    got = el.resample_electricity(spark, small_dir, frequency).toPandas()
    raw = pd.read_parquet(f"{small_dir}/retail_electricity.parquet").drop_duplicates(["period", "stateid", "sectorid"])
    raw["q"] = PERIOD_OF[frequency](raw["period"])
    exp = raw.groupby(["q", "stateid", "sectorid"]).agg(
        revenue=("revenue", lambda s: s.sum(min_count=1)), sales=("sales", lambda s: s.sum(min_count=1)),
        customers=("customers", "mean"), n_months=("period", "size")).reset_index()
    merged = got.merge(exp, left_on=["period", "stateid", "sectorid"], right_on=["q", "stateid", "sectorid"])
    assert len(merged) == len(got) == len(exp)
    assert np.allclose(merged["revenue_x"].fillna(-1), merged["revenue_y"].fillna(-1))
    assert np.allclose(merged["sales_x"].fillna(-1), merged["sales_y"].fillna(-1))
    assert np.allclose(merged["customers_x"].fillna(-1), merged["customers_y"].fillna(-1))
    assert (merged["n_months_x"] == merged["n_months_y"]).all()
    price = np.where((merged["sales_y"] != 0) & merged["sales_y"].notna() & merged["revenue_y"].notna(),
                     100 * merged["revenue_y"] / merged["sales_y"].replace(0, np.nan), np.nan)
    assert np.allclose(merged["price"].fillna(-1), pd.Series(price).fillna(-1))


def test_keep_states_drops_other_areas(spark, small_dir):
    kept = {r["stateid"] for r in el.keep_state_rows(spark, small_dir).select("stateid").distinct().collect()}
    states = {r["stateid"] for r in spark.read.parquet(f"{small_dir}/areas.parquet").where("area_type = 'state'").collect()}
    assert kept == states and "DC" not in kept and "US" not in kept


def test_series_bounds_and_sort(spark, small_dir):
    rows = el.query_electricity_series(spark, small_dir).collect()
    assert {r["period"] for r in rows} == {"2015", "2016", "2017", "2018", "2019"}
    prices = [r["price"] for r in rows if r["price"] is not None]
    assert prices == sorted(prices, reverse=True)
    quarterly = el.query_electricity_series(spark, small_dir, measures=["sales"], sector="COM", state="AL",
                                            frequency="quarterly", start="2019-Q2", end="2019-Q3", sort_by=None)
    assert sorted(r["period"] for r in quarterly.collect()) == ["2019-Q2", "2019-Q3"]
    assert quarterly.columns == ["period", "stateid", "sectorid", "sales"]


def test_scaled_points_in_unit_range(spark, small_dir):
    rows = el.electricity_scaled_points(spark, small_dir).collect()
    scaled = [r["z_scaled"] for r in rows if r["z_scaled"] is not None]
    assert len(rows) == 50 and min(scaled) == 0.0 and max(scaled) == 1.0


def test_merge_is_idempotent_and_order_free(spark, small_dir):
    pages = spark.read.parquet(f"{small_dir}/power_responses.parquet")
    recs = api_pages.retail_records(pages)
    once = el.latest_revisions(recs)
    again = el.latest_revisions(recs.unionByName(recs).repartition(5))
    assert sorted(once.collect()) == sorted(again.collect())


def within_rank(values, estimate, p):
    """The estimate is a value whose 1-based rank is within 0.01 n + 1 of ceil(p n)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(p * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_approx_quartiles_rank_bounds(spark, small_dir):
    points = el.state_points(spark, small_dir).collect()
    got = el.approx_measure_quartiles(spark, small_dir).collect()
    assert got
    for r in got:
        values = [p[r["measure"]] for p in points
                  if p["sectorid"] == r["sectorid"] and p["period"] == r["year"] and p[r["measure"]] is not None]
        for col, q in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            assert within_rank([float(v) for v in values], r[col], q)


def test_generation_slice(spark, small_dir):
    everything = el.query_generation_series(spark, small_dir).collect()
    keys = [(r["dataset"], r["period"], r["location"], r["fueltypeid"], r["plant_code"]) for r in everything]
    assert len(keys) == len(set(keys))
    fuel = everything[0]["fueltypeid"]
    area = everything[0]["location"]
    sliced = el.query_generation_series(spark, small_dir, fuels=[fuel], areas=[area]).collect()
    assert sliced and all(r["fueltypeid"] == fuel and r["location"] == area for r in sliced)
    assert sorted(sliced) == sorted(r for r in everything if r["fueltypeid"] == fuel and r["location"] == area)
    recs = api_pages.generation_records(spark.read.parquet(f"{small_dir}/power_responses.parquet")).collect()
    newest = {}
    for r in recs:
        if r["period"] is None or r["location"] is None or r["fueltypeid"] is None:
            continue
        k = (r["dataset"], r["period"], r["location"], r["fueltypeid"], r["plant_code"])
        order = (r["fetched_at"], r["response_id"], r["position"])
        if k not in newest or order > newest[k][0]:
            newest[k] = (order, r["generation"])
    assert {k: v[1] for k, v in newest.items()} == {k: r["generation"] for k, r in zip(keys, everything)}


def test_bounds_cover_their_whole_period(spark, small_dir):
    annual = el.query_electricity_series(spark, small_dir, measures=["sales"], sector="RES", state="AL",
                                         frequency="annual", start="2015-06", end="2016-02", sort_by=None)
    assert sorted(r["period"] for r in annual.collect()) == ["2015", "2016"]
    full_year = el.resample_electricity(spark, small_dir, "annual").where(
        "stateid = 'AL' AND sectorid = 'RES' AND period = '2015'").first()
    assert annual.where("period = '2015'").first()["sales"] == pytest.approx(full_year["sales"])
    monthly = el.query_electricity_series(spark, small_dir, measures=["sales"], sector="RES", state="AL",
                                          frequency="monthly", start="2019-03", end="2019", sort_by=None)
    assert sorted(r["period"] for r in monthly.collect()) == [f"2019-{m:02d}" for m in range(3, 13)]
    with pytest.raises(ValueError):
        el.query_electricity_series(spark, small_dir, start="March 2019")
