"""Retail electricity series: slicing, resampling and exploring the panel.

The panel holds one monthly record per (period, area, sector) with price,
revenue, sales and customers.  Jobs resample it to quarters or years, slice
it by sector, area and period, keep the 50 states, and describe how price,
revenue and customer counts relate across states (correlations, densities,
scatter points, quartiles).

Period bounds and facets are applied to the raw monthly rows, where they
reach the Parquet scan as pushed filters, before any aggregation.  Exact
copies of a record are folded by the first aggregation on the record key,
which runs partially on the map side.  The area table is a small dimension:
joins against it are left to Spark's size-checked broadcast, which falls
back to a shuffle join if it ever grows past the threshold.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdigris.operators import stats
from verdigris.operators.latest import UpsertTable, latest_per_key
from verdigris.sources import api_pages
from verdigris.sources.sinks import write_table
from verdigris.sources.tables import read_table
from verdigris.storage import fresh_dir, materialize

KEY = ("period", "stateid", "sectorid")
MEASURES = ("price", "revenue", "sales", "customers")
EXPLORED = ("price", "revenue", "customers")
FREQUENCIES = ("monthly", "quarterly", "annual")


# ------------------------------------------------------------- inputs

def read_retail(spark: SparkSession, data_dir: str, columns=KEY + ("price", "revenue", "sales", "customers")) -> DataFrame:
    return read_table(spark, data_dir, "retail_electricity", columns)


def state_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area codes of the 50 US states."""
    return read_table(spark, data_dir, "areas", ["stateid", "area_type"]).where(
        F.col("area_type") == "state"
    ).select("stateid")


def keep_states(df: DataFrame, states: DataFrame) -> DataFrame:
    """Rows whose ``stateid`` is one of ``states`` (case-sensitive)."""
    return df.join(states, "stateid", "left_semi")


# ------------------------------------------------------------- periods

def _month_bounds(bound: str, frequency: str, upper: bool) -> str:
    """First (or last) month of the output period that contains ``bound``."""
    m = re.fullmatch(r"(\d{4})(?:-(?:Q([1-4])|(\d{2})))?", bound)
    if not m:
        raise ValueError(f"period bound {bound!r} is not YYYY, YYYY-Qn or YYYY-MM")
    year, quarter, month = m.group(1), m.group(2), m.group(3)
    if month:
        first = last = int(month)
    elif quarter:
        first, last = 3 * int(quarter) - 2, 3 * int(quarter)
    else:
        first, last = 1, 12
    if frequency == "quarterly":
        first, last = 3 * ((first - 1) // 3) + 1, 3 * ((last - 1) // 3) + 3
    elif frequency == "annual":
        first, last = 1, 12
    return f"{year}-{(last if upper else first):02d}"


def output_period(period: Column, frequency: str) -> Column:
    """'YYYY-MM', 'YYYY-Qn' or 'YYYY' of a monthly 'YYYY-MM' period."""
    year = F.substring(period, 1, 4)
    if frequency == "monthly":
        return period
    if frequency == "quarterly":
        month = F.substring(period, 6, 2).try_cast("int")
        return F.concat(year, F.lit("-Q"), F.ceil(month / 3).cast("string"))
    if frequency == "annual":
        return year
    raise ValueError(f"frequency must be one of {FREQUENCIES}, not {frequency!r}")


def slice_records(records: DataFrame, sector=None, state=None, start=None, end=None, frequency="monthly") -> DataFrame:
    """Facet equality and inclusive period bounds on monthly records.

    A bound covers the whole output period that contains it, so start
    '2015' at any frequency starts with 2015-01 and end '2019' ends with
    2019-12.
    """
    out = records
    if sector is not None:
        out = out.where(F.col("sectorid") == sector)
    if state is not None:
        out = out.where(F.col("stateid") == state)
    if start is not None:
        out = out.where(F.col("period") >= _month_bounds(start, frequency, upper=False))
    if end is not None:
        out = out.where(F.col("period") <= _month_bounds(end, frequency, upper=True))
    return out


def resample(records: DataFrame, frequency: str) -> DataFrame:
    """Roll monthly records up to ``frequency`` per area and sector.

    Exact copies count once.  Revenue and sales are sums, customers a mean,
    price ``100 * revenue / sales`` of those sums (null when either is null
    or sales is 0); ``n_months`` counts the records of the group.
    """
    once = records.groupBy(*KEY).agg(*[F.first(m).alias(m) for m in MEASURES])
    grouped = once.groupBy(output_period(F.col("period"), frequency).alias("period"), "stateid", "sectorid").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("sales").alias("sales"),
        F.avg("customers").alias("customers"),
        F.count("*").alias("n_months"),
    )
    price = F.when(F.col("sales") != 0, F.lit(100.0) * F.col("revenue") / F.col("sales"))
    return grouped.select("period", "stateid", "sectorid", price.alias("price"),
                          "revenue", "sales", "customers", "n_months")


def state_points(spark: SparkSession, data_dir: str, sector=None, year=None) -> DataFrame:
    """Annual values of the 50 states, optionally for one sector and year."""
    records = slice_records(read_retail(spark, data_dir), sector=sector, start=year, end=year, frequency="annual")
    return keep_states(resample(records, "annual"), state_areas(spark, data_dir))


# ------------------------------------------------------------- queries

def resample_electricity(spark: SparkSession, data_dir: str, frequency: str = "annual") -> DataFrame:
    """The retail panel rolled up to ``frequency`` per area and sector."""
    return resample(read_retail(spark, data_dir), frequency)


def query_electricity_series(
    spark: SparkSession, data_dir: str, measures=MEASURES, sector="RES", state=None, frequency="annual",
    start="2015", end="2019", sort_by="price", direction="desc",
) -> DataFrame:
    """Parameterised slice of the panel: measures, facets, frequency, bounds and sort.

    A sort column needs a direction; ties are broken by period, area and
    sector, and null values sort last.
    """
    unknown = set(measures) - set(MEASURES)
    if unknown:
        raise ValueError(f"unknown measures {sorted(unknown)}")
    records = slice_records(read_retail(spark, data_dir), sector, state, start, end, frequency)
    out = resample(records, frequency).select(*KEY, *measures)
    if sort_by is not None:
        if direction not in ("asc", "desc"):
            raise ValueError("a sort column needs direction 'asc' or 'desc'")
        key = F.col(sort_by)
        key = key.desc_nulls_last() if direction == "desc" else key.asc_nulls_last()
        out = out.orderBy(key, "period", "stateid", "sectorid")
    return out


def keep_state_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly records of the 50 states only (no DC, national total or divisions)."""
    columns = KEY + ("customers", "price", "revenue", "sales", "price_units")
    records = read_retail(spark, data_dir, columns)
    once = records.groupBy(*KEY).agg(*[F.first(c).alias(c) for c in columns if c not in KEY])
    return keep_states(once, state_areas(spark, data_dir)).select(*columns)


def state_electricity_correlations(spark: SparkSession, data_dir: str, sector: str = "RES", year: str = "2019") -> DataFrame:
    """Pearson r and t of price, revenue and customers across the states for one sector and year."""
    points = state_points(spark, data_dir, sector, year)
    return stats.pearson(points, [], stats.measure_pairs(EXPLORED))


def correlations_by_sector_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state correlations for every sector and year of the panel."""
    points = state_points(spark, data_dir).withColumnRenamed("period", "year")
    return stats.pearson(points, ["sectorid", "year"], stats.measure_pairs(EXPLORED))


def electricity_price_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far revenue and customers explain the states' prices, for every sector and year, and how collinear they are."""
    points = state_points(spark, data_dir).withColumnRenamed("period", "year")
    return stats.two_factor_regression(points, ["sectorid", "year"], "price", "revenue", "customers")


def electricity_measure_density(spark: SparkSession, data_dir: str, sector: str = "RES", year: str = "2019") -> DataFrame:
    """Gaussian kernel density of each explored measure over the state values."""
    return stats.gaussian_density(state_points(spark, data_dir, sector, year), EXPLORED)


def electricity_pair_points(spark: SparkSession, data_dir: str, sector: str = "RES", year: str = "2019") -> DataFrame:
    """Scatter points for every two explored measures, one per state with both values."""
    points = state_points(spark, data_dir, sector, year)
    long = stats.long_pairs(points, ["stateid"], stats.measure_pairs(EXPLORED))
    return long.where(F.col("xv").isNotNull() & F.col("yv").isNotNull()).select(
        F.col("x").alias("x_name"), F.col("y").alias("y_name"), "stateid",
        F.col("xv").alias("x"), F.col("yv").alias("y"),
    )


def electricity_scaled_points(spark: SparkSession, data_dir: str, sector: str = "RES", year: str = "2019") -> DataFrame:
    """Revenue, customers and price per state, with price placed on a 0-1 colour scale."""
    points = state_points(spark, data_dir, sector, year).select(
        "stateid", F.col("revenue").alias("x"), F.col("customers").alias("y"), F.col("price").alias("z")
    )
    bounds = points.select(F.struct(F.min("z").alias("lo"), F.max("z").alias("hi"))).scalar()
    return points.select("stateid", "x", "y", "z",
                         stats.unit_scale(F.col("z"), bounds["lo"], bounds["hi"]).alias("z_scaled"))


def approx_measure_quartiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of the state values of each measure, per sector and year."""
    points = state_points(spark, data_dir).withColumnRenamed("period", "year")
    return stats.approx_quartiles(points, ["sectorid", "year"], EXPLORED, accuracy)


def electricity_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change of each state's annual price, per sector.

    Consecutive years only: a year whose previous year has no record gives
    no row.  The window is partitioned by (state, sector), so a partition
    holds one series of annual values.
    """
    points = state_points(spark, data_dir).select("stateid", "sectorid", F.col("period").alias("year"), "price")
    series = Window.partitionBy("stateid", "sectorid").orderBy("year")
    with_prev = points.select(
        "*", F.lag("year").over(series).alias("prev_year"), F.lag("price").over(series).alias("previous_price")
    )
    consecutive = with_prev.where(F.col("prev_year").try_cast("int") == F.col("year").try_cast("int") - 1)
    change = F.col("price") - F.col("previous_price")
    return consecutive.select(
        "stateid", "sectorid", "year", "price", "previous_price", change.alias("change"),
        (F.try_divide(change, F.col("previous_price")) * 100).alias("pct_change"),
    )


# ------------------------------------------------------------- saved API pages

RECORD_COLUMNS = ("response_id", "position", "fetched_at", "period", "stateid", "sectorid",
                  "price", "revenue", "sales", "customers")
REVISION_ORDER = ("fetched_at", "response_id", "position")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "power_responses")


def ingest_api_responses(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Unwrap saved retail-sales pages into typed records; quarantine unreadable pages.

    Writes the full records (names with underscores) and the quarantine
    under ``output_dir`` and returns the written records.
    """
    output_dir = output_dir or fresh_dir(spark, "retail-pages")
    pages = read_pages(spark, data_dir)
    parsed = api_pages.parsed_pages(pages, ["retail-sales"])
    written = write_table(api_pages.retail_records(pages), f"{output_dir}/records")
    write_table(api_pages.quarantine(parsed), f"{output_dir}/quarantine")
    return written.select(*RECORD_COLUMNS)


def latest_revisions(records: DataFrame) -> DataFrame:
    """The newest revision of each (period, area, sector) value."""
    keyed = records.where(F.col("period").isNotNull() & F.col("stateid").isNotNull() & F.col("sectorid").isNotNull())
    return latest_per_key(keyed.select(*RECORD_COLUMNS), KEY, REVISION_ORDER)


SERIES_COLUMNS = KEY + ("price", "revenue", "sales", "customers", "response_id", "fetched_at")


def merge_electricity_revisions(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Upsert the newest revision of every value from the saved pages into a series table.

    The batch form applies all pages in one merge; the streaming form in
    ``verdigris.streaming.revisions`` applies arriving pages batch by batch
    and resumes from its checkpoint.
    """
    table = UpsertTable(spark, table_path or fresh_dir(spark, "retail-series"), KEY, REVISION_ORDER)
    table.merge(latest_revisions(api_pages.retail_records(read_pages(spark, data_dir))))
    return table.current().select(*SERIES_COLUMNS)


#: Panel values are rounded to three decimals, so smaller differences say nothing.
TOLERANCE = 0.00075


def differences(panel: DataFrame, current: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Values of ``current`` that ``panel`` contradicts or lacks, one row per record key and measure.

    ``reason`` is "no record" if the panel has no record of that key, "no value" if
    its value is null, and "revised" if the two differ by more than ``tolerance``.
    Null values of ``current`` and records that only the panel has give no rows.
    """
    values = lambda name: F.struct(*[F.col(m).cast("double").alias(m) for m in MEASURES]).alias(name)
    once = panel.groupBy(*KEY).agg(*[F.first(m).alias(m) for m in MEASURES]).select(*KEY, values("_panel"))
    both = current.select(*KEY, "response_id", values("_current")).join(once, list(KEY), "left")
    each = F.array(*[F.struct(F.lit(m).alias("measure"), F.col("_panel")[m].alias("panel_value"), F.col("_current")[m].alias("current_value")) for m in MEASURES])
    rows = both.select(*KEY, "response_id", F.col("_panel").isNull().alias("_missing"), F.inline(each)).where("current_value is not null")
    change = F.col("current_value") - F.col("panel_value")
    reason = F.when(F.col("_missing"), "no record").when(F.col("panel_value").isNull(), "no value").when(F.abs(change) > tolerance, "revised")
    return rows.select(*KEY, "measure", "panel_value", "current_value", change.alias("change"), reason.alias("reason"), "response_id").where("reason is not null")


def reconcile_electricity_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly panel values that the newest saved revisions contradict or that the panel lacks."""
    current = merge_electricity_revisions(spark, data_dir).where(F.col("period").rlike(r"^[0-9]{4}-[0-9]{2}$"))
    return differences(read_retail(spark, data_dir), current)


def versions(revisions: DataFrame) -> DataFrame:
    """The values that each record key has had, with the time from which and until which they were current.

    ``revisions`` holds one row per key and ``fetched_at``.  Successive revisions
    with equal values are one version; a value that returns later is a new one.
    """
    of_key = Window.partitionBy(*KEY).orderBy("fetched_at")
    values = F.struct(*MEASURES)
    changed = revisions.withColumn("_before", F.lag(values).over(of_key)).where(~values.eqNullSafe(F.col("_before")))
    return changed.select(
        *KEY, F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(of_key).alias("valid_to"), *MEASURES, "response_id"
    )


def add_to_history(pages: DataFrame, path: str, merge: str | None = None) -> DataFrame:
    """Add saved pages to the history of retail-sales values stored at ``path`` and return the whole history.

    ``path/revisions`` keeps the last record of each key and download time, and
    ``path/versions`` what follows from them, in a partition for each year of the
    series.  Only the years in ``pages`` are worked out again, from all their
    revisions, so a page that arrives late corrects the versions around it, and a
    page that arrives twice changes nothing.
    """
    spark = pages.sparkSession
    records = api_pages.retail_records(pages).select(*RECORD_COLUMNS).dropna(subset=list(KEY))
    new = materialize(records.withColumn("year", F.substring("period", 1, 4)), "new-revisions")
    table = UpsertTable(spark, f"{path}/revisions", (*KEY, "fetched_at"), ("response_id", "position"))
    table.merge(new, merge)
    known = table.current_or(new).join(F.broadcast(new.select("year").distinct()), "year", "left_semi")
    found = versions(known).withColumn("year", F.substring("period", 1, 4))
    found.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(f"{path}/versions")
    return spark.read.schema(found.schema).parquet(f"{path}/versions").drop("year")


def electricity_revision_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Every value that each retail-sales record has had in the saved pages, with the time it was current."""
    return add_to_history(read_pages(spark, data_dir), path or fresh_dir(spark, "retail-history"))


GENERATION_KEY = ("dataset", "period", "location", "fueltypeid", "plant_code")


def query_generation_series(
    spark: SparkSession, data_dir: str, fuels=None, areas=None, frequency=None, start=None, end=None,
) -> DataFrame:
    """Parameterised slice of generation records from the operational and facility pages.

    Uses the newest revision of each (dataset, period, location, fuel, plant)
    value.  ``fuels`` and ``areas`` are lists of fuel type and location codes
    (None for all), ``frequency`` picks 'monthly' or 'annual' periods, and
    inclusive ``start``/``end`` bounds compare period text ('2019' covers
    the whole year).
    """
    recs = api_pages.generation_records(read_pages(spark, data_dir))
    recs = recs.where(F.col("period").isNotNull() & F.col("location").isNotNull() & F.col("fueltypeid").isNotNull())
    if fuels is not None:
        recs = recs.where(F.col("fueltypeid").isin(*fuels))
    if areas is not None:
        recs = recs.where(F.col("location").isin(*areas))
    if frequency == "annual":
        recs = recs.where(F.length("period") == 4)
    elif frequency == "monthly":
        recs = recs.where(F.length("period") == 7)
    elif frequency is not None:
        raise ValueError("frequency must be 'monthly' or 'annual'")
    if start is not None:
        recs = recs.where(F.col("period") >= start)
    if end is not None:
        recs = recs.where(F.substring("period", 1, len(end)) <= end)
    latest = latest_per_key(
        recs.select(*GENERATION_KEY, "state_description", "generation", "generation_units", "plant_name",
                    "fetched_at", "response_id", "position"),
        GENERATION_KEY, REVISION_ORDER,
    )
    return latest.select(*GENERATION_KEY, "plant_name", "state_description", "generation",
                         "generation_units", "response_id", "fetched_at")


# ------------------------------------------------------------- DuckDB statements
# DuckDB statements of the jobs above over the raw tables (registered as
# views under their table names), used to check the jobs' results.

_ANNUAL_STATE_POINTS_SQL = """
once AS (
  SELECT period, stateid, sectorid, any_value(revenue) AS revenue, any_value(sales) AS sales,
         any_value(customers) AS customers
  FROM retail_electricity {where}
  GROUP BY period, stateid, sectorid),
annual AS (
  SELECT substr(period, 1, 4) AS period, stateid, sectorid, sum(revenue) AS revenue, sum(sales) AS sales,
         avg(customers) AS customers, count(*) AS n_months
  FROM once GROUP BY substr(period, 1, 4), stateid, sectorid),
pts AS (
  SELECT period, stateid, sectorid,
         CASE WHEN sales <> 0 THEN 100 * revenue / sales END AS price, revenue, sales, customers
  FROM annual WHERE stateid IN (SELECT stateid FROM areas WHERE area_type = 'state'))
"""

_RES_2019_POINTS_SQL = _ANNUAL_STATE_POINTS_SQL.format(
    where="WHERE sectorid = 'RES' AND period >= '2019-01' AND period <= '2019-12'")
_ALL_POINTS_SQL = _ANNUAL_STATE_POINTS_SQL.format(where="")

_PAIRS_SQL = """
pairs AS (
  SELECT {keys} 'price' AS x, 'revenue' AS y, price AS xv, revenue AS yv FROM pts
  UNION ALL SELECT {keys} 'price', 'customers', price, CAST(customers AS DOUBLE) FROM pts
  UNION ALL SELECT {keys} 'revenue', 'customers', revenue, CAST(customers AS DOUBLE) FROM pts),
sums AS (
  SELECT {keys} x, y, regr_count(yv, xv) AS n, regr_sxx(yv, xv) AS sxx, regr_syy(yv, xv) AS syy,
         regr_sxy(yv, xv) AS sxy
  FROM pairs GROUP BY {keys} x, y),
corr AS (
  SELECT {keys} x, y, CAST(n AS BIGINT) AS n,
         CASE WHEN n >= 2 AND sxx > 0 AND syy > 0
              THEN greatest(-1.0, least(1.0, sxy / sqrt(sxx * syy))) END AS r
  FROM sums)
SELECT {keys} x, y, n, r,
       CASE WHEN n >= 3 AND abs(r) < 1 THEN r * sqrt((n - 2) / (1 - r * r)) END AS t
FROM corr
"""

RESAMPLE_ELECTRICITY_SQL = """
WITH once AS (
  SELECT period, stateid, sectorid, any_value(revenue) AS revenue, any_value(sales) AS sales,
         any_value(customers) AS customers
  FROM retail_electricity GROUP BY period, stateid, sectorid),
annual AS (
  SELECT substr(period, 1, 4) AS period, stateid, sectorid, sum(revenue) AS revenue, sum(sales) AS sales,
         avg(customers) AS customers, count(*) AS n_months
  FROM once GROUP BY substr(period, 1, 4), stateid, sectorid)
SELECT period, stateid, sectorid, CASE WHEN sales <> 0 THEN 100 * revenue / sales END AS price,
       revenue, sales, customers, n_months
FROM annual
"""

QUERY_ELECTRICITY_SERIES_SQL = """
WITH once AS (
  SELECT period, stateid, sectorid, any_value(revenue) AS revenue, any_value(sales) AS sales,
         any_value(customers) AS customers
  FROM retail_electricity
  WHERE sectorid = 'RES' AND period >= '2015-01' AND period <= '2019-12'
  GROUP BY period, stateid, sectorid),
annual AS (
  SELECT substr(period, 1, 4) AS period, stateid, sectorid, sum(revenue) AS revenue, sum(sales) AS sales,
         avg(customers) AS customers
  FROM once GROUP BY substr(period, 1, 4), stateid, sectorid)
SELECT period, stateid, sectorid, CASE WHEN sales <> 0 THEN 100 * revenue / sales END AS price,
       revenue, sales, customers
FROM annual
ORDER BY price DESC NULLS LAST, period, stateid, sectorid
"""

KEEP_STATE_ROWS_SQL = """
SELECT period, stateid, sectorid, any_value(customers) AS customers, any_value(price) AS price,
       any_value(revenue) AS revenue, any_value(sales) AS sales, any_value(price_units) AS price_units
FROM retail_electricity
WHERE stateid IN (SELECT stateid FROM areas WHERE area_type = 'state')
GROUP BY period, stateid, sectorid
"""

STATE_ELECTRICITY_CORRELATIONS_SQL = "WITH " + _RES_2019_POINTS_SQL + "," + _PAIRS_SQL.format(keys="")

CORRELATIONS_BY_SECTOR_YEAR_SQL = (
    "WITH " + _ALL_POINTS_SQL.replace("SELECT period, stateid, sectorid,\n         CASE",
                                      "SELECT period AS year, stateid, sectorid,\n         CASE")
    + "," + _PAIRS_SQL.format(keys="sectorid, year,")
)

ELECTRICITY_PAIR_POINTS_SQL = "WITH " + _RES_2019_POINTS_SQL + """,
pairs AS (
  SELECT 'price' AS x_name, 'revenue' AS y_name, stateid, price AS x, revenue AS y FROM pts
  UNION ALL SELECT 'price', 'customers', stateid, price, CAST(customers AS DOUBLE) FROM pts
  UNION ALL SELECT 'revenue', 'customers', stateid, revenue, CAST(customers AS DOUBLE) FROM pts)
SELECT x_name, y_name, stateid, x, y FROM pairs WHERE x IS NOT NULL AND y IS NOT NULL
"""

ELECTRICITY_SCALED_POINTS_SQL = "WITH " + _RES_2019_POINTS_SQL + """,
bounds AS (SELECT min(price) AS lo, max(price) AS hi FROM pts)
SELECT stateid, revenue AS x, CAST(customers AS DOUBLE) AS y, price AS z,
       CASE WHEN price IS NOT NULL AND hi <> lo THEN (price - lo) / (hi - lo) END AS z_scaled
FROM pts, bounds
"""

ELECTRICITY_MEASURE_DENSITY_SQL = "WITH " + _RES_2019_POINTS_SQL + """,
long AS (
  SELECT 'price' AS measure, price AS value FROM pts
  UNION ALL SELECT 'revenue', revenue FROM pts
  UNION ALL SELECT 'customers', CAST(customers AS DOUBLE) FROM pts),
stats AS (
  SELECT measure, count(*) AS n, stddev_samp(value) AS sd, quantile_cont(value, 0.25) AS q1,
         quantile_cont(value, 0.75) AS q3, min(value) AS lo, max(value) AS hi
  FROM long WHERE value IS NOT NULL GROUP BY measure
  HAVING count(*) >= 2 AND stddev_samp(value) > 0),
bands AS (
  SELECT measure, n, lo, (hi - lo) / 511.0 AS step,
         0.9 * (CASE WHEN q3 - q1 > 0 THEN least(sd, (q3 - q1) / 1.34) ELSE sd END) * pow(n, -0.2) AS bw
  FROM stats),
grid AS (SELECT measure, n, bw, CAST(i AS INTEGER) AS point_idx, lo + i * step AS x FROM bands, range(512) t(i))
SELECT g.measure, g.point_idx, g.x,
       sum(exp(-0.5 * pow((g.x - l.value) / g.bw, 2)) / sqrt(2 * pi())) / (g.n * g.bw) AS density
FROM grid g JOIN long l ON l.measure = g.measure AND l.value IS NOT NULL
GROUP BY g.measure, g.point_idx, g.x, g.n, g.bw
"""

_RETAIL_RECORDS_SQL = """
pages AS (
  SELECT response_id, fetched_at, json_extract(body, '$.response.data') AS data
  FROM power_responses
  WHERE dataset = 'retail-sales' AND status = 200 AND json_valid(body)),
arrays AS (SELECT * FROM pages WHERE json_type(data) = 'ARRAY'),
elements AS (
  SELECT response_id, fetched_at, data, unnest(range(CAST(json_array_length(data) AS BIGINT))) AS position
  FROM arrays),
fields AS (
  SELECT response_id, CAST(position AS INTEGER) AS position, fetched_at,
         json_extract(data, '$[' || position || ']') AS record
  FROM elements),
typed AS (
  SELECT response_id, position, fetched_at,
         json_extract_string(record, '$.period') AS period,
         json_extract_string(record, '$.stateid') AS stateid,
         json_extract_string(record, '$.sectorid') AS sectorid,
         TRY_CAST(json_extract_string(record, '$.price') AS DOUBLE) AS price,
         TRY_CAST(json_extract_string(record, '$.revenue') AS DOUBLE) AS revenue,
         TRY_CAST(json_extract_string(record, '$.sales') AS DOUBLE) AS sales,
         TRY_CAST(json_extract_string(record, '$.customers') AS DOUBLE) AS customers_value
  FROM fields),
records AS (
  SELECT response_id, position, fetched_at, period, stateid, sectorid, price, revenue, sales,
         CASE WHEN customers_value = floor(customers_value) THEN CAST(customers_value AS BIGINT) END AS customers
  FROM typed)
"""

INGEST_API_RESPONSES_SQL = "WITH " + _RETAIL_RECORDS_SQL + """
SELECT response_id, position, fetched_at, period, stateid, sectorid, price, revenue, sales, customers FROM records
"""

MERGE_ELECTRICITY_REVISIONS_SQL = "WITH " + _RETAIL_RECORDS_SQL + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY period, stateid, sectorid
                               ORDER BY fetched_at DESC, response_id DESC, position DESC) AS rn
  FROM records WHERE period IS NOT NULL AND stateid IS NOT NULL AND sectorid IS NOT NULL)
SELECT period, stateid, sectorid, price, revenue, sales, customers, response_id, fetched_at FROM ranked WHERE rn = 1
"""

ELECTRICITY_PRICE_CHANGES_SQL = "WITH " + _ALL_POINTS_SQL + """,
series AS (
  SELECT stateid, sectorid, period AS year, price,
         lag(period) OVER (PARTITION BY stateid, sectorid ORDER BY period) AS prev_year,
         lag(price) OVER (PARTITION BY stateid, sectorid ORDER BY period) AS previous_price
  FROM pts)
SELECT stateid, sectorid, year, price, previous_price, price - previous_price AS change,
       CASE WHEN previous_price <> 0 THEN (price - previous_price) / previous_price * 100 END AS pct_change
FROM series WHERE CAST(prev_year AS INTEGER) = CAST(year AS INTEGER) - 1
"""

QUERY_GENERATION_SERIES_SQL = """
WITH pages AS (
  SELECT response_id, dataset, fetched_at, json_extract(body, '$.response.data') AS data
  FROM power_responses
  WHERE dataset IN ('electric-power-operational-data', 'facility-fuel') AND status = 200 AND json_valid(body)),
elements AS (
  SELECT response_id, dataset, fetched_at, data, unnest(range(CAST(json_array_length(data) AS BIGINT))) AS position
  FROM pages WHERE json_type(data) = 'ARRAY'),
records AS (
  SELECT response_id, dataset, fetched_at, position, json_extract(data, '$[' || position || ']') AS r FROM elements),
typed AS (
  SELECT dataset, json_extract_string(r, '$.period') AS period, json_extract_string(r, '$.location') AS location,
         json_extract_string(r, '$.fueltypeid') AS fueltypeid, json_extract_string(r, '$.plantCode') AS plant_code,
         json_extract_string(r, '$.plantName') AS plant_name,
         json_extract_string(r, '$.stateDescription') AS state_description,
         TRY_CAST(json_extract_string(r, '$.generation') AS DOUBLE) AS generation,
         json_extract_string(r, '$."generation-units"') AS generation_units,
         response_id, fetched_at, position
  FROM records),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dataset, period, location, fueltypeid, plant_code
                               ORDER BY fetched_at DESC, response_id DESC, position DESC) AS rn
  FROM typed WHERE period IS NOT NULL AND location IS NOT NULL AND fueltypeid IS NOT NULL)
SELECT dataset, period, location, fueltypeid, plant_code, plant_name, state_description, generation,
       generation_units, response_id, fetched_at
FROM ranked WHERE rn = 1
"""
