"""Generation mix, accuracy of the saved series over time, and a sales forecast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdigris.operators.latest import latest_per_key
from verdigris.plans import electricity as el
from verdigris.sources import api_pages
from verdigris.storage import materialize

MIX_KEY = ("period", "location", "fueltypeid")


def state_generation_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fuel's generation and its share, by state and period, from the newest saved record of each value.

    Annual and monthly periods are kept apart.  A fuel whose newest record has no
    generation is left out, also where an older one had some.
    """
    records = api_pages.generation_records(el.read_pages(spark, data_dir), ["electric-power-operational-data"])
    keyed = records.dropna(subset=list(MIX_KEY)).select(*MIX_KEY, *el.REVISION_ORDER, "generation")
    newest = latest_per_key(keyed, MIX_KEY, el.REVISION_ORDER).where("generation is not null")
    fuels = el.keep_states(newest.withColumnRenamed("location", "stateid"), el.state_areas(spark, data_dir))
    whole = F.sum("generation").over(Window.partitionBy("period", "stateid"))
    return fuels.select(
        "period", "stateid", F.col("fueltypeid").alias("fuel"), "generation", F.try_divide("generation", whole).alias("share")
    )


# ------------------------------------------------------------- accuracy over time

def _month(time: Column) -> Column:
    """Months since year 0."""
    return F.year(time) * 12 + F.month(time) - 1


def _next_month(time: Column) -> Column:
    """The first month that doesn't start before ``time``."""
    start = F.trunc(time.cast("date"), "month").cast("timestamp_ntz")
    return _month(time) + F.when(start == time, 0).otherwise(1)


def vintage_accuracy(history: DataFrame) -> DataFrame:
    """What ``history`` knew at the start of each month, by sector and measure, against its current values.

    ``history`` holds versions with ``valid_from`` and ``valid_to``.  Versions are
    summed by the months they cover before those are unfolded, so the rows in
    between depend on the number of months, not on the number of keys.
    """
    versions = materialize(history, "versions")
    current = versions.where("valid_to is null").select(*el.KEY, F.struct(*el.MEASURES).alias("_now"))
    values = lambda now: F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("old"), now[m].cast("double").alias("now")) for m in el.MEASURES
    ]))
    began = _month(F.col("valid_from"))
    first, last = versions.agg(F.coalesce(F.min(began), F.lit(0)), F.coalesce(F.max(began), F.lit(0))).first()
    start = F.greatest(_next_month(F.col("valid_from")), F.lit(first + 1))
    end = F.coalesce(_next_month(F.col("valid_to")) - 1, F.lit(last))
    known = versions.join(current, list(el.KEY)).select("sectorid", start.alias("start"), end.alias("end"), values(F.col("_now")))
    change = F.abs(F.col("now") - F.col("old"))
    spans = known.where("old is not null and start <= end").groupBy("sectorid", "measure", "start", "end").agg(
        F.count("*").alias("n_known"), F.count_if(change != 0).alias("n_revised"),
        F.sum(F.try_divide(change, F.abs("old"))).alias("change"), F.count(F.try_divide(change, F.abs("old"))).alias("n_change"),
    )
    months = spans.withColumn("month", F.explode(F.sequence("start", "end"))).groupBy("month", "sectorid", "measure").agg(
        *[F.sum(c).alias(c) for c in ("n_known", "n_revised", "change", "n_change")]
    )
    now = versions.where("valid_to is null").select("sectorid", values(F.struct(*el.MEASURES)))
    counted = now.groupBy("sectorid", "measure").agg(F.count("now").alias("n_current"))
    as_of = F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)).cast("timestamp_ntz")
    return months.join(counted, ["sectorid", "measure"]).select(
        as_of.alias("as_of"), "sectorid", "measure", "n_known", "n_current", "n_revised",
        F.try_divide("change", "n_change").alias("mean_change"),
    )


def electricity_vintage_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How complete and how accurate the saved retail-sales series was at the start of each month."""
    return vintage_accuracy(el.electricity_revision_history(spark, data_dir))


# ------------------------------------------------------------- forecast

def seasonal_forecast(points: DataFrame, months: range, keys) -> DataFrame:
    """``forecast`` of every key for each of ``months``, from a fit of ln(value).

    ``points`` has the keys, a month number ``t`` and a positive ``value``.  The fit is
    by least squares: a level for each calendar month, and a common trend.  Within a
    calendar month the levels cancel out, so the trend follows from sums over each
    month.  The forecast is null if the points don't determine it.
    """
    y, t, keys = F.ln("value"), F.col("t"), list(keys)
    levels = points.groupBy(*keys, (t % 12).alias("season")).agg(
        F.avg(t).alias("mean_t"), F.avg(y).alias("mean_y"), F.regr_sxx(y, t).alias("sxx"), F.regr_sxy(y, t).alias("sxy")
    )
    trend = levels.groupBy(*keys).agg(
        F.try_divide(F.sum("sxy"), F.sum("sxx")).alias("trend"),
        F.map_from_entries(F.collect_list(F.struct("season", F.struct("mean_t", "mean_y")))).alias("levels"),
    )
    each = trend.withColumn("t", F.explode(F.lit(list(months)).cast("array<long>")))
    level = F.try_element_at("levels", F.col("t") % 12)
    return each.select(*keys, "t", F.exp(level["mean_y"] + F.col("trend") * (F.col("t") - level["mean_t"])).alias("forecast"))


def forecast_electricity_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales of each state and sector for the year after the panel, and the error of such a forecast a year ago."""
    series = ["stateid", "sectorid"]
    month = (F.substring("period", 1, 4).try_cast("long") - 2001) * 12 + F.substring("period", 6, 2).try_cast("long") - 1
    points = materialize(el.keep_state_rows(spark, data_dir).where("sales > 0").select(
        *series, month.alias("t"), F.col("sales").alias("value")), "sales")
    last = el.read_retail(spark, data_dir, ["period"]).agg(F.max(month)).first()[0] or 0
    year_after = lambda t: range(t + 1, t + 13)
    tested = points.where(F.col("t") > last - 12)
    past = seasonal_forecast(points.where(F.col("t") <= last - 12), year_after(last - 12), series)
    error = F.abs(F.col("forecast") - F.col("value")) / F.col("value")
    errors = tested.join(past, [*series, "t"], "left").groupBy(*series).agg(
        F.when(F.count("forecast") == F.count("*"), F.avg(error)).alias("backtest_error"))
    period = F.format_string("%04d-%02d", F.floor(F.col("t") / 12) + 2001, F.col("t") % 12 + 1)
    return seasonal_forecast(points, year_after(last), series).join(errors, series, "left").select(
        *series, period.alias("period"), F.col("forecast").alias("sales"), "backtest_error"
    )
