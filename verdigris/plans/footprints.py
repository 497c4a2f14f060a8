"""Carbon footprints from questionnaire answers.

The questionnaire asks each respondent for a home energy type, a transport
mode with miles or weekly trips, and the materials they recycle.  These jobs
validate every submitted answer with the questionnaire's own rules, turn
valid answers into yearly home, transport and waste emissions, and report
them per answer, per respondent and per region.

Every answer is independent, so the per-answer work is a single narrow stage
of native expressions; the only shuffles are the de-duplication of
redelivered submissions by ``answer_id`` and the per-region or
per-respondent aggregations, all of which aggregate partially before the
shuffle (a region holding a tenth of the rows costs one partial row per
task).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdigris.functions import emissions as em
from verdigris.functions import validation as v
from verdigris.functions.numbers import plain_decimal, round2, thousands2
from verdigris.operators.latest import UpsertTable, latest_per_key
from verdigris.sources.sinks import write_json_lines, write_table
from verdigris.sources.tables import read_table
from verdigris.storage import fresh_dir

ANSWER_COLUMNS = (
    "answer_id", "respondent_id", "region_code", "submitted_at", "received_at",
    "home_energy", "transport", "amount", "recycling", "export_answer", "report_name",
)
CHECKS = (
    ("home_energy", "home_ok"),
    ("transport", "transport_ok"),
    ("amount", "amount_ok"),
    ("recycling", "recycling_ok"),
)


def read_answers(spark: SparkSession, data_dir: str, distinct: bool = True) -> DataFrame:
    """Submissions, each once; a redelivered submission repeats its whole row.

    With ``distinct=False`` the copies are kept, for jobs whose own
    aggregation already absorbs identical rows (the latest answer per
    respondent), which saves a full shuffle on ``answer_id``.
    """
    answers = read_table(spark, data_dir, "footprint_answers", ANSWER_COLUMNS)
    return answers.dropDuplicates(["answer_id"]) if distinct else answers


def _share(component: Column, total: Column) -> Column:
    return F.when(total != 0, round2(F.lit(100.0) * round2(component) / total))


def assess(answers: DataFrame, factors: em.EmissionFactors = em.EmissionFactors()) -> DataFrame:
    """Add checks, components, total and shares to each answer row.

    Invalid answers keep null numbers and name their failing fields in
    ``errors``; the component columns of the separate emission reports
    (``energy``, ``mode``, ``amount_value``, ``recycled``, ``credit``) are
    kept for the jobs that need them.
    """
    energy = F.lower("home_energy")
    mode = F.lower("transport")
    recycled = F.lower("recycling")
    checked = answers.select(
        "*",
        v.choice_ok(F.col("home_energy"), v.HOME_CHOICES).alias("home_ok"),
        v.choice_ok(F.col("transport"), v.TRANSPORT_CHOICES).alias("transport_ok"),
        v.number_ok(F.col("amount")).alias("amount_ok"),
        v.list_ok(F.col("recycling")).alias("recycling_ok"),
        energy.alias("energy"),
        mode.alias("mode"),
        v.number_value(F.col("amount")).alias("amount_value"),
        recycled.alias("recycled"),
    )
    valid = F.col("home_ok") & F.col("transport_ok") & F.col("amount_ok") & F.col("recycling_ok")
    errors = F.concat_ws(",", *[F.when(~F.col(ok), F.lit(name)) for name, ok in CHECKS])
    credit = em.recycling_credit(F.col("recycled"), factors)
    parts = checked.select(
        "*",
        valid.alias("valid"),
        F.when(~valid, errors).alias("errors"),
        em.home_emissions(F.col("energy"), factors).alias("home_raw"),
        em.transport_emissions(F.col("mode"), F.col("amount_value"), factors).alias("transport_raw"),
        credit.alias("credit"),
        em.waste_emissions(credit).alias("waste_raw"),
        em.waste_selection(F.col("recycled")).alias("waste_selection"),
    )
    out = parts.select(
        "*",
        F.when(F.col("valid"), F.col("home_raw")).alias("home"),
        F.when(F.col("valid"), F.col("transport_raw")).alias("transport_value"),
        F.when(F.col("valid"), F.col("waste_raw")).alias("waste"),
    ).withColumn("total", (F.col("home") + F.col("transport_value")) + F.col("waste"))
    return out.select(
        "*",
        _share(F.col("home"), F.col("total")).alias("home_share"),
        _share(F.col("transport_value"), F.col("total")).alias("transport_share"),
        _share(F.col("waste"), F.col("total")).alias("waste_share"),
    )


FOOTPRINT_COLUMNS = (
    "answer_id", "respondent_id", "region_code", "valid", "errors", "home",
    "transport", "waste", "total", "home_share", "transport_share", "waste_share",
)


def footprints(answers: DataFrame, factors: em.EmissionFactors = em.EmissionFactors()) -> DataFrame:
    """The footprint table: one row per answer, null numbers when invalid."""
    return assess(answers, factors).drop("transport").withColumnRenamed(
        "transport_value", "transport").select(*FOOTPRINT_COLUMNS)


def footprints_of_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The footprint table of the stored answers, without writing it."""
    return footprints(read_answers(spark, data_dir))


# ---------------------------------------------------------------- queries

def validate_footprint_answers(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Check every answer field; invalid answers also go to a quarantine table."""
    checked = assess(read_answers(spark, data_dir)).select(
        "answer_id", "home_ok", "transport_ok", "amount_ok", "recycling_ok", "valid", "errors"
    )
    quarantine_path = quarantine_path or fresh_dir(spark, "footprint-quarantine")
    write_table(checked.where(~F.col("valid")), quarantine_path)
    return checked


def home_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly home energy emissions of each answer from its energy type."""
    return assess(read_answers(spark, data_dir)).select(
        "answer_id", "energy", F.col("home_raw").alias("home")
    )


def transport_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly transport emissions: car miles (0 meaning the average) or weekly transit trips."""
    return assess(read_answers(spark, data_dir)).select(
        "answer_id", "mode", F.col("amount_value").alias("amount"), F.col("transport_raw").alias("transport")
    )


def waste_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly waste emissions: the baseline plus a credit per recycled material."""
    return assess(read_answers(spark, data_dir)).where(F.col("recycled").isNotNull()).select(
        "answer_id", F.col("waste_selection").alias("selection"), "credit", F.col("waste_raw").alias("waste")
    )


def assess_footprints(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validated footprints of every answer, written as a table with a quarantine of invalid answers."""
    output_dir = output_dir or fresh_dir(spark, "footprints")
    table = write_table(footprints(read_answers(spark, data_dir)), f"{output_dir}/footprints")
    write_table(table.where(~F.col("valid")).select("answer_id", "errors"), f"{output_dir}/quarantine")
    return table


COMPONENTS = (
    # (component name, selection column, value column, report label)
    ("home_energy", "energy", "home", "home energy"),
    ("transport", "mode", "transport_value", "transportation"),
    ("waste", "waste_selection", "waste", "waste"),
)


def _component(selection: str, value: str) -> Column:
    """Selection, amount rounded to the cent and share text of one component."""
    amount = round2(F.col(value))
    total = F.col("total")
    share = F.when(total != 0, F.concat(thousands2(F.lit(100.0) * (amount / total)), F.lit("%")))
    return F.struct(F.col(selection).alias("selection"), amount.alias("amount"), share.alias("share"))


def _breakdown(assessed: DataFrame) -> DataFrame:
    rows = F.array(*[
        F.struct(F.lit(name).alias("component"), *[_component(sel, val)[f].alias(f)
                                                   for f in ("selection", "amount", "share")])
        for name, sel, val, _ in COMPONENTS
    ])
    return assessed.where("valid").select("answer_id", F.inline(rows))


def footprint_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid answer, one row per component: selection, amount to the cent and share text."""
    return _breakdown(assess(read_answers(spark, data_dir)))


HOME_SENTENCE = "Your estimated yearly carbon emissions footprint from home energy is {} lbs CO2"
TRANSPORT_SENTENCE = "Your estimated yearly carbon emissions from transportation are {} lbs CO2"
WASTE_SENTENCE = "Your estimated yearly carbon emissions from waste are {} lbs CO2"
TOTAL_SENTENCE = "Your total estimated carbon emissions footprint is {} lbs CO2"


def _sentence(template: str, value: Column) -> Column:
    head, tail = template.split("{}")
    return F.concat(F.lit(head), thousands2(value), F.lit(tail))


def _sentences(assessed: DataFrame) -> DataFrame:
    return assessed.where("valid").select(
        "answer_id",
        _sentence(HOME_SENTENCE, F.col("home")).alias("home_sentence"),
        _sentence(TRANSPORT_SENTENCE, F.col("transport_value")).alias("transport_sentence"),
        _sentence(WASTE_SENTENCE, F.col("waste")).alias("waste_sentence"),
        _sentence(TOTAL_SENTENCE, F.col("total")).alias("total_sentence"),
    )


def footprint_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four sentences stating each valid answer's emissions."""
    return _sentences(assess(read_answers(spark, data_dir)))


REPORT_LINE = ("Based on your selection (", "), your yearly ", " carbon emissions are ",
               " lbs of CO2, which is equal to ", " of your total carbon footprint.\n")


def _report_line(selection: str, value: str, label: str) -> Column:
    a, b, c, d, e = REPORT_LINE
    part = _component(selection, value)
    return F.concat(
        F.lit(a), part["selection"], F.lit(b + label + c),
        plain_decimal(part["amount"]), F.lit(d), part["share"], F.lit(e),
    )


def render_reports(assessed: DataFrame) -> DataFrame:
    """Five-line report text for each valid answer whose export reply is exactly 'yes'."""
    report = F.concat(
        _sentence(TOTAL_SENTENCE, F.col("total")), F.lit("\nBreakdown:\n"),
        *[_report_line(sel, val, label) for _, sel, val, label in COMPONENTS],
    )
    return assessed.where(F.col("valid") & (F.col("export_answer") == "yes")).select(
        "answer_id", "report_name", report.alias("report")
    )


def render_footprint_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report text of every answer that asked for an export."""
    return render_reports(assess(read_answers(spark, data_dir)))


def export_footprint_reports(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write all requested reports as one text dataset, replacing any earlier export."""
    path = path or fresh_dir(spark, "footprint-reports")
    reports = render_footprint_reports(spark, data_dir).select(
        "answer_id", F.concat(F.col("report_name"), F.lit(".txt")).alias("file_name"), "report"
    )
    return write_json_lines(reports, path, mode="overwrite")


def footprint_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many answers fail each check, and the share of all answers."""
    checked = assess(read_answers(spark, data_dir))
    counts = checked.agg(
        F.count("*").alias("n"),
        *[F.count_if(~F.col(ok)).alias(name) for name, ok in CHECKS],
        F.count_if(~F.col("valid")).alias("any"),
    )
    fields = [name for name, _ in CHECKS] + ["any"]
    long = counts.select(
        "n", F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("n_failed")) for f in fields]))
    )
    return long.select("field", "n_failed", F.try_divide(F.col("n_failed"), F.col("n")).alias("share"))


LATEST_ORDER = ("submitted_at", "received_at", "answer_id")
LATEST_COLUMNS = ("respondent_id", "answer_id", "submitted_at", "region_code", "home", "transport", "waste", "total")


def current_footprints(assessed: DataFrame) -> DataFrame:
    """Per respondent, the valid answer submitted last (then received last, then largest id).

    Redelivered copies of an answer are identical rows and tie exactly, so
    ``assessed`` may still contain them.
    """
    valid = assessed.where("valid").select(
        "respondent_id", "answer_id", "submitted_at", "received_at", "region_code", "home",
        F.col("transport_value").alias("transport"), "waste", "total",
        "home_share", "transport_share", "waste_share",
    )
    return latest_per_key(valid, ["respondent_id"], LATEST_ORDER)


def latest_footprint_per_respondent(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Current footprint per respondent, merged into a persistent respondent table.

    The batch form folds every answer in with one merge; the
    streaming form (``verdigris.streaming.footprints``) folds each arriving
    micro-batch in and resumes from its checkpoint.
    """
    table = UpsertTable(spark, table_path or fresh_dir(spark, "respondents"), ["respondent_id"], LATEST_ORDER)
    table.merge(current_footprints(assess(read_answers(spark, data_dir, distinct=False))))
    return table.current().select(*LATEST_COLUMNS)


STEPS = (("save_home", "home_energy"), ("save_transport", "transport"), ("save_waste", "recycling"))


def footprint_reduction_options(spark: SparkSession, data_dir: str,
                                factors: em.EmissionFactors = em.EmissionFactors()) -> DataFrame:
    """What each respondent would save with the cleanest home energy, by train, or by recycling everything.

    ``best_step`` is the largest saving, the first of equal ones, or 'none' where
    nothing can be saved.  ``lowest_total`` is the footprint after all three steps.
    """
    valid = assess(read_answers(spark, data_dir, distinct=False), factors).where("valid").select(
        "respondent_id", *LATEST_ORDER, "home", F.col("transport_value").alias("transport"), "waste", "total",
        em.yearly_miles(F.col("mode"), F.col("amount_value")).alias("miles"),
    )
    least_waste = em.waste_emissions(em.recycling_credit(F.lit(",".join(item for item, _ in factors.recycling)), factors))
    saved = {
        "save_home": F.col("home") - min(factors.home.values()),
        "save_transport": F.col("transport") - F.col("miles") * factors.transport["train"],
        "save_waste": F.col("waste") - least_waste,
    }
    current = latest_per_key(valid, ["respondent_id"], LATEST_ORDER).select(
        "respondent_id", "total", *[F.greatest(round2(value), F.lit(0.0)).alias(name) for name, value in saved.items()]
    )
    most = F.greatest(*saved)
    best = F.coalesce(*[F.when((most > 0) & (F.col(name) == most), step) for name, step in STEPS], F.lit("none"))
    return current.select(
        "respondent_id", "total", *saved, best.alias("best_step"),
        (F.col("total") - F.col("save_home") - F.col("save_transport") - F.col("save_waste")).alias("lowest_total"),
    )


def footprint_progress_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the footprints of people who started in the same quarter change, and how many of them still answer.

    A respondent's last valid answer of a quarter counts.  ``avg_change`` compares
    those who answered in a quarter with their own first quarter.
    """
    quarter = F.trunc(F.col("submitted_at").cast("date"), "quarter")
    valid = assess(read_answers(spark, data_dir, distinct=False)).where("valid").select(
        "respondent_id", quarter.alias("quarter"), *LATEST_ORDER, "total"
    )
    answers = latest_per_key(valid, ["respondent_id", "quarter"], LATEST_ORDER)
    own = Window.partitionBy("respondent_id").orderBy("quarter")
    since = lambda day: F.year(day) * 4 + F.quarter(day)
    followed = answers.select(
        "quarter", "total", F.first("quarter").over(own).alias("cohort"), F.first("total").over(own).alias("first_total")
    )
    active = followed.groupBy("cohort", (since("quarter") - since("cohort")).alias("quarters_since")).agg(
        F.count("*").alias("n_active"), F.avg("total").alias("avg_total"),
        F.avg(F.col("total") - F.col("first_total")).alias("avg_change"),
    )
    started = F.max(F.when(F.col("quarters_since") == 0, F.col("n_active"))).over(Window.partitionBy("cohort"))
    return active.select("cohort", "quarters_since", started.alias("n_cohort"), "n_active", "avg_total", "avg_change")


def regional_footprint_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, mean current footprint and mean component shares among respondents."""
    current = current_footprints(assess(read_answers(spark, data_dir, distinct=False)))
    return current.groupBy("region_code").agg(
        F.count("*").alias("respondents"),
        F.avg("total").alias("avg_total"),
        F.avg("home_share").alias("avg_home_share"),
        F.avg("transport_share").alias("avg_transport_share"),
        F.avg("waste_share").alias("avg_waste_share"),
    )


def approx_footprint_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of valid totals per region (rank error about n / accuracy)."""
    valid = assess(read_answers(spark, data_dir)).where("valid")
    q = F.percentile_approx("total", [0.5, 0.9], accuracy)
    return valid.groupBy("region_code").agg(F.count("*").alias("n"), q.alias("q")).select(
        "region_code", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


# ------------------------------------------------------------- DuckDB statements
# DuckDB statements of the jobs above over the raw footprint_answers table,
# used to check the jobs' results.  Rounding to cents goes through
# format('{:.2f}'), which rounds the exact binary value like Python.

_ASSESSED_SQL = r"""
answers AS (SELECT DISTINCT * FROM footprint_answers),
checked AS (
  SELECT *, lower(home_energy) AS energy, lower(transport) AS mode, lower(recycling) AS recycled,
    coalesce(lower(home_energy) IN ('natural gas', 'electricity', 'fuel oil', 'propane'), false) AS home_ok,
    coalesce(lower(transport) IN ('car', 'bus', 'train'), false) AS transport_ok,
    coalesce(regexp_full_match(amount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(amount AS DOUBLE)), false) AS amount_ok,
    coalesce(list_bool_and(list_transform(list_distinct(string_split(lower(recycling), ',')),
             lambda i: i IN ('metal', 'plastic', 'glass', 'paper', 'none'))), false) AS recycling_ok
  FROM answers),
parts AS (
  SELECT *, home_ok AND transport_ok AND amount_ok AND recycling_ok AS valid,
    CASE WHEN amount_ok THEN CAST(amount AS DOUBLE) END AS amount_value,
    CASE energy WHEN 'natural gas' THEN 3070.86::DOUBLE WHEN 'electricity' THEN 5455.25::DOUBLE
                WHEN 'fuel oil' THEN 4848.18::DOUBLE WHEN 'propane' THEN 2243.45::DOUBLE
                ELSE 0.0::DOUBLE END AS home_raw,
    CASE WHEN recycled IS NULL THEN NULL WHEN recycled = 'none' THEN 0.0::DOUBLE
         ELSE (((0.0::DOUBLE + CASE WHEN contains(recycled, 'metal') THEN -89.38::DOUBLE ELSE 0.0 END)
                + CASE WHEN contains(recycled, 'plastic') THEN -35.56::DOUBLE ELSE 0.0 END)
                + CASE WHEN contains(recycled, 'glass') THEN -25.38::DOUBLE ELSE 0.0 END)
                + CASE WHEN contains(recycled, 'paper') THEN -140.6::DOUBLE ELSE 0.0 END END AS credit,
    CASE WHEN recycled = 'none' THEN 'baseline waste emissions for one person with no recycling'
         ELSE 'baseline waste minus emissions saved from materials recycled: ' || recycled END AS waste_selection
  FROM checked),
costed AS (
  SELECT *,
    CASE WHEN amount_value IS NULL THEN NULL
         WHEN mode = 'car' THEN (CASE WHEN amount_value = 0 THEN 11398.0::DOUBLE ELSE amount_value END) * 0.91::DOUBLE
         WHEN mode = 'bus' THEN ((amount_value * 7.46::DOUBLE) * 52) * 0.6::DOUBLE
         WHEN mode = 'train' THEN ((amount_value * 7.46::DOUBLE) * 52) * 0.35::DOUBLE
         ELSE 0.0::DOUBLE END AS transport_raw,
    691.5::DOUBLE + credit AS waste_raw,
    CASE WHEN NOT (home_ok AND transport_ok AND amount_ok AND recycling_ok) THEN concat_ws(',',
      CASE WHEN NOT home_ok THEN 'home_energy' END, CASE WHEN NOT transport_ok THEN 'transport' END,
      CASE WHEN NOT amount_ok THEN 'amount' END, CASE WHEN NOT recycling_ok THEN 'recycling' END) END AS errors
  FROM parts),
valued AS (
  SELECT *, CASE WHEN valid THEN home_raw END AS home, CASE WHEN valid THEN transport_raw END AS transport_value,
         CASE WHEN valid THEN waste_raw END AS waste
  FROM costed),
totalled AS (SELECT *, (home + transport_value) + waste AS total FROM valued),
assessed AS (
  SELECT *,
    CASE WHEN total <> 0 THEN CAST(format('{:.2f}', 100.0::DOUBLE * CAST(format('{:.2f}', home) AS DOUBLE) / total) AS DOUBLE) END AS home_share,
    CASE WHEN total <> 0 THEN CAST(format('{:.2f}', 100.0::DOUBLE * CAST(format('{:.2f}', transport_value) AS DOUBLE) / total) AS DOUBLE) END AS transport_share,
    CASE WHEN total <> 0 THEN CAST(format('{:.2f}', 100.0::DOUBLE * CAST(format('{:.2f}', waste) AS DOUBLE) / total) AS DOUBLE) END AS waste_share
  FROM totalled)
"""

VALIDATE_FOOTPRINT_ANSWERS_SQL = "WITH " + _ASSESSED_SQL + """
SELECT answer_id, home_ok, transport_ok, amount_ok, recycling_ok, valid, errors FROM assessed
"""

HOME_EMISSIONS_SQL = "WITH " + _ASSESSED_SQL + """
SELECT answer_id, energy, home_raw AS home FROM assessed
"""

TRANSPORT_EMISSIONS_SQL = "WITH " + _ASSESSED_SQL + """
SELECT answer_id, mode, amount_value AS amount, transport_raw AS transport FROM assessed
"""

WASTE_EMISSIONS_SQL = "WITH " + _ASSESSED_SQL + """
SELECT answer_id, waste_selection AS selection, credit, waste_raw AS waste FROM assessed WHERE recycled IS NOT NULL
"""

ASSESS_FOOTPRINTS_SQL = "WITH " + _ASSESSED_SQL + """
SELECT answer_id, respondent_id, region_code, valid, errors, home, transport_value AS transport, waste, total,
       home_share, transport_share, waste_share
FROM assessed
"""

_BREAKDOWN_SQL = """
breakdown AS (
  SELECT answer_id, total, 'home_energy' AS component, energy AS selection, home AS value FROM assessed WHERE valid
  UNION ALL SELECT answer_id, total, 'transport', mode, transport_value FROM assessed WHERE valid
  UNION ALL SELECT answer_id, total, 'waste', waste_selection, waste FROM assessed WHERE valid),
rounded AS (SELECT *, CAST(format('{:.2f}', value) AS DOUBLE) AS amount FROM breakdown)
"""

FOOTPRINT_BREAKDOWN_SQL = "WITH " + _ASSESSED_SQL + "," + _BREAKDOWN_SQL + """
SELECT answer_id, component, selection, amount,
       CASE WHEN total <> 0 THEN format('{:,.2f}', 100.0::DOUBLE * (amount / total)) || '%' END AS share
FROM rounded
"""

FOOTPRINT_SENTENCES_SQL = "WITH " + _ASSESSED_SQL + """
SELECT answer_id,
  'Your estimated yearly carbon emissions footprint from home energy is ' || format('{:,.2f}', home) || ' lbs CO2' AS home_sentence,
  'Your estimated yearly carbon emissions from transportation are ' || format('{:,.2f}', transport_value) || ' lbs CO2' AS transport_sentence,
  'Your estimated yearly carbon emissions from waste are ' || format('{:,.2f}', waste) || ' lbs CO2' AS waste_sentence,
  'Your total estimated carbon emissions footprint is ' || format('{:,.2f}', total) || ' lbs CO2' AS total_sentence
FROM assessed WHERE valid
"""

RENDER_FOOTPRINT_REPORTS_SQL = "WITH " + _ASSESSED_SQL + "," + _BREAKDOWN_SQL + """,
lines AS (
  SELECT answer_id, component,
    'Based on your selection (' || selection || '), your yearly '
    || CASE component WHEN 'home_energy' THEN 'home energy' WHEN 'transport' THEN 'transportation' ELSE 'waste' END
    || ' carbon emissions are ' || CAST(amount AS VARCHAR) || ' lbs of CO2, which is equal to '
    || CASE WHEN total <> 0 THEN format('{:,.2f}', 100.0::DOUBLE * (amount / total)) || '%' END
    || ' of your total carbon footprint.' || chr(10) AS line
  FROM rounded)
SELECT a.answer_id, a.report_name,
  'Your total estimated carbon emissions footprint is ' || format('{:,.2f}', a.total) || ' lbs CO2' || chr(10)
  || 'Breakdown:' || chr(10) || h.line || t.line || w.line AS report
FROM assessed a
JOIN lines h ON h.answer_id = a.answer_id AND h.component = 'home_energy'
JOIN lines t ON t.answer_id = a.answer_id AND t.component = 'transport'
JOIN lines w ON w.answer_id = a.answer_id AND w.component = 'waste'
WHERE a.valid AND a.export_answer = 'yes'
"""

FOOTPRINT_ERROR_SUMMARY_SQL = "WITH " + _ASSESSED_SQL + """,
counts AS (
  SELECT count(*) AS n, count_if(NOT home_ok) AS home_energy, count_if(NOT transport_ok) AS transport,
         count_if(NOT amount_ok) AS amount, count_if(NOT recycling_ok) AS recycling, count_if(NOT valid) AS any_field
  FROM assessed),
long AS (
  SELECT 'home_energy' AS field, home_energy AS n_failed, n FROM counts
  UNION ALL SELECT 'transport', transport, n FROM counts
  UNION ALL SELECT 'amount', amount, n FROM counts
  UNION ALL SELECT 'recycling', recycling, n FROM counts
  UNION ALL SELECT 'any', any_field, n FROM counts)
SELECT field, CAST(n_failed AS BIGINT) AS n_failed, n_failed / n AS share FROM long
"""

_CURRENT_SQL = """
current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY respondent_id
                                 ORDER BY submitted_at DESC, received_at DESC, answer_id DESC) AS rn
    FROM assessed WHERE valid) WHERE rn = 1)
"""

LATEST_FOOTPRINT_PER_RESPONDENT_SQL = "WITH " + _ASSESSED_SQL + "," + _CURRENT_SQL + """
SELECT respondent_id, answer_id, submitted_at, region_code, home, transport_value AS transport, waste, total
FROM current
"""

REGIONAL_FOOTPRINT_SUMMARY_SQL = "WITH " + _ASSESSED_SQL + "," + _CURRENT_SQL + """
SELECT region_code, count(*) AS respondents, avg(total) AS avg_total, avg(home_share) AS avg_home_share,
       avg(transport_share) AS avg_transport_share, avg(waste_share) AS avg_waste_share
FROM current GROUP BY region_code
"""

FOOTPRINT_STREAM_BY_REGION_SQL = "WITH " + _ASSESSED_SQL + """
SELECT region_code, count(*) AS n_answers, count_if(valid) AS n_valid,
       sum(CASE WHEN valid THEN total END) AS sum_total, avg(CASE WHEN valid THEN total END) AS avg_total
FROM assessed GROUP BY region_code
"""

EXPORT_FOOTPRINT_REPORTS_SQL = (
    "WITH reports AS (" + RENDER_FOOTPRINT_REPORTS_SQL + ")\n"
    "SELECT answer_id, report_name || '.txt' AS file_name, report FROM reports"
)
