"""Saved pages of the electricity statistics API.

Each page is one row with the HTTP status and the JSON body.  Records sit
under ``response.data``, where ``response`` may be any key of the top-level
object.  Bodies are parsed once into Spark's VARIANT type, so a page is read
in one pass on the executor that holds it and no schema inference job is
needed.  Numbers may arrive quoted; every field is read as text and then
cast, so ``12.3`` and ``"12.3"`` give the same value, and anything but a
finite decimal number gives null.

Pages that are not valid JSON, lack ``response.data`` or carry an error
status produce no records and are routed to a quarantine instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdigris.functions.validation import number_ok, number_value

# Fields of a retail-sales record, under the API's own names.
RETAIL_FIELDS = (
    "period", "stateid", "stateDescription", "sectorid", "sectorName",
    "customers", "price", "revenue", "sales",
    "customers-units", "price-units", "revenue-units", "sales-units",
)
# Fields of a generation record (operational data and facility-fuel pages).
GENERATION_FIELDS = (
    "period", "location", "stateDescription", "fueltypeid", "generation",
    "generation-units", "plantCode", "plantName",
)


def parsed_pages(pages: DataFrame, datasets) -> DataFrame:
    """Pages of ``datasets`` with the body parsed and the record array located."""
    # A repeated key isn't allowed in a VARIANT.  Such a page is read by its fields,
    # where the last value of a key counts, and written again without repeats.  It is
    # read between other text, which isn't valid with anything after the page.
    names = dict.fromkeys((*RETAIL_FIELDS, *GENERATION_FIELDS))
    page = f"struct<response struct<data array<struct<{','.join(f'`{n}` string' for n in names)}>>>>"
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    read = F.from_json(F.concat(F.lit('{"page":'), "body", F.lit(',"end":1}')), f"page {page}, end int", strict)
    plain = F.when(read["end"] == 1, read["page"])
    again = F.when(plain["response"]["data"].isNotNull(), F.to_json(plain))
    body = F.coalesce(F.try_parse_json("body"), F.try_parse_json(again))
    return pages.where(F.col("dataset").isin(*datasets)).select(
        "response_id", "dataset", "request", "fetched_at", "status",
        body.alias("doc"),
    ).withColumn(
        "records", F.try_variant_get("doc", "$.response.data", "array<variant>")
    )


def quarantine(parsed: DataFrame) -> DataFrame:
    """Pages that give no records: error status, invalid JSON, or no ``response.data``."""
    reason = (
        F.when(F.col("status") != 200, F.concat(F.lit("status "), F.col("status").cast("string")))
        .when(F.col("doc").isNull(), F.lit("invalid json"))
        .when(F.col("records").isNull(), F.lit("no response.data"))
    )
    return parsed.select("response_id", "dataset", "fetched_at", "status", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def _field(record: Column, name: str) -> Column:
    return F.try_variant_get(record, f"$['{name}']", "string")


def as_long(text: Column) -> Column:
    """Integer text, or a numeric text with an integral value; otherwise null."""
    d = number_value(text)
    return F.when(number_ok(text), F.coalesce(text.try_cast("bigint"), F.when(d == F.floor(d), d.try_cast("bigint"))))


def records(parsed: DataFrame, fields) -> DataFrame:
    """One row per array element with its 0-based ``position``; all fields as text.

    Field names are returned with hyphens turned into underscores.
    """
    good = parsed.where((F.col("status") == 200) & F.col("records").isNotNull())
    exploded = good.select(
        "response_id", "dataset", "fetched_at",
        F.posexplode("records").alias("position", "record"),
    )
    return exploded.select(
        "response_id", F.col("position").cast("int").alias("position"), "dataset", "fetched_at",
        *[_field(F.col("record"), f).alias(f.replace("-", "_")) for f in fields],
    )


def retail_records(pages: DataFrame) -> DataFrame:
    """Typed retail-sales records of readable pages."""
    raw = records(parsed_pages(pages, ["retail-sales"]), RETAIL_FIELDS)
    return raw.select(
        "response_id", "position", "fetched_at", "period", "stateid", "sectorid",
        number_value(F.col("price")).alias("price"),
        number_value(F.col("revenue")).alias("revenue"),
        number_value(F.col("sales")).alias("sales"),
        as_long(F.col("customers")).alias("customers"),
        F.col("stateDescription").alias("state_description"),
        F.col("sectorName").alias("sector_name"),
        "customers_units", "price_units", "revenue_units", "sales_units",
    )


def generation_records(pages: DataFrame, datasets=("electric-power-operational-data", "facility-fuel")) -> DataFrame:
    """Typed generation records of readable operational and facility pages."""
    raw = records(parsed_pages(pages, list(datasets)), GENERATION_FIELDS)
    return raw.select(
        "response_id", "position", "dataset", "fetched_at", "period", "location",
        F.col("stateDescription").alias("state_description"), "fueltypeid",
        number_value(F.col("generation")).alias("generation"),
        F.col("generation_units"),
        F.col("plantCode").alias("plant_code"),
        F.col("plantName").alias("plant_name"),
    )
