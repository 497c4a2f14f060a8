"""The current register of patents, merged from workbooks as they are delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdigris.operators.latest import UpsertTable, batch_name, write_partition
from verdigris.sources.workbooks import excel_date, parse_workbooks
from verdigris.storage import fresh_dir, materialize
from verdigris.streaming.common import run_available, table_stream

REQUIRED = ("Publication Number", "Title (English)", "Title - DWPI", "Abstract (English)")
DELIVERY_ORDER = ("received_at", "workbook_id", "sheet_row")
REGISTER = (
    "publication_number string, title_english string, title_dwpi string, abstract_english string, "
    "priority_date date, assignee string, workbook_id bigint"
)


def delivered_patents(parsed: DataFrame) -> DataFrame:
    """Register rows of parsed workbooks, with what orders deliveries; empty cells are null."""
    cell = lambda heading: F.nullif(F.col("cells")[heading], F.lit(""))
    day = F.when(cell("Priority Date").rlike(r"^[0-9]+(\.[0-9]+)?$"), cell("Priority Date"))
    return parsed.where("error is null").select(
        *[cell(heading).alias(name) for heading, name in zip(REQUIRED, ("publication_number", "title_english", "title_dwpi", "abstract_english"))],
        excel_date(day).alias("priority_date"), cell("Assignee/Applicant").alias("assignee"), *DELIVERY_ORDER,
    ).where("publication_number is not null")


def merge_patent_workbooks(spark: SparkSession, data_dir: str, register_dir: str | None = None) -> DataFrame:
    """One row per publication number: its last row in the newest workbook that has it.

    Workbooks that ``register_dir`` hasn't seen are merged into its ``table``.
    Those that are cut short or lack a required heading give no rows and go to its
    ``quarantine``, with the reason.
    """
    register_dir = register_dir or fresh_dir(spark, "patent-register")
    table = UpsertTable(spark, f"{register_dir}/table", ["publication_number"], DELIVERY_ORDER)

    def merge(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(batch.sparkSession, batch_id)
        files = batch.select(F.col("workbook_id").cast("string").alias("path"), "content")
        delivered = batch.select("workbook_id", "received_at")
        rows = parse_workbooks(files, REQUIRED).withColumn("workbook_id", F.col("source_file").cast("long"))
        parsed = materialize(rows.join(delivered, "workbook_id"), "delivered-workbooks")
        failed = parsed.where("error is not null").select("workbook_id", "received_at", F.col("error").alias("reason"))
        write_partition(failed, f"{register_dir}/quarantine", merge=name)
        table.merge(delivered_patents(parsed), name)

    books = table_stream(spark, data_dir, "patent_workbooks").select("workbook_id", "received_at", "content")
    run_available(books.writeStream.foreachBatch(merge), f"{register_dir}/checkpoint")
    none_yet = spark.createDataFrame([], REGISTER)
    return table.current_or(none_yet).select(*none_yet.columns)
