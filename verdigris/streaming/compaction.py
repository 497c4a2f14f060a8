"""Compaction of the tables that streams and upserts keep adding to."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdigris.operators.latest import UpsertTable, read_written
from verdigris.storage import fresh_dir
from verdigris.streaming.footprints import update_respondents
from verdigris.streaming.headlines import update_survivors
from verdigris.streaming.revisions import update_series


def storage_report(table: UpsertTable, name: str, changed: str) -> DataFrame:
    """One row: the rows that readers get, the rows that storage holds, and the latest time in column ``changed``."""
    current, stored = table.current(), read_written(table.spark, table.path)
    if current is None:
        return table.spark.sql("select 0L as n_keys, 0L as n_stored, cast(null as timestamp_ntz) as last_change").select(
            F.lit(name).alias("table_name"), "*")
    keys = current.agg(F.count("*").alias("n_keys"), F.max(changed).alias("last_change"))
    rows = stored.agg(F.count("*").alias("n_stored"))
    return keys.select(F.lit(name).alias("table_name"), "n_keys", rows.scalar().alias("n_stored"), "last_change")


def compact_current_tables(spark: SparkSession, data_dir: str, tables_dir: str | None = None) -> DataFrame:
    """Bring the three current tables up to date, compact them, and report what storage holds for each.

    Tables and checkpoints lie under ``tables_dir``, in a folder for each table,
    so a later run continues with them.  Merges of earlier runs are replaced for
    readers, but their files stay (see ``UpsertTable.remove_replaced``).
    """
    tables_dir = tables_dir or fresh_dir(spark, "current-tables")
    reports = []
    for name, update, changed in (
        ("merge_electricity_revisions", update_series, "fetched_at"),
        ("latest_footprint_per_respondent", update_respondents, "submitted_at"),
        ("dedupe_headline_stream", update_survivors, "ingested_at"),
    ):
        table = update(spark, data_dir, f"{tables_dir}/{name}/table", f"{tables_dir}/{name}/checkpoint")
        table.compact()
        table.remove_replaced()
        reports.append(storage_report(table, name, changed))
    return reduce(DataFrame.unionByName, reports)
