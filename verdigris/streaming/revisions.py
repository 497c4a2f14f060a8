"""The current retail-sales series, upserted from saved API pages as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verdigris.operators.latest import UpsertTable, batch_name
from verdigris.plans import electricity as el
from verdigris.sources import api_pages
from verdigris.storage import fresh_dir
from verdigris.streaming.common import run_available, table_stream


def update_series(spark: SparkSession, data_dir: str, table_path: str, checkpoint: str) -> UpsertTable:
    """Fold the saved pages that ``checkpoint`` hasn't seen into the series table, and return the table.

    Pages are parsed per micro-batch and merged under the batch's own name; the
    latest revision wins by (fetched_at, response_id, position), so pages
    applied twice or out of order leave the same table, and a replayed
    micro-batch rewrites only its own rows.
    """
    table = UpsertTable(spark, table_path, el.KEY, el.REVISION_ORDER)
    pages = table_stream(spark, data_dir, "power_responses")

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(el.latest_revisions(api_pages.retail_records(batch)), batch_name(spark, batch_id))

    run_available(pages.writeStream.foreachBatch(merge), checkpoint)
    return table


def merge_electricity_revisions(spark: SparkSession, data_dir: str, table_path: str | None = None,
                                checkpoint: str | None = None) -> DataFrame:
    """The newest revision of each (period, area, sector) value in the saved pages, as they arrive."""
    run_dir = fresh_dir(spark, "series-stream")
    table = update_series(spark, data_dir, table_path or f"{run_dir}/table", checkpoint or f"{run_dir}/checkpoint")
    none_yet = el.latest_revisions(api_pages.retail_records(el.read_pages(spark, data_dir).limit(0)))
    return table.current_or(none_yet).select(*el.SERIES_COLUMNS)
