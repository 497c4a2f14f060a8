"""Footprints of questionnaire answers as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdigris.operators.latest import UpsertTable, batch_name, stream_id, read_written, write_partition
from verdigris.plans import footprints as fp
from verdigris.storage import fresh_dir
from verdigris.streaming.common import run_available, table_stream


def update_respondents(spark: SparkSession, data_dir: str, table_path: str, checkpoint: str) -> UpsertTable:
    """Fold the answers that ``checkpoint`` hasn't seen into the respondent table, and return the table.

    Each micro-batch's valid answers are merged under the batch's own name: a
    newer submission replaces the kept one, a late-arriving older one is
    ignored, and a replayed batch rewrites only its own rows, so resuming after
    a stop never applies answers twice.
    """
    table = UpsertTable(spark, table_path, ["respondent_id"], fp.LATEST_ORDER)
    answers = table_stream(spark, data_dir, "footprint_answers").select(*fp.ANSWER_COLUMNS)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(fp.current_footprints(fp.assess(batch)), batch_name(spark, batch_id))

    run_available(answers.writeStream.foreachBatch(merge), checkpoint)
    return table


def latest_footprint_per_respondent(spark: SparkSession, data_dir: str, table_path: str | None = None,
                                    checkpoint: str | None = None) -> DataFrame:
    """Keep one current footprint per respondent as answers arrive."""
    run_dir = fresh_dir(spark, "respondent-stream")
    table = update_respondents(spark, data_dir, table_path or f"{run_dir}/table", checkpoint or f"{run_dir}/checkpoint")
    none_yet = fp.current_footprints(fp.assess(fp.read_answers(spark, data_dir, distinct=False).limit(0)))
    return table.current_or(none_yet).select(*fp.LATEST_COLUMNS)


def footprint_stream_by_region(spark: SparkSession, data_dir: str, sink_path: str | None = None,
                               checkpoint: str | None = None) -> DataFrame:
    """Running per-region answer counts and footprint totals, each answer counted once.

    Redelivered answers are dropped by a streaming de-duplication on
    ``answer_id`` (no watermark, so no answer is dropped for lateness; the
    state holds one entry per answer id).  The per-region aggregate is kept
    in the streaming state and written to the sink table in full after
    each micro-batch, under the stream's id: a stream with a new checkpoint
    starts new totals beside the old ones.
    """
    run_dir = fresh_dir(spark, "region-stream")
    sink_path = sink_path or f"{run_dir}/sink"
    answers = table_stream(spark, data_dir, "footprint_answers").select(*fp.ANSWER_COLUMNS)
    assessed = fp.assess(answers.dropDuplicates(["answer_id"]))
    valid_total = F.when(F.col("valid"), F.col("total"))
    totals = assessed.groupBy("region_code").agg(
        F.count("*").alias("n_answers"),
        F.count_if(F.col("valid")).alias("n_valid"),
        F.sum(valid_total).alias("sum_total"),
        F.avg(valid_total).alias("avg_total"),
    )
    writer = totals.writeStream.outputMode("complete").foreachBatch(
        lambda batch, batch_id: write_partition(batch, sink_path, stream=stream_id(spark), version=batch_id)
    )
    stream = run_available(writer, checkpoint or f"{run_dir}/checkpoint")
    written = read_written(spark, sink_path)
    if written is None:
        return spark.createDataFrame([], totals.schema)
    own = written.where(F.col("stream") == stream)
    newest = own.agg(F.max("version")).first()[0]
    return own.where(F.col("version") == newest).drop("stream", "version")
