"""Stream sources and runners shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from verdigris.sources.tables import table_path


def parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of the Parquet dataset at ``path`` as they arrive.

    A folder is watched for new files; a single file is read through its
    parent folder with a file-name filter.  The schema is taken from the
    data once, on the driver.
    """
    sample = spark.read.parquet(path)
    reader = spark.readStream.schema(sample.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = sample.inputFiles()
    name = path.rstrip("/").rsplit("/", 1)[-1]
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        parent = path.rstrip("/").rsplit("/", 1)[0]
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return parquet_stream(spark, table_path(data_dir, name), max_files_per_trigger)


def run_available(writer: DataStreamWriter, checkpoint: str) -> str:
    """Process everything available now, then stop; a later run resumes from ``checkpoint``.

    Returns the query's id, which the checkpoint keeps.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return str(query.id)
