"""Where jobs keep state: stream checkpoints, sink tables and upsert tables.

State must live in a folder every executor can reach.  The cluster names it
in ``spark.checkpoint.dir``; jobs read that setting from the session.  Only a
``local[...]`` session without the setting (a test or a laptop run) gets a
fresh folder of its own, because there every task runs on the same machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def state_root(spark: SparkSession) -> str:
    """Return the shared folder for job state, creating one only in local mode."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="verdigris-state-")
        spark.sparkContext.setCheckpointDir(root)
        try:
            spark.conf.set("spark.checkpoint.dir", root)
        except Exception:
            # Some sessions reject core settings at runtime; the context's
            # checkpoint folder set above is what later calls read.
            pass
        return spark.sparkContext.getCheckpointDir() or root
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the state root for one run of one job."""
    return f"{state_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "rows") -> DataFrame:
    """Write ``df`` as Parquet under the shared state folder and continue from the written copy.

    Used where a job reads the same prepared rows several times (counts,
    statistics, features): the preparation runs once, later reads take only the
    columns they need, and a lost executor costs a re-read rather than a re-run
    of the whole lineage.  The result may be read long after this call, so the
    files stay until the state folder is cleared.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path as that system takes it."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def path_exists(spark: SparkSession, path: str) -> bool:
    files, location = _file_system(spark, path)
    return files.exists(location)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made itself in this run."""
    files, location = _file_system(spark, path)
    files.delete(location, True)
