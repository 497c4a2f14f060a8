"""Keep the latest row per key and merge updates into a persistent table.

``latest_per_key`` is one aggregation: ``max`` over a struct whose leading
fields are the ordering columns.  It is computed partially on the map side, so
a hot key costs one partial row per task before the shuffle.

``UpsertTable`` appends the winners of every merge and folds them when the
table is read.  A merge has a name of its own, which is a partition of the
table, so running it again replaces only what it wrote before.  Compaction
stores the winners once more as a merge that replaces the ones before it.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdigris.storage import path_exists, remove_folder

#: What Spark reports for a folder that doesn't exist or holds no data file yet.
NO_TABLE = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def latest_per_key(df: DataFrame, keys, order_cols, keep: str = "last") -> DataFrame:
    """One row per ``keys``: the row with the largest ``order_cols`` tuple
    (or the smallest, with ``keep="first"``)."""
    keys = list(keys)
    order_cols = list(order_cols)
    rest = [c for c in df.columns if c not in keys and c not in order_cols]
    pick = F.max if keep == "last" else F.min
    best = pick(F.struct(*[F.col(c) for c in order_cols + rest])).alias("_best")
    return df.groupBy(*keys).agg(best).select(
        *keys, *[F.col("_best")[c].alias(c) for c in order_cols + rest]
    ).select(*df.columns)


def stream_id(spark: SparkSession) -> str:
    """The id of the streaming query whose micro-batch is being handled.

    It is kept in the query's checkpoint: a resumed stream has the same id, and
    a stream with a new checkpoint has a new one.
    """
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def batch_name(spark: SparkSession, batch_id: int) -> str:
    """A name for a micro-batch that a replay has again and no other batch has."""
    return f"{stream_id(spark)}-{batch_id}"


def read_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in NO_TABLE:
            return None
        raise


class UpsertTable:
    """A keyed table on shared storage, merged batch by batch."""

    def __init__(self, spark: SparkSession, path: str, keys, order_cols, keep: str = "last"):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.order_cols = list(order_cols)
        self.keep = keep
        self.replaced_path = f"{path.rstrip('/')}-replaced"
        self._made: set[str] = set()

    def replaced(self) -> set[str]:
        """Names of the merges whose rows a compaction has stored again."""
        noted = read_written(self.spark, self.replaced_path)
        return set() if noted is None else {r["merge"] for r in noted.distinct().collect()}

    def live(self) -> DataFrame | None:
        """Rows of all merges that count, with the name of their merge; None before the first merge."""
        # The notes are read first: what they name was stored again before they were written.
        replaced = self.replaced()
        merges = read_written(self.spark, self.path)
        return merges.where(~F.col("merge").isin(*replaced)) if replaced and merges is not None else merges

    def current(self, without: str | None = None) -> DataFrame | None:
        """The winning row of every key, leaving out the merge named ``without``; None before the first merge."""
        merges = self.live()
        if merges is None:
            return None
        merges = merges.where(F.col("merge") != without) if without else merges
        return latest_per_key(merges.drop("merge"), self.keys, self.order_cols, self.keep)

    def current_or(self, empty: DataFrame) -> DataFrame:
        """The winning rows, or ``empty`` when nothing has been merged yet."""
        current = self.current()
        return empty if current is None else current

    def merge(self, updates: DataFrame, name: str | None = None, only_better: bool = False) -> None:
        """Add the winners of ``updates`` under ``name``, or a fresh name.

        With ``only_better``, rows that don't beat the table's row are left out.
        A name that a compaction has replaced gets an addition, so that readers
        don't skip the rows.
        """
        name = name or uuid.uuid4().hex
        if name in self.replaced():
            name = f"{name}-{uuid.uuid4().hex}"
        winners = latest_per_key(updates, self.keys, self.order_cols, self.keep)
        known = self.current(without=name) if only_better else None
        if known is not None:
            order = lambda side: F.struct(*[F.col(f"{side}.{c}") for c in self.order_cols])
            same = [F.col(f"new.{k}").eqNullSafe(F.col(f"old.{k}")) for k in self.keys]
            worse = order("new") <= order("old") if self.keep == "last" else order("new") >= order("old")
            winners = winners.alias("new").join(known.alias("old"), [*same, worse], "left_anti")
        self._write(winners, name)

    def _write(self, rows: DataFrame, name: str) -> None:
        if not path_exists(self.spark, self._folder(name)):
            self._made.add(name)
        write_partition(rows, self.path, merge=name)

    def _folder(self, name: str) -> str:
        return f"{self.path}/merge={name}"

    def compact(self) -> None:
        """Store every key once, so that readers no longer fold all merges.

        The winners are added as a merge of their own, which changes nothing for
        readers, and then the merges they came from are noted as replaced, which
        readers skip.  If this stops in between, the next compaction folds what is
        there.  A table of one merge is compact already.
        """
        live = self.live()
        names = [] if live is None else [r["merge"] for r in live.select("merge").distinct().collect()]
        if len(names) < 2:
            return
        self._write(latest_per_key(live.drop("merge"), self.keys, self.order_cols, self.keep), uuid.uuid4().hex)
        noted = self.spark.createDataFrame([(name,) for name in names], "merge string")
        noted.coalesce(1).write.mode("append").parquet(self.replaced_path)

    def remove_replaced(self) -> list[str]:
        """Delete the replaced merges that this object has written, and return the folders of the others.

        Only the owner of the storage can know that nothing else needs files of an
        earlier run, so these stay until the owner deletes them.  Call this when
        readers that began before the compaction have finished.
        """
        left = []
        for name in sorted(self.replaced()):
            if name in self._made:
                remove_folder(self.spark, self._folder(name))
            elif path_exists(self.spark, self._folder(name)):
                left.append(self._folder(name))
        return left


def write_partition(df: DataFrame, path: str, **values: str | int) -> None:
    """Write ``df`` as one partition of the table at ``path``, replacing only that partition."""
    (df.withColumns({name: F.lit(value) for name, value in values.items()})
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*values)
     .parquet(path))
