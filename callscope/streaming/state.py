"""Outputs of ``foreachBatch`` streams, one Parquet folder per micro-batch.

A batch replayed after a failure replaces its own output, so nothing is stored twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callscope.sources.store import folders, path_exists, read_or_empty

MERGE_EVERY = 20  # micro-batches


def run_persisted(process, batch: DataFrame, batch_id: int) -> None:
    """Run ``process(batch, batch_id)`` with the micro-batch kept in memory.

    A handler reads its batch several times (progress, partial aggregates,
    outputs); keeping it avoids re-reading the source files for each read.
    """
    batch.persist()
    try:
        process(batch, batch_id)
    finally:
        batch.unpersist()


def write_batch_output(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's output to ``<path>/batch_id=<n>``, replacing a replay's output."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={int(batch_id)}")


def read_batch_outputs(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Union of all micro-batch outputs under ``path`` (without the batch id)."""
    return read_or_empty(spark, path, schema).select(*schema.fieldNames())


class Partials:
    """Partial aggregates of a stream, appended by micro-batch and merged when read.

    ``merge`` combines partials of equal keys into one that can be merged again. Every
    MERGE_EVERY batches all partials so far are merged into one folder, so a reader
    opens that and the few batches since. Superseded folders stay until storage rules remove them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.schema, self.merge = spark, path.rstrip("/"), schema, merge

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Store a batch's partials in place of those of an earlier attempt."""
        write_batch_output(df, f"{self.path}/batches", batch_id)
        if (batch_id + 1) % MERGE_EVERY == 0:
            self.merged(batch_id).write.mode("overwrite").parquet(f"{self.path}/merged/upto={int(batch_id)}")

    def last_batch(self) -> int:
        """The latest batch that has partials, or -1."""
        return max((int(name.partition("=")[2]) for name in folders(self.spark, f"{self.path}/batches") if name.startswith("batch_id=")), default=-1)

    def batch(self, batch_id: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/batches/batch_id={int(batch_id)}")

    def merged(self, upto: int | None = None) -> DataFrame:
        """All partials, or those up to a batch, with one row for each key."""
        done = sorted((int(name.partition("=")[2]) for name in folders(self.spark, f"{self.path}/merged") if name.startswith("upto=")), reverse=True)
        start = next((n for n in done if (upto is None or n < upto) and path_exists(self.spark, f"{self.path}/merged/upto={n}/_SUCCESS")), -1)
        schema = T.StructType([*self.schema, T.StructField("batch_id", T.LongType())])
        since = read_or_empty(self.spark, f"{self.path}/batches", schema).where(F.col("batch_id") > start)
        if upto is not None:
            since = since.where(F.col("batch_id") <= upto)
        rows = since.select(*self.schema.fieldNames())
        if start >= 0:
            rows = rows.union(self.spark.read.schema(self.schema).parquet(f"{self.path}/merged/upto={start}"))
        return self.merge(rows)


class ChangeLog:
    """The rows that a stream has delivered.

    Each batch appends the rows that have come to hold, with ``change`` 1, and those
    delivered before that no longer do, with ``change`` -1. So a row comes once unless it is
    withdrawn in between, and the sum of all changes is what holds now. The appended rows
    are in ``<path>/batches``, for others to read as they come.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.columns = schema.fieldNames()
        self.log = Partials(spark, path, T.StructType([*schema, T.StructField("change", T.LongType())]), self._sums)

    def _sums(self, changes: DataFrame) -> DataFrame:
        return changes.groupBy(*self.columns).agg(F.sum("change").alias("change")).where("change != 0")

    def append(self, current: DataFrame, batch_id: int, touched: DataFrame | None = None) -> None:
        """Deliver what ``current`` changes; with ``touched``, only rows with its keys are up for change."""
        before = self.log.merged(batch_id - 1)
        if touched is not None:
            before = before.join(touched, touched.columns, "left_semi")
        now = current.select(*self.columns, F.lit(1).cast("long").alias("change"))
        self.log.write(self._sums(now.union(before.select(*self.columns, -F.col("change")))), batch_id)

    def rows(self) -> DataFrame:
        """What holds now, each row once."""
        return self.log.merged().select(*self.columns)
