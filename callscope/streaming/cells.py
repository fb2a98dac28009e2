"""Streaming jobs over the cell store and over cell text files."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callscope.operators import cell_text as text_ops
from callscope.operators import calls as call_ops
from callscope.plans.params import day_of
from callscope.schemas import CELL_MAPPING, PROXY_CELLS
from callscope.session import new_run_dir
from callscope.sources.store import read_or_empty
from callscope.streaming.source import first_arrivals, run_available_now, stream_table
from callscope.streaming.state import Partials, read_batch_outputs, run_persisted, write_batch_output

L, S = T.LongType(), T.StringType()
# The mapped cells that a summary reads: all but the payload.
SUMMARY_CELLS = [(n, c) for n, c in CELL_MAPPING if c != "msg_body"]
_VERSION = T.StructType([T.StructField("cell_ts", L), T.StructField("value", S)])
RECORD_PARTIAL = T.StructType([T.StructField("row_key", S)] + [T.StructField(c, _VERSION) for _, c in SUMMARY_CELLS])


class CellRecordStream:
    """Call summaries from a stream of written cells.

    Each micro-batch appends the newest version of every mapped cell per row key; records
    are put together from the newest versions over all batches when the summary is read,
    so a cell counts however long after its record's other cells it is written.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.records = Partials(spark, f"{path.rstrip('/')}/records", RECORD_PARTIAL, self._newest)

    @staticmethod
    def _newest(versions: DataFrame) -> DataFrame:
        return versions.groupBy("row_key").agg(*[F.max(c).alias(c) for _, c in SUMMARY_CELLS])

    def __call__(self, cells: DataFrame, batch_id: int) -> None:
        pair = F.concat_ws(":", F.col("family"), F.col("qualifier"))
        versions = cells.where(pair.isin(*[n for n, _ in SUMMARY_CELLS])).select(
            "row_key", *[F.when(pair == n, F.struct("cell_ts", "value")).alias(c) for n, c in SUMMARY_CELLS])
        self.records.write(self._newest(versions), batch_id)

    def summary(self) -> DataFrame:
        return call_ops.call_summary(self.records.merged().select(*[F.col(c)["value"].alias(c) for _, c in SUMMARY_CELLS]))


def stream_cells_call_summary(spark: SparkSession, root: str, path: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Call summaries maintained from the cell store read as a stream of written cells."""
    path = path or new_run_dir(spark, "stream-cells")
    job = CellRecordStream(spark, path)
    source = stream_table(spark, root, "proxy_cells", max_files_per_trigger)
    run_available_now(source.writeStream.foreachBatch(job), f"{path}/checkpoint")
    return job.summary()


LOAD_TIME = T.StructType([T.StructField("batch_id", L), T.StructField("load_ms", L)])
REJECT = T.StructType([T.StructField("source_file", S), T.StructField("line_offset", L),
                       T.StructField("line", S), T.StructField("reason", S)])


class CellTextLoader:
    """Micro-batch bulk load of cell text lines into a day-partitioned cell store.

    Each batch's load time is recorded under its batch id on the first
    attempt and reused on a replay, so a replayed batch rewrites the same
    cells into the same ``dt=<day>/batch_id=<n>`` partition. Rejected lines
    go to the rejects with file and offset and never stop the stream.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _load_ms(self, batch_id: int) -> int:
        log_path = f"{self.path}/load_times"
        row = read_or_empty(self.spark, log_path, LOAD_TIME).where(F.col("batch_id") == batch_id).first()
        if row is not None:
            return row["load_ms"]
        load_ms = int(time.time() * 1000)
        self.spark.createDataFrame([(int(batch_id), load_ms)], LOAD_TIME).coalesce(1).write.mode(
            "append").parquet(log_path)
        return load_ms

    def __call__(self, parsed: DataFrame, batch_id: int) -> None:
        run_persisted(self._load, parsed, batch_id)

    def _load(self, parsed: DataFrame, batch_id: int) -> None:
        load_ms = self._load_ms(batch_id)
        write_batch_output(parsed.where(~F.col("valid")).select(
            "source_file", "line_offset", "line", "reason"), f"{self.path}/rejects", batch_id)
        cells = parsed.where("valid").select(
            "row_key", "family", "qualifier", F.lit(load_ms).cast("bigint").alias("cell_ts"), "value",
            F.lit(day_of(load_ms)).alias("dt"), F.lit(int(batch_id)).alias("batch_id"))
        (cells.sortWithinPartitions("row_key", "family", "qualifier").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("dt", "batch_id")
         .parquet(f"{self.path}/cells"))

    def cells(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.path}/cells", PROXY_CELLS)

    def rejects(self) -> DataFrame:
        return read_batch_outputs(self.spark, f"{self.path}/rejects", REJECT)


def stream_bulk_load_cells(spark: SparkSession, root: str, path: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Load cell text lines continuously; returns the distinct loaded cells (key, name, value).

    Lines are parsed as the batch bulk load does. A cell is stored when its
    (row_key, family, qualifier, value) comes for the first time, so a line
    delivered twice (or a file delivered many times) is stored once. Rejected
    lines are told apart by file, offset and text, and all kept.
    """
    path = path or new_run_dir(spark, "stream-bulk-load")
    lines = stream_table(spark, root, "cell_lines", max_files_per_trigger)
    invalid = lambda c: F.when(~F.col("valid"), F.col(c)).alias(c)
    parsed = text_ops.cell_fields(lines).select(
        "row_key", "family", "qualifier", "value", "valid", invalid("source_file"), invalid("line_offset"), invalid("line"),
        F.when(~F.col("valid"), text_ops.reject_reason_column(F.col("line"))).alias("reason"),
        F.concat_ws(":", "source_file", "line_offset").alias("_place"))
    new = first_arrivals(parsed, parsed.columns[:-1], "_place")
    job = CellTextLoader(spark, path)
    run_available_now(new.writeStream.foreachBatch(job), f"{path}/checkpoint")
    return job.cells().select("row_key", "family", "qualifier", "value")


# Reference SQL (DuckDB).

def _sql():
    from callscope.plans.calls import call_summary_sql
    from callscope.plans.cell_text import PARSE_CELL_TEXT_SQL
    from callscope.plans.cells import CELLS_TO_ROWS_SQL
    summary = call_summary_sql(f"({CELLS_TO_ROWS_SQL})")
    bulk = f"SELECT DISTINCT row_key, family, qualifier, value FROM ({PARSE_CELL_TEXT_SQL}) p WHERE valid"
    return summary, bulk


STREAM_CELLS_CALL_SUMMARY_SQL, STREAM_BULK_LOAD_CELLS_SQL = _sql()
