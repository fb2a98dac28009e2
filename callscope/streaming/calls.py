"""Call summaries maintained from a stream of step records.

Each micro-batch appends mergeable partial aggregates under its batch id: per call the
least start time and the greatest status, and per call and attributes the latest exits.
From these the batch works out the summary of the calls it touched and appends what is new
to the delivered rows; if late records change a call, the rows they replace are withdrawn.
So a record counts however late it arrives, a re-sent copy changes nothing, and a replayed
batch replaces its own output. A call id that never ends (such as one that clients never
set) adds one row per attribute tuple and batch, not its records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from callscope.operators import calls as call_ops
from callscope.schemas import ATTRIBUTES, CALL_SUMMARY, TERMINAL_STEPS
from callscope.session import new_run_dir
from callscope.streaming.source import run_available_now, start_continuous, stream_table
from callscope.streaming.state import ChangeLog, Partials, run_persisted

S, L, I = T.StringType(), T.LongType(), T.IntegerType()

CALL_PARTIAL = T.StructType([T.StructField("tran_seq", S), T.StructField("start_ms", L),
                             T.StructField("has_start", I), T.StructField("status_code", S)])
TERMINAL_PARTIAL = T.StructType(
    [T.StructField("tran_seq", S)] + [T.StructField(a, S) for a in ATTRIBUTES]
    + [T.StructField(f"has_{s}", I) for s in TERMINAL_STEPS]
    + [T.StructField(f"end_{s}", L) for s in TERMINAL_STEPS])


class CallSummaryStream:
    """foreachBatch handler that delivers call summaries to ``<path>/delivered`` (see ``ChangeLog``)."""

    def __init__(self, spark: SparkSession, path: str):
        path = path.rstrip("/")
        self.calls = Partials(spark, f"{path}/calls", CALL_PARTIAL, call_ops.merge_calls)
        self.terminal = Partials(spark, f"{path}/terminal", TERMINAL_PARTIAL, call_ops.merge_terminal)
        self.delivered = ChangeLog(spark, f"{path}/delivered", CALL_SUMMARY)

    def __call__(self, records: DataFrame, batch_id: int) -> None:
        run_persisted(self.process, records, batch_id)

    def process(self, records: DataFrame, batch_id: int) -> None:
        self.calls.write(call_ops.call_partials(records), batch_id)
        self.terminal.write(call_ops.terminal_partials(records), batch_id)
        touched = self.calls.batch(batch_id).select("tran_seq")
        of_touched = lambda partials: partials.merged(batch_id).join(touched, "tran_seq", "left_semi")
        self.delivered.append(call_ops.summary_from_partials(of_touched(self.terminal), of_touched(self.calls)), batch_id, touched)

    def summary(self) -> DataFrame:
        """The summary rows of every call that has started and ended so far, each once."""
        return self.delivered.rows()


def stream_call_summary(spark: SparkSession, root: str, path: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the step records as a stream and return the summary of all that arrived.

    The delivered rows, the partials and the checkpoint live under ``path`` (default: a fresh
    folder under the session's work folder); running again with it reads only new files.
    """
    path = path or new_run_dir(spark, "stream-call-summary")
    job = CallSummaryStream(spark, path)
    source = stream_table(spark, root, "step_logs", max_files_per_trigger).drop("msg_body")
    run_available_now(source.writeStream.foreachBatch(job), f"{path}/checkpoint")
    return job.summary()


def start_call_summary_stream(spark: SparkSession, root: str, path: str,
                              processing_time: str = "1 minute", max_files_per_trigger: int | None = None):
    """Run the call-summary stream continuously; returns (query, handler), with ``handler.summary()`` to read."""
    job = CallSummaryStream(spark, path)
    source = stream_table(spark, root, "step_logs", max_files_per_trigger).drop("msg_body")
    return start_continuous(source.writeStream.foreachBatch(job), f"{path}/checkpoint", processing_time), job


# Reference SQL (DuckDB): the stream's summary equals that of the whole table.

def _sql():
    from callscope.plans.calls import CALL_SUMMARY_SQL
    return CALL_SUMMARY_SQL


STREAM_CALL_SUMMARY_SQL = _sql()
