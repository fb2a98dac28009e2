"""Streaming jobs over step records: de-duplication, late-record routing,
terminal counts, stuck-call alerts and caller sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callscope.functions.times import epoch_ms
from callscope.operators import activity
from callscope.operators.steps import kept_steps
from callscope.schemas import START_STEP, STEP_COLUMNS, STEP_LOGS, TERMINAL_STEPS
from callscope.session import new_run_dir
from callscope.sources.store import read_or_empty
from callscope.streaming.source import first_arrivals, run_available_now, start_continuous, stream_table
from callscope.streaming.state import ChangeLog, Partials, read_batch_outputs, write_batch_output

L, S = T.LongType(), T.StringType()


def _run_dir(spark, path, label):
    return path or new_run_dir(spark, label)


# -- de-duplication ---------------------------------------------------------

class DistinctSteps:
    """The records of a de-duplicated stream, written by Spark's file sink under ``<path>/sink``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def writer(self, source: DataFrame):
        new = first_arrivals(source.select(*STEP_COLUMNS, F.col("_metadata.row_index").alias("_row")), STEP_COLUMNS, "_row")
        return new.select(*STEP_COLUMNS).writeStream.format("parquet").option("path", f"{self.path}/sink")

    def records(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.path}/sink", STEP_LOGS)


def stream_dedup_steps(spark: SparkSession, root: str, path: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Drop re-sent copies of step records, however much earlier the first copy came.

    A record is equal to another when all ten columns are (nulls equal). The
    checkpoint holds a digest of every record seen, so a restart emits none twice.
    """
    path = _run_dir(spark, path, "stream-dedup")
    job = DistinctSteps(spark, path)
    run_available_now(job.writer(stream_table(spark, root, "step_logs", max_files_per_trigger)), f"{path}/checkpoint")
    return job.records()


# -- late records -----------------------------------------------------------

LATE_MS = 3_600_000
CHUNK_ROWS = 1 << 16
ARRIVED = T.StructType(STEP_LOGS.fields + [T.StructField("source_path", S), T.StructField("source_file", S),
                                            T.StructField("row_index", L)])


class LateStepRouter:
    """Route records more than ``late_ms`` behind the stream's progress.

    Progress before a record is the greatest valid exit time of all earlier
    records, files taken in path order and rows in file order. Micro-batches
    store what arrived with its place; progress is worked out when the outputs
    are read, so it does not depend on how files were batched or when they landed.

    Every record with a valid exit time and some earlier progress has a lag
    (progress minus exit time, negative when it is ahead).
    """

    def __init__(self, spark: SparkSession, path: str, late_ms: int = LATE_MS):
        self.spark, self.path, self.late_ms = spark, path.rstrip("/"), int(late_ms)

    @staticmethod
    def placed(source: DataFrame) -> DataFrame:
        """The stream's records with the file each one landed in and its row there."""
        return source.select(*STEP_COLUMNS, F.col("_metadata.file_path").alias("source_path"),
                             F.col("_metadata.file_name").alias("source_file"), F.col("_metadata.row_index").alias("row_index"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_batch_output(batch, f"{self.path}/arrived", batch_id)

    def routed(self) -> DataFrame:
        """Every record with its source_file, lag_ms and whether it is late."""
        rows = (read_batch_outputs(self.spark, f"{self.path}/arrived", ARRIVED)
                .withColumn("_chunk", F.floor(F.col("row_index") / CHUNK_ROWS)).withColumn("_t", epoch_ms("log_time_out")))
        place = ["source_path", "_chunk"]
        # The window over everything sees one row per CHUNK_ROWS records.
        before = (rows.groupBy(*place).agg(F.max("_t").alias("_max"))
                  .select(*place, F.max("_max").over(Window.orderBy(*place).rowsBetween(Window.unboundedPreceding, -1)).alias("_before")))
        within = Window.partitionBy(*place).orderBy("row_index").rowsBetween(Window.unboundedPreceding, -1)
        lag = F.try_subtract(F.greatest(F.max("_t").over(within), F.col("_before")), F.col("_t"))
        return (rows.join(before, place).select(*STEP_COLUMNS, "source_file", lag.alias("lag_ms"))
                .withColumn("late", F.coalesce(F.col("lag_ms") > self.late_ms, F.lit(False))))

    def main(self) -> DataFrame:
        """The on-time records."""
        return self.routed().where(~F.col("late")).select(*STEP_COLUMNS)

    def late(self) -> DataFrame:
        """The side output: late records with their lag."""
        return self.routed().where(F.col("late")).select(*STEP_COLUMNS, "lag_ms")


def stream_late_steps(spark: SparkSession, root: str, path: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the step records and return those routed to the late side output, with lag_ms.

    The on-time records are in the router's main output.
    """
    path = _run_dir(spark, path, "stream-late")
    job = LateStepRouter(spark, path)
    source = job.placed(stream_table(spark, root, "step_logs", max_files_per_trigger))
    run_available_now(source.writeStream.foreachBatch(job), f"{path}/checkpoint")
    return job.late()


# Grace periods a per-file lateness profile counts records against: 1 minute,
# 10 minutes, 1 hour (the routing threshold), 6 hours, 24 hours.
GRACE_STEPS_MS = {"1m": 60_000, "10m": 600_000, "1h": 3_600_000, "6h": 21_600_000, "24h": 86_400_000}


def lateness_by_file(routed: DataFrame) -> DataFrame:
    """Per landed file: records, records behind the progress, and how many
    each candidate grace period would leave late, with the greatest lag."""
    lag = F.col("lag_ms")
    return routed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(lag).alias("timed_rows"),
        F.count(F.when(lag > 0, F.lit(1))).alias("behind_rows"),
        *[F.count(F.when(lag > ms, F.lit(1))).alias(f"behind_{k}") for k, ms in GRACE_STEPS_MS.items()],
        F.max(lag).alias("max_lag_ms"))


def stream_late_steps_by_file(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Lateness of the step stream's records per landed file, to choose a grace period.

    Runs the late-record router and profiles every record, on time or late.
    """
    path = _run_dir(spark, path, "stream-late-by-file")
    stream_late_steps(spark, root, path)
    return lateness_by_file(LateStepRouter(spark, path).routed())


# -- terminal counts per minute ---------------------------------------------

MINUTE_MS = 60_000
TERMINAL_PARTIAL = T.StructType([
    T.StructField("window_start_ms", L), T.StructField("service_info", S),
    T.StructField("tran_seq", S), T.StructField("ends", L)])


class TerminalCountPartials:
    """Per micro-batch, terminal records counted per (minute window, service, call).

    The partials are appended under the batch id; the counts are their sums
    and the calls their distinct call ids, so records count however late
    they arrive and a replayed batch replaces its own partials.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.partials = Partials(spark, f"{path.rstrip('/')}/partials", TERMINAL_PARTIAL, self._sums)

    @staticmethod
    def _sums(partials: DataFrame) -> DataFrame:
        return partials.groupBy("window_start_ms", "service_info", "tran_seq").agg(F.sum("ends").alias("ends"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        t = epoch_ms("log_time_out")
        ends = batch.where(F.col("log_step_id").isin(*TERMINAL_STEPS) & t.isNotNull()
                           & F.col("tran_seq").isNotNull())
        self.partials.write(self._sums(ends.select((t - F.pmod(t, F.lit(MINUTE_MS))).alias("window_start_ms"),
                                                   "service_info", "tran_seq", F.lit(1).cast("long").alias("ends"))), batch_id)

    def counts(self) -> DataFrame:
        return self.partials.merged().groupBy("window_start_ms", "service_info").agg(
            F.sum("ends").alias("ends"), F.count("tran_seq").alias("calls"))


def stream_terminal_counts_by_minute(spark: SparkSession, root: str, path: str | None = None,
                                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Ended calls per service in one-minute event-time windows, from the step stream."""
    path = _run_dir(spark, path, "stream-terminal-counts")
    job = TerminalCountPartials(spark, path)
    source = stream_table(spark, root, "step_logs", max_files_per_trigger)
    run_available_now(source.writeStream.foreachBatch(job), f"{path}/checkpoint")
    return job.counts()


# -- stuck calls ------------------------------------------------------------

STUCK_AFTER_MS = 3_600_000
STUCK_PARTIAL = T.StructType([T.StructField("tran_seq", S), T.StructField("start_ms", L), T.StructField("end_ms", L), T.StructField("seen_ms", L)])
ALERT = T.StructType([T.StructField("tran_seq", S), T.StructField("start_ms", L)])


class StuckCallAlerts:
    """Calls that started and have no terminal exit within an hour.

    Each micro-batch appends every call's least start and exit times, and then delivers the
    alerts that have become due: those of calls whose hour is over by the latest time seen so
    far. Each is delivered once, also across restarts. An exit in time that arrives
    only later withdraws its alert (see ``ChangeLog``).
    """

    def __init__(self, spark: SparkSession, path: str, after_ms: int = STUCK_AFTER_MS):
        path, self.after_ms = path.rstrip("/"), int(after_ms)
        self.partials = Partials(spark, f"{path}/partials", STUCK_PARTIAL, self._least)
        self.delivered = ChangeLog(spark, f"{path}/alerts", ALERT)

    @staticmethod
    def _least(partials: DataFrame) -> DataFrame:
        return partials.groupBy("tran_seq").agg(F.min("start_ms").alias("start_ms"), F.min("end_ms").alias("end_ms"), F.max("seen_ms").alias("seen_ms"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        step, tin, tout = F.col("log_step_id"), epoch_ms("log_time_in"), epoch_ms("log_time_out")
        self.partials.write(self._least(batch.where(F.col("tran_seq").isNotNull()).select(
            "tran_seq", F.when(step == START_STEP, tin).alias("start_ms"), F.when(step.isin(*TERMINAL_STEPS), tout).alias("end_ms"),
            F.greatest(tin, tout).alias("seen_ms"))), batch_id)
        calls = self.partials.merged(batch_id)
        latest = calls.agg(F.max("seen_ms").alias("latest"))
        stuck = self._stuck(calls).select("tran_seq", "start_ms")
        due = stuck.join(latest, F.col("start_ms") + self.after_ms < F.col("latest"), "left_semi")
        told = stuck.join(self.delivered.log.merged(2 * batch_id - 1), ["tran_seq", "start_ms"], "left_semi")
        self.delivered.append(due.union(told).distinct(), 2 * batch_id)

    def _stuck(self, calls: DataFrame) -> DataFrame:
        in_time = F.coalesce(F.col("end_ms") <= F.col("start_ms") + self.after_ms, F.lit(False))
        return calls.where(F.col("start_ms").isNotNull() & ~in_time)

    def close(self) -> None:
        """Deliver the alerts still waiting for their hour to pass, when no more records are to come."""
        if (last := self.partials.last_batch()) >= 0:
            self.delivered.append(self._stuck(self.partials.merged()), 2 * last + 1)

    def alerts(self) -> DataFrame:
        return self.delivered.rows()


def stream_stuck_calls(spark: SparkSession, root: str, path: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Alerts for calls that started and did not end within an hour, from the step stream."""
    path = _run_dir(spark, path, "stream-stuck")
    job = StuckCallAlerts(spark, path)
    source = stream_table(spark, root, "step_logs", max_files_per_trigger)
    run_available_now(source.writeStream.foreachBatch(job), f"{path}/checkpoint")
    job.close()
    return job.alerts()


# -- caller sessions --------------------------------------------------------

START_PARTIAL = T.StructType([T.StructField("tran_seq", S), T.StructField("start_ms", L),
                              T.StructField("missing", T.BooleanType()), T.StructField("service_caller", S)])


class CallerSessionStream:
    """Caller sessions over all calls that have arrived.

    Each micro-batch appends every call's first start and the caller at it; sessions are
    formed from the first start over all batches when they are read.
    """

    def __init__(self, spark: SparkSession, path: str, gap_ms: int = activity.SESSION_GAP_MS):
        self.partials, self.gap_ms = Partials(spark, f"{path.rstrip('/')}/partials", START_PARTIAL, self._first), int(gap_ms)

    @staticmethod
    def _first(starts: DataFrame) -> DataFrame:
        return (starts.groupBy("tran_seq").agg(F.min(F.struct("start_ms", "missing", "service_caller")).alias("f"))
                .select("tran_seq", "f.start_ms", "f.missing", "f.service_caller"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        tin, caller = epoch_ms("log_time_in"), F.col("service_caller")
        starts = (kept_steps(batch).where((F.col("log_step_id") == START_STEP) & tin.isNotNull())
                  .select("tran_seq", tin.alias("start_ms"), caller.isNull().alias("missing"), caller))
        self.partials.write(self._first(starts), batch_id)

    def sessions(self) -> DataFrame:
        return activity.sessionize(self.partials.merged().where("service_caller IS NOT NULL"), "service_caller", "start_ms", self.gap_ms).select(
            "service_caller", "session_start_ms", "session_end_ms", F.col("events").alias("calls"))


def stream_caller_sessions(spark: SparkSession, root: str, path: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Caller sessions from the step stream; they equal the batch sessions of what arrived."""
    path = _run_dir(spark, path, "stream-sessions")
    job = CallerSessionStream(spark, path)
    source = stream_table(spark, root, "step_logs", max_files_per_trigger)
    run_available_now(source.writeStream.foreachBatch(job), f"{path}/checkpoint")
    return job.sessions()


def start_step_stream(kind: str, spark: SparkSession, root: str, path: str,
                      processing_time: str = "1 minute", max_files_per_trigger: int | None = None):
    """Run one of the step-record streams continuously; returns (query, handler).

    ``kind`` is one of dedup, late, terminal_counts, stuck, sessions. The
    handler reads the results (``records``, ``late``/``main``, ``counts``,
    ``alerts``, ``sessions``).
    """
    source = stream_table(spark, root, "step_logs", max_files_per_trigger)
    if kind == "dedup":
        job = DistinctSteps(spark, path)
        return start_continuous(job.writer(source), f"{path}/checkpoint", processing_time), job
    job = {"late": LateStepRouter, "terminal_counts": TerminalCountPartials,
           "stuck": StuckCallAlerts, "sessions": CallerSessionStream}[kind](spark, path)
    if kind == "late":
        source = job.placed(source)
    return start_continuous(source.writeStream.foreachBatch(job), f"{path}/checkpoint", processing_time), job


# Reference SQL (DuckDB): what each stream holds once drained.

def _sql():
    from callscope.plans.calls import sql_epoch_ms
    from callscope.plans.reports import CALLER_SESSIONS_SQL
    cols = ", ".join(STEP_COLUMNS)
    tin, tout = sql_epoch_ms("log_time_in"), sql_epoch_ms("log_time_out")
    dedup = "SELECT DISTINCT * FROM step_logs"
    late = f"""
WITH r AS (SELECT *, {tout} AS t, row_number() OVER () AS rn FROM step_logs),
     p AS (SELECT *, max(t) OVER (ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS progress FROM r)
SELECT {cols}, progress - t AS lag_ms FROM p WHERE t IS NOT NULL AND t < progress - 3600000
"""
    counts = f"""
SELECT {tout} - (({tout} % 60000) + 60000) % 60000 AS window_start_ms, service_info,
       count(*) AS ends, count(DISTINCT tran_seq) AS calls
FROM step_logs WHERE log_step_id IN ('21', '22', '23') AND {tout} IS NOT NULL AND tran_seq IS NOT NULL
GROUP BY 1, 2
"""
    stuck = f"""
WITH s AS (SELECT tran_seq, min({tin}) AS start_ms FROM step_logs
           WHERE log_step_id = '01' AND tran_seq IS NOT NULL AND {tin} IS NOT NULL GROUP BY tran_seq)
SELECT s.tran_seq, s.start_ms FROM s
WHERE NOT EXISTS (SELECT 1 FROM step_logs e WHERE e.tran_seq = s.tran_seq
                  AND e.log_step_id IN ('21', '22', '23')
                  AND {tout.replace('log_time_out', 'e.log_time_out')} <= s.start_ms + 3600000)
"""
    # The test tables store the step records as one file, named as below.
    by_file = f"""
WITH r AS (SELECT {tout} AS t, row_number() OVER () AS rn FROM step_logs),
     p AS (SELECT t, max(t) OVER (ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS progress FROM r),
     l AS (SELECT progress - t AS lag FROM p)
SELECT 'step_logs.parquet' AS source_file, count(*) AS rows, count(lag) AS timed_rows,
       count(*) FILTER (WHERE lag > 0) AS behind_rows,
       count(*) FILTER (WHERE lag > 60000) AS behind_1m, count(*) FILTER (WHERE lag > 600000) AS behind_10m,
       count(*) FILTER (WHERE lag > 3600000) AS behind_1h, count(*) FILTER (WHERE lag > 21600000) AS behind_6h,
       count(*) FILTER (WHERE lag > 86400000) AS behind_24h, max(lag) AS max_lag_ms
FROM l
"""
    return dedup, late, counts, stuck, CALLER_SESSIONS_SQL, by_file


(STREAM_DEDUP_STEPS_SQL, STREAM_LATE_STEPS_SQL, STREAM_TERMINAL_COUNTS_BY_MINUTE_SQL,
 STREAM_STUCK_CALLS_SQL, STREAM_CALLER_SESSIONS_SQL, STREAM_LATE_STEPS_BY_FILE_SQL) = _sql()
