"""The loader's ledger of delivered calls and its run log.

The ledger holds ``(tran_seq, load_day, run_id)``: a call id delivered by a
run on a day. It is valid for its day only, so a run on a new day starts with
an empty ledger. The run log holds one row per run attempt
``(run_id, as_of_ms, rows_written, committed, ...)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.times import DAY_MS, day_key, parse_log_time


def ledger_for_day(ledger: DataFrame, day: str) -> DataFrame:
    """Distinct call ids the ledger holds for one day (earlier days have expired)."""
    return ledger.where(F.col("load_day") == F.lit(day)).select("tran_seq").distinct()


def new_keys(summary: DataFrame, ledger_ids: DataFrame) -> DataFrame:
    """Distinct non-null call ids of a summary that the ledger ids do not hold."""
    ids = summary.select("tran_seq").where(F.col("tran_seq").isNotNull()).distinct()
    return ids.join(ledger_ids, "tran_seq", "left_anti")


def rows_for_keys(summary: DataFrame, keys: DataFrame) -> DataFrame:
    """All summary rows whose call id is in the key set (all rows of a call or none)."""
    return summary.join(keys.select("tran_seq").distinct(), "tran_seq", "left_semi")


def ledger_add(ledger_ids: DataFrame, keys: DataFrame) -> DataFrame:
    """Set union of the day's ledger ids and a batch's ids."""
    return ledger_ids.select("tran_seq").unionByName(keys.select("tran_seq")).distinct()


def last_load_mark(runs: DataFrame, as_of: int) -> DataFrame:
    """Exactly one row: the latest committed run strictly before as_of (0 and null if none)."""
    latest = F.max(F.struct("as_of_ms", "run_id")).alias("m")
    return (runs.where(F.col("committed") & (F.col("as_of_ms") < F.lit(int(as_of))))
            .agg(latest)
            .select(F.col("m.run_id").alias("run_id"),
                    F.coalesce(F.col("m.as_of_ms"), F.lit(0).cast("bigint")).alias("last_ms")))


def _committed_times(runs: DataFrame) -> DataFrame:
    return (runs.where(F.col("committed")).select("as_of_ms").distinct()
            .withColumn("day", F.floor(F.col("as_of_ms") / DAY_MS)))


def run_log_gaps(runs: DataFrame, interval_ms: int = 600_000) -> DataFrame:
    """Stretches between consecutive committed runs longer than the interval.

    Consecutive runs are paired within each UTC day by a window partitioned by
    day; the pair across a day boundary comes from a per-day summary (one row
    per day), so no step moves the whole run log into one task.
    """
    times = _committed_times(runs)
    within = (times.withColumn("prev", F.lag("as_of_ms").over(
        Window.partitionBy("day").orderBy("as_of_ms")))
        .where(F.col("prev").isNotNull())
        .select(F.col("prev").alias("gap_start_ms"), F.col("as_of_ms").alias("gap_end_ms")))
    days = times.groupBy("day").agg(F.min("as_of_ms").alias("first"), F.max("as_of_ms").alias("last"))
    across = (days.withColumn("prev_last", F.lag("last").over(Window.orderBy("day")))
              .where(F.col("prev_last").isNotNull())
              .select(F.col("prev_last").alias("gap_start_ms"), F.col("first").alias("gap_end_ms")))
    diff = F.col("gap_end_ms") - F.col("gap_start_ms")
    return (within.unionByName(across).where(diff > F.lit(int(interval_ms)))
            .select("gap_start_ms", "gap_end_ms",
                    (F.floor(diff / F.lit(int(interval_ms))) - 1).cast("bigint").alias("missed")))


def rows_written_daily(runs: DataFrame) -> DataFrame:
    """Per UTC day of committed runs: runs, empty runs, rows written, failed attempts."""
    committed = F.col("committed")
    daily = runs.groupBy(day_key("as_of_ms").alias("day")).agg(
        F.count(F.when(committed, 1)).alias("runs"),
        F.count(F.when(committed & (F.col("rows_written") == 0), 1)).alias("empty_runs"),
        F.sum(F.when(committed, F.col("rows_written"))).alias("rows_written"),
        F.count(F.when(~committed, 1)).alias("failed_attempts"))
    return daily.where(F.col("runs") > 0)


def present_call_ids(cells: DataFrame) -> DataFrame:
    """Distinct call ids written as request:tranSeq cells (any version, any day)."""
    return (cells.where((F.col("family") == "request") & (F.col("qualifier") == "tranSeq"))
            .select(F.col("value").alias("tran_seq")).distinct())


def ledger_orphans(ledger: DataFrame, cells: DataFrame) -> DataFrame:
    """Distinct ledger (tran_seq, load_day) naming no call present in the cell store."""
    return (ledger.select("tran_seq", "load_day").distinct()
            .join(present_call_ids(cells), "tran_seq", "left_anti"))


def ledger_repeats(ledger: DataFrame) -> DataFrame:
    """Call ids recorded two or more times for the same day."""
    return (ledger.groupBy("tran_seq", "load_day")
            .agg(F.count(F.lit(1)).alias("entries"), F.count_distinct("run_id").alias("runs"),
                 F.min("run_id").alias("first_run"), F.max("run_id").alias("last_run"))
            .where(F.col("entries") >= 2))


def ledger_unlogged_runs(ledger: DataFrame, runs: DataFrame) -> DataFrame:
    """Ledger rows whose run has no committed run-log row: 'failed' or 'missing'."""
    state = runs.groupBy("run_id").agg(F.max(F.col("committed").cast("int")).alias("ok"))
    joined = ledger.join(state, "run_id", "left")
    return (joined.where(F.col("ok").isNull() | (F.col("ok") == 0))
            .select("tran_seq", "load_day", "run_id",
                    F.when(F.col("ok").isNull(), "missing").otherwise("failed").alias("run_state")))


def parse_run_start_times(runs: DataFrame) -> DataFrame:
    """Run start texts strictly parsed to epoch ms."""
    return runs.select("run_id", "started_text",
                       parse_log_time("started_text").alias("started_ms"))


def ledger_coverage_by_day(daily_summary: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per day: calls summarised from the day's table against calls the ledger delivered.

    summarised = distinct calls of the day's summary; delivered = distinct
    ledger ids of that load day; covered = both; missing = summarised but
    not delivered; extra = delivered but not summarised from that day's
    table (calls whose cells lie in other days, or whose cells are gone).
    """
    s = daily_summary.select(F.col("dt").alias("day"), "tran_seq").distinct().withColumn("s", F.lit(1))
    d = ledger.select(F.col("load_day").alias("day"), "tran_seq").distinct().withColumn("d", F.lit(1))
    both = s.join(d, ["day", "tran_seq"], "full")
    return both.groupBy("day").agg(
        F.count("s").alias("summarised"), F.count("d").alias("delivered"),
        F.count(F.when(F.col("s").isNotNull() & F.col("d").isNotNull(), 1)).alias("covered"),
        F.count(F.when(F.col("d").isNull(), 1)).alias("missing"),
        F.count(F.when(F.col("s").isNull(), 1)).alias("extra"))


def loader_delivery_reconciliation(runs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Committed runs whose logged row count disagrees with the ledger entries they recorded.

    A run that wrote rows records at least one call id, and a run that wrote
    no rows records none. Flags: 'rows_without_keys' (rows_written > 0, no
    ledger entry), 'keys_without_rows' (ledger entries but 0 or unknown rows),
    'more_calls_than_rows' (more distinct calls than rows written).
    """
    committed = (runs.where(F.col("committed"))
                 .groupBy("run_id").agg(F.max("as_of_ms").alias("as_of_ms"),
                                        F.max("rows_written").alias("rows_written")))
    keys = ledger.groupBy("run_id").agg(F.count_distinct("tran_seq").alias("calls"))
    j = committed.join(keys, "run_id", "left").fillna(0, subset=["calls"])
    rows = F.col("rows_written")
    issue = (F.when((rows > 0) & (F.col("calls") == 0), "rows_without_keys")
             .when((F.col("calls") > 0) & (rows.isNull() | (rows == 0)), "keys_without_rows")
             .when(F.col("calls") > rows, "more_calls_than_rows"))
    return (j.select("run_id", "as_of_ms", "rows_written", "calls", issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def run_start_offsets(runs: DataFrame) -> DataFrame:
    """Per UTC day of the runs' as-of times: how far each run started from its as-of time.

    offset = started_ms - as_of_ms, from the strictly parsed start text
    (negative: the run started before the end of its window). Runs whose
    start text does not parse are counted as ``unparsed``.
    """
    offset = parse_log_time("started_text") - F.col("as_of_ms")
    return (runs.select(day_key("as_of_ms").alias("day"), offset.alias("offset_ms"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.count(F.when(F.col("offset_ms").isNull(), 1)).alias("unparsed"),
                 F.min("offset_ms").alias("min_offset_ms"), F.max("offset_ms").alias("max_offset_ms"),
                 F.avg("offset_ms").alias("mean_offset_ms")))
