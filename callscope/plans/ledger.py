"""Jobs over the ledger of delivered calls and the loader's run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callscope.operators import calls as call_ops
from callscope.operators import cells as cell_ops
from callscope.operators import ledger as ledger_ops
from callscope.plans import params
from callscope.plans.cells import (BACKFILL_DAILY_CALL_SUMMARIES_SQL, BUSIEST_DAY_MS_SQL, BUSIEST_DAY_SQL,
                                  CALL_SUMMARY_FROM_CELLS_SQL)
from callscope.sources.tables import load_runs, loaded_calls, proxy_cells


def _day_batch(spark: SparkSession, root: str, dt: str | None) -> tuple[str, DataFrame]:
    cells = proxy_cells(spark, root)
    day = dt or params.busiest_day(cells)
    return day, call_ops.call_summary(cell_ops.summary_records(cell_ops.scan_day(cells, day)))


def new_keys(spark: SparkSession, root: str, dt: str | None = None) -> DataFrame:
    """Call ids of a day's summary that the day's ledger does not hold yet."""
    day, batch = _day_batch(spark, root, dt)
    return ledger_ops.new_keys(batch, ledger_ops.ledger_for_day(loaded_calls(spark, root), day))


def rows_for_keys(spark: SparkSession, root: str, dt: str | None = None) -> DataFrame:
    """The day's summary rows of the calls that are new to the ledger.

    The new keys are the batch's call ids minus the ledger's, so the rows
    whose id is among them are the batch rows without a ledger entry: one
    anti join, and the batch is computed once.
    """
    day, batch = _day_batch(spark, root, dt)
    return batch.join(ledger_ops.ledger_for_day(loaded_calls(spark, root), day), "tran_seq", "left_anti")


def ledger_add(spark: SparkSession, root: str, dt: str | None = None, run_id: str | None = None,
               ledger_path: str | None = None) -> DataFrame:
    """Add the day's new call ids to the ledger and return the day's ledger after the run.

    Only the new ids are appended, tagged with load_day and run_id, to the
    stored ledger at ``ledger_path`` (default: a fresh folder under the
    session's work folder), into the run's own (load_day, run_id) partition,
    so adding the same batch again changes nothing.
    """
    from pyspark.sql import functions as F
    from callscope.session import new_run_dir
    from callscope.sources.store import read_or_empty, replace_partition
    from callscope.schemas import LOADED_CALLS
    day, batch = _day_batch(spark, root, dt)
    run_id = run_id or f"run-{day}-backfill"
    path = ledger_path or new_run_dir(spark, "ledger")
    stored = read_or_empty(spark, path, LOADED_CALLS)
    current = ledger_ops.ledger_for_day(loaded_calls(spark, root).unionByName(
        stored.where(F.col("run_id") != run_id)), day)
    new = ledger_ops.new_keys(batch, current)
    replace_partition(new, path, load_day=day, run_id=run_id)
    after = read_or_empty(spark, path, LOADED_CALLS)
    return ledger_ops.ledger_add(current, ledger_ops.ledger_for_day(after, day))


def ledger_daily_reset(spark: SparkSession, root: str, as_of: int | None = None) -> DataFrame:
    """The ledger a run at as_of sees: only entries of as_of's UTC day."""
    if as_of is None:
        as_of = params.noon(params.busiest_day(proxy_cells(spark, root)))
    return ledger_ops.ledger_for_day(loaded_calls(spark, root), params.day_of(int(as_of)))


def last_load_mark(spark: SparkSession, root: str, as_of: int | None = None) -> DataFrame:
    """The latest committed run before as_of."""
    if as_of is None:
        as_of = params.noon(params.busiest_day(proxy_cells(spark, root)))
    return ledger_ops.last_load_mark(load_runs(spark, root), int(as_of))


def run_log_gaps(spark: SparkSession, root: str, interval_ms: int = 600_000) -> DataFrame:
    """Stretches where the scheduled loader did not run."""
    return ledger_ops.run_log_gaps(load_runs(spark, root), interval_ms)


def rows_written_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily totals of delivered summary rows from the run log."""
    return ledger_ops.rows_written_daily(load_runs(spark, root))


def ledger_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Ledger entries naming no call present in the cell store."""
    return ledger_ops.ledger_orphans(loaded_calls(spark, root), proxy_cells(spark, root))


def ledger_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Call ids recorded more than once for the same day."""
    return ledger_ops.ledger_repeats(loaded_calls(spark, root))


def ledger_unlogged_runs(spark: SparkSession, root: str) -> DataFrame:
    """Ledger entries whose run has no committed run-log row."""
    return ledger_ops.ledger_unlogged_runs(loaded_calls(spark, root), load_runs(spark, root))


def ledger_coverage_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per day, how many of the calls summarised from that day's table the ledger delivered."""
    from callscope.plans.cells import daily_call_summaries
    return ledger_ops.ledger_coverage_by_day(daily_call_summaries(proxy_cells(spark, root)),
                                             loaded_calls(spark, root))


def loader_delivery_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Committed runs whose logged row count disagrees with their ledger entries."""
    return ledger_ops.loader_delivery_reconciliation(load_runs(spark, root), loaded_calls(spark, root))


def run_start_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Per day, how far the loader's runs started from their as-of times."""
    return ledger_ops.run_start_offsets(load_runs(spark, root))


def parse_log_times(spark: SparkSession, root: str) -> DataFrame:
    """Run start times parsed strictly from 'yyyy-MM-dd HH:mm:ss:SSS'."""
    return ledger_ops.parse_run_start_times(load_runs(spark, root))


# Reference SQL (DuckDB).

_DAY_LEDGER_SQL = f"SELECT DISTINCT tran_seq FROM loaded_calls WHERE load_day = {BUSIEST_DAY_SQL}"

NEW_KEYS_SQL = f"""
SELECT DISTINCT tran_seq FROM ({CALL_SUMMARY_FROM_CELLS_SQL}) b
WHERE tran_seq IS NOT NULL AND tran_seq NOT IN ({_DAY_LEDGER_SQL})
"""

ROWS_FOR_KEYS_SQL = f"""
SELECT * FROM ({CALL_SUMMARY_FROM_CELLS_SQL}) b WHERE tran_seq IN ({NEW_KEYS_SQL})
"""

LEDGER_ADD_SQL = f"""
SELECT tran_seq FROM ({_DAY_LEDGER_SQL}) UNION SELECT tran_seq FROM ({NEW_KEYS_SQL})
"""

LEDGER_DAILY_RESET_SQL = f"""
SELECT DISTINCT tran_seq FROM loaded_calls
WHERE load_day = strftime(make_timestamp(({BUSIEST_DAY_MS_SQL} + 43200000) * 1000), '%Y%m%d')
"""

LAST_LOAD_MARK_SQL = f"""
SELECT arg_max(run_id, (as_of_ms, run_id)) AS run_id, coalesce(max(as_of_ms), 0) AS last_ms
FROM load_runs WHERE committed AND as_of_ms < {BUSIEST_DAY_MS_SQL} + 43200000
"""

RUN_LOG_GAPS_SQL = """
WITH t AS (SELECT DISTINCT as_of_ms FROM load_runs WHERE committed),
     p AS (SELECT lag(as_of_ms) OVER (ORDER BY as_of_ms) AS gap_start_ms, as_of_ms AS gap_end_ms FROM t)
SELECT gap_start_ms, gap_end_ms, CAST(floor((gap_end_ms - gap_start_ms) / 600000) - 1 AS BIGINT) AS missed
FROM p WHERE gap_end_ms - gap_start_ms > 600000
"""

ROWS_WRITTEN_DAILY_SQL = """
SELECT strftime(make_timestamp(as_of_ms * 1000), '%Y%m%d') AS day,
       count(*) FILTER (WHERE committed) AS runs,
       count(*) FILTER (WHERE committed AND rows_written = 0) AS empty_runs,
       sum(rows_written) FILTER (WHERE committed) AS rows_written,
       count(*) FILTER (WHERE NOT committed) AS failed_attempts
FROM load_runs GROUP BY 1 HAVING count(*) FILTER (WHERE committed) > 0
"""

LEDGER_ORPHANS_SQL = """
SELECT DISTINCT tran_seq, load_day FROM loaded_calls
WHERE tran_seq NOT IN (SELECT value FROM proxy_cells WHERE family = 'request' AND qualifier = 'tranSeq')
"""

LEDGER_REPEATS_SQL = """
SELECT tran_seq, load_day, count(*) AS entries, count(DISTINCT run_id) AS runs,
       min(run_id) AS first_run, max(run_id) AS last_run
FROM loaded_calls GROUP BY tran_seq, load_day HAVING count(*) >= 2
"""

LEDGER_UNLOGGED_RUNS_SQL = """
SELECT l.tran_seq, l.load_day, l.run_id,
       CASE WHEN EXISTS (SELECT 1 FROM load_runs r WHERE r.run_id = l.run_id) THEN 'failed' ELSE 'missing' END AS run_state
FROM loaded_calls l
WHERE NOT EXISTS (SELECT 1 FROM load_runs r WHERE r.run_id = l.run_id AND r.committed)
"""

PARSE_LOG_TIMES_SQL = """
SELECT run_id, started_text,
       CASE WHEN regexp_full_match(started_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}:[0-9]{3}')
            THEN epoch_ms(try_strptime(started_text, '%Y-%m-%d %H:%M:%S:%g')) END AS started_ms
FROM load_runs
"""

LEDGER_COVERAGE_BY_DAY_SQL = f"""
WITH s AS (SELECT DISTINCT dt AS day, tran_seq FROM ({BACKFILL_DAILY_CALL_SUMMARIES_SQL}) b),
     d AS (SELECT DISTINCT load_day AS day, tran_seq FROM loaded_calls),
     u AS (SELECT day, tran_seq FROM s UNION SELECT day, tran_seq FROM d)
SELECT u.day,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM s WHERE s.day = u.day AND s.tran_seq = u.tran_seq)) AS summarised,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM d WHERE d.day = u.day AND d.tran_seq = u.tran_seq)) AS delivered,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM s WHERE s.day = u.day AND s.tran_seq = u.tran_seq)
                          AND EXISTS (SELECT 1 FROM d WHERE d.day = u.day AND d.tran_seq = u.tran_seq)) AS covered,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.day = u.day AND d.tran_seq = u.tran_seq)) AS missing,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.day = u.day AND s.tran_seq = u.tran_seq)) AS extra
FROM u GROUP BY u.day
"""

LOADER_DELIVERY_RECONCILIATION_SQL = """
WITH r AS (SELECT run_id, max(as_of_ms) AS as_of_ms, max(rows_written) AS rows_written
           FROM load_runs WHERE committed GROUP BY run_id),
     k AS (SELECT run_id, count(DISTINCT tran_seq) AS calls FROM loaded_calls GROUP BY run_id),
     j AS (SELECT r.run_id, r.as_of_ms, r.rows_written, coalesce(k.calls, 0) AS calls
           FROM r LEFT JOIN k ON r.run_id = k.run_id)
SELECT * FROM (
  SELECT run_id, as_of_ms, rows_written, calls,
         CASE WHEN rows_written > 0 AND calls = 0 THEN 'rows_without_keys'
              WHEN calls > 0 AND (rows_written IS NULL OR rows_written = 0) THEN 'keys_without_rows'
              WHEN calls > rows_written THEN 'more_calls_than_rows' END AS issue
  FROM j) WHERE issue IS NOT NULL
"""

RUN_START_OFFSETS_SQL = """
WITH r AS (SELECT strftime(make_timestamp(as_of_ms * 1000), '%Y%m%d') AS day,
                  CASE WHEN regexp_full_match(started_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}:[0-9]{3}')
                       THEN epoch_ms(try_strptime(started_text, '%Y-%m-%d %H:%M:%S:%g')) END - as_of_ms AS offset_ms
           FROM load_runs)
SELECT day, count(*) AS runs, count(*) FILTER (WHERE offset_ms IS NULL) AS unparsed,
       min(offset_ms) AS min_offset_ms, max(offset_ms) AS max_offset_ms, avg(offset_ms) AS mean_offset_ms
FROM r GROUP BY day
"""
