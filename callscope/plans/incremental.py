"""The scheduled incremental loader, its replay, backfill and merge jobs.

A loader run at ``as_of`` summarises the calls whose cells were written in
the trailing window ``(as_of - interval_ms, as_of]`` of as_of's daily table
and delivers only calls the day's ledger does not hold yet: a call delivered
once is never delivered again that day, with all of its rows delivered by
the same run.

A run writes in this order, each step one Spark job:

1. the new summary rows, into the sink partition of its run_id (a retry
   replaces that partition rather than adding to it);
2. the delivered call ids, into the ledger partition (load_day, run_id);
3. one run-log row marking the run committed, with its as_of and row count.

Ledger entries count only once their run is committed, so a run that fails
anywhere before step 3 leaves no trace a later run would honour, and its
retry rewrites the same partitions. An empty batch writes no rows but is
still logged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callscope.functions.times import day_key
from callscope.operators import calls as call_ops
from callscope.operators import cells as cell_ops
from callscope.operators import ledger as ledger_ops
from callscope.plans import params
from callscope.schemas import CALL_SUMMARY, SUMMARY_COLUMNS
from callscope.session import new_run_dir
from callscope.sources.store import VersionedTable, read_or_empty, replace_partition
from callscope.sources.tables import loaded_calls, proxy_cells

RUN_INTERVAL_MS = 600_000
RUNS_PER_DAY = 144

_SINK = T.StructType(CALL_SUMMARY.fields + [T.StructField("run_id", T.StringType())])
_LEDGER = T.StructType([T.StructField("tran_seq", T.StringType()),
                        T.StructField("load_day", T.StringType()),
                        T.StructField("run_id", T.StringType())])
_RUNS = T.StructType([T.StructField("as_of_ms", T.LongType()),
                      T.StructField("rows_written", T.LongType()),
                      T.StructField("committed", T.BooleanType()),
                      T.StructField("run_id", T.StringType())])


def incremental_batch(cells: DataFrame, ledger: DataFrame, as_of: int, interval_ms: int,
                      multi_day: bool = False) -> DataFrame:
    """Summary rows of the window's calls that the day's ledger does not hold.

    By default only as_of's daily table is read, so a call whose start and
    end were written to different daily tables is not summarised; with
    ``multi_day`` every daily table the window touches is read.
    """
    day = params.day_of(int(as_of))
    if multi_day:
        days = params.days_between(int(as_of) - int(interval_ms) + 1, int(as_of))
        source = cells.where(F.col("dt").isin(*days))
    else:
        source = cell_ops.scan_day(cells, day)
    window = cell_ops.scan_time_range(source, as_of, interval_ms)
    summary = call_ops.call_summary(cell_ops.summary_records(window))
    return summary.join(ledger_ops.ledger_for_day(ledger, day), "tran_seq", "left_anti")


def run_id_for(as_of: int) -> str:
    """'run-yyyyMMdd-HHmm' of the run's as-of time (UTC), with seconds and milliseconds unless they are zero."""
    import datetime as _dt
    t = _dt.datetime.fromtimestamp(int(as_of) / 1000, tz=_dt.timezone.utc)
    rest = int(as_of) % 60_000
    return t.strftime("run-%Y%m%d-%H%M") + (f"{rest:05d}" if rest else "")


@dataclass
class LoaderStore:
    """Sink, ledger and run log of the loader under one folder."""

    spark: SparkSession
    path: str

    @property
    def sink_path(self) -> str:
        return f"{self.path}/call_summary"

    @property
    def ledger_path(self) -> str:
        return f"{self.path}/ledger"

    @property
    def runs_path(self) -> str:
        return f"{self.path}/load_runs"

    def runs(self) -> DataFrame:
        return read_or_empty(self.spark, self.runs_path, _RUNS)

    def committed_ledger(self) -> DataFrame:
        """Ledger rows of committed runs only."""
        committed = self.runs().where("committed").select("run_id").distinct()
        return read_or_empty(self.spark, self.ledger_path, _LEDGER).join(committed, "run_id", "left_semi")

    def delivered(self, run_id: str) -> DataFrame:
        return (read_or_empty(self.spark, self.sink_path, _SINK)
                .where(F.col("run_id") == run_id).select(*SUMMARY_COLUMNS))

    def summary(self) -> DataFrame:
        """Everything that committed runs delivered; rows of a run still under way or failed are left out."""
        committed = self.runs().where("committed").select("run_id").distinct()
        return read_or_empty(self.spark, self.sink_path, _SINK).join(committed, "run_id", "left_semi").select(*SUMMARY_COLUMNS)

    def is_committed(self, run_id: str) -> bool:
        return self.runs().where((F.col("run_id") == run_id) & F.col("committed")).limit(1).count() > 0


def run_incremental_load(store: LoaderStore, cells: DataFrame, as_of: int, interval_ms: int,
                         run_id: str | None = None, prior_ledger: DataFrame | None = None,
                         fail_before_log: bool = False, multi_day: bool = False) -> DataFrame:
    """Run the loader once and return the rows this run delivered.

    ``prior_ledger`` adds ledger rows kept elsewhere (such as an existing
    ledger table). ``fail_before_log`` stops the run after the sink and
    ledger writes, as a crash would, to exercise recovery.
    """
    run_id = run_id or run_id_for(as_of)
    if store.is_committed(run_id):
        return store.delivered(run_id)
    day = params.day_of(int(as_of))
    ledger = store.committed_ledger().select("tran_seq", "load_day", "run_id")
    if prior_ledger is not None:
        ledger = ledger.unionByName(prior_ledger.select("tran_seq", "load_day", "run_id"))
    batch = incremental_batch(cells, ledger, as_of, interval_ms, multi_day)
    # A retry replaces what a failed attempt left, also when nothing is new any more.
    replace_partition(batch, store.sink_path, run_id=run_id)
    delivered = store.delivered(run_id)
    replace_partition(delivered.select("tran_seq").distinct(), store.ledger_path, load_day=day, run_id=run_id)
    if fail_before_log:
        raise RuntimeError(f"run {run_id} stopped before logging")
    rows = delivered.count()
    log = store.spark.createDataFrame([(int(as_of), rows, True, run_id)], _RUNS)
    replace_partition(log.coalesce(1), store.runs_path, run_id=run_id)
    return delivered


def _whole_day(cells: DataFrame, as_of: int | None, interval_ms: int | None) -> tuple[int, int]:
    if (as_of is None) != (interval_ms is None):
        raise ValueError("give both as_of and interval_ms, or neither for the whole busiest day")
    if as_of is None:
        as_of = params.day_start(params.busiest_day(cells)) + params.DAY_MS - 1
    return int(as_of), int(interval_ms or params.DAY_MS)


def incremental_call_load(spark: SparkSession, root: str, as_of: int | None = None,
                          interval_ms: int | None = None, run_id: str | None = None,
                          store_path: str | None = None) -> DataFrame:
    """One scheduled loader run against the existing ledger; returns the delivered rows.

    The default run covers the whole busiest day. Output goes to
    ``store_path`` (default: a fresh folder under the session's work folder).
    """
    cells = proxy_cells(spark, root)
    as_of, interval_ms = _whole_day(cells, as_of, interval_ms)
    store = LoaderStore(spark, store_path or new_run_dir(spark, "incremental"))
    return run_incremental_load(store, cells, as_of, interval_ms, run_id,
                                prior_ledger=loaded_calls(spark, root))


def replay_day(cells: DataFrame, day: str, interval_ms: int = RUN_INTERVAL_MS,
               runs: int = RUNS_PER_DAY) -> DataFrame:
    """A day of incremental runs from an empty ledger, computed as one plan.

    Run k has as_of = midnight + k * interval and reads its window of the
    table of as_of's day. Windows of consecutive runs do not overlap, so
    every cell belongs to at most one run; all runs are pivoted and
    summarised side by side with ``run`` as an extra key. A call is delivered
    by the first run whose summary holds it, with that run's rows.
    """
    mid = params.day_start(day)
    ts = F.col("cell_ts")
    last_day = params.day_of(mid + runs * interval_ms)
    run = F.ceil((ts - F.lit(mid)) / F.lit(interval_ms)).cast("int")
    in_day = (cells.where(F.col("dt").isin(day, last_day)
                          & (ts > F.lit(mid)) & (ts <= F.lit(mid + runs * interval_ms)))
              .withColumn("run", run))
    batch = in_day.where(F.col("dt") == day_key(F.lit(mid) + F.col("run") * F.lit(interval_ms)))
    summary = call_ops.call_summary(cell_ops.summary_records(batch, by=("run",)), by=("run",))
    first = summary.groupBy("tran_seq").agg(F.min("run").alias("run"))
    return summary.join(first, ["tran_seq", "run"], "left_semi").select("run", *SUMMARY_COLUMNS)


def replay_incremental_day(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """What each of a day's 144 ten-minute runs delivers, from an empty ledger."""
    cells = proxy_cells(spark, root)
    return replay_day(cells, day or params.busiest_day(cells))


def replay_coverage_gap(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Calls of the day's summary that no ten-minute run of the day delivers."""
    cells = proxy_cells(spark, root)
    day = day or params.busiest_day(cells)
    daily = call_ops.call_summary(cell_ops.summary_records(cell_ops.scan_day(cells, day)))
    delivered = replay_day(cells, day).select("tran_seq").distinct()
    return (daily.groupBy("tran_seq").agg(F.count(F.lit(1)).alias("rows"))
            .join(delivered, "tran_seq", "left_anti"))


def merge_call_summaries(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Replace every target row of a call in the batch by the batch's rows; keep the rest."""
    kept = target.join(batch.select("tran_seq").distinct(), "tran_seq", "left_anti")
    return kept.select(*SUMMARY_COLUMNS).unionByName(batch.select(*SUMMARY_COLUMNS))


def upsert_batch(cells: DataFrame, day: str) -> tuple[DataFrame, DataFrame]:
    """(target before the merge, batch) for a merge of day D.

    The target is the per-day summaries of days before D; the batch
    summarises the cells of D and the day before together.
    """
    from callscope.plans.cells import daily_call_summaries
    target = daily_call_summaries(cells.where(F.col("dt") < day)).select(*SUMMARY_COLUMNS)
    both = cells.where(F.col("dt").isin(params.previous_day(day), day))
    return target, call_ops.call_summary(cell_ops.summary_records(both))


def upsert_call_summary(spark: SparkSession, root: str, day: str | None = None,
                        target_path: str | None = None) -> DataFrame:
    """Merge day D's call summaries into a target keyed by call and return the target.

    The target is a versioned table: the merged result is written as a new
    version and published in one step, so readers never see a half-merged
    target. Merging the same batch again gives the same target.
    """
    cells = proxy_cells(spark, root)
    day = day or params.busiest_day(cells)
    table = VersionedTable(spark, target_path or new_run_dir(spark, "upsert"), CALL_SUMMARY)
    before, batch = upsert_batch(cells, day)
    if table.current_version() is None:
        table.commit(before)
    table.commit(merge_call_summaries(table.read(), batch))
    return table.read()


# Reference SQL (DuckDB).

def _sql():
    from callscope.plans.calls import call_summary_sql
    from callscope.plans.cells import (BUSIEST_DAY_MS_SQL, BUSIEST_DAY_SQL,
                                       CALL_SUMMARY_FROM_CELLS_SQL, cells_to_rows_sql)
    cols = ", ".join(SUMMARY_COLUMNS)
    whole_day = (f"(SELECT * FROM proxy_cells WHERE dt = {BUSIEST_DAY_SQL} "
                 f"AND cell_ts > {BUSIEST_DAY_MS_SQL} - 1 AND cell_ts <= {BUSIEST_DAY_MS_SQL} + 86399999)")
    incremental = f"""
SELECT * FROM ({call_summary_sql(f'({cells_to_rows_sql(whole_day)})')}) b
WHERE tran_seq NOT IN (SELECT tran_seq FROM loaded_calls WHERE load_day = {BUSIEST_DAY_SQL})
"""
    runs = f"""(SELECT r.k AS run, c.* FROM proxy_cells c JOIN
        (SELECT k, {BUSIEST_DAY_MS_SQL} + k * 600000 AS as_of FROM range(1, 145) t(k)) r
        ON c.cell_ts > r.as_of - 600000 AND c.cell_ts <= r.as_of
       AND c.dt = strftime(make_timestamp(r.as_of * 1000), '%Y%m%d'))"""
    per_run = call_summary_sql(f"({cells_to_rows_sql(runs, by='run')})", by="run")
    replay = f"""
WITH s AS ({per_run}), f AS (SELECT tran_seq, min(run) AS run FROM s GROUP BY tran_seq)
SELECT s.run, {', '.join('s.' + c for c in SUMMARY_COLUMNS)}
FROM s JOIN f ON s.tran_seq = f.tran_seq AND s.run = f.run
"""
    gap = f"""
SELECT tran_seq, count(*) AS rows FROM ({CALL_SUMMARY_FROM_CELLS_SQL}) d
WHERE tran_seq NOT IN (SELECT tran_seq FROM ({replay}) x)
GROUP BY tran_seq
"""
    prev = f"strftime(strptime({BUSIEST_DAY_SQL}, '%Y%m%d') - INTERVAL 1 DAY, '%Y%m%d')"
    daily = call_summary_sql(f"({cells_to_rows_sql(f'(SELECT * FROM proxy_cells WHERE dt < {BUSIEST_DAY_SQL})', by='dt')})", by="dt")
    batch = call_summary_sql(f"({cells_to_rows_sql(f'(SELECT * FROM proxy_cells WHERE dt IN ({BUSIEST_DAY_SQL}, {prev}))')})")
    upsert = f"""
WITH t AS (SELECT {cols} FROM ({daily}) d), b AS ({batch})
SELECT {cols} FROM t WHERE tran_seq NOT IN (SELECT tran_seq FROM b)
UNION ALL SELECT {cols} FROM b
"""
    return incremental, replay, gap, upsert


INCREMENTAL_CALL_LOAD_SQL, REPLAY_INCREMENTAL_DAY_SQL, REPLAY_COVERAGE_GAP_SQL, UPSERT_CALL_SUMMARY_SQL = _sql()
