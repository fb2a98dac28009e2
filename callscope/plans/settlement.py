"""Settle what scheduled loader runs delivered against the complete cell store.

A run sees only the cells of its own window, so a call can be delivered never, on two
days, or too early with an end or a status missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callscope.functions.times import day_key
from callscope.operators import calls as call_ops
from callscope.operators import cells as cell_ops
from callscope.plans.calls import call_summary_sql
from callscope.plans.cells import CELLS_TO_ROWS_SQL, cells_to_rows_sql
from callscope.plans.incremental import RUN_INTERVAL_MS
from callscope.schemas import CALL_SUMMARY, SUMMARY_COLUMNS
from callscope.session import new_run_dir
from callscope.sources.store import VersionedTable
from callscope.sources.tables import proxy_cells


def delivered_by_runs(cells: DataFrame, interval_ms: int = RUN_INTERVAL_MS) -> DataFrame:
    """What runs at every multiple of interval_ms deliver, each day from an empty ledger, in one plan.

    A run reads its window in the daily table of its own day; the day's first run that
    summarises a call delivers it.
    """
    runs = (cells.withColumn("run", F.col("cell_ts") + F.pmod(-F.col("cell_ts"), F.lit(int(interval_ms))))
            .where(F.col("dt") == day_key("run")))
    summary = call_ops.call_summary(cell_ops.summary_records(runs, by=("run",)), by=("run",))
    first = F.min("run").over(Window.partitionBy("tran_seq", day_key("run")))
    return summary.withColumn("_first", first).where("run = _first").select(*SUMMARY_COLUMNS)


def summary_changes(delivered: DataFrame, right: DataFrame) -> DataFrame:
    """Copies of each summary row to add to (or, if negative, remove from) delivered to get right."""
    return (delivered.select(*SUMMARY_COLUMNS, F.lit(-1).alias("n")).union(right.select(*SUMMARY_COLUMNS, F.lit(1)))
            .groupBy(*SUMMARY_COLUMNS).agg(F.sum("n").alias("copies")).where("copies != 0"))


def apply_changes(delivered: DataFrame, changes: DataFrame) -> DataFrame:
    """delivered with the changes made."""
    return (delivered.select(*SUMMARY_COLUMNS, F.lit(1).cast("bigint").alias("copies")).union(changes.select(*SUMMARY_COLUMNS, "copies"))
            .groupBy(*SUMMARY_COLUMNS).agg(F.sum("copies").alias("copies")).where("copies > 0")
            .select(*SUMMARY_COLUMNS, F.explode(F.sequence(F.lit(1), "copies")).alias("_copy")).drop("_copy"))


def settle_delivered_summaries(spark: SparkSession, root: str, target_path: str | None = None) -> DataFrame:
    """Correct the delivered summaries by the complete cell store and return the changes made.

    The target is a versioned table; when it is new, it starts with what ten-minute runs
    deliver. Settling again changes nothing.
    """
    cells = proxy_cells(spark, root)
    path = target_path or new_run_dir(spark, "settlement")
    target = VersionedTable(spark, path, CALL_SUMMARY)
    if target.current_version() is None:
        target.commit(delivered_by_runs(cells))
    delivered, out = target.read(), f"{path}/changes/v={target.current_version()}"
    changes = summary_changes(delivered, call_ops.call_summary(cell_ops.summary_records(cells)))
    changes.write.mode("overwrite").parquet(out)
    changes = spark.read.schema(changes.schema).parquet(out)
    if not changes.isEmpty():
        target.commit(apply_changes(delivered, changes))
    return changes


# Reference SQL (DuckDB).

def _sql() -> str:
    runs = """(SELECT * FROM (SELECT CAST(ceil(cell_ts / 600000.0) AS BIGINT) * 600000 AS run, * FROM proxy_cells) c
              WHERE dt = strftime(make_timestamp(run * 1000), '%Y%m%d'))"""
    per_run = call_summary_sql(f"({cells_to_rows_sql(runs, by='run')})", by="run")
    columns = ", ".join(SUMMARY_COLUMNS)
    return f"""
WITH s AS ({per_run}),
     d AS (SELECT * FROM s QUALIFY run = min(run) OVER (PARTITION BY tran_seq, run // 86400000)),
     b AS (SELECT {columns}, -1 AS n FROM d UNION ALL SELECT {columns}, 1 FROM ({call_summary_sql(f'({CELLS_TO_ROWS_SQL})')}) r)
SELECT {columns}, CAST(sum(n) AS BIGINT) AS copies FROM b GROUP BY ALL HAVING sum(n) <> 0
"""


SETTLE_DELIVERED_SUMMARIES_SQL = _sql()
