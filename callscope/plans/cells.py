"""Jobs over the wide-column cell store (``proxy_cells``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from callscope.functions.times import day_key, day_start_ms, format_write_time
from callscope.operators import calls as call_ops
from callscope.operators import cells as cell_ops
from callscope.plans import params
from callscope.plans.calls import call_summary_sql, sql_epoch_ms
from callscope.schemas import CELL_MAPPING
from callscope.session import new_run_dir
from callscope.sources.tables import proxy_cells

DEFAULT_TABLE_PREFIX = "proxy_log_"


def scan_day(spark: SparkSession, root: str, dt: str | None = None) -> DataFrame:
    """Cells of one daily table; the default day is the busiest one."""
    cells = proxy_cells(spark, root)
    return cell_ops.scan_day(cells, dt or params.busiest_day(cells))


def _default_window(cells: DataFrame, as_of: int | None, interval_ms: int | None,
                    hours_after_midnight: int, hours: int) -> tuple[int, int]:
    if as_of is None:
        as_of = params.day_start(params.busiest_day(cells)) + hours_after_midnight * params.HOUR_MS
    if interval_ms is None:
        interval_ms = hours * params.HOUR_MS
    return int(as_of), int(interval_ms)


def scan_time_range(spark: SparkSession, root: str, as_of: int | None = None,
                    interval_ms: int | None = None) -> DataFrame:
    """Cells written in (as_of - interval_ms, as_of]; default: the busiest day's first 12 hours."""
    cells = proxy_cells(spark, root)
    as_of, interval_ms = _default_window(cells, as_of, interval_ms, 12, 12)
    return cell_ops.scan_time_range(cells, as_of, interval_ms)


def latest_cell(spark: SparkSession, root: str) -> DataFrame:
    """Newest version of every cell coordinate, over all days."""
    return cell_ops.latest_cell(proxy_cells(spark, root))


def cells_to_rows(spark: SparkSession, root: str) -> DataFrame:
    """One step record per row key, pivoted from the newest cell versions."""
    return cell_ops.cells_to_rows(proxy_cells(spark, root))


def scan_cells(spark: SparkSession, root: str, ts: int | None = None) -> DataFrame:
    """Pivoted step records exported back to long cells stamped with ts.

    The default ts is the store's latest write time.
    """
    cells = proxy_cells(spark, root)
    if ts is None:
        ts = cells.agg(F.max("cell_ts")).first()[0]
    return cell_ops.rows_to_cells(cell_ops.cells_to_rows(cells), ts)


def day_keys(spark: SparkSession, root: str, prefix: str = DEFAULT_TABLE_PREFIX) -> DataFrame:
    """Each cell with its write time text, day key, daily table name and day start."""
    cells = proxy_cells(spark, root)
    return cells.select(
        "row_key", "family", "qualifier", "cell_ts",
        format_write_time("cell_ts").alias("write_time"),
        day_key("cell_ts").alias("day_key"),
        F.concat(F.lit(prefix), day_key("cell_ts")).alias("table_name"),
        day_start_ms("cell_ts").alias("day_start_ms"))


def call_summary_from_cells(spark: SparkSession, root: str, dt: str | None = None) -> DataFrame:
    """Call summaries of one daily table's cells; the default day is the busiest one."""
    cells = proxy_cells(spark, root)
    day = cell_ops.scan_day(cells, dt or params.busiest_day(cells))
    return call_ops.call_summary(cell_ops.summary_records(day))


def call_summary_multi_day(spark: SparkSession, root: str, as_of: int | None = None,
                           interval_ms: int | None = None) -> DataFrame:
    """Call summaries of a write-time window read from every daily table it touches.

    The default window runs from noon before the busiest day to noon on it,
    so it crosses midnight.
    """
    cells = proxy_cells(spark, root)
    as_of, interval_ms = _default_window(cells, as_of, interval_ms, 12, 24)
    days = params.days_between(as_of - interval_ms + 1, as_of)
    window = cell_ops.scan_time_range(cells.where(F.col("dt").isin(*days)), as_of, interval_ms)
    return call_ops.call_summary(cell_ops.summary_records(window))


def daily_call_summaries(cells: DataFrame) -> DataFrame:
    """Call summaries of every daily table separately, with dt leading."""
    return call_ops.call_summary(cell_ops.summary_records(cells, by=("dt",)), by=("dt",))


def backfill_daily_call_summaries(spark: SparkSession, root: str, out_path: str | None = None,
                                  days: list[str] | None = None) -> DataFrame:
    """Rebuild call summaries for every day of the cell store, each day on its own.

    The result is written partitioned by dt to ``out_path`` (default: a fresh
    folder under the session's work folder); a rerun replaces only the days
    it writes. ``days`` limits the rebuild to those days. Returns what was
    written, read back.
    """
    from pyspark.sql import types as T
    from callscope.sources.store import overwrite_partitions, replace_partition
    from callscope.schemas import CALL_SUMMARY
    cells = proxy_cells(spark, root)
    if days:
        cells = cells.where(F.col("dt").isin(*days))
    out = out_path or new_run_dir(spark, "backfill")
    schema = T.StructType(CALL_SUMMARY.fields + [T.StructField("dt", T.StringType())])
    summaries = daily_call_summaries(cells)
    if not days:
        overwrite_partitions(summaries, out, "dt")
        return spark.read.schema(schema).parquet(out).select("dt", *CALL_SUMMARY.fieldNames())
    written = Observation()
    of_day = [F.count(F.when(F.col("dt") == day, 1)).alias(day) for day in sorted(set(days))]
    overwrite_partitions(summaries.observe(written, *of_day), out, "dt")
    # A day that gives no rows any more has no partition in the write above.
    counts = written.get
    for day in (day for day in set(days) if not counts.get(day)):
        replace_partition(spark.createDataFrame([], schema), out, dt=day)
    return spark.read.schema(schema).parquet(out).where(F.col("dt").isin(*days)).select("dt", *CALL_SUMMARY.fieldNames())


def steps_by_call_day(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write the store's step records under the day their call began, and return them.

    A day of the new table always holds whole calls, so days can be summarised one by one.
    The table is written whole, to a folder that must not exist yet; a rerun makes another.
    """
    out, steps = out_path or new_run_dir(spark, "steps-by-call-day"), cell_ops.steps_by_call_day(proxy_cells(spark, root))
    # Gathers each day into few files and splits a large one.
    steps.hint("rebalance", "call_day").write.partitionBy("call_day").parquet(out)
    return spark.read.schema(steps.schema).parquet(out).select(steps.columns)


def unmapped_cells(spark: SparkSession, root: str) -> DataFrame:
    """Cells the step mapping ignores, per day and name."""
    return cell_ops.unmapped_cells(proxy_cells(spark, root))


def cell_versions(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates with several versions and their conflicts."""
    return cell_ops.cell_versions(proxy_cells(spark, root))


def cell_store_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Size profile of the cell store per day and family."""
    return cell_ops.cell_store_daily_stats(proxy_cells(spark, root))


def late_written_cells(spark: SparkSession, root: str) -> DataFrame:
    """Exit-time cells written long after the exit they record, per day."""
    return cell_ops.late_written_cells(proxy_cells(spark, root))


def export_cell_text_lines(spark: SparkSession, root: str, dt: str | None = None) -> DataFrame:
    """One day's newest cells as cell text lines (without writing them)."""
    cells = proxy_cells(spark, root)
    return cell_ops.cell_text_lines(cell_ops.scan_day(cells, dt or params.busiest_day(cells)))


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.

BUSIEST_DAY_SQL = """(SELECT dt FROM proxy_cells GROUP BY dt ORDER BY count(*) DESC, dt LIMIT 1)"""
BUSIEST_DAY_MS_SQL = f"""epoch_ms(strptime({BUSIEST_DAY_SQL}, '%Y%m%d'))"""

_MAPPED_NAMES = ", ".join(f"'{n}'" for n, _ in CELL_MAPPING)


def cells_to_rows_sql(cells: str = "proxy_cells", by: str = "") -> str:
    """Newest version per mapped coordinate, pivoted per row key."""
    lead = f"{by}, " if by else ""
    pivots = ",\n       ".join(
        f"max(CASE WHEN family || ':' || qualifier = '{n}' THEN value END) AS {c}"
        for n, c in CELL_MAPPING)
    return f"""
WITH v AS (SELECT *, row_number() OVER (PARTITION BY {lead}row_key, family, qualifier
                                          ORDER BY cell_ts DESC, value DESC) AS rn
           FROM {cells} AS c WHERE family || ':' || qualifier IN ({_MAPPED_NAMES}))
SELECT {lead}row_key,
       {pivots}
FROM v WHERE rn = 1 GROUP BY {lead}row_key
"""


SCAN_DAY_SQL = f"SELECT * FROM proxy_cells WHERE dt = {BUSIEST_DAY_SQL}"

SCAN_TIME_RANGE_SQL = f"""
SELECT * FROM proxy_cells
WHERE cell_ts > {BUSIEST_DAY_MS_SQL} AND cell_ts <= {BUSIEST_DAY_MS_SQL} + 12 * 3600000
"""

LATEST_CELL_SQL = """
SELECT row_key, family, qualifier, cell_ts, value, dt FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                               ORDER BY cell_ts DESC, value DESC, dt DESC) AS rn
  FROM proxy_cells) WHERE rn = 1
"""

CELLS_TO_ROWS_SQL = cells_to_rows_sql()

SCAN_CELLS_SQL = f"""
WITH r AS ({CELLS_TO_ROWS_SQL}), t AS (SELECT max(cell_ts) AS ts FROM proxy_cells)
""" + "\nUNION ALL\n".join(
    f"SELECT row_key, '{n.split(':')[0]}' AS family, '{n.split(':')[1]}' AS qualifier, "
    f"t.ts AS cell_ts, {c} AS value FROM r, t WHERE {c} IS NOT NULL"
    for n, c in CELL_MAPPING)

DAY_KEYS_SQL = f"""
SELECT row_key, family, qualifier, cell_ts,
       strftime(make_timestamp(cell_ts * 1000), '%Y-%m-%d %H:%M:%S:%g') AS write_time,
       strftime(make_timestamp(cell_ts * 1000), '%Y%m%d') AS day_key,
       '{DEFAULT_TABLE_PREFIX}' || strftime(make_timestamp(cell_ts * 1000), '%Y%m%d') AS table_name,
       cell_ts - (((cell_ts % 86400000) + 86400000) % 86400000) AS day_start_ms
FROM proxy_cells
"""

CALL_SUMMARY_FROM_CELLS_SQL = call_summary_sql(
    f"({cells_to_rows_sql(f'(SELECT * FROM proxy_cells WHERE dt = {BUSIEST_DAY_SQL})')})")

CALL_SUMMARY_MULTI_DAY_SQL = call_summary_sql(f"""({cells_to_rows_sql(
    f'(SELECT * FROM proxy_cells WHERE cell_ts > {BUSIEST_DAY_MS_SQL} - 12 * 3600000 '
    f'AND cell_ts <= {BUSIEST_DAY_MS_SQL} + 12 * 3600000)')})""")

STEPS_BY_CALL_DAY_SQL = f"""
WITH r AS ({CELLS_TO_ROWS_SQL}),
     d AS (SELECT row_key, min(dt) AS dt FROM proxy_cells WHERE family || ':' || qualifier IN ({_MAPPED_NAMES}) GROUP BY row_key),
     t AS (SELECT r.*, dt, coalesce('id ' || tran_seq, 'row ' || row_key) AS call, {sql_epoch_ms('log_time_in')} AS tin FROM r JOIN d USING (row_key)),
     c AS (SELECT call, coalesce(min(tin) FILTER (log_step_id = '01'), min(tin)) AS start_ms, min(dt) AS dt FROM t GROUP BY call)
SELECT coalesce(strftime(make_timestamp(start_ms * 1000), '%Y%m%d'), c.dt) AS call_day, t.* EXCLUDE (dt, call, tin)
FROM t JOIN c USING (call)
"""

UNMAPPED_CELLS_SQL = f"""
SELECT dt, family, qualifier, count(*) AS cells, count(DISTINCT row_key) AS row_keys
FROM proxy_cells WHERE family || ':' || qualifier NOT IN ({_MAPPED_NAMES})
GROUP BY dt, family, qualifier
"""

CELL_VERSIONS_SQL = """
WITH g AS (SELECT row_key, family, qualifier, count(*) AS versions,
                  count(DISTINCT value) AS distinct_values, max(cell_ts) AS newest_ts
           FROM proxy_cells GROUP BY row_key, family, qualifier HAVING count(*) >= 2)
SELECT g.row_key, g.family, g.qualifier, g.versions, g.distinct_values, g.newest_ts,
       (SELECT count(DISTINCT c.value) FROM proxy_cells c
        WHERE c.row_key = g.row_key AND c.family = g.family AND c.qualifier = g.qualifier
          AND c.cell_ts = g.newest_ts) AS tied_values
FROM g
"""

CELL_STORE_DAILY_STATS_SQL = """
WITH m AS (SELECT dt, family, row_key, qualifier, count(*) AS n FROM proxy_cells
           GROUP BY dt, family, row_key, qualifier)
SELECT s.dt, s.family, s.cells, s.row_keys, s.value_bytes, s.max_value_bytes,
       coalesce(v.multi, 0) AS versions_over_one
FROM (SELECT dt, family, count(*) AS cells, count(DISTINCT row_key) AS row_keys,
             sum(octet_length(encode(value))) AS value_bytes,
             max(octet_length(encode(value))) AS max_value_bytes
      FROM proxy_cells GROUP BY dt, family) s
LEFT JOIN (SELECT dt, family, count(*) AS multi FROM m WHERE n > 1 GROUP BY dt, family) v
  ON s.dt = v.dt AND s.family = v.family
"""

LATE_WRITTEN_CELLS_SQL = """
WITH c AS (SELECT dt, cell_ts,
                  CASE WHEN regexp_full_match(value, '-?[0-9]+') THEN TRY_CAST(value AS BIGINT) END AS v
           FROM proxy_cells WHERE family = 'log' AND qualifier = 'logTimeOut')
SELECT dt, count(*) AS cells, count(*) FILTER (WHERE cell_ts - v > 600000) AS late,
       max(cell_ts - v) AS max_lag_ms,
       count(*) FILTER (WHERE strftime(make_timestamp(v * 1000), '%Y%m%d') IS DISTINCT FROM dt) AS other_day
FROM c WHERE v IS NOT NULL GROUP BY dt
"""

BACKFILL_DAILY_CALL_SUMMARIES_SQL = call_summary_sql(f"({cells_to_rows_sql('proxy_cells', by='dt')})", by="dt")

EXPORT_CELL_TEXT_LINES_SQL = f"""
SELECT row_key, family, qualifier, cell_ts, row_key || chr(9) || family || ':' || qualifier || chr(9) || value AS line
FROM ({LATEST_CELL_SQL.replace('FROM proxy_cells)', f'FROM proxy_cells WHERE dt = {BUSIEST_DAY_SQL})')})
"""
