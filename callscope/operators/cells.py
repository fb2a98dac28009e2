"""Operators over wide-column cells.

A cell is ``(row_key, family, qualifier, cell_ts, value)`` stored in a daily
table ``dt``; one row key holds one step record. A coordinate
``(row_key, family, qualifier)`` may hold several versions; the newest
``cell_ts`` wins, and among equal times the greatest value (code-point order).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.functions.text import utf8_bytes
from callscope.functions.times import day_key, epoch_ms
from callscope.schemas import CELL_MAPPING, START_STEP, STEP_COLUMNS

COORDINATE = ["row_key", "family", "qualifier"]


def _split_name(name: str) -> tuple[str, str]:
    family, qualifier = name.split(":", 1)
    return family, qualifier


def mapped_cells(cells: DataFrame, mapping=CELL_MAPPING) -> DataFrame:
    """Cells whose (family, qualifier) is one of the mapped names, exact case.

    The filter is written as two IN lists (pushed to the Parquet scan) refined
    by the exact pair test.
    """
    names = [_split_name(n) for n, _ in mapping]
    families = sorted({f for f, _ in names})
    qualifiers = sorted({q for _, q in names})
    pair = F.concat_ws(":", F.col("family"), F.col("qualifier"))
    return cells.where(F.col("family").isin(*families) & F.col("qualifier").isin(*qualifiers)
                       & pair.isin(*[n for n, _ in mapping]))


def latest_cell(cells: DataFrame) -> DataFrame:
    """One row per coordinate: its newest version (ties: greatest value, then dt)."""
    newest = F.max(F.struct("cell_ts", "value", "dt")).alias("v")
    return (cells.groupBy(*COORDINATE).agg(newest)
            .select(*COORDINATE, "v.cell_ts", "v.value", "v.dt"))


def cells_to_rows(cells: DataFrame, mapping=CELL_MAPPING, by: tuple[str, ...] = (), also: tuple[Column, ...] = ()) -> DataFrame:
    """Pivot cells into one step record per row key.

    Each mapped column takes the newest version of its cell; a missing cell
    gives null and unmapped qualifiers are ignored. Version resolution and the
    pivot share one aggregation, so the cells are shuffled once, by row key.
    ``by`` adds key columns (such as ``dt``) so that several batches pivot
    side by side; ``also`` adds aggregates over each row's mapped cells, all versions included.
    """
    pair = F.concat_ws(":", F.col("family"), F.col("qualifier"))
    newest = [F.max(F.when(pair == name, F.struct("cell_ts", "value")))["value"].alias(col)
              for name, col in mapping]
    return mapped_cells(cells, mapping).groupBy(*by, "row_key").agg(*newest, *also)


def summary_records(cells: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Step records for a call summary: pivoted without the payload, which no summary reads."""
    return cells_to_rows(cells, [(name, col) for name, col in CELL_MAPPING if col != "msg_body"], by)


def steps_by_call_day(cells: DataFrame) -> DataFrame:
    """Step records with call_day (yyyyMMdd), the day on which their call began.

    That is the day of the call's first start step, else of its first timed record, else its
    earliest daily table. All records of a call id share it; one without an id stands alone.
    A first time beyond the year 9999 gives null.
    """
    records = cells_to_rows(cells, also=(F.min("dt").alias("_dt"),))
    at = epoch_ms("log_time_in")
    day = lambda start, first, dt: F.when(F.coalesce(start, first).isNotNull(), day_key(F.coalesce(start, first))).otherwise(dt)
    calls = (records.where("tran_seq IS NOT NULL").groupBy("tran_seq")
             .agg(F.min(F.when(F.col("log_step_id") == START_STEP, at)).alias("start"), F.min(at).alias("first"), F.min("_dt").alias("dt"))
             .select("tran_seq", day(F.col("start"), F.col("first"), F.col("dt")).alias("_day")))
    own = F.when(F.col("tran_seq").isNull(), day(at, at, F.col("_dt"))).otherwise(F.col("_day"))
    return records.join(calls, "tran_seq", "left").select(own.alias("call_day"), "row_key", *STEP_COLUMNS)


def rows_to_cells(rows: DataFrame, ts: int, mapping=CELL_MAPPING) -> DataFrame:
    """Wide records back to long cells, one per non-null mapped field.

    Empty text is a value. Pivoting the output with ``cells_to_rows`` gives
    back the input records (for records with at least one non-null field).
    """
    cols = [c for _, c in mapping]
    names = F.create_map(*[x for name, col in mapping for x in (F.lit(col), F.lit(name))])
    long = rows.unpivot("row_key", cols, "column", "value").where(F.col("value").isNotNull())
    name = names[F.col("column")]
    return long.select(
        "row_key",
        F.substring_index(name, ":", 1).alias("family"),
        F.regexp_extract(name, r"^[^:]*:(.*)$", 1).alias("qualifier"),
        F.lit(int(ts)).cast("bigint").alias("cell_ts"),
        "value",
    )


def scan_day(cells: DataFrame, dt: str) -> DataFrame:
    """Cells of one daily table (text comparison of dt)."""
    return cells.where(F.col("dt") == F.lit(dt))


def scan_time_range(cells: DataFrame, as_of: int, interval_ms: int) -> DataFrame:
    """Cells written in the trailing interval (as_of - interval_ms, as_of]."""
    if interval_ms <= 0:
        raise ValueError("interval_ms must be positive")
    ts = F.col("cell_ts")
    return cells.where((ts > F.lit(int(as_of) - int(interval_ms))) & (ts <= F.lit(int(as_of))))


def cell_versions(cells: DataFrame) -> DataFrame:
    """Coordinates with two or more versions, with the conflicts among them.

    versions = rows, distinct_values = distinct values, newest_ts = greatest
    cell_ts, tied_values = distinct values present at newest_ts. Copies of a
    cell collapse map-side in the first aggregation, so a coordinate written
    a great many times never moves copy by copy into one task.
    """
    by_value = (cells.groupBy(*COORDINATE, "value")
                .agg(F.count(F.lit(1)).alias("n"), F.max("cell_ts").alias("last_ts")))
    by_last = by_value.groupBy(*COORDINATE, "last_ts").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("values"))
    return (by_last.groupBy(*COORDINATE)
            .agg(F.sum("n").cast("bigint").alias("versions"),
                 F.sum("values").cast("bigint").alias("distinct_values"),
                 F.max(F.struct("last_ts", "values")).alias("newest"))
            .where(F.col("versions") >= 2)
            .select(*COORDINATE, "versions", "distinct_values",
                    F.col("newest.last_ts").alias("newest_ts"),
                    F.col("newest.values").cast("bigint").alias("tied_values")))


def unmapped_cells(cells: DataFrame, mapping=CELL_MAPPING) -> DataFrame:
    """Per (dt, family, qualifier) that the step mapping ignores: cells and row keys."""
    pair = F.concat_ws(":", F.col("family"), F.col("qualifier"))
    return (cells.where(~pair.isin(*[n for n, _ in mapping]))
            .groupBy("dt", "family", "qualifier")
            .agg(F.count(F.lit(1)).alias("cells"), F.count_distinct("row_key").alias("row_keys")))


def cell_store_daily_stats(cells: DataFrame) -> DataFrame:
    """Size profile per (dt, family): cells, row keys, value bytes, multi-version coordinates.

    Cells first aggregate per coordinate with map-side combine, so repeated
    copies of a cell reduce before any shuffle; row keys and days follow.
    """
    per_coord = (cells.groupBy("dt", "family", "row_key", "qualifier")
                 .agg(F.count(F.lit(1)).alias("n"),
                      F.sum(utf8_bytes("value")).alias("bytes"),
                      F.max(utf8_bytes("value")).alias("max_bytes")))
    per_key = (per_coord.groupBy("dt", "family", "row_key")
               .agg(F.sum("n").alias("n"), F.sum("bytes").alias("bytes"),
                    F.max("max_bytes").alias("max_bytes"),
                    F.count(F.when(F.col("n") > 1, 1)).alias("multi")))
    return per_key.groupBy("dt", "family").agg(
        F.sum("n").cast("bigint").alias("cells"),
        F.count(F.lit(1)).alias("row_keys"),
        F.sum("bytes").cast("bigint").alias("value_bytes"),
        F.max("max_bytes").cast("bigint").alias("max_value_bytes"),
        F.sum("multi").cast("bigint").alias("versions_over_one"))


def late_written_cells(cells: DataFrame, late_ms: int = 600_000) -> DataFrame:
    """Per dt: exit-time cells written long after the exit time they record."""
    out_ms = epoch_ms("value")
    lagged = (cells.where((F.col("family") == "log") & (F.col("qualifier") == "logTimeOut"))
              .select("dt", out_ms.alias("out_ms"), "cell_ts")
              .where(F.col("out_ms").isNotNull())
              .select("dt", F.try_subtract(F.col("cell_ts"), F.col("out_ms")).alias("lag_ms"),
                      day_key("out_ms").alias("value_day")))
    return lagged.groupBy("dt").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count(F.when(F.col("lag_ms") > late_ms, 1)).alias("late"),
        F.max("lag_ms").alias("max_lag_ms"),
        F.count(F.when(~F.col("value_day").eqNullSafe(F.col("dt")), 1)).alias("other_day"))


def cell_text_lines(cells: DataFrame) -> DataFrame:
    """Newest version of each coordinate as one line of cell text.

    ``row_key<TAB>family:qualifier<TAB>value``; values are written as they are.
    """
    newest = latest_cell(cells)
    line = F.concat(F.col("row_key"), F.lit("\t"), F.col("family"), F.lit(":"),
                    F.col("qualifier"), F.lit("\t"), F.col("value"))
    return newest.select(*COORDINATE, "cell_ts", line.alias("line"))
