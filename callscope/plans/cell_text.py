"""Cell text jobs: parse, reject, bulk load into the cell store, export."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.operators import cell_text as text_ops
from callscope.operators import cells as cell_ops
from callscope.plans import params
from callscope.schemas import PROXY_CELLS
from callscope.session import new_run_dir
from callscope.sources.store import read_or_empty, replace_partition
from callscope.sources.tables import cell_lines, proxy_cells


class MalformedCellText(ValueError):
    """A bulk load without allow_rejects met a malformed line."""


def parse_cell_text(spark: SparkSession, root: str) -> DataFrame:
    """Every cell text line split into its fields, malformed lines marked."""
    return text_ops.parse_cell_text(cell_lines(spark, root))


def cell_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Malformed cell text lines with the reason, per file and offset."""
    return text_ops.reject_reason(cell_lines(spark, root))


def bulk_load(lines: DataFrame, store_path: str, reject_path: str, load_ms: int, dt: str,
              allow_rejects: bool = False) -> DataFrame:
    """Parse cell text and publish the cells into the dt partition of the cell store.

    Without ``allow_rejects`` a single malformed line fails the load before
    anything is written. With it, malformed lines go to ``reject_path``
    (partitioned by load time) first. The cells are range-partitioned and
    sorted by row key, then written to the load's own partition of
    ``store_path`` (by dt and load time) in one job: they appear all together
    or not at all, and the same load run again replaces them. Returns the
    cells of this load as read back from the store.
    """
    if not allow_rejects:
        if text_ops.reject_reason(lines).limit(1).count() > 0:
            raise MalformedCellText("malformed cell text; nothing was published")
    else:
        replace_partition(text_ops.reject_reason(lines), reject_path, load_ms=int(load_ms))
    cells = text_ops.cells_from_text(lines, load_ms, dt)
    replace_partition(cells.repartitionByRange("row_key").sortWithinPartitions("row_key", "family", "qualifier"),
                      store_path, dt=dt, load_ms=int(load_ms))
    stored = read_or_empty(lines.sparkSession, store_path, PROXY_CELLS).select(*PROXY_CELLS.fieldNames())
    return stored.where((F.col("dt") == dt) & (F.col("cell_ts") == int(load_ms)))


def bulk_load_cell_text(spark: SparkSession, root: str, load_ms: int | None = None,
                        dt: str | None = None, allow_rejects: bool = True,
                        store_path: str | None = None) -> DataFrame:
    """Bulk-load the cell text lines into a cell store stamped with the load time.

    ``load_ms`` defaults to now and ``dt`` to load_ms's UTC day; the store
    defaults to a fresh folder under the session's work folder, with the
    rejects beside it.
    """
    load_ms = int(load_ms if load_ms is not None else time.time() * 1000)
    dt = dt or params.day_of(load_ms)
    base = store_path or new_run_dir(spark, "bulk-load")
    return bulk_load(cell_lines(spark, root), f"{base}/cells", f"{base}/rejects",
                     load_ms, dt, allow_rejects)


def export_cell_text(spark: SparkSession, root: str, dt: str | None = None,
                     out_path: str | None = None) -> DataFrame:
    """Dump one day's newest cells as cell text files under ``<out_path>/<dt>``.

    Returns the exported lines with their coordinates and cell_ts.
    """
    cells = proxy_cells(spark, root)
    day = dt or params.busiest_day(cells)
    lines = cell_ops.cell_text_lines(cell_ops.scan_day(cells, day))
    out = out_path or new_run_dir(spark, "export")
    lines.select("line").write.mode("overwrite").text(f"{out}/{day}")
    return lines


def _split_sql(line: str = "line") -> str:
    return f"string_split({line}, chr(9))"


_VALID_SQL = (f"(len({_split_sql()}) >= 3 AND {_split_sql()}[1] <> '' "
              f"AND strpos({_split_sql()}[2], ':') > 1)")

PARSE_CELL_TEXT_SQL = f"""
SELECT source_file, line_offset,
       CASE WHEN {_VALID_SQL} THEN {_split_sql()}[1] END AS row_key,
       CASE WHEN {_VALID_SQL} THEN string_split({_split_sql()}[2], ':')[1] END AS family,
       CASE WHEN {_VALID_SQL} THEN string_split({_split_sql()}[2], ':')[2] END AS qualifier,
       CASE WHEN {_VALID_SQL} THEN {_split_sql()}[3] END AS value,
       {_VALID_SQL} AS valid
FROM cell_lines
"""

CELL_LINE_REJECTS_SQL = f"""
SELECT source_file, line_offset, line,
       CASE WHEN line = '' THEN 'empty'
            WHEN len({_split_sql()}) < 3 THEN 'too_few_fields'
            WHEN {_split_sql()}[1] = '' THEN 'empty_key'
            ELSE 'bad_name' END AS reason
FROM cell_lines WHERE NOT {_VALID_SQL}
"""


def _export_sql() -> str:
    from callscope.plans.cells import EXPORT_CELL_TEXT_LINES_SQL
    return EXPORT_CELL_TEXT_LINES_SQL


EXPORT_CELL_TEXT_SQL = _export_sql()
