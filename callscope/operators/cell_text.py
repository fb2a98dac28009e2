"""Cell text: one cell per line, ``row_key<TAB>family:qualifier<TAB>value``.

Lines have no header and no quoting. A line is split on every tab, keeping
empty fields, and fields after the third are ignored. It is valid when it has
at least three fields, a non-empty first field, and a second field holding
':' with non-empty text before it. The family is the text before the first
':'; the qualifier the text after it up to the next ':' or the end (it may be
empty); the value is the third field exactly as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COORDINATE = ["row_key", "family", "qualifier"]


def _fields(line):
    return F.split(line, "\t", -1)


def cell_fields(lines: DataFrame) -> DataFrame:
    """Every line with row_key, family, qualifier, value (null when invalid) and valid."""
    f = _fields(F.col("line"))
    name = F.get(f, 1)
    valid = ((F.size(f) >= 3) & (F.get(f, 0) != "") & (F.instr(name, ":") > 1))
    return lines.select(
        "source_file", "line_offset", "line",
        F.when(valid, F.get(f, 0)).alias("row_key"),
        F.when(valid, F.substring_index(name, ":", 1)).alias("family"),
        F.when(valid, F.get(F.split(name, ":", -1), 1)).alias("qualifier"),
        F.when(valid, F.get(f, 2)).alias("value"),
        valid.alias("valid"))


def parse_cell_text(lines: DataFrame) -> DataFrame:
    """Split cell text lines, marking malformed ones (their fields are null)."""
    return cell_fields(lines).select("source_file", "line_offset", *COORDINATE, "value", "valid")


def reject_reason_column(line):
    """Why a line is malformed, or null when it is valid.

    The first that applies: empty (empty line), too_few_fields (fewer than
    three fields), empty_key (first field empty), bad_name (second field
    lacks ':' or has nothing before it).
    """
    f = _fields(line)
    return (F.when(line == "", "empty")
            .when(F.size(f) < 3, "too_few_fields")
            .when(F.get(f, 0) == "", "empty_key")
            .when(F.instr(F.get(f, 1), ":") <= 1, "bad_name"))


def reject_reason(lines: DataFrame) -> DataFrame:
    """Malformed lines with the first reason that applies (see ``reject_reason_column``)."""
    reason = reject_reason_column(F.col("line"))
    return (lines.select("source_file", "line_offset", "line", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def cells_from_text(lines: DataFrame, load_ms: int, dt: str) -> DataFrame:
    """Valid lines as cells: one per coordinate, greatest value, stamped with the load."""
    valid = cell_fields(lines).where("valid")
    return (valid.groupBy(*COORDINATE).agg(F.max("value").alias("value"))
            .select(*COORDINATE, F.lit(int(load_ms)).cast("bigint").alias("cell_ts"),
                    "value", F.lit(dt).alias("dt")))
