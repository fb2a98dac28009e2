"""Cell versions, pivot and its inverse, time windows and cell text."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from callscope.operators import cell_text, cells
from callscope.operators.calls import call_summary
from callscope.plans.cells import steps_by_call_day
from callscope.schemas import CELL_LINES, CELL_MAPPING, STEP_COLUMNS
from tests.conftest import rows_of
from tests.helpers import cells as make_cells


def test_latest_cell_ties_to_greatest_value(spark):
    df = make_cells(spark, [("r", "log", "logMsgCode", 5, "stale", "20240101"),
                            ("r", "log", "logMsgCode", 9, "200", "20240101"),
                            ("r", "log", "logMsgCode", 9, "500", "20240102"),
                            ("r", "log", "logMsgCode", 9, "500", "20240101")])
    row = cells.latest_cell(df).first()
    assert (row["cell_ts"], row["value"], row["dt"]) == (9, "500", "20240102")


def test_pivot_ignores_unmapped_and_case(spark):
    df = make_cells(spark, [("r", "request", "tranSeq", 1, "t1", "d"),
                            ("r", "request", "TranSeq", 2, "wrong case", "d"),
                            ("r", "log", "protType", 2, "Rest", "d"),
                            ("u", "log", "userId", 2, "only unmapped", "d")])
    rows = cells.cells_to_rows(df).collect()
    assert [(r["row_key"], r["tran_seq"], r["log_step_id"]) for r in rows] == [("r", "t1", None)]


def test_time_window_edges(spark):
    df = make_cells(spark, [("r", "log", "logStepId", t, "01", "d") for t in (900, 901, 1000, 1001)])
    got = sorted(r["cell_ts"] for r in cells.scan_time_range(df, 1000, 100).collect())
    assert got == [901, 1000]


text = st.one_of(st.none(), st.text(alphabet="ab:\t é0", max_size=5))


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(*[text] * 10), min_size=1, max_size=6))
def test_rows_to_cells_round_trip(spark, records):
    rows = [(f"k{i}", *r) for i, r in enumerate(records)]
    wide = spark.createDataFrame(rows, "row_key string, " + ", ".join(f"{c} string" for c in STEP_COLUMNS))
    back = cells.cells_to_rows(cells.rows_to_cells(wide, 7))
    expected = sorted((r for r in rows if any(v is not None for v in r[1:])), key=str)
    cols = ["row_key"] + [c for _, c in CELL_MAPPING]
    assert sorted(map(tuple, back.select(*cols).collect()), key=str) == expected


LINES = [
    ("r1\tlog:logStepId\t01", ("r1", "log", "logStepId", "01", True)),
    ("r1\tmsg:msgBody\ta\tb", ("r1", "msg", "msgBody", "a", True)),
    ("r1\tlog:a:b\tv", ("r1", "log", "a", "v", True)),
    ('r1\tmsg:msgBody\t"x"', ("r1", "msg", "msgBody", '"x"', True)),
    ("r1\tmsg:msgBody\t", ("r1", "msg", "msgBody", "", True)),
    ("r1\tlog:\tv\r", ("r1", "log", "", "v\r", True)),
    ("r1\tlog\tv", (None, None, None, None, False)),
    ("r1", (None, None, None, None, False)),
    ("", (None, None, None, None, False)),
    ("\tlog:x\tv", (None, None, None, None, False)),
    ("r1\t:x\tv", (None, None, None, None, False)),
]


def test_parse_cell_text_cases(spark):
    df = spark.createDataFrame([("f", i, line) for i, (line, _) in enumerate(LINES)], CELL_LINES)
    got = {r["line_offset"]: (r["row_key"], r["family"], r["qualifier"], r["value"], r["valid"])
           for r in cell_text.parse_cell_text(df).collect()}
    for i, (_, expected) in enumerate(LINES):
        assert got[i] == expected, LINES[i][0]


def test_reject_reasons(spark):
    df = spark.createDataFrame([("f", 0, ""), ("f", 1, "k\tlog:x"), ("f", 2, "\tlog:x\tv"),
                                ("f", 3, "k\tlogx\tv"), ("f", 4, "k\tlog:x\tv")], CELL_LINES)
    got = {r["line_offset"]: r["reason"] for r in cell_text.reject_reason(df).collect()}
    assert got == {0: "empty", 1: "too_few_fields", 2: "empty_key", 3: "bad_name"}


def test_export_then_parse_round_trip(spark, odd_root):
    from callscope.sources.tables import proxy_cells
    store = proxy_cells(spark, odd_root)
    day = store.agg(F.min("dt")).first()[0]
    lines = cells.cell_text_lines(cells.scan_day(store, day))
    parsed = cell_text.parse_cell_text(lines.select(F.lit("f").alias("source_file"),
                                                    F.lit(0).cast("bigint").alias("line_offset"), "line"))
    plain = lines.where(~F.col("line").rlike("[\\n\\r]") &
                        (F.size(F.split("line", "\t", -1)) == 3))
    latest = cells.latest_cell(cells.scan_day(store, day)).where(~F.col("value").rlike("[\\t\\n\\r]"))
    want = sorted(map(tuple, latest.select("row_key", "family", "qualifier", "value").collect()))
    got = sorted(map(tuple, parsed.where("valid").select("row_key", "family", "qualifier", "value").collect()))
    assert set(want) <= set(got)
    assert plain.count() >= len(want)


def test_days_of_refiled_steps_hold_whole_calls(spark, data_root, tmp_path):
    refiled = steps_by_call_day(spark, f"{data_root}/sf0.01", str(tmp_path / "steps"))
    by_day = call_summary(refiled, by=("call_day",)).drop("call_day")
    assert rows_of(by_day) == rows_of(call_summary(refiled)) and by_day.count() > 0
    assert refiled.count() == refiled.select("row_key").distinct().count()
