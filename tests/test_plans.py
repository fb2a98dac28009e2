"""Physical plans: pushdown, pruning, no Python in the hot path, no shuffle where none is needed."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from callscope.operators import analytics, calls, cells
from callscope.plans import cells as cell_plans
from callscope.sources.tables import proxy_cells, step_logs


def plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_summary_pushes_step_filter_and_prunes_payload(spark, data_root):
    p = plan(calls.call_summary(step_logs(spark, f"{data_root}/sf0.001")))
    assert "StringStartsWith(log_step_id,0)" in p
    assert "msg_body" not in p.split("ReadSchema")[1].split("\n")[0]
    assert "PythonUDF" not in p and "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_summary_terminal_branch_uses_hash_aggregation(spark, data_root):
    p = plan(calls.call_summary(step_logs(spark, f"{data_root}/sf0.001")))
    assert p.count("HashAggregate") >= 4


def test_day_scan_filters_at_the_source(spark, data_root):
    p = plan(cells.scan_day(proxy_cells(spark, f"{data_root}/sf0.001"), "20260315"))
    assert "EqualTo(dt,20260315)" in p


def test_pivot_reads_only_mapped_names(spark, data_root):
    p = plan(cells.cells_to_rows(proxy_cells(spark, f"{data_root}/sf0.001")))
    assert "In(family" in p and "In(qualifier" in p


def test_sample_needs_no_shuffle(spark, data_root):
    p = plan(analytics.sample_calls(step_logs(spark, f"{data_root}/sf0.001"), 0.1, 1))
    assert "Exchange" not in p


def test_top_k_limits_before_the_shuffle(spark, data_root):
    s = calls.call_summary(step_logs(spark, f"{data_root}/sf0.001"))
    p = plan(analytics.slowest_calls_top_k(s, 5))
    assert "WindowGroupLimit" in p


def test_summary_from_cells_scans_once_without_payload(spark, data_root):
    p = plan(cell_plans.call_summary_from_cells(spark, f"{data_root}/sf0.001"))
    assert p.count("Location: ") == 1 and "msgBody" not in p
