"""Reports over calls, cells and the loader's logs, on hand-made rows and against brute force."""

from __future__ import annotations

import datetime
import random
from collections import Counter

from callscope.operators import analytics, cells as cell_ops, diagnostics, ledger
from callscope.schemas import STEP_LOGS
from tests.helpers import T0, cells, steps, summary

MINUTE = 60_000
DAY = 86_400_000
OTHER = ("10.0.0.9", "svc.z", None, "c2")


def found(df):
    return Counter(map(tuple, df.collect()))


def test_attribute_mismatch_needs_a_start_and_an_end_that_differ(spark):
    rows = steps(spark, [
        ("same", "01", 0, 1, "000"), ("same", "21", 1, 2, "200"),
        ("moved", "01", 0, 1, "000"), ("moved", "21", 1, 2, "200", *OTHER), ("moved", "21", 1, 2, "200", *OTHER),
        ("half", "01", 0, 1, "000"), ("half", "21", 1, 2, "200"), ("half", "22", 1, 2, "200", *OTHER),
        ("open", "01", 0, 1, "000"), ("open", "02", 0, 1, "000", *OTHER), ("orphan", "21", 1, 2, "200", *OTHER),
    ])
    assert found(diagnostics.attribute_mismatch_calls(rows)) == Counter([("moved", 1, 1, 1), ("half", 1, 2, 1)])


def test_usage_rollup_tells_subtotals_from_unknown_callers(spark):
    row = lambda call, caller, when: (call, "ip", "a", None, caller, when, 5, "200")
    one, two = "2024-01-01", "2024-01-02"
    rows = [row("1", "c", f"{one} 10:00:00"), row("1", "c", f"{one} 10:00:01"), row("2", None, f"{one} 11:00:00"), row("3", "c", f"{two} 10:00:00"), row("4", "c", None)]
    assert found(analytics.usage_rollup(summary(spark, rows))) == Counter([
        ("day_service_caller", one, "a", "c", 1, 2), ("day_service_caller", one, "a", None, 1, 1), ("day_service_caller", two, "a", "c", 1, 1),
        ("day_service", one, "a", None, 2, 3), ("day_service", two, "a", None, 1, 1),
        ("day", one, None, None, 2, 3), ("day", two, None, None, 1, 1), ("all", None, None, None, 3, 4)])


def test_payload_sizes_count_characters_and_bytes(spark):
    row = lambda out, body: ("t", "ip", None, "a", "c", "01", "1", out, "000", body)
    rows = [row(str(T0), "é🙂"), row(str(T0 + 1), None), row(str(T0 + DAY), "abc"), row("no time", "abcdef"), row(None, "x")]
    assert found(analytics.payload_size_by_service(spark.createDataFrame(rows, STEP_LOGS))) == Counter([("20240101", "a", 2, 2, 6, 6), ("20240102", "a", 1, 3, 3, 3)])


def test_cell_versions_and_their_conflicts(spark):
    cell = lambda key, ts, value: (key, "log", "x", ts, value, "20240101")
    rows = [cell("tied", 1, "a"), cell("tied", 2, "b"), cell("tied", 2, "c"), cell("once", 1, "a"), cell("copy", 5, "a"), cell("copy", 5, "a"),
            cell("back", 1, "a"), cell("back", 2, "b"), cell("back", 3, "a")]
    name = ("log", "x")
    assert found(cell_ops.cell_versions(cells(spark, rows))) == Counter([("tied", *name, 3, 3, 2, 2), ("copy", *name, 2, 1, 5, 1), ("back", *name, 3, 2, 3, 1)])


def test_late_written_cells_by_day(spark):
    cell = lambda lag, value, dt="20240101", qualifier="logTimeOut": ("k", "log", qualifier, T0 + lag, value, dt)
    rows = [cell(1000, str(T0)), cell(600_000, str(T0)), cell(600_001, str(T0)), cell(-5, str(T0 - 1)), cell(9, "soon"), cell(DAY, str(T0), qualifier="logTimeIn"),
            cell(DAY, str(T0), "20240102")]
    assert found(cell_ops.late_written_cells(cells(spark, rows))) == Counter([("20240101", 4, 1, 600_001, 1), ("20240102", 1, 1, DAY, 1)])


def test_run_log_gaps_within_and_across_days(spark):
    at = lambda minutes, committed=True: (str(minutes), T0 + minutes * MINUTE, committed)
    runs = [at(0), at(10), at(20, False), at(40), at(40), at(1410), at(1450), at(1460), at(1471)]
    gap = lambda a, b, missed: (T0 + a * MINUTE, T0 + b * MINUTE, missed)
    assert found(ledger.run_log_gaps(spark.createDataFrame(runs, "run_id string, as_of_ms long, committed boolean"))) == Counter(
        [gap(10, 40, 2), gap(40, 1410, 136), gap(1410, 1450, 3), gap(1460, 1471, 0)])


def test_ledger_orphans_and_repeats(spark):
    entries = [("a", "20240101", "r1"), ("a", "20240101", "r2"), ("a", "20240102", "r3"), ("b", "20240101", "r1"), ("b", "20240101", "r1"), ("c", "20240101", "r1")]
    delivered = spark.createDataFrame(entries, "tran_seq string, load_day string, run_id string")
    store = cells(spark, [("k", "request", "tranSeq", 1, "a", "20231231"), ("k", "request", "tranSeq", 2, "c", "20240101"), ("k", "log", "tranSeq", 2, "b", "20240101")])
    assert found(ledger.ledger_orphans(delivered, store)) == Counter([("b", "20240101")])
    assert found(ledger.ledger_repeats(delivered)) == Counter([("a", "20240101", 2, 2, "r1", "r2"), ("b", "20240101", 2, 1, "r1", "r1")])
