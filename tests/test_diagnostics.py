"""Diagnostics and activity reports over the step records and summaries, on hand-built rows."""

from __future__ import annotations

import os

from callscope.operators import diagnostics
from callscope.operators.calls import call_summary
from callscope.sources.tables import step_logs
from tests.helpers import T0, steps

UNSET = "0" * 32
DAY = 86_400_000


def test_unset_call_id_daily_counts_and_mixes(spark):
    rows = [
        # day 1: three unset-id rows (one a repeat) over two callers, two services, one null address
        (UNSET, "01", 10, 20, "000", "10.0.0.1", "svc.a.b", None, "c1"),
        (UNSET, "01", 10, 20, "000", "10.0.0.1", "svc.a.b", None, "c1"),
        (UNSET, "21", 30, 40, "200", None, "svc.a.c", None, "c2"),
        ("c", "01", 50, 60, "000", "10.0.0.9", "svc.z.z", "k", "c9"),
        # day 2: no unset-id rows
        ("d", "01", DAY + 5, DAY + 6, "000"),
        # no valid entry time: the null day
        (UNSET, "21", None, 70, "200", "10.0.0.2", None, None, None),
        ("e", "01", None, None, "000"),
    ]
    got = {r["day"]: r.asDict() for r in diagnostics.unset_call_id_daily(steps(spark, rows)).collect()}
    assert set(got) == {"20240101", "20240102", None}
    d1 = got["20240101"]
    assert (d1["rows"], d1["unset_rows"], d1["callers"], d1["services"], d1["addresses"]) == (4, 3, 2, 2, 1)
    assert d1["unset_share"] == 0.75
    d2 = got["20240102"]
    assert (d2["rows"], d2["unset_rows"], d2["callers"], d2["services"], d2["addresses"]) == (1, 0, 0, 0, 0)
    assert d2["unset_share"] == 0.0
    dn = got[None]
    assert (dn["rows"], dn["unset_rows"], dn["callers"], dn["services"], dn["addresses"]) == (2, 1, 0, 0, 1)


def test_unset_call_id_daily_covers_every_record(spark, data_root):
    s = step_logs(spark, os.path.join(data_root, "sf0.01"))
    out = diagnostics.unset_call_id_daily(s)
    assert out.agg({"rows": "sum"}).first()[0] == s.count()
    assert out.agg({"unset_rows": "sum"}).first()[0] == s.where(s.tran_seq == UNSET).count()


def test_reports_of_odd_calls_on_hand_made_rows(spark):
    other = ("10.0.0.9", "svc.a.b", None, "c1")
    rows = steps(spark, [
        ("open", "01", 5, 6, "000"), ("open", "01", 3, None, "000"), ("open", "02", 7, 9, "000"), ("open", "11", 8, 99, "000"),
        ("orphan", "21", 10, 20, "200"), ("orphan", "21", 10, 20, "200"), ("orphan", "23", 10, 30, "500"), ("orphan", "02", 1, 2, "000"),
        ("two", "01", 0, 1, "000"), ("two", "21", 2, 10, "99"), ("two", "22", 2, 15, "500", *other),
        ("one", "01", 0, 1, "000"), ("one", "21", 2, 10, "200"),
        (None, "01", 0, 1, "000"),
    ])
    found = lambda df: sorted(map(tuple, df.collect()))
    summary = call_summary(rows)
    assert found(diagnostics.incomplete_calls(rows)) == [("open", T0 + 3, 3, "02")]
    assert found(diagnostics.orphan_end_calls(rows)) == [("orphan", T0 + 30, 3)]
    assert found(diagnostics.multi_end_calls(rows, summary)) == [("two", 2, 2, 2)]
    assert found(diagnostics.status_order_conflicts(rows, summary)) == [("two", "99", "500")]
