"""Call-summary rules on hand-built calls, and the parts composing the summary."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from callscope.operators import calls
from callscope.operators.steps import filter_step_prefix, kept_steps
from tests.helpers import exchanges, steps


def summarise(spark, rows, **kw):
    out = calls.call_summary(steps(spark, rows, **kw)).collect()
    return sorted((r["latency_ms"], r["status_code"], r["call_time"]) for r in out)


# Each case: step tuples (id, in, out, code) for one call "c", expected rows.
CASES = {
    "plain, call time floors": ([("01", 999, 1000, "000"), ("21", 1100, 1249, "200")],
                                [(250, "200", "2024-01-01 00:00:00")]),
    "retried start and end": ([("01", 50, 51, "000"), ("01", 10, 11, "000"),
                               ("21", 60, 80, "200"), ("21", 60, 110, "200")],
                              [(100, "200", "2024-01-01 00:00:00")]),
    "two ends": ([("01", 0, 1, "000"), ("21", 2, 100, "200"), ("23", 2, 300, "500")],
                 [(100, "500", "2024-01-01 00:00:00"), (300, "500", "2024-01-01 00:00:00")]),
    "equal ends collapse": ([("01", 0, 1, "000"), ("21", 2, 100, "200"), ("22", 2, 100, "200")],
                            [(100, "200", "2024-01-01 00:00:00")]),
    "status is text order": ([("01", 0, 1, "99"), ("11", 2, 3, "999"), ("21", 4, 40, "500")],
                             [(40, "99", "2024-01-01 00:00:00")]),
    "side step counts for status": ([("01", 0, 1, "000"), ("21", 2, 20, "200"), ("24", 2, 90, "700")],
                                    [(20, "700", "2024-01-01 00:00:00")]),
    "null start time": ([("01", None, 1, None), ("21", 2, 20, None)], [(None, None, None)]),
    "clock skew kept": ([("01", 100, 101, "000"), ("21", 2, 40, "200")],
                        [(-60, "200", "2024-01-01 00:00:00")]),
    "no start": ([("21", 2, 20, "200")], []),
    "no end": ([("01", 0, 1, "000")], []),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_summary_cases(spark, name):
    recs, expected = CASES[name]
    got = summarise(spark, [("c", *r) for r in recs])
    assert got == sorted(expected, key=str) or got == sorted(expected)


def test_null_call_id_never_summarised(spark):
    assert summarise(spark, [(None, "01", 0, 1, "000"), (None, "21", 2, 20, "200")]) == []


def test_attributes_come_from_terminal_step(spark):
    # Made-up caller attributes for the test: start and end carry different addresses.
    rows = [("c", "01", 0, 1, "000", "10.0.0.1", "svc.a", "k1", "p1"),
            ("c", "21", 2, 30, "200", "10.9.9.9", "svc.a", "k1", "p1")]
    out = calls.call_summary(steps(spark, rows)).collect()
    assert [(r["request_ip"], r["latency_ms"]) for r in out] == [("10.9.9.9", 30)]


def test_only_terminal_records_carry_attributes_through_the_shuffle(spark):
    # Made-up callers that share one call id, as clients that never set an id do.
    rows = [("0", "01", i, i + 1, "000", f"10.0.0.{i}", "svc.a", "k1", f"p{i}") for i in range(60)]
    rows += [("0", "21", 2, 30, "200", None, None, None, None), ("0", "21", 2, 50, "200", "10.0.0.1", "svc.a", "k1", "p1")]
    out = calls.call_summary(steps(spark, rows).coalesce(2))
    assert sorted((r["latency_ms"], r["request_ip"], r["service_caller"]) for r in out.collect()) == [(30, None, None), (50, "10.0.0.1", "p1")]
    assert 3 <= max(exchanges(out)) <= 6  # not a row for each caller


def test_null_attributes_group_and_survive(spark):
    rows = [("c", "01", 0, 1, "000", None, None, None, None),
            ("c", "21", 2, 30, "200", None, None, None, None),
            ("c", "21", 2, 50, "200", None, None, None, None)]
    out = calls.call_summary(steps(spark, rows)).collect()
    assert [(r["request_ip"], r["latency_ms"]) for r in out] == [(None, 50)]


def test_repeated_rows_change_nothing(spark):
    rows = [("c", "01", 0, 1, "000"), ("c", "21", 2, 30, "200")]
    once = summarise(spark, rows)
    assert summarise(spark, rows * 3) == once


def test_step_prefix_filter_exact(spark):
    rows = [("c", s, 0, 1, "000") for s in ["01", "2", " 21", "", None, "9x", "02", "11"]]
    kept = sorted(r["log_step_id"] for r in filter_step_prefix(steps(spark, rows)).collect())
    assert kept == ["01", "02", "2"]


def test_odd_times_read_as_null(spark):
    df = spark.createDataFrame(
        [(v,) for v in ["123", " 5", "-", "1.7745e12", "-12", "99999999999999999999", "", None, "2026-03-01"]],
        "t string")
    from callscope.functions.times import epoch_ms
    got = [r[0] for r in df.select(epoch_ms("t")).collect()]
    assert got == [123, None, None, None, -12, None, None, None, None]


def test_summary_equals_composed_parts(spark, odd_root):
    from callscope.sources.tables import step_logs
    s = step_logs(spark, odd_root)
    summary = calls.call_summary(s)
    status = calls.call_status(s, min_rows=1).drop("n")
    distinct_status = status.distinct()
    a = sorted(map(tuple, summary.collect()), key=str)
    b = sorted(map(tuple, distinct_status.collect()), key=str)
    assert a == b


def test_hot_id_is_one_call(spark, data_root):
    from callscope.sources.tables import step_logs
    s = step_logs(spark, f"{data_root}/sf0.001")
    hot = "0" * 32
    summary = calls.call_summary(s).where(F.col("tran_seq") == hot)
    status = {r["status_code"] for r in summary.collect()}
    assert len(status) <= 1
    kept = kept_steps(s).where(F.col("tran_seq") == hot)
    if summary.count():
        assert status == {kept.agg(F.max("log_msg_code")).first()[0]}
