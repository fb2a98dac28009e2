"""Outages, new addresses, payload fields, reasons, surrogates and settlement on hand-made cases."""

from __future__ import annotations

import hashlib
import hmac

import pytest

from callscope.operators import alerts, payloads
from callscope.operators import calls as call_ops
from callscope.operators.pseudonyms import pseudonymise
from callscope.plans import exports, settlement
from callscope.schemas import CALL_SUMMARY, DATAGRAM_COLUMNS, DATAGRAM_LOGS
from callscope.sources.store import VersionedTable
from callscope.sources.tables import step_logs
from tests.conftest import rows_of
from tests.helpers import summary


def row(call, second, status, caller="c1", service="s", key=None, ip=None, day="2024-01-01"):
    return (call, ip, service, key, caller, second and f"{day} 00:00:{second}", 1, status)


def test_outage_spans_idle_time_and_ends_at_the_next_good_second(spark):
    rows = [row("a", "01", "200"), row("b", "02", "500"), row("c", "02", "404", "c2"), row("b", "05", "503", None), row("x", "06", "100"),
            row("d", "09", "500"), row("e", "09", "200"), row("f", "11", "500"), row("g", None, "500"), row("h", "12", None),
            row("i", "03", "500", service="other"), row("j", "04", "200", service=None)]
    out = alerts.service_outages(summary(spark, rows + rows))
    t = "2024-01-01 00:00:"
    assert {tuple(r) for r in out.collect()} == {("s", t + "02", t + "05", 2, 2, t + "09"), ("s", t + "11", t + "11", 1, 1, None),
                                                 ("other", t + "03", t + "03", 1, 1, None)}


def test_new_address_counts_earlier_addresses_and_other_keys(spark):
    use = lambda call, key, ip, day: row(call, "01", "200", key=key, ip=ip, day=f"2024-01-0{day}")
    rows = [use("1", "k", "a", 1), use("2", "k", "b", 1), use("3", "k", "c", 2), use("4", "k", "c", 3), use("5", "k", "d", 2),
            use("6", "m", "c", 2), use("7", "n", "c", 3), use("8", "n", "a", 4), use("9", None, "a", 5), use("0", "n", None, 5)]
    out = alerts.access_key_new_addresses(summary(spark, rows + rows[:3]))
    assert {tuple(r) for r in out.collect()} == {("k", "c", "2024-01-02", 2, 1, 2), ("k", "d", "2024-01-02", 2, 0, 1),
                                                 ("n", "a", "2024-01-04", 1, 1, 1)}


@pytest.mark.parametrize("text", [None, "", "[]", "1", "{'a': 1}", '{"a": NaN}', '{"a": 1} x', '{"a": 1,}', '{"a": 01}', '{"a": "\n"}', "{/**/}", '{"a": -Infinity}'])
def test_only_one_strict_json_object_is_a_payload(text):
    assert payloads.top_fields(text) is None


def test_payload_fields_count_repeated_names_once(spark):
    rows = [("s", '{"a": 1, "a": "x", "\\u0062": {"c": 1}}'), ("s", ' {"a": null} '), ("s", "{}"), ("s", "broken"),
            (None, '{"": [true], "A": false}'), (None, None), ("s", '{"n": %s}' % ("9" * 5000))]
    out = payloads.payload_field_catalog(spark.createDataFrame(rows, "service_info string, msg_body string"))
    assert rows_of(out) == {("s", "a", 4, 2, "null,number,string"): 1, ("s", "b", 4, 1, "object"): 1, ("s", "n", 4, 1, "number"): 1,
                            (None, "", 1, 1, "array"): 1, (None, "A", 1, 1, "boolean"): 1}


def test_reasons_that_differ_in_numbers_share_a_pattern(spark):
    make = lambda **v: tuple(v.get(c) for c in DATAGRAM_COLUMNS)
    rows = [make(log_msg_reason="port 80 of host7", tran_seq="a", service_id="s", log_time_in="5"),
            make(log_msg_reason="port 8080 of host12", tran_seq="a", log_time_in=" 3"), make(log_msg_reason=""), make()]
    assert rows_of(payloads.reason_patterns(spark.createDataFrame(rows, DATAGRAM_LOGS))) == {("port # of host#", 2, 1, 1, 5, 5): 1}


def test_surrogates_are_keyed_digests(spark):
    df = spark.createDataFrame([("1.2.3.4", "x"), ("", "x"), (None, "x"), ("é", "x")], "ip string, other string")
    key = hmac.new(b"secret", b"ip", hashlib.sha256).digest()
    want = {None if v is None else hmac.new(key, v.encode(), hashlib.sha256).hexdigest() for v in ("1.2.3.4", "", None, "é")}
    assert {r["ip"] for r in pseudonymise(df, ["ip"], "secret").collect()} == want


def test_summary_of_export_equals_summary_with_replaced_values(spark, odd_root, tmp_path):
    out = exports.pseudonymised_step_export(spark, odd_root, "s1", str(tmp_path / "export"))
    assert "msg_body" not in out.columns
    want = pseudonymise(call_ops.call_summary(step_logs(spark, odd_root)), exports.PERSONAL, "s1")
    assert rows_of(call_ops.call_summary(out)) == rows_of(want)


def test_settling_gives_the_right_summaries_and_then_changes_nothing(spark, odd_root, tmp_path):
    from callscope.plans.cells import cells_to_rows
    path = str(tmp_path / "target")
    assert not settlement.settle_delivered_summaries(spark, odd_root, path).isEmpty()
    settled = VersionedTable(spark, path, CALL_SUMMARY).read()
    assert rows_of(settled) == rows_of(call_ops.call_summary(cells_to_rows(spark, odd_root)))
    assert settlement.settle_delivered_summaries(spark, odd_root, path).isEmpty()
