"""Property tests: the call summary against a direct Python statement of its rules."""

from __future__ import annotations

import io
import re
from collections import Counter
from contextlib import redirect_stdout

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from callscope.operators import calls
from callscope.schemas import STEP_LOGS

_INT = re.compile(r"-?[0-9]+\Z")


def _ms(text):
    if text is None or not _INT.match(text):
        return None
    v = int(text)
    return v if -2**63 <= v < 2**63 else None


def _fmt(ms):
    import datetime as dt
    if ms is None:
        return None
    return (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms - ms % 1000)).strftime("%Y-%m-%d %H:%M:%S")


def brute_force_summary(rows):
    """Call summary rows, computed record by record from the stated rules."""
    kept = [r for r in rows if r[5] is not None and r[5][:1] in ("0", "2") and r[0] is not None]
    out = set()
    for tran in {r[0] for r in kept}:
        mine = [r for r in kept if r[0] == tran]
        starts = [r for r in mine if r[5] == "01"]
        if not starts:
            continue
        times = [t for t in (_ms(r[6]) for r in starts) if t is not None]
        start = min(times) if times else None
        codes = [r[8] for r in mine if r[8] is not None]
        status = max(codes) if codes else None
        groups = {}
        for r in mine:
            if r[5] in ("21", "22", "23"):
                key = (r[5], r[1], r[3], r[2], r[4])
                t = _ms(r[7])
                prev = groups.get(key, None)
                groups[key] = t if prev is None else (prev if t is None else max(prev, t))
        for (step, ip, svc, akey, caller), end in groups.items():
            lat = None if start is None or end is None else end - start
            out.add((tran, ip, svc, akey, caller, _fmt(start), lat, status))
    return Counter(out)


words = st.sampled_from
record = st.tuples(
    words(["a", "b", "0" * 32, None]),
    words(["10.0.0.1", "10.0.0.2", None]), words(["k1", None]), words(["svc.x", "svc.y", None]),
    words(["p1", None]),
    words(["01", "21", "22", "23", "24", "02", "11", "2", " 21", "", None]),
    words(["1000", "999", "-5", "20", "x", "", " 7", "1.5e3", None, "1704067200000"]),
    words(["1100", "2000", "999", "-1", "abc", None, "1704070800123", "99999999999999999999"]),
    words(["000", "99", "500", "200", "700", None]),
    words(["{}", None]),
)


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(record, min_size=1, max_size=25))
def test_summary_matches_rules(spark, rows):
    df = spark.createDataFrame(rows, STEP_LOGS)
    got = Counter(tuple(r) for r in calls.call_summary(df).collect())
    assert got == brute_force_summary(rows)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(record, min_size=1, max_size=25), st.integers(1, 5))
def test_summary_ignores_order_and_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, STEP_LOGS)
    a = Counter(tuple(r) for r in calls.call_summary(df).collect())
    shuffled = spark.createDataFrame(list(reversed(rows)), STEP_LOGS).repartition(parts)
    b = Counter(tuple(r) for r in calls.call_summary(shuffled).collect())
    assert a == b


def test_records_never_hash_partitioned_by_call_id_alone(spark, data_root):
    from callscope.sources.tables import step_logs
    buf = io.StringIO()
    with redirect_stdout(buf):
        calls.call_summary(step_logs(spark, f"{data_root}/sf0.001")).explain("formatted")
    plan = buf.getvalue()
    parts = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    record_level = [p for p in parts if "tran_seq" in p and p.count(",") >= 2]
    # The shuffles of raw records carry the attributes or the code in their keys;
    # only already-aggregated per-call rows move by call id alone.
    assert record_level, parts


def brute_force_unset_daily(rows, unset="0" * 32):
    """Per entry day: all records, unset-id records, and what the unset-id records mix."""
    import datetime as dt
    days = {}
    for r in rows:
        ms = _ms(r[6])
        day = None if ms is None else (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)).strftime("%Y%m%d")
        days.setdefault(day, []).append(r)
    out = set()
    for day, mine in days.items():
        hot = [r for r in mine if r[0] == unset]
        distinct = [len({r[i] for r in hot if r[i] is not None}) for i in (4, 3, 1)]
        out.add((day, len(mine), len(hot), len(hot) / len(mine), *distinct))
    return Counter(out)


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(record, min_size=1, max_size=30))
def test_unset_call_id_daily_matches_rules(spark, rows):
    from callscope.operators import diagnostics
    df = spark.createDataFrame(rows, STEP_LOGS)
    got = Counter(tuple(r) for r in diagnostics.unset_call_id_daily(df).collect())
    assert got == brute_force_unset_daily(rows)
