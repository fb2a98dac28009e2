"""Retries, latency shifts, step orders and stored daily results on small made-up inputs."""

from __future__ import annotations

import math
import random
from fractions import Fraction
from itertools import combinations

from pyspark.sql import functions as F

from callscope.operators import anonymity, components, daily, history
from callscope.operators import calls as step_calls
from tests.helpers import T0, steps, summary

HOUR = 3_600_000


def calls(spark, rows):
    """Summary rows with start_ms from (tran_seq, service, caller, start, latency, status)."""
    made = [(t, "10.0.0.1", s, None, c, "", latency, status, start) for t, s, c, start, latency, status in rows]
    return spark.createDataFrame(made, "tran_seq string, request_ip string, service_info string, access_key string, service_caller string, "
                                       "call_time string, latency_ms long, status_code string, start_ms long")


def test_retries_equal_brute_force_over_hours_and_odd_latencies(spark):
    rng = random.Random(2)
    rows = [(f"t{i:03d}", rng.choice("xy"), rng.choice("ab"), rng.choice([rng.randrange(6 * HOUR), rng.randrange(20) * HOUR]),
             rng.choice([0, 5, -3, 40_000, -2 * HOUR, HOUR]), rng.choice(["000", "500", "401", None, "99"])) for i in range(300)]
    rows += [(None, "x", "a", 0, 1, "500"), ("n1", None, "a", 0, 1, "500"), ("n2", "x", None, 0, 1, "500"), ("n3", "x", "a", None, None, "500"), rows[0]]
    whole = {r for r in rows if None not in r[:5]}
    want = []
    for t, s, c, start, latency, status in whole:
        if status and status[0] in "45":
            end = start + latency
            later = min(((o[3], o[0], o[5]) for o in whole if o[1:3] == (s, c) and o[0] != t and o[3] >= end), default=None)
            want.append((t, s, c, status, end, *((later[1], later[2], later[0] - end, later[0] - end <= 60_000) if later else (None, None, None, False))))
    assert sorted(map(tuple, history.retries_after_errors(calls(spark, rows)).collect())) == sorted(want)
    assert history.retries_after_errors(calls(spark, [])).count() == 0


def test_periods_are_the_cheapest_of_all_splits():
    rng = random.Random(8)
    for _ in range(150):
        n = [rng.choice([1, 4, 8, 20]) for _ in range(rng.randint(1, 8))]
        s = [rng.choice([0, k // 2, k]) for k in n]
        splits = [(*cuts, len(n)) for size in range(len(n)) for cuts in combinations(range(1, len(n)), size)]

        def cost(ends):
            parts = [(sum(n[a:b]), sum(s[a:b])) for a, b in zip((0, *ends), ends)]
            return sum(Fraction(k * (m - k), m) + 4 for m, k in parts), len(ends), ends

        assert tuple(history.steady_periods(n, s)) == min(map(cost, splits))[2]


def test_a_planted_latency_shift_is_found_and_steady_services_have_one_period(spark):
    day = lambda d: f"2024-01-{d:02d} 10:00:00"
    rows = [(f"{s}{d}-{i}", "ip", s, None, "c", day(d), (900 if s == "slower" and d > 12 else 100) + 10 * i, "000") for s in ("slower", "steady") for d in range(1, 21) for i in range(10)]
    rows += [("n", "ip", None, None, "c", day(1), 5, "000"), ("m", "ip", "steady", None, "c", None, 5, "000")]
    found = sorted(map(tuple, history.latency_shift_days(summary(spark, rows)).collect()))
    assert [(s, first[-2:], last[-2:], n, median) for s, first, last, n, _, median in found] == [
        ("slower", "01", "12", 120, 140), ("slower", "13", "20", 80, 940), ("steady", "01", "20", 200, 140)]


def test_planted_odd_orders_rank_first(spark):
    rows = [(f"c{i}", step, at, at, "000") for i in range(60) for at, step in enumerate(["01", "02", "11", "21"])]
    rows += [("odd", step, at, at, "000") for at, step in enumerate(["21", "11", "01"])] + [("c1", "01", 0, 0, "000"), (None, "01", 0, 0, "000"), ("e", "", 0, 0, "000")]
    found = history.unusual_step_orders(steps(spark, rows)).orderBy(F.desc("surprise")).collect()
    assert (found[0].tran_seq, found[0].steps, len(found)) == ("odd", 3, 61)
    assert len({r.surprise for r in found[1:]}) == 1 and found[1].steps == 4


def test_stored_latencies_answer_ranges_within_the_rank_error(spark, tmp_path):
    rng = random.Random(1)
    rows = [(f"t{i}", "ip", "s", None, "c", f"2024-01-{rng.randint(1, 9):02d} 00:00:00", int(rng.expovariate(0.001)) - 50, "000") for i in range(20_000)]
    table = summary(spark, rows)
    daily.store_latencies(table.where("call_time < '2024-01-05'"), str(tmp_path))
    daily.store_latencies(table.where("call_time >= '2024-01-05'"), str(tmp_path))  # new days leave the stored ones valid
    ranges = spark.createDataFrame([("2024-01-02", "2024-01-08"), ("2023-12-01", "2024-01-01"), ("2020-01-01", "2020-01-02")], "first_day string, last_day string")
    found = {r.first_day: r for r in daily.latency_quantiles(spark, str(tmp_path), ranges).collect()}
    assert set(found) == {"2024-01-02", "2023-12-01"}
    for first, last in (("2024-01-02", "2024-01-08"), ("2023-12-01", "2024-01-01")):
        values = sorted(r[6] for r in rows if first <= r[5][:10] <= last)
        row = found[first]
        assert row.n == len(values)
        for p, value in ((0.5, row.p50_ms), (0.95, row.p95_ms), (0.99, row.p99_ms)):
            ranks = [i for i, v in enumerate(values, 1) if v == value]
            assert min(abs(r - math.ceil(p * len(values))) for r in ranks) <= max(1, 0.01 * len(values))


def test_stored_callers_count_once_over_days_and_keep_their_numbers(spark, tmp_path):
    row = lambda day, caller, service="s": (f"{day}{caller}", "ip", service, None, caller, f"2024-01-{day:02d} 00:00:00", 1, "000")
    first, second = [row(1, f"c{i}") for i in range(200)] + [row(1, None)], [row(2, f"c{i}") for i in range(150, 260)] + [row(2, "c1", None)]
    for part in (first, second, second):  # storing a day again changes nothing
        daily.store_callers(summary(spark, part), str(tmp_path))
    ranges = spark.createDataFrame([("2024-01-01", "2024-01-02"), ("2024-01-02", "2024-02-01")], "first_day string, last_day string")
    found = {(r.first_day, r.service_info): r.callers for r in daily.distinct_callers(spark, str(tmp_path), ranges).collect()}
    assert found == {("2024-01-01", "s"): 260, ("2024-01-02", "s"): 110, ("2024-01-01", None): 1, ("2024-01-02", None): 1}
    numbers = spark.read.parquet(f"{tmp_path}/numbers")
    assert numbers.count() == numbers.select("number").distinct().count() == 260


def counting_reads(df):
    """df and a counter of how often its rows were computed."""
    read = df.sparkSession.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    return df.sparkSession.createDataFrame(df.rdd.map(counted), df.schema), read


def test_storing_callers_reads_the_summary_once(spark, tmp_path):
    made = [(f"t{i}", "ip", None if i % 9 == 0 else "s", None, None if i % 7 == 0 else f"c{i % 5}", f"2024-01-0{1 + i % 3} 00:00:00", 1, "000") for i in range(90)]
    rows, read = counting_reads(summary(spark, made))
    daily.store_callers(rows, str(tmp_path))
    assert read.value == len(made)
    ranges = spark.createDataFrame([("2024-01-01", "2024-01-03")], "first_day string, last_day string")
    assert {r.service_info: r.callers for r in daily.distinct_callers(spark, str(tmp_path), ranges).collect()} == {"s": 5, None: 5}


def test_no_exported_row_stands_for_fewer_callers(spark):
    rows = [(f"t{i}", f"10.0.{i % 2}.{i}", "s", None, f"c{i % 12}", "2024-01-01 05:00:00", 1, "000") for i in range(48)]
    found = anonymity.anonymous_usage(summary(spark, rows), k=5)
    assert sorted(map(tuple, found.collect())) == [("10.0.0", "2024-01-01 05", 6, 24), ("10.0.1", "2024-01-01 05", 6, 24)]
    assert anonymity.anonymous_usage(summary(spark, rows), k=13).count() == 0
    assert anonymity.anonymous_usage(summary(spark, []), k=5).count() == 0


def test_anonymous_usage_reads_the_steps_once_and_keeps_odd_rows(spark):
    made = [(f"t{i % 40}", step, i, i + 5, "200", ("10.0.0.1", "", "10.0", "::1")[i % 4], "s", None, None if i % 6 == 0 else f"c{i % 40}")
            for i in range(80) for step in ("01", "21")]
    rows, read = counting_reads(steps(spark, made + [("no address", s, 1, 2, "200", None, "s", None, "c") for s in ("01", "21")]))
    found = anonymity.anonymous_usage(step_calls.call_summary(rows), k=5).collect()
    callers = {ip: {r[8] for r in made if r[5] == ip and r[8]} for ip in {r[5] for r in made}}
    calls_of = {ip: {r[0] for r in made if r[5] == ip} for ip in callers}
    assert sorted(map(tuple, found)) == sorted((ip, "2024-01-01 00", len(callers[ip]), len(calls_of[ip])) for ip in callers)
    assert read.value == len(made) + 2


def test_callers_are_one_party_over_any_number_of_links(spark):
    uses = [("b", "k1", "1"), ("a", "k1", None), ("c", "k2", "1"), ("d", "k2", "2"), ("D", None, "3"), ("e", "", "4"), ("f", "", "5"), ("g", None, "k1"), (None, "k1", "3"), ("", "k9", "3")]
    uses += [(f"x{i:02d}", f"chain{i}", f"link{(i + 1) // 2}") for i in range(20)] + [(f"x{i:02d}", f"chain{i - 1}", None) for i in range(1, 20, 2)]
    rows = [(f"t{i}", ip, "s", key, caller, None, None, None) for i, (caller, key, ip) in enumerate(uses * 2)]
    found = {r.service_caller: (r.party, r.party_callers) for r in components.linked_callers(summary(spark, rows)).collect()}
    want = {c: ("a", 4) for c in "abcd"} | {"D": ("", 2), "": ("", 2), "e": ("e", 1), "f": ("f", 1), "g": ("g", 1)}
    assert found == want | {f"x{i:02d}": ("x00", 20) for i in range(20)}
    assert components.linked_callers(summary(spark, [])).count() == 0


def test_recovered_calls_equal_a_walk_over_each_clients_records(spark):
    rng = random.Random(5)
    rows = [(rng.choice([None, "", "00", "0" * 32, "07"]), rng.choice(["01", "01", "02", "11", "21", "23", "24"]), rng.choice([None, rng.randrange(150) * HOUR // 15]),
             rng.choice([None, rng.randrange(10 * HOUR)]), rng.choice([None, "99", "500", "000"]), rng.choice([None, "ip"]), "s", None, "c") for _ in range(900)]
    groups = {}
    for tran, step, tin, tout, code, *attributes in rows:
        if tran != "07" and step[0] in "02" and tin is not None:
            groups.setdefault((tran, *attributes), []).append((tin, step, tout, code))
    want = set()
    for group, records in groups.items():
        starts = sorted({r[0] for r in records if r[1] == "01"})
        for start, stop in zip(starts, [*starts[1:], math.inf]):
            ends = [r[0] for r in records if r[1] in ("21", "22", "23") and start <= r[0] < stop]
            if ends:
                call = [r for r in records if start <= r[0] <= min(ends)]
                out = max((r[2] for r in call if r[1] in ("21", "22", "23") and r[2] is not None), default=None)
                want.add((*group, start + T0, None if out is None else out - start, max((r[3] for r in call if r[3]), default=None)))
    found = history.recover_unset_id_calls(steps(spark, rows + rows[:50])).drop("call_time").collect()
    assert len(found) == len(want) > 50 and set(map(tuple, found)) == want
