"""Approximate reports stay within their stated bounds of the exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from callscope.operators import analytics
from callscope.operators import calls as call_ops
from callscope.sources.tables import step_logs


@pytest.fixture(scope="module")
def summary(spark, data_root):
    return call_ops.call_summary(step_logs(spark, f"{data_root}/sf0.01")).cache()


def exact_ranks(values):
    return sorted(values)


def test_latency_percentiles_within_rank_error(spark, summary):
    approx = {(r["day"], r["service_info"]): r for r in analytics.latency_percentiles_approx(summary).collect()}
    groups = (analytics.with_day(summary).where(F.col("latency_ms").isNotNull())
              .groupBy("day", "service_info").agg(F.sort_array(F.collect_list("latency_ms")).alias("v")))
    for g in groups.collect():
        v, row = g["v"], approx[(g["day"], g["service_info"])]
        n = len(v)
        assert row["n"] == n
        for p, col in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            target = math.ceil(p * n)
            got = row[col]
            assert got in v
            lo = v.index(got) + 1
            hi = n - v[::-1].index(got)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_distinct_keys_within_bound(spark, summary):
    exact = (analytics.with_day(summary).groupBy("day", "service_info")
             .agg(F.count_distinct("access_key").alias("k"), F.count_distinct("request_ip").alias("i")))
    got = analytics.distinct_keys_approx(summary)
    for r in exact.join(got, ["day", "service_info"], "inner").collect():
        assert abs(r["keys"] - r["k"]) <= max(0.1 * r["k"], 2)
        assert abs(r["ips"] - r["i"]) <= max(0.1 * r["i"], 2)


def test_heavy_hitters(spark, summary):
    share = 0.01
    rows = analytics.with_day(summary)
    counts = rows.groupBy("day", "service_info").count()
    totals = rows.groupBy("day").agg(F.count(F.lit(1)).alias("N"))
    got = {(r["day"], r["service_info"]): r["est_rows"]
           for r in analytics.heavy_hitter_services(summary, share).collect()}
    for r in counts.join(totals, "day").collect():
        key, c, n = (r["day"], r["service_info"]), r["count"], r["N"]
        if r["service_info"] is not None and c > share * n:
            assert key in got and c <= got[key] <= c + 0.001 * n
        if c < share * n / 2:
            assert key not in got


def test_distinct_calls_daily(spark, data_root):
    s = step_logs(spark, f"{data_root}/sf0.01")
    got = analytics.distinct_calls_daily_approx(s)
    from callscope.functions.times import day_key, epoch_ms
    t = epoch_ms("log_time_out")
    exact = (s.where(t.isNotNull() & F.col("tran_seq").isNotNull()).groupBy(day_key(t).alias("day"))
             .agg(F.count_distinct("tran_seq").alias("c"), F.count(F.lit(1)).alias("n")))
    for r in exact.join(got, "day").collect():
        assert r["rows"] == r["n"]
        assert abs(r["calls"] - r["c"]) <= max(0.05 * r["c"], 2)


def test_sample_whole_calls_and_bounds(spark, data_root):
    s = step_logs(spark, f"{data_root}/sf0.01")
    f = 0.2
    sample = analytics.sample_calls(s, f, seed=3)
    again = analytics.sample_calls(s, f, seed=3)
    assert sorted(map(tuple, sample.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)
    chosen = sample.select("tran_seq").distinct()
    # Whole calls: every record of a chosen call is in the sample.
    assert s.join(chosen, "tran_seq", "left_semi").count() == sample.count()
    calls = s.where(F.col("tran_seq").isNotNull()).groupBy("tran_seq").agg(F.min("service_info").alias("svc"))
    per = (calls.join(chosen.withColumn("c", F.lit(1)), "tran_seq", "left")
           .groupBy("svc").agg(F.count(F.lit(1)).alias("m"), F.count("c").alias("k")))
    for r in per.collect():
        m, k = r["m"], r["k"]
        assert abs(k - m * f) <= 4 * math.sqrt(m * f * (1 - f)) + 1


def test_step_duration_percentiles(spark, data_root):
    s = step_logs(spark, f"{data_root}/sf0.01")
    got = {(r["service_info"], r["log_step_id"]): r for r in analytics.step_duration_percentiles_approx(s).collect()}
    d = analytics._durations(s).where("timed")
    for g in (d.groupBy("service_info", "log_step_id")
              .agg(F.sort_array(F.collect_list("duration_ms")).alias("v")).collect()):
        v, row = g["v"], got[(g["service_info"], g["log_step_id"])]
        n = len(v)
        assert row["n"] == n
        for p, col in ((0.5, "p50_ms"), (0.99, "p99_ms")):
            lo = v.index(row[col]) + 1
            hi = n - v[::-1].index(row[col])
            assert lo - 0.01 * n - 1 <= math.ceil(p * n) <= hi + 0.01 * n + 1
