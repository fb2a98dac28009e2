"""Reports over call summaries and step records.

Most reports group summary rows by the UTC day of their call time (its first
ten characters) and a service, caller or status. Exact and approximate
variants exist where a report needs percentiles or distinct counts over large
groups: the approximate ones use Spark's mergeable sketches (quantile
summaries and HyperLogLog++), which aggregate map-side and never hold a
group's values in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.text import code_points, utf8_bytes
from callscope.functions.times import day_key, epoch_ms
from callscope.schemas import ATTRIBUTES, SUMMARY_COLUMNS


def with_day(summary: DataFrame) -> DataFrame:
    """Summary rows with a known call time, with day = 'yyyy-MM-dd'."""
    return (summary.where(F.col("call_time").isNotNull())
            .withColumn("day", F.substring("call_time", 1, 10)))


def service_daily_calls(summary: DataFrame) -> DataFrame:
    """Calls, rows and status mix per (day, service)."""
    status = F.col("status_code")
    return with_day(summary).groupBy("day", "service_info").agg(
        F.count_distinct("tran_seq").alias("calls"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(status == "200", 1)).alias("ok_rows"),
        F.count(F.when(status.startswith("4") | status.startswith("5"), 1)).alias("error_rows"),
        F.count(F.when(status.isNull(), 1)).alias("null_status"))


def caller_daily_usage(summary: DataFrame) -> DataFrame:
    """Per (day, calling party, key): calls, services used and total latency."""
    return with_day(summary).groupBy("day", "service_caller", "access_key").agg(
        F.count_distinct("tran_seq").alias("calls"),
        F.count_distinct("service_info").alias("services"),
        F.sum("latency_ms").alias("total_latency_ms"))


def status_mix_hourly(summary: DataFrame) -> DataFrame:
    """Summary rows per (hour, service, status)."""
    return (summary.where(F.col("call_time").isNotNull())
            .groupBy(F.substring("call_time", 1, 13).alias("hour"), "service_info", "status_code")
            .agg(F.count(F.lit(1)).alias("rows")))


def latency_stats_by_service(summary: DataFrame) -> DataFrame:
    """Exact n, min, max, mean and sample standard deviation per (day, service)."""
    lat = F.col("latency_ms")
    return (with_day(summary).where(lat.isNotNull()).groupBy("day", "service_info")
            .agg(F.count(F.lit(1)).alias("n"), F.min(lat).alias("min_ms"), F.max(lat).alias("max_ms"),
                 F.avg(lat).alias("mean_ms"), F.stddev_samp(lat).alias("stddev_ms")))


def slowest_calls_top_k(summary: DataFrame, k: int = 100) -> DataFrame:
    """The k slowest rows of each day, ranked 1..k.

    The rank filter lets Spark limit each day's rows within every task
    before the shuffle, so only a few rows per task and day move.
    """
    order = [F.col("latency_ms").desc()] + [F.col(c).asc_nulls_first()
                                            for c in ["tran_seq", *ATTRIBUTES]]
    ranked = (with_day(summary).where(F.col("latency_ms").isNotNull())
              .withColumn("rank", F.row_number().over(Window.partitionBy("day").orderBy(*order))))
    return ranked.where(F.col("rank") <= int(k)).select("day", "rank", *SUMMARY_COLUMNS)


# Upper bounds of the latency buckets, in ms; the last bucket is open.
LATENCY_BUCKETS = [("lt0", 0), ("lt100", 100), ("lt1000", 1000), ("lt10000", 10000),
                   ("lt60000", 60000)]
LAST_BUCKET = "ge60000"


def latency_histogram(summary: DataFrame) -> DataFrame:
    """Summary rows per service in fixed latency buckets."""
    lat = F.col("latency_ms")
    bucket = F.lit(LAST_BUCKET)
    for name, bound in reversed(LATENCY_BUCKETS):
        bucket = F.when(lat < bound, name).otherwise(bucket)
    return (summary.where(lat.isNotNull()).groupBy("service_info", bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("rows")))


def _durations(steps: DataFrame) -> DataFrame:
    tin, tout = epoch_ms("log_time_in"), epoch_ms("log_time_out")
    return steps.select("tran_seq", "service_info", "log_step_id",
                        (tin.isNotNull() & tout.isNotNull()).alias("timed"),
                        F.try_subtract(tout, tin).alias("duration_ms"))


def step_duration_stats(steps: DataFrame) -> DataFrame:
    """Per (service, step id): rows, timed rows and min/max/mean duration."""
    d = F.col("duration_ms")
    return _durations(steps).groupBy("service_info", "log_step_id").agg(
        F.count(F.lit(1)).alias("total"), F.count(F.when(F.col("timed"), 1)).alias("n"),
        F.min(d).alias("min_ms"), F.max(d).alias("max_ms"), F.avg(d).alias("mean_ms"))


def payload_size_by_service(steps: DataFrame) -> DataFrame:
    """Payload characters and UTF-8 bytes per (exit day, service); null payload counts 0."""
    tout = epoch_ms("log_time_out")
    sized = steps.where(tout.isNotNull()).select(
        day_key(tout).alias("day"), "service_info",
        F.coalesce(code_points("msg_body"), F.lit(0)).alias("chars"),
        F.coalesce(utf8_bytes("msg_body"), F.lit(0)).alias("bytes"))
    return sized.groupBy("day", "service_info").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("chars").cast("bigint").alias("chars"),
        F.sum("bytes").cast("bigint").alias("bytes"), F.max("bytes").cast("bigint").alias("max_bytes"))


_ROLLUP_LEVELS = {0: "day_service_caller", 1: "day_service", 3: "day", 7: "all"}


def usage_rollup(summary: DataFrame) -> DataFrame:
    """Calls and rows rolled up over (day, service, caller) with subtotals and a total."""
    gid = F.grouping_id("day", "service_info", "service_caller")
    level = F.lit(None).cast("string")
    for g, name in _ROLLUP_LEVELS.items():
        level = F.when(gid == g, name).otherwise(level)
    return (with_day(summary).rollup("day", "service_info", "service_caller")
            .agg(level.alias("level"), F.count_distinct("tran_seq").alias("calls"),
                 F.count(F.lit(1)).alias("rows"))
            .select("level", "day", "service_info", "service_caller", "calls", "rows"))


# Accuracy of the quantile sketches: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def latency_percentiles_approx(summary: DataFrame) -> DataFrame:
    """Approximate p50, p95 and p99 latency per (day, service), with the exact count."""
    lat = F.col("latency_ms")
    q = F.percentile_approx(lat, [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return (with_day(summary).where(lat.isNotNull()).groupBy("day", "service_info")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("day", "service_info", "n", F.col("q")[0].alias("p50_ms"),
                    F.col("q")[1].alias("p95_ms"), F.col("q")[2].alias("p99_ms")))


# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.02


def distinct_keys_approx(summary: DataFrame) -> DataFrame:
    """Approximate distinct caller keys and addresses per (day, service)."""
    return with_day(summary).groupBy("day", "service_info").agg(
        F.approx_count_distinct("access_key", DISTINCT_RSD).alias("keys"),
        F.approx_count_distinct("request_ip", DISTINCT_RSD).alias("ips"))


def heavy_hitter_services(summary: DataFrame, share: float = 0.01) -> DataFrame:
    """Services carrying more than ``share`` of a day's summary rows.

    Rows are counted per (day, service) with map-side partial aggregation,
    so the counts are exact; a day's service counts are then compared with
    the day's total, over rows already reduced to one per service.
    """
    per = with_day(summary).groupBy("day", "service_info").agg(F.count(F.lit(1)).alias("est_rows"))
    total = F.sum("est_rows").over(Window.partitionBy("day"))
    return (per.withColumn("total", total)
            .where(F.col("service_info").isNotNull() & (F.col("est_rows") > F.col("total") * share))
            .select("day", "service_info", "est_rows"))


def step_duration_percentiles_approx(steps: DataFrame) -> DataFrame:
    """Approximate p50 and p99 duration per (service, step id), exact count."""
    q = F.percentile_approx("duration_ms", [0.5, 0.99], QUANTILE_ACCURACY)
    return (_durations(steps).where("timed").where(F.col("duration_ms").isNotNull())
            .groupBy("service_info", "log_step_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("service_info", "log_step_id", "n", F.col("q")[0].alias("p50_ms"),
                    F.col("q")[1].alias("p99_ms")))


def distinct_calls_daily_approx(steps: DataFrame) -> DataFrame:
    """Approximate distinct call ids and exact rows per exit day."""
    tout = epoch_ms("log_time_out")
    return (steps.where(tout.isNotNull() & F.col("tran_seq").isNotNull())
            .groupBy(day_key(tout).alias("day"))
            .agg(F.approx_count_distinct("tran_seq", 0.01).alias("calls"),
                 F.count(F.lit(1)).alias("rows")))


def sample_calls(steps: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """All records of a seeded random sample of whole calls.

    A call is kept when a 64-bit hash of (seed, call id) falls below the
    fraction, so every record of a call gets the same choice, each call is
    chosen independently, and the sample needs no shuffle.
    """
    h = F.xxhash64(F.lit(int(seed)), F.col("tran_seq"))
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return steps.where(F.col("tran_seq").isNotNull() & (u < F.lit(float(fraction))))


def clock_skew_calls(summary: DataFrame) -> DataFrame:
    """Summary rows with negative latency."""
    return summary.where(F.col("latency_ms") < 0)
