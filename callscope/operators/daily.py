"""Daily results that answer any range of days without the records.

Latencies are kept as quantile sketches and callers as bitmaps over a dictionary of all
callers seen. Both merge, so a range is the union of its days, however long it is, and a
new day leaves the stored ones as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callscope.operators.analytics import with_day
from callscope.session import durable
from callscope.sources.store import overwrite_partitions, read_or_empty

S, L, I, B = T.StringType(), T.LongType(), T.IntegerType(), T.BinaryType()
SKETCH_SIZE = 1000  # a rank error of about 0.3 %
LATENCIES = T.StructType([T.StructField("service_info", S), T.StructField("sketch", B), T.StructField("day", S)])
CALLERS = T.StructType([T.StructField("service_info", S), T.StructField("block", L), T.StructField("bits", B), T.StructField("day", S)])
NUMBERS = T.StructType([T.StructField("service_caller", S), T.StructField("number", L), T.StructField("share", I)])
SHARES = 64  # callers are numbered in as many parts side by side, whose numbers alternate
BLOCK_BITS = 15  # bits of one bitmap, as a power of two


def store_latencies(summary: DataFrame, path: str) -> None:
    """Store a sketch of latencies for each day and service in ``summary``, in place of those days' earlier ones."""
    rows = with_day(summary).where("latency_ms IS NOT NULL")
    overwrite_partitions(rows.groupBy("day", "service_info").agg(F.kll_sketch_agg_bigint("latency_ms", F.lit(SKETCH_SIZE)).alias("sketch")), path, "day")


def trailing_ranges(days: DataFrame, lengths: tuple[int, ...] = (7, 30)) -> DataFrame:
    """(first_day, last_day) of the ranges of these lengths that end on each day."""
    return days.select("day").distinct().select(F.explode(F.array(*(F.lit(n) for n in lengths))).alias("n"), "day").select(
        F.date_format(F.date_sub(F.to_date("day"), F.col("n") - 1), "yyyy-MM-dd").alias("first_day"), F.col("day").alias("last_day"))


def days_of(ranges: DataFrame) -> DataFrame:
    """Each range with every day in it."""
    days = F.sequence(F.to_date("first_day"), F.to_date("last_day"))
    return ranges.distinct().select("first_day", "last_day", F.explode(days).alias("day")).withColumn("day", F.date_format("day", "yyyy-MM-dd"))


def latency_quantiles(spark: SparkSession, path: str, ranges: DataFrame | None = None) -> DataFrame:
    """Rows and the median, 95th and 99th percentile latency of each service over ranges(first_day, last_day)."""
    stored = read_or_empty(spark, path, LATENCIES)
    ranges = trailing_ranges(stored) if ranges is None else ranges
    merged = stored.join(days_of(ranges), "day").groupBy("first_day", "last_day", "service_info").agg(F.kll_merge_agg_bigint("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    at = lambda p: F.kll_sketch_get_quantile_bigint("sketch", F.lit(p))
    return merged.select("first_day", "last_day", "service_info", F.kll_sketch_get_n_bigint("sketch").alias("n"),
                         at(0.5).alias("p50_ms"), at(0.95).alias("p95_ms"), at(0.99).alias("p99_ms"))


def store_callers(summary: DataFrame, path: str) -> None:
    """Store who called each service on each day in ``summary``, in place of those days' earlier results.

    New callers get numbers first, which stay theirs. If storing breaks off between the
    two writes, the next run finds them numbered already.
    """
    # Both writes need who called; kept in between, this is a row per caller, service and day, however many calls there were.
    rows = durable(with_day(summary).where("service_caller IS NOT NULL").select("day", "service_info", "service_caller").distinct())
    spark = summary.sparkSession
    known = read_or_empty(spark, f"{path}/numbers", NUMBERS)
    share = F.pmod(F.xxhash64("service_caller"), F.lit(SHARES)).cast("int")
    new = rows.select("service_caller").distinct().join(known, "service_caller", "left_anti").withColumn("share", share)
    used = known.groupBy("share").agg(F.max(F.expr(f"number div {SHARES}")).alias("used"))
    new = new.withColumn("rank", F.row_number().over(Window.partitionBy("share").orderBy("service_caller"))).join(used, "share", "left")
    new.select("service_caller", ((F.coalesce("used", F.lit(-1)) + F.col("rank")) * SHARES + F.col("share")).cast("long").alias("number"), "share").write.mode("append").parquet(f"{path}/numbers")
    numbered = rows.join(spark.read.schema(NUMBERS).parquet(f"{path}/numbers"), "service_caller")
    bits = F.bitmap_construct_agg(F.col("number").bitwiseAND((1 << BLOCK_BITS) - 1))
    days = numbered.groupBy("day", "service_info", F.shiftright("number", BLOCK_BITS).alias("block")).agg(bits.alias("bits"))
    overwrite_partitions(days, f"{path}/days", "day")


def distinct_callers(spark: SparkSession, path: str, ranges: DataFrame | None = None) -> DataFrame:
    """The exact number of distinct callers of each service over ranges(first_day, last_day)."""
    stored = read_or_empty(spark, f"{path}/days", CALLERS)
    ranges = trailing_ranges(stored) if ranges is None else ranges
    merged = stored.join(days_of(ranges), "day").groupBy("first_day", "last_day", "service_info", "block").agg(F.bitmap_count(F.bitmap_or_agg("bits")).alias("callers"))
    return merged.groupBy("first_day", "last_day", "service_info").agg(F.sum("callers").alias("callers"))
