"""Usage figures in which every row stands for several callers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# From fine to coarse: the parts of an address that are kept (None: all), and the characters of a time.
ADDRESS_PARTS = (None, 3, 2, 1, 0)
TIME_CHARS = (13, 10, 0)  # hour, day, none


def coarse() -> tuple[Column, Column]:
    """Network and period at the level of detail that a row's ``parts`` and ``chars`` name."""
    network = F.coalesce(F.expr("substring_index(request_ip, '.', parts)"), "request_ip")
    return network.alias("network"), F.expr("substring(call_time, 1, chars)").alias("period")


def least_coarse(usage: DataFrame, k: int, withheld: float) -> DataFrame:
    """The level of detail for ``anonymous_usage`` as one row (parts, chars), or no row if none will do."""
    # Hours, addresses and callers are counted once; only their few combinations are coarsened in all ways.
    counted = usage.groupBy("request_ip", F.substring("call_time", 1, max(TIME_CHARS)).alias("call_time"), "service_caller").agg(F.count("*").alias("rows"))
    levels = [(a, t) for a in ADDRESS_PARTS for t in TIME_CHARS]
    ways = F.array(*(F.struct(F.lit(i).alias("level"), F.lit(a).cast("int").alias("parts"), F.lit(t).alias("chars")) for i, (a, t) in enumerate(levels)))
    group = ["level", "network", "period"]
    groups = (counted.select("*", F.inline(ways)).select("level", *coarse(), "service_caller", "rows")
              .groupBy(*group, "service_caller").agg(F.sum("rows").alias("rows"))
              .groupBy(*group).agg(F.count("service_caller").alias("callers"), F.sum("rows").alias("rows")))
    told = F.col("callers") >= k
    totals = groups.groupBy("level").agg(F.count(F.when(told, 1)).alias("groups"), F.coalesce(F.sum(F.when(~told, F.col("rows"))), F.lit(0)).alias("lost"), F.sum("rows").alias("rows"))
    best = totals.where((F.col("lost") <= withheld * F.col("rows")) & (F.col("groups") > 0)).orderBy(F.desc("groups"), "level").limit(1)
    return best.select(ways[F.col("level")].alias("way")).select("way.parts", "way.chars")


def anonymous_usage(summary: DataFrame, k: int = 5, withheld: float = 0.05) -> DataFrame:
    """Callers and calls by network and time, at least k callers a row.

    Of all levels of detail at which groups of fewer callers hold at most the given share
    of the rows, the one with most groups is taken (ties: the longer address, then the
    finer time), and those small groups are left out. Without such a level there are no rows.
    """
    usage = summary.where("request_ip IS NOT NULL AND call_time IS NOT NULL").select("request_ip", "call_time", "service_caller", "tran_seq")
    # The level is looked up within the same query, so that both uses of the summary share its shuffles.
    placed = usage.crossJoin(F.broadcast(least_coarse(usage, k, withheld)))
    groups = placed.groupBy(*coarse()).agg(F.count_distinct("service_caller").alias("callers"), F.count_distinct("tran_seq").alias("calls"))
    return groups.where(F.col("callers") >= k)
