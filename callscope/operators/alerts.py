"""Reports that someone acts on: outages of services, and caller keys used from new places."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def service_outages(summary: DataFrame) -> DataFrame:
    """Stretches in which a service answered calls only with errors.

    A second is up if any of its calls got status 200, and down if it has errors
    (4xx, 5xx) and none. An outage is a longest series of down seconds without an up
    second between them, however long nothing was called. Calls and callers are those of
    its errors; recovered is the next up second, null if there was none.

    Rows are reduced to seconds before they are put in order, so the greatest window
    holds one row per second of the log, however busy a service is.
    """
    status = F.col("status_code")
    ok = status == "200"
    rows = (summary.where("call_time IS NOT NULL AND service_info IS NOT NULL").where(ok | status.startswith("4") | status.startswith("5"))
            .select("service_info", "call_time", "tran_seq", "service_caller", ok.alias("ok")))
    up = F.when(F.col("up"), F.col("call_time"))
    seconds = Window.partitionBy("service_info")
    down = (rows.groupBy("service_info", "call_time").agg(F.max("ok").alias("up"))
            .select("service_info", "call_time", "up", F.max(up).over(seconds.orderBy("call_time")).alias("last_up"),
                    F.min(up).over(seconds.orderBy(F.desc("call_time"))).alias("recovered"))
            .where(~F.col("up")).drop("up"))
    return (rows.where(~F.col("ok")).join(down, ["service_info", "call_time"])
            .groupBy("service_info", "last_up", "recovered")
            .agg(F.min("call_time").alias("first_error"), F.max("call_time").alias("last_error"),
                 F.count_distinct("tran_seq").alias("calls"), F.count_distinct("service_caller").alias("callers"))
            .select("service_info", "first_error", "last_error", "calls", "callers", "recovered"))


def access_key_new_addresses(summary: DataFrame) -> DataFrame:
    """Addresses that a caller key used for the first time after its own first day.

    known_addresses counts those the key used on earlier days, other_keys the other keys
    seen at the address up to that day, and calls all calls of the key from there.

    Both counts are running sums over days, so no task holds all addresses of a key or
    all keys of an address.
    """
    pairs = (summary.where("call_time IS NOT NULL AND access_key IS NOT NULL AND request_ip IS NOT NULL")
             .groupBy("access_key", "request_ip")
             .agg(F.min(F.substring("call_time", 1, 10)).alias("first_day"), F.count_distinct("tran_seq").alias("calls")))

    def new_until(column: str, last: int) -> DataFrame:
        """Per day, pairs of this column's value that were new up to the day (last 0) or before it (-1)."""
        days = Window.partitionBy(column).orderBy("first_day").rowsBetween(Window.unboundedPreceding, last)
        return (pairs.groupBy(column, "first_day").agg(F.count("*").alias("n"))
                .select(column, "first_day", F.sum("n").over(days).alias(f"{column}_pairs")))

    return (pairs.join(new_until("access_key", -1).where("access_key_pairs IS NOT NULL"), ["access_key", "first_day"])
            .join(new_until("request_ip", 0), ["request_ip", "first_day"])
            .select("access_key", "request_ip", "first_day", F.col("access_key_pairs").alias("known_addresses"),
                    (F.col("request_ip_pairs") - 1).alias("other_keys"), "calls"))
