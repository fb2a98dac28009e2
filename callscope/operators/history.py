"""What follows what: retries after errors, the order of steps, and lasting shifts of latency."""

from __future__ import annotations

from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.times import epoch_ms, format_call_time
from callscope.operators.analytics import with_day
from callscope.operators.steps import filter_step_prefix
from callscope.schemas import ATTRIBUTES, START_STEP, STEP_COLUMNS, TERMINAL_STEPS

CHUNK_MS = 3_600_000


def following(rows: DataFrame, keys: list[str], at: str, order: list[str], value: str) -> DataFrame:
    """rows with ``next``, the nearest non-null ``value`` behind each row of the same keys.

    Rows are sorted by ``at`` (epoch ms) and ``order``, within each hour only, so keys with very
    many rows are spread over tasks; a row without a successor in its hour takes the
    least value of the next hour that has one. Keys must not be null.
    """
    rows = rows.withColumn("_hour", F.floor(F.col(at) / CHUNK_MS))
    behind = lambda *columns: [F.desc(c) for c in columns]
    within = Window.partitionBy(*keys, "_hour").orderBy(*behind(at, *order)).rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(*keys).orderBy(F.desc("_hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy(*keys, "_hour").agg(F.min(value).alias("_least"))
    hours = hours.select(*keys, "_hour", F.last("_least", ignorenulls=True).over(later).alias("_later"))
    return (rows.withColumn("_near", F.last(value, ignorenulls=True).over(within)).join(hours, [*keys, "_hour"])
            .withColumn("next", F.coalesce("_near", "_later")).drop("_hour", "_near", "_later"))


def retries_after_errors(summary: DataFrame, within_ms: int = 60_000) -> DataFrame:
    """Each failed call with the same caller's next call of that service.

    ``summary`` holds summary rows with start_ms. The rows of one call, service and caller
    are one attempt; it failed if its status begins with 4 or 5. The next attempt is another
    call that starts when the failed one has ended or later. ``retried``: within_ms at most lie between.
    """
    keys = ["service_info", "service_caller"]
    attempts = (summary.dropna(subset=["tran_seq", "start_ms", "latency_ms", *keys]).groupBy("tran_seq", *keys, "start_ms", "status_code")
                .agg(F.max("latency_ms").alias("latency_ms")).withColumn("end_ms", F.col("start_ms") + F.col("latency_ms")))
    failed = F.coalesce(F.substring("status_code", 1, 1).isin("4", "5"), F.lit(False))
    call = F.struct("start_ms", "tran_seq", "status_code")
    # Every attempt stands at its start, and a failed one also asks at its end, before the starts of that time.
    seat = F.struct(F.col("start_ms").alias("at"), F.lit(1).alias("kind"), call.alias("call"))
    question = F.when(failed, F.struct(F.col("end_ms").alias("at"), F.lit(0).alias("kind"), F.lit(None).alias("call")))
    rows = attempts.withColumn("failed", failed).select("*", F.explode(F.array_compact(F.array(seat, question))).alias("e")).select(
        "tran_seq", *keys, "status_code", "end_ms", "failed", "e.*")
    rows = following(rows, keys, "at", ["kind", "tran_seq"], "call").where("failed")
    # With no or negative latency an attempt may find itself; then what follows it is next.
    found = rows.groupBy("tran_seq", *keys, "status_code", "end_ms").agg(
        F.max(F.when(F.col("kind") == 0, F.col("next"))).alias("first"), F.max(F.when(F.col("kind") == 1, F.col("next"))).alias("second"))
    found = found.withColumn("next", F.when(F.col("first.tran_seq") == F.col("tran_seq"), F.col("second")).otherwise(F.col("first")))
    wait = F.col("next.start_ms") - F.col("end_ms")
    return found.select("tran_seq", *keys, "status_code", "end_ms", F.col("next.tran_seq").alias("next_tran_seq"), F.col("next.status_code").alias("next_status"),
                        wait.alias("wait_ms"), F.coalesce(wait <= within_ms, F.lit(False)).alias("retried"))


def unusual_step_orders(steps: DataFrame) -> DataFrame:
    """How unusual the order of each call's steps is, by a Markov model of what step follows which.

    p(a, b) is the share of calls in which b follows a among all that follows a, where calls
    begin and end with an empty step. ``surprise`` is the mean of -log2 p over a call's
    pairs and ``rarest`` its pair of least p. Equal records count once.
    """
    t = epoch_ms("log_time_in")
    digest = F.sha2(F.to_json(F.struct(*STEP_COLUMNS)), 256)
    rows = (steps.where(F.col("tran_seq").isNotNull() & (F.col("log_step_id") != "") & t.isNotNull())
            .select("tran_seq", t.alias("at"), F.col("log_step_id").alias("step"), digest.alias("digest")).distinct()
            .withColumn("place", F.struct("at", "step")))
    linked = following(rows, ["tran_seq"], "at", ["step", "digest"], "place")
    first = rows.groupBy("tran_seq").agg(F.min("place").alias("first")).select("tran_seq", F.lit("").alias("a"), F.col("first.step").alias("b"))
    pairs = linked.select("tran_seq", F.col("step").alias("a"), F.coalesce("next.step", F.lit("")).alias("b")).union(first)
    pairs = pairs.groupBy("tran_seq", "a", "b").agg(F.count("*").alias("times"))
    known = pairs.groupBy("a", "b").agg(F.count("*").alias("calls"))
    known = known.select("a", "b", (F.col("calls") / F.sum("calls").over(Window.partitionBy("a"))).alias("p"))
    text = F.concat("a", F.lit(">"), "b")
    return pairs.join(known, ["a", "b"]).groupBy("tran_seq").agg(
        (F.sum("times") - 1).alias("steps"), (F.sum(-F.log2("p") * F.col("times")) / F.sum("times")).alias("surprise"),
        F.min(F.struct("p", text.alias("pair")))["pair"].alias("rarest"))


def recover_unset_id_calls(steps: DataFrame) -> DataFrame:
    """The separate calls among records whose id is null, empty or all zeros.

    Records of equal id and attributes are taken in order of their entry time. Each '01' step opens
    a call, which the first end step before the next start closes; a start without one gives no row.
    Like ``following``, this sorts within hours only and hands each hour what the ones before it knew.
    """
    at, ends = epoch_ms("log_time_in"), F.col("log_step_id").isin(*TERMINAL_STEPS)
    unset = F.col("tran_seq").isNull() | F.col("tran_seq").rlike(r"\A0*\z")
    times = (filter_step_prefix(steps).where(unset & at.isNotNull())
             .select(F.struct("tran_seq", *ATTRIBUTES).alias("group"), at.alias("at"), F.when(F.col("log_step_id") == START_STEP, at).alias("start"),
                     F.when(ends, at).alias("end"), F.when(ends, epoch_ms("log_time_out")).alias("out"), F.col("log_msg_code").alias("code"))
             .groupBy("group", "at").agg(*[F.max(c).alias(c) for c in ("start", "end", "out", "code")])
             .withColumn("hour", F.floor(F.col("at") / CHUNK_MS)))
    past = lambda window, last: window.rowsBetween(Window.unboundedPreceding, last)
    within, before = Window.partitionBy("group", "hour").orderBy("at"), past(Window.partitionBy("group").orderBy("hour"), -1)
    hours = times.groupBy("group", "hour").agg(F.max("start").alias("start"), F.max("end").alias("end"))
    hours = hours.select("group", "hour", F.max("start").over(before).alias("old_start"), F.max("end").over(before).alias("old_end"))
    placed = (times.withColumn("opened", F.max("start").over(past(within, 0))).withColumn("closed", F.max("end").over(past(within, -1)))
              .join(hours, ["group", "hour"])
              .withColumn("opened", F.coalesce("opened", "old_start")).withColumn("closed", F.coalesce("closed", "old_end")))
    calls = (placed.where("opened IS NOT NULL AND (closed IS NULL OR closed < opened)").groupBy("group", F.col("opened").alias("start_ms"))
             .agg(F.max("end").alias("end"), F.max("out").alias("out"), F.max("code").alias("status_code")).where("end IS NOT NULL"))
    return calls.select("group.*", "start_ms", format_call_time("start_ms").alias("call_time"),
                        F.try_subtract("out", "start_ms").alias("latency_ms"), "status_code")


def medians(counts: DataFrame, keys: list[str]) -> DataFrame:
    """The value at rank ceil(n/2) per keys, from counts(..., latency_ms, rows) of each latency."""
    by_value = counts.groupBy(*keys, "latency_ms").agg(F.sum("rows").alias("rows"))
    group = Window.partitionBy(*keys)
    ranked = by_value.select(*keys, "latency_ms", F.sum("rows").over(group.orderBy("latency_ms")).alias("reached"), F.sum("rows").over(group).alias("n"))
    return ranked.where(2 * F.col("reached") >= F.col("n")).groupBy(*keys).agg(F.min("latency_ms").alias("median_ms"))


def steady_periods(rows: list[int], slow: list[int], cost: int = 4) -> list[int]:
    """The number of periods' last days, counted from 1, that split successive days at the least cost.

    A period of n rows, s of them slow, costs s (n - s) / n + cost. Ties go to fewer
    periods, then to the split whose first different period ends earlier.
    """
    n, s = [0], [0]
    for a, b in zip(rows, slow):
        n.append(n[-1] + a)
        s.append(s[-1] + b)
    days = len(rows)
    # From the last day back, so that of equal splits the one that ends its first period earlier is seen first.
    best: list[tuple[Fraction, int, int]] = [(Fraction(0), 0, 0)] * (days + 1)
    for start in range(days - 1, -1, -1):
        options = []
        for end in range(start + 1, days + 1):
            total, late = n[end] - n[start], s[end] - s[start]
            options.append((Fraction(late * (total - late), total) + cost + best[end][0], best[end][1] + 1, end))
        best[start] = min(options)
    ends, at = [], 0
    while at < days:
        at = best[at][2]
        ends.append(at)
    return ends


def latency_shift_days(summary: DataFrame) -> DataFrame:
    """Each service's history in periods of steady latency, so each later period begins with a shift.

    A row is slow if it exceeds its service's median over all days. Only a service's daily
    counts, one row a day, are searched in one task.
    """
    rows = with_day(summary).where("service_info IS NOT NULL AND latency_ms IS NOT NULL")
    counts = rows.groupBy("service_info", "day", "latency_ms").agg(F.count("*").alias("rows"))
    usual = medians(counts, ["service_info"])
    slow = F.when(F.col("latency_ms") > F.col("median_ms"), F.col("rows")).otherwise(0)
    daily = counts.join(usual, "service_info").groupBy("service_info", "day").agg(F.sum("rows").alias("rows"), F.sum(slow).alias("slow"))

    def split(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day")
        ends = steady_periods(days["rows"].tolist(), days["slow"].tolist())
        starts = [0, *ends[:-1]]
        first = [days["day"].iloc[a] for a, b in zip(starts, ends) for _ in range(a, b)]
        return days.assign(first_day=first)[["service_info", "first_day", "day", "rows", "slow"]]

    placed = daily.groupBy("service_info").applyInPandas(split, "service_info string, first_day string, day string, rows long, slow long")
    periods = placed.groupBy("service_info", "first_day").agg(F.max("day").alias("last_day"), F.sum("rows").alias("rows"), F.sum("slow").alias("slow"))
    typical = medians(counts.join(placed.select("service_info", "day", "first_day"), ["service_info", "day"]), ["service_info", "first_day"])
    return periods.join(typical, ["service_info", "first_day"]).select("service_info", "first_day", "last_day", "rows", "slow", "median_ms")


def caller_retention_by_week(summary: DataFrame, log_size: int = 14) -> DataFrame:
    """Callers each service kept, won and lost against the week before, from one sketch per service and week.

    Counts are exact up to 2 ** log_size callers a week, and about 1 % off beyond. A week without
    calls has a row if the week before had some, up to the latest week of all.
    """
    rows = with_day(summary).where("service_caller IS NOT NULL").select("service_info", "service_caller", F.date_trunc("week", F.to_date("day")).cast("date").alias("week"))
    weekly = rows.groupBy("service_info", "week").agg(F.theta_sketch_agg("service_caller", log_size).alias("now"))
    # Each sketch also stands as that of the week before in the following week.
    both = weekly.select("service_info", F.explode(F.array(
        F.struct("week", F.col("now"), F.lit(None).cast("binary").alias("before")),
        F.struct(F.date_add("week", 7).alias("week"), F.lit(None).cast("binary").alias("now"), F.col("now").alias("before")))).alias("w"))
    both = both.select("service_info", "w.*").groupBy("week", "service_info").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    size = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint")
    last = rows.agg(F.max("week").alias("last"))
    return both.join(last, F.col("week") <= F.col("last"), "left_semi").select(
        F.date_format("week", "yyyy-MM-dd").alias("week"), "service_info", size(F.col("now")).alias("callers"), size(F.theta_intersection("now", "before")).alias("kept"),
        size(F.coalesce(F.theta_difference("now", "before"), "now")).alias("won"), size(F.coalesce(F.theta_difference("before", "now"), "before")).alias("lost"))
