"""Data-quality reports over step records: calls the summary cannot show,
oversized ids, conflicting attributes or status orders.

Every report aggregates per call id with map-side partial aggregation, so a
hot id (one set by no client, carrying a large share of all records) reduces
inside each task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.times import DAY_MS, day_key, epoch_ms
from callscope.operators.steps import kept_steps
from callscope.schemas import ATTRIBUTES, START_STEP, TERMINAL_STEPS


def incomplete_calls(steps: DataFrame) -> DataFrame:
    """Calls with a kept start step and no terminal step."""
    step = F.col("log_step_id")
    tout = epoch_ms("log_time_out")
    per_call = kept_steps(steps).groupBy("tran_seq").agg(
        F.max((step == START_STEP).cast("int")).alias("started"),
        F.max(step.isin(*TERMINAL_STEPS).cast("int")).alias("ended"),
        F.min(F.when(step == START_STEP, epoch_ms("log_time_in"))).alias("start_ms"),
        F.count(F.lit(1)).alias("steps"),
        F.max(F.when(tout.isNotNull(), F.struct(tout.alias("t"), step.alias("s")))).alias("last"))
    return (per_call.where((F.col("started") == 1) & (F.col("ended") == 0))
            .select("tran_seq", "start_ms", "steps", F.col("last.s").alias("last_step")))


def orphan_end_calls(steps: DataFrame) -> DataFrame:
    """Calls with a terminal step but no start step."""
    step = F.col("log_step_id")
    is_term = step.isin(*TERMINAL_STEPS)
    per_call = kept_steps(steps).groupBy("tran_seq").agg(
        F.max((step == START_STEP).cast("int")).alias("started"),
        F.max(F.when(is_term, epoch_ms("log_time_out"))).alias("end_ms"),
        F.count(F.when(is_term, 1)).alias("ends"))
    return (per_call.where((F.col("started") == 0) & (F.col("ends") > 0))
            .select("tran_seq", "end_ms", "ends"))


def calls_crossing_midnight(steps: DataFrame) -> DataFrame:
    """Calls whose start and greatest terminal end fall on different UTC days."""
    from callscope.operators.activity import call_spans
    both = call_spans(steps).where(F.col("start_ms").isNotNull() & F.col("end_ms").isNotNull())
    return (both.where(F.floor(F.col("start_ms") / DAY_MS) != F.floor(F.col("end_ms") / DAY_MS))
            .select("tran_seq", "start_ms", "end_ms", day_key("start_ms").alias("start_day"),
                    day_key("end_ms").alias("end_day")))


def multi_end_calls(steps: DataFrame, summary: DataFrame) -> DataFrame:
    """Calls with two or more summary rows, with their terminal step ids and attribute sets."""
    rows = summary.groupBy("tran_seq").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") >= 2)
    step = F.col("log_step_id")
    terminal = kept_steps(steps).where(step.isin(*TERMINAL_STEPS))
    sets = terminal.groupBy("tran_seq").agg(
        F.count_distinct(step).alias("end_steps"),
        F.count_distinct(F.struct(*ATTRIBUTES)).alias("attribute_sets"))
    return rows.join(sets, "tran_seq", "inner").select("tran_seq", "rows", "end_steps", "attribute_sets")


def attribute_mismatch_calls(steps: DataFrame) -> DataFrame:
    """Calls with a terminal attribute tuple that none of their start steps has.

    Tuples are first reduced per (call, tuple), which spreads a hot call id
    over its tuples; only then are they counted per call.
    """
    step = F.col("log_step_id")
    tuples = (kept_steps(steps).where((step == START_STEP) | step.isin(*TERMINAL_STEPS))
              .groupBy("tran_seq", *ATTRIBUTES)
              .agg(F.max((step == START_STEP).cast("int")).alias("s"),
                   F.max(step.isin(*TERMINAL_STEPS).cast("int")).alias("e")))
    per_call = tuples.groupBy("tran_seq").agg(
        F.sum("s").cast("bigint").alias("start_sets"), F.sum("e").cast("bigint").alias("end_sets"),
        F.count(F.when((F.col("e") == 1) & (F.col("s") == 0), 1)).alias("unmatched"))
    return per_call.where((F.col("start_sets") > 0) & (F.col("end_sets") > 0) & (F.col("unmatched") > 0))


def status_order_conflicts(steps: DataFrame, summary: DataFrame) -> DataFrame:
    """Calls whose text-greatest status differs from the numerically greatest code.

    Codes of digits only are compared by value without any integer range: by
    length after leading zeros, then by those digits; equal values tie to the
    greatest text.
    """
    code = F.col("log_msg_code")
    digits = F.regexp_replace(code, r"^0+", "")
    numeric = F.when(code.rlike(r"\A[0-9]+\z"),
                     F.struct(F.length(digits).alias("len"), digits.alias("d"), code.alias("c")))
    per_call = kept_steps(steps).groupBy("tran_seq").agg(F.max(numeric)["c"].alias("numeric_status"))
    text = summary.select("tran_seq", F.col("status_code").alias("text_status")).distinct()
    return (text.join(per_call, "tran_seq", "inner")
            .where(F.col("text_status").isNotNull() & F.col("numeric_status").isNotNull()
                   & (F.col("text_status") != F.col("numeric_status"))))


def oversized_calls(steps: DataFrame, threshold: int = 1000) -> DataFrame:
    """Call ids with more than ``threshold`` records, and how mixed they are."""
    return (steps.where(F.col("tran_seq").isNotNull()).groupBy("tran_seq")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("service_info").alias("services"),
                 F.count_distinct("service_caller").alias("callers"),
                 F.min(epoch_ms("log_time_in")).alias("first_ms"),
                 F.max(epoch_ms("log_time_out")).alias("last_ms"))
            .where(F.col("rows") > int(threshold)))


# The call id clients send when they never set one: 32 zeros.
UNSET_CALL_ID = "0" * 32


def unset_call_id_daily(steps: DataFrame, unset_id: str = UNSET_CALL_ID) -> DataFrame:
    """Per entry day, the records carrying the unset call id and what they mix.

    Sizes the skew the call jobs are built for: ``unset_rows`` against all of
    the day's ``rows``, and the distinct callers, services and addresses those
    records mix. Records without a valid entry time fall under a null day.
    Day totals read two columns of every record; the distinct counts read only
    the unset-id rows, so the per-column expansion of the distinct aggregate
    never touches the other records. Both sides are one row per day.
    """
    day = day_key(epoch_ms("log_time_in")).alias("day")
    is_unset = F.col("tran_seq") == F.lit(unset_id)
    totals = (steps.groupBy(day)
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.count(F.when(is_unset, F.lit(1))).alias("unset_rows")))
    mixes = (steps.where(is_unset).groupBy(day)
             .agg(F.count_distinct("service_caller").alias("callers"),
                  F.count_distinct("service_info").alias("services"),
                  F.count_distinct("request_ip").alias("addresses")))
    return (totals.join(mixes, totals["day"].eqNullSafe(mixes["day"]), "left")
            .select(totals["day"], "rows", "unset_rows",
                    (F.col("unset_rows") / F.col("rows")).alias("unset_share"),
                    *[F.coalesce(c, F.lit(0)).alias(c) for c in ("callers", "services", "addresses")]))
