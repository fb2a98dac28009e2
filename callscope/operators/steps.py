"""Operators over flat step records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.times import epoch_ms, format_call_time
from callscope.schemas import START_STEP, STEP_COLUMNS


def filter_step_prefix(steps: DataFrame) -> DataFrame:
    """Keep records whose step id starts with '0' or '2'.

    Null and empty ids are dropped, and so is ' 21' (no trimming). The test is
    a prefix test, which Parquet can push down as a string filter.
    """
    step = F.col("log_step_id")
    return steps.where(step.startswith("0") | step.startswith("2"))


def kept_steps(steps: DataFrame) -> DataFrame:
    """Steps a summary uses: step id prefix '0' or '2' and a non-null call id."""
    return filter_step_prefix(steps).where(F.col("tran_seq").isNotNull())


def call_latency(steps: DataFrame) -> DataFrame:
    """Per step record, exit minus entry time in ms; negative values kept."""
    return steps.select(
        "tran_seq", "log_step_id",
        F.try_subtract(epoch_ms("log_time_out"), epoch_ms("log_time_in")).alias("duration_ms"))


def format_start_times(steps: DataFrame) -> DataFrame:
    """Start steps with a valid entry time, with that time as whole-second UTC text."""
    tin = epoch_ms("log_time_in")
    return (steps.where((F.col("log_step_id") == START_STEP) & tin.isNotNull())
            .select("tran_seq", "log_time_in", format_call_time(tin).alias("call_time")))


_INT_TEXT = r"\A-?[0-9]+\z"


def quarantine_reason(df: DataFrame) -> DataFrame:
    """Add ``reason``: why a summary cannot use the record, or null if clean.

    The first reason that applies wins: null_call_id, bad_step_id (not two
    ASCII digits), bad_time_in, bad_time_out, null_code.
    """
    tran, step = F.col("tran_seq"), F.col("log_step_id")
    reason = (F.when(tran.isNull() | (tran == ""), "null_call_id")
              .when(step.isNull() | ~step.rlike(r"\A[0-9]{2}\z"), "bad_step_id")
              .when(F.col("log_time_in").isNull() | ~F.col("log_time_in").rlike(_INT_TEXT),
                    "bad_time_in")
              .when(F.col("log_time_out").isNull() | ~F.col("log_time_out").rlike(_INT_TEXT),
                    "bad_time_out")
              .when(F.col("log_msg_code").isNull(), "null_code"))
    return df.select(*STEP_COLUMNS, reason.alias("reason"))


def repeated_step_records(steps: DataFrame) -> DataFrame:
    """Distinct records that occur two or more times, with their copy count."""
    return (steps.groupBy(*STEP_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))
