"""Raw 14-field log records and their typed form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.times import epoch_ms, strict_int
from callscope.schemas import TYPED_RECORD

DEFAULT_PROTOCOL = "Rest"


def quarantine_reason():
    """Why a raw record cannot be typed (null when it can)."""
    tran, step = F.col("tran_seq"), F.col("log_step_id")
    return (F.when(tran.isNull() | (tran == ""), "missing_tran_seq")
            .when(step.isNull() | (step == ""), "missing_log_step_id"))


def typed_columns():
    """Raw text columns cast to the typed record's columns."""
    prot = F.col("prot_type")
    casts = {
        "log_time_in": epoch_ms("log_time_in"),
        "log_time_out": epoch_ms("log_time_out"),
        "log_code": strict_int("log_code"),
        "prot_type": F.when(prot.isNull() | (prot == ""), F.lit(DEFAULT_PROTOCOL)).otherwise(prot),
    }
    return [casts.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in TYPED_RECORD]


def conform_log_records(raw: DataFrame) -> DataFrame:
    """Typed records of every raw record that can be typed (repeats kept)."""
    return raw.where(quarantine_reason().isNull()).select(*typed_columns())


def quarantined_log_records(raw: DataFrame) -> DataFrame:
    """Raw records that cannot be typed, with the reason."""
    return (raw.withColumn("reason", quarantine_reason())
            .where(F.col("reason").isNotNull()))


def typed_as_steps(typed: DataFrame) -> DataFrame:
    """Typed records in the shape of step records (times stay bigint).

    service_id becomes service_info and client_id service_caller; the typed
    record has no caller address or key, so those are null.
    """
    return typed.select(
        "tran_seq", F.lit(None).cast("string").alias("request_ip"),
        F.lit(None).cast("string").alias("access_key"),
        F.col("service_id").alias("service_info"), F.col("client_id").alias("service_caller"),
        "log_step_id", "log_time_in", "log_time_out", "log_msg_code", "msg_body")


def protocol_mix(typed: DataFrame) -> DataFrame:
    """Typed records and distinct calls per (service_id, prot_type, log_code)."""
    return typed.groupBy("service_id", "prot_type", "log_code").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("tran_seq").alias("calls"))


def message_code_summary(raw: DataFrame) -> DataFrame:
    """Records and records with a reason per (step, minor code, message)."""
    reason = F.col("log_msg_reason")
    return raw.groupBy("log_step_id", "log_msg_code", "log_msg_msg").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(reason.isNotNull() & (reason != ""), 1)).alias("with_reason"))
