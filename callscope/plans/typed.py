"""Jobs over the raw 14-field log records (``datagram_logs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callscope.operators import calls as call_ops
from callscope.operators import typed as typed_ops
from callscope.plans.calls import call_summary_sql, sql_epoch_ms
from callscope.schemas import TYPED_RECORD
from callscope.session import new_run_dir
from callscope.sources.tables import datagram_logs


def conform_log_records(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Type the raw records, writing typed and quarantined records; returns the typed table.

    Typed records go to ``<out_path>/typed`` and quarantined ones, with their
    reason, to ``<out_path>/quarantine``.
    """
    raw = datagram_logs(spark, root)
    out = out_path or new_run_dir(spark, "conform")
    typed_ops.quarantined_log_records(raw).write.mode("overwrite").parquet(f"{out}/quarantine")
    typed_ops.conform_log_records(raw).write.mode("overwrite").parquet(f"{out}/typed")
    return spark.read.schema(TYPED_RECORD).parquet(f"{out}/typed")


def call_summary_typed(spark: SparkSession, root: str) -> DataFrame:
    """Call summaries computed from the typed log records."""
    typed = typed_ops.conform_log_records(datagram_logs(spark, root))
    return call_ops.call_summary(typed_ops.typed_as_steps(typed))


def protocol_mix(spark: SparkSession, root: str) -> DataFrame:
    """Typed records per protocol and major status class per service."""
    return typed_ops.protocol_mix(typed_ops.conform_log_records(datagram_logs(spark, root)))


def message_code_summary(spark: SparkSession, root: str) -> DataFrame:
    """Minor status codes and messages per step, from the raw records."""
    return typed_ops.message_code_summary(datagram_logs(spark, root))


# Reference SQL (DuckDB).

_INT32 = ("CASE WHEN regexp_full_match(log_code, '-?[0-9]+') THEN TRY_CAST(log_code AS INTEGER) END")

CONFORM_LOG_RECORDS_SQL = f"""
SELECT tran_seq, log_step_id, log_step_name,
       {sql_epoch_ms('log_time_in')} AS log_time_in, {sql_epoch_ms('log_time_out')} AS log_time_out,
       CASE WHEN prot_type IS NULL OR prot_type = '' THEN 'Rest' ELSE prot_type END AS prot_type,
       service_id, user_id, client_id, {_INT32} AS log_code,
       log_msg_code, log_msg_msg, log_msg_reason, msg_body
FROM datagram_logs
WHERE tran_seq IS NOT NULL AND tran_seq <> '' AND log_step_id IS NOT NULL AND log_step_id <> ''
"""

_TYPED_STEPS_SQL = f"""(SELECT tran_seq, NULL AS request_ip, NULL AS access_key,
       service_id AS service_info, client_id AS service_caller, log_step_id,
       CAST(log_time_in AS VARCHAR) AS log_time_in, CAST(log_time_out AS VARCHAR) AS log_time_out,
       log_msg_code, msg_body FROM ({CONFORM_LOG_RECORDS_SQL}) t)"""

CALL_SUMMARY_TYPED_SQL = call_summary_sql(_TYPED_STEPS_SQL)

PROTOCOL_MIX_SQL = f"""
SELECT service_id, prot_type, log_code, count(*) AS records, count(DISTINCT tran_seq) AS calls
FROM ({CONFORM_LOG_RECORDS_SQL}) t GROUP BY service_id, prot_type, log_code
"""

MESSAGE_CODE_SUMMARY_SQL = """
SELECT log_step_id, log_msg_code, log_msg_msg, count(*) AS records,
       count(*) FILTER (WHERE log_msg_reason IS NOT NULL AND log_msg_reason <> '') AS with_reason
FROM datagram_logs GROUP BY log_step_id, log_msg_code, log_msg_msg
"""
