"""Call-summary jobs over the flat step records.

Each function reads ``step_logs`` under ``root`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callscope.operators import calls, steps
from callscope.sources.tables import step_logs


def call_summary(spark: SparkSession, root: str) -> DataFrame:
    """Call summaries: start time, latency, caller attributes and status per terminal group."""
    return calls.call_summary(step_logs(spark, root))


def call_start(spark: SparkSession, root: str) -> DataFrame:
    """Earliest entry time of each call's start steps."""
    return calls.call_start(step_logs(spark, root))


def call_end(spark: SparkSession, root: str) -> DataFrame:
    """Latest exit time per call and terminal group, with the group's attributes."""
    return calls.call_end(step_logs(spark, root))


def pair_start_end(spark: SparkSession, root: str) -> DataFrame:
    """Each call's start paired with each terminal group: call time and latency."""
    return calls.pair_start_end(step_logs(spark, root))


def attach_steps(spark: SparkSession, root: str) -> DataFrame:
    """Every kept step of a call attached to each of its start-end pairs."""
    return calls.attach_steps(step_logs(spark, root))


def call_status(spark: SparkSession, root: str, min_rows: int = 2) -> DataFrame:
    """Greatest status per pair over the attached steps, for groups of min_rows or more."""
    return calls.call_status(step_logs(spark, root), min_rows)


def format_call_time(spark: SparkSession, root: str) -> DataFrame:
    """Start-step entry times formatted as whole-second UTC text."""
    return steps.format_start_times(step_logs(spark, root))


def call_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per step record, exit minus entry time in ms."""
    return steps.call_latency(step_logs(spark, root))


def filter_step_prefix(spark: SparkSession, root: str) -> DataFrame:
    """Step records whose step id starts with '0' or '2'."""
    return steps.filter_step_prefix(step_logs(spark, root))


# Reference SQL (DuckDB dialect) stating what each job returns, used by the
# tests as an independent check. Views carry the table names.

def sql_epoch_ms(col: str) -> str:
    """DuckDB text -> bigint for an optional '-' and digits, else NULL."""
    return f"CASE WHEN regexp_full_match({col}, '-?[0-9]+') THEN TRY_CAST({col} AS BIGINT) END"


def sql_call_time(ms: str) -> str:
    """DuckDB epoch ms -> 'yyyy-MM-dd HH:mm:ss' UTC, floored to seconds."""
    return (f"CASE WHEN {ms} BETWEEN -62135596800000 AND 253402300799999 THEN "
            f"strftime(make_timestamp({ms} * 1000), '%Y-%m-%d %H:%M:%S') END")


def kept_steps_sql(source: str = "step_logs", by: str = "") -> str:
    """Kept steps with parsed times, from a table or a parenthesised subquery."""
    lead = f"{by}, " if by else ""
    return f"""
SELECT {lead}tran_seq, request_ip, service_info, access_key, service_caller, log_step_id,
       log_msg_code, {sql_epoch_ms('log_time_in')} AS tin, {sql_epoch_ms('log_time_out')} AS tout
FROM {source} AS src
WHERE (starts_with(log_step_id, '0') OR starts_with(log_step_id, '2')) AND tran_seq IS NOT NULL
"""


KEPT_STEPS_SQL = kept_steps_sql()

CALL_START_SQL = f"""
WITH k AS ({KEPT_STEPS_SQL})
SELECT tran_seq, min(tin) AS start_ms FROM k WHERE log_step_id = '01' GROUP BY tran_seq
"""

CALL_END_SQL = f"""
WITH k AS ({KEPT_STEPS_SQL})
SELECT tran_seq, request_ip, service_info, access_key, service_caller, max(tout) AS end_ms
FROM k WHERE log_step_id IN ('21', '22', '23')
GROUP BY tran_seq, log_step_id, request_ip, service_info, access_key, service_caller
"""

PAIR_START_END_SQL = f"""
WITH s AS ({CALL_START_SQL}), e AS ({CALL_END_SQL})
SELECT e.tran_seq, e.request_ip, e.service_info, e.access_key, e.service_caller,
       {sql_call_time('s.start_ms')} AS call_time, e.end_ms - s.start_ms AS latency_ms
FROM s JOIN e ON s.tran_seq = e.tran_seq
"""

ATTACH_STEPS_SQL = f"""
WITH k AS ({KEPT_STEPS_SQL}), p AS ({PAIR_START_END_SQL})
SELECT p.*, k.log_msg_code FROM k JOIN p ON k.tran_seq = p.tran_seq
"""

CALL_STATUS_SQL = f"""
WITH a AS ({ATTACH_STEPS_SQL})
SELECT tran_seq, request_ip, service_info, access_key, service_caller, call_time, latency_ms,
       max(log_msg_code) AS status_code, count(*) AS n
FROM a
GROUP BY tran_seq, request_ip, service_info, access_key, service_caller, call_time, latency_ms
HAVING count(*) >= 2
"""

def call_summary_sql(source: str = "step_logs", by: str = "") -> str:
    """Call summaries of step records from a table or a parenthesised subquery.

    ``by`` is an optional extra key column that splits the input into batches.
    """
    lead = f"{by}, " if by else ""
    s_by = f"s.{by}, " if by else ""
    on_by = f" AND s.{by} = e.{by}" if by else ""
    st_by = f" AND st.{by} = s.{by}" if by else ""
    return f"""
WITH k AS ({kept_steps_sql(source, by)}),
     s AS (SELECT {lead}tran_seq, min(tin) AS start_ms FROM k WHERE log_step_id = '01'
           GROUP BY {lead}tran_seq),
     e AS (SELECT {lead}tran_seq, log_step_id, request_ip, service_info, access_key, service_caller,
                  max(tout) AS end_ms
           FROM k WHERE log_step_id IN ('21', '22', '23')
           GROUP BY {lead}tran_seq, log_step_id, request_ip, service_info, access_key, service_caller),
     st AS (SELECT {lead}tran_seq, max(log_msg_code) AS status_code FROM k GROUP BY {lead}tran_seq)
SELECT DISTINCT {s_by}e.tran_seq, e.request_ip, e.service_info, e.access_key, e.service_caller,
       {sql_call_time('s.start_ms')} AS call_time, e.end_ms - s.start_ms AS latency_ms,
       st.status_code
FROM s JOIN e ON s.tran_seq = e.tran_seq{on_by} JOIN st ON st.tran_seq = s.tran_seq{st_by}
"""


CALL_SUMMARY_SQL = call_summary_sql()

FORMAT_CALL_TIME_SQL = f"""
SELECT tran_seq, log_time_in, {sql_call_time(sql_epoch_ms('log_time_in'))} AS call_time
FROM step_logs
WHERE log_step_id = '01' AND {sql_epoch_ms('log_time_in')} IS NOT NULL
"""

CALL_LATENCY_SQL = f"""
SELECT tran_seq, log_step_id, {sql_epoch_ms('log_time_out')} - {sql_epoch_ms('log_time_in')} AS duration_ms
FROM step_logs
"""

FILTER_STEP_PREFIX_SQL = """
SELECT * FROM step_logs WHERE starts_with(log_step_id, '0') OR starts_with(log_step_id, '2')
"""


def shift_times(spark: SparkSession, root: str, unit: str = "month", n: int = 1,
                zone: str = "UTC") -> DataFrame:
    """Start-step entry times shifted by n calendar units in a time zone."""
    from pyspark.sql import functions as F
    from callscope.functions.times import epoch_ms, shift_ms
    tin = epoch_ms("log_time_in")
    s = step_logs(spark, root)
    return (s.where((F.col("log_step_id") == "01") & tin.isNotNull())
            .select("tran_seq", "log_time_in", shift_ms(tin, unit, n, zone).alias("shifted_ms")))


SHIFT_TIMES_SQL = f"""
SELECT tran_seq, log_time_in,
       epoch_ms(make_timestamp({sql_epoch_ms('log_time_in')} * 1000) + INTERVAL 1 MONTH) AS shifted_ms
FROM step_logs WHERE log_step_id = '01' AND {sql_epoch_ms('log_time_in')} IS NOT NULL
"""
