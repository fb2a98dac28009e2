"""Jobs that find trouble: outages, caller keys at new addresses, recurring failures, payload fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callscope.operators import alerts, payloads
from callscope.operators import calls as call_ops
from callscope.plans.calls import CALL_SUMMARY_SQL, sql_epoch_ms
from callscope.sources.tables import datagram_logs, step_logs


def service_outages(spark: SparkSession, root: str) -> DataFrame:
    """Stretches in which a service answered calls only with errors."""
    return alerts.service_outages(call_ops.call_summary(step_logs(spark, root)))


def access_key_new_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Caller keys that turn up at an address they never used before."""
    return alerts.access_key_new_addresses(call_ops.call_summary(step_logs(spark, root)))


def payload_field_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Fields that each service's payloads hold, how often and with which types."""
    return payloads.payload_field_catalog(step_logs(spark, root))


def reason_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Failure reasons that recur with other numbers, and where."""
    return payloads.reason_patterns(datagram_logs(spark, root))


# Reference SQL (DuckDB).

SERVICE_OUTAGES_SQL = f"""
WITH r AS (SELECT service_info, call_time, tran_seq, service_caller, status_code = '200' AS ok FROM ({CALL_SUMMARY_SQL}) x
           WHERE call_time IS NOT NULL AND service_info IS NOT NULL AND (status_code = '200' OR left(status_code, 1) IN ('4', '5'))),
     sec AS (SELECT service_info, call_time, bool_or(ok) AS up FROM r GROUP BY 1, 2),
     d AS (SELECT s.service_info, s.call_time, max(u.call_time) FILTER (WHERE u.call_time < s.call_time) AS last_up,
                  min(u.call_time) FILTER (WHERE u.call_time > s.call_time) AS recovered
           FROM sec s LEFT JOIN sec u ON u.service_info = s.service_info AND u.up WHERE NOT s.up GROUP BY 1, 2)
SELECT service_info, min(call_time) AS first_error, max(call_time) AS last_error, count(DISTINCT tran_seq) AS calls,
       count(DISTINCT service_caller) AS callers, recovered
FROM r JOIN d USING (service_info, call_time) GROUP BY service_info, last_up, recovered
"""

ACCESS_KEY_NEW_ADDRESSES_SQL = f"""
WITH p AS (SELECT access_key, request_ip, min(substr(call_time, 1, 10)) AS first_day, count(DISTINCT tran_seq) AS calls
           FROM ({CALL_SUMMARY_SQL}) x WHERE call_time IS NOT NULL AND access_key IS NOT NULL AND request_ip IS NOT NULL GROUP BY 1, 2)
SELECT access_key, request_ip, first_day,
       (SELECT count(*) FROM p q WHERE q.access_key = p.access_key AND q.first_day < p.first_day) AS known_addresses,
       (SELECT count(*) FROM p q WHERE q.request_ip = p.request_ip AND q.access_key <> p.access_key AND q.first_day <= p.first_day) AS other_keys,
       calls
FROM p WHERE first_day > (SELECT min(first_day) FROM p q WHERE q.access_key = p.access_key)
"""

REASON_PATTERNS_SQL = f"""
SELECT regexp_replace(log_msg_reason, '[0-9]+', '#', 'g') AS pattern, count(*) AS records, count(DISTINCT tran_seq) AS calls,
       count(DISTINCT service_id) AS services, min({sql_epoch_ms('log_time_in')}) AS first_ms, max({sql_epoch_ms('log_time_in')}) AS last_ms
FROM datagram_logs WHERE log_msg_reason <> '' GROUP BY 1
"""
