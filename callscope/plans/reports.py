"""Report jobs over the step records and their call summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callscope.operators import activity, analytics, diagnostics
from callscope.operators import calls as call_ops
from callscope.operators import steps as step_ops
from callscope.plans.calls import CALL_SUMMARY_SQL, KEPT_STEPS_SQL, sql_epoch_ms
from callscope.schemas import STEP_COLUMNS, SUMMARY_COLUMNS
from callscope.session import new_run_dir
from callscope.sources.tables import step_logs


def _summary(spark: SparkSession, root: str) -> DataFrame:
    return call_ops.call_summary(step_logs(spark, root))


def service_daily_calls(spark: SparkSession, root: str) -> DataFrame:
    """Calls, summary rows and status mix per service per day."""
    return analytics.service_daily_calls(_summary(spark, root))


def caller_daily_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per calling party and key: daily calls, services used, total latency."""
    return analytics.caller_daily_usage(_summary(spark, root))


def status_mix_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Summary rows per hour, service and status code."""
    return analytics.status_mix_hourly(_summary(spark, root))


def latency_stats_by_service(spark: SparkSession, root: str) -> DataFrame:
    """Exact latency statistics per service and day."""
    return analytics.latency_stats_by_service(_summary(spark, root))


def slowest_calls_top_k(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k slowest summary rows of each day."""
    return analytics.slowest_calls_top_k(_summary(spark, root), k)


def latency_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Summary rows per service in fixed latency buckets."""
    return analytics.latency_histogram(_summary(spark, root))


def step_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    """Duration statistics per service and step id over all step records."""
    return analytics.step_duration_stats(step_logs(spark, root))


def payload_size_by_service(spark: SparkSession, root: str) -> DataFrame:
    """Payload characters and UTF-8 bytes per service and exit day."""
    return analytics.payload_size_by_service(step_logs(spark, root))


def usage_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Calls and rows rolled up over day, service and caller."""
    return analytics.usage_rollup(_summary(spark, root))


def latency_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50/p95/p99 latency per service and day."""
    return analytics.latency_percentiles_approx(_summary(spark, root))


def distinct_keys_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct caller keys and addresses per service and day."""
    return analytics.distinct_keys_approx(_summary(spark, root))


def heavy_hitter_services_approx(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Services carrying more than a share of each day's summary rows."""
    return analytics.heavy_hitter_services(_summary(spark, root), share)


def step_duration_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50/p99 step duration per service and step id."""
    return analytics.step_duration_percentiles_approx(step_logs(spark, root))


def distinct_calls_daily_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct call ids per day of the raw step records."""
    return analytics.distinct_calls_daily_approx(step_logs(spark, root))


def sample_calls_by_service(spark: SparkSession, root: str, fraction: float = 0.01,
                            seed: int = 42) -> DataFrame:
    """All step records of a seeded sample of whole calls."""
    return analytics.sample_calls(step_logs(spark, root), fraction, seed)


def clock_skew_calls(spark: SparkSession, root: str) -> DataFrame:
    """Summary rows with negative latency."""
    return analytics.clock_skew_calls(_summary(spark, root))


def incomplete_calls(spark: SparkSession, root: str) -> DataFrame:
    """Calls that started but have no terminal step."""
    return diagnostics.incomplete_calls(step_logs(spark, root))


def orphan_end_calls(spark: SparkSession, root: str) -> DataFrame:
    """Calls with a terminal step but no start step."""
    return diagnostics.orphan_end_calls(step_logs(spark, root))


def repeated_step_records(spark: SparkSession, root: str) -> DataFrame:
    """Step records that arrived more than once."""
    return step_ops.repeated_step_records(step_logs(spark, root))


def quarantine_bad_steps(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Every step record with the reason a summary cannot use it (null when clean).

    Clean records are written to ``<out_path>/clean`` and the others, with
    their reason, to ``<out_path>/quarantine``.
    """
    marked = step_ops.quarantine_reason(step_logs(spark, root))
    out = out_path or new_run_dir(spark, "quarantine")
    marked.where("reason IS NULL").select(*STEP_COLUMNS).write.mode("overwrite").parquet(f"{out}/clean")
    marked.where("reason IS NOT NULL").write.mode("overwrite").parquet(f"{out}/quarantine")
    return marked


def calls_crossing_midnight(spark: SparkSession, root: str) -> DataFrame:
    """Calls whose start and end fall on different UTC days."""
    return diagnostics.calls_crossing_midnight(step_logs(spark, root))


def multi_end_calls(spark: SparkSession, root: str) -> DataFrame:
    """Calls yielding more than one summary row."""
    s = step_logs(spark, root)
    return diagnostics.multi_end_calls(s, call_ops.call_summary(s))


def attribute_mismatch_calls(spark: SparkSession, root: str) -> DataFrame:
    """Calls whose terminal attributes differ from every start step's."""
    return diagnostics.attribute_mismatch_calls(step_logs(spark, root))


def status_order_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Calls whose text-ordered status differs from the numerically greatest code."""
    s = step_logs(spark, root)
    return diagnostics.status_order_conflicts(s, call_ops.call_summary(s))


def oversized_calls(spark: SparkSession, root: str, threshold: int = 1000) -> DataFrame:
    """Call ids carrying far more step records than one call can."""
    return diagnostics.oversized_calls(step_logs(spark, root), threshold)


def unset_call_id_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day, records carrying the call id clients never set, and what they mix."""
    return diagnostics.unset_call_id_daily(step_logs(spark, root))


def caller_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Calling parties' calls grouped into sessions separated by 30 idle minutes."""
    return activity.caller_sessions(step_logs(spark, root))


def calls_in_flight_by_minute(spark: SparkSession, root: str) -> DataFrame:
    """Calls in progress per service and minute."""
    return activity.calls_in_flight_by_minute(step_logs(spark, root))


def call_step_paths(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of step paths per service."""
    return activity.call_step_paths(step_logs(spark, root))


def service_co_usage(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of services the same caller key uses on the same day."""
    return activity.service_co_usage(_summary(spark, root))


def latency_outliers_vs_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Calls far slower than their service's typical latency over the previous week."""
    return activity.latency_outliers_vs_baseline(_summary(spark, root))


# Reference SQL (DuckDB).

_S = f"(SELECT * FROM ({CALL_SUMMARY_SQL}) x WHERE call_time IS NOT NULL)"
_COLS = ", ".join(SUMMARY_COLUMNS)
_TIN, _TOUT = sql_epoch_ms("log_time_in"), sql_epoch_ms("log_time_out")

SERVICE_DAILY_CALLS_SQL = f"""
SELECT substr(call_time, 1, 10) AS day, service_info, count(DISTINCT tran_seq) AS calls, count(*) AS rows,
       count(*) FILTER (WHERE status_code = '200') AS ok_rows,
       count(*) FILTER (WHERE starts_with(status_code, '4') OR starts_with(status_code, '5')) AS error_rows,
       count(*) FILTER (WHERE status_code IS NULL) AS null_status
FROM {_S} s GROUP BY 1, 2
"""

CALLER_DAILY_USAGE_SQL = f"""
SELECT substr(call_time, 1, 10) AS day, service_caller, access_key, count(DISTINCT tran_seq) AS calls,
       count(DISTINCT service_info) AS services, sum(latency_ms) AS total_latency_ms
FROM {_S} s GROUP BY 1, 2, 3
"""

STATUS_MIX_HOURLY_SQL = f"""
SELECT substr(call_time, 1, 13) AS hour, service_info, status_code, count(*) AS rows FROM {_S} s GROUP BY 1, 2, 3
"""

LATENCY_STATS_BY_SERVICE_SQL = f"""
SELECT substr(call_time, 1, 10) AS day, service_info, count(*) AS n, min(latency_ms) AS min_ms,
       max(latency_ms) AS max_ms, avg(latency_ms) AS mean_ms, stddev_samp(latency_ms) AS stddev_ms
FROM {_S} s WHERE latency_ms IS NOT NULL GROUP BY 1, 2
"""

SLOWEST_CALLS_TOP_K_SQL = f"""
SELECT * FROM (
  SELECT substr(call_time, 1, 10) AS day,
         CAST(row_number() OVER (PARTITION BY substr(call_time, 1, 10)
              ORDER BY latency_ms DESC, tran_seq ASC NULLS FIRST, request_ip ASC NULLS FIRST,
                       service_info ASC NULLS FIRST, access_key ASC NULLS FIRST,
                       service_caller ASC NULLS FIRST) AS INTEGER) AS rank, {_COLS}
  FROM {_S} s WHERE latency_ms IS NOT NULL) WHERE rank <= 100
"""

LATENCY_HISTOGRAM_SQL = f"""
SELECT service_info,
       CASE WHEN latency_ms < 0 THEN 'lt0' WHEN latency_ms < 100 THEN 'lt100'
            WHEN latency_ms < 1000 THEN 'lt1000' WHEN latency_ms < 10000 THEN 'lt10000'
            WHEN latency_ms < 60000 THEN 'lt60000' ELSE 'ge60000' END AS bucket, count(*) AS rows
FROM ({CALL_SUMMARY_SQL}) s WHERE latency_ms IS NOT NULL GROUP BY 1, 2
"""

STEP_DURATION_STATS_SQL = f"""
SELECT service_info, log_step_id, count(*) AS total,
       count(*) FILTER (WHERE {_TIN} IS NOT NULL AND {_TOUT} IS NOT NULL) AS n,
       min({_TOUT} - {_TIN}) AS min_ms, max({_TOUT} - {_TIN}) AS max_ms, avg({_TOUT} - {_TIN}) AS mean_ms
FROM step_logs GROUP BY 1, 2
"""

PAYLOAD_SIZE_BY_SERVICE_SQL = f"""
SELECT strftime(make_timestamp({_TOUT} * 1000), '%Y%m%d') AS day, service_info, count(*) AS rows,
       sum(coalesce(length(msg_body), 0)) AS chars, sum(coalesce(strlen(msg_body), 0)) AS bytes,
       max(coalesce(strlen(msg_body), 0)) AS max_bytes
FROM step_logs WHERE {_TOUT} IS NOT NULL GROUP BY 1, 2
"""

USAGE_ROLLUP_SQL = f"""
SELECT CASE grouping(day, service_info, service_caller) WHEN 0 THEN 'day_service_caller'
            WHEN 1 THEN 'day_service' WHEN 3 THEN 'day' ELSE 'all' END AS level,
       day, service_info, service_caller, count(DISTINCT tran_seq) AS calls, count(*) AS rows
FROM (SELECT substr(call_time, 1, 10) AS day, * FROM {_S} s0) s
GROUP BY ROLLUP (day, service_info, service_caller)
"""

CLOCK_SKEW_CALLS_SQL = f"SELECT * FROM ({CALL_SUMMARY_SQL}) s WHERE latency_ms < 0"

INCOMPLETE_CALLS_SQL = f"""
WITH k AS ({KEPT_STEPS_SQL})
SELECT tran_seq, min(tin) FILTER (WHERE log_step_id = '01') AS start_ms, count(*) AS steps,
       arg_max(log_step_id, (tout, log_step_id)) FILTER (WHERE tout IS NOT NULL) AS last_step
FROM k GROUP BY tran_seq
HAVING count(*) FILTER (WHERE log_step_id = '01') > 0
   AND count(*) FILTER (WHERE log_step_id IN ('21', '22', '23')) = 0
"""

ORPHAN_END_CALLS_SQL = f"""
WITH k AS ({KEPT_STEPS_SQL})
SELECT tran_seq, max(tout) FILTER (WHERE log_step_id IN ('21', '22', '23')) AS end_ms,
       count(*) FILTER (WHERE log_step_id IN ('21', '22', '23')) AS ends
FROM k GROUP BY tran_seq
HAVING count(*) FILTER (WHERE log_step_id = '01') = 0
   AND count(*) FILTER (WHERE log_step_id IN ('21', '22', '23')) > 0
"""

REPEATED_STEP_RECORDS_SQL = f"""
SELECT {', '.join(STEP_COLUMNS)}, count(*) AS copies FROM step_logs
GROUP BY {', '.join(STEP_COLUMNS)} HAVING count(*) >= 2
"""

QUARANTINE_BAD_STEPS_SQL = f"""
SELECT *, CASE WHEN tran_seq IS NULL OR tran_seq = '' THEN 'null_call_id'
               WHEN log_step_id IS NULL OR NOT regexp_full_match(log_step_id, '[0-9]{{2}}') THEN 'bad_step_id'
               WHEN log_time_in IS NULL OR NOT regexp_full_match(log_time_in, '-?[0-9]+') THEN 'bad_time_in'
               WHEN log_time_out IS NULL OR NOT regexp_full_match(log_time_out, '-?[0-9]+') THEN 'bad_time_out'
               WHEN log_msg_code IS NULL THEN 'null_code' END AS reason
FROM step_logs
"""

CALLS_CROSSING_MIDNIGHT_SQL = f"""
WITH k AS ({KEPT_STEPS_SQL}),
     s AS (SELECT tran_seq, min(tin) AS start_ms FROM k WHERE log_step_id = '01' GROUP BY tran_seq),
     e AS (SELECT tran_seq, max(tout) AS end_ms FROM k WHERE log_step_id IN ('21', '22', '23') GROUP BY tran_seq)
SELECT s.tran_seq, start_ms, end_ms, strftime(make_timestamp(start_ms * 1000), '%Y%m%d') AS start_day,
       strftime(make_timestamp(end_ms * 1000), '%Y%m%d') AS end_day
FROM s JOIN e ON s.tran_seq = e.tran_seq
WHERE start_ms IS NOT NULL AND end_ms IS NOT NULL
  AND strftime(make_timestamp(start_ms * 1000), '%Y%m%d') <> strftime(make_timestamp(end_ms * 1000), '%Y%m%d')
"""

MULTI_END_CALLS_SQL = f"""
WITH k AS ({KEPT_STEPS_SQL}),
     r AS (SELECT tran_seq, count(*) AS rows FROM ({CALL_SUMMARY_SQL}) s GROUP BY tran_seq HAVING count(*) >= 2),
     t AS (SELECT tran_seq, count(DISTINCT log_step_id) AS end_steps,
                  count(DISTINCT (request_ip, service_info, access_key, service_caller)) AS attribute_sets
           FROM k WHERE log_step_id IN ('21', '22', '23') GROUP BY tran_seq)
SELECT r.tran_seq, rows, end_steps, attribute_sets FROM r JOIN t ON r.tran_seq = t.tran_seq
"""

ATTRIBUTE_MISMATCH_CALLS_SQL = f"""
WITH k AS ({KEPT_STEPS_SQL}),
     st AS (SELECT DISTINCT tran_seq, request_ip, service_info, access_key, service_caller FROM k WHERE log_step_id = '01'),
     en AS (SELECT DISTINCT tran_seq, request_ip, service_info, access_key, service_caller FROM k
            WHERE log_step_id IN ('21', '22', '23')),
     un AS (SELECT * FROM en EXCEPT SELECT * FROM st)
SELECT c.tran_seq, c.start_sets, c.end_sets, c.unmatched FROM (
  SELECT tran_seq, (SELECT count(*) FROM st WHERE st.tran_seq = x.tran_seq) AS start_sets,
         (SELECT count(*) FROM en WHERE en.tran_seq = x.tran_seq) AS end_sets,
         (SELECT count(*) FROM un WHERE un.tran_seq = x.tran_seq) AS unmatched
  FROM (SELECT DISTINCT tran_seq FROM k) x) c
WHERE c.start_sets > 0 AND c.end_sets > 0 AND c.unmatched > 0
"""

STATUS_ORDER_CONFLICTS_SQL = f"""
WITH k AS ({KEPT_STEPS_SQL}),
     n AS (SELECT tran_seq, arg_max(log_msg_code, (length(ltrim(log_msg_code, '0')), ltrim(log_msg_code, '0'), log_msg_code)) AS numeric_status
           FROM k WHERE regexp_full_match(log_msg_code, '[0-9]+') GROUP BY tran_seq),
     t AS (SELECT DISTINCT tran_seq, status_code AS text_status FROM ({CALL_SUMMARY_SQL}) s)
SELECT t.tran_seq, text_status, numeric_status FROM t JOIN n ON t.tran_seq = n.tran_seq
WHERE text_status IS NOT NULL AND numeric_status IS NOT NULL AND text_status <> numeric_status
"""

OVERSIZED_CALLS_SQL = f"""
SELECT tran_seq, count(*) AS rows, count(DISTINCT service_info) AS services,
       count(DISTINCT service_caller) AS callers, min({_TIN}) AS first_ms, max({_TOUT}) AS last_ms
FROM step_logs WHERE tran_seq IS NOT NULL GROUP BY tran_seq HAVING count(*) > 1000
"""

UNSET_CALL_ID_DAILY_SQL = f"""
WITH d AS (SELECT *, CASE WHEN {_TIN} BETWEEN -62135596800000 AND 253402300799999
                          THEN strftime(make_timestamp({_TIN} * 1000), '%Y%m%d') END AS day FROM step_logs),
     u AS (SELECT day, count(DISTINCT service_caller) AS callers, count(DISTINCT service_info) AS services,
                  count(DISTINCT request_ip) AS addresses
           FROM d WHERE tran_seq = '00000000000000000000000000000000' GROUP BY day),
     t AS (SELECT day, count(*) AS rows,
                  count(*) FILTER (WHERE tran_seq = '00000000000000000000000000000000') AS unset_rows
           FROM d GROUP BY day)
SELECT t.day, t.rows, t.unset_rows, t.unset_rows / t.rows AS unset_share,
       coalesce(u.callers, 0) AS callers, coalesce(u.services, 0) AS services,
       coalesce(u.addresses, 0) AS addresses
FROM t LEFT JOIN u ON t.day IS NOT DISTINCT FROM u.day
"""

CALLER_SESSIONS_SQL = f"""
WITH k AS ({KEPT_STEPS_SQL}),
     c AS (SELECT tran_seq, min(tin) AS start_ms FROM k WHERE log_step_id = '01' AND tin IS NOT NULL GROUP BY tran_seq),
     cc AS (SELECT c.tran_seq, c.start_ms, min(k.service_caller) AS service_caller
            FROM c JOIN k ON k.tran_seq = c.tran_seq AND k.log_step_id = '01' AND k.tin = c.start_ms
            GROUP BY c.tran_seq, c.start_ms),
     o AS (SELECT service_caller, start_ms,
                  CASE WHEN lag(start_ms) OVER (PARTITION BY service_caller ORDER BY start_ms) IS NULL
                         OR start_ms - lag(start_ms) OVER (PARTITION BY service_caller ORDER BY start_ms) > 1800000
                       THEN 1 ELSE 0 END AS opens
           FROM cc WHERE service_caller IS NOT NULL),
     g AS (SELECT *, sum(opens) OVER (PARTITION BY service_caller ORDER BY start_ms, opens DESC
                                      ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT service_caller, min(start_ms) AS session_start_ms, max(start_ms) AS session_end_ms, count(*) AS calls
FROM g GROUP BY service_caller, sid
"""

CALLS_IN_FLIGHT_BY_MINUTE_SQL = f"""
WITH k AS ({KEPT_STEPS_SQL}),
     s AS (SELECT tran_seq, min(tin) AS start_ms FROM k WHERE log_step_id = '01' GROUP BY tran_seq),
     e AS (SELECT tran_seq, max(tout) AS end_ms FROM k WHERE log_step_id IN ('21', '22', '23') GROUP BY tran_seq),
     sv AS (SELECT DISTINCT tran_seq, service_info FROM ({CALL_SUMMARY_SQL}) x WHERE service_info IS NOT NULL),
     c AS (SELECT sv.service_info, s.start_ms, e.end_ms FROM s JOIN e ON s.tran_seq = e.tran_seq
           JOIN sv ON sv.tran_seq = s.tran_seq
           WHERE s.start_ms IS NOT NULL AND e.end_ms IS NOT NULL AND e.end_ms >= s.start_ms)
SELECT service_info, m * 60000 AS minute_ms, count(*) AS in_flight
FROM c, generate_series(CAST(floor(start_ms / 60000) AS BIGINT), CAST(floor(end_ms / 60000) AS BIGINT)) g(m)
GROUP BY 1, 2
"""

CALL_STEP_PATHS_SQL = f"""
WITH r AS (SELECT tran_seq, CASE WHEN log_step_id <> '' THEN log_step_id END AS step, {_TIN} AS t, service_info
           FROM step_logs WHERE tran_seq IS NOT NULL),
     p AS (SELECT tran_seq, step, min(t) AS t FROM r WHERE step IS NOT NULL GROUP BY tran_seq, step),
     c AS (SELECT DISTINCT tran_seq FROM r)
SELECT (SELECT min(service_info) FROM r WHERE r.tran_seq = c.tran_seq) AS service_info,
       coalesce((SELECT string_agg(step, '>' ORDER BY (t IS NULL), t, step) FROM p WHERE p.tran_seq = c.tran_seq), '') AS path,
       count(*) AS calls
FROM c GROUP BY 1, 2
"""

SERVICE_CO_USAGE_SQL = f"""
WITH u AS (SELECT DISTINCT substr(call_time, 1, 10) AS day, access_key, service_info FROM {_S} s
           WHERE access_key IS NOT NULL AND service_info IS NOT NULL)
SELECT a.day, a.service_info AS service_a, b.service_info AS service_b, count(*) AS keys
FROM u a JOIN u b ON a.day = b.day AND a.access_key = b.access_key AND a.service_info < b.service_info
GROUP BY 1, 2, 3
"""

LATENCY_OUTLIERS_VS_BASELINE_SQL = f"""
WITH r AS (SELECT *, CAST(substr(call_time, 1, 10) AS DATE) AS d FROM {_S} s WHERE latency_ms IS NOT NULL),
     days AS (SELECT DISTINCT service_info, d FROM r),
     b AS (SELECT x.service_info, x.d, y.latency_ms FROM days x JOIN r y
           ON x.service_info IS NOT DISTINCT FROM y.service_info AND y.d >= x.d - 7 AND y.d < x.d),
     bm AS (SELECT service_info, d, count(*) AS n,
                   list_sort(list(latency_ms))[CAST(ceil(count(*) / 2.0) AS BIGINT)] AS med
            FROM b GROUP BY service_info, d HAVING count(*) >= 50),
     mad AS (SELECT bm.service_info, bm.d, bm.med,
                    list_sort(list(abs(b.latency_ms - bm.med)))[CAST(ceil(count(*) / 2.0) AS BIGINT)] AS mad
             FROM bm JOIN b ON bm.service_info IS NOT DISTINCT FROM b.service_info AND bm.d = b.d
             GROUP BY bm.service_info, bm.d, bm.med)
SELECT {', '.join('r.' + c for c in SUMMARY_COLUMNS)}, mad.med AS med_ms, mad.mad AS mad_ms
FROM r JOIN mad ON r.service_info IS NOT DISTINCT FROM mad.service_info AND r.d = mad.d
WHERE r.latency_ms > mad.med + 6 * greatest(mad.mad, 1)
"""
