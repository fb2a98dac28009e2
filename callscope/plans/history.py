"""Jobs over the history of calls: retries, shifts, odd calls, and results for any range of days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callscope.operators import anonymity, components, daily, history
from callscope.operators import calls as call_ops
from callscope.plans.calls import CALL_SUMMARY_SQL, kept_steps_sql, sql_call_time, sql_epoch_ms
from callscope.session import new_run_dir
from callscope.sources.tables import step_logs


def retries_after_errors(spark: SparkSession, root: str) -> DataFrame:
    """Who retries after an error, how soon and with what result."""
    return history.retries_after_errors(call_ops.call_summary(step_logs(spark, root), also=("start_ms",)))


def latency_shift_days(spark: SparkSession, root: str) -> DataFrame:
    """The days on which services became lastingly slower or faster, as periods of steady latency."""
    return history.latency_shift_days(call_ops.call_summary(step_logs(spark, root)))


def unusual_step_orders(spark: SparkSession, root: str) -> DataFrame:
    """Every call with how unusual the order of its steps is, to find broken or manipulated ones."""
    return history.unusual_step_orders(step_logs(spark, root))


def caller_retention_by_week(spark: SparkSession, root: str) -> DataFrame:
    """How many callers each service kept, won and lost from week to week."""
    return history.caller_retention_by_week(call_ops.call_summary(step_logs(spark, root)))


def latency_quantiles_any_range(spark: SparkSession, root: str, ranges: DataFrame | None = None, path: str | None = None) -> DataFrame:
    """Latency percentiles of each service over any range of days, by default the 7 and 30 days up to each day.

    Daily sketches are stored under ``path``; ``daily.latency_quantiles`` answers further ranges from there.
    """
    path = path or new_run_dir(spark, "daily-latencies")
    daily.store_latencies(call_ops.call_summary(step_logs(spark, root)), path)
    return daily.latency_quantiles(spark, path, ranges)


def exact_callers_any_range(spark: SparkSession, root: str, ranges: DataFrame | None = None, path: str | None = None) -> DataFrame:
    """Distinct callers of each service over any range of days, by default the 7 and 30 days up to each day.

    Daily bitmaps are stored under ``path``; ``daily.distinct_callers`` answers further ranges from there.
    """
    path = path or new_run_dir(spark, "daily-callers")
    daily.store_callers(call_ops.call_summary(step_logs(spark, root)), path)
    return daily.distinct_callers(spark, path, ranges)


def k_anonymous_usage_export(spark: SparkSession, root: str, k: int = 5, out_path: str | None = None) -> DataFrame:
    """Write usage by network and time in which every row stands for at least k callers, and return it."""
    out, usage = out_path or new_run_dir(spark, "anonymous-usage"), anonymity.anonymous_usage(call_ops.call_summary(step_logs(spark, root)), k)
    usage.write.parquet(out)
    return spark.read.schema(usage.schema).parquet(out)


def linked_callers(spark: SparkSession, root: str) -> DataFrame:
    """Callers grouped by shared access keys and addresses, to find parties that act under several names."""
    return components.linked_callers(call_ops.call_summary(step_logs(spark, root)))


def recover_unset_id_calls(spark: SparkSession, root: str) -> DataFrame:
    """The calls of clients that never set a call id, which summaries merge into one or leave out."""
    return history.recover_unset_id_calls(step_logs(spark, root))


# Reference SQL (DuckDB).

LINKED_CALLERS_SQL = f"""
WITH RECURSIVE s AS MATERIALIZED (SELECT DISTINCT service_caller AS c, access_key AS k, request_ip AS ip FROM ({CALL_SUMMARY_SQL}) x WHERE service_caller IS NOT NULL),
     e AS MATERIALIZED (SELECT a.c, b.c AS d FROM s a JOIN s b ON a.k = b.k AND a.k <> '' UNION SELECT a.c, b.c FROM s a JOIN s b ON a.ip = b.ip AND a.ip <> ''),
     r AS (SELECT DISTINCT c, c AS d FROM s UNION SELECT r.c, e.d FROM r JOIN e ON r.d = e.c)
SELECT c AS service_caller, min(d) AS party, count(*) AS party_callers FROM r GROUP BY c
"""

_UNSET = "(SELECT * FROM step_logs WHERE tran_seq IS NULL OR regexp_full_match(tran_seq, '0*'))"
_GROUP = "tran_seq, request_ip, service_info, access_key, service_caller"

RECOVER_UNSET_ID_CALLS_SQL = f"""
WITH r AS (SELECT *, to_json([{_GROUP}]) AS g FROM (
             {kept_steps_sql("(SELECT * REPLACE (coalesce(tran_seq, 'none') AS tran_seq) FROM " + _UNSET + " u)")}) k WHERE tin IS NOT NULL),
     s AS (SELECT g, tin AS start_ms, lead(tin) OVER (PARTITION BY g ORDER BY tin) AS following FROM (SELECT DISTINCT g, tin FROM r WHERE log_step_id = '01')),
     c AS (SELECT g, start_ms, min(tin) AS closed FROM s JOIN r USING (g)
           WHERE log_step_id IN ('21', '22', '23') AND tin >= start_ms AND (following IS NULL OR tin < following) GROUP BY ALL)
SELECT nullif(tran_seq, 'none') AS tran_seq, request_ip, service_info, access_key, service_caller, start_ms, {sql_call_time('start_ms')} AS call_time,
       max(tout) FILTER (log_step_id IN ('21', '22', '23')) - start_ms AS latency_ms, max(log_msg_code) AS status_code
FROM c JOIN r USING (g) WHERE tin BETWEEN start_ms AND closed GROUP BY {_GROUP}, start_ms
"""

RETRIES_AFTER_ERRORS_SQL = f"""
WITH st AS (SELECT tran_seq, min({sql_epoch_ms('log_time_in')}) AS start_ms FROM step_logs WHERE log_step_id = '01' GROUP BY tran_seq),
     a AS (SELECT s.tran_seq, service_info, service_caller, status_code, start_ms, start_ms + max(latency_ms) AS end_ms
           FROM ({CALL_SUMMARY_SQL}) s JOIN st USING (tran_seq)
           WHERE start_ms IS NOT NULL AND latency_ms IS NOT NULL AND service_info IS NOT NULL AND service_caller IS NOT NULL
           GROUP BY s.tran_seq, service_info, service_caller, status_code, start_ms),
     p AS (SELECT f.*, n.tran_seq AS next_tran_seq, n.status_code AS next_status, n.start_ms - f.end_ms AS wait_ms,
                  row_number() OVER (PARTITION BY f.tran_seq, f.service_info, f.service_caller ORDER BY n.start_ms, n.tran_seq) AS place
           FROM a f LEFT JOIN a n ON n.service_info = f.service_info AND n.service_caller = f.service_caller AND n.tran_seq <> f.tran_seq AND n.start_ms >= f.end_ms
           WHERE f.status_code[1] IN ('4', '5'))
SELECT tran_seq, service_info, service_caller, status_code, end_ms, next_tran_seq, next_status, wait_ms, coalesce(wait_ms <= 60000, false) AS retried
FROM p WHERE place = 1
"""

_DAYS = f"(SELECT *, call_time[:10] AS day FROM ({CALL_SUMMARY_SQL}) s WHERE call_time IS NOT NULL)"

EXACT_CALLERS_ANY_RANGE_SQL = f"""
WITH d AS (SELECT DISTINCT day, service_info, service_caller FROM {_DAYS} x WHERE service_caller IS NOT NULL),
     r AS (SELECT DISTINCT strftime(day::DATE - n + 1, '%Y-%m-%d') AS first_day, day AS last_day FROM d, (VALUES (7), (30)) v(n))
SELECT first_day, last_day, service_info, count(DISTINCT service_caller) AS callers
FROM r JOIN d ON day BETWEEN first_day AND last_day GROUP BY ALL
"""

CALLER_RETENTION_BY_WEEK_SQL = f"""
WITH c AS (SELECT DISTINCT date_trunc('week', day::DATE)::DATE AS week, service_info, service_caller FROM {_DAYS} x WHERE service_caller IS NOT NULL),
     b AS (SELECT week, service_info, service_caller, 1 AS now, 0 AS before FROM c
           UNION ALL SELECT week + 7, service_info, service_caller, 0, 1 FROM c),
     e AS (SELECT week, service_info, service_caller, max(now) AS now, max(before) AS before FROM b WHERE week <= (SELECT max(week) FROM c) GROUP BY ALL)
SELECT strftime(week, '%Y-%m-%d') AS week, service_info, sum(now)::BIGINT AS callers, sum(now * before)::BIGINT AS kept,
       sum(now * (1 - before))::BIGINT AS won, sum(before * (1 - now))::BIGINT AS lost
FROM e GROUP BY ALL
"""

UNUSUAL_STEP_ORDERS_SQL = f"""
WITH r AS (SELECT tran_seq, log_step_id AS step, {sql_epoch_ms('log_time_in')} AS t FROM (SELECT DISTINCT * FROM step_logs)
           WHERE tran_seq IS NOT NULL AND log_step_id <> '' AND t IS NOT NULL),
     o AS (SELECT tran_seq, step, lag(step, 1, '') OVER w AS before, lead(step) OVER w AS after FROM r WINDOW w AS (PARTITION BY tran_seq ORDER BY t, step)),
     p AS (SELECT tran_seq, before AS a, step AS b FROM o UNION ALL SELECT tran_seq, step, '' FROM o WHERE after IS NULL),
     n AS (SELECT a, b, count(DISTINCT tran_seq) AS calls FROM p GROUP BY ALL),
     q AS (SELECT a, b, calls / sum(calls) OVER (PARTITION BY a) AS p FROM n)
SELECT tran_seq, count(*) - 1 AS steps, avg(-log2(q.p)) AS surprise, arg_min(a || '>' || b, (q.p, a || '>' || b)) AS rarest
FROM p JOIN q USING (a, b) GROUP BY tran_seq
"""

_LEVELS = " UNION ALL ".join(
    f"SELECT {i} AS level, {'request_ip' if parts is None else repr('') if not parts else f'''array_to_string(string_split(request_ip, '.')[:{parts}], '.')'''} AS network, "
    f"call_time[:{chars}] AS period, service_caller, tran_seq FROM u"
    for i, (parts, chars) in enumerate((a, t) for a in anonymity.ADDRESS_PARTS for t in anonymity.TIME_CHARS))

K_ANONYMOUS_USAGE_EXPORT_SQL = f"""
WITH u AS (SELECT * FROM ({CALL_SUMMARY_SQL}) s WHERE request_ip IS NOT NULL AND call_time IS NOT NULL),
     g AS (SELECT level, network, period, count(DISTINCT service_caller) AS callers, count(DISTINCT tran_seq) AS calls, count(*) AS n FROM ({_LEVELS}) l GROUP BY ALL),
     b AS (SELECT level FROM g GROUP BY level HAVING sum(n) FILTER (WHERE callers < 5) IS NULL OR sum(n) FILTER (WHERE callers < 5) <= 0.05 * sum(n)
           ORDER BY count(*) FILTER (WHERE callers >= 5) DESC, level LIMIT 1)
SELECT network, period, callers, calls FROM g JOIN b USING (level) WHERE callers >= 5
"""
