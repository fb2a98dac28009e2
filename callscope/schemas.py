"""Schemas and column names shared by the jobs.

Step records, cells, cell text, raw and typed log records, the ledger of
loaded calls and the loader's run log, plus the call-summary output.
"""

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()

STEP_COLUMNS = ["tran_seq", "request_ip", "access_key", "service_info", "service_caller",
                "log_step_id", "log_time_in", "log_time_out", "log_msg_code", "msg_body"]

# Caller attributes a summary row reports from the call's terminal step.
ATTRIBUTES = ["request_ip", "service_info", "access_key", "service_caller"]

SUMMARY_COLUMNS = ["tran_seq", "request_ip", "service_info", "access_key", "service_caller",
                   "call_time", "latency_ms", "status_code"]

# Step ids: "01" starts a call; "21", "22" and "23" end it.
START_STEP = "01"
TERMINAL_STEPS = ("21", "22", "23")

# Wide-column cell name (family:qualifier) of each step-record column.
CELL_MAPPING = [
    ("request:tranSeq", "tran_seq"),
    ("request:requestIp", "request_ip"),
    ("request:accessKey", "access_key"),
    ("request:serviceInfo", "service_info"),
    ("request:serviceCaller", "service_caller"),
    ("log:logStepId", "log_step_id"),
    ("log:logTimeIn", "log_time_in"),
    ("log:logTimeOut", "log_time_out"),
    ("log:logMsgCode", "log_msg_code"),
    ("msg:msgBody", "msg_body"),
]

STEP_LOGS = T.StructType([T.StructField(c, S) for c in STEP_COLUMNS])

PROXY_CELLS = T.StructType([
    T.StructField("row_key", S), T.StructField("family", S), T.StructField("qualifier", S),
    T.StructField("cell_ts", L), T.StructField("value", S), T.StructField("dt", S),
])

CELL_LINES = T.StructType([
    T.StructField("source_file", S), T.StructField("line_offset", L), T.StructField("line", S),
])

DATAGRAM_COLUMNS = ["tran_seq", "log_step_id", "log_step_name", "log_time_in", "log_time_out",
                    "prot_type", "service_id", "user_id", "client_id", "log_code",
                    "log_msg_code", "log_msg_msg", "log_msg_reason", "msg_body"]

DATAGRAM_LOGS = T.StructType([T.StructField(c, S) for c in DATAGRAM_COLUMNS])

TYPED_RECORD = T.StructType([
    T.StructField("tran_seq", S), T.StructField("log_step_id", S),
    T.StructField("log_step_name", S), T.StructField("log_time_in", L),
    T.StructField("log_time_out", L), T.StructField("prot_type", S),
    T.StructField("service_id", S), T.StructField("user_id", S),
    T.StructField("client_id", S), T.StructField("log_code", T.IntegerType()),
    T.StructField("log_msg_code", S), T.StructField("log_msg_msg", S),
    T.StructField("log_msg_reason", S), T.StructField("msg_body", S),
])

LOADED_CALLS = T.StructType([
    T.StructField("tran_seq", S), T.StructField("load_day", S), T.StructField("run_id", S),
])

LOAD_RUNS = T.StructType([
    T.StructField("run_id", S), T.StructField("as_of_ms", L),
    T.StructField("rows_written", L), T.StructField("committed", T.BooleanType()),
    T.StructField("started_text", S),
])

CALL_SUMMARY = T.StructType([
    T.StructField("tran_seq", S), T.StructField("request_ip", S),
    T.StructField("service_info", S), T.StructField("access_key", S),
    T.StructField("service_caller", S), T.StructField("call_time", S),
    T.StructField("latency_ms", L), T.StructField("status_code", S),
])

TABLES = {
    "step_logs": STEP_LOGS,
    "proxy_cells": PROXY_CELLS,
    "cell_lines": CELL_LINES,
    "datagram_logs": DATAGRAM_LOGS,
    "loaded_calls": LOADED_CALLS,
    "load_runs": LOAD_RUNS,
}
