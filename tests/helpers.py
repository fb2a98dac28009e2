"""Builders for small step-record and cell inputs used by the tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

from callscope.schemas import CALL_SUMMARY, PROXY_CELLS, STEP_LOGS

T0 = 1_704_067_200_000  # 2024-01-01 00:00:00 UTC


def steps(spark: SparkSession, rows, attrs=("10.0.0.1", "svc.a.b", None, "c1")):
    """Step records from (tran_seq, step_id, in_offset, out_offset, code) tuples.

    Offsets are ms after T0 (or None); all records share ``attrs``
    (request_ip, service_info, access_key, service_caller) unless a tuple
    carries its own four attributes after the code.
    """
    out = []
    for r in rows:
        tran, step, tin, tout, code = r[:5]
        ip, svc, key, caller = r[5:9] if len(r) > 5 else attrs
        out.append((tran, ip, key, svc, caller, step,
                    None if tin is None else str(T0 + tin),
                    None if tout is None else str(T0 + tout), code, "{}"))
    return spark.createDataFrame(out, STEP_LOGS)


def cells(spark: SparkSession, rows):
    """Cells from (row_key, family, qualifier, cell_ts, value, dt) tuples."""
    return spark.createDataFrame(rows, PROXY_CELLS)


def summary(spark: SparkSession, rows):
    return spark.createDataFrame(rows, CALL_SUMMARY)


def exchanges(df) -> list[int]:
    """The rows that each shuffle of df's plan writes, without adaptive changes to the plan."""
    conf, found = df.sparkSession.conf, []
    adaptive = conf.get("spark.sql.adaptive.enabled")
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = df.select("*")  # planned anew
        df.collect()
        nodes = [df._jdf.queryExecution().executedPlan()]
        while nodes:
            node = nodes.pop()
            if node.nodeName() == "Exchange":
                found.append(node.metrics().apply("shuffleRecordsWritten").value())
            children = node.children()
            nodes += [children.apply(i) for i in range(children.size())]
    finally:
        conf.set("spark.sql.adaptive.enabled", adaptive)
    return found
