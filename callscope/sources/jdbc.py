"""Delivery of call summaries to a relational table over JDBC.

Rows are appended in batched inserts (1,000 rows per batch by default) with
one connection per partition. A retried delivery first reads the call ids
already in the target and appends only rows of other calls, so a retry after
a partial failure adds no row twice; partitioning by call id keeps all rows
of a call in one partition, hence in one transaction of the JDBC writer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

DEFAULT_BATCH_SIZE = 1000


def read_target(spark, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """The target table's rows."""
    return spark.read.jdbc(url, table, properties=dict(properties or {}))


def write_call_summaries(summary: DataFrame, url: str, table: str, properties: dict | None = None,
                         batch_size: int = DEFAULT_BATCH_SIZE, partitions: int = 8,
                         retry: bool = False, mode: str = "append") -> None:
    """Append summary rows to ``table`` with batched inserts.

    With ``retry`` the rows of calls already present in the target are left
    out, which makes a repeated delivery of the same batch add nothing.
    """
    props = dict(properties or {})
    rows = summary
    if retry:
        present = read_target(summary.sparkSession, url, table, props).select("tran_seq").distinct()
        rows = rows.join(present, "tran_seq", "left_anti")
    (rows.repartition(int(partitions), "tran_seq").write
     .option("batchsize", int(batch_size)).option("isolationLevel", "READ_COMMITTED")
     .jdbc(url, table, mode=mode, properties=props))
