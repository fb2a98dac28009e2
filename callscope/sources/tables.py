"""Read the proxy's tables with their declared schemas.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of files). The
schema is always passed explicitly, so partition discovery never changes a
column's type (a ``dt`` of digits stays text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callscope.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of step_logs, proxy_cells, cell_lines, datagram_logs, loaded_calls, load_runs."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def step_logs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "step_logs")


def proxy_cells(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "proxy_cells")


def cell_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cell_lines")


def datagram_logs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "datagram_logs")


def loaded_calls(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "loaded_calls")


def load_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "load_runs")
