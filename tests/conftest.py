"""Shared fixtures: one local Spark session, the test tables, DuckDB over them."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

from callscope.session import RECOMMENDED_CONF

TABLES = ["step_logs", "proxy_cells", "cell_lines", "datagram_logs", "loaded_calls", "load_runs"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="callscope-tests-")
    session = (SparkSession.builder.master("local[4]").appName("callscope-tests")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", work)
               .config("spark.sql.streaming.stateStore.providerClass", RECOMMENDED_CONF["spark.sql.streaming.stateStore.providerClass"])
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def odd_folder(data_root: str) -> str:
    """The tables with nulls, repeated rows and repeated keys, if present beside the scales."""
    return "odd" if os.path.isdir(os.path.join(data_root, "odd")) else "sf0.01"


@pytest.fixture(scope="session")
def odd_root(data_root):
    return os.path.join(data_root, odd_folder(data_root))


def table_dir(data_root: str, name: str) -> str:
    return os.path.join(data_root, name)


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.12g}")
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def duck_rows(folder: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), Counter(tuple(norm(v) for v in r) for r in rel.fetchall())
