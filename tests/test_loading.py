"""Bulk load, typed records and configured SQL templates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from callscope.operators import typed
from callscope.plans.cell_text import MalformedCellText, bulk_load
from callscope.plans.templates import DEFAULT_TEMPLATE, TemplateKeyError, run_template
from callscope.schemas import CELL_LINES, DATAGRAM_LOGS
from callscope.sources.tables import step_logs


def lines(spark, rows):
    return spark.createDataFrame([("f", i, line) for i, line in enumerate(rows)], CELL_LINES)


def test_bulk_load_publishes_sorted_deduplicated_cells(spark, tmp_path):
    df = lines(spark, ["k2\tlog:logStepId\t01", "k1\tlog:logStepId\t21", "k1\tlog:logStepId\t22",
                       "k1\tlog:logStepId\t22", "bad line"])
    out = bulk_load(df, str(tmp_path / "cells"), str(tmp_path / "rejects"), 1000, "20240101",
                    allow_rejects=True)
    got = sorted((r["row_key"], r["value"], r["cell_ts"], r["dt"]) for r in out.collect())
    assert got == [("k1", "22", 1000, "20240101"), ("k2", "01", 1000, "20240101")]
    rejects = spark.read.parquet(str(tmp_path / "rejects")).collect()
    assert [(r["line_offset"], r["reason"]) for r in rejects] == [(4, "too_few_fields")]


def test_bulk_load_without_rejects_publishes_nothing(spark, tmp_path):
    df = lines(spark, ["k1\tlog:logStepId\t01", "k1\tlog\t01"])
    with pytest.raises(MalformedCellText):
        bulk_load(df, str(tmp_path / "cells"), str(tmp_path / "rejects"), 1000, "20240101")
    assert not (tmp_path / "cells").exists()


def test_conform_casts_and_defaults(spark):
    base = ["t", "01", "n", "5", "x", None, "s", "u", "c", " 3", "000", "m", "r", "b"]
    variants = [(None, "Rest", None), ("", "Rest", None), (" Rest ", " Rest ", None),
                ("rest", "rest", None)]
    rows = []
    for prot, _, _ in variants:
        r = list(base)
        r[5] = prot
        rows.append(tuple(r))
    for code in ["abc", "", "-1", "2147483648", "7"]:
        r = list(base)
        r[9] = code
        rows.append(tuple(r))
    rows.append(tuple([None] + base[1:]))
    rows.append(tuple(base[:1] + [""] + base[2:]))
    raw = spark.createDataFrame(rows, DATAGRAM_LOGS)
    out = typed.conform_log_records(raw).collect()
    assert len(out) == len(rows) - 2
    assert [r["prot_type"] for r in out[:4]] == ["Rest", "Rest", " Rest ", "rest"]
    assert [r["log_code"] for r in out[4:]] == [None, None, -1, None, 7]
    assert out[0]["log_time_in"] == 5 and out[0]["log_time_out"] is None
    assert typed.quarantined_log_records(raw).count() == 2


def test_template_runs_and_checks_key(spark, data_root):
    s = step_logs(spark, f"{data_root}/sf0.001")
    out = run_template(s, DEFAULT_TEMPLATE)
    assert out.columns == ["UUID", "steps"]
    with pytest.raises(TemplateKeyError):
        run_template(s, "select count(*) as n from ###")
    with pytest.raises(TemplateKeyError):
        run_template(s, "select 1 as UUID from ### limit 1")
    both = run_template(s, "select a.tran_seq as UUID from ### a join ### b on a.tran_seq = b.tran_seq")
    assert both.where(F.col("UUID").isNull()).count() == 0


def test_quarantine_writes_clean_and_quarantined_apart(spark, data_root, tmp_path):
    from callscope.plans.reports import quarantine_bad_steps
    root = f"{data_root}/sf0.001"
    marked = quarantine_bad_steps(spark, root, out_path=str(tmp_path))
    clean = spark.read.parquet(str(tmp_path / "clean"))
    bad = spark.read.parquet(str(tmp_path / "quarantine"))
    assert clean.count() + bad.count() == step_logs(spark, root).count() == marked.count()
    assert bad.where(F.col("reason").isNull()).count() == 0
    assert "reason" not in clean.columns


def test_conform_writes_typed_and_quarantine(spark, data_root, tmp_path):
    from callscope.plans.typed import conform_log_records
    from callscope.sources.tables import datagram_logs
    root = f"{data_root}/sf0.001"
    typed_rows = conform_log_records(spark, root, out_path=str(tmp_path)).count()
    quarantined = spark.read.parquet(str(tmp_path / "quarantine")).count()
    assert typed_rows + quarantined == datagram_logs(spark, root).count()


def test_export_writes_reloadable_text(spark, data_root, tmp_path):
    from callscope.operators.cell_text import parse_cell_text
    from callscope.plans.cell_text import export_cell_text
    root = f"{data_root}/sf0.001"
    lines = export_cell_text(spark, root, out_path=str(tmp_path))
    day = [p.name for p in tmp_path.iterdir() if p.is_dir()][0]
    text = spark.read.text(str(tmp_path / day)).withColumnRenamed("value", "line")
    plain = lines.where(~F.col("line").rlike("[\\n\\r]"))
    reread = parse_cell_text(text.select(F.lit("f").alias("source_file"),
                                         F.lit(0).cast("bigint").alias("line_offset"), "line"))
    got = {tuple(r) for r in reread.where("valid").select("row_key", "family", "qualifier").collect()}
    want = {tuple(r) for r in plain.select("row_key", "family", "qualifier").collect()}
    assert want <= got


def test_same_load_twice_leaves_each_cell_once(spark, data_root, tmp_path):
    from callscope.plans.cell_text import bulk_load_cell_text
    load = lambda: bulk_load_cell_text(spark, f"{data_root}/sf0.001", load_ms=1_704_067_200_000, store_path=str(tmp_path / "store")).count()
    assert load() == load() == spark.read.parquet(str(tmp_path / "store" / "cells")).count()


def test_state_is_found_in_a_store_that_only_spark_resolves(spark, tmp_path):
    from callscope.sources.store import read_or_empty, replace_partition
    conf = spark._jsparkSession.sparkContext().hadoopConfiguration()
    conf.set("fs.viewfs.mounttable.lab.link./in", f"file://{tmp_path}")
    replace_partition(spark.range(3), "viewfs://lab/in/ledger", day="a:b")
    found = read_or_empty(spark, "viewfs://lab/in/ledger", spark.range(1).schema)
    assert found.count() == 3 and read_or_empty(spark, "viewfs://lab/in/none", found.schema).count() == 0
