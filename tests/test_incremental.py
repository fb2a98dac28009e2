"""The incremental loader: windows, ledger, daily reset, recovery and replay."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from callscope.plans.incremental import LoaderStore, replay_day, run_incremental_load
from callscope.schemas import PROXY_CELLS


def at(day, h, m, s=0):
    return int(dt.datetime(2024, 1, day, h, m, s, tzinfo=dt.timezone.utc).timestamp() * 1000)


def record(key, tran, step, t, code="200"):
    """Cells of one step record, all written at its time t (made-up test data)."""
    day = dt.datetime.fromtimestamp(t / 1000, tz=dt.timezone.utc).strftime("%Y%m%d")
    vals = [("request", "tranSeq", tran), ("request", "serviceInfo", "svc.x"), ("log", "logStepId", step),
            ("log", "logTimeIn", str(t)), ("log", "logTimeOut", str(t)), ("log", "logMsgCode", code)]
    return [(key, f, q, t, v, day) for f, q, v in vals]


def scenario(spark):
    rows = []
    rows += record("a1", "A", "01", at(1, 10, 0, 10)) + record("a2", "A", "21", at(1, 10, 0, 20))
    rows += record("a3", "A", "01", at(2, 0, 1)) + record("a4", "A", "21", at(2, 0, 2))
    rows += record("b1", "B", "01", at(1, 10, 4, 50)) + record("b2", "B", "21", at(1, 10, 5, 10))
    rows += record("c1", "C", "01", at(1, 9, 58)) + record("c2", "C", "21", at(1, 10, 8))
    rows += record("d1", "D", "01", at(1, 10, 1)) + record("d2", "D", "21", at(1, 10, 2))
    rows += record("d3", "D", "23", at(1, 10, 7), "500")
    return spark.createDataFrame(rows, PROXY_CELLS)


INTERVAL = 600_000


def ids(df):
    return sorted(r["tran_seq"] for r in df.collect())


def test_scenario(spark, tmp_path):
    cells = scenario(spark)
    store = LoaderStore(spark, str(tmp_path / "store"))
    assert ids(run_incremental_load(store, cells, at(1, 10, 5), INTERVAL, "r1")) == ["A", "D"]
    assert ids(run_incremental_load(store, cells, at(1, 10, 10), INTERVAL, "r2")) == ["B"]
    assert ids(run_incremental_load(store, cells, at(1, 10, 10), INTERVAL, "r3")) == []
    assert ids(run_incremental_load(store, cells, at(2, 0, 5), INTERVAL, "r4")) == ["A"]
    runs = store.runs().orderBy("run_id").collect()
    assert [(r["run_id"], r["rows_written"]) for r in runs] == [("r1", 2), ("r2", 1), ("r3", 0), ("r4", 1)]
    ledger = store.committed_ledger().where(F.col("load_day") == "20240101")
    assert ids(ledger) == ["A", "B", "D"]


def test_failed_run_then_retry_adds_nothing_twice(spark, tmp_path):
    cells = scenario(spark)
    store = LoaderStore(spark, str(tmp_path / "store"))
    with pytest.raises(RuntimeError):
        run_incremental_load(store, cells, at(1, 10, 5), INTERVAL, "r1", fail_before_log=True)
    # The failed attempt's ledger entries are not honoured by other runs.
    assert ids(store.committed_ledger()) == []
    first = ids(run_incremental_load(store, cells, at(1, 10, 5), INTERVAL, "r1"))
    again = ids(run_incremental_load(store, cells, at(1, 10, 5), INTERVAL, "r1"))
    assert first == again == ["A", "D"]
    assert store.delivered("r1").count() == 2


def test_retry_after_an_overlapping_run_delivers_each_call_once(spark, tmp_path):
    cells = scenario(spark)
    store = LoaderStore(spark, str(tmp_path / "store"))
    with pytest.raises(RuntimeError):
        run_incremental_load(store, cells, at(1, 10, 5), INTERVAL, "r1", fail_before_log=True)
    run_incremental_load(store, cells, at(1, 10, 6), INTERVAL, "r2")
    run_incremental_load(store, cells, at(1, 10, 5), INTERVAL, "r1")
    assert ids(store.summary()) == ids(store.delivered("r2")) and store.delivered("r1").count() == 0


def test_backfill_clears_a_day_that_has_no_calls_any_more(spark, tmp_path):
    from callscope.plans.cells import backfill_daily_call_summaries
    cells, out = scenario(spark), str(tmp_path / "daily")
    cells.write.parquet(str(tmp_path / "before" / "proxy_cells.parquet"))
    cells.where("dt != '20240102'").write.parquet(str(tmp_path / "after" / "proxy_cells.parquet"))
    assert {r["dt"] for r in backfill_daily_call_summaries(spark, str(tmp_path / "before"), out).collect()} == {"20240101", "20240102"}
    assert backfill_daily_call_summaries(spark, str(tmp_path / "after"), out, days=["20240102"]).count() == 0
    assert spark.read.parquet(out).where("dt = 20240101").count() > 0


def test_window_needs_both_of_its_parameters(spark, data_root):
    from callscope.plans.incremental import incremental_call_load, run_id_for
    with pytest.raises(ValueError):
        incremental_call_load(spark, f"{data_root}/sf0.001", as_of=at(1, 0, 0))
    assert run_id_for(at(1, 10, 5)) == "run-20240101-1005" != run_id_for(at(1, 10, 5, 30))


def test_replay_equals_sequential_runs(spark, tmp_path):
    base = at(3, 0, 0)
    rows = []
    # Made-up calls in the first hour of a day; some span two windows.
    for i, (s, e) in enumerate([(1, 2), (5, 14), (12, 13), (25, 26), (29, 41), (50, 52)]):
        rows += record(f"s{i}", f"T{i}", "01", base + s * 60_000)
        rows += record(f"e{i}", f"T{i}", "21", base + e * 60_000)
    cells = spark.createDataFrame(rows, PROXY_CELLS)
    replay = replay_day(cells, "20240103", INTERVAL, runs=6)
    store = LoaderStore(spark, str(tmp_path / "seq"))
    seq = []
    for k in range(1, 7):
        for r in run_incremental_load(store, cells, base + k * INTERVAL, INTERVAL, f"k{k}").collect():
            seq.append((k, *r))
    assert sorted(map(tuple, replay.collect()), key=str) == sorted(seq, key=str)


def test_backfill_rerun_replaces_only_its_days(spark, data_root, tmp_path):
    from callscope.plans.cells import backfill_daily_call_summaries
    root = f"{data_root}/sf0.001"
    out = str(tmp_path / "daily")
    full = backfill_daily_call_summaries(spark, root, out_path=out)
    before = sorted(map(tuple, full.collect()), key=str)
    day = before[0][0]
    backfill_daily_call_summaries(spark, root, out_path=out, days=[day])
    after = sorted(map(tuple, spark.read.schema(full.schema).parquet(out).select(*full.columns).collect()), key=str)
    assert after == before


def test_ledger_add_twice_changes_nothing(spark, data_root, tmp_path):
    from callscope.plans.ledger import ledger_add
    root = f"{data_root}/sf0.01"
    path = str(tmp_path / "ledger")
    first = sorted(r[0] for r in ledger_add(spark, root, run_id="r1", ledger_path=path).collect())
    stored = spark.read.parquet(path).count()
    second = sorted(r[0] for r in ledger_add(spark, root, run_id="r1", ledger_path=path).collect())
    assert first == second
    assert spark.read.parquet(path).count() == stored


def test_upsert_same_batch_twice_is_stable(spark, data_root, tmp_path):
    from callscope.plans.incremental import upsert_call_summary
    root = f"{data_root}/sf0.001"
    path = str(tmp_path / "target")
    once = sorted(map(tuple, upsert_call_summary(spark, root, target_path=path).collect()), key=str)
    twice = sorted(map(tuple, upsert_call_summary(spark, root, target_path=path).collect()), key=str)
    assert once == twice


def test_multi_day_window_keeps_calls_crossing_midnight(spark, tmp_path):
    # A made-up call starting before midnight and ending after it.
    cells = spark.createDataFrame(record("m1", "M", "01", at(4, 23, 58)) + record("m2", "M", "21", at(5, 0, 3)),
                                  PROXY_CELLS)
    as_of = at(5, 0, 5)
    single = LoaderStore(spark, str(tmp_path / "single"))
    assert ids(run_incremental_load(single, cells, as_of, INTERVAL, "r1")) == []
    multi = LoaderStore(spark, str(tmp_path / "multi"))
    assert ids(run_incremental_load(multi, cells, as_of, INTERVAL, "r1", multi_day=True)) == ["M"]
