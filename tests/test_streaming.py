"""Streams over a table split into files: restarts, drained results, arrival order."""

from __future__ import annotations

import os
import time

import pandas as pd
import pyarrow.parquet as pq
import pytest
from callscope.operators import calls as call_ops
from callscope.operators.cells import cells_to_rows
from callscope.schemas import STEP_COLUMNS
from callscope.streaming import state
from callscope.streaming import steps as s_steps
from callscope.streaming.calls import CallSummaryStream, stream_call_summary
from callscope.streaming.cells import stream_cells_call_summary
from tests.conftest import rows_of
from tests.helpers import steps

PARTS = 4


def split_table(data_root: str, name: str, dest: str, parts: int = PARTS, folder_name: str = "sf0.01") -> list[str]:
    """Copy a table as a folder of ``parts`` files in row order, oldest first.

    The sf0.01 step records arrive roughly in exit-time order, as a live
    stream would deliver them.
    """
    table = pq.read_table(os.path.join(data_root, folder_name, f"{name}.parquet"))
    folder = os.path.join(dest, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    paths = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        p = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), p)
        t = time.time() - 1000 + i * 10
        os.utime(p, (t, t))
        paths.append(p)
    return paths


def stage(dest_all: str, dest: str, name: str, upto: int) -> None:
    """Make the first ``upto`` files of a split table visible under ``dest``."""
    src = os.path.join(dest_all, f"{name}.parquet")
    folder = os.path.join(dest, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    for i in range(upto):
        f = f"part-{i:03d}.parquet"
        if not os.path.exists(os.path.join(folder, f)):
            os.link(os.path.join(src, f), os.path.join(folder, f))
            t = time.time() - 1000 + i * 10
            os.utime(os.path.join(folder, f), (t, t))


@pytest.fixture()
def split_steps(data_root, tmp_path):
    full = str(tmp_path / "all")
    split_table(data_root, "step_logs", full)
    return full


def test_call_summary_stream_survives_restart(spark, split_steps, tmp_path):
    live = str(tmp_path / "live")
    state = str(tmp_path / "state")
    stage(split_steps, live, "step_logs", 2)
    first = stream_call_summary(spark, live, path=state, max_files_per_trigger=1)
    emitted_before = first.count()
    stage(split_steps, live, "step_logs", PARTS)
    final = stream_call_summary(spark, live, path=state, max_files_per_trigger=1)
    batch = call_ops.call_summary(spark.read.parquet(os.path.join(split_steps, "step_logs.parquet")))
    got, want = rows_of(final), rows_of(batch)
    assert sum(got.values()) == sum(want.values()), "no row emitted twice"
    assert got == want
    assert 0 < emitted_before <= sum(got.values())


def test_cell_stream_summary_survives_restart(spark, data_root, tmp_path):
    every, live, path = (str(tmp_path / name) for name in ("all", "live", "state"))
    split_table(data_root, "proxy_cells", every)
    stage(every, live, "proxy_cells", 2)
    first = stream_cells_call_summary(spark, live, path=path, max_files_per_trigger=1).count()
    stage(every, live, "proxy_cells", PARTS)
    final = rows_of(stream_cells_call_summary(spark, live, path=path, max_files_per_trigger=1))
    cells = spark.read.parquet(os.path.join(every, "proxy_cells.parquet"))
    assert final == rows_of(call_ops.call_summary(cells_to_rows(cells)))
    assert 0 < first < sum(final.values())


def test_dedup_stream_restart(spark, split_steps, tmp_path):
    live, state = str(tmp_path / "live"), str(tmp_path / "state")
    stage(split_steps, live, "step_logs", 2)
    s_steps.stream_dedup_steps(spark, live, path=state, max_files_per_trigger=1).count()
    stage(split_steps, live, "step_logs", PARTS)
    out = s_steps.stream_dedup_steps(spark, live, path=state, max_files_per_trigger=1)
    whole = spark.read.parquet(os.path.join(split_steps, "step_logs.parquet")).select(*STEP_COLUMNS)
    assert rows_of(out) == rows_of(whole.distinct())


def test_late_rows_follow_arrival_order(spark, split_steps, tmp_path):
    out = s_steps.stream_late_steps(spark, split_steps, path=str(tmp_path / "late"))
    pdf = pd.concat([pq.read_table(p).to_pandas() for p in sorted(
        os.path.join(split_steps, "step_logs.parquet", f) for f in os.listdir(
            os.path.join(split_steps, "step_logs.parquet")))])
    progress, want = None, []
    for row in pdf.itertuples(index=False):
        t = row.log_time_out
        valid = t is not None and t.lstrip("-").isdigit() and (t[0] != "-" or len(t) > 1)
        v = int(t) if valid and -2**63 <= int(t) < 2**63 else None
        if v is not None and progress is not None and v < progress - 3_600_000:
            want.append(tuple(getattr(row, c) for c in STEP_COLUMNS) + (progress - v,))
        if v is not None:
            progress = v if progress is None else max(progress, v)
    got = sorted(map(tuple, out.collect()), key=str)
    assert got == sorted(want, key=str)


def test_lateness_by_file_counts_each_grace_period(spark, split_steps, tmp_path):
    out = s_steps.stream_late_steps_by_file(spark, split_steps, path=str(tmp_path / "late-by-file"))
    folder = os.path.join(split_steps, "step_logs.parquet")
    progress, want = None, {}
    for name in sorted(os.listdir(folder)):
        lags = []
        for t in pq.read_table(os.path.join(folder, name)).column("log_time_out").to_pylist():
            valid = t is not None and t.lstrip("-").isdigit() and (t[0] != "-" or len(t) > 1)
            v = int(t) if valid and -2**63 <= int(t) < 2**63 else None
            lags.append(progress - v if v is not None and progress is not None else None)
            if v is not None:
                progress = v if progress is None else max(progress, v)
        timed = [x for x in lags if x is not None]
        want[name] = (len(lags), len(timed), sum(x > 0 for x in timed),
                      *[sum(x > ms for x in timed) for ms in s_steps.GRACE_STEPS_MS.values()],
                      max(timed) if timed else None)
    got = {r["source_file"]: tuple(r)[1:] for r in out.collect()}
    assert got == want
    assert len(got) == PARTS


def test_terminal_counts_restart_no_double_count(spark, split_steps, tmp_path):
    live, state = str(tmp_path / "live"), str(tmp_path / "state")
    stage(split_steps, live, "step_logs", 3)
    s_steps.stream_terminal_counts_by_minute(spark, live, path=state, max_files_per_trigger=1).count()
    s_steps.stream_terminal_counts_by_minute(spark, live, path=state, max_files_per_trigger=1).count()
    stage(split_steps, live, "step_logs", PARTS)
    out = s_steps.stream_terminal_counts_by_minute(spark, live, path=state, max_files_per_trigger=1)
    one_pass = s_steps.stream_terminal_counts_by_minute(spark, split_steps, path=str(tmp_path / "one"))
    assert rows_of(out) == rows_of(one_pass)


def test_late_records_revise_their_call_and_copies_change_nothing(spark, tmp_path):
    from tests.helpers import steps as make_steps
    root = tmp_path / "live"
    folder = root / "step_logs.parquet"
    folder.mkdir(parents=True)
    hour = 3_600_000
    # Made-up calls: a second end of X, and copies of its start, arrive days after it ended.
    first = make_steps(spark, [("X", "01", 0, 1, "000"), ("X", "21", 2, 10, "200"),
                               ("Y", "01", 100 * hour, 100 * hour + 1, "000")])
    late = make_steps(spark, [("X", "23", 3, 20, "500"), ("X", "01", 0, 1, "000"), ("Y", "21", 100 * hour + 2, 100 * hour + 9, "200")])
    import pyarrow as pa
    schema = pa.schema([(c, pa.string()) for c in STEP_COLUMNS])
    for i, df in enumerate([first, late]):
        pq.write_table(pa.Table.from_pandas(df.toPandas(), schema=schema, preserve_index=False),
                       folder / f"part-{i:03d}.parquet")
        t = time.time() - 1000 + i * 10
        os.utime(folder / f"part-{i:03d}.parquet", (t, t))
    out = stream_call_summary(spark, str(root), path=str(tmp_path / "state"), max_files_per_trigger=1)
    rows = sorted((r["tran_seq"], r["latency_ms"], r["status_code"]) for r in out.collect())
    assert rows == [("X", 10, "500"), ("X", 20, "500"), ("Y", 9, "200")]
    assert s_steps.stream_stuck_calls(spark, str(root), path=str(tmp_path / "stuck"), max_files_per_trigger=1).count() == 0


def test_continuous_streams_process_what_lands(spark, split_steps, tmp_path):
    from callscope.streaming.calls import start_call_summary_stream
    from callscope.streaming.steps import start_step_stream
    live = str(tmp_path / "live")
    stage(split_steps, live, "step_logs", PARTS)
    query, job = start_call_summary_stream(spark, live, str(tmp_path / "calls"), "1 second",
                                           max_files_per_trigger=2)
    dq, dedup = start_step_stream("dedup", spark, live, str(tmp_path / "dedup"), "1 second")
    try:
        query.processAllAvailable()
        dq.processAllAvailable()
    finally:
        query.stop()
        dq.stop()
    whole = spark.read.parquet(os.path.join(split_steps, "step_logs.parquet"))
    assert rows_of(job.summary()) == rows_of(call_ops.call_summary(whole))
    assert rows_of(dedup.records()) == rows_of(whole.select(*STEP_COLUMNS).distinct())


def test_late_steps_follow_path_order_whatever_landed_first(spark, data_root, tmp_path):
    full = str(tmp_path / "all")
    paths = split_table(data_root, "step_logs", full)
    in_order = rows_of(s_steps.stream_late_steps(spark, full, path=str(tmp_path / "a")))
    for i, p in enumerate(reversed(paths)):
        os.utime(p, (time.time() - 500 + i * 10,) * 2)
    assert in_order and rows_of(s_steps.stream_late_steps(spark, full, path=str(tmp_path / "b"), max_files_per_trigger=3)) == in_order


def test_streamed_bulk_load_restarts_without_loading_a_line_twice(spark, data_root, tmp_path):
    from callscope.streaming.cells import CellTextLoader, stream_bulk_load_cells
    full, live, state = str(tmp_path / "all"), str(tmp_path / "live"), str(tmp_path / "state")
    split_table(data_root, "cell_lines", full)
    stage(full, live, "cell_lines", 2)
    stream_bulk_load_cells(spark, live, path=state, max_files_per_trigger=1)
    stage(full, live, "cell_lines", PARTS)
    out = stream_bulk_load_cells(spark, live, path=state, max_files_per_trigger=1)
    assert rows_of(out) == rows_of(stream_bulk_load_cells(spark, full, path=str(tmp_path / "once")))
    rejects = lambda path: rows_of(CellTextLoader(spark, path).rejects())
    assert rejects(state) == rejects(str(tmp_path / "once"))


def test_summaries_and_alerts_are_delivered_once_and_corrected(spark, tmp_path, monkeypatch):
    """Made-up records of three calls in five files, with folders merged every two batches."""
    monkeypatch.setattr(state, "MERGE_EVERY", 2)
    hour = 3_600_000
    files = [[("a", "01", 0, 1, "000"), ("a", "21", 5, 9, "000"), ("b", "01", 10, 11, "000")],
             [("a", "21", 5, 9, "000"), ("c", "01", 2 * hour, 2 * hour, "000")],  # a re-sent copy; b has been stuck for an hour
             [("b", "21", 20, 30, "000"), ("a", "22", 5, 7, "999")],  # b ended in time after all; a gets another row and status
             [("c", "31", 2 * hour + 1, 2 * hour + 2, None)],
             [("a", "01", -5, 1, "000")]]
    live = tmp_path / "live" / "step_logs.parquet"
    live.mkdir(parents=True)
    summaries, alerts = str(tmp_path / "summaries"), str(tmp_path / "alerts")
    for i, rows in enumerate(files):
        pq.write_table(steps(spark, rows).toArrow(), str(live / f"part-{i}.parquet"))
        summary = stream_call_summary(spark, str(tmp_path / "live"), path=summaries)
        stuck = s_steps.stream_stuck_calls(spark, str(tmp_path / "live"), path=alerts)
        arrived = steps(spark, [r for f in files[:i + 1] for r in f])
        assert rows_of(summary) == rows_of(call_ops.call_summary(arrived))
        assert {r.tran_seq for r in stuck.collect()} == ({"b"} if i == 0 else {"b", "c"} if i == 1 else {"c"})
    log = spark.read.parquet(f"{summaries}/delivered/batches")
    changes = sorted((r.batch_id, r.tran_seq, r.latency_ms, r.status_code, r.change) for r in log.collect())
    assert changes == [(0, "a", 9, "000", 1), (2, "a", 7, "999", 1), (2, "a", 9, "000", -1), (2, "a", 9, "999", 1), (2, "b", 20, "000", 1),
                       (4, "a", 7, "999", -1), (4, "a", 9, "999", -1), (4, "a", 12, "999", 1), (4, "a", 14, "999", 1)]
    sent = spark.read.parquet(f"{alerts}/alerts/batches")
    assert sorted((r.tran_seq, r.change) for r in sent.collect()) == [("b", -1), ("b", 1), ("c", 1)]
    assert os.path.isdir(f"{summaries}/calls/merged/upto=3")


def test_a_replayed_batch_replaces_what_it_delivered(spark, tmp_path):
    job = CallSummaryStream(spark, str(tmp_path))
    first, second = steps(spark, [("a", "01", 0, 1, "000"), ("a", "21", 5, 9, "000")]), steps(spark, [("b", "01", 0, 1, "000"), ("b", "21", 5, 9, "000")])
    for batch_id, batch in ((0, first), (1, second), (1, second)):
        job(batch, batch_id)
    assert rows_of(job.summary()) == rows_of(call_ops.call_summary(first.union(second)))
    assert spark.read.parquet(f"{tmp_path}/delivered/batches").count() == 2
