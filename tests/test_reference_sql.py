"""Every query with a reference SQL statement equals it, on the smallest and the odd tables."""

from __future__ import annotations

import pytest

from callscope.plans import alerts, calls, cell_text, cells, incremental, ledger, reports, settlement, templates, typed, history
from callscope.streaming import calls as s_calls
from callscope.streaming import cells as s_cells
from callscope.streaming import steps as s_steps
from tests.conftest import duck_rows, odd_folder, rows_of


def _pairs():
    out = []
    for mod in (alerts, calls, cells, ledger, incremental, cell_text, typed, templates, reports, settlement, history):
        for name in dir(mod):
            if name.endswith("_SQL") and name.lower()[:-4] in dir(mod):
                fn = getattr(mod, name.lower()[:-4])
                if callable(fn) and isinstance(getattr(mod, name), str):
                    out.append((f"{mod.__name__.split('.')[-1]}.{name.lower()[:-4]}", fn, getattr(mod, name)))
    out.append(("cell_text.export_cell_text", cell_text.export_cell_text, cell_text.EXPORT_CELL_TEXT_SQL))
    for mod in (s_calls, s_cells, s_steps):
        for name in dir(mod):
            if name.startswith("STREAM_") and name.endswith("_SQL"):
                out.append((f"streaming.{name.lower()[:-4]}", getattr(mod, name.lower()[:-4]), getattr(mod, name)))
    return sorted({p[0]: p for p in out}.values())


PAIRS = _pairs()
FAST = [p for p in PAIRS if not p[0].startswith("streaming.")]


def test_pairs_found():
    assert len(PAIRS) > 60


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,fn,sql", FAST, ids=[p[0] for p in FAST])
def test_query_equals_reference_sql(spark, data_root, folder, name, fn, sql):
    root = f"{data_root}/{folder if folder != 'odd' else odd_folder(data_root)}"
    df = fn(spark, root)
    cols, want = duck_rows(root, sql)
    assert df.columns == cols
    assert rows_of(df) == want


STREAMS = [p for p in PAIRS if p[0].startswith("streaming.")]


@pytest.mark.parametrize("name,fn,sql", STREAMS, ids=[p[0] for p in STREAMS])
def test_drained_stream_equals_reference_sql(spark, data_root, name, fn, sql):
    root = f"{data_root}/{odd_folder(data_root)}"
    df = fn(spark, root)
    cols, want = duck_rows(root, sql)
    assert df.columns == cols
    assert rows_of(df) == want
