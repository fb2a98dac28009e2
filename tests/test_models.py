"""Learning jobs on small inputs with planted structure (made up for the test)."""

from __future__ import annotations

import random

from callscope.operators import models
from tests.helpers import summary


def planted_summary(spark, days=20, seed=1):
    """Summary rows: svc.bad fails 80% of the time, svc.ok 5%; two caller types."""
    rnd = random.Random(seed)
    rows = []
    for d in range(days):
        for i in range(60):
            svc = "svc.bad" if i % 3 == 0 else "svc.ok"
            caller = f"fast-{i % 5}" if i % 2 == 0 else f"slow-{i % 5}"
            err = rnd.random() < (0.8 if svc == "svc.bad" else 0.05)
            lat = rnd.randint(5, 20) if caller.startswith("fast") else rnd.randint(2000, 4000)
            rows.append((f"t{d}-{i}", "10.0.0.1", svc, "k", caller,
                         f"2026-03-{d + 1:02d} {i % 24:02d}:00:00", lat, "500" if err else "200"))
    return summary(spark, rows)


def test_error_model_beats_chance_on_held_out_days(spark):
    _, scored, metrics = models.train_error_model(models.error_examples(planted_summary(spark)), holdout_days=5)
    assert metrics["auc"] > 0.8
    assert scored.where("held_out").count() == metrics["test_rows"] > 0
    assert scored.count() == 20 * 60


def test_error_model_without_days_to_learn_from(spark):
    examples = models.error_examples(planted_summary(spark))
    for few in (examples.where("false"), examples.where(examples.day == examples.agg({"day": "min"}).first()[0])):
        model, scored, metrics = models.train_error_model(few)
        assert model is None and set(metrics.values()) == {None}
        assert scored.count() == scored.where("held_out AND p_error IS NULL").count() == few.count()


def test_clustering_separates_caller_types(spark):
    out = models.cluster_callers(planted_summary(spark), k=2, seed=3).collect()
    by_type = {}
    for r in out:
        by_type.setdefault(r["service_caller"].split("-")[0], set()).add(r["cluster"])
    assert len(by_type["fast"]) == 1 and len(by_type["slow"]) == 1
    assert by_type["fast"] != by_type["slow"]


def test_forecast_matches_brute_force(spark):
    s = planted_summary(spark, days=10)
    got = models.forecast_next_day(s, half_life_days=3).toPandas()
    pdf = s.toPandas()
    pdf["day"], pdf["hour"] = pdf.call_time.str[8:10].astype(int), pdf.call_time.str[11:13].astype(int)
    weight = {d: 2 ** ((d - 10) / 3) for d in range(1, 11)}
    calls = pdf.groupby(["service_info", "hour", "day"]).tran_seq.nunique().reset_index()
    calls["want"] = calls.tran_seq * calls.day.map(weight) / sum(weight.values())
    merged = got.set_index(["service_info", "hour"]).join(calls.groupby(["service_info", "hour"]).want.sum())
    assert (merged.calls_forecast - merged.want).abs().max() < 1e-9
    assert set(got.forecast_day) == {"2026-03-11"} and set(got.history_days) == {10}
