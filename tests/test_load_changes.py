"""Lasting changes of load: planted ones are found, steady histories stay quiet."""

import datetime as dt

import numpy as np

from talentflow.operators.loadchanges import change_days, load_change_points

SCHEMA = "run_id string, query_term string, status string, started_at timestamp, records_loaded int"


def test_steady_histories_stay_quiet():
    rng = np.random.default_rng(3)
    false = sum(len(change_days(rng.poisson(rng.integers(1, 200), 300).astype(float))) for _ in range(200))
    assert false <= 4  # in 60,000 days
    assert change_days(np.full(400, 20.0)) == [] and change_days(np.zeros(50)) == [] and change_days(np.array([])) == []
    single = np.full(100, 50.0)
    single[40] = 0
    assert change_days(single) == []


def test_planted_shifts_are_found():
    rng = np.random.default_rng(4)
    for _ in range(100):
        first, second = rng.integers(20, 80, 2)
        low, high = 40, 80
        loads = np.concatenate([rng.poisson(low, first), rng.poisson(high, second), rng.poisson(low, 40)]).astype(float)
        found = change_days(loads)
        assert len(found) == 2
        for (start, certain), planted in zip(found, (first, first + second)):
            assert abs(start - planted) <= 3 and planted <= certain <= planted + 8


def test_changes_by_term(spark):
    noon = dt.datetime(2024, 1, 1, 12)
    rows = [(f"{term}{day}-{i}", term, "SUCCESS", noon + dt.timedelta(days=day), (30 if day < 20 or term == "steady" else 90) + i)
            for term in ("grows", "steady", None) for day in range(40) for i in (-1, 0, 1)]
    rows += [("x", "grows", "FAILED", noon, 10_000), ("y", "grows", "SUCCESS", None, 10_000), ("z", "short", "SUCCESS", noon, None)]
    found = load_change_points(spark.createDataFrame(rows + rows[:5], SCHEMA)).collect()
    assert {r["query_term"] for r in found} == {"grows", None} and len(found) == 2
    for r in found:
        assert r["changed_on"] == dt.date(2024, 1, 21) and r["certain_on"] <= dt.date(2024, 1, 25)
        assert abs(r["level_before"] - 30) < 0.5 and r["level_after"] == 90
    assert load_change_points(spark.createDataFrame([], SCHEMA)).count() == 0
