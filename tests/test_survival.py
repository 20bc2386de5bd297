"""Survival curve and rate ratios on hand-worked rows, made up for the test."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from cohortlens.operators import survival as V


def _curve(spark, rows, **kw):
    times = spark.createDataFrame(rows, "id long, days int, event boolean")
    return [tuple(r) for r in V.survival_curve(times, **kw).orderBy("days").collect()]


@pytest.mark.parametrize("range_days", [1, 7, 365])
def test_survival_with_ties_and_patients_never_retested(spark, range_days):
    # Ten patients: two never retested, an event and a censoring on the same day, two events on one day.
    rows = [(1, 0, False), (2, 0, False), (3, 5, True), (4, 5, False), (5, 9, True), (6, 9, True), (7, 20, False), (8, 400, True),
            (9, 800, False), (10, 800, False)]
    got = _curve(spark, rows, range_days=range_days)
    after_5, after_9 = 7 / 8, 7 / 8 * 4 / 6
    want = [(0, 10, 0, 2, 1.0), (5, 8, 1, 1, after_5), (9, 6, 2, 0, after_9), (20, 4, 0, 1, after_9), (400, 3, 1, 0, after_9 * 2 / 3),
            (800, 2, 0, 2, after_9 * 2 / 3)]
    assert [r[:4] for r in got] == [r[:4] for r in want]
    assert [r[4] for r in got] == pytest.approx([r[4] for r in want])


def test_survival_ends_at_zero_and_of_nobody(spark):
    assert _curve(spark, [(1, 3, True), (2, 700, True)]) == [(3, 2, 1, 0, 0.5), (700, 1, 1, 0, 0.0)]
    assert _curve(spark, []) == []


def test_time_runs_to_the_first_detection_or_the_last_test(spark):
    day = dt.date.fromisoformat
    patients = spark.createDataFrame([(1, day("2015-01-01"), day("2016-01-01")), (2, day("2015-01-01"), day("2015-01-31")),
                                      (3, day("2015-01-01"), day("2015-01-01"))], "id long, SVR12_date date, maxlbdt_conf date")
    found = spark.createDataFrame([(1, day("2015-01-11"))], "id long, detect_date date")
    rows = {r.id: (r.days, r.event) for r in V.time_to_detection(patients, found).collect()}
    assert rows == {1: (10, True), 2: (30, False), 3: (0, False)}


FACTORS = "days int, event boolean, sex string, trrt string, agegrl string"


def test_rate_ratios_are_at_the_minimum(spark):
    rng = np.random.default_rng(5)
    rows = [(int(rng.integers(0, 900)), bool(rng.random() < (0.3 if s == "M" else 0.1)), s, t, a)
            for s in ("F", "M") for t in ("HETERO", "IDU", None) for a in ("<40", "60+") for _ in range(25)]
    found = V.rate_ratios(spark.createDataFrame(rows, FACTORS)).collect()
    ratio = {(r.factor, r.value): r.rate_ratio for r in found}
    assert len(found) == len(ratio) == 7
    assert all(ratio[x] == 1 for x in (("sex", "F"), ("trrt", "HETERO"), ("agegrl", "<40"))) and ratio["sex", "M"] > 1.5
    kept = [r for r in rows if r[0] > 0]
    rate = np.array([ratio["sex", r[2]] * ratio["trrt", r[3]] * ratio["agegrl", r[4]] * r[0] for r in kept])
    event = np.array([r[1] for r in kept], float)
    expected = rate * event.sum() / rate.sum()  # the baseline rate makes expected events equal all events
    for r in found:
        own = np.array([x[2 + ("sex", "trrt", "agegrl").index(r.factor)] == r.value for x in kept])
        assert (r.patients, r.events) == (own.sum(), event[own].sum())
        if r.rate_ratio != 1:  # the slope in this coefficient is 0
            assert (expected - event)[own].sum() + np.log(r.rate_ratio) == pytest.approx(0, abs=1e-6)


def test_rate_ratios_without_events_or_reference_values(spark):
    rows = [(10, False, "F", None, "<40"), (0, True, "M", "IDU", "<40")]
    assert V.rate_ratios(spark.createDataFrame(rows, FACTORS)).collect() == []
    only = V.rate_ratios(spark.createDataFrame([(10, True, "M", "IDU", None), (99, False, "M", "IDU", None)], FACTORS)).collect()
    assert {(r.factor, r.value) for r in only} == {("sex", "M"), ("trrt", "IDU"), ("agegrl", None)}
    assert all(abs(r.rate_ratio - 1) < 1e-6 for r in only)  # nothing to compare with
