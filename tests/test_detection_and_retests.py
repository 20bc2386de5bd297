"""Incidence to first detection and retest intervals on hand-worked rows, made up for the test."""

from __future__ import annotations

import datetime as dt

from cohortlens.operators import statistics as ST
from cohortlens.operators import summaries as S
from cohortlens.operators.graph import connected_components
from cohortlens.plans.exports import render_text

DAYS = """id long, labdate date, cured boolean,
          positive struct<vid: int, rslttxt: string, labcenter: int, cls: string, token: string>"""


def _day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def _tables(spark):
    hit = (376, "540", 1, "Positive", "540")
    days = spark.createDataFrame([
        (1, _day("2015-01-01"), True, None), (1, _day("2016-01-01"), False, hit), (1, _day("2017-01-01"), True, None),
        (2, _day("2015-01-01"), True, hit), (2, _day("2015-01-11"), False, None), (2, _day("2018-01-01"), False, None),
        (3, _day("2015-01-01"), True, None)], DAYS)
    cohort = spark.createDataFrame(
        [(1, _day("2015-01-01"), _day("2017-01-01"), "Male"), (1, _day("2015-01-01"), _day("2017-01-01"), "Male"),
         (2, _day("2015-01-01"), _day("2018-01-01"), "Male"), (3, _day("2015-01-01"), _day("2015-01-01"), None)],
        "id long, SVR12_date date, maxlbdt_conf date, sex string")
    return cohort, days


def test_time_at_risk_ends_at_first_detection(spark):
    cohort, days = _tables(spark)
    row = ST.incidence_to_first_detection(cohort, S.first_detection_after_cure(days)).first()
    assert (row.patients, row.events, row.person_years, row.incidence_rate) == (3, 1, 4.0, 25.0)
    none = ST.incidence_to_first_detection(cohort.limit(0), S.first_detection_after_cure(days)).first()
    assert tuple(none) == (0, 0, 0.0, None)


def test_retest_intervals(spark):
    cohort, days = _tables(spark)
    rows = {r.value: tuple(r)[2:] for r in ST.retest_intervals(cohort, S.days_after_cure(days), ("sex",)).collect()}
    assert rows == {"Male": (2, 2, 4, 276.25, 365.5, 546.0), None: (1, 0, 0, None, None, None)}


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(200)], "a long, b long")
    rows = connected_components(chain).collect()
    assert len(rows) == 201 and {r.component for r in rows} == {0}


def test_numbers_are_written_without_exponent(spark):
    rows = render_text(spark.createDataFrame([(12345678.9, " a "), (1e-5, None), (3.0, "b")], "x double, y string")).collect()
    assert [tuple(r) for r in rows] == [("12345678.9", " a "), ("0.00001", None), ("3", "b")]
