"""Measurements read from result texts, follow-up at its edges, and changes between cohorts."""

from __future__ import annotations

import datetime as dt

import pytest

from cohortlens.functions.measurements import measurement
from cohortlens.operators import epidemiology as EP
from cohortlens.operators.audit import cohort_changes
from cohortlens.plans import reports as R

NOTHING = (None, None, None, None)
# Result texts made up for the test: genotype, sign, value, unit.
TEXTS = {
    "3a 1,200 IU/mL": ("3a", None, 1200.0, "iu/ml"),
    "< 15": (None, "<", 15.0, None),
    "12,5": (None, None, 12.5, None),
    "1.2E+5": (None, None, 120000.0, None),
    "3+": NOTHING,
    "1 234 567copies/ml": (None, None, 1234567.0, "copies/ml"),
    "1,200,000.5": (None, None, 1200000.5, None),
    "0,200": (None, None, 0.2, None),
    "1234,567": (None, None, 1234.567, None),
    "1,2005": (None, None, 1.2005, None),
    "1,200 000": NOTHING,
    "1B Detected, >  40 %": ("1b", ">", 40.0, "%"),
    "detected150": (None, None, 150.0, None),
    "3a": (None, None, 3.0, "a"),
    "9a 10": NOTHING,
    "12 cells/mm3": (None, None, 12.0, "cells/mm3"),
    "5 log10": NOTHING,
    "12e5+": NOTHING,
    "5.": NOTHING,
    "not detected": NOTHING,
    "": NOTHING,
}


def test_measurements(spark):
    rows = spark.createDataFrame([(t,) for t in TEXTS], "result string").withColumns(measurement("result")).collect()
    assert {r.result: (r.genotype, r.sign, r.value, r.unit) for r in rows} == TEXTS


def test_each_day_has_one_status(spark):
    day = dt.date
    spans = spark.createDataFrame([
        (1, day(2020, 1, 1), day(2021, 1, 1), day(2020, 1, 11)),  # positive after 10 days, cured after 20 more, dies after 5 more
        (2, day(2020, 1, 1), day(2020, 1, 1), None),  # dies on the day of the first test
        (3, day(2020, 1, 1), day(2020, 1, 1), None),  # died before it
    ], "id long, first_day date, last_day date, positive_day date")
    deaths = spark.createDataFrame([(1, day(2020, 2, 5)), (2, day(2020, 1, 1)), (3, day(2019, 1, 1))], "id long, lddate date")
    cures = spark.createDataFrame([(1, day(2020, 1, 31))], "id long, SVR12_date date")
    rows = {r.status: (r.patients, r.deaths, round(r.person_years * 365.25)) for r in EP.mortality_by_status(spans, deaths, cures).collect()}
    assert rows == {"negative": (2, 1, 10), "positive": (1, 0, 20), "cured": (1, 1, 5)}


def test_infection_on_new_years_day_counts_in_the_new_year(spark):
    spans = spark.createDataFrame([(1, dt.date(2019, 12, 22), dt.date(2021, 1, 1), dt.date(2020, 1, 1))],
                                  "id long, first_day date, last_day date, positive_day date")
    rows = {r.year: (r.patients, r.infections, round(r.person_years * 365.25), r.incidence_rate is None)
            for r in EP.infections_by_year(spans).collect()}
    assert rows == {2019: (1, 0, 10, False), 2020: (1, 1, 0, True)}


def test_changes_explain_the_size_of_the_later_cohort(spark, tables_dir):
    now = R.cured_cohort_per_patient(spark, tables_dir).cache()
    assert cohort_changes(now, now).count() == 0
    ids = sorted(r.id for r in now.select("id").collect())
    if len(ids) < 2:
        pytest.skip("too few cured patients")
    earlier = now.where(f"id != {ids[0]}").selectExpr(*[f"if(id = {ids[1]}, -1.0D, {c}) as {c}" if c == "followup_time_years" else c
                                                        for c in now.columns])
    found = {r.id: r.change for r in cohort_changes(earlier, now).collect()}
    assert found == {ids[0]: "joined", ids[1]: "changed"}
    assert {r.id: r.change for r in cohort_changes(now, earlier).collect()} == {ids[0]: "left", ids[1]: "changed"}
