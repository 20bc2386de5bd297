"""Enrolment filter at each of its boundaries, on patients made up for the test."""

from __future__ import annotations

import datetime as dt

from cohortlens.operators.patients import eligible_patients

FINE = {"regnum": 5, "regdate": dt.date(2016, 5, 1), "deathfixdate": None, "regionid": 2, "pin": "01234567890"}
KEPT = [{}, {"regdate": dt.date(2014, 1, 1)}, {"regdate": dt.date(2018, 12, 31)}, {"deathfixdate": dt.date(2015, 12, 30)}]
DROPPED = [{"regnum": None}, {"regdate": None}, {"regdate": dt.date(2013, 12, 31)}, {"regdate": dt.date(2019, 1, 1)},
           {"deathfixdate": dt.date(2015, 12, 31)}, {"regionid": 1}, {"regionid": None}, {"pin": "1234567890"}, {"pin": None}]


def test_each_boundary(spark):
    rows = [(i, *(FINE | change).values()) for i, change in enumerate(KEPT + DROPPED)]
    patients = spark.createDataFrame(
        rows, "patientid long, regnum long, regdate date, deathfixdate date, regionid int, pin string")
    assert sorted(r.patientid for r in eligible_patients(patients).collect()) == list(range(len(KEPT)))
