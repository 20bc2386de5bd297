"""Treatment spells and overdue retests on hand-worked rows, made up for the test."""

from __future__ import annotations

import datetime as dt

from cohortlens.operators import followup as FU


def _day(text: str | None) -> dt.date | None:
    return text and dt.date.fromisoformat(text)


def test_treatment_spells(spark):
    rows = [(1, "2020-01-01", 1, "A"), (1, "2020-01-01", 2, "B"), (1, "2020-06-29", 1, "B"), (1, "2020-12-27", 1, "B"), (1, "2021-01-01", 1, "A"),
            (1, "2021-01-01", 1, "A"), (2, "2020-01-01", 1, "A"), (None, "2020-01-01", 1, "A"), (2, None, 1, "A")]
    found = FU.treatment_episodes(spark.createDataFrame([(i, _day(d), c, r) for i, d, c, r in rows], "id long, arvgdate date, arvcrdate int, comb string"))
    assert {(r.id, str(r.start_date), str(r.end_date), r.regimen, r.dispensing_days, r.ended_by) for r in found.collect()} == {
        (1, "2020-01-01", "2020-06-29", "B", 2, "interruption"), (1, "2020-12-27", "2020-12-27", "B", 1, "switch"),
        (1, "2021-01-01", "2021-01-01", "A", 1, None), (2, "2020-01-01", "2020-01-01", "A", 1, None)}


def test_overdue_retests(spark):
    cured = spark.createDataFrame([(i, _day(d), "Negative") for i, d in enumerate(
        ["2019-12-31", "2020-01-01", "2019-01-01", "2019-01-01", "2019-01-01"])], "id long, maxlbdt_conf date, lsrslt_conf string")
    patient = spark.createDataFrame([(10, 0, None), (11, 0, None), (12, 2, "2020-05-05"), (13, 2, None), (14, 4, None)],
                                    "patientid long, regnum long, deathdate string").selectExpr("*", "cast(null as date) as regdate")
    at = dt.datetime(2020, 1, 1)
    visit = spark.createDataFrame([(10, at, at, 1, 7), (11, at, at, 2, 5), (11, dt.datetime(2022, 1, 1), at, 3, 3), (14, None, at, 3, 3)],
                                  "patientid long, visitdate timestamp_ntz, createdate timestamp_ntz, visitcenterid int, doctorid int").selectExpr(
        "*", *[f"cast(null as int) as {c}" for c in ("patstatustid", "tocenterid", "patient_weight", "patient_heigth", "personellid")])
    found = FU.overdue_retests(cured, patient, visit, spark.createDataFrame([(3,), (3,)], "id long"), "2020-12-31").collect()
    assert {(r.id, r.days_since_test, str(r.last_visit), r.centre, r.doctor) for r in found} == {
        (0, 366, "2020-01-01", 2, 5), (4, 730, "None", None, None)}  # the others: tested in time, dead, emigrated
