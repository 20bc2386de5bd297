"""A hand-worked cohort: nine made-up subjects whose expected cohort rows and statistics
were derived by hand from the study rules.

| Subject | Covers |
| 1 | cure at exactly 84 days, then reinfection; age 39 on a band edge |
| 2 | 83 days is too early; the test on the cutoff day is excluded |
| 3 | a NULL result counts as cure; never retested |
| 4 | reinfected and then cleared is not an event; early end date wins; leap day; NULL sex and route |
| 5 | same-day tie gives an event with no follow-up; NULL OR FALSE stays NULL; unmapped route |
| 6 | not in the registry; undated test sorts last in screening; the only minor |
| 7 | no registration number, dropped everywhere |
| 8 | NULL personal number matches NULL registry number |
| 9 | two registry rows give two cohort rows; an unrelated test code is ignored |
"""

from __future__ import annotations

import csv
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import statistics as ST
from cohortlens.operators.patients import minors
from cohortlens.plans.study import Study
from cohortlens.sources.tables import ClinicTables

# Made-up rows for the test; an empty field is NULL.
PATIENT = """regnum,pin,genderid,transferid,birthdate
1,P1,4,47,1985-06-01
2,P2,5,48,1984-12-31
3,P3,4,49,1965-01-01
4,P4,,,1964-01-01
5,P5,4,99,1975-01-01
6,P6,5,47,2010-01-01
,P7,4,47,2012-01-01
8,,5,48,1990-01-01
9,P9,4,47,1970-01-01"""

LABS = """id,labdate,vid,rslttxt
1,2019-01-10,234,positive
1,2019-02-01,376,540000 IU/ml
1,2020-03-25,376,negative
1,2022-03-25,376,1200 IU/ml
2,2020-03-24,376,negative
2,2020-07-01,376,negative
2,2024-01-01,376,negative
2,2024-12-31,376,9000 IU/ml
3,2019-01-01,234,+
3,2020-06-01,376,
4,2020-02-29,379,negative
4,2021-01-01,379,800 IU/ml
4,2022-03-01,379,negative
5,2020-06-01,376,negative
5,2020-06-01,378,100 IU/ml
6,2020-01-01,376,positive
6,2021-01-01,376,negative
6,,234,positive
8,2021-01-01,380,negative
8,2022-01-01,380,negative
9,2021-01-01,376,negative
9,2021-07-02,376,negative
9,2023-01-01,151,900"""

REGISTRY = """PID,CompletedTreatmentEarly,CompletedTreatmentLate,EndDateEarly,EndDateLate,End_Date
P1,Complete,,2020-01-01,,
P2,,Complete,,2020-01-01,
P3,Stopped,Stopped,,,2020-01-01
P4,Complete,Complete,2019-01-01,2021-06-01,
P5,Stopped,,2020-01-01,,
,Complete,,2020-01-01,,
P9,Complete,,2020-01-01,,
P9,Complete,,2020-06-01,,"""

EXPECTED = """id,HCVtrtEnddateF,HCVSVR12beanch,maxlbdt_conf,followup_time_years,HCVtrt_Final,lsrslt_conf,sex,trrt,agegrl,age,REinftested
1,2020-01-01,2020-03-25,2022-03-25,2.0,Complete,Pozitive,M,IDU,<40,39,REinftested
2,2020-01-01,2020-03-25,2024-01-01,3.5,Complete,Negative,F,HETERO,40-49,40,REinftested
3,2020-01-01,2020-03-25,2020-06-01,0.0,NotComplete,Negative,M,HOMO,50-59,59,Not reinftested
4,2019-01-01,2019-03-26,2022-03-01,2.0,Complete,Negative,,gg,60+,60,REinftested
5,2020-01-01,2020-03-25,2020-06-01,0.0,,Pozitive,M,hhh,40-49,49,Not reinftested
8,2020-01-01,2020-03-25,2022-01-01,1.0,Complete,Negative,F,HETERO,<40,34,REinftested
9,2020-01-01,2020-03-25,2021-07-02,0.5,Complete,Negative,M,IDU,50-59,54,REinftested
9,2020-06-01,2020-08-24,2021-07-02,0.5,Complete,Negative,M,IDU,50-59,54,REinftested"""


def frame(spark, text: str, ddl: str):
    schema = spark.createDataFrame([], ddl).schema
    kinds = {f.name: f.dataType.simpleString() for f in schema.fields}
    reader = csv.DictReader(io.StringIO(text))
    rows = []
    for rec in reader:
        out = []
        for f in schema.fields:
            v = rec.get(f.name, "")
            if v == "" or v is None:
                out.append(None)
            elif kinds[f.name] == "date":
                out.append(dt.date.fromisoformat(v))
            elif kinds[f.name] in ("bigint", "int"):
                out.append(int(v))
            elif kinds[f.name] == "double":
                out.append(float(v))
            else:
                out.append(v)
        rows.append(tuple(out))
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def study(spark):
    patient = frame(spark, PATIENT, "regnum bigint, pin string, fname string, lname string, genderid int, "
                                    "transferid int, birthdate date, "
                                    "regdate date, deathdate date") \
        .withColumn("patientid", F.coalesce("regnum", F.lit(7)).cast("bigint"))
    labs = frame(spark, LABS, "id bigint, pn string, labdate date, rslt double, rslttxt string, vid bigint, "
                              "vnm string, labcenter int")
    registry = frame(spark, REGISTRY, "PID string, EverPos string, EverViremic string, SVRCheckLate string, "
                                      "CompletedTreatmentEarly string, CompletedTreatmentLate string, "
                                      "TreatmentStartDateEarly date, TreatmentStartDateLate date, EndDateEarly date, "
                                      "EndDateLate date, End_Date date, Genotype string")
    return Study(ClinicTables(spark, "unused", overrides={"patient": patient, "registry": registry}),
                 labs_override=labs)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_cohort_rows(spark, study):
    want = frame(spark, EXPECTED, "id bigint, HCVtrtEnddateF date, HCVSVR12beanch date, maxlbdt_conf date, "
                                  "followup_time_years double, HCVtrt_Final string, lsrslt_conf string, sex string, "
                                  "trrt string, agegrl string, age int, REinftested string")
    cols = want.columns
    assert _rows(study.cohort, cols) == _rows(want, cols)
    assert {r["SVR12"] for r in study.cohort.collect()} == {"SVR12"}


def test_incidence(study):
    whole = ST.incidence(study.cohort).first()
    assert (whole["rows"], whole["events"], whole["person_years"]) == (8, 2, 9.5)
    assert whole["incidence_rate"] == pytest.approx(21.0526, abs=1e-4)
    again = ST.incidence(study.cohort, where=ST.retested()).first()
    assert (again["rows"], again["events"], again["person_years"]) == (6, 1, 9.5)
    assert again["incidence_rate"] == pytest.approx(10.5263, abs=1e-4)


@pytest.mark.parametrize("col,where,median,iqr", [
    ("age", None, 51.5, 15.5),
    ("followup_time_years", None, 0.75, 1.625),
    ("followup_time_years", "positive", 1.0, 1.0),
])
def test_median_iqr(study, col, where, median, iqr):
    cond = F.col("lsrslt_conf") == "Pozitive" if where else None
    got = {(r["m"], r["i"]) for r in ST.with_median_iqr(study.cohort, col, "m", "i", where=cond).collect()}
    assert got == {(median, iqr)}


def test_retested_by_sex(study):
    got = {r["sex"]: r["n"] for r in ST.frequencies(study.cohort.where(ST.retested()), "sex").collect()}
    assert got == {"F": 2, "M": 3, None: 1}


def test_only_minor(study):
    assert [r["regnum"] for r in minors(study.tables.patient).collect()] == [6]


def test_one_row_per_subject_switch(spark, study):
    from dataclasses import replace

    one = Study(study.tables, replace(study.cfg, one_row_per_subject=True), labs_override=study.labs)
    rows = one.cohort.collect()
    assert sorted(r["id"] for r in rows) == [1, 2, 3, 4, 5, 8, 9]
    assert [r["HCVtrtEnddateF"] for r in rows if r["id"] == 9] == [dt.date(2020, 1, 1)]
