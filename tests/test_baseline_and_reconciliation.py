"""Values at cure, the table of characteristics and registry matching, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from cohortlens.operators import baseline as B
from cohortlens.operators import cascade as C
from cohortlens.operators import reconciliation as RC
from cohortlens.operators import statistics as ST
from cohortlens.operators import summaries as S
from cohortlens.plans import reports as R
from cohortlens.session import materialize

DAY = dt.date(2020, 1, 1)


def _least(*values):
    """Sort key in which NULL comes first."""
    return tuple((v is not None, v if v is not None else 0) for v in values)


def test_baseline_equals_brute_force(spark):
    rng = random.Random(1)
    stamp = lambda k: None if k is None else dt.datetime(2020, 1, 1) + dt.timedelta(days=k, hours=rng.randint(0, 23))
    cured = [(i, DAY + dt.timedelta(days=i % 9)) for i in range(40)]
    patient = [(100 + i, i % 50 if i % 7 else None, None) for i in range(120)]  # several records for a number, some without
    visit = [(i, 100 + rng.randint(0, 125)) for i in range(500)]
    labs = [(rng.randint(0, 520), rng.choice([151, 157, 376, 999]), stamp(rng.choice([None, *range(12)])), rng.choice([None, 1.0, 2.0, 3.0]),
             rng.choice([None, "a", "é", "b"])) for _ in range(3000)]
    drugs = [(100 + rng.randint(0, 125), stamp(rng.choice([None, *range(12)])), stamp(rng.choice([None, 1])), rng.choice([300, 301, 399]))
             for _ in range(600)]
    tables = [spark.createDataFrame(rows, schema) for rows, schema in (
        (cured, "id long, SVR12_date date"), (patient, "patientid long, regnum long, pin string"), (visit, "visitid long, patientid long"),
        (labs * 2, "visitid long, investigationid long, startdate timestamp_ntz, result_num double, result string"),
        ([(151, "CD4"), (157, "VL"), (376, "PCR")], "investigationid long, name string"),
        ([(*d, None, None, None, None) for d in drugs], "patientid long, arvgetdate timestamp_ntz, createdate timestamp_ntz, "
         "arvcombinationid long, arvstatusid int, personellid int, by_effects string, docvisittypeid int"),
        ([(300, "A+B"), (301, "C+D")], "codeid long, code string"))]
    found = {r.id: tuple(r)[1:] for r in B.baseline_at_cure(*tables).collect()}
    number, owner = {p[0]: p[1] for p in patient}, dict(visit)
    want = {}
    for i, cure in cured:
        own = [(s.date(), x, t, code) for v, code, s, x, t in labs if s and number.get(owner.get(v)) == i and s.date() <= cure]
        cd4 = max((r[:2] for r in own if r[3] == 151 and r[1] is not None), default=(None, None))
        load = max((r[:3] for r in own if r[3] == 157), key=lambda r: _least(*r), default=(None, None, None))
        drug = max(((g.date(), c, {300: "A+B", 301: "C+D"}[code]) for p, g, c, code in drugs
                    if g and code != 399 and number.get(p) == i and g.date() <= cure), key=lambda r: _least(*r[:2], r[2]), default=(None,) * 3)
        want[i] = (cure, cd4[1], cd4[0], load[1], load[2], load[0], drug[2], drug[0])
    assert found == want
    assert sum(v[1] is not None for v in want.values()) > 20 and any(v[5] and v[3] is None for v in want.values())


def test_characteristics_add_up(spark):
    rows = [("F", None, "Pozitive", 30, 400.0), ("F", "A", "Negative", 40, None), ("M", "A", None, 50, 100.0), ("M", "A", "Negative", None, None)]
    patients = spark.createDataFrame(rows, "sex string, regimen string, lsrslt_conf string, age int, cd4 double")
    found = {(r.population, r.characteristic, r.level): tuple(r)[3:] for r in B.characteristics(patients, ("sex", "regimen"), ("age", "cd4")).collect()}
    assert found["all", "sex", "F"] == (2, 50.0, None, None, None)
    assert found["all", "regimen", None] == (1, 25.0, None, None, None)
    assert found["all", "age", None] == (3, 75.0, 35.0, 40.0, 45.0)
    assert found["not reinfected", "cd4", None] == (1, pytest.approx(100 / 3), 100.0, 100.0, 100.0)
    assert found["reinfected", "age", None] == (1, 100.0, 30.0, 30.0, 30.0)
    for population in ("all", "reinfected", "not reinfected"):
        for name in ("sex", "regimen"):
            assert sum(v[1] for k, v in found.items() if k[:2] == (population, name)) == pytest.approx(100)
    assert B.characteristics(patients.limit(0), ("sex",), ("age",)).count() == 0


def test_rerun_replaces_the_exported_characteristics(spark, tables_dir, tmp_path):
    for _ in range(2):
        table = R.cohort_characteristics(spark, tables_dir, run_date="2025-06-30", out=str(tmp_path))
    written = spark.read.option("header", True).csv(str(tmp_path / "cohort_characteristics_2025-06-30"))
    assert [p.name for p in tmp_path.iterdir()] == ["cohort_characteristics_2025-06-30"]
    assert written.columns == table.columns and written.count() == table.count() > 0


def test_numbers_are_repaired(spark):
    texts = ["1234567890", " 12 34  ", "12345678901", "123456789012", "ab 12", "", " \n", None, "१२"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(RC.repaired_number("t")).collect()
    assert [r[0] for r in rows] == ["01234567890", "00000001234", "12345678901", "123456789012", "ab12", None, None, None, "१२"]


def test_each_status_of_a_number(spark):
    patient = spark.createDataFrame(
        [(1, 10, "11111111111"), (2, 10, "11111111111"), (3, 20, "02222222222"), (4, 30, "33333333333"), (5, 40, "44444444444"), (6, 30, " "),
         (7, None, None)], "patientid long, regnum long, pin string")
    registry = spark.createDataFrame([(x, "1b") for x in ("11111111111", "1111 1111111", "2222222222", "55555555555", None, "")],
                                     "PID string, Genotype string")
    patients = RC.positive_patients(patient, spark.createDataFrame([(10,), (30,), (30,), (None,)], "id long"))
    assert {tuple(r) for r in RC.reconcile(patients, registry).collect()} == {
        ("11111111111", 2, 2, "linked"), ("02222222222", 1, 1, "repaired"), ("33333333333", 0, 1, "clinic_only"),
        ("55555555555", 1, 0, "registry_only")}  # 444... is neither positive nor registered
    rest = RC.without_number(patients, registry).collect()
    assert sorted((r.origin, r.patientid or 0, r.PID or "") for r in rest) == [("clinic", 6, ""), ("registry", 0, ""), ("registry", 0, "")]


def test_reconciliation_writes_its_side_tables(spark, odd_dir, tmp_path):
    numbers = R.registry_reconciliation(spark, odd_dir, out=str(tmp_path))
    worklist, rest = (spark.read.parquet(str(tmp_path / x)) for x in ("worklist", "without_number"))
    assert worklist.count() == numbers.where("status = 'clinic_only'").count() > 0
    assert rest.where("origin = 'registry' and PID is null").count() > 0


def test_missing_numbers_meet_in_few_rows(spark):
    """Patients and courses without a number all belong together; counts must not pair them one by one."""
    day = "date '2020-01-01'"
    registry = spark.range(4000).selectExpr("cast(null as string) as PID", "if(id % 4 = 0, 'Yes', 'No') as EverPos",
                                            *[f"cast(null as string) as {c}" for c in ("EverViremic", "SVRCheckLate", "Genotype",
                                              "CompletedTreatmentEarly", "CompletedTreatmentLate")],
                                            *[f"{day} as {c}" for c in ("EndDateEarly", "EndDateLate", "End_Date")])
    patients = spark.range(3000).selectExpr("id", "cast(null as string) as pin", "2.5 as followup_time_years", "'Pozitive' as lsrslt_conf")
    linked = materialize(S.registry_link(patients, "pin", C.course_counts(registry)))
    assert linked.count() == 3000
    assert tuple(ST.incidence(linked, weight=C.weight()).first()) == (12_000_000, 12_000_000, 30_000_000.0, 40.0)
    by_evidence = S.registry_link(patients, "pin", C.course_counts(registry, "EverPos"))
    assert by_evidence.count() == 6000
    assert {tuple(r) for r in ST.frequencies(by_evidence, "EverPos", weight=C.weight()).collect()} == {("Yes", 3_000_000), ("No", 9_000_000)}
