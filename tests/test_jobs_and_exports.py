"""The extraction job (schema check, rerun) and the CSV rendering of exports."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import extracts as X
from cohortlens.plans import exports as E
from cohortlens.plans.clinic_extract import clinic_extract
from cohortlens.plans import reports as R
from cohortlens.plans.study import study
from cohortlens.sources.tables import SchemaMismatch, check_schema
from compare import spark_rows


def test_schema_check_names_the_problem(spark):
    df = spark.createDataFrame([(1, "x")], "id int, other string")
    with pytest.raises(SchemaMismatch, match="column id is int, declared bigint"):
        check_schema(df, "lftcntr")
    with pytest.raises(SchemaMismatch, match="missing column regnum"):
        check_schema(spark.createDataFrame([(1,)], "patientid bigint"), "patient")


def test_mistyped_source_stops_before_writing(spark, tables_dir, tmp_path):
    bad = tmp_path / "tables"
    for name in ("patient", "visit", "visitstandard", "investigation", "code", "arvpatient", "visitscreening"):
        df = spark.read.parquet(f"{tables_dir}/{name}.parquet")
        if name == "code":
            df = df.withColumn("codeid", F.col("codeid").cast("string"))
        df.write.parquet(str(bad / f"{name}.parquet"))
    out = tmp_path / "out"
    with pytest.raises(SchemaMismatch):
        clinic_extract(spark, str(bad), str(out))
    assert not out.exists()


def test_rerun_replaces_every_extract(spark, tables_dir, tmp_path):
    out = str(tmp_path / "extracts")
    first = {r["extract"]: r["rows"] for r in clinic_extract(spark, tables_dir, out).collect()}
    again = {r["extract"]: r["rows"] for r in clinic_extract(spark, tables_dir, out).collect()}
    assert first == again
    assert first["lab_events"] == R.lab_events(spark, tables_dir).count()
    assert sorted(os.listdir(out)) == sorted(["visit_history", "lab_events", "dispensing_history",
                                              "vaccination_screenings"])


def test_more_rows_are_deduplicated_in_more_tasks(spark):
    adaptive = "spark.sql.adaptive"
    settings = {"spark.sql.shuffle.partitions": "2", f"{adaptive}.advisoryPartitionSizeInBytes": "100k",
                f"{adaptive}.coalescePartitions.minPartitionSize": "100k", f"{adaptive}.coalescePartitions.parallelismFirst": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        rows = spark.range(200_000).selectExpr("hash(id % 199000) as a", "xxhash64(id % 199000) as b")
        found = X.distinct_rows(rows)
        assert found.rdd.getNumPartitions() > 8
        assert found.count() == rows.distinct().count()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_csv_rendering(spark, tmp_path):
    # Made-up values covering each rendering rule.
    df = spark.createDataFrame(
        [(1, 2.0, 0.5, dt.date(2020, 1, 2), 'a,b', 'say "hi"', None), (2, 1.3, None, None, "line\nbreak", "", "x")],
        "id bigint, a double, b double, d date, s string, q string, n string")
    path = E.write_dated_csv(df, str(tmp_path), "report", "2025-01-31")
    assert path.endswith("report_2025-01-31")
    text = "".join(open(f).read() for f in sorted(glob.glob(f"{path}/part-*.csv")))
    assert text.splitlines()[0] == "id,a,b,d,s,q,n"
    assert '1,2,0.5,2020-01-02,"a,b","say ""hi""",' in text
    assert '2,1.3,,,"line\nbreak",' in text
    back = E.read_csv_text(spark, path, df.columns)
    assert back.count() == 2
    E.write_dated_csv(df.limit(1), str(tmp_path), "report", "2025-01-31")
    assert E.read_csv_text(spark, path, df.columns).count() == 1
    assert os.path.isdir(path)


def test_incidence_exports_are_compressed_and_whole(spark, tables_dir, tmp_path):
    rows = R.incidence_cohort_exports(spark, tables_dir, "2025-06-30", str(tmp_path))
    columns = [c for c in rows.columns if c != "population"]
    for population, name in (("all", "reinfection_incidence"), ("retested", "reinfection_incidence_retested")):
        path = E.dated_folder(str(tmp_path), name, "2025-06-30")
        files = glob.glob(f"{path}/part-*")
        assert files and all(f.endswith(".csv.gz") for f in files)
        written = E.render_text(rows.where(F.col("population") == population).select(*columns))
        assert spark_rows(E.read_csv_text(spark, path, columns), columns) == spark_rows(written, columns)


def test_whole_study_compresses_its_three_exports(spark, tables_dir, tmp_path):
    cohort = R.run_study(study(spark, tables_dir), str(tmp_path), "2025-06-30")
    for name in ("cured_cohort", "reinfection_incidence", "reinfection_incidence_retested"):
        files = glob.glob(f"{tmp_path}/{name}_2025-06-30/part-*")
        assert files and all(f.endswith(".csv.gz") for f in files)
    written = E.read_csv_text(spark, f"{tmp_path}/cured_cohort_2025-06-30", cohort.columns)
    assert spark_rows(written, cohort.columns) == spark_rows(E.render_text(cohort), cohort.columns)
