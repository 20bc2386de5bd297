"""Properties of the study outputs and checks of the physical plans.

* Results do not depend on row order or on how the input is partitioned.
* Follow-up is never negative; a cured patient not retested after cure has none.
* No report evaluates Python, none uses a window but the two that follow time, which order the
  days of one patient or one year, and the test-code filter of the patient summaries reaches the
  Parquet scan.
"""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import extracts as X
from cohortlens.plans.study import Study
from cohortlens.sources.tables import ClinicTables
from compare import spark_rows
from test_reports_match_sql import CASES

TABLES = ("patient", "visit", "visitstandard", "investigation", "registry")


def _shuffled(spark, folder, parts: int, seed: int):
    return {name: spark.read.parquet(f"{folder}/{name}.parquet").orderBy(F.rand(seed)).repartition(parts)
            for name in TABLES}


@pytest.mark.parametrize("parts,seed", [(1, 3), (7, 11)])
def test_order_and_partitioning_do_not_matter(spark, tables_dir, parts, seed):
    plain = Study(ClinicTables(spark, tables_dir))
    mixed = Study(ClinicTables(spark, tables_dir, overrides=_shuffled(spark, tables_dir, parts, seed)))
    for part in ("screening", "confirmation", "cohort"):
        a, b = getattr(plain, part), getattr(mixed, part)
        assert spark_rows(a, a.columns) == spark_rows(b, a.columns), part


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_followup_bounds(spark, tables_dir, odd_dir, folder_name):
    folder = tables_dir if folder_name == "sf0.001" else odd_dir
    cohort = Study(ClinicTables(spark, folder)).cohort
    assert cohort.where(F.col("followup_time_years") < 0).count() == 0
    assert cohort.where((F.col("REinftested") == "Not reinftested")
                        & (F.col("followup_time_years") != 0)).count() == 0


PYTHON_NODES = re.compile(r"PythonUDF|ArrowEvalPython|BatchEvalPython|MapInPandas|MapInArrow|InPandas")
WINDOW_NODES = re.compile(r"\bWindow(GroupLimit)?\b")
OVER_TIME = {"arv_treatment_episodes": "id", "reinfection_free_survival": "span"}  # and what their windows are divided by


@pytest.mark.parametrize("name", sorted(CASES))
def test_plans_stay_in_the_jvm(spark, tables_dir, name):
    plan = CASES[name][0](spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert not PYTHON_NODES.search(plan)
    windows = [line for line in plan.splitlines() if WINDOW_NODES.search(line)]
    if name in OVER_TIME:
        assert windows and all(re.search(rf"\], \[{OVER_TIME[name]}#\d+L?\], \[", line) for line in windows)
    else:
        assert not windows


def test_code_filter_reaches_the_scan(spark, tables_dir):
    plan = Study(ClinicTables(spark, tables_dir)).screening._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "visitstandard.parquet" in line]
    assert scans and all("PushedFilters: [" in s and "In(investigationid, [234,235,237,239,240,376,378,379,380])" in s
                         for s in scans)


def test_lab_extract_keeps_no_rows_of_a_visit_in_memory(spark, tables_dir):
    """A placeholder visit holds very many rows: they are neither sorted by visit nor searched for repeats there."""
    t = ClinicTables(spark, tables_dir)
    events = X.lab_events(t.patient, t.visit, t.visitstandard, t.investigation)
    plan = events._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin [visitid" in plan
    assert plan.rindex("HashAggregate") < plan.index("Exchange")
