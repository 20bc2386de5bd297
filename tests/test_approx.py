"""Approximate reports against exact brute-force values on the small tables."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from cohortlens.plans import reports as R
from cohortlens.sources.tables import ClinicTables


def _within_rank(values: list[float], estimate: float, p: float, tolerance: float) -> bool:
    """True when ``estimate`` sits within ``tolerance * n`` ranks of the p-th quantile."""
    values = sorted(values)
    n = len(values)
    lo, hi = bisect.bisect_left(values, estimate), bisect.bisect_right(values, estimate)
    target = p * n
    return lo - tolerance * n - 1 <= target <= hi + tolerance * n + 1


def test_result_quantiles(spark, tables_dir):
    got = {r["investigationid"]: r for r in R.approx_result_quantiles(spark, tables_dir).collect()}
    vs = ClinicTables(spark, tables_dir).visitstandard.where(F.col("result_num").isNotNull())
    exact: dict[int, list[float]] = {}
    for r in vs.select("investigationid", "result_num").collect():
        exact.setdefault(r[0], []).append(r[1])
    assert set(got) == set(exact)
    for code, values in exact.items():
        assert got[code]["n"] == len(values)
        assert _within_rank(values, got[code]["p50"], 0.5, 1e-3)
        assert _within_rank(values, got[code]["p90"], 0.9, 1e-3)


def test_followup_quantiles(spark, tables_dir):
    row = R.approx_followup_quantiles(spark, tables_dir).first()
    values = [r[0] for r in R.cured_cohort(spark, tables_dir).select("followup_time_years").collect()
              if r[0] is not None]
    assert row["n"] == len(values)
    for p, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
        assert _within_rank(values, row[name], p, 1e-3)


def test_patients_per_test(spark, tables_dir):
    got = {r["vid"]: r["patients"] for r in R.approx_patients_per_test(spark, tables_dir).collect()}
    labs = R.lab_events(spark, tables_dir)
    exact = {r[0]: r[1] for r in labs.groupBy("vid").agg(F.countDistinct("id")).collect()}
    assert set(got) == set(exact)
    for vid, n in exact.items():
        assert abs(got[vid] - n) <= max(2, 0.08 * n), (vid, got[vid], n)
