"""Dates that cannot be right, and what changed between two extractions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.extracts import date_literal


def impossible_dates(rows: DataFrame, date: str, patient: DataFrame, extracted: dt.date | str, visit: DataFrame | None = None) -> DataFrame:
    """Each row of ``rows`` once for every rule that its ``date`` breaks, with ``patientid`` and ``rule``.

    Rules: ``before_birth``, ``after_death`` and ``future``, after the day the data were ``extracted``.
    Rows without a ``patientid`` column belong to the patient of their ``visit``. Rows that lead to
    no patient are left out; equal days and missing dates break no rule.
    """
    held = rows.select(F.struct(*rows.columns).alias("row"), F.to_date(date).alias("day"), "visitid" if visit is not None else "patientid")
    if visit is not None:
        held = held.join(visit.select("visitid", "patientid"), "visitid")
    held = held.join(patient.select("patientid", "birthdate", "deathdate"), "patientid")
    day = F.col("day")
    broken = F.array_compact(F.array(F.when(day < F.col("birthdate"), "before_birth"), F.when(day > F.col("deathdate"), "after_death"),
                                     F.when(day > date_literal(extracted), "future")))
    found = held.select("row", "patientid", F.explode(broken).alias("rule"))
    return found.select("row.*", "rule") if visit is None else found.select("row.*", "patientid", "rule")


def cohort_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Patients who ``joined``, ``left`` or ``changed`` between two cohorts of one row per patient."""
    def side(cohort: DataFrame, name: str) -> DataFrame:
        return cohort.select("id", F.struct(*[c for c in cohort.columns if c != "id"]).alias(name))

    both = side(earlier, "old").join(side(later, "new"), "id", "full")
    change = F.when(F.col("old").isNull(), "joined").when(F.col("new").isNull(), "left").otherwise("changed")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "id", change.alias("change"), F.col("old.lsrslt_conf").alias("old_result"), F.col("new.lsrslt_conf").alias("new_result"),
        F.col("old.followup_time_years").alias("old_followup"), F.col("new.followup_time_years").alias("new_followup"))
