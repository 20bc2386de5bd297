"""Patients in care: spells of antiretroviral treatment, and cured patients overdue for a retest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.extracts import date_literal, visit_history


def treatment_episodes(dispensings: DataFrame, most_days: int = 180) -> DataFrame:
    """Unbroken spells on one regimen, from the rows of :func:`~cohortlens.operators.extracts.dispensing_history`.

    A spell goes on while the next dispensing has the same regimen and comes within ``most_days``.
    ``ended_by`` says what the next dispensing after it shows: a ``switch`` or an ``interruption``.
    Of several dispensings on a day, the last entered counts.
    """
    days = (dispensings.where("id is not null and arvgdate is not null").groupBy("id", F.col("arvgdate").alias("day"))
            .agg(F.max(F.struct("arvcrdate", "comb")).alias("last")).select("id", "day", F.col("last.comb").alias("regimen")))
    order = Window.partitionBy("id").orderBy("day")
    goes_on = F.lag("regimen").over(order).eqNullSafe(F.col("regimen")) & (F.datediff("day", F.lag("day").over(order)) <= most_days)
    marked = days.withColumns({"new": (~F.coalesce(goes_on, F.lit(False))).cast("int"),
                               "next": F.lead(F.struct("regimen")).over(order)})
    spells = marked.withColumn("spell", F.sum("new").over(order)).groupBy("id", "spell").agg(
        F.min("day").alias("start_date"), F.max("day").alias("end_date"), F.first("regimen").alias("regimen"),
        F.count("*").alias("dispensing_days"), F.max_by("next", "day").alias("next"))
    ended = F.when(F.col("next").isNotNull(), F.when(F.col("next.regimen").eqNullSafe(F.col("regimen")), "interruption").otherwise("switch"))
    return spells.select("id", "start_date", "end_date", "regimen", "dispensing_days", ended.alias("ended_by"))


def overdue_retests(cured: DataFrame, patient: DataFrame, visit: DataFrame, emigrants: DataFrame, as_of: dt.date | str,
                    most_days: int = 365) -> DataFrame:
    """Living cured patients whose last confirmation test is more than ``most_days`` before ``as_of``.

    ``cured`` has one row per patient (``id``, ``maxlbdt_conf``, ``lsrslt_conf``). Patients listed in
    ``emigrants`` are left out. Each row names the centre and doctor of the last dated visit.
    """
    late = (cured.withColumn("days_since_test", F.datediff(date_literal(as_of), "maxlbdt_conf")).where(F.col("days_since_test") > most_days)
            .join(emigrants.select("id"), "id", "left_anti")
            .join(patient.where("deathdate is not null").select(F.col("regnum").alias("id")), "id", "left_anti"))
    visits = (visit_history(patient.join(late.select(F.col("id").alias("regnum")), "regnum", "left_semi"), visit)
              .where(F.col("vdate") <= date_literal(as_of)).groupBy("id")
              .agg(F.max(F.struct("vdate", "createdate", "vcntr", "vdoctor")).alias("v")))
    return late.join(visits, "id", "left").select(
        "id", F.col("maxlbdt_conf").alias("last_test"), "days_since_test", F.col("lsrslt_conf").alias("last_result"),
        F.col("v.vdate").alias("last_visit"), F.col("v.vcntr").alias("centre"), F.col("v.vdoctor").alias("doctor"))
