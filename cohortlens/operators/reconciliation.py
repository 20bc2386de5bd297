"""Matching clinic and treatment registry by repaired personal numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER_LENGTH = 11


def repaired_number(text: str) -> Column:
    """A personal number without white space, with the leading zeros it lost; NULL if nothing is left."""
    bare = F.regexp_replace(text, r"(?U)\s+", "")
    return F.when(bare.rlike(f"^[0-9]{{1,{NUMBER_LENGTH - 1}}}$"), F.lpad(bare, NUMBER_LENGTH, "0")).otherwise(F.nullif(bare, F.lit("")))


def positive_patients(patient: DataFrame, positive: DataFrame) -> DataFrame:
    """``patient`` with ``positive``: whether its registration number is an ``id`` of ``positive``."""
    ids = positive.select(F.col("id").alias("regnum"), F.lit(True).alias("positive")).distinct()
    return patient.join(ids, "regnum", "left").withColumn("positive", F.coalesce("positive", F.lit(False)))


def reconcile(patients: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per repaired number of the registry or of a positive patient, with rows on both sides and ``status``.

    ``registry_only`` and ``clinic_only`` numbers are missing on the other side; ``linked`` ones
    are also equal as stored somewhere, and ``repaired`` ones match only after the repair. Both
    sides are counted by stored text before they meet.
    """
    courses = registry.where("PID is not null").groupBy(F.col("PID").alias("stored")).agg(F.count("*").alias("courses"))
    people = patients.where("pin is not null").groupBy(F.col("pin").alias("stored")).agg(
        F.count("*").alias("patients"), F.bool_or("positive").alias("positive"))
    found = courses.join(people, "stored", "full").withColumn("number", repaired_number("stored")).where("number is not null")
    numbers = found.groupBy("number").agg(
        F.coalesce(F.sum("courses"), F.lit(0)).alias("courses"), F.coalesce(F.sum("patients"), F.lit(0)).alias("patients"),
        F.coalesce(F.bool_or("positive"), F.lit(False)).alias("positive"),
        F.bool_or(F.col("courses").isNotNull() & F.col("patients").isNotNull()).alias("equal"))
    status = (F.when(F.col("patients") == 0, "registry_only").when(F.col("courses") == 0, "clinic_only")
              .when(F.col("equal"), "linked").otherwise("repaired"))
    return numbers.where("courses > 0 or positive").select("number", "courses", "patients", status.alias("status"))


def without_number(patients: DataFrame, registry: DataFrame) -> DataFrame:
    """Registry rows and positive patients that have no number to match, with their ``origin``."""
    courses = registry.where(repaired_number("PID").isNull()).select(F.lit("registry").alias("origin"), "*")
    people = patients.where(F.col("positive") & repaired_number("pin").isNull()).select(
        F.lit("clinic").alias("origin"), "patientid", "regnum", "pin")
    return courses.unionByName(people, allowMissingColumns=True)
