"""Patient-record operators: demographics, enrolment filters and identifier checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, StudyConfig
from cohortlens.functions.demographics import age_at_reference, demographic_columns
from cohortlens.operators.extracts import date_literal


def with_demographics(patient: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Add ``sex``, ``route``, ``age`` and ``agegr`` to a patient table."""
    return patient.withColumns(demographic_columns(cfg))


def patient_demographics(patient: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    return with_demographics(patient, cfg).select("patientid", "regnum", "sex", "route", "age", "agegr")


def eligible_patients(patient: DataFrame, window_start: str = "2014-01-01", window_end: str = "2019-01-01",
                      death_limit: str = "2015-12-31", excluded_region: int = 1,
                      pin_length: int = 11) -> DataFrame:
    """Patients registered in ``[window_start, window_end)``, not dead by ``death_limit``,
    outside ``excluded_region`` (a NULL region fails) and with a well-formed personal number."""
    return (patient.where(
        F.col("regnum").isNotNull()
        & (F.col("regdate") >= date_literal(window_start))
        & (F.col("regdate") < date_literal(window_end))
        & (F.col("deathfixdate").isNull() | (F.col("deathfixdate") < date_literal(death_limit)))
        & (F.col("regionid") != excluded_region)
        & (F.length("pin") == pin_length))
        .select("patientid", "regnum"))


def minors(patient: DataFrame, cfg: StudyConfig = DEFAULT, ordered: bool = False) -> DataFrame:
    """Registered patients younger than the minor age at the reference year."""
    age = age_at_reference("birthdate", cfg)
    out = (patient.where(F.col("regnum").isNotNull())
           .withColumn("age", age)
           .where(F.col("age") < cfg.minor_age)
           .select("regnum", "fname", "lname", "birthdate", "age"))
    return out.orderBy(F.col("birthdate").asc_nulls_last()) if ordered else out


def personal_number_check(patient: DataFrame, length: int = 11) -> DataFrame:
    """Flag personal numbers whose length (in Unicode characters) differs from ``length``."""
    return patient.select("patientid", "regnum", "pin", (F.length("pin") == length).alias("pin_ok"))


def pad_left(text, width: int = 7, fill: str = "0"):
    """Left-pad to ``width`` characters; longer text is never cut."""
    return F.when(F.length(text) < width, F.lpad(text, width, fill)).otherwise(text)


def pad_registration_numbers(patient: DataFrame, width: int = 7) -> DataFrame:
    """Registration numbers as zero-padded text of at least ``width`` characters."""
    return (patient.where(F.col("regnum").isNotNull())
            .select("patientid", "regnum", pad_left(F.col("regnum").cast("string"), width).alias("padded")))
