"""Extracts of the clinic database: visits, laboratory events, dispensings and screenings.

Every extract joins the patient record to get the registration number (``regnum``),
the subject key of the study. Dates are cut to calendar days before duplicates
are removed, so two entries of the same visit day collapse to one row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, StudyConfig

# Most partitions while repeated rows are removed. By default, Spark writes the rows of up to 200
# partitions straight to files; for more, each task would first gather its rows in memory.
DISTINCT_PARTITIONS = 200


def ts_literal(day: dt.date | str):
    """A ``timestamp_ntz`` literal at midnight of ``day``; comparisons with it reach the Parquet scan."""
    return F.lit(f"{day} 00:00:00").cast("timestamp_ntz")


def date_literal(day: dt.date | str):
    return F.lit(str(day)).cast("date")


VISIT_COLUMNS = ("id", "vdate", "vstatus", "vcntr", "tocntr", "pweight", "pheight", "vdoctor",
                 "createdate", "personellid")


def _visit_rows(patient: DataFrame, visit: DataFrame) -> DataFrame:
    p = patient.select("patientid", "regnum", "regdate")
    return visit.join(p, "patientid", "inner")


def _visit_projection(rows: DataFrame) -> DataFrame:
    return distinct_rows(rows.select(
        F.col("regnum").alias("id"),
        F.to_date("visitdate").alias("vdate"),
        F.col("patstatustid").alias("vstatus"),
        F.col("visitcenterid").alias("vcntr"),
        F.col("tocenterid").alias("tocntr"),
        F.col("patient_weight").alias("pweight"),
        F.col("patient_heigth").alias("pheight"),
        F.col("doctorid").alias("vdoctor"),
        "createdate",
        "personellid",
    ))


def visit_history(patient: DataFrame, visit: DataFrame, ordered: bool = False) -> DataFrame:
    """Distinct visits per registered patient; newest first when ``ordered``."""
    out = _visit_projection(_visit_rows(patient, visit))
    return out.orderBy(F.col("vdate").desc_nulls_first()) if ordered else out


def visit_history_filtered(patient: DataFrame, visit: DataFrame, before: str = "2019-01-01",
                           registered_before: str = "2019-01-01", excluded_status: int = 251,
                           ordered: bool = False) -> DataFrame:
    """Distinct visits before ``before`` of patients registered before ``registered_before``,
    without visits of status ``excluded_status``. A NULL in any tested column drops the row."""
    rows = (_visit_rows(patient.where(F.col("regdate") < date_literal(registered_before)),
                        visit.where((F.col("patstatustid") != excluded_status)
                                    & (F.col("visitdate") < ts_literal(before)))))
    out = _visit_projection(rows)
    return out.orderBy(F.col("vdate").desc_nulls_first()) if ordered else out


LAB_COLUMNS = ("id", "pn", "labdate", "rslt", "rslttxt", "vid", "vnm", "labcenter")


def visit_owners(patient: DataFrame, visit: DataFrame) -> DataFrame:
    """Each visit whose patient is known, with the patient's numbers."""
    return visit.select("visitid", "patientid").join(
        patient.select("patientid", "regnum", "pin", "regdate"), "patientid", "inner")


def lab_event_rows(patient: DataFrame, visit: DataFrame, visitstandard: DataFrame,
                   investigation: DataFrame) -> DataFrame:
    """Laboratory rows linked to their visit, patient and test, before projection.

    Rows whose visit, patient or test is unknown drop out (inner joins). The
    placeholder visit of laboratory imports is a hot key of the visit join: visits are
    held in memory there and laboratory rows only pass by.
    """
    return owned_lab_rows(visit_owners(patient, visit).hint("shuffle_hash"), visitstandard, investigation)


def owned_lab_rows(owners: DataFrame, visitstandard: DataFrame, investigation: DataFrame) -> DataFrame:
    """:func:`lab_event_rows`, given the rows of :func:`visit_owners`."""
    tests = investigation.select("investigationid", F.col("name").alias("vnm"))
    return (visitstandard
            .join(owners, "visitid", "inner")
            .join(tests, "investigationid", "inner"))


def lab_facts(patient: DataFrame, visit: DataFrame, visitstandard: DataFrame,
              investigation: DataFrame) -> DataFrame:
    """The columns of :func:`lab_events` with repeats kept, for reductions that ignore repeats."""
    return lab_columns(lab_event_rows(patient, visit, visitstandard, investigation))


def lab_columns(rows: DataFrame) -> DataFrame:
    """:data:`LAB_COLUMNS` of linked laboratory rows."""
    return rows.select(
        F.col("regnum").alias("id"),
        F.col("pin").alias("pn"),
        F.to_date("startdate").alias("labdate"),
        F.col("result_num").alias("rslt"),
        F.col("result").alias("rslttxt"),
        F.col("investigationid").alias("vid"),
        "vnm",
        F.col("centerid").alias("labcenter"),
    )


def distinct_rows(rows: DataFrame) -> DataFrame:
    """``rows.distinct()`` for rows that seldom repeat.

    Equal rows are brought together first. Looking for repeats before that would find few and hold
    all rows of a task in memory, and a task that joins a placeholder visit has very many.
    They are dealt to many partitions, of which adaptive execution merges small ones, so more
    rows make more tasks and not larger ones.
    """
    return rows.hint("rebalance", DISTINCT_PARTITIONS, *[F.col(c) for c in rows.columns]).distinct()


def _lab_projection(rows: DataFrame) -> DataFrame:
    return distinct_rows(lab_columns(rows))


def lab_events(patient: DataFrame, visit: DataFrame, visitstandard: DataFrame,
               investigation: DataFrame) -> DataFrame:
    """Distinct laboratory events: ``id, pn, labdate, rslt, rslttxt, vid, vnm, labcenter``.

    The result text is kept exactly as stored; NULL equals NULL in duplicate removal.
    """
    return _lab_projection(lab_event_rows(patient, visit, visitstandard, investigation))


def marker_events(patient: DataFrame, visit: DataFrame, visitstandard: DataFrame,
                  investigation: DataFrame, codes: tuple[int, ...] = (151, 157),
                  before: str = "2019-02-01", registered_before: str = "2019-01-01") -> DataFrame:
    """Distinct lab events of the given codes with a numeric value, sampled before ``before``,
    of patients registered before ``registered_before`` (defaults: CD4 and HIV viral load)."""
    labs = visitstandard.where(F.col("investigationid").isin(*codes)
                               & F.col("result_num").isNotNull()
                               & (F.col("startdate") < ts_literal(before)))
    pats = patient.where(F.col("regdate") < date_literal(registered_before))
    return _lab_projection(lab_event_rows(pats, visit, labs, investigation))


def dispensing_history(patient: DataFrame, arvpatient: DataFrame, code: DataFrame) -> DataFrame:
    """Antiretroviral dispensings with the regimen decoded; repeated rows are kept."""
    regimens = code.select(F.col("codeid").alias("arvcombinationid"), F.col("code").alias("comb"))
    return (arvpatient
            .join(patient.select("patientid", "regnum"), "patientid", "inner")
            .join(regimens, "arvcombinationid", "inner")
            .select(
                F.col("regnum").alias("id"),
                "comb",
                F.to_date("arvgetdate").alias("arvgdate"),
                F.col("createdate").alias("arvcrdate"),
                F.col("arvstatusid").alias("arvst"),
                F.col("personellid").alias("prscode"),
                F.col("arvcombinationid").alias("cid"),
                F.col("by_effects").alias("rigi"),
                F.col("docvisittypeid").alias("arvcenter"),
            ))


def vaccination_screenings(patient: DataFrame, visit: DataFrame, visitscreening: DataFrame,
                           code: DataFrame, code_id: int | None = None, cfg: StudyConfig = DEFAULT,
                           ordered: bool = False) -> DataFrame:
    """Distinct screenings of one screening or vaccination code by patient and day."""
    wanted = cfg.screening_code if code_id is None else code_id
    screenings = visitscreening.where(F.col("vaccinationid") == wanted)
    codes = code.select(F.col("codeid").alias("vaccinationid")).where(F.col("vaccinationid") == wanted)
    owners = visit.select("visitid", "patientid").join(patient.select("patientid", "regnum"),
                                                       "patientid", "inner")
    out = distinct_rows(screenings
                        .join(owners, "visitid", "inner")
                        .join(codes, "vaccinationid", "inner")
                        .select("regnum", F.to_date("screeningdate").alias("scrd"), "result", "vaccinationid"))
    if ordered:
        out = out.orderBy(F.col("regnum").asc_nulls_last(), F.col("scrd").asc_nulls_last())
    return out


def panel_catalog(investigation: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Catalogue rows of the rapid and confirmation panels, labelled by panel."""
    vid = F.col("investigationid")
    panel = (F.when(vid.isin(*cfg.rapid_codes), F.lit("rapid"))
             .when(vid.isin(*cfg.confirmation_codes), F.lit("confirmation")))
    return (investigation.where(vid.isin(*cfg.hcv_codes))
            .select(panel.alias("panel"), "investigationid", "name"))


def lab_quarantine(patient: DataFrame, visit: DataFrame, visitstandard: DataFrame,
                   investigation: DataFrame) -> DataFrame:
    """Laboratory rows that cannot reach :func:`lab_events`, with the first failing link.

    Reasons, in order: ``no_visit``, ``no_patient``, ``unknown_test``. Repeated rows are kept.
    """
    patients = patient.select("patientid", F.lit(True).alias("_patient"))
    visits = (visit.select("visitid", "patientid", F.lit(True).alias("_visit"))
              .join(patients, "patientid", "left").drop("patientid"))
    tests = investigation.select("investigationid", F.lit(True).alias("_test"))
    linked = (visitstandard
              .join(visits, "visitid", "left")
              .join(tests, "investigationid", "left"))
    reason = (F.when(F.col("_visit").isNull(), F.lit("no_visit"))
              .when(F.col("_patient").isNull(), F.lit("no_patient"))
              .when(F.col("_test").isNull(), F.lit("unknown_test")))
    return (linked.withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select("visitid", "investigationid", "startdate", "result_num", "result", "centerid",
                    "reason"))
