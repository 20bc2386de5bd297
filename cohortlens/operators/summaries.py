"""Per-patient test histories.

A patient's tests are an irregular time series. Spark keeps no row order, so
"first" and "last" are the minimum and maximum of a struct whose leading field is
the order key; one struct aggregate carries every value taken at that row. The
reduction is a single ``groupBy`` with map-side partial aggregation, so a patient
holding a large share of all tests does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.config import (BECAME_NEGATIVE, BECAME_POSITIVE, CURED, DEFAULT, NEGATIVE, NOT_CURED,
                               NOT_RETESTED, POSITIVE, RETESTED, StudyConfig)
from cohortlens.functions import results as R
from cohortlens.functions.dates import weeks_between
from cohortlens.operators.patients import with_demographics

SCREENING_COLUMNS = ("id", "pinf", "gender", "rrt", "fvid", "mlbdt", "fnrslt", "lvid", "maxlbdt", "lsrslt",
                     "hcvbecomenegative", "hcvbecomepozitive", "ever_positive", "patregdate", "lddate",
                     "lbcntr")
CONFIRMATION_COLUMNS = ("id", "pinf", "gender", "rrt", "mlbdt", "fnrslt", "maxlbdt", "age", "lsrslt",
                        "hcvbecomenegative", "hcvbecomepozitive", "agegrl", "ever_positive", "SVR12",
                        "SVR12_date", "lbcntr", "lsrslt1", "REinftested")


def any_label(cond: Column, yes: str, no: str) -> Column:
    return F.when(F.coalesce(F.bool_or(cond), F.lit(False)), F.lit(yes)).otherwise(F.lit(no))


def with_transitions(df: DataFrame, first: str = "fnrslt", last: str = "lsrslt") -> DataFrame:
    """``hcvbecomepozitive`` / ``hcvbecomenegative``: the change from first to last result,
    otherwise the first result."""
    f, l_ = F.col(first), F.col(last)
    return df.withColumns({
        "hcvbecomenegative": F.when((f == POSITIVE) & (l_ == NEGATIVE), F.lit(BECAME_NEGATIVE)).otherwise(f),
        "hcvbecomepozitive": F.when((f == NEGATIVE) & (l_ == POSITIVE), F.lit(BECAME_POSITIVE)).otherwise(f),
    })


def registered_patients(patient: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    return with_demographics(patient.where(F.col("regnum").isNotNull()), cfg)


def _patient_ends(patient: DataFrame, first: list[str], last: list[str], cfg: StudyConfig) -> DataFrame:
    """One row per registration number ``id``: fields of its first and of its last record."""
    pats = registered_patients(patient, cfg).withColumn("id", F.col("regnum"))
    return pats.groupBy("id").agg(F.min(F.struct("patientid", *first)).alias("p_first"),
                                  F.max(F.struct("patientid", *last)).alias("p_last"))


def death_dates(patient: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """``id`` and ``lddate``, the death date that :func:`screening_summary` gives each patient."""
    ends = _patient_ends(patient, ["pin"], ["sex", "route", "regdate", "deathdate"], cfg)
    return ends.select("id", F.col("p_last.deathdate").alias("lddate"))


def screening_tests(labs: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """HCV tests with result text, one row per registration number: ``first``, ``last``, ``ever_positive``.

    An undated test counts as the last. Rows of several sets of tests add up (:func:`merge_tests`).
    """
    events = (labs.where(F.col("rslttxt").isNotNull() & F.col("vid").isin(*cfg.hcv_codes))
              .withColumn("cls", R.screening_class("rslttxt", cfg)))
    test = F.struct(F.col("labdate").isNull().alias("undated"), "labdate", "vid", "rslttxt", "labcenter", "cls")
    return events.groupBy("id").agg(F.min(test).alias("first"), F.max(test).alias("last"),
                                    any_label(F.col("cls") == POSITIVE, POSITIVE, NEGATIVE).alias("ever_positive"))


def merge_tests(tests: DataFrame) -> DataFrame:
    """One row per registration number from rows of :func:`screening_tests` or :func:`confirmation_tests`
    over separate sets of tests."""
    merged = {"first": F.min("first"), "last": F.max("last"),
              "ever_positive": any_label(F.col("ever_positive") == POSITIVE, POSITIVE, NEGATIVE),
              "SVR12": any_label(F.col("SVR12") == CURED, CURED, NOT_CURED), "SVR12_date": F.min("SVR12_date")}
    return tests.groupBy("id").agg(*[merged[c].alias(c) for c in tests.columns if c != "id"])


def screening_summary_of_tests(patient: DataFrame, tests: DataFrame, cfg: StudyConfig = DEFAULT,
                                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Describe :func:`screening_tests` and their patients; ``keep`` names further columns of ``tests`` to keep."""
    dated = ~F.col("last.undated")
    out = tests.join(_patient_ends(patient, ["pin"], ["sex", "route", "regdate", "deathdate"], cfg), "id").withColumns({
        "mlbdt": F.when(dated, F.col("first.labdate")), "maxlbdt": F.when(dated, F.col("last.labdate")),
        "pinf": F.col("p_first.pin"), "fvid": F.col("first.vid"), "fnrslt": F.col("first.cls"),
        "gender": F.col("p_last.sex"), "rrt": F.col("p_last.route"), "lvid": F.col("last.vid"),
        "lsrslt": F.col("last.cls"), "lbcntr": F.col("last.labcenter"),
        "patregdate": F.col("p_last.regdate"), "lddate": F.col("p_last.deathdate")})
    return with_transitions(out).select(*SCREENING_COLUMNS, *keep)


def screening_summary(patient: DataFrame, labs: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """One row per registration number over all HCV tests with result text.

    ``labs`` has the columns of :func:`~cohortlens.operators.extracts.lab_events`; repeats
    change nothing. Tests are reduced to one row per number before patients are joined, so a
    number with many tests is never moved whole.
    """
    return screening_summary_of_tests(patient, screening_tests(labs, cfg), cfg)


def end_date(registry: DataFrame) -> Column:
    """Treatment end: the first filled of the early, late and generic end columns."""
    return F.coalesce(registry["EndDateEarly"], registry["EndDateLate"], registry["End_Date"])


def registry_link(left: DataFrame, key: str, registry: DataFrame, cfg: StudyConfig = DEFAULT,
                  how: str = "left") -> DataFrame:
    """Link rows to registry courses by personal number, exact text.

    By default a NULL key matches every NULL ``PID`` (the study's behaviour);
    ``cfg.match_null_keys=False`` links NULL keys to nothing. Several courses give
    several rows.
    """
    cond = left[key].eqNullSafe(registry["PID"]) if cfg.match_null_keys else left[key] == registry["PID"]
    return left.join(registry, cond, how)


def treatment_response_rows(patient: DataFrame, labs: DataFrame, registry: DataFrame,
                            cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Confirmation tests before the cutoff, paired with patient records and registry courses,
    with the cure flags."""
    events = labs.where(F.col("vid").isin(*cfg.confirmation_codes)
                        & (F.col("labdate") < F.lit(cfg.cutoff.isoformat()).cast("date")))
    if cfg.drop_missing_results:
        events = events.where(F.col("rslttxt").isNotNull())
    events = events.withColumn("token", R.confirmation_token("rslttxt", cfg)) \
                   .withColumn("class", R.classify_token("token", cfg))
    pats = registered_patients(patient, cfg).select(
        "patientid", F.col("regnum").alias("id"), "pin", "sex", "route", "age", "agegr")
    reg = registry.select("PID", end_date(registry).alias("enddate"))
    rows = registry_link(events.join(pats, "id", "inner"), "pin", reg, cfg).drop("PID")
    weeks = weeks_between("labdate", "enddate")
    return rows.withColumns({
        "weeks": weeks,
        "is_svr12": F.coalesce((weeks >= cfg.cure_wait_weeks) & (F.col("class") == NEGATIVE), F.lit(False)),
        "post_treatment": F.col("labdate") > F.col("enddate"),
    })


def treatment_response_tests(patient: DataFrame, labs: DataFrame, registry: DataFrame,
                             cfg: StudyConfig = DEFAULT) -> DataFrame:
    return treatment_response_rows(patient, labs, registry, cfg).select(
        "id", "labdate", "vid", "rslttxt", "class", "enddate", "weeks", "is_svr12", "post_treatment")


def confirmation_days(patient: DataFrame, labs: DataFrame, registry: DataFrame,
                      cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Confirmation tests before the cutoff, one row per registration number and day.

    ``lo``, ``hi`` and ``positive`` are the day's first, last and first positive test; ``cured``
    says whether a negative one lies far enough after the patient's earliest treatment end.
    Registry courses are reduced to one row per personal number before they are linked.
    """
    events = labs.where(F.col("vid").isin(*cfg.confirmation_codes)
                        & (F.col("labdate") < F.lit(cfg.cutoff.isoformat()).cast("date")))
    if cfg.drop_missing_results:
        events = events.where(F.col("rslttxt").isNotNull())
    events = events.withColumn("token", R.confirmation_token("rslttxt", cfg)) \
                   .withColumn("cls", R.classify_token("token", cfg))
    test = F.struct("vid", "rslttxt", "labcenter", "cls", "token")
    days = events.groupBy("id", "labdate").agg(
        F.min(test).alias("lo"), F.max(test).alias("hi"), F.min(F.when(F.col("cls") == POSITIVE, test)).alias("positive"),
        F.coalesce(F.bool_or(F.col("cls") == NEGATIVE), F.lit(False)).alias("negative"))
    ends = registry.select("PID", end_date(registry).alias("enddate")).groupBy("PID").agg(F.min("enddate").alias("enddate"))
    pins = registered_patients(patient, cfg).select(F.col("regnum").alias("id"), "pin").distinct()
    ends = registry_link(pins, "pin", ends, cfg).groupBy("id").agg(F.min("enddate").alias("enddate"))
    return days.join(ends, "id").withColumn("cured", F.coalesce(
        F.col("negative") & (weeks_between("labdate", "enddate") >= cfg.cure_wait_weeks), F.lit(False)))


def confirmation_tests(days: DataFrame) -> DataFrame:
    """:func:`confirmation_days` as one row per registration number: first and last test, cure and its date."""
    return days.groupBy("id").agg(
        F.min(F.struct("labdate", "lo")).alias("first"), F.max(F.struct("labdate", "hi")).alias("last"),
        any_label(F.col("positive").isNotNull(), POSITIVE, NEGATIVE).alias("ever_positive"),
        any_label(F.col("cured"), CURED, NOT_CURED).alias("SVR12"),
        F.min(F.when(F.col("cured"), F.col("labdate"))).alias("SVR12_date"))


def confirmation_summary_of_tests(patient: DataFrame, tests: DataFrame, cfg: StudyConfig = DEFAULT,
                                      keep: tuple[str, ...] = ()) -> DataFrame:
    """Describe :func:`confirmation_tests` and their patients; ``keep`` names further columns of ``tests`` to keep."""
    out = tests.join(_patient_ends(patient, ["pin"], ["sex", "route", "age", "agegr"], cfg), "id").withColumns({
        "pinf": F.col("p_first.pin"), "mlbdt": F.col("first.labdate"), "fnrslt": F.col("first.lo.cls"),
        "maxlbdt": F.col("last.labdate"), "gender": F.col("p_last.sex"), "rrt": F.col("p_last.route"),
        "age": F.col("p_last.age"), "agegrl": F.col("p_last.agegr"), "lsrslt": F.col("last.hi.cls"),
        "lsrslt1": F.col("last.hi.token"), "lbcntr": F.col("last.hi.labcenter")})
    out = out.withColumn(
        "REinftested",
        F.when(F.coalesce(F.col("maxlbdt") > F.col("SVR12_date"), F.lit(False)), F.lit(RETESTED))
        .otherwise(F.lit(NOT_RETESTED)))
    return with_transitions(out).select(*CONFIRMATION_COLUMNS, *keep)


def confirmation_summary_of_days(patient: DataFrame, days: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Reduce :func:`confirmation_days` to one row per registration number."""
    return confirmation_summary_of_tests(patient, confirmation_tests(days), cfg)


def confirmation_summary(patient: DataFrame, labs: DataFrame, registry: DataFrame,
                         cfg: StudyConfig = DEFAULT) -> DataFrame:
    """One row per registration number over confirmation tests before the cutoff,
    with first cure date and retest status."""
    return confirmation_summary_of_days(patient, confirmation_days(patient, labs, registry, cfg), cfg)


def cure_dates(days: DataFrame) -> DataFrame:
    """Each cured patient's first cure date, from :func:`confirmation_days`."""
    return days.where("cured").groupBy("id").agg(F.min("labdate").alias("SVR12_date"))


def days_after_cure(days: DataFrame) -> DataFrame:
    """Test days (:func:`confirmation_days`) from each patient's first cure date on, with that date."""
    return days.join(cure_dates(days), "id").where("labdate >= SVR12_date")


def first_detection_after_cure(days: DataFrame) -> DataFrame:
    """First positive confirmation test strictly after each patient's first cure date."""
    first = (days_after_cure(days).where("labdate > SVR12_date and positive is not null")
             .groupBy("id", "SVR12_date").agg(F.min(F.struct("labdate", "positive")).alias("f")))
    return first.select("id", "SVR12_date", F.col("f.labdate").alias("detect_date"),
                        F.datediff("f.labdate", "SVR12_date").alias("days_to_detect"), F.col("f.positive.token").alias("token"))
