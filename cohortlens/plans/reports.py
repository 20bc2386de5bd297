"""Named outputs over a folder of clinic tables.

Every function here takes a session and the folder holding the clinic tables
(``patient.parquet``, ``visit.parquet``, ...) and returns a lazy DataFrame; the
ones that publish a table or a CSV folder write it into the session's shared
folder (``spark.checkpoint.dir``) first and return what was written.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, POSITIVE, StudyConfig
from cohortlens.functions.measurements import measurement
from cohortlens.operators import audit as A
from cohortlens.operators import baseline as B
from cohortlens.operators import cascade as C
from cohortlens.operators import epidemiology as EP
from cohortlens.operators import extracts as X
from cohortlens.operators import followup as FU
from cohortlens.operators import linkage as L
from cohortlens.operators import patients as P
from cohortlens.operators import reconciliation as RC
from cohortlens.operators import results as RS
from cohortlens.operators import statistics as ST
from cohortlens.operators import summaries as S
from cohortlens.operators import survival as V
from cohortlens.plans import exports as E
from cohortlens.plans.study import Study, study
from cohortlens.session import materialize, run_dir
from cohortlens.sources.tables import ClinicTables
from cohortlens.sources.workbooks import read_registry_workbooks


def _tables(spark: SparkSession, folder: str) -> ClinicTables:
    return ClinicTables(spark, folder)


# --- extracts -------------------------------------------------------------------------------

def lab_events(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Distinct laboratory events, written as a table and returned from it."""
    t = _tables(spark, folder)
    df = X.lab_events(t.patient, t.visit, t.visitstandard, t.investigation)
    return E.write_table(df, out or run_dir(spark, "lab_events"))


def lab_events_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Laboratory rows that fail a link, with the reason, written as a table."""
    t = _tables(spark, folder)
    df = X.lab_quarantine(t.patient, t.visit, t.visitstandard, t.investigation)
    return E.write_table(df, out or run_dir(spark, "lab_events_quarantine"))


def visit_history(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return X.visit_history(t.patient, t.visit, ordered=True)


def visit_history_filtered(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return X.visit_history_filtered(t.patient, t.visit, ordered=True)


def hiv_marker_events(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return X.marker_events(t.patient, t.visit, t.visitstandard, t.investigation)


def dispensing_history(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return X.dispensing_history(t.patient, t.arvpatient, t.code)


def arv_treatment_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Spells of antiretroviral treatment on one regimen, with what ended them."""
    return FU.treatment_episodes(dispensing_history(spark, folder))


def vaccination_screenings(spark: SparkSession, folder: str, code_id: int | None = None) -> DataFrame:
    t = _tables(spark, folder)
    return X.vaccination_screenings(t.patient, t.visit, t.visitscreening, t.code, code_id, ordered=True)


def hcv_test_panels(spark: SparkSession, folder: str) -> DataFrame:
    return X.panel_catalog(_tables(spark, folder).investigation)


# --- patients -------------------------------------------------------------------------------

def patient_demographics(spark: SparkSession, folder: str) -> DataFrame:
    return P.patient_demographics(_tables(spark, folder).patient)


def eligible_patients(spark: SparkSession, folder: str) -> DataFrame:
    return P.eligible_patients(_tables(spark, folder).patient)


def minors(spark: SparkSession, folder: str) -> DataFrame:
    return P.minors(_tables(spark, folder).patient, ordered=True)


def personal_number_check(spark: SparkSession, folder: str) -> DataFrame:
    return P.personal_number_check(_tables(spark, folder).patient)


def pad_registration_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return P.pad_registration_numbers(_tables(spark, folder).patient)


def duplicate_registrations(spark: SparkSession, folder: str) -> DataFrame:
    return L.duplicate_registrations(_tables(spark, folder).patient)


def patient_identity_links(spark: SparkSession, folder: str) -> DataFrame:
    return L.identity_groups(_tables(spark, folder).patient)


def registry_duplicate_courses(spark: SparkSession, folder: str) -> DataFrame:
    return L.registry_duplicate_courses(_tables(spark, folder).registry)


def unlinked_registry_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return L.unlinked_registry_rows(t.registry, t.patient)


def registry_reconciliation(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Match clinic and registry by repaired personal numbers.

    Writes two tables under ``out``: ``worklist``, the positive patients' numbers that the registry
    lacks, and ``without_number``, the registry rows and positive patients that cannot be matched.
    """
    st, base = study(spark, folder), out or run_dir(spark, "reconciliation")
    positive = st.confirmation_days.where("positive is not null")
    patients = materialize(RC.positive_patients(st.tables.patient.select("patientid", "regnum", "pin"), positive))
    numbers = E.write_table(RC.reconcile(patients, st.tables.registry), f"{base}/numbers")
    E.write_table(numbers.where("status = 'clinic_only'").select("number", "patients"), f"{base}/worklist")
    E.write_table(RC.without_number(patients, st.tables.registry), f"{base}/without_number")
    return numbers


# --- result texts -----------------------------------------------------------------------------

def normalize_result_text(spark: SparkSession, folder: str) -> DataFrame:
    return RS.normalize_result_text(_tables(spark, folder).visitstandard)


def classify_screening_results(spark: SparkSession, folder: str) -> DataFrame:
    return RS.classify_screening_results(_tables(spark, folder).visitstandard)


def classify_confirmation_results(spark: SparkSession, folder: str) -> DataFrame:
    return RS.classify_confirmation_results(_tables(spark, folder).visitstandard)


def result_rule_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    return RS.result_rule_disagreement(_tables(spark, folder).visitstandard)


def result_digits_only(spark: SparkSession, folder: str) -> DataFrame:
    return RS.result_digits_only(_tables(spark, folder).visitstandard)


def na_strings_to_null(spark: SparkSession, folder: str) -> DataFrame:
    return RS.na_strings_to_null(_tables(spark, folder).visitstandard)


def lab_result_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Missing result text per test code and sample year, for data-quality follow-up."""
    t = _tables(spark, folder)
    return RS.result_completeness(t.visitstandard, t.investigation)


def lab_result_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Genotype, sign, value and unit read from each different result text."""
    texts = _tables(spark, folder).visitstandard.where("result is not null").select("result").distinct()
    return texts.withColumns(measurement("result")).select("result", "genotype", "sign", "value", "unit")


def clinic_date_audit(spark: SparkSession, folder: str, extracted: str = "2025-07-31", out: str | None = None) -> DataFrame:
    """Rows per patient, source table and rule whose dates cannot be right.

    The rows themselves are written under ``out``, one table for each source.
    """
    t, base = _tables(spark, folder), out or run_dir(spark, "date_audit")
    found = [("visit", A.impossible_dates(t.visit, "visitdate", t.patient, extracted)),
             ("visitstandard", A.impossible_dates(t.visitstandard, "startdate", t.patient, extracted, t.visit)),
             ("visitscreening", A.impossible_dates(t.visitscreening, "screeningdate", t.patient, extracted, t.visit)),
             ("arvpatient", A.impossible_dates(t.arvpatient, "arvgetdate", t.patient, extracted))]
    counts = [E.write_table(rows, f"{base}/{source}").groupBy("patientid", F.lit(source).alias("source"), "rule").agg(F.count("*").alias("n"))
              for source, rows in found]
    return reduce(DataFrame.unionByName, counts)


def approx_result_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    vs = _tables(spark, folder).visitstandard
    return ST.approx_quantiles(vs, "result_num", (0.5, 0.9), ("p50", "p90"), by=["investigationid"])


def approx_patients_per_test(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    labs = X.lab_facts(t.patient, t.visit, t.visitstandard, t.investigation)
    return ST.approx_distinct_per(labs, "vid", "id", "patients")


# --- patient summaries --------------------------------------------------------------------------

def screening_summary(spark: SparkSession, folder: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    return study(spark, folder, cfg).screening


def confirmation_summary(spark: SparkSession, folder: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    return study(spark, folder, cfg).confirmation


def treatment_response_tests(spark: SparkSession, folder: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    rows = study(spark, folder, cfg).response_rows
    return rows.select("id", "labdate", "vid", "rslttxt", "class", "enddate", "weeks", "is_svr12",
                       "post_treatment")


def first_detection_after_cure(spark: SparkSession, folder: str) -> DataFrame:
    return S.first_detection_after_cure(study(spark, folder).confirmation_days)


def unconfirmed_screen_positives(spark: SparkSession, folder: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    st = study(spark, folder, cfg)
    confirmed = st.labs.where(F.col("vid").isin(*cfg.confirmation_codes)).select("id")
    return (st.screening.where(F.col("ever_positive") == POSITIVE)
            .join(confirmed, "id", "left_anti")
            .select("id", "pinf", "gender", "rrt", "mlbdt", "maxlbdt"))


def first_test_code_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ST.frequencies(study(spark, folder).screening, "fvid", ordered=True)


def ever_positive_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ST.frequencies(study(spark, folder).screening, "ever_positive")


def retest_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ST.frequencies(study(spark, folder).confirmation, "REinftested")


def result_transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ST.frequencies(study(spark, folder).confirmation, ["hcvbecomenegative", "hcvbecomepozitive"])


# --- cascade and cohort --------------------------------------------------------------------------

def care_cascade(spark: SparkSession, folder: str) -> DataFrame:
    return study(spark, folder).cascade


def care_cascade_counts(spark: SparkSession, folder: str) -> DataFrame:
    rows = study(spark, folder).counted_cascade("EverPos", "EverViremic", "SVRCheckLate", "CompletedTreatmentLate",
                                                "CompletedTreatmentEarly")
    return ST.frequencies(rows, ["ever_positive_all", "ever_viremic_all", "SRV_Final", "HCVtrt_Final"], weight=C.weight())


def registry_only_positives(spark: SparkSession, folder: str) -> DataFrame:
    return C.registry_only_positives(study(spark, folder).cascade_rows)


def cured_cohort(spark: SparkSession, folder: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    return study(spark, folder, cfg).cohort


def cured_cohort_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort under the opt-in corrections: NULL personal numbers link to nothing and
    tests without result text are ignored."""
    return cured_cohort(spark, folder, DEFAULT.strict())


def cured_cohort_per_patient(spark: SparkSession, folder: str) -> DataFrame:
    return study(spark, folder).cohort_per_patient


def cohort_without_emigrants(spark: SparkSession, folder: str) -> DataFrame:
    st = study(spark, folder)
    return C.without_listed(st.cohort, st.tables.lftcntr)


def retested_by_sex(spark: SparkSession, folder: str) -> DataFrame:
    return ST.frequencies(study(spark, folder).counted_cohort().where(ST.retested()), "sex", ordered=True, weight=C.weight())


# --- incidence and statistics ------------------------------------------------------------------

def reinfection_incidence(spark: SparkSession, folder: str) -> DataFrame:
    return ST.incidence(study(spark, folder).counted_cohort(), weight=C.weight())


def reinfection_incidence_retested(spark: SparkSession, folder: str) -> DataFrame:
    return ST.incidence(study(spark, folder).counted_cohort(), where=ST.retested(), weight=C.weight())


def reinfection_incidence_per_patient(spark: SparkSession, folder: str) -> DataFrame:
    return ST.incidence(study(spark, folder).cohort_per_patient)


def incidence_by_stratum(spark: SparkSession, folder: str) -> DataFrame:
    return ST.incidence_by_stratum(study(spark, folder).counted_cohort(), weight=C.weight())


def incidence_by_centre(spark: SparkSession, folder: str) -> DataFrame:
    """Reinfection incidence by the lab centre of each patient's last confirmation test.

    A NULL centre is a group of its own.
    """
    cohort = study(spark, folder).counted_cohort(extra=("lbcntr_conf",))
    return ST.incidence(cohort.withColumnRenamed("lbcntr_conf", "centre"), by=["centre"], weight=C.weight())


def reinfection_incidence_first_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Reinfection rate where the event is the first detectable result after cure and time ends there."""
    st = study(spark, folder)
    return ST.incidence_to_first_detection(st.cured_patients, S.first_detection_after_cure(st.confirmation_days))


def retest_interval_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles of days between confirmation tests after cure, by sex, route and age band."""
    st = study(spark, folder)
    return ST.retest_intervals(st.cured_patients, S.days_after_cure(st.confirmation_days))


def reinfection_free_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Kaplan-Meier curve of the days from cure to the first detectable result."""
    return V.survival_curve(study(spark, folder).times_to_detection)


def reinfection_rate_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Reinfection rate by sex, route and age band, each adjusted for the others."""
    return V.rate_ratios(study(spark, folder).times_to_detection)


def new_hcv_infections_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """New HCV infections per 100 person-years among patients who first tested negative."""
    return EP.infections_by_year(EP.tested_spans(study(spark, folder).lab_facts))


def mortality_by_hcv_status(spark: SparkSession, folder: str) -> DataFrame:
    """Deaths per 100 person-years while patients were HCV negative, positive and cured."""
    st = study(spark, folder)
    return EP.mortality_by_status(EP.tested_spans(st.lab_facts), S.death_dates(st.tables.patient), S.cure_dates(st.confirmation_days))


def cohort_changes(spark: SparkSession, folder: str, earlier: str = "2023-09-22") -> DataFrame:
    """Patients who joined, left or changed in the cured cohort since an earlier extraction.

    Visits entered before ``earlier`` stand for what that extraction held.
    """
    now = study(spark, folder)
    visits = now.tables.visit.where(F.col("createdate") < X.ts_literal(earlier))
    return A.cohort_changes(study(spark, folder, visit=visits).cohort_per_patient, now.cohort_per_patient)


def cured_patient_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """CD4 count, HIV viral load and antiretroviral regimen known at each patient's cure."""
    return _baseline(study(spark, folder))


def _baseline(st: Study) -> DataFrame:
    t = st.tables
    return B.baseline_at_cure(materialize(st.cured_patients), t.patient, t.visit, t.visitstandard, t.investigation, t.arvpatient,
                              t.code, st.cfg)


def cohort_characteristics(spark: SparkSession, folder: str, run_date: str | None = None, out: str | None = None) -> DataFrame:
    """The study's table of characteristics by reinfection status, also written as a dated CSV folder."""
    st = study(spark, folder)
    patients = materialize(st.cohort_per_patient.join(_baseline(st), "id"))
    table = materialize(B.characteristics(patients))
    E.write_dated_csv(table, out or run_dir(spark, "exports"), "cohort_characteristics", run_date or today())
    return table


def retest_worklist(spark: SparkSession, folder: str, as_of: str = "2024-12-31", run_date: str | None = None,
                    out: str | None = None) -> DataFrame:
    """Living cured patients overdue for a retest, also written as a dated CSV folder."""
    st = study(spark, folder)
    t = st.tables
    late = materialize(FU.overdue_retests(materialize(st.cured_patients), t.patient, t.visit, t.lftcntr, as_of))
    E.write_dated_csv(late, out or run_dir(spark, "exports"), "retest_worklist", run_date or today())
    return late


def incidence_by_genotype(spark: SparkSession, folder: str) -> DataFrame:
    """Reinfection incidence by the HCV genotype recorded with each treatment course
    (NULL a group of its own)."""
    cohort = study(spark, folder).counted_cohort("Genotype", extra=("Genotype",))
    return ST.incidence(cohort, by=["Genotype"], weight=C.weight())


def incidence_by_treatment_year(spark: SparkSession, folder: str) -> DataFrame:
    cohort = study(spark, folder).counted_cohort("EndDateEarly", "EndDateLate", "End_Date")
    return ST.incidence_by_treatment_year(cohort, weight=C.weight())


def age_median_iqr(spark: SparkSession, folder: str) -> DataFrame:
    cohort = study(spark, folder).cohort.withColumn("ty", F.year("HCVtrtEnddateF"))
    return ST.with_median_iqr(cohort, "age", "agemdn", "ageIQR")


def followup_median_iqr(spark: SparkSession, folder: str) -> DataFrame:
    return ST.with_median_iqr(study(spark, folder).cohort, "followup_time_years", "reinfmdnflwpd", "reinfflwpIQR")


def followup_median_iqr_reinfected(spark: SparkSession, folder: str) -> DataFrame:
    return ST.with_median_iqr(study(spark, folder).cohort, "followup_time_years", "reinfmdnflwpd",
                              "reinfflwpIQR", where=F.col("lsrslt_conf") == POSITIVE)


def approx_followup_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return ST.ranked_quantiles(study(spark, folder).counted_cohort(), "followup_time_years", (0.25, 0.5, 0.75),
                               ("p25", "p50", "p75"), C.weight())


# --- exports -----------------------------------------------------------------------------------

def today() -> str:
    return dt.date.today().isoformat()


def incidence_exports(cohort: DataFrame, out: str, run_date: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Write the whole-cohort and retested incidence tables as dated CSV folders and return
    both populations, labelled, with their totals.

    The files are compressed: patients without a personal number are linked to every registry
    course without one, so a large cohort holds very many rows that are nearly alike.
    """
    every = ST.with_incidence(cohort, cfg=cfg, written=True)
    again = ST.with_incidence(cohort, where=ST.retested(), cfg=cfg, written=True)
    E.write_dated_csv(every, out, "reinfection_incidence", run_date, "gzip")
    E.write_dated_csv(again, out, "reinfection_incidence_retested", run_date, "gzip")
    return (every.select(F.lit("all").alias("population"), "*")
            .unionByName(again.select(F.lit("retested").alias("population"), "*")))


def incidence_cohort_exports(spark: SparkSession, folder: str, run_date: str | None = None,
                             out: str | None = None) -> DataFrame:
    base = out or run_dir(spark, "exports")
    cohort = E.write_table(study(spark, folder).cohort, f"{base}/cured_cohort_table")
    return incidence_exports(cohort, base, run_date or today())


def dated_csv_export(spark: SparkSession, folder: str, run_date: str | None = None,
                     out: str | None = None) -> DataFrame:
    """Write the cured cohort as a dated CSV folder and return the folder read back as text."""
    base = out or run_dir(spark, "exports")
    cohort = study(spark, folder).cohort
    path = E.write_dated_csv(cohort, base, "cured_cohort", run_date or today())
    return E.read_csv_text(spark, path, list(C.COHORT_COLUMNS))


def run_study(st: Study, out: str, run_date: str) -> DataFrame:
    """The whole study: build the cured cohort once, then write the three dated CSV outputs
    (cohort, whole-cohort incidence, retested incidence). A rerun with the same date
    replaces them. Returns the cohort as written."""
    cohort = E.write_table(st.cohort, f"{out.rstrip('/')}/cured_cohort_{run_date}_table")
    E.write_dated_csv(cohort, out, "cured_cohort", run_date, "gzip")
    incidence_exports(cohort, out, run_date, st.cfg)
    return cohort


def hcv_reinfection_study(spark: SparkSession, folder: str, registry_workbooks: str, sheet: str = "Registry",
                          out: str | None = None, run_date: str | None = None,
                          cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The whole reinfection study over the clinic tables of ``folder`` and the registry
    sheet of every workbook in ``registry_workbooks``.

    Writes the dated cohort CSV and the two dated incidence CSVs under ``out`` (by
    default a fresh folder inside the shared folder) and returns the cured cohort.
    """
    registry = read_registry_workbooks(spark, registry_workbooks, sheet)
    st = study(spark, folder, cfg, registry=registry)
    return run_study(st, out or run_dir(spark, "study"), run_date or today())
