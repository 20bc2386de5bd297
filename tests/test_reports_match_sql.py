"""Every named report equals its reference SQL (run by DuckDB) as a multiset of rows,
on the smallest tables and on the tables with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from cohortlens.plans import reference_sql as SQL
from cohortlens.plans import reports as R
from compare import diff, duck, duck_rows, spark_rows

CASES = {
    "screening_summary": (R.screening_summary, SQL.SCREENING_SUMMARY),
    "confirmation_summary": (R.confirmation_summary, SQL.CONFIRMATION_SUMMARY),
    "care_cascade": (R.care_cascade, SQL.CARE_CASCADE),
    "cured_cohort": (R.cured_cohort, SQL.CURED_COHORT),
    "reinfection_incidence": (R.reinfection_incidence, SQL.REINFECTION_INCIDENCE),
    "reinfection_incidence_retested": (R.reinfection_incidence_retested, SQL.REINFECTION_INCIDENCE_RETESTED),
    "incidence_cohort_exports": (R.incidence_cohort_exports, SQL.INCIDENCE_COHORT_EXPORTS),
    "cohort_without_emigrants": (R.cohort_without_emigrants, SQL.COHORT_WITHOUT_EMIGRANTS),
    "registry_only_positives": (R.registry_only_positives, SQL.REGISTRY_ONLY_POSITIVES),
    "eligible_patients": (R.eligible_patients, SQL.ELIGIBLE_PATIENTS),
    "visit_history": (R.visit_history, SQL.VISIT_HISTORY),
    "lab_events": (R.lab_events, SQL.LAB_EVENTS),
    "dispensing_history": (R.dispensing_history, SQL.DISPENSING_HISTORY),
    "vaccination_screenings": (R.vaccination_screenings, SQL.VACCINATION_SCREENINGS),
    "na_strings_to_null": (R.na_strings_to_null, SQL.NA_STRINGS_TO_NULL),
    "visit_history_filtered": (R.visit_history_filtered, SQL.VISIT_HISTORY_FILTERED),
    "hiv_marker_events": (R.hiv_marker_events, SQL.HIV_MARKER_EVENTS),
    "incidence_by_stratum": (R.incidence_by_stratum, SQL.INCIDENCE_BY_STRATUM),
    "incidence_by_treatment_year": (R.incidence_by_treatment_year, SQL.INCIDENCE_BY_TREATMENT_YEAR),
    "duplicate_registrations": (R.duplicate_registrations, SQL.DUPLICATE_REGISTRATIONS),
    "registry_duplicate_courses": (R.registry_duplicate_courses, SQL.REGISTRY_DUPLICATE_COURSES),
    "unlinked_registry_rows": (R.unlinked_registry_rows, SQL.UNLINKED_REGISTRY_ROWS),
    "lab_events_quarantine": (R.lab_events_quarantine, SQL.LAB_EVENTS_QUARANTINE),
    "patient_identity_links": (R.patient_identity_links, SQL.PATIENT_IDENTITY_LINKS),
    "first_detection_after_cure": (R.first_detection_after_cure, SQL.FIRST_DETECTION_AFTER_CURE),
    "result_transition_counts": (R.result_transition_counts, SQL.RESULT_TRANSITION_COUNTS),
    "cured_cohort_per_patient": (R.cured_cohort_per_patient, SQL.CURED_COHORT_PER_PATIENT),
    "reinfection_incidence_per_patient": (R.reinfection_incidence_per_patient,
                                          SQL.REINFECTION_INCIDENCE_PER_PATIENT),
    "cured_cohort_strict": (R.cured_cohort_strict, SQL.CURED_COHORT_STRICT),
    "hcv_test_panels": (R.hcv_test_panels, SQL.HCV_TEST_PANELS),
    "patient_demographics": (R.patient_demographics, SQL.PATIENT_DEMOGRAPHICS),
    "normalize_result_text": (R.normalize_result_text, SQL.NORMALIZE_RESULT_TEXT),
    "classify_screening_results": (R.classify_screening_results, SQL.CLASSIFY_SCREENING_RESULTS),
    "classify_confirmation_results": (R.classify_confirmation_results, SQL.CLASSIFY_CONFIRMATION_RESULTS),
    "result_rule_disagreement": (R.result_rule_disagreement, SQL.RESULT_RULE_DISAGREEMENT),
    "treatment_response_tests": (R.treatment_response_tests, SQL.TREATMENT_RESPONSE_TESTS),
    "unconfirmed_screen_positives": (R.unconfirmed_screen_positives, SQL.UNCONFIRMED_SCREEN_POSITIVES),
    "result_digits_only": (R.result_digits_only, SQL.RESULT_DIGITS_ONLY),
    "personal_number_check": (R.personal_number_check, SQL.PERSONAL_NUMBER_CHECK),
    "first_test_code_counts": (R.first_test_code_counts, SQL.FIRST_TEST_CODE_COUNTS),
    "ever_positive_counts": (R.ever_positive_counts, SQL.EVER_POSITIVE_COUNTS),
    "retest_status_counts": (R.retest_status_counts, SQL.RETEST_STATUS_COUNTS),
    "retested_by_sex": (R.retested_by_sex, SQL.RETESTED_BY_SEX),
    "minors": (R.minors, SQL.MINORS),
    "age_median_iqr": (R.age_median_iqr, SQL.AGE_MEDIAN_IQR),
    "followup_median_iqr": (R.followup_median_iqr, SQL.FOLLOWUP_MEDIAN_IQR),
    "followup_median_iqr_reinfected": (R.followup_median_iqr_reinfected, SQL.FOLLOWUP_MEDIAN_IQR_REINFECTED),
    "care_cascade_counts": (R.care_cascade_counts, SQL.CARE_CASCADE_COUNTS),
    "pad_registration_numbers": (R.pad_registration_numbers, SQL.PAD_REGISTRATION_NUMBERS),
    "lab_result_completeness": (R.lab_result_completeness, SQL.LAB_RESULT_COMPLETENESS),
    "incidence_by_centre": (R.incidence_by_centre, SQL.INCIDENCE_BY_CENTRE),
    "reinfection_free_survival": (R.reinfection_free_survival, SQL.REINFECTION_FREE_SURVIVAL),
    "cured_patient_baseline": (R.cured_patient_baseline, SQL.CURED_PATIENT_BASELINE),
    "cohort_characteristics": (R.cohort_characteristics, SQL.COHORT_CHARACTERISTICS),
    "registry_reconciliation": (R.registry_reconciliation, SQL.REGISTRY_RECONCILIATION),
    "arv_treatment_episodes": (R.arv_treatment_episodes, SQL.ARV_TREATMENT_EPISODES),
    "retest_worklist": (R.retest_worklist, SQL.RETEST_WORKLIST),
    "new_hcv_infections_by_year": (R.new_hcv_infections_by_year, SQL.NEW_HCV_INFECTIONS_BY_YEAR),
    "mortality_by_hcv_status": (R.mortality_by_hcv_status, SQL.MORTALITY_BY_HCV_STATUS),
    "clinic_date_audit": (R.clinic_date_audit, SQL.CLINIC_DATE_AUDIT),
    "incidence_by_genotype": (R.incidence_by_genotype, SQL.INCIDENCE_BY_GENOTYPE),
}


@pytest.fixture(scope="module")
def duck_small(tables_dir):
    return duck(tables_dir)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duck(odd_dir)


def _check(spark, folder, con, name):
    fn, sql = CASES[name]
    df = fn(spark, folder)
    cols = df.columns
    got, want = spark_rows(df, cols), duck_rows(con, sql, cols)
    assert got == want, f"{name}\n" + diff(got, want)


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, tables_dir, duck_small, name):
    _check(spark, tables_dir, duck_small, name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd_dir, duck_odd, name):
    _check(spark, odd_dir, duck_odd, name)
