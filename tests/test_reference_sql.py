"""Every query with a reference statement agrees with DuckDB on the test tables."""

import os

import pytest

from cohortkit.plans import audits, cohort, course, intake_jobs, merge, outcome, patients, severity
from compare import assert_same_rows

PAIRS = {
    "patient_features": (patients.patient_features, patients.PATIENT_FEATURES_SQL),
    "clean_stays": (patients.clean_stays, patients.CLEAN_STAYS_SQL),
    "clean_demographics": (patients.clean_demographics_job, patients.CLEAN_DEMOGRAPHICS_SQL),
    "parse_stay_dates": (patients.parse_stay_dates, patients.PARSE_STAY_DATES_SQL),
    "patient_rollup": (patients.patient_rollup_job, patients.PATIENT_ROLLUP_SQL),
    "distinct_stays": (patients.distinct_stays, patients.DISTINCT_STAYS_SQL),
    "latest_stay_versions": (patients.latest_stay_versions, patients.LATEST_STAY_VERSIONS_SQL),
    "comorbidity_count": (patients.comorbidity_count, patients.COMORBIDITY_COUNT_SQL),
    "pack_symptoms": (patients.pack_symptoms, patients.PACK_SYMPTOMS_SQL),
    "symptom_severity_by_name": (patients.symptom_severity_by_name, patients.SYMPTOM_SEVERITY_BY_NAME_SQL),
    "patient_features_merge": (merge.patient_features_merge, patients.PATIENT_FEATURES_SQL),
}
for _name in ["missing_value_audit", "parse_failure_audit", "duplicate_audit", "hbp_code_map", "race_label_map",
              "gender_code_map", "stays_without_registration", "registrations_without_stays"]:
    PAIRS[_name] = (getattr(audits, _name), getattr(audits, _name.upper() + "_SQL"))
for _name in ["treatment_label", "treated_cohort", "unpivot_treatments", "untreated_patients",
              "treatment_overlap_check", "category_frequencies", "share_by_severity", "grouped_box_stats",
              "grouped_density", "histograms", "pairwise_bins", "pairwise_correlation", "treatment_severity_table"]:
    PAIRS[_name] = (getattr(cohort, _name), getattr(cohort, _name.upper() + "_SQL"))
for _name in ["train_test_split", "three_way_split", "severity_class_counts", "race_one_hot", "registration_indicators", "binary_columns",
              "training_scaling_stats", "apply_scale", "balanced_weights", "feature_matrix", "logistic_predict",
              "prediction_error", "confusion_matrix", "weighted_f1"]:
    PAIRS[_name] = (getattr(severity, _name), getattr(severity, _name.upper() + "_SQL"))
for _name in ["scan_by_extension", "scan_by_header", "scan_csv", "intake_stays", "intake_registrations",
              "intake_quarantine", "intake_patient_features"]:
    PAIRS[_name] = (getattr(intake_jobs, _name), getattr(intake_jobs, _name.upper() + "_SQL"))

for _name in ["treatment_response", "current_severity_features"]:
    PAIRS[_name] = (getattr(course, _name), getattr(course, _name.upper() + "_SQL"))
PAIRS["series_density"] = (cohort.series_density, cohort.GROUPED_DENSITY_SQL)
PAIRS["severity_measure_check"] = (outcome.severity_measure_check, outcome.SEVERITY_MEASURE_CHECK_SQL)
PAIRS["archive_current_stays"] = (intake_jobs.archive_current_stays, intake_jobs.ARCHIVE_CURRENT_STAYS_SQL)

# The messy copy of the tables (nulls, repeats, repeated keys) for the queries
# whose rules deal with dirt.
ODD = ["patient_features", "clean_stays", "clean_demographics", "patient_rollup", "distinct_stays",
       "latest_stay_versions", "missing_value_audit", "parse_failure_audit", "duplicate_audit", "hbp_code_map",
       "treatment_label", "category_frequencies", "grouped_box_stats", "histograms", "pairwise_correlation",
       "three_way_split", "logistic_predict", "intake_stays", "intake_quarantine",
       "treatment_response", "current_severity_features", "archive_current_stays",
       "severity_measure_check", "race_one_hot", "registration_indicators", "series_density"]


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sf001(spark, sf001, name):
    query, sql = PAIRS[name]
    assert_same_rows(query(spark, sf001), sql, sf001, rel=1e-7)


@pytest.mark.parametrize("name", ODD)
def test_matches_reference_odd(spark, name):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    query, sql = PAIRS[name]
    assert_same_rows(query(spark, odd), sql, odd, rel=1e-7)
