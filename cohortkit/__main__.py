"""Run one job from the command line (also through ``spark-submit``).

    python -m cohortkit patient_features /data/extract --output hdfs:///tables/patients
    python -m cohortkit --list

The job reads the tables of ``data_dir``; its result is written to ``--output``
as a new committed version of a Parquet table (see :mod:`cohortkit.sources.sinks`),
or, without ``--output``, a few rows are shown. The session comes from the
environment (``spark-submit`` settings, or a local session when run directly).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from cohortkit.plans import analysis, audits, cohort, course, intake_jobs, merge, outcome, patients, severity
from cohortkit.sources import sinks

JOBS = {
    "analysis_run": analysis.analysis_run,
    "severity_measure_check": outcome.severity_measure_check,
    "model_selection": severity.model_selection,
    "model_cross_validation": severity.model_cross_validation,
    "patient_features": patients.patient_features,
    "clean_stays": patients.clean_stays,
    "clean_demographics": patients.clean_demographics_job,
    "parse_stay_dates": patients.parse_stay_dates,
    "patient_rollup": patients.patient_rollup_job,
    "distinct_stays": patients.distinct_stays,
    "latest_stay_versions": patients.latest_stay_versions,
    "one_registration_per_patient": patients.one_registration_per_patient,
    "comorbidity_count": patients.comorbidity_count,
    "pack_symptoms": patients.pack_symptoms,
    "symptom_severity_by_name": patients.symptom_severity_by_name,
    "missing_value_audit": audits.missing_value_audit,
    "parse_failure_audit": audits.parse_failure_audit,
    "duplicate_audit": audits.duplicate_audit,
    "hbp_code_map": audits.hbp_code_map,
    "race_label_map": audits.race_label_map,
    "gender_code_map": audits.gender_code_map,
    "stays_without_registration": audits.stays_without_registration,
    "registrations_without_stays": audits.registrations_without_stays,
    "treatment_label": cohort.treatment_label,
    "treated_cohort": cohort.treated_cohort,
    "unpivot_treatments": cohort.unpivot_treatments,
    "untreated_patients": cohort.untreated_patients,
    "treatment_overlap_check": cohort.treatment_overlap_check,
    "treatment_severity_table": cohort.treatment_severity_table,
    "category_frequencies": cohort.category_frequencies,
    "share_by_severity": cohort.share_by_severity,
    "grouped_box_stats": cohort.grouped_box_stats,
    "approx_box_stats": cohort.approx_box_stats,
    "grouped_density": cohort.grouped_density,
    "binned_density": cohort.binned_density,
    "series_density": cohort.series_density,
    "grouped_points": cohort.grouped_points,
    "histograms": cohort.histograms,
    "pairwise_bins": cohort.pairwise_bins,
    "pairwise_correlation": cohort.pairwise_correlation,
    "cohort_profile": cohort.cohort_profile,
    "treatment_response": course.treatment_response,
    "current_severity_features": course.current_severity_features,
    "train_test_split": severity.train_test_split,
    "three_way_split": severity.three_way_split,
    "approx_split": severity.approx_split,
    "repeated_kfold": severity.repeated_kfold,
    "sample_fraction": severity.sample_fraction,
    "severity_class_counts": severity.severity_class_counts,
    "scale_with_partial_stats": severity.scale_with_partial_stats,
    "stay_length_by_treatment": cohort.stay_length_by_treatment,
    "race_one_hot": severity.race_one_hot,
    "registration_indicators": severity.registration_indicators,
    "binary_columns": severity.binary_columns,
    "training_scaling_stats": severity.training_scaling_stats,
    "apply_scale": severity.apply_scale,
    "balanced_weights": severity.balanced_weights,
    "feature_matrix": severity.feature_matrix,
    "logistic_predict": severity.logistic_predict,
    "prediction_error": severity.prediction_error,
    "confusion_matrix": severity.confusion_matrix,
    "weighted_f1": severity.weighted_f1,
    "logistic_fit": severity.logistic_fit,
    "severity_model": severity.severity_model,
    "score_new_patients": severity.score_new_patients,
    "severity_predictor_comparison": severity.severity_predictor_comparison,
    "holdout_evaluation": severity.holdout_evaluation,
    "severity_cross_validation": severity.severity_cross_validation,
    "coefficient_stability": severity.coefficient_stability,
    "scan_by_extension": intake_jobs.scan_by_extension,
    "scan_by_header": intake_jobs.scan_by_header,
    "scan_csv": intake_jobs.scan_csv,
    "intake_stays": intake_jobs.intake_stays,
    "intake_registrations": intake_jobs.intake_registrations,
    "intake_quarantine": intake_jobs.intake_quarantine,
    "archive_current_stays": intake_jobs.archive_current_stays,
    "intake_patient_features": intake_jobs.intake_patient_features,
    "patient_features_from_folder": intake_jobs.patient_features_from_folder,
    "patient_features_merge": merge.patient_features_merge,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cohortkit", description="Run one cohortkit job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables (or the CSV folder)")
    parser.add_argument("--output", help="write the result to this new folder as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.data_dir:
        parser.error(f"give a job name and a data folder; jobs: {', '.join(sorted(JOBS))}")
    spark = SparkSession.builder.appName(f"cohortkit-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    if args.output:
        sinks.write_table(result, args.output)
        print(args.output)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
