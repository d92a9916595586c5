"""Physical plans: no per-row Python, filters and column pruning reach the scan, no cartesian joins."""

import pytest

from cohortkit.plans import audits, cohort, course, intake_jobs, patients, severity

LAZY_JOBS = {
    "patient_table": patients.patient_table,
    "clean_stays": patients.clean_stays,
    "latest_stay_versions": patients.latest_stay_versions,
    "one_registration_per_patient": patients.one_registration_per_patient,
    "duplicate_audit": audits.duplicate_audit,
    "missing_value_audit": audits.missing_value_audit,
    "stays_without_registration": audits.stays_without_registration,
    "treated_cohort": cohort.treated_cohort,
    "category_frequencies": cohort.category_frequencies,
    "grouped_box_stats": cohort.grouped_box_stats,
    "approx_box_stats": cohort.approx_box_stats,
    "grouped_density": cohort.grouped_density,
    "binned_density": cohort.binned_density,
    "grouped_points": cohort.grouped_points,
    "pairwise_correlation": cohort.pairwise_correlation,
    "three_way_split": severity.three_way_split,
    "sample_fraction": severity.sample_fraction,
    "logistic_predict": severity.logistic_predict,
    "weighted_f1": severity.weighted_f1,
    "scan_csv": intake_jobs.scan_csv,
}


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(LAZY_JOBS))
def test_no_python_and_no_cartesian(spark, sf001, name):
    plan = physical(LAZY_JOBS[name](spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "CartesianProduct",
                   "BroadcastNestedLoopJoin"):
        assert marker not in plan, f"{name} plan contains {marker}"


def test_patient_table_prunes_and_pushes_down(spark, sf001):
    plan = physical(patients.patient_table(spark, sf001))
    assert "PushedFilters: [IsNotNull(id)]" in plan
    assert "discharge_note" not in plan and "recorded_at" not in plan
    assert "resident_status" not in plan


def test_patient_table_shuffles_stays_once(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = physical(patients.patient_table(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # One shuffle of the partially aggregated stays by id; the registrations are
    # de-duplicated (one shuffle) and then shuffled by id for the join.
    assert plan.count("Exchange hashpartitioning") == 3
    assert plan.count("stays.parquet") == 1 and "partial_max" in plan


@pytest.mark.parametrize("name", ["grouped_density", "binned_density", "approx_box_stats", "three_way_split",
                                  "sample_fraction", "logistic_predict"])
def test_stays_scanned_at_most_once_per_plan(spark, sf001, name):
    jobs = {**LAZY_JOBS, "binned_density": cohort.binned_density, "three_way_split": severity.three_way_split}
    plan = physical(jobs[name](spark, sf001))
    assert plan.count("stays.parquet") <= 1


@pytest.mark.parametrize("job", [patients.distinct_stays, patients.latest_stay_versions])
def test_stays_are_dealt_out_before_they_are_compared(spark, sf001, job):
    """Nearly all stays differ: a task that compared them before the shuffle would hold all that it scans."""
    above, exchange, below = physical(job(spark, sf001)).partition("Exchange hashpartitioning(stay_id")
    assert exchange and "Aggregate" in above and "Aggregate" not in below and "Sort" not in below


def test_days_are_dealt_out_before_stays_are_ordered(spark):
    stays = spark.createDataFrame([(1, 10, "2020-01-01"), (1, 11, "2020-01-01"), (1, 12, "2020-02-01")], "id long, stay_id long, admission string")
    following = course.next_stays(stays, [])
    assert "REPARTITION_BY_NUM" in physical(following)
    assert sorted((r.stay.stay_id, r.following.stay_id) for r in following.collect()) == [(10, 11), (11, 12)]


def test_treatment_response_shuffles_only_what_it_needs(spark, sf001):
    plan = physical(course.treatment_response(spark, sf001))
    # Versions of a stay, stays of a day, days of a patient, and the groups of the result.
    assert plan.count("Exchange hashpartitioning") == 4 and plan.count("stays.parquet") == 1
    assert "weight" not in plan and "date_of_discharge" not in plan


def test_next_stays_with_full_days_and_missing_values(spark):
    # Made-up stays: (patient, stay, day of admission, severity).
    rows = [(1, 5, "d1", 3), (1, 2, "d1", None), (1, 9, "d1", 1), (1, 1, "d2", None), (1, 8, "d3", 2), (1, 3, "d3", 0),
            (2, 4, "d1", 1), (3, 6, "d2", None), (3, 7, "d4", 2)]
    stays = spark.createDataFrame(rows, "id long, stay_id long, admission string, severity int")
    found = sorted((r.id, *r.stay, *r.following) for r in course.next_stays(stays, ["severity"]).collect())
    assert [(r[0], r[2], r[3], r[5], r[6]) for r in found] == [
        (1, 2, None, 5, 3), (1, 5, 3, 9, 1), (1, 9, 1, 1, None), (1, 1, None, 3, 0), (1, 3, 0, 8, 2), (3, 6, None, 7, 2)]
