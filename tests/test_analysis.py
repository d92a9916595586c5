"""One run of the whole analysis: every output equals its own job's, and none reads the raw tables again."""

import shutil

from cohortkit.plans import cohort, patients, severity
from cohortkit.plans.analysis import analysis_run
from compare import assert_same_rows


def test_outputs_equal_the_single_jobs_and_come_from_the_written_table(spark, sf0001, tmp_path, monkeypatch):
    data = tmp_path / "data"
    data.mkdir()
    for table in ("stays", "demographics"):
        shutil.copy(f"{sf0001}/{table}.parquet", data)
    write = patients.sinks.write_table

    def write_then_lose_the_stays(df, path):
        written = write(df, path)
        (data / "stays.parquet").rename(data / "moved.parquet")
        return written

    out = f"{tmp_path}/run"
    with monkeypatch.context() as patched:
        patched.setattr(patients.sinks, "write_table", write_then_lose_the_stays)
        # The model job writes through the same function, when there are no stays left to lose.
        patched.setattr(severity, "sinks", type("plain", (), {"write_table": staticmethod(write)}))
        counts = {r.output: r.n_rows for r in analysis_run(spark, str(data), out).collect()}
    for name, sql in {"patient_features": patients.PATIENT_FEATURES_SQL, "treated_cohort": cohort.TREATED_COHORT_SQL,
                      "grouped_box_stats": cohort.GROUPED_BOX_STATS_SQL, "histograms": cohort.HISTOGRAMS_SQL,
                      "grouped_density": cohort.GROUPED_DENSITY_SQL, "pairwise_bins": cohort.PAIRWISE_BINS_SQL,
                      "category_frequencies": cohort.CATEGORY_FREQUENCIES_SQL,
                      "share_by_severity": cohort.SHARE_BY_SEVERITY_SQL}.items():
        table = spark.read.parquet(f"{out}/{name}")
        assert_same_rows(table, sql, sf0001)
        assert counts.pop(name) == table.count()
    model = sorted(spark.read.parquet(f"{out}/severity_model").collect())
    assert model == sorted(severity.severity_model(spark, sf0001).collect()) and counts == {"severity_model": len(model)}
    assert spark.read.parquet(f"{out}/model/validation_confusion").count() > 0
    assert {r.output: r.n_rows for r in analysis_run(spark, sf0001, out).collect()}["severity_model"] == len(model)
