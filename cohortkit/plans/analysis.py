"""The whole analysis in one run, from one written patient table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators import profile
from cohortkit.plans import cohort
from cohortkit.plans.patients import PATIENT_COLUMNS, patient_features
from cohortkit.plans.severity import severity_model
from cohortkit.session import default_output
from cohortkit.sources.sinks import write_table


def profiles_of(patients: DataFrame) -> dict[str, DataFrame]:
    """The study's profiles of a patient table, by the names of the jobs that make each from the raw stays."""
    treated = cohort.treated_rows(patients)
    measures = cohort.cohort_measures(treated)
    return {
        "treated_cohort": treated.select(*PATIENT_COLUMNS, "treatment_type"),
        "grouped_box_stats": profile.box_stats(measures, cohort.COHORT_GROUPS, "value"),
        "grouped_density": profile.kernel_density(measures, cohort.COHORT_GROUPS, "value"),
        "histograms": profile.histograms(patients, cohort.NUMERIC_COLUMNS, 20),
        "pairwise_bins": profile.pairwise_bins(patients, cohort.NUMERIC_COLUMNS, 10),
        "category_frequencies": profile.value_counts(patients, cohort.CATEGORICAL_COLUMNS),
        "share_by_severity": profile.share_by_level(patients, cohort.SHARE_FLAGS, cohort.OUTCOME),
    }


def analysis_run(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the patient table once, then every profile and the severity model from that table alone.

    The raw stays are read once, and changes to them during or after the run reach no output. Each output is a table of
    its own below ``output_path`` (a fresh folder by default) and replaces that of an earlier run; the fitted model and its
    validation confusion matrix go to ``model``. Returns the outputs with their numbers of rows.
    """
    output_path = output_path or default_output(spark, "analysis")
    patients = patient_features(spark, data_dir, f"{output_path}/patient_features")
    outputs = profiles_of(patients)
    outputs["severity_model"] = severity_model(spark, data_dir, f"{output_path}/model", patients=patients)
    written = {name: write_table(table, f"{output_path}/{name}") for name, table in outputs.items()}
    counts = [(name, table.count()) for name, table in {"patient_features": patients, **written}.items()]
    return spark.createDataFrame(counts, "output string, n_rows bigint")
