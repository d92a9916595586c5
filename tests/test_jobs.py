"""Jobs whose output is open in part: their fixed rules hold and their choices repeat."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortkit.operators import features
from cohortkit.plans import patients, severity
from cohortkit.sources.tables import read_demographics
from compare import duckdb_frame


def test_one_registration_per_patient(spark, sf001):
    chosen = patients.one_registration_per_patient(spark, sf001)
    rows = chosen.collect()
    demo = read_demographics(spark, sf001)
    assert len(rows) == len({r["patient_id"] for r in rows}) == demo.select("patient_id").distinct().count()
    # Every chosen row is one of the patient's own rows, unchanged.
    missing = chosen.exceptAll(demo)
    assert missing.count() == 0
    again = patients.one_registration_per_patient(spark, sf001)
    assert sorted(map(tuple, again.repartition(5).collect()), key=repr) == sorted(map(tuple, rows), key=repr)


def test_severity_model_rows(spark, sf001):
    out = severity.severity_model(spark, sf001).collect()
    splits = {r["id"]: r["split"] for r in severity.three_way_split(spark, sf001).collect()}
    assert out and all(splits[r["id"]] == "valid" for r in out)
    assert all(r["mistakes"] == r["symptom_severity_cur"] - r["symptoms_pred"] for r in out)
    labels = duckdb_frame("SELECT DISTINCT symptom_severity_cur AS s FROM (" + patients.PATIENT_FEATURES_SQL + ")",
                          sf001)["s"].dropna().astype(int).tolist()
    assert {r["symptoms_pred"] for r in out} <= set(labels)


def test_logistic_fit_saves_a_usable_model(spark, sf001):
    import uuid

    from cohortkit.session import checkpoint_root

    out = f"{checkpoint_root(spark)}/tests/fit-{uuid.uuid4().hex[:8]}"
    coefs = severity.logistic_fit(spark, sf001, output_path=out)
    stats = spark.read.parquet(f"{out}/scaling_stats")
    assert {r["feature"] for r in stats.collect()} == {
        "gaf_lv_24", "ips_duration_mean", "cgis_change_mean", "bmi_cur", "age_years"}
    rows = coefs.collect()
    classes = {r["class_label"] for r in rows}
    assert len(classes) >= 2
    intercepts = [r["coefficient"] for r in rows if r["feature"] == "intercept"]
    assert len(intercepts) == len(classes) and abs(sum(intercepts)) < 1e-9
    assert coefs.where(F.col("coefficient").isNull()).count() == 0
    # Scoring with the saved model gives the predictions of the model job.
    scored = severity.logistic_predict(spark, sf001, model_path=out).where("symptoms_pred IS NOT NULL")
    valid = severity.severity_model(spark, sf001).select("id", "symptoms_pred")
    both = scored.select("id", "symptoms_pred").join(valid.select("id").distinct(), "id", "left_semi")
    assert sorted(both.collect()) == sorted(valid.collect())


def test_class_weights_are_those_of_the_whole_training_split(spark, sf001):
    data = severity.SeverityData(spark, sf001)
    weights = {r["class_label"]: r["weight"] for r in severity.balanced_weights(spark, sf001).collect()}
    coefs = severity.M.collect_coefficients(severity.logistic_fit(spark, sf001))
    rows = data.split("train").select("features", severity.LABEL).toPandas()
    x = np.column_stack([np.array(rows["features"].tolist()), np.ones(len(rows))])
    y = rows[severity.LABEL].to_numpy()
    beta = np.array([[coefs[k][f] for f in [*data.inputs, "intercept"]] for k in sorted(coefs)])
    p = np.exp(x @ beta.T)
    p /= p.sum(axis=1, keepdims=True)
    residual = (p - np.equal.outer(y, sorted(coefs))) * np.array([weights[k] for k in y])[:, None]
    penalty = beta.copy()
    penalty[:, -1] = 0
    assert np.linalg.norm(residual.T @ x + penalty) < 1e-4


def test_symptom_columns_are_found_by_name(spark, sf0001, tmp_path):
    stays = spark.read.parquet(f"{sf0001}/stays.parquet")
    stays.withColumn("symptom_4", F.lit(1)).write.parquet(f"{tmp_path}/stays.parquet")
    severity_rows = patients.symptom_severity_by_name(spark, str(tmp_path))
    assert {r[0] for r in severity_rows.select("n_symptom_columns").distinct().collect()} == {4}
    assert patients.pack_symptoms(spark, str(tmp_path)).where(F.size("symptoms") != 4).count() == 0
    # The cleaned stays keep summing the three symptoms of the extract.
    assert patients.clean_stays(spark, str(tmp_path)).exceptAll(patients.clean_stays(spark, sf0001)).count() == 0


def test_indicators_for_one_and_for_very_many_levels(spark):
    one = spark.createDataFrame([(1, "a"), (2, "a")], "id bigint, race string")
    levels = features.numbered_levels(one, ["race"])
    assert levels.count() == 0 and features.one_hot_long(one, ["id"], "race", levels).count() == 0
    many = spark.range(10_001).select("id", F.concat(F.lit("level"), "id").alias("race"))
    levels = features.numbered_levels(many, ["race"])
    cells = features.one_hot_long(many.where("id < 20"), ["id"], "race", levels)
    assert cells.agg(F.count("*"), F.sum("value")).first()[:] == (200_000, 19)


def test_sparse_indicators_hold_the_places_of_a_rows_levels(spark, monkeypatch):
    rows = spark.createDataFrame([(1, "b", "x"), (2, None, "y"), (3, "a", "y"), (4, "B", None), (5, "é", "x")],
                                 "id int, race string, ward string")
    levels = features.numbered_levels(rows, ["race", "ward"], slices=3)
    # Left out: "B" and "x", the smallest of their columns.
    assert [tuple(r) for r in levels.orderBy("number").collect()] == [
        ("race", "a", 0), ("race", "b", 1), ("race", "é", 2), ("race", None, 3), ("ward", "y", 4), ("ward", None, 5)]
    new = rows.unionAll(spark.createDataFrame([(6, "later", "y")], rows.schema))
    found = features.sparse_indicators(new, ["race", "ward"], levels)
    assert {r.id: r.indices for r in found.collect()} == {1: [1], 2: [3, 4], 3: [0, 4], 4: [5], 5: [2], 6: [4]}
    # The long form is the same whether levels are sent to every executor or met in a shuffle.
    whole = features.one_hot_long(rows, ["id"], "race", levels).collect()
    monkeypatch.setattr(features, "BROADCAST_LEVEL_BYTES", 0)
    monkeypatch.setattr(features, "LEVEL_BLOCK", 2)
    assert sorted(whole, key=repr) == sorted(features.one_hot_long(rows, ["id"], "race", levels).collect(), key=repr)
    assert len(whole) == 5 * 4 and sum(r.value for r in whole) == 4


def test_patient_table_is_plain_parquet_and_replaces_an_earlier_one(spark, sf0001, tmp_path):
    for _ in range(2):
        table = patients.patient_features(spark, sf0001, output_path=f"{tmp_path}/patients")
        assert spark.read.parquet(f"{tmp_path}/patients").count() == table.count() > 0


def test_cross_validation_folds_follow_the_fold_assignment(spark, sf001):
    cv = severity.severity_cross_validation(spark, sf001, folds=3, repeats=2).collect()
    assert len(cv) == 6 and all(0.0 <= r["weighted_f1"] <= 1.0 for r in cv)
    data = severity.SeverityData(spark, sf001)
    used = data.split("train").select("id")
    folds = severity.S.repeated_kfold(data.train_ids, 3, 2, 0)
    expected = {(r["repeat"], r["fold"]): r["n"] for r in
                used.join(folds, "id").groupBy("repeat", "fold").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert {(r["repeat"], r["fold"]): r["n_rows"] for r in cv} == expected
    assert sum(r["n_rows"] for r in cv if r["repeat"] == 1) == used.count()


def test_cohort_profile_agrees_with_the_single_profiles(spark, sf0001):
    from cohortkit.plans import cohort

    prof = cohort.cohort_profile(spark, sf0001).cache()

    def section(name):
        return prof.where(F.col("profile") == name)

    freq = {(r["variable"], r["key"]): r["value"] for r in section("frequency").collect()}
    assert freq == {(r["variable"], r["value"]): float(r["count"])
                    for r in cohort.category_frequencies(spark, sf0001).collect()}
    box = {(r["variable"], r["group"], r["key"]): r["value"] for r in section("box").collect()}
    for r in cohort.grouped_box_stats(spark, sf0001).collect():
        group = f"{'null' if r['symptom_severity_cur'] is None else r['symptom_severity_cur']}|{r['treatment_type']}"
        assert box[(r["measure"], group, "median")] == r["median"]
        assert box[(r["measure"], group, "n_outliers")] == float(r["n_outliers"])
    types = {r["key"]: r["value"] for r in section("treatment_type").collect()}
    labels = cohort.treatment_label(spark, sf0001).groupBy("treatment_type").count().collect()
    assert types == {r["treatment_type"]: float(r["count"]) for r in labels}
    assert {(int(r["key"]), r["group"]) for r in section("treatment_label").collect()} == {
        (r["id"], r["treatment_type"]) for r in cohort.treatment_label(spark, sf0001).collect()}
    curves = {(r["variable"], r["group"], int(r["key"])): (r["x"], r["value"]) for r in section("density").collect()}
    single = cohort.grouped_density(spark, sf0001).collect()
    assert len(curves) == len(single) > 0
    for r in single:
        group = f"{'null' if r['symptom_severity_cur'] is None else r['symptom_severity_cur']}|{r['treatment_type']}"
        assert curves[(r["measure"], group, r["point"])] == pytest.approx((r["x"], r["density"]))
    bars = {(r["variable"], int(r["key"]), r["x"], r["x_upper"], r["value"]) for r in section("histogram").collect()}
    assert bars == {(r["variable"], r["bin"], r["lower"], r["upper"], float(r["count"]))
                    for r in cohort.histograms(spark, sf0001).collect()}
    prof.unpersist()
