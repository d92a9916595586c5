"""Model selection and cross-validation: fits, folds and scores against separate computations."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from cohortkit.operators import estimators as E
from cohortkit.operators import fitting
from cohortkit.operators import model as M
from cohortkit.plans import severity as V


def weighted_f1(actual, predicted):
    total = 0
    for k in set(actual):
        tp = sum(a == p == k for a, p in zip(actual, predicted))
        total += actual.count(k) * 2 * tp / (actual.count(k) + predicted.count(k))
    return total / len(actual)


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 3))
    y = np.clip(np.round(x @ [1.0, -0.5, 0.2] + 1 + rng.normal(size=400) * 0.7), 0, 3).astype(int)
    df = spark.createDataFrame([(i, r.tolist(), int(k)) for i, (r, k) in enumerate(zip(x, y))], "id int, features array<double>, y int")
    return x, y, df.withColumn("vector", array_to_vector("features")).cache()


def test_ridge_solves_its_normal_equations_and_takes_the_nearest_label(rows):
    x, y, df = rows
    model = E.NearestLabel("y", E.Ridge("y", 5.0)).fit(df.where("y != 2"))
    used = y != 2
    a = np.column_stack([x, np.ones(len(x))])
    beta = np.linalg.solve(a[used].T @ a[used] + np.diag([5.0, 5, 5, 0]), a[used].T @ y[used])
    assert np.allclose(model.model.coefficients.toArray(), beta[:3], atol=1e-8)
    found = [r.prediction for r in model.transform(df).orderBy("id").collect()]
    assert found == [min((0, 1, 3), key=lambda k: (abs(k - v), k)) for v in a @ beta]


def test_models_fitted_together_equal_models_fitted_alone(rows):
    _, y, df = rows
    # The second weight leaves a class out, which that model then doesn't know.
    weights = [F.lit(1.0), F.when(F.col("y") == 3, 0.0).otherwise(F.col("id") % 3 + 1.0)]
    both = M.fit_logistic_group(df, ["a", "b", "c"], "features", "y", weights).collect()
    for number, weight in enumerate(weights):
        alone = M.fit_logistic(df.withColumn("w", weight).where("w > 0"), ["a", "b", "c"], "features", "y", "w").collect()
        together = {(r.class_label, r.feature): r.coefficient for r in both if r.model == number}
        assert together == pytest.approx({(r.class_label, r.feature): r.coefficient for r in alone}, abs=1e-6)
    assert {r.class_label for r in both if r.model == 1} == {0, 1, 2}


def test_a_fit_takes_few_passes_and_wide_models_reach_the_same_optimum(spark, monkeypatch):
    # Made-up rows, more than the start is fitted on; the second weight leaves a class out.
    x = [F.randn(i).alias(f"x{i}") for i in range(4)]
    df = spark.range(12000).select("id", *x).select(F.array("x0", "x1", "x2", "x3").alias("features"), F.expr(
        "int(x0 + x1 > 1) + int(x2 - x3 + pmod(hash(id), 5) / 5 > 1)").alias("y")).localCheckpoint()
    weights = [F.lit(1.0), F.when(F.col("y") == 2, 0.0).otherwise(2.0)]
    passes = []
    summed = fitting._summed
    monkeypatch.setattr(fitting, "_summed", lambda *args: passes.append(1) or summed(*args))

    def fit():
        found = M.fit_logistic_group(df, ["a", "b", "c", "d"], "features", "y", weights).collect()
        return {(r.model, r.class_label, r.feature): r.coefficient for r in found}

    few = fit()
    assert len(passes) <= 10 and len(few) == 5 * (3 + 2)
    monkeypatch.setattr(fitting, "HESSIAN_TERMS", 0)
    assert fit() == pytest.approx(few, abs=1e-6)


def test_kinds_of_model_share_the_dealt_rows(spark, sf0001, monkeypatch):
    dealt, with_folds = [], V._with_folds
    monkeypatch.setattr(V, "_with_folds", lambda *args: dealt.append(1) or with_folds(*args))
    monkeypatch.setattr(V, "_models", lambda data: {k: E.MostFrequentLabel(V.LABEL) for k in ("one", "other")})
    found = V.model_cross_validation(spark, sf0001, folds=2).collect()
    assert len(dealt) == 1 and sorted((r.model, r.fold) for r in found) == [("one", 1), ("one", 2), ("other", 1), ("other", 2)]


def test_folds_scored_in_one_pass_equal_folds_scored_one_by_one(spark, sf0001):
    data = V.SeverityData(spark, sf0001)
    single = V.cross_validate(data, E.BalancedLogistic(V.LABEL, data.inputs), folds=3, repeats=2)
    together = sorted(map(tuple, V.severity_cross_validation(spark, sf0001, folds=3, repeats=2).collect()))
    assert [r[:3] for r in together] == [r[:3] for r in single]
    assert [r[3] for r in together] == pytest.approx([r[3] for r in single], abs=0.02)
    spread = {(r.class_label, r.feature): r for r in V.coefficient_stability(spark, sf0001, folds=2, repeats=1).collect()}
    rows = V._with_folds(data, 2, 1, 0)
    fits = [M.collect_coefficients(data.fit(rows.where(F.col("_fold1") != f))) for f in (1, 2)]
    for (k, feature), r in spread.items():
        values = [fit[k][feature] for fit in fits if k in fit]
        assert (r.n_models, r.min, r.max) == (len(values), pytest.approx(min(values), abs=1e-6), pytest.approx(max(values), abs=1e-6))


def test_selection_chooses_on_validation_and_repeats(spark, sf001, tmp_path):
    found = {r.model: r for r in V.model_selection(spark, sf001, f"{tmp_path}/run").collect()}
    assert set(found) == {"majority", "logistic", "linear", "nonlinear"}
    best = [r.model for r in found.values() if r.chosen]
    assert best == [min(found, key=lambda m: (-found[m].valid_f1, m))]
    assert [m for m, r in found.items() if r.test_f1 is not None] == best
    assert found["nonlinear"].train_f1 >= found["majority"].train_f1
    data = V.SeverityData(spark, sf001)
    labels = {s: [r[0] for r in data.split(s).select(V.LABEL).collect()] for s in ("train", "valid", "test")}
    common = max(sorted(set(labels["train"])), key=labels["train"].count)
    assert found["majority"].valid_f1 == pytest.approx(weighted_f1(labels["valid"], [common] * len(labels["valid"])))
    assert {(r.n_valid, r.n_test) for r in found.values()} == {(len(labels["valid"]), len(labels["test"]))}
    valid = data.predict(data.split("valid"), data.fit(data.split("train"), data.class_counts)).select(V.LABEL, "symptoms_pred").collect()
    assert found["logistic"].valid_f1 == pytest.approx(weighted_f1(*map(list, zip(*valid))))
    assert (tmp_path / "run" / "model").exists()
    assert {r.model: r for r in V.model_selection(spark, sf001).collect()} == found
