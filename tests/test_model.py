"""The logistic fit reaches the optimum of its objective; scoring and evaluation rules."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortkit.operators import estimators, features, fitting
from cohortkit.operators import model as M
from cohortkit.plans import severity as V


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    data = V.SeverityData(spark, sf001)
    train = data.split("train")
    return data, train, data.fit(train)


def test_gradient_is_zero_at_fit(fitted):
    data, train, coefs = fitted
    pdf = train.select("features", V.LABEL).toPandas()
    X = np.array(pdf["features"].tolist())
    y = pdf[V.LABEL].to_numpy()
    classes = sorted(set(y))
    index = {c: i for i, c in enumerate(classes)}
    counts = {c: int((y == c).sum()) for c in classes}
    w = np.array([len(y) / (len(classes) * counts[c]) for c in y])
    W = np.zeros((len(classes), X.shape[1]))
    b = np.zeros(len(classes))
    for r in coefs.collect():
        if r["feature"] == M.INTERCEPT:
            b[index[r["class_label"]]] = r["coefficient"]
        else:
            W[index[r["class_label"]], data.inputs.index(r["feature"])] = r["coefficient"]
    Z = X @ W.T + b
    P = np.exp(Z - Z.max(axis=1, keepdims=True))
    P /= P.sum(axis=1, keepdims=True)
    Y = np.zeros_like(P)
    Y[np.arange(len(y)), [index[c] for c in y]] = 1
    residual = w[:, None] * (P - Y)
    grad = np.concatenate([(residual.T @ X + W).ravel(), residual.sum(axis=0)])
    assert np.linalg.norm(grad) < 1e-6
    assert abs(b.sum()) < 1e-9


def test_every_class_has_coefficients(fitted):
    data, train, coefs = fitted
    labels = {r[0] for r in train.select(V.LABEL).distinct().collect()}
    got = coefs.groupBy("class_label").count().collect()
    assert {r["class_label"] for r in got} == labels
    assert all(r["count"] == len(data.inputs) + 1 for r in got)


def test_predict_ties_go_to_lowest_class_and_nulls_stay_null(spark):
    df = spark.createDataFrame([(1.0,), (0.0,), (None,), (-1.0,)], "x double")
    model = {2: {"intercept": 0.0, "x": 1.0}, 5: {"intercept": 0.0, "x": -1.0}}
    got = [r["p"] for r in M.predict(df, model, {"x": F.col("x")}, "p").collect()]
    assert got == [2, 2, None, 5]


def test_confusion_and_f1_against_brute_force(spark):
    # Made-up (actual, predicted) pairs, with unknowns on either side.
    pairs = [(0, 0), (0, 1), (1, 1), (2, 1), (2, 2), (2, 2), (None, 1), (3, None)]
    df = spark.createDataFrame(pairs, "a int, p int")
    cm = {(r["actual"], r["predicted"]): r["count"] for r in M.confusion_matrix(df, "a", "p").collect()}
    used = [(a, p) for a, p in pairs if a is not None and p is not None]
    labels = sorted({x for ap in used for x in ap})
    assert set(cm) == {(a, p) for a in labels for p in labels}
    assert sum(cm.values()) == len(used)
    summary = M.f1_summary(M.confusion_matrix(df, "a", "p")).first()
    f1s = {}
    for c in labels:
        tp = sum(1 for a, p in used if a == c and p == c)
        fp = sum(1 for a, p in used if a != c and p == c)
        fn = sum(1 for a, p in used if a == c and p != c)
        f1s[c] = 0.0 if tp + fp + fn == 0 else 2 * tp / (2 * tp + fp + fn)
    expected = sum(f1s[c] * sum(1 for a, _ in used if a == c) for c in labels) / len(used)
    assert summary["n_rows"] == len(used)
    assert summary["weighted_f1"] == pytest.approx(expected)
    assert summary["accuracy"] == pytest.approx(sum(a == p for a, p in used) / len(used))


def test_f1_without_rows_is_null(spark):
    df = spark.createDataFrame([(None, 1)], "a int, p int")
    row = M.f1_summary(M.confusion_matrix(df, "a", "p")).first()
    assert row["n_rows"] == 0 and row["accuracy"] is None and row["weighted_f1"] is None


def test_coefficient_spread_quartiles(spark):
    rows = [(0, "x", float(v)) for v in (1, 2, 4, 100)] + [(0, "intercept", 9.0)]
    got = M.coefficient_spread(spark.createDataFrame(rows, M.COEFFICIENT_SCHEMA)).collect()
    assert len(got) == 1
    r = got[0]
    assert (r["n_models"], r["min"], r["q1"], r["median"], r["q3"], r["max"]) == (4, 1.0, 1.75, 3.0, 28.0, 100.0)


def test_new_patients_are_scored_like_known_ones(spark, sf0001, tmp_path):
    out = str(tmp_path / "run")
    scored = V.score_new_patients(spark, sf0001, out)
    coefs = M.collect_coefficients(spark.read.parquet(f"{out}/model/coefficients"))
    stats = {r["feature"]: (r["mean"], r["std"]) for r in spark.read.parquet(f"{out}/model/scaling_stats").collect()}
    features = [f for f in next(iter(coefs.values())) if f != M.INTERCEPT]
    patients = spark.read.parquet(f"{out}/intake/patients").collect()

    def value(row, name):
        if name.startswith("race_"):
            return float((row["race"] or "null") == name[len("race_"):])
        mean, std = stats.get(name, (0.0, 1.0))
        return None if row[name] is None else (row[name] - mean) / std

    def best(row):
        x = [value(row, f) for f in features]
        if None in x:
            return None
        return max(sorted(coefs), key=lambda k: coefs[k][M.INTERCEPT] + sum(coefs[k][f] * v for f, v in zip(features, x)))

    key = lambda r: tuple((v is None, v if v is not None else 0) for v in r)
    columns = ["id", "gender", "race", "age_years", V.LABEL]
    wanted = sorted(([*(r[c] for c in columns), best(r)] for r in patients), key=lambda r: key([*r[:2], str(r[2]), *r[3:]]))
    found = sorted((list(r) for r in scored.collect()), key=lambda r: key([*r[:2], str(r[2]), *r[3:]]))
    assert found == wanted and any(r[-1] is not None for r in found)


def test_predictor_sets_share_rows_and_the_full_model(spark, sf001, fitted):
    data, _, _ = fitted
    found = {r["predictor_set"]: r for r in V.severity_predictor_comparison(spark, sf001).collect()}
    size = {k: r["n_inputs"] for k, r in found.items()}
    assert size["all"] == len(data.inputs) == size["demographics"] + size["treatment"] + size["health"]
    assert size["treatment"] == 3 and size["interactions"] == size["all"] + 3 * (size["demographics"] + size["health"])
    assert len({r["n_rows"] for r in found.values()}) == 1
    coefs = M.collect_coefficients(data.fit(data.split("train"), data.class_counts))
    rows = data.split("valid").select("features", V.LABEL).toPandas()
    classes = sorted(coefs)
    z = np.column_stack([np.array(rows["features"].tolist()) @ [coefs[k][f] for f in data.inputs] + coefs[k][M.INTERCEPT]
                         for k in classes])
    chance = np.exp(z) / np.exp(z).sum(axis=1, keepdims=True)
    own = chance[np.arange(len(rows)), [classes.index(y) for y in rows[V.LABEL]]]
    assert found["all"]["n_rows"] == len(rows) and found["all"]["log_loss"] == pytest.approx(-np.log(own).mean(), rel=1e-6)


def test_models_fitted_together_need_few_passes(spark, monkeypatch):
    # Made-up rows with three classes that depend on two inputs, and four models that each leave out a fold.
    rows = spark.range(0, 200_000, 1, 8).select(F.randn(1).alias("a"), F.randn(2).alias("b"), F.rand(3).alias("u"), (F.col("id") % 4).alias("fold"))
    label = F.when(F.col("u") < 1 / (1 + F.exp(6 * F.col("a") + 6)), 0).when(F.col("b") > 0.5 + F.col("u"), 1).otherwise(2)
    weights = F.array(*[F.when(F.col("fold") == k, 0.0).otherwise(F.when(label == 0, 5.0).otherwise(1.0)) for k in range(4)])
    stored = rows.select(F.array("a", "b").alias("features"), label.alias("label"), weights.alias("weights")).checkpoint()
    passes, summed = [], fitting._summed
    monkeypatch.setattr(fitting, "_summed", lambda rows, size, terms: passes.append(size) or summed(rows, size, terms))
    _, _, slopes = fitting.fit_together(stored, 3, 1.0, M.FIT_TOLERANCE)
    assert (slopes < M.FIT_TOLERANCE).all()
    assert passes.count(min(passes)) <= 2  # those that follow the last Hessian


def test_logistic_model_scores_each_row_once(spark):
    coefs = spark.createDataFrame([(2, "x", 1.0), (2, "intercept", 0.0), (5, "x", -1.0), (5, "intercept", 0.0)], M.COEFFICIENT_SCHEMA)
    rows = spark.createDataFrame([([1.0],), ([0.0],), ([-1.0],)], "features array<double>")
    scored = estimators.LogisticModel(coefs, ["x"]).transform(rows).where(F.col("prediction").isNotNull())
    assert [(r.features, r.prediction) for r in scored.collect()] == [([1.0], 2), ([0.0], 2), ([-1.0], 5)]
    assert scored._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_models_without_a_fold_store_no_weights_and_equal_weighted_ones(spark, monkeypatch):
    # Made-up rows; the third class is rare, so that a model may not know it.
    rows = spark.range(0, 600, 1, 3).select(F.array(F.randn(1), F.randn(2)).alias("features"), (F.col("id") % 3).cast("int").alias("_fold1"),
                                            F.when(F.col("id") == 5, 9).when(F.rand(3) < 0.4, 2).otherwise(4).alias("y")).checkpoint()
    count = lambda df: {r.y: r["count"] for r in df.groupBy("y").count().collect()}
    left = [count(rows.where(F.col("_fold1") != f)) for f in range(3)]
    weights = [F.when(F.col("_fold1") == f, 0.0).otherwise(F.coalesce(features.weight_column(own, "y"), F.lit(0.0))) for f, own in enumerate(left)]
    table = lambda found: {(r.model, r.class_label, r.feature): r.coefficient for r in found.collect()}
    wanted = table(M.fit_logistic_group(rows, ["a", "b"], "features", "y", weights))
    stored = []
    checkpoint = type(rows).checkpoint
    monkeypatch.setattr(type(rows), "checkpoint", lambda df, *args: stored.append(df.columns) or checkpoint(df, *args))
    found = table(M.fit_logistic_folds(rows, ["a", "b"], "features", "y", [("_fold1", f) for f in range(3)], count(rows), left))
    assert stored == [] and found == pytest.approx(wanted, abs=1e-6) and {m for m, k, _ in found if k == 9} == {0, 1}
