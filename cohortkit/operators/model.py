"""Multinomial logistic regression: fitting in distributed passes, scoring with
plain column expressions, and evaluation (confusion matrix, weighted F1).

A fitted model is a small table ``(class_label, feature, coefficient)`` with an
``intercept`` row per class. Scoring turns that table into one linear expression
per class, so predictions run in generated code on every executor without
shipping a model object or calling Python.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.operators.fitting import fit_together, fit_weighted
from cohortkit.session import ensure_checkpoint_dir

INTERCEPT = "intercept"
# Fits aim at a gradient norm below the first, and are only returned below the second.
FIT_TOLERANCE = 1e-7
CONVERGED = 1e-4

COEFFICIENT_SCHEMA = T.StructType([
    T.StructField("class_label", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("coefficient", T.DoubleType()),
])


def collect_coefficients(coefs: DataFrame) -> dict[int, dict[str, float]]:
    """A coefficient table as ``{class: {feature: coefficient}}`` (model state, small by construction)."""
    rows = coefs.select("class_label", "feature", "coefficient").collect()
    model: dict[int, dict[str, float]] = {}
    for r in rows:
        model.setdefault(r["class_label"], {})[r["feature"]] = r["coefficient"]
    return model


def class_scores(model: dict[int, dict[str, float]], inputs: dict[str, Column]) -> tuple[list[int], list[Column]]:
    """Sorted classes and, per class, intercept + sum of coefficient * input (in feature order)."""
    classes = sorted(model)
    scores = []
    for k in classes:
        expr = F.lit(model[k].get(INTERCEPT, 0.0))
        for feature, coef in model[k].items():
            if feature == INTERCEPT:
                continue
            if feature not in inputs:
                raise ValueError(f"model feature {feature!r} has no input column")
            expr = expr + F.lit(coef) * inputs[feature].cast("double")
        scores.append(expr)
    return classes, scores


def argmax_class(classes: list[int], scores: list[Column], required: list[Column]) -> Column:
    """The class with the highest score, ties to the lowest class; null when a required input is null."""
    score_array = F.array(*scores)
    index = F.array_position(score_array, F.array_max(score_array))
    pred = F.element_at(F.array(*[F.lit(c) for c in classes]), index.cast("int")).cast("int")
    ok = None
    for c in required:
        ok = c.isNotNull() if ok is None else ok & c.isNotNull()
    return F.when(ok, pred) if ok is not None else pred


def predict(df: DataFrame, model: dict[int, dict[str, float]], inputs: dict[str, Column],
            output: str = "prediction") -> DataFrame:
    """Add the most probable class under ``model``; null when any model input is null."""
    classes, scores = class_scores(model, inputs)
    used = sorted({f for per_class in model.values() for f in per_class if f != INTERCEPT})
    return df.withColumn(output, argmax_class(classes, scores, [inputs[f] for f in used]))


def fit_logistic(train: DataFrame, feature_names: list[str], features_col: str, label: str,
                 weight_col: str | None = None, c: float = 1.0) -> DataFrame:
    """Fit a multinomial logistic regression and return its coefficient table.

    Minimises ``sum_i w_i * (-log p_i) + ||W||^2 / (2C)`` (intercepts unpenalised), the classic
    weighted-loss-plus-L2 objective, to a gradient norm below FIT_TOLERANCE. Classes absent from
    ``train`` get no model row. ``features_col`` holds array<double>.
    """
    weight = F.col(weight_col) if weight_col else F.lit(1.0)
    return fit_logistic_group(train, feature_names, features_col, label, [weight], c).drop("model")


def fit_logistic_group(train: DataFrame, feature_names: list[str], features_col: str, label: str,
                       weights: list[Column], c: float = 1.0) -> DataFrame:
    """Fit one regression per weight column, all in the same passes over ``train``.

    Returns the coefficient tables with the number of their ``model``, from 0.
    """
    ensure_checkpoint_dir(train.sparkSession)
    classes = sorted(r[0] for r in train.select(label).distinct().collect())
    if len(classes) < 2:
        raise ValueError("need at least two classes to fit a classifier")
    index = F.array_position(F.array(*[F.lit(k) for k in classes]), F.col(label)) - 1
    rows = train.select(F.col(features_col).alias("features"), index.cast("int").alias("label"),
                        F.array(*[w.cast("double") for w in weights]).alias("weights")).checkpoint()
    return _coefficient_tables(train.sparkSession, feature_names, classes, *fit_together(rows, len(classes), 1.0 / c, FIT_TOLERANCE))


def fit_logistic_folds(train: DataFrame, feature_names: list[str], features_col: str, label: str,
                       held_out: list[tuple[str, int]], counts: dict[int, int], left: list[dict[int, int]], c: float = 1.0) -> DataFrame:
    """Fit one class-balanced regression without each fold, all in the same passes over the stored rows of ``train``.

    ``held_out`` names the column and number of each fold, ``counts`` has the rows of every class and ``left`` those
    outside each fold. Returns the same as :func:`fit_logistic_group`; the weights are found in each pass, so that
    no rows with a weight per model are stored.
    """
    classes = sorted(counts)
    if len(classes) < 2:
        raise ValueError("need at least two classes to fit a classifier")
    columns = list(dict.fromkeys(column for column, _ in held_out))
    place, number = [columns.index(column) for column, _ in held_out], np.array([fold for _, fold in held_out])
    balanced = np.array([[sum(own.values()) / (len(own) * own[k]) if k in own else 0.0 for own in left] for k in classes])

    def weigh(batch: pa.RecordBatch) -> np.ndarray:
        folds = np.column_stack([batch[column].to_numpy() for column in columns])
        return balanced[batch["label"].to_numpy()] * (folds[:, place] != number)

    index = F.array_position(F.array(*[F.lit(k) for k in classes]), F.col(label)) - 1
    rows = train.select(F.col(features_col).alias("features"), index.cast("int").alias("label"), *columns)
    known = balanced.T > 0
    coef, slopes = fit_weighted(rows, sum(counts.values()), known, weigh, 1.0 / c, FIT_TOLERANCE)
    return _coefficient_tables(train.sparkSession, feature_names, classes, coef, known, slopes)


def _coefficient_tables(spark: SparkSession, feature_names: list[str], classes: list[int], coef: np.ndarray, known: np.ndarray,
                        slopes: np.ndarray) -> DataFrame:
    if not (slopes < CONVERGED).all():
        raise ArithmeticError(f"the fit has not converged: gradient norm {slopes.max():g}")
    names = [*feature_names, INTERCEPT]
    found = [(m, int(k), name, float(coef[m, i, j])) for m in range(len(coef)) for i, k in enumerate(classes)
             if known[m, i] for j, name in enumerate(names)]
    return spark.createDataFrame(found, T.StructType([T.StructField("model", T.IntegerType()), *COEFFICIENT_SCHEMA]))


def confusion_matrix(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Counts by actual and predicted label over rows where both are known, zero cells included.

    Labels are the sorted union of the actual and predicted values. The cell
    counts (at most labels^2 rows) are gathered into one row holding the label
    list and a cell map, and the full grid is generated from it, so the whole
    matrix is one lazy plan: no driver round trip and no join.
    """
    both = df.where(F.col(actual).isNotNull() & F.col(predicted).isNotNull())
    cells = both.groupBy(F.col(actual).cast("int").alias("a"), F.col(predicted).cast("int").alias("p")).agg(
        F.count(F.lit(1)).alias("n"))
    packed = cells.agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.array("a", "p"))))).alias("labels"),
        F.map_from_entries(F.collect_list(F.struct(F.struct("a", "p"), "n"))).alias("cells"))
    grid = packed.select(F.explode("labels").alias("actual"), "labels", "cells").select(
        "actual", F.explode("labels").alias("predicted"), "cells")
    count = F.coalesce(F.element_at("cells", F.struct(F.col("actual").alias("a"), F.col("predicted").alias("p"))),
                       F.lit(0))
    return grid.select("actual", "predicted", count.cast("long").alias("count"))


def f1_summary(confusion: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Rows used, accuracy and support-weighted F1 of a confusion matrix, or of each one told apart by ``by``.

    F1 of a label is 2TP / (2TP + FP + FN), 0 when that is 0/0. Both measures are
    null when no row was used.
    """
    # Each cell counts towards its actual label's support and its predicted
    # label's total; one aggregation over the (labels^2) cells gives both.
    per_label = confusion.select(*by, F.inline(F.array(
        F.struct(F.col("actual").alias("label"), F.col("count").alias("support"),
                 F.when(F.col("actual") == F.col("predicted"), F.col("count")).otherwise(0).alias("tp"),
                 F.lit(0).cast("long").alias("pred_total")),
        F.struct(F.col("predicted").alias("label"), F.lit(0).cast("long").alias("support"),
                 F.lit(0).cast("long").alias("tp"), F.col("count").alias("pred_total"))))).groupBy(*by, "label").agg(
        F.sum("support").alias("support"), F.sum("tp").alias("tp"), F.sum("pred_total").alias("pred_total"))
    fp = F.col("pred_total") - F.col("tp")
    fn = F.col("support") - F.col("tp")
    denom = 2 * F.col("tp") + fp + fn
    f1 = F.when(denom > 0, 2 * F.col("tp") / denom).otherwise(F.lit(0.0))
    total = F.sum("support")
    return per_label.groupBy(*by).agg(
        total.cast("long").alias("n_rows"),
        F.when(total > 0, F.sum("tp") / total).alias("accuracy"),
        F.when(total > 0, F.sum(f1 * F.col("support")) / total).alias("weighted_f1"),
    ).select(*by, F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"), "accuracy", "weighted_f1")


def coefficient_spread(coefs: DataFrame) -> DataFrame:
    """Per class and feature over several fitted models: count, min, quartiles (linear interpolation), max."""
    c = F.col("coefficient")
    q = F.percentile(c, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (coefs.where(F.col("feature") != INTERCEPT).groupBy("class_label", "feature")
            .agg(F.count(F.lit(1)).cast("int").alias("n_models"), F.min(c).alias("min"), q.alias("_q"),
                 F.max(c).alias("max"))
            .select("class_label", "feature", "n_models", "min", F.col("_q")[0].alias("q1"),
                    F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"), "max"))
