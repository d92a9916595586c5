"""Classifiers that share one contract, that of Spark ML: ``fit`` returns a model whose ``transform`` adds a prediction.

Rows carry ``features`` (array<double>), ``vector`` (the same for Spark ML) and an integer label. Any Spark ML classifier or
regressor that reads them can stand beside the ones here; :class:`NearestLabel` turns numbers into labels.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators import features as FT
from cohortkit.operators import model as M


class Model(Protocol):
    def transform(self, rows: DataFrame) -> DataFrame: ...

    def save(self, path: str) -> None: ...


class Estimator(Protocol):
    def fit(self, train: DataFrame) -> Model: ...


@dataclass
class ConstantModel:
    label: int
    like: DataFrame

    def transform(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("prediction", F.lit(self.label))

    def save(self, path: str) -> None:
        self.like.sparkSession.createDataFrame([(self.label,)], "label int").write.parquet(path)


@dataclass
class MostFrequentLabel:
    """Predicts the most frequent label of the training rows, the lowest of equals: the bar for every other model."""

    label: str

    def fit(self, train: DataFrame) -> ConstantModel:
        most = train.groupBy(self.label).count().orderBy(F.desc("count"), self.label).first()
        return ConstantModel(most[0], train)


@dataclass
class LogisticModel:
    coefficients: DataFrame
    inputs: list[str]

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the most probable class, the lowest of equals, from one product of matrices per batch of rows."""
        model = M.collect_coefficients(self.coefficients)
        classes = np.array(sorted(model), dtype=np.int32)
        coef = np.array([[model[k][name] for name in (*self.inputs, M.INTERCEPT)] for k in sorted(model)])

        def best(features: pa.Array) -> pa.Array:
            x = features.flatten().to_numpy().reshape(len(features), -1)
            return pa.array(classes[(x @ coef[:, :-1].T + coef[:, -1]).argmax(axis=1)])

        # Spark repeats a deterministic function in every filter on its result.
        return rows.withColumn("prediction", F.arrow_udf(best, "int").asNondeterministic()("features"))

    def save(self, path: str) -> None:
        self.coefficients.write.parquet(path)


@dataclass
class BalancedLogistic:
    """Multinomial logistic regression with weights that balance ``counts`` (by default those of the training rows)."""

    label: str
    inputs: list[str]
    counts: dict[int, int] | None = None

    def fit(self, train: DataFrame) -> LogisticModel:
        weighted = train.withColumn("_w", FT.weight_column(self.counts or FT.class_counts(train, self.label), self.label))
        return LogisticModel(M.fit_logistic(weighted, self.inputs, "features", self.label, "_w"), self.inputs)


@dataclass
class Ridge:
    """Linear regression: half the sum of squared errors plus ``penalty / 2`` times that of squared coefficients."""

    label: str
    penalty: float = 1.0

    def fit(self, train: DataFrame) -> Model:
        # Spark ML takes the penalty per row and in standard deviations of the label.
        n, spread = train.agg(F.count("*"), F.stddev_pop(self.label)).first()
        return LinearRegression(featuresCol="vector", labelCol=self.label, regParam=self.penalty * spread / n,
                                standardization=False, solver="normal").fit(train)


@dataclass
class NearestLabelModel:
    model: Model
    labels: list[int]

    def transform(self, rows: DataFrame) -> DataFrame:
        nearest = F.array_min(F.array(*[F.struct(F.abs(F.col("prediction") - k), F.lit(k).alias("label")) for k in self.labels]))
        return self.model.transform(rows).withColumn("prediction", nearest["label"])

    def save(self, path: str) -> None:
        self.model.save(path)


@dataclass
class NearestLabel:
    """Predicts the training label nearest to what another estimator predicts, the lower of two."""

    label: str
    estimator: Estimator

    def fit(self, train: DataFrame) -> NearestLabelModel:
        labels = sorted(r[0] for r in train.select(self.label).distinct().collect())
        return NearestLabelModel(self.estimator.fit(train), labels)
