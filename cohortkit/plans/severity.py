"""The severity model: split patients by id, prepare and scale inputs, fit a
class-balanced multinomial logistic regression, and evaluate it.

Only small fitted state reaches the driver: category levels, per-column
statistics, class counts and coefficients. Rows stay on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.operators import estimators as E
from cohortkit.operators import features as FT
from cohortkit.operators import model as M
from cohortkit.operators import sampling as S
from cohortkit.operators.fitting import blocks, class_log_odds
from cohortkit.plans.intake_jobs import intake_patient_features
from cohortkit.plans.patients import PATIENT_COLUMNS, TREATMENT_FLAGS, materialized_patient_table, patient_table
from cohortkit.session import default_output, ensure_checkpoint_dir
from cohortkit.sources import sinks
from cohortkit.sources.tables import read_demographics, read_model_coefficients, read_scaling_stats

LABEL = "symptom_severity_cur"
SEED = 0
REGISTRATION_TEXTS = ["gender", "race", "resident_status"]
# Inputs of the stored severity model, in vector order: five standardised
# measures, then flags and race indicators taken as they are.
STORED_SCALED_INPUTS = ["gaf_lv_24", "ips_duration_mean", "cgis_change_mean", "bmi_cur", "age_years"]
STORED_MODEL_INPUTS = STORED_SCALED_INPUTS + [
    "history_phys_24", "history_mh_24", "treatment_adt_only_cur", "treatment_conv_cur", "treatment_aug_cur",
    "gender", "race_Indian", "race_Malay", "race_Others"]


# ---------------------------------------------------------------------------
# Splits and samples.
# ---------------------------------------------------------------------------

def train_test_split(spark: SparkSession, data_dir: str, test_size: float = 0.3, seed: int = SEED) -> DataFrame:
    """Patients split by id into 'train' and 'test', with an exact test size."""
    return S.train_test_split(patient_table(spark, data_dir), test_size, seed)


def three_way_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Patients split by id: 70% 'train', then the holdout halved into 'valid' and 'test'."""
    return S.three_way_split(patient_table(spark, data_dir), 0.3, 0.5, seed)


def approx_split(spark: SparkSession, data_dir: str, test_size: float = 0.3, seed: int = SEED) -> DataFrame:
    """Patients split by id from a hash threshold, without a global ranking."""
    return S.approx_split(patient_table(spark, data_dir), test_size, seed)


def _training_ids(patients: DataFrame, seed: int = SEED) -> DataFrame:
    return S.train_test_split(patients, 0.3, seed).where(F.col("split") == "train").select("id")


def repeated_kfold(spark: SparkSession, data_dir: str, folds: int = 5, repeats: int = 5, seed: int = SEED) -> DataFrame:
    """Training patients dealt into ``folds`` folds, ``repeats`` times over."""
    return S.repeated_kfold(_training_ids(patient_table(spark, data_dir)), folds, repeats, seed)


def sample_fraction(spark: SparkSession, data_dir: str, fraction: float = 0.3, seed: int = SEED) -> DataFrame:
    """A seeded sample of exactly floor(n * fraction) patient rows."""
    return S.sample_fraction(patient_table(spark, data_dir), fraction, seed)


def severity_class_counts(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Class balance of the severity label over all patient rows and over each split."""
    patients = materialized_patient_table(spark, data_dir)
    splits = S.three_way_split(patients, 0.3, 0.5, seed)
    rows = patients.select("id", LABEL).join(splits, "id", "inner")
    both = rows.select(F.explode(F.array(F.lit("all"), F.col("split"))).alias("split"), LABEL)
    counts = both.groupBy("split", LABEL).agg(F.count(F.lit(1)).alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy("split"))
    return counts.withColumn("share", F.col("n_rows") / total)


# ---------------------------------------------------------------------------
# Inputs.
# ---------------------------------------------------------------------------

def race_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race as indicator rows per distinct (id, race), leaving the smallest level out."""
    patients = materialized_patient_table(spark, data_dir)
    return FT.one_hot_long(patients, ["id"], "race", FT.numbered_levels(patients, ["race"]))


def registration_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """The free text of every distinct registration as a sparse indicator vector.

    Every spelling of gender, race and resident status is a level of its own, so that a model can learn from text that
    no recoding rule covers. ``size`` is the length of the vector and ``indices`` the places of its ones.
    """
    rows = read_demographics(spark, data_dir).select("patient_id", *REGISTRATION_TEXTS).distinct()
    levels = FT.numbered_levels(rows, REGISTRATION_TEXTS)
    size = levels.count()
    return FT.sparse_indicators(rows, REGISTRATION_TEXTS, levels).select(
        "patient_id", *REGISTRATION_TEXTS, F.lit(size).cast("long").alias("size"), "indices")


def _candidate_numeric(patients: DataFrame) -> list[str]:
    return FT.numeric_columns(patients, exclude=("id",))


def binary_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which numeric patient columns are binary and so are left unscaled."""
    patients = patient_table(spark, data_dir)
    return FT.binary_column_report(patients, _candidate_numeric(patients))


def _scaled_features(patients: DataFrame) -> list[str]:
    candidates = [c for c in _candidate_numeric(patients) if c != LABEL]
    binary = set(FT.binary_columns(patients, candidates))
    return [c for c in candidates if c not in binary]


def training_scaling_stats(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Standardisation statistics of the non-binary inputs over the training split."""
    patients = materialized_patient_table(spark, data_dir)
    train = patients.join(_training_ids(patients, seed), "id", "left_semi")
    return FT.scaling_statistics(train, _scaled_features(patients))


def _model_inputs(names: list[str], stats: dict[str, tuple[float, float]]) -> dict[str, Column]:
    """Each input's value as a column: scaled where statistics are given, ``race_<level>`` as an indicator."""
    inputs: dict[str, Column] = {}
    for name in names:
        if name in stats:
            inputs[name] = FT.scaled(name, *stats[name])
        elif name.startswith("race_"):
            level = None if name == FT.indicator_name("race", None) else name[len("race_"):]
            inputs[name] = FT.indicator("race", level).cast("double")
        else:
            inputs[name] = F.col(name).cast("double")
    return inputs


def apply_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """The patient table's scaled inputs standardised with the stored training statistics."""
    stats = FT.collect_statistics(read_scaling_stats(spark, data_dir))
    patients = patient_table(spark, data_dir)
    return patients.select("id", "gender", "race", LABEL,
                           *[FT.scaled(c, *stats[c]).alias(c) for c in STORED_SCALED_INPUTS])


def scale_with_partial_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The patient table standardised with only the stored means, then with only the stored deviations.

    The other statistic is taken from the table itself, over all rows with a value.
    """
    stored = FT.collect_statistics(read_scaling_stats(spark, data_dir))
    patients = materialized_patient_table(spark, data_dir)
    own = FT.collect_statistics(FT.scaling_statistics(patients, STORED_SCALED_INPUTS))
    result = None
    for given in ("mean", "std"):
        means, deviations = (stored, own) if given == "mean" else (own, stored)
        part = patients.select(F.lit(given).alias("given"), "id", "gender", "race", LABEL, *[
            FT.scaled(c, means[c][0], deviations[c][1]).alias(c) for c in STORED_SCALED_INPUTS])
        result = part if result is None else result.unionAll(part)
    return result


def balanced_weights(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Class weights N / (K * n_c) over the training split."""
    patients = materialized_patient_table(spark, data_dir)
    train = patients.join(_training_ids(patients, seed), "id", "left_semi")
    return FT.balanced_weights(train, LABEL)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient row's 14 stored-model inputs as one ordered vector, with its label."""
    stats = FT.collect_statistics(read_scaling_stats(spark, data_dir))
    inputs = _model_inputs(STORED_MODEL_INPUTS, stats)
    ordered = [inputs[n] for n in STORED_MODEL_INPUTS]
    patients = patient_table(spark, data_dir)
    return (patients.where(FT.all_non_null(ordered))
            .select("id", "gender", "race", "age_years", LABEL, FT.feature_array(ordered).alias("features")))


# ---------------------------------------------------------------------------
# Scoring with the stored model.
# ---------------------------------------------------------------------------

def score_patients(patients: DataFrame, coefs: DataFrame, scaling: DataFrame) -> DataFrame:
    """Patient rows with the most probable class under a stored model; null when an input is null.

    A race that the model does not know has none of its indicators.
    """
    model = M.collect_coefficients(coefs)
    names = sorted({f for own in model.values() for f in own if f != M.INTERCEPT})
    scored = M.predict(patients, model, _model_inputs(names, FT.collect_statistics(scaling)), "symptoms_pred")
    return scored.select("id", "gender", "race", "age_years", LABEL, "symptoms_pred")


def logistic_predict(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Every patient row scored with a stored model: the most probable class.

    The model is the one in the data folder, or the one that :func:`logistic_fit` or
    :func:`severity_model` saved to ``model_path``.
    """
    if model_path:
        scaling, coefs = _saved_model(spark, model_path)
    else:
        scaling, coefs = read_scaling_stats(spark, data_dir), read_model_coefficients(spark, data_dir)
    return score_patients(patient_table(spark, data_dir), coefs, scaling)


def _saved_model(spark: SparkSession, model_path: str) -> tuple[DataFrame, DataFrame]:
    """Scaling statistics and coefficients that a fit saved to ``model_path``."""
    return spark.read.parquet(f"{model_path}/scaling_stats"), spark.read.parquet(f"{model_path}/coefficients")


def prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed error (actual minus predicted) of each stored-model prediction."""
    return logistic_predict(spark, data_dir).withColumn("mistakes", F.col(LABEL) - F.col("symptoms_pred"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients by actual and predicted severity under the stored model, zero cells included."""
    return M.confusion_matrix(logistic_predict(spark, data_dir), LABEL, "symptoms_pred")


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support-weighted F1 and accuracy of the stored model's predictions."""
    return M.f1_summary(M.confusion_matrix(logistic_predict(spark, data_dir), LABEL, "symptoms_pred"))


# ---------------------------------------------------------------------------
# Fitting.
# ---------------------------------------------------------------------------

class SeverityData:
    """The modelling view of the patient table: splits, indicators, scaling.

    Built once per run; the prepared rows are checkpointed to the shared folder
    so the fits and scorings that follow reuse them without recomputing the
    patient table, and survive the loss of an executor.

    ``inputs`` are the model's feature names (race indicators named
    ``race_<level>``); ``columns`` are the matching column names in ``rows``
    (indicators get positional names, since levels may differ only in case).
    """

    def __init__(self, spark: SparkSession, data_dir: str, seed: int = SEED, patients: DataFrame | None = None):
        """``patients`` is a patient table that is already written; without it, that of ``data_dir`` is built."""
        ensure_checkpoint_dir(spark)
        patients = materialized_patient_table(spark, data_dir) if patients is None else patients
        levels = FT.kept_levels(FT.category_levels(patients, "race"))
        race_names = [FT.indicator_name("race", lv) for lv in levels]
        race_cols = [f"_race{i}" for i in range(len(levels))]
        wide = FT.one_hot_columns(patients, "race", levels, race_cols)
        self.inputs, self.columns = [], []
        for c in PATIENT_COLUMNS:
            if c in ("id", LABEL):
                continue
            if c == "race":
                self.inputs += race_names
                self.columns += race_cols
            else:
                self.inputs.append(c)
                self.columns.append(c)
        binary = set(FT.binary_columns(wide, self.columns))
        self.scaled = [c for c in self.columns if c not in binary]
        splits = S.three_way_split(patients, 0.3, 0.5, seed)
        # The split is ranked once; statistics and every later fit read this checkpoint.
        with_split = wide.join(splits, "id", "inner").select("id", LABEL, "split", *self.columns).checkpoint()
        self.train_ids = with_split.where(F.col("split") == "train").select("id").distinct()
        # Every labelled training row counts towards the class weights, known inputs or not.
        self.class_counts = FT.class_counts(with_split.where(F.col("split") == "train"), LABEL)
        self.stats_table = FT.scaling_statistics(with_split.where(F.col("split") == "train"), self.scaled)
        self.stats = FT.collect_statistics(self.stats_table)
        scaled = FT.apply_scaling(with_split, self.stats)
        ready = FT.all_non_null([F.col(c) for c in self.columns])
        self.rows = (scaled.where(ready)
                     .select("id", LABEL, "split", FT.feature_array([F.col(c) for c in self.columns]).alias("features"),
                             *self.columns))

    def split(self, name: str, labelled: bool = True) -> DataFrame:
        df = self.rows.where(F.col("split") == name)
        return df.where(F.col(LABEL).isNotNull()) if labelled else df

    def fit(self, train: DataFrame, counts: dict[int, int] | None = None) -> DataFrame:
        """Fit with weights that balance the given class counts, those of ``train`` by default."""
        counts = counts or FT.class_counts(train, LABEL)
        weighted = train.withColumn("_w", FT.weight_column(counts, LABEL))
        return M.fit_logistic(weighted, self.inputs, "features", LABEL, "_w")

    def predict(self, df: DataFrame, coefs: DataFrame) -> DataFrame:
        model = M.collect_coefficients(coefs)
        inputs = {name: F.col(col) for name, col in zip(self.inputs, self.columns)}
        return M.predict(df, model, inputs, "symptoms_pred")


def logistic_fit(spark: SparkSession, data_dir: str, output_path: str | None = None, seed: int = SEED) -> DataFrame:
    """Fit the class-balanced model on the training split; save and return its coefficients.

    The model is saved for later scoring as two tables under ``output_path``
    (a fresh folder by default): ``coefficients``
    (class_label, feature, coefficient) and the training ``scaling_stats``
    (feature, n, mean, std), the same layout the stored-model scoring reads.
    """
    data = SeverityData(spark, data_dir, seed)
    coefs = data.fit(data.split("train"), data.class_counts)
    output_path = output_path or default_output(spark, "severity_fit")
    sinks.write_table(data.stats_table, f"{output_path}/scaling_stats")
    return sinks.write_table(coefs, f"{output_path}/coefficients")


def severity_model(spark: SparkSession, data_dir: str, output_path: str | None = None, seed: int = SEED,
                   patients: DataFrame | None = None) -> DataFrame:
    """Split, scale, fit and predict the validation split.

    Saves the coefficients, the training scaling statistics and the validation
    confusion matrix under ``output_path`` (a fresh folder by default)
    and returns one row per validation patient row with its prediction and error. ``patients`` is a patient
    table that is already written; without it, that of ``data_dir`` is built.
    """
    output_path = output_path or default_output(spark, "severity_model")
    data = SeverityData(spark, data_dir, seed, patients)
    coefs = data.fit(data.split("train"), data.class_counts)
    sinks.write_table(coefs, f"{output_path}/coefficients")
    sinks.write_table(data.stats_table, f"{output_path}/scaling_stats")
    scored = data.predict(data.split("valid"), coefs)
    result = scored.select("id", LABEL, "symptoms_pred",
                           (F.col(LABEL) - F.col("symptoms_pred")).alias("mistakes"))
    sinks.write_table(M.confusion_matrix(result, LABEL, "symptoms_pred"), f"{output_path}/validation_confusion")
    return result


def score_new_patients(spark: SparkSession, data_dir: str, output_path: str | None = None, seed: int = SEED) -> DataFrame:
    """Severity predicted for the patients of the intake folder by a model fitted on the extract.

    The model is saved under ``output_path`` and read back for scoring; rejected intake lines are
    quarantined next to it. New patients never influence the model or its scaling.
    """
    output_path = output_path or default_output(spark, "new_patients")
    logistic_fit(spark, data_dir, f"{output_path}/model", seed)
    scaling, coefs = _saved_model(spark, f"{output_path}/model")
    return score_patients(intake_patient_features(spark, data_dir, f"{output_path}/intake"), coefs, scaling)


def holdout_evaluation(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """The fitted model scored once on the untouched test split."""
    data = SeverityData(spark, data_dir, seed)
    coefs = data.fit(data.split("train"), data.class_counts)
    scored = data.predict(data.split("test"), coefs)
    return M.f1_summary(M.confusion_matrix(scored, LABEL, "symptoms_pred"))


def _predictor_sets(data: SeverityData) -> dict[str, dict[str, Column]]:
    """Model inputs by the question they answer: name and value of each, as they enter the model."""
    inputs = {name: F.col(column).cast("double") for name, column in zip(data.inputs, data.columns)}
    treatment = {n: c for n, c in inputs.items() if n in TREATMENT_FLAGS}
    demographics = {n: c for n, c in inputs.items() if n in ("gender", "age_years") or n.startswith("race_")}
    health = {n: c for n, c in inputs.items() if n not in treatment and n not in demographics}
    products = {f"{t}*{n}": a * b for t, a in treatment.items() for n, b in (demographics | health).items()}
    return {"demographics": demographics, "treatment": treatment, "health": health, "all": inputs,
            "interactions": inputs | products}


def severity_predictor_comparison(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """How well demographics, health history and treatment predict severity, alone and together.

    One model per set of inputs, all fitted on the same training rows. Log loss and weighted F1 are taken
    over the validation rows whose label occurs in training.
    """
    data = SeverityData(spark, data_dir, seed)
    train = data.split("train").withColumn("_w", FT.weight_column(data.class_counts, LABEL)).checkpoint()
    valid = data.split("valid").checkpoint()
    result = []
    for name, inputs in _predictor_sets(data).items():
        rows = train.select(LABEL, "_w", FT.feature_array(list(inputs.values())).alias("features"))
        model = M.collect_coefficients(M.fit_logistic(rows, list(inputs), "features", LABEL, "_w"))
        classes, scores = M.class_scores(model, inputs)
        known = valid.where(F.col(LABEL).isin(classes)).select(LABEL, F.array(*scores).alias("scores"))
        best = F.array_max("scores")
        position = lambda x: F.array_position(F.array(*[F.lit(k) for k in classes]), x)
        total = F.aggregate("scores", F.lit(0.0), lambda acc, s: acc + F.exp(s - best))
        loss = F.log(total) + best - F.element_at("scores", position(F.col(LABEL)).cast("int"))
        predicted = F.element_at(F.array(*[F.lit(k) for k in classes]), F.array_position("scores", best).cast("int"))
        scored = known.select(LABEL, loss.alias("loss"), predicted.alias("predicted"))
        n_rows, log_loss = scored.agg(F.count(F.lit(1)), F.avg("loss")).first()
        f1 = M.f1_summary(M.confusion_matrix(scored, LABEL, "predicted")).first()["weighted_f1"]
        result.append((name, len(inputs), n_rows, log_loss, f1))
    return spark.createDataFrame(result, "predictor_set string, n_inputs int, n_rows bigint, log_loss double, weighted_f1 double")


def _models(data: SeverityData) -> dict[str, E.Estimator]:
    """The kinds of model compared: a bar to beat, linear ones, and one that combines inputs."""
    forest = RandomForestClassifier(featuresCol="vector", labelCol=LABEL, numTrees=20, maxDepth=8, bootstrap=False, seed=SEED)
    return {"majority": E.MostFrequentLabel(LABEL), "logistic": E.BalancedLogistic(LABEL, data.inputs),
            "linear": E.NearestLabel(LABEL, E.Ridge(LABEL)), "nonlinear": E.NearestLabel(LABEL, forest)}


def _ordered(rows: DataFrame) -> DataFrame:
    """Stored rows with vectors for Spark ML, dealt and ordered by content: its trees depend on the order of rows."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (rows.withColumn("vector", array_to_vector("features")).repartition(parts, "id")
            .sortWithinPartitions("id", LABEL, "features").checkpoint())


def _f1(scored: DataFrame) -> tuple[int, float]:
    summary = M.f1_summary(M.confusion_matrix(scored, LABEL, "prediction")).first()
    return summary["n_rows"], summary["weighted_f1"]


def model_selection(spark: SparkSession, data_dir: str, output_path: str | None = None, seed: int = SEED) -> DataFrame:
    """Compare kinds of model on the validation split and score the best one once on the test split.

    The chosen model is saved to ``<output_path>/model`` (a fresh folder by default). The test split takes no part in
    fitting or choosing.
    """
    data = SeverityData(spark, data_dir, seed)
    train, valid, test = (_ordered(data.split(name)) for name in ("train", "valid", "test"))
    models = _models(data) | {"logistic": E.BalancedLogistic(LABEL, data.inputs, data.class_counts)}
    fitted = {name: estimator.fit(train) for name, estimator in models.items()}
    scores = {name: (_f1(model.transform(train))[1], *_f1(model.transform(valid))) for name, model in fitted.items()}
    chosen = min(scores, key=lambda name: (-(scores[name][2] or 0), name))
    n_test, test_f1 = _f1(fitted[chosen].transform(test))
    fitted[chosen].save(f"{output_path or default_output(spark, 'model_selection')}/model")
    return spark.createDataFrame(
        [(name, n_valid, n_test, train_f1, valid_f1, name == chosen, test_f1 if name == chosen else None)
         for name, (train_f1, n_valid, valid_f1) in scores.items()],
        "model string, n_valid bigint, n_test bigint, train_f1 double, valid_f1 double, chosen boolean, test_f1 double")


def _with_folds(data: SeverityData, folds: int, repeats: int, seed: int) -> DataFrame:
    """Training rows with one column per repeat that names their fold.

    Folds are dealt over every training id (as the fold assignment job does); rows with a missing label or input
    then simply take no part.
    """
    assignment = S.repeated_kfold(data.train_ids, folds, repeats, seed)
    wide = assignment.groupBy("id").agg(*[
        F.max(F.when(F.col("repeat") == r, F.col("fold"))).alias(f"_fold{r}") for r in range(1, repeats + 1)])
    return data.split("train").select("id", LABEL, "features").join(wide, "id", "inner").checkpoint()


def _fold_models(data: SeverityData, rows: DataFrame, folds: int, repeats: int) -> DataFrame:
    """Coefficients of the logistic model without each fold, all fitted in the same passes over the rows."""
    by_fold = rows.select(LABEL, F.inline(F.array(*[
        F.struct(F.lit(r).alias("repeat"), F.col(f"_fold{r}").alias("fold")) for r in range(1, repeats + 1)])))
    held = {(r, f, k): n for r, f, k, n in by_fold.groupBy("repeat", "fold", LABEL).count().collect()}
    total = FT.class_counts(rows, LABEL)
    left = [{k: n - held.get((r, f, k), 0) for k, n in total.items() if n > held.get((r, f, k), 0)}
            for r, f in _fold_numbers(folds, repeats)]
    held_out = [(f"_fold{r}", f) for r, f in _fold_numbers(folds, repeats)]
    return M.fit_logistic_folds(rows, data.inputs, "features", LABEL, held_out, total, left)


def _fold_numbers(folds: int, repeats: int) -> list[tuple[int, int]]:
    return [(r, f) for r in range(1, repeats + 1) for f in range(1, folds + 1)]


def _held_out_classes(rows: DataFrame, inputs: list[str], coefs: DataFrame, folds: int, repeats: int) -> DataFrame:
    """Rows by repeat, fold, actual and predicted class, each row predicted by the models that have not seen it."""
    table = coefs.toPandas()
    classes = np.array(sorted(table["class_label"].unique()))
    wide = table.pivot(index=["model", "class_label"], columns="feature", values="coefficient").reindex(
        pd.MultiIndex.from_product([range(folds * repeats), classes]))[[*inputs, M.INTERCEPT]]
    coef = wide.fillna(0).to_numpy().reshape(folds * repeats, len(classes), -1)
    known = wide[M.INTERCEPT].notna().to_numpy().reshape(coef.shape[:2])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            x = np.hstack([batch["features"].flatten().to_numpy().reshape(n, -1), np.ones((n, 1))])
            best = np.concatenate([class_log_odds(x[part], coef, known).argmax(axis=2) for part in blocks(n)] or [np.zeros((0, len(coef)), int)])
            for r in range(repeats):
                fold = batch[f"_fold{r + 1}"].to_numpy()
                actual = np.searchsorted(classes, batch[LABEL].to_numpy())
                cells = ((fold - 1) * len(classes) + actual) * len(classes) + best[np.arange(n), r * folds + fold - 1]
                times = np.bincount(cells)
                found = np.flatnonzero(times)
                rest, predicted = np.divmod(found, len(classes))
                fold, actual = np.divmod(rest, len(classes))
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, pa.int32()) for c in (np.full(len(found), r + 1), fold + 1, classes[actual], classes[predicted])),
                     pa.array(times[found])], ["repeat", "fold", "actual", "predicted", "count"])

    cells = rows.select("features", LABEL, *[f"_fold{r}" for r in range(1, repeats + 1)]).mapInArrow(
        score, "repeat int, fold int, actual int, predicted int, count bigint")
    return cells.groupBy("repeat", "fold", "actual", "predicted").agg(F.sum("count").alias("count"))


def severity_cross_validation(spark: SparkSession, data_dir: str, folds: int = 5, repeats: int = 5,
                              seed: int = SEED) -> DataFrame:
    """Weighted F1 of the model on each held-out fold of repeated k-fold cross-validation.

    The number of passes over the rows doesn't grow with the number of folds.
    """
    data = SeverityData(spark, data_dir, seed)
    rows = _with_folds(data, folds, repeats, seed)
    cells = _held_out_classes(rows, data.inputs, _fold_models(data, rows, folds, repeats), folds, repeats)
    return M.f1_summary(cells, ("repeat", "fold")).select("repeat", "fold", "n_rows", "weighted_f1")


def coefficient_stability(spark: SparkSession, data_dir: str, folds: int = 5, repeats: int = 5,
                          seed: int = SEED) -> DataFrame:
    """Spread of every class's coefficients across the cross-validation fits."""
    data = SeverityData(spark, data_dir, seed)
    return M.coefficient_spread(_fold_models(data, _with_folds(data, folds, repeats, seed), folds, repeats))


def cross_validate(data: SeverityData, estimator: E.Estimator, folds: int = 5, repeats: int = 1, seed: int = SEED,
                   parallelism: int = 4, rows: DataFrame | None = None) -> list[tuple[int, int, int, float]]:
    """Repeat, fold, rows and weighted F1 of any estimator on each held-out fold of the training split.

    ``rows`` are the training rows with their folds, where other estimators have used them already.
    """
    rows = _ordered(_with_folds(data, folds, repeats, seed)) if rows is None else rows

    def run(held: tuple[int, int]) -> tuple[int, int, int, float]:
        fold = F.col(f"_fold{held[0]}")
        return *held, *_f1(estimator.fit(rows.where(fold != held[1])).transform(rows.where(fold == held[1])))

    with ThreadPoolExecutor(parallelism) as pool:
        return list(pool.map(run, _fold_numbers(folds, repeats)))


def model_cross_validation(spark: SparkSession, data_dir: str, folds: int = 5, seed: int = SEED) -> DataFrame:
    """Weighted F1 of every kind of model on each held-out fold: whether one is better by more than chance."""
    data = SeverityData(spark, data_dir, seed)
    rows = _ordered(_with_folds(data, folds, 1, seed))
    found = [(name, *score[1:]) for name, estimator in _models(data).items()
             for score in cross_validate(data, estimator, folds, seed=seed, rows=rows)]
    return spark.createDataFrame(found, "model string, fold int, n_rows bigint, weighted_f1 double")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

def _with_patients(body: str) -> str:
    from cohortkit.plans.patients import PATIENT_FEATURES_SQL
    return f"WITH patients AS ({PATIENT_FEATURES_SQL}),\n{body}"


_RANKED_IDS = """
ranked AS (SELECT id, row_number() OVER (ORDER BY md5('0:' || CAST(id AS VARCHAR)), id) AS rk,
                  count(*) OVER () AS n
           FROM (SELECT DISTINCT id FROM patients))"""

TRAIN_TEST_SPLIT_SQL = _with_patients(_RANKED_IDS + """
SELECT id, CASE WHEN rk <= floor(n * 0.3) THEN 'test' ELSE 'train' END AS split FROM ranked
""")

_PARTIAL_SCALE = """
SELECT '{given}' AS given, id, gender, race, symptom_severity_cur, {columns} FROM patients"""
_OTHER_STATISTIC = {
    "mean": ("(SELECT mean FROM scaling_stats WHERE feature = '{c}')",
             "(SELECT CASE WHEN stddev_pop({c}) = 0 THEN 1 ELSE stddev_pop({c}) END FROM patients)"),
    "std": ("(SELECT avg({c}) FROM patients)", "(SELECT std FROM scaling_stats WHERE feature = '{c}')"),
}
SCALE_WITH_PARTIAL_STATS_SQL = _with_patients("unused AS (SELECT 1)" + " UNION ALL ".join(
    _PARTIAL_SCALE.format(given=given, columns=", ".join(
        f"({c} - {mean.format(c=c)}) / {std.format(c=c)} AS {c}" for c in STORED_SCALED_INPUTS))
    for given, (mean, std) in _OTHER_STATISTIC.items()))

THREE_WAY_SPLIT_SQL = _with_patients(_RANKED_IDS + """
SELECT id, CASE WHEN rk <= floor(floor(n * 0.3) * 0.5) THEN 'valid'
                WHEN rk <= floor(n * 0.3) THEN 'test' ELSE 'train' END AS split FROM ranked
""")

_TRAIN = _RANKED_IDS + """,
train AS (SELECT p.* FROM patients p JOIN ranked r USING (id) WHERE r.rk > floor(r.n * 0.3))"""

BALANCED_WEIGHTS_SQL = _with_patients(_TRAIN + """,
c AS (SELECT symptom_severity_cur AS class_label, count(*) AS n_rows FROM train
      WHERE symptom_severity_cur IS NOT NULL GROUP BY 1)
SELECT class_label, n_rows, (SELECT sum(n_rows) FROM c) / ((SELECT count(*) FROM c) * n_rows) AS weight FROM c
""")

_SCALED = ["gaf_lv_24", "ips_duration_mean", "cgis_change_mean", "bmi_cur", "age_years"]

TRAINING_SCALING_STATS_SQL = _with_patients(_TRAIN + "\n" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, count({c}) AS n, avg({c}) AS mean, "
    f"CASE WHEN stddev_pop({c}) = 0 THEN 1.0 ELSE stddev_pop({c}) END AS std FROM train" for c in _SCALED))

_STAT = "(SELECT {k} FROM scaling_stats WHERE feature = '{c}')"


def _scaled_sql(c: str) -> str:
    return f"(CAST({c} AS DOUBLE) - {_STAT.format(k='mean', c=c)}) / {_STAT.format(k='std', c=c)}"


APPLY_SCALE_SQL = _with_patients("x AS (SELECT 1)\nSELECT id, gender, race, symptom_severity_cur, "
                                 + ", ".join(f"{_scaled_sql(c)} AS {c}" for c in _SCALED) + " FROM patients")


def _input_sql(name: str) -> str:
    if name in _SCALED:
        return _scaled_sql(name)
    if name.startswith("race_"):
        return f"CAST(coalesce(race = '{name[5:]}', false) AS DOUBLE)"
    return f"CAST({name} AS DOUBLE)"


FEATURE_MATRIX_SQL = _with_patients("x AS (SELECT 1)\nSELECT id, gender, race, age_years, symptom_severity_cur, ["
                                    + ", ".join(_input_sql(n) for n in STORED_MODEL_INPUTS) + "] AS features "
                                    + "FROM patients WHERE "
                                    + " AND ".join(f"{n} IS NOT NULL" for n in STORED_MODEL_INPUTS
                                                   if not n.startswith("race_")))

_PRED = """
rows AS (SELECT *, row_number() OVER () AS rid FROM patients),
inputs AS (SELECT rid, feature, x FROM (SELECT rid, """ + ", ".join(
    f"{_input_sql(n)} AS {n}" for n in STORED_MODEL_INPUTS) + """ FROM rows)
           UNPIVOT INCLUDE NULLS (x FOR feature IN (""" + ", ".join(STORED_MODEL_INPUTS) + """))),
scores AS (SELECT i.rid, m.class_label,
                  (SELECT coefficient FROM model_coefficients c WHERE c.class_label = m.class_label
                   AND c.feature = 'intercept') + sum(m.coefficient * i.x) AS score,
                  count(i.x) AS n_known
           FROM inputs i JOIN model_coefficients m ON m.feature = i.feature GROUP BY i.rid, m.class_label),
best AS (SELECT rid, class_label, n_known,
                row_number() OVER (PARTITION BY rid ORDER BY score DESC, class_label) AS pos FROM scores),
pred AS (SELECT r.*, CASE WHEN b.n_known = """ + str(len(STORED_MODEL_INPUTS)) + """ THEN b.class_label END
                AS symptoms_pred
         FROM rows r JOIN best b ON b.rid = r.rid AND b.pos = 1)"""

LOGISTIC_PREDICT_SQL = _with_patients(
    "x AS (SELECT 1)," + _PRED + "\nSELECT id, gender, race, age_years, symptom_severity_cur, symptoms_pred FROM pred")

PREDICTION_ERROR_SQL = _with_patients(
    "x AS (SELECT 1)," + _PRED + "\nSELECT id, gender, race, age_years, symptom_severity_cur, symptoms_pred, "
    "symptom_severity_cur - symptoms_pred AS mistakes FROM pred")

_CONFUSION = _PRED + """,
used AS (SELECT symptom_severity_cur AS a, symptoms_pred AS p FROM pred
         WHERE symptom_severity_cur IS NOT NULL AND symptoms_pred IS NOT NULL),
labels AS (SELECT a AS l FROM used UNION SELECT p FROM used),
cm AS (SELECT x.l AS actual, y.l AS predicted, (SELECT count(*) FROM used WHERE a = x.l AND p = y.l) AS count
       FROM labels x, labels y)"""

CONFUSION_MATRIX_SQL = _with_patients("x AS (SELECT 1)," + _CONFUSION + "\nSELECT * FROM cm")

WEIGHTED_F1_SQL = _with_patients("x AS (SELECT 1)," + _CONFUSION + """,
per AS (SELECT l, (SELECT count(*) FROM used WHERE a = l) AS support,
               (SELECT count(*) FROM used WHERE a = l AND p = l) AS tp,
               (SELECT count(*) FROM used WHERE p = l) AS pt FROM labels)
SELECT (SELECT count(*) FROM used) AS n_rows,
  CASE WHEN sum(support) > 0 THEN sum(tp) / sum(support) END AS accuracy,
  CASE WHEN sum(support) > 0 THEN sum(CASE WHEN 2 * tp + (pt - tp) + (support - tp) > 0
       THEN 2 * tp / (2 * tp + (pt - tp) + (support - tp)) ELSE 0 END * support) / sum(support) END AS weighted_f1
FROM per
""")

SEVERITY_CLASS_COUNTS_SQL = _with_patients(_RANKED_IDS + """,
s AS (SELECT id, CASE WHEN rk <= floor(floor(n * 0.3) * 0.5) THEN 'valid'
                      WHEN rk <= floor(n * 0.3) THEN 'test' ELSE 'train' END AS split FROM ranked),
r AS (SELECT s.split, p.symptom_severity_cur FROM patients p JOIN s USING (id)
      UNION ALL SELECT 'all', symptom_severity_cur FROM patients),
c AS (SELECT split, symptom_severity_cur, count(*) AS n_rows FROM r GROUP BY ALL)
SELECT split, symptom_severity_cur, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY split) AS share FROM c
""")

BINARY_COLUMNS_SQL = _with_patients("x AS (SELECT 1)\n" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) > 0 AND count(*) FILTER (WHERE {c} NOT IN (0, 1)) = 0 AS is_binary, "
    f"coalesce(sum(DISTINCT {c}) = 1, false) AS sum_distinct_is_one FROM patients"
    for c in [c for c in PATIENT_COLUMNS if c not in ("id", "race")]))

REGISTRATION_INDICATORS_SQL = """
WITH r AS (SELECT DISTINCT patient_id, gender, race, resident_status FROM demographics),
l AS (SELECT DISTINCT 0 AS c, gender AS level FROM r UNION ALL SELECT DISTINCT 1, race FROM r
      UNION ALL SELECT DISTINCT 2, resident_status FROM r),
k AS (SELECT c, level, row_number() OVER (ORDER BY c, level NULLS LAST) - 1 AS number FROM l
      WHERE level IS NULL OR level > (SELECT min(level) FROM l AS o WHERE o.c = l.c))
SELECT patient_id, gender, race, resident_status, (SELECT count(*) FROM k) AS size,
       list_filter([g.number, a.number, s.number], lambda x: x IS NOT NULL) AS indices
FROM r LEFT JOIN k AS g ON g.c = 0 AND g.level IS NOT DISTINCT FROM gender
  LEFT JOIN k AS a ON a.c = 1 AND a.level IS NOT DISTINCT FROM race
  LEFT JOIN k AS s ON s.c = 2 AND s.level IS NOT DISTINCT FROM resident_status
"""

RACE_ONE_HOT_SQL = _with_patients("""
pairs AS (SELECT DISTINCT id, race FROM patients),
levels AS (SELECT DISTINCT race AS level FROM patients),
kept AS (SELECT level FROM levels WHERE level IS NULL OR level > (SELECT min(level) FROM levels))
SELECT id, race, 'race_' || coalesce(level, 'null') AS column_name,
       CAST(race IS NOT DISTINCT FROM level AS INT) AS value
FROM pairs, kept
""")
