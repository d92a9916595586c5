"""Treatment cohorts and distribution profiles of the patient table.

Every job here starts from the patient table built by :mod:`cohortkit.plans.patients`
(an id can have several rows when its registrations differ after cleaning; the
stay aggregates are the same on all of them).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.operators import profile
from cohortkit.plans.patients import (CLEAN_STAYS_SQL, PATIENT_COLUMNS, TREATMENT_FLAGS, materialized_patient_table,
                                      patient_table, stay_values)
from cohortkit.session import ensure_checkpoint_dir
from cohortkit.sources.tables import read_stays

# Measures shown against severity and treatment type.
COHORT_MEASURES = ["gaf_lv_24", "bmi_cur", "age_years", "cgis_change_mean"]
# Numeric columns of the pair panels and histograms, in panel order.
NUMERIC_COLUMNS = ["gaf_lv_24", "ips_duration_mean", "bmi_cur", "age_years", "cgis_change_mean",
                   "symptom_severity_cur"]
# Categorical columns of the frequency bars.
CATEGORICAL_COLUMNS = ["history_phys_24", "history_mh_24", "treatment_adt_only_cur", "treatment_conv_cur",
                       "treatment_aug_cur", "gender", "race"]
# Binary flags whose share is shown per severity level.
SHARE_FLAGS = [c for c in CATEGORICAL_COLUMNS if c != "race"]
OUTCOME = "symptom_severity_cur"
COHORT_GROUPS = ["measure", OUTCOME, "treatment_type"]


def treatment_type(flags: list[str] = TREATMENT_FLAGS) -> Column:
    """Name of the set treatment flag that is greatest in byte order; null when none is set."""
    return F.greatest(*[F.when(F.col(f) == 1, F.lit(f)) for f in flags])


def treatment_labels(patients: DataFrame) -> DataFrame:
    """One row per treated id with its treatment type."""
    return (patients.groupBy("id").agg(F.max(treatment_type()).alias("treatment_type"))
            .where(F.col("treatment_type").isNotNull()))


def treated_rows(patients: DataFrame) -> DataFrame:
    """Patient rows of treated ids with their treatment type.

    The flags are per-id stay aggregates, equal on all rows of an id, so the type
    is computed on each row directly instead of joining the labels back.
    """
    return patients.withColumn("treatment_type", treatment_type()).where(F.col("treatment_type").isNotNull())


def cohort_measures(treated: DataFrame) -> DataFrame:
    """Treated rows in long form: measure, severity, treatment type, id, value (double)."""
    return profile.melt(treated, [OUTCOME, "treatment_type", "id"], COHORT_MEASURES, "measure", "value",
                        "double").select("measure", OUTCOME, "treatment_type", "id", "value")


def _treated_long(spark: SparkSession, data_dir: str) -> DataFrame:
    # The profiles read the treated rows in several branches (statistics, values,
    # grid); the patient table is checkpointed once instead of recomputed per branch.
    return cohort_measures(treated_rows(materialized_patient_table(spark, data_dir)))


# ---------------------------------------------------------------------------
# Jobs over a data folder.
# ---------------------------------------------------------------------------

def treatment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every treated patient's single treatment type."""
    return treatment_labels(patient_table(spark, data_dir))


def treated_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient rows of treated patients with their treatment type."""
    return treated_rows(patient_table(spark, data_dir)).select(*PATIENT_COLUMNS, "treatment_type")


def unpivot_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three treatment flags of each patient as three rows."""
    per_id = patient_table(spark, data_dir).select("id", *TREATMENT_FLAGS).distinct()
    return profile.melt(per_id, ["id"], TREATMENT_FLAGS, "variable", "value", "int")


def untreated_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients none of whose stays meets a treatment rule, with their patient-table row count."""
    return (patient_table(spark, data_dir).groupBy("id")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.max(treatment_type()).alias("_t"))
            .where(F.col("_t").isNull()).select("id", "n_rows"))


def treatment_overlap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients whose stays give them two or three treatment types."""
    per_id = patient_table(spark, data_dir).groupBy("id").agg(*[F.max(f).alias(f) for f in TREATMENT_FLAGS])
    n_types = sum((F.coalesce(F.col(f), F.lit(0)) == 1).cast("int") for f in TREATMENT_FLAGS)
    return (per_id.withColumn("n_types", n_types.cast("int")).where(F.col("n_types") >= 2)
            .select("id", *TREATMENT_FLAGS, "n_types"))


def treatment_severity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity by treatment type: the contingency table behind the analysis's central question.

    One row per treatment type ('untreated' for patients without one) and
    severity level (null a level) over patient-table rows: n_rows, and share,
    the level's fraction of that treatment type's rows.
    """
    rows = patient_table(spark, data_dir).select(
        F.coalesce(treatment_type(), F.lit("untreated")).alias("treatment_type"), OUTCOME)
    counts = rows.groupBy("treatment_type", OUTCOME).agg(F.count(F.lit(1)).alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy("treatment_type"))
    return counts.withColumn("share", F.col("n_rows") / total)


def stay_length_by_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long stays last per treatment type and severity: stays of each length and their running share.

    Stays are counted per patient and length before the join, so a patient with very many stays is no burden.
    """
    lengths = stay_values(read_stays(spark, data_dir)).where(F.col("ips_duration").isNotNull()).groupBy(
        "id", F.col("ips_duration").cast("int").alias("days")).agg(F.count(F.lit(1)).alias("n"))
    treated = treated_rows(patient_table(spark, data_dir)).select("id", "treatment_type", OUTCOME).distinct()
    counts = lengths.join(treated, "id").groupBy("treatment_type", OUTCOME, "days").agg(F.sum("n").alias("n_stays"))
    group = Window.partitionBy("treatment_type", OUTCOME)
    running = F.sum("n_stays").over(group.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return counts.withColumn("cumulative_share", running / F.sum("n_stays").over(group))


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each value of the seven categorical patient columns, most frequent first."""
    return profile.value_counts(patient_table(spark, data_dir), CATEGORICAL_COLUMNS)


def share_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flag and severity level, the flag's sum at that level over all patient rows."""
    return profile.share_by_level(patient_table(spark, data_dir), SHARE_FLAGS, OUTCOME)


def grouped_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact box-plot statistics of the four measures by severity and treatment type."""
    return profile.box_stats(_treated_long(spark, data_dir), COHORT_GROUPS, "value")


def approx_box_stats(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Box-plot statistics with sketch quartiles, for cohorts too large to sort per group."""
    return profile.approx_box_stats(_treated_long(spark, data_dir), COHORT_GROUPS, "value", accuracy)


def grouped_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact Gaussian kernel density curves of the measures by severity and treatment type."""
    return profile.kernel_density(_treated_long(spark, data_dir), COHORT_GROUPS, "value")


def binned_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density curves computed from finely binned values."""
    return profile.binned_kernel_density(_treated_long(spark, data_dir), COHORT_GROUPS, "value")


def series_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact density curves for measures with very many distinct values, from moments of narrow cells."""
    return profile.series_kernel_density(_treated_long(spark, data_dir), COHORT_GROUPS, "value")


def grouped_points(spark: SparkSession, data_dir: str, cap: int = 200, seed: int = 0) -> DataFrame:
    """A capped, repeatable sample of individual values per severity and treatment group."""
    return profile.capped_points(_treated_long(spark, data_dir), COHORT_GROUPS, "value", ["id"], cap, seed)


def histograms(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histograms of the six numeric patient columns."""
    return profile.histograms(materialized_patient_table(spark, data_dir), NUMERIC_COLUMNS, bins)


def pairwise_bins(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Two-dimensional bin counts for every pair of the six numeric columns."""
    return profile.pairwise_bins(materialized_patient_table(spark, data_dir), NUMERIC_COLUMNS, bins)


def pairwise_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation for every pair of the six numeric columns."""
    return profile.pairwise_correlation(patient_table(spark, data_dir), NUMERIC_COLUMNS)


def cohort_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label treated patients and produce every distribution profile in one run.

    The patient table is checkpointed once (to the shared checkpoint folder) and
    every profile reads it. The result is one long table: ``profile`` names the
    statistic (treatment_label, treatment_type, frequency, share_by_severity, box,
    density, points, histogram, pair_bins, correlation), ``variable`` the measure or
    column (pairs as ``x|y``), ``group`` the severity and treatment group where
    there is one (the treatment type for a patient's label), ``key`` the value, bin,
    grid point or patient id, and ``value`` the number. ``x`` places it on the
    measure's axis: the grid point's position or the bin's lower edge, with the
    upper edge in ``x_upper``. Pair bins cut the range that a column's histogram covers
    into ten.
    """
    ensure_checkpoint_dir(spark)
    patients = patient_table(spark, data_dir).checkpoint()
    treated = treated_rows(patients)
    long = cohort_measures(treated)

    def grouped(df: DataFrame) -> Column:
        return F.concat_ws("|", F.coalesce(F.col(OUTCOME).cast("string"), F.lit("null")), F.col("treatment_type"))

    parts = []
    labelled = treatment_labels(patients)
    parts.append(labelled.select(F.lit("treatment_label").alias("profile"), F.lit("treatment_type").alias("variable"),
                                 F.col("treatment_type").alias("group"), F.col("id").cast("string").alias("key"),
                                 F.lit(1.0).alias("value")))
    labels = labelled.groupBy("treatment_type").agg(F.count(F.lit(1)).alias("n"))
    parts.append(labels.select(F.lit("treatment_type").alias("profile"), F.lit("treatment_type").alias("variable"),
                               F.lit(None).cast("string").alias("group"), F.col("treatment_type").alias("key"),
                               F.col("n").cast("double").alias("value")))
    freq = profile.value_counts(patients, CATEGORICAL_COLUMNS)
    parts.append(freq.select(F.lit("frequency").alias("profile"), "variable", F.lit(None).cast("string").alias("group"),
                             F.col("value").alias("key"), F.col("count").cast("double").alias("value")))
    shares = profile.share_by_level(patients, SHARE_FLAGS, OUTCOME)
    parts.append(shares.select(F.lit("share_by_severity").alias("profile"), "variable",
                               F.lit(None).cast("string").alias("group"),
                               F.col(OUTCOME).cast("string").alias("key"), F.col("share").alias("value")))
    box = profile.box_stats(long, COHORT_GROUPS, "value")
    statistics = F.array(*[F.struct(F.lit(stat).alias("key"), F.col(stat).cast("double").alias("value"))
                           for stat in ["n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"]])
    parts.append(box.select(F.lit("box").alias("profile"), F.col("measure").alias("variable"),
                            grouped(box).alias("group"), F.inline(statistics)))
    dens = profile.kernel_density(long, COHORT_GROUPS, "value")
    parts.append(dens.select(F.lit("density").alias("profile"), F.col("measure").alias("variable"),
                             grouped(dens).alias("group"), F.col("point").cast("string").alias("key"),
                             F.col("density").alias("value"), "x"))
    points = profile.capped_points(long, COHORT_GROUPS, "value", ["id"], 200, 0)
    parts.append(points.select(F.lit("points").alias("profile"), F.col("measure").alias("variable"),
                               grouped(points).alias("group"), F.col("id").cast("string").alias("key"),
                               F.col("value").alias("value")))
    hist = profile.histograms(patients, NUMERIC_COLUMNS, 20)
    parts.append(hist.select(F.lit("histogram").alias("profile"), "variable",
                             F.lit(None).cast("string").alias("group"), F.col("bin").cast("string").alias("key"),
                             F.col("count").cast("double").alias("value"), F.col("lower").alias("x"),
                             F.col("upper").alias("x_upper")))
    pairs = profile.pairwise_bins(patients, NUMERIC_COLUMNS, 10)
    parts.append(pairs.select(F.lit("pair_bins").alias("profile"),
                              F.concat_ws("|", "x_variable", "y_variable").alias("variable"),
                              F.lit(None).cast("string").alias("group"),
                              F.concat_ws("|", F.col("bin_x").cast("string"), F.col("bin_y").cast("string")).alias("key"),
                              F.col("count").cast("double").alias("value")))
    corr = profile.pairwise_correlation(patients, NUMERIC_COLUMNS)
    parts.append(corr.select(F.lit("correlation").alias("profile"),
                             F.concat_ws("|", "x_variable", "y_variable").alias("variable"),
                             F.lit(None).cast("string").alias("group"), F.lit("r").alias("key"),
                             F.col("correlation").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB); ``patients`` is the patient table as a CTE.
# ---------------------------------------------------------------------------

def _with_patients(body: str) -> str:
    from cohortkit.plans.patients import PATIENT_FEATURES_SQL
    return f"WITH patients AS ({PATIENT_FEATURES_SQL}),\n{body}"


_TYPE_SQL = ("greatest(CASE WHEN treatment_conv_cur = 1 THEN 'treatment_conv_cur' END, "
             "CASE WHEN treatment_aug_cur = 1 THEN 'treatment_aug_cur' END, "
             "CASE WHEN treatment_adt_only_cur = 1 THEN 'treatment_adt_only_cur' END)")

TREATMENT_LABEL_SQL = _with_patients(f"""
t AS (SELECT id, max({_TYPE_SQL}) AS treatment_type FROM patients GROUP BY id)
SELECT id, treatment_type FROM t WHERE treatment_type IS NOT NULL
""")

TREATED_COHORT_SQL = _with_patients(f"""
t AS (SELECT *, {_TYPE_SQL} AS treatment_type FROM patients)
SELECT * FROM t WHERE treatment_type IS NOT NULL
""")

STAY_LENGTH_BY_TREATMENT_SQL = _with_patients(f"""
t AS (SELECT DISTINCT id, symptom_severity_cur, {_TYPE_SQL} AS treatment_type FROM patients),
c AS (SELECT treatment_type, symptom_severity_cur, ips_duration AS days, count(*) AS n_stays
      FROM ({CLEAN_STAYS_SQL}) s JOIN t USING (id)
      WHERE treatment_type IS NOT NULL AND ips_duration IS NOT NULL GROUP BY ALL)
SELECT *, sum(n_stays) OVER (PARTITION BY treatment_type, symptom_severity_cur ORDER BY days)
          / sum(n_stays) OVER (PARTITION BY treatment_type, symptom_severity_cur) AS cumulative_share FROM c
""")

UNPIVOT_TREATMENTS_SQL = _with_patients("""
d AS (SELECT DISTINCT id, treatment_conv_cur, treatment_aug_cur, treatment_adt_only_cur FROM patients)
SELECT id, 'treatment_conv_cur' AS variable, treatment_conv_cur AS value FROM d
UNION ALL SELECT id, 'treatment_aug_cur', treatment_aug_cur FROM d
UNION ALL SELECT id, 'treatment_adt_only_cur', treatment_adt_only_cur FROM d
""")

UNTREATED_PATIENTS_SQL = _with_patients(f"""
t AS (SELECT id, count(*) AS n_rows, max({_TYPE_SQL}) AS tt FROM patients GROUP BY id)
SELECT id, n_rows FROM t WHERE tt IS NULL
""")

TREATMENT_OVERLAP_CHECK_SQL = _with_patients("""
t AS (SELECT id, max(treatment_conv_cur) AS treatment_conv_cur, max(treatment_aug_cur) AS treatment_aug_cur,
             max(treatment_adt_only_cur) AS treatment_adt_only_cur FROM patients GROUP BY id)
SELECT *, CAST((treatment_conv_cur = 1)::INT + (treatment_aug_cur = 1)::INT + (treatment_adt_only_cur = 1)::INT AS INT)
  AS n_types FROM t
WHERE (treatment_conv_cur = 1)::INT + (treatment_aug_cur = 1)::INT + (treatment_adt_only_cur = 1)::INT >= 2
""")

TREATMENT_SEVERITY_TABLE_SQL = _with_patients(f"""
r AS (SELECT coalesce({_TYPE_SQL}, 'untreated') AS treatment_type, symptom_severity_cur FROM patients),
c AS (SELECT treatment_type, symptom_severity_cur, count(*) AS n_rows FROM r GROUP BY ALL)
SELECT treatment_type, symptom_severity_cur, n_rows,
       n_rows / sum(n_rows) OVER (PARTITION BY treatment_type) AS share
FROM c
""")

_CAT_UNION = " UNION ALL ".join(f"SELECT '{c}' AS variable, CAST({c} AS VARCHAR) AS value FROM patients"
                                for c in CATEGORICAL_COLUMNS)
CATEGORY_FREQUENCIES_SQL = _with_patients(f"""
l AS ({_CAT_UNION}),
c AS (SELECT variable, value, count(*) AS count FROM l GROUP BY variable, value)
SELECT variable, value, count,
  CAST(row_number() OVER (PARTITION BY variable ORDER BY count DESC, value ASC NULLS LAST) AS INT) AS rank
FROM c
""")

_SHARE_UNION = " UNION ALL ".join(
    f"SELECT '{f}' AS variable, symptom_severity_cur, sum({f}) / (SELECT count(*) FROM patients) AS share "
    f"FROM patients GROUP BY symptom_severity_cur" for f in SHARE_FLAGS)
SHARE_BY_SEVERITY_SQL = _with_patients(f"""
s AS ({_SHARE_UNION})
SELECT variable, symptom_severity_cur, share,
  CAST(row_number() OVER (PARTITION BY variable ORDER BY share DESC NULLS LAST, symptom_severity_cur ASC NULLS LAST)
       AS INT) AS rank
FROM s
""")

_LONG_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS measure, symptom_severity_cur, treatment_type, id, CAST({m} AS DOUBLE) AS value FROM treated"
    for m in COHORT_MEASURES)
_TREATED_LONG = f"""
treated AS (SELECT *, {_TYPE_SQL} AS treatment_type FROM patients WHERE {_TYPE_SQL} IS NOT NULL),
long AS ({_LONG_SQL})"""

GROUPED_BOX_STATS_SQL = _with_patients(f"""{_TREATED_LONG},
q AS (SELECT measure, symptom_severity_cur, treatment_type, count(value) AS n,
        quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
      FROM long WHERE value IS NOT NULL GROUP BY ALL)
SELECT q.measure, q.symptom_severity_cur, q.treatment_type, q.n, q.q1, q.median, q.q3,
  min(l.value) FILTER (WHERE l.value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
  max(l.value) FILTER (WHERE l.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
  count(*) FILTER (WHERE l.value < q.q1 - 1.5 * (q.q3 - q.q1) OR l.value > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN long l ON l.measure = q.measure AND l.symptom_severity_cur IS NOT DISTINCT FROM q.symptom_severity_cur
  AND l.treatment_type = q.treatment_type AND l.value IS NOT NULL
GROUP BY ALL
""")

GROUPED_DENSITY_SQL = _with_patients(f"""{_TREATED_LONG},
s AS (SELECT measure, symptom_severity_cur, treatment_type, count(value) AS n, min(value) AS mn, max(value) AS mx,
        0.2 * stddev_samp(value) AS h
      FROM long WHERE value IS NOT NULL GROUP BY ALL HAVING count(value) >= 2 AND max(value) > min(value)),
g AS (SELECT s.*, CAST(j AS INT) AS point, mn + j * (mx - mn) / 99 AS x FROM s, range(100) t(j))
SELECT g.measure, g.symptom_severity_cur, g.treatment_type, g.point, g.x,
  sum(exp(-(((g.x - l.value) / g.h) * ((g.x - l.value) / g.h)) / 2)) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g JOIN long l ON l.measure = g.measure AND l.symptom_severity_cur IS NOT DISTINCT FROM g.symptom_severity_cur
  AND l.treatment_type = g.treatment_type AND l.value IS NOT NULL
GROUP BY g.measure, g.symptom_severity_cur, g.treatment_type, g.point, g.x, g.n, g.h
""")

_HIST_UNION = " UNION ALL ".join(f"SELECT '{c}' AS variable, CAST({c} AS DOUBLE) AS v FROM patients"
                                 for c in NUMERIC_COLUMNS)


def _histogram_sql(bins: int) -> str:
    return _with_patients(f"""
l AS ({_HIST_UNION}),
r AS (SELECT variable, min(v) AS lo, max(v) AS hi FROM l WHERE v IS NOT NULL GROUP BY variable),
b AS (SELECT l.variable, CASE WHEN r.hi = r.lo THEN 1
        ELSE least(CAST(floor((l.v - r.lo) / (r.hi - r.lo) * {bins}) AS INT) + 1, {bins}) END AS bin
      FROM l JOIN r USING (variable) WHERE l.v IS NOT NULL),
c AS (SELECT variable, bin, count(*) AS count FROM b GROUP BY ALL),
grid AS (SELECT r.*, CAST(k AS INT) AS bin FROM r, range(1, {bins + 1}) t(k))
SELECT grid.variable, grid.bin, lo + (grid.bin - 1) * (hi - lo) / {bins} AS lower,
  lo + grid.bin * (hi - lo) / {bins} AS upper, coalesce(c.count, 0) AS count
FROM grid LEFT JOIN c ON c.variable = grid.variable AND c.bin = grid.bin
""")


HISTOGRAMS_SQL = _histogram_sql(20)


def _bin_sql(c: str, bins: int) -> str:
    lo, hi = f"(SELECT min({c})::DOUBLE FROM patients)", f"(SELECT max({c})::DOUBLE FROM patients)"
    return (f"CASE WHEN {c} IS NULL THEN NULL WHEN {hi} = {lo} THEN 1 ELSE "
            f"least(CAST(floor(({c}::DOUBLE - {lo}) / ({hi} - {lo}) * {bins}) AS INT) + 1, {bins}) END")


PAIRWISE_BINS_SQL = _with_patients("\n" + "x AS (SELECT 1)\n" + " UNION ALL ".join(
    f"SELECT '{x}' AS x_variable, '{y}' AS y_variable, {_bin_sql(x, 10)} AS bin_x, {_bin_sql(y, 10)} AS bin_y, "
    f"count(*) AS count FROM patients WHERE {x} IS NOT NULL AND {y} IS NOT NULL GROUP BY ALL"
    for x, y in profile.ordered_pairs(NUMERIC_COLUMNS)))

PAIRWISE_CORRELATION_SQL = _with_patients("\n" + "x AS (SELECT 1)\n" + " UNION ALL ".join(
    f"SELECT '{x}' AS x_variable, '{y}' AS y_variable, count(*) AS n, "
    f"CASE WHEN count(*) >= 2 AND var_pop({x}) > 0 AND var_pop({y}) > 0 THEN corr({x}, {y}) END AS correlation "
    f"FROM patients WHERE {x} IS NOT NULL AND {y} IS NOT NULL"
    for x, y in profile.ordered_pairs(NUMERIC_COLUMNS)))
