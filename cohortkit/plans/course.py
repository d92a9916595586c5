"""The course of illness: each patient's stays in order, instead of one rollup over all of them.

Every job starts from the latest version of each stay. A registration number that holds a large share
of all stays is first reduced to one row per day of admission, so that ordering a patient's history
never puts more than one row per calendar day into a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions import cleaning as C
from cohortkit.operators.rollup import dealt_by, distinct_rows, latest_per_key
from cohortkit.plans import sql_snippets as Q
from cohortkit.plans.cohort import treatment_type
from cohortkit.plans.patients import (AS_OF_YEAR, CLEAN_DEMOGRAPHICS_SQL, CLEAN_STAYS_SQL, LATEST_STAY_VERSIONS_SQL,
                                      clean_demographics, stay_values)
from cohortkit.sources.tables import STAY_SYMPTOMS, read_demographics, read_stays

STAY_TREATMENTS = ["treatment_conv", "treatment_aug", "treatment_adt_only"]
HISTORY_MONTHS = 24


def dated_stays(stays: DataFrame, columns: list[str]) -> DataFrame:
    """The latest version of every stay with a patient id and an admission date, with the named columns.

    These may be columns of the extract or cleaned values. Only they are shuffled to compare a stay's versions.
    """
    values = stay_values(stays).withColumn("treatment_type", treatment_type(STAY_TREATMENTS))
    latest = latest_per_key(values.select("stay_id", "recorded_at", "id", "admission", *columns), "stay_id", "recorded_at")
    return latest.where(F.col("id").isNotNull() & F.col("admission").isNotNull())


def next_stays(stays: DataFrame, columns: list[str]) -> DataFrame:
    """Each stay that has a successor, with the patient's next stay by admission and stay_id as ``following``.

    Stays are first ordered within a patient's day, where all but the day's last one find their successor. The last
    one takes along the day's first stay, which is the successor of the last stay of the patient's day before.
    """
    # Each field stays a column of its own until the end, so that Spark shuffles only those that are used.
    fields = ["admission", "stay_id", *columns]
    in_day = Window.partitionBy("id", "admission").orderBy("stay_id")
    days = dealt_by(stays.select("id", *fields), ["id", "admission"]).withColumn("ends_day", F.lead("admission").over(in_day).isNull())
    days = days.select("*", *[F.when(F.col("ends_day"), F.first(c).over(in_day)).otherwise(F.lead(c).over(in_day)).alias(f"other_{c}")
                              for c in fields])
    # Only the last stays of a patient's days meet in one task; the others stay apart by day.
    by_day = Window.partitionBy("id", F.when(~F.col("ends_day"), F.col("admission"))).orderBy("admission")
    found = days.select("id", *fields, *[F.when(F.col("ends_day"), F.lead(f"other_{c}").over(by_day)).otherwise(F.col(f"other_{c}"))
                                         .alias(f"next_{c}") for c in fields])
    return found.where(F.col("next_admission").isNotNull()).select(
        "id", F.struct(*fields).alias("stay"), F.struct(*[F.col(f"next_{c}").alias(c) for c in fields]).alias("following"))


def treatment_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """How symptom severity changes from one stay to the patient's next, by treatment and severity before.

    A pair of stays counts when the severity of both is known.
    """
    columns = ["symptom_severity", "treatment_type"]
    pairs = next_stays(dated_stays(read_stays(spark, data_dir), columns).fillna("none", ["treatment_type"]), columns)
    change = F.col("following.symptom_severity") - F.col("stay.symptom_severity")
    known = pairs.select("stay.treatment_type", F.col("stay.symptom_severity").alias("severity_before"),
                         change.alias("change")).where(F.col("change").isNotNull())
    return known.groupBy("treatment_type", "severity_before").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.avg((F.col("change") < 0).cast("int")).alias("improved_share"),
        F.avg((F.col("change") > 0).cast("int")).alias("worsened_share"), F.avg("change").alias("mean_change"))


def current_severity_features(spark: SparkSession, data_dir: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Severity and treatment at each patient's latest stay, with the health history of the 24 months before."""
    is_set = lambda name: C.row_any([name])
    severity = F.when(is_set("symptom_3") == 1, 3).when(is_set("symptom_2") == 1, 2).when(
        is_set("symptom_1") == 1, 1).otherwise(0)
    columns = [*STAY_SYMPTOMS, "treatment_type", "medical_history_dia", "hbp", "medical_history_ren", "history_mh", "gaf_lv"]
    days = dated_stays(read_stays(spark, data_dir), columns).groupBy("id", "admission").agg(
        F.max(F.struct("stay_id", severity.alias("severity"), "treatment_type")).alias("last"),
        F.count(F.lit(1)).alias("n"), F.max(is_set("medical_history_dia")).alias("dia"), F.max(is_set("hbp")).alias("hbp"),
        F.max(is_set("medical_history_ren")).alias("ren"), F.max("history_mh").alias("mh"), F.max("gaf_lv").alias("gaf"))
    latest = F.max("admission").over(Window.partitionBy("id"))
    recent = days.withColumn("latest", latest).where(F.col("admission") >= F.add_months("latest", -HISTORY_MONTHS))
    current = recent.groupBy("id").agg(
        F.max(F.struct("admission", "last")).alias("now"), F.sum("n").alias("n_stays_24"),
        (F.max("dia") + F.max("hbp") + F.max("ren")).cast("int").alias("comorbidity_24"),
        F.max("mh").alias("history_mh_24"), F.max("gaf").alias("gaf_lv_24"))
    registrations = clean_demographics(read_demographics(spark, data_dir), as_of_year).select(
        F.col("patient_id").alias("id"), "gender", "race", "age_years")
    return current.join(distinct_rows(registrations), "id").select(
        "id", "now.last.stay_id", "now.admission", "now.last.severity", "now.last.treatment_type", "n_stays_24",
        "comorbidity_24", "history_mh_24", "gaf_lv_24", "gender", "race", "age_years")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

_DATED_STAYS_SQL = f"""
raw AS ({LATEST_STAY_VERSIONS_SQL}),
clean AS (SELECT DISTINCT * FROM ({CLEAN_STAYS_SQL}) QUALIFY rank() OVER (PARTITION BY stay_id ORDER BY recorded_at DESC) = 1),
dated AS (SELECT c.*, r.gaf_lv, r.medical_history_dia, r.medical_history_ren, r.symptom_1, r.symptom_2, r.symptom_3,
            CASE WHEN treatment_conv = 1 THEN 'treatment_conv' WHEN treatment_aug = 1 THEN 'treatment_aug'
                 WHEN treatment_adt_only = 1 THEN 'treatment_adt_only' END AS treatment_type
          FROM clean c JOIN raw r USING (stay_id) WHERE c.id IS NOT NULL AND admission IS NOT NULL)"""

TREATMENT_RESPONSE_SQL = f"""
WITH {_DATED_STAYS_SQL},
pairs AS (SELECT coalesce(treatment_type, 'none') AS treatment_type, symptom_severity AS severity_before,
                 lead(symptom_severity) OVER (PARTITION BY id ORDER BY admission, stay_id) - symptom_severity AS change
          FROM dated)
SELECT treatment_type, severity_before, count(*) AS n_pairs, avg(CAST(change < 0 AS INT)) AS improved_share,
       avg(CAST(change > 0 AS INT)) AS worsened_share, avg(change) AS mean_change
FROM pairs WHERE change IS NOT NULL GROUP BY 1, 2
"""

CURRENT_SEVERITY_FEATURES_SQL = f"""
WITH {_DATED_STAYS_SQL},
now AS (SELECT * FROM dated QUALIFY row_number() OVER (PARTITION BY id ORDER BY admission DESC, stay_id DESC) = 1),
history AS (SELECT d.id, count(*) AS n_stays_24,
              max(CAST({Q.is_set("d.medical_history_dia")} AS INT)) + max(CAST({Q.is_set("d.hbp")} AS INT))
              + max(CAST({Q.is_set("d.medical_history_ren")} AS INT)) AS comorbidity_24,
              max(d.history_mh) AS history_mh_24, max(d.gaf_lv) AS gaf_lv_24
            FROM dated d JOIN now n USING (id) WHERE d.admission >= n.admission - INTERVAL 24 MONTH GROUP BY d.id)
SELECT DISTINCT n.id, n.stay_id, n.admission,
  CASE WHEN {Q.is_set("symptom_3")} THEN 3 WHEN {Q.is_set("symptom_2")} THEN 2 WHEN {Q.is_set("symptom_1")} THEN 1 ELSE 0 END
  AS severity, n.treatment_type, n_stays_24, comorbidity_24, history_mh_24, gaf_lv_24, gender, race, age_years
FROM now n JOIN history USING (id) JOIN ({CLEAN_DEMOGRAPHICS_SQL}) p ON p.patient_id = n.id
"""
