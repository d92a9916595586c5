"""The patient feature table: raw stays and registrations to one row per patient.

The whole job is one lazy plan: clean and derive per-stay values, roll them up
per patient id (a partial hash aggregation, so a catch-all id that holds a large
share of stays is reduced map-side), collapse registrations that are identical
after cleaning (also combined map-side), and join the two on the id (a shuffle
join whose side sizes Spark checks at run time; adaptive execution turns it into
a broadcast only when the registrations turn out small).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions import cleaning as C
from cohortkit.plans import sql_snippets as Q
from cohortkit.operators.rollup import distinct_rows, latest_per_key, one_row_per_key, rollup
from cohortkit.session import default_output, ensure_checkpoint_dir
from cohortkit.sources import sinks
from cohortkit.sources.tables import (PATIENTS_SCHEMA, STAY_SYMPTOMS, read_demographics, read_stays,
                                      read_stays_with_symptoms)

AS_OF_YEAR = 2024

# Inputs of the four row-wise OR flags of a stay.
HISTORY_PHYS_INPUTS = ["medical_history_dia", "hbp", "medical_history_ren", "medical_history_tum"]
HISTORY_MH_INPUTS = ["medical_history_sud", "medical_history_anx", "medical_history_mood"]
TREATMENT_ADT_INPUTS = ["trt_adt", "trt_ssr"]
TREATMENT_OTHER_INPUTS = ["trt_anx", "trt_con", "trt_oth"]

# Columns whose name contains this marker are the symptom indicators.
SYMPTOM_MARKER = "symptom_"

# The per-patient aggregates: (output, aggregate, stay value).
PATIENT_AGGREGATES = [
    ("gaf_lv_24", "max", "gaf_lv"),
    ("ips_duration_mean", "mean", "ips_duration"),
    ("history_phys_24", "max", "history_phys"),
    ("history_mh_24", "max", "history_mh"),
    ("treatment_adt_only_cur", "max", "treatment_adt_only"),
    ("treatment_conv_cur", "max", "treatment_conv"),
    ("treatment_aug_cur", "max", "treatment_aug"),
    ("cgis_change_mean", "mean", "cgis_change"),
    ("symptom_severity_cur", "max", "symptom_severity"),
    ("bmi_cur", "max", "bmi"),
]

ROLLUP_COLUMNS = ["id"] + [out for out, _, _ in PATIENT_AGGREGATES]
PATIENT_COLUMNS = [f.name for f in PATIENTS_SCHEMA.fields]

TREATMENT_FLAGS = ["treatment_conv_cur", "treatment_aug_cur", "treatment_adt_only_cur"]


def symptom_columns(df: DataFrame, marker: str = SYMPTOM_MARKER) -> list[str]:
    """Columns whose name contains ``marker``, in name order."""
    return sorted(c for c in df.columns if marker in c)


def stay_values(stays: DataFrame) -> DataFrame:
    """Add the cleaned per-stay values the patient rollup needs.

    Works on any frame with the clinical stay columns (``id`` to ``weight``),
    whether from the extract or from the intake folder.
    """
    hbp = C.yes_no_to_number("medical_history_hbp")
    df = stays.withColumns({
        "admission": C.parse_dmy_date("date_of_admission"),
        "discharge": C.parse_dmy_date("date_of_discharge"),
        "hbp": hbp,
    })
    df = df.withColumns({
        "ips_duration": C.days_between("admission", "discharge"),
        "history_phys": C.row_any(HISTORY_PHYS_INPUTS),
        "history_mh": C.row_any(HISTORY_MH_INPUTS),
        "treatment_adt": C.row_any(TREATMENT_ADT_INPUTS),
        "treatment_other_med": C.row_any(TREATMENT_OTHER_INPUTS),
    })
    adt, the, other = F.col("treatment_adt"), F.col("trt_the"), F.col("treatment_other_med")
    return df.withColumns({
        "treatment_conv": C.rule_flag([adt == 1, the == 1, other == 0]),
        "treatment_aug": C.rule_flag([adt == 1, other == 1]),
        "treatment_adt_only": C.rule_flag([adt == 1, the == 0, other == 0]),
        "cgis_change": C.difference("cgis_dis", "cgis_adm"),
        "symptom_severity": C.row_sum(STAY_SYMPTOMS),
        "bmi": C.bmi("height", "weight"),
    })


CLEAN_STAY_COLUMNS = ["stay_id", "id", "recorded_at", "admission", "discharge", "ips_duration", "hbp",
                      "history_phys", "history_mh", "treatment_adt", "treatment_other_med", "treatment_conv",
                      "treatment_aug", "treatment_adt_only", "cgis_change", "symptom_severity", "bmi"]


def clean_demographics(demographics: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Recode gender, canonicalise race and derive age, one row per registration row."""
    return demographics.select(
        "patient_id",
        C.gender_code("gender").alias("gender"),
        C.canonical_label("race").alias("race"),
        C.parse_iso_date("date_of_birth").alias("birth_date"),
    ).withColumn("age_years", C.age_in_years("birth_date", as_of_year))


def patient_rollup(stays: DataFrame) -> DataFrame:
    """One row per non-null patient id with the ten stay aggregates."""
    values = stay_values(stays.where(F.col("id").isNotNull()))
    return rollup(values, "id", PATIENT_AGGREGATES)


def build_patient_table(stays: DataFrame, demographics: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Roll stays up per patient, join cleaned registrations, collapse identical rows.

    The rollup has one row per id, so identical output rows can only come from
    registrations that are identical after cleaning. Those are collapsed before
    the join, by a hash aggregation that combines map-side: a registration number
    repeated on a large share of the rows shrinks to its few distinct cleaned
    values before any shuffle on the id, and the join's output is already free
    of repeats.
    """
    per_patient = patient_rollup(stays)
    registrations = clean_demographics(demographics, as_of_year).select(
        F.col("patient_id").alias("id"), "gender", "race", "age_years")
    joined = per_patient.join(distinct_rows(registrations), "id", "inner")
    return joined.select(*PATIENT_COLUMNS)


def patient_table(spark: SparkSession, data_dir: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """The patient feature table computed from the ``stays`` and ``demographics`` tables of a folder."""
    return build_patient_table(read_stays(spark, data_dir), read_demographics(spark, data_dir), as_of_year)


def materialized_patient_table(spark: SparkSession, data_dir: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """The patient table checkpointed to the shared folder, for jobs that read it more than once.

    Jobs that first collect a little state from the table (column ranges,
    category levels, which columns are binary) and then process it again read
    the checkpoint twice instead of recomputing the table from the stays.
    """
    ensure_checkpoint_dir(spark)
    return patient_table(spark, data_dir, as_of_year).checkpoint()


# ---------------------------------------------------------------------------
# Jobs over a data folder. Each takes (spark, data_dir) and returns a DataFrame.
# ---------------------------------------------------------------------------

def patient_features(spark: SparkSession, data_dir: str, output_path: str | None = None,
                     as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Build the patient feature table, write it and read it back.

    The table is plain Parquet in ``output_path``, in place of an earlier one; without a path, every run
    writes a fresh folder.
    """
    return sinks.write_table(patient_table(spark, data_dir, as_of_year), output_path or default_output(spark, "patients"))


def clean_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned stay-level values behind the rollup, one row per raw stay row."""
    return stay_values(read_stays(spark, data_dir)).select(*CLEAN_STAY_COLUMNS)


def clean_demographics_job(spark: SparkSession, data_dir: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Cleaned registrations: gender code, race label, birth date and age."""
    return clean_demographics(read_demographics(spark, data_dir), as_of_year)


def parse_stay_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admission and discharge text of every stay parsed into dates with the century pivot."""
    stays = read_stays(spark, data_dir)
    return stays.select("stay_id", "recorded_at",
                        C.parse_dmy_date("date_of_admission").alias("admission"),
                        C.parse_dmy_date("date_of_discharge").alias("discharge"))


def patient_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays rolled up per patient id, before registrations are joined."""
    return patient_rollup(read_stays(spark, data_dir))


def distinct_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stays extract without exact repeats; later re-exports are kept."""
    return distinct_rows(read_stays(spark, data_dir), ["stay_id", "recorded_at"])


def latest_stay_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recently recorded version of every stay."""
    return latest_per_key(read_stays(spark, data_dir), "stay_id", "recorded_at")


def one_registration_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """One registration row per patient id, the same one on every run."""
    return one_row_per_key(read_demographics(spark, data_dir), "patient_id")


def comorbidity_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many physical conditions (diabetes, hypertension, renal, tumour) each stay records."""
    stays = read_stays(spark, data_dir).withColumn("hbp", C.yes_no_to_number("medical_history_hbp"))
    return stays.select("stay_id", "recorded_at", "id",
                        C.row_count_set(HISTORY_PHYS_INPUTS).alias("comorbidity_count"))


def pack_symptoms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The symptom columns of each stay packed into one list, in column-name order."""
    stays = read_stays_with_symptoms(spark, data_dir)
    return stays.select("stay_id", "recorded_at", C.pack_columns(symptom_columns(stays)).alias("symptoms"))


def symptom_severity_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of whatever symptom columns the extract carries, chosen by name."""
    stays = read_stays_with_symptoms(spark, data_dir)
    cols = symptom_columns(stays)
    return stays.select("stay_id", "recorded_at", F.lit(len(cols)).alias("n_symptom_columns"),
                        C.row_sum(cols).alias("symptom_severity"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named after the tables) used by the tests.
# ---------------------------------------------------------------------------

# Per-stay values as SQL; ``__WHERE__`` filters the raw rows.
_STAY_VALUES_SQL = f"""
WITH d AS (
  SELECT *, {Q.dmy_date("date_of_admission")} AS admission, {Q.dmy_date("date_of_discharge")} AS discharge,
         {Q.yes_no("medical_history_hbp")} AS hbp
  FROM stays __WHERE__
), f AS (
  SELECT *,
    {Q.any_set(["medical_history_dia", "hbp", "medical_history_ren", "medical_history_tum"])} AS history_phys,
    {Q.any_set(["medical_history_sud", "medical_history_anx", "medical_history_mood"])} AS history_mh,
    {Q.any_set(["trt_adt", "trt_ssr"])} AS treatment_adt,
    {Q.any_set(["trt_anx", "trt_con", "trt_oth"])} AS treatment_other_med
  FROM d
)
SELECT stay_id, id, recorded_at, gaf_lv, admission, discharge,
  CAST(discharge - admission AS INT) AS ips_duration, hbp, history_phys, history_mh,
  treatment_adt, treatment_other_med,
  CASE WHEN treatment_adt = 1 AND trt_the = 1 AND treatment_other_med = 0 THEN 1 ELSE 0 END AS treatment_conv,
  CASE WHEN treatment_adt = 1 AND treatment_other_med = 1 THEN 1 ELSE 0 END AS treatment_aug,
  CASE WHEN treatment_adt = 1 AND trt_the = 0 AND treatment_other_med = 0 THEN 1 ELSE 0 END AS treatment_adt_only,
  cgis_dis - cgis_adm AS cgis_change,
  symptom_1 + symptom_2 + symptom_3 AS symptom_severity,
  weight / NULLIF((height / 100) * (height / 100), 0) AS bmi
FROM f
"""

CLEAN_STAYS_SQL = "SELECT * EXCLUDE (gaf_lv) FROM (" + _STAY_VALUES_SQL.replace("__WHERE__", "") + ")"

CLEAN_DEMOGRAPHICS_SQL = f"""
SELECT patient_id, {Q.gender_code("gender")} AS gender, {Q.race_label("race")} AS race,
       {Q.iso_date("date_of_birth")} AS birth_date,
       CAST(2024 - year({Q.iso_date("date_of_birth")}) AS INT) AS age_years
FROM demographics
"""

PARSE_STAY_DATES_SQL = f"""
SELECT stay_id, recorded_at, {Q.dmy_date("date_of_admission")} AS admission,
       {Q.dmy_date("date_of_discharge")} AS discharge
FROM stays
"""

PATIENT_ROLLUP_SQL = """
SELECT id, max(gaf_lv) AS gaf_lv_24, avg(ips_duration) AS ips_duration_mean,
  max(history_phys) AS history_phys_24, max(history_mh) AS history_mh_24,
  max(treatment_adt_only) AS treatment_adt_only_cur, max(treatment_conv) AS treatment_conv_cur,
  max(treatment_aug) AS treatment_aug_cur, avg(cgis_change) AS cgis_change_mean,
  max(symptom_severity) AS symptom_severity_cur, max(bmi) AS bmi_cur
FROM (""" + _STAY_VALUES_SQL.replace("__WHERE__", "WHERE id IS NOT NULL") + """) GROUP BY id
"""

PATIENT_FEATURES_SQL = f"""
SELECT DISTINCT r.id, gaf_lv_24, ips_duration_mean, history_phys_24, history_mh_24, treatment_adt_only_cur,
  treatment_conv_cur, treatment_aug_cur, cgis_change_mean, symptom_severity_cur, bmi_cur,
  d.gender, d.race, d.age_years
FROM ({PATIENT_ROLLUP_SQL}) r
JOIN ({CLEAN_DEMOGRAPHICS_SQL}) d ON d.patient_id = r.id
"""

DISTINCT_STAYS_SQL = "SELECT DISTINCT * FROM stays"

LATEST_STAY_VERSIONS_SQL = """
SELECT DISTINCT * EXCLUDE (rk) FROM (
  SELECT *, rank() OVER (PARTITION BY stay_id ORDER BY recorded_at DESC) AS rk FROM stays
) WHERE rk = 1
"""

COMORBIDITY_COUNT_SQL = f"""
SELECT stay_id, recorded_at, id,
  CAST({Q.is_set("medical_history_dia")} AS INT) + CAST({Q.is_set(Q.yes_no("medical_history_hbp"))} AS INT)
  + CAST({Q.is_set("medical_history_ren")} AS INT) + CAST({Q.is_set("medical_history_tum")} AS INT)
  AS comorbidity_count
FROM stays
"""

PACK_SYMPTOMS_SQL = "SELECT stay_id, recorded_at, [symptom_1, symptom_2, symptom_3] AS symptoms FROM stays"

SYMPTOM_SEVERITY_BY_NAME_SQL = """
SELECT stay_id, recorded_at, 3 AS n_symptom_columns, symptom_1 + symptom_2 + symptom_3 AS symptom_severity
FROM stays
"""
