"""Typed readers for the input tables.

Every reader declares its schema instead of inferring it, so a malformed file
fails loudly and Spark can prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortkit.session import table_path

# Flag columns of a stay, in extract order.
STAY_HISTORY_FLAGS = [
    "medical_history_dia", "medical_history_ren", "medical_history_tum",
    "medical_history_sud", "medical_history_anx", "medical_history_mood",
]
STAY_TREATMENT_FLAGS = ["trt_adt", "trt_ssr", "trt_the", "trt_anx", "trt_con", "trt_oth"]
STAY_SYMPTOMS = ["symptom_1", "symptom_2", "symptom_3"]

# The clinical columns of one stay row, from ``id`` to ``weight``: what an intake
# stay file carries and what the patient rollup needs.
STAY_CLINICAL_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date_of_admission", T.StringType()),
    T.StructField("date_of_discharge", T.StringType()),
    T.StructField("medical_history_dia", T.IntegerType()),
    T.StructField("medical_history_hbp", T.StringType()),
    T.StructField("medical_history_ren", T.IntegerType()),
    T.StructField("medical_history_tum", T.IntegerType()),
    T.StructField("medical_history_sud", T.IntegerType()),
    T.StructField("medical_history_anx", T.IntegerType()),
    T.StructField("medical_history_mood", T.IntegerType()),
    T.StructField("trt_adt", T.IntegerType()),
    T.StructField("trt_ssr", T.IntegerType()),
    T.StructField("trt_the", T.IntegerType()),
    T.StructField("trt_anx", T.IntegerType()),
    T.StructField("trt_con", T.IntegerType()),
    T.StructField("trt_oth", T.IntegerType()),
    T.StructField("symptom_1", T.IntegerType()),
    T.StructField("symptom_2", T.IntegerType()),
    T.StructField("symptom_3", T.IntegerType()),
    T.StructField("cgis_adm", T.IntegerType()),
    T.StructField("cgis_dis", T.IntegerType()),
    T.StructField("gaf_lv", T.IntegerType()),
    T.StructField("height", T.DoubleType()),
    T.StructField("weight", T.DoubleType()),
])

# The hospital extract: the clinical columns plus episode number, free-text note
# and the time the extract recorded this version of the stay.
STAYS_SCHEMA = T.StructType(
    [T.StructField("stay_id", T.LongType())]
    + list(STAY_CLINICAL_SCHEMA.fields)
    + [T.StructField("discharge_note", T.StringType()),
       T.StructField("recorded_at", T.TimestampNTZType())]
)

DEMOGRAPHICS_SCHEMA = T.StructType([
    T.StructField("patient_id", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("race", T.StringType()),
    T.StructField("date_of_birth", T.StringType()),
    T.StructField("resident_status", T.StringType()),
])

INTAKE_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

# The archive of all deliveries has the layout of the intake folder.
DELIVERY_LINES_SCHEMA = INTAKE_LINES_SCHEMA

SCALING_STATS_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("std", T.DoubleType()),
])

MODEL_COEFFICIENTS_SCHEMA = T.StructType([
    T.StructField("class_label", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("coefficient", T.DoubleType()),
])

# The patient feature table, in column order.
PATIENTS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("gaf_lv_24", T.IntegerType()),
    T.StructField("ips_duration_mean", T.DoubleType()),
    T.StructField("history_phys_24", T.IntegerType()),
    T.StructField("history_mh_24", T.IntegerType()),
    T.StructField("treatment_adt_only_cur", T.IntegerType()),
    T.StructField("treatment_conv_cur", T.IntegerType()),
    T.StructField("treatment_aug_cur", T.IntegerType()),
    T.StructField("cgis_change_mean", T.DoubleType()),
    T.StructField("symptom_severity_cur", T.IntegerType()),
    T.StructField("bmi_cur", T.DoubleType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("race", T.StringType()),
    T.StructField("age_years", T.IntegerType()),
])

SCHEMAS = {
    "stays": STAYS_SCHEMA,
    "demographics": DEMOGRAPHICS_SCHEMA,
    "intake_lines": INTAKE_LINES_SCHEMA,
    "delivery_lines": DELIVERY_LINES_SCHEMA,
    "scaling_stats": SCALING_STATS_SCHEMA,
    "model_coefficients": MODEL_COEFFICIENTS_SCHEMA,
    "patients": PATIENTS_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_all_columns(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with every column that any of its files has, declared or not."""
    return spark.read.option("mergeSchema", True).parquet(table_path(data_dir, name))


def read_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stays")


def read_stays_with_symptoms(spark: SparkSession, data_dir: str, marker: str = "symptom_") -> DataFrame:
    """The stays extract with every column whose name contains ``marker``, declared or not."""
    present = spark.read.parquet(table_path(data_dir, "stays")).schema
    more = [f for f in present.fields if marker in f.name and f.name not in STAYS_SCHEMA.fieldNames()]
    return spark.read.schema(T.StructType(STAYS_SCHEMA.fields + more)).parquet(table_path(data_dir, "stays"))


def read_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "demographics")


def read_intake_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "intake_lines")


def read_delivery_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "delivery_lines")


def read_scaling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scaling_stats")


def read_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_coefficients")
