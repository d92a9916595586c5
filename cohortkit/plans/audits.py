"""Audits of the raw extract: what is missing, what fails its rule, what repeats,
how free text is recoded, and which patients fall out of the join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions import cleaning as C
from cohortkit.operators import audit
from cohortkit.plans import sql_snippets as Q
from cohortkit.sources.tables import (STAY_HISTORY_FLAGS, STAY_SYMPTOMS, STAY_TREATMENT_FLAGS, read_all_columns,
                                      read_demographics, read_stays)

# Valid ranges of the scored stay columns.
SCORE_RANGES = {"cgis_adm": (1, 7), "cgis_dis": (1, 7), "gaf_lv": (1, 9)}
BINARY_FLAG_COLUMNS = STAY_HISTORY_FLAGS + STAY_TREATMENT_FLAGS + STAY_SYMPTOMS


def stay_rules() -> dict:
    """Per checked stays column, the expression that marks a non-null value invalid."""
    rules = {
        "date_of_admission": C.parse_dmy_date("date_of_admission").isNull(),
        "date_of_discharge": C.parse_dmy_date("date_of_discharge").isNull(),
        "medical_history_hbp": C.yes_no_to_number("medical_history_hbp").isNull(),
    }
    for name in BINARY_FLAG_COLUMNS:
        rules[name] = ~F.col(name).isin(0, 1)
    for name, (lo, hi) in SCORE_RANGES.items():
        rules[name] = ~F.col(name).between(lo, hi)
    for name in ("height", "weight"):
        rules[name] = ~(F.col(name) > 0)
    return rules


def missing_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls and blank text in every column of the raw stays and registrations."""
    return audit.missing_values(read_all_columns(spark, data_dir, "stays"), "stays").unionByName(
        audit.missing_values(read_all_columns(spark, data_dir, "demographics"), "demographics"))


def parse_failure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw values that fail their expected type or range, per checked column."""
    stays = audit.invalid_values(read_stays(spark, data_dir), "stays", stay_rules())
    demo = audit.invalid_values(read_demographics(spark, data_dir), "demographics",
                                {"date_of_birth": C.parse_iso_date("date_of_birth").isNull()})
    return stays.unionByName(demo)


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats and conflicting repeats of the stay and registration keys."""
    return audit.duplicate_profile(read_all_columns(spark, data_dir, "stays"), "stay_id", "stays").unionByName(
        audit.duplicate_profile(read_all_columns(spark, data_dir, "demographics"), "patient_id", "demographics"))


def hbp_code_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each raw hypertension text reads as a number, with its frequency."""
    return audit.value_map(read_stays(spark, data_dir), "medical_history_hbp", C.yes_no_to_number, "value")


def race_label_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each raw race text is canonicalised, with its frequency."""
    return audit.value_map(read_demographics(spark, data_dir), "race", C.canonical_label, "label")


def gender_code_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each raw gender text is coded 0 or 1, with its frequency."""
    return audit.value_map(read_demographics(spark, data_dir), "gender", C.gender_code, "code")


def stays_without_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient ids with stays but no registration (the feature table drops them).

    Stays are counted per id before the anti join, so a hot id is one row by then.
    """
    per_id = (read_stays(spark, data_dir).where(F.col("id").isNotNull())
              .groupBy("id").agg(F.count(F.lit(1)).alias("n_stays")))
    registered = read_demographics(spark, data_dir).select(F.col("patient_id").alias("id")).distinct()
    return per_id.join(registered, "id", "left_anti")


def registrations_without_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered patients that have no stay."""
    per_patient = (read_demographics(spark, data_dir).groupBy("patient_id")
                   .agg(F.count(F.lit(1)).alias("n_registrations")))
    with_stays = read_stays(spark, data_dir).where(F.col("id").isNotNull()).select(
        F.col("id").alias("patient_id")).distinct()
    return per_patient.join(with_stays, "patient_id", "left_anti")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) used by the tests.
# ---------------------------------------------------------------------------

_STAY_COLUMNS = ["stay_id", "id", "date_of_admission", "date_of_discharge", "medical_history_dia",
                 "medical_history_hbp", "medical_history_ren", "medical_history_tum", "medical_history_sud",
                 "medical_history_anx", "medical_history_mood", "trt_adt", "trt_ssr", "trt_the", "trt_anx",
                 "trt_con", "trt_oth", "symptom_1", "symptom_2", "symptom_3", "cgis_adm", "cgis_dis", "gaf_lv",
                 "height", "weight", "discharge_note", "recorded_at"]
_STAY_TEXT = {"date_of_admission", "date_of_discharge", "medical_history_hbp", "discharge_note"}
_DEMO_COLUMNS = ["patient_id", "gender", "race", "date_of_birth", "resident_status"]
_DEMO_TEXT = {"gender", "race", "date_of_birth", "resident_status"}
_BLANK_SQL = ("[ \\t\\n\\x{0B}\\f\\r\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}"
              "\\x{202F}\\x{205F}\\x{3000}]*")


def _missing_sql(table: str, columns: list[str], text: set[str]) -> str:
    parts = []
    for c in columns:
        blank = (f"count(*) FILTER (WHERE regexp_full_match({c}, '{_BLANK_SQL}'))" if c in text else "0")
        parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, "
                     f"count(*) - count({c}) AS n_null, CAST({blank} AS BIGINT) AS n_blank FROM {table}")
    return " UNION ALL ".join(parts)


MISSING_VALUE_AUDIT_SQL = (_missing_sql("stays", _STAY_COLUMNS, _STAY_TEXT) + " UNION ALL "
                           + _missing_sql("demographics", _DEMO_COLUMNS, _DEMO_TEXT))


def _invalid_sql(table: str, column: str, invalid: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, count({column}) AS n_non_null, "
            f"count(*) FILTER (WHERE {column} IS NOT NULL AND ({invalid})) AS n_invalid FROM {table}")


PARSE_FAILURE_AUDIT_SQL = " UNION ALL ".join(
    [_invalid_sql("stays", "date_of_admission", f"{Q.dmy_date('date_of_admission')} IS NULL"),
     _invalid_sql("stays", "date_of_discharge", f"{Q.dmy_date('date_of_discharge')} IS NULL"),
     _invalid_sql("stays", "medical_history_hbp", f"{Q.yes_no('medical_history_hbp')} IS NULL")]
    + [_invalid_sql("stays", c, f"{c} NOT IN (0, 1)") for c in BINARY_FLAG_COLUMNS]
    + [_invalid_sql("stays", c, f"{c} NOT BETWEEN {lo} AND {hi}") for c, (lo, hi) in SCORE_RANGES.items()]
    + [_invalid_sql("stays", c, f"NOT ({c} > 0)") for c in ("height", "weight")]
    + [_invalid_sql("demographics", "date_of_birth", f"{Q.iso_date('date_of_birth')} IS NULL")])


def _duplicate_sql(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, sum(rows)::BIGINT AS n_rows, sum(d)::BIGINT AS n_distinct_rows,
  count(*) AS n_keys, count(*) FILTER (WHERE rows > 1) AS n_keys_repeated,
  count(*) FILTER (WHERE d >= 2) AS n_keys_conflicting
FROM (SELECT {key}, sum(c) AS rows, count(*) AS d
      FROM (SELECT *, count(*) AS c FROM {table} GROUP BY ALL) GROUP BY {key})"""


DUPLICATE_AUDIT_SQL = _duplicate_sql("stays", "stay_id") + " UNION ALL " + _duplicate_sql("demographics", "patient_id")

HBP_CODE_MAP_SQL = f"""
SELECT medical_history_hbp AS raw, {Q.yes_no('medical_history_hbp')} AS value, count(*) AS n_rows
FROM stays GROUP BY medical_history_hbp
"""

RACE_LABEL_MAP_SQL = f"SELECT race AS raw, {Q.race_label('race')} AS label, count(*) AS n_rows FROM demographics GROUP BY race"

GENDER_CODE_MAP_SQL = f"SELECT gender AS raw, {Q.gender_code('gender')} AS code, count(*) AS n_rows FROM demographics GROUP BY gender"

STAYS_WITHOUT_REGISTRATION_SQL = """
SELECT id, count(*) AS n_stays FROM stays
WHERE id IS NOT NULL AND id NOT IN (SELECT patient_id FROM demographics)
GROUP BY id
"""

REGISTRATIONS_WITHOUT_STAYS_SQL = """
SELECT patient_id, count(*) AS n_registrations FROM demographics d
WHERE NOT EXISTS (SELECT 1 FROM stays s WHERE s.id = d.patient_id)
GROUP BY patient_id
"""
