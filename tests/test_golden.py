"""The patient table on a small hand-worked case, and on rows with every kind of dirt."""

import pytest
from pyspark.sql import types as T

from cohortkit.plans.patients import build_patient_table

STAY_COLUMNS = ["id", "date_of_admission", "date_of_discharge", "medical_history_dia", "medical_history_hbp",
                "medical_history_ren", "medical_history_tum", "medical_history_sud", "medical_history_anx",
                "medical_history_mood", "trt_adt", "trt_ssr", "trt_the", "trt_anx", "trt_con", "trt_oth",
                "symptom_1", "symptom_2", "symptom_3", "cgis_adm", "cgis_dis", "gaf_lv", "height", "weight"]
INTS = {c for c in STAY_COLUMNS if c.startswith(("medical_history_", "trt_", "symptom_", "cgis_", "gaf"))} - {
    "medical_history_hbp"}


def stays_schema():
    fields = []
    for c in STAY_COLUMNS:
        t = T.IntegerType() if c in INTS else T.DoubleType() if c in ("height", "weight") else T.StringType()
        fields.append(T.StructField(c, t))
    return T.StructType(fields)


# Made-up stays and registrations for the test. Patients a-d: a stay across the century, padded and unpadded dates, two
# treatment types, a leap day, nulls inside row-wise ORs, an all-null patient.
STAYS = [
    ("a", "28/12/99", "3/1/00", 0, "Yes", 0, None, None, 0, 0, 1, 0, 1, 0, 0, 0, 1, 1, 1, 5, 3, 4, 200.0, 100.0),
    ("a", "01/02/12", "04/02/12", 0, "0", 0, 0, 0, 0, 0, 0, 1, 0, 1, 0, 0, 1, 0, 0, 4, 3, 6, 200.0, 80.0),
    ("b", "28/2/12", "1/3/12", 0, "no", 0, None, None, 1, 0, 1, 0, 0, 0, 0, 0, 0, 1, 0, 3, 4, 7, 150.0, 45.0),
    ("c", "5/5/13", "5/5/13", None, None, None, None, None, None, None, 1, 0, None, 0, 0, 0, 0, 0, 0, 2, None, 5,
     None, 70.0),
    ("d", "1/1/14", "9/1/14", 1, "1", 0, 0, 0, 0, 0, 0, 0, 1, 0, 0, 0, 1, 1, 0, 6, 2, 3, 170.0, 60.0),
]
DEMOGRAPHICS = [
    ("a", "Female", "chinese", "1980-12-31", None),
    ("a", "f", "Chinese", "1980-12-31", None),
    ("b", "m", "India", "1965-01-01", None),
    ("c", None, "Malay", "1990-06-15", None),
    ("e", "Male", "Others", "1970-03-03", None),
]
EXPECTED = {
    ("a", 6, 4.5, 1, 0, 0, 1, 1, -1.5, 3, 25.0, 0, "Chinese", 44),
    ("b", 7, 2.0, 0, 1, 1, 0, 0, 1.0, 1, 20.0, 1, "Indian", 59),
    ("c", 5, 0.0, 0, 0, 0, 0, 0, None, 0, None, 1, "Malay", 34),
}


@pytest.fixture(scope="module")
def golden(spark):
    stays = spark.createDataFrame(STAYS, stays_schema())
    demo = spark.createDataFrame(DEMOGRAPHICS, "patient_id string, gender string, race string, "
                                               "date_of_birth string, resident_status string")
    return build_patient_table(stays, demo, as_of_year=2024)


def test_golden_rows(golden):
    assert {tuple(r) for r in golden.collect()} == EXPECTED


def test_golden_columns(golden):
    assert golden.columns == ["id", "gaf_lv_24", "ips_duration_mean", "history_phys_24", "history_mh_24",
                              "treatment_adt_only_cur", "treatment_conv_cur", "treatment_aug_cur",
                              "cgis_change_mean", "symptom_severity_cur", "bmi_cur", "gender", "race", "age_years"]


def test_unregistered_and_null_ids_drop(spark):
    rows = STAYS + [(None,) + STAYS[0][1:]]
    stays = spark.createDataFrame(rows, stays_schema())
    demo = spark.createDataFrame(DEMOGRAPHICS, "patient_id string, gender string, race string, "
                                               "date_of_birth string, resident_status string")
    ids = {r["id"] for r in build_patient_table(stays, demo).collect()}
    assert ids == {"a", "b", "c"}
