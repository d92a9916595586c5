"""A real folder of CSV files goes through the same intake rules as the line table."""

import os
import tempfile

import pytest

from cohortkit.plans.intake_jobs import patient_features_from_folder
from cohortkit.sources.folder import intake_lines_from_folder

# Invented extract files for the test: ids 1-4, one quoted hypertension text with
# a comma, a blank line, a line with a missing field, and a file that is not picked.
STAYS = (
    "id,date_of_admission,date_of_discharge,medical_history_dia,medical_history_hbp,medical_history_ren,"
    "medical_history_tum,medical_history_sud,medical_history_anx,medical_history_mood,trt_adt,trt_ssr,trt_the,"
    "trt_anx,trt_con,trt_oth,symptom_1,symptom_2,symptom_3,cgis_adm,cgis_dis,gaf_lv,height,weight\r\n"
    "1,28/12/99,3/1/00,0,\"yes, on meds\",0,,,0,0,1,0,1,0,0,0,1,1,1,5,3,4,200,100\r\n"
    "1,01/02/12,04/02/12,0,0,0,0,0,0,0,0,1,0,1,0,0,1,0,0,4,3,6,200,80\r\n"
    "\r\n"
    "2,28/2/12,1/3/12,0,no,0,,,1,0,1,0,0,0,0,0,0,1,0,3,4,7,150,45\r\n"
    "3,5/5/13,5/5/13,0,no,0\r\n"
)
REGISTRATIONS = ("patient_id,gender,race,date_of_birth,resident_status\n"
                 "1,Female,chinese,1980-12-31,citizen\n"
                 "2,m,India,1965-01-01,PR\n"
                 "4,Male,Others,1970-03-03,\n")


@pytest.fixture(scope="module")
def folder():
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(path, "stays_a.csv"), "w", newline="") as f:
        f.write(STAYS)
    with open(os.path.join(path, "registrations.csv"), "w") as f:
        f.write(REGISTRATIONS)
    with open(os.path.join(path, "stays_old.CSV"), "w") as f:
        f.write(STAYS)
    return path


def test_lines_are_numbered_and_filtered(spark, folder):
    rows = intake_lines_from_folder(spark, folder).collect()
    assert {r["file_name"] for r in rows} == {"stays_a.csv", "registrations.csv"}
    stays = sorted((r["line_no"], r["line"]) for r in rows if r["file_name"] == "stays_a.csv")
    assert [n for n, _ in stays] == list(range(1, 7))
    assert stays[3][1] == "\r"


def test_no_matching_file_raises(spark, folder):
    with pytest.raises(ValueError, match="txt"):
        intake_lines_from_folder(spark, folder, "txt")


def test_patient_table_from_folder(spark, folder):
    got = {tuple(r) for r in patient_features_from_folder(spark, folder).collect()}
    assert got == {
        (1, 6, 4.5, 1, 0, 0, 1, 1, -1.5, 3, 25.0, 0, "Chinese", 44),
        (2, 7, 2.0, 0, 1, 1, 0, 0, 1.0, 1, 20.0, 1, "Indian", 59),
    }


def test_large_file_read_in_many_splits(spark):
    # A made-up file far larger than the split size: line numbers must stay exact.
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(path, "big.csv"), "w", newline="") as f:
        for i in range(1, 30001):
            f.write(f"{i},line {i}{chr(13) if i % 7 == 0 else ''}\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        rows = intake_lines_from_folder(spark, path).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 30000
    assert all(r["line"].split(",")[0] == str(r["line_no"]) for r in rows)
    assert sum(1 for r in rows if r["line"].endswith(chr(13))) == 30000 // 7


def test_folder_stream_matches_batch_load(spark, folder):
    import uuid

    from cohortkit.session import checkpoint_root
    from cohortkit.sources import intake
    from cohortkit.streaming import intake_stream

    root = f"{checkpoint_root(spark)}/tests/folder-stream-{uuid.uuid4().hex[:8]}"
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("stays_a.csv", "registrations.csv"):
        with open(os.path.join(folder, name)) as src, open(os.path.join(landing, name), "w", newline="") as dst:
            dst.write(src.read())
        intake_stream.start_intake_folder_stream(spark, landing, f"{root}/out", f"{root}/cp").awaitTermination()
    batch = intake.stay_lines(intake_lines_from_folder(spark, folder))
    got = sorted(map(tuple, intake_stream.stream_lines(spark, f"{root}/out").collect()), key=repr)
    assert got == sorted(map(tuple, batch.collect()), key=repr)
