"""The intake line rules on small made-up files: routing, CSV fields, typing and quarantine."""

import pytest

from cohortkit.plans import intake_jobs
from cohortkit.sources import intake, sinks

HEADER = ("id,date_of_admission,date_of_discharge,medical_history_dia,medical_history_hbp,medical_history_ren,"
          "medical_history_tum,medical_history_sud,medical_history_anx,medical_history_mood,trt_adt,trt_ssr,"
          "trt_the,trt_anx,trt_con,trt_oth,symptom_1,symptom_2,symptom_3,cgis_adm,cgis_dis,gaf_lv,height,weight")
GOOD = "7,3/1/00,5/1/00,0,\"yes, \"\"GP\"\" letter\",0,0,0,0,0,1,0,1,0,0,0,1,0,0,2,3,4,160,60.5"


def lines_frame(spark, files):
    # Made-up intake files for the test: {name: [line, ...]}.
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_csv_fields(spark):
    df = spark.createDataFrame([(0, 'a,"b,c",d'), (1, 'x,,y,'), (2, '"a""b",c'), (3, '1,"open, quote'),
                                (4, ',M,,x'), (5, ',,'), (6, '"",b')], "i int, line string")
    got = [r[0] for r in df.orderBy("i").select(intake.csv_fields(df["line"])).collect()]
    assert got == [["a", "b,c", "d"], ["x", "", "y", ""], ['a"b', "c"], ["1", '"open', " quote"],
                   ["", "M", "", "x"], ["", "", ""], ["", "b"]]


def test_routing_and_reasons(spark):
    lines = lines_frame(spark, {
        "stays.csv": [HEADER + "\r", GOOD + "\r", "", "\r", "8,3/1/00", GOOD.replace("160", "1.6m"),
                      GOOD.replace("3/1/00", "31/2/00"), GOOD.replace(",1,0,1,0,0,0,", ",1.0,0,1,0,0,0,")],
        "moved.csv": ["weight,id,height,trt_adt,extra", "70,9,150,1,x"],
        "stays.CSV": [HEADER, GOOD],
        "notes.txt": ["trt_adt"],
        "people.csv": ["patient_id,gender,race,date_of_birth,resident_status", "5,F,Malay,1990-01-01,",
                       ",M,Others,1990-01-01,", "x5,M,Others,,"],
        "more.csv": [HEADER, "," + GOOD.split(",", 1)[1]],
    })
    typed = intake.stay_lines(lines).collect()
    reasons = {(r["file_name"], r["line_no"]): r["reason"] for r in typed}
    assert reasons == {("stays.csv", 2): None, ("stays.csv", 3): "blank", ("stays.csv", 4): "blank",
                       ("stays.csv", 5): "field_count", ("stays.csv", 6): "bad_value",
                       ("stays.csv", 7): "bad_value", ("stays.csv", 8): "bad_value", ("moved.csv", 2): None,
                       ("more.csv", 2): None}
    good = {(r["file_name"], r["line_no"]): r for r in typed if r["reason"] is None}
    first = good[("stays.csv", 2)]
    assert first["id"] == 7 and first["medical_history_hbp"] == 'yes, "GP" letter' and first["weight"] == 60.5
    assert first["date_of_admission"] == "3/1/00"
    moved = good[("moved.csv", 2)]
    assert (moved["id"], moved["weight"], moved["height"], moved["trt_adt"], moved["gaf_lv"]) == (9, 70.0, 150.0, 1, None)
    regs = {(r["file_name"], r["line_no"]): r["reason"] for r in intake.registration_lines(lines).collect()}
    assert regs == {("people.csv", 2): None, ("people.csv", 3): "bad_value", ("people.csv", 4): "bad_value"}


def test_header_routing_errors(spark):
    lines = lines_frame(spark, {"a.csv": ["x,y", "1,2"], "b.txt": ["trt_adt", "1"]})
    with pytest.raises(ValueError, match="trt_adt"):
        intake.files_like_first_with_marker(lines, "trt_adt")
    with pytest.raises(ValueError, match="dat"):
        intake.files_with_suffix(lines, "dat")
    same = intake.files_like_first_with_marker(
        lines_frame(spark, {"b.csv": ["gender,id"], "a.csv": ["id,gender"], "c.csv": ["gender,id\r"]}), "gender")
    assert sorted(r["file_name"] for r in same.collect()) == ["a.csv"]


def test_quarantine_picks_from_lines_that_are_already_parsed(spark, tmp_path, monkeypatch):
    # Made-up lines: a file that is both kinds, a null line, and a rejected line that comes twice.
    lines = lines_frame(spark, {"both.csv": ["id,trt_adt,patient_id,gender", "1,1,x,F", "y,1,2,M", None, "1"],
                                "stays.csv": [HEADER, GOOD, "8,3/1/00"]})
    lines.unionAll(lines.where("file_name = 'stays.csv' AND line_no = 3")).write.parquet(f"{tmp_path}/intake_lines.parquet")
    plans, write = [], sinks.write_table
    monkeypatch.setattr(sinks, "write_table", lambda df, path: plans.append(df._jdf.queryExecution().toString()) or write(df, path))
    found = intake_jobs.intake_quarantine(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert sorted(tuple(r) for r in found) == [
        ("both.csv", 2, "bad_value"), ("both.csv", 3, "bad_value"), ("both.csv", 4, "blank"), ("both.csv", 4, "blank"),
        ("both.csv", 5, "field_count"), ("both.csv", 5, "field_count"), ("stays.csv", 3, "field_count"), ("stays.csv", 3, "field_count")]
    assert len(plans) == 1 and "regexp_extract_all" not in plans[0]
