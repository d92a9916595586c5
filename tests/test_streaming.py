"""Streaming and incremental jobs end equal to the batch jobs, across restarts and replays."""

import os
import uuid

import numpy as np
import pytest

from pyspark.sql import functions as F

from cohortkit.plans import intake_jobs, merge, patients
from cohortkit.session import checkpoint_root
from cohortkit.sources import sinks
from cohortkit.sources.tables import read_demographics, read_intake_lines, read_stays
from cohortkit.streaming import box_stream, intake_stream, patient_stream
from compare import assert_same_rows


def fresh(spark, name):
    return f"{checkpoint_root(spark)}/tests/{name}-{uuid.uuid4().hex[:8]}"


def land_in_parts(df, part, source, start, parts):
    for i in range(parts):
        df.where(part == i).coalesce(1).write.mode("append").parquet(source)
        start().awaitTermination()


def test_intake_stream_equals_batch_load(spark, sf001):
    root = fresh(spark, "intake")
    lines = read_intake_lines(spark, sf001)
    part = F.when(F.col("line_no") == 1, 0).otherwise(F.pmod(F.xxhash64("line_no"), F.lit(3)))
    land_in_parts(lines, part, f"{root}/src", lambda: intake_stream.start_intake_stays_stream(
        spark, f"{root}/src", f"{root}/out", f"{root}/cp"), 3)
    # Batches are numbered by the checkpoint folder, so another one must not write to this output.
    with pytest.raises(ValueError, match="another checkpoint folder"):
        intake_stream.start_intake_stays_stream(spark, f"{root}/src", f"{root}/out", f"{root}/other")
    # A restart with nothing new must change nothing.
    intake_stream.start_intake_stays_stream(spark, f"{root}/src", f"{root}/out", f"{root}/cp").awaitTermination()
    assert_same_rows(intake_stream.stream_accepted(spark, f"{root}/out"), intake_jobs.INTAKE_STAYS_SQL, sf001)
    quarantine_sql = ("SELECT * FROM (" + intake_jobs.INTAKE_QUARANTINE_SQL + ") q WHERE file_name IN "
                      "(SELECT file_name FROM intake_lines WHERE line_no = 1 AND line LIKE '%trt_adt%')")
    assert_same_rows(intake_stream.stream_quarantine(spark, f"{root}/out"), quarantine_sql, sf001)


def test_patient_stream_equals_batch_table(spark, sf001):
    root = fresh(spark, "stream")
    stays = read_stays(spark, sf001)
    part = F.pmod(F.xxhash64(*stays.columns), F.lit(4))
    demo = read_demographics(spark, sf001)
    land_in_parts(stays, part, f"{root}/src", lambda: patient_stream.start_patient_features_stream(
        spark, f"{root}/src", demo, f"{root}/patients", f"{root}/cp"), 4)
    assert_same_rows(patient_stream.current_patients(spark, f"{root}/patients"), patients.PATIENT_FEATURES_SQL, sf001)


def test_merge_stores_a_repeated_window_once(spark, sf001):
    root = fresh(spark, "merge")
    stays, demo = read_stays(spark, sf001), read_demographics(spark, sf001)
    windows = merge.time_windows(merge.default_cutoffs(stays, 3))
    for i in (0, 1, 0, 1, 2):
        merge.store_window(stays, root, *windows[i])
    assert_same_rows(merge.merged_patients(spark, root, demo), patients.PATIENT_FEATURES_SQL, sf001)


def test_a_table_replaces_only_an_earlier_table(spark, tmp_path):
    path = f"{tmp_path}/out/part=1"
    sinks.write_table(spark.range(5), path)
    assert sinks.write_table(spark.range(3), path).count() == spark.read.parquet(f"{tmp_path}/out").count() == 3
    sinks.write_once(spark.range(9), path)
    assert spark.read.parquet(path).count() == 3
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes" / "report.txt").write_text("kept")
    with pytest.raises(ValueError, match="more than a table"):
        sinks.write_table(spark.range(3), f"{tmp_path}/notes")
    assert (tmp_path / "notes" / "report.txt").read_text() == "kept"


@pytest.mark.parametrize("parts", [1, 4])
def test_box_stats_stream_stays_within_its_rank_error(spark, sf001, parts):
    root = fresh(spark, "boxes")
    stays = read_stays(spark, sf001)
    land_in_parts(stays, F.pmod(F.xxhash64("stay_id"), F.lit(parts)), f"{root}/src", lambda: box_stream.start_stay_box_stats_stream(
        spark, f"{root}/src", f"{root}/out", f"{root}/cp"), parts)
    groups = box_stream.stay_measures(stays).dropna(subset=["value"]).toPandas().groupby(box_stream.GROUPS, dropna=False)["value"]
    values = {tuple(None if k != k else k for k in key): np.sort(v.to_numpy()) for key, v in groups}
    found = box_stream.current_box_stats(spark, f"{root}/out").collect()
    assert {(r.measure, r.treatment_type, r.symptom_severity) for r in found} == set(values)
    for r in found:
        own = values[r.measure, r.treatment_type, r.symptom_severity]
        n, slack = len(own), max(0.01 * len(own), 1)
        assert r.n == n
        for value, p in ((r.q1, 0.25), (r.median, 0.5), (r.q3, 0.75)):
            first, last = np.searchsorted(own, value) + 1, np.searchsorted(own, value, "right")
            assert first <= last and first - slack <= p * (n - 1) + 1 <= last + slack
        low, high = r.q1 - 1.5 * (r.q3 - r.q1), r.q3 + 1.5 * (r.q3 - r.q1)
        assert r.whisker_low in own and r.whisker_low >= low and ((own >= low) & (own < r.whisker_low)).sum() <= slack
        assert r.whisker_high in own and r.whisker_high <= high and ((own <= high) & (own > r.whisker_high)).sum() <= slack
        assert abs(r.n_outliers - ((own < low) | (own > high)).sum()) <= 2 * slack
