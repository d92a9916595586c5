"""Incremental upkeep of the patient table: merge newly recorded stays by id
instead of rebuilding the table from every stay.

Each time window of recorded stays is rolled up once per patient id and stored:
the maxima, and the sums and counts behind the two means, so means merge exactly.
The patient table is the union of the stored rollups, merged by id and joined with
the cleaned registrations. No stay is read twice, and a window that is already
stored, after a failure say, is not stored again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators.rollup import distinct_rows
from cohortkit.plans.patients import (AS_OF_YEAR, PATIENT_AGGREGATES, PATIENT_COLUMNS, clean_demographics,
                                      stay_values)
from cohortkit.session import scratch_path
from cohortkit.sources import sinks
from cohortkit.sources.tables import read_demographics, read_stays

MEAN_OUTPUTS = [out for out, how, _ in PATIENT_AGGREGATES if how == "mean"]


def partial_state(stays: DataFrame) -> DataFrame:
    """Per id: the maxima, and sum and count for each mean."""
    values = stay_values(stays.where(F.col("id").isNotNull()))
    aggs = []
    for out, how, src in PATIENT_AGGREGATES:
        if how == "mean":
            aggs += [F.sum(src).cast("double").alias(f"{out}__sum"), F.count(src).alias(f"{out}__n")]
        else:
            aggs.append(F.max(src).alias(out))
    return values.groupBy("id").agg(*aggs)


def merge_states(states: DataFrame) -> DataFrame:
    """One state per id from those of several windows (one shuffle on id, combined map-side)."""
    aggs = []
    for out, how, _ in PATIENT_AGGREGATES:
        if how == "mean":
            aggs += [F.sum(f"{out}__sum").alias(f"{out}__sum"), F.sum(f"{out}__n").alias(f"{out}__n")]
        else:
            aggs.append(F.max(out).alias(out))
    return states.groupBy("id").agg(*aggs)


def finish_state(state: DataFrame) -> DataFrame:
    """The rollup columns from a state: means are sum / count (null without values)."""
    cols = [F.col("id")]
    for out, how, _ in PATIENT_AGGREGATES:
        if how == "mean":
            cols.append(F.when(F.col(f"{out}__n") > 0, F.col(f"{out}__sum") / F.col(f"{out}__n")).alias(out))
        else:
            cols.append(F.col(out))
    return state.select(*cols)


def _ntz(t: dt.datetime):
    """A zone-less timestamp literal (recording times carry no zone)."""
    return F.lit(t.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def window_key(lo: dt.datetime | None, hi: dt.datetime | None) -> str:
    """A window's name, fit for a folder."""
    return "_".join(t.strftime("%Y%m%dT%H%M%S.%f") if t else "open" for t in (lo, hi))


def time_windows(cutoffs: list[dt.datetime]) -> list[tuple[dt.datetime | None, dt.datetime | None]]:
    """(None, T1), (T1, T2), ..., (Tn, None) for increasing cutoffs."""
    if any(b <= a for a, b in zip(cutoffs, cutoffs[1:])):
        raise ValueError("cutoffs must be strictly increasing")
    bounds = [None, *cutoffs, None]
    return list(zip(bounds[:-1], bounds[1:]))


def store_window(stays: DataFrame, output_path: str, lo: dt.datetime | None, hi: dt.datetime | None) -> None:
    """Roll up the stays recorded in [lo, hi) per id and store the result, unless it is stored already."""
    inside = F.lit(True)
    if lo is not None:
        inside = inside & (F.col("recorded_at") >= _ntz(lo))
    if hi is not None:
        inside = inside & (F.col("recorded_at") < _ntz(hi))
    sinks.write_once(partial_state(stays.where(inside)), f"{output_path}/rollups/window={window_key(lo, hi)}")


def merged_patients(spark: SparkSession, output_path: str, demographics: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """The patient table over all windows stored so far."""
    state = merge_states(spark.read.parquet(f"{output_path}/rollups"))
    registrations = clean_demographics(demographics, as_of_year).select(
        F.col("patient_id").alias("id"), "gender", "race", "age_years")
    return finish_state(state).join(distinct_rows(registrations), "id", "inner").select(*PATIENT_COLUMNS)


def default_cutoffs(stays: DataFrame, parts: int = 4) -> list[dt.datetime]:
    """Cutoffs splitting the stays into ``parts`` windows of about equal size by recording time."""
    probs = [i / parts for i in range(1, parts)]
    cuts = stays.agg(F.percentile_approx("recorded_at", probs)).first()[0]
    return sorted(set(cuts or []))


def patient_features_merge(spark: SparkSession, data_dir: str, cutoffs: list[dt.datetime] | None = None,
                           output_path: str | None = None, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Build the patient table window by window, and write it.

    Without ``cutoffs`` the stays are cut into four windows of about equal size
    by recording time; without ``output_path`` a fresh folder under the
    checkpoint folder is used. A later run with the same path adds only new windows.
    """
    stays, demographics = read_stays(spark, data_dir), read_demographics(spark, data_dir)
    cutoffs = default_cutoffs(stays) if cutoffs is None else cutoffs
    output_path = output_path or scratch_path(spark, "patients_merge")
    for lo, hi in time_windows(cutoffs):
        store_window(stays, output_path, lo, hi)
    return sinks.write_table(merged_patients(spark, output_path, demographics, as_of_year), f"{output_path}/patients")
