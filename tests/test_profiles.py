"""Approximate profiles stay within their stated error of the exact ones."""

import pytest

from cohortkit.operators import profile as PR
from cohortkit.plans import cohort as C
from cohortkit.plans.patients import patient_table


@pytest.fixture(scope="module")
def long(spark, sf001):
    return C.cohort_measures(C.treated_rows(patient_table(spark, sf001))).cache()


def key(r):
    return (r["measure"], r["symptom_severity_cur"], r["treatment_type"])


def test_binned_density_within_one_percent(long):
    exact = {key(r) + (r["point"],): (r["x"], r["density"]) for r in PR.kernel_density(long, C.COHORT_GROUPS, "value").collect()}
    approx = {key(r) + (r["point"],): (r["x"], r["density"]) for r in
              PR.binned_kernel_density(long, C.COHORT_GROUPS, "value").collect()}
    assert exact.keys() == approx.keys()
    peak = {}
    for k, (_, d) in exact.items():
        peak[k[:3]] = max(peak.get(k[:3], 0.0), d)
    for k, (x, d) in exact.items():
        assert approx[k][0] == pytest.approx(x)
        assert abs(approx[k][1] - d) <= 0.01 * peak[k[:3]]


def test_series_density_equals_the_exact_one_with_many_values_and_far_outliers(spark):
    rows = spark.range(4000).selectExpr("id % 2 AS g", "CASE WHEN id < 4 THEN 1e3 * id ELSE sin(id) * id / 1000 END AS v").unionAll(
        spark.createDataFrame([(5, 1.0), (6, 2.0), (6, 2.0), (7, None), (8, -1.0), (8, 1.0)], "g bigint, v double"))
    exact = {(r.g, r.point): (r.x, r.density) for r in PR.kernel_density(rows, ["g"], "v").collect()}
    series = {(r.g, r.point): (r.x, r.density) for r in PR.series_kernel_density(rows, ["g"], "v").collect()}
    assert exact.keys() == series.keys() == {(g, p) for g in (0, 1, 8) for p in range(100)}
    for k, (x, density) in exact.items():
        assert series[k] == (pytest.approx(x), pytest.approx(density, rel=1e-9, abs=1e-12))


def test_approx_box_stats_ranks(long):
    values = {}
    for r in long.where("value IS NOT NULL").collect():
        values.setdefault(key(r), []).append(r["value"])
    approx = PR.approx_box_stats(long, C.COHORT_GROUPS, "value").collect()
    assert {key(r) for r in approx} == set(values)
    for r in approx:
        vs = sorted(values[key(r)])
        n = len(vs)
        assert r["n"] == n
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            target = p * (n - 1) + 1
            ranks = [i + 1 for i, v in enumerate(vs) if v == r[name]]
            assert ranks, f"{name} is not a value of the group"
            assert min(abs(k - target) for k in ranks) <= max(1.0, 0.01 * n)
        lo, hi = r["q1"] - 1.5 * (r["q3"] - r["q1"]), r["q3"] + 1.5 * (r["q3"] - r["q1"])
        assert r["n_outliers"] == sum(1 for v in vs if v < lo or v > hi)
        assert r["whisker_low"] == min(v for v in vs if v >= lo)


def test_grouped_points_capped_repeatable_and_real(spark, long):
    a = PR.capped_points(long.repartition(3), C.COHORT_GROUPS, "value", ["id"], cap=25).collect()
    b = PR.capped_points(long.repartition(7), C.COHORT_GROUPS, "value", ["id"], cap=25).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)
    sizes = {}
    for r in long.where("value IS NOT NULL").collect():
        sizes[key(r)] = sizes.get(key(r), 0) + 1
    got = {}
    for r in a:
        got[key(r)] = got.get(key(r), 0) + 1
    assert got == {k: min(25, n) for k, n in sizes.items()}
    source = {tuple(r) for r in long.collect()}
    assert all(tuple(r) in source for r in a)
