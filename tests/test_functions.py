"""Edge cases of the column functions and small table operators, on rows built here.

All values below are made up for the tests.
"""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from cohortkit.functions import cleaning as C
from cohortkit.operators import features as FT
from cohortkit.operators import profile as PR


def column_values(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, x {type_}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("x"))).collect()]


def test_yes_no_to_number(spark):
    got = column_values(spark, ["YES", "no", "unknown", "yes and no", "0.5", None, " 1 . 0 ", "maybe", "n/a", ""],
                        C.yes_no_to_number)
    assert got == [1.0, 0.0, 0.0, 1.0, 0.5, None, 1.0, None, None, None]


def test_gender_code(spark):
    assert column_values(spark, ["Female", "f", "Male", "prefer not", None, "M"], C.gender_code) == [0, 0, 1, 0, 1, 1]


def test_canonical_label(spark):
    got = column_values(spark, ["chinese", "Indochinese", "Indonesian", "malay", None, " Malay "], C.canonical_label)
    assert got == ["Chinese", "Chinese", "Indian", "malay", None, " Malay "]


def test_parse_dmy_date_pivot_and_invalid(spark):
    got = column_values(spark, ["1/2/68", "1/2/69", "29/2/96", "29/2/00", "3/1/00", "03/01/00", "31/2/15",
                                "1/2/2015", "2001-03-04", "", "TBC", None, "29/2/01"], C.parse_dmy_date)
    d = dt.date
    assert got == [d(2068, 2, 1), d(1969, 2, 1), d(1996, 2, 29), d(2000, 2, 29), d(2000, 1, 3), d(2000, 1, 3),
                   None, None, None, None, None, None, None]


def test_dmy_dates_need_no_date_formatter_and_no_further_line(spark):
    assert column_values(spark, ["1/2/03\n", "1/2/03 ", "0/2/03", "1/13/03", "1/2/03"], C.parse_dmy_date) == [None] * 4 + [dt.date(2003, 2, 1)]
    plan = spark.createDataFrame([("1/2/03",)], "c string").select(C.parse_dmy_date("c"))._jdf.queryExecution().optimizedPlan().toString()
    assert "yyyy-M-d" not in plan


def test_parse_iso_date(spark):
    got = column_values(spark, ["1980-12-31", "1975-2-3", "02/03/1975", "2001-02-29", None], C.parse_iso_date)
    assert got == [dt.date(1980, 12, 31), None, None, None, None]


def test_days_between_negative(spark):
    df = spark.createDataFrame([(dt.date(2020, 1, 3), dt.date(2020, 1, 1))], "a date, b date")
    assert df.select(C.days_between("a", "b")).first()[0] == -2


def test_bmi_zero_height_is_null(spark):
    df = spark.createDataFrame([(0.0, 70.0), (200.0, 100.0)], "h double, w double")
    assert [r[0] for r in df.select(C.bmi("h", "w")).collect()] == [None, 25.0]


def test_row_any_and_sum(spark):
    df = spark.createDataFrame([(0, None), (None, None), (2, 0), (-1, 0), (1, 1)], "a int, b int")
    assert [r[0] for r in df.select(C.row_any(["a", "b"])).collect()] == [0, 0, 1, 1, 1]
    assert [r[0] for r in df.select(C.row_sum(["a", "b"])).collect()] == [None, None, 2, -1, 2]
    assert [r[0] for r in df.select(C.row_count_set(["a", "b"])).collect()] == [0, 0, 1, 1, 2]
    with pytest.raises(ValueError):
        C.row_reduce(["a"], "median")


def test_rule_flag_null_condition_is_zero(spark):
    df = spark.createDataFrame([(1, None), (1, 1), (1, 0)], "a int, b int")
    got = [r[0] for r in df.select(C.rule_flag([F.col("a") == 1, F.col("b") == 1])).collect()]
    assert got == [0, 1, 0]


def test_one_hot_names_drop_first_and_null(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), (None,)], "x string")
    levels = FT.kept_levels(FT.category_levels(df, "x"))
    assert [FT.indicator_name("x", lv) for lv in levels] == ["x_b", "x_c", "x_null"]


def test_binary_report(spark):
    df = spark.createDataFrame([(0, 1, 0, -1, None), (1, 1, 0, 2, None)],
                               "a int, b int, c int, d int, e int")
    got = {r["column_name"]: (r["is_binary"], r["sum_distinct_is_one"])
           for r in FT.binary_column_report(df, ["a", "b", "c", "d", "e"]).collect()}
    assert got == {"a": (True, True), "b": (True, True), "c": (True, False), "d": (False, True),
                   "e": (False, False)}


def test_scaling_statistics(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, y double")
    stats = FT.collect_statistics(FT.scaling_statistics(df, ["x", "y"]))
    assert stats["x"][0] == 2.0 and math.isclose(stats["x"][1], 0.816497, rel_tol=1e-6)
    assert stats["y"] == (5.0, 1.0)
    scaled = FT.apply_scaling(df, stats).collect()
    assert [round(r["x"], 6) for r in scaled] == [-1.224745, 0.0, 1.224745]
    assert [r["y"] for r in scaled] == [0.0, 0.0, 0.0]


def test_balanced_weights(spark):
    df = spark.createDataFrame([(0,), (0,), (0,), (1,), (None,)], "y int")
    got = {r["class_label"]: (r["n_rows"], r["weight"]) for r in FT.balanced_weights(df, "y").collect()}
    assert got[1] == (1, 2.0) and math.isclose(got[0][1], 2 / 3)
    assert sum(n * w for n, w in got.values()) == pytest.approx(4)


def test_box_stats_example(spark):
    df = spark.createDataFrame([("g", float(v)) for v in (1, 2, 4, 100)], "g string, v double")
    row = PR.box_stats(df, ["g"], "v").first()
    assert (row["n"], row["q1"], row["median"], row["q3"], row["n_outliers"]) == (4, 1.75, 3.0, 28.0, 1)
    assert (row["whisker_low"], row["whisker_high"]) == (1.0, 4.0)


def test_histogram_maximum_in_last_bin_and_constant_column(spark):
    df = spark.createDataFrame([(0.0, 5.0), (10.0, 5.0), (10.0, None), (None, 5.0)], "x double, y double")
    got = {(r["variable"], r["bin"]): r["count"] for r in PR.histograms(df, ["x", "y"], 4).collect()}
    assert got[("x", 4)] == 2 and got[("x", 1)] == 1 and sum(v for (c, _), v in got.items() if c == "x") == 3
    assert got[("y", 1)] == 3 and sum(v for (c, _), v in got.items() if c == "y") == 3
    assert len(got) == 8


def test_exact_quantiles_with_a_hot_group_across_slices(spark):
    import numpy as np
    # Made-up values: one group holding most rows with many distinct values, a small group, a null group.
    rng = np.random.default_rng(3)
    hot = rng.normal(size=20000).round(3)
    rows = [("hot", float(v)) for v in hot] + [("small", float(v)) for v in (5, 1, 3)] + [(None, 2.0), (None, 4.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    counts = PR.grouped_value_counts(df, ["g"], "v")
    got = {r["g"]: r for r in PR.exact_quantiles(PR.ordered_slices(counts, ["g"], "v", 16), ["g"], "v", PR.QUARTILES).collect()}
    for key, values in (("hot", hot), ("small", np.array([5.0, 1.0, 3.0])), (None, np.array([2.0, 4.0]))):
        assert got[key]["n"] == len(values)
        for name, p in PR.QUARTILES.items():
            assert got[key][name] == pytest.approx(float(np.quantile(values, p)), abs=1e-12)
