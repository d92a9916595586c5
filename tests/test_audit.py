"""Audit operators on made-up rows: blanks, invalid values, repeated keys."""

from pyspark.sql import functions as F

from cohortkit.operators import audit
from cohortkit.plans import audits


def test_missing_values_counts_blank_text(spark):
    # Made-up values: empty, spaces, a tab, a no-break space, real text, null.
    df = spark.createDataFrame([("", 1), ("  ", None), ("\t", 2), (" ", 3), ("a b", 4), (None, 5)],
                               "t string, n int")
    got = {r["column_name"]: (r["n_rows"], r["n_null"], r["n_blank"])
           for r in audit.missing_values(df, "x").collect()}
    assert got == {"t": (6, 1, 4), "n": (6, 1, 0)}


def test_invalid_values_ignore_nulls(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (None,), (-1,)], "f int")
    row = audit.invalid_values(df, "x", {"f": ~F.col("f").isin(0, 1)}).first()
    assert (row["n_non_null"], row["n_invalid"]) == (4, 2)


def test_duplicate_profile_nulls_equal(spark):
    rows = [(1, "a", None), (1, "a", None), (1, "b", None), (2, "c", 1.0), (3, None, None), (3, None, None)]
    df = spark.createDataFrame(rows, "k int, v string, w double")
    r = audit.duplicate_profile(df, "k", "x").first()
    assert (r["n_rows"], r["n_distinct_rows"], r["n_keys"], r["n_keys_repeated"], r["n_keys_conflicting"]) == \
        (6, 4, 3, 2, 1)


def test_value_map_keeps_null_and_exact_text(spark):
    df = spark.createDataFrame([("Yes",), ("yes ",), ("Yes",), (None,)], "t string")
    got = {r["raw"]: (r["value"], r["n_rows"]) for r in
           audit.value_map(df, "t", lambda c: F.upper(c), "value").collect()}
    assert got == {"Yes": ("YES", 2), "yes ": ("YES ", 1), None: (None, 1)}


def test_audits_cover_columns_that_no_schema_declares(spark, sf0001, tmp_path):
    stays = spark.read.parquet(f"{sf0001}/stays.parquet").limit(1)
    twice = stays.withColumn("ward", F.lit("a")).unionAll(stays.withColumn("ward", F.lit(" ")))
    twice.write.parquet(f"{tmp_path}/stays.parquet")
    stays.write.mode("append").parquet(f"{tmp_path}/stays.parquet")
    spark.read.parquet(f"{sf0001}/demographics.parquet").write.parquet(f"{tmp_path}/demographics.parquet")
    ward = audits.missing_value_audit(spark, str(tmp_path)).where("column_name = 'ward'").first()
    assert (ward.table_name, ward.n_rows, ward.n_null, ward.n_blank) == ("stays", 3, 1, 1)
    repeats = audits.duplicate_audit(spark, str(tmp_path)).where("table_name = 'stays'").first()
    assert (repeats.n_rows, repeats.n_distinct_rows, repeats.n_keys, repeats.n_keys_conflicting) == (3, 3, 1, 1)
