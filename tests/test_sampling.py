"""Splits, folds and samples: exact sizes, disjoint and complete, independent of partitioning."""

from pyspark.sql import functions as F

from cohortkit.operators import sampling as S


def ids_frame(spark, n, partitions=3):
    # Ids with a repeated row per id, as in a table with several rows per patient.
    df = spark.range(1, n + 1).select(F.col("id"))
    return df.unionByName(df.where(F.col("id") % 7 == 0)).repartition(partitions)


def as_dict(df, key="id", value="split"):
    return {r[key]: r[value] for r in df.collect()}


def test_split_small_exact(spark):
    got = as_dict(S.train_test_split(ids_frame(spark, 10), 0.3, 0))
    assert len(got) == 10 and sum(v == "test" for v in got.values()) == 3


def test_split_independent_of_partitioning_and_matches_global_rank(spark):
    a = as_dict(S.train_test_split(ids_frame(spark, 5000, 2), 0.3, 0))
    b = as_dict(S.train_test_split(ids_frame(spark, 5000, 11), 0.3, 0))
    assert a == b
    import hashlib
    order = sorted(range(1, 5001), key=lambda i: (hashlib.md5(f"0:{i}".encode()).hexdigest(), i))
    assert {i for i in order[:1500]} == {k for k, v in a.items() if v == "test"}


def test_three_way_split_train_matches_two_way(spark):
    df = ids_frame(spark, 1001)
    two = as_dict(S.train_test_split(df, 0.3, 0))
    three = as_dict(S.three_way_split(df, 0.3, 0.5, 0))
    assert {k for k, v in two.items() if v == "train"} == {k for k, v in three.items() if v == "train"}
    assert sum(v == "valid" for v in three.values()) == 150 and sum(v == "test" for v in three.values()) == 150


def test_repeated_kfold_sizes_and_variation(spark):
    folds = S.repeated_kfold(ids_frame(spark, 103), 5, 5, 0).collect()
    assert len(folds) == 5 * 103
    for r in range(1, 6):
        sizes = [sum(1 for x in folds if x["repeat"] == r and x["fold"] == f) for f in range(1, 6)]
        assert max(sizes) - min(sizes) <= 1 and sum(sizes) == 103
    first = {x["id"]: x["fold"] for x in folds if x["repeat"] == 1}
    second = {x["id"]: x["fold"] for x in folds if x["repeat"] == 2}
    assert first != second


def test_sample_fraction_exact_and_repeatable(spark):
    df = spark.range(0, 999).select("id", (F.col("id") % 13).alias("g"))
    a = S.sample_fraction(df.repartition(2), 0.3, 7).collect()
    b = S.sample_fraction(df.repartition(9), 0.3, 7).collect()
    assert len(a) == 299 and sorted(a) == sorted(b) and len(set(a)) == 299


def test_approx_split_share(spark):
    got = as_dict(S.approx_split(ids_frame(spark, 20000), 0.3, 0))
    n_test = sum(v == "test" for v in got.values())
    assert abs(n_test - 6000) <= 0.01 * 20000 + 10


def test_sample_fraction_with_many_copies(spark):
    # One row repeated 3000 times next to 2000 distinct rows: the copies count
    # like any other rows and the size stays exact.
    distinct = spark.range(0, 2000).select("id", F.lit("x").alias("g"))
    copies = spark.range(0, 3000).select(F.lit(-1).cast("long").alias("id"), F.lit("hot").alias("g"))
    df = distinct.unionByName(copies)
    a = S.sample_fraction(df.repartition(3), 0.3, 1, chunk=7).collect()
    b = S.sample_fraction(df.repartition(8), 0.3, 1, chunk=7).collect()
    assert len(a) == 1500 and sorted(a) == sorted(b)
    assert sum(1 for r in a if r["id"] == -1) <= 3000
