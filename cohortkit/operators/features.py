"""Model-input preparation: category indicators, binary-column detection,
standardisation statistics and their application, class weights, and feature
vectors.

Fitted state (the levels of a model's inputs, column statistics, class counts) is
small by construction, bounded by the number of inputs or classes, so it is
collected once and applied to the rows as literal expressions: no join, no
broadcast of data-sized tables. Free text has levels without such a bound; they
stay in a table of numbered levels, and rows hold the numbers of theirs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.session import ensure_checkpoint_dir


def category_levels(df: DataFrame, column: str) -> list[str | None]:
    """Distinct values of a column in byte order, null (if present) last."""
    values = [r[0] for r in df.select(column).distinct().collect()]
    non_null = sorted((v for v in values if v is not None), key=lambda s: s.encode("utf-8"))
    return non_null + ([None] if any(v is None for v in values) else [])


def kept_levels(levels: list[str | None], drop_first: bool = True) -> list[str | None]:
    """The levels that get an indicator: all but the smallest non-null one when ``drop_first``."""
    if not drop_first:
        return list(levels)
    first_non_null = next((i for i, v in enumerate(levels) if v is not None), None)
    return [v for i, v in enumerate(levels) if i != first_non_null]


def indicator_name(column: str, level: str | None) -> str:
    return f"{column}_{'null' if level is None else level}"


def indicator(column: str, level: str | None) -> Column:
    """1 when the value equals the level (null matching null), else 0."""
    return F.col(column).eqNullSafe(F.lit(level).cast("string")).cast("int")


def one_hot_columns(df: DataFrame, column: str, levels: list[str | None],
                    names: list[str] | None = None) -> DataFrame:
    """Add one 0/1 column per level, named ``<column>_<level>`` (``<column>_null`` for null).

    Spark column names ignore case, so levels that differ only in case need
    other ``names`` (one per level) to coexist as columns.
    """
    names = names or [indicator_name(column, lv) for lv in levels]
    return df.withColumns({name: indicator(column, lv) for name, lv in zip(names, levels)})


# Levels that share a row when every patient meets all of them.
LEVEL_BLOCK = 1000
# Text of levels that is sent to every executor; more of it is joined by a shuffle.
BROADCAST_LEVEL_BYTES = 8_000_000


def numbered_levels(df: DataFrame, columns: list[str], drop_first: bool = True, slices: int | None = None) -> DataFrame:
    """The levels of text columns as a table: column_name, level and number.

    Numbers run from 0 through the columns as listed, within a column in byte order with null last; with ``drop_first``
    the smallest non-null level of each column is left out. Levels are ranked in ``slices`` ordered slices, so columns
    with as many levels as rows stay distributed. The session needs a checkpoint folder (``spark.checkpoint.dir``).
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    order = ["_column", F.col("level").asc_nulls_last()]
    levels = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("_column"), F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level"))
        for i, c in enumerate(columns)]))).distinct()
    # Range bounds come from sampling, so the slice of a level is fixed once for its size and its ranks.
    sliced = levels.repartitionByRange(slices or int(spark.conf.get("spark.sql.shuffle.partitions")), *order).withColumn(
        "_slice", F.spark_partition_id()).checkpoint()
    if drop_first:
        first = sliced.groupBy("_column").agg(F.min("level").alias("_first"))
        sliced = sliced.join(F.broadcast(first), "_column").where("level IS NULL OR level > _first")
    sizes = sliced.groupBy("_slice").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_slice", (F.sum("_size").over(Window.partitionBy(F.lit(0)).orderBy("_slice")) - F.col("_size")).alias("_offset"))
    rank = F.row_number().over(Window.partitionBy("_slice").orderBy(*order))
    return sliced.join(F.broadcast(offsets), "_slice").select(
        "column_name", "level", (F.col("_offset") + rank - 1).alias("number"))


def one_hot_long(df: DataFrame, keys: list[str], column: str, levels: DataFrame) -> DataFrame:
    """Indicators in long form: one row per distinct (keys, value) and level of :func:`numbered_levels`.

    Rows meet the levels in blocks, so neither the plan nor the driver holds a list of them.
    """
    own = levels.where(F.col("column_name") == column).select("level", F.floor(F.col("number") / LEVEL_BLOCK).alias("_block"))
    span = own.agg(F.min("_block"), F.max("_block"), F.sum(F.octet_length("level").cast("long") + 16)).first()
    blocks = own.groupBy("_block").agg(F.collect_list(F.struct("level")).alias("_levels"))
    if (span[2] or 0) <= BROADCAST_LEVEL_BYTES:
        blocks = F.broadcast(blocks)
    numbers = F.sequence(F.lit(span[0]).cast("long"), F.lit(span[1]).cast("long"))
    pairs = df.select(*keys, column).distinct().withColumn("_block", F.explode(numbers))
    return pairs.join(blocks, "_block").select(*keys, column, F.inline("_levels")).select(
        *keys, column, F.concat(F.lit(f"{column}_"), F.coalesce("level", F.lit("null"))).alias("column_name"),
        F.col(column).eqNullSafe(F.col("level")).cast("int").alias("value"))


def sparse_indicators(df: DataFrame, columns: list[str], levels: DataFrame, name: str = "indices") -> DataFrame:
    """Add ``name``: the ascending numbers of the levels that a row has, the places of the ones in its indicator vector.

    Levels missing from ``levels``, such as those left out or first seen later, have no place. A row holds one number per column
    at most, however many levels there are.
    """
    for i, column in enumerate(columns):
        own = levels.where(F.col("column_name") == column).select(F.col("level").alias(f"_level{i}"), F.col("number").alias(f"_at{i}"))
        df = df.join(own, F.col(column).cast("string").eqNullSafe(F.col(f"_level{i}")), "left").drop(f"_level{i}")
    places = [f"_at{i}" for i in range(len(columns))]
    return df.withColumn(name, F.sort_array(F.array_compact(F.array(*places)))).drop(*places)


NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def _binary_flags(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, is_binary) from one aggregation pass without distinct aggregates."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.count(c).alias(f"_n{i}"), F.count(F.when(~F.col(c).isin(0, 1), 1)).alias(f"_other{i}")]
    rows = [F.struct(F.lit(c).alias("column_name"),
                     ((F.col(f"_n{i}") > 0) & (F.col(f"_other{i}") == 0)).alias("is_binary"))
            for i, c in enumerate(columns)]
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def binary_column_report(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: ``is_binary`` (has values, all 0 or 1) and ``sum_distinct_is_one``
    (the sum of its distinct values is 1, which also accepts {-1, 2}).

    The distinct sums come from (column, value) pairs de-duplicated with a hash
    aggregation, which combines map-side, rather than one distinct aggregate per
    column (which would copy every row once per column).
    """
    values = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])))
    sums = (values.where(F.col("v").isNotNull()).distinct().groupBy("column_name")
            .agg(F.sum("v").alias("_sum")))
    flags = _binary_flags(df, columns)
    return (flags.join(sums, "column_name", "left")
            .select("column_name", "is_binary", F.coalesce(F.col("_sum") == 1, F.lit(False)).alias("sum_distinct_is_one")))


def binary_columns(df: DataFrame, columns: list[str]) -> list[str]:
    """Names of the columns that are binary (at least one value; every value 0 or 1)."""
    return [r["column_name"] for r in _binary_flags(df, columns).collect() if r["is_binary"]]


def scaling_statistics(df: DataFrame, features: list[str]) -> DataFrame:
    """Per feature: non-null count, mean and population std (0 reported as 1; null without values)."""
    aggs = []
    for i, c in enumerate(features):
        aggs += [F.count(c).alias(f"_n{i}"), F.avg(c).alias(f"_m{i}"), F.stddev_pop(c).alias(f"_s{i}")]
    summary = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("feature"), F.col(f"_n{i}").alias("n"), F.col(f"_m{i}").alias("mean"),
                     F.when(F.col(f"_s{i}") == 0, F.lit(1.0)).otherwise(F.col(f"_s{i}")).alias("std"))
            for i, c in enumerate(features)]
    return summary.select(F.inline(F.array(*rows)))


def collect_statistics(stats: DataFrame) -> dict[str, tuple[float, float]]:
    """A statistics table (feature, mean, std) as a dict, for use as literals."""
    return {r["feature"]: (r["mean"], r["std"]) for r in stats.select("feature", "mean", "std").collect()}


def scaled(column: str, mean: float | None, std: float | None) -> Column:
    """(value - mean) / std as a double; null when the value or a statistic is null."""
    return (F.col(column).cast("double") - F.lit(mean).cast("double")) / F.lit(std).cast("double")


def apply_scaling(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """Replace each feature column by its standardised value, in place."""
    return df.withColumns({c: scaled(c, m, s) for c, (m, s) in stats.items()})


def class_counts(df: DataFrame, label: str) -> dict[int, int]:
    """Rows per non-null label."""
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    return {r[label]: r["n"] for r in counts.collect()}


def balanced_weights(df: DataFrame, label: str) -> DataFrame:
    """Per class: rows and the weight N / (K * rows) that balances the classes."""
    counts = df.where(F.col(label).isNotNull()).groupBy(F.col(label).alias("class_label")).agg(
        F.count(F.lit(1)).alias("n_rows"))
    everything = Window.partitionBy()
    total = F.sum("n_rows").over(everything)
    classes = F.count(F.lit(1)).over(everything)
    return counts.withColumn("weight", total / (classes * F.col("n_rows")))


def weight_column(counts: dict[int, int], label: str) -> Column:
    """Balanced weight of each row's class as an expression (from collected class counts)."""
    total, k = sum(counts.values()), len(counts)
    expr = None
    for cls, n in counts.items():
        w = total / (k * n)
        expr = F.when(F.col(label) == cls, F.lit(w)) if expr is None else expr.when(F.col(label) == cls, F.lit(w))
    return expr


def feature_array(inputs: list[Column]) -> Column:
    """The inputs as one array<double>."""
    return F.array(*[c.cast("double") for c in inputs])


def all_non_null(inputs: list[Column]) -> Column:
    cond = None
    for c in inputs:
        cond = c.isNotNull() if cond is None else cond & c.isNotNull()
    return cond
