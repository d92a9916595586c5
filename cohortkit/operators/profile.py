"""Distribution profiles: the statistics behind bar charts, box plots, density
curves, histograms and scatter panels, computed as Spark aggregations.

Design notes for large inputs:

* Per-group statistics start from value counts (``group, value -> count``), a
  partial hash aggregation, so a group holding a large share of the rows is
  reduced to its distinct values before anything is sorted or joined.
* Exact quantiles use a cumulative count over each group's sorted distinct
  values (a window that spills to disk), not an in-memory collection of values.
* Density curves generate their 100 grid points per distinct value with
  ``explode(sequence(...))`` inside the stage; there is no fan-out join.
* Column-wide constants (a column's minimum and maximum) are aggregated in one
  pass and carried as literals; no cross join is involved.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.session import ensure_checkpoint_dir


def join_on_groups(left: DataFrame, right: DataFrame, groups: list[str], how: str = "inner") -> DataFrame:
    """Join on group columns with nulls matching nulls (a null severity is a level of its own).

    The right side's keys are renamed first, so the two sides may derive from
    the same frame.
    """
    renamed = {g: f"_rk_{i}" for i, g in enumerate(groups)}
    right = right.select(*[F.col(c).alias(renamed.get(c, c)) for c in right.columns])
    cond = None
    for g in groups:
        part = F.col(g).eqNullSafe(F.col(renamed[g]))
        cond = part if cond is None else cond & part
    return left.join(right, cond, how).drop(*renamed.values())


def melt(df: DataFrame, ids: list[str], columns: list[str], variable: str = "variable",
         value: str = "value", value_type: str | None = None) -> DataFrame:
    """Wide to long: one row per input row and listed column, nulls kept.

    Values are cast to ``value_type`` (or must share a type).
    """
    cols = [F.col(c).cast(value_type) if value_type else F.col(c) for c in columns]
    pairs = F.array(*[F.struct(F.lit(name).alias(variable), c.alias(value)) for name, c in zip(columns, cols)])
    return df.select(*ids, F.inline(pairs))


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Frequency of each value of several columns, most frequent first.

    Values become text (integers in decimal, text unchanged, null its own value).
    ``rank`` is 1 for the most frequent value of a variable; ties are broken by
    value in byte order, null last.
    """
    long = melt(df, [], columns, value_type="string")
    counts = long.groupBy("variable", "value").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("variable").orderBy(F.col("count").desc(), F.col("value").asc_nulls_last())
    return counts.withColumn("rank", F.row_number().over(w))


def share_by_level(df: DataFrame, flags: list[str], level: str) -> DataFrame:
    """For each flag and level, the flag's sum over the level's rows divided by all rows.

    ``rank`` orders levels within a flag by share, largest first; ties by level,
    null last.
    """
    per_level = df.groupBy(level).agg(F.count(F.lit(1)).alias("_n"),
                                      *[F.sum(f).alias(f"_s{i}") for i, f in enumerate(flags)])
    long = per_level.select(level, "_n", F.inline(F.array(*[
        F.struct(F.lit(f).alias("variable"), F.col(f"_s{i}").alias("_sum")) for i, f in enumerate(flags)])))
    total = F.sum("_n").over(Window.partitionBy("variable"))
    shares = long.withColumn("share", F.col("_sum") / total)
    w = Window.partitionBy("variable").orderBy(F.col("share").desc_nulls_last(), F.col(level).asc_nulls_last())
    return shares.withColumn("rank", F.row_number().over(w)).select("variable", level, "share", "rank")


def grouped_value_counts(df: DataFrame, groups: list[str], value: str) -> DataFrame:
    """``groups..., value, count`` over the non-null values."""
    return df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_count"))


def _box_from_quartiles(counts: DataFrame, groups: list[str], value: str) -> DataFrame:
    """Whiskers and outliers from per-row columns n, q1, median, q3 (constant within a group)."""
    iqr = F.col("q3") - F.col("q1")
    lo = F.col("q1") - 1.5 * iqr
    hi = F.col("q3") + 1.5 * iqr
    v = F.col(value)
    return counts.groupBy(*groups).agg(
        F.first("n").alias("n"), F.first("q1").alias("q1"), F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(v >= lo, v)).alias("whisker_low"),
        F.max(F.when(v <= hi, v)).alias("whisker_high"),
        F.coalesce(F.sum(F.when((v < lo) | (v > hi), F.col("_count"))), F.lit(0)).cast("long").alias("n_outliers"),
    )


def ordered_slices(counts: DataFrame, groups: list[str], value: str, slices: int | None = None) -> DataFrame:
    """Value counts stored in ``slices`` slices ordered by (groups, value), each row with its ``_slice``.

    A group with very many distinct values spans many slices. The session needs a
    checkpoint folder (``spark.checkpoint.dir``).
    """
    spark = counts.sparkSession
    ensure_checkpoint_dir(spark)
    slices = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = counts.repartitionByRange(slices, *[F.col(g).asc_nulls_first() for g in groups], F.col(value))
    # Range bounds come from sampling, so the slice of a value must be fixed once
    # for all later uses: the (small) value counts are checkpointed with their slice ids.
    return ordered.withColumn("_slice", F.spark_partition_id()).checkpoint()


def exact_quantiles(ordered: DataFrame, groups: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Exact quantiles per group (linear interpolation at position p(n-1)) from :func:`ordered_slices`.

    Each slice's starting rank within its group comes from a table of slice sizes
    (at most groups + slices rows; adaptive execution broadcasts it when it is
    small), values are ranked inside their slice, and the order statistics are
    picked by a partial aggregation.
    Returns ``groups..., n, <quantile names>``.
    """
    sizes = ordered.groupBy(*groups, "_slice").agg(F.sum("_count").alias("_size"))
    w_groups = Window.partitionBy(*groups)
    offsets = (sizes.withColumn("_offset", F.sum("_size").over(w_groups.orderBy("_slice")) - F.col("_size"))
               .withColumn("n", F.sum("_size").over(w_groups)).drop("_size"))
    # The offsets derive from the same frame, so their key columns get new names.
    renamed = {g: f"_k{i}" for i, g in enumerate(groups)}
    offsets = offsets.select(*[F.col(g).alias(renamed[g]) for g in groups],
                             F.col("_slice").alias("_k_slice"), "_offset", "n")
    cond = F.col("_slice") == F.col("_k_slice")
    for g in groups:
        cond = cond & F.col(g).eqNullSafe(F.col(renamed[g]))
    joined = ordered.join(offsets, cond, "inner").select(*groups, value, "_count", "_slice", "_offset", "n")
    w_in = (Window.partitionBy(*groups, "_slice").orderBy(value)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = joined.withColumn("_cum", F.col("_offset") + F.sum("_count").over(w_in))
    before = F.col("_cum") - F.col("_count")
    picks, finals = [F.first("n").alias("n")], []
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("n") - 1)
        for side, k in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            picks.append(F.max(F.when((before <= k) & (k < F.col("_cum")), F.col(value))).alias(f"_{name}_{side}"))
        lo, hi = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        pos_n = F.lit(p) * (F.col("n") - 1)
        finals.append((lo + (pos_n - F.floor(pos_n)) * (hi - lo)).alias(name))
    return ranked.groupBy(*groups).agg(*picks).select(*groups, "n", *finals)


QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def box_stats(df: DataFrame, groups: list[str], value: str) -> DataFrame:
    """Exact box-plot statistics per group over its non-null values.

    Quartiles by linear interpolation between order statistics; whiskers at the
    furthest values within 1.5 IQR of the quartiles; the count of values beyond.
    Groups without values are absent. Every step is a partial aggregation or
    works on range slices of the value counts, so no group is handled whole by
    one task.
    """
    counts = ordered_slices(grouped_value_counts(df, groups, value), groups, value)
    quartiles = exact_quantiles(counts, groups, value, QUARTILES)
    joined = join_on_groups(counts.drop("_slice"), quartiles, groups)
    return _box_from_quartiles(joined, groups, value)


def approx_box_stats(df: DataFrame, groups: list[str], value: str, accuracy: int = 10000) -> DataFrame:
    """Box-plot statistics with sketch quartiles (rank error at most n / accuracy).

    ``n`` is exact, and whiskers and outliers are computed exactly from the
    reported quartiles. The quartile sketch merges map-side, so no group is ever
    sorted as a whole.
    """
    counts = grouped_value_counts(df, groups, value)
    v = F.col(value)
    stats = df.where(v.isNotNull()).groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias("_q"))
    stats = stats.select(*groups, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                         F.col("_q")[2].alias("q3"))
    return _box_from_quartiles(join_on_groups(counts, stats, groups), groups, value)


# Size of quantile sketches: ranks are off by about 0.3% of a group at most, and exact below this many values.
SKETCH_SIZE = 1024
# Points at which a sketch's distribution is read; every value of a smaller group is among them.
CURVE_POINTS = 1000


def quantile_sketches(df: DataFrame, groups: list[str], value: str) -> DataFrame:
    """Count and quantile sketch of each group's non-null values, small enough to store and merge later."""
    return df.where(F.col(value).isNotNull()).groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double(F.col(value).cast("double"), SKETCH_SIZE).alias("sketch"))


def box_stats_from_sketches(sketches: DataFrame, groups: list[str]) -> DataFrame:
    """Box-plot statistics from any number of stored sketches per group; ``n`` is exact.

    Quartiles and whiskers are values of the group; their ranks and the number of outliers are as exact as the sketches.
    """
    merged = sketches.groupBy(*groups).agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    at = lambda shares: F.kll_sketch_get_quantile_double("sketch", F.array(*map(F.lit, shares)))
    known = merged.select(*groups, "n", at(QUARTILES.values()).alias("_q"), at([i / CURVE_POINTS for i in range(1, CURVE_POINTS + 1)]).alias("_curve"))
    q1, median, q3 = (F.col("_q")[i] for i in range(3))
    low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)

    def rows(beyond: Callable[[Column], Column]) -> Column:
        return F.ceil(F.col("n") * F.size(F.filter("_curve", beyond)) / CURVE_POINTS - 1e-6)

    return known.select(*groups, "n", q1.alias("q1"), median.alias("median"), q3.alias("q3"),
                        F.array_min(F.filter("_curve", lambda v: v >= low)).alias("whisker_low"),
                        F.array_max(F.filter("_curve", lambda v: v <= high)).alias("whisker_high"),
                        (rows(lambda v: v < low) + F.col("n") - rows(lambda v: v <= high)).alias("n_outliers"))


def _group_spread(df: DataFrame, groups: list[str], value: str) -> DataFrame:
    v = F.col(value)
    stats = df.where(v.isNotNull()).groupBy(*groups).agg(
        F.count(F.lit(1)).alias("_n"), F.min(v).alias("_min"), F.max(v).alias("_max"),
        F.stddev_samp(v).alias("_sd"))
    return stats.where((F.col("_n") >= 2) & (F.col("_max") > F.col("_min")))


def _density_from_points(points: DataFrame, stats: DataFrame, groups: list[str], grid: int,
                         bandwidth_factor: float) -> DataFrame:
    """``points`` holds ``groups, _v, _w`` (a value and its weight); returns the density grid."""
    joined = join_on_groups(points, stats, groups).select(*groups, "_v", "_w", "_n", "_min", "_max", "_sd")
    h = F.lit(bandwidth_factor) * F.col("_sd")
    expanded = joined.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(grid - 1))))
    x = F.col("_min") + F.col("point") * (F.col("_max") - F.col("_min")) / F.lit(grid - 1)
    z = (x - F.col("_v")) / h
    kernel = F.col("_w") * F.exp(-(z * z) / 2)
    agg = expanded.groupBy(*groups, "point").agg(
        F.sum(kernel).alias("_k"), F.first("_n").alias("_n"), F.first("_sd").alias("_sd"),
        F.first("_min").alias("_min"), F.first("_max").alias("_max"))
    h = F.lit(bandwidth_factor) * F.col("_sd")
    x = F.col("_min") + F.col("point") * (F.col("_max") - F.col("_min")) / F.lit(grid - 1)
    return agg.select(*groups, F.col("point").cast("int").alias("point"), x.alias("x"),
                      (F.col("_k") / (F.col("_n") * h * F.lit(math.sqrt(2 * math.pi)))).alias("density"))


def kernel_density(df: DataFrame, groups: list[str], value: str, grid: int = 100,
                   bandwidth_factor: float = 0.2) -> DataFrame:
    """Exact Gaussian kernel density per group on an evenly spaced grid.

    Bandwidth ``h = bandwidth_factor * sample std``; grid of ``grid`` points from
    the group's minimum to its maximum. Groups with fewer than two values or no
    spread are absent. Work is proportional to distinct values x grid points.
    """
    counts = grouped_value_counts(df, groups, value).select(
        *groups, F.col(value).alias("_v"), F.col("_count").alias("_w"))
    return _density_from_points(counts, _group_spread(df, groups, value), groups, grid, bandwidth_factor)


def binned_kernel_density(df: DataFrame, groups: list[str], value: str, grid: int = 100,
                          bandwidth_factor: float = 0.2, bins_per_bandwidth: int = 50) -> DataFrame:
    """Approximate kernel density from values binned at ``h / bins_per_bandwidth``.

    Each non-empty bin stands in for its values at their mean, which cancels the
    first-order error; the remaining error is below ``(1 / bins_per_bandwidth)^2``
    of the kernel's curvature. The work is bounded by the group's range over
    ``h`` instead of its number of distinct values.
    """
    stats = _group_spread(df, groups, value)
    v = F.col(value)
    rows = df.where(v.isNotNull()).select(*groups, v.alias("_x"))
    joined = join_on_groups(rows, stats, groups).select(*groups, "_x", "_min", "_sd")
    width = F.lit(bandwidth_factor) * F.col("_sd") / F.lit(bins_per_bandwidth)
    binned = joined.withColumn("_bin", F.floor((F.col("_x") - F.col("_min")) / width))
    points = binned.groupBy(*groups, "_bin").agg(
        F.avg("_x").alias("_v"), F.count(F.lit(1)).alias("_w")).drop("_bin")
    return _density_from_points(points, stats, groups, grid, bandwidth_factor)


# Terms of the series and reach of a cell in bandwidths: what is left out is below 1e-15 of a value's kernel.
SERIES_TERMS = 20
SERIES_REACH = 9.0


def series_kernel_density(df: DataFrame, groups: list[str], value: str, grid: int = 100,
                          bandwidth_factor: float = 0.2) -> DataFrame:
    """The curves of :func:`kernel_density` by a fast Gauss transform, equal up to rounding.

    A cell as wide as the bandwidth is summed up by the moments of its values around its centre. A grid point takes the
    series of each cell within reach, so after one pass that combines map-side the work follows the number of
    cells, not that of distinct values.
    """
    stats = _group_spread(df, groups, value).withColumn("_h", F.lit(bandwidth_factor) * F.col("_sd"))
    rows = df.where(F.col(value).isNotNull()).select(*groups, F.col(value).alias("_x"))
    placed = join_on_groups(rows, stats, groups).withColumn("_u", (F.col("_x") - F.col("_min")) / F.col("_h")).withColumn(
        "_cell", F.floor("_u")).withColumn("_s", F.col("_u") - F.col("_cell") - 0.5)
    term, moments = F.exp(-F.col("_s") * F.col("_s") / 2), []
    for k in range(SERIES_TERMS):
        moments.append((F.sum(term) / math.factorial(k)).alias(f"_m{k}"))
        term = term * F.col("_s")
    shape = ["_n", "_min", "_max", "_h"]
    cells = placed.groupBy(*groups, "_cell").agg(*moments, *[F.first(c).alias(c) for c in shape])
    step = (F.col("_max") - F.col("_min")) / F.col("_h") / (grid - 1)
    centre = F.col("_cell") + 0.5
    first = F.greatest(F.ceil((centre - SERIES_REACH) / step), F.lit(0))
    last = F.least(F.floor((centre + SERIES_REACH) / step), F.lit(grid - 1))
    near = cells.where(first <= last).withColumn("point", F.explode(F.sequence(first, last))).withColumn(
        "_t", F.col("point") * step - centre)
    series = F.lit(0.0)
    for k in reversed(range(SERIES_TERMS)):
        series = series * F.col("_t") + F.col(f"_m{k}")
    # Grid points that no cell reaches have a density of zero.
    points = stats.select(*groups, *shape, F.explode(F.expr(f"sequence(0L, {grid - 1}L)")).alias("point"),
                          F.lit(0.0).alias("_k"))
    found = near.select(*groups, *shape, "point", (F.exp(-F.col("_t") * F.col("_t") / 2) * series).alias("_k")).unionByName(points)
    return found.groupBy(*groups, "point").agg(F.sum("_k").alias("_k"), *[F.first(c).alias(c) for c in shape]).select(
        *groups, F.col("point").cast("int").alias("point"),
        (F.col("_min") + F.col("point") * (F.col("_max") - F.col("_min")) / (grid - 1)).alias("x"),
        (F.col("_k") / (F.col("_n") * F.col("_h") * math.sqrt(2 * math.pi))).alias("density"))


def capped_points(df: DataFrame, groups: list[str], value: str, order_cols: list[str], cap: int = 200,
                  seed: int = 0) -> DataFrame:
    """At most ``cap`` rows with a non-null value per group, chosen repeatably.

    Rows are ordered by a seeded hash of ``order_cols`` and the value, then by
    those columns, so the choice depends only on the data and the seed. The
    row-number filter lets Spark keep only the top ``cap`` rows per group in each
    input partition before the shuffle.
    """
    v = F.col(value)
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in order_cols], v)
    w = Window.partitionBy(*groups).orderBy(key, *[F.col(c) for c in order_cols], v)
    return (df.where(v.isNotNull()).withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= cap).drop("_rn"))


def column_ranges(df: DataFrame, columns: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Minimum and maximum of the non-null values of each column, in one pass."""
    row = df.agg(*[F.min(c).cast("double").alias(f"_lo{i}") for i, c in enumerate(columns)],
                 *[F.max(c).cast("double").alias(f"_hi{i}") for i, c in enumerate(columns)]).collect()[0]
    return {c: (row[f"_lo{i}"], row[f"_hi{i}"]) for i, c in enumerate(columns)}


def bin_index(c: Column, lo: float, hi: float, bins: int) -> Column:
    """Equal-width bin 1..bins of ``c`` over [lo, hi], with hi in the last bin."""
    if hi == lo:
        return F.when(c.isNotNull(), F.lit(1))
    raw = F.floor((c.cast("double") - F.lit(lo)) / (F.lit(hi) - F.lit(lo)) * F.lit(bins)) + 1
    # ``least`` skips nulls, so guard the null input explicitly.
    return F.when(c.isNotNull(), F.least(raw, F.lit(bins)).cast("int"))


def histograms(df: DataFrame, columns: list[str], bins: int = 20) -> DataFrame:
    """Equal-width histogram of each column over its own range, empty bins included."""
    ranges = {c: r for c, r in column_ranges(df, columns).items() if r[0] is not None}
    if not ranges:
        return df.sparkSession.createDataFrame(
            [], "variable string, bin int, lower double, upper double, count bigint")
    names = list(ranges)
    binned = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("variable"), bin_index(F.col(c), *ranges[c], bins).alias("bin")) for c in names])))
    counts = binned.where(F.col("bin").isNotNull()).groupBy("variable", "bin").agg(
        F.count(F.lit(1)).alias("count"))
    spark = df.sparkSession
    grid = spark.createDataFrame([(c, b, lo, hi) for c, (lo, hi) in ranges.items() for b in range(1, bins + 1)],
                                 "variable string, bin int, _lo double, _hi double")
    lower = F.col("_lo") + (F.col("bin") - 1) * (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    upper = F.col("_lo") + F.col("bin") * (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    return (F.broadcast(grid).join(counts, ["variable", "bin"], "left")
            .select("variable", "bin", lower.alias("lower"), upper.alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def ordered_pairs(columns: list[str]) -> list[tuple[str, str]]:
    """Every pair (x, y) with x listed before y."""
    return [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]


def pairwise_bins(df: DataFrame, columns: list[str], bins: int = 10) -> DataFrame:
    """Two-dimensional bin counts for every column pair, over rows where both are non-null."""
    ranges = column_ranges(df, columns)
    binned_cols = {c: (bin_index(F.col(c), *ranges[c], bins) if ranges[c][0] is not None
                       else F.lit(None).cast("int")) for c in columns}
    cells = df.select(F.inline(F.array(*[
        F.struct(F.lit(x).alias("x_variable"), F.lit(y).alias("y_variable"),
                 binned_cols[x].alias("bin_x"), binned_cols[y].alias("bin_y"))
        for x, y in ordered_pairs(columns)])))
    return (cells.where(F.col("bin_x").isNotNull() & F.col("bin_y").isNotNull())
            .groupBy("x_variable", "y_variable", "bin_x", "bin_y").agg(F.count(F.lit(1)).alias("count")))


def pairwise_correlation(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every column pair over rows where both are non-null.

    One aggregation pass computes every pair. The coefficient is null when fewer
    than two rows qualify or either column has no variance on them.
    """
    aggs = []
    labels = []
    for i, (x, y) in enumerate(ordered_pairs(columns)):
        both = F.col(x).isNotNull() & F.col(y).isNotNull()
        xv = F.when(both, F.col(x).cast("double"))
        yv = F.when(both, F.col(y).cast("double"))
        aggs += [F.count(xv).alias(f"_n{i}"), F.covar_pop(xv, yv).alias(f"_c{i}"),
                 F.var_pop(xv).alias(f"_vx{i}"), F.var_pop(yv).alias(f"_vy{i}")]
        labels.append((x, y, i))
    summary = df.agg(*aggs)
    rows = []
    for x, y, i in labels:
        ok = (F.col(f"_n{i}") >= 2) & (F.col(f"_vx{i}") > 0) & (F.col(f"_vy{i}") > 0)
        corr = F.when(ok, F.col(f"_c{i}") / F.sqrt(F.col(f"_vx{i}") * F.col(f"_vy{i}")))
        rows.append(F.struct(F.lit(x).alias("x_variable"), F.lit(y).alias("y_variable"),
                             F.col(f"_n{i}").alias("n"), corr.alias("correlation")))
    return summary.select(F.inline(F.array(*rows)))
