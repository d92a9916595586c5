"""Repeatable samples, splits and folds.

Everything is keyed by a seeded MD5 of the row's key, so results depend only on
the seed and the data, never on partitioning or row order.

Exact sizes need a global rank, but a global ``row_number`` would pull every row
into one task. Instead, rows are bucketed by a prefix of their hash (which keeps
the hash order between buckets); the bucket sizes, a table bounded by the number
of buckets, give each bucket's starting offset; and a running count within each
bucket plus that offset is the global rank. The bucket table is broadcast: its
size is fixed by ``bucket_chars`` (16^chars buckets per partition key), not by
the data.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.session import ensure_checkpoint_dir

DEFAULT_BUCKET_CHARS = 3


def seeded_md5(seed: int | str, *parts: Column) -> Column:
    """Lower-case hex MD5 of the text ``seed:part1:part2...`` (numbers in decimal)."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *[p.cast("string") for p in parts]))


def floor_fraction(n: Column, fraction: float) -> Column:
    """floor(n * fraction), computed exactly in decimal arithmetic."""
    return F.floor(n * F.lit(Decimal(repr(fraction)))).cast("long")


def exact_rank(df: DataFrame, hash_col: str, tie_cols: list[str], partition_cols: list[str] | None = None,
               bucket_chars: int = DEFAULT_BUCKET_CHARS, weight_col: str | None = None) -> DataFrame:
    """Add ``_rank`` and ``_n`` within ``partition_cols``, ordering rows by ``hash_col`` then ``tie_cols``.

    Without ``weight_col``, ``_rank`` is the 1-based row rank and ``_n`` the row
    count. With it, each row stands for that many consecutive ranks: ``_rank``
    is the last of them and ``_n`` the total weight. ``df`` is read twice, for the
    bucket sizes and for the ranking, so callers store what is costly in it.
    """
    parts = list(partition_cols or [])
    bucketed = df.withColumn("_bucket", F.substring(F.col(hash_col), 1, bucket_chars))
    size = F.sum(F.col(weight_col).cast("long")) if weight_col else F.count(F.lit(1))
    sizes = bucketed.groupBy(*parts, "_bucket").agg(size.alias("_size"))
    w_order = Window.partitionBy(*parts).orderBy("_bucket")
    # A number for each bucket and the hash as bytes keep the rows that are shuffled and sorted small.
    offsets = (sizes.withColumn("_offset", F.sum("_size").over(w_order) - F.col("_size"))
               .withColumn("_n", F.sum("_size").over(Window.partitionBy(*parts)))
               .withColumn("_slot", F.row_number().over(Window.orderBy(*parts, "_bucket")))
               .drop("_size"))
    joined = (bucketed.join(F.broadcast(offsets), [*parts, "_bucket"], "inner").drop("_bucket")
              .withColumn(hash_col, F.unhex(hash_col)))
    w_in = Window.partitionBy("_slot").orderBy(F.col(hash_col), *[F.col(c) for c in tie_cols])
    rank = (F.sum(F.col(weight_col).cast("long")).over(w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow))
            if weight_col else F.row_number().over(w_in))
    return joined.withColumn("_rank", F.col("_offset") + rank).drop("_slot", "_offset")


def _stored(df: DataFrame) -> DataFrame:
    """Rows to rank, checkpointed so that what they come from, such as a scan of every stay, runs once."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def ranked_ids(df: DataFrame, id_col: str = "id", seed: int = 0, extra: list[Column] | None = None,
               partition_cols: list[str] | None = None) -> DataFrame:
    """Distinct ids with their seeded rank and the id count (``_rank``, ``_n``)."""
    ids = _stored(df.select(id_col, *(partition_cols or [])).distinct())
    ids = ids.withColumn("_h", seeded_md5(seed, *(extra or []), F.col(id_col)))
    return exact_rank(ids, "_h", [id_col], partition_cols).drop("_h")


def train_test_split(df: DataFrame, test_size: float = 0.3, seed: int = 0, id_col: str = "id") -> DataFrame:
    """One row per distinct id with ``split``: the first floor(n * test_size) ranks are 'test'."""
    ranked = ranked_ids(df, id_col, seed)
    cut = floor_fraction(F.col("_n"), test_size)
    return ranked.select(id_col, F.when(F.col("_rank") <= cut, "test").otherwise("train").alias("split"))


def three_way_split(df: DataFrame, holdout: float = 0.3, valid_share: float = 0.5, seed: int = 0,
                    id_col: str = "id") -> DataFrame:
    """Train / validation / test by id: the holdout is the first floor(holdout * n) ranks, and its
    first floor(valid_share * m) ranks are 'valid'. 'train' equals :func:`train_test_split`'s."""
    ranked = ranked_ids(df, id_col, seed)
    m = floor_fraction(F.col("_n"), holdout)
    v = floor_fraction(m, valid_share)
    split = F.when(F.col("_rank") <= v, "valid").when(F.col("_rank") <= m, "test").otherwise("train")
    return ranked.select(id_col, split.alias("split"))


def approx_split(df: DataFrame, test_size: float = 0.3, seed: int = 0, id_col: str = "id") -> DataFrame:
    """Train / test by id from a hash threshold alone: no ranking, no shuffle beyond the distinct ids.

    An id is 'test' when the first 60 bits of its seeded MD5, read as a fraction
    of 2^60, fall below ``test_size``; the test share is binomial around it.
    """
    ids = df.select(id_col).distinct()
    u = F.conv(F.substring(seeded_md5(seed, F.col(id_col)), 1, 15), 16, 10).cast("double") / float(16 ** 15)
    return ids.select(id_col, F.when(u < test_size, "test").otherwise("train").alias("split"))


def repeated_kfold(df: DataFrame, folds: int = 5, repeats: int = 5, seed: int = 0, id_col: str = "id") -> DataFrame:
    """Assign every id to one of ``folds`` folds, ``repeats`` times over.

    Within a repeat, ids are ranked by a seeded hash that includes the repeat
    number and dealt round-robin, so fold sizes differ by at most one and the
    assignment changes between repeats.
    """
    ids = _stored(df.select(id_col).distinct()).withColumn("repeat", F.explode(F.sequence(F.lit(1), F.lit(repeats))))
    ids = ids.withColumn("_h", seeded_md5(seed, F.col("repeat"), F.col(id_col)))
    ranked = exact_rank(ids, "_h", [id_col], ["repeat"])
    fold = ((F.col("_rank") - 1) % folds + 1).cast("int")
    return ranked.select(F.col("repeat").cast("int").alias("repeat"), id_col, fold.alias("fold"))


def sample_fraction(df: DataFrame, fraction: float = 0.3, seed: int = 0, chunk: int = 10_000) -> DataFrame:
    """Exactly floor(n * fraction) rows without replacement, chosen by a seeded hash of each row's content.

    Identical rows are indistinguishable, so they are first counted per distinct
    row (combined map-side: a group of copies holding a large share of the table
    becomes one row with a count), ranked by weight, and the copies kept are
    generated again in chunks of at most ``chunk`` rows per generator step.
    """
    cols = df.columns
    distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    keyed = _stored(distinct.withColumn("_h", F.md5(F.concat_ws(":", F.lit(str(seed)), F.to_json(F.struct(*cols))))))
    ranked = exact_rank(keyed, "_h", cols, weight_col="_copies")
    first_rank = F.col("_rank") - F.col("_copies")
    take = F.greatest(F.least(floor_fraction(F.col("_n"), fraction) - first_rank, F.col("_copies")), F.lit(0))
    kept = ranked.withColumn("_take", take).where(F.col("_take") > 0)
    chunks = kept.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("_take") - 1) / chunk))))
    size = F.least(F.lit(chunk).cast("long"), F.col("_take") - F.col("_chunk") * chunk)
    return chunks.withColumn("_i", F.explode(F.sequence(F.lit(1).cast("long"), size))).select(*cols)
