"""Per-entity rollups and de-duplication.

Rollups combine rows before the shuffle: a key that holds a large share of all
rows (such as a catch-all registration number) is reduced to one partial row per
input partition and never lands whole in a single task.

Where nearly every row has a key of its own, that would only make a task hold all
rows that it scans. Such rows are dealt out by their key first, so that a task
holds one shuffle partition, however large the files are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


AGGREGATES = {"max": F.max, "min": F.min, "mean": F.avg, "sum": F.sum, "count": F.count}
TASKS_PER_PARTITION = 4


def rollup(df: DataFrame, key: str | list[str], specs: list[tuple[str, str, str]]) -> DataFrame:
    """One row per key with named aggregates, in the order given.

    ``specs`` holds ``(output_name, aggregate, input_column)`` triples, where
    the aggregate is one of ``max``, ``min``, ``mean``, ``sum`` or ``count``.
    Aggregates skip nulls and are null when every input is null (``count`` is 0).
    """
    keys = [key] if isinstance(key, str) else list(key)
    aggs: list[Column] = []
    for out, how, src in specs:
        if how not in AGGREGATES:
            raise ValueError(f"unknown aggregate {how!r}; choose one of {sorted(AGGREGATES)}")
        aggs.append(AGGREGATES[how](src).alias(out))
    return df.groupBy(*keys).agg(*aggs)


def dealt_by(df: DataFrame, key: list[str]) -> DataFrame:
    """Rows with equal keys in one task; more tasks than a shuffle has, since each will hold all its rows at once."""
    return df.repartition(TASKS_PER_PARTITION * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key)


def distinct_rows(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Rows equal in every column (nulls equal to nulls) collapse to one.

    ``key`` names columns that few rows share; rows are then dealt out by them before they are compared.
    """
    return (dealt_by(df, key) if key else df).distinct()


def one_row_per_key(df: DataFrame, key: str | list[str]) -> DataFrame:
    """Keep one row per key, chosen repeatably: the smallest row in column order.

    Implemented as ``min(struct(...))`` per key, a partial aggregation, so the
    choice is the same on every run and for any partitioning, and a hot key is
    pre-reduced on the map side.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    picked = df.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("_row"))
    return picked.select(*[(F.col(c) if c in keys else F.col(f"_row.{c}")).alias(c) for c in df.columns])


def latest_per_key(df: DataFrame, key: str | list[str], order_col: str) -> DataFrame:
    """Keep the row with the greatest ``order_col`` per key.

    Rows tied on the key and ``order_col`` are expected to be identical; among
    true ties the largest row in column order wins, so the result is repeatable.
    A key is expected to have few versions: all of them meet in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c != order_col]
    picked = dealt_by(df, keys).groupBy(*keys).agg(F.max(F.struct(order_col, *rest)).alias("_row"))
    return picked.select(*[(F.col(c) if c in keys else F.col(f"_row.{c}")).alias(c) for c in df.columns])
