"""Near-duplicate vectors by an exact metric range join.

Pivots cut the unit sphere into cells. By the triangle inequality, a vector can only be near vectors
of another cell if it lies close enough to that cell's pivot and to the border between the two; it is
replicated to those cells alone. Cells are cut into blocks of bounded size, and every pair of blocks is
joined by itself, in double precision.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.common import read, stored
from cohortkit.llm.components import connected_components

PIVOTS = 8
BLOCK_ROWS = 1024
# Distances are widened by this much, so that rounding never costs a pair.
SLACK = 1e-6


def _pivots(vectors: DataFrame, count: int, candidates: int = 256) -> dict[int, np.ndarray]:
    """Up to ``count`` pivots for each length of vector, each far from the ones before, from a small sample."""
    rows = vectors.orderBy("code", "id").limit(candidates).select("embedding").collect()
    found: dict[int, np.ndarray] = {}
    for size in sorted({len(r.embedding) for r in rows}):
        units = np.array([r.embedding for r in rows if len(r.embedding) == size], dtype=float)
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        chosen, nearest = [0], units @ units[0]
        while len(chosen) < min(count, len(units)) and nearest.min() < 1 - SLACK:
            chosen.append(int(nearest.argmin()))
            nearest = np.maximum(nearest, units @ units[chosen[-1]])
        found[size] = units[chosen]
    return found


def _to_pivots(pivots: dict[int, np.ndarray]):
    """Add to each vector its distance to every pivot; vectors of a length without pivots share one cell."""
    @F.arrow_udf("array<double>")
    def distances(vectors: pa.Array) -> pa.Array:
        found = []
        for vector in vectors.to_pylist():
            x = np.array(vector, dtype=float)
            near = pivots[len(x)] @ (x / np.linalg.norm(x)) if len(x) in pivots else np.ones(1)
            found.append(np.sqrt(np.maximum(0, 2 - 2 * near)))
        return pa.array(found, pa.list_(pa.float64()))

    return distances


def _join_blocks(least: float):
    """Links inside a pair of blocks: for each vector the copies it is linked to and one link per group."""
    def each(group: pd.DataFrame) -> pd.DataFrame:
        units = np.array(group["embedding"].tolist(), dtype=float)
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        blocks = group["block"].to_numpy()
        ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
        first = blocks == group["low"].iloc[0]
        if (group["low"] == group["high"]).all():
            linked = units @ units.T >= least
            np.fill_diagonal(linked, False)
            left = right = np.arange(len(ids))
            counts = linked @ copies
        else:
            left, right = np.flatnonzero(first), np.flatnonzero(~first)
            linked = units[left] @ units[right].T >= least
            counts = np.zeros(len(ids), dtype=np.int64)
            counts[left], counts[right] = linked @ copies[right], linked.T @ copies[left]
        # Groups inside the pair of blocks: pass the smallest row number along links until nothing changes.
        group_of = np.arange(len(ids))
        a, b = np.nonzero(linked)
        a, b = left[a], right[b]
        while len(a):
            before = group_of.copy()
            np.minimum.at(group_of, a, before[b])
            np.minimum.at(group_of, b, before[a])
            group_of = group_of[group_of]
            if (group_of == before).all():
                break
        kept = counts > 0
        return pd.DataFrame({"id": ids[kept], "links": counts[kept], "other": ids[group_of[kept]]})

    return each


def similar_vectors(vectors: DataFrame, least: float = 0.93, pivots: int = PIVOTS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``least``.

    ``vectors`` has vec_id, embedding and label. Returns vec_id, n_links (other vectors linked directly),
    component_id (smallest vec_id reachable, itself included) and kept (it is that smallest one) for every
    row. Vectors that are null, empty, zero or hold a null or non-finite component, and rows with a null
    label or id, link with nothing; so do vectors of different lengths. Equal vectors are joined once.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("embedding"), "label")
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)) & F.exists("embedding", lambda x: x != 0)
    code = F.struct(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding"))
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False))).withColumn("code", F.when(F.col("usable"), code))
    distinct = stored(rows.filter("usable").groupBy("label", "code").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")))
    placed = stored(distinct.withColumn("distances", _to_pivots(_pivots(distinct, pivots))(F.col("embedding"))).withColumn(
        "cell", F.array_position("distances", F.array_min("distances")).cast("int") - 1).withColumn(
        "size", F.size("embedding")))
    cells = placed.groupBy("label", "size", "cell").agg(
        F.max(F.array_min("distances")).alias("radius"), F.ceil(F.count("*") / block_rows).alias("parts"))
    blocks = cells.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))).groupBy("label", "size").agg(
        F.collect_list(F.struct("cell", "part", "radius")).alias("blocks"))
    reach = math.sqrt(max(0.0, 2 - 2 * least)) + SLACK
    number = lambda cell, part: cell.cast("bigint") * F.lit(1 << 40) + part
    own = placed.join(cells.drop("radius"), ["label", "size", "cell"]).withColumn(
        "own", number(F.col("cell"), F.pmod(F.xxhash64("id"), F.col("parts"))))
    at = F.col("distances")[F.col("to.cell")]
    visits = own.join(blocks, ["label", "size"]).withColumn("to", F.explode("blocks")).withColumn(
        "other", number(F.col("to.cell"), F.col("to.part"))).filter(
        (F.col("to.cell") == F.col("cell")) | (at <= F.col("to.radius") + reach) & (
            at - F.array_min("distances") <= 2 * reach))
    pairs = visits.select("label", "size", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                          F.col("own").alias("block"), "id", "copies", "embedding")
    found = stored(pairs.groupBy("label", "size", "low", "high").applyInPandas(
        _join_blocks(least), "id bigint, links bigint, other bigint"))
    groups = connected_components(found.select("id", "other"))
    summary = distinct.select("label", "code", "id", "copies").join(
        found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(
        groups.withColumnRenamed("node", "id"), "id", "left").select(
        "label", "code", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    return rows.select("vec_id", "label", "code").join(summary, ["label", "code"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its number of near duplicates and the group it belongs to."""
    return similar_vectors(read(spark, data_dir, "embeddings"))
