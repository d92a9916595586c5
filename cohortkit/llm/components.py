"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.common import stored


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id that each linked node can reach.

    ``links`` holds pairs of ids in its first two columns, in any order, repeats allowed. Returns
    node and component for every node that is not itself the smallest of its component; a node
    that is missing is its own component. Each round points all neighbours of a node at the
    smallest of them, first the larger ones, then the smaller ones, until nothing changes; the
    minimum per node is combined before the shuffle, so a node with very many links is no burden.
    """
    a, b = links.columns[:2]
    links = stored(links.filter(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct())
    state = _state(links)
    while state[0]:
        both = links.unionAll(links.select(F.col("component").alias("node"), F.col("node").alias("component")))
        lowest = both.groupBy("node").agg(F.least("node", F.min("component")).alias("low"))
        larger = both.join(lowest, "node").filter(F.col("component") > F.col("node")).select(
            F.col("component").alias("node"), F.col("low").alias("component")).distinct()
        lowest = larger.groupBy("node").agg(F.min("component").alias("low"))
        smaller = larger.join(lowest, "node").filter(F.col("component") != F.col("low")).select(
            F.col("component").alias("node"), F.col("low").alias("component"))
        links = stored(smaller.unionAll(lowest.select("node", F.col("low").alias("component"))).distinct())
        before, state = state, _state(links)
        if before == state:
            break
    return links
