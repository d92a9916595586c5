"""Mixing sources to target weights by entropy balancing.

Document rates stay as close as possible (in relative entropy) to their base rates while every source
reaches its target number of words. The best rates are exponentially tilted by what a document adds to the
constraint, base * exp(lambda * size), with one multiplier for each source: a few long documents change less
than many short ones. Newton steps on the convex dual find the multipliers, each step aggregating the words
of every source by document size. Rates are then rounded to whole copies.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.llm.common import read, stored

MOST_COPIES = 2
# Documents whose copies are rounded together.
ROUNDED_TOGETHER = 500


def source_targets(sizes: DataFrame, weights=(3, 1, 2), share: float = 1.5, most: float = MOST_COPIES) -> DataFrame:
    """Target of each source: its weight's part of ``share`` times all words, at most ``most`` times its size.

    ``sizes`` has one row for each source with source_size. Sources take the weights in turn, in
    code point order, null last; what a full source cannot take goes to the others by weight.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    rows = stored(sizes.withColumn("weight", F.element_at(cycle, (place % len(weights) + 1).cast("int"))))
    total = share * float(rows.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:  # words per unit of weight; it only rises, and each round fills at least one more source
        limit = F.col("source_size") * F.lit(float(most))
        capped = F.col("weight") * F.lit(level) >= limit
        state = rows.agg(F.sum(F.when(capped, limit)).alias("held"), F.sum(F.when(~capped, F.col("weight"))).alias("open"),
                         F.count_if(capped).alias("full")).first()
        if state.full == full or not state.open:
            return rows.withColumn("target", F.least(F.col("weight") * F.lit(level), limit) if state.open else limit)
        full, level = state.full, (total - (state.held or 0.0)) / state.open


def balanced_rates(docs: DataFrame, targets: DataFrame, most: float = MOST_COPIES, steps: int = 60,
                   tolerance: float = 1e-9) -> DataFrame:
    """Add to ``docs`` (source, size, base) the tilted rate that brings each source to its target.

    A rate is at most ``most``; a source whose target needs that of every document gets it. Documents of equal size and
    base rate share their rate, so they are counted first; the multipliers, per mean size of the source's words, stay
    distributed, one row for each source. A Newton step that leaves the interval known to hold the multiplier is
    replaced by its middle.
    """
    groups = stored(docs.filter("size > 0").groupBy("source", "base", "size").agg(F.count("*").alias("n")))
    scales = groups.groupBy(F.col("source").alias("of")).agg(
        (F.sum(F.col("n") * F.col("size") * F.col("size")) / F.sum(F.col("n") * F.col("size"))).alias("scale"),
        F.sum(F.col("n") * F.col("size")).alias("words"))
    named = targets.select(F.col("source").alias("source_name"), "target")
    full = F.col("target") >= most * F.col("words") * (1 - 1e-12)
    tilt = stored(scales.join(named, F.col("of").eqNullSafe(F.col("source_name"))).select(
        "of", "scale", "target", full.alias("full"), F.lit(0.0).alias("tilt"), F.lit(-1e6).alias("low"), F.lit(1e6).alias("high")))
    exponent = F.least(F.lit(700.0), F.col("tilt") * F.col("size") / F.col("scale"))
    rate = F.when(F.col("full"), F.lit(float(most))).otherwise(F.least(F.lit(float(most)), F.col("base") * F.exp(exponent)))
    for _ in range(steps):
        words = F.col("n") * F.col("size") * rate
        state = groups.join(tilt, F.col("source").eqNullSafe(F.col("of"))).groupBy(*tilt.columns).agg(
            F.sum(words).alias("taken"), F.sum(F.when(rate < most, words * F.col("size") / F.col("scale")).otherwise(0.0)).alias("slope"))
        over = F.col("taken") > F.col("target")
        state = state.withColumns({"low": F.when(over, F.col("low")).otherwise(F.col("tilt")),
                                   "high": F.when(over, F.col("tilt")).otherwise(F.col("high"))})
        # Steps are taken on the logarithm of the words, which is closer to a straight line.
        newton = F.col("tilt") + F.log(F.col("target") / F.col("taken")) * F.col("taken") / F.col("slope")
        middle = F.when(F.col("high") == 1e6, 2 * F.abs("tilt") + 1).when(F.col("low") == -1e6, -2 * F.abs("tilt") - 1).otherwise(
            (F.col("low") + F.col("high")) / 2)
        good = (F.col("slope") > 0) & (F.col("taken") > 0) & (F.col("target") > 0) & (newton > F.col("low")) & (newton < F.col("high"))
        off = F.when(F.col("full"), 0.0).otherwise(F.abs(F.col("target") - F.col("taken")) / (F.col("target") + 1))
        state = stored(state.withColumn("off", off).withColumn("next", F.when(F.col("off") <= tolerance, F.col("tilt")).when(good, newton).otherwise(middle)))
        tilt = state.select("of", "scale", "target", "full", F.col("next").alias("tilt"), "low", "high")
        if not (state.agg(F.max("off")).first()[0] or 0) > tolerance:
            break
    everything = docs.join(named, F.col("source").eqNullSafe(F.col("source_name"))).drop("source_name")
    return everything.join(tilt.drop("target"), F.col("source").eqNullSafe(F.col("of")), "left").withColumn(
        "rate", F.when(F.col("size") > 0, rate).otherwise(0.0)).drop("of", "scale", "full", "tilt", "low", "high")


def copies(rates: DataFrame, together: int = ROUNDED_TOGETHER) -> DataFrame:
    """Round each document's rate up or down to whole copies so that the words come out right.

    Documents of a source are dealt by a hash of their id into groups of about ``together``. In a
    group, the words still owed decide each document's rounding, from the longest to the shortest,
    so that what remains is a fraction of a short document.
    """
    counts = rates.groupBy("source").agg(F.count("*").alias("held")).withColumnRenamed("source", "of")
    dealt = rates.join(counts, F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "size"), F.ceil(F.col("held") / together))).drop("of", "held")

    def each(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable")
        owed, taken = 0.0, []
        for size, rate in zip(group["size"], group["rate"]):
            owed += size * rate
            whole = int(np.clip(np.rint(owed / size) if size else 0, np.floor(rate), np.ceil(rate)))
            taken.append(size * whole)
            owed -= size * whole
        return group.assign(taken=np.array(taken, dtype=np.int64))[["doc_id", "source", "size", "target", "taken"]]

    return dealt.groupBy("source", "part").applyInPandas(
        each, "doc_id bigint, source string, size bigint, target double, taken bigint")


def mix(docs: DataFrame, weights=(3, 1, 2), share: float = 1.5) -> DataFrame:
    """Words that a mix of all sources takes from every document.

    Returns doc_id, size (words of the text, 0 if null), source_size, target (of the source) and taken
    (size times copies, so at most twice the size) for every row; a null source is a source of its own.
    """
    sized = stored(docs.select(F.col("doc_id").cast("bigint"), F.col("source").cast("string"), F.coalesce(
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint").alias("size"), F.lit(1.0).alias("base")))
    sizes = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    rates = balanced_rates(sized, source_targets(sizes, weights, share))
    return copies(rates).join(sizes.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", "taken")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents: sources weigh 3, 1 and 2 in turn and share 150% of all words."""
    return mix(read(spark, data_dir, "documents"))
