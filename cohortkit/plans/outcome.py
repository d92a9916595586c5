"""How good the study's outcome is: ways of scoring symptoms against the clinicians' own scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions import cleaning as C
from cohortkit.operators.rollup import latest_per_key
from cohortkit.plans.patients import LATEST_STAY_VERSIONS_SQL
from cohortkit.sources.tables import STAY_SYMPTOMS, read_stays

CLINICAL_SCORES = ["cgis_adm", "cgis_dis", "gaf_lv"]


def unbroken_symptoms(symptoms: list[str]) -> Column:
    """How many symptoms are set, in order, before the first that is not."""
    start = F.struct(F.lit(0).alias("length"), F.lit(True).alias("unbroken"))

    def step(found: Column, symptom: Column) -> Column:
        unbroken = found["unbroken"] & (symptom != 0)
        return F.struct((found["length"] + unbroken.cast("int")).alias("length"), unbroken.alias("unbroken"))

    return C.row_fold(symptoms, start, step, lambda found: found["length"])


def highest_symptom(symptoms: list[str]) -> Column:
    """Number of the highest symptom that is set, 0 if none is."""
    return F.greatest(F.lit(0), *[F.when(C.is_set(name), i) for i, name in enumerate(symptoms, 1)])


def _mean_rank(column: str, pair: list[str]) -> Column:
    """Rank of a value among all rows of its pair, equal values sharing the mean, from cells with ``n`` rows."""
    lower = Window.partitionBy(*pair).orderBy(column).rangeBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("n").over(lower), F.lit(0)) + (F.sum("n").over(Window.partitionBy(*pair, column)) + 1) / 2


def severity_measure_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank correlation of three severity measures with each clinical score, over the latest version of every stay.

    Stays are counted per pair of values first, so ranks are taken over a few cells instead of all stays.
    """
    stays = latest_per_key(read_stays(spark, data_dir), "stay_id", "recorded_at").dropna(subset=STAY_SYMPTOMS)
    measures = {"sum": C.row_sum(STAY_SYMPTOMS), "highest": highest_symptom(STAY_SYMPTOMS), "unbroken": unbroken_symptoms(STAY_SYMPTOMS)}
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.lit(s).alias("score"), value.alias("x"), F.col(s).alias("y"))
                      for m, value in measures.items() for s in CLINICAL_SCORES])
    # Stays without a score are counted as 0 rows, which keeps pairs that have no other.
    cells = stays.select(F.inline(pairs)).groupBy("measure", "score", "x", "y").agg(F.count("y").alias("n"))
    pair = ["measure", "score"]
    ranked = cells.select(*pair, "n", *[_mean_rank(c, pair).alias(r) for c, r in (("x", "p"), ("y", "q"))],
                          ((F.sum("n").over(Window.partitionBy(*pair)) + 1) / 2).alias("middle"))
    p, q = F.col("p") - F.col("middle"), F.col("q") - F.col("middle")
    spread = F.sqrt(F.sum(F.col("n") * p * p) * F.sum(F.col("n") * q * q))
    return ranked.groupBy(*pair).agg(F.sum("n").alias("n_stays"),
                                     F.when(spread > 0, F.sum(F.col("n") * p * q) / spread).alias("correlation"))


_MEASURES_SQL = """
SELECT *, symptom_1 + symptom_2 + symptom_3 AS "sum",
  CASE WHEN symptom_3 <> 0 THEN 3 WHEN symptom_2 <> 0 THEN 2 WHEN symptom_1 <> 0 THEN 1 ELSE 0 END AS highest,
  CASE WHEN symptom_1 = 0 THEN 0 WHEN symptom_2 = 0 THEN 1 WHEN symptom_3 = 0 THEN 2 ELSE 3 END AS unbroken
FROM (""" + LATEST_STAY_VERSIONS_SQL + """) WHERE symptom_1 + symptom_2 + symptom_3 IS NOT NULL"""

_PAIR_SQL = """
SELECT '{m}' AS measure, '{s}' AS score, count(*) AS n_stays,
  CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(p, q) END AS correlation
FROM (SELECT "{m}" AS x, {s} AS y, rank() OVER (ORDER BY "{m}") + count(*) OVER (PARTITION BY "{m}") / 2 AS p,
        rank() OVER (ORDER BY {s}) + count(*) OVER (PARTITION BY {s}) / 2 AS q
      FROM stays_measured WHERE {s} IS NOT NULL)"""

SEVERITY_MEASURE_CHECK_SQL = f"WITH stays_measured AS ({_MEASURES_SQL})" + " UNION ALL ".join(
    _PAIR_SQL.format(m=m, s=s) for m in ("sum", "highest", "unbroken") for s in CLINICAL_SCORES)
