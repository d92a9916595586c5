"""From raw documents to a training mix, one stage after the other.

Each stage takes (spark, docs, data_dir) and works on all that the stage before kept. All but the last
return the columns of documents; the last returns how many words the mix takes from every document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.llm.common import read
from cohortkit.llm.decontaminate import drop_contaminated
from cohortkit.llm.language import keep_recognised
from cohortkit.llm.mixing import mix
from cohortkit.llm.quality import keep_good
from cohortkit.llm.simhash import drop_near_duplicates
from cohortkit.session import scratch_path


def recognise_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which no language can be recognised."""
    return keep_recognised(docs)


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that compress like bad text."""
    return keep_good(docs, read(spark, data_dir, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_contaminated(docs, read(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Words taken from every document, so that sources reach their target weights."""
    return mix(docs)


STAGES = [
    ("language", recognise_language),
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_items),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written as Parquet and read by the next stage."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
