"""Helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.session import ensure_checkpoint_dir, table_path

# Lists of at most this many ids (8 bytes each) are sent to every executor; longer ones are joined by a shuffle.
BROADCAST_IDS = 500_000


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder, so that lost executors cost no recomputation."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def words(text: bytes | None) -> list[bytes]:
    """Words of UTF-8 text: runs without ASCII white space, with A-Z (only) in lower case."""
    return text.lower().split() if text else []


def remainder(key: str, divisor: int) -> Column:
    """crc32 of the id's decimal digits modulo ``divisor``: a repeatable split of rows into folds."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % F.lit(divisor)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, fold: int, held_out: int,
                    per_class: int) -> DataFrame:
    """Texts of at most ``per_class`` labelled documents of each class outside the held-out fold.

    The sample is the same in every run: the rows with the smallest hash of their id. Rows whose
    label or id is null, and labels other than 0 and 1, are not used. Returns text and y, stored.
    """
    usable = labels.select("doc_id", F.col(label).cast("int").alias("y")).filter(
        F.col("doc_id").isNotNull() & (remainder("doc_id", fold) != held_out)).distinct()
    order = F.xxhash64("doc_id")
    picked = None
    for value in (0, 1):
        part = usable.filter(F.col("y") == value).orderBy(order, "doc_id").limit(per_class)
        picked = part if picked is None else picked.unionAll(part)
    return stored(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
                  .select(F.coalesce("text", F.lit("")).alias("text"), "y"))
