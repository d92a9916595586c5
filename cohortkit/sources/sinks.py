"""Plain Parquet outputs that are complete whenever they can be seen.

A table is written beside its place and moved there once Spark has finished it, so a failed run leaves no half-written
table, and a folder that exists needs no further proof that it is whole. Nothing is deleted: a table that is replaced
is moved aside under a name that readers of its parent folder skip. Moving a folder must be one step in the file system,
as in HDFS; on an object store use a table format instead.
"""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def _place(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """The file system of a path, and the path as it knows it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def _beside(path: str, purpose: str) -> str:
    """A fresh name next to ``path`` that readers of the parent folder skip."""
    parent, slash, name = path.rstrip("/").rpartition("/")
    # With an equals sign, readers would take the folder for a partition in spite of the underscore.
    return f"{parent}{slash}_{purpose}-{name.replace('=', '-')}-{uuid.uuid4().hex[:12]}"


def _move(spark: SparkSession, source: str, target: str) -> None:
    files, place = _place(spark, target)
    files.mkdirs(place.getParent())
    if not files.rename(_place(spark, source)[1], place):
        raise OSError(f"could not move {source} to {target}")


def table_exists(spark: SparkSession, path: str) -> bool:
    files, place = _place(spark, path)
    return files.exists(place)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the Parquet table at ``path``, in place of an earlier one, and read it back.

    The earlier table stays beside the new one as ``_replaced-<name>-<number>``. A folder that holds anything but a
    table is refused.
    """
    spark = df.sparkSession
    files, place = _place(spark, path)
    earlier = files.exists(place)
    if earlier:
        names = [entry.getPath().getName() for entry in files.listStatus(place)]
        if not all(name.startswith(("part-", "_SUCCESS", ".part-", "._SUCCESS")) for name in names):
            raise ValueError(f"{path} holds more than a table; choose another output path")
    fresh = _beside(path, "new")
    df.write.parquet(fresh)
    if earlier:
        _move(spark, path, _beside(path, "replaced"))
    _move(spark, fresh, path)
    return spark.read.schema(df.schema).parquet(path)


def write_once(df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path`` unless a whole table is there, so that a batch run twice counts once."""
    if not table_exists(df.sparkSession, path):
        fresh = _beside(path, "new")
        df.write.parquet(fresh)
        _move(df.sparkSession, fresh, path)


def require_own_output(spark: SparkSession, path: str, checkpoint_path: str) -> None:
    """Stop a stream that would number its batches anew on an output that already holds batches.

    Batches are written under their number. A new checkpoint folder starts again at zero, so its
    first batches would be taken for replays and skipped.
    """
    if not table_exists(spark, path):
        return
    try:
        spark.read.text(f"{checkpoint_path.rstrip('/')}/metadata")
    except AnalysisException:
        raise ValueError(f"the table at {path} belongs to another checkpoint folder than {checkpoint_path}; "
                         "go on with that folder or write to a new path") from None
