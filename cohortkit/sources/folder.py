"""Read a real folder of delimited text files into the intake line table.

Each file matching the name suffix (case-sensitive glob, not recursive) is read
by Spark's line reader, split only on ``\\n`` so a carriage return stays on its
line, giving the same ``(file_name, line_no, line)`` table the intake jobs work
on: routing by header, CSV parsing, typing and quarantine are identical for a
folder and for an extracted line table.

Large files are read in many splits. Line numbers are rebuilt without reading a
file whole: within a split, rows arrive in file order, so a row number inside
the split plus the number of lines in the file's earlier splits (a table with
one row per split) is the line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.sources.intake import DEFAULT_SUFFIX


def raw_lines(spark: SparkSession, folder: str, suffix: str = DEFAULT_SUFFIX, stream: bool = False) -> DataFrame:
    """Lines of the suffix-matched files with their file, split start and text (batch or stream)."""
    reader = spark.readStream if stream else spark.read
    lines = reader.option("pathGlobFilter", f"*{suffix}").option("lineSep", "\n").text(folder)
    return lines.select(F.col("_metadata.file_name").alias("file_name"),
                        F.col("_metadata.file_block_start").alias("_split"), F.col("value").alias("line"))


def number_lines(raw: DataFrame) -> DataFrame:
    """``(file_name, line_no, line)`` from ``raw_lines`` rows of a batch DataFrame.

    Rows of one split arrive in file order, so a row number within the split
    plus the lines of the file's earlier splits is the line number.
    """
    raw = raw.withColumn("_order", F.monotonically_increasing_id())
    sizes = raw.groupBy("file_name", "_split").agg(F.count(F.lit(1)).alias("_lines"))
    w_file = Window.partitionBy("file_name").orderBy("_split")
    offsets = sizes.select("file_name", "_split", (F.sum("_lines").over(w_file) - F.col("_lines")).alias("_before"))
    w_split = Window.partitionBy("file_name", "_split").orderBy("_order")
    numbered = raw.withColumn("_in_split", F.row_number().over(w_split))
    return (numbered.join(offsets, ["file_name", "_split"], "inner")
            .select("file_name", (F.col("_before") + F.col("_in_split")).cast("int").alias("line_no"), "line"))


def intake_lines_from_folder(spark: SparkSession, folder: str, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """The files of ``folder`` whose names end with ``suffix``, one row per line.

    Raises ``ValueError`` when no file name in the folder ends with the suffix.
    A final newline does not make an extra empty line.
    """
    raw = raw_lines(spark, folder, suffix)
    if not raw.select("file_name").limit(1).collect():
        raise ValueError(f"no file name in {folder} ends with {suffix!r}")
    return number_lines(raw)
