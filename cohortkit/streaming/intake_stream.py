"""Continuous loading of stay files as their lines land in the intake folder.

The intake lines arrive as a stream of Parquet files holding ``(file_name,
line_no, line)`` rows, in any batches, with each file's header line arriving no
later than its other lines. Each micro-batch is parsed, typed and validated by
the same rules as the batch load (:mod:`cohortkit.sources.intake`). It adds the
headers it brings to a table with one row per file, which later batches read.

Exactly once: every write of a micro-batch goes to a folder named by the batch
(:mod:`cohortkit.sources.sinks`). Spark replays the last batch after a restart
with the same number and the same files, and the replay finds its folders
written, so no line is lost or repeated. Source progress lives in the query's
checkpoint folder.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cohortkit.sources import intake, sinks
from cohortkit.sources.folder import number_lines, raw_lines
from cohortkit.sources.intake import (DEFAULT_SUFFIX, REGISTRATION_FIELDS, REGISTRATION_MARKER, STAY_FIELDS,
                                      STAY_MARKER)
from cohortkit.sources.tables import INTAKE_LINES_SCHEMA


def _typed_schema(fields) -> T.StructType:
    kinds = {"int": T.IntegerType(), "bigint": T.LongType(), "required_bigint": T.LongType(),
             "double": T.DoubleType(), "date": T.StringType(), "text": T.StringType()}
    return T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType()),
                         T.StructField("reason", T.StringType())]
                        + [T.StructField(n, kinds[k]) for n, k in fields])


STAY_LINES_SCHEMA = _typed_schema(STAY_FIELDS)


def _process_batch(output_path: str, marker: str, fields, suffix: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        selected = intake.with_suffix(batch, suffix).persist(StorageLevel.MEMORY_AND_DISK)
        # Headers are written before lines, so a replay after a crash between the two goes on to the lines.
        sinks.write_once(selected.where(F.col("line_no") == 1), f"{output_path}/headers/batch={batch_id}")
        headers = batch.sparkSession.read.schema(INTAKE_LINES_SCHEMA).parquet(f"{output_path}/headers")
        body = selected.where(F.col("line_no") > 1)
        typed = intake.typed_lines(headers.select(*body.columns).unionByName(body), marker, fields, suffix)
        sinks.write_once(typed, f"{output_path}/lines/batch={batch_id}")
        selected.unpersist()

    return process


def start_intake_stays_stream(spark: SparkSession, source_dir: str, output_path: str, checkpoint_path: str,
                              available_now: bool = True, suffix: str = DEFAULT_SUFFIX,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stay-file stream over ``source_dir`` (Parquet files of intake lines).

    With ``available_now`` the query processes what has landed and stops;
    otherwise it keeps running on a processing-time trigger.
    """
    sinks.require_own_output(spark, f"{output_path}/lines", checkpoint_path)
    reader = spark.readStream.schema(INTAKE_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(source_dir)
    writer = (lines.writeStream.foreachBatch(_process_batch(output_path, STAY_MARKER, STAY_FIELDS, suffix))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _process_folder_batch(output_path: str, suffix: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        lines = number_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
        registrations = intake.typed_lines(lines, REGISTRATION_MARKER, REGISTRATION_FIELDS, suffix)
        for name, table in (("registration_quarantine", intake.rejected(registrations)),
                            ("registrations", intake.accepted(registrations)),
                            ("lines", intake.typed_lines(lines, STAY_MARKER, STAY_FIELDS, suffix))):
            sinks.write_once(table, f"{output_path}/{name}/batch={batch_id}")
        lines.unpersist()

    return process


def start_intake_folder_stream(spark: SparkSession, folder: str, output_path: str, checkpoint_path: str,
                               available_now: bool = True, suffix: str = DEFAULT_SUFFIX) -> StreamingQuery:
    """Load stay and registration CSV files as they land in a real folder.

    The file source hands each new file to one micro-batch whole, so its header
    and lines are numbered, routed, parsed and validated together, with the same
    rules as the batch load. Stay lines (accepted and quarantined) go to
    ``<output_path>/lines`` (read them with :func:`stream_accepted` and
    :func:`stream_quarantine`); registrations and their quarantine get tables of
    their own.
    """
    sinks.require_own_output(spark, f"{output_path}/lines", checkpoint_path)
    lines = raw_lines(spark, folder, suffix, stream=True)
    writer = (lines.writeStream.foreachBatch(_process_folder_batch(output_path, suffix))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stream_lines(spark: SparkSession, output_path: str) -> DataFrame:
    """Every typed line the stream has written (``reason`` null when accepted)."""
    return spark.read.schema(STAY_LINES_SCHEMA).parquet(f"{output_path}/lines").select(*STAY_LINES_SCHEMA.fieldNames())


def stream_accepted(spark: SparkSession, output_path: str) -> DataFrame:
    """Accepted stay rows, as :func:`cohortkit.plans.intake_jobs.intake_stays` returns them."""
    return intake.accepted(stream_lines(spark, output_path))


def stream_quarantine(spark: SparkSession, output_path: str) -> DataFrame:
    """Rejected stay-file lines with their reason."""
    return intake.rejected(stream_lines(spark, output_path))
