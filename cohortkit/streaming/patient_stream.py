"""Keep the patient table current while stays arrive as a stream.

Stays are rolled up per patient id by Spark's streaming aggregation: its state
store keeps, per id, the running maxima and the sums and counts behind the
means, so late rows and re-exports simply update their id. In update mode each
micro-batch emits the ids it changed; ``foreachBatch`` joins those to the
registrations (a static table) and writes them as plain Parquet in a folder named
by the batch. The patient table is the latest row of every id.

Exactly once: the state and the source progress live in the checkpoint folder,
and a batch replayed after a restart finds its folder written and is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortkit.operators.rollup import rollup
from cohortkit.plans.patients import AS_OF_YEAR, PATIENT_AGGREGATES, PATIENT_COLUMNS, clean_demographics, stay_values
from cohortkit.sources import sinks
from cohortkit.sources.tables import STAYS_SCHEMA


def start_patient_features_stream(spark: SparkSession, stays_source: str, demographics: DataFrame,
                                  table_path: str, checkpoint_path: str, available_now: bool = True,
                                  as_of_year: int = AS_OF_YEAR) -> StreamingQuery:
    """Start the stream: stays Parquet files landing in ``stays_source`` update the table at ``table_path``."""
    sinks.require_own_output(spark, table_path, checkpoint_path)
    stays = spark.readStream.schema(STAYS_SCHEMA).parquet(stays_source)
    per_id = rollup(stay_values(stays.where(F.col("id").isNotNull())), "id", PATIENT_AGGREGATES)
    registrations = clean_demographics(demographics, as_of_year).groupBy(F.col("patient_id").alias("id")).agg(
        F.collect_set(F.struct("gender", "race", "age_years")).alias("registrations"))

    def write(changed: DataFrame, batch_id: int) -> None:
        sinks.write_once(changed.join(registrations, "id"), f"{table_path}/batch={batch_id}")

    writer = per_id.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_patients(spark: SparkSession, table_path: str) -> DataFrame:
    """The patient table as of the last batch: the latest row of every id, once per registration."""
    batches = spark.read.parquet(table_path)
    latest = batches.groupBy("id").agg(F.max_by(F.struct(*[c for c in batches.columns if c not in ("id", "batch")]), "batch").alias("row"))
    return latest.select("id", "row.*").select("*", F.inline("registrations")).select(*PATIENT_COLUMNS)
