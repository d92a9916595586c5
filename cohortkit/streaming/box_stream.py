"""Keep box-plot statistics of stays current while stays arrive as a stream.

Each micro-batch is reduced to one quantile sketch per measure, treatment and severity, written to a folder named by the
batch. Statistics merge the sketches, so no stay is read twice and a batch replayed after a restart counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortkit.operators import profile
from cohortkit.plans.cohort import treatment_type
from cohortkit.plans.course import STAY_TREATMENTS
from cohortkit.plans.patients import stay_values
from cohortkit.sources import sinks
from cohortkit.sources.tables import STAYS_SCHEMA

STAY_MEASURES = ["gaf_lv", "ips_duration", "cgis_change", "bmi"]
GROUPS = ["measure", "treatment_type", "symptom_severity"]


def stay_measures(stays: DataFrame) -> DataFrame:
    """Measures of stays in long form, with the treatment ('none' without one) and severity of the stay."""
    values = stay_values(stays).withColumn("treatment_type", F.coalesce(treatment_type(STAY_TREATMENTS), F.lit("none")))
    return profile.melt(values, GROUPS[1:], STAY_MEASURES, "measure", "value", "double")


def start_stay_box_stats_stream(spark: SparkSession, stays_source: str, output_path: str, checkpoint_path: str,
                                available_now: bool = True) -> StreamingQuery:
    """Start the stream: stays Parquet files landing in ``stays_source`` add sketches at ``output_path``."""
    sinks.require_own_output(spark, output_path, checkpoint_path)
    stays = spark.readStream.schema(STAYS_SCHEMA).parquet(stays_source)

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_once(profile.quantile_sketches(stay_measures(batch), GROUPS, "value"), f"{output_path}/batch={batch_id}")

    writer = stays.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_box_stats(spark: SparkSession, output_path: str) -> DataFrame:
    """Box-plot statistics over all stays the stream has processed."""
    return profile.box_stats_from_sketches(spark.read.parquet(output_path), GROUPS)
