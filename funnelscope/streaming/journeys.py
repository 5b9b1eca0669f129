"""Keep customer journeys current while site events stream in.

An event may arrive at any time after it happened, and can then extend, split, join or
renumber journeys that were written before.  So every micro-batch stores its valid events in
``<output>/events/batch_id=<n>``, by bucket of users, and builds the journeys of the buckets
it touched anew from all their events so far.  They replace those buckets of
``<output>/journeys``.  A batch that is run again overwrites its own events, so restarts
neither lose nor double count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from funnelscope.plans.journeys import GAP_HOURS, build_journeys, split_events
from funnelscope.session import run_dir
from funnelscope.sources.tables import source_pattern, table_path

EVENTS = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"
JOURNEYS = (
    "user_id bigint, journey int, started timestamp_ntz, ended timestamp_ntz, converted boolean, "
    "path array<string>, n_touches int, bucket int"
)
BUCKETS = 64


def _write_batch(output_dir: str, gap_hours: float, buckets: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        valid, quarantine = split_events(batch)
        quarantine.write.mode("overwrite").parquet(f"{output_dir}/quarantine/batch_id={batch_id}")
        bucket = F.pmod(F.xxhash64("user_id"), F.lit(buckets)).cast("int")
        by_bucket = valid.withColumn("bucket", bucket).repartition("bucket")
        by_bucket.write.mode("overwrite").partitionBy("bucket").parquet(f"{output_dir}/events/batch_id={batch_id}")

        events = spark.read.schema(f"{EVENTS}, batch_id bigint, bucket int").parquet(f"{output_dir}/events")
        touched = [r.bucket for r in events.where(F.col("batch_id") == batch_id).select("bucket").distinct().collect()]
        if touched:
            so_far = events.where(F.col("bucket").isin(touched)).drop("batch_id", "bucket")
            journeys = build_journeys(so_far, gap_hours).withColumn("bucket", bucket).repartition("bucket")
            writer = journeys.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy("bucket").parquet(f"{output_dir}/journeys")

    return write


def start_journey_stream(
    spark: SparkSession,
    source: str,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files: int | None = None,
    gap_hours: float = GAP_HOURS,
    buckets: int = BUCKETS,
) -> StreamingQuery:
    """Start the stream over events in a Parquet file, or in files landing in a folder.

    ``buckets`` may not change while ``output_dir`` is in use.
    """
    reader = spark.readStream.schema(EVENTS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    writer = reader.parquet(source_pattern(source)).writeStream.option("checkpointLocation", checkpoint_dir)
    writer = writer.foreachBatch(_write_batch(output_dir, gap_hours, buckets))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def current_journeys(spark: SparkSession, output_dir: str) -> DataFrame:
    """The journeys of all events that have arrived."""
    return spark.read.schema(JOURNEYS).parquet(f"{output_dir}/journeys").drop("bucket")


def journey_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the journey stream over the events in ``data_dir`` and read the table."""
    out = run_dir(spark, "journey_stream_job")
    query = start_journey_stream(spark, table_path(data_dir, "events"), f"{out}/table", f"{out}/checkpoint")
    query.awaitTermination()
    return current_journeys(spark, f"{out}/table")
