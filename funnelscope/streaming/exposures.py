"""Keep the monthly exposure summary current while exposures stream in.

The aggregate is stateful (update mode) and has no watermark: its state is one row per
month and variant, so it stays small, and a row counts however late it arrives.

Each micro-batch's updated rows (full running totals) go to
``<output>/updates/batch_id=<n>``; the current table is, per key, the row from
the highest batch id (:func:`current_monthly`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from funnelscope.functions.columns import safe_div
from funnelscope.plans.experiments import split_exposures
from funnelscope.session import run_dir
from funnelscope.sources.tables import SCHEMAS, source_pattern, table_path

KEYS = ["year", "month", "variant"]


def read_exposure_stream(
    spark: SparkSession, source: str, max_files: int | None = None
) -> DataFrame:
    """Exposures from a Parquet file or from files landing in a folder, with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS["ab_trial"])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_pattern(source))


def monthly_counts(stream: DataFrame) -> DataFrame:
    """Running exposures and bookings per (month, variant) of a stream of raw rows."""
    valid, _ = split_exposures(stream)
    month = F.to_timestamp(F.trunc("exposure_date", "month"))
    return (
        valid.withColumn("month_start", month)
        .groupBy("month_start", "variant")
        .agg(
            F.count("id").alias("num_exposures"),
            F.count_if("purchase").alias("num_bookings"),
        )
    )


def _write_batch(output_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            F.year("month_start").alias("year"),
            F.month("month_start").alias("month"),
            "variant",
            "num_exposures",
            "num_bookings",
        )
        rows.write.mode("overwrite").parquet(f"{output_dir}/updates/batch_id={batch_id}")

    return write


def start_monthly_stream(
    spark: SparkSession,
    source: str,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Start the streaming summary; ``available_now`` processes what is there and stops."""
    counts = monthly_counts(read_exposure_stream(spark, source, max_files))
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_write_batch(output_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_monthly(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current summary: per (year, month, variant) the most recent update."""
    updates = spark.read.parquet(f"{output_dir}/updates")
    w = Window.partitionBy(*KEYS).orderBy(F.col("batch_id").desc())
    latest = updates.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return latest.select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        "variant",
        "num_exposures",
        "num_bookings",
        safe_div(F.col("num_bookings"), F.col("num_exposures")).alias("conv_rate"),
    )


def ab_exposure_stream_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming monthly summary over the exposures in ``data_dir`` and read it."""
    out = run_dir(spark, "ab_exposure_stream_monthly")
    query = start_monthly_stream(spark, table_path(data_dir, "ab_trial"), f"{out}/table", f"{out}/checkpoint")
    query.awaitTermination()
    return current_monthly(spark, f"{out}/table")
