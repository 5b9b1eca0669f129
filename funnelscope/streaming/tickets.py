"""Maintain the ticket-item table while ticket lines stream in.

Lines of one ticket may arrive apart and arbitrarily late, so a stateful
aggregate would have to keep every ticket forever.  Instead each micro-batch
reduces its own valid lines to partial sums per (ticket, item) and writes them
to ``<output>/partials/folded=false/batch_id=<n>``; invalid lines go to
``<output>/quarantine/batch_id=<n>``.  Every ``FOLD_EVERY`` batches all sums so far are
folded into one snapshot, ``folded=true/batch_id=<n>``.  The table is the latest
snapshot plus the batches after it (:func:`current_ticket_items`), summed per key, which
upserts late lines into their ticket's row.  A replayed batch overwrites its own folders,
so restarts neither lose nor double count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from funnelscope.plans.segmentation import split_lines, ticket_items
from funnelscope.session import run_dir
from funnelscope.sources.tables import SCHEMAS, source_pattern, table_path

KEYS = ["ticket_id", "item_name"]
FOLD_EVERY = 20


def read_line_stream(
    spark: SparkSession, source: str, max_files: int | None = None
) -> DataFrame:
    """Ticket lines from a Parquet file or from files landing in a folder."""
    reader = spark.readStream.schema(SCHEMAS["transactions"])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_pattern(source))


def _write_batch(output_dir: str, fold_every: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        valid, quarantine = split_lines(batch)
        ticket_items(valid).write.mode("overwrite").parquet(
            f"{output_dir}/partials/folded=false/batch_id={batch_id}"
        )
        quarantine.write.mode("overwrite").parquet(f"{output_dir}/quarantine/batch_id={batch_id}")
        if (batch_id + 1) % fold_every == 0:
            so_far = _sums(batch.sparkSession, output_dir, batch_id)
            so_far.write.mode("overwrite").parquet(f"{output_dir}/partials/folded=true/batch_id={batch_id}")

    return write


def start_ticket_stream(
    spark: SparkSession,
    source: str,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files: int | None = None,
    fold_every: int = FOLD_EVERY,
) -> StreamingQuery:
    lines = read_line_stream(spark, source, max_files)
    writer = lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        _write_batch(output_dir, fold_every)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def merge_partials(partials: DataFrame) -> DataFrame:
    """One row per (ticket, item): counts summed over every batch, ticket columns kept."""
    return partials.groupBy(*KEYS).agg(
        F.sum("item_count").cast("long").alias("item_count"),
        F.max("order_time").alias("order_time"),
        F.max("location").alias("location"),
        F.max("lat").alias("lat"),
        F.max("long").alias("long"),
    )


def _sums(spark: SparkSession, output_dir: str, new_snapshot: int | None = None) -> DataFrame:
    """The latest snapshot and the batches after it, summed.

    ``new_snapshot`` is the batch whose snapshot is about to be written; one that an
    earlier attempt left there is not read.
    """
    parts = spark.read.parquet(f"{output_dir}/partials")
    folded, batch = F.col("folded").cast("boolean"), F.col("batch_id")
    complete = parts.where(folded if new_snapshot is None else folded & (batch < new_snapshot))
    last = complete.agg(F.max("batch_id")).first()[0]
    last = -1 if last is None else last
    return merge_partials(parts.where((folded & (batch == last)) | (~folded & (batch > last))))


def current_ticket_items(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current ticket-item table."""
    return _sums(spark, output_dir)


def transactions_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming ticket-item ingest over the lines in ``data_dir`` and read the table."""
    out = run_dir(spark, "transactions_stream_ingest")
    query = start_ticket_stream(spark, table_path(data_dir, "transactions"), f"{out}/table", f"{out}/checkpoint")
    query.awaitTermination()
    return current_ticket_items(spark, f"{out}/table")
