from pyspark.sql import functions as F

from funnelscope.plans.journeys import build_journeys, split_events
from funnelscope.sources.tables import table_path
from funnelscope.streaming import journeys


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_batches_in_any_order_give_the_journeys_of_the_whole_log(spark, odd_dir, out_dir):
    events = spark.read.parquet(table_path(odd_dir, "events"))
    table, checkpoint = f"{out_dir}/table", f"{out_dir}/checkpoint"
    # later events of a user land before earlier ones, and a part of them twice
    parts = [events.where("event_id % 3 = 2"), events.where("event_id % 3 = 0"), events.where("event_id % 3 = 1 or event_id % 30 = 0")]
    arrived = None
    for part in parts:
        part.coalesce(2).write.mode("append").parquet(f"{out_dir}/landing")
        arrived = part if arrived is None else arrived.union(part)
        query = journeys.start_journey_stream(spark, f"{out_dir}/landing", table, checkpoint, max_files=1)
        query.awaitTermination()  # and the next round starts from the checkpoint
        assert rows(journeys.current_journeys(spark, table)) == rows(build_journeys(split_events(arrived)[0]))
    everything = rows(build_journeys(split_events(events)[0]))
    assert rows(journeys.current_journeys(spark, table)) == everything and everything
    bad = spark.read.parquet(f"{table}/quarantine")
    assert bad.count() == split_events(arrived)[1].count() and bad.where(F.col("reason").isNull()).count() == 0


def test_a_batch_run_again_counts_once(spark, small_dir, out_dir):
    events = spark.read.parquet(table_path(small_dir, "events"))
    write = journeys._write_batch(out_dir, 24, 8)
    write(events, 0)
    once = rows(journeys.current_journeys(spark, out_dir))
    write(events, 0)
    assert rows(journeys.current_journeys(spark, out_dir)) == once == rows(build_journeys(split_events(events)[0]))
