import datetime as dt
import functools
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from funnelscope.plans.experiments import monthly_summary, valid_exposures
from funnelscope.plans.segmentation import split_lines, ticket_items
from funnelscope.streaming.exposures import ab_exposure_stream_monthly, current_monthly, start_monthly_stream
from funnelscope.streaming.tickets import current_ticket_items, start_ticket_stream

RAW = "id bigint, date string, Variant string, purchase_TF boolean, logged_at timestamp"
LINES = "ticket_id bigint, order_timestamp string, location int, item_name string, item_count int, lat double, long double"


def _write_file(spark, df, path):
    """Write ``df`` as one Parquet file, as an upstream system would drop it."""
    table = pa.Table.from_pandas(df.toPandas(), preserve_index=False)
    pq.write_table(table, path)


def _exposure_files(spark, folder):
    # Made-up exposures in arrival files; the third holds late and replayed rows.
    files = [
        [(1, "2020-07-30", "A", True, dt.datetime(2020, 7, 30)), (2, "2020-07-31", "A", False, dt.datetime(2020, 7, 31))],
        [(3, "2020-08-02", "B", True, dt.datetime(2020, 8, 2)), (4, "2020-08-03", " a", None, dt.datetime(2020, 8, 3))],
        [(5, "2020-07-31", "B", True, dt.datetime(2020, 8, 30)), (3, "2020-08-02", "B", True, dt.datetime(2020, 8, 2)),
         (6, "2020/08/01", "A", True, dt.datetime(2020, 8, 30))],
        # a date far ahead must not make later rows count as too late
        [(7, "2030-01-01", "A", False, dt.datetime(2020, 8, 31))],
        [(8, "2020-08-04", "B", True, dt.datetime(2020, 9, 1))],
    ]
    return [spark.createDataFrame(rows, RAW) for rows in files]


def test_exposure_stream_restarts_without_loss(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    src, out, ckpt = (os.path.join(base, p) for p in ("src", "out", "ckpt"))
    os.makedirs(src)
    parts = _exposure_files(spark, src)
    for k, df in enumerate(parts[:2]):
        _write_file(spark, df, os.path.join(src, f"part{k}.parquet"))
    start_monthly_stream(spark, src, out, ckpt, max_files=1).awaitTermination()
    first = {(r["month"], r["variant"]): r["num_exposures"] for r in current_monthly(spark, out).collect()}
    assert first == {(7, "A"): 2, (8, "B"): 1, (8, "A"): 1}
    for k, df in enumerate(parts[2:], 2):
        _write_file(spark, df, os.path.join(src, f"part{k}.parquet"))
        start_monthly_stream(spark, src, out, ckpt, max_files=1).awaitTermination()
    # a rerun with nothing new changes nothing
    start_monthly_stream(spark, src, out, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in current_monthly(spark, out).collect())
    whole = functools.reduce(DataFrame.unionByName, parts)
    expected = sorted(tuple(r) for r in monthly_summary(valid_exposures(whole)).collect())
    assert got == expected


def test_ticket_stream_upserts_late_lines(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    src, out, ckpt = (os.path.join(base, p) for p in ("src", "out", "ckpt"))
    os.makedirs(src)
    batches = [
        [(1, "2019-01-01 12:00:00", 1, "soup", 2, 1.0, 2.0), (2, "2019-01-01 13:00:00", 2, "wrap", 1, 3.0, 4.0)],
        [(1, "2019-01-01 12:00:00", 1, "soup", 1, 1.0, 2.0), (3, "bad", 2, "wrap", 1, 3.0, 4.0)],
        [(2, "2019-01-01 13:00:00", 2, "wrap", 1, 3.0, 4.0), (1, "2019-01-01 12:00:00", 1, "juice", 4, 1.0, 2.0)],
    ]
    frames = [spark.createDataFrame(b, LINES) for b in batches]
    _write_file(spark, frames[0], os.path.join(src, "a.parquet"))
    start_ticket_stream(spark, src, out, ckpt).awaitTermination()
    for k, df in enumerate(frames[1:]):
        _write_file(spark, df, os.path.join(src, f"b{k}.parquet"))
    start_ticket_stream(spark, src, out, ckpt, max_files=1, fold_every=2).awaitTermination()
    got = sorted(tuple(r) for r in current_ticket_items(spark, out).collect())
    whole = frames[0].unionByName(frames[1]).unionByName(frames[2])
    expected = sorted(tuple(r) for r in ticket_items(split_lines(whole)[0]).collect())
    assert got == expected
    assert {(r[0], r[1]): r[2] for r in got}[(1, "soup")] == 3
    assert os.path.isdir(os.path.join(out, "partials", "folded=true", "batch_id=1"))


def test_streams_read_a_table_stored_as_file_or_folder(spark, small_dir):
    for folder in (False, True):
        base = tempfile.mkdtemp(prefix="stream-test-")
        table = spark.read.parquet(os.path.join(small_dir, "ab_trial.parquet"))
        if folder:
            table.repartition(3).write.parquet(os.path.join(base, "ab_trial.parquet"))
        else:
            os.symlink(os.path.join(small_dir, "ab_trial.parquet"), os.path.join(base, "ab_trial.parquet"))
        got = ab_exposure_stream_monthly(spark, base).collect()
        assert sorted(got) == sorted(monthly_summary(valid_exposures(table)).collect())
