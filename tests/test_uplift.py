import numpy as np
import pytest
from pyspark.sql import functions as F

from funnelscope.operators.ranking import running_totals
from funnelscope.plans import uplift
from funnelscope.sources.tables import read_table


def test_running_totals_equal_a_loop(spark):
    values = np.random.default_rng(1).permutation(5000).tolist()
    df = spark.createDataFrame([(v, v % 7) for v in values], "k int, v int").repartition(7)
    got = running_totals(df, [F.col("k").desc()], {"place": 1, "total": F.col("v")}).orderBy(F.col("k").desc()).collect()
    assert [r.place for r in got] == list(range(1, 5001))
    assert [r.total for r in got] == np.cumsum([k % 7 for k in range(4999, -1, -1)]).tolist()
    assert running_totals(df.limit(0), [F.col("k")], {"place": 1}).count() == 0


def test_a_planted_segment_is_found_on_held_out_visitors(spark, data_root, out_dir):
    people = uplift.attributes(read_table(spark, f"{data_root}/sf0.1", "subscribers")).limit(20_000)
    draw = F.rand(3)
    visitors = people.withColumns({"visitor_id": F.col("subid"), "variant": F.when(F.rand(1) < 0.5, "A").otherwise("B")})
    effect = F.when((F.col("package_type") == "lite") & (F.col("variant") == "B"), 0.1).otherwise(0.0)
    visitors = visitors.withColumn("bought", draw < 0.1 + effect).persist()
    assert visitors.where("package_type = 'lite'").count() > 1000
    uplift.fit_uplift(visitors.where("subid % 2 = 0"), f"{out_dir}/model")
    scored = uplift.score_uplift(visitors.where("subid % 2 = 1"), f"{out_dir}/model")
    means = {r.package_type: r.m for r in scored.groupBy("package_type").agg(F.avg("score").alias("m")).collect()}
    assert max(means, key=means.get) == "lite"

    curve = uplift.qini(scored).orderBy("place").collect()
    assert [r.place for r in curve] == list(range(1, len(curve) + 1))
    counts = dict.fromkeys(("nA", "nB", "bA", "bB"), 0)
    for r in curve[:3000]:
        counts[f"n{r.variant}"] += 1
        counts[f"b{r.variant}"] += r.bought
        assert r.qini == (pytest.approx(counts["bB"] - counts["bA"] * counts["nB"] / counts["nA"]) if counts["nA"] else None)
    assert curve[len(curve) // 3].qini > curve[-1].qini / 3  # better than a random order
    visitors.unpersist()


def test_job_scores_every_subscriber_and_repeats_itself(spark, small_dir, out_dir):
    first = uplift.uplift_targeting_job(spark, small_dir, f"{out_dir}/a").orderBy("place").collect()
    again = uplift.uplift_targeting_job(spark, small_dir, f"{out_dir}/b").orderBy("place").collect()
    assert first and first == again
    scores = spark.read.parquet(f"{out_dir}/a/subscriber_scores")
    assert scores.count() == read_table(spark, small_dir, "subscribers").count() and scores.where("score is null").count() == 0
    held = spark.createDataFrame([(r.visitor_id,) for r in first], "visitor_id bigint")
    sides = spark.read.parquet(f"{out_dir}/a/visitors").join(held.withColumn("held", F.lit(1)), "visitor_id", "left")
    assert sides.groupBy("subid").agg(F.count_distinct(F.coalesce("held", F.lit(0))).alias("n")).where("n > 1").count() == 0
