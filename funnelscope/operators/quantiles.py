"""Exact quantiles of any number of columns by distributed selection.

A quantile asks for the values at one or two ranks.  Each rank is bracketed between two
values of a sketch, the rows below the bracket are counted, and the bracket is narrowed in
the same way until it holds few different values.  Only those are sorted, so no task ever
holds a column.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Different values that may be sorted in one task.
SORTED_VALUES = 1_000_000
#: Steps at which a sketch is read, and its accuracy, which is finer.
STEPS = 250
ACCURACY = 2_000

BRACKET = "column_name string, p double, n bigint, below bigint, inside bigint, different bigint, low double, high double"


def _within(values: DataFrame, brackets: list[tuple]) -> DataFrame:
    """The values in each bracket; there are as many brackets as columns times probabilities."""
    table = values.sparkSession.createDataFrame(brackets, BRACKET)
    found = values.join(F.broadcast(table), "column_name")
    return found.where(F.col("value").between(F.col("low"), F.col("high")))


def _narrow(values: DataFrame, brackets: list[tuple]) -> list[tuple]:
    """Brackets around the same ranks that hold a few hundredths of the rows."""
    steps = F.percentile_approx("value", F.array(*(F.lit(i / STEPS) for i in range(STEPS + 1))), F.lit(ACCURACY))
    sketches = {
        (r.column_name, r.p): r.marks
        for r in _within(values, brackets).groupBy("column_name", "p").agg(steps.alias("marks")).collect()
    }
    closer = []
    for name, p, n, below, inside, different, _, _ in brackets:
        at = ((n - 1) * p - below) / inside * STEPS
        marks = sketches[name, p]
        low, high = marks[max(0, math.floor(at) - 1)], marks[min(STEPS, math.ceil(at) + 2)]
        closer.append((name, p, n, below, inside, different, low, high))
    table = values.sparkSession.createDataFrame(closer, BRACKET)
    in_bracket = F.col("value").between(F.col("low"), F.col("high"))
    counted = values.join(F.broadcast(table), "column_name").groupBy("column_name", "p", "n", "low", "high").agg(
        F.count_if(F.col("value") < F.col("low")).alias("below"),
        F.count_if(in_bracket).alias("inside"),
        F.approx_count_distinct(F.when(in_bracket, F.col("value"))).alias("different"),
    )
    return [tuple(r) for r in counted.select("column_name", "p", "n", "below", "inside", "different", "low", "high").collect()]


def exact_quantiles(values: DataFrame, probabilities: list[float], sorted_values: int = SORTED_VALUES) -> DataFrame:
    """``column_name`` and ``q``, its quantiles in the order of the ascending ``probabilities``.

    ``values`` holds rows of ``column_name`` and a double ``value``; null values don't count.
    Between two ranks the quantile is interpolated.  A column without values has no row.
    """
    values = values.where("value is not null").select("column_name", "value")
    whole = values.groupBy("column_name").agg(
        F.count("*").alias("n"),
        F.approx_count_distinct("value").alias("different"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    brackets = [(r.column_name, p, r.n, 0, r.n, r.different, r.low, r.high) for r in whole.collect() for p in probabilities]
    while wide := [b for b in brackets if b[5] > sorted_values]:
        brackets = [b for b in brackets if b[5] <= sorted_values] + _narrow(values, wide)

    rank = (F.col("n") - 1) * F.col("p")
    counts = _within(values, brackets).groupBy("column_name", "p", "n", "below", "value").agg(F.count("*").alias("rows"))
    upto = F.col("below") + F.sum("rows").over(Window.partitionBy("column_name", "p").orderBy("value"))
    found = counts.withColumn("upto", upto).groupBy("column_name", "p", rank.alias("rank")).agg(
        F.min(F.when(F.col("upto") > F.floor(rank), F.col("value"))).alias("lower"),
        F.min(F.when(F.col("upto") > F.ceil(rank), F.col("value"))).alias("upper"),
    )
    between = (F.ceil("rank") - F.col("rank")) * F.col("lower") + (F.col("rank") - F.floor("rank")) * F.col("upper")
    value = F.when(F.col("lower") == F.col("upper"), F.col("lower")).otherwise(between)
    ordered = F.array_sort(F.collect_list(F.struct("p", value.alias("value"))))
    return found.groupBy("column_name").agg(ordered["value"].alias("q"))
