"""Places and running totals over a whole table, without gathering it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.session import checkpointed


def running_totals(df: DataFrame, order: list[Column], totals: dict[str, str | Column]) -> DataFrame:
    """``df`` with the running total of each column of ``totals``, named by its key, in the given order.

    The order must tell all rows apart.  Rows are sorted into ranges and added up within
    each; one row per range is compared across them.
    """
    kept = df.columns
    parts = df.withColumns({f"_{name}": F.lit(v) if isinstance(v, int) else v for name, v in totals.items()})
    ranges = checkpointed(parts.orderBy(*order).withColumn("_range", F.spark_partition_id()))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    starts = ranges.groupBy("_range").agg(*(F.sum(f"_{name}").alias(f"_{name}") for name in totals))
    starts = starts.select("_range", *(F.coalesce(F.sum(f"_{n}").over(earlier), F.lit(0)).alias(f"_from_{n}") for n in totals))
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranges.join(F.broadcast(starts), "_range").select(
        *kept, *((F.col(f"_from_{n}") + F.sum(f"_{n}").over(inside)).alias(n) for n in totals)
    )
