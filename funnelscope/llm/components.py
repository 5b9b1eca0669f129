"""Connected components of a link table, found by Spark in a few rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.session import checkpointed


def _point_to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node among them and itself.

    ``larger_only`` moves the neighbours above the node, otherwise the ones below it.
    The smallest neighbour comes from a partial aggregate; the join with it may split
    a node that has very many links.
    """
    both = links if not larger_only else links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    near = both.join(smallest, "a")
    if larger_only:
        moved = near.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = near.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node of ``links``.

    ``links`` has two columns of one sortable type, in any order and direction; null
    and self links are ignored.  Every round links nodes to smaller ones (large and
    small stars in turn) until the links are stars, and is checkpointed to cut lineage.
    """
    a, b = links.columns
    now = checkpointed(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .distinct()
    )
    state = None
    while True:
        now = checkpointed(_point_to_smallest(_point_to_smallest(now, True), False))
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
