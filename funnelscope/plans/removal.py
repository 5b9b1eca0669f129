"""Channel credit by removal: how many conversions need a channel.

Journeys are walks over channels that end in a conversion or a loss.  Spark counts the
steps between channels; the conversion chances then follow from one small linear system
per channel, as large as the channel vocabulary.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.plans.attribution import journey_paths
from funnelscope.sources.tables import read_table


def step_counts(paths: DataFrame) -> DataFrame:
    """``source``, ``target``, ``converted`` and ``n``, the steps taken by journeys with a touch.

    A null source is the start.  A null target is the end, where ``converted`` tells which.
    """
    end = F.array(F.lit(None).cast("string"))
    steps = F.arrays_zip(F.concat(end, "path").alias("source"), F.concat("path", end).alias("target"))
    won = F.coalesce("converted", F.lit(False))
    return (
        paths.where(F.size("path") > 0)
        .select(won.alias("won"), F.explode(steps).alias("s"))
        .groupBy("s.source", "s.target", (F.col("won") & F.col("s.target").isNull()).alias("converted"))
        .agg(F.count("*").alias("n"))
    )


def conversion_chance(moves: np.ndarray, wins: np.ndarray) -> float:
    """Chance that a walk from state 0 converts, given step shares between and out of states."""
    return float(np.linalg.solve(np.eye(len(wins)) - moves, wins)[0])


def removal_effect(paths: DataFrame) -> DataFrame:
    """Share of conversions lost without each channel, and conversions split in that proportion.

    Without any conversion the effect is null and no conversions are credited.
    """
    steps = step_counts(paths).collect()  # at most (channels + 1) x (channels + 2) rows
    channels = sorted({r.target for r in steps if r.target is not None})
    state = {None: 0} | {c: i for i, c in enumerate(channels, 1)}
    moves, wins, leaving = np.zeros((len(state),) * 2), np.zeros(len(state)), np.zeros(len(state))
    for r in steps:
        leaving[state[r.source]] += r.n
        if r.target is not None:
            moves[state[r.source], state[r.target]] += r.n
        elif r.converted:
            wins[state[r.source]] += r.n
    total, rows = wins.sum(), [(c, None, 0.0) for c in channels]
    if total:
        moves, wins = moves / leaving[:, None], wins / leaving
        whole, effects = conversion_chance(moves, wins), []
        for i in range(1, len(state)):
            without = moves.copy()
            without[:, i] = 0
            effects.append(1 - conversion_chance(without, wins) / whole)
        rows = [(c, e, float(total * e / sum(effects))) for c, e in zip(channels, effects)]
    return paths.sparkSession.createDataFrame(rows, "channel string, removal_effect double, conversions double")


def attr_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return removal_effect(journey_paths(read_table(spark, data_dir, "journeys")))
