"""Table writer used by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
) -> None:
    """Write ``df`` as Parquet at ``path``, replacing the previous version.

    A rerun of a job therefore replaces its outputs instead of appending to
    them; the job owns every table folder it names.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str, **kw) -> DataFrame:
    """Write ``df`` and return the written table, cutting the lineage."""
    write_table(df, path, **kw)
    return spark.read.parquet(path)
