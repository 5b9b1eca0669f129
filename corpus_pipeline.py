"""From raw documents to token ids: filter, deduplicate, decontaminate, redact, encode.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is written
as Parquet and read again as the next stage's ``docs``.  All stages but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelscope.llm import bpe, decontaminate, pii, quality, simhash
from funnelscope.session import run_dir
from funnelscope.sources.sinks import write_and_read
from funnelscope.sources.tables import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on ``labels``, does not reject."""
    return quality.drop_low_quality(docs, spark.read.parquet(table_path(data_dir, "labels")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: 3-word shingles, 3 differing bits at most."""
    return simhash.keep_first_copies(docs, shingle_words=3, max_bits=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of ``benchmark``."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def redact_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return pii.redact(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their token ids in place of the text."""
    return bpe.encode(docs, bpe.vocabulary_path()).drop("text")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_private_data),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's table stays in a folder of this run."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = write_and_read(spark, stage(spark, docs, data_dir), f"{folder}/stage-{number}")
    return docs
