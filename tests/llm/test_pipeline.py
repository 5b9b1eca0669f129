"""The corpus pipeline on a small table with odd rows and extra columns.  All texts are made up."""

import corpus_pipeline
from pyspark.sql import functions as F

from funnelscope.llm import decontaminate, simhash
from funnelscope.sources.tables import table_path


def test_stages_keep_clean_documents_and_every_column(spark, odd_dir, out_dir):
    for name in ("labels", "benchmark"):
        spark.read.parquet(table_path(odd_dir, name)).write.parquet(table_path(out_dir, name))
    docs = spark.read.parquet(table_path(odd_dir, "documents"))
    docs = docs.withColumns({"score": F.lit(1), "_copy": F.lit("x"), "copy": F.lit(2), "_found": F.lit(None).cast("int"), "hash": F.lit("h")})
    docs.write.parquet(table_path(out_dir, "documents"))
    got = corpus_pipeline.run(spark, out_dir)
    assert got.columns == [c for c in docs.columns if c != "text"] + ["token_ids"]
    rows = got.where("score = 1 and _copy = 'x' and copy = 2 and _found is null and hash = 'h'")
    assert docs.count() / 2 < rows.count() == got.count() <= docs.count()
    assert got.where("size(token_ids) > 0").count() > 0


def test_copies_go_by_row(spark):
    prose = "the quick brown fox jumps over the lazy dog and runs far away into the dark green woods"
    other = "completely different words stand here so that no fingerprint of both can ever be alike"
    third = "yet another sentence about rivers mountains lakes and the weather of the northern coast"
    rows = [(1, prose, 1), (1, other, 2), (1, prose, 3), (2, prose, 4), (None, prose, 5), (None, third, 6), (None, third, 7), (3, None, 8), (None, "", 9)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, hash int")
    kept = simhash.keep_first_copies(docs)
    assert kept.columns == docs.columns
    got = sorted((r.doc_id or 0, r.text or "") for r in kept.collect())
    assert got == sorted([(1, prose), (1, other), (0, third), (3, "")])
    assert simhash.keep_first_copies(docs.limit(0)).count() == 0


def test_leaks_go_by_row(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    rows = [(1, f"so {passage} end", 1), (1, "clean text", 2), (None, passage, 3), (None, "clean too", 4), (2, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, no_id int")
    benchmark = spark.createDataFrame([(7, passage)], "item_id bigint, text string")
    assert sorted(r.no_id for r in decontaminate.drop_contaminated(docs, benchmark).collect()) == [2, 4, 5]
