"""Personal data in long texts, weak patterns and clashing columns.  All identifiers are made up."""

import time

from pyspark.sql import functions as F

from funnelscope.llm import pii


def test_a_text_with_very_many_numbers(spark):
    n = 100_000
    text = "".join(f"é n{i} +1 234 {1000000 + i};" for i in range(n))
    df = spark.createDataFrame([(1, text), (2, "none")], "doc_id bigint, text string")
    started = time.time()
    got = {r.doc_id: r.text for r in pii.redact(df).collect()}
    assert got == {1: "".join(f"é n{i} [phone];" for i in range(n)), 2: "none"}
    assert time.time() - started < 60


def test_positions_across_blocks(spark):
    text = "x" + "".join(f" 😀{'.' * (i % 5)}a{i}@b.de" for i in range(3 * pii.BLOCK + 1))
    df = spark.createDataFrame([(text,)], "text string")
    spans = df.select(pii.matches(F.col("text"), pii.PATTERNS["email"]).alias("m")).first().m
    assert len(spans) == 3 * pii.BLOCK + 1
    assert all(text[s.at : s.end] == s.value for s in spans) and spans[-1].value.endswith(f"a{3 * pii.BLOCK}@b.de")


def test_scores_settle_before_the_verdict(spark):
    def calls(word, known, unknown):
        seeds = [f"{word} +1 234 555 {1000 + i}" for i in range(known)]
        return seeds + [f"{word} 555-{10000 + i}" for i in range(unknown)]

    # 3 of 10 after "tel" are known, which carries the others; 1 in 20 after "no" does not
    texts = calls("tel", 9, 21) + calls("no", 5, 95) + calls("few", 4, 1)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = [r.text for r in pii.redact(df).orderBy("doc_id").collect()]
    assert set(got[:30]) == {"tel [phone]"}
    assert got[35:130] == texts[35:130] and got[-1] == texts[-1]


def test_every_other_column_is_kept(spark):
    rows = [(None, "a@b.de", 1, "x", 2, 3), (None, None, 4, "y", 5, 6), (7, "+1 234 567 890 a@b.de", 7, "z", 8, 9)] * 2
    df = spark.createDataFrame(rows, "doc_id bigint, text string, _found int, hash string, gone int, row int")
    got = pii.redact(df)
    assert got.columns == df.columns
    clean = {None: None, "a@b.de": "[email]", "+1 234 567 890 a@b.de": "[phone] [email]"}
    assert sorted(map(tuple, got.collect()), key=str) == sorted(((i, clean[t], *rest) for i, t, *rest in rows), key=str)
