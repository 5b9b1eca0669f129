"""Personal data in texts, with DataFrame operations only.

Fixed patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
Their matches are the seeds of a bootstrap: the word before an identifier is a lexical
pattern, and patterns and identifiers score each other until no verdict can change.

* A pattern's confidence is the summed score of the identifiers that follow it over
  *all* occurrences of its word in the corpus, so everyday words score near zero.
* An identifier that no fixed pattern knows takes ``DAMPING`` times the score of its best
  pattern, so scores settle and a few chance seeds don't carry a pattern.

Identifiers after patterns of at least ``CONFIDENCE`` that follow ``SUPPORT`` different
seeds are reported too.  Offsets count code points; ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelscope.session import checkpointed
from funnelscope.sources.tables import table_path

KINDS = ("email", "ip", "card", "phone")
DAMPING = 0.8
SUPPORT = 5
CONFIDENCE = 0.5
#: Differences between confidences that don't count.
SETTLED = 1e-6
#: Pattern words that fit in every executor; more are joined by a shuffle.
BROADCAST_PATTERNS = 1_000_000

#: A match begins where its first run of characters does, or right after the match before it.
#: Without this a long run that is no match would be tried again from each of its characters.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Words with five digits or more, or with an @.
IDENTIFIER = r"(?<!\S)(?:[^\s0-9]*+(?:[0-9][^\s0-9]*+){5,}+|[^\s@]++@\S++)(?!\S)"
#: A character without which a pattern cannot match.
NEEDED = {"email": "@", "ip": ".", "phone": "+"}

#: Items of an array that are added up one after the other; longer arrays are added up in such blocks.
BLOCK = 300
SPAN = "struct<at:int,end:int,value:string,before:string>"
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is named."""
    return F.transform(F.array(value), use)[0]


def _blocks(items: Column) -> Column:
    """An array cut into arrays of ``BLOCK`` items."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(BLOCK))
    return F.transform(starts, lambda at: F.slice(items, at, F.lit(BLOCK)))


def _sums_before(numbers: Column) -> Column:
    """For each number of an array, the sum of those before it."""

    def step(state: Column, n: Column) -> Column:
        return F.struct((state["sum"] + n).alias("sum"), F.array_append(state["before"], state["sum"]).alias("before"))

    start = F.struct(F.lit(0).alias("sum"), F.array().cast("array<int>").alias("before"))
    return F.aggregate(numbers, start, step, lambda s: s["before"])


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches: ``at``, ``end``, ``value`` and the word ``before``.

    The lengths of the matches and of the text between them, summed up block by block,
    give the positions.
    """

    def located(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(found))
        pairs = F.zip_with(gaps, found, lambda g, m: F.struct(g.alias("gap"), m.alias("value")))
        return _let(pairs, lambda p: _let(_blocks(p), in_blocks))

    def in_blocks(blocks: Column) -> Column:
        sizes = F.transform(
            blocks, lambda b: F.aggregate(b, F.lit(0), lambda total, x: total + F.length(x["gap"]) + F.length(x["value"]))
        )
        return F.flatten(F.zip_with(blocks, _sums_before(sizes), in_block))

    def in_block(block: Column, start: Column) -> Column:
        sizes = F.transform(block, lambda x: F.length(x["gap"]) + F.length(x["value"]))
        return F.zip_with(block, _sums_before(sizes), lambda x, before: span(x, start + before + F.length(x["gap"])))

    def span(x: Column, at: Column) -> Column:
        word = F.try_element_at(F.array_remove(F.split(F.lower(x["gap"]), r"\s+"), ""), F.lit(-1))
        return F.struct(
            at.alias("at"),
            (at + F.length(x["value"])).alias("end"),
            x["value"].alias("value"),
            F.coalesce(word, F.lit("")).alias("before"),
        )

    every = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast(f"array<{SPAN}>")
    return F.coalesce(_let(every, lambda found: F.when(F.size(found) > 0, located(found))), none)


def _valid(kind: str, value: Column) -> Column:
    number = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        "card": F.length(number).between(12, 19) & F.call_function("luhn_check", number),
        "phone": F.length(number).between(9, 15),
    }[kind]


def _base(text: Column, kind: str) -> Column:
    """Spans of one kind that pass its check."""
    found = F.filter(matches(text, PATTERNS[kind]), lambda s: _valid(kind, s.value))
    none = F.array().cast(f"array<{SPAN}>")
    return F.when(F.contains(text, F.lit(NEEDED[kind])), found).otherwise(none) if kind in NEEDED else found


def _numbered(spans: str, kind_no: int) -> Column:
    return F.transform(
        spans, lambda s: F.struct(s.at.alias("at"), F.lit(kind_no).alias("kind_no"), s.end.alias("end"))
    )


def private_spans(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, ``text_hash``, ``base`` and ``found`` spans.

    Spans are sorted structs of ``at``, ``kind_no`` (place in ``KINDS``) and ``end``.
    ``found`` holds the base spans and those that the bootstrap adds; added ones never
    overlap a base span.  A null text is an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    located = checkpointed(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            *(_base(text, kind).alias(kind) for kind in KINDS),
            matches(text, IDENTIFIER).alias("other"),
        )
    )
    base = F.array_sort(F.concat(*(_numbered(kind, i) for i, kind in enumerate(KINDS))))
    rows = located.select("row", "doc_id", "text_hash", base.alias("base"))
    added = _discovered(docs, located).groupBy("row").agg(F.collect_list("span").alias("added"))
    return rows.join(added, "row", "left").select(
        "doc_id",
        "text_hash",
        "base",
        F.when(F.col("added").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "added"))).alias("found"),
    )


def _discovered(docs: DataFrame, located: DataFrame) -> DataFrame:
    """``row`` and ``span`` of identifiers that only the learnt patterns know."""
    kinds = {kind: i for i, kind in enumerate(KINDS)} | {"other": None}
    parts = [
        located.select("row", F.explode(kind).alias("s"), F.lit(i).cast("int").alias("kind_no")).select("row", "s.*", "kind_no")
        for kind, i in kinds.items()
    ]
    # unknown identifiers that overlap a span of a known kind are part of it; the windows see one text's spans
    known = F.col("kind_no").isNotNull()
    upto = Window.partitionBy("row").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    onward = Window.partitionBy("row").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    reached = F.max(F.when(known, F.col("end"))).over(upto)
    following = F.min(F.when(known, F.col("at"))).over(onward)
    apart = F.coalesce(reached <= F.col("at"), F.lit(True)) & F.coalesce(following >= F.col("end"), F.lit(True))
    spans = reduce(DataFrame.union, parts).withColumn("apart", apart)
    graph = spans.where(known | F.col("apart")).where("before != ''").withColumn("score", known.cast("double")).drop("apart")

    # patterns: words before enough different seeds, with all their occurrences in the corpus
    supported = checkpointed(
        graph.where("kind_no is not null")
        .select("before", "kind_no", "value")
        .distinct()
        .groupBy("before", "kind_no")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= SUPPORT)
        .groupBy("before")
        .agg(F.max_by("kind_no", "n").alias("pattern_kind"))
    )
    few = F.broadcast(supported) if supported.count() <= BROADCAST_PATTERNS else supported
    words = docs.select(F.explode(F.split(F.lower("text"), r"\s+")).alias("before"))
    patterns = words.join(few, "before").groupBy("before", "pattern_kind").agg(F.count("*").alias("uses"))
    # counted by word and value first, so that a common word is few rows
    counted = graph.groupBy("before", "value").agg(
        F.count("*").alias("times"), F.max("score").alias("seed"), F.max("kind_no").alias("kind_no")
    )
    edges = checkpointed(counted.join(patterns, "before").withColumn("confidence", F.lit(0.0)).withColumn("score", F.col("seed")))
    open_patterns = not edges.isEmpty()
    while open_patterns:
        confidence = edges.groupBy("before").agg((F.sum(F.col("times") * F.col("score")) / F.first("uses")).alias("now"))
        scored = edges.join(confidence, "before")
        best = scored.groupBy("value").agg(F.max("now").alias("best"))
        passed_on = F.when(F.col("kind_no").isNull(), DAMPING * F.least("best", F.lit(1.0))).otherwise(F.col("seed"))
        scored = checkpointed(scored.join(best, "value").withColumn("score", passed_on))
        # confidences only rise, and each round by DAMPING times the last rise at most
        # so only patterns that this could still lift over the threshold need another round
        change, nearest = scored.agg(
            F.max(F.col("now") - F.col("confidence")), F.max(F.when(F.col("now") < CONFIDENCE - SETTLED, F.col("now")))
        ).first()
        rest = change * DAMPING / (1 - DAMPING)
        open_patterns = rest > SETTLED and nearest is not None and nearest + rest >= CONFIDENCE - SETTLED
        edges = scored.drop("confidence", "best").withColumnRenamed("now", "confidence")
    trusted = edges.where(F.col("kind_no").isNull() & (F.col("confidence") >= CONFIDENCE - SETTLED))
    known = trusted.select("before", "value", "pattern_kind").distinct()
    span = F.struct("at", F.col("pattern_kind").alias("kind_no"), "end")
    return graph.where("kind_no is null").join(known, ["before", "value"]).select("row", span.alias("span"))


def _joined_spans(found: DataFrame) -> DataFrame:
    """``id``, ``hash`` and the sorted ``gone`` spans, those that overlap joined to one of the first's kind."""
    rows = found.select("id", "hash", F.explode("found").alias("s")).select("id", "hash", "s.*")
    ordered = Window.partitionBy("id", "hash").orderBy("at", "kind_no", "end")
    reached = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("at") >= reached, F.lit(True))
    numbered = rows.withColumn("begins", begins.cast("int")).withColumn("n", F.sum("begins").over(ordered))
    first = F.min(F.struct("at", "kind_no")).alias("first")
    spans = numbered.groupBy("id", "hash", "n").agg(first, F.max("end").alias("end"))
    span = F.struct("first.at", "first.kind_no", "end")
    return spans.groupBy("id", "hash").agg(F.array_sort(F.collect_list(span)).alias("gone"))


def _without(text: Column, gone: Column) -> Column:
    """``text`` with every span of ``gone`` replaced by its kind.

    The text is cut into one part per block of spans first: finding a place means counting
    characters from the start.
    """
    marks = F.array(*(F.lit(f"[{k}]") for k in KINDS))
    starts = F.concat(F.array(F.lit(0)), F.transform(gone, lambda s: s["end"]))
    gaps = F.zip_with(gone, starts, lambda s, start: F.struct(s["at"].alias("at"), s["kind_no"].alias("kind_no"), s["end"].alias("end"), start.alias("start")))

    def block(spans: Column) -> Column:
        first, last = spans[0]["start"], F.element_at(spans, -1)["end"]

        def clean(part: Column) -> Column:
            gap = lambda s: F.substring(part, s["start"] - first + 1, s["at"] - s["start"])
            return F.array_join(F.transform(spans, lambda s: F.concat(gap(s), F.element_at(marks, s["kind_no"] + 1))), "")

        return _let(F.substring(text, first + 1, last - first), clean)

    # the last start belongs to no span: it is the end of the last one
    spans = F.slice(gaps, 1, F.size(gone))
    whole = _let(spans, lambda every: F.array_join(F.transform(_blocks(every), block), ""))
    return F.concat(whole, F.substring(text, F.element_at(gone, -1)["end"] + 1, F.length(text)))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every found span replaced by its kind in brackets, as in ``[email]``.

    Spans that overlap are replaced together, by the kind of the first.  Rows that repeat
    an id and its text are treated alike; a null text stays null.  Every column is kept.
    """
    found = private_spans(docs.select("doc_id", "text")).where(F.size("found") > 0)
    found = found.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "found").dropDuplicates(["id", "hash"])
    whole = docs.select(F.struct(*docs.columns).alias("row"))
    spans = _joined_spans(found)
    same = F.col("row.doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("row.text") == F.col("hash"))
    joined = whole.join(spans, same, "left")
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(_without(F.col("row.text"), F.col("gone")))
    return joined.select(*((text if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns))


def _listed(spans: str) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s.kind_no + 1), s.at.cast("string"), s.end.cast("string"))),
        ",",
    )


def document_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind and all spans."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))

    def count(kind_no: int) -> Column:
        found = F.filter("base", lambda s: s.kind_no == kind_no)
        return F.size(found).cast("long").alias(f"n_{KINDS[kind_no]}")

    return private_spans(docs).select(
        "doc_id", *map(count, range(len(KINDS))), F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("found").alias("spans")
    )
