"""Block or allow URLs by listed rules and by rules mined from labelled pages.

Listed rules name a host and a path; a rule fits its host, all subdomains and every
path that starts with its own, and the longest fitting rule decides.  URLs that no
listed rule fits are judged by association rules: FP-growth finds combinations of URL
tokens that come with bad labels often and reliably enough.  Tokens that always come
together count as one.  Rules are filed under their rarest token, so that a page meets only
rules with which it shares that one.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.session import checkpointed
from funnelscope.sources.tables import table_path

#: Host and path as one string, and what follows from a match.
LISTED = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
#: Bad pages that a rule must rest on, however many are labelled: most hosts have few pages.
MIN_PAGES = 20
MIN_CONFIDENCE = 0.8

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: str) -> tuple[Column, Column]:
    """Host in lower case and path of a URL column; both empty without ``://``."""
    rest = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(F.col(url), F.lit(""))
    return F.translate(F.regexp_extract(text, rest, 1), UPPER, LOWER), F.regexp_extract(text, rest, 2)


def listed_rule(host: str, path: str, rules=LISTED) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, null where none fits."""
    rule = verdict = F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: len(r[0])):
        rule_host, slash, tail = text.partition("/")
        fits = (F.col(host) == rule_host) | F.endswith(F.col(host), F.lit("." + rule_host))
        fits &= F.startswith(F.col(path), F.lit(slash + tail))
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def tokens(host: str, path: str) -> Column:
    """Distinct tokens of a URL: host labels and path parts, each with its place."""

    def marked(text: str, gap: str, mark: str) -> Column:
        parts = F.array_remove(F.split(F.lower(text), gap), "")
        return F.transform(parts, lambda t: F.concat(F.lit(mark), F.regexp_replace(t, "[0-9]+", "0")))

    return F.array_distinct(F.concat(marked(host, r"\.", "h:"), marked(path, "/", "p:")))


def token_groups(labelled: DataFrame) -> DataFrame:
    """``token``, its ``group`` and the number of labelled ``pages`` that hold it.

    Tokens that are on exactly the same labelled pages form one group.  To the labels they
    say the same, and apart from each other they would double the combinations every time.
    """
    page = F.xxhash64("page_id", "tokens")
    held = labelled.select(F.explode("tokens").alias("token"), page.alias("page"))
    marks = held.groupBy("token").agg(
        F.count("*").alias("pages"), F.bit_xor("page").alias("x"), F.bit_xor(F.xxhash64("page")).alias("y")
    )
    return marks.select("token", F.concat_ws(":", "pages", "x", "y").alias("group"), "pages")


def grouped(pages: DataFrame, groups: DataFrame) -> DataFrame:
    """``pages`` with the ``groups`` of their tokens; pages without a known token are left out."""
    held = pages.withColumn("row", F.monotonically_increasing_id()).select("page_id", "row", F.explode("tokens").alias("token"))
    return held.join(groups, "token").groupBy("row").agg(
        F.first("page_id").alias("page_id"), F.collect_set("group").alias("groups")
    )


def mine_rules(
    labelled: DataFrame, groups: DataFrame, min_pages: int = MIN_PAGES, confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Combinations of token groups (``antecedent``) that mark bad pages, with ``confidence``.

    ``labelled`` has ``page_id``, ``tokens`` and ``bad``.  Combinations are mined from bad pages
    alone; then all labelled pages tell how reliable each is.  Without bad pages there are
    no rules.  A rule's ``token_group`` is the rarest of its groups.
    """
    baskets = grouped(labelled.where("bad"), groups).select("groups").persist()
    # half a page less, as the product with the count is rounded up
    least = min(1.0, (min_pages - 0.5) / max(1, baskets.count()))
    frequent = FPGrowth(itemsCol="groups", minSupport=least).fit(baskets).freqItemsets
    # a group's name starts with its number of pages
    rarest = F.array_min(F.transform("items", lambda g: F.struct(F.substring_index(g, ":", 1).cast("bigint").alias("n"), g.alias("g"))))
    filed = checkpointed(frequent.select(F.col("items").alias("antecedent"), rarest["g"].alias("token_group"), "freq"))
    baskets.unpersist()
    met = _holding(grouped(labelled, groups), filed).groupBy("antecedent").agg(F.count("*").alias("pages"))
    sure = F.col("freq") / F.col("pages")
    return filed.join(met, "antecedent").select("antecedent", "token_group", sure.alias("confidence")).where(F.col("confidence") >= confidence)


def _holding(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id`` and ``antecedent`` for every rule whose groups a page all has.

    Pages meet only the rules that are filed under one of their groups.
    """
    postings = pages.select("page_id", "groups", F.explode("groups").alias("token_group"))
    whole = F.size(F.array_intersect("groups", "antecedent")) == F.size("antecedent")
    return postings.join(rules.select("antecedent", "token_group"), "token_group").where(whole).select("page_id", "antecedent")


def mined_pages(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """``page_id`` of the pages that a mined rule blocks.

    A page is bad if its label says low quality or toxic.
    """
    bad = F.coalesce((F.col("quality") == 0) | (F.col("toxic") == 1), F.lit(False))
    labelled = checkpointed(
        pages.join(labels.withColumnRenamed("doc_id", "page_id"), "page_id").select("page_id", "tokens", bad.alias("bad"))
    )
    groups = checkpointed(token_groups(labelled))
    rules = checkpointed(mine_rules(labelled, groups))
    useful = groups.join(rules.select(F.explode("antecedent").alias("group")).distinct(), "group", "left_semi")
    return _holding(grouped(pages, useful), rules).select("page_id").distinct()


def judge(pages: DataFrame, labels: DataFrame, rules=LISTED) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every page.

    Repeated pages keep a row each; a null ``page_id`` is judged by listed rules only.
    """
    host, path = split_url("url")
    parted = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = listed_rule("host", "path", rules)
    ruled = parted.select("*", rule.alias("rule"), verdict.alias("listed"))
    bags = parted.select("page_id", tokens("host", "path").alias("tokens"))
    mined = mined_pages(bags, labels).withColumn("mined", F.lit("block"))
    return ruled.join(mined, "page_id", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("listed", "mined", F.lit("allow")).alias("verdict")
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    pages, labels = (spark.read.parquet(table_path(data_dir, t)) for t in ("pages", "labels"))
    return judge(pages, labels)
