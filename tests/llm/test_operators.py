"""Every operator against a brute-force version on small made-up rows, odd ones included."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from funnelscope.llm import bpe, decontaminate, nearest, pii, quality, repeats, sharding, simhash, url_rules, warc

DOCS = "doc_id bigint, text string, key int"
# Made-up texts: nulls, empty ones, repeats, white space, long runs and non-ASCII letters.
TEXTS = [
    None, "", " ", "one", "one two", "One Two three four", "one two three four", "é É ß 日本 😀 x1",
    "a  b\n\n c\t d ", "the cat sat on the mat and the dog lay on the rug by the fire " * 6,
    "the cat sat on the mat and the dog lay on the rug by the fire " * 5 + "now", "x" * 700, "word " * 3000,
    "<|endoftext|> end <|endoftext|>", "the cat sat on the mat and the dog lay on the rug by the fire " * 6,
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], DOCS).repartition(3).persist()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_bpe_equals_the_tokenizers_library(docs, no_docs):
    path = bpe.vocabulary_path()
    tokenizer = Tokenizer.from_file(path)
    got = bpe.decode(bpe.encode(docs, path), path).collect()
    assert len(got) == len(TEXTS)
    for r in got:
        assert r.token_ids == tokenizer.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded == (r.text or "")
    assert bpe.encode(no_docs, path).count() == 0


def test_simhash_components(docs, no_docs):
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: simhash.fingerprint(t) for i, t in enumerate(TEXTS)}
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
    assert {i: r.component_id for i, r in got.items()} == root
    assert all(r.fp % 2**64 == prints[i] for i, r in got.items())
    kept = simhash.keep_first_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(root.values())
    assert simhash.keep_first_copies(no_docs).count() == 0


def test_links_miss_no_pair_within_three_bits(spark):
    rng = np.random.default_rng(4)
    base = rng.integers(-(2**63), 2**63, 40)
    flips = [sum(1 << int(b) for b in rng.choice(63, n, replace=False)) for n in (1, 2, 3, 3, 4) for _ in range(8)]
    values = sorted({*map(int, base), *(int(b) ^ f for b, f in zip(base, flips))})
    got = {tuple(r) for r in simhash.links(spark.createDataFrame([(v,) for v in values], "fp bigint")).collect()}
    assert got == {(a, b) for a in values for b in values if a < b and ((a ^ b) % 2**64).bit_count() <= 3}


def test_repeated_passages_against_every_window(docs, no_docs):
    data = {i: (t or "").encode() for i, t in enumerate(TEXTS)}
    seen = Counter(b[p : p + 200] for b in data.values() for p in range(len(b) - 199))
    for r in repeats.remove_repeats(docs).collect():
        text = data[r.doc_id]
        gone = np.zeros(len(text), bool)
        for p in range(len(text) - 199):
            if seen[text[p : p + 200]] > 1:
                gone[p : p + 200] = True
        assert bytes(r.kept) == bytes(b for b, g in zip(text, gone) if not g)
        assert (r.n_bytes, r.n_removed) == (len(text), gone.sum())
        assert r.n_spans == (np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum()
    assert repeats.remove_repeats(no_docs).count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(300, 8)))]
    rows += [(300 + i, rows[0][1]) for i in range(20)]  # copies
    rows += [(400, None), (401, [0.0] * 8), (402, [float("nan")] * 8), (403, [None] + [1.0] * 7), (404, [1.0, 2.0]), (None, [1.0] * 8)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = defaultdict(list)
    for r in nearest.nearest(df, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    vectors = np.array([v for _, v in rows[:320]], np.float32).astype(float)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = 0
    for q in range(0, 320, 10):
        score = np.round(unit @ unit[q], 12)
        score[q] = -2
        best = np.lexsort((np.arange(320), -score))[:5]
        assert all(abs(s - score[v]) < 1e-9 for v, s in got[q])
        found += len({v for v, _ in got[q]} & set(best.tolist()))
    assert found >= 0.9 * 5 * 32
    assert [v for v, _ in got[0]] == [300, 301, 302, 303, 304]
    assert not {400, 401, 402, 403} & set(got)


def test_every_query_gets_all_the_neighbours_there_are(spark):
    rng = np.random.default_rng(3)
    rows = []
    for size in range(10, 18):  # a tight cluster and its opposite; vectors of different lengths never meet
        centre = rng.normal(size=size)
        rows += [(100 * size, -centre), *((100 * size + i, centre + 1e-3 * rng.normal(size=size)) for i in range(1, 10))]
    rows += [(i, rng.normal(size=24)) for i in range(4)] + [(10, np.ones(3))]  # few or no others of their length
    # one id with more different vectors than neighbours are wanted
    rows += [(20, np.append(rng.normal(size=5) / 100, 1.0)) for _ in range(8)] + [(21 + i, -np.eye(6)[i]) for i in range(6)]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in rows], "vec_id bigint, embedding array<double>")
    got = defaultdict(set)
    for r in nearest.nearest(df, (F.col("vec_id") <= 20) | (F.col("vec_id") % 100 == 0)).collect():
        got[r.query_id].add(r.vec_id)
    vectors = dict(rows)
    for q in range(1000, 1800, 100):
        assert got[q] == set(sorted(range(q + 1, q + 10), key=lambda i: -vectors[i] @ vectors[q] / np.linalg.norm(vectors[i]))[:5])
    assert all(got[q] == set(range(4)) - {q} for q in range(4))
    assert 10 not in got and got[20] and 20 not in got[20]


def test_queries_of_one_bucket_are_split(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 60)
    compare = nearest._best_in_bucket

    def bounded(wanted):
        run = compare(wanted)

        def checked(stored, queries):
            assert max(len(stored), len(queries)) <= 100
            return run(stored, queries)

        return checked

    monkeypatch.setattr(nearest, "_best_in_bucket", bounded)
    cluster = 1 + 1e-3 * np.random.default_rng(5).normal(size=(200, 8))
    df = spark.createDataFrame([(50 * i, v.tolist()) for i, v in enumerate(cluster)], "vec_id bigint, embedding array<double>")
    got = defaultdict(set)
    for r in nearest.nearest(df, F.lit(True)).collect():
        got[r.query_id].add(r.vec_id)
    unit = cluster / np.linalg.norm(cluster, axis=1, keepdims=True)
    score = unit @ unit.T - 3 * np.eye(200)
    assert got == {50 * i: {50 * int(j) for j in np.argsort(-score[i])[:5]} for i in range(200)}


def test_url_rules(spark):
    urls = ["http://WWW.example.com/en/a?x", "https://example.com/en/1", "http://a.net/es/", "http://x.net", "no url", None,
            "http://badexample.com/en/1", "http://a.com#x", "http://b.org/p\n/q"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge(pages, labels).collect()}
    assert got[0] == ("www.example.com", "/en/a", "www.example.com/en/", "allow")
    assert got[1][2:] == ("example.com/en/", "block") and got[2][2:] == ("net/es/", "block")
    assert got[3] == ("x.net", "", None, "allow") and got[4] == got[5] == ("", "", None, "allow")
    assert got[6][2:] == ("com/", "allow") and got[7] == ("a.com", "", None, "allow")
    assert got[8][1] == "/p\n/q"


def test_mined_rules_block_a_bad_path(spark):
    pages = spark.createDataFrame(
        [(i, f"http://h{i % 7}.org/{'casino' if i % 4 == 0 else 'news'}/{i}") for i in range(200)], "page_id bigint, url string"
    )
    labels = spark.createDataFrame([(i, int(i % 4 != 0), 0) for i in range(100)], "doc_id bigint, quality int, toxic int")
    blocked = {r.page_id for r in url_rules.judge(pages, labels).where("verdict = 'block'").collect()}
    assert blocked == set(range(0, 200, 4))


def test_a_small_bad_host_is_blocked_among_many_labelled_pages(spark):
    pages = spark.range(8000).selectExpr("id AS page_id", "concat('http://', if(id % 400 = 0, 'casino', 'news'), '.org/', id) AS url")
    pages = pages.union(spark.createDataFrame([(9000, "http://casino.org/new"), (9001, "http://news.org/new")], pages.schema))
    labels = spark.range(8000).selectExpr("id AS doc_id", "int(id % 400 != 0) AS quality", "0 AS toxic")
    blocked = {r.page_id for r in url_rules.judge(pages, labels).where("verdict = 'block'").collect()}
    assert blocked == {*range(0, 8000, 400), 9000}


def test_private_data(spark):
    # Made-up identifiers; the card number is a well-known test number.
    texts = [f"n{i} phone: +1 234 555 {1000 + i} é 😀" for i in range(12)]
    texts += ["mail a.b@c.de, 300.1.1.1 or 1.2.3.4.5.6.7.8", "4111 1111-1111 1111 and 4111 1111 1111 1112", "phone: 555-12345", None, ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in pii.redact(df).collect()}
    assert got[0] == "n0 phone: [phone] é 😀"
    assert got[12] == "mail [email], 300.1.1.1 or [ip].[ip]"
    assert got[13] == "[card] and 4111 1111 1111 1112"
    assert got[14] == "phone: [phone]"  # known only by the word before it
    assert got[15] is None and got[16] == ""
    assert pii.redact(df.limit(0)).count() == 0


def test_the_word_before_wide_padding_counts(spark):
    # Made-up numbers in an aligned table, and after a word longer than the padding.
    words = ["phone:" + " " * 80, "contact-" + "x" * 80 + " "]
    texts = [f"{w}+1 234 555 {1000 + i}" for w in words for i in range(pii.SUPPORT)] + [f"{w}555-12345" for w in words]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in pii.redact(df).collect()}
    assert [got[len(texts) - 2], got[len(texts) - 1]] == [f"{w}[phone]" for w in words]


def test_line_quality(spark):
    good = "The quick brown fox jumps over the lazy dog.\nIt rained all day, so we stayed in."
    bad = "Buy*** now%%% buy*** now%%% buy$$$\nspam spam spam spam spam spam"
    docs = spark.createDataFrame([(i, f"{bad if i % 3 == 0 else good} {i}") for i in range(120)] + [(500, None), (501, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(120)], "doc_id bigint, quality int")
    scored = quality.score(docs, quality.train(docs, labels)).withColumn("held", quality.held_out()).collect()
    assert all((r.score >= 0.3) == (r.doc_id % 3 != 0) for r in scored if r.doc_id < 500 and r.held)
    assert all(0 <= r.score <= 1 for r in scored) and len(scored) == 122
    assert {r.score for r in quality.score(docs, quality.train(docs, labels.limit(0))).collect()} == {1.0}


def test_chain_score_equals_forward_backward():
    rng = np.random.default_rng(3)
    evidence, transitions = rng.normal(size=9), rng.normal(size=(2, 2))
    p, _ = quality.chain_expectations(evidence[None], np.array([9]), transitions)
    assert quality.chain_score(evidence.tolist(), np.arange(1.0, 10), transitions) == pytest.approx(p[0] @ np.arange(1, 10) / 45)


@pytest.mark.parametrize("n", [1, 2, 5, 64, 1000])
def test_permutation_is_a_bijection(n):
    places = sharding.permute(np.arange(n), n)
    assert sorted(places) == list(range(n))
    assert (sharding.permute(places, n, inverse=True) == np.arange(n)).all()


def test_shards(docs, no_docs):
    got = sharding.assign_shards(docs.select("doc_id"), ["doc_id"], 4).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        assert sharding.row_at(r.shard, r.slot, len(TEXTS), 4) == r.doc_id
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.assign_shards(no_docs.select("doc_id"), ["doc_id"]).count() == 0


def test_contamination(spark, docs, no_docs):
    items = [(1, "SAT on the mat and the dog lay on the rug"), (2, "One two"), (3, None), (4, "..."), (5, "É ß 日本")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")

    def words(text):
        return re.findall("[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = defaultdict(set)
    for i, text in items:
        w = words(text)
        for p in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[p : p + 10])].add(str(i))
    for r in decontaminate.contamination(docs, benchmark).collect():
        w, hit, found = words(TEXTS[r.doc_id]), set(), set()
        for p in range(len(w)):
            for n in range(1, 11):
                if tuple(w[p : p + n]) in windows and p + n <= len(w):
                    hit |= set(range(p, p + n))
                    found |= windows[tuple(w[p : p + n])]
        assert (r.n_words, r.n_hit, r["items"]) == (len(w), len(hit), sorted(found))
    assert decontaminate.drop_contaminated(no_docs, benchmark).count() == 0
    assert decontaminate.drop_contaminated(docs, benchmark.limit(0)).count() == len(TEXTS)


def test_web_archive_round_trip(spark, out_dir):
    html = [None, "", "small", "small", "é" * 600, "é" * 600, "\r\n\r\n" * 400, "é" * 600]
    pages = spark.createDataFrame([(i, f"http://x/{i}\r\nX: y", h) for i, h in enumerate(html)], "page_id bigint, url string, html string")
    got = {r.page_id: r for r in warc.read_records(warc.archive_pages(pages.repartition(2), out_dir)).collect()}
    assert len(got) == len(html)
    for i, text in enumerate(html):
        data = (text or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert got[i].refers_to == (7 if i in (4, 5) else None)
        assert got[i].record_type == ("revisit" if i in (4, 5) else "response")


def test_cut_archive_is_an_error():
    import io

    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    whole = packer.compress(b"abc" * 1000) + packer.flush()
    assert b"".join(warc.inflate(io.BytesIO(whole + whole))) == b"abc" * 2000
    with pytest.raises(ValueError):
        list(warc.inflate(io.BytesIO(whole[:-9])))
