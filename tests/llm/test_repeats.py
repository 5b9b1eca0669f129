"""Repeated passages in made-up texts, against every window of bytes."""

from collections import Counter

import numpy as np
import pytest

from funnelscope.llm import repeats


def brute_force(texts):
    """Bytes of each text that no repeated string covers."""
    data = [t.encode() for t in texts]
    seen = Counter(d[i : i + repeats.WIDTH] for d in data for i in range(len(d) - repeats.WIDTH + 1))
    kept = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - repeats.WIDTH + 1):
            if seen[d[i : i + repeats.WIDTH]] > 1:
                gone[i : i + repeats.WIDTH] = True
        kept.append(bytes(np.frombuffer(d, np.uint8)[~gone]))
    return kept


def passages(random, n, letters="ab é\0"):
    return "".join(random.choice(list(letters), n))


@pytest.mark.parametrize("portion", [1, repeats.BUCKET_ROWS])
def test_passages_cut_in_every_way(spark, monkeypatch, portion):
    random = np.random.default_rng(3)
    common = passages(random, 700)
    texts = ["", common, common[:199], common[5:205], "é" * 450, "xyz" * 300]
    for _ in range(60):
        a, n = random.integers(0, 500), random.integers(150, 420)
        texts.append(passages(random, random.integers(0, 300)) + common[a : a + n] + passages(random, random.integers(0, 300)))
        texts.append(passages(random, random.integers(0, 250)) + "say it. " * random.integers(5, 60) + passages(random, random.integers(0, 250)))
    monkeypatch.setattr(repeats, "BUCKET_ROWS", portion)
    got = repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(5))
    assert [bytes(r.kept) for r in got.orderBy("doc_id").collect()] == brute_force(texts)


def test_suffix_order_equals_sorting_the_bytes():
    rows = np.random.default_rng(1).integers(0, 2, (500, 24), np.uint8) * 255
    rows[100:200] = rows[:100]
    order = repeats.multikey_order(rows)
    texts = [rows[i].tobytes() for i in order]
    assert texts == sorted(texts)
    shared = repeats.shared_bytes(rows, order)
    assert all(a[:n] == b[:n] and a[: n + 1] != b[: n + 1] or n == 24 and a == b for a, b, n in zip(texts, texts[1:], shared[1:]))


def test_long_text_of_one_letter_takes_few_rows():
    data = np.full(3_000_000, 97, np.uint8)
    runs = np.unique(np.concatenate([r for _, r in repeats.anchors(data)]))
    batch = repeats.pa.RecordBatch.from_pydict({"key": [1], "text": [data.tobytes().decode()], "runs": [runs.view(np.int64)]})
    sent = list(repeats._suffixes(iter([batch])))
    assert sum(b.num_rows for b in sent) < 500
    spans = [(r["start"], r["stop"]) for b in sent for r in b.to_pylist() if r["start"] is not None]
    assert repeats.merge_spans(*np.array(spans).T) == (np.array([0]), np.array([3_000_000]))
