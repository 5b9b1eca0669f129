"""SentencePiece encoding against the library itself."""

import random

import pytest

from funnelscope.llm import piece_bpe

# Made-up texts: odd white space, marks that look like pieces, letters of many scripts, long runs.
TEXTS = [
    None, "", " ", "  a ", "a  b\n\n\tc", "▁a ▁▁ b", "\x00 <s> </s> <0x0A> <unk>", "é́ ﬁ ① 日本語 😀 𒀀", "x" * 9000,
    " " * 9000 + "y", "the quick brown fox " * 400, "======----  //", "한국어 텍스트 и русский",
]


@pytest.fixture(scope="module")
def model():
    return piece_bpe.load_vocabulary(piece_bpe.vocabulary_path())


def test_documents_equal_the_library(spark, model):
    docs = spark.createDataFrame([(i, t, [1], "x") for i, t in enumerate(TEXTS)], "doc_id int, text string, piece_ids array<int>, decoded string")
    path = piece_bpe.vocabulary_path()
    got = piece_bpe.decode(piece_bpe.encode(docs, path), path).collect()
    assert len(got) == len(TEXTS)
    for r in got:
        ids = model.model.encode(r.text or "")
        assert r.piece_ids == ids
        assert r.decoded == model.model.decode(ids)
    assert piece_bpe.encode(docs.limit(0), path).count() == 0


def random_texts(n):
    draw = random.Random(7)
    alphabets = ["ab ", "etaoinshr ", "ax=-# ", " \n\t▁", "".join(map(chr, range(0x20, 0x250))), "日本のé😀 a"]
    return ["".join(draw.choices(draw.choice(alphabets), k=draw.randrange(60))) for _ in range(n)]


@pytest.mark.parametrize("long_word", [piece_bpe.LONG_WORD, 4])
def test_merge_rounds_and_single_merges_agree_with_the_library(model, monkeypatch, long_word):
    monkeypatch.setattr(piece_bpe, "LONG_WORD", long_word)
    model.known.clear()
    texts = random_texts(6000)
    expected = model.model.encode(texts)
    assert [ids.tolist() for ids in model.encode(texts)] == expected


def test_texts_are_whole_across_portions_and_forgotten_words(model, monkeypatch):
    monkeypatch.setattr(piece_bpe, "PORTION", 50)
    monkeypatch.setattr(piece_bpe, "REMEMBERED_BYTES", 5000)
    texts = [" ".join(random_texts(20)), *random_texts(300)]
    assert [ids.tolist() for ids in model.encode(texts)] == model.model.encode(texts)


def test_any_ids_decode_like_the_library(model):
    draw = random.Random(3)
    for _ in range(3000):
        ids = [draw.randrange(model.pieces if draw.random() < 0.5 else 300) for _ in range(draw.randrange(8))]
        assert model.decode(ids) == model.model.decode(ids)
