"""Splitting of characters from every Unicode version, against the library."""

import pytest
from tokenizers import Tokenizer

from funnelscope.llm import bpe


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.vocabulary_path())


def test_characters_of_every_unicode_version_are_split_like_the_library(library):
    vocabulary = bpe.load_vocabulary(bpe.vocabulary_path())
    newer, changed = bpe.reclassed_characters()
    points = [*changed, *range(1, 0x3000), *range(0x3000, 0xD800, 31), *range(0xE000, 0x110000, 997)]
    texts = [f"a{chr(c)}1 {chr(c)}'s" for c in points]
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in vocabulary.encode(texts)] == expected


def test_remembered_chunks_are_bounded_by_bytes(library, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 100_000)
    vocabulary = bpe.ByteBpe(bpe.vocabulary_path())
    for part in range(50):
        text = "\n".join(f"{part}-{line}-" + "x" * 400 for line in range(20))
        assert vocabulary.encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids
        assert sum(map(len, vocabulary.chunks)) < 200_000
