"""Byte-pair encoding against an independent implementation of the same vocabulary."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

from tillroll.llm import byte_pairs

ODD = ["", None, " ", "aaaa aaaaa a", "zzzzzzzzzzzzzzz", "don't we'll I'D", "naïve Ünï 漢字 🙂🙂", "a\n\n\nb  c \t d e",
       "x<|endoftext|>y<|endoftext|>", "123 456,789!!! ***&&&", "\x00\x1c\x1d\x85 end", "the " * 3000, "ab" * 20_000]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(byte_pairs.default_tokenizer())


@pytest.fixture(scope="module")
def vocabulary():
    with open(byte_pairs.default_tokenizer(), encoding="utf-8") as f:
        return byte_pairs.Vocabulary(f.read())


def test_words_encode_alike(library, vocabulary):
    rnd = random.Random(1)
    words = {"".join(rnd.choice("aabcdeinorst éß漢1 '") for _ in range(rnd.randint(1, 14))) for _ in range(4000)}
    pieces = sorted({p for w in words for p in vocabulary.split(w)})
    for word, ids in zip(pieces, vocabulary.encode_words(pieces)):
        assert list(memoryview(ids).cast("i")) == library.encode(word, add_special_tokens=False).ids, word


def test_round_trip_of_odd_texts(spark, library, tmp_path):
    rows = [(i, t, 7) for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    path = byte_pairs.default_tokenizer()
    out = {r.doc_id: r for r in byte_pairs.decode(byte_pairs.encode(docs, path), path).collect()}
    assert len(out) == len(ODD)
    for i, t in enumerate(ODD):
        expected = library.encode(t or "", add_special_tokens=False).ids
        assert out[i].ids == expected, repr(t)[:50]
        assert out[i].text == library.decode(expected, skip_special_tokens=False) == (t or "")


def test_partial_characters_and_unknown_ids_decode(spark, library):
    ids = library.encode("🙂", add_special_tokens=False).ids
    rows = [(1, ids[:1]), (2, [10 ** 6]), (3, None)]
    out = {r.doc_id: r.text for r in byte_pairs.decode(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), byte_pairs.default_tokenizer()).collect()}
    assert out == {1: library.decode(ids[:1], skip_special_tokens=False), 2: "", 3: ""}


def test_empty_table(spark):
    path = byte_pairs.default_tokenizer()
    assert byte_pairs.decode(byte_pairs.encode(spark.createDataFrame([], "doc_id long, text string"), path), path).count() == 0
