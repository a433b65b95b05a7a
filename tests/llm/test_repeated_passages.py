"""Removal of recurring passages against a brute-force version."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tillroll.llm import repeated_passages as rp


def plain(texts: dict[int, str | None], size: int) -> dict[int, tuple[int, int, str]]:
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    seen = Counter(tuple(w[a:a + size]) for w in words.values() for a in range(len(w) - size + 1))
    out = {}
    for i, w in words.items():
        gone = {a + k for a in range(len(w) - size + 1) if seen[tuple(w[a:a + size])] > 1 for k in range(size)}
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


def sample(seed: int) -> dict[int, str | None]:
    rnd = random.Random(seed)
    word = lambda: rnd.choice(["a", "b", "é", "the", "x\x1cy"]) + str(rnd.randint(0, 50))
    shared = [[word() for _ in range(n)] for n in (9, 10, 11, 25, 60)]
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \t\n", 3: "z " * 40, 4: "one two"}
    for i in range(5, 60):
        parts = []
        for _ in range(rnd.randint(1, 5)):
            parts += rnd.choice(shared) if rnd.random() < 0.4 else [word() for _ in range(rnd.randint(1, 30))]
        texts[i] = rnd.choice([" ", "\n", "  "]).join(parts)
    texts[60], texts[61] = texts[10], texts[10]
    return texts


@pytest.mark.parametrize("window, per_shard", [(10, 7), (10, 1000), (3, 20)])
def test_equals_brute_force(spark, window, per_shard):
    texts = sample(window)
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, shard int")
    out = rp.remove_repeated_passages(docs, window, per_shard).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in out} == plain(texts, window)


def test_empty_table(spark):
    assert rp.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_texts_shorter_than_a_window(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a few short words")], "doc_id long, text string")
    out = rp.remove_repeated_passages(docs, window=35).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in out} == {1: (0, 0, ""), 2: (0, 0, ""), 3: (4, 0, "a few short words")}
