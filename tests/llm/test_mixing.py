"""Mixing against the redistribution done step by step."""

from __future__ import annotations

import random

import pytest

from tillroll.llm import mixing


def redistributed(sizes: dict, weights: dict, epochs: int) -> dict:
    """Share by weight; fix what is above its limit; share the rest again until none is above."""
    total, fixed = sum(sizes.values()), {}
    while True:
        free = [s for s in sizes if s not in fixed]
        left, weight = total - sum(fixed.values()), sum(weights[s] for s in free)
        shares = {s: left * weights[s] / weight for s in free}
        above = {s: epochs * sizes[s] for s in free if shares[s] > epochs * sizes[s] + 1e-9}
        if not above:
            return fixed | shares
        fixed |= above


def test_targets_equal_stepwise_redistribution(spark):
    rnd = random.Random(4)
    for _ in range(4):
        names = [*(f"s{i}" for i in range(rnd.randint(1, 9))), "é", None]
        sizes = {n: rnd.choice([0, 1, 10, 100, 5000]) + rnd.randint(0, 9) for n in names}
        order = sorted(names, key=lambda n: (n is None, n or ""))
        weights = {n: (5, 2, 1)[i % 3] for i, n in enumerate(order)}
        table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        got = {r.source: r.target for r in mixing.source_targets(table, (5, 2, 1), 3).collect()}
        assert got == pytest.approx(redistributed(sizes, weights, 3))


def test_taken_words_come_near_the_targets(spark):
    rnd = random.Random(9)
    rows = [(i, "w " * rnd.randint(0, 60), rnd.choice(["a", "a", "a", "a", "b", "c", None]), "x") for i in range(900)]
    rows += [(5000, None, "a", "x"), (5001, "", "empty", "x"), (7, rows[7][1], rows[7][2], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    out = mixing.mix(docs).collect()
    assert len(out) == len(rows)
    assert all(0 <= r.copies <= 3 and r.size == len((r.text or "").split()) for r in out)
    for source in ("a", "b", "c", None, "empty"):
        own = [r for r in out if r.source == source]
        assert sum(r.size * r.copies for r in own) == pytest.approx(own[0].target, abs=61)
    assert sorted(map(str, out)) == sorted(map(str, mixing.mix(docs).collect()))


def test_empty_table(spark):
    assert mixing.mix(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
