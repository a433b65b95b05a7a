"""Numbering within groups, including one group holding most rows."""

from __future__ import annotations

import random

from tillroll.operators.numbering import number_within


def test_numbering_matches_sorted_positions(spark):
    rng = random.Random(3)
    seqs = rng.sample(range(10 ** 12), 5000)
    # One made-up group holds most rows; a NULL group and small groups are mixed in.
    groups = ["HOT" if rng.random() < 0.7 else (None if rng.random() < 0.1 else f"g{rng.randint(1, 40)}")
              for _ in seqs]
    df = spark.createDataFrame(list(zip(groups, seqs)), "g string, s long").repartition(5)
    got = {(r.g, r.s): r.pos for r in number_within(df, "g", "s", "pos", shift=30).collect()}
    expected = {}
    for g in set(groups):
        for i, s in enumerate(sorted(s for gg, s in zip(groups, seqs) if gg == g), start=1):
            expected[(g, s)] = i
    assert got == expected
