"""Exact quintile edges from distributed selection against a brute-force computation."""

from __future__ import annotations

import random

from tillroll.operators import rfm


def brute_edges(values: list[int]) -> list[int] | None:
    vals = sorted(values)
    n = len(vals)
    if n == 0:
        return None
    out = []
    for j in range(6):
        lo, k = divmod((n - 1) * j, 5)
        hi = lo + (1 if k else 0)
        out.append(5 * vals[lo] + k * (vals[hi] - vals[lo]))
    return out


def test_edges_match_brute_force(spark):
    rng = random.Random(7)
    for trial in range(4):
        n = rng.randint(1, 3000)
        rec = [rng.randint(-400, 4000) for _ in range(n)]
        freq = [rng.choice([1, 1, 1, 2, 3, rng.randint(1, 10_000)]) for _ in range(n)]
        money = [int(rng.lognormvariate(10, 3)) + rng.choice([0, 0, 7 * 10 ** 9]) for _ in range(n)]
        if trial == 3:
            money = [42] * n
        rows = [(str(i), rec[i], freq[i], money[i]) for i in range(n)]
        df = spark.createDataFrame(rows, "customer_id string, recency long, frequency long, monetary long")
        got = rfm.exact_edges(df)
        assert got["recency"] == brute_edges(rec)
        assert got["frequency"] == brute_edges(freq)
        assert got["monetary"] == brute_edges(money)


def test_edges_with_nulls_and_empty(spark):
    df = spark.createDataFrame([("a", None, 3, None), ("b", None, 5, None)],
                               "customer_id string, recency long, frequency long, monetary long")
    got = rfm.exact_edges(df)
    assert got["recency"] is None and got["monetary"] is None
    assert got["frequency"] == brute_edges([3, 5])
