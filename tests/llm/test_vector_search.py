"""Exact vector search against scoring every pair."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm import vector_search as vs


def test_equals_scoring_every_pair(spark, monkeypatch):
    monkeypatch.setattr(vs, "RANGE_ROWS", 150)
    rnd = random.Random(8)
    rows = [(i, [rnd.choice([-0.5, 0.25, rnd.random() - 0.5]) for _ in range(6)]) for i in range(500)]
    rows += [(500, None), (600, [0.1, None, 0.0]), (700, [math.nan] * 6), (800, [math.inf] * 6), (900, [1.0, 2.0]),
             (1000, []), (1001, rows[3][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").select(
        "vec_id", vs.scaled(F.col("embedding"), 1024).alias("vector"))
    out = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in vs.top_k(table, table.where("vec_id % 100 = 0")).collect()}
    whole = {i: [math.floor(1024 * float(np.float32(x))) for x in v] + [0] * (6 - len(v)) for i, v in rows
             if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    expected = {}
    for q in (i for i in whole if i % 100 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        expected |= {(q, n + 1): (i, -s) for n, (s, i) in enumerate(scores[:10])}
    assert out == expected


def test_few_rows_and_none(spark):
    schema = "vec_id long, vector array<bigint>"
    three = spark.createDataFrame([(0, [1]), (1, [2]), (2, [3])], schema)
    assert [r.vec_id for r in vs.top_k(three, three.where("vec_id = 0")).orderBy("rank").collect()] == [2, 1]
    none = spark.createDataFrame([], schema)
    assert vs.top_k(none, none).count() == 0
