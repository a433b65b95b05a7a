"""Toxicity and quality scores: held-out accuracy, exact neighbours, and odd rows."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import quality, toxicity
from tillroll.sources.tables import read_parquet_table


@pytest.mark.parametrize("scored, label, least", [(toxicity.toxicity_of_documents, "toxic", 0.97),
                                                  (quality.scored_documents, "quality", 0.95)])
def test_held_out_accuracy(spark, scored, label, least):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")  # about 4,000 labels to learn from
    labels = read_parquet_table(spark, folder, "labels").select("doc_id", label)
    out = scored(spark, folder).join(labels, "doc_id").where("held_out").collect()
    assert len(out) > 50
    assert np.mean([r.predicted == r[label] for r in out]) >= least


@pytest.mark.parametrize("common", [0, 5, 256])
def test_nearest_examples_equal_scoring_all(monkeypatch, common):
    monkeypatch.setattr(toxicity, "COMMON_TERMS", common)
    rng = np.random.default_rng(3)
    dense = rng.random((500, 60)) * (rng.random((500, 60)) < 0.1)
    dense /= np.maximum(1e-12, np.linalg.norm(dense, axis=1))[:, None]
    vectors = [(np.flatnonzero(v), v[v > 0]) for v in dense]
    index = toxicity.Index([(i, i % 2, *v) for i, v in enumerate(vectors)], 60)
    for i, (v, (_, cosines)) in enumerate(zip(dense, index.nearest(vectors, [*range(500)]))):
        every = np.delete(dense @ v, i)
        expected = np.sort(every[every > 0])[::-1][:toxicity.NEIGHBOURS]
        assert cosines == pytest.approx(expected)


def test_copy_of_an_example_with_a_rare_insult_is_toxic(spark):
    # Made-up words; "plonker" and "wazzock" stand for insults, the second one in a single example.
    text = lambda i: " ".join(f"w{chr(97 + i * k % 23)}{chr(97 + (i + k) % 19)}" for k in range(1, 12))
    rows = [(i, text(i) + (" plonker" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(90)]
    rare = "you wazzock never again bring soup"
    examples = spark.createDataFrame([*rows, (90, rare, 1)], "doc_id long, text string, label int")
    docs = spark.createDataFrame([(100, rare), (101, text(1))], "doc_id long, text string")
    scored = {r.doc_id: r for r in toxicity.score_toxicity(docs, examples).collect()}
    assert scored[100].score > 0.5 > scored[101].score
    assert scored[100].evidence[0] == 90


def test_chunks_cover_whole_texts():
    for n in (0, 1, 6, 255, 256, 257, 506, 507, 5000):
        text = bytes(1 + i % 255 for i in range(n))
        chunks = quality.chunks_of(text)
        joined = b"".join(c[:quality.STEP].tobytes() for c in chunks[:-1]) + chunks[-1].tobytes()
        assert joined.rstrip(b"\0") == text


@pytest.mark.parametrize("score", [toxicity.score_toxicity, quality.score_quality])
def test_odd_rows_and_missing_labels(spark, score):
    # Made-up insults and signs, to have something to learn.
    examples = spark.createDataFrame(
        [(i, f"{'plonker' if i % 2 else 'kind'} w{i} {'***' * (i % 2)}", i % 2) for i in range(60)],
        "doc_id long, text string, label int")
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "plonker " * 30_000, "x"), (3, "same", "x"), (3, "same", "x")],
                                 "doc_id long, text string, score string")
    for known in (examples, examples.where("label = 1"), examples.limit(0)):
        out = score(docs, known).select("doc_id", "score").collect()
        assert len(out) == 5 and all(0 <= r.score <= 1 for r in out)
    assert score(docs.limit(0), examples).count() == 0
    assert dict(score(docs, examples).groupBy("doc_id").agg(F.max("score")).collect())[3] > 0.5
