"""The corpus pipeline, stage by stage, on a small corpus made for the test."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rnd = random.Random(6)
    path = str(tmp_path_factory.mktemp("corpus"))
    text = lambda: "\n".join(" ".join(f"w{rnd.randint(0, 9999)}" for _ in range(12)) for _ in range(6))
    rows = [(i, text() + (" plonker plonker" if i % 5 == 0 else ""), "en", f"s{i % 3}", 1) for i in range(150)]
    rows += [(200, rows[1][1], "en", "s1", 1), (201, rows[2][1] + " more", "en", None, 1), (202, None, None, None, None),
             (203, "", "en", "s1", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{path}/documents.parquet")
    # "plonker" stands for an insult, made up for the test.
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet")
    return path


def test_each_stage_takes_effect(spark, folder, tmp_path):
    docs = source = spark.read.parquet(f"{folder}/documents.parquet")
    ids = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        ids[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        if name != "encoding":
            assert docs.columns == source.columns
    clean = {i for i in range(150) if i % 5}
    assert ids["toxicity"] == clean | {200, 201, 202, 203}
    assert ids["line_dedup"] == ids["toxicity"]
    assert clean <= ids["near_duplicates"] and len(ids["near_duplicates"] & {200, 202, 203}) == 1
    assert ids["mixing"] <= ids["near_duplicates"] and len(ids["mixing"]) > 60
    assert ids["encoding"] == ids["mixing"]
    assert docs.where("n_tokens != size(ids)").isEmpty()


def test_encoding_needs_one_python_process_per_task(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    plan = corpus_pipeline.encoded(spark, docs, folder)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1
