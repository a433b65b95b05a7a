"""Fingerprints that add up: order, insertion, deletion and likeness."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillroll.llm import multiset_hash as mh


def prints(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    return [r.p for r in rows.select("i", mh.fingerprint(F.col("text")).alias("p")).orderBy("i").collect()]


def likeness(spark, a, b):
    rows = spark.createDataFrame([(a, b)], "a string, b string")
    return rows.select(mh.likeness(mh.fingerprint(F.col("a")), mh.fingerprint(F.col("b")))).first()[0]


def test_order_and_edits(spark):
    a, b, joined, turned, empty, null = prints(
        spark, ["One. Two.\nThree", "Four\nOne.", "One. Two.\nThree\nFour\nOne.", "Three\nTwo. One.", "", None])
    assert a == turned and a != b and empty == null and len(a) == mh.LANES + 1 and a[0] == 3
    both = spark.createDataFrame([(a, b, joined)], "a array<int>, b array<int>, joined array<int>").select(
        mh.add(F.col("a"), F.col("b")).alias("sum"), mh.subtract(F.col("joined"), F.col("b")).alias("rest")).first()
    assert both["sum"] == joined and both["rest"] == a


def test_likeness(spark):
    lines = [f"line {i}" for i in range(300)]
    text = "\n".join(lines)
    assert likeness(spark, text, text) == 1
    assert likeness(spark, text, "\n".join(lines[:200] + [f"new {i}" for i in range(100)])) == pytest.approx(2 / 3, abs=0.2)
    assert likeness(spark, text, "\n".join(f"other {i}" for i in range(300))) < 0.3
    assert likeness(spark, "", None) == 1


def test_edit_of_a_single_sentence(spark):
    words = [f"word{i}" for i in range(90)]
    edited = " ".join(words[:60] + [f"new{i}" for i in range(30)])
    assert likeness(spark, " ".join(words), edited) == pytest.approx(2 / 3, abs=0.25)
    assert likeness(spark, " ".join(words), " ".join(f"other{i}" for i in range(90))) < 0.35


def test_long_sentences_in_any_order(spark):
    first, second = (" ".join(f"{name}{i}" for i in range(40)) + "." for name in "ab")
    a, b, together, turned = prints(spark, [first, second, f"{first} {second}", f"{second}\n{first}"])
    assert together == turned and a[0] > 1
    row = spark.createDataFrame([(a, b)], "a array<int>, b array<int>")
    assert row.select(mh.add(F.col("a"), F.col("b"))).first()[0] == together


def test_very_many_equal_passages_do_not_overflow(spark):
    (many,) = prints(spark, ["x\n" * (2 ** 20 + 5)])
    assert many[0] == 6
