"""Expression rules against plain Python versions of the same rules on random input."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tillroll.functions.categories import CATEGORY_RULES, category_of
from tillroll.functions.dates import parse_invoice_date


def python_category(text):
    if text is None or text == "Unknown":
        return "Unknown"
    low = text.lower()
    for label, words in CATEGORY_RULES:
        if any(w in low for w in words):
            return label
    return "Other"


def python_date(text):
    if text is None:
        return None
    for fmt in ("%Y-%m-%d %H:%M:%S", "%m/%d/%Y %H:%M"):
        try:
            parsed = dt.datetime.strptime(text, fmt)
        except ValueError:
            continue
        if fmt.startswith("%Y") and len(text) != 19:
            continue
        return parsed
    return None


def test_categories_match_python_rules(spark):
    rng = random.Random(11)
    words = [w for _, ws in CATEGORY_RULES for w in ws] + ["lamp", "chair", "clock", "ÉTÉ", "bowl", "ünit"]
    texts = [None, "Unknown", "UNKNOWN", "", " "]
    for _ in range(3000):
        parts = [rng.choice(words) for _ in range(rng.randint(1, 4))]
        text = rng.choice(["", " ", "x"]).join(parts)
        texts.append(text.upper() if rng.random() < 0.6 else text)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, d string")
    got = {r.i: r.c for r in df.select("i", category_of(F.col("d")).alias("c")).collect()}
    assert all(got[i] == python_category(t) for i, t in enumerate(texts))


def test_dates_match_python_parsing(spark):
    rng = random.Random(5)
    texts = [None, "", "junk", "2023-02-29 10:00:00", "2/29/2023 10:00", "2024-02-29 23:59:59",
             "13/1/2023 10:00", "1/1/2023 24:00", "2023-03-02T13:45:00", " 2023-03-02 13:45:00"]
    for _ in range(2000):
        y, m, d = rng.randint(1999, 2030), rng.randint(0, 13), rng.randint(0, 32)
        h, mi, s = rng.randint(0, 24), rng.randint(0, 60), rng.randint(0, 60)
        if rng.random() < 0.5:
            texts.append(f"{y:04d}-{m:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}")
        else:
            texts.append(f"{m}/{d}/{y} {h}:{mi:02d}")
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.p for r in df.select("i", parse_invoice_date(F.col("t")).alias("p")).collect()}
    bad = [(t, got[i], python_date(t)) for i, t in enumerate(texts) if got[i] != python_date(t)]
    assert not bad, bad[:5]
