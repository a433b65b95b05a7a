"""Personal data search. All addresses and numbers here are made up for the test."""

from __future__ import annotations

import hashlib
import re

import pytest

from tillroll.llm import personal_data as pd_

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")

TEXTS = [
    "write to a.b@mail.example.org or call +1 (555) 010-2000 now",
    "a@b.c_d@e.f x@y a@b.c@d.e @@ q@w.e.r..t",
    "1.2.3.4.5.6.7.8 300.1.1.1 01.002.3.255 1.2.3 9.9.9.9.",
    "card 4111 1111 1111 1111, not 4111 1111 1111 1112; 4111-1111-1111-1111-9",
    "IBAN GB82 WEST 1234 5698 7654 32 THIS and GB83 WEST 1234 5698 7654 32",
    "ssn 123-45-6789 but part 123-45-6789",
    "é☃ x@y.z",
    "",
    None,
]


def spans(text, kind):
    return [(s["start"], s["end"]) for s in pd_.find_spans(text) if s["kind"] == kind]


@pytest.mark.parametrize("text", TEXTS)
def test_linear_search_equals_the_plain_pattern(text):
    assert spans(text, "email") == [m.span() for m in EMAIL.finditer(text or "")]
    assert spans(text, "ip") == [m.span() for m in IP.finditer(text or "")
                                 if all(int(p) <= 255 for p in m[0].split("."))]


def test_random_mail_like_text():
    import random
    rnd = random.Random(3)
    for _ in range(3000):
        text = "".join(rnd.choice("ab@.@. -_12") for _ in range(rnd.randint(0, 30)))
        assert spans(text, "email") == [m.span() for m in EMAIL.finditer(text)]
        assert spans(text, "ip") == [m.span() for m in IP.finditer(text)]


def test_checksums_and_context():
    assert spans(TEXTS[3], "card") == [(5, 24)]
    assert spans(TEXTS[4], "iban") == [(5, 32)]
    assert spans(TEXTS[0], "phone") == [(38, 55)]
    assert len(spans("ssn 123-45-6789", "ssn")) == 1
    assert spans("part 123-45-6789", "ssn") == []


def test_long_runs_stay_linear():
    assert pd_.find_spans("a" * 2_000_000 + " " + "1" * 2_000_000 + "." * 1000) == []
    assert pd_.find_spans("@" * 300_000) == []


def test_report_over_odd_rows(spark, tmp_path):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], None)]
    spark.createDataFrame(rows, "doc_id long, text string, n_email string").write.parquet(
        str(tmp_path / "documents.parquet"))
    out = pd_.personal_data_report(spark, str(tmp_path)).collect()
    assert len(out) == len(rows)
    first = next(r for r in out if r.doc_id == 0)
    assert (first.n_email, first.n_phone) == (1, 1)
    assert first.spans == "email:9:29,phone:38:55"
    assert first.base_sha256 == hashlib.sha256(first.spans.encode()).hexdigest()
    assert next(r for r in out if r.doc_id == 8).spans == ""
