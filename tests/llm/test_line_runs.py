"""Deletion of repeated runs of lines against a brute-force version."""

from __future__ import annotations

import random

import pytest

from tillroll.llm import line_runs


def plain(texts: dict[int, str | None], size: int) -> dict[int, tuple[int, str | None]]:
    """Delete each run of ``size`` lines that also starts earlier, in order of documents and lines."""
    seen, out = set(), {}
    for i in sorted(texts):
        lines = [] if texts[i] is None else texts[i].split("\n")
        gone = set()
        for a in range(len(lines) - size + 1):
            run = tuple(lines[a:a + size])
            if run in seen:
                gone |= set(range(a, a + size))
            seen.add(run)
        out[i] = (len(gone), None if texts[i] is None else "\n".join(x for k, x in enumerate(lines) if k not in gone))
    return out


def sample(seed: int) -> dict[int, str | None]:
    rnd = random.Random(seed)
    texts: dict[int, str | None] = {0: None, 1: "", 2: "", 3: "\n" * 9, 4: "é\nb"}
    for i in range(5, 60):
        texts[i] = "\n".join(rnd.choice("abcdefghij") + rnd.choice(["", "", "x"]) for _ in range(rnd.randint(1, 12)))
    texts[60], texts[61] = "\n".join(map(str, range(70))), "\n".join(map(str, range(5, 75)))
    texts[62] = texts[20]
    return texts


@pytest.mark.parametrize("min_lines", [1, 2, 4])
def test_equals_brute_force(spark, min_lines):
    texts = sample(min_lines)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], "doc_id long, text string, line string, gone int")
    out = line_runs.delete_repeated_lines(docs, min_lines).collect()
    assert {r.doc_id: (r.n_removed, r.text) for r in out} == plain(texts, min_lines)
    assert next(r for r in out if r.doc_id == 61).copy_of == 60


def test_repeated_rows_and_empty_table(spark):
    schema = "doc_id long, text string"
    out = line_runs.delete_repeated_lines(spark.createDataFrame([(1, "a\nb\nc"), (1, "a\nb\nc"), (2, "a\nb")], schema))
    assert sorted((r.doc_id, r.text) for r in out.collect()) == [(1, "a\nb\nc"), (1, "a\nb\nc"), (2, "")]
    assert line_runs.delete_repeated_lines(spark.createDataFrame([], schema)).count() == 0


def test_long_lines_and_documents_of_one_line_are_deleted_alone(spark):
    long = " ".join(f"w{i}" for i in range(50))
    texts = {1: f"a\n{long}\nb", 2: f"c\n{long}\nd", 3: "one line", 4: "one line", 5: "e\none line\nf", 6: "", 7: "",
             8: "g\nshort\nh", 9: "i\nshort\nj"}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    out = line_runs.delete_repeated_lines(docs, min_words=50).collect()
    assert {r.doc_id: r.text for r in out} == texts | {2: "c\nd", 4: ""}
    assert {r.doc_id: (r.n_removed, r.copy_of) for r in out if r.n_removed} == {2: (1, 1), 4: (1, 3)}
