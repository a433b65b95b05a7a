import hashlib
import re

from pyspark.sql import functions as F

from tillroll.llm.infilling import fill_in_middle, infilling_examples, original_text

TEXTS = [None, "", "\n", "one line", "a\nb\nc\nd", "a\n\n\nb\n", "é ü\n😀\r\nx", "holds <S> already\nx\n", "\n" * 300,
         "x" * 70 + "\n" + "y" * 9, "short\n" * 2000, "tail<\nS>\n<P\n"]


def expected(doc_id, text, percent, suffix_first, seed):
    """The same example, cut by a regular expression."""
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return n, "plain", text, None, None
    i, j = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = "".join(units[:i]), "".join(units[i:j]), "".join(units[j:])
    if h[3] % 100 < suffix_first:
        return n, "spm", f"<S>{s}<P>{p}<M>{m}", len(p), len(m)
    return n, "psm", f"<P>{p}<S>{s}<M>{m}", len(p), len(m)


def test_examples_equal_those_cut_line_by_line(spark):
    rows = [(i, t, "kept out") for i, t in enumerate(TEXTS * 20)] + [(None, "a\nb\n", None)] * 2
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lines string")
    for percent, suffix_first, seed in ((100, 50, 7), (60, 20, 1)):
        made = fill_in_middle(docs, percent, suffix_first, seed).withColumn("back", original_text(F.col("text"), F.col("form")))
        found = sorted((tuple(r) for r in made.collect()), key=repr)
        assert found == sorted(((i, *expected(i, t, percent, suffix_first, seed), t or "") for i, t, _ in rows), key=repr)


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_whole_table_comes_back(spark, sf001):
    made = infilling_examples(spark, sf001)
    texts = spark.read.parquet(f"{sf001}/documents.parquet").select(
        "doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("sha"))
    assert made.join(texts, "doc_id").where("restored_sha256 = sha").count() == texts.count()
