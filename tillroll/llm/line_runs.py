"""Deleting runs of lines that already stand earlier in a corpus.

Lines get ids, and the places where a document goes on from each line are
sorted by the lines that follow, as in a suffix array, by prefix doubling: from
the ranks by 2**k lines, the ranks at a place and 2**k lines later give those
by 2**(k+1) lines. A place whose lines no other place shares is settled and
leaves, so each doubling sorts what still has a common prefix. The places that
share a rank are an interval with that common prefix: its first place in order
of documents keeps the run, and all later copies are deleted. Short lines that
many documents have stay unless a neighbour repeats with them; a long line, or
the only line of a document that is the only line of an earlier one too, is
deleted by itself.

Everything runs as DataFrame operations. Each doubling is written to the shared
folder, so a lost executor costs one doubling. Lines are told apart by 64-bit
hashes.

Edge cases: a null text has no lines and stays null; an empty text is one empty
line; a document whose lines are all copies keeps its row with an empty text;
rows equal in doc_id and text are one document and stay alike; other columns
are kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.sources.staging import stage_table
from tillroll.sources.tables import read_parquet_table

PLACE = ["doc_id", "version", "line"]
# A repeated line of so many words is a passage of its own.
LONG_LINE_WORDS = 50


def _ranked(places: DataFrame, *by: str, also: tuple[str, ...] = ()) -> DataFrame:
    """Places that share ``by`` with another place, with their rank in its order and the first such place."""
    shared = places.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*PLACE)).alias("first")).where("n > 1")
    ranks = shared.orderBy(*by).select(*by, "first", F.monotonically_increasing_id().alias("new_rank"))
    return places.join(ranks, list(by)).select(*PLACE, F.col("new_rank").alias("rank"), "first", *also)


def repeated_runs(docs: DataFrame, min_words: int | None = None) -> DataFrame:
    """Later copies of runs of lines: ``doc_id``, ``version`` (the text's hash), ``line``, ``lines`` and ``first``.

    A place is listed once for each power of two of lines that it shares with
    an earlier place; ``first`` is the earliest place with the same lines.
    With ``min_words``, later copies of lines of so many words and of whole
    documents of one line are listed with ``alone`` besides; an empty text is no
    copy of another.
    """
    def hashed(line: Column) -> Column:
        # Most lines are too short for so many words, whatever these are.
        long = F.lit(False) if min_words is None else (
            (F.char_length(line) >= 2 * min_words - 1) & (F.size(F.split(F.trim(line), r"\s+")) >= min_words))
        return F.struct(F.xxhash64(line).alias("id"), long.alias("long"))

    whole = F.lit(min_words is not None) & (F.instr("text", "\n") == 0) & (F.col("text") != "")
    lines = docs.where("text is not null").select(
        F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("version"),
        whole.alias("whole"), F.posexplode(F.transform(F.split("text", "\n"), hashed)).alias("line", "hashed"))
    lines = lines.select(*PLACE, "hashed.id", (F.col("whole") | F.col("hashed.long")).alias("alone"))
    tied, length = stage_table(_ranked(lines, "id", also=("alone",)).distinct(), "lines"), 1
    alone = tied.where("alone").drop("first")
    firsts = alone.groupBy("rank").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*PLACE)).alias("first")).where("n > 1")
    found = [alone.join(firsts, "rank").where(F.struct(*PLACE) > F.col("first")).select(
        *PLACE, F.lit(1).alias("lines"), "first", "alone")]
    while not tied.isEmpty():
        later = F.struct(*PLACE) > F.col("first")
        found.append(tied.where(later).select(*PLACE, F.lit(length).alias("lines"), "first", F.lit(False).alias("alone")))
        further = tied.select("doc_id", "version", (F.col("line") - length).alias("line"), F.col("rank").alias("then"))
        pairs = tied.select(*PLACE, "rank").join(further, PLACE)
        tied, length = stage_table(_ranked(pairs, "rank", "then"), "lines"), 2 * length
    return reduce(DataFrame.union, found)


def deleted_lines(runs: DataFrame) -> DataFrame:
    """``doc_id``, ``version``, ``gone`` (line numbers from 0) and ``copy_of``, where the longest run first stands.

    Runs overlap; each adds 1 where it begins and takes it back where it ends,
    so a line is covered while the running sum is above 0.
    """
    longest = F.max(F.struct("lines", (-F.col("first.doc_id")).alias("nearest")))
    steps = runs.select("doc_id", "version", "lines", "first", F.explode(F.array(
        F.struct("line", F.lit(1).alias("step")),
        F.struct((F.col("line") + F.col("lines")).alias("line"), F.lit(-1).alias("step")))).alias("at"))
    steps = steps.groupBy("doc_id", "version", F.col("at.line").alias("line")).agg(
        F.sum("at.step").alias("step"), longest.alias("longest"))
    along = Window.partitionBy("doc_id", "version").orderBy("line")
    parts = steps.withColumns({"covers": F.sum("step").over(along), "until": F.lead("line").over(along)})
    return parts.groupBy("doc_id", "version").agg(
        F.flatten(F.collect_list(F.when(F.col("covers") > 0, F.sequence("line", F.col("until") - 1)))).alias("gone"),
        (-F.max("longest")["nearest"]).alias("copy_of"))


def delete_repeated_lines(docs: DataFrame, min_lines: int = 2, min_words: int | None = None) -> DataFrame:
    """``docs`` without later copies of runs of at least ``min_lines`` lines (a power of two).

    With ``min_words``, later copies of single lines of at least so many words,
    and of whole documents of one line, are deleted too.

    Adds ``n_lines``, ``n_removed`` and ``copy_of``, the document with the
    first copy of the longest run removed (null: none); they replace columns
    of those names.
    """
    if min_lines < 1 or min_lines & (min_lines - 1):
        raise ValueError("min_lines must be a power of two")
    runs = repeated_runs(docs, min_words).where((F.col("lines") >= min_lines) | F.col("alone"))
    gone = deleted_lines(runs).select(
        F.col("doc_id").alias("gone_id"), F.col("version").alias("gone_version"), "gone", "copy_of")
    docs = docs.drop("gone_id", "gone_version", "gone", "copy_of")
    joined = docs.join(gone, (docs.doc_id == gone.gone_id) & (F.xxhash64(docs.text) == gone.gone_version), "left")
    lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "gone")
    # The lines are bound once, so that they are not split again for each one kept.
    text = F.transform(F.array(F.struct(lines.alias("lines"), kept.alias("kept"))), lambda d: F.array_join(
        F.transform(d["kept"], lambda i: F.get(d["lines"], i)), "\n"))[0]
    return joined.withColumns({
        "n_lines": F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).cast("bigint"),
        "n_removed": F.coalesce(F.size(F.col("gone")), F.lit(0)).cast("bigint"),
        "text": F.when(F.col("gone").isNull(), F.col("text")).otherwise(text),
    }).withColumn("n_removed", F.greatest("n_removed", F.lit(0))).drop("gone_id", "gone_version", "gone")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines deleted per document because they repeat a run or a long line, with a digest of what stays."""
    docs = read_parquet_table(spark, folder, "documents").select("doc_id", "text")
    kept = delete_repeated_lines(docs, min_words=LONG_LINE_WORDS)
    return kept.select("doc_id", "n_lines", "n_removed", "copy_of", F.sha2("text", 256).alias("kept_sha256"))
