"""Turning documents into fill-in-the-middle examples, and back.

A text is cut at two ends of lines into prefix, middle and suffix, which are then
set down in another order behind markers, so that a model learns to fill gaps.
The cuts are drawn from a digest of the document's id: reruns agree.

Lines are found without reading bytes one by one. The UTF-8 bytes of a batch are
seen as 64-bit words, arithmetic on a word marks the bytes that end a line, and
the marks are counted per word. Running counts lead to the word that holds the
wanted mark, and the place inside it is resolved there.

Edge cases: a null or empty text, and one that holds a marker already, stays as
it is ("plain"); the last line may lack its line break; a null id draws like an
empty one; rows equal in id and text come out alike; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.tables import read_parquet_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
DOCS_AT_ONCE = 1000

HIGH = np.uint64(0x8080808080808080)
LOW = np.uint64(0x7F7F7F7F7F7F7F7F)
LINE_BREAKS = np.uint64(0x0A0A0A0A0A0A0A0A)
ONE = np.uint64(1)


def line_break_marks(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte that is a line break."""
    rest = words ^ LINE_BREAKS  # zero bytes are line breaks
    return ~(((rest & LOW) + LOW) | rest | LOW)


def character_marks(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte that begins a character."""
    return ~(words & ~(words << ONE)) & HIGH


class Marks:
    """Counts and places of marked bytes: one 64-bit word of marks for each 8 bytes."""

    def __init__(self, marks: np.ndarray):
        self.marks = marks
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(marks), dtype=np.int64)])

    def count(self, at: np.ndarray) -> np.ndarray:
        """How many marks stand before each byte position."""
        word = at >> 3
        inside = (ONE << (8 * (at & 7)).astype(np.uint64)) - ONE
        return self.before[word] + np.bitwise_count(self.marks[word] & inside)

    def place(self, nth: np.ndarray) -> np.ndarray:
        """The byte position of each ``nth`` mark, counted from 0."""
        word = np.searchsorted(self.before, nth, side="right") - 1
        marks, skip = self.marks[word], nth - self.before[word]
        for passed in range(7):
            marks = np.where(skip > passed, marks & (marks - ONE), marks)
        return word * 8 + (np.bitwise_count((marks & (~marks + ONE)) - ONE) >> 3)


def _cut(texts: pa.Array, draws: list[np.ndarray]) -> tuple[memoryview, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of ``texts``; lines per text; four cut positions per text; characters before each cut."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    size = int(ends[-1] - ends[0])
    words = np.zeros(size // 8 + 1, "<u8")
    if size:
        words.view(np.uint8)[:size] = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    start, end = ends[:-1], ends[1:]
    marks = line_break_marks(words)
    last = end[end > start] - 1  # the last byte of a text ends a line even if it is no line break
    np.bitwise_or.at(marks, last >> 3, np.uint64(0x80) << (8 * (last & 7)).astype(np.uint64))
    lines = Marks(marks)
    first = lines.count(start)
    n = lines.count(end) - first
    a, b = draws[0] % (n + 1), draws[1] % (n + 1)
    cuts = [start]
    for k in (np.minimum(a, b), np.maximum(a, b)):
        cut = start.copy()
        cut[k > 0] = lines.place((first + k - 1)[k > 0]) + 1
        cuts.append(cut)
    cuts = np.stack([*cuts, end])
    return memoryview(words.view(np.uint8)), n, cuts, Marks(character_marks(words)).count(cuts)


def draw(doc_id: Column, seed: int, nth: int) -> Column:
    """The ``nth`` number below 2**32 drawn for a document."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * nth + 1, 8), 16, 10).cast("bigint")


def fill_in_middle(docs: DataFrame, percent: int = 50, suffix_first_percent: int = 50, seed: int = 0) -> DataFrame:
    """``doc_id``, ``lines``, ``form``, ``text``, ``prefix_chars`` and ``middle_chars`` of each document.

    ``percent`` of the documents are cut; ``suffix_first_percent`` of these have
    form "spm" (suffix, prefix, middle), the others "psm". The rest, and what
    cannot be cut, is "plain" and has no numbers of characters.
    """
    markers = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    p, s, m = markers

    def run(batches):
        for batch in (b.slice(i, DOCS_AT_ONCE) for b in batches for i in range(0, b.num_rows, DOCS_AT_ONCE)):
            texts = pc.fill_null(batch.column("text"), "")
            draws = [batch.column(f"draw_{i}").to_numpy() for i in range(4)]
            data, n, cuts, chars = _cut(texts, draws)
            out, forms = [], []
            for (a, b, c, d), whole, suffix_first in zip(
                    cuts.T.tolist(), (draws[2] % 100 >= percent).tolist(), (draws[3] % 100 < suffix_first_percent).tolist()):
                text = bytes(data[a:d])
                if whole or not text or any(marker in text for marker in markers):
                    form, parts = "plain", [text]
                elif suffix_first:
                    form, parts = "spm", [s, data[c:d], p, data[a:b], m, data[b:c]]
                else:
                    form, parts = "psm", [p, data[a:b], s, data[c:d], m, data[b:c]]
                forms.append(form)
                out.append(b"".join(parts))
            plain = np.array([f == "plain" for f in forms], bool)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n), pa.array(forms, pa.string()),
                 pa.array(out, pa.binary()).cast(pa.string()),
                 pa.array(chars[1] - chars[0], mask=plain), pa.array(chars[2] - chars[1], mask=plain)],
                names=["doc_id", "lines", "form", "text", "prefix_chars", "middle_chars"])

    doc_id = F.col("doc_id").cast("bigint")
    return docs.select(doc_id, F.col("text").cast("string"),
                       *[draw(doc_id, seed, i).alias(f"draw_{i}") for i in range(4)]).mapInArrow(
        run, "doc_id bigint, lines bigint, form string, text string, prefix_chars bigint, middle_chars bigint")


def original_text(text: Column, form: Column) -> Column:
    """The text that a fill-in-the-middle example was made of."""
    parts = F.split(text, "|".join((PREFIX, SUFFIX, MIDDLE)), -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(text))


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle example: its form and cuts, with digests of it and of the text restored."""
    made = fill_in_middle(read_parquet_table(spark, folder, "documents"), percent=100, seed=7)
    return made.select("doc_id", F.col("lines").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("text", 256).alias("output_sha256"),
                       F.sha2(original_text(F.col("text"), F.col("form")), 256).alias("restored_sha256"))
