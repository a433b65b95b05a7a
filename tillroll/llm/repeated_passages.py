"""Removing passages that occur more than once in a corpus.

A window is a number of consecutive words of one document. The words of every
window whose word sequence also starts anywhere else are removed.

1. Each window names an anchor, the short phrase in it with the lowest hash.
   Equal windows name equal anchors, so only windows whose anchor occurs twice
   can recur; that leaves few windows to count.
2. The remaining windows are counted over the corpus, which confirms the
   recurring ones.
3. Documents are dealt out in shards of bounded size. For each shard, the
   confirmed passages (runs of recurring windows) are compiled into
   Aho-Corasick automata over words, and all its documents are streamed through
   them to locate every occurrence.

What travels between steps is counted per shard first, so a passage that a
third of all documents share is one row per shard. Windows are told apart by
64-bit hashes of their words.

Edge cases: a null or empty text has no words; documents shorter than a window
stay as they are; repeated rows are copies of each other and so lose all they
share; other input columns are ignored.
"""

from __future__ import annotations

from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillroll.sources.tables import read_parquet_table

ANCHOR_WORDS = 8
DOCS_PER_SHARD = 1000
# Words of all passages in one automaton; a node takes about 100 bytes.
AUTOMATON_WORDS = 1_000_000
# One private code point per word stands for it in an automaton: the low 20 bits of its hash.
FIRST_SYMBOL, SYMBOL_BITS = 0x10000, np.uint64(0xFFFFF)


def combined(codes: np.ndarray, size: int) -> np.ndarray:
    """A well-mixed hash of each ``size`` consecutive codes, in order."""
    n = max(0, len(codes) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += codes[i:i + n]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


def sliding(best, values: np.ndarray, size: int) -> np.ndarray:
    """``best`` (minimum or maximum) of each ``size`` consecutive values."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = best(values[:-step], values[step:]) if len(values) > step else values[:0]
        done += step
    return values


class Shard:
    """Words of some documents and the windows over them; windows never span two documents."""

    def __init__(self, texts: list[bytes | None], window: int):
        self.words = [(t or b"").split() for t in texts]  # bytes: only ASCII white space parts words
        lengths = [len(w) for w in self.words]
        self.ends = np.cumsum(lengths, dtype=np.int64)
        self.codes = np.fromiter(map(xxh64_intdigest, chain.from_iterable(self.words)), np.uint64, sum(lengths))
        self.size = window
        n = max(0, len(self.codes) - window + 1)
        self.whole = np.arange(n) + window <= np.repeat(self.ends, lengths)[:n]
        self.phrases = combined(self.codes, min(ANCHOR_WORDS, window))
        self.span = window - min(ANCHOR_WORDS, window) + 1
        self.anchors = sliding(np.minimum, self.phrases, self.span)

    def anchor_places(self) -> np.ndarray:
        """The anchor at each place that is the anchor of a window."""
        if not self.whole.any():
            return self.phrases[:0]
        named = np.pad(np.where(self.whole, self.anchors, np.uint64(0)), self.span - 1)
        return self.phrases[sliding(np.maximum, named, self.span) == self.phrases]

    def windows(self) -> np.ndarray:
        return combined(self.codes, self.size)


def _counted(values: np.ndarray, shard: int) -> pa.Table:
    values, n = np.unique(values.view(np.int64), return_counts=True)
    return pa.table({"value": values, "shard": np.full(len(values), shard, np.int32), "n": n.astype(np.int64)})


def _recurring(counted: DataFrame) -> DataFrame:
    """The rows of values that occur twice or more over all shards."""
    total = F.sum("n").over(Window.partitionBy("value"))
    return counted.withColumn("total", total).where("total >= 2").select("value", "shard")


def _values(table: pa.Table) -> np.ndarray:
    return table.column("value").to_numpy().view(np.uint64)


def symbols(codes: np.ndarray) -> str:
    return ((codes & SYMBOL_BITS).astype("<u4") + np.uint32(FIRST_SYMBOL)).tobytes().decode("utf-32-le")


def automata(passages: list[str]):
    """Automata over the passages, each of bounded size."""
    automaton, words = ahocorasick.Automaton(ahocorasick.STORE_LENGTH), 0
    for passage in passages:
        automaton.add_word(passage)
        words += len(passage)
        if words > AUTOMATON_WORDS:
            automaton.make_automaton()
            yield automaton
            automaton, words = ahocorasick.Automaton(ahocorasick.STORE_LENGTH), 0
    if words:
        automaton.make_automaton()
        yield automaton


def covered(shard: Shard, recurring: np.ndarray) -> np.ndarray:
    """Whether each word of the shard lies in an occurrence of a passage of recurring windows."""
    hit = np.isin(shard.windows(), recurring) & shard.whole
    steps = np.diff(np.r_[False, hit, False].astype(np.int8))
    # A run of windows ends where its document does, as the next document's first window would skip words.
    begins, finishes = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)
    passages = {symbols(shard.codes[a:b + shard.size - 1]) for a, b in zip(begins, finishes)}
    change = np.zeros(len(shard.codes) + 1, np.int64)
    for automaton in automata(sorted(passages)):
        start = 0
        for end in shard.ends.tolist():
            for last, length in automaton.iter(symbols(shard.codes[start:end])):
                change[start + last + 1 - length] += 1
                change[start + last + 1] -= 1
            start = end
    return np.cumsum(change[:-1]) > 0


def remove_repeated_passages(docs: DataFrame, window: int = 50, docs_per_shard: int = DOCS_PER_SHARD) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``text``: the kept words, joined by one space."""
    shards = max(1, -(-docs.count() // docs_per_shard))
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string").cast("binary").alias("text"),
                        F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("shard"))
    counts = "value bigint, shard int, n bigint"

    def opened(table: pa.Table) -> Shard:
        return Shard(table.column("text").to_pylist(), window)

    def anchors(key, table):
        return _counted(opened(table).anchor_places(), key[0].as_py())

    def windows(key, table, recurring):
        shard = opened(table)
        return _counted(shard.windows()[shard.whole & np.isin(shard.anchors, _values(recurring))], key[0].as_py())

    def removed(key, table, recurring):
        shard = opened(table)
        gone = np.split(covered(shard, _values(recurring)), shard.ends[:-1]) if table.num_rows else []
        kept = [b" ".join([w for w, g in zip(words, out.tolist()) if not g]) for words, out in zip(shard.words, gone)]
        return pa.table({"doc_id": table.column("doc_id"), "n_words": pa.array(map(len, shard.words), pa.int64()),
                         "n_removed": pa.array([int(g.sum()) for g in gone], pa.int64()),
                         "text": pa.array(kept, pa.binary()).cast(pa.string())})

    dealt = texts.groupBy("shard")
    repeated = _recurring(dealt.applyInArrow(anchors, counts))
    repeated = _recurring(dealt.cogroup(repeated.groupBy("shard")).applyInArrow(windows, counts))
    return dealt.cogroup(repeated.groupBy("shard")).applyInArrow(
        removed, "doc_id bigint, n_words bigint, n_removed bigint, text string")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed per document because a passage of 35 words around them recurs, with a digest of what stays."""
    kept = remove_repeated_passages(read_parquet_table(spark, folder, "documents"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
