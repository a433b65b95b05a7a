"""Aligning the tokens that two tokenizers give for the same texts.

Token A and token B are linked where they cover common bytes. Counted over a
corpus, the links say which token of B stands for a token of A, for instance to
carry embeddings or output distributions from one model to another.

Most tokens have a twin of the same bytes in the other vocabulary, and mostly
both stand at the same place. Such links are counted in a vector as long as the
vocabulary, one per task. Only the links of all other groups are counted by
pair in a shuffle.

Edge cases: null and empty texts have no tokens, nor have texts that a tokenizer
doesn't give back byte by byte; marks of special tokens inside a text are plain
text; rows with a null or repeated id are kept apart; other columns are ignored.
"""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.byte_pairs import SPLIT, Vocabulary
from tillroll.sources.staging import stage_table
from tillroll.sources.tables import read_parquet_table

DOCS_AT_ONCE = 500
# Texts of so many characters may hold a run of blanks that is too long for the pattern search of tiktoken.
LONG_TEXT = 100_000
LINKED = ("row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
          "twins array<int>, pairs array<struct<pair:bigint,links:int>>")


class TokenizerPair:
    """A byte-level tokenizer (A) and a piece tokenizer with byte fallback (B), with the bytes of their tokens."""

    def __init__(self, a_definition: str, b_model: bytes):
        a = Vocabulary(a_definition)
        if not (np.diff(a.merged) > 0).all():
            raise ValueError("the ids of merged tokens don't follow the order of the merges")
        special = set(a.special.values())
        ranks = {token: i for i, token in a.token_bytes.items() if i not in special}
        self.a = tiktoken.Encoding("a", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})
        self.vocabulary = a
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b_model)
        self.a_bytes = [a.token_bytes.get(i, b"") for i in range(a.size)]
        self.b_bytes = [self._piece_bytes(i) for i in range(self.b.get_piece_size())]
        self.a_sizes = np.array([*map(len, self.a_bytes)])
        self.b_sizes = np.array([*map(len, self.b_bytes)])
        by_bytes = {token: i for i, token in reversed([*enumerate(self.b_bytes)])}
        self.twin = np.array([by_bytes.get(token, -1) for token in self.a_bytes])
        # Each token id as text, followed by a comma or by what ends its side of a group.
        self.labels = np.array([f"{i}{end}" for ends, n in ((",|", a.size), (",;", len(self.b_bytes)))
                                for i in range(n) for end in ends], object)

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def _encode_a(self, text: str) -> list[int]:
        if len(text) < LONG_TEXT:
            return self.a.encode_ordinary(text)
        return np.frombuffer(b"".join(self.vocabulary.encode_words(SPLIT.findall(text))), np.int32).tolist()

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Token ids of both tokenizers; none for texts that one of them changes."""
        all_a = [self._encode_a(" " + t) if t else [] for t in texts]
        all_b = self.b.encode(texts, num_threads=1)
        for i, t in enumerate(texts):
            whole = (" " + t).encode()
            if not t or any(b"".join(map(table.__getitem__, ids)) != whole
                            for table, ids in ((self.a_bytes, all_a[i]), (self.b_bytes, all_b[i]))):
                all_a[i] = all_b[i] = []
        return all_a, all_b

    def link(self, all_a: list[list[int]], all_b: list[list[int]]) -> dict[str, list]:
        """Groups and links of a batch of documents, whose bytes are numbered through."""
        def flat(lists):
            return np.array([i for ids in lists for i in ids], np.int64), np.cumsum([0, *map(len, lists)])

        (a, a_cuts), (b, b_cuts) = flat(all_a), flat(all_b)
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        # Between two neighbouring ends of either kind lies one link: the tokens there overlap nowhere else.
        ends = np.union1d(a_ends, b_ends)
        a_at, b_at = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
        closes = (a_ends[a_at] == ends) & (b_ends[b_at] == ends)
        link_a, link_b = a[a_at], b[b_at]
        twins = closes & np.r_[True, closes[:-1]][:len(ends)] & (self.twin[link_a] == link_b)
        doc_ends = np.r_[0, a_ends][a_cuts]
        link_cuts = np.searchsorted(ends, doc_ends, side="right")
        group_cuts = np.r_[0, np.cumsum(closes)][link_cuts]
        twin_cuts = np.r_[0, np.cumsum(twins)][link_cuts]

        # Pairs of all other groups, counted within each document.
        doc = np.repeat(np.arange(len(all_a)), np.diff(link_cuts))[~twins]
        pair = (link_a * len(self.b_bytes) + link_b)[~twins]
        order = np.lexsort((pair, doc))
        doc, pair = doc[order], pair[order]
        new = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (pair[1:] != pair[:-1])][:len(pair)])
        times = np.diff(np.r_[new, len(pair)])
        pair_cuts = np.searchsorted(doc[new], np.arange(len(all_a) + 1))
        return {
            "n_a": np.diff(a_cuts), "n_b": np.diff(b_cuts), "n_groups": np.diff(group_cuts), "n_links": np.diff(link_cuts),
            "groups_sha256": self._digests(a, b, a_ends, b_ends, ends[closes], a_cuts + b_cuts),
            "twins": pa.ListArray.from_arrays(pa.array(twin_cuts, pa.int32()), pa.array(link_a[twins], pa.int32())),
            "pairs": pa.ListArray.from_arrays(pa.array(pair_cuts, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(pair[new]), pa.array(times, pa.int32())], ["pair", "links"])),
        }

    def _digests(self, a, b, a_ends, b_ends, group_ends, cuts) -> list[str]:
        """Digest of the groups of each document, written as "a1,a2|b1;a3|b2"; empty without tokens."""
        a_group, b_group = np.searchsorted(group_ends, a_ends), np.searchsorted(group_ends, b_ends)
        a_place = np.arange(len(a)) + np.searchsorted(b_group, a_group)
        b_place = np.arange(len(b)) + np.searchsorted(a_group, b_group, side="right")
        codes = np.empty(len(a) + len(b), np.int64)
        codes[a_place] = 2 * a + (group_ends[a_group] == a_ends)
        codes[b_place] = 2 * (b + len(self.a_bytes)) + (group_ends[b_group] == b_ends)
        labels = self.labels[codes].tolist()
        return [hashlib.sha256("".join(labels[i:j])[:-1].encode()).hexdigest() if i < j else ""
                for i, j in zip(cuts.tolist(), cuts[1:].tolist())]


@lru_cache(maxsize=1)
def _tokenizers(a_definition: str, b_model: bytes) -> TokenizerPair:
    return TokenizerPair(a_definition, b_model)


class Alignment:
    """Documents with linked tokens, and the count of every linked pair over all of them.

    ``documents`` has one row per document: counts of tokens, groups and links, a
    digest of its groups, ``twins`` (A ids linked one to one with the token of
    the same bytes) and ``pairs`` (all other links, counted by pair).
    ``pairs`` has one row per linked pair: ``a_id``, ``b_id``, ``links``, and
    ``is_best``, whether no other A id has more links with this B id.
    """

    def __init__(self, docs: DataFrame, a_file: str, b_file: str):
        context = docs.sparkSession.sparkContext
        with open(a_file, encoding="utf-8") as a, open(b_file, "rb") as b:
            definitions = a.read(), b.read()
        self.tokenizers = TokenizerPair(*definitions)
        self._shared = context.broadcast(definitions)  # a few MB, whatever the corpus
        self.documents = stage_table(self._link(docs), "linked_tokens")
        self.pairs = stage_table(self._count(), "token_pairs")

    def _link(self, docs: DataFrame) -> DataFrame:
        shared = self._shared

        def run(batches):
            both = _tokenizers(*shared.value)
            for batch in (b.slice(i, DOCS_AT_ONCE) for b in batches for i in range(0, b.num_rows, DOCS_AT_ONCE)):
                linked = both.link(*both.encode([t or "" for t in batch.column("text").to_pylist()]))
                columns = [c if isinstance(c, pa.Array) else pa.array(c) for c in linked.values()]
                yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), *columns],
                                                 names=["row", "doc_id", *linked])

        return docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"),
                           F.col("text").cast("string")).mapInArrow(run, LINKED)

    def _count(self) -> DataFrame:
        twin, n_b = self.tokenizers.twin, len(self.tokenizers.b_bytes)

        def count_twins(batches):
            links = np.zeros(len(twin), np.int64)
            for batch in batches:
                links += np.bincount(batch.column("twins").flatten(), minlength=len(twin))
            a = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(a * n_b + twin[a]), pa.array(links[a])], names=["pair", "links"])

        twins = self.documents.select("twins").mapInArrow(count_twins, "pair bigint, links bigint")
        others = self.documents.select(F.inline("pairs")).groupBy("pair").agg(F.sum("links").alias("links"))
        pairs = twins.union(others).groupBy("pair").agg(F.sum("links").alias("links")).select(
            F.expr(f"pair div {n_b}").alias("a_id"), (F.col("pair") % n_b).alias("b_id"), "links")
        most = pairs.groupBy("b_id").agg(F.max("links").alias("most"))  # one row per token at most
        return pairs.join(most, "b_id").select("a_id", "b_id", "links", (F.col("links") == F.col("most")).alias("is_best"))

    def support(self) -> DataFrame:
        """Per document, how well the corpus supports its links.

        ``n_best`` counts the links whose pair is the best of its B id,
        ``count_sum`` adds up the corpus-wide counts of all its links.
        """
        twin, n_b = self.tokenizers.twin, len(self.tokenizers.b_bytes)
        links, best = np.zeros(len(twin), np.int64), np.zeros(len(twin), np.int64)
        twins = self.documents.sparkSession.createDataFrame(
            [(i, b) for i, b in enumerate(twin.tolist()) if b >= 0], "a_id bigint, b_id bigint")
        for a, n, is_best in self.pairs.join(twins, ["a_id", "b_id"]).select("a_id", "links", "is_best").collect():
            links[a], best[a] = n, is_best  # one row per token at most

        def add_twins(batches):
            for batch in batches:
                ids, cuts = batch.column("twins").flatten(), np.r_[0, np.cumsum(batch.column("n_twins"))]
                sums = [np.diff(np.r_[0, np.cumsum(values[ids])][cuts]) for values in (best, links)]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *map(pa.array, sums)],
                                                 names=[*kept, "twin_best", "twin_sum"])

        kept = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
        docs = self.documents.select(*kept, "twins", F.size("twins").alias("n_twins")).mapInArrow(
            add_twins, LINKED.split(", twins")[0] + ", twin_best bigint, twin_sum bigint")
        counts = self.pairs.select((F.col("a_id") * n_b + F.col("b_id")).alias("pair"), F.col("links").alias("corpus_links"),
                                   "is_best")
        others = (self.documents.select("row", F.inline("pairs")).join(counts, "pair").groupBy("row").agg(
            F.sum(F.when(F.col("is_best"), F.col("links")).otherwise(0)).alias("best"),
            F.sum(F.col("links") * F.col("corpus_links")).alias("sum")))
        return docs.join(others, "row", "left").select(
            *kept[1:6], (F.col("twin_best") + F.coalesce("best", F.lit(0))).alias("n_best"),
            (F.col("twin_sum") + F.coalesce("sum", F.lit(0))).alias("count_sum"), "groups_sha256")


def aligned_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token alignment of every document between a byte-level vocabulary and one of pieces.

    ``tokenizers`` is the folder with byte_bpe_50k.json and piece_bpe_32k.model,
    by default the one that the environment variable TOKENIZER_DIR names.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    return Alignment(read_parquet_table(spark, folder, "documents"), os.path.join(tokenizers, "byte_bpe_50k.json"),
                     os.path.join(tokenizers, "piece_bpe_32k.model")).support()
