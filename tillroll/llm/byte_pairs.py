"""Byte-pair encoding of texts to token ids, and back.

A text is cut into words by the tokenizer's split pattern. The distinct words
of a partition are encoded together: an index maps each mergeable pair to all
its positions in these words; the lowest active rank is merged at all its
positions at once, and the lists of the pairs next to them are updated.

A vocabulary whose merges only use tokens made by earlier merges gives the same
result this way as word by word; loading checks that.

Edge cases: a null or empty text has no tokens and decodes to an empty text;
ids outside the vocabulary decode to nothing; repeated rows are encoded alike.
"""

from __future__ import annotations

import heapq
import json
from collections import defaultdict
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.tables import read_parquet_table

# Contractions, letters, digits, other signs and white space, as the vocabulary was made with.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Encoded words that a task keeps from one batch to the next.
KEPT_WORDS = 300_000
# Documents whose new words are encoded together.
DOCS_AT_ONCE = 250


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Merge ranks, token bytes and special tokens of a byte-level tokenizer file."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        letters, vocab = byte_letters(), parsed["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.token_bytes = {i: bytes(letters[c] for c in token) for token, i in vocab.items()}
        self.token_bytes |= {i: token.encode() for token, i in self.special.items()}
        self.byte_ids = np.zeros(256, np.int64)
        for letter, b in letters.items():
            self.byte_ids[b] = vocab[letter]
        self.size = max(self.token_bytes) + 1
        # Bytes by id; the last entry stands for ids outside the vocabulary.
        self.bytes_by_id = pa.array([self.token_bytes.get(i, b"") for i in range(self.size + 1)], pa.large_binary())
        merges = [m if isinstance(m, list) else m.split(" ") for m in parsed["model"]["merges"]]
        self.left = np.array([vocab[a] for a, _ in merges], np.int64)
        self.right = np.array([vocab[b] for _, b in merges], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        made = np.full(self.size, -1)
        made[self.merged] = np.arange(len(merges))
        if (np.maximum(made[self.left], made[self.right]) >= np.arange(len(merges))).any():
            raise ValueError("a merge uses a token that only a later merge makes")
        keys = self.left * self.size + self.right
        self.rank_of_key = np.argsort(keys)
        self.keys = keys[self.rank_of_key]
        pattern = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self.special_pattern = regex.compile(f"({pattern})") if pattern else None

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, -1 where it can't be merged."""
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.rank_of_key[at], -1)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Token ids of each word as packed int32 values, all words merged together by ascending rank."""
        if not words:
            return []
        raw = [w.encode() for w in words]
        ends = np.cumsum([len(w) + 1 for w in raw])  # one gap after each word
        total = int(ends[-1])
        ids = np.full(total + 1, -1, np.int64)
        letters = np.frombuffer(b"\0".join(raw) + b"\0", np.uint8)
        inside = np.ones(total, bool)
        inside[ends - 1] = False
        ids[:total][inside] = self.byte_ids[letters[inside]]
        after, before = np.arange(1, total + 2), np.arange(-1, total)
        positions: dict[int, list[np.ndarray]] = defaultdict(list)
        active: list[int] = []

        def index(at: np.ndarray) -> None:
            at = at[(ids[at] >= 0) & (ids[after[at]] >= 0)]
            rank = self.ranks(ids[at], ids[after[at]])
            at, rank = at[rank >= 0], rank[rank >= 0]
            if not len(at):
                return
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            cuts = np.flatnonzero(np.diff(rank)) + 1
            starts = [0, *cuts.tolist()]
            for r, a, b in zip(rank[starts].tolist(), starts, [*starts[1:], len(at)]):
                if r not in positions:
                    heapq.heappush(active, r)
                positions[r].append(at[a:b])

        index(np.arange(total))
        while active:
            rank = heapq.heappop(active)
            lists = positions.pop(rank)
            left, right = self.left[rank], self.right[rank]
            at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            at = at[(ids[at] == left) & (ids[after[at]] == right)]
            if left == right and len(at) > 1:  # in a run of equal tokens only every other pair merges
                at = np.sort(at)
                new_run = np.r_[True, after[at[:-1]] != at[1:]]
                first = np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))
                at = at[(np.arange(len(at)) - first) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            ids[at], ids[gone] = self.merged[rank], -2
            after[at] = after[gone]
            before[after[at]] = at
            index(np.unique(np.concatenate([before[at][before[at] >= 0], at])))
        ids = ids[:total]
        keep = ids >= 0
        cuts = [0, *(np.cumsum(keep)[ends - 1] * 4).tolist()]
        packed = ids[keep].astype(np.int32).tobytes()
        return [packed[a:b] for a, b in zip(cuts, cuts[1:])]

    def decode(self, lists: pa.ListArray) -> list[str]:
        """The text of each list of token ids, all taken from the vocabulary at once."""
        ids = pc.fill_null(lists.flatten(), -1).to_numpy(zero_copy_only=False)
        taken = self.bytes_by_id.take(pa.array(np.where((ids < 0) | (ids > self.size), self.size, ids)))
        _, offsets, data = taken.buffers()
        cuts = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))])
        ends = np.frombuffer(offsets, np.int64)[:len(taken) + 1][cuts].tolist()
        return [str(data[a:b], "utf-8", "replace") if a < b else "" for a, b in zip(ends, ends[1:])]

    def split(self, text: str) -> list[str]:
        """Words of ``text``; special tokens stand as words of their own."""
        if self.special_pattern is None or not any(s in text for s in self.special):
            return SPLIT.findall(text)
        parts = self.special_pattern.split(text)
        return list(chain.from_iterable([p] if i % 2 else SPLIT.findall(p) for i, p in enumerate(parts)))


@lru_cache(maxsize=2)
def _vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(definition)


def _definition(spark: SparkSession, tokenizer_file: str):
    """The tokenizer file (a few MB, whatever the corpus), sent to each executor once."""
    with open(tokenizer_file, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id`` and ``ids``: the token ids of each whole text."""
    shared = _definition(docs.sparkSession, tokenizer_file)

    def run(batches):
        vocabulary, known = _vocabulary(shared.value), {}
        for batch in batches:
            for part in (batch.slice(i, DOCS_AT_ONCE) for i in range(0, batch.num_rows, DOCS_AT_ONCE)):
                texts = [vocabulary.split(t or "") for t in part.column("text").to_pylist()]
                if len(known) > KEPT_WORDS:
                    known.clear()
                if not known:
                    known.update({s: np.int32(i).tobytes() for s, i in vocabulary.special.items()})
                new = [w for w in set(chain.from_iterable(texts)) if w not in known]
                known.update(zip(new, vocabulary.encode_words(new)))
                coded = [b"".join(map(known.__getitem__, words)) for words in texts]
                offsets = np.cumsum([0, *map(len, coded)]) // 4
                flat = np.frombuffer(b"".join(coded), np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))],
                    names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, ids array<int>")


def decode(coded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``text``: the text that each list of token ids stands for.

    Bytes that are no valid UTF-8 become replacement characters. A null list
    gives an empty text.
    """
    shared = _definition(coded.sparkSession, tokenizer_file)

    def run(batches):
        vocabulary = _vocabulary(shared.value)
        for batch in batches:
            for part in (batch.slice(i, DOCS_AT_ONCE) for i in range(0, batch.num_rows, DOCS_AT_ONCE)):
                ids = part.column("ids")
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, pa.array(vocabulary.decode(ids), pa.string())],
                                                 names=["doc_id", "ids", "text"])

    return coded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids array<int>, text string")


def encoded_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token count per document, with digests of its ids and of the text they decode to.

    ``tokenizer_file`` defaults to byte_bpe_50k.json in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = tokenizer_file or default_tokenizer()
    coded = encode(read_parquet_table(spark, folder, "documents"), path)
    return decode(coded, path).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def default_tokenizer() -> str:
    import os
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
