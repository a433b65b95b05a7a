"""Scoring the toxicity of documents by their nearest labelled examples.

A text is compared by all its words, and by the word beginnings that stand out
in toxic examples. Weights are TF-IDF with document counts over all documents;
terms that stand out in toxic examples weigh several times as much, so an
insult counts in a long text, while a text with an unknown insult still finds
the examples that it resembles otherwise. Every example is indexed by all its
terms. The few terms that most examples have are compared as a matrix; all others
are listed in blocks of examples, with the highest weight of each term there. These
bound the cosines of a block, and blocks that can't hold one of the nearest
examples are skipped, so the nearest examples are exact. Their votes, weighted by closeness and calibrated
on the examples themselves, give the score; the nearest ones are its evidence.

Edge cases: a null or empty text, like one that shares no word with an example,
has no neighbours and gets the calibrated score of such texts; without examples
of both labels every text scores their share (0 without examples).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from tillroll.llm.labelled import fit_logistic, labelled_sample, outside_fold, sigmoid
from tillroll.sources.tables import read_parquet_table

WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 5, 6, 7)
# The most examples that are indexed.
EXAMPLES = 3_000
# Documents that a task holds as words at once.
DOCS_AT_ONCE = 500
# Terms with so many examples that a matrix is faster than lists.
COMMON_TERMS = 512
# Examples in one block of the index.
BLOCK = 32
# How telling a term must be to weigh more: chance makes one in 3,000 so telling.
LEAST_EVIDENCE = 8.0
TELLING_WEIGHT = 4
NEIGHBOURS = 40
# Votes weigh by this power of the cosine, so that a copy of an example outvotes many distant ones.
CLOSENESS = 4
PRIOR_WEIGHT = 0.2


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, DOCS_AT_ONCE) for batch in batches for i in range(0, batch.num_rows, DOCS_AT_ONCE))


def forms(word: str) -> list[str]:
    return [word, *(word[:n] + "-" for n in BEGINNINGS if len(word) > n)]


def word_counts(text: str | None) -> Counter:
    return Counter(WORD.findall((text or "").lower()))


class Vocabulary:
    """Term ids and weights; ``unseen`` is the weight of words that no example has."""

    def __init__(self, terms: dict[str, int], weights: np.ndarray, unseen: float = 1.0):
        self.terms, self.weights, self.unseen = terms, weights, unseen
        self.openings = {t[:BEGINNINGS[0]] for t in terms if t.endswith("-")}
        # Words that count for no word beginning, most of all.
        self.plain = {t: i for t, i in terms.items() if t[:BEGINNINGS[0]] not in self.openings}

    def count(self, text: str | None) -> tuple[dict[int, int], list[int]]:
        """How often each known term occurs in a text, and each unseen word."""
        counts, terms = word_counts(text), self.terms
        ids = [*map(self.plain.get, counts)]
        found, unseen = dict(zip(ids, counts.values())), []
        if found.pop(None, 0):
            for word, n in [(word, n) for (word, n), i in zip(counts.items(), ids) if i is None]:
                if word not in terms:
                    unseen.append(n)
                for term in [word, *(forms(word)[1:] if word[:BEGINNINGS[0]] in self.openings else ())]:
                    if term in terms:
                        found[terms[term]] = found.get(terms[term], 0) + n
        return found, unseen

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and weights of the known terms of a text, whose length with its unseen words is 1."""
        found, unseen = self.count(text)
        ids = np.fromiter(found.keys(), np.int64, len(found))
        weights = (1 + np.log(np.fromiter(found.values(), float, len(found)))) * self.weights[ids]
        others = (1 + np.log(np.array(unseen, float))) * self.unseen
        return ids, weights / max(1e-12, float(np.sqrt((weights ** 2).sum() + (others ** 2).sum())))


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers of the ranges from ``starts`` to below ``ends``, one range after another."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class Index:
    """Labelled examples by term and block.

    An entry stands for a term in a block: the highest weight there and the range
    of its postings, which hold the examples with their weights.
    """

    def __init__(self, examples: list[tuple[int, int, np.ndarray, np.ndarray]], terms: int):
        # Examples with the same commonest word, mostly of one language, lie together.
        examples = sorted(examples, key=lambda e: (int(e[2][np.argmin(e[3])]) if len(e[2]) else -1, e[0]))
        self.doc_ids = np.array([e[0] for e in examples], np.int64)
        self.labels = np.array([e[1] for e in examples], float)
        self.blocks = -(-len(examples) // BLOCK)
        term = np.concatenate([np.empty(0, np.int64), *(e[2] for e in examples)])
        weight = np.concatenate([np.empty(0), *(e[3] for e in examples)])
        example = np.repeat(np.arange(len(examples)), [len(e[2]) for e in examples])
        common = np.argsort(-np.bincount(term, minlength=terms), kind="stable")[:COMMON_TERMS]
        self.row = np.full(terms, -1)
        self.row[common] = np.arange(len(common))
        self.common = np.zeros((len(common), len(examples)), np.float32)
        row = self.row[term]
        self.common[row[row >= 0], example[row >= 0]] = weight[row >= 0]
        term, weight, example = term[row < 0], weight[row < 0], example[row < 0]
        order = np.lexsort((example, term))
        self.example, self.weight = example[order], weight[order]
        entry = term[order] * max(1, self.blocks) + self.example // BLOCK
        first = np.flatnonzero(np.r_[True, entry[1:] != entry[:-1]][:len(entry)])
        self.postings = np.r_[first, len(entry)]
        self.block = entry[first] % max(1, self.blocks)
        self.highest = np.maximum.reduceat(self.weight, first) if len(first) else np.empty(0)
        self.starts = np.searchsorted(term[order][first], np.arange(terms + 1))

    def nearest(self, vectors: list[tuple[np.ndarray, np.ndarray]],
                without: list[int] | None = None) -> list[tuple[np.ndarray, np.ndarray]]:
        """Places and cosines of the examples nearest to each vector, nearest first.

        ``without`` leaves out one doc_id for each vector.
        """
        if not len(self.doc_ids) or not vectors:
            return [(np.empty(0, np.int64), np.empty(0))] * len(vectors)
        wanted = np.zeros((len(vectors), len(self.common)), np.float32)
        rare = []
        for i, (ids, weights) in enumerate(vectors):
            row = self.row[ids]
            wanted[i, row[row >= 0]] = weights[row >= 0]
            rare.append((ids[row < 0], weights[row < 0]))
        totals = (wanted @ self.common).astype(float)
        if without is not None:
            totals[np.array(without)[:, None] == self.doc_ids] = -np.inf
        return [self._nearest(total, *terms) for total, terms in zip(totals, rare)]

    def _nearest(self, total: np.ndarray, ids: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples, given their cosines over common terms and the rare terms to add."""
        def least() -> float:
            return np.partition(total, -NEIGHBOURS)[-NEIGHBOURS] if len(total) > NEIGHBOURS else 0.0

        begins, ends = self.starts[ids], self.starts[ids + 1]
        entries, weights = _ranges(begins, ends), np.repeat(weights, ends - begins)
        if len(entries):
            blocks = self.block[entries]
            bounds = np.bincount(blocks, self.highest[entries] * weights, self.blocks)
            bounds += np.maximum.reduceat(total, np.arange(0, len(total), BLOCK))
            # More terms only add to a cosine, so a block below what is reached already can't matter.
            inside = (bounds >= least() - 1e-9)[blocks]
            begins, ends = self.postings[entries[inside]], self.postings[entries[inside] + 1]
            at = _ranges(begins, ends)
            total = total + np.bincount(self.example[at], self.weight[at] * np.repeat(weights[inside], ends - begins), len(total))
        places = np.flatnonzero((total >= least()) & (total > 0))
        places = places[np.lexsort((self.doc_ids[places], -total[places]))[:NEIGHBOURS]]
        return places, total[places]

    def vote(self, places: np.ndarray, cosines: np.ndarray, share: float) -> float:
        """Share of toxic examples among the nearest by closeness, drawn towards the overall share."""
        votes = cosines ** CLOSENESS
        return float((votes @ self.labels[places] + PRIOR_WEIGHT * share) / (votes.sum() + PRIOR_WEIGHT))


def _terms(examples: DataFrame, share: float) -> pa.Table:
    """``term``, ``all`` (examples with it) and ``telling``: all words of the examples and the telling beginnings.

    Telling terms occur in toxic examples far more often than by chance.
    """
    def count(batches):
        toxic, clean = Counter(), Counter()
        for batch in _parts(batches):
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                (toxic if label else clean).update({f for w in word_counts(text) for f in forms(w)})
        terms = [*{*toxic, *clean}]
        yield pa.RecordBatch.from_pydict({"term": pa.array(terms, pa.string()),
                                          "toxic": pa.array([toxic[t] for t in terms], pa.int64()),
                                          "clean": pa.array([clean[t] for t in terms], pa.int64())})

    counts = examples.select("text", "label").mapInArrow(count, "term string, toxic bigint, clean bigint").groupBy(
        "term").agg(F.sum("toxic").alias("toxic"), (F.sum("toxic") + F.sum("clean")).alias("all"))
    toxic, clean = F.col("toxic"), F.col("all") - F.col("toxic")
    # Chance puts a term in so many toxic examples with a probability of at most exp(-evidence).
    evidence = toxic * F.log(toxic / (F.col("all") * share)) + F.when(
        clean > 0, clean * F.log(clean / (F.col("all") * (1 - share)))).otherwise(0.0)
    telling = (toxic > F.col("all") * (1 + 2 * share) / 3) & (evidence > LEAST_EVIDENCE)
    return counts.select("term", "all", F.coalesce(telling, F.lit(False)).alias("telling")).where(
        "telling or not endswith(term, '-')").toArrow().sort_by("term")


def _document_counts(docs: DataFrame, terms: dict[str, int]) -> np.ndarray:
    """Number of documents with each term, over all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(terms, np.empty(0)))

    def count(batches):
        n = np.zeros(len(terms), np.int64)
        for batch in _parts(batches):
            for text in batch.column("text").to_pylist():
                n[list(shared.value.count(text)[0])] += 1
        yield pa.RecordBatch.from_pydict({"term": np.flatnonzero(n), "n": n[n > 0]})

    found = docs.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(terms), np.int64)
    counts[found.column("term").to_numpy()] = found.column("n").to_numpy()
    return counts


def _vocabulary(docs: DataFrame, examples: DataFrame, share: float) -> Vocabulary:
    table = _terms(examples, share)
    terms = {t: i for i, t in enumerate(table.column("term").to_pylist())}
    idf = np.log((1 + docs.count()) / (1 + _document_counts(docs, terms))) + 1
    # Words that no example has are about as rare as those that one has.
    once = table.column("all").to_numpy() == 1
    unseen = float(idf[once].mean()) if once.any() else 1.0
    return Vocabulary(terms, idf * np.where(table.column("telling").to_numpy(), TELLING_WEIGHT, 1), unseen)


def score_toxicity(docs: DataFrame, examples: DataFrame) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``evidence``, the doc_ids of the nearest examples.

    The two replace columns of those names.

    ``examples`` holds ``doc_id``, ``text`` and ``label`` (1: toxic, 0: not)
    and must be a bounded sample, as its vectors go to every executor.
    """
    docs = docs.drop("score", "evidence").withColumn("text", F.col("text").cast("string"))
    total, toxic = examples.agg(F.count("label"), F.sum("label")).first()
    share = (toxic or 0) / total if total else 0.0
    vocabulary = _vocabulary(docs, examples, share) if 0 < share < 1 else Vocabulary({}, np.empty(0))
    context = docs.sparkSession.sparkContext
    words = context.broadcast(vocabulary)

    def vectors(batches):
        for batch in _parts(batches):
            found = [words.value.vector(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), pa.array([i for i, _ in found], pa.list_(pa.int64())),
                 pa.array([w for _, w in found], pa.list_(pa.float64()))], names=["doc_id", "label", "ids", "weights"])

    known = []
    if vocabulary.terms:
        table = examples.select("doc_id", "text", "label").mapInArrow(
            vectors, "doc_id bigint, label int, ids array<bigint>, weights array<double>").toArrow().sort_by("doc_id")
        known = [(i, label, ids.values.to_numpy(), weights.values.to_numpy()) for i, label, ids, weights in zip(
            table.column("doc_id").to_pylist(), table.column("label").to_pylist(), table.column("ids"), table.column("weights"))]
    index = context.broadcast(Index(known, len(vocabulary.terms)))

    def left_out(batches):
        for batch in _parts(batches):
            near = index.value.nearest([words.value.vector(t) for t in batch.column("text").to_pylist()],
                                       batch.column("doc_id").to_pylist())
            votes = [index.value.vote(*n, share) for n in near]
            yield pa.RecordBatch.from_arrays([pa.array(votes, pa.float64()), batch.column("label")], names=["vote", "label"])

    calibration = None
    if known:
        votes = examples.select("doc_id", "text", "label").mapInArrow(left_out, "vote double, label int").toArrow()
        calibration = fit_logistic(votes.column("vote").to_numpy()[:, None], votes.column("label").to_numpy().astype(float))

    def run(batches):
        for batch in _parts(batches):
            near = index.value.nearest([words.value.vector(t) for t in batch.column("text").to_pylist()])
            votes = np.array([index.value.vote(*n, share) for n in near])
            scores = sigmoid(votes * calibration[0] + calibration[1]) if calibration is not None else votes
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores, pa.float64()),
                 pa.array([index.value.doc_ids[places] for places, _ in near], pa.list_(pa.int64()))],
                names=[*batch.schema.names, "score", "evidence"])

    schema = StructType([*docs.schema.fields, StructField("score", DoubleType()),
                         StructField("evidence", ArrayType(LongType()))])
    return docs.mapInArrow(run, schema)


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score per document, learned from four fifths of the labels; the rest is held out."""
    docs, labels = (read_parquet_table(spark, folder, name) for name in ("documents", "labels"))
    held_out = ~outside_fold(F.col("doc_id"), 5, 0)
    examples = labelled_sample(docs, labels.where(~held_out), "toxic", EXAMPLES)
    return score_toxicity(docs.select("doc_id", "text"), examples).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
