"""Scoring the quality of documents with a small byte-level convolutional network.

A text's bytes are cut into overlapping chunks that cover all of it. Learned
filters slide over each chunk; the strongest response of each filter in the
chunk (max-pooling) gives the chunk a logit, and the mean and the lowest logit
of its chunks give the document one probability.

The network is trained on the driver from a sample of labelled texts of bounded
size; every document is scored whole.

Edge cases: a null or empty text is one empty chunk and scores like any other;
without labels of both kinds there is nothing to learn, and every text scores
the share of good labels (0.5 without labels).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.labelled import fit_logistic, labelled_sample, outside_fold, sigmoid
from tillroll.sources.tables import read_parquet_table

WIDTH, FILTERS = 6, 16
CHUNK, STEP = 256, 250  # chunks overlap by a filter's width
CHUNKS_AT_ONCE = 2048
# The training sample: labelled texts, chunks taken at random from each, and passes over them.
TRAINING_TEXTS, TRAINING_CHUNKS, PASSES = 6000, 6, 5


def chunks_of(text: bytes) -> np.ndarray:
    """Overlapping rows of CHUNK bytes that cover ``text``, the last one filled up with zeros."""
    n = max(1, -(-(len(text) - (CHUNK - STEP)) // STEP))
    padded = np.zeros((n - 1) * STEP + CHUNK, np.uint8)
    padded[:len(text)] = np.frombuffer(text, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::STEP]


@dataclass
class Network:
    """``filters[offset, byte]`` holds what a byte at an offset adds to each filter's response."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    constant: float = 0.0
    combine: np.ndarray | None = None  # of the mean logit, the lowest logit, and a constant

    def responses(self, chunks: np.ndarray) -> np.ndarray:
        """Response of each filter at each place: chunks x places x filters."""
        places = CHUNK - WIDTH + 1
        out = self.filters[0][chunks[:, :places]]
        for offset in range(1, WIDTH):
            out += self.filters[offset][chunks[:, offset:offset + places]]
        return out

    def logits(self, chunks: np.ndarray) -> np.ndarray:
        """The logit of each chunk; few chunks at a time, to stay in the processor's cache."""
        parts = [np.maximum(self.responses(chunks[i:i + 32]).max(axis=1) + self.bias, 0)
                 for i in range(0, len(chunks), 32)]
        return np.concatenate(parts) @ self.weights + self.constant

    def summaries(self, texts: list[bytes]) -> np.ndarray:
        """Mean and lowest chunk logit of each text."""
        out = np.empty((len(texts), 2))
        for i, text in enumerate(texts):
            chunks = chunks_of(text)
            logits = np.concatenate([self.logits(chunks[a:a + CHUNKS_AT_ONCE])
                                     for a in range(0, len(chunks), CHUNKS_AT_ONCE)])
            out[i] = logits.mean(), logits.min()
        return out

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return sigmoid(self.summaries(texts) @ self.combine[:2] + self.combine[2])


def train(texts: list[bytes], labels: np.ndarray, seed: int = 5, batch: int = 64, rate: float = 0.01) -> Network:
    """A network that tells texts labelled 1 from those labelled 0, fitted with Adam."""
    rng = np.random.default_rng(seed)
    taken = [c[rng.permutation(len(c))[:TRAINING_CHUNKS]] for c in map(chunks_of, texts)]
    chunks, wanted = np.concatenate(taken), np.repeat(labels, [len(c) for c in taken]).astype(np.float32)
    net = Network(rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
                  rng.normal(0, 0.3, FILTERS).astype(np.float32))
    rare = 0.5 / np.maximum(1e-6, np.where(wanted == 1, wanted.mean(), 1 - wanted.mean()))  # both labels weigh alike
    parameters = [net.filters, net.bias, net.weights]
    first, second, t = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters], 0
    for _ in range(PASSES):
        order = rng.permutation(len(chunks))
        for rows in (order[i:i + batch] for i in range(0, len(order), batch)):
            x, t = chunks[rows], t + 1
            responses = net.responses(x)
            best = responses.argmax(axis=1)  # the gradient only reaches the strongest place
            pooled = np.maximum(np.take_along_axis(responses, best[:, None], 1)[:, 0] + net.bias, 0)
            error = (sigmoid(pooled @ net.weights + net.constant) - wanted[rows]) * rare[rows] / len(rows)
            back = error[:, None] * net.weights * (pooled > 0)
            slope = np.zeros_like(net.filters)
            for offset in range(WIDTH):
                np.add.at(slope[offset], (np.take_along_axis(x, best + offset, 1), np.arange(FILTERS)), back)
            net.constant -= 0.1 * float(error.sum())
            for k, gradient in enumerate((slope, back.sum(axis=0), pooled.T @ error)):
                first[k] = 0.9 * first[k] + 0.1 * gradient
                second[k] = 0.99 * second[k] + 0.01 * gradient ** 2
                parameters[k] -= (rate * (first[k] / (1 - 0.9 ** t)) / (np.sqrt(second[k] / (1 - 0.99 ** t)) + 1e-6)).astype(np.float32)
    net.combine = fit_logistic(net.summaries(texts), labels)
    return net


def score_quality(docs: DataFrame, examples: DataFrame) -> DataFrame:
    """``doc_id`` and ``score``, the probability that a text is good.

    ``examples`` holds ``text`` and ``label`` (1: good, 0: not) and must be a
    bounded sample, as it is read by the driver.
    """
    rows = examples.select(F.col("text").cast("binary"), "label").collect()
    texts, labels = [bytes(r.text or b"") for r in rows], np.array([r.label for r in rows], float)
    share = float(labels.mean()) if len(labels) else 0.5
    shared = docs.sparkSession.sparkContext.broadcast(train(texts, labels) if len(set(labels)) == 2 else None)

    def run(batches):
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                whole = [t or b"" for t in part.column("text").to_pylist()]
                scores = shared.value.scores(whole) if shared.value else np.full(len(whole), share)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string").cast("binary")).mapInArrow(
        run, "doc_id bigint, score double")


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score per document, learned from two thirds of the labels; the rest is held out."""
    docs, labels = (read_parquet_table(spark, folder, name) for name in ("documents", "labels"))
    held_out = ~outside_fold(F.col("doc_id"), 3, 1)
    examples = labelled_sample(docs, labels.where(~held_out), "quality", TRAINING_TEXTS)
    return score_quality(docs, examples).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
