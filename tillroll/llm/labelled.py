"""Learning from labelled documents: samples of them, folds, and logistic regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources.staging import stage_table


def outside_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document lies outside one of ``folds`` parts, which crc32 of its id as text decides."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds != fold


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``rows`` labelled documents, the same in every run.

    Rows without a label or a document are left out.
    """
    chosen = (labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return stage_table(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "examples")


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 25, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the last is the constant."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ w)
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (p - y) + ridge * w)
    return w
