"""Exact search for the vectors with the highest inner products.

Candidates are dealt out in ranges of ids, and each range is cut into blocks
with the largest and smallest value of every component. For each query, blocks
are visited by falling upper bound of their scores and scored in full, until no
block left can reach the k-th best score found so far.

Queries meet candidates in groups of bounded size (one range, one batch of
queries), whose best rows are merged at the end.

Edge cases: vectors that are null or hold null or non-finite components take no
part; a shorter vector counts as filled up with zeros; equal scores rank by
smaller id; rows that repeat a query's id are one query and never its own
results. Scores are 64-bit integers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.sources.staging import stage_table
from tillroll.sources.tables import read_parquet_table

RANGE_ROWS = 8192
BLOCK_ROWS = 256
BATCH_QUERIES = 1024


def scaled(vector: Column, scale: int) -> Column:
    """floor(scale * component) as integers; null where a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("bigint")))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    rows = column.combine_chunks()
    lengths = rows.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = rows.flatten().to_numpy(zero_copy_only=False)
    return out


def best_in_blocks(ids: np.ndarray, values: np.ndarray, query_id: int, query: np.ndarray, k: int,
                   bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best candidates of one query; ``bounds`` holds the blocks' upper bounds."""
    best_ids, best = np.empty(0, np.int64), np.empty(0, np.int64)
    for block in np.argsort(-bounds, kind="stable"):
        if len(best) == k and bounds[block] < best[-1]:
            break
        rows = slice(block * BLOCK_ROWS, (block + 1) * BLOCK_ROWS)
        other = ids[rows] != query_id
        best_ids = np.r_[best_ids, ids[rows][other]]
        best = np.r_[best, (values[rows] @ query)[other]]
        order = np.lexsort((best_ids, -best))[:k]
        best_ids, best = best_ids[order], best[order]
    return best_ids, best


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` best candidates.

    Both tables hold ``vec_id`` and ``vector``, an array of integers.
    """
    vectors = vectors.where("vector is not null").select("vec_id", "vector")
    queries = stage_table(queries.where("vector is not null").groupBy("vec_id").agg(F.min("vector").alias("vector")),
                          "queries")
    ranges = max(1, -(-vectors.count() // RANGE_ROWS))
    dealt = stage_table(vectors.repartitionByRange(ranges, "vec_id").select(
        "*", F.spark_partition_id().alias("range")), "vectors")
    ranges = (dealt.agg(F.max("range")).first()[0] or 0) + 1
    batches = max(1, -(-queries.count() // BATCH_QUERIES))
    candidates = dealt.withColumn("batch", F.explode(F.sequence(F.lit(0), F.lit(batches - 1))))
    asked = queries.withColumn("batch", F.pmod(F.xxhash64("vec_id"), F.lit(batches)).cast("int")).withColumn(
        "range", F.explode(F.sequence(F.lit(0), F.lit(ranges - 1))))

    def search(rows, wanted):
        found = {"query_id": [], "vec_id": [], "score": []}
        if rows.num_rows and wanted.num_rows:
            rows = rows.sort_by("vec_id")
            lengths = [max(t.column("vector").combine_chunks().value_lengths().to_pylist()) for t in (rows, wanted)]
            ids, values = rows.column("vec_id").to_numpy(), _matrix(rows.column("vector"), max(lengths))
            starts = np.arange(0, len(ids), BLOCK_ROWS)
            highest, lowest = np.maximum.reduceat(values, starts), np.minimum.reduceat(values, starts)
            asked_values = _matrix(wanted.column("vector"), max(lengths))
            bounds = np.maximum(asked_values, 0) @ highest.T + np.minimum(asked_values, 0) @ lowest.T
            for query_id, query, bound in zip(wanted.column("vec_id").to_pylist(), asked_values, bounds):
                best_ids, best = best_in_blocks(ids, values, query_id, query, k, bound)
                found["query_id"].append(np.full(len(best), query_id))
                found["vec_id"].append(best_ids)
                found["score"].append(best)
        return pa.table({name: np.concatenate([np.empty(0, np.int64), *parts]).astype(np.int64)
                         for name, parts in found.items()})

    best = candidates.groupBy("range", "batch").cogroup(asked.groupBy("range", "batch")).applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 best matches of every hundredth embedding among all others, by inner product in steps of 1/1024."""
    vectors = read_parquet_table(spark, folder, "embeddings").select("vec_id", scaled(F.col("embedding"), 1024).alias("vector"))
    return top_k(vectors, vectors.where("vec_id % 100 = 0"))
