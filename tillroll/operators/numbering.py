"""Numbering rows 1..n within a group in a given order, safe for huge groups.

A window partitioned by the group key puts a whole group in one task, so a
group holding a large share of all rows would be sorted by one executor.
Instead the order key is cut into chunks of 2^``shift`` consecutive values
(a monotone function of the key, so no extra pass over the data is needed
and the cut is the same on every retry). Rows are numbered within
(group, chunk), and each chunk's offset is the running count of the group's
earlier chunks: a window over one row per (group, chunk). A hot group is
spread over many chunks and tasks; the result is exactly the numbering of a
per-group window. With very sparse keys every chunk holds one row and the
cost falls back to that of the per-group window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHUNK_SHIFT = 20


def number_within(df: DataFrame, group: str, order: str, name: str, shift: int = CHUNK_SHIFT) -> DataFrame:
    """``df`` with ``name`` = 1-based position of each row within ``group`` by the integer ``order``.

    The rows are shuffled once: the offsets, one per chunk, come to where they are.
    """
    # Structs are equal even if they hold NULL, so rows without a group are numbered as one.
    tagged = df.withColumns({"_group": F.struct(group), "_chunk": F.shiftright(F.col(order).cast("long"), shift)})
    keys = ["_group", "_chunk"]
    counts = tagged.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_group").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    numbered = tagged.withColumn("_local", F.row_number().over(Window.partitionBy(*keys).orderBy(order)))
    return (numbered.join(offsets, keys).withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
            .select(*df.columns, name))


def rank_from_highest(df: DataFrame, value: str, name: str) -> DataFrame:
    """``df`` with ``name`` = 1 + number of rows with a higher ``value``; NULL where the value is.

    Equal values are counted before they are ranked, and values are ranked
    within narrow ranges (about a thousandth apart) that are then offset by
    the rows above, so no task sorts the whole table.
    """
    v = F.col(value)
    counts = (df.filter(v.isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_range", F.floor(F.signum(v) * F.log1p(F.abs(v)) * 1024)))
    higher = Window.orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.groupBy("_range").agg(F.sum("_n").alias("_rows")).select(
        "_range", F.coalesce(F.sum("_rows").over(higher), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_range").orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (counts.withColumn("_local", F.coalesce(F.sum("_n").over(inside), F.lit(0))).join(offsets, "_range")
             .select(value, (F.col("_offset") + F.col("_local") + 1).alias(name)))
    return df.join(ranks, value, "left")
