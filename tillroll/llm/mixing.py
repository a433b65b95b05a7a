"""Mixing sources of documents to target weights, without repeating any too often.

Each source gets a share of the words by its weight. A source may be repeated
at most a given number of epochs; what it can't take is shared among the others
by weight, until none is above its limit. A source then takes every document a
whole number of times and, for the fraction left, those documents whose seeded
hash lies below a cut that brings the words nearest to the target.

Edge cases: documents without a source form one source; a null or empty text
has no words and adds nothing; rows that repeat a doc_id are taken together;
an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.sources.staging import stage_table
from tillroll.sources.tables import read_parquet_table

# A document's place is one of 2**30; each level finds the cut's slice among 2**10.
SLICE_BITS, LEVELS = 10, 3


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """``source``, ``source_size`` and ``target`` for a table of one row per source.

    Sources in order of code points, null last, take ``weights`` in turn. All
    targets together are the size of all sources. With sources ordered by the
    water level at which each reaches its limit, the level is that of the first
    source that stays below its own.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(ordered) - 1, F.lit(len(weights)))
    weighed = (sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
               .withColumn("limit", F.col("source_size") * F.lit(float(max_epochs)))
               .withColumn("full_at", F.col("limit") / F.col("weight")))
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("limit").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    levels = weighed.withColumn("level", (F.sum("source_size").over(Window.partitionBy()) - full) / open_weight)
    fits = F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))
    level = F.min(fits).over(Window.partitionBy())["level"]
    return levels.withColumn("water", level).select(
        "source", "source_size",
        F.least("limit", F.coalesce(F.col("water") * F.col("weight"), F.col("limit"))).alias("target"))


def place(seed: int) -> Column:
    """A document's seeded place in its source, the same in every run."""
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << SLICE_BITS * LEVELS))


def sampling_cuts(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with ``epochs``, the whole repetitions, and ``cut``: places below it are taken once more.

    Each level sums sizes by slice before anything is ordered, so a source of
    any size puts at most 1,024 rows into one window.
    """
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    whole = targets.withColumn("epochs", epochs.cast("bigint"))
    cuts = whole.select(F.col("source").alias("name"), F.lit(0).cast("bigint").alias("low"),
                        (F.col("target") - F.col("epochs") * F.col("source_size")).alias("need"))
    by_source = Window.partitionBy("name").orderBy("low")
    for level in range(LEVELS):
        width = 1 << SLICE_BITS * (LEVELS - level)
        step = width >> SLICE_BITS
        inside = sized.join(cuts, sized.source.eqNullSafe(cuts.name) & (F.col("place") >= F.col("low"))
                            & (F.col("place") < F.col("low") + width))
        slices = inside.groupBy("name", "need", (F.col("place") - F.pmod("place", F.lit(step))).alias("low")).agg(
            F.sum("size").alias("size"))
        reached = slices.withColumn("reached", F.sum("size").over(by_source))
        before = F.col("reached") - F.col("size")
        crossing = reached.where((before <= F.col("need")) & (F.col("reached") > F.col("need")))
        cuts = stage_table(crossing.select(
            "name", "low", (F.col("need") - before).alias("need"), F.col("size").alias("last")), "cuts")
    take_last = (F.col("need") * 2 > F.col("last")).cast("bigint")
    found = cuts.select("name", (F.col("low") + take_last).alias("cut"))
    return whole.join(found, whole.source.eqNullSafe(found.name), "left").select(
        *whole.columns, F.coalesce("cut", F.lit(0)).alias("cut"))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: int = 3, seed: int = 7) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, how often the mix takes each row."""
    drop = [c for c in docs.columns if c in ("size", "source_size", "target", "copies", "place", "name")]
    docs = docs.drop(*drop).withColumns({"size": word_count(F.col("text")), "place": place(seed)})
    sized = stage_table(docs.select("source", "place", "size"), "sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stage_table(source_targets(sizes, weights, max_epochs), "targets")
    plan = stage_table(sampling_cuts(sized, targets).withColumnRenamed("source", "name"), "targets")
    copies = F.least(F.col("epochs") + (F.col("place") < F.col("cut")).cast("bigint"), F.lit(max_epochs))
    return docs.join(plan, docs.source.eqNullSafe(plan.name)).withColumn("copies", copies).drop(
        "name", "epochs", "cut", "place")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2 and 1 in turn and at most 3 epochs each, takes per document."""
    mixed = mix(read_parquet_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
