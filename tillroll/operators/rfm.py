"""RFM scoring: recency, frequency and monetary value.

Each measure is binned into five scores by its own quintile edges: the six
values at 0, 20, ... 100% of the sorted non-NULL measures, linearly
interpolated at position (n - 1) x q. When all six edges differ, a value's
bin is 1 + the number of the four inner edges strictly below it; when any
two collide, fixed edges take their place with the same formula. Recency is
scored in reverse (recent = 5).

Measures are integers (days, purchases, cents), so five times an
interpolated edge is an integer too; comparing ``5 * value`` with it is
exact, with no float noise at the bin boundaries.

Exact edges need the measure values at a dozen ranks. They are found
without sorting all customers in one task: a histogram tells which narrow
ranges of values hold these ranks, and only values there are counted one by
one. Many groups of customers, such as the snapshots of a history, are scored
by the edges of their own in the same jobs.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import to_cents
from tillroll.functions.segments import segment_of
from tillroll.sources.staging import stage_table

MEASURES = ("recency", "frequency", "monetary")

# Fixed inner bin edges used when a measure's quintile edges collide:
# recency in days, frequency in purchases, monetary in currency units.
FIXED_EDGES = {
    "recency": (7, 30, 90, 180),
    "frequency": (1, 2, 5, 10),
    "monetary": (10, 50, 100, 500),
}
# Measures are compared in integer units; monetary values are in cents.
_UNIT = {"recency": 1, "frequency": 1, "monetary": 100}



def rfm_measures(customers: DataFrame, as_of: dt.date | str | Column, groups: tuple[str, ...] = ()) -> DataFrame:
    """customer_id with recency (days), frequency (floored at 1) and monetary (cents, floored at 1)."""
    as_of_col = F.lit(as_of).cast("date")
    freq = F.col("total_purchases").cast("long")
    cents = to_cents(F.col("total_spent"))
    return customers.select(
        *groups, "customer_id",
        F.datediff(as_of_col, F.col("last_purchase_date")).cast("long").alias("recency"),
        F.when(freq < 1, F.lit(1).cast("long")).otherwise(freq).alias("frequency"),
        F.when(cents < 1, F.lit(1).cast("long")).otherwise(cents).alias("monetary"),
    )


def _long_measures(measures: DataFrame, groups: tuple[str, ...] = ()) -> DataFrame:
    return (measures.select(*groups, *MEASURES).unpivot(list(groups), list(MEASURES), "measure", "v")
            .filter(F.col("v").isNotNull()))


# Histogram resolution: buckets per doubling of a value's magnitude. A bucket
# around value V spans about 1% of V, so the buckets that must be examined
# value by value stay small however many customers there are.
BUCKETS_PER_OCTAVE = 64


def _bucket(v: Column) -> Column:
    magnitude = F.floor(F.log2(F.abs(v).cast("double") + 1.0) * BUCKETS_PER_OCTAVE).cast("long")
    return F.when(v < 0, -magnitude - 1).otherwise(magnitude)


def exact_edges_by(measures: DataFrame, groups: tuple[str, ...] = ()) -> DataFrame:
    """``edges`` of each group and measure: its six exact quintile edges times five.

    A histogram of log-scale buckets locates the wanted ranks; the values of
    their buckets are then counted one by one. A task sees the bucket counts of
    one measure, or the different values of one bucket, whatever the number of
    customers.
    """
    by = [*groups, "measure"]
    long = _long_measures(measures, groups).withColumn("bucket", _bucket(F.col("v")))
    # Edge j lies at (n - 1) * j / 5, between the values at that rank rounded down and up.
    low = [F.expr(f"(total - 1) * {j} div 5") for j in range(6)]
    share = [(F.col("total") - 1) * j % 5 for j in range(6)]
    ranks = [*low, *(a + F.when(k > 0, 1).otherwise(0) for a, k in zip(low, share))]

    def holds(rank: Column) -> Column:
        return (F.col("before") <= rank) & (rank < F.col("before") + F.col("n"))

    in_order = Window.partitionBy(*by).orderBy("bucket")
    buckets = (long.groupBy(*by, "bucket").agg(F.count(F.lit(1)).alias("n"))
               .select(*by, "bucket", "n", (F.sum("n").over(in_order) - F.col("n")).alias("before"),
                       F.sum("n").over(Window.partitionBy(*by)).alias("total"))
               .where(reduce(Column.__or__, map(holds, ranks))).select(*by, "bucket", F.col("before").alias("below"), "total"))
    # At most twelve buckets of each group and measure are left, so every task can hold them all.
    inside = Window.partitionBy(*by, "bucket").orderBy("v")
    values = (long.join(F.broadcast(buckets), [*by, "bucket"]).groupBy(*by, "bucket", "below", "total", "v")
              .agg(F.count(F.lit(1)).alias("n"))
              .withColumn("before", F.col("below") + F.sum("n").over(inside) - F.col("n")))
    found = values.groupBy(*by, "total").agg(*[F.max(F.when(holds(r), F.col("v"))).alias(f"v{i}") for i, r in enumerate(ranks)])
    return found.select(*by, F.array(*[F.col(f"v{j}") * 5 + share[j] * (F.col(f"v{j + 6}") - F.col(f"v{j}"))
                                       for j in range(6)]).alias("edges"))


def exact_edges(measures: DataFrame) -> dict[str, list[int] | None]:
    """Per measure, its six exact quintile edges times five, or None without values."""
    return dict.fromkeys(MEASURES) | {r["measure"]: r["edges"] for r in exact_edges_by(measures).collect()}


def approx_edges(measures: DataFrame, accuracy: int = 10000) -> dict[str, list[int] | None]:
    """Per measure, six approximate quintile edges times five.

    Each edge is a measure value whose rank is within n / accuracy of the
    exact position; the sketch merges in bounded memory however many
    customers there are, and only the six values per measure are returned.
    """
    long = _long_measures(measures)
    counts = {r["measure"]: r["count"] for r in long.where("v is not null").groupBy("measure").count().collect()}
    if not counts:
        return {m: None for m in MEASURES}
    # An edge lies between the values at two neighbouring ranks; half a rank in is safely inside a value's share.
    ranks = {m: [min(n - 1, (n - 1) * k // 5 + up) for k in range(6) for up in (0, 1)] for m, n in counts.items()}
    row = long.agg(*[F.percentile_approx(F.when(F.col("measure") == m, F.col("v")),
                                         [(r + 0.5) / counts[m] for r in ranks[m]], accuracy).alias(m)
                     for m in counts]).first()
    edges: dict[str, list[int] | None] = {m: None for m in MEASURES}
    for m, n in counts.items():
        low, high = row[m][::2], row[m][1::2]
        edges[m] = [5 * int(a) + (int(b) - int(a)) * ((n - 1) * k % 5) for k, (a, b) in enumerate(zip(low, high))]
    return edges


def _bin(value: Column, edges5: Column, fixed: tuple[int, ...], unit: int) -> Column:
    def above(edges: list[Column], value: Column) -> Column:
        return reduce(Column.__add__, [F.when(value > edge, 1).otherwise(0) for edge in edges], F.lit(1))

    distinct = reduce(Column.__and__, [F.get(edges5, F.lit(i)) < F.get(edges5, F.lit(i + 1)) for i in range(5)])
    score = F.when(distinct, above([F.get(edges5, F.lit(i)) for i in range(1, 5)], value * 5)).otherwise(
        above([F.lit(edge * unit) for edge in fixed], value))
    return F.when(value.isNotNull(), score).cast("int")


def score_measures(measures: DataFrame, edges: dict[str, list[int] | None] | None = None,
                   fixed_edges: dict[str, tuple[int, ...]] = FIXED_EDGES, groups: tuple[str, ...] = ()) -> DataFrame:
    """Scores, rfm_score and segment for measured customers, given their edges.

    Without ``edges``, they stand in the columns ``<measure>_edges``.
    """
    def bin_of(measure: str) -> Column:
        own = F.col(f"{measure}_edges") if edges is None else F.lit(edges.get(measure)).cast("array<bigint>")
        return _bin(F.col(measure), own, fixed_edges[measure], _UNIT[measure])

    r_bin, f_bin, m_bin = map(bin_of, MEASURES)
    scored = measures.select(*groups, "customer_id",
                             (F.lit(6) - r_bin).cast("int").alias("recency_score"),
                             f_bin.alias("frequency_score"),
                             m_bin.alias("monetary_score"))
    scores = ("recency_score", "frequency_score", "monetary_score")
    missing = F.greatest(*[F.col(c).isNull() for c in scores])  # a missing measure leaves no score at all
    scored = scored.select(*groups, "customer_id", *[F.when(~missing, F.col(c)).alias(c) for c in scores])
    r, f, m = F.col("recency_score"), F.col("frequency_score"), F.col("monetary_score")
    return scored.select(*groups, "customer_id", "recency_score", "frequency_score", "monetary_score",
                         (r + f + m).cast("int").alias("rfm_score"),
                         segment_of(r, f, m).alias("segment"))


def rfm_segments(customers: DataFrame, as_of: dt.date | str, method: str = "exact",
                 fixed_edges: dict[str, tuple[int, ...]] = FIXED_EDGES, stage: bool = True) -> DataFrame:
    """Score customers by recency, frequency and spend and name their segment.

    ``method="approx"`` takes the quintile edges from a quantile sketch for
    customer tables too large for exact edges; the collision rule, the fixed
    edges and the segment rules are unchanged.

    The measures feed the edge jobs and the final projection. With ``stage``
    they are written once as a table, which cuts the lineage back to the raw
    lines (use it when customers are computed from lines); customers read
    from a stored table are cheap to rescan, so ``stage=False`` skips the write.
    """
    measures = rfm_measures(customers, as_of)
    if stage:
        measures = stage_table(measures, "rfm-measures")
    if method == "exact":
        edges = exact_edges(measures)
    elif method == "approx":
        edges = approx_edges(measures)
    else:
        raise ValueError(f"method must be 'exact' or 'approx', not {method!r}")
    return score_measures(measures, edges, fixed_edges)


def rfm_segments_by(customers: DataFrame, groups: tuple[str, ...], as_of: Column) -> DataFrame:
    """``rfm_segments`` of many groups of customers at once, each scored among its own customers.

    ``as_of`` is the date of a row's group. The number of jobs doesn't depend on
    the number of groups.
    """
    measures = stage_table(rfm_measures(customers, as_of, groups), "rfm-measures")
    edges = exact_edges_by(measures, groups).groupBy(*groups).agg(
        *[F.max(F.when(F.col("measure") == m, F.col("edges"))).alias(f"{m}_edges") for m in MEASURES])
    return score_measures(measures.join(edges, list(groups)), groups=groups)


def segment_distribution(segments: DataFrame) -> DataFrame:
    """Customers per segment, largest first (NULL segment is its own group)."""
    return (segments.groupBy("segment").agg(F.count(F.lit(1)).alias("num_customers"))
            .orderBy(F.desc("num_customers"), F.asc_nulls_last("segment")))


def score_distribution(segments: DataFrame) -> DataFrame:
    """Customers per score for each of recency, frequency and monetary."""
    long = segments.select(
        F.explode(F.array(
            F.struct(F.lit("recency").alias("dimension"), F.col("recency_score").alias("score")),
            F.struct(F.lit("frequency").alias("dimension"), F.col("frequency_score").alias("score")),
            F.struct(F.lit("monetary").alias("dimension"), F.col("monetary_score").alias("score")),
        )).alias("d")).select("d.dimension", "d.score")
    return (long.groupBy("dimension", "score").agg(F.count(F.lit(1)).alias("num_customers"))
            .orderBy("dimension", "score"))


def rfm_sql(customers_sql: str, as_of: str, group: str = "") -> str:
    """DuckDB reference statement scoring the rows of ``customers_sql``, each ``group`` among its own."""
    key = f"{group}, " if group else ""
    def bins(col: str, unit: int, fixed: tuple[int, ...]) -> str:
        q = " + ".join(f"({col} > {col}_q[{i + 1}])::INT" for i in range(1, 5))
        fx = " + ".join(f"({col} > {e * unit})::INT" for e in fixed)
        ok = " AND ".join(f"{col}_q[{i + 1}] < {col}_q[{i + 2}]" for i in range(5))
        return (f"CASE WHEN {col} IS NULL THEN NULL WHEN coalesce({ok}, false) "
                f"THEN 1 + {q} ELSE 1 + {fx} END")

    qs = "[0.0, 0.2, 0.4, 0.6, 0.8, 1.0]"
    return f"""
WITH c AS ({customers_sql}),
m AS (
  SELECT {key}customer_id,
         ({as_of} - last_purchase_date)::BIGINT AS recency,
         CASE WHEN total_purchases < 1 THEN 1 ELSE total_purchases END::BIGINT AS frequency,
         CASE WHEN (total_spent * 100)::BIGINT < 1 THEN 1 ELSE (total_spent * 100)::BIGINT END AS monetary
  FROM c),
e AS (
  SELECT {key}quantile_cont(recency, {qs}) AS recency_q, quantile_cont(frequency, {qs}) AS frequency_q,
         quantile_cont(monetary, {qs}) AS monetary_q
  FROM m {f"GROUP BY {group}" if group else ""}),
scored AS (
  SELECT {key}customer_id,
         6 - ({bins('recency', 1, FIXED_EDGES['recency'])}) AS recency_score,
         {bins('frequency', 1, FIXED_EDGES['frequency'])} AS frequency_score,
         {bins('monetary', 100, FIXED_EDGES['monetary'])} AS monetary_score
  FROM m {f"JOIN e USING ({group})" if group else ", e"} WHERE recency IS NOT NULL AND frequency IS NOT NULL AND monetary IS NOT NULL
  UNION ALL
  SELECT {key}customer_id, NULL, NULL, NULL FROM m
  WHERE recency IS NULL OR frequency IS NULL OR monetary IS NULL)
SELECT {key}customer_id, recency_score::INT AS recency_score, frequency_score::INT AS frequency_score,
       monetary_score::INT AS monetary_score,
       (recency_score + frequency_score + monetary_score)::INT AS rfm_score,
       CASE WHEN recency_score IS NULL OR frequency_score IS NULL OR monetary_score IS NULL THEN NULL
            WHEN recency_score + frequency_score + monetary_score >= 13 THEN 'Champions'
            WHEN recency_score >= 4 AND (frequency_score >= 4 OR monetary_score >= 4) THEN 'Loyal Customers'
            WHEN recency_score >= 3 AND frequency_score >= 3 AND monetary_score >= 3 THEN 'Potential Loyalists'
            WHEN recency_score >= 4 AND frequency_score <= 2 AND monetary_score <= 2 THEN 'New Customers'
            WHEN recency_score >= 3 AND frequency_score <= 2 AND monetary_score <= 2 THEN 'Promising'
            WHEN recency_score <= 2 AND frequency_score >= 4 AND monetary_score >= 4 THEN 'At Risk'
            WHEN recency_score <= 2 AND frequency_score >= 3 AND monetary_score >= 3 THEN 'Need Attention'
            WHEN recency_score <= 2 AND frequency_score <= 2 AND monetary_score >= 3 THEN 'About to Sleep'
            WHEN recency_score <= 2 AND frequency_score <= 2 AND monetary_score <= 2 THEN 'Hibernating'
            ELSE 'Cannot Lose' END AS segment
FROM scored
"""


def _customers_from_lines_sql(where: str = "") -> str:
    from tillroll.operators.entities import BUILD_CUSTOMERS_BODY
    from tillroll.operators.cleaning import CLEAN_LINES_SQL
    body = BUILD_CUSTOMERS_BODY
    if where:
        body = body.replace("FROM clean_lines GROUP BY", f"FROM clean_lines WHERE {where} GROUP BY")
    return CLEAN_LINES_SQL + body


RFM_SEGMENTS_SQL = rfm_sql(_customers_from_lines_sql(), "DATE '2024-01-01'")
RFM_FALLBACK_SCORES_SQL = rfm_sql(
    _customers_from_lines_sql("InvoiceDate::DATE BETWEEN DATE '2023-12-01' AND DATE '2023-12-07'"), "DATE '2024-01-01'")
RFM_JOB_SQL = rfm_sql("SELECT * FROM stored_customers", "DATE '2024-01-01'")
BATCH_SEGMENT_PERFORMANCE_SQL = f"""
WITH c AS ({_customers_from_lines_sql()}),
s AS ({RFM_SEGMENTS_SQL})
SELECT s.segment, count(DISTINCT s.customer_id) AS num_customers,
       avg(c.total_purchases)::DOUBLE AS avg_purchase_frequency,
       sum(c.total_spent)::DOUBLE / count(c.total_spent) AS avg_customer_spend,
       sum(c.total_spent)::DOUBLE AS total_segment_revenue,
       min(c.first_purchase_date) AS earliest_purchase, max(c.last_purchase_date) AS latest_purchase
FROM s JOIN c ON s.customer_id = c.customer_id WHERE s.segment IS NOT NULL
GROUP BY s.segment ORDER BY total_segment_revenue DESC, s.segment
"""
