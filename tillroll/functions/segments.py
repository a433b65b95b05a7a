"""Customer segment names from recency, frequency and monetary scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Segment names, tried in this order; the first rule that holds wins and
# 'Cannot Lose' takes everything left.
SEGMENT_NAMES = (
    "Champions", "Loyal Customers", "Potential Loyalists", "New Customers", "Promising",
    "At Risk", "Need Attention", "About to Sleep", "Hibernating", "Cannot Lose",
)


def segment_of(r: Column, f: Column, m: Column) -> Column:
    """Segment of a score triple; NULL when any score is NULL."""
    total = r + f + m
    return (F.when(r.isNull() | f.isNull() | m.isNull(), F.lit(None).cast("string"))
            .when(total >= 13, "Champions")
            .when((r >= 4) & ((f >= 4) | (m >= 4)), "Loyal Customers")
            .when((r >= 3) & (f >= 3) & (m >= 3), "Potential Loyalists")
            .when((r >= 4) & (f <= 2) & (m <= 2), "New Customers")
            .when((r >= 3) & (f <= 2) & (m <= 2), "Promising")
            .when((r <= 2) & (f >= 4) & (m >= 4), "At Risk")
            .when((r <= 2) & (f >= 3) & (m >= 3), "Need Attention")
            .when((r <= 2) & (f <= 2) & (m >= 3), "About to Sleep")
            .when((r <= 2) & (f <= 2) & (m <= 2), "Hibernating")
            .otherwise("Cannot Lose"))
