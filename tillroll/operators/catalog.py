"""Line-level product categories and their distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.categories import CATEGORY_RULES, UNKNOWN, category_of


def categorize(clean: DataFrame, rules=CATEGORY_RULES) -> DataFrame:
    """Add Category to each clean line by the first matching keyword rule.

    A missing Description column labels every line 'Unknown'.
    """
    if "Description" not in clean.columns:
        return clean.withColumn("Category", F.lit(UNKNOWN))
    # The lower-cased text is computed once in its own projection and shared
    # by every keyword test, instead of once per rule.
    lowered = clean.withColumn("_lower_description", F.lower("Description"))
    label = category_of(F.col("Description"), rules, lowered=F.col("_lower_description"))
    return lowered.withColumn("Category", label).drop("_lower_description")


def category_distribution(categorized: DataFrame) -> DataFrame:
    """Clean lines per line-level category, and how many categories occur.

    The number of categories is a window over the already aggregated rows,
    which hold one row per category and stay tiny.
    """
    counts = categorized.groupBy(F.col("Category").alias("category")).agg(
        F.count(F.lit(1)).alias("num_lines"))
    return (counts.withColumn("num_categories", F.count(F.lit(1)).over(Window.partitionBy()))
            .orderBy(F.desc("num_lines"), F.asc("category")))


def _keyword_case_sql() -> str:
    parts = ["CASE WHEN Description IS NULL OR Description = 'Unknown' THEN 'Unknown'"]
    for label, words in CATEGORY_RULES:
        cond = " OR ".join(f"contains(lower(Description), '{w}')" for w in words)
        parts.append(f"WHEN {cond} THEN '{label}'")
    parts.append("ELSE 'Other' END")
    return " ".join(parts)


CATEGORY_CASE_SQL = _keyword_case_sql()
