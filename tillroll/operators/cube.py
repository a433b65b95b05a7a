"""Sales by month, country, category and segment with all their subtotals, for dashboards."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources.staging import stage_table

DIMENSIONS = ("month", "country", "category", "segment")


def sales_cube(orders: DataFrame, items: DataFrame, products: DataFrame, segments: DataFrame) -> DataFrame:
    """Orders, customers, units and revenue for each combination of values of each subset of the dimensions.

    ``grouped_by`` names the subset, '' being the grand total. Items without
    their order or product are left out; customers without a segment form a
    group of their own.

    Units and revenue of a subtotal are sums over the finest groups, of which there
    are few. Orders and customers can't be summed that way, as one may be in many
    groups, so each is first brought together and counted once in every subtotal.
    """
    lines = (items.select("order_id", "product_id", "quantity", "total_price")
             .join(orders.select("order_id", "customer_id", "country", F.trunc("order_date", "month").alias("month")), "order_id")
             .join(products.select("product_id", "category"), "product_id")
             .join(segments.select("customer_id", "segment"), "customer_id", "left"))
    cells = stage_table(lines.groupBy(*DIMENSIONS, "order_id", "customer_id").agg(
        F.sum("quantity").alias("units"), F.sum("total_price").alias("revenue")), "sales-cells")
    finest = cells.groupBy(*DIMENSIONS).agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    parts = (_with_subtotals(finest, "units", "revenue")
             .unionByName(_counted_once(cells, "order_id", "orders"), allowMissingColumns=True)
             .unionByName(_counted_once(cells, "customer_id", "customers"), allowMissingColumns=True))
    return parts.groupBy("grouped_by", *DIMENSIONS).agg(
        F.coalesce(F.sum("orders"), F.lit(0)).alias("num_orders"),
        F.coalesce(F.sum("customers"), F.lit(0)).alias("num_customers"),
        F.sum("units").cast("long").alias("total_quantity"),
        F.sum("revenue").cast("double").alias("total_revenue"))


def _with_subtotals(df: DataFrame, *others: str) -> DataFrame:
    """Each row once for every subset of the dimensions, the other dimensions being NULL."""
    types = dict(df.dtypes)

    def group(kept: tuple[bool, ...]) -> Column:
        names = ",".join(name for name, keep in zip(DIMENSIONS, kept) if keep)
        return F.struct(F.lit(names).alias("grouped_by"), *(
            (F.col(name) if keep else F.lit(None).cast(types[name])).alias(name) for name, keep in zip(DIMENSIONS, kept)))

    groups = F.array(*(group(kept) for kept in product((True, False), repeat=len(DIMENSIONS))))
    return df.select(*others, F.inline(groups))


def _counted_once(cells: DataFrame, key: str, name: str) -> DataFrame:
    """Distinct values of ``key`` in every group and subtotal.

    A key brings at most as many rows together as there are finest groups, and
    its subtotals are made where it already is, so only counts are shuffled on.
    """
    held = (cells.filter(F.col(key).isNotNull()).groupBy(key)
            .agg(F.collect_set(F.struct(*DIMENSIONS)).alias("cells")).select(key, F.inline("cells")))
    return (_with_subtotals(held, key).distinct()
            .groupBy("grouped_by", *DIMENSIONS).agg(F.count(F.lit(1)).alias(name)))


SALES_CUBE_SQL = """
WITH lines AS (
  SELECT date_trunc('month', o.order_date)::DATE AS month, o.country, p.category, s.segment,
         o.order_id, o.customer_id, i.quantity, i.total_price
  FROM stored_order_items i JOIN stored_orders o USING (order_id) JOIN stored_products p USING (product_id)
  LEFT JOIN stored_segments s ON s.customer_id = o.customer_id)
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(country) = 0 THEN 'country' END,
                 CASE WHEN grouping(category) = 0 THEN 'category' END,
                 CASE WHEN grouping(segment) = 0 THEN 'segment' END) AS grouped_by,
       month, country, category, segment, count(DISTINCT order_id) AS num_orders,
       count(DISTINCT customer_id) AS num_customers, sum(quantity)::BIGINT AS total_quantity,
       sum(total_price)::DOUBLE AS total_revenue
FROM lines GROUP BY CUBE (month, country, category, segment) HAVING count(*) > 0
"""
