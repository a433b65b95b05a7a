"""Products that customers order together, for recommendations and shelf planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.staging import stage_table

MIN_ORDERS = 10


def products_bought_together(items: DataFrame, min_orders: int = MIN_ORDERS) -> DataFrame:
    """Pairs of products that at least ``min_orders`` orders hold, with confidence both ways and lift.

    A product in fewer orders can't be part of such a pair, so it leaves before
    the pairs of each order are formed. Items without an order or a product
    are in no basket.
    """
    held = stage_table(items.select("order_id", "product_id").filter(F.col("order_id").isNotNull()).distinct(), "baskets")
    orders = held.agg(F.count_distinct("order_id")).scalar()
    common = (held.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
              .filter(F.col("n") >= min_orders))
    baskets = held.join(common.select("product_id"), "product_id", "left_semi")
    first, second = (baskets.select("order_id", F.col("product_id").alias(name)) for name in ("product_a", "product_b"))
    pairs = (first.join(second, "order_id").filter(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("num_orders"))
             .filter(F.col("num_orders") >= min_orders))
    return (pairs.join(common.select(F.col("product_id").alias("product_a"), F.col("n").alias("n_a")), "product_a")
            .join(common.select(F.col("product_id").alias("product_b"), F.col("n").alias("n_b")), "product_b")
            .select("product_a", "product_b", "num_orders",
                    (F.col("num_orders") / F.col("n_a")).alias("confidence_ab"),
                    (F.col("num_orders") / F.col("n_b")).alias("confidence_ba"),
                    (F.col("num_orders") * orders / (F.col("n_a") * F.col("n_b"))).alias("lift")))


def recommend_products(orders: DataFrame, items: DataFrame, products: DataFrame, k: int = 5,
                       min_orders: int = MIN_ORDERS) -> DataFrame:
    """Up to ``k`` products for each customer that they have not bought, most confident first.

    A product is recommended because of the bought product whose orders hold it
    most often. Of the partners of a bought product, sorted by confidence, a customer
    with n products can only need the first k + n: at most n of them are bought, and k
    others come first. The rest never leave the join.
    """
    bought = stage_table(orders.select("order_id", "customer_id").filter(F.col("customer_id").isNotNull())
                         .join(items.select("order_id", "product_id"), "order_id")
                         .select("customer_id", "product_id").distinct(), "bought")
    pairs = stage_table(products_bought_together(items, min_orders), "pairs")
    partners = (pairs.selectExpr("product_a AS because_of", "product_b AS product_id", "confidence_ab AS confidence")
                .union(pairs.select("product_b", "product_a", "confidence_ba"))
                .join(products.select("product_id"), "product_id", "left_semi"))
    best_first = [F.desc("confidence"), F.asc("product_id")]
    partners = partners.withColumn("place", F.row_number().over(Window.partitionBy("because_of").orderBy(*best_first)))
    sizes = bought.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_bought"))
    reasons = bought.withColumnRenamed("product_id", "because_of").join(sizes, "customer_id")
    candidates = (reasons.join(partners, "because_of").filter(F.col("place") <= k + F.col("n_bought"))
                  .groupBy("customer_id", "product_id")
                  .agg(F.min(F.struct((-F.col("confidence")).alias("order"), "because_of")).alias("best"))
                  .join(bought, ["customer_id", "product_id"], "left_anti")
                  .select("customer_id", "product_id", "best.because_of", (-F.col("best.order")).alias("confidence")))
    position = F.row_number().over(Window.partitionBy("customer_id").orderBy(*best_first))
    return (candidates.withColumn("position", position).filter(F.col("position") <= k)
            .join(products.select("product_id", "description"), "product_id")
            .select("customer_id", "position", "product_id", "description", "because_of", "confidence"))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH held AS (SELECT DISTINCT order_id, product_id FROM stored_order_items
              WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS n FROM held GROUP BY ALL)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS num_orders,
       count(*) / any_value(na.n) AS confidence_ab, count(*) / any_value(nb.n) AS confidence_ba,
       count(*) * (SELECT count(DISTINCT order_id) FROM stored_order_items)
         / (any_value(na.n) * any_value(nb.n)) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN n na ON na.product_id = a.product_id JOIN n nb ON nb.product_id = b.product_id
GROUP BY 1, 2 HAVING count(*) >= {MIN_ORDERS}
"""

RECOMMEND_PRODUCTS_SQL = f"""
WITH pairs AS ({PRODUCTS_BOUGHT_TOGETHER_SQL}),
partners AS (SELECT product_a AS because_of, product_b AS product_id, confidence_ab AS confidence FROM pairs
             UNION ALL SELECT product_b, product_a, confidence_ba FROM pairs),
bought AS (SELECT DISTINCT customer_id, product_id FROM stored_orders JOIN stored_order_items USING (order_id)
           WHERE customer_id IS NOT NULL),
best AS (SELECT b.customer_id, p.product_id, p.because_of, p.confidence
         FROM bought b JOIN partners p ON p.because_of = b.product_id
         WHERE NOT EXISTS (FROM bought o WHERE o.customer_id = b.customer_id AND o.product_id = p.product_id)
         QUALIFY row_number() OVER (PARTITION BY b.customer_id, p.product_id ORDER BY confidence DESC, because_of) = 1)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY confidence DESC, product_id)::INT AS position,
       product_id, description, because_of, confidence
FROM best JOIN stored_products USING (product_id) QUALIFY position <= 5
"""
