"""tillroll: retail sales analytics on Apache Spark.

Raw invoice lines are cleaned, categorized and split into customers,
products, orders and order items; customers are scored by recency,
frequency and spend; sales reports are computed per period, product,
category, country and segment. Every operator is a DataFrame-to-DataFrame
function, so Catalyst plans each report end to end.
"""

__version__ = "0.1.0"
