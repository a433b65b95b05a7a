"""What customers will do next, judged by their orders so far: demand per product, repeat purchases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources.staging import stage_table

FADING = 0.6  # weight of a period's sales against those of the period after it
LEVELS = 6  # customers with 2 ** (LEVELS - 1) orders or more are alike
LEANING = 5  # a group of customers counts as much as so many customers of the wider group


def forecast_demand(orders: DataFrame, items: DataFrame, start: dt.date | str, horizon: int = 28) -> DataFrame:
    """Units of each product expected within ``horizon`` days from ``start``, beside those really ordered.

    History is cut into periods as long as the horizon. A product's share of all
    sales, in which older periods count less and less, is applied to the units
    sold in the last period; so single large orders even out, while growth of the whole
    business is kept. Products without an order before ``start`` have no row.
    """
    # Period 0 ends the day before start, period 1 before that; -1 is the horizon itself.
    period = F.floor((F.date_diff(F.lit(start).cast("date"), F.to_date("order_date")) - 1) / horizon)
    sold = stage_table(
        items.select("order_id", "product_id", "quantity")
        .join(orders.select("order_id", period.alias("period")).filter("period >= -1"), "order_id")
        .groupBy("product_id", "period").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")), "units-sold")
    history = F.when(F.col("period") >= 0, F.struct("period", "units"))
    total = (sold.filter("period >= 0").groupBy("period").agg(F.sum("units").alias("units"))
             .agg(F.collect_list(history).alias("history"), F.sum(F.when(F.col("period") == 0, F.col("units"))).alias("last")))
    faded = _faded(F.col("history"))
    # Without sales in the last period, the faded mean stands for it.
    scale = total.select(F.when(faded > 0, F.when(F.col("last") > 0, F.col("last") / faded).otherwise(1 - FADING))).scalar()
    return (sold.groupBy("product_id")
            .agg(F.collect_list(history).alias("history"),
                 F.coalesce(F.sum(F.when(F.col("period") == -1, F.col("units"))), F.lit(0)).alias("actual_units"))
            .filter(F.size("history") > 0)
            .select("product_id", F.greatest(F.coalesce(faded * scale, F.lit(0.0)), F.lit(0.0)).alias("forecast_units"),
                    "actual_units"))


def _faded(history: Column) -> Column:
    """Sum of the units of all periods, older ones counting less; added in order, so that reruns agree to the last digit."""
    return F.aggregate(F.array_sort(history), F.lit(0.0), lambda total, p: total + p["units"] * F.pow(F.lit(FADING), p["period"]))


def predict_repeat_purchase(orders: DataFrame, start: dt.date | str, window: int = 90) -> DataFrame:
    """Chance that each customer orders again within ``window`` days from ``start``, beside whether they did.

    The chance is the share of customers with like habits who came back in the
    window before: with about as many orders, the last about as long ago. A small
    group leans on the share among all customers with as many orders, and that on the
    share among all.
    """
    day, start = F.to_date("order_date"), F.lit(start).cast("date")
    earlier = F.date_sub(start, window)

    def habits(until: Column) -> Column:
        """Powers of two of the number of orders before a day and of the days since the last; NULL without orders."""
        count, days = F.count_if(day < until), F.date_diff(until, F.max(F.when(day < until, day)))
        return F.when(count > 0, F.struct(F.least(F.floor(F.log2(count)), F.lit(LEVELS - 1)).alias("orders_level"),
                                          F.floor(F.log2(days)).alias("days_level")))

    customers = stage_table(
        orders.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
            habits(start).alias("now"), habits(earlier).alias("before"),
            (F.count_if((day >= earlier) & (day < start)) > 0).alias("came_back"),
            (F.count_if((day >= start) & (day < F.date_add(start, window))) > 0).alias("ordered_again")), "habits")
    alike = (customers.filter("before IS NOT NULL").groupBy("before.orders_level", "before.days_level")
             .agg(F.count(F.lit(1)).alias("n"), F.count_if("came_back").alias("back")))
    as_many = alike.groupBy("orders_level").agg(F.sum("n").alias("n_wide"), F.sum("back").alias("back_wide"))
    share = F.coalesce(alike.agg(F.sum("back") / F.sum("n")).scalar(), F.lit(0.5))

    def leaning(back: str, n: str, wider: Column) -> Column:
        return (F.coalesce(back, F.lit(0)) + LEANING * wider) / (F.coalesce(n, F.lit(0)) + LEANING)

    return (customers.filter("now IS NOT NULL").select("customer_id", "now.*", "ordered_again")
            .join(as_many, "orders_level", "left").join(alike, ["orders_level", "days_level"], "left")
            .select("customer_id", leaning("back", "n", leaning("back_wide", "n_wide", share)).alias("probability"),
                    "ordered_again"))
