"""Which sale each cancellation line reverses, and revenue restated in the month of the sale.

Cancellations of one customer and product take their turn by date. Each uses up
units of the last sale before it that has enough of them left, so what one
cancellation takes is gone for the next: the lines of such a pair stream in
order through one task, which holds the pair's open sales only and finds the
right one in logarithmic time. Pairs without a cancellation are left out before
the shuffle.

A sale of the same time as a cancellation counts as earlier, whichever landed
first. Lines without a customer, product or date, and cancellations that don't have a
negative quantity, match nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import as_double
from tillroll.operators.cleaning import passing_line_rules
from tillroll.sources.staging import stage_table

PAIR = ["CustomerID", "StockCode"]
MATCHED = ["row_seq", "InvoiceDate", "Quantity", "sale"]


class OpenSales:
    """Sales of one customer and product in order, with the units each has left.

    A binary tree holds the most units left within each half, quarter and so on,
    down to the single sales.
    """

    def __init__(self):
        self.sales: list = []
        self.room = 1
        self.most = [0, 0]

    def add(self, units: int, sale) -> None:
        if len(self.sales) == self.room:
            self._make_room()
        self.sales.append(sale)
        self._leave(len(self.sales) - 1, units)

    def take(self, units: int):
        """Use up ``units`` of the last sale that has so many left, and return the sale; None if none has."""
        if self.most[1] < units:
            return None
        at = 1
        while at < self.room:
            at = 2 * at + (self.most[2 * at + 1] >= units)
        sale = self.sales[at - self.room]
        self._leave(at - self.room, self.most[at] - units)
        return sale

    def _leave(self, place: int, units: int) -> None:
        at = place + self.room
        self.most[at] = units
        while at > 1:
            at //= 2
            self.most[at] = max(self.most[2 * at], self.most[2 * at + 1])

    def _make_room(self) -> None:
        """Drop the sales that are used up, and double the room if most are not."""
        left = [(units, sale) for units, sale in zip(self.most[self.room:], self.sales) if units]
        self.sales = [sale for _, sale in left]
        if 2 * len(left) > self.room:
            self.room *= 2
        self.most = [0] * self.room + [units for units, _ in left] + [0] * (self.room - len(left))
        for at in reversed(range(1, self.room)):
            self.most[at] = max(self.most[2 * at], self.most[2 * at + 1])


def _match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cancellations with their sale, from sales and cancellations sorted by pair and turn."""
    pair, open_sales = None, OpenSales()
    for batch in batches:
        matched = []
        for line in batch.to_pylist():
            if pair != (line["CustomerID"], line["StockCode"]):
                pair, open_sales = (line["CustomerID"], line["StockCode"]), OpenSales()
            if line["sale"]:
                open_sales.add(line["Quantity"], line["sale"])
                continue
            line["sale"] = open_sales.take(-line["Quantity"])
            matched.append({name: line[name] for name in MATCHED})
        yield pa.RecordBatch.from_pylist(matched, schema=pa.schema([batch.schema.field(name) for name in MATCHED]))


def _cancellations(typed: DataFrame) -> DataFrame:
    """Every cancellation line (MATCHED) with the sale it reverses (NULL: none)."""
    columns = [*PAIR, *MATCHED]
    sale = F.struct("row_seq", "InvoiceNo", "InvoiceDate", "UnitPrice")
    cancelled = typed.filter(F.col("InvoiceNo").startswith("C"))
    matchable = F.coalesce(F.col("CustomerID").isNotNull() & F.col("StockCode").isNotNull()
                           & F.col("InvoiceDate").isNotNull() & (F.col("Quantity") < 0), F.lit(False))
    sales = (passing_line_rules(typed).filter(F.col("StockCode").isNotNull() & F.col("InvoiceDate").isNotNull())
             .join(cancelled.filter(matchable).select(*PAIR).distinct(), PAIR, "left_semi")
             .withColumn("sale", sale).select(columns))
    no_sale = F.lit(None).cast(sales.schema["sale"].dataType)
    cancelled = cancelled.withColumn("sale", no_sale)
    # Of lines with the same date, sales come first: a cancellation may reverse them.
    turns = (sales.unionByName(cancelled.filter(matchable).select(columns)).repartition(*PAIR)
             .sortWithinPartitions(*PAIR, "InvoiceDate", F.col("sale").isNull(), "row_seq"))
    matched = turns.mapInArrow(_match, turns.select(MATCHED).schema)
    return matched.unionByName(cancelled.filter(~matchable).select(MATCHED))


CANCELLED_AMOUNT = "CAST(-Quantity * sale.UnitPrice AS DECIMAL(29,4)) AS cancelled_amount"


def match_cancellations(typed: DataFrame) -> DataFrame:
    """One row per cancellation line of typed raw lines, with the sale it reverses (NULL: none)."""
    day = F.to_date("sale.InvoiceDate")
    return _cancellations(typed).select(
        "row_seq", F.col("sale.row_seq").alias("sale_row_seq"), F.col("sale.InvoiceNo").alias("sale_invoice"),
        day.alias("sale_date"), F.date_diff(F.to_date("InvoiceDate"), day).alias("days_to_cancel"),
        F.expr(CANCELLED_AMOUNT))


def restate_revenue(typed: DataFrame) -> DataFrame:
    """Monthly revenue of typed raw lines net of cancellations, each taken off in the month of its sale.

    An order is reduced if any unit of the month's sales was cancelled, and
    cancelled if all were. Cancellations that match no sale are counted in their
    own month and reduce nothing. Lines without a readable date are left out.
    """
    def month(date: str) -> Column:
        return F.trunc(F.to_date(date), "month").alias("month")

    nothing = F.lit(0).cast("decimal(29,4)")
    sold = passing_line_rules(typed).select(
        month("InvoiceDate"), "InvoiceNo", F.col("TotalPrice").cast("decimal(29,4)").alias("gross"),
        nothing.alias("cancelled"), F.lit(0).alias("unmatched"))
    lines = stage_table(_cancellations(typed), "cancellations")
    reversed_sales = lines.where("sale IS NOT NULL").select(
        month("sale.InvoiceDate"), F.col("sale.InvoiceNo"), nothing, F.expr(CANCELLED_AMOUNT), F.lit(0))
    own_months = lines.select(month("InvoiceDate"), F.lit(None), nothing, nothing, F.col("sale").isNull().cast("int"))
    orders = (sold.union(reversed_sales).union(own_months).where("month IS NOT NULL").groupBy("month", "InvoiceNo")
              .agg(*[F.sum(c).alias(c) for c in ("gross", "cancelled", "unmatched")]))
    return orders.groupBy("month").agg(
        as_double(F.sum("gross")).alias("gross_revenue"), as_double(F.sum("cancelled")).alias("cancelled_revenue"),
        as_double(F.sum(F.col("gross") - F.col("cancelled"))).alias("net_revenue"),
        F.count("InvoiceNo").alias("num_orders"), F.count_if(F.expr("cancelled > 0")).alias("num_reduced_orders"),
        F.count_if(F.expr("cancelled > 0 AND cancelled = gross")).alias("num_cancelled_orders"),
        F.sum("unmatched").alias("unmatched_cancellations"))
