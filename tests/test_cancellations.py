"""Cancellations against a plain search over made-up lines."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from tillroll.operators.cancellations import OpenSales, match_cancellations, restate_revenue
from tillroll.operators.cleaning import typed_lines

LINES = ("row_seq long, InvoiceNo string, StockCode string, Description string, Quantity int, InvoiceDate string, "
         "UnitPrice decimal(18,4), CustomerID string, Country string")


def made_up_lines() -> list[tuple]:
    draw = random.Random(3)
    lines = []
    for i in range(400):
        cancels = draw.random() < 0.4
        lines.append((i, f"{'C' if cancels else ''}{1000 + i}", draw.choice(["a", "b", None]), "x",
                      draw.randint(-6, 1) if cancels else draw.randint(0, 9),
                      draw.choice([f"2023-01-{d:02} 10:00:00" for d in range(1, 29)] + ["TBC"]),
                      Decimal(draw.randint(0, 5)), draw.choice(["1", "2", None]), "Spain"))
    return lines


def searched(lines: list[tuple]) -> dict[int, tuple]:
    left = {r[0]: r[4] for r in lines if r[1][0] != "C" and r[4] > 0 and r[6] > 0}
    by_turn = sorted(lines, key=lambda r: (r[5], r[0]))
    found = {r[0]: (None, None, None) for r in lines if r[1][0] == "C"}
    for r in by_turn:
        if r[1][0] != "C" or r[4] >= 0 or None in (r[2], r[7]) or r[5] == "TBC":
            continue
        fit = [s for s in by_turn if left.get(s[0], 0) >= -r[4] and (s[2], s[7]) == (r[2], r[7]) and s[5] <= r[5]]
        if fit:
            sale = fit[-1]
            left[sale[0]] += r[4]
            days = dt.datetime.fromisoformat(r[5]) - dt.datetime.fromisoformat(sale[5])
            found[r[0]] = (sale[0], days.days, -r[4] * sale[6])
    return found


def test_each_cancellation_uses_up_the_last_sale_with_enough_units(spark):
    lines = made_up_lines()
    rows = match_cancellations(typed_lines(spark.createDataFrame(lines, LINES))).collect()
    got = {r.row_seq: (r.sale_row_seq, r.days_to_cancel, r.cancelled_amount) for r in rows}
    assert len(rows) == len(got) and got == searched(lines)
    assert sum(sale is not None for sale, _, _ in got.values()) > 20


def test_no_lines_give_no_matches(spark):
    assert match_cancellations(typed_lines(spark.createDataFrame([], LINES))).count() == 0
    assert restate_revenue(typed_lines(spark.createDataFrame([], LINES))).count() == 0


def test_revenue_is_taken_off_in_the_month_of_the_sale(spark):
    # Every other line moves to February, so that cancellations cross months.
    lines = [(*r[:5], r[5].replace("-01-", "-02-") if r[0] % 2 else r[5], *r[6:]) for r in made_up_lines()]
    months = {f"2023-{m:02}": [0, 0, {}, 0] for m in (1, 2)}
    by_id = {r[0]: r for r in lines}
    for r in lines:
        if r[1][0] != "C" and r[4] > 0 and r[6] > 0 and r[7] and r[5] != "TBC":
            months[r[5][:7]][0] += r[4] * r[6]
            months[r[5][:7]][2][r[1]] = [r[4], 0]  # every sale has an invoice of its own here
    for i, (sale, _, amount) in searched(lines).items():
        if sale is not None:
            month = months[by_id[sale][5][:7]]
            month[1] += amount
            month[2][by_id[sale][1]][1] -= by_id[i][4]
        elif by_id[i][5] != "TBC":
            months[by_id[i][5][:7]][3] += 1
    wanted = {m: (float(gross), float(off), float(gross - off), len(orders), sum(c > 0 for _, c in orders.values()),
                  sum(q == c for q, c in orders.values()), unmatched) for m, (gross, off, orders, unmatched) in months.items()}
    got = {str(r.month)[:7]: tuple(r)[1:] for r in restate_revenue(typed_lines(spark.createDataFrame(lines, LINES))).collect()}
    assert got == wanted and wanted["2023-01"][5] > 0


def test_many_open_sales_of_one_pair():
    sales, plain = OpenSales(), []
    draw = random.Random(1)
    for i in range(3000):
        if draw.random() < 0.6:
            units = draw.randint(1, 9)
            sales.add(units, i)
            plain.append([units, i])
        else:
            units = draw.randint(1, 9)
            fit = next((s for s in reversed(plain) if s[0] >= units), None)
            assert sales.take(units) == (fit and fit[1])
            if fit:
                fit[0] -= units
    for i in range(100_000):
        sales.add(1, i)
    assert [sales.take(1) for _ in range(100_000)] == [*range(100_000)][::-1]
    assert sales.take(50) is None
