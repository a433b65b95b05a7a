"""Money expressions: exact decimals, rounded half up to cents on storage."""

from __future__ import annotations

from pyspark.sql import Column

MONEY = "decimal(18,2)"
RAW_PRICE = "decimal(18,4)"


def to_money(amount: Column) -> Column:
    """Round an exact decimal half up to cents, as the warehouse stores it."""
    return amount.cast(MONEY)


def to_cents(amount: Column) -> Column:
    """Whole cents of a money value, as a long (exact, no float noise)."""
    return (amount.cast(MONEY) * 100).cast("long")


def as_double(amount: Column) -> Column:
    """A money sum or value as double, for reports and ratios."""
    return amount.cast("double")
