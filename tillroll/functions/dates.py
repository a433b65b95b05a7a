"""Date and time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two invoice time layouts found in exports: ISO text from CSV files and
# the month/day/year layout of workbook exports.
ISO_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):([0-5]\d):([0-5]\d)$"
US_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):([0-5]\d)$"


def parse_invoice_date(text: Column) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' or 'M/d/yyyy H:mm' into timestamp_ntz.

    The text's shape is checked first, so other layouts that a plain cast
    would accept ('2023-03-02', ISO 'T' times) give NULL. The month/day
    layout is rewritten to ISO order and both go through the native cast;
    impossible dates such as 2/30/2023 give NULL. The row itself is kept by
    the caller.
    """
    iso = text.try_cast("timestamp_ntz")
    us = F.regexp_replace(text, US_PATTERN, "$3-$1-$2 $4:$5:00").try_cast("timestamp_ntz")
    return (F.when(text.rlike(ISO_PATTERN), iso)
            .when(text.rlike(US_PATTERN), us)
            .cast("timestamp_ntz"))


def days_between(later: Column, earlier: Column) -> Column:
    """Whole calendar days from ``earlier`` to ``later`` (NULL if either is NULL)."""
    return F.datediff(later, earlier)
