"""Cleaning of raw invoice lines.

The rules run in a fixed order: parse the invoice time (a bad time becomes
NULL and the line stays), drop lines without customer or invoice, drop
cancellations (invoice numbers starting with upper-case 'C'), keep positive
quantity and price, fill a missing description with 'Unknown', add the line
total, then cut outliers: lines whose price or quantity is not strictly below
mean + 3 sample standard deviations of the lines left. Repeated lines stay and
text is never trimmed or re-cased.

The outlier thresholds are global statistics. They are computed by one
aggregate and fed to the filter as a scalar subquery, so no row is joined to
a statistics row and nothing is collected by hand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_invoice_date
from tillroll.functions.money import RAW_PRICE
from tillroll.schemas import RAW_COLUMNS, require_columns

OUTLIER_SIGMAS = 3.0

CLEAN_COLUMNS = ("row_seq", "InvoiceNo", "StockCode", "Description", "Quantity",
                 "InvoiceDate", "UnitPrice", "CustomerID", "Country", "TotalPrice")

# Rejection reasons, in the order the rules are applied.
REASONS = ("missing_customer", "missing_invoice", "cancellation", "not_positive", "outlier")


def typed_lines(raw: DataFrame, keep_landed: bool = False) -> DataFrame:
    """Apply the declared raw-line types to landed lines.

    ``keep_landed`` adds the struct ``landed`` with the values as they landed.

    Accepts text or numeric columns: InvoiceDate is parsed from its two
    layouts, Quantity becomes int and UnitPrice an exact decimal(18,4); a
    value that does not fit becomes NULL and its row stays.
    """
    require_columns(raw, ("row_seq",) + RAW_COLUMNS, "invoice lines")
    source = F.col("source_file") if "source_file" in raw.columns else F.lit(None).cast("string")
    date_text = F.col("InvoiceDate").cast("string")
    return raw.select(
        F.col("row_seq").cast("long").alias("row_seq"),
        source.alias("source_file"),
        F.col("InvoiceNo").cast("string").alias("InvoiceNo"),
        F.col("StockCode").cast("string").alias("StockCode"),
        F.col("Description").cast("string").alias("Description"),
        F.col("Quantity").try_cast("int").alias("Quantity"),
        parse_invoice_date(date_text).alias("InvoiceDate"),
        F.col("UnitPrice").try_cast(RAW_PRICE).alias("UnitPrice"),
        F.col("CustomerID").cast("string").alias("CustomerID"),
        F.col("Country").cast("string").alias("Country"),
        *([F.struct(*RAW_COLUMNS).alias("landed")] if keep_landed else []),
    )


def as_landed(rejected: DataFrame) -> DataFrame:
    """Rejected lines with their reason and, where they were kept, the values as they landed."""
    if "landed" not in rejected.columns:
        return rejected
    return rejected.select("row_seq", "source_file", "landed.*", "reason")


def line_rejection(lines: DataFrame) -> Column:
    """First per-line rule a typed line fails, or NULL when it passes them all."""
    return (F.when(F.col("CustomerID").isNull(), F.lit("missing_customer"))
            .when(F.col("InvoiceNo").isNull(), F.lit("missing_invoice"))
            .when(F.col("InvoiceNo").startswith("C"), F.lit("cancellation"))
            .when(F.coalesce((F.col("Quantity") > 0) & (F.col("UnitPrice") > 0), F.lit(False)) == F.lit(False),
                  F.lit("not_positive")))


def with_line_total(lines: DataFrame) -> DataFrame:
    """Fill a NULL description with 'Unknown' and add TotalPrice = Quantity x UnitPrice."""
    return (lines.withColumn("Description", F.coalesce(F.col("Description"), F.lit("Unknown")))
            .withColumn("TotalPrice", F.col("Quantity") * F.col("UnitPrice")))


def passing_line_rules(typed: DataFrame) -> DataFrame:
    """Lines that pass every per-line rule, with the line total; no outlier test."""
    return with_line_total(typed.filter(line_rejection(typed).isNull()))


def _limits(passing: DataFrame) -> DataFrame:
    """One row (price, quantity) with the upper outlier limits of ``passing``.

    Means come from exact sums, and a column with a single value has that
    value as its limit, so the result doesn't depend on the order of the
    lines. NULL limits (no lines) reject every line, as the strict test
    against NULL fails.
    """
    def limit(name: str) -> Column:
        value = F.col(name)
        mean = F.sum(value).cast("double") / F.count(value)
        return F.when(F.min(value) == F.max(value), F.max(value).cast("double")).otherwise(
            mean + F.lit(OUTLIER_SIGMAS) * F.stddev_samp(value.cast("double")))

    return passing.agg(limit("UnitPrice").alias("price"), limit("Quantity").alias("quantity"))


def outlier_limits(passing: DataFrame) -> Column:
    """Scalar struct (price, quantity) of the upper outlier limits of ``passing``."""
    return _limits(passing).select(F.struct("price", "quantity")).scalar()


def _inside(limits: Column) -> Column:
    return F.coalesce((F.col("UnitPrice").cast("double") < limits.getField("price"))
                      & (F.col("Quantity").cast("double") < limits.getField("quantity")), F.lit(False))


def clean_lines(typed: DataFrame, cached: DataFrame | None = None) -> DataFrame:
    """The clean lines of typed raw lines (see the module docstring).

    A job that has ``passing_line_rules(typed)`` in a cache gives it as
    ``cached``. The limits are then computed at once, which fills the cache,
    and the raw lines are read only for that.
    """
    if cached is None:
        passing = passing_line_rules(typed)
        limits = outlier_limits(passing)
    else:
        passing = cached
        limits = F.struct(*[F.lit(v).cast("double").alias(name) for name, v in _limits(passing).first().asDict().items()])
    return passing.filter(_inside(limits)).select(*CLEAN_COLUMNS)


def quarantine_lines(typed: DataFrame) -> DataFrame:
    """Every typed line that cleaning rejects, with the first rule it fails.

    Quarantined and clean lines together are exactly the raw lines. Lines
    typed with ``keep_landed`` come out with the values they landed with.
    """
    limits = outlier_limits(passing_line_rules(typed))
    reason = line_rejection(typed)
    inside = _inside(limits)
    return as_landed(typed.withColumn("reason", F.when(reason.isNotNull(), reason)
                                      .when(~inside, F.lit("outlier")))
                     .filter(F.col("reason").isNotNull()))


def null_cells(df: DataFrame, columns=RAW_COLUMNS) -> Column:
    """Aggregate: number of NULL cells over ``columns``."""
    total = F.lit(0).cast("long")
    for c in columns:
        total = total + F.count_if(F.col(c).isNull())
    return total


def cleaning_report(typed: DataFrame, clean: DataFrame) -> DataFrame:
    """One row: rows before and after, removed count and share, NULL cells before and after.

    NULL cells before are counted after the time is parsed, so unparseable
    text counts as NULL.
    """
    before = typed.agg(F.count(F.lit(1)).alias("rows_before"), null_cells(typed).alias("nulls_before"))
    after = clean.agg(F.count(F.lit(1)).alias("rows_after"), null_cells(clean).alias("nulls_after"))
    b = before.select(F.struct("*")).scalar()
    a = after.select(F.struct("*")).scalar()
    spark = typed.sparkSession
    rows_before = b.getField("rows_before")
    rows_after = a.getField("rows_after")
    return spark.range(1).select(
        rows_before.alias("rows_before"),
        rows_after.alias("rows_after"),
        (rows_before - rows_after).alias("rows_removed"),
        F.try_divide((rows_before - rows_after).cast("double") * 100.0, rows_before.cast("double"))
        .alias("removed_pct"),
        b.getField("nulls_before").alias("nulls_before"),
        a.getField("nulls_after").alias("nulls_after"),
    )


# DuckDB statement of the clean lines over the table ``invoice_lines``; other
# reference statements build on it as a common table expression.
CLEAN_LINES_SQL = """
WITH typed AS (
  SELECT row_seq, source_file, InvoiceNo, StockCode, Description, Quantity,
         CASE WHEN regexp_full_match(InvoiceDate, '\\d{4}-\\d{2}-\\d{2} \\d{2}:[0-5]\\d:[0-5]\\d')
              THEN try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(InvoiceDate, '\\d{1,2}/\\d{1,2}/\\d{4} \\d{1,2}:[0-5]\\d')
              THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') END AS InvoiceDate,
         TRY_CAST(UnitPrice AS DECIMAL(18,4)) AS UnitPrice, CustomerID, Country, loaded_at
  FROM invoice_lines),
passing AS (
  SELECT * REPLACE (coalesce(Description, 'Unknown') AS Description),
         Quantity * UnitPrice AS TotalPrice
  FROM typed
  WHERE CustomerID IS NOT NULL AND InvoiceNo IS NOT NULL AND NOT starts_with(InvoiceNo, 'C')
    AND Quantity > 0 AND UnitPrice > 0),
limits AS (
  SELECT avg(UnitPrice::DOUBLE) + 3 * stddev_samp(UnitPrice::DOUBLE) AS price_limit,
         avg(Quantity::DOUBLE) + 3 * stddev_samp(Quantity::DOUBLE) AS quantity_limit
  FROM passing),
clean_lines AS (
  SELECT row_seq, InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice,
         CustomerID, Country, TotalPrice
  FROM passing, limits
  WHERE UnitPrice::DOUBLE < price_limit AND Quantity::DOUBLE < quantity_limit)
"""

CLEAN_LINES_RESULT_SQL = CLEAN_LINES_SQL + "SELECT * FROM clean_lines"

CLEANING_REPORT_SQL = CLEAN_LINES_SQL + """
, before AS (
  SELECT count(*) AS rows_before,
         count(*) FILTER (WHERE InvoiceNo IS NULL) + count(*) FILTER (WHERE StockCode IS NULL)
         + count(*) FILTER (WHERE Description IS NULL) + count(*) FILTER (WHERE Quantity IS NULL)
         + count(*) FILTER (WHERE InvoiceDate IS NULL) + count(*) FILTER (WHERE UnitPrice IS NULL)
         + count(*) FILTER (WHERE CustomerID IS NULL) + count(*) FILTER (WHERE Country IS NULL) AS nulls_before
  FROM typed),
after AS (
  SELECT count(*) AS rows_after,
         count(*) FILTER (WHERE InvoiceNo IS NULL) + count(*) FILTER (WHERE StockCode IS NULL)
         + count(*) FILTER (WHERE Description IS NULL) + count(*) FILTER (WHERE Quantity IS NULL)
         + count(*) FILTER (WHERE InvoiceDate IS NULL) + count(*) FILTER (WHERE UnitPrice IS NULL)
         + count(*) FILTER (WHERE CustomerID IS NULL) + count(*) FILTER (WHERE Country IS NULL) AS nulls_after
  FROM clean_lines)
SELECT rows_before, rows_after, rows_before - rows_after AS rows_removed,
       CASE WHEN rows_before = 0 THEN NULL ELSE 100.0 * (rows_before - rows_after) / rows_before END AS removed_pct,
       nulls_before, nulls_after
FROM before, after
"""

QUARANTINE_SQL = CLEAN_LINES_SQL + """
SELECT row_seq, source_file,
       CASE WHEN CustomerID IS NULL THEN 'missing_customer'
            WHEN InvoiceNo IS NULL THEN 'missing_invoice'
            WHEN starts_with(InvoiceNo, 'C') THEN 'cancellation'
            WHEN NOT coalesce(Quantity > 0 AND UnitPrice > 0, false) THEN 'not_positive'
            ELSE 'outlier' END AS reason
FROM typed
WHERE row_seq NOT IN (SELECT row_seq FROM clean_lines)
"""

TYPED_LINES_SQL = CLEAN_LINES_SQL + """
SELECT row_seq, source_file, InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice,
       CustomerID, Country
FROM typed
"""
