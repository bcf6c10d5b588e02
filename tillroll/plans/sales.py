"""Sales building blocks shared by the reports.

Most reports only need invoice-grain facts, so lines are first summed per
invoice (partial aggregation happens map-side, before any shuffle), and only
that much smaller table is joined to the invoice headers.  Revenue stays an
exact decimal until the final rounding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import line_revenue


def invoice_totals(items: DataFrame) -> DataFrame:
    """Per invoice_no: exact revenue (decimal), units, line count and summed unit price."""
    return items.groupBy("invoice_no").agg(
        F.sum(line_revenue(F.col("quantity"), F.col("unit_price"))).alias("revenue"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("unit_price").alias("price_sum"),
    )


def sales_invoices(items: DataFrame, invoices: DataFrame) -> DataFrame:
    """Invoice headers that have lines, with their line totals (lines inner-joined to invoices)."""
    return invoice_totals(items).join(invoices.select("invoice_no", "invoice_date", "customer_id"),
                                      "invoice_no", "inner")


def sales_lines(items: DataFrame, invoices: DataFrame) -> DataFrame:
    """Line grain: every item with its invoice time and customer, plus exact line revenue."""
    return (items.join(invoices.select("invoice_no", "invoice_date", "customer_id"), "invoice_no", "inner")
            .withColumn("revenue", line_revenue(F.col("quantity"), F.col("unit_price"))))


def snapshot_date(invoices: DataFrame):
    """Default snapshot: the calendar date after the latest invoice time (one aggregate value)."""
    row = invoices.agg(F.date_add(F.to_date(F.max("invoice_date")), 1).alias("d")).first()
    return row["d"]
