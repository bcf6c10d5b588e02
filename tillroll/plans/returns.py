"""Returned goods, which cleaning drops with all other cancellations, set against the sales that they undo."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_label
from tillroll.functions.numbers import line_revenue, to_double
from tillroll.operators import star as st
from tillroll.operators.asof import latest_until
from tillroll.operators.cleaning import classify, clean_from, distinct_lines
from tillroll.operators.running import running_before
from tillroll.plans.ingest import CLASSIFIED_SQL


def sold_or_cancelled_lines(raw: DataFrame) -> DataFrame:
    """Classified landed lines that are clean or cancelled, checkpointed for reuse.

    Descriptions and countries have no part in sales and returns, so they are neither read nor moved, and of the landed
    text only the invoice and quantity are kept.
    """
    unused = {column: F.lit(None).cast("string") for column in ("description", "country")}
    return (classify(distinct_lines(raw.withColumns(unused))).where(F.col("reason").isNull() | (F.col("reason") == "cancelled"))
            .drop(*unused, "stockcode", "invoicedate", "price", "customer_id").checkpoint(eager=True))


def returned_lines(classified: DataFrame) -> DataFrame:
    """Cancelled lines that take goods back: a valid customer and time, and a quantity below 0."""
    return (classified.where(F.col("invoice").startswith("C") & F.col("clean_customer_id").isNotNull()
                             & F.col("invoice_date").isNotNull() & (to_double(F.col("quantity")) < 0))
            .select("source_file", "line_no", F.col("clean_customer_id").alias("customer_id"), "stock_code",
                    F.abs("clean_quantity").alias("units"), F.col("invoice_date").alias("returned_at")))


def loaded_sales(items: DataFrame, invoices: DataFrame, classified: DataFrame) -> DataFrame:
    """The lines of the star once the clean lines are loaded too, with the time and customer of their invoice."""
    clean = clean_from(classified)
    new = clean.where(F.col("invoice_no").isNotNull()).join(invoices.select("invoice_no"), "invoice_no", "left_anti")
    columns = ["invoice_no", "stock_code", "quantity", "unit_price"]
    heads = invoices.select("invoice_no", "invoice_date", "customer_id").unionByName(st.new_invoices(invoices, clean))
    return items.select(columns).unionByName(new.select(columns)).join(heads, "invoice_no")


def match_returns(raw: DataFrame, items: DataFrame, invoices: DataFrame) -> DataFrame:
    """Every returned line with the customer's latest earlier purchase of the same product, and the days between them."""
    classified = sold_or_cancelled_lines(raw)
    sales = loaded_sales(items, invoices, classified).select("customer_id", "stock_code", F.col("invoice_date").alias("returned_at"),
                                                             "invoice_no")
    matched = latest_until(returned_lines(classified), sales, ["customer_id", "stock_code"], "returned_at", ["invoice_no"], "sale")
    return matched.select("source_file", "line_no", "customer_id", "stock_code", "units", "returned_at",
                          F.col("sale.invoice_no").alias("sale_invoice"), F.col("sale.returned_at").alias("sale_date"),
                          F.datediff("returned_at", "sale.returned_at").alias("days_kept"))


def cancelled_units(sales: DataFrame, returned: DataFrame) -> DataFrame:
    """Sales and returns (``customer_id``, ``stock_code``, ``at``, ``units`` and, for sales, ``invoice_no`` and ``unit_price``),
    those of the same moment and price added up, with the units ``cancelled`` of a sale and ``unmatched`` of a return.

    A return takes back the customer's latest units of the product that no earlier return took, so units form a stack.  A running
    sum that never falls below zero is its height.  A return that finds the stack too low is unmatched for the rest, and
    a sale has lost each unit that lies above the lowest height after it.
    """
    keys, order = ["customer_id", "stock_code"], ["at", "is_return", "invoice_no", "unit_price"]
    returned = returned.withColumns({"is_return": F.lit(True), "invoice_no": F.lit(""), "unit_price": F.lit(0)})
    moves = (sales.withColumn("is_return", F.lit(False)).join(returned.select(keys).distinct(), keys, "left_semi")
             .unionByName(returned).groupBy(*keys, *order).agg(F.sum(F.col("units").cast("bigint")).alias("units"))
             .withColumn("day", F.to_date("at")).withColumn("change", F.when(F.col("is_return"), -F.col("units")).otherwise(F.col("units"))))
    summed = running_before(moves, keys, "day", order, F.sum, lambda a, b: a + b, "change", "before")
    summed = summed.withColumn("sum", F.coalesce("before", F.lit(0)) + F.col("change"))
    floored = running_before(summed, keys, "day", order, F.min, F.least, "sum", "floor").withColumn("floor", F.least("floor", F.lit(0)))
    floored = floored.withColumn("unmatched", F.greatest(F.col("floor") - F.col("sum"), F.lit(0)))
    high = floored.withColumn("height", F.col("sum") - F.col("floor") + F.col("unmatched"))
    lows = running_before(high, keys, "day", order, F.min, F.least, "height", "low", backwards=True)
    lost = F.least(F.greatest(F.col("height") - F.col("low"), F.lit(0)), F.col("units"))
    return lows.select(*keys, *order, "units", F.when(F.col("is_return") | F.col("low").isNull(), 0).otherwise(lost).alias("cancelled"),
                       "unmatched")


def revenue_after_returns(raw: DataFrame, items: DataFrame, invoices: DataFrame) -> DataFrame:
    """Revenue by month of sale, less the units that customers brought back later, at the price they paid.

    Returned units that no purchase covers are counted in the month of their return.
    """
    classified = sold_or_cancelled_lines(raw)
    sales = loaded_sales(items, invoices, classified)
    returned = returned_lines(classified).select("customer_id", "stock_code", F.col("returned_at").alias("at"), "units")
    known = sales.select("customer_id", "stock_code", "invoice_no", "unit_price", F.col("invoice_date").alias("at"),
                         F.col("quantity").alias("units"))
    moves = cancelled_units(known, returned.where(F.col("stock_code").isNotNull()))
    no_money, no_units = F.lit(0).cast("decimal(38,2)"), F.lit(0).cast("bigint")
    parts = [
        sales.select(month_label(F.col("invoice_date")).alias("month"),
                     line_revenue(F.col("quantity"), F.col("unit_price")).cast("decimal(38,2)").alias("revenue"),
                     no_money.alias("returned"), no_units.alias("unmatched_units")),
        moves.select(month_label(F.col("at")), no_money, (F.col("cancelled").cast("decimal(20,0)") * F.col("unit_price")).cast("decimal(38,2)"),
                     F.col("unmatched")),
        returned.where(F.col("stock_code").isNull()).select(month_label(F.col("at")), no_money, no_money, F.col("units").cast("bigint"))]
    totals = reduce(DataFrame.union, parts).groupBy("month").agg(
        *[F.sum(c).cast("decimal(38,2)").alias(c) for c in ("revenue", "returned")], F.sum("unmatched_units").alias("unmatched_units"))
    return totals.select("month", "revenue", "returned", (F.col("revenue") - F.col("returned")).cast("decimal(38,2)").alias("net"),
                         "unmatched_units")


RETURNS_AND_SALES_SQL = "WITH " + CLASSIFIED_SQL + """,
returned AS (SELECT source_file, line_no, c_id AS customer_id, stock_code, abs(q_int) AS units, inv_ts AS returned_at
             FROM c WHERE starts_with(invoice, 'C') AND c_id IS NOT NULL AND inv_ts IS NOT NULL AND q_num < 0),
firsts AS (SELECT invoice_no, arg_min_null(invoice_date, (landed_at, source_file, line_no)) AS invoice_date,
                  arg_min_null(customer_id, (landed_at, source_file, line_no)) AS customer_id
           FROM clean WHERE invoice_no NOT IN (SELECT invoice_no FROM invoices) GROUP BY invoice_no),
sales AS (SELECT i.customer_id, it.stock_code, i.invoice_no, i.invoice_date, it.quantity, it.unit_price
          FROM invoice_items it JOIN invoices i ON it.invoice_no = i.invoice_no
          UNION ALL SELECT f.customer_id, c.stock_code, f.invoice_no, f.invoice_date, c.quantity, c.unit_price
          FROM clean c JOIN firsts f ON c.invoice_no = f.invoice_no)
"""

MATCH_RETURNS_SQL = RETURNS_AND_SALES_SQL + """,
matched AS (SELECT r.*, MAX(x.s) AS s
            FROM returned r LEFT JOIN (SELECT customer_id, stock_code, {'at': invoice_date, 'no': invoice_no} AS s FROM sales) x
              ON x.customer_id = r.customer_id AND x.stock_code = r.stock_code AND x.s.at <= r.returned_at
            GROUP BY ALL)
SELECT source_file, line_no, customer_id, stock_code, units, returned_at, s.no AS sale_invoice, s.at AS sale_date,
       CAST(date_diff('day', CAST(s.at AS DATE), CAST(returned_at AS DATE)) AS INTEGER) AS days_kept
FROM matched
"""
