"""What to expect of each customer: whether it is still active, and what it will probably spend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import money
from tillroll.operators.lifetimes import fit_lifetimes, outlook
from tillroll.plans.sales import sales_invoices, snapshot_date


def purchase_histories(items: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per customer: revenue, distinct purchase days, and the days from the first of them to the last and to the snapshot."""
    days = (sales_invoices(items, invoices.where(F.col("customer_id").isNotNull()))
            .groupBy("customer_id", F.to_date("invoice_date").alias("day")).agg(F.sum("revenue").alias("revenue")))
    return days.groupBy("customer_id").agg(
        money(F.sum("revenue")).cast("double").alias("monetary"), F.count("*").alias("purchase_days"),
        F.datediff(F.max("day"), F.min("day")).alias("last_day"),
        F.datediff(F.lit(snapshot_date(invoices)), F.min("day")).alias("observed")).withColumn("repeats", F.col("purchase_days") - 1)


def customer_outlook(items: DataFrame, invoices: DataFrame, days: int = 90) -> DataFrame:
    """Chance that each customer is still active, and its expected purchase days and revenue in the next ``days``.

    The model of purchase rates and lifetimes is fitted to all customers; those with the same history are counted
    together.  Expected revenue takes the customer's mean revenue of a purchase day.
    """
    customers = purchase_histories(items, invoices).checkpoint()
    histories = customers.groupBy("repeats", "last_day", "observed").agg(F.count("*").alias("customers")).checkpoint()
    params = fit_lifetimes(histories)
    if params is None:
        unknown = [F.lit(None).cast("double").alias(c) for c in ("alive", "expected_days", "expected_revenue")]
        return customers.select("customer_id", "purchase_days", *unknown)
    known = customers.withColumn("outlook", outlook(params, F.col("repeats"), F.col("last_day"), F.col("observed"), days))
    return known.select("customer_id", "purchase_days", "outlook.alive", "outlook.expected_days",
                        (F.col("outlook.expected_days") * F.col("monetary") / F.col("purchase_days")).alias("expected_revenue"))
