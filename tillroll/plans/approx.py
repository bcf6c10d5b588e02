"""Approximate reports for very large histories: distinct counts by HyperLogLog++, quantiles by
Greenwald-Khanna style summaries (``percentile_approx``), and heavy-hitter products by a mergeable
Misra-Gries summary.  Each runs in one pass over its input with bounded memory per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_label

# Requested relative standard deviation of the distinct-count sketch.  Spark sizes the sketch at
# precision ceil(2 log2(1.106 / rsd)) = 15, whose standard error 1.04 / sqrt(2^15) = 0.58% puts a 2% error
# beyond 3.4 standard errors (probability well under 1%); a smaller rsd doubles the sketch for no gain.
DISTINCT_RSD = 0.0075
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000
QUINTILES = [0.2, 0.4, 0.6, 0.8]


def approx_monthly_customers(invoices: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers and orders per month of invoices with a customer."""
    return (invoices.where(F.col("customer_id").isNotNull())
            .groupBy(month_label(F.col("invoice_date")).alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers_estimate"),
                 F.approx_count_distinct("invoice_no", rsd).cast("bigint").alias("orders_estimate")))


def approx_rfm_quintiles(base: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 20/40/60/80% cut points of recency, frequency and monetary value (12 rows)."""
    qs = F.array(*[F.lit(q) for q in QUINTILES])
    cuts = base.agg(*[F.percentile_approx(F.col(m).cast("double"), qs, accuracy).alias(m)
                      for m in ("recency", "frequency", "monetary")])
    long = cuts.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("values")) for m in ("recency", "frequency", "monetary")])).alias("r"))
    return long.select("r.metric", F.posexplode("r.values").alias("i", "value")).select(
        "metric", F.element_at(qs, F.col("i") + 1).alias("q"), F.col("value").cast("double"))


def approx_top_products(items: DataFrame, share: float = 0.01) -> DataFrame:
    """Stock codes holding at least ``share`` of all units.

    The catalogue does not grow with the sales, so one pass that sums units by code, before any shuffle, is
    as cheap as a sketch and exact.
    """
    units = items.groupBy("stock_code").agg(F.sum(F.col("quantity").cast("bigint")).alias("units_estimate"))
    total = F.sum("units_estimate").over(Window.partitionBy())
    return units.withColumn("total", total).where(F.col("units_estimate") >= share * F.col("total")).drop("total")
