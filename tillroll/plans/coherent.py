"""Weekly revenue forecasts in total, by country and by product that add up.

The total follows the seasonal-trend model.  Each country and each product gets its share of it, taken from its own sales, in
which recent weeks count most.  So thousands of products need one model, and the parts always sum to the whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import week_start
from tillroll.functions.numbers import money
from tillroll.plans.forecast import seasonal_trend
from tillroll.plans.sales import sales_lines

HALF_LIFE_WEEKS = 8.0  # a week's sales count half as much in the shares as those of eight weeks later
LEAST_SHARE = 0.1  # the trend may fall below zero, the total's forecast not below this share of the average week


def weekly_levels(items: DataFrame, invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Exact revenue per level (total, country, product), name and week with sales.

    Sales without a customer, a known customer or a country form one series without a name.
    """
    homes = customers.select("customer_id", "country")
    cells = (sales_lines(items, invoices).groupBy(week_start(F.col("invoice_date")).alias("week_start"), "customer_id", "stock_code")
             .agg(F.sum("revenue").alias("revenue")).join(homes, "customer_id", "left"))
    week, country, product = F.col("week_start"), F.col("country"), F.col("stock_code")
    sums = cells.groupingSets([[week], [week, country], [week, product]], week, country, product).agg(
        F.grouping("country").alias("_no_country"), F.grouping("stock_code").alias("_no_product"), F.sum("revenue").alias("revenue"))
    level = F.when(F.col("_no_country") == 0, "country").when(F.col("_no_product") == 0, "product").otherwise("total")
    return sums.select(level.alias("level"), F.coalesce("country", "stock_code").alias("name"), "week_start", "revenue")


def forecast_levels(levels: DataFrame, weeks: list[dt.date]) -> DataFrame:
    """Forecasts of every series of ``levels`` for ``weeks``, from the sales before the first of them."""
    first = F.lit(min(weeks))
    earlier = levels.where(F.col("week_start") < first)
    target = levels.sparkSession.createDataFrame([(week,) for week in weeks], "week_start date")
    total = earlier.where(F.col("level") == "total").select("week_start", F.col("revenue").cast("double").alias("revenue"))
    frame = (total.withColumn("fit", F.lit(True))
             .unionByName(target.select("week_start", F.lit(None).cast("double").alias("revenue"), F.lit(False).alias("fit"))))
    least = total.agg((F.avg("revenue") * LEAST_SHARE).alias("least"))
    whole = (seasonal_trend(frame).join(F.broadcast(target), "week_start").crossJoin(F.broadcast(least))
             .select("week_start", F.greatest("forecast", F.coalesce("least", F.lit(0.0))).alias("whole")))
    age = F.datediff(first, F.col("week_start")) / 7.0
    recent = F.coalesce(F.sum(F.when(F.col("week_start") < first, F.col("revenue").cast("double") * F.pow(F.lit(0.5), age / HALF_LIFE_WEEKS))),
                        F.lit(0.0))
    series = levels.groupBy("level", "name").agg(recent.alias("recent")).checkpoint()
    sums = series.groupBy("level").agg(F.sum("recent").alias("all_recent"))
    shares = series.join(F.broadcast(sums), "level").select("level", "name", F.coalesce(F.try_divide("recent", "all_recent"), F.lit(0.0)).alias("share"))
    return shares.crossJoin(F.broadcast(whole.checkpoint())).select("level", "name", "week_start", (F.col("share") * F.col("whole")).alias("forecast"))


def with_actuals(forecasts: DataFrame, levels: DataFrame) -> DataFrame:
    """Forecasts beside the revenue of the same series and week, which is 0 without sales."""
    sold = levels.select("level", F.col("name").alias("_name"), "week_start", money(F.col("revenue")).cast("double").alias("revenue"))
    same = [forecasts["level"] == sold["level"], forecasts["week_start"] == sold["week_start"], F.col("name").eqNullSafe(F.col("_name"))]
    return forecasts.join(sold, same, "left").select(forecasts["level"], "name", forecasts["week_start"],
                                                     F.coalesce("revenue", F.lit(0.0)).alias("actual"), "forecast")
