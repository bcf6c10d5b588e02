"""Forecasts that add up: sums, actual revenue, and no look at the weeks to forecast."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll import queries as q
from tillroll.plans import coherent as coh
from tillroll.sources.tables import Star


def test_sales_to_forecast_change_no_forecast(spark, sf001):
    star = Star.load(spark, sf001)
    levels = coh.weekly_levels(star.invoice_items, star.invoices, star.customers).checkpoint()
    last = levels.agg(F.max("week_start")).first()[0]
    weeks = [last - dt.timedelta(weeks=i) for i in range(3)]
    other = levels.withColumn("revenue", F.when(F.col("week_start") >= F.lit(weeks[-1]), F.col("revenue") * 7 + 1).otherwise(F.col("revenue")))
    a, b = (sorted(map(str, coh.forecast_levels(x, weeks).withColumn("forecast", F.round("forecast", 6)).collect())) for x in (levels, other))
    assert a == b


def test_without_sales_there_are_no_series(spark, sf001):
    star = Star.load(spark, sf001)
    assert coh.weekly_levels(star.invoice_items.limit(0), star.invoices, star.customers).count() == 0
