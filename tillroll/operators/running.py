"""Running sums and extremes of keys that may hold a large share of all rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_before(df: DataFrame, keys: list[str], day: str, order: list[str], total: Callable[[str], Column],
                   combine: Callable[[Column, Column], Column], value: str, name: str, backwards: bool = False) -> DataFrame:
    """``df`` with ``total`` (``F.sum``, ``F.min`` ...) of ``value`` over the rows of the same ``keys`` before each row, null
    where there are none.

    Rows follow ``day`` and ``order``, which must tell them apart, or the reverse.  Only the rows of one day meet in a window; earlier
    days add one total each, and ``combine`` joins the two.  ``keys`` and ``day`` must not be null.
    """
    def column(c: str) -> Column:
        return F.desc(c) if backwards else F.asc(c)

    within = Window.partitionBy(*keys, day).orderBy(*map(column, order)).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy(*keys).orderBy(column(day)).rowsBetween(Window.unboundedPreceding, -1)
    days = (df.groupBy(*keys, day).agg(total(value).alias("_day_total"))
            .select(*keys, day, total("_day_total").over(across).alias("_earlier")))
    here, earlier = F.col(name), F.col("_earlier")
    both = F.when(here.isNull(), earlier).when(earlier.isNull(), here).otherwise(combine(here, earlier))
    return df.withColumn(name, total(value).over(within)).join(days, [*keys, day]).withColumn(name, both).drop("_earlier")
