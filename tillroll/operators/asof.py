"""As-of joins: for each row of one table, the latest row of another that is not later."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_until(rows: DataFrame, events: DataFrame, keys: list[str], time: str, order: list[str], name: str) -> DataFrame:
    """``rows`` with a struct column ``name``: of the ``events`` with equal ``keys`` whose ``time`` is not after the row's,
    the one with the greatest (``time``, ``order``...), or null.

    Both tables are put in one sequence for each key and day, so a key that holds a large share of all events is spread over its
    days.  What a day inherits comes from one event for each earlier day.  Nulls in ``keys`` match nothing, and rows
    without a time have no event.
    """
    event = F.struct(time, *order)
    day = F.to_date(time).alias("_day")
    known = events.dropna(subset=[*keys, time]).select(*keys, day, event.alias(name))
    asked = rows.select("*", day)
    days = asked.select(*keys, "_day").dropna().distinct()
    day_ends = known.groupBy(*keys, "_day").agg(F.max(name).alias(name))
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)  # a row or two for each day
    # One row for each day that has either, so that what came before it is a running maximum.
    inherited = (day_ends.join(days.withColumn("_asked", F.lit(True)), [*keys, "_day"], "full")
                 .withColumn(name, F.max(name).over(earlier)).where(F.col("_asked") & F.col(name).isNotNull()).drop("_asked"))
    same_day = known.join(days, [*keys, "_day"], "left_semi")
    sequence = asked.withColumn("_row", F.lit(True)).unionByName(
        same_day.unionByName(inherited).withColumn(time, F.col(f"{name}.{time}")), allowMissingColumns=True)
    until = Window.partitionBy(*keys, "_day").orderBy(time).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return sequence.withColumn(name, F.max(name).over(until)).where("_row").drop("_row", "_day")
