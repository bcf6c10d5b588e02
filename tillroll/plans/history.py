"""Customers at many snapshot dates, computed from one reading of the lines.

Every invoice belongs to the first snapshot after its day.  A customer's invoices are summed for each of these
periods, and a product counts in the period in which the customer first bought it, so running sums over a customer's periods
are its features at each snapshot.  Periods without purchases repeat the sums of the one before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.ranking import positions_within, quantile_bin
from tillroll.plans.features import CHURN_DAYS, base_columns, behaviour_columns, half_even_sql, lifespan_days, rule_segment
from tillroll.plans.sales import invoice_totals


def first_days(first: dt.date, last: dt.date, months: int = 1) -> list[dt.date]:
    """The first days of the calendar periods of ``months`` months that begin after ``first`` and not after ``last``."""
    month = ((first.year * 12 + first.month - 1) // months + 1) * months
    days = []
    while (day := dt.date(month // 12, month % 12 + 1, 1)) <= last:
        days.append(day)
        month += months
    return days


def invoice_days(invoices: DataFrame) -> tuple[dt.date, dt.date] | None:
    """The first and the last day with an invoice, or None without invoices."""
    first, last = invoices.agg(F.min(F.to_date("invoice_date")), F.max(F.to_date("invoice_date"))).first()
    return (first, last) if first else None


def customers_at(items: DataFrame, invoices: DataFrame, snapshots: list[dt.date], months: int = 1) -> DataFrame:
    """The customer base at each of the ``snapshots``, from the lines before it, and ``next_purchase``, the day of the
    customer's first purchase from the snapshot on.

    Snapshots are the first days of consecutive periods of ``months`` months; only the last may lie inside its period if
    no invoice follows it.  A customer appears from the first snapshot after its first purchase on.
    """
    begin = F.lit((snapshots[0].year * 12 + snapshots[0].month - 1) // months - 1 if snapshots else 0)
    period = F.floor((F.year("invoice_date") * 12 + F.month("invoice_date") - 1) / months).cast("int") - begin
    heads = invoices.where(F.col("customer_id").isNotNull()).select("invoice_no", "customer_id", "invoice_date", period.alias("period"))
    sums = (invoice_totals(items).join(heads, "invoice_no").groupBy("customer_id", "period")
            .agg(F.sum("revenue").alias("rev"), F.sum("price_sum").alias("price_sum"), F.sum("lines").alias("lines"),
                 F.count("invoice_no").alias("frequency"), F.min("invoice_date").alias("first_purchase"),
                 F.max("invoice_date").alias("last_purchase"), F.lit(0).cast("bigint").alias("unique_products")))
    first_seen = (items.select("invoice_no", "stock_code").distinct().join(heads, "invoice_no")
                  .groupBy("customer_id", "stock_code").agg(F.min("period").alias("period"))
                  .groupBy("customer_id", "period").agg(F.count("stock_code").alias("unique_products")))
    added = ["rev", "price_sum", "lines", "frequency", "unique_products"]
    periods = (sums.unionByName(first_seen, allowMissingColumns=True).groupBy("customer_id", "period")
               .agg(*[F.sum(c).alias(c) for c in added], F.min("first_purchase").alias("first_purchase"),
                    F.max("last_purchase").alias("last_purchase")))
    by_time = Window.partitionBy("customer_id").orderBy("period")  # at most one row for each period
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = periods.select("customer_id", "period", *[F.sum(c).over(so_far).alias(c) for c in added],
                            F.min("first_purchase").over(so_far).alias("first_purchase"), "last_purchase",
                            F.lead("period").over(by_time).alias("next_period"),
                            F.to_date(F.lead("first_purchase").over(by_time)).alias("next_purchase"))
    last = F.least(F.col("next_period") - 1, F.lit(len(snapshots) - 1))  # least passes over nulls
    days = F.array(*map(F.lit, snapshots)).cast("array<date>")
    at = (totals.where(F.col("period") < len(snapshots)).withColumn("at", F.explode(F.sequence("period", last)))
          .withColumn("snapshot", F.get(days, F.col("at"))))
    return at.select("snapshot", "customer_id", *base_columns(F.col("snapshot")), "next_purchase")


def churn_history(items: DataFrame, invoices: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """Features of every customer at the start of each month and ``churned_next``, whether it then bought nothing for
    ``days`` days.  Only months whose outcome is known by the last invoice count."""
    span = invoice_days(invoices)
    snapshots = first_days(span[0], span[1] + dt.timedelta(days=1 - days)) if span else []
    base = customers_at(items, invoices, snapshots).withColumn("lifespan_days", lifespan_days())
    away = F.coalesce(F.datediff("next_purchase", "snapshot") >= days, F.lit(True))
    return base.select("snapshot", "customer_id", "recency", "frequency", "monetary", "unique_products", "avg_unit_price",
                       "lifespan_days", *behaviour_columns(), away.cast("int").alias("churned_next"))


CHURN_HISTORY_SQL = """
WITH span AS (SELECT CAST(MIN(invoice_date) AS DATE) AS first_day, CAST(MAX(invoice_date) AS DATE) AS last_day FROM invoices),
snapshots AS (SELECT CAST(s AS DATE) AS snapshot FROM span, generate_series(date_trunc('month', first_day) + INTERVAL 1 MONTH,
                     CAST(last_day - 89 AS TIMESTAMP), INTERVAL 1 MONTH) AS g(s)),
sales AS (SELECT i.customer_id, i.invoice_date, it.* FROM invoice_items it JOIN invoices i ON it.invoice_no = i.invoice_no
          WHERE i.customer_id IS NOT NULL),
base AS (SELECT s.snapshot, customer_id, CAST(date_diff('day', CAST(MAX(invoice_date) AS DATE), s.snapshot) AS INTEGER) AS recency,
                COUNT(DISTINCT invoice_no) AS frequency, CAST(ROUND(SUM(quantity * unit_price), 2) AS DOUBLE) AS monetary,
                COUNT(DISTINCT stock_code) AS unique_products,
                ((2 * CAST(SUM(unit_price) * 100 AS BIGINT) + COUNT(*)) // (2 * COUNT(*))) / 100.0 AS avg_unit_price,
                CAST(floor((epoch(MAX(invoice_date)) - epoch(MIN(invoice_date))) / 86400) AS INTEGER) AS lifespan_days
         FROM sales JOIN snapshots s ON invoice_date < s.snapshot GROUP BY s.snapshot, customer_id)
SELECT snapshot, customer_id, recency, frequency, monetary, unique_products, avg_unit_price, lifespan_days,
""" + f"""       {half_even_sql('monetary / frequency', 2)} AS avg_order_value,
       {half_even_sql('frequency / (lifespan_days + 1)', 4)} AS purchase_rate,
       {half_even_sql('monetary / unique_products', 2)} AS revenue_per_product,
""" + """       CAST(NOT EXISTS (SELECT 1 FROM sales n WHERE n.customer_id = base.customer_id AND n.invoice_date >= snapshot
                        AND n.invoice_date < snapshot + 90) AS INTEGER) AS churned_next
FROM base
"""


def segments_at(base: DataFrame, q: int = 5) -> DataFrame:
    """The rule segment of each customer at each ``snapshot`` of ``base``, scored among the customers of that snapshot."""
    base = base.select("snapshot", "customer_id", "recency", "frequency", "monetary").checkpoint(eager=True)
    by_recency = Window.partitionBy("snapshot").orderBy("recency").rowsBetween(Window.unboundedPreceding, -1)  # one row a day
    recency = (base.groupBy("snapshot", "recency").agg(F.count(F.lit(1)).alias("n"))
               .select("snapshot", "recency", (F.coalesce(F.sum("n").over(by_recency), F.lit(0)) + 1).alias("r_rank"),
                       F.sum("n").over(Window.partitionBy("snapshot")).alias("n")))
    metrics = F.array(*[F.struct(F.lit(name).alias("metric"), F.col(name).cast("double").alias("value"))
                        for name in ("frequency", "monetary")])
    series = (base.select("snapshot", "customer_id", "recency", F.explode(metrics).alias("m"))
              .select("snapshot", "customer_id", "recency", "m.value", F.struct("snapshot", "m.metric").alias("series")))
    places = (positions_within(series, "series", ["value", "customer_id"], "place").groupBy("snapshot", "customer_id", "recency")
              .agg(*[F.max(F.when(F.col("series.metric") == name, F.col("place"))).alias(name) for name in ("frequency", "monetary")]))
    n = F.col("n")
    score = (F.lit(q + 1) - quantile_bin(F.col("r_rank"), n, q) + quantile_bin(F.col("frequency"), n, q)
             + quantile_bin(F.col("monetary"), n, q))
    return places.join(recency, ["snapshot", "recency"]).select("snapshot", "customer_id", rule_segment(score).alias("segment"))


NEWCOMER = "New"


def segment_migration(items: DataFrame, invoices: DataFrame, months: int = 3) -> DataFrame:
    """How many customers moved from one rule segment to another between the starts of consecutive quarters.

    The last snapshot is the day after the last invoice.  Customers without an earlier snapshot come from ``New``.
    """
    span = invoice_days(invoices)
    snapshots = first_days(span[0], span[1], months) + [span[1] + dt.timedelta(days=1)] if span else []
    segments = segments_at(customers_at(items, invoices, snapshots, months))
    before = F.lag("segment").over(Window.partitionBy("customer_id").orderBy("snapshot"))
    return (segments.select("snapshot", F.coalesce(before, F.lit(NEWCOMER)).alias("from_segment"), F.col("segment").alias("to_segment"))
            .groupBy("snapshot", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers")))


SEGMENT_MIGRATION_SQL = """
WITH span AS (SELECT CAST(MIN(invoice_date) AS DATE) AS first_day, CAST(MAX(invoice_date) AS DATE) AS last_day FROM invoices),
snapshots AS (SELECT CAST(s AS DATE) AS snapshot FROM span, generate_series(date_trunc('quarter', first_day) + INTERVAL 3 MONTH,
                     CAST(last_day AS TIMESTAMP), INTERVAL 3 MONTH) AS g(s) UNION SELECT last_day + 1 FROM span),
base AS (SELECT s.snapshot, customer_id, date_diff('day', CAST(MAX(invoice_date) AS DATE), s.snapshot) AS recency,
                COUNT(DISTINCT i.invoice_no) AS frequency, SUM(quantity * unit_price) AS monetary
         FROM invoice_items it JOIN invoices i ON it.invoice_no = i.invoice_no JOIN snapshots s ON invoice_date < s.snapshot
         WHERE customer_id IS NOT NULL GROUP BY s.snapshot, customer_id),
ranked AS (SELECT snapshot, customer_id, COUNT(*) OVER (PARTITION BY snapshot) AS n,
                  RANK() OVER (PARTITION BY snapshot ORDER BY recency) AS r,
                  ROW_NUMBER() OVER (PARTITION BY snapshot ORDER BY frequency, customer_id) AS f,
                  ROW_NUMBER() OVER (PARTITION BY snapshot ORDER BY monetary, customer_id) AS m FROM base),
scored AS (SELECT snapshot, customer_id, CASE WHEN n = 1 THEN 7 ELSE 6 - GREATEST(1, ceil(5.0 * (r - 1) / (n - 1)))
                  + GREATEST(1, ceil(5.0 * (f - 1) / (n - 1))) + GREATEST(1, ceil(5.0 * (m - 1) / (n - 1))) END AS score FROM ranked),
named AS (SELECT snapshot, customer_id, CASE WHEN score >= 13 THEN 'Champion' WHEN score >= 10 THEN 'Loyal'
                 WHEN score >= 7 THEN 'At Risk' WHEN score >= 4 THEN 'Hibernating' ELSE 'Lost' END AS segment FROM scored),
moved AS (SELECT snapshot, coalesce(LAG(segment) OVER (PARTITION BY customer_id ORDER BY snapshot), 'New') AS from_segment,
                 segment AS to_segment FROM named)
SELECT snapshot, from_segment, to_segment, COUNT(*) AS customers FROM moved GROUP BY ALL
"""
