"""Customer and weekly feature tables.

Customer features: RFM aggregates at a snapshot date, behaviour ratios, churn
label, quintile scores and a rule segment — the sixteen-column table the
churn and segmentation models read.  Weekly features: revenue per
Monday-start week with row lags, rolling means and calendar columns — the
table the forecasters read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import week_start
from tillroll.functions.numbers import line_revenue, money, round_half_even
from tillroll.operators.ranking import positions_within, quantile_bin, rank_by_counts
from tillroll.plans.sales import invoice_totals, snapshot_date

CHURN_DAYS = 90

# Rule segments by total RFM score: (lowest score, name), checked from the top.
RULE_SEGMENTS = [(13, "Champion"), (10, "Loyal"), (7, "At Risk"), (4, "Hibernating")]
RULE_SEGMENT_FLOOR = "Lost"

CUSTOMER_FEATURE_COLUMNS = [
    "customer_id", "recency", "frequency", "monetary", "unique_products", "avg_unit_price",
    "lifespan_days", "avg_order_value", "purchase_rate", "revenue_per_product",
    "r_score", "f_score", "m_score", "rfm_score", "segment", "churned",
]


def half_even_sql(expr: str, places: int) -> str:
    """DuckDB text for rounding the double ``expr`` x 10^places with exact halves to even (like ``rint``)."""
    y = f"(({expr}) * {10 ** places}.0)"
    return (f"((CASE WHEN abs({y} - trunc({y})) = 0.5 THEN 2 * round({y} / 2) ELSE round({y}) END)"
            f" / {10 ** places}.0)")


def _elapsed_seconds(start, end):
    """Seconds from ``start`` to ``end`` (timestamps without zone), independent of the session time zone."""
    def second_of_day(ts):
        return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    return (F.datediff(F.to_date(end), F.to_date(start)).cast("bigint") * 86400
            + second_of_day(end) - second_of_day(start))


def customer_base(items: DataFrame, invoices: DataFrame, snapshot: dt.date | None = None) -> DataFrame:
    """Per customer at a snapshot date: recency, orders, exact revenue, product variety, mean line price,
    first and last purchase.

    Invoice-grain totals carry revenue, line counts and price sums; product
    variety needs (customer, stock_code) pairs, deduplicated per invoice first.
    """
    snap = snapshot or snapshot_date(invoices)
    heads = invoices.where(F.col("customer_id").isNotNull()).select("invoice_no", "invoice_date", "customer_id")
    inv = invoice_totals(items).join(heads, "invoice_no", "inner")
    per = inv.groupBy("customer_id").agg(
        F.max("invoice_date").alias("last_purchase"), F.min("invoice_date").alias("first_purchase"),
        F.countDistinct("invoice_no").alias("frequency"), F.sum("revenue").alias("rev"),
        F.sum("price_sum").alias("price_sum"), F.sum("lines").alias("lines"))
    variety = (items.select("invoice_no", "stock_code").distinct()
               .join(heads.select("invoice_no", "customer_id"), "invoice_no", "inner")
               .groupBy("customer_id").agg(F.countDistinct("stock_code").alias("unique_products")))
    return per.join(variety, "customer_id", "inner").select("customer_id", *base_columns(F.lit(snap)))


def base_columns(snapshot: Column) -> list[Column]:
    """The columns of the customer base at ``snapshot``, from sums over a customer's invoices: ``rev``, ``price_sum``,
    ``lines``, ``frequency``, ``unique_products``, ``first_purchase`` and ``last_purchase``."""
    # Mean of unit prices, rounded half away from zero exactly: in integer cents.
    mean_cents = F.expr("(2 * cast(price_sum * 100 as bigint) + lines) div (2 * lines)")
    return [F.datediff(snapshot, F.to_date("last_purchase")).cast("int").alias("recency"),
            F.col("frequency"),
            money(F.col("rev")).cast("double").alias("monetary"),
            F.col("unique_products"),
            (mean_cents / F.lit(100.0)).alias("avg_unit_price"),
            F.col("first_purchase"), F.col("last_purchase")]


CUSTOMER_BASE_SQL = """
WITH snap AS (SELECT CAST(MAX(invoice_date) AS DATE) + 1 AS d FROM invoices)
SELECT i.customer_id,
       CAST(date_diff('day', CAST(MAX(i.invoice_date) AS DATE), (SELECT d FROM snap)) AS INTEGER) AS recency,
       COUNT(DISTINCT i.invoice_no) AS frequency,
       CAST(ROUND(SUM(it.quantity * it.unit_price), 2) AS DOUBLE) AS monetary,
       COUNT(DISTINCT it.stock_code) AS unique_products,
       ((2 * CAST(SUM(it.unit_price) * 100 AS BIGINT) + COUNT(*)) // (2 * COUNT(*))) / 100.0 AS avg_unit_price,
       MIN(i.invoice_date) AS first_purchase, MAX(i.invoice_date) AS last_purchase
FROM invoice_items it JOIN invoices i ON it.invoice_no = i.invoice_no
WHERE i.customer_id IS NOT NULL GROUP BY i.customer_id
"""


def behaviour_features(base: DataFrame) -> DataFrame:
    """Lifespan in whole elapsed days, average order value, purchase rate and revenue per product."""
    return base.withColumn("lifespan_days", lifespan_days()).select("customer_id", "lifespan_days", *behaviour_columns())


def lifespan_days() -> Column:
    return F.floor(_elapsed_seconds(F.col("first_purchase"), F.col("last_purchase")) / 86400).cast("int")


def behaviour_columns() -> list[Column]:
    """The ratios of a customer base that has ``lifespan_days``."""
    return [round_half_even(F.col("monetary") / F.col("frequency"), 2).alias("avg_order_value"),
            round_half_even(F.col("frequency") / (F.col("lifespan_days") + 1), 4).alias("purchase_rate"),
            round_half_even(F.col("monetary") / F.col("unique_products"), 2).alias("revenue_per_product")]


BEHAVIOUR_FEATURES_SQL = """
WITH base AS (SELECT i.customer_id, COUNT(DISTINCT i.invoice_no) AS frequency,
                     CAST(ROUND(SUM(it.quantity * it.unit_price), 2) AS DOUBLE) AS monetary,
                     COUNT(DISTINCT it.stock_code) AS unique_products,
                     MIN(i.invoice_date) AS first_purchase, MAX(i.invoice_date) AS last_purchase
              FROM invoice_items it JOIN invoices i ON it.invoice_no = i.invoice_no
              WHERE i.customer_id IS NOT NULL GROUP BY i.customer_id),
b AS (SELECT *, CAST(floor((epoch(last_purchase) - epoch(first_purchase)) / 86400) AS INTEGER) AS lifespan_days FROM base)
SELECT customer_id, lifespan_days, ((CASE WHEN abs(((monetary / frequency) * 100.0) - trunc(((monetary / frequency) * 100.0))) = 0.5 THEN 2 * round(((monetary / frequency) * 100.0) / 2) ELSE round(((monetary / frequency) * 100.0)) END) / 100.0) AS avg_order_value,
       ((CASE WHEN abs(((frequency / (lifespan_days + 1)) * 10000.0) - trunc(((frequency / (lifespan_days + 1)) * 10000.0))) = 0.5 THEN 2 * round(((frequency / (lifespan_days + 1)) * 10000.0) / 2) ELSE round(((frequency / (lifespan_days + 1)) * 10000.0)) END) / 10000.0) AS purchase_rate,
       ((CASE WHEN abs(((monetary / unique_products) * 100.0) - trunc(((monetary / unique_products) * 100.0))) = 0.5 THEN 2 * round(((monetary / unique_products) * 100.0) / 2) ELSE round(((monetary / unique_products) * 100.0)) END) / 100.0) AS revenue_per_product
FROM b
"""


def churn_labels(base: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """Churned (1) when the last purchase is at least ``days`` before the snapshot; every customer labelled."""
    return base.select("customer_id", "recency", (F.col("recency") >= days).cast("int").alias("churned"))


CHURN_LABELS_SQL = """
WITH snap AS (SELECT CAST(MAX(invoice_date) AS DATE) + 1 AS d FROM invoices),
base AS (SELECT i.customer_id, CAST(date_diff('day', CAST(MAX(i.invoice_date) AS DATE), (SELECT d FROM snap)) AS INTEGER) AS recency
         FROM invoice_items it JOIN invoices i ON it.invoice_no = i.invoice_no
         WHERE i.customer_id IS NOT NULL GROUP BY i.customer_id)
SELECT customer_id, recency, CAST(recency >= 90 AS INTEGER) AS churned FROM base
"""


def churn_summary(labels: DataFrame) -> DataFrame:
    """Counts and percentages of churned and active customers."""
    return labels.agg(
        F.sum(F.col("churned")).cast("bigint").alias("churned"),
        F.sum(1 - F.col("churned")).cast("bigint").alias("active"),
        (F.avg(F.col("churned").cast("double")) * 100).alias("churned_pct"),
        (F.avg((1 - F.col("churned")).cast("double")) * 100).alias("active_pct"))


CHURN_SUMMARY_SQL = """
WITH snap AS (SELECT CAST(MAX(invoice_date) AS DATE) + 1 AS d FROM invoices),
base AS (SELECT i.customer_id, date_diff('day', CAST(MAX(i.invoice_date) AS DATE), (SELECT d FROM snap)) AS recency
         FROM invoice_items it JOIN invoices i ON it.invoice_no = i.invoice_no
         WHERE i.customer_id IS NOT NULL GROUP BY i.customer_id)
SELECT CAST(SUM(CASE WHEN recency >= 90 THEN 1 ELSE 0 END) AS BIGINT) AS churned,
       CAST(SUM(CASE WHEN recency >= 90 THEN 0 ELSE 1 END) AS BIGINT) AS active,
       AVG(CASE WHEN recency >= 90 THEN 1.0 ELSE 0.0 END) * 100 AS churned_pct,
       AVG(CASE WHEN recency >= 90 THEN 0.0 ELSE 1.0 END) * 100 AS active_pct
FROM base
"""


def rfm_scores(base: DataFrame, q: int = 5) -> DataFrame:
    """Quintile scores over the whole customer table.

    r_score = 6 - bin(rank of recency, ties sharing the lowest rank);
    f_score and m_score = bin(position by (value, customer_id)).  Ranks are
    exact and global, computed without a single-partition window.
    """
    n = base.count()
    slim = base.select("customer_id", "recency", "frequency", "monetary")
    # Recency counts whole days, so its distinct values are bounded by the calendar span of the history.
    r = rank_by_counts(slim.select("customer_id", "recency"), "recency", "r_rank")
    # Frequency and monetary positions come from one ranking pass over both metrics stacked together.
    stacked = (slim.select("customer_id", F.lit("f").alias("metric"), F.col("frequency").cast("double").alias("value"))
               .unionByName(slim.select("customer_id", F.lit("m").alias("metric"),
                                        F.col("monetary").cast("double").alias("value"))))
    ranked = positions_within(stacked, "metric", ["value", "customer_id"], "pos")
    f = ranked.where(F.col("metric") == "f").select("customer_id", F.col("pos").alias("f_pos"))
    m = ranked.where(F.col("metric") == "m").select("customer_id", F.col("pos").alias("m_pos"))
    nn = F.lit(n)
    scored = (r.join(f, "customer_id").join(m, "customer_id")
              .select("customer_id",
                      (F.lit(q + 1) - quantile_bin(F.col("r_rank"), nn, q)).cast("int").alias("r_score"),
                      quantile_bin(F.col("f_pos"), nn, q).alias("f_score"),
                      quantile_bin(F.col("m_pos"), nn, q).alias("m_score")))
    return scored.withColumn("rfm_score", (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int"))


_BASE_CTE = """
WITH snap AS (SELECT CAST(MAX(invoice_date) AS DATE) + 1 AS d FROM invoices),
base AS (SELECT i.customer_id,
                CAST(date_diff('day', CAST(MAX(i.invoice_date) AS DATE), (SELECT d FROM snap)) AS INTEGER) AS recency,
                COUNT(DISTINCT i.invoice_no) AS frequency,
                CAST(ROUND(SUM(it.quantity * it.unit_price), 2) AS DOUBLE) AS monetary
         FROM invoice_items it JOIN invoices i ON it.invoice_no = i.invoice_no
         WHERE i.customer_id IS NOT NULL GROUP BY i.customer_id),
n AS (SELECT COUNT(*) AS n FROM base),
ranked AS (SELECT customer_id,
                  RANK() OVER (ORDER BY recency) AS rr,
                  ROW_NUMBER() OVER (ORDER BY frequency, customer_id) AS fr,
                  ROW_NUMBER() OVER (ORDER BY monetary, customer_id) AS mr FROM base),
scores AS (SELECT customer_id,
                  CAST(6 - CASE WHEN n = 1 THEN 1 ELSE GREATEST(1, CAST(ceil(5.0 * (rr - 1) / (n - 1)) AS INTEGER)) END AS INTEGER) AS r_score,
                  CAST(CASE WHEN n = 1 THEN 1 ELSE GREATEST(1, CAST(ceil(5.0 * (fr - 1) / (n - 1)) AS INTEGER)) END AS INTEGER) AS f_score,
                  CAST(CASE WHEN n = 1 THEN 1 ELSE GREATEST(1, CAST(ceil(5.0 * (mr - 1) / (n - 1)) AS INTEGER)) END AS INTEGER) AS m_score
           FROM ranked, n)
"""

RFM_SCORES_SQL = _BASE_CTE + """
SELECT customer_id, r_score, f_score, m_score, CAST(r_score + f_score + m_score AS INTEGER) AS rfm_score FROM scores
"""


def rule_segment(score):
    expr = None
    for floor, name in RULE_SEGMENTS:
        expr = F.when(score >= floor, F.lit(name)) if expr is None else expr.when(score >= floor, F.lit(name))
    return expr.otherwise(F.lit(RULE_SEGMENT_FLOOR))


def rule_segments(scores: DataFrame) -> DataFrame:
    """Name each customer's RFM segment by fixed score thresholds."""
    return scores.select("customer_id", "rfm_score", rule_segment(F.col("rfm_score")).alias("segment"))


_SEGMENT_CASE = """CASE WHEN r_score + f_score + m_score >= 13 THEN 'Champion' WHEN r_score + f_score + m_score >= 10 THEN 'Loyal'
     WHEN r_score + f_score + m_score >= 7 THEN 'At Risk' WHEN r_score + f_score + m_score >= 4 THEN 'Hibernating' ELSE 'Lost' END"""

RULE_SEGMENTS_SQL = _BASE_CTE + f"""
SELECT customer_id, CAST(r_score + f_score + m_score AS INTEGER) AS rfm_score, {_SEGMENT_CASE} AS segment FROM scores
"""


def segment_distribution(segments: DataFrame) -> DataFrame:
    """Customers and percent of all customers per rule segment."""
    per = segments.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))
    total = F.sum("customers").over(Window.partitionBy())  # one row per segment: at most five rows
    return per.select("segment", "customers", (F.col("customers") * 100.0 / total).alias("pct"))


SEGMENT_DISTRIBUTION_SQL = _BASE_CTE + f"""
, seg AS (SELECT {_SEGMENT_CASE} AS segment FROM scores)
SELECT segment, COUNT(*) AS customers, COUNT(*) * 100.0 / (SELECT COUNT(*) FROM seg) AS pct FROM seg GROUP BY segment
"""


def customer_features(items: DataFrame, invoices: DataFrame, snapshot: dt.date | None = None,
                      days: int = CHURN_DAYS) -> DataFrame:
    """The sixteen-column customer table: RFM, behaviour, scores, rule segment and churn label.

    The base aggregate is checkpointed once: the scores rank it three times
    and the behaviour and label columns read it again.
    """
    base = customer_base(items, invoices, snapshot).checkpoint(eager=True)
    behaviour = behaviour_features(base)
    scored = rfm_scores(base)
    seg = scored.withColumn("segment", rule_segment(F.col("rfm_score")))
    labels = churn_labels(base, days).select("customer_id", "churned")
    out = (base.join(behaviour, "customer_id").join(seg, "customer_id").join(labels, "customer_id"))
    return out.select(*CUSTOMER_FEATURE_COLUMNS)


CUSTOMER_FEATURES_SQL = """
WITH snap AS (SELECT CAST(MAX(invoice_date) AS DATE) + 1 AS d FROM invoices),
base AS (SELECT i.customer_id,
                CAST(date_diff('day', CAST(MAX(i.invoice_date) AS DATE), (SELECT d FROM snap)) AS INTEGER) AS recency,
                COUNT(DISTINCT i.invoice_no) AS frequency,
                CAST(ROUND(SUM(it.quantity * it.unit_price), 2) AS DOUBLE) AS monetary,
                COUNT(DISTINCT it.stock_code) AS unique_products,
                ((2 * CAST(SUM(it.unit_price) * 100 AS BIGINT) + COUNT(*)) // (2 * COUNT(*))) / 100.0 AS avg_unit_price,
                MIN(i.invoice_date) AS first_purchase, MAX(i.invoice_date) AS last_purchase
         FROM invoice_items it JOIN invoices i ON it.invoice_no = i.invoice_no
         WHERE i.customer_id IS NOT NULL GROUP BY i.customer_id),
n AS (SELECT COUNT(*) AS n FROM base),
ranked AS (SELECT *, RANK() OVER (ORDER BY recency) AS rr,
                  ROW_NUMBER() OVER (ORDER BY frequency, customer_id) AS fr,
                  ROW_NUMBER() OVER (ORDER BY monetary, customer_id) AS mr FROM base),
scores AS (SELECT *,
                  CAST(6 - CASE WHEN n = 1 THEN 1 ELSE GREATEST(1, CAST(ceil(5.0 * (rr - 1) / (n - 1)) AS INTEGER)) END AS INTEGER) AS r_score,
                  CAST(CASE WHEN n = 1 THEN 1 ELSE GREATEST(1, CAST(ceil(5.0 * (fr - 1) / (n - 1)) AS INTEGER)) END AS INTEGER) AS f_score,
                  CAST(CASE WHEN n = 1 THEN 1 ELSE GREATEST(1, CAST(ceil(5.0 * (mr - 1) / (n - 1)) AS INTEGER)) END AS INTEGER) AS m_score,
                  CAST(floor((epoch(last_purchase) - epoch(first_purchase)) / 86400) AS INTEGER) AS lifespan_days
           FROM ranked, n)
SELECT customer_id, recency, frequency, monetary, unique_products, avg_unit_price, lifespan_days,
       ((CASE WHEN abs(((monetary / frequency) * 100.0) - trunc(((monetary / frequency) * 100.0))) = 0.5 THEN 2 * round(((monetary / frequency) * 100.0) / 2) ELSE round(((monetary / frequency) * 100.0)) END) / 100.0) AS avg_order_value,
       ((CASE WHEN abs(((frequency / (lifespan_days + 1)) * 10000.0) - trunc(((frequency / (lifespan_days + 1)) * 10000.0))) = 0.5 THEN 2 * round(((frequency / (lifespan_days + 1)) * 10000.0) / 2) ELSE round(((frequency / (lifespan_days + 1)) * 10000.0)) END) / 10000.0) AS purchase_rate,
       ((CASE WHEN abs(((monetary / unique_products) * 100.0) - trunc(((monetary / unique_products) * 100.0))) = 0.5 THEN 2 * round(((monetary / unique_products) * 100.0) / 2) ELSE round(((monetary / unique_products) * 100.0)) END) / 100.0) AS revenue_per_product,
       r_score, f_score, m_score, CAST(r_score + f_score + m_score AS INTEGER) AS rfm_score,
       """ + _SEGMENT_CASE + """ AS segment, CAST(recency >= 90 AS INTEGER) AS churned
FROM scores
"""


def overview_kpis(features: DataFrame) -> DataFrame:
    """Dashboard headline: total revenue, customers, churn percent, mean per-customer order value."""
    return features.agg(F.sum("monetary").alias("total_revenue"), F.count(F.lit(1)).alias("customers"),
                        (F.avg(F.col("churned").cast("double")) * 100).alias("churn_pct"),
                        F.avg("avg_order_value").alias("avg_order_value"))


OVERVIEW_KPIS_SQL = "WITH f AS (" + CUSTOMER_FEATURES_SQL + """)
SELECT SUM(monetary) AS total_revenue, COUNT(*) AS customers, AVG(churned) * 100 AS churn_pct,
       AVG(avg_order_value) AS avg_order_value FROM f
"""


# ---------------------------------------------------------------------------
# Weekly series


WEEKLY_LAGS = (1, 2, 4, 8)
WEEKLY_ROLLS = (4, 8)


def weekly_series(items: DataFrame, invoices: DataFrame, keys: tuple = (), customers: DataFrame | None = None) -> DataFrame:
    """Revenue, orders, distinct customers and units per Monday-start week that had sales.

    With ``keys`` (for example ``("country",)``) the lines are first matched to
    ``customers`` and one series per key value is built.
    """
    inv = invoice_totals(items).join(invoices.select("invoice_no", "invoice_date", "customer_id"), "invoice_no")
    if keys:
        inv = inv.join(customers.select("customer_id", *keys), "customer_id", "inner")
    return (inv.groupBy(*keys, week_start(F.col("invoice_date")).alias("week_start"))
            .agg(money(F.sum("revenue")).cast("double").alias("revenue"),
                 F.countDistinct("invoice_no").alias("orders"),
                 F.countDistinct("customer_id").alias("customers"),
                 F.sum("units").cast("bigint").alias("units_sold")))


WEEKLY_SERIES_SQL = """
SELECT CAST(i.invoice_date AS DATE) - CAST(isodow(i.invoice_date) - 1 AS INTEGER) AS week_start,
       CAST(ROUND(SUM(it.quantity * it.unit_price), 2) AS DOUBLE) AS revenue,
       COUNT(DISTINCT i.invoice_no) AS orders, COUNT(DISTINCT i.customer_id) AS customers,
       CAST(SUM(it.quantity) AS BIGINT) AS units_sold
FROM invoice_items it JOIN invoices i ON it.invoice_no = i.invoice_no
GROUP BY 1
"""


def weekly_features(series: DataFrame, keys: tuple = ()) -> DataFrame:
    """Row lags, rolling means of previous rows (rounded half to even), ISO week number and calendar year.

    Windows run per series ordered by week; a series has one row per week
    with sales, so its size is bounded by the calendar, not by data volume.
    """
    w = Window.partitionBy(*keys).orderBy("week_start")
    cols = [F.lag("revenue", k).over(w).alias(f"revenue_lag_{k}w") for k in WEEKLY_LAGS]
    for k in WEEKLY_ROLLS:
        frame = w.rowsBetween(-k, -1)
        cols.append(F.when(F.count("revenue").over(frame) == k,
                           round_half_even(F.avg("revenue").over(frame), 2)).alias(f"revenue_roll{k}"))
    return series.select(*keys, "week_start", "revenue", "orders", "customers", "units_sold", *cols,
                         F.weekofyear("week_start").cast("int").alias("week_num"),
                         F.year("week_start").cast("int").alias("year"))


_WEEKLY_FEATURES_SELECT = """
SELECT {keys} week_start, revenue, orders, customers, units_sold,
       LAG(revenue, 1) OVER w AS revenue_lag_1w, LAG(revenue, 2) OVER w AS revenue_lag_2w,
       LAG(revenue, 4) OVER w AS revenue_lag_4w, LAG(revenue, 8) OVER w AS revenue_lag_8w,
       CASE WHEN COUNT(revenue) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) = 4
            THEN ((CASE WHEN abs(((AVG(revenue) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)) * 100.0) - trunc(((AVG(revenue) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)) * 100.0))) = 0.5 THEN 2 * round(((AVG(revenue) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)) * 100.0) / 2) ELSE round(((AVG(revenue) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)) * 100.0)) END) / 100.0) END AS revenue_roll4,
       CASE WHEN COUNT(revenue) OVER (w ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) = 8
            THEN ((CASE WHEN abs(((AVG(revenue) OVER (w ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)) * 100.0) - trunc(((AVG(revenue) OVER (w ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)) * 100.0))) = 0.5 THEN 2 * round(((AVG(revenue) OVER (w ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)) * 100.0) / 2) ELSE round(((AVG(revenue) OVER (w ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)) * 100.0)) END) / 100.0) END AS revenue_roll8,
       CAST(weekofyear(week_start) AS INTEGER) AS week_num, CAST(year(week_start) AS INTEGER) AS year
FROM ws WINDOW w AS ({partition} ORDER BY week_start)
"""

WEEKLY_FEATURES_SQL = "WITH ws AS (" + WEEKLY_SERIES_SQL + ")" + _WEEKLY_FEATURES_SELECT.format(keys="", partition="")

WEEKLY_FEATURES_BY_COUNTRY_SQL = """
WITH ws AS (
SELECT c.country, CAST(i.invoice_date AS DATE) - CAST(isodow(i.invoice_date) - 1 AS INTEGER) AS week_start,
       CAST(ROUND(SUM(it.quantity * it.unit_price), 2) AS DOUBLE) AS revenue,
       COUNT(DISTINCT i.invoice_no) AS orders, COUNT(DISTINCT i.customer_id) AS customers,
       CAST(SUM(it.quantity) AS BIGINT) AS units_sold
FROM invoice_items it JOIN invoices i ON it.invoice_no = i.invoice_no JOIN customers c ON i.customer_id = c.customer_id
GROUP BY 1, 2)""" + _WEEKLY_FEATURES_SELECT.format(keys="country,", partition="PARTITION BY country")


def series_span(series: DataFrame) -> DataFrame:
    """Number of weeks and first and last week of a weekly series."""
    return series.agg(F.count(F.lit(1)).alias("weeks"), F.min("week_start").alias("first_week"),
                      F.max("week_start").alias("last_week"))


SERIES_SPAN_SQL = "WITH ws AS (" + WEEKLY_SERIES_SQL + ") SELECT COUNT(*) AS weeks, MIN(week_start) AS first_week, MAX(week_start) AS last_week FROM ws"


def recent_weeks(series: DataFrame, n: int = 8) -> DataFrame:
    """The last n weeks of the series: week_start, revenue, orders, customers."""
    return series.orderBy(F.desc("week_start")).limit(n).select("week_start", "revenue", "orders", "customers")


RECENT_WEEKS_SQL = "WITH ws AS (" + WEEKLY_SERIES_SQL + ") SELECT week_start, revenue, orders, customers FROM ws ORDER BY week_start DESC LIMIT 8"
