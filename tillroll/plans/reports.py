"""Business reports over the star: revenue by month, weekday, hour, country and product, top
customers, order behaviour, new versus returning customers, cohorts and RFM basics.

Each report is a lazy DataFrame.  Reference SQL for DuckDB sits beside the
report it states (constants ending in ``_SQL``); the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import day_name, month_index, month_label, week_start
from tillroll.functions.numbers import line_revenue, money
from tillroll.operators.histogram import equal_width_histogram
from tillroll.plans.sales import invoice_totals, sales_invoices, snapshot_date

MONEY = "decimal(31,2)"


def _top(df: DataFrame, n: int, order) -> DataFrame:
    """The first n rows in ``order`` with a 1..n rank; ``order`` must end in a unique key."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def monthly_revenue(items: DataFrame, invoices: DataFrame) -> DataFrame:
    """Revenue, orders and distinct customers per calendar month of invoice time."""
    s = sales_invoices(items, invoices)
    return (s.groupBy(month_label(F.col("invoice_date")).alias("month"))
            .agg(money(F.sum("revenue")).cast(MONEY).alias("revenue"),
                 F.countDistinct("invoice_no").alias("num_orders"),
                 F.countDistinct("customer_id").alias("unique_customers")))


MONTHLY_REVENUE_SQL = """
SELECT strftime(i.invoice_date, '%Y-%m') AS month,
       CAST(ROUND(SUM(it.quantity * it.unit_price), 2) AS DECIMAL(31,2)) AS revenue,
       COUNT(DISTINCT i.invoice_no) AS num_orders,
       COUNT(DISTINCT i.customer_id) AS unique_customers
FROM invoice_items it JOIN invoices i ON it.invoice_no = i.invoice_no
GROUP BY 1
"""


def top_customers(items: DataFrame, invoices: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """The n customers with the highest revenue, with country and order count."""
    per = (sales_invoices(items, invoices)
           .groupBy("customer_id")
           .agg(F.sum("revenue").alias("rev"), F.countDistinct("invoice_no").alias("total_orders")))
    per = per.join(customers.select("customer_id", "country"), "customer_id", "inner")
    ranked = _top(per, n, [F.desc("rev"), F.asc("customer_id")])
    return ranked.select("rank", "customer_id", "country", money(F.col("rev")).cast(MONEY).alias("total_revenue"),
                         "total_orders")


TOP_CUSTOMERS_SQL = """
WITH per AS (
  SELECT c.customer_id, c.country, SUM(it.quantity * it.unit_price) AS rev, COUNT(DISTINCT i.invoice_no) AS total_orders
  FROM invoice_items it JOIN invoices i ON it.invoice_no = i.invoice_no
  JOIN customers c ON i.customer_id = c.customer_id
  GROUP BY c.customer_id, c.country)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY rev DESC, customer_id) AS INTEGER) AS rank, customer_id, country,
       CAST(ROUND(rev, 2) AS DECIMAL(31,2)) AS total_revenue, total_orders
FROM per ORDER BY rev DESC, customer_id LIMIT 10
"""


def _country_sales(items: DataFrame, invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Invoice-grain sales whose customer is in ``customers``, with the customer's country."""
    return sales_invoices(items, invoices).join(customers.select("customer_id", "country"), "customer_id", "inner")


def revenue_by_country(items: DataFrame, invoices: DataFrame, customers: DataFrame, n: int = 15) -> DataFrame:
    """The n countries with the highest revenue (home market included), with customers and orders."""
    per = (_country_sales(items, invoices, customers).groupBy("country")
           .agg(F.sum("revenue").alias("rev"), F.countDistinct("customer_id").alias("customers"),
                F.countDistinct("invoice_no").alias("orders")))
    ranked = _top(per, n, [F.desc("rev"), F.asc_nulls_last("country")])
    return ranked.select("rank", "country", money(F.col("rev")).cast(MONEY).alias("revenue"), "customers", "orders")


REVENUE_BY_COUNTRY_SQL = """
WITH per AS (
  SELECT c.country, SUM(it.quantity * it.unit_price) AS rev, COUNT(DISTINCT c.customer_id) AS customers,
         COUNT(DISTINCT i.invoice_no) AS orders
  FROM invoice_items it JOIN invoices i ON it.invoice_no = i.invoice_no
  JOIN customers c ON i.customer_id = c.customer_id
  GROUP BY c.country)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY rev DESC, country ASC NULLS LAST) AS INTEGER) AS rank, country,
       CAST(ROUND(rev, 2) AS DECIMAL(31,2)) AS revenue, customers, orders
FROM per ORDER BY rev DESC, country ASC NULLS LAST LIMIT 15
"""


def top_export_countries(items: DataFrame, invoices: DataFrame, customers: DataFrame,
                         home: str = "United Kingdom", n: int = 10) -> DataFrame:
    """The n countries outside the home market with the highest revenue."""
    per = (_country_sales(items, invoices, customers)
           .where(F.col("country").isNotNull() & (F.col("country") != F.lit(home)))
           .groupBy("country").agg(F.sum("revenue").alias("rev")))
    ranked = _top(per, n, [F.desc("rev"), F.asc("country")])
    return ranked.select("rank", "country", money(F.col("rev")).cast(MONEY).alias("revenue"))


TOP_EXPORT_COUNTRIES_SQL = """
WITH per AS (
  SELECT c.country, SUM(it.quantity * it.unit_price) AS rev
  FROM invoice_items it JOIN invoices i ON it.invoice_no = i.invoice_no
  JOIN customers c ON i.customer_id = c.customer_id
  WHERE c.country IS NOT NULL AND c.country <> 'United Kingdom'
  GROUP BY c.country)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY rev DESC, country) AS INTEGER) AS rank, country,
       CAST(ROUND(rev, 2) AS DECIMAL(31,2)) AS revenue
FROM per ORDER BY rev DESC, country LIMIT 10
"""


def top_products(items: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The n stock codes with the most units sold, with description and revenue (lines not joined to invoices)."""
    per = (items.groupBy("stock_code")
           .agg(F.sum(F.col("quantity").cast("bigint")).alias("total_qty_sold"),
                F.sum(line_revenue(F.col("quantity"), F.col("unit_price"))).alias("rev")))
    per = per.join(products.select("stock_code", "description"), "stock_code", "inner")
    ranked = _top(per, n, [F.desc("total_qty_sold"), F.asc("stock_code")])
    return ranked.select("rank", "stock_code", "description", "total_qty_sold",
                         money(F.col("rev")).cast(MONEY).alias("total_revenue"))


TOP_PRODUCTS_SQL = """
WITH per AS (
  SELECT p.stock_code, p.description, CAST(SUM(it.quantity) AS BIGINT) AS total_qty_sold,
         SUM(it.quantity * it.unit_price) AS rev
  FROM invoice_items it JOIN products p ON it.stock_code = p.stock_code
  GROUP BY p.stock_code, p.description)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_qty_sold DESC, stock_code) AS INTEGER) AS rank, stock_code, description,
       total_qty_sold, CAST(ROUND(rev, 2) AS DECIMAL(31,2)) AS total_revenue
FROM per ORDER BY total_qty_sold DESC, stock_code LIMIT 10
"""


def top_descriptions(items: DataFrame, products: DataFrame, n: int = 10, width: int = 35) -> DataFrame:
    """The n descriptions with most units sold, merging codes that share one; labels cut after ranking."""
    per = (items.groupBy("stock_code").agg(F.sum(F.col("quantity").cast("bigint")).alias("q"))
           .join(products.select("stock_code", "description"), "stock_code", "inner")
           .groupBy("description").agg(F.sum("q").alias("qty")))
    ranked = _top(per, n, [F.desc("qty"), F.asc_nulls_last("description")])
    return ranked.select("rank", F.substring("description", 1, width).alias("description"), "qty")


TOP_DESCRIPTIONS_SQL = """
WITH per AS (
  SELECT p.description, CAST(SUM(it.quantity) AS BIGINT) AS qty
  FROM invoice_items it JOIN products p ON it.stock_code = p.stock_code
  GROUP BY p.description)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY qty DESC, description ASC NULLS LAST) AS INTEGER) AS rank,
       substring(description, 1, 35) AS description, qty
FROM per ORDER BY qty DESC, description ASC NULLS LAST LIMIT 10
"""


def monthly_aov(items: DataFrame, invoices: DataFrame) -> DataFrame:
    """Average order value per month: exact monthly revenue over the month's distinct invoices, then rounded."""
    per = (sales_invoices(items, invoices)
           .groupBy(month_label(F.col("invoice_date")).alias("month"))
           .agg(F.sum("revenue").alias("rev"), F.countDistinct("invoice_no").alias("orders")))
    # In whole cents, so that the quotient is rounded once: half a cent goes up.
    cents = F.expr("(2 * CAST(rev * 100 AS BIGINT) + orders) div (2 * orders)")
    return per.select("month", (cents.cast("decimal(20,0)") * F.lit(0.01).cast("decimal(3,2)")).cast("decimal(38,2)").alias("avg_order_value"))


MONTHLY_AOV_SQL = """
WITH per AS (
  SELECT strftime(i.invoice_date, '%Y-%m') AS month,
         CAST(SUM(it.quantity * it.unit_price) * 100 AS HUGEINT) AS cents,
         COUNT(DISTINCT i.invoice_no) AS orders
  FROM invoice_items it JOIN invoices i ON it.invoice_no = i.invoice_no
  GROUP BY 1)
SELECT month,
       CAST(CAST(sign(cents) * ((2 * abs(cents) + orders) // (2 * orders)) AS DECIMAL(36,0)) * CAST(0.01 AS DECIMAL(3,2))
            AS DECIMAL(38,2)) AS avg_order_value
FROM per
"""


def purchase_frequency(invoices: DataFrame) -> DataFrame:
    """How many customers placed 1, 2, ... orders, counted from invoice headers alone."""
    per = (invoices.where(F.col("customer_id").isNotNull())
           .groupBy("customer_id").agg(F.countDistinct("invoice_no").alias("total_orders")))
    return per.groupBy("total_orders").agg(F.count(F.lit(1)).alias("num_customers"))


PURCHASE_FREQUENCY_SQL = """
SELECT total_orders, COUNT(*) AS num_customers
FROM (SELECT customer_id, COUNT(DISTINCT invoice_no) AS total_orders FROM invoices
      WHERE customer_id IS NOT NULL GROUP BY customer_id)
GROUP BY total_orders
"""


def revenue_by_weekday(items: DataFrame, invoices: DataFrame) -> DataFrame:
    """Revenue and orders per weekday (day_num 1 = Sunday)."""
    s = sales_invoices(items, invoices)
    return (s.groupBy(day_name(F.col("invoice_date")).alias("day_of_week"),
                      F.dayofweek("invoice_date").cast("int").alias("day_num"))
            .agg(money(F.sum("revenue")).cast(MONEY).alias("revenue"),
                 F.countDistinct("invoice_no").alias("orders")))


REVENUE_BY_WEEKDAY_SQL = """
SELECT dayname(i.invoice_date) AS day_of_week, CAST(dayofweek(i.invoice_date) + 1 AS INTEGER) AS day_num,
       CAST(ROUND(SUM(it.quantity * it.unit_price), 2) AS DECIMAL(31,2)) AS revenue,
       COUNT(DISTINCT i.invoice_no) AS orders
FROM invoice_items it JOIN invoices i ON it.invoice_no = i.invoice_no
GROUP BY 1, 2
"""


def orders_by_weekday(invoices: DataFrame) -> DataFrame:
    """Orders per weekday from invoice headers alone (null customers included)."""
    return (invoices.groupBy(day_name(F.col("invoice_date")).alias("day"),
                             F.dayofweek("invoice_date").cast("int").alias("day_num"))
            .agg(F.countDistinct("invoice_no").alias("orders")))


ORDERS_BY_WEEKDAY_SQL = """
SELECT dayname(invoice_date) AS day, CAST(dayofweek(invoice_date) + 1 AS INTEGER) AS day_num,
       COUNT(DISTINCT invoice_no) AS orders
FROM invoices GROUP BY 1, 2
"""


def revenue_by_hour(items: DataFrame, invoices: DataFrame) -> DataFrame:
    """Revenue per hour of day of the invoice time; hours without sales are absent."""
    s = sales_invoices(items, invoices)
    return (s.groupBy(F.hour("invoice_date").cast("int").alias("hour"))
            .agg(money(F.sum("revenue")).cast(MONEY).alias("revenue")))


REVENUE_BY_HOUR_SQL = """
SELECT CAST(hour(i.invoice_date) AS INTEGER) AS hour,
       CAST(ROUND(SUM(it.quantity * it.unit_price), 2) AS DECIMAL(31,2)) AS revenue
FROM invoice_items it JOIN invoices i ON it.invoice_no = i.invoice_no
GROUP BY 1
"""


def _first_months(invoices: DataFrame) -> DataFrame:
    """Distinct (customer_id, month index) of invoices with a customer, plus the customer's first month index."""
    cm = (invoices.where(F.col("customer_id").isNotNull())
          .select("customer_id", month_index(F.col("invoice_date")).alias("m")).distinct())
    first = cm.groupBy("customer_id").agg(F.min("m").alias("first_m"))
    return cm.join(first, "customer_id", "inner")


def _month_text(m):
    """Month index back to ``yyyy-MM`` text."""
    y = F.floor((m - 1) / 12).cast("int")
    mm = (m - y * 12).cast("int")
    return F.format_string("%04d-%02d", y, mm)


def new_vs_returning(invoices: DataFrame) -> DataFrame:
    """Per month: distinct customers buying for the first time, and those who bought in an earlier month."""
    cm = _first_months(invoices)
    return (cm.groupBy("m")
            .agg(F.count_if(F.col("m") == F.col("first_m")).alias("new_customers"),
                 F.count_if(F.col("m") > F.col("first_m")).alias("returning_customers"))
            .select(_month_text(F.col("m")).alias("month"), "new_customers", "returning_customers"))


NEW_VS_RETURNING_SQL = """
WITH cm AS (SELECT DISTINCT customer_id, strftime(invoice_date, '%Y-%m') AS month FROM invoices WHERE customer_id IS NOT NULL),
first AS (SELECT customer_id, MIN(month) AS first_month FROM cm GROUP BY customer_id)
SELECT cm.month, COUNT(*) FILTER (WHERE cm.month = f.first_month) AS new_customers,
       COUNT(*) FILTER (WHERE cm.month > f.first_month) AS returning_customers
FROM cm JOIN first f USING (customer_id) GROUP BY cm.month
"""


def cohort_retention(invoices: DataFrame, max_offset: int = 3) -> DataFrame:
    """Per first-purchase month: distinct customers active 0..max_offset calendar months later (counts)."""
    cm = _first_months(invoices).withColumn("k", F.col("m") - F.col("first_m"))
    aggs = [F.count_if(F.col("k") == k).alias(f"m{k}") for k in range(max_offset + 1)]
    return (cm.where(F.col("k") <= max_offset).groupBy("first_m").agg(*aggs)
            .select(_month_text(F.col("first_m")).alias("cohort_month"), *[f"m{k}" for k in range(max_offset + 1)]))


COHORT_RETENTION_SQL = """
WITH cm AS (SELECT DISTINCT customer_id, year(invoice_date) * 12 + month(invoice_date) AS m
            FROM invoices WHERE customer_id IS NOT NULL),
f AS (SELECT customer_id, MIN(m) AS first_m FROM cm GROUP BY customer_id),
j AS (SELECT f.first_m, cm.m - f.first_m AS k FROM cm JOIN f USING (customer_id))
SELECT printf('%04d-%02d', (first_m - 1) // 12, first_m - ((first_m - 1) // 12) * 12) AS cohort_month,
       COUNT(*) FILTER (WHERE k = 0) AS m0, COUNT(*) FILTER (WHERE k = 1) AS m1,
       COUNT(*) FILTER (WHERE k = 2) AS m2, COUNT(*) FILTER (WHERE k = 3) AS m3
FROM j GROUP BY first_m
"""


def order_count_distribution(invoices: DataFrame, bins: int = 50) -> DataFrame:
    """Histogram of orders per customer in equal-width bins, with the percent of one-order customers."""
    per = (invoices.where(F.col("customer_id").isNotNull())
           .groupBy("customer_id").agg(F.countDistinct("invoice_no").alias("orders")))
    hist = equal_width_histogram(per, "orders", bins)
    share = per.agg((F.avg((F.col("orders") == 1).cast("double")) * 100).alias("pct_one_order"))
    # A one-row share joined on a constant key: a broadcast hash join onto the 50 bin rows.
    return (hist.withColumn("_k", F.lit(0))
            .join(F.broadcast(share.withColumn("_k", F.lit(0))), "_k", "inner").drop("_k"))


ORDER_COUNT_DISTRIBUTION_SQL = """
WITH per AS (SELECT customer_id, COUNT(DISTINCT invoice_no)::DOUBLE AS v FROM invoices WHERE customer_id IS NOT NULL GROUP BY 1),
b AS (SELECT MIN(v) AS lo, MAX(v) AS hi, AVG(CASE WHEN v = 1 THEN 1.0 ELSE 0.0 END) * 100 AS pct FROM per),
binned AS (SELECT CASE WHEN hi = lo THEN 1 ELSE LEAST(CAST(floor((v - lo) * 50.0 / (hi - lo)) AS INTEGER) + 1, 50) END AS bin
           FROM per, b),
grid AS (SELECT CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * (hi - lo) / 50.0 AS lower,
                lo + g.bin * (hi - lo) / 50.0 AS upper, pct FROM b, range(1, 51) g(bin))
SELECT grid.bin, lower, upper, CAST(COUNT(binned.bin) AS BIGINT) AS customers, pct AS pct_one_order
FROM grid LEFT JOIN binned ON grid.bin = binned.bin GROUP BY grid.bin, lower, upper, pct
"""


def rfm_base(items: DataFrame, invoices: DataFrame, snapshot: dt.date | None = None) -> DataFrame:
    """Per customer: days since last purchase, distinct orders and exact revenue."""
    snap = snapshot or snapshot_date(invoices)
    per = (sales_invoices(items, invoices).where(F.col("customer_id").isNotNull())
           .groupBy("customer_id")
           .agg(F.max("invoice_date").alias("last"), F.countDistinct("invoice_no").alias("frequency"),
                F.sum("revenue").alias("rev")))
    return per.select("customer_id",
                      F.datediff(F.lit(snap), F.to_date("last")).cast("int").alias("recency_days"),
                      "frequency", money(F.col("rev")).cast(MONEY).alias("monetary"))


RFM_BASE_SQL = """
WITH snap AS (SELECT CAST(MAX(invoice_date) AS DATE) + 1 AS d FROM invoices)
SELECT i.customer_id, CAST(date_diff('day', CAST(MAX(i.invoice_date) AS DATE), (SELECT d FROM snap)) AS INTEGER) AS recency_days,
       COUNT(DISTINCT i.invoice_no) AS frequency,
       CAST(ROUND(SUM(it.quantity * it.unit_price), 2) AS DECIMAL(31,2)) AS monetary
FROM invoice_items it JOIN invoices i ON it.invoice_no = i.invoice_no
WHERE i.customer_id IS NOT NULL GROUP BY i.customer_id
"""


def rfm_histograms(items: DataFrame, invoices: DataFrame, bins: int = 50, cap: float = 5000.0) -> DataFrame:
    """Equal-width histograms of recency, frequency and capped monetary value per customer."""
    base = rfm_base(items, invoices)
    long = base.select("customer_id", F.col("recency_days").cast("double").alias("recency"),
                       F.col("frequency").cast("double").alias("frequency"),
                       F.least(F.col("monetary").cast("double"), F.lit(float(cap))).alias("monetary")
                       ).unpivot("customer_id", ["recency", "frequency", "monetary"], "metric", "value")
    return equal_width_histogram(long, "value", bins, group_cols=["metric"])


RFM_HISTOGRAMS_SQL = """
WITH snap AS (SELECT CAST(MAX(invoice_date) AS DATE) + 1 AS d FROM invoices),
base AS (
  SELECT i.customer_id, date_diff('day', CAST(MAX(i.invoice_date) AS DATE), (SELECT d FROM snap))::DOUBLE AS recency,
         COUNT(DISTINCT i.invoice_no)::DOUBLE AS frequency,
         LEAST(ROUND(SUM(it.quantity * it.unit_price), 2)::DOUBLE, 5000.0) AS monetary
  FROM invoice_items it JOIN invoices i ON it.invoice_no = i.invoice_no
  WHERE i.customer_id IS NOT NULL GROUP BY i.customer_id),
long AS (UNPIVOT base ON recency, frequency, monetary INTO NAME metric VALUE v),
b AS (SELECT metric, MIN(v) AS lo, MAX(v) AS hi FROM long GROUP BY metric),
binned AS (SELECT long.metric, CASE WHEN hi = lo THEN 1 ELSE LEAST(CAST(floor((v - lo) * 50.0 / (hi - lo)) AS INTEGER) + 1, 50) END AS bin
           FROM long JOIN b USING (metric)),
grid AS (SELECT metric, CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * (hi - lo) / 50.0 AS lower,
                lo + g.bin * (hi - lo) / 50.0 AS upper FROM b, range(1, 51) g(bin))
SELECT grid.metric, grid.bin, lower, upper, CAST(COUNT(binned.bin) AS BIGINT) AS customers
FROM grid LEFT JOIN binned ON grid.metric = binned.metric AND grid.bin = binned.bin
GROUP BY grid.metric, grid.bin, lower, upper
"""


def year_over_year(items: DataFrame, invoices: DataFrame, years=None) -> DataFrame:
    """Revenue per month of year (rows) and year (columns ``rev_YYYY``); missing months show 0.00.

    ``years`` defaults to the distinct years of the invoice headers (one small aggregate).
    """
    s = sales_invoices(items, invoices).select(
        F.year("invoice_date").alias("y"), F.month("invoice_date").cast("int").alias("month"), "revenue")
    if years is None:
        years = sorted(r[0] for r in invoices.select(F.year("invoice_date")).distinct().collect() if r[0] is not None)
    per = s.groupBy("month").pivot("y", list(years)).agg(F.sum("revenue"))
    return per.select("month", *[F.coalesce(money(F.col(str(y))), F.lit(0)).cast(MONEY).alias(f"rev_{y}")
                                 for y in years])


YEAR_OVER_YEAR_SQL = """
WITH per AS (
  SELECT CAST(month(i.invoice_date) AS INTEGER) AS month, year(i.invoice_date) AS y,
         SUM(it.quantity * it.unit_price) AS rev
  FROM invoice_items it JOIN invoices i ON it.invoice_no = i.invoice_no GROUP BY 1, 2)
SELECT month,
       CAST(COALESCE(ROUND(SUM(rev) FILTER (WHERE y = 2021), 2), 0) AS DECIMAL(31,2)) AS rev_2021,
       CAST(COALESCE(ROUND(SUM(rev) FILTER (WHERE y = 2022), 2), 0) AS DECIMAL(31,2)) AS rev_2022,
       CAST(COALESCE(ROUND(SUM(rev) FILTER (WHERE y = 2023), 2), 0) AS DECIMAL(31,2)) AS rev_2023
FROM per GROUP BY month
"""


def load_summary(customers: DataFrame, invoices: DataFrame, items: DataFrame) -> DataFrame:
    """The loader's check: table row counts, total revenue of all lines, first and last invoice time."""
    c = customers.agg(F.count(F.lit(1)).alias("customers"))
    i = invoices.agg(F.count(F.lit(1)).alias("invoices"), F.min("invoice_date").alias("first_invoice"),
                     F.max("invoice_date").alias("last_invoice"))
    it = items.agg(F.count(F.lit(1)).alias("line_items"),
                   F.sum(line_revenue(F.col("quantity"), F.col("unit_price"))).alias("rev"))
    # Three one-row aggregates, combined on their single row.
    key = F.lit(1).alias("_k")
    joined = (c.select(key, "*").join(i.select(key, "*"), "_k").join(it.select(key, "*"), "_k"))
    return joined.select("customers", "invoices", "line_items",
                         F.coalesce(money(F.col("rev")), F.lit(0)).cast(MONEY).alias("total_revenue"),
                         "first_invoice", "last_invoice")


LOAD_SUMMARY_SQL = """
SELECT (SELECT COUNT(*) FROM customers) AS customers, (SELECT COUNT(*) FROM invoices) AS invoices,
       (SELECT COUNT(*) FROM invoice_items) AS line_items,
       (SELECT CAST(COALESCE(ROUND(SUM(quantity * unit_price), 2), 0) AS DECIMAL(31,2)) FROM invoice_items) AS total_revenue,
       (SELECT MIN(invoice_date) FROM invoices) AS first_invoice, (SELECT MAX(invoice_date) FROM invoices) AS last_invoice
"""


def transactions_view(items: DataFrame, invoices: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Each line with its invoice time, customer country, product description and rounded line revenue."""
    return (items.join(invoices.select("invoice_no", "invoice_date", "customer_id"), "invoice_no", "inner")
            .join(customers.select("customer_id", "country"), "customer_id", "inner")
            .join(products.select("stock_code", "description"), "stock_code", "inner")
            .select("id", "invoice_no", "invoice_date", "customer_id", "country", "stock_code", "description",
                    "quantity", "unit_price",
                    money(line_revenue(F.col("quantity"), F.col("unit_price"))).cast("decimal(21,2)").alias("revenue")))


TRANSACTIONS_VIEW_SQL = """
SELECT it.id, it.invoice_no, i.invoice_date, i.customer_id, c.country, it.stock_code, p.description,
       it.quantity, it.unit_price, CAST(ROUND(it.quantity * it.unit_price, 2) AS DECIMAL(21,2)) AS revenue
FROM invoice_items it JOIN invoices i ON it.invoice_no = i.invoice_no
JOIN customers c ON i.customer_id = c.customer_id
JOIN products p ON it.stock_code = p.stock_code
"""


def reconcile_revenue_totals(items: DataFrame, invoices: DataFrame) -> DataFrame:
    """Revenue totals per report grouping; every row must show the same total.

    Lines are summed once per (invoice, stock_code) and once per invoice; each
    grouping then re-aggregates those partial sums, so the check costs a few
    small aggregations rather than one pass of the lines per grouping.
    """
    per_code = (items.groupBy("invoice_no", "stock_code")
                .agg(F.sum(line_revenue(F.col("quantity"), F.col("unit_price"))).alias("revenue")))
    code_sales = per_code.join(invoices.select("invoice_no"), "invoice_no", "inner")
    inv = sales_invoices(items, invoices)
    keys = {
        "all": F.lit(1),
        "month": month_label(F.col("invoice_date")),
        "week": week_start(F.col("invoice_date")).cast("string"),
        "weekday": F.dayofweek("invoice_date").cast("string"),
        "hour": F.hour("invoice_date").cast("string"),
        "customer": F.col("customer_id").cast("string"),
    }
    parts = []
    for name, key in keys.items():
        g = inv.groupBy(key.alias("g")).agg(F.sum("revenue").alias("r"))
        parts.append(g.agg(F.lit(name).alias("grouping"), F.count(F.lit(1)).alias("groups"),
                           F.sum("r").cast("decimal(38,2)").alias("total_revenue")))
    g = code_sales.groupBy("stock_code").agg(F.sum("revenue").alias("r"))
    parts.append(g.agg(F.lit("product").alias("grouping"), F.count(F.lit(1)).alias("groups"),
                       F.sum("r").cast("decimal(38,2)").alias("total_revenue")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


RECONCILE_REVENUE_TOTALS_SQL = """
WITH s AS (SELECT i.invoice_date, i.customer_id, it.stock_code, it.quantity * it.unit_price AS r
           FROM invoice_items it JOIN invoices i ON it.invoice_no = i.invoice_no)
SELECT 'all' AS grouping, CAST(1 AS BIGINT) AS groups, CAST(SUM(r) AS DECIMAL(38,2)) AS total_revenue FROM s
UNION ALL SELECT 'month', COUNT(DISTINCT strftime(invoice_date, '%Y-%m')), CAST(SUM(r) AS DECIMAL(38,2)) FROM s
UNION ALL SELECT 'week', COUNT(DISTINCT CAST(invoice_date AS DATE) - CAST(isodow(invoice_date) - 1 AS INTEGER)), CAST(SUM(r) AS DECIMAL(38,2)) FROM s
UNION ALL SELECT 'weekday', COUNT(DISTINCT dayofweek(invoice_date)), CAST(SUM(r) AS DECIMAL(38,2)) FROM s
UNION ALL SELECT 'hour', COUNT(DISTINCT hour(invoice_date)), CAST(SUM(r) AS DECIMAL(38,2)) FROM s
UNION ALL SELECT 'customer', (SELECT COUNT(*) FROM (SELECT DISTINCT customer_id FROM s)), CAST(SUM(r) AS DECIMAL(38,2)) FROM s
UNION ALL SELECT 'product', COUNT(DISTINCT stock_code), CAST(SUM(r) AS DECIMAL(38,2)) FROM s
"""


def bought_together(items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Pairs of products that stand together on at least ``min_share`` of all invoices.

    Each product of such a pair is itself on that many invoices, so only frequent products are paired: few
    for each invoice, however long it is.
    """
    baskets = items.where(F.col("invoice_no").isNotNull()).select("invoice_no", "stock_code").distinct()
    total = baskets.agg(F.countDistinct("invoice_no").alias("total"))
    products = (baskets.where(F.col("stock_code").isNotNull()).groupBy("stock_code").agg(F.count("*").alias("n"))
                .crossJoin(F.broadcast(total)).where(F.col("n") >= min_share * F.col("total")))
    frequent = baskets.join(products, "stock_code")
    a, b = (frequent.select("invoice_no", F.col("stock_code").alias(f"product_{x}"), F.col("n").alias(f"n_{x}"), "total") for x in "ab")
    pairs = (a.join(b.drop("total"), "invoice_no").where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b", "n_a", "n_b", "total").agg(F.count("*").alias("baskets"))
             .where(F.col("baskets") >= min_share * F.col("total")))
    share = F.col("baskets") / F.col("total")
    return pairs.select("product_a", "product_b", "baskets", share.alias("share"), (F.col("baskets") / F.col("n_a")).alias("a_to_b"),
                        (F.col("baskets") / F.col("n_b")).alias("b_to_a"),
                        (share / ((F.col("n_a") / F.col("total")) * (F.col("n_b") / F.col("total")))).alias("lift"))


BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT invoice_no, stock_code FROM invoice_items),
     t AS (SELECT COUNT(DISTINCT invoice_no) AS total FROM b),
     n AS (SELECT stock_code, COUNT(*) AS n FROM b GROUP BY 1)
SELECT x.stock_code AS product_a, y.stock_code AS product_b, COUNT(*) AS baskets, COUNT(*) / total AS share,
       COUNT(*) / nx.n AS a_to_b, COUNT(*) / ny.n AS b_to_a, (COUNT(*) / total) / ((nx.n / total) * (ny.n / total)) AS lift
FROM b x JOIN b y ON x.invoice_no = y.invoice_no AND x.stock_code < y.stock_code
JOIN n nx ON nx.stock_code = x.stock_code JOIN n ny ON ny.stock_code = y.stock_code CROSS JOIN t
GROUP BY 1, 2, total, nx.n, ny.n HAVING 100 * COUNT(*) >= total
"""
