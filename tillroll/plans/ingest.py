"""Ingest jobs: landed lines to a clean star, and incremental merges into an existing star.

The landed lines are classified once (redelivered copies collapsed, every line
checked against the cleaning rules) and that result is kept on the executors' disks until the
tables are written, so clean lines, quarantine and audit come from one pass over the landed files.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import star as st
from tillroll.operators.cleaning import audit_from, classify, clean_from, distinct_lines, quarantine_from, without_unread_text
from tillroll.sources.store import TableStore

STAR_TABLES = ["customers", "products", "invoices", "invoice_items"]


def classified_lines(raw: DataFrame) -> DataFrame:
    """Distinct landed lines with parsed values and rejection reason, kept on disk by column until ``unpersist``.

    Each table built from them then reads only the columns that it needs.
    """
    return without_unread_text(classify(distinct_lines(raw))).persist(StorageLevel.DISK_ONLY)


def _row_counts(tables: dict[str, DataFrame], names: list[str]) -> DataFrame:
    parts = [tables[n].agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("rows")) for n in names]
    return reduce(DataFrame.unionByName, parts)


def write_star(raw: DataFrame, store: TableStore) -> int:
    """Clean landed lines, build the four star tables and write them with the quarantine and audit
    as one commit.  Returns its version.  Stored lines also keep the file and line that they came from."""
    classified = classified_lines(raw)
    clean = clean_from(classified)
    version = store.commit({
        "customers": st.build_customers(clean),
        "products": st.build_products(clean),
        "invoices": st.build_invoices(clean),
        "invoice_items": st.build_invoice_items(clean),
        "quarantine": quarantine_from(classified),
        "cleaning_audit": audit_from(raw, classified),
    })
    classified.unpersist()
    return version


def load_star(raw: DataFrame, store: TableStore) -> DataFrame:
    """Write the star of the landed lines.  Returns rows per written star table, read back from the
    committed version."""
    version = write_star(raw, store)
    return _row_counts({n: store.read(n, version) for n in STAR_TABLES}, STAR_TABLES)


def load_traced_star(raw: DataFrame, store: TableStore) -> DataFrame:
    """Write the star of the landed lines.  Returns every written line, read back, with its file (``path``)
    and line number, its invoice's time and customer, that customer's country and its product's description."""
    version = write_star(raw, store)
    customers, products, invoices, items = (store.read(n, version) for n in STAR_TABLES)
    return (items.join(invoices, "invoice_no", "left").join(customers, "customer_id", "left").join(products, "stock_code", "left")
            .select(F.col("source_file").alias("path"), "line_no", "invoice_no", "invoice_date", "customer_id", "country",
                    "stock_code", "description", "quantity", "unit_price"))


def new_rows(store: TableStore, clean: DataFrame, tables: list[str]) -> dict[str, DataFrame]:
    """The rows that the clean lines add to ``tables`` of the stored star."""
    customers, products, invoices, items = (store.read(name) for name in STAR_TABLES)
    new = {"customers": lambda: st.new_customers(customers, clean), "products": lambda: st.new_products(products, clean),
           "invoices": lambda: st.new_invoices(invoices, clean),
           "invoice_items": lambda: st.new_invoice_items(items, invoices, clean)}
    return {name: new[name]() for name in tables}


def incremental_load(raw: DataFrame, store: TableStore) -> DataFrame:
    """Add newly landed lines to the stored star, all tables in one commit.

    Dimensions and headers gain only keys they lack (existing rows never change); lines are appended only for invoices
    that were not yet loaded.  Only the new rows are written.  The quarantine and audit are those of this load.  Returns
    rows before, added and after per star table.
    """
    classified = classified_lines(raw)
    before = store.latest_version()
    after = store.commit({"quarantine": quarantine_from(classified), "cleaning_audit": audit_from(raw, classified)},
                         added=new_rows(store, clean_from(classified), STAR_TABLES))
    classified.unpersist()
    counts = [_row_counts({name: store.read(name, version) for name in STAR_TABLES}, STAR_TABLES).withColumnRenamed("rows", column)
              for version, column in ((before, "rows_before"), (after, "rows_after"))]
    return (counts[0].join(counts[1], "table_name")
            .select("table_name", "rows_before", (F.col("rows_after") - F.col("rows_before")).alias("rows_added"),
                    "rows_after"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the cleaning rules and the star built from them.

_MISSING = "({c} IS NULL OR {c} = '' OR {c} IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A'))"


# The white space trimmed from text field ends: space, tab, line feed, carriage return, form feed, vertical tab.
_WS = "(' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"


def _num(c: str) -> str:
    t = f"trim({c}, {_WS})"
    return (f"(CASE WHEN NOT {_MISSING.format(c=c)} AND regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')"
            f" THEN {t} END)")


CLASSIFIED_SQL = f"""
d AS (SELECT DISTINCT ON (source_file, line_no) * FROM raw_lines),
p AS (
  SELECT *,
    TRY_CAST(trunc(TRY_CAST({_num('customer_id')} AS DOUBLE)) AS BIGINT) AS c_id,
    TRY_CAST({_num('quantity')} AS DOUBLE) AS q_num,
    TRY_CAST(trunc(TRY_CAST({_num('quantity')} AS DOUBLE)) AS INTEGER) AS q_int,
    TRY_CAST({_num('price')} AS DOUBLE) AS p_num,
    TRY_CAST({_num('price')} AS DECIMAL(10,2)) AS p_dec,
    CASE WHEN regexp_full_match(invoicedate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
         THEN TRY_CAST(invoicedate AS TIMESTAMP) END AS inv_ts
  FROM d),
c AS (
  SELECT *,
    CASE WHEN c_id IS NULL THEN 'missing_customer'
         WHEN coalesce(starts_with(invoice, 'C'), false) THEN 'cancelled'
         WHEN q_int IS NULL OR p_dec IS NULL OR NOT (q_num > 0) OR NOT (p_num > 0) THEN 'bad_quantity_or_price'
         WHEN inv_ts IS NULL THEN 'bad_date' END AS reason,
    CASE WHEN {_MISSING.format(c='invoice')} THEN NULL ELSE invoice END AS invoice_no,
    CASE WHEN {_MISSING.format(c='stockcode')} THEN NULL ELSE stockcode END AS stock_code,
    CASE WHEN {_MISSING.format(c='description')} THEN 'Unknown'
         ELSE trim(description, ' ' || chr(9)) END AS clean_description,
    CASE WHEN {_MISSING.format(c='country')} THEN NULL
         ELSE trim(country, {_WS}) END AS clean_country
  FROM p),
clean AS (
  SELECT source_file, line_no, landed_at, invoice_no, stock_code, clean_description AS description, q_int AS quantity,
         inv_ts AS invoice_date, p_dec AS unit_price, c_id AS customer_id, clean_country AS country
  FROM c WHERE reason IS NULL)
"""

CLEAN_RAW_LINES_SQL = "WITH " + CLASSIFIED_SQL + """
SELECT source_file, line_no, invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
FROM clean
"""

QUARANTINE_RAW_LINES_SQL = "WITH " + CLASSIFIED_SQL + """
SELECT source_file, line_no, reason, invoice, stockcode, description, quantity, invoicedate, price, customer_id, country
FROM c WHERE reason IS NOT NULL
"""

CLEANING_AUDIT_SQL = "WITH " + CLASSIFIED_SQL + """,
counts AS (
  SELECT (SELECT COUNT(*) FROM raw_lines) AS read, (SELECT COUNT(*) FROM raw_lines) - COUNT(*) AS redelivered,
         COUNT(*) FILTER (WHERE reason = 'missing_customer') AS missing_customer,
         COUNT(*) FILTER (WHERE reason = 'cancelled') AS cancelled,
         COUNT(*) FILTER (WHERE reason = 'bad_quantity_or_price') AS bad_quantity_or_price,
         COUNT(*) FILTER (WHERE reason = 'bad_date') AS bad_date,
         COUNT(*) FILTER (WHERE reason IS NULL) AS kept
  FROM c)
SELECT CAST(step_no AS INTEGER) AS step_no, step, CAST(rows AS BIGINT) AS rows FROM (
  SELECT 1 AS step_no, 'read' AS step, read AS rows FROM counts
  UNION ALL SELECT 2, 'redelivered', redelivered FROM counts
  UNION ALL SELECT 3, 'missing_customer', missing_customer FROM counts
  UNION ALL SELECT 4, 'cancelled', cancelled FROM counts
  UNION ALL SELECT 5, 'bad_quantity_or_price', bad_quantity_or_price FROM counts
  UNION ALL SELECT 6, 'bad_date', bad_date FROM counts
  UNION ALL SELECT 7, 'kept', kept FROM counts)
"""

BUILD_CUSTOMERS_SQL = "WITH " + CLASSIFIED_SQL + """
SELECT customer_id, arg_min_null(country, (landed_at, source_file, line_no)) AS country FROM clean GROUP BY customer_id
"""

BUILD_PRODUCTS_SQL = "WITH " + CLASSIFIED_SQL + """
SELECT stock_code, arg_min_null(description, (landed_at, source_file, line_no)) AS description
FROM clean WHERE stock_code IS NOT NULL GROUP BY stock_code
"""

BUILD_INVOICES_SQL = "WITH " + CLASSIFIED_SQL + """
SELECT invoice_no, arg_min_null(invoice_date, (landed_at, source_file, line_no)) AS invoice_date,
       arg_min_null(customer_id, (landed_at, source_file, line_no)) AS customer_id
FROM clean WHERE invoice_no IS NOT NULL GROUP BY invoice_no
"""

BUILD_INVOICE_ITEMS_SQL = "WITH " + CLASSIFIED_SQL + """
SELECT ROW_NUMBER() OVER (ORDER BY landed_at, source_file, line_no) AS id, source_file, line_no, invoice_no, stock_code,
       quantity, unit_price
FROM clean WHERE invoice_no IS NOT NULL
"""

LOAD_STAR_FROM_RAW_SQL = "WITH " + CLASSIFIED_SQL + """
SELECT 'customers' AS table_name, COUNT(DISTINCT customer_id) AS rows FROM clean
UNION ALL SELECT 'products', COUNT(DISTINCT stock_code) FROM clean
UNION ALL SELECT 'invoices', COUNT(DISTINCT invoice_no) FROM clean
UNION ALL SELECT 'invoice_items', COUNT(*) FROM clean WHERE invoice_no IS NOT NULL
"""

UPSERT_CUSTOMERS_SQL = "WITH " + CLASSIFIED_SQL + """,
firsts AS (SELECT customer_id, arg_min_null(country, (landed_at, source_file, line_no)) AS country FROM clean GROUP BY customer_id)
SELECT customer_id, country FROM customers
UNION ALL SELECT customer_id, country FROM firsts WHERE customer_id NOT IN (SELECT customer_id FROM customers)
"""

UPSERT_PRODUCTS_SQL = "WITH " + CLASSIFIED_SQL + """,
firsts AS (SELECT stock_code, arg_min_null(description, (landed_at, source_file, line_no)) AS description
           FROM clean WHERE stock_code IS NOT NULL GROUP BY stock_code)
SELECT stock_code, description FROM products
UNION ALL SELECT stock_code, description FROM firsts WHERE stock_code NOT IN (SELECT stock_code FROM products)
"""

UPSERT_INVOICES_SQL = "WITH " + CLASSIFIED_SQL + """,
firsts AS (SELECT invoice_no, arg_min_null(invoice_date, (landed_at, source_file, line_no)) AS invoice_date,
                  arg_min_null(customer_id, (landed_at, source_file, line_no)) AS customer_id
           FROM clean WHERE invoice_no IS NOT NULL GROUP BY invoice_no)
SELECT invoice_no, invoice_date, customer_id FROM invoices
UNION ALL SELECT invoice_no, invoice_date, customer_id FROM firsts WHERE invoice_no NOT IN (SELECT invoice_no FROM invoices)
"""

APPEND_INVOICE_ITEMS_SQL = "WITH " + CLASSIFIED_SQL + """
SELECT id, invoice_no, stock_code, quantity, unit_price FROM invoice_items
UNION ALL
SELECT (SELECT coalesce(MAX(id), 0) FROM invoice_items) + ROW_NUMBER() OVER (ORDER BY landed_at, source_file, line_no) AS id,
       invoice_no, stock_code, quantity, unit_price
FROM clean WHERE invoice_no IS NOT NULL AND invoice_no NOT IN (SELECT invoice_no FROM invoices)
"""

INCREMENTAL_LOAD_SQL = "WITH " + CLASSIFIED_SQL + """,
added AS (
  SELECT 'customers' AS table_name, COUNT(DISTINCT customer_id) AS n FROM clean WHERE customer_id NOT IN (SELECT customer_id FROM customers)
  UNION ALL SELECT 'products', COUNT(DISTINCT stock_code) FROM clean WHERE stock_code IS NOT NULL AND stock_code NOT IN (SELECT stock_code FROM products)
  UNION ALL SELECT 'invoices', COUNT(DISTINCT invoice_no) FROM clean WHERE invoice_no IS NOT NULL AND invoice_no NOT IN (SELECT invoice_no FROM invoices)
  UNION ALL SELECT 'invoice_items', COUNT(*) FROM clean WHERE invoice_no IS NOT NULL AND invoice_no NOT IN (SELECT invoice_no FROM invoices)),
before AS (
  SELECT 'customers' AS table_name, COUNT(*) AS n FROM customers UNION ALL SELECT 'products', COUNT(*) FROM products
  UNION ALL SELECT 'invoices', COUNT(*) FROM invoices UNION ALL SELECT 'invoice_items', COUNT(*) FROM invoice_items)
SELECT b.table_name, b.n AS rows_before, a.n AS rows_added, b.n + a.n AS rows_after FROM before b JOIN added a USING (table_name)
"""

CONFLICTING_ATTRIBUTES_SQL = "WITH " + CLASSIFIED_SQL + """
SELECT 'customer_country' AS kind, CAST(customer_id AS VARCHAR) AS key_value, COUNT(DISTINCT country) AS distinct_values
FROM clean GROUP BY customer_id HAVING COUNT(DISTINCT country) > 1
UNION ALL
SELECT 'invoice_date', invoice_no, COUNT(DISTINCT invoice_date) FROM clean WHERE invoice_no IS NOT NULL
GROUP BY invoice_no HAVING COUNT(DISTINCT invoice_date) > 1
UNION ALL
SELECT 'invoice_customer', invoice_no, COUNT(DISTINCT customer_id) FROM clean WHERE invoice_no IS NOT NULL
GROUP BY invoice_no HAVING COUNT(DISTINCT customer_id) > 1
"""

LATE_LINE_REPORT_SQL = "WITH " + CLASSIFIED_SQL + """
SELECT CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landed_day, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE date_diff('day', CAST(invoice_date AS DATE), CAST(landed_at AT TIME ZONE 'UTC' AS DATE)) > 2) AS late_lines,
       CAST(MAX(date_diff('day', CAST(invoice_date AS DATE), CAST(landed_at AT TIME ZONE 'UTC' AS DATE))) AS INTEGER) AS max_lag_days
FROM clean GROUP BY 1
"""

STREAMING_DAILY_REVENUE_SQL = "WITH " + CLASSIFIED_SQL + """
SELECT CAST(invoice_date AS DATE) AS invoice_day, CAST(ROUND(SUM(quantity * unit_price), 2) AS DECIMAL(31,2)) AS revenue,
       COUNT(DISTINCT invoice_no) AS orders, COUNT(*) AS lines
FROM clean WHERE invoice_no IS NOT NULL GROUP BY 1
"""

STREAMING_LAST_PURCHASE_SQL = "WITH " + CLASSIFIED_SQL + """
SELECT customer_id, MIN(invoice_date) AS first_purchase, MAX(invoice_date) AS last_purchase,
       COUNT(DISTINCT invoice_no) AS invoices
FROM clean WHERE invoice_no IS NOT NULL GROUP BY customer_id
"""
