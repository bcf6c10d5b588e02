"""Data-quality reports: star constraint violations, conflicting first-row-wins attributes, landing lateness."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONSTRAINT_RULES = [
    "customers_key_null", "customers_key_repeated", "products_key_null", "products_key_repeated",
    "invoices_key_null", "invoices_key_repeated", "invoices_date_null", "items_key_null", "items_key_repeated",
    "items_value_null", "items_invoice_missing", "items_product_missing", "invoices_customer_missing",
    "customers_country_too_long", "products_code_too_long", "products_description_too_long", "invoices_number_too_long",
]


def _repeated_rows(df: DataFrame, key: str) -> DataFrame:
    """Rows whose non-null key occurs more than once (every such row counts)."""
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("v")))


def _missing_refs(df: DataFrame, key: str, ref: DataFrame, ref_key: str) -> DataFrame:
    """Rows with a non-null ``key`` absent from ``ref``."""
    return (df.where(F.col(key).isNotNull()).join(ref.select(F.col(ref_key).alias(key)), key, "left_anti")
            .agg(F.count(F.lit(1)).alias("v")))


def check_constraints(customers: DataFrame, products: DataFrame, invoices: DataFrame, items: DataFrame) -> DataFrame:
    """One row per star rule with its number of offending rows (0 when clean); all rules always present."""
    c = customers.agg(F.count_if(F.col("customer_id").isNull()).alias("customers_key_null"),
                      F.count_if(F.length("country") > 100).alias("customers_country_too_long"))
    p = products.agg(F.count_if(F.col("stock_code").isNull()).alias("products_key_null"),
                     F.count_if(F.length("stock_code") > 20).alias("products_code_too_long"),
                     F.count_if(F.length("description") > 255).alias("products_description_too_long"))
    i = invoices.agg(F.count_if(F.col("invoice_no").isNull()).alias("invoices_key_null"),
                     F.count_if(F.col("invoice_date").isNull()).alias("invoices_date_null"),
                     F.count_if(F.length("invoice_no") > 20).alias("invoices_number_too_long"))
    it = items.agg(F.count_if(F.col("id").isNull()).alias("items_key_null"),
                   F.count_if(F.col("invoice_no").isNull() | F.col("stock_code").isNull() | F.col("quantity").isNull()
                              | F.col("unit_price").isNull()).alias("items_value_null"))
    singles = {
        "customers_key_repeated": _repeated_rows(customers, "customer_id"),
        "products_key_repeated": _repeated_rows(products, "stock_code"),
        "invoices_key_repeated": _repeated_rows(invoices, "invoice_no"),
        "items_key_repeated": _repeated_rows(items, "id"),
        "items_invoice_missing": _missing_refs(items, "invoice_no", invoices, "invoice_no"),
        "items_product_missing": _missing_refs(items, "stock_code", products, "stock_code"),
        "invoices_customer_missing": _missing_refs(invoices, "customer_id", customers, "customer_id"),
    }
    # Every part is a one-row aggregate; they are combined on a constant key into one wide row.
    parts = [c, p, i, it] + [df.select(F.col("v").alias(name)) for name, df in singles.items()]
    wide = reduce(lambda a, b: a.join(b, "_k"), [d.withColumn("_k", F.lit(0)) for d in parts])
    stack = "stack({n}, {items}) as (rule, violations)".format(
        n=len(CONSTRAINT_RULES), items=", ".join(f"'{r}', CAST(`{r}` AS BIGINT)" for r in CONSTRAINT_RULES))
    return wide.selectExpr(stack)


CHECK_CONSTRAINTS_SQL = """
SELECT rule, CAST(violations AS BIGINT) AS violations FROM (
  SELECT 'customers_key_null' AS rule, (SELECT COUNT(*) FROM customers WHERE customer_id IS NULL) AS violations
  UNION ALL SELECT 'customers_key_repeated', (SELECT coalesce(SUM(n), 0) FROM (SELECT COUNT(*) n FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING COUNT(*) > 1))
  UNION ALL SELECT 'products_key_null', (SELECT COUNT(*) FROM products WHERE stock_code IS NULL)
  UNION ALL SELECT 'products_key_repeated', (SELECT coalesce(SUM(n), 0) FROM (SELECT COUNT(*) n FROM products WHERE stock_code IS NOT NULL GROUP BY stock_code HAVING COUNT(*) > 1))
  UNION ALL SELECT 'invoices_key_null', (SELECT COUNT(*) FROM invoices WHERE invoice_no IS NULL)
  UNION ALL SELECT 'invoices_key_repeated', (SELECT coalesce(SUM(n), 0) FROM (SELECT COUNT(*) n FROM invoices WHERE invoice_no IS NOT NULL GROUP BY invoice_no HAVING COUNT(*) > 1))
  UNION ALL SELECT 'invoices_date_null', (SELECT COUNT(*) FROM invoices WHERE invoice_date IS NULL)
  UNION ALL SELECT 'items_key_null', (SELECT COUNT(*) FROM invoice_items WHERE id IS NULL)
  UNION ALL SELECT 'items_key_repeated', (SELECT coalesce(SUM(n), 0) FROM (SELECT COUNT(*) n FROM invoice_items WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1))
  UNION ALL SELECT 'items_value_null', (SELECT COUNT(*) FROM invoice_items WHERE invoice_no IS NULL OR stock_code IS NULL OR quantity IS NULL OR unit_price IS NULL)
  UNION ALL SELECT 'items_invoice_missing', (SELECT COUNT(*) FROM invoice_items it WHERE invoice_no IS NOT NULL AND NOT EXISTS (SELECT 1 FROM invoices i WHERE i.invoice_no = it.invoice_no))
  UNION ALL SELECT 'items_product_missing', (SELECT COUNT(*) FROM invoice_items it WHERE stock_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.stock_code = it.stock_code))
  UNION ALL SELECT 'invoices_customer_missing', (SELECT COUNT(*) FROM invoices i WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = i.customer_id))
  UNION ALL SELECT 'customers_country_too_long', (SELECT COUNT(*) FROM customers WHERE length(country) > 100)
  UNION ALL SELECT 'products_code_too_long', (SELECT COUNT(*) FROM products WHERE length(stock_code) > 20)
  UNION ALL SELECT 'products_description_too_long', (SELECT COUNT(*) FROM products WHERE length(description) > 255)
  UNION ALL SELECT 'invoices_number_too_long', (SELECT COUNT(*) FROM invoices WHERE length(invoice_no) > 20))
"""


def conflicting_attributes(clean: DataFrame) -> DataFrame:
    """Keys whose clean lines disagree, where first-row-wins silently picked one value."""
    cc = (clean.groupBy("customer_id").agg(F.countDistinct("country").alias("distinct_values"))
          .where(F.col("distinct_values") > 1)
          .select(F.lit("customer_country").alias("kind"), F.col("customer_id").cast("string").alias("key_value"),
                  "distinct_values"))
    inv = (clean.where(F.col("invoice_no").isNotNull()).groupBy("invoice_no")
           .agg(F.countDistinct("invoice_date").alias("d"), F.countDistinct("customer_id").alias("c")))
    idate = inv.where(F.col("d") > 1).select(F.lit("invoice_date").alias("kind"), F.col("invoice_no").alias("key_value"),
                                             F.col("d").alias("distinct_values"))
    icust = inv.where(F.col("c") > 1).select(F.lit("invoice_customer").alias("kind"), F.col("invoice_no").alias("key_value"),
                                             F.col("c").alias("distinct_values"))
    return cc.unionByName(idate).unionByName(icust)


def late_line_report(clean: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per landing date (UTC): clean lines landed, lines landing more than ``late_after_days`` after their
    invoice date, and the largest lag in days."""
    # The UTC calendar date of the landing instant, whatever the session time zone.
    landed_day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("landed_at") / 86400).cast("int"))
    lag = F.datediff(landed_day, F.to_date("invoice_date"))
    return (clean.select(landed_day.alias("landed_day"), lag.alias("lag"))
            .groupBy("landed_day")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("lag") > late_after_days).alias("late_lines"),
                 F.max("lag").cast("int").alias("max_lag_days")))
