"""Declared schemas of the stored tables.  No job infers a schema."""

from pyspark.sql import types as T

# Landed point-of-sale lines: file identity and landing time, then the eight
# exported fields exactly as text.
RAW_LINES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("invoice", T.StringType()),
    T.StructField("stockcode", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.StringType()),
    T.StructField("invoicedate", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("country", T.StringType()),
])

# The eight exported text fields, in export order.
RAW_TEXT_FIELDS = ["invoice", "stockcode", "description", "quantity",
                   "invoicedate", "price", "customer_id", "country"]

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("country", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
])

INVOICES = T.StructType([
    T.StructField("invoice_no", T.StringType()),
    T.StructField("invoice_date", T.TimestampNTZType()),
    T.StructField("customer_id", T.LongType()),
])

INVOICE_ITEMS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("invoice_no", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(10, 2)),
])

STAR = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "invoices": INVOICES,
    "invoice_items": INVOICE_ITEMS,
}

# Clean lines: the typed output of the cleaning rules, keyed by the landed line.
CLEAN_LINES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("invoice_no", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("invoice_date", T.TimestampNTZType()),
    T.StructField("unit_price", T.DecimalType(10, 2)),
    T.StructField("customer_id", T.LongType()),
    T.StructField("country", T.StringType()),
])

# Column limits of the star, checked as data rules instead of database DDL.
MAX_LENGTHS = {
    ("customers", "country"): 100,
    ("products", "stock_code"): 20,
    ("products", "description"): 255,
    ("invoices", "invoice_no"): 20,
}
