"""tillroll: retail sales analytics on Apache Spark.

The library turns landed point-of-sale export lines into a clean star schema
(customers, products, invoices, invoice_items), reports on revenue, products,
markets and cohorts, derives RFM and weekly time-series features, and trains,
evaluates and applies churn, segmentation and sales-forecast models.

Every job is a function from DataFrames to a lazy DataFrame, so Spark's
optimizer sees the whole plan.  ``tillroll.queries`` wraps each job as a
function of ``(spark, base_dir)`` that reads the tables stored under
``base_dir``.
"""

__version__ = "0.1.0"
