"""Cleaning rules for landed export lines.

Every landed line is classified once: redelivered copies of a
(source_file, line_no) collapse to one line, then each line either passes or
is set aside under the first rule it breaks, in this order:

1. ``missing_customer``  customer id missing or not a number
2. ``cancelled``         invoice text starts with upper-case ``C`` (a missing invoice or ``c…`` passes)
3. ``bad_quantity_or_price``  quantity or price missing, not a number, or not above 0 (judged before rounding)
4. ``bad_date``          invoice time not a valid ``yyyy-MM-dd HH:mm:ss``

All rules are built-in column expressions, so the whole classification is
one code-generated projection over the scan.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import number_text
from tillroll.functions.text import is_missing, present, strip_spaces_tabs, strip_whitespace
from tillroll.sources.schemas import RAW_TEXT_FIELDS

REASONS = ["missing_customer", "cancelled", "bad_quantity_or_price", "bad_date"]
INVOICE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
UNKNOWN_DESCRIPTION = "Unknown"

# A task groups about so many landed lines at most; their texts are in memory.
LINES_PER_TASK = 1 << 20

SOURCE_ORDER = ["landed_at", "source_file", "line_no"]

CLEAN_COLUMNS = ["source_file", "line_no", "invoice_no", "stock_code", "description", "quantity",
                 "invoice_date", "unit_price", "customer_id", "country"]


def distinct_lines(raw: DataFrame) -> DataFrame:
    """One row per landed line: redelivered copies of a (source_file, line_no) carry the same text, so
    grouping on the line's content keeps one copy (the earliest landing).

    Every grouping key is a plain column and the only buffer is a timestamp, so this plans as a hash aggregate (a
    ``first()`` over text columns would force a sort-based one).  Few lines are copies, and a scan task may read
    millions of well compressed ones.  So lines are dealt out by their place before they are grouped, at most about
    ``LINES_PER_TASK`` to a task, whatever the number of files and of shuffle partitions.
    """
    tasks = max(raw.sparkSession.sparkContext.defaultParallelism, math.ceil(raw.count() / LINES_PER_TASK))
    return (raw.repartition(tasks, "source_file", "line_no").groupBy("source_file", "line_no", *RAW_TEXT_FIELDS)
            .agg(F.min("landed_at").alias("landed_at"))
            .select("source_file", "line_no", "landed_at", *RAW_TEXT_FIELDS))


def classify(lines: DataFrame) -> DataFrame:
    """Parse every line and attach ``reason``: the first broken rule, or null for a clean line.

    Keeps the landed text fields, the source-order columns and the parsed
    clean values side by side.  Each text field is parsed once in a first
    projection and the rules read the parsed columns, so no regular
    expression or cast runs twice per line.
    """
    date_txt = F.col("invoicedate")
    parsed = lines.select(
        "source_file", "line_no", "landed_at", *RAW_TEXT_FIELDS,
        number_text(F.col("customer_id")).alias("_cust_txt"),
        number_text(F.col("quantity")).alias("_qty_txt"),
        number_text(F.col("price")).alias("_price_txt"),
        F.when(date_txt.rlike(INVOICE_TIME_PATTERN), date_txt.try_cast("timestamp_ntz")).alias("invoice_date"))
    typed = parsed.select(
        "*",
        F.col("_cust_txt").try_cast("double").try_cast("bigint").alias("clean_customer_id"),
        F.col("_qty_txt").try_cast("double").alias("_qty_num"),
        F.col("_price_txt").try_cast("double").alias("_price_num"),
        F.col("_price_txt").try_cast("decimal(10,2)").alias("unit_price"))
    qty = F.col("_qty_num").try_cast("int")
    reason = (F.when(F.col("clean_customer_id").isNull(), F.lit("missing_customer"))
              .when(F.coalesce(F.col("invoice").startswith("C"), F.lit(False)), F.lit("cancelled"))
              .when(qty.isNull() | F.col("unit_price").isNull() | ~(F.col("_qty_num") > 0) | ~(F.col("_price_num") > 0),
                    F.lit("bad_quantity_or_price"))
              .when(F.col("invoice_date").isNull(), F.lit("bad_date")))
    return typed.select(
        "source_file", "line_no", "landed_at", *RAW_TEXT_FIELDS,
        reason.alias("reason"),
        present(F.col("invoice")).alias("invoice_no"),
        present(F.col("stockcode")).alias("stock_code"),
        F.when(is_missing(F.col("description")), F.lit(UNKNOWN_DESCRIPTION))
         .otherwise(strip_spaces_tabs(F.col("description"))).alias("clean_description"),
        qty.alias("clean_quantity"),
        "invoice_date", "unit_price", "clean_customer_id",
        strip_whitespace(present(F.col("country"))).alias("clean_country"),
    )


def without_unread_text(classified: DataFrame) -> DataFrame:
    """Classified lines to be kept for several readers: clean ones without their landed text, which is read of rejected ones only."""
    rejected = F.col("reason").isNotNull()
    return classified.withColumns({c: F.when(rejected, F.col(c)) for c in RAW_TEXT_FIELDS})


def clean_from(classified: DataFrame, keep_order_cols: bool = True) -> DataFrame:
    """Typed clean lines from classified lines, optionally with ``landed_at`` for source ordering."""
    cols = [F.col("source_file"), F.col("line_no"), F.col("invoice_no"), F.col("stock_code"),
            F.col("clean_description").alias("description"), F.col("clean_quantity").alias("quantity"),
            F.col("invoice_date"), F.col("unit_price"), F.col("clean_customer_id").alias("customer_id"),
            F.col("clean_country").alias("country")]
    if keep_order_cols:
        cols.append(F.col("landed_at"))
    return classified.where(F.col("reason").isNull()).select(*cols)


def quarantine_from(classified: DataFrame) -> DataFrame:
    """Rejected lines with the first rule they broke and their original text."""
    return classified.where(F.col("reason").isNotNull()).select("source_file", "line_no", "reason", *RAW_TEXT_FIELDS)


def audit_from(raw: DataFrame, classified: DataFrame) -> DataFrame:
    """Lines read, redelivered copies, lines dropped per rule (first failure only) and lines kept."""
    read = raw.agg(F.count(F.lit(1)).alias("read")).withColumn("_k", F.lit(0))
    per = classified.agg(F.count(F.lit(1)).alias("distinct"),
                         *[F.count_if(F.col("reason") == r).alias(r) for r in REASONS],
                         F.count_if(F.col("reason").isNull()).alias("kept")).withColumn("_k", F.lit(0))
    # Two one-row aggregates combined on a constant key.
    both = read.join(per, "_k").withColumn("redelivered", F.col("read") - F.col("distinct"))
    steps = ["read", "redelivered", *REASONS, "kept"]
    stack = "stack({n}, {items}) as (step_no, step, rows)".format(
        n=len(steps), items=", ".join(f"{i + 1}, '{s}', `{s}`" for i, s in enumerate(steps)))
    return both.selectExpr(stack).select(F.col("step_no").cast("int"), "step", F.col("rows").cast("bigint"))


def clean_lines(raw: DataFrame, keep_order_cols: bool = True) -> DataFrame:
    """Typed clean lines of landed lines (each landed line once)."""
    return clean_from(classify(distinct_lines(raw)), keep_order_cols)


def quarantine(raw: DataFrame) -> DataFrame:
    """Every distinct landed line that fails a rule, with the first rule it broke and its original text."""
    return quarantine_from(classify(distinct_lines(raw)))


def audit(raw: DataFrame) -> DataFrame:
    """The cleaning audit of landed lines."""
    return audit_from(raw, classify(distinct_lines(raw)))
