"""Continuous ingest of landed export files with Structured Streaming.

Landed files are read as a file stream, oldest first, and handed to :class:`LandingProcessor` through
``foreachBatch``.  A micro-batch takes all files that wait, up to ``BATCH_BYTES``, so catching up with many
files costs few batches.  Per batch the processor

* classifies the batch's distinct lines with the batch cleaning rules,
* drops lines already ingested by an earlier batch (a redelivered file), looking
  only at earlier lines of the same source files,
* adds what is new to its tables: clean and rejected lines, for each landed file its changes to the totals of days and
  customers, and the orders not seen there before.

Tables only grow.  Each batch writes its rows under ``attempt`` folders of their own and is recorded in the ``_batches`` log
after every write succeeded; readers take the recorded attempt of each batch, so a retried batch never doubles
lines.  Orders lie in folders by day and by group of customers, so a batch reads the history of its own days and
groups only.  Totals are the sums of the changes.

Progress through the landed files is kept in the stream checkpoint, so a restart resumes after the
last committed batch.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.numbers import line_revenue
from tillroll.operators.cleaning import classify, clean_from, distinct_lines, quarantine_from, without_unread_text
from tillroll.sources.schemas import CLEAN_LINES, RAW_LINES, RAW_TEXT_FIELDS

# Customers are kept in so many groups, files in as many.
GROUPS = 64

# A micro-batch takes files of so many bytes at most, but at least one file.
BATCH_BYTES = 256 << 20

# Columns of each table, and the one whose values are folders.
TABLES = {
    "files": ("source_file string", "file_group int"),
    "clean": (", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CLEAN_LINES), "file_group int"),
    "quarantine": ("source_file string, line_no bigint, reason string, " + ", ".join(f"{c} string" for c in RAW_TEXT_FIELDS),
                   "file_group int"),
    "day_orders": ("invoice_no string", "invoice_day date"),
    "customer_orders": ("customer_id bigint, invoice_no string", "customer_group int"),
    "day_changes": ("source_file string, invoice_day date, revenue decimal(38,2), orders bigint, lines bigint", ""),
    "customer_changes": ("source_file string, customer_id bigint, first_purchase timestamp_ntz, last_purchase timestamp_ntz, "
                         "invoices bigint", ""),
}


def group_of(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(GROUPS)).cast("int")


class LandingProcessor:
    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _recorded(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The attempt that counts for each batch: the last one recorded."""
        try:
            log = spark.read.schema("batch_id bigint, attempt string, at timestamp").parquet(f"{self.root}/_batches")
        except AnalysisException:
            return None
        if before is not None:
            log = log.where(F.col("batch_id") < before)
        return log.groupBy("batch_id").agg(F.max_by("attempt", "at").alias("attempt"))

    def _read(self, spark: SparkSession, name: str, before: int | None = None) -> DataFrame:
        """The rows that recorded batches (those ``before`` one) added to a table."""
        columns, folder = TABLES[name]
        schema = ", ".join(filter(None, [columns, folder]))
        recorded = self._recorded(spark, before)
        try:
            rows = spark.read.schema(f"{schema}, attempt string").parquet(f"{self.root}/{name}")
        except AnalysisException:
            return spark.createDataFrame([], schema)
        if recorded is None:
            return rows.drop("attempt").limit(0)
        return rows.join(recorded, "attempt", "left_semi").drop("attempt")

    def _add(self, df: DataFrame, name: str, attempt: str) -> None:
        folder = TABLES[name][1].split(" ")[0]
        folders = list(filter(None, [folder, "attempt"]))
        if folder:  # else every task would write a file into every folder
            df = df.hint("rebalance", folder)
        df.withColumn("attempt", F.lit(attempt)).write.mode("append").partitionBy(*folders).parquet(f"{self.root}/{name}")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark, attempt = batch.sparkSession, f"a-{uuid.uuid4().hex[:12]}"
        self._process(spark, batch, batch_id, attempt)
        (spark.createDataFrame([(batch_id, attempt, dt.datetime.now(dt.timezone.utc))], "batch_id bigint, attempt string, at timestamp")
         .coalesce(1).write.mode("append").parquet(f"{self.root}/_batches"))

    def _process(self, spark: SparkSession, batch: DataFrame, batch_id: int, attempt: str) -> None:
        files = batch.select("source_file").distinct().withColumn("file_group", group_of("source_file")).checkpoint(eager=True)
        new = classify(distinct_lines(batch))
        # Only files that landed in an earlier batch need a line-level check.
        again = self._history(spark, "files", files, "file_group", batch_id).join(files, "source_file", "left_semi").checkpoint(eager=True)
        if not again.isEmpty():
            for name in ("clean", "quarantine"):
                seen = self._history(spark, name, again, "file_group", batch_id)
                new = new.join(seen.select("source_file", "line_no"), ["source_file", "line_no"], "left_anti")
        new = without_unread_text(new).persist(StorageLevel.DISK_ONLY)
        self._add(files, "files", attempt)
        self._add(clean_from(new).withColumn("file_group", group_of("source_file")), "clean", attempt)
        self._add(quarantine_from(new).withColumn("file_group", group_of("source_file")), "quarantine", attempt)
        new.unpersist()
        orders = self._orders_of(spark, attempt)
        self._add_changes(spark, orders, batch_id, attempt, "day", ["invoice_day"], "invoice_day", "orders", [
            F.sum("revenue").cast("decimal(38,2)").alias("revenue"), F.sum("lines").alias("lines")])
        self._add_changes(spark, orders, batch_id, attempt, "customer", ["customer_id"], "customer_group", "invoices", [
            F.min("first_purchase").alias("first_purchase"), F.max("last_purchase").alias("last_purchase")])

    def _orders_of(self, spark: SparkSession, attempt: str) -> DataFrame:
        """The clean lines that an attempt wrote, summed up by landed file, order, day and customer.

        Both kinds of totals follow from these few rows, so the lines are read once and only in the columns needed.
        """
        columns, folder = TABLES["clean"]
        lines = (spark.read.schema(f"{columns}, {folder}, attempt string").parquet(f"{self.root}/clean")
                 .where((F.col("attempt") == attempt) & F.col("invoice_no").isNotNull()))
        return (lines.groupBy("source_file", F.to_date("invoice_date").alias("invoice_day"), "customer_id", "invoice_no")
                .agg(F.sum(line_revenue(F.col("quantity"), F.col("unit_price"))).alias("revenue"), F.count(F.lit(1)).alias("lines"),
                     F.min("invoice_date").alias("first_purchase"), F.max("invoice_date").alias("last_purchase"))
                .withColumn("customer_group", group_of("customer_id")).checkpoint(eager=True))

    def _history(self, spark: SparkSession, name: str, touched: DataFrame, folder: str, batch_id: int) -> DataFrame:
        """Earlier rows of a table in the folders that ``touched`` has rows of; the scan skips all others."""
        folders = [row[0] for row in touched.select(folder).distinct().collect()]  # days of the batch, or at most GROUPS
        return self._read(spark, name, batch_id).where(F.col(folder).isin(folders))

    def _add_changes(self, spark: SparkSession, orders: DataFrame, batch_id: int, attempt: str, name: str, key: list[str],
                     folder: str, count: str, totals: list[Column]) -> None:
        """Add the orders that are new for their ``key``, and by how much each landed file changes the key's totals.

        An order whose lines lie in several files of the batch counts for the first of them by name.
        """
        columns = list(dict.fromkeys([*key, folder, "invoice_no"]))
        known = self._history(spark, f"{name}_orders", orders, folder, batch_id)
        new = (orders.select(*columns, "source_file").distinct().groupBy(columns).agg(F.min("source_file").alias("source_file"))
               .join(known, [*key, "invoice_no"], "left_anti").select(*columns, "source_file").checkpoint(eager=True))
        self._add(new.select(columns), f"{name}_orders", attempt)
        per_file = ["source_file", *key]
        changes = (orders.groupBy(per_file).agg(*totals).join(new.groupBy(per_file).agg(F.count(F.lit(1)).alias(count)), per_file, "left")
                   .fillna(0, [count]))
        self._add(changes, f"{name}_changes", attempt)

    # -- results -------------------------------------------------------------

    def clean_lines(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "clean").drop("landed_at", "file_group")

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "quarantine").drop("file_group")

    def daily_totals(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "day_changes").groupBy("invoice_day").agg(
            F.sum("revenue").cast("decimal(31,2)").alias("revenue"), F.sum("orders").alias("orders"), F.sum("lines").alias("lines"))

    def customer_purchases(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "customer_changes").groupBy("customer_id").agg(
            F.min("first_purchase").alias("first_purchase"), F.max("last_purchase").alias("last_purchase"),
            F.sum("invoices").alias("invoices"))


def landing_stream(spark: SparkSession, landing_dir: str, pattern: str | None = None,
                   batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Landed export files under ``landing_dir`` (optionally only names matching ``pattern``) as a stream,
    oldest file first, up to ``batch_bytes`` of files per micro-batch."""
    reader = (spark.readStream.schema(RAW_LINES).option("maxBytesPerTrigger", batch_bytes)
              .option("latestFirst", False))
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(landing_dir)


def run_until_caught_up(spark: SparkSession, landing_dir: str, root: str, pattern: str | None = None,
                        batch_bytes: int = BATCH_BYTES) -> LandingProcessor:
    """Process every landed file not yet processed (resuming from the checkpoint under ``root``) and stop."""
    proc = LandingProcessor(root)
    query = (landing_stream(spark, landing_dir, pattern, batch_bytes).writeStream
             .foreachBatch(proc.process)
             .option("checkpointLocation", f"{proc.root}/_stream_checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return proc
