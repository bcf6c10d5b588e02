"""Small cases with answers worked out by hand, and tables that arrive as several files."""

import datetime as dt
import os

import pytest
from oracle import assert_same, duckdb_frame

from tillroll import queries as q
from tillroll.operators.evaluation import roc_curve
from tillroll.plans import reports as rep
from tillroll.sources.tables import read_raw_lines


def test_average_order_value_is_rounded_once(spark):
    # 20,000 orders of 246,899.99 pounds in all: 12.3449995 each.
    price = "IF(id = 0, 12.33, IF(id % 2 = 0, 12.34, 12.35))"
    items = spark.range(20_000).selectExpr("id", "CAST(id AS STRING) AS invoice_no", "'A' AS stock_code", "1 AS quantity",
                                           f"CAST({price} AS DECIMAL(10,2)) AS unit_price")
    invoices = spark.range(20_000).selectExpr("CAST(id AS STRING) AS invoice_no", "TIMESTAMP_NTZ'2024-01-05 10:00:00' AS invoice_date",
                                              "id AS customer_id")
    assert [float(r.avg_order_value) for r in rep.monthly_aov(items, invoices).collect()] == [12.34]


def test_curve_of_a_single_class(spark):
    rows = roc_curve(spark.createDataFrame([(1, 0.9), (1, 0.2)], "churned int, score double")).collect()
    assert {(r.threshold, r.fpr, r.tpr) for r in rows} == {(None, 0.0, 0.0), (0.9, None, 0.5), (0.2, None, 1.0)}


def test_streams_read_every_file_of_a_table(spark, odd_dir, tmp_path):
    read_raw_lines(spark, odd_dir).repartition(3).write.parquet(f"{tmp_path}/raw_lines.parquet")
    want = q.clean_raw_lines(spark, odd_dir).toPandas()
    assert len(want) and len(os.listdir(f"{tmp_path}/raw_lines.parquet")) > 3
    assert_same(q.streaming_ingest(spark, str(tmp_path)).toPandas()[list(want.columns)], want)


def test_loads_add_up_and_reports_read_them(spark, sf001, tmp_path):
    first = q.incremental_load(spark, sf001, output_dir=str(tmp_path)).toPandas()
    again = q.incremental_load(spark, sf001, output_dir=str(tmp_path)).toPandas()
    assert first.rows_added.sum() > 0 and again.rows_added.sum() == 0
    assert q.monthly_revenue(spark, str(tmp_path)).count() > q.monthly_revenue(spark, sf001).count()


def test_products_bought_together(spark, sf001):
    assert_same(q.bought_together(spark, sf001).toPandas(), duckdb_frame(sf001, rep.BOUGHT_TOGETHER_SQL))
