"""Plan properties: built-in expressions only in the reports, and results independent of partitioning."""

import pytest
from pyspark.sql import functions as F

from tillroll import queries as q
from tillroll.operators.ranking import global_positions, running_totals

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


@pytest.mark.parametrize("query", [q.monthly_revenue, q.top_customers, q.customer_base, q.weekly_series,
                                   q.clean_raw_lines, q.transactions_view, q.cohort_retention])
def test_no_python_in_relational_plans(spark, sf001, query):
    plan = query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def test_scans_read_only_needed_columns(spark, sf001):
    plan = q.monthly_revenue(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "invoice_items" in line]
    assert scans and all("stock_code" not in s and "id#" not in s.split("[")[1].split("]")[0] for s in scans)


def test_positions_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select(F.col("id"), (F.col("id") * 7919 % 1000).alias("v"))
    a = {r.id: r.position for r in global_positions(df, ["v", "id"], num_partitions=3).collect()}
    b = {r.id: r.position for r in global_positions(df.repartition(11), ["v", "id"], num_partitions=13).collect()}
    assert a == b and sorted(a.values()) == list(range(1, 5001))
    ordered = sorted(range(5000), key=lambda i: (i * 7919 % 1000, i))
    assert all(a[i] == k + 1 for k, i in enumerate(ordered))


def test_running_totals_match_prefix_sums(spark):
    df = spark.range(0, 3000).select(F.col("id").alias("t"), (F.col("id") % 5).alias("x"))
    got = {r.t: r.cum_x for r in running_totals(df.repartition(7), ["t"], ["x"], num_partitions=5).collect()}
    total = 0
    for i in range(3000):
        total += i % 5
        assert got[i] == total


def test_scores_survive_repartitioning(spark, sf001):
    a = {r.customer_id: r for r in q.rfm_scores(spark, sf001).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {r.customer_id: r for r in q.rfm_scores(spark, sf001).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b
