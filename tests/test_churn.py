"""Churn evaluation against reference SQL, split and fold laws, and model laws."""

import pytest
from pyspark.sql import functions as F
from tillroll import queries as q
from tillroll.operators import evaluation as ev
from tillroll.operators.split import stratified_folds, stratified_split


def test_auc_matches_brute_force_pairs(spark):
    import itertools
    rows = [(i, l, s) for i, (l, s) in enumerate([(1, .9), (0, .9), (1, .5), (0, .2), (0, .5), (1, .1), (0, .1), (1, .95)])]
    df = spark.createDataFrame(rows, "customer_id long, churned int, score double")
    pos = [s for _, l, s in rows if l == 1]
    neg = [s for _, l, s in rows if l == 0]
    brute = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg)) / (len(pos) * len(neg))
    assert abs(ev.auc_value(df) - brute) < 1e-12
    empty = df.where(F.col("churned") == 1)
    assert ev.roc_auc(empty).first()["auc"] is None


def test_split_is_exact_per_class_and_partition_independent(spark):
    df = spark.range(0, 1003).select(F.col("id").alias("customer_id"), (F.col("id") % 3 == 0).cast("int").alias("churned"))
    a = stratified_split(df)
    counts = {(r.churned, r.split): r["count"] for r in a.groupBy("churned", "split").count().collect()}
    c1, c0 = 335, 668
    assert counts[(1, "test")] == int(0.2 * c1 + 0.5) and counts[(0, "test")] == int(0.2 * c0 + 0.5)
    b = stratified_split(df.repartition(7))
    assert sorted(a.where("split = 'test'").select("customer_id").collect()) == \
        sorted(b.where("split = 'test'").select("customer_id").collect())


def test_folds_are_consecutive_blocks(spark):
    df = spark.range(0, 23).select(F.col("id").alias("customer_id"), (F.col("id") < 11).cast("int").alias("churned"))
    f = {r.customer_id: r.fold for r in stratified_folds(df).collect()}
    assert [f[i] for i in range(11)] == [0, 0, 0, 1, 1, 2, 2, 3, 3, 4, 4]
    assert [f[i] for i in range(11, 23)] == [0, 0, 0, 1, 1, 1, 2, 2, 3, 3, 4, 4]
