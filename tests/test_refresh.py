"""Loads that refresh the saved feature tables, and the backtest of the churn models."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tillroll import queries as q
from tillroll.plans import backtest as bt


def _history(spark, months):
    """Made-up customers: those with few orders leave."""
    rng = random.Random(1)
    rows = []
    for month in range(1, months + 1):
        for customer in range(40):
            orders = rng.randrange(1, 9)
            rows.append((dt.date(2024, month, 1), customer, rng.randrange(100), orders, *[rng.random() for _ in range(7)],
                         int(orders + rng.random() < 4)))
    features = ", ".join(f"{name} double" for name in bt.FEATURES[2:])
    return spark.createDataFrame(rows, f"snapshot date, customer_id bigint, recency int, frequency int, {features}, churned_next int")


def test_no_training_outcome_reaches_past_the_test_snapshot(spark):
    train, test = bt.split_by_time(_history(spark, 8))
    last = test.select("snapshot").distinct().first()[0]
    assert last == dt.date(2024, 8, 1)
    assert train.agg(F.max(F.date_add("snapshot", 90))).first()[0] <= last
    assert train.agg(F.max("snapshot")).first()[0] == dt.date(2024, 5, 1)


def test_backtest_scores_the_last_snapshot(spark, tmp_path):
    result = {row.model: row for row in bt.backtest(_history(spark, 8), str(tmp_path), maxIter=3).collect()}
    assert set(result) == {"logistic", "boosted"}
    for row in result.values():
        assert (row.snapshot, row.train_rows, row.test_rows) == (dt.date(2024, 8, 1), 200, 40)
        assert row.test_auc > 0.9 and 0.2 < row.recency_auc < 0.8
    assert spark.read.parquet(f"{tmp_path}/test_scores").count() == 80


def test_backtest_without_known_outcomes_has_no_models(spark, tmp_path):
    short = bt.backtest(_history(spark, 2), f"{tmp_path}/short").collect()
    assert [(row.train_rows, row.test_rows, row.test_auc) for row in short] == [(0, 40, None)] * 2
    empty = bt.backtest(_history(spark, 2).limit(0), f"{tmp_path}/empty").collect()
    assert [tuple(row)[1:] for row in empty] == [(None, 0, 0, None, None)] * 2
