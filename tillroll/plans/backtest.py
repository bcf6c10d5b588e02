"""How well churn can be foreseen: models learn from past months and are tested on what customers did next."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import evaluation as ev
from tillroll.operators.split import standardize
from tillroll.plans import churn as ch
from tillroll.plans.features import CHURN_DAYS

OUTCOME = "churned_next"
# Recency is allowed: the outcome lies after the snapshot.
FEATURES = ["recency", *ch.CHURN_FEATURES]


def split_by_time(history: DataFrame, days: int = CHURN_DAYS) -> tuple[DataFrame, DataFrame]:
    """Training and test rows of a churn history: those of its last snapshot are tested, and those whose outcome was
    known by then, ``days`` days after their own snapshot, are learned from."""
    last = F.lit(history.agg(F.max("snapshot")).first()[0]).cast("date")
    return history.where(F.date_add("snapshot", days) <= last), history.where(F.col("snapshot") == last)


def backtest(history: DataFrame, folder: str, days: int = CHURN_DAYS, **boosting) -> DataFrame:
    """Fit both churn models on the training rows and score the test rows; one row for each model with its ROC AUC and
    that of recency alone, which it has to beat.

    Models, the scaler and the test scores are written under ``folder``.  Without both outcomes among the training rows
    there are no models, and their AUC is null.
    """
    train, test = split_by_time(history, days)
    outcomes = train.agg(F.count(F.lit(1)), F.countDistinct(OUTCOME)).first()
    counts = test.agg(F.max("snapshot").alias("snapshot"), F.lit(outcomes[0]).cast("bigint").alias("train_rows"),
                      F.count(F.lit(1)).alias("test_rows")).first()
    recency_auc = ev.auc_value(test, OUTCOME, "recency")
    scored = {}
    if outcomes[1] == 2:
        scaled, stats = standardize(test, FEATURES, train)
        logistic = ch.fit_logistic(standardize(train, FEATURES)[0], FEATURES, OUTCOME)
        ch.save_logistic(logistic, stats, f"{folder}/logistic")
        boosted = ch.fit_boosted(train, FEATURES, OUTCOME, **boosting)
        ch.save_boosted(boosted, f"{folder}/boosted")
        scores = [ch.score(model, rows.withColumn("churned", F.col(OUTCOME))).select(
                      F.lit(name).alias("model"), "customer_id", F.col("churned").alias(OUTCOME), F.col("probability").alias("score"))
                  for name, model, rows in (("logistic", logistic, scaled), ("boosted", boosted, test))]
        reduce(DataFrame.unionByName, scores).write.partitionBy("model").parquet(f"{folder}/test_scores")
        saved = history.sparkSession.read.parquet(f"{folder}/test_scores")
        scored = {name: ev.auc_value(saved.where(F.col("model") == name), OUTCOME) for name in ("logistic", "boosted")}
    rows = [(name, *counts, scored.get(name), recency_auc) for name in ("logistic", "boosted")]
    return history.sparkSession.createDataFrame(rows, "model string, snapshot date, train_rows bigint, test_rows bigint, "
                                                      "test_auc double, recency_auc double")
