"""Reproducible stratified splits and folds, exact per class, independent of partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ranking import positions_within


def _class_sizes(df: DataFrame, label: str) -> DataFrame:
    """Rows per class (one row per class value)."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("_class_n"))


def stratified_split(df: DataFrame, label: str = "churned", key: str = "customer_id", test: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Mark exactly round(test * c) rows of each class (halves up) as ``test``, the rest ``train``.

    Rows are ordered inside their class by a seeded hash of the key (ties by
    the key), so the choice depends only on the seed and the data, never on
    how the table is partitioned.
    """
    keyed = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    ranked = positions_within(keyed, label, ["_h", key], "_pos")
    sizes = _class_sizes(df, label)
    cut = F.floor(F.lit(test) * F.col("_class_n") + F.lit(0.5))
    return (ranked.join(F.broadcast(sizes), label)
            .withColumn("split", F.when(F.col("_pos") <= cut, F.lit("test")).otherwise(F.lit("train")))
            .drop("_h", "_pos", "_class_n"))


def stratified_folds(df: DataFrame, label: str = "churned", key: str = "customer_id", k: int = 5) -> DataFrame:
    """Unshuffled stratified folds 0..k-1: inside each class, rows in key order are cut into k consecutive
    blocks whose sizes differ by at most one, larger blocks first."""
    ranked = positions_within(df, label, [key], "_pos")
    sizes = _class_sizes(df, label)
    p = F.col("_pos") - 1
    q = F.floor(F.col("_class_n") / k)
    r = F.col("_class_n") - q * k
    big = r * (q + 1)
    fold = F.when(p < big, F.floor(p / (q + 1))).otherwise(r + F.floor((p - big) / q))
    return (ranked.join(F.broadcast(sizes), label).withColumn("fold", fold.cast("int"))
            .drop("_pos", "_class_n"))


def standardize(df: DataFrame, columns: list[str], fit_rows: DataFrame | None = None) -> tuple[DataFrame, dict]:
    """Z-score ``columns`` with the mean and population standard deviation of ``fit_rows`` (default: all rows).

    A zero deviation is replaced by 1.  The statistics are one aggregate row,
    returned so a model can be saved with its scaler.
    """
    src = fit_rows if fit_rows is not None else df
    aggs = []
    for c in columns:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"{c}__mean"), F.stddev_pop(F.col(c).cast("double")).alias(f"{c}__std")]
    row = src.agg(*aggs).first()
    stats = {}
    for c in columns:
        std = row[f"{c}__std"]
        stats[c] = (row[f"{c}__mean"], std if std else 1.0)
    scaled = df.withColumns({c: (F.col(c).cast("double") - F.lit(m)) / F.lit(s) for c, (m, s) in stats.items()})
    return scaled, stats
