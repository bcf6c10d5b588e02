"""Exact global ranks without a single-partition window.

A window with no ``partitionBy`` moves every row into one task.  Instead the
rows are range-partitioned on the sort key, sorted inside each partition and
numbered locally; the per-partition row counts (one small row per partition)
give each partition's starting offset.  The numbered data is checkpointed to
the shared checkpoint folder so the range boundaries and local numbers stay
fixed if tasks are retried after an executor loss.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.session import ensure_checkpoint_dir, ship_package

_LOCAL_BITS = (1 << 33) - 1  # monotonically_increasing_id keeps the in-partition record number in its low 33 bits


def _sort_cols(order_cols):
    return [F.col(c) if isinstance(c, str) else c for c in order_cols]


def global_positions(df: DataFrame, order_cols, name: str = "position",
                     num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the exact 1-based position of each row in ascending ``order_cols`` order.

    ``order_cols`` should form a unique key so positions are deterministic.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = _sort_cols(order_cols)
    numbered = (df.repartitionByRange(n, *cols)
                .sortWithinPartitions(*cols)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_BITS))))
    numbered = numbered.checkpoint(eager=True)
    counts = dict(numbered.groupBy("_pid").count().collect())  # one row per partition
    sizes = [counts.get(p, 0) for p in range(n)]
    starts = [0] + list(accumulate(sizes))[:-1]
    offset = F.element_at(F.array(*[F.lit(s) for s in starts]).cast("array<bigint>"), F.col("_pid") + 1)
    return numbered.withColumn(name, offset + F.col("_local") + 1).drop("_pid", "_local")


def positions_within(df: DataFrame, group_col: str, order_cols, name: str = "position") -> DataFrame:
    """1-based position of each row inside its ``group_col`` group, ordered by ``order_cols``.

    Groups may be huge (a class holding half the rows), so this ranks globally
    by (group, order) and subtracts the group's starting offset instead of
    using a window partitioned by the group.
    """
    ranked = global_positions(df, [group_col, *order_cols], "_gpos")
    starts = ranked.groupBy(group_col).agg(F.min("_gpos").alias("_gstart"))
    return (ranked.join(starts, group_col, "inner")
            .withColumn(name, F.col("_gpos") - F.col("_gstart") + 1)
            .drop("_gpos", "_gstart"))


def min_rank(df: DataFrame, value_col: str, tiebreak_col: str, name: str = "rank") -> DataFrame:
    """Rank by ``value_col`` ascending with ties sharing the lowest rank (SQL ``RANK``)."""
    ranked = global_positions(df, [value_col, tiebreak_col], "_pos")
    firsts = ranked.groupBy(value_col).agg(F.min("_pos").alias(name))
    return ranked.join(firsts, value_col, "inner").drop("_pos")


def quantile_bin(rank: Column, n: Column, q: int = 5) -> Column:
    """Right-closed quantile bin 1..q of a 1-based rank among n rows: max(1, ceil(q(r-1)/(n-1))).

    Computed in integers, so bin edges carry no floating-point error; a single
    row gets bin 1.
    """
    r = rank.cast("bigint")
    m = n.cast("bigint")
    value = F.greatest(F.lit(1).cast("bigint"), F.floor((F.lit(q) * (r - 1) + m - 2) / (m - 1)).cast("bigint"))
    return F.when(m <= 1, F.lit(1)).otherwise(value).cast("int")


def running_totals(df: DataFrame, order_cols, value_cols: list[str], prefix: str = "cum_",
                   num_partitions: int | None = None) -> DataFrame:
    """Inclusive running sums of ``value_cols`` in ``order_cols`` order, over the whole table.

    Rows are range-partitioned and sorted on the order, each partition sums its
    rows cumulatively in Arrow batches (no shuffle), and the totals of earlier
    partitions (one small row per partition) are added as offsets.
    """
    import pandas as pd

    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = _sort_cols(order_cols)
    ranged = (df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
              .withColumn("_pid", F.spark_partition_id())).checkpoint(eager=True)
    totals = {r["_pid"]: [r[c] or 0 for c in value_cols]
              for r in ranged.groupBy("_pid").agg(*[F.sum(c).alias(c) for c in value_cols]).collect()}
    offsets, running = {}, [0] * len(value_cols)
    for p in range(n):
        offsets[p] = list(running)
        running = [a + b for a, b in zip(running, totals.get(p, [0] * len(value_cols)))]
    cum_names = [prefix + c for c in value_cols]
    out_schema = T.StructType(list(ranged.schema.fields) + [T.StructField(c, T.DoubleType()) for c in cum_names])

    def cumulate(batches):
        carried = None
        for pdf in batches:
            if pdf.empty:
                continue
            pid = int(pdf["_pid"].iloc[0])
            if carried is None:
                carried = [float(v) for v in offsets.get(pid, [0] * len(value_cols))]
            for i, c in enumerate(value_cols):
                s = pdf[c].fillna(0).astype("float64").cumsum() + carried[i]
                pdf[cum_names[i]] = s
                carried[i] = float(s.iloc[-1])
            yield pd.DataFrame(pdf)

    return ranged.mapInPandas(cumulate, out_schema).drop("_pid")


def rank_by_counts(df: DataFrame, value_col: str, name: str = "rank") -> DataFrame:
    """SQL ``RANK`` by ``value_col`` ascending for a column with few distinct values (days, counts).

    Rows are counted per distinct value, ranks come from a running count over
    that small table, and the ranks are joined back (broadcast when small, as
    decided at run time).  Use :func:`min_rank` when distinct values can be
    as many as rows.
    """
    per_value = df.groupBy(value_col).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_value.select(value_col, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).alias(name))
    return df.join(ranks, value_col, "inner")
