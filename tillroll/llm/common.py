"""Helpers that several operators of this subpackage share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillroll.operators.ranking import global_positions
from tillroll.session import ensure_checkpoint_dir, ship_package, work_dir

LEAST_ID = -(1 << 63)
# With this setting Spark deletes a query's shuffle files when it ends, not when the driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Tables are cut in at most so many ranges of ids; the cut points stand in the plan.
MOST_RANGES = 8192


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")


def python_tasks(spark: SparkSession) -> None:
    """Make this package importable in tasks and bound the bytes of each Arrow batch, not only its rows."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(16 << 20))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write the rows as a table in the shared work folder and read them back: later steps and lost
    executors start from files, not from the steps before.  The shuffle files behind them go at once."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    path = work_dir(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    table.staged_at = path
    return table


def discard(table: DataFrame) -> None:
    """Delete the files of a table that :func:`staged` wrote and nothing will read again."""
    spark = table.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(table.staged_at)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def with_longs(schema: StructType, *names: str) -> StructType:
    """The schema with more bigint columns at its end."""
    return StructType([*schema.fields, *[StructField(name, LongType()) for name in names]])


def order_key(column: str) -> Column:
    """A bigint id for sorting; a missing id comes first."""
    return F.coalesce(F.col(column).cast("bigint"), F.lit(LEAST_ID))


def with_row_keys(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a bigint key of each row's own, in the order of ``doc_id``, a missing one first.

    Where every row has an id that no other has, that is the key.  Otherwise the rows are numbered by id and
    text and written, so that equal rows keep their numbers.
    """
    ids = df.select(F.col("doc_id").cast("bigint").alias("id")).groupBy("id").count()
    if ids.where(F.col("id").isNull() | (F.col("count") > 1)).isEmpty():
        return df.withColumn(name, F.col("doc_id").cast("bigint"))
    order = {"_id": order_key("doc_id"), "_hash": F.xxhash64("text"), "_at": F.monotonically_increasing_id()}
    return global_positions(df.withColumns(order), list(order), name).drop(*order)


def range_ends(df: DataFrame, key: Column, ranges: int | None = None) -> list[int]:
    """The largest key of each of some ranges that hold about as many rows each, ascending.

    Only the key column is read, and one value for each range reaches the driver.
    """
    if ranges is None:
        ranges = 8 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = max(1, min(ranges, MOST_RANGES))
    keys = df.select(key.alias("key"))
    cuts = keys.agg(F.percentile_approx("key", [i / ranges for i in range(1, ranges + 1)], 10 * ranges)).first()[0]
    if not cuts:
        return []
    rows = keys.groupBy(range_of(F.col("key"), sorted(set(cuts))).alias("range")).agg(F.max("key").alias("end")).collect()
    return sorted(row["end"] for row in rows)


def range_of(key: Column, ends: list[int]) -> Column:
    """How many of the ascending range ends lie below the key: a binary search inside the expression."""
    if not ends:
        return F.lit(0)
    steps = [1 << i for i in reversed(range(len(ends).bit_length()))]
    table = F.lit(ends).cast("array<bigint>")
    return F.aggregate(F.lit(steps), F.lit(0),
                       lambda at, step: F.when(F.get(table, at + step - 1) < key, at + step).otherwise(at))
