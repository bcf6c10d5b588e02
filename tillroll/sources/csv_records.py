"""Records of large CSV files whose quoted fields may hold line breaks, read in many tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+'
# Whole fields, then one whose closing quote is missing.
_LEFT_OPEN = rf'\A(?:{_QUOTED}"[^,]*+,|(?!")[^,]*+,)*+{_QUOTED}\z'


def _state_after(df: DataFrame, window, closed: str, opened: str) -> DataFrame:
    """Replace two flags of each row by those of all rows up to it.

    ``closed`` and ``opened`` tell whether a quoted field is open after the row if none, or one, was open before.
    Where both agree, earlier rows do not matter; from there on only the rows that swap the state count.
    """
    swaps = F.sum((F.col(closed) & ~F.col(opened)).cast("int")).over(window)
    df = df.withColumn("_swaps", swaps)
    fixed = F.last(F.when(F.col(closed) == F.col(opened), F.struct(F.col(closed).alias("open"), "_swaps")), True).over(window)
    df = df.withColumn("_fixed", fixed)
    odd = (F.col("_swaps") - F.coalesce("_fixed._swaps", F.lit(0))) % 2 == 1

    def after(start: bool) -> Column:
        return F.coalesce("_fixed.open", F.lit(start)) != odd

    return df.withColumns({closed: after(False), opened: after(True)}).drop("_swaps", "_fixed")


def records(spark: SparkSession, path) -> DataFrame:
    """Every record that is not blank, headers included: ``record``, its place (``_path``, ``_block``, ``_at``) and ``landed_at``.

    Each split of a file finds out how it would end if it started inside a quoted field and if not.  One row for
    each split then tells how it does start.  Only records of several lines are shuffled to be put together.
    As in other CSV readers, a quoted field that never ends takes in the rest of its file, which must fit in a task then.
    """
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(F.decode(F.col("value").cast("binary"), "ISO-8859-1").alias("line"), F.col("_metadata.file_path").alias("_path"),
                     F.col("_metadata.file_block_start").alias("_block"),
                     F.col("_metadata.file_modification_time").alias("landed_at"), F.monotonically_increasing_id().alias("_seq"))
             .withColumns({"_closed": F.col("line").rlike(_LEFT_OPEN), "_opened": F.concat(F.lit('"'), "line").rlike(_LEFT_OPEN)}))
    split = Window.partitionBy("_path", "_block").orderBy("_seq")
    lines = _state_after(lines.withColumn("_at", F.row_number().over(split)), split, "_closed", "_opened")
    file = Window.partitionBy("_path").orderBy("_block")  # one row for each split
    ends = lines.groupBy("_path", "_block").agg(F.max_by("_closed", "_at").alias("_closed"), F.max_by("_opened", "_at").alias("_opened"))
    starts = (_state_after(ends, file, "_closed", "_opened")
              .select("_path", "_block", F.lag("_closed", 1, False).over(file).alias("_start")))
    own = Window.partitionBy("_path", "_block").orderBy("_at")
    lines = (lines.join(starts, ["_path", "_block"])
             .withColumn("_after", F.when(F.col("_start"), F.col("_opened")).otherwise(F.col("_closed")))
             .withColumn("_before", F.coalesce(F.lag("_after").over(own), "_start")))
    single = lines.where(~F.col("_before") & ~F.col("_after")).select("line", "_path", "_block", "_at", "landed_at")
    # Lines of longer records; the first of each counts up the number that its lines share.
    parts = lines.where(F.col("_before") | F.col("_after"))
    begun = (~F.col("_before")).cast("int")
    earlier = (parts.groupBy("_path", "_block").agg(F.sum(begun).alias("_begun"))
               .select("_path", "_block", (F.sum("_begun").over(file) - F.col("_begun")).alias("_earlier")))
    parts = parts.join(earlier, ["_path", "_block"]).withColumn("_record", F.col("_earlier") + F.sum(begun).over(own))
    pieces = F.array_sort(F.collect_list(F.struct("_block", "_at", "line")))
    joined = (parts.groupBy("_path", "_record").agg(pieces.alias("_p"), F.first("landed_at").alias("landed_at"))
              .select(F.array_join("_p.line", "\n").alias("line"), "_path", F.col("_p")[0]["_block"].alias("_block"),
                      F.col("_p")[0]["_at"].alias("_at"), "landed_at"))
    record = F.regexp_replace("line", r"\r\z", "")
    return single.union(joined).withColumn("record", record).where("record != ''").drop("line")
