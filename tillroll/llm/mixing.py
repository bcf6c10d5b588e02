"""Mixing the documents of several sources so that each gives its target number of words."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import documents, staged

# Sources weigh these in turn, in the order of their names.
WEIGHTS = (3, 1, 2)
# The mix has so many words for each word of the corpus, and takes no source more than MOST_REPEATS times.
SHARE = 1.5
MOST_REPEATS = 2
# About so many documents settle among themselves before what is left moves up the tree.
GROUP = 64


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
            most: float = MOST_REPEATS) -> DataFrame:
    """One row for each source: ``source``, its rows ``n``, ``source_size`` and ``target``.

    Sources share ``share`` times all words by weight.  One whose share exceeds ``most`` times its own
    words stops there, and the others share the excess.  With the sources ordered by how soon they fill,
    the level at which the rest stands follows from running totals.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    weighed = sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights)))
    everything, fill = Window.partitionBy(), Window.orderBy("full_at", "source")
    filled = (weighed.withColumn("most", most * F.col("source_size")).withColumn("full_at", F.col("most") / F.col("weight"))
              .withColumn("left", share * F.sum("source_size").over(everything) + F.col("most") - F.sum("most").over(fill.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("level", F.col("left") / F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))))
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "source", "level"))).over(everything)["level"]
    return filled.select("source", "n", "source_size",
                         F.least("most", F.coalesce(level, F.lit(float("inf"))) * F.col("weight")).alias("target"))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), 0)


def _meet(state: Column, b: Column) -> Column:
    """One pivotal step: words move between the waiting document and the next one until one of them is
    taken whole or not at all.  The expected share of both, and their words together, stay as they are."""
    a = state["waiting"]

    def moved(m: Column) -> Column:
        rise = b["chance"] * (F.least(m["a_room"], m["b_words"]) + F.least(m["a_words"], m["b_room"])) < F.least(m["a_words"], m["b_room"])
        return _let(F.struct(
            rise.alias("rise"),
            F.when(rise, m["a_room"] <= m["b_words"]).otherwise(m["a_words"] <= m["b_room"]).alias("a_settles"),
            F.when(rise, F.least(m["a_room"], m["b_words"])).otherwise(-F.least(m["a_words"], m["b_room"])).alias("words")), settled)

    def settled(m: Column) -> Column:
        def with_share(unit: Column, share: Column) -> Column:
            return F.struct(unit["row"].alias("row"), unit["size"].alias("size"), unit["chance"].alias("chance"),
                            F.greatest(F.lit(0.0), F.least(F.lit(1.0), share)).alias("share"))

        def one_if(condition: Column) -> Column:
            return F.when(condition, F.lit(1.0)).otherwise(F.lit(0.0))

        return F.when(m["a_settles"], F.struct(
            with_share(b, b["share"] - m["words"] / b["size"]).alias("waiting"),
            F.concat(state["settled"], F.array(with_share(a, one_if(m["rise"])))).alias("settled"))).otherwise(F.struct(
                with_share(a, a["share"] + m["words"] / a["size"]).alias("waiting"),
                F.concat(state["settled"], F.array(with_share(b, one_if(~m["rise"])))).alias("settled")))

    return _let(F.struct((a["size"] * a["share"]).alias("a_words"), (a["size"] * (1 - a["share"])).alias("a_room"),
                         (b["size"] * b["share"]).alias("b_words"), (b["size"] * (1 - b["share"])).alias("b_room")), moved)


def _round_groups(units: DataFrame, level: int) -> DataFrame:
    """Settle the documents of each small group but one, which waits for the next level.

    The longest come first, so that short ones are left to even out the rest.
    """
    chance = F.xxhash64(F.lit(level), "row") / F.lit(2.0 ** 64) + 0.5
    group = F.pmod(F.xxhash64(F.lit(-1 - level), "row"), F.ceil(F.col("n") / GROUP))
    listed = (units.groupBy("source", "n", group.alias("group"))
              .agg(F.array_sort(F.collect_list(F.struct((-F.col("size")).alias("rank"), chance.alias("chance"), "row", "size", "share"))).alias("units")))
    units_in_order = F.transform("units", lambda u: F.struct(u["row"].alias("row"), u["size"].alias("size"),
                                                             u["chance"].alias("chance"), u["share"].alias("share")))
    start = F.struct(F.get("units", F.lit(0)).alias("waiting"), F.slice("units", 1, 0).alias("settled"))
    rounded = (listed.withColumn("units", units_in_order)
               .select("source", "n", F.aggregate(F.slice("units", 2, F.size("units")), start, _meet).alias("done")))
    marked = F.concat(F.transform("done.settled", lambda u: F.struct(u.alias("unit"), F.lit(False).alias("waits"))),
                      F.array(F.struct(F.col("done.waiting").alias("unit"), F.lit(True).alias("waits"))))
    return (rounded.select("source", F.ceil(F.col("n") / GROUP).alias("n"), F.explode(marked).alias("u"))
            .select("source", "n", "u.unit.row", "u.unit.size", "u.unit.share", "u.waits"))


def mix(sizes: DataFrame, **shares) -> DataFrame:
    """How often the mix takes each row of ``doc_id, source, size``: the same columns, ``repeat`` (the number
    of the row among equal ones), ``source_size``, ``target`` and ``copies``.

    A source with a target of 1.3 times its words takes each document once and about three tenths of
    them twice.  Which ones is settled by pivotal rounding in words: documents meet in small groups, what a
    group leaves open meets again on the next level of the tree, and the last document of each source is
    taken if that comes nearer to the target.  So a source misses it by half a document at most.  Chances come from hashes of the rows,
    so a rerun decides alike.  Documents without words are not taken.  ``shares`` are those of :func:`targets`.
    """
    sizes = sizes.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("bigint").alias("size"))
    most = sizes.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    goals = targets(sizes, **shares).withColumnRenamed("source", "of")
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (sizes.groupBy("doc_id", "source", "size").agg(F.count("*").cast("int").alias("same"))
            .withColumn("repeat", F.explode(F.sequence(F.lit(1), "same")))
            .join(goals, F.col("source").eqNullSafe(F.col("of"))).withColumn("whole", F.floor(rate))
            .select("source", "n", F.struct("doc_id", "repeat", "size", "source_size", "target", "whole").alias("row"),
                    F.col("size").cast("double").alias("size"), (rate - F.col("whole")).alias("share")))
    decided = [rows.where(F.col("share") == 0).select("source", "row", "share")]
    units, level = rows.where(F.col("share") > 0), 0
    while most > 0:  # the source with the most documents settles last, with all that are open in one group
        done = staged(_round_groups(units, level), "mix-level")
        decided.append(done.where(~F.col("waits")).select("source", "row", "share"))
        units, level, most = done.where("waits").drop("waits"), level + 1, -(-most // GROUP) if most > GROUP else 0
    decided.append(units.select("source", "row", F.when(F.col("share") >= 0.5, 1.0).otherwise(0.0).alias("share")))
    every = decided[0]
    for more in decided[1:]:
        every = every.unionByName(more)
    return every.select("row.doc_id", "source", "row.size", "row.repeat", "row.source_size", "row.target",
                        (F.col("row.whole") + F.col("share").cast("bigint")).alias("copies"))


def document_sizes(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", word_count("text").alias("size"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document the training mix takes, repeats counted."""
    sizes = staged(document_sizes(documents(spark, base_dir)), "document-sizes")
    return mix(sizes).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
