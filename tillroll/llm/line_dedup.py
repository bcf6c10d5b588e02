"""Removing passages that repeat across a corpus, found by overlapping windows of three lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import discard, documents, staged, with_row_keys

WINDOW = 3
# Repeated runs of fewer words stay: greetings, headings and short notices are no copied passages.
LEAST_WORDS = 30
# One document in so many is looked at to find windows that repeat so often that they must be dealt to several tasks.
SAMPLED_ONE_IN = 64
LEAST_CROWD = 100
DEALS = 64
# Words end after each of these.
_SPACES = " \t\n\x0b\x0c\r"


def words_of(text: str) -> Column:
    """The words with the white space character after each; joined, they are the text."""
    return F.split(F.coalesce(text, F.lit("")), r"(?<=[\x20\x09-\x0D])")


def _word_hashes(text: str) -> Column:
    """A hash for each of :func:`words_of`, below zero for the last word before a line break."""
    spaced = F.coalesce(text, F.lit(""))
    for space in _SPACES[1:]:
        spaced = F.replace(spaced, F.lit(space), F.lit(space + " "))

    def hashed(word: Column) -> Column:
        value = F.shiftrightunsigned(F.xxhash64(word), 1)
        return F.when(F.endswith(word, F.lit("\n")), -1 - value).otherwise(value)

    return F.transform(F.split(spaced, " "), hashed)


def _line_starts(hashes: Column) -> Column:
    """Where the lines of a text start, as places in its array of word hashes, and the number of words.

    A line ends at a line break and after each word whose hash is the least among its neighbours, one before and
    two after it.  So lines have about four words in every script and case, hardly ever more than a dozen, and a
    passage wraps alike wherever it stands.
    """

    def ends(at: Column) -> Column:
        def least(own: Column) -> Column:
            return (own < 0) | ((own <= F.get(hashes, at)) & (own <= F.get(hashes, at - 2)) & (own <= F.get(hashes, at + 1)))

        return least(F.get(hashes, at - 1))

    n = F.size(hashes)
    inner = F.when(n > 1, F.filter(F.sequence(F.lit(1), n - 1), ends)).otherwise(F.array().cast("array<int>"))
    return F.concat(F.array(F.lit(0)), inner, F.array(n))


def _windows(hashes: Column) -> Column:
    """All windows of three lines: ``first`` and ``end``, the places of their words, and ``window``, their hash."""

    def of_starts(starts: Column) -> Column:
        def one(first: Column, i: Column) -> Column:
            end = F.get(starts, i + WINDOW)
            return F.struct(first.alias("first"), end.alias("end"), F.xxhash64(F.slice(hashes, first + 1, end - first)).alias("window"))

        return F.transform(F.slice(starts, F.lit(1), F.greatest(F.size(starts) - WINDOW, F.lit(0))), one)

    return _once(_line_starts(hashes), of_starts)


def _window_rows(df: DataFrame) -> DataFrame:
    """One row for each window of each row of ``key`` and ``text``: ``key``, ``first``, ``end`` and ``window``."""
    return df.select("key", F.inline(_once(_word_hashes("text"), _windows)))


def _crowded_windows(df: DataFrame) -> DataFrame | None:
    """The windows that would fill a shuffle partition alone, judged by a sample of the documents, or None.

    They are at most as many as there are partitions.  The sample only decides how rows are dealt to tasks.
    """
    spark = df.sparkSession
    counts = staged(_window_rows(df.where(F.pmod(F.xxhash64("key"), F.lit(SAMPLED_ONE_IN)) == 0)).groupBy("window").count(), "sampled-windows")
    total = counts.agg(F.sum("count")).first()[0] or 0
    crowded = counts.where(F.col("count") > total / int(spark.conf.get("spark.sql.shuffle.partitions"))).where(F.col("count") > LEAST_CROWD)
    rows = crowded.select("window").collect()
    discard(counts)
    return spark.createDataFrame(rows, "window bigint") if rows else None


def _later_occurrences(windows: DataFrame, crowded: DataFrame | None) -> DataFrame:
    """The windows that are not the first of their kind, by key and place.

    Crowded ones are dealt to several tasks by document; the first of each task then meet once more.
    """
    order = ["key", "first"]
    if crowded is None:
        turn = F.row_number().over(Window.partitionBy("window").orderBy(*order))
        return windows.withColumn("turn", turn).where(F.col("turn") > 1)
    deal = F.when(F.col("crowded"), F.pmod(F.xxhash64("key"), F.lit(DEALS)).cast("int"))
    dealt = windows.join(F.broadcast(crowded.withColumn("crowded", F.lit(True))), "window", "left").withColumn("deal", deal).drop("crowded")
    turn = F.row_number().over(Window.partitionBy("window", "deal").orderBy(*order))
    found = staged(dealt.withColumn("turn", turn).where((F.col("turn") > 1) | F.col("deal").isNotNull()), "repeated-windows")
    firsts = found.where(F.col("turn") == 1).withColumn("turn", F.row_number().over(Window.partitionBy("window").orderBy(*order)))
    return found.unionByName(firsts).where(F.col("turn") > 1)


def repeated_runs(df: DataFrame) -> DataFrame:
    """For each document (``key``, ``text``) the runs of lines that repeat earlier ones: ``key`` and ``runs``, an ascending
    array of ``first`` and ``end``, the places of the first word and of the one after the last.

    A window is a repeat unless it is the corpus's first of its kind, by key and place.  The lines that
    a document's repeated windows cover merge into runs.
    """
    later = _later_occurrences(_window_rows(df), _crowded_windows(df)).select("key", "first", "end")
    in_order = Window.partitionBy("key").orderBy("first")
    gap = F.coalesce(F.col("first") > F.lag("end").over(in_order), F.lit(True))
    return (later.withColumn("opens", gap.cast("int")).withColumn("run", F.sum("opens").over(in_order))
            .groupBy("key", "run").agg(F.min("first").alias("first"), F.max("end").alias("end"))
            .groupBy("key").agg(F.array_sort(F.collect_list(F.struct("first", "end"))).alias("runs")))


def remove_repeated_passages(df: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The rows of ``df`` with repeated passages cut out of ``text``; the first occurrence in the corpus stays.

    Adds ``removed``, the array of passages that were cut, empty for most rows.  Runs of fewer than
    ``least_words`` words stay.  Null and short texts come back as they are.  Each row is
    a document of its own, also one without a ``doc_id`` or with that of another.  A column named ``removed`` is replaced; all others are kept.
    """
    rows = with_row_keys(df.drop("removed"), "_key")
    runs = repeated_runs(rows.select(F.col("_key").alias("key"), "text")).withColumnRenamed("key", "_key").withColumnRenamed("runs", "_runs")
    untouched = F.struct(F.col("text").alias("text"), F.array().cast("array<string>").alias("removed"))
    cut = F.when(F.col("_runs").isNull(), untouched).otherwise(_once(words_of("text"), lambda words: _without(words, F.col("_runs"), least_words)))
    # As a generated row, the new text is computed once for all that is later asked of it.
    joined = rows.join(runs, "_key", "left").withColumn("_cut", F.explode(F.array(cut)))
    return joined.select(*[F.col("_cut.text") if c == "text" else F.col(c) for c in rows.columns if c != "_key"], "_cut.removed")


def _once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), 0)


def _without(words: Column, runs: Column, least_words: int) -> Column:
    """The text of the words without the runs that are long enough, and those runs' texts."""

    def between(a: Column, b: Column) -> Column:
        return F.array_join(F.slice(words, a + 1, F.greatest(b - a, F.lit(0))), "")

    passages = F.transform(runs, lambda r: F.struct(r["first"].alias("first"), r["end"].alias("end"),
                                                    between(r["first"], r["end"]).alias("text")))
    long = F.filter(passages, lambda p: F.size(F.split(F.trim(p["text"]), r"\s+")) >= least_words)

    def kept(cuts: Column) -> Column:
        ends = F.concat(F.array(F.lit(0)), F.transform(cuts, lambda p: p["end"]))
        starts = F.concat(F.transform(cuts, lambda p: p["first"]), F.array(F.size(words)))
        text = F.array_join(F.zip_with(ends, starts, between), "")
        return F.struct(text.alias("text"), F.transform(cuts, lambda p: p["text"]).alias("removed"))

    return _once(long, kept)


def deduplicated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one, or its own beginning, already has."""
    return remove_repeated_passages(documents(spark, base_dir).select("doc_id", "text"))
