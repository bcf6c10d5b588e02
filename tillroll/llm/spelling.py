"""Spelling variants of frequent words, found in sorted lists of the vocabulary.

Two words that differ by one edit agree in the first half of the shorter one or in the rest of it, counted from
the end.  So words are grouped by half, forwards and backwards, and each group is sorted.  A scan of a sorted
group carries the edit matrix along: consecutive words share the rows of their common prefix, a row keeps only the three
cells around the diagonal, and where all cells exceed one edit every word with that prefix is skipped.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import discard, python_tasks, staged

SHORTEST_WORD = 6
LEAST_COUNT = 5
# A word is a variant of a near one that occurs at least so many times as often.
FREQUENCY_RATIO = 5
# A task passes its word counts on when it holds so many.
COUNTED_AT_ONCE = 500_000
# Long texts are searched in parts of about so many characters.
PART_CHARS = 1 << 20
PAIRS_AT_ONCE = 50_000

PAIR_SCHEMA = "word string, n bigint, near string, near_n bigint"

_words = re.compile(r"[a-zÀ-ÿ]+").findall
_BETWEEN_WORDS = re.compile(r"[^A-Za-zÀ-ÿ]")


def words_of(text: str) -> Iterator[list[str]]:
    """The letter runs of a text with A-Z lower-cased, part by part."""
    at = 0
    while at < len(text):
        cut = _BETWEEN_WORDS.search(text, at + PART_CHARS)
        end = cut.end() if cut else len(text)
        yield _words(text[at:end].encode("utf-8", "replace").lower().decode())
        at = end


def word_counts(df: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts.  Null and empty texts have no words; repeated rows count each."""
    python_tasks(df.sparkSession)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def passed_on() -> pa.RecordBatch:
            words = pa.array(counts.keys(), pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for value in batch.column(0):
                for words in words_of(value.as_py() or ""):
                    counts.update(words)
                    if len(counts) >= COUNTED_AT_ONCE:
                        yield passed_on()
                        counts.clear()
        yield passed_on()

    return (df.select(F.col(text).cast("string")).mapInArrow(counted, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")))


def near_in_group(words: list[str], shared: int) -> Iterator[tuple[int, int]]:
    """Index pairs ``(query, other)`` of the words within one edit of each other; a query is one of the shortest words.

    ``words`` are sorted and distinct, start with the same ``shared`` characters and differ in length by at most one.
    Cells of a row at depth ``d`` are the edits from the query's first ``d - 1``, ``d`` and ``d + 1`` characters to
    the first ``d`` of the list's word.
    """
    shortest = min(map(len, words))
    queries = [(i, word) for i, word in enumerate(words) if len(word) == shortest]
    # The rows of each depth down from the shared prefix, for the queries still within one edit there.
    rows = [[(i, word, 1, 0, 1) for i, word in queries]]
    at, previous = 0, ""
    while at < len(words):
        word = words[at]
        depth = shared
        while depth < len(previous) and depth < len(word) and depth - shared + 1 < len(rows) and previous[depth] == word[depth]:
            depth += 1
        del rows[depth - shared + 1:]
        while depth < len(word) and rows[-1]:
            letter, row = word[depth], []
            depth += 1
            for i, query, left, middle, right in rows[-1]:
                # new cells end at query[depth - 2], query[depth - 1] and query[depth]
                a = min(left + (query[depth - 2:depth - 1] != letter), middle + 1) if depth > 1 else depth
                b = min(middle + (query[depth - 1:depth] != letter), right + 1, a + 1)
                c = min(right + (query[depth:depth + 1] != letter), b + 1)
                if a <= 1 or b <= 1 or c <= 1:
                    row.append((i, query, a, b, c))
            rows.append(row)
        if not rows[-1]:  # no query is within one edit of this prefix: go on behind all words that have it
            at = bisect_left(words, word[:depth - 1] + chr(ord(word[depth - 1]) + 1), at)
        else:
            longer = len(word) - shortest
            for i, query, a, b, c in rows[-1]:
                if (a if longer else b) == 1:
                    yield i, at
            at += 1
        previous = word


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Every ordered pair of distinct words (``word``, ``n``) of ``vocabulary`` that differ by exactly one inserted,
    deleted or replaced character.  Words must be distinct, longer than one character and not null."""
    python_tasks(vocabulary.sparkSession)
    size = F.char_length("word")
    # A group compares words of its length with each other and with those one longer.
    grouped = vocabulary.select("word", "n", F.explode(F.array(size, size - 1)).alias("length")).where("length > 0")
    half = F.expr("length div 2")
    views = F.array(
        F.struct(F.lit(False).alias("backwards"), half.alias("shared"), F.col("word").alias("form")),
        F.struct(F.lit(True).alias("backwards"), (F.col("length") - half).alias("shared"), F.reverse("word").alias("form")))
    dealt = (grouped.select("n", "length", F.explode(views).alias("view")).select("n", "length", "view.*")
             .withColumn("start", F.expr("substring(form, 1, shared)")))
    key = ["backwards", "length", "start"]

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(batch.column(name).to_pylist() for name in (*key, "shared", "form", "n")))

        def pairs() -> Iterator[tuple]:
            for (backwards, length, _), group in groupby(rows(), key=lambda row: row[:3]):
                *_, shared, words, counts = zip(*group)
                if len(words) == 1 or min(map(len, words)) > length:
                    continue
                step = -1 if backwards else 1
                for i, j in near_in_group(words, shared[0]):
                    word, near = words[i][::step], words[j][::step]
                    if backwards and word[:length // 2] == near[:length // 2]:
                        continue  # found forwards
                    yield word, counts[i], near, counts[j]
                    if len(near) > len(word):
                        yield near, counts[j], word, counts[i]

        found = pairs()
        while block := list(islice(found, PAIRS_AT_ONCE)):
            words, n, near, near_n = zip(*block)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n, pa.int64()), pa.array(near), pa.array(near_n, pa.int64())],
                                             names=["word", "n", "near", "near_n"])

    return dealt.repartition(*key).sortWithinPartitions(*key, "form").mapInArrow(compared, PAIR_SCHEMA)


def _with_roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached from it by following ``form``.

    Each step doubles the forms followed.  A form is several times as frequent as its word, so chains are short and have an end.
    """
    roots = staged(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = staged(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                  F.col("next").isNotNull().alias("moved")), "spelling-roots")
        discard(roots)
        roots = longer.select("word", "root")
        roots.staged_at = longer.staged_at
        if longer.where("moved").isEmpty():
            return roots


def spelling_variants(df: DataFrame, text: str = "text", shortest: int = SHORTEST_WORD, least: int = LEAST_COUNT,
                      ratio: int = FREQUENCY_RATIO) -> DataFrame:
    """Each word of the texts that has ``shortest`` letters and ``least`` occurrences, and the word it is a variant of.

    ``form`` is its most frequent near word (of equally frequent ones the first in code point order) if that occurs
    ``ratio`` times as often, else null; ``root`` is where following forms ends, the word itself without a form.
    ``n``, ``n_near`` and ``form_n`` count its occurrences, its near words and its form's occurrences.  Without words the
    result is empty.
    """
    if ratio < 2:
        raise ValueError("a form must be more frequent than its variants")
    counts = word_counts(df, text).where((F.col("n") >= least) & (F.char_length("word") >= shortest))
    vocabulary = staged(counts, "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near")))
    near = (near_words(vocabulary).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.when(-F.col("best.rank") >= ratio * F.col("n"), F.col("best")).alias("best"))
            .select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.rank")).alias("form_n")))
    near = staged(near, "spelling-near-words")
    roots = _with_roots(near.where(F.col("form").isNotNull()))
    return (vocabulary.join(near, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.col("form_n").cast("bigint")))
