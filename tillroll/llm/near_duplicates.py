"""Near-duplicate documents: groups linked by a Jaccard similarity of 0.8 or more between shingle sets.

The join works on distinct shingle sets, so exact copies cost nothing.  Each set's shingles are put in one
order for the whole corpus, rare ones first.  Two similar sets must then share at least one shingle in
a short prefix, or k of them in a prefix that is k - 1 longer; sets with frequent shingles take longer
prefixes and ask for more.  Candidates are compared shingle by shingle.

Large groups of similar texts are never compared pair by pair.  First each set meets only the hubs of the
shingles it shares; what is similar joins one component.  After some such rounds with other hubs, only
pairs from different components are left to compare, and all of those are.  A set meets several hubs, and is
compared with the one that it shares most with.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import discard, documents, python_tasks, staged
from tillroll.llm.shingles import shingle_sets

# Similar means: 100 * shared >= PERCENT * all shingles of both.
PERCENT = 80
# Shingles are counted in so many counters, chosen by their hash: enough to tell frequent from rare ones.
COUNTERS = 1 << 18
# The longest prefix asks for so many shared shingles.
MOST_SHARED = 4
# Sets go on meeting new hubs while at least this share of them finds a similar one.
WORTHWHILE = 0.05
# A shingle has so many hubs at most, sets chosen by their hash.
HUBS = 16
# The texts for so many comparisons are found by a broadcast list of their ids, more by a shuffle.
BROADCAST_IDS = 1_000_000


def least_shared(n: np.ndarray) -> np.ndarray:
    """The fewest shingles that a set of n shares with any similar one."""
    return -(-n * PERCENT // 100)


def set_id(shingles: np.ndarray) -> int | None:
    """A 64-bit name of a set; equal sets have equal names."""
    if not len(shingles):
        return None
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _sets_of(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set`` of every document, and for each task a row with its shingle counts."""

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, counts = ["doc_id", "n_shingles", "set", "counts"], np.zeros(COUNTERS, np.int64)
        for batch in batches:
            sizes, ids = [], []
            for shingles in shingle_sets(batch.column(1).to_pylist()):
                np.add.at(counts, shingles & np.uint64(COUNTERS - 1), 1)
                sizes.append(len(shingles))
                ids.append(set_id(shingles))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                                              pa.nulls(len(ids), pa.binary())], names=names)
        yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64())] * 3 + [pa.array([counts.tobytes()], pa.binary())], names=names)

    return docs.mapInArrow(described, "doc_id bigint, n_shingles bigint, set bigint, counts binary")


def _total_counts(rows: DataFrame) -> np.ndarray:
    """The sum of all tasks' counters; a few partial sums of fixed size reach the driver."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for counts in batch.column(0):
                total += np.frombuffer(counts.as_py(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["counts"])

    parts = rows.where(F.col("counts").isNotNull()).select("counts").coalesce(16).mapInArrow(summed, "counts binary").collect()
    return sum((np.frombuffer(row[0], np.int64) for row in parts), np.zeros(COUNTERS, np.int64))


def _prefixes(docs: DataFrame, counts) -> DataFrame:
    """The prefix shingles of every text: ``shingle``, its place ``at`` in the order, from 1, the ``set``, its size ``n``
    and the number ``asks`` of shared ones."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = counts.value
        usual = often.mean() + 4 * math.sqrt(often.mean()) + 1
        for batch in batches:
            parts, ids, sizes, asked = [], [], [], []
            for shingles in shingle_sets(batch.column(0).to_pylist()):
                n = len(shingles)
                if not n:
                    continue
                count = often[shingles & np.uint64(COUNTERS - 1)]
                order = np.lexsort((shingles, count))
                shortest, least = n - int(least_shared(n)) + 1, int(least_shared(n))
                # Expected partners through frequent shingles; each further shared one is asked for at a tenfold cost.
                partners = np.maximum(count[order[:shortest]] - usual, 0).sum()
                asks = min(least, MOST_SHARED, 1 + int(math.log10(1 + partners)))
                parts.append(shingles[order[:shortest + asks - 1]])
                ids.append(set_id(shingles))
                sizes.append(n)
                asked.append(asks)
            lengths = [len(p) for p in parts]
            columns = [np.concatenate(parts).view(np.int64) if parts else np.empty(0, np.int64)]
            columns += [np.concatenate([np.arange(1, n + 1) for n in lengths]) if parts else np.empty(0, np.int64)]
            columns += [np.repeat(np.array(x, np.int64), lengths) for x in (ids, sizes, asked)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["shingle", "at", "set", "n", "asks"])

    return docs.select("text").mapInArrow(cut, "shingle bigint, at bigint, set bigint, n bigint, asks bigint")


def _similar(docs: DataFrame, rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those pairs (``a``, ``b``) of sets that are similar.

    Only the shingles of ``b`` and, once each, those of ``a`` are shuffled, by ``a``.
    """

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, last, x = [], None, None
            for a, left, right in zip(*(batch.column(c) for c in ("a", "a_shingles", "b_shingles"))):
                if a != last:
                    last, x = a, np.frombuffer(left.as_buffer(), np.uint64)
                y = np.frombuffer(right.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= PERCENT * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = _with_shingles(docs, rows, pairs.select(F.col("a").alias("set"), F.col("a").alias("other")).distinct())
    right = _with_shingles(docs, rows, pairs.select(F.col("b").alias("set"), F.col("a").alias("other")))
    both = (right.select(F.col("other").alias("a"), F.col("set").alias("b"), F.col("shingles").alias("b_shingles"))
            .join(left.select(F.col("set").alias("a"), F.col("shingles").alias("a_shingles")), "a"))
    return both.mapInArrow(compared, "a bigint, b bigint")


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node of the edges (``a``, ``b``).

    Each round every node takes the smallest root among its neighbours and then that root's own root, so
    paths shorten by more than half.
    """
    both = staged(edges.union(edges.select("b", "a")).toDF("node", "other").distinct(), "edges")
    roots = staged(both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root")), "roots")
    while True:
        near = (both.join(roots.withColumnRenamed("node", "other"), "other").groupBy("node").agg(F.min("root").alias("near")))
        taken = roots.join(near, "node").select("node", F.col("root").alias("was"), F.least("root", "near").alias("via"))
        further = roots.select(F.col("node").alias("via"), F.col("root").alias("beyond"))
        new = staged(taken.join(further, "via").select("node", "was", F.least("via", "beyond").alias("root")), "roots")
        if new.where(F.col("was") != F.col("root")).isEmpty():
            return new.select("node", "root")
        roots = new.select("node", "root")


def near_duplicates(df: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``df`` (``doc_id``, ``text``).

    ``component_id`` is the smallest id that links reach, the document's own included.  A null, empty or
    blank text has no shingles and no links.  A row without an id joins only documents with exactly its
    shingles.  Repeated rows get the same component each.  Other columns are not read.
    """
    spark = df.sparkSession
    python_tasks(spark)
    docs = df.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    described = staged(_sets_of(docs), "shingle-sets")
    counts = spark.sparkContext.broadcast(_total_counts(described))
    rows = described.where(F.col("counts").isNull()).drop("counts")

    # Shingles that stand in the prefixes of different sets, and the sets there.
    prefixes = _prefixes(docs, counts)
    shared = staged(prefixes.groupBy("shingle").agg(F.min("set").alias("low"), F.max("set").alias("high"))
                    .where(F.col("low") != F.col("high")).select("shingle"), "repeated-shingles")
    members = staged(prefixes.join(shared, "shingle").distinct().withColumn("part", F.col("set")), "shared-shingles")
    discard(shared)
    parts = members.select("set", "part").distinct()

    turn, by_hubs = 0, True
    while True:
        mixed = (members.groupBy("shingle").agg(F.min("part").alias("low"), F.max("part").alias("high"))
                 .where(F.col("low") != F.col("high")).select("shingle"))
        left = members.join(mixed, "shingle")
        pairs = staged(_hub_pairs(left, turn) if by_hubs else _all_pairs(left), "candidates")
        links = staged(_similar(docs, rows, pairs), "links")
        found = links.count()
        if found:
            between = links
            for side in "ab":
                between = between.join(parts.toDF(side, f"part_{side}"), side)
            between = between.select(F.col("part_a").alias("a"), F.col("part_b").alias("b")).distinct()
            roots = connected(between).withColumnRenamed("node", "part")
            parts = staged(parts.join(roots, "part", "left").select("set", F.coalesce("root", "part").alias("part")), "parts")
        if not by_hubs:
            break
        if found:
            before, members = members, staged(members.drop("part").join(parts, "set"), "shared-shingles")
            discard(before)
        turn, by_hubs = turn + 1, found > 0 and found >= WORTHWHILE * pairs.count()

    placed = rows.join(parts, "set", "left").withColumn("part", F.coalesce("part", "set"))
    smallest = placed.where(F.col("part").isNotNull()).groupBy("part").agg(F.min("doc_id").alias("component"))
    return placed.join(smallest, "part", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def _met(pairs: DataFrame) -> DataFrame:
    """The pairs of sets, from one row for each prefix shingle they share, that can be similar.

    Past the last shared one, the sets share no more than the rest of either.  So the first ones that similar
    sets share stand early enough in both to leave room for the others, and only such rows are kept.
    """
    sizes = ("set_a", "set_b", "n_a", "n_b", "asks_a", "asks_b")
    needed = F.ceil((F.col("n_a") + F.col("n_b")) * PERCENT / (100 + PERCENT))
    rest = F.least(F.col("n_a") - F.max("at_a"), F.col("n_b") - F.max("at_b"))
    room = F.least(F.col("n_a") - F.col("at_a"), F.col("n_b") - F.col("at_b")) + F.least("asks_a", "asks_b")
    return (pairs.where((100 * F.least("n_a", "n_b") >= PERCENT * F.greatest("n_a", "n_b")) & (room >= needed))
            .groupBy(*sizes).agg(F.count("*").alias("together"), rest.alias("rest"))
            .where((F.col("together") >= F.least("asks_a", "asks_b")) & (F.col("together") + F.col("rest") >= needed)))


def _sides(left: DataFrame, hubs: DataFrame) -> DataFrame:
    """Each shared shingle's sets beside its hubs of other components."""
    a, b = (df.select("shingle", *[F.col(c).alias(f"{c}_{side}") for c in ("set", "part", "n", "asks", "at")])
            for df, side in ((hubs, "a"), (left, "b")))
    return a.join(b, "shingle")


def _hub_pairs(left: DataFrame, turn: int) -> DataFrame:
    """Each set with the hub of another component that it shares most prefix shingles with.

    The first hubs are, of each size, the sets with the fewest rare shingles: among edited copies of one text
    those are nearest to all others.  Later hubs are drawn by hashes.
    """
    chance = F.xxhash64(F.lit(turn), "set")
    place = F.struct((F.col("at") / F.col("n") if turn == 0 else F.lit(0.0)).alias("rare"), chance.alias("chance"))
    slot = F.floor(4 * F.log2("n")) if turn == 0 else chance
    hubs = (left.groupBy("shingle", F.pmod(slot, F.lit(HUBS)).alias("slot"))
            .agg(F.min(F.struct(place.alias("place"), "set", "part", "n", "asks", "at")).alias("hub")).select("shingle", "hub.*"))
    met = _met(_sides(left, hubs).where(F.col("part_a") != F.col("part_b")))
    share = F.col("together") / F.greatest("n_a", "n_b")
    return met.groupBy(F.col("set_b").alias("b")).agg(F.max(F.struct(share.alias("share"), "set_a")).alias("best")).select(F.col("best.set_a").alias("a"), "b")


def _all_pairs(left: DataFrame) -> DataFrame:
    """All pairs of sets from different components that can be similar."""
    return _met(_sides(left, left).where(F.col("part_a") < F.col("part_b"))).select(F.col("set_a").alias("a"), F.col("set_b").alias("b"))


def _with_shingles(docs: DataFrame, rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``wanted`` (``set``, ``other``) with all ``shingles`` of the set, from one document that has it."""
    sources = rows.join(wanted.select("set").distinct(), "set").groupBy("set").agg(F.min("doc_id").alias("doc_id"))
    ids = staged(wanted.join(sources, "set"), "compared-ids")
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A text stands in neighbouring rows, one for each other set that its own is compared with.
            runs = [(text, len(list(same))) for text, same in groupby(batch.column("text").to_pylist())]
            found = [(set_id(s), s.tobytes(), n) for s, (_, n) in zip(shingle_sets([text for text, _ in runs]), runs)]
            ids, sets = ([f[i] for f in found for _ in range(f[2])] for i in (0, 1))
            shingled = pa.RecordBatch.from_arrays([batch.column("set"), batch.column("other"), pa.array(sets, pa.binary())],
                                                  names=["set", "other", "shingles"])
            # Repeated ids can have other texts too.
            yield shingled.filter(pc.equal(pa.array(ids, pa.int64()), batch.column("set")))

    return docs.join(ids, "doc_id").select("text", "set", "other").mapInArrow(whole, "set bigint, other bigint, shingles binary")


def document_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(documents(spark, base_dir))
