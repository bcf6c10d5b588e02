"""SimHash fingerprints of whole texts, and a search for all fingerprints within a Hamming radius."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import staged

BITS = 128
# Fingerprints that differ in at most so many bits are near.  That finds about six in ten copies with one changed
# word; a wider radius finds more, but needs more tables with shorter keys.
RADIUS = 5
# So many blocks of bits make up the key of a table.
JOINED = 2
# The votes of a term weigh as much as it has bytes, up to this many: longer terms are rarer.
HEAVIEST = 32
# Two counters lie in each bigint, 32 bits apart, so that one sum counts the votes on two bits.
_PAIR = (1 << 32) | 1
_WORDS = ("high", "low")


def fingerprint(df: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """The ``keys`` of each row with the two 64-bit halves, ``high`` and ``low``, of its text's SimHash.

    Terms are pairs of neighbouring words.  Each occurrence hashes to 128 bits and votes, by its weight,
    for the ones among them; a bit is set when it has more than half of all votes.  Equal texts get equal
    fingerprints, and a null, empty or blank text gets zeros.  Rows that agree in all ``keys`` are taken
    as one text.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    pairs = F.arrays_zip(F.col("_words").alias("a"), F.slice("_words", 2, F.size("_words") + 1).alias("b"))
    terms = (df.select(*keys, words.alias("_words"))
             .select(*keys, F.explode_outer(pairs).alias("_pair"))
             .select(*keys, F.when(F.col("_pair").isNotNull(), F.struct(
                 F.xxhash64(F.lit(0), "_pair.a", "_pair.b").alias("high"),
                 F.xxhash64(F.lit(1), "_pair.a", "_pair.b").alias("low"),
                 F.least(F.octet_length("_pair.a") + F.coalesce(F.octet_length("_pair.b"), F.lit(0)),
                         F.lit(HEAVIEST)).cast("bigint").alias("weight"))).alias("_term")))
    votes = [F.sum(F.shiftrightunsigned(f"_term.{half}", bit).bitwiseAND(F.lit(_PAIR)) * F.col("_term.weight"))
             .alias(f"_{half}{bit}") for half in _WORDS for bit in range(32)]
    counted = terms.groupBy(*keys).agg(F.sum("_term.weight").alias("_all"), *votes)

    def half_of(half: str) -> Column:
        value = F.lit(0).cast("bigint")
        for bit in range(32):
            counters = F.col(f"_{half}{bit}")
            for shift, ones in ((bit, counters.bitwiseAND(F.lit((1 << 32) - 1))),
                                (bit + 32, F.shiftrightunsigned(counters, 32))):
                place = 1 << shift if shift < 63 else -(1 << 63)
                value = value.bitwiseOR(F.when(2 * ones > F.col("_all"), F.lit(place)).otherwise(F.lit(0).cast("bigint")))
        return value

    return counted.select(*keys, half_of("high").alias("high"), half_of("low").alias("low"))


def distance(a: str, b: str) -> Column:
    """Bits in which two fingerprints, structs of ``high`` and ``low``, differ."""
    return sum((F.bit_count(F.col(f"{a}.{half}").bitwiseXOR(F.col(f"{b}.{half}"))) for half in _WORDS), F.lit(0))


def likeness(a: str, b: str) -> Column:
    return 1 - distance(a, b) / F.lit(float(BITS))


def near_fingerprints(queries: DataFrame, table: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All pairs (``query``, ``found``) of distinct fingerprints within the radius.

    Both tables have ``high`` and ``low``.  The bits are cut in ``radius + JOINED`` blocks, so two near
    fingerprints share at least ``JOINED`` of them.  Each fingerprint stands in one table for each choice of that
    many blocks, with these permuted to the front as its key, and only rows with equal keys are compared.  The
    joined keys are long enough to tell billions of fingerprints apart.  A pair that meets in several tables
    counts in the one of its first shared blocks.  A null fingerprint is near nothing.
    """
    n = radius + JOINED
    cuts = [round(i * BITS / n) for i in range(n + 1)]

    def block(fp: str, start: int, stop: int) -> Column:
        """Bits start to stop of the 128, the high half first; a block may cross the halves."""
        parts = []
        for half, at in (("high", 0), ("low", 64)):
            a, b = max(start - at, 0), min(stop - at, 64)
            if a < b:
                parts.append(F.shiftrightunsigned(F.shiftleft(f"{fp}.{half}", a), 64 - (b - a)))
        return parts[0] if len(parts) == 1 else F.shiftleft(parts[0], stop - 64).bitwiseOR(parts[1])

    def permuted(df: DataFrame, name: str) -> DataFrame:
        fps = df.where(F.col("high").isNotNull() & F.col("low").isNotNull()).select("high", "low").distinct()
        fps = fps.select(F.struct("high", "low").alias(name))
        fps = fps.select(name, F.array(*[block(name, a, b) for a, b in zip(cuts, cuts[1:])]).alias("blocks"))
        # A table's number has a one for each of its blocks.
        keys = [F.struct(F.lit(sum(1 << i for i in chosen)).alias("table"), F.xxhash64(*[F.get("blocks", F.lit(i)) for i in chosen]).alias("key"))
                for chosen in combinations(range(n), JOINED)]
        return fps.select(name, F.inline(F.array(*keys)))

    shared = sum((F.when(block("query", a, b) == block("found", a, b), 1 << i).otherwise(0)
                  for i, (a, b) in enumerate(zip(cuts, cuts[1:]))), F.lit(0))
    # The pair's own table: its number and the later shared blocks make up all shared ones.
    later = F.col("shared").bitwiseAND(F.bitwise_not(F.col("table")))
    return (permuted(queries, "query").join(permuted(table, "found"), ["table", "key"])
            .where(distance("query", "found") <= radius).withColumn("shared", shared)
            .where((F.col("shared").bitwiseAND(F.col("table")) == F.col("table")) & ((later == 0) | (later.bitwiseAND(-later) > F.col("table"))))
            .select("query", "found"))


def text_of(fp: str) -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(*[F.lpad(F.hex(f"{fp}.{half}"), 16, "0") for half in _WORDS]))


def compared_versions(versions: DataFrame, keys: list[str]) -> DataFrame:
    """Fingerprint documents and an edited version of each, to see how far edits and other texts lie apart.

    ``versions`` holds two rows a document, with its ``text`` on ``side`` 0 and the edited one on side 1.  Documents
    follow each other by ``place`` in their ``part``; one marked ``copy`` ends its part and only serves as the next
    one there.  Returns the ``keys`` of each document that is no copy, the fingerprints, and the shares of bits that
    agree with the edited version's (``near_edited``) and the next document's (``near_next``).  ``edited_found``
    counts the distinct fingerprints of documents within the radius of the edited one, and ``near_found`` the other
    ones within that of the document's own.
    """
    prints = (fingerprint(versions, ["part", "place", "copy", "side", *keys]).withColumn("own", F.struct("high", "low")))
    order = Window.partitionBy("part").orderBy("place", "side")
    rows = staged(prints.select("side", "copy", *keys, "own", F.lead("own", 1).over(order).alias("edited"),
                                F.lead("own", 2).over(order).alias("next"))
                  .where((F.col("side") == 0) & ~F.col("copy")), "fingerprints")
    found = staged(near_fingerprints(rows.select("edited.*").union(rows.select("own.*")), rows.select("own.*"))
                   .groupBy("query").agg(F.count("*").alias("found")), "near-counts")
    return rows.join(found.toDF("edited", "edited_found"), "edited", "left").join(found.toDF("own", "own_found"), "own").select(
        *keys, text_of("own").alias("fingerprint"),
        text_of("edited").alias("edited_fingerprint"), likeness("own", "edited").alias("near_edited"),
        likeness("own", "next").alias("near_next"), F.coalesce("edited_found", F.lit(0)).alias("edited_found"),
        (F.col("own_found") - 1).alias("near_found"))
