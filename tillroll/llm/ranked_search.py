"""The documents that match each of many queries best, by no-random-access search of impact-sorted lists.

Queries run in blocks.  Each block reads all texts once and keeps, for each document, how often it has the block's
terms.  Then documents are searched in shards.  A shard has one list for each term: its documents in
order of the term's impact on their scores, highest first.  A query reads its lists from the top.  What
it has read of a document is the least that its score can be; what the heads of its other lists could
add gives the most.  It reads on until each document that may still belong to the best has its final score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import LEAST_ID, discard, documents, order_key, python_tasks, staged

BEST = 10
# A block of queries has about so many bytes of text; a longer query is a block of its own.
BLOCK_BYTES = 4 << 20
# A shard closes when it has so many documents or so many entries in its lists.
SHARD_DOCUMENTS = 1 << 16
SHARD_ENTRIES = 1 << 22
# The first step of a search reads so many entries of each list, each next step twice as many as the one before.
FIRST_DEPTH = 64
PART_BYTES = 1 << 20

_terms = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+").findall
_between_terms = re.compile(rb"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]").search

COUNTS_SCHEMA = "doc_id bigint, n_terms bigint, terms array<int>, times array<bigint>"
FOUND_SCHEMA = "query bigint, item_id bigint, doc_id bigint, score bigint"


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text with A-Z lower-cased, part by part: letters and digits of ASCII, and all other characters."""
    at = 0
    while at < len(text):
        cut = _between_terms(text, at + PART_BYTES)
        end = cut.end() if cut else len(text)
        yield _terms(text[at:end].lower())
        at = end


@dataclass
class Corpus:
    """What scores need to know of all documents: how many have terms, and how many terms they have in all."""

    documents: int
    terms: int


def term_weight(corpus: Corpus, holders: int) -> int:
    """A term weighs more the fewer documents hold it."""
    return math.floor(1000 * math.log((2 * corpus.documents + 2) / (2 * holders + 1)))


def impacts(corpus: Corpus, weights: np.ndarray, times: np.ndarray, n_terms: np.ndarray) -> np.ndarray:
    """What each term adds to the score of a document of ``n_terms`` terms that has it ``times`` times."""
    length = 100 - 90 + (90 * n_terms * corpus.documents) // corpus.terms
    return weights * ((1_000_000_000 * times) // (1000 * times + 8 * length))


class Shard:
    """Some documents with their impact-sorted lists, one for each term."""

    def __init__(self, ids: np.ndarray, doc: np.ndarray, term: np.ndarray, impact: np.ndarray):
        order = np.lexsort((-impact, term))
        self.ids, self.doc, self.impact = ids, doc[order], impact[order]
        terms, starts = np.unique(term[order], return_index=True)
        self.lists = dict(zip(terms.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(term)])))

    def search(self, terms: list[int], best: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the documents that may be among the ``best``: all that reach both the score ``least``
        and the ``best``-th highest score here."""
        lists = [self.lists[t] for t in terms if t in self.lists]
        read = [start for start, _ in lists]
        low = np.zeros(len(self.ids), np.int64)
        depth = FIRST_DEPTH
        while True:
            heads = []
            for i, (_, end) in enumerate(lists):
                upto = min(read[i] + depth, end)
                low[self.doc[read[i]:upto]] += self.impact[read[i]:upto]
                read[i] = upto
                heads.append(int(self.impact[upto]) if upto < end else 0)
            depth *= 2
            bar = max(least, 1)
            if len(low) >= best:
                bar = max(bar, int(np.partition(low, -best)[-best]))
            high = low + sum(heads)
            for (start, _), upto, head in zip(lists, read, heads):
                if head:
                    high[self.doc[start:upto]] -= head
            possible = np.flatnonzero(high >= bar)
            if not any(heads) or (high[possible] == low[possible]).all():
                return self.ids[possible], low[possible]


def _best_of(ids: np.ndarray, scores: np.ndarray, best: int) -> tuple[np.ndarray, np.ndarray]:
    first = np.lexsort((ids, -scores))[:best]
    return ids[first], scores[first]


def _term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``n_terms`` of every document and how often it has each term of the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            totals, terms, times = [], [], []
            for text in batch.column(1).to_pylist():
                total, counts = 0, Counter()
                for part in terms_of(text or b""):
                    total += len(part)
                    counts.update(map(number, part))
                counts.pop(None, None)
                totals.append(total)
                terms.append(list(counts.keys()))
                times.append(list(counts.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(totals, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(times, pa.list_(pa.int64()))], names=["doc_id", "n_terms", "terms", "times"])

    return (docs.select(order_key("doc_id").alias("doc_id"), F.col("text").cast("string").cast("binary"))
            .mapInArrow(counted, COUNTS_SCHEMA))


def _search_block(docs: DataFrame, items: list[tuple[int, int, bytes]], best: int) -> DataFrame:
    """The best documents for each of some queries, those of each task apart."""
    spark = docs.sparkSession
    vocabulary: dict[bytes, int] = {}
    queries = [(query, item_id, sorted({vocabulary.setdefault(term, len(vocabulary)) for part in terms_of(text) for term in part}))
               for query, item_id, text in items]
    counts = staged(_term_counts(docs, vocabulary), "term-counts")
    totals = counts.where("n_terms > 0").agg(F.count(F.lit(1)), F.sum("n_terms")).first()
    corpus = Corpus(totals[0], totals[1] or 0)
    holders = counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect()  # at most one row for each query term
    weights = np.zeros(max(1, len(vocabulary)), np.int64)
    for term, held_by in holders:
        weights[term] = term_weight(corpus, held_by)
    shared = spark.sparkContext.broadcast((queries, weights))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
        held, n_docs, n_entries = [], 0, 0

        def shard() -> Shard:
            table = pa.Table.from_batches(held).combine_chunks()
            ids, n_terms = (table.column(i).to_numpy() for i in (0, 1))
            doc = pc.list_parent_indices(table.column(2)).to_numpy()
            term, times = (pc.list_flatten(table.column(i)).to_numpy() for i in (2, 3))
            return Shard(ids, doc, term, impacts(corpus, shared.value[1][term], times, n_terms[doc]))

        for batch in batches:
            held.append(batch)
            n_docs += batch.num_rows
            n_entries += len(batch.column(2).flatten())
            if n_docs >= SHARD_DOCUMENTS or n_entries >= SHARD_ENTRIES:
                yield shard()
                held, n_docs, n_entries = [], 0, 0
        if n_docs:
            yield shard()

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.empty(0, np.int64), np.empty(0, np.int64)
        found = [none] * len(shared.value[0])
        for shard in shards(batches):
            for i, (*_, terms) in enumerate(shared.value[0]):
                ids, scores = found[i]
                more = shard.search(terms, best, int(scores[-1]) if len(scores) == best else 0)
                found[i] = _best_of(np.concatenate([ids, more[0]]), np.concatenate([scores, more[1]]), best)
        for (query, item_id, _), (ids, scores) in zip(shared.value[0], found):
            names = [pa.array([value] * len(ids), pa.int64()) for value in (query, item_id)]
            yield pa.RecordBatch.from_arrays([*names, pa.array(ids), pa.array(scores)],
                                             names=["query", "item_id", "doc_id", "score"])

    result = staged(counts.where("size(terms) > 0").mapInArrow(searched, FOUND_SCHEMA), "ranked-in-tasks")
    discard(counts)
    return result


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, int, bytes]]]:
    """The queries, numbered, in blocks of bounded size; only one block is on the driver at a time."""
    block, size = [], 0
    for query, (item_id, text) in enumerate(items.toLocalIterator()):
        if block and size + len(text) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((query, item_id, bytes(text)))
        size += len(text)
    if block:
        yield block


def ranked_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """For each item (``item_id``, ``text``) the ``best`` documents (``doc_id``, ``text``) with the highest scores above 0.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; equal scores rank by ascending ``doc_id``, a missing
    id first.  An item or document without terms matches nothing, repeated documents rank each, and an item that
    stands twice is answered twice.  Other columns are not read.
    """
    spark = docs.sparkSession
    python_tasks(spark)
    queries = items.select(F.col("item_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary"))
    found = [_search_block(docs, block, best) for block in _blocks(queries)] or [spark.createDataFrame([], FOUND_SCHEMA)]
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("item_id", "rank", F.when(F.col("doc_id") != LEAST_ID, F.col("doc_id")).alias("doc_id"), "score"))


def documents_for_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, for a look at what the corpus gives away of the benchmark."""
    return ranked_documents(documents(spark, base_dir), spark.read.parquet(f"{base_dir.rstrip('/')}/benchmark.parquet"))
