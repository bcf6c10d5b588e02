"""Exact nearest-vector search by inner product, with bounds from segment means and deviations.

A vector cut into segments has, in each, a mean and a deviation from it.  From these alone follows a lower
bound on the distance of two vectors, and so an upper bound on their inner product.  Few segments
give a cheap, loose bound, more a tighter one; only vectors that pass both are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import python_tasks

# Numbers of segments, coarse to fine.
RESOLUTIONS = (4, 16)
VECTORS_IN_BLOCK = 4096
QUERIES_IN_BLOCK = 1024
SCALE = 1024

_BLOCK = "size int, block bigint, ids binary, vectors binary"


def _blocks(df: DataFrame, rows: int) -> DataFrame:
    """Vectors of one length together as matrices of whole numbers; vectors with missing or non-finite parts are left out."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        held: dict[int, list[tuple[int, np.ndarray]]] = {}
        number = TaskContext.get().partitionId() << 32

        def block(size: int) -> pa.RecordBatch:
            nonlocal number
            ids, vectors = zip(*held.pop(size))
            number += 1
            return pa.RecordBatch.from_pylist([{"size": size, "block": number, "ids": np.array(ids, np.int64).tobytes(),
                                                "vectors": np.stack(vectors).tobytes()}], schema=schema)

        for batch in batches:
            for vec_id, parts in zip(batch.column(0).to_pylist(), batch.column(1)):
                if vec_id is None or not parts.is_valid or parts.values.null_count:
                    continue
                vector = np.floor(SCALE * parts.values.to_numpy(zero_copy_only=False).astype(np.float64))
                if np.isfinite(vector).all():
                    same = held.setdefault(len(vector), [])
                    same.append((vec_id, vector))
                    if len(same) == rows:
                        yield block(len(vector))
        for size in list(held):
            yield block(size)

    schema = pa.schema([("size", pa.int32()), ("block", pa.int64()), ("ids", pa.binary()), ("vectors", pa.binary())])
    return df.mapInArrow(packed, _BLOCK)


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each row's segments, scaled so that the product of two rows bounds their inner product."""
    columns = []
    for part in np.array_split(vectors, min(segments, max(1, vectors.shape[1])), axis=1):
        mean = part.mean(axis=1) if part.shape[1] else np.zeros(len(part))
        columns += [mean * np.sqrt(part.shape[1]), np.sqrt(np.square(part - mean[:, None]).sum(axis=1))]
    return np.stack(columns, axis=1)


class Best:
    """The k best vectors of each query of one block so far; ties go to the smaller id."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.statistics = [segment_statistics(queries, n) for n in RESOLUTIONS]
        self.found = [(np.empty(0, np.int64), np.empty(0)) for _ in ids]

    def meet(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        coarse, *finer = [segment_statistics(vectors, n) for n in RESOLUTIONS]
        bounds = self.statistics[0] @ coarse.T
        for i, query in enumerate(self.queries):
            known, scores = self.found[i]
            left = np.arange(len(ids))
            if len(known) == self.k:
                least = scores[-1] - 1 - 1e-9 * abs(scores[-1])  # rounding must not cost a tie
                left = np.flatnonzero(bounds[i] >= least)
                for own, theirs in zip(self.statistics[1:], finer):
                    left = left[theirs[left] @ own[i] >= least]
            left = left[ids[left] != self.ids[i]]
            known, scores = np.concatenate([known, ids[left]]), np.concatenate([scores, vectors[left] @ query])
            best = np.lexsort((known, -scores))[:self.k]
            self.found[i] = known[best], scores[best]

    def batch(self) -> pa.RecordBatch:
        counts = [len(known) for known, _ in self.found]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(self.ids, counts)), pa.array(np.concatenate([known for known, _ in self.found])),
             pa.array(np.concatenate([scores for _, scores in self.found]).astype(np.int64))], names=["query_id", "vec_id", "score"])


def nearest(df: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's k best other vectors.

    ``df`` has ``vec_id`` and ``embedding``.  Components count as whole 1024ths, rounded down, and the score
    is their inner product, exact below 2 ** 53.  Blocks of queries meet blocks of vectors of the same length.
    Rows without an id or with an unusable vector take no part; repeated rows each do.
    """
    spark = df.sparkSession
    python_tasks(spark)
    slots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = df.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"))
    vectors = _blocks(rows, VECTORS_IN_BLOCK).withColumn("slot", F.pmod(F.xxhash64("block"), F.lit(slots)))
    queries = (_blocks(rows.where(is_query).coalesce(slots), QUERIES_IN_BLOCK)
               .select("size", F.col("block").alias("query_block"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"),
                       F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(slots - 1).cast("bigint"))).alias("slot")))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, best = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["query_block"] != last:
                    if best:
                        yield best.batch()
                    last, best = row["query_block"], Best(np.frombuffer(row["query_ids"], np.int64),
                                                          np.frombuffer(row["queries"]).reshape(-1, row["size"]), k)
                best.meet(np.frombuffer(row["ids"], np.int64), np.frombuffer(row["vectors"]).reshape(-1, row["size"]))
        if best:
            yield best.batch()

    met = vectors.join(queries, ["size", "slot"]).sortWithinPartitions("query_block", "block")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (met.mapInArrow(searched, "query_id bigint, vec_id bigint, score bigint")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return nearest(spark.read.parquet(f"{base_dir.rstrip('/')}/embeddings.parquet"), F.col("vec_id") % 100 == 0, 10)
