"""A quality score for documents: a factorisation machine over hashed words and the structure of the text.

Besides a weight, every feature has a short vector, and two features that occur together add the product
of their vectors.  All pairs of a text cost no more than one pass over its features, since twice their sum is
the square of the summed vectors less the sum of their squares.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import documents, python_tasks
from tillroll.llm.shingles import word_hashes

BUCKETS = 1 << 11
FACTORS = 8
# The machine learns from at most so many labelled documents, those whose ids have the least hashes.
SAMPLE_ROWS = 6000
STEPS = 300
GOOD_FROM = 0.3

# Shares of a text's bytes that are upper case, digits, or one of these marks.
_CLASSES = [range(65, 91), range(48, 58), b"!", b"?", b"#$%&*", b"|", b"@", b"<>{}=;", b".", b",", b"\n"]
_CLASS_OF = np.full(256, len(_CLASSES))
for _i, _members in enumerate(_CLASSES):
    _CLASS_OF[list(_members)] = _i
STRUCTURE = len(_CLASSES) + 6


def features(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word buckets, their values (of length 1 together), and the structure statistics of a whole text."""
    data = (text or "").encode()
    _, words = word_hashes(data)
    buckets, counts = np.unique((words & np.uint64(BUCKETS - 1)).astype(np.int64), return_counts=True)
    values = counts / np.sqrt(np.square(counts).sum()) if len(counts) else counts.astype(float)
    n, size = max(1, len(words)), max(1, len(data))
    classes = np.bincount(_CLASS_OF[np.frombuffer(data, np.uint8)], minlength=len(_CLASSES) + 1)[:-1] / size
    kinds, often = np.unique(words, return_counts=True)
    pairs = len(np.unique(words[1:] * np.uint64(3) + words[:-1])) if len(words) > 1 else 1
    shape = [np.log1p(len(words)), np.log1p(len(data)), size / n, len(kinds) / n, pairs / max(1, len(words) - 1), often.max(initial=0) / n]
    return buckets, values, np.concatenate([np.sqrt(classes), shape])


@dataclass
class FactorisationMachine:
    """``weights`` and ``vectors`` of the word buckets, then the structure statistics, which are standardised first."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray

    def score(self, text: str | None) -> float:
        """The chance, from 0 to 1, that a text is good."""
        buckets, values, structure = features(text)
        at = np.concatenate([buckets, np.arange(BUCKETS, BUCKETS + STRUCTURE)])
        x = np.concatenate([values, np.clip((structure - self.centre) / self.spread, -5, 5)])
        terms = self.vectors[at] * x[:, None]
        pairs = (np.square(terms.sum(axis=0)) - np.square(terms).sum(axis=0)).sum() / 2
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[at] @ x + pairs, -30, 30))))


def fit(rows: list[tuple[list[int], list[float], list[float]]], labels: list[int], steps: int = STEPS) -> FactorisationMachine:
    """Learn from features and 0/1 labels by gradient steps over all rows, each parameter at its own pace (Adam)."""
    structure = np.array([r[2] for r in rows]).reshape(-1, STRUCTURE)
    centre = structure.mean(axis=0) if rows else np.zeros(STRUCTURE)
    spread = (structure.std(axis=0) if rows else np.ones(STRUCTURE)) + 1e-3
    x = np.zeros((len(rows), BUCKETS + STRUCTURE), np.float32)
    for i, (buckets, values, _) in enumerate(rows):
        x[i, buckets] = values
    x[:, BUCKETS:] = np.clip((structure - centre) / spread, -5, 5)
    y, squares = np.array(labels, np.float32), np.square(x)
    random = np.random.default_rng(7)
    state = [np.zeros(1, np.float32), np.zeros(x.shape[1], np.float32), random.normal(0, 0.01, (x.shape[1], FACTORS)).astype(np.float32)]
    means, variances = [np.zeros_like(p) for p in state], [np.zeros_like(p) for p in state]
    for step in range(1, steps + 1 if rows else 1):
        bias, weights, vectors = state
        sums = x @ vectors
        raw = bias + x @ weights + (np.square(sums).sum(axis=1) - squares @ np.square(vectors).sum(axis=1)) / 2
        error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - y) / len(y)
        gradients = [error.sum(keepdims=True), x.T @ error + 1e-4 * weights,
                     x.T @ (error[:, None] * sums) - vectors * (squares.T @ error)[:, None] + 1e-3 * vectors]
        for p, g, m, v in zip(state, gradients, means, variances):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= 0.02 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return FactorisationMachine(float(state[0][0]), state[1], state[2], centre, spread)


def held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of the ids that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> FactorisationMachine:
    """Fit on labelled documents (``doc_id``, ``quality`` 0 or 1) that are not held out."""
    python_tasks(docs.sparkSession)
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
    sample = usable.groupBy("doc_id").agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(text) for text in batch.column("text").to_pylist()]
            columns = [pa.array([f[i].tolist() for f in found], kind) for i, kind in
                       enumerate((pa.list_(pa.int64()), pa.list_(pa.float64()), pa.list_(pa.float64())))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), *columns],
                                             names=["doc_id", "quality", "buckets", "values", "structure"])

    rows = (docs.select(F.col("doc_id").cast("bigint"), "text").join(F.broadcast(sample), "doc_id")
            .select("doc_id", F.col("quality").cast("int"), "text")
            .mapInArrow(described, "doc_id bigint, quality int, buckets array<bigint>, values array<double>, structure array<double>").collect())
    rows.sort(key=lambda r: (r["doc_id"], r["structure"]))  # the same sums in every run
    return fit([(r["buckets"], r["values"], r["structure"]) for r in rows], [r["quality"] for r in rows])


def score_quality(df: DataFrame, machine: FactorisationMachine) -> DataFrame:
    """All rows and columns of ``df`` with ``score``, the chance that ``text`` is good; null counts as empty.

    A column that is already named ``score`` is replaced.
    """
    spark = df.sparkSession
    python_tasks(spark)
    shared = spark.sparkContext.broadcast(machine)
    rows = df.drop("score")
    names = [*rows.columns, "score"]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = shared.value.score
        for batch in batches:
            scores = [score(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=names)

    from pyspark.sql.types import DoubleType, StructField, StructType

    return rows.mapInArrow(scored, StructType([*rows.schema.fields, StructField("score", DoubleType())]))


def quality_machine(spark: SparkSession, base_dir: str) -> FactorisationMachine:
    return train(documents(spark, base_dir), spark.read.parquet(f"{base_dir.rstrip('/')}/labels.parquet"))


def scored_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality score of every document, and whether it passes."""
    scored = score_quality(documents(spark, base_dir).select("doc_id", "text"), quality_machine(spark, base_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
