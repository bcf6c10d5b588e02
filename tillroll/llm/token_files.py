"""Token ids of a corpus as a compact table with access to single documents.

A token table has two parts.  ``dictionary`` is one row: a zstandard dictionary trained on id arrays, and
its hash.  ``blocks`` holds the documents in the order of their ids, some hundred to a row: the
documents' ids, their token counts, the end of each one's compressed bytes, and those bytes, each
document compressed alone with the shared dictionary.  To read one document, Spark finds its block by
``first_doc`` and ``last_doc``, and only that document's bytes are decompressed.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import documents, order_key, python_tasks, range_ends, range_of
from tillroll.llm.tokens import encoder, read_vocabulary
from tillroll.session import ensure_checkpoint_dir, work_dir

END_ID = 2
# The dictionary is trained on the first ids of so many documents, those with the least hashes.
SAMPLE_DOCUMENTS = 1000
SAMPLE_CHARS = 20_000
DICTIONARY_BYTES = 64 << 10
BLOCK_BYTES = 1 << 20
LEVEL = 3

BLOCK_SCHEMA = ("part int, first_doc bigint, last_doc bigint, tokens_before bigint, tokens bigint, dictionary string, "
                "doc_ids array<bigint>, counts array<bigint>, ends array<bigint>, data binary")


def train_dictionary(samples: list[bytes]) -> bytes:
    """A zstandard dictionary for the samples; their own bytes where they are too few to train on."""
    import zstandard

    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def _dictionary_of(data: bytes):
    import zstandard

    return zstandard.ZstdCompressionDict(data) if data else None


def _packed(ids: bytes) -> bytes:
    """Unsigned 32-bit ids as their low bytes, then the next ones, and so on: alike bytes lie together."""
    return np.frombuffer(ids, np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> bytes:
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.tobytes()


def write_tokens(docs: DataFrame, path: str, vocabulary_path: str, end_id: int = END_ID) -> str:
    """Write the token table of all documents into the new folder ``path``.

    Every document ends with ``end_id``; a null or empty text is that id alone.  Documents without an id
    come first, repeated ids stand together.  Columns other than ``doc_id`` and ``text`` are not read.
    """
    import zstandard

    spark = docs.sparkSession
    python_tasks(spark)
    text = read_vocabulary(vocabulary_path)
    vocabulary = spark.sparkContext.broadcast(text)
    docs = docs.select(order_key("doc_id").alias("key"), F.col("doc_id").cast("bigint"), F.col("text").cast("string"))

    # Ids are chosen first, so that only the texts of the sample reach the driver.
    chosen = [row[0] for row in docs.select("key").distinct().orderBy(F.xxhash64("key"), "key").limit(SAMPLE_DOCUMENTS).collect()]
    sample = docs.where(F.col("key").isin(chosen)).select("key", F.substring("text", 1, SAMPLE_CHARS).alias("text"))
    texts = [row["text"] for row in sample.orderBy("key", "text").limit(SAMPLE_DOCUMENTS).collect()]
    dictionary = train_dictionary([_packed(ids) for ids in encoder(text).encode(texts) if ids])
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, dictionary)], "dictionary string, data binary").coalesce(1).write.parquet(f"{path}/dictionary")
    shared = spark.sparkContext.broadcast(dictionary)
    end = end_id.to_bytes(4, "little")

    def compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary.value).encode
        compress = zstandard.ZstdCompressor(level=LEVEL, dict_data=_dictionary_of(shared.value)).compress
        for batch in batches:
            ids = [i + end for i in encode(batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([len(i) // 4 for i in ids], pa.int64()),
                 pa.array([compress(_packed(i)) for i in ids], pa.binary())],
                names=["part", "key", "doc_id", "n_tokens", "frame"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, held, size = None, 0, [], 0

        def block() -> pa.RecordBatch:
            ids, counts, frames = zip(*held)
            known = [i for i in ids if i is not None]
            return pa.RecordBatch.from_pylist([{
                "part": part, "first_doc": min(known, default=None), "last_doc": max(known, default=None),
                "tokens_before": before, "tokens": sum(counts), "dictionary": name, "doc_ids": ids, "counts": counts,
                "ends": np.cumsum([len(f) for f in frames]).tolist(), "data": b"".join(frames)}], schema=arrow_schema)

        for batch in batches:
            for row_part, *row in zip(*(batch.column(c).to_pylist() for c in ("part", "doc_id", "n_tokens", "frame"))):
                if held and (row_part != part or size >= BLOCK_BYTES):
                    yield block()
                    before, held, size = before + sum(r[1] for r in held), [], 0
                if row_part != part:
                    part, before = row_part, 0
                held.append(row)
                size += len(row[2])
        if held:
            yield block()

    from pyspark.sql.pandas.types import to_arrow_schema

    arrow_schema = to_arrow_schema(spark.createDataFrame([], BLOCK_SCHEMA).schema)
    part = range_of(F.col("key"), range_ends(docs, F.col("key")))
    frames = (docs.select(part.cast("int").alias("part"), "key", "doc_id", "text")
              .mapInArrow(compressed, "part int, key bigint, doc_id bigint, n_tokens bigint, frame binary"))
    (frames.repartition("part").sortWithinPartitions("part", "key", "n_tokens", "frame")
     .mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(f"{path}/blocks"))
    return path


def read_tokens(spark: SparkSession, path: str, doc_id: int | None = None) -> DataFrame:
    """Each document's ``ids`` (little-endian unsigned 32-bit integers), ``n_tokens`` and ``start``, the
    number of ids before it in the table; with ``doc_id``, only that document, read through the index."""
    python_tasks(spark)
    name, data = spark.read.parquet(f"{path}/dictionary").first()
    shared = spark.sparkContext.broadcast(bytes(data))
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    totals = blocks.groupBy("part").agg(F.sum("tokens").alias("part_tokens"))  # one row for each range of ids
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base = totals.select("part", F.coalesce(F.sum("part_tokens").over(earlier), F.lit(0)).alias("base"))
    if doc_id is not None:
        blocks = blocks.where((F.col("first_doc") <= doc_id) & (F.col("last_doc") >= doc_id))

    def documents_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        decompress = zstandard.ZstdDecompressor(dict_data=_dictionary_of(shared.value)).decompress
        for batch in batches:
            for block in batch.to_pylist():
                if block["dictionary"] != name:
                    raise ValueError(f"the block needs dictionary {block['dictionary']}, the table has {name}")
                view, at, start, rows = memoryview(block["data"]), 0, block["base"] + block["tokens_before"], []
                for doc, count, stop in zip(block["doc_ids"], block["counts"], block["ends"]):
                    if doc_id is None or doc == doc_id:
                        rows.append((doc, start, count, _unpacked(decompress(view[at:stop]))))
                    at, start = stop, start + count
                columns = list(zip(*rows)) or [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return (blocks.join(F.broadcast(base), "part")
            .mapInArrow(documents_of, "doc_id bigint, start bigint, n_tokens bigint, ids binary"))


def token_table_digest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the token table of all documents, read it back, and report each document's place, length and checksum."""
    ensure_checkpoint_dir(spark)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = write_tokens(documents(spark, base_dir), work_dir(spark, "tokens"), vocabulary)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
