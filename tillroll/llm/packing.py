"""Packing tokenized documents into training sequences of bounded length."""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import documents, python_tasks, staged, with_longs
from tillroll.llm.tokens import encoder, read_vocabulary

SEQUENCE_TOKENS = 2048
END_ID = 0
# So many sequences are open at once in a task.
OPEN_SEQUENCES = 4096
# One task packs about so many pieces.
PIECES_PER_TASK = 250_000

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


class OpenBins:
    """Best-fit over a fixed number of open bins, found through a bitset of their free space.

    Bit ``f`` is set while some open bin has ``f`` places left, so the tightest bin that fits is the lowest
    set bit from the piece's length on.  When too many bins are open, the fullest closes.
    """

    def __init__(self, capacity: int, most_open: int, first_number: int = 0):
        self.capacity, self.most_open, self.next_number = capacity, most_open, first_number
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.spaces, self.n_open = 0, 0

    def _take(self, at_least: int) -> tuple[int, int] | None:
        fitting = self.spaces >> at_least
        if not fitting:
            return None
        space = at_least + (fitting & -fitting).bit_length() - 1
        bins = self.by_space[space]
        number = bins.pop()
        if not bins:
            self.spaces ^= 1 << space
        self.n_open -= 1
        return number, space

    def place(self, length: int) -> tuple[int, int]:
        """The bin of a piece and its offset there."""
        found = self._take(length)
        if found is None:
            found = self.next_number, self.capacity
            self.next_number += 1
        number, space = found
        left = space - length
        if left:
            if self.n_open == self.most_open:
                self._take(1)
            self.by_space[left].append(number)
            self.spaces |= 1 << left
            self.n_open += 1
        return number, self.capacity - space


def pack(pieces: DataFrame, length: str = "length", order: tuple[str, ...] = ("doc_id", "piece"),
         capacity: int = SEQUENCE_TOKENS, most_open: int = OPEN_SEQUENCES) -> DataFrame:
    """Every piece with its ``sequence_id`` and its ``offset`` there; sequences hold at most ``capacity``.

    Pieces are dealt to tasks by a hash of all their columns, arrive there in the order of that hash and
    are placed one by one, so a run repeated after a lost executor places them alike.  Lengths must lie
    between 1 and ``capacity``.  Repeated rows are placed each.  Existing columns named like the two new
    ones are replaced.
    """
    python_tasks(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    tasks = max(1, math.ceil(pieces.count() / PIECES_PER_TASK))
    dealt = (pieces.withColumn("_turn", F.xxhash64(*order, length)).repartition(tasks, "_turn")
             .sortWithinPartitions("_turn", *order, length))
    kept, schema = pieces.columns, with_longs(pieces.schema, "sequence_id", "offset")

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        bins = OpenBins(capacity, most_open, TaskContext.get().partitionId() << 40)
        for batch in batches:
            places = [bins.place(n) for n in batch.column(length).to_pylist()]
            columns = [batch.column(name) for name in kept]
            columns += [pa.array([p[i] for p in places], pa.int64()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return dealt.mapInArrow(placed, schema)


def cut_pieces(df: DataFrame, vocabulary_path: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Each document's ids, an end id after them, in as few pieces of at most ``capacity`` as they take.

    Only the first piece of a long document may be shorter.  ``ids_crc32`` is the checksum of a piece's
    ids as little-endian unsigned 32-bit integers.  A null or empty text is the end id alone.
    """
    spark = df.sparkSession
    python_tasks(spark)
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary.value).encode
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1).to_pylist())):
                ids += end
                n = len(ids) // 4
                start, stop = 0, (n - 1) % capacity + 1
                for piece in range(-(-n // capacity)):
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
                    start, stop = stop, stop + capacity
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return df.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(cut, PIECE_SCHEMA)


def pack_documents(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Tokenize the documents and pack them into sequences of at most 2048 tokens."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(staged(cut_pieces(docs, path), "token-pieces"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    return pack_documents(documents(spark, base_dir))
