"""Token counts of whole texts: how many ids a tokenizer gives each document."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import documents, python_tasks, with_longs
from tillroll.llm.tokens import encoder, read_vocabulary

CONTEXT_TOKENS = 512


def count_tokens(df: DataFrame, vocabulary_path: str, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns of every row and ``n_tokens``, the number of ids of its whole text.

    Texts reach the tasks in Arrow batches bounded by bytes, long ones are cut only where no token can
    cross, and only counts come back.  A null or empty text has 0 tokens; repeated rows are counted each.
    Other columns of the table, whatever their names, are not read.
    """
    spark = df.sparkSession
    python_tasks(spark)
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    rows = df.select(*keep, F.col(text).cast("string").alias("_text"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary.value).encode
        for batch in batches:
            counts = [len(ids) // 4 for ids in encode(batch.column("_text").to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(counts, pa.int64())],
                                             names=[*keep, "n_tokens"])

    schema = with_longs(rows.drop("_text").schema, "n_tokens")
    return rows.mapInArrow(counted, schema)


def document_token_counts(spark: SparkSession, base_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a 512-token context."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = documents(spark, base_dir).withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint"))
    counts = count_tokens(docs, path, keep=["doc_id", "n_bytes"])
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
