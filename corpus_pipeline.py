"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the stage before it kept, as a table, and returns those it keeps with
the same columns; the last one returns where each piece of a document lies in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import documents, staged, with_row_keys
from tillroll.llm.line_dedup import remove_repeated_passages
from tillroll.llm.mixing import document_sizes, mix, word_count
from tillroll.llm.near_duplicates import near_duplicates
from tillroll.llm.packing import pack_documents
from tillroll.llm.quality import GOOD_FROM, quality_machine, score_quality


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality score, learned from the labelled documents, does not reject."""
    return score_quality(docs, quality_machine(spark, sf_dir)).where(F.col("score") >= GOOD_FROM).select(*docs.columns)


def cut_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have; one with nothing else left goes."""
    cut = remove_repeated_passages(docs)
    changed = F.size("removed") > 0
    return (cut.where(~changed | (F.trim("text") != ""))
            .withColumn("n_chars", F.when(changed, F.char_length("text").cast("bigint")).otherwise(F.col("n_chars"))).select(*docs.columns))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    rows = with_row_keys(docs, "_row")
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    others = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("_row"))
    return rows.join(others, "_row", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    same = ("doc_id", "source", "size")
    copies = mix(staged(document_sizes(docs), "document-sizes")).where(F.col("copies") > 0)
    copies = copies.select(*[F.col(c).alias(f"_{c}") for c in same], F.col("repeat").alias("_repeat"), "copies")
    numbered = docs.withColumn("size", word_count("text")).withColumn("repeat", F.row_number().over(Window.partitionBy(*same).orderBy("text")))
    match = F.col("repeat") == F.col("_repeat")
    for c in same:
        match = match & F.col(c).eqNullSafe(F.col(f"_{c}"))
    taken = numbered.join(copies, match).withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")))
    return taken.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", cut_passages),
    ("n-gram Jaccard join", keep_one_of_each),
    ("mixing sources to target weights", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each on the written table of the one before."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
