"""Prepare a corpus for training: identify languages, remove near copies, repeated passages and benchmark
documents, then encode what is left.

Each stage takes the documents that the stage before it kept, as ``(spark, docs, tables_dir)``.  All
stages but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import bpe, decontamination, language_id, near_duplicates, repeated_passages
from eventide.llm.tables import held_out_fold, send_small_batches, table
from eventide.session import run_folder

#: Documents of which one language holds a smaller share of the words are rejected.
LANGUAGE_SHARE = 0.3
#: Documents that share this percentage of their shingles are near copies.
NEAR_COPY_PERCENT = 80


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the model knows; texts without letters go."""
    send_small_batches(spark)
    return language_id.keep_identified(docs, language_id.fit(docs.where(~held_out_fold("doc_id", 3, 1))), LANGUAGE_SHARE)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies; of rows that repeat an id and a text, one stays too."""
    send_small_batches(spark)
    groups = near_duplicates.near_duplicates(docs, NEAR_COPY_PERCENT)
    return docs.join(groups.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds; those with nothing else in them go."""
    send_small_batches(spark)
    cut = repeated_passages.remove_repeated_passages(docs)
    text = F.when(F.col("removed_sentences") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return (cut.where("removed_sentences = 0 or text rlike '\\\\S'").withColumn("n_chars", text).select(docs.columns))


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no window of a benchmark item."""
    found = decontamination.find_contamination(docs, table(spark, tables_dir, "benchmark"))
    return docs.join(found, decontamination.document_key("doc_id", "text") == found["document"], "left_anti")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, with digests that show the round trip."""
    send_small_batches(spark)
    return bpe.token_digests(docs, bpe.read_ranks())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_documents),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written as Parquet and read again."""
    docs, path = table(spark, tables_dir, "documents"), run_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
