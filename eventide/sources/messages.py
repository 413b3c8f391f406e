"""Message sources: hub envelopes as batch or streaming DataFrames.

An envelope row is ``body BINARY, partition INT, offset STRING, sequenceNumber BIGINT,
enqueuedTime TIMESTAMP, partitionKey STRING``.  On a cluster the stream comes from a message
hub through a Kafka-compatible endpoint (:func:`hub_stream`); a landed or exported Parquet
table of envelopes can be read as a batch (:func:`read_messages`) or replayed as a file stream
(:func:`table_stream`).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENVELOPE_SCHEMA = (
    "body BINARY, partition INT, offset STRING, sequenceNumber BIGINT, "
    "enqueuedTime TIMESTAMP, partitionKey STRING"
)
ENVELOPE_COLUMNS = ("body", "partition", "offset", "sequenceNumber", "enqueuedTime", "partitionKey")


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table of envelopes as a batch DataFrame."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table of envelopes replayed as a file stream.

    ``path`` may be a folder of Parquet files, which the stream follows as new files arrive,
    or a single Parquet file, which is read from its folder through a name filter.  Files are
    taken oldest first; ``max_files_per_trigger`` caps each micro-batch to that many files.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet") and not _is_dir(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def from_positions(messages: DataFrame, first: dict[int, int] | None) -> DataFrame:
    """Messages from the sequence number on that ``first`` gives for their partition; all of other partitions."""
    if not first:
        return messages
    start = F.lit(None)
    for partition, position in first.items():
        start = F.when(F.col("partition") == partition, position).otherwise(start)
    return messages.where(F.col("sequenceNumber") >= F.coalesce(start, F.col("sequenceNumber")))


def hub_stream(spark: SparkSession, bootstrap_servers: str, topic: str, options: dict[str, str] | None = None,
               starting: str = "latest", max_per_trigger: int | None = None) -> DataFrame:
    """A message hub read through its Kafka endpoint, normalised to the envelope columns.

    ``starting="latest"`` makes a new query skip the backlog; the position is then kept in the
    checkpoint, so a restart resumes where it stopped.  ``max_per_trigger`` caps the messages
    per micro-batch.  Needs the Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting))
    if max_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(
        F.col("value").alias("body"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("string").alias("offset"),
        F.col("offset").cast("bigint").alias("sequenceNumber"),
        F.col("timestamp").alias("enqueuedTime"),
        F.col("key").cast("string").alias("partitionKey"),
    )


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
