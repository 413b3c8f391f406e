"""Shared helpers: reading the corpus tables, walking Arrow batches in bounded chunks, splits by id."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 2 << 20
#: Bytes of rows that go to Python at a time; the JVM and the Python worker each hold a few such batches.
BATCH_BYTES = 4 << 20


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of the corpus folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the key and the text, as ``doc_id`` and ``text``; a null text is an empty one.

    Other columns of the input, whatever they are called, are not carried along.
    """
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def held_out_fold(id_col: str, folds: int, held: int) -> Column:
    """True for the rows whose crc32 of the id, as text, leaves the remainder ``held``."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == held, F.lit(False))


def send_small_batches(spark: SparkSession) -> None:
    """Have rows go to Python in batches of ``BATCH_BYTES``, unless the session names a size itself.

    Spark's own limit of 64 MB takes several hundred MB of every executor when the rows are long texts.
    """
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    if limit not in spark.conf.getAll:
        spark.conf.set(limit, str(BATCH_BYTES))


def chunks(batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches of about ``max_bytes`` each, so a task's memory does not follow its rows."""
    for batch in batches:
        step = max(1, int(batch.num_rows * max_bytes / max(batch.nbytes, 1)))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def bounded_sample(rows: DataFrame, size: int, by: str = "doc_id") -> DataFrame:
    """The ``size`` rows with the smallest hashes of the column ``by``; all rows if there are fewer.

    Only the rows below a bound that a few more than ``size`` of them are expected to meet are compared.
    """
    total, place = rows.count(), F.xxhash64(by)
    wanted = size + 10 * size**0.5 + 20
    if total > wanted:
        rows = rows.where(place < int(2**64 * (wanted / total)) - 2**63)
    return rows.orderBy(place).limit(size)


def unused_name(name: str, columns: list[str]) -> str:
    """``name``, with underscores behind it until no column is called so."""
    while name.lower() in {c.lower() for c in columns}:
        name += "_"
    return name
