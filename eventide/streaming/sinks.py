"""Streaming sinks and the helpers that run a query over a finite input.

* :func:`append_table` — append-only Parquet table, optionally partitioned, exactly once
  through the file sink's commit log.  Used for row streams and for windowed aggregates in
  append mode, where each window is written once, when final.
* :func:`snapshot_table` — for running (complete-mode) aggregates: every micro-batch writes the
  whole current result into its own ``batch_id=N`` folder.  A replayed batch overwrites its
  own folder, so replays change nothing, and :func:`read_snapshot` reads the newest one while
  the stream runs.  The result is written by the executors, never gathered on the driver.
* :func:`live_result` — an in-memory table for interactive inspection of small results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventide.session import file_system

FINITE = {"availableNow": True}


def _writer(df: DataFrame, checkpoint: str, trigger: dict | None, name: str | None):
    w = df.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or FINITE))
    if name:
        w = w.queryName(name)
    return w


def append_table(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None,
                 trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Start a query that appends the stream to a Parquet table at ``path``."""
    w = _writer(df, checkpoint, trigger, name).format("parquet").outputMode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.start(path)


def snapshot_table(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                   name: str | None = None, keep: int = 5) -> StreamingQuery:
    """Start a complete-mode query whose every micro-batch result is written to ``path``.

    The newest ``keep`` results of this run stay, so that readers of an earlier one can finish.
    """
    spark = df.sparkSession
    spark.createDataFrame([], df.schema).write.mode("ignore").parquet(batch_table(path, -1))
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        target = batch_table(path, batch_id)
        batch.write.mode("overwrite").parquet(target)
        written.append(target)
        if len(written) > keep:
            fs, old = file_system(spark, written.pop(0))
            fs.delete(old, True)
    return _writer(df, checkpoint, trigger, name).outputMode("complete").foreachBatch(write).start()


def batch_table(path: str, batch_id: int) -> str:
    """Where the result of one micro-batch lies below ``path``."""
    return f"{path}/batch_id={batch_id}"


def newest_batch(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """The newest micro-batch, of those before ``before`` if given, whose result is committed below ``path``."""
    fs, folder = file_system(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    batches = sorted((int(n.split("=")[1]) for n in names if n.startswith("batch_id=")), reverse=True)
    return next((b for b in batches if (before is None or b < before)
                 and fs.exists(file_system(spark, f"{batch_table(path, b)}/_SUCCESS")[1])), None)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest committed result of a stream that writes one table per micro-batch."""
    return spark.read.parquet(batch_table(path, newest_batch(spark, path)))


def live_result(df: DataFrame, name: str, checkpoint: str, mode: str = "complete",
                trigger: dict | None = None) -> StreamingQuery:
    """Start a query whose result is queryable as ``spark.table(name)`` while it runs."""
    return (df.writeStream.format("memory").queryName(name).outputMode(mode)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "1 second"})).start())


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for a finite (available-now) query and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {err}")
    return query


def run_finite(start: Callable[[], StreamingQuery]) -> StreamingQuery:
    """Start a query with ``start`` and wait until it has consumed all available input."""
    return run_to_end(start())
