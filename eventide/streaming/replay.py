"""Finite replays of message tables as streams, with an end-of-input marker.

A live stream never ends, and its watermark moves as newer events arrive.  A replay of a
table does end, and the last windows and the last unmatched purchases would stay in state for
ever.  :class:`Replay` therefore follows a second, initially empty folder next to the table:
:meth:`Replay.end` writes one marker message into it, timed far after any real event.  The
marker raises the watermark past everything, so the next micro-batch (Spark runs one even with
no new data) emits every final window and every outstanding null-padded join row.

The marker itself is never emitted: its own window and its own join band lie beyond the
watermark it creates.  Its ids must not occur in the data and its fields must be non-null,
because Spark pushes inferred not-null filters below the watermark; a filtered marker would
never move it.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from eventide.sources.messages import ENVELOPE_SCHEMA, table_stream

END_TIME = dt.datetime(9999, 1, 1, tzinfo=dt.timezone.utc)
# ids that never occur in the data (the smallest 64-bit integers)
END_PURCHASE_CUSTOMER = -(2**63)
END_VIEW_CUSTOMER = -(2**63) + 1


def end_purchase_body() -> bytes:
    return json.dumps({"transaction": {"transactionid": -(2**63), "customerid": END_PURCHASE_CUSTOMER,
                                       "itemid": -(2**63), "state": "", "totalsaleamount": 0.0}}).encode()


def end_view_body() -> bytes:
    return json.dumps({"itemview": {"customerid": END_VIEW_CUSTOMER, "itemid": -(2**63) + 1}}).encode()


class Replay:
    """A message table replayed as a stream that can be told its input has ended."""

    def __init__(self, spark: SparkSession, table: str, folder: str, max_files_per_trigger: int | None = None):
        self.spark = spark
        self.table = table
        self.end_folder = f"{folder}/end"
        self.max_files_per_trigger = max_files_per_trigger
        # an empty Parquet folder with the envelope schema, so the stream can follow it
        spark.createDataFrame([], ENVELOPE_SCHEMA).write.mode("ignore").parquet(self.end_folder)

    def stream(self) -> DataFrame:
        data = table_stream(self.spark, self.table, self.max_files_per_trigger)
        marker = self.spark.readStream.schema(ENVELOPE_SCHEMA).parquet(self.end_folder)
        return data.unionByName(marker)

    def end(self, body: bytes) -> None:
        """Append the end-of-input marker message."""
        row = (bytearray(body), -1, "-1", -1, END_TIME, None)
        self.spark.createDataFrame([row], ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(self.end_folder)
