"""Builders for small envelope tables used by the edge-case tests."""

from __future__ import annotations

import datetime as dt
import json

from eventide.sources.messages import ENVELOPE_SCHEMA

T0 = dt.datetime(2024, 11, 1, 12, 0, 0)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def purchase(tid, cust, item, state, amount) -> bytes:
    return json.dumps({"transaction": {"transactionid": tid, "customerid": cust, "itemid": item,
                                       "state": state, "totalsaleamount": amount}}).encode()


def view(cust, item) -> bytes:
    return json.dumps({"itemview": {"customerid": cust, "itemid": item}}).encode()


def envelopes(spark, rows):
    """rows: (body bytes or str, partition, sequenceNumber, time)."""
    data = [(bytearray(b if isinstance(b, bytes) else b.encode()), p, str(s), s, t, None) for b, p, s, t in rows]
    return spark.createDataFrame(data, ENVELOPE_SCHEMA)


def write_table(spark, rows, path):
    envelopes(spark, rows).coalesce(1).write.mode("overwrite").parquet(path)
