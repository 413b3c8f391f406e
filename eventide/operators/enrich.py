"""Joining event streams to static dimensions.

A dimension such as the territory file is read once, when the job starts: it is written to the
shared work folder as a reliable checkpoint, so later micro-batches and recomputations after a
lost executor see the same rows even if the source file changes.  It is broadcast only after
its row count has been checked; above the limit Spark's own join choice applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import work_root

MAX_BROADCAST_ROWS = 2_000_000


def pin_dimension(dim: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialise ``dim`` once and mark it for broadcast when it is provably small."""
    work_root(dim.sparkSession)  # makes sure the context has a reliable checkpoint folder
    pinned = dim.checkpoint(eager=True)
    if pinned.count() <= max_broadcast_rows:
        return F.broadcast(pinned)
    return pinned


def enrich(events: DataFrame, dim: DataFrame, on: tuple[str, str], how: str = "inner") -> DataFrame:
    """Join each event to every dimension row whose key equals the event's key exactly.

    ``on`` is (event column, dimension column).  Null keys never match; a key listed twice in
    the dimension gives two rows.  ``how`` is ``"inner"`` (unmatched events dropped) or
    ``"left"`` (unmatched events kept once with null dimension columns).
    """
    left_key, dim_key = on
    d = dim.alias("dim")
    cond = F.col(f"ev.{left_key}") == F.col(f"dim.{dim_key}")
    joined = events.alias("ev").join(d, cond, how)
    keep = [F.col(f"ev.{c}") for c in events.columns]
    extra = [F.col(f"dim.{c}") for c in dim.columns if c != dim_key and c not in events.columns]
    return joined.select(*keep, *extra)
