"""Order-dependent computations split into bounded blocks.

A hub partition can hold a large share of all messages (one crawler account sends a tenth of
all views into one partition), and one customer can own a long unbroken run of events.  A
window over a whole partition or a whole customer would put that group into one task.  These
operators cut the order into fixed blocks, solve each block in its own task, and combine the
blocks through a much smaller per-block table, which is the classic two-level prefix scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import MICROS_PER_SECOND

SEQUENCE_BLOCK = 100_000


def prior_max(rows: DataFrame, group: list[str], order: str, value: str, out: str = "prior_max",
              block: int = SEQUENCE_BLOCK) -> DataFrame:
    """Add ``out``: the greatest ``value`` over rows of the same ``group`` with a strictly lower
    ``order`` (null when there is none).  Rows with equal ``order`` do not see each other.

    ``order`` is an integer position.  Positions are cut into blocks of ``block``; inside a block
    a window gives the running maximum, and a window over one row per block gives the maximum of
    all earlier blocks.  No task holds more than one block of rows.
    """
    blk = F.floor(F.col(order) / F.lit(block))
    tagged = rows.withColumn("_blk", blk)
    per_block = tagged.groupBy(*group, "_blk").agg(F.max(value).alias("_blk_max"))
    earlier = Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(*group, "_blk", F.max("_blk_max").over(earlier).alias("_carry"))
    inside = Window.partitionBy(*group, "_blk").orderBy(F.col(order)).rangeBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumn("_local", F.max(value).over(inside))
    joined = local.join(carry, [*group, "_blk"], "left")
    return joined.withColumn(out, F.greatest("_local", "_carry")).drop("_blk", "_local", "_carry")


def sessionize(events: DataFrame, key: str, time_col: str, gap_seconds: int,
               block_seconds: int = 60) -> DataFrame:
    """Session boundaries per ``key``: a gap of ``gap_seconds`` or more starts a new session.

    Returns one row per (key, block) with ``session_start`` (first event time of its session),
    where a block is a ``block_seconds`` slice of the clock.  With ``block_seconds`` at most the
    gap, no session breaks inside a block, so sessions are found from one summary row per
    active block: the first and last event time.  The per-key window then runs over at most one
    row per active clock slice, however many events a key has.
    """
    if block_seconds > gap_seconds:
        raise ValueError("block_seconds must not exceed gap_seconds")
    step = block_seconds * MICROS_PER_SECOND
    blocks = (events.withColumn("_blk", F.floor(F.unix_micros(time_col) / F.lit(step)))
              .groupBy(key, "_blk")
              .agg(F.min(time_col).alias("_first"), F.max(time_col).alias("_last")))
    w = Window.partitionBy(key).orderBy("_blk")
    prev_last = F.lag("_last").over(w)
    starts = blocks.withColumn(
        "_new", prev_last.isNull()
        | ((F.unix_micros("_first") - F.unix_micros(prev_last)) >= F.lit(gap_seconds * MICROS_PER_SECOND)))
    marked = starts.withColumn("_start", F.when(F.col("_new"), F.col("_first")))
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    return marked.select(key, "_blk", F.last("_start", ignorenulls=True).over(upto).alias("session_start"))


def block_of(time_col: str, block_seconds: int) -> F.Column:
    return F.floor(F.unix_micros(time_col) / F.lit(block_seconds * MICROS_PER_SECOND))


def previous_in_order(rows: DataFrame, key: str, time_col: str, tie: str, carry: list[str],
                      block_seconds: int = 86_400) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: the values of the row just before, per
    ``key``, in (``time_col``, ``tie``) order; null for a key's first row.

    Rows are cut into clock blocks of ``block_seconds``.  Inside a block ``lag`` finds the
    predecessor; the first row of a block takes the last row of the key's nearest earlier block,
    found through one summary row per (key, block).
    """
    step = block_seconds * MICROS_PER_SECOND
    tagged = rows.withColumn("_blk", F.floor(F.unix_micros(time_col) / F.lit(step)))
    inside = Window.partitionBy(key, "_blk").orderBy(F.col(time_col), F.col(tie))
    local = tagged.withColumns({f"_lag_{c}": F.lag(c).over(inside) for c in carry}).withColumn(
        "_first_in_block", F.row_number().over(inside) == 1)
    order = F.struct(F.col(time_col), F.col(tie))
    last = tagged.groupBy(key, "_blk").agg(F.max_by(F.struct(*[F.col(c) for c in carry]), order).alias("_last"))
    blocks = Window.partitionBy(key).orderBy("_blk")
    carried = last.select(key, "_blk", F.lag("_last").over(blocks).alias("_before"))
    joined = local.join(carried, [key, "_blk"], "left")
    prev = {f"prev_{c}": F.when(F.col("_first_in_block"), F.col("_before")[c]).otherwise(F.col(f"_lag_{c}"))
            for c in carry}
    return joined.withColumns(prev).drop("_blk", "_first_in_block", "_before", *[f"_lag_{c}" for c in carry])


def in_blocks(rows: DataFrame, keys: list[str], time_col: str, back_seconds: int, ahead_seconds: int = 0,
              block_seconds: int | None = None) -> DataFrame:
    """Lay ``rows`` out by ``keys`` and a ``block`` of the clock, together with all that they can see.

    A row can see the rows of its keys up to ``back_seconds`` before and ``ahead_seconds`` after it.  So each row is in
    its ``own`` block and, as a copy that is not ``own``, in every other block from which it is seen.  Windows per keys
    and block, also with further keys, then need no other shuffle; ``micros`` is the time to order them by.  Blocks are
    twice as long as what a row can see, or ``block_seconds`` long.  Rows without a time are left out.
    """
    micros, step = F.unix_micros(time_col), (block_seconds or 2 * (back_seconds + ahead_seconds)) * MICROS_PER_SECOND
    first, last = (F.floor((micros + seconds * MICROS_PER_SECOND) / step) for seconds in (-ahead_seconds, back_seconds))
    placed = rows.withColumn("block", F.explode(F.sequence(first, last)))
    return placed.withColumn("own", F.col("block") == F.floor(micros / step)).repartition(*keys, "block").withColumn("micros", micros)


def counts_before(rows: DataFrame, events: DataFrame | None, keys: list[str], time_col: str, band_seconds: int,
                  measures: list[str], block_seconds: int | None = None) -> DataFrame:
    """Add to ``rows`` the sums of each of ``measures`` over the ``events`` with equal ``keys`` and a time in
    ``[time - band_seconds, time)``; 0 where there are none.

    Each sum is the running total up to the row less the one up to the start of its band.  Rows and events are shuffled
    once, see :func:`in_blocks`.  Keys must not be null; rows without a time are left out.

    Without ``events``, the rows are the events too and the sums take the place of their measures.  Such rows come from
    :func:`in_blocks`, with ``block`` among the keys and ``micros`` as their time.
    """
    if events is not None:
        asked = rows.drop(*measures).withColumn("_asked", F.lit(True))
        both = asked.unionByName(events.select(*keys, time_col, *measures), allowMissingColumns=True)
        placed = in_blocks(both, keys, time_col, band_seconds, block_seconds=block_seconds).where("own OR _asked IS NULL")
        sums = counts_before(placed, None, [*keys, "block"], "micros", band_seconds, measures)
        return sums.where("_asked").select(*rows.columns, *measures)
    order = Window.partitionBy(*keys).orderBy(time_col)
    upto, out = (order.rangeBetween(Window.unboundedPreceding, end) for end in (-1, -band_seconds * MICROS_PER_SECOND - 1))
    sums = {m: F.coalesce(F.sum(m).over(upto), F.lit(0)) - F.coalesce(F.sum(m).over(out), F.lit(0)) for m in measures}
    return rows.withColumns(sums)
