"""Time-band joins and lookbacks on batch data.

Spark has no range join, and an equi-join on the customer alone would send every event of the
crawler account to one task.  :func:`band_join` adds a time bucket of the band's width to the
equality key: a right row lands in one bucket, a left row is matched against the two or so
buckets its band touches, and the exact band is checked after the join.  Every join group then
holds the events of one key within about one band width.

:func:`lookback` answers "the latest / how many right events of the same key in the band
before each left event" without forming pairs: both sides are unioned and a range window runs
per key and bucket, with right events copied into the buckets their band reaches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import MICROS_PER_SECOND


def _micros(c: str) -> Column:
    return F.unix_micros(F.col(c))


def band_join(left: DataFrame, right: DataFrame, keys: list[str], left_time: str, right_time: str,
              lower_s: float, upper_s: float, residual: Column | None = None) -> DataFrame:
    """Inner join of ``left`` (alias ``l``) and ``right`` (alias ``r``) on equal ``keys`` where
    ``l.left_time + lower_s <= r.right_time <= l.left_time + upper_s`` (both bounds inclusive).

    ``residual`` is an extra condition over ``l.*`` and ``r.*``.  Returns the joined rows with
    both aliases available.
    """
    width = max(int((upper_s - lower_s) * MICROS_PER_SECOND), 1)
    lo = int(lower_s * MICROS_PER_SECOND)
    hi = int(upper_s * MICROS_PER_SECOND)
    lft = left.withColumn("_bk", F.explode(F.sequence(
        F.floor((_micros(left_time) + F.lit(lo)) / F.lit(width)),
        F.floor((_micros(left_time) + F.lit(hi)) / F.lit(width)))))
    rgt = right.withColumn("_bk", F.floor(_micros(right_time) / F.lit(width)))
    cond = [F.col(f"l.{k}") == F.col(f"r.{k}") for k in keys] + [F.col("l._bk") == F.col("r._bk")]
    lt, rt = _micros(f"l.{left_time}"), _micros(f"r.{right_time}")
    cond += [rt >= lt + F.lit(lo), rt <= lt + F.lit(hi)]
    if residual is not None:
        cond.append(residual)
    out = lft.alias("l").join(rgt.alias("r"), cond, "inner")
    return out


def lookback(left: DataFrame, right: DataFrame | None, keys: list[str], left_time: str, right_time: str,
             band_s: float, outputs: dict[str, str], forward: bool = False) -> DataFrame:
    """For each ``left`` row, aggregates over ``right`` rows with the same ``keys`` and
    ``left_time - band_s <= right_time <= left_time`` (or, with ``forward``,
    ``left_time <= right_time <= left_time + band_s``).

    ``outputs`` maps an output column to ``"max_time"`` (latest right time, null if none) or
    ``"count"`` (number of right rows, 0 if none).  Left rows keep all their columns; rows with
    a null key get null / 0.

    Without ``right``, the rows of ``left`` with a ``right_time``, which is then their own time, are the right rows too.
    Such rows come from :func:`eventide.operators.ordering.in_blocks`, with ``block`` among the keys and ``micros`` as
    ``left_time``.
    """
    if right is None:
        return _seen_in_band(left, keys, left_time, right_time, band_s, outputs, forward)
    width = max(int(band_s * MICROS_PER_SECOND), 1)
    lcols = left.columns
    lrows = left.select(*[F.col(c) for c in lcols],
                        F.lit(True).alias("_is_left"),
                        _micros(left_time).alias("_t"),
                        F.lit(None).cast("timestamp").alias("_rtime"))
    lrows = lrows.withColumn("_bk", F.floor(F.col("_t") / F.lit(width)))
    rbase = right.select(*[F.col(k) for k in keys], F.col(right_time).alias("_rtime"))
    rbase = rbase.filter(" AND ".join(f"`{k}` IS NOT NULL" for k in keys) + " AND `_rtime` IS NOT NULL")
    rbase = rbase.withColumn("_t", _micros("_rtime")).withColumn("_own", F.floor(F.col("_t") / F.lit(width)))
    # a right row at t is visible to left rows in [t, t + band] (its own bucket and the next),
    # or in [t - band, t] looking forward (its own bucket and the one before)
    reach = F.col("_own") - 1 if forward else F.col("_own") + 1
    rrows = rbase.withColumn("_bk", F.explode(F.array(F.col("_own"), reach))).drop("_own")
    for c in lcols:
        if c not in keys:
            rrows = rrows.withColumn(c, F.lit(None).cast(left.schema[c].dataType))
    rrows = rrows.withColumn("_is_left", F.lit(False)).select(*lrows.columns)
    found = _seen_in_band(lrows.unionByName(rrows), [*keys, "_bk"], "_t", "_rtime", band_s, outputs, forward)
    return found.filter("_is_left").select(*lcols, *outputs.keys())


def _seen_in_band(rows: DataFrame, keys: list[str], micros: str, right_time: str, band_s: float, outputs: dict[str, str],
                  forward: bool) -> DataFrame:
    """The ``outputs`` of :func:`lookback` for each row, over the rows of its keys that have a ``right_time``.

    Only running frames are used, as Spark computes a frame with two moving ends anew for each row.
    """
    band = int(band_s * MICROS_PER_SECOND)
    order = Window.partitionBy(*keys).orderBy(micros)
    upto, out = (order.rangeBetween(Window.unboundedPreceding, end) for end in ((band, -1) if forward else (0, -band - 1)))
    latest = F.max(right_time).over(upto)
    aggs = {}
    for name, kind in outputs.items():
        if kind == "max_time":
            aggs[name] = F.when(F.unix_micros(latest) >= F.col(micros) - F.lit(0 if forward else band), latest)
        elif kind == "count":
            aggs[name] = F.count(right_time).over(upto) - F.count(right_time).over(out)
        else:
            raise ValueError(kind)
    return rows.withColumns(aggs)
