"""Dense integer ids for 64-bit keys, computed without a single-partition window.

Spark ML's ALS takes 32-bit user and item ids; customer ids are 64-bit.  Distinct keys are
spread over hash buckets, numbered inside each bucket, and shifted by the number of keys in all
earlier buckets (a running sum over one small row per bucket).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_index(keys: DataFrame, key: str, out: str = "idx", buckets: int = 1024) -> DataFrame:
    """(key, out) with ``out`` running 0..n-1 over the distinct non-null values of ``key``."""
    distinct = keys.select(key).filter(F.col(key).isNotNull()).distinct().withColumn(
        "_b", F.pmod(F.xxhash64(key), F.lit(buckets)))
    numbered = distinct.withColumn("_r", F.row_number().over(Window.partitionBy("_b").orderBy(key)) - 1)
    sizes = numbered.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_b", (F.sum("_n").over(Window.orderBy("_b")) - F.col("_n")).alias("_off"))
    return numbered.join(F.broadcast(offsets), "_b").select(key, (F.col("_off") + F.col("_r")).cast("int").alias(out))
