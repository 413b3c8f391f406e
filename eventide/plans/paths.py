"""Browsing paths that lead to purchases: frequent sequences of viewed items.

The path of a purchase holds each item once, so a list of items can occur in it in one way only.
Longer lists are therefore found by joining shorter ones on the path and on their common middle
part: only lists whose parts are all frequent are ever formed.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.intervals import band_join
from eventide.plans.customers import first_copies
from eventide.plans.inputs import Inputs
from eventide.session import run_folder

DAY_SECONDS = 86_400


def least_buyers(buyers: int, share: float = 0.001) -> int:
    """How many buyers must follow a list: two, and ``share`` of all buyers."""
    return max(2, ceil(round(buyers * share, 6)))


def _followed_by(rows: DataFrame, keys: list[str], least: int) -> DataFrame:
    return rows.select(*keys, "customerid").distinct().groupBy(*keys).agg(F.count("*").alias("buyers")).where(F.col("buyers") >= least)


def viewed_items(transactions: DataFrame, views: DataFrame, least: int) -> DataFrame:
    """``path, customerid, itemid, seen``: the items viewed in the day before each transaction and when first.

    Items that fewer than ``least`` customers viewed can be in no result and are left out before the join.
    """
    seen = views.join(transactions.select("customerid").distinct(), "customerid", "left_semi").select("customerid", "itemid", "enqueuedTime")
    seen = seen.join(_followed_by(seen, ["itemid"], least), "itemid", "left_semi")
    pairs = band_join(transactions, seen, ["customerid"], "first_time", "enqueuedTime", -DAY_SECONDS, 0)
    return (pairs.groupBy(F.col("l.transactionid").alias("path"), F.col("l.customerid").alias("customerid"), F.col("r.itemid").alias("itemid"))
            .agg(F.min("r.enqueuedTime").alias("seen")))


def frequent_paths(viewed: DataFrame, least: int, folder: str) -> DataFrame:
    """``items, buyers`` for every list of two or more items that at least ``least`` buyers followed.

    ``folder`` takes one table per list length: the lists with the paths they occur in.  There are at most
    as many frequent items as the buyers' average path length over the least share, so even the path of an
    account that views everything yields a bounded number of pairs.
    """
    spark, length = viewed.sparkSession, 2
    viewed.join(_followed_by(viewed, ["itemid"], least), "itemid", "left_semi").write.parquet(f"{folder}/viewed")
    a, b = (spark.read.parquet(f"{folder}/viewed").alias(side) for side in "ab")
    later = F.struct("a.seen", "a.itemid") < F.struct("b.seen", "b.itemid")
    lists = a.join(b, (F.col("a.path") == F.col("b.path")) & later).select("a.path", "a.customerid", F.array("a.itemid", "b.itemid").alias("items"))
    found = spark.createDataFrame([], "items ARRAY<BIGINT>, buyers BIGINT")
    while True:
        table, counts = f"{folder}/lists_of_{length}", f"{folder}/buyers_of_{length}"
        _followed_by(lists, ["items"], least).write.parquet(counts)
        frequent = spark.read.parquet(counts)
        if frequent.isEmpty():
            return found
        found = found.unionByName(frequent)
        lists.join(frequent, "items", "left_semi").write.parquet(table)
        occurring = spark.read.parquet(table)
        heads = occurring.withColumn("middle", F.slice("items", 2, length - 1))
        tails = occurring.select("path", F.slice("items", 1, length - 1).alias("middle"), F.element_at("items", -1).alias("next"))
        lists = heads.join(tails, ["path", "middle"]).select("path", "customerid", F.array_append("items", F.col("next")).alias("items"))
        length += 1


def browsing_paths_before_purchase(spark: SparkSession, tables_dir: str, share: float = 0.001) -> DataFrame:
    """Lists of items that at least ``share`` of all buyers viewed in that order in the day before a purchase."""
    inputs, folder = Inputs(spark, tables_dir), run_folder(spark, "browsing_paths")
    first_copies(inputs.purchases()).where("customerid IS NOT NULL").select(
        "transactionid", "customerid", "first_time").write.parquet(f"{folder}/transactions")
    transactions = spark.read.parquet(f"{folder}/transactions")
    least = least_buyers(transactions.select("customerid").distinct().count(), share)
    views = inputs.views().where("customerid IS NOT NULL AND itemid IS NOT NULL")
    return frequent_paths(viewed_items(transactions, views, least), least, folder)
