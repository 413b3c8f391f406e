"""Erasing customers from the landed messages and the keyed tables.

Customers can ask for their data to be deleted.  In keyed tables their rows carry the customer's id; in
messages the id can stand anywhere, also quoted, in a payload of the other hub or in one that does not
parse, so the digits of the id decide.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.payload import body_text
from eventide.plans.inputs import Inputs
from eventide.session import run_folder
from eventide.sources.messages import table_path

MESSAGE_TABLES = ("purchase_messages", "view_messages")
KEYED_TABLES = ("purchase_ledger", "ledger_change_log", "buyer_last_seen")
#: The busiest buyers, the usual subjects of a trial run.
FREQUENT_BUYERS = range(100_000_100, 100_000_120)


def mentions(text: Column, customers: Iterable[int]) -> Column:
    """Whether a text holds one of the ids as a whole number, with no digit directly before or after it."""
    ids = F.array(*(F.lit(str(abs(c))) for c in customers))
    return F.coalesce(F.arrays_overlap(F.regexp_extract_all(text, F.lit("([0-9]+)")), ids), F.lit(False))


def concerns(table: str, customers: Iterable[int]) -> Column:
    """Whether a row of the table is about one of the customers."""
    if table in MESSAGE_TABLES:
        return mentions(F.col("partitionKey"), customers) | mentions(body_text("body"), customers)
    return F.coalesce(F.col("customerid").isin(*customers), F.lit(False))


def erase(spark: SparkSession, tables_dir: str, customers: Iterable[int], target: str) -> DataFrame:
    """Write every table anew below ``target`` without the customers' rows, and report what was removed.

    ``target`` can then take the place of ``tables_dir``: as the change log is cleaned too, folding it into
    the ledger later brings nobody back.  The tables in ``tables_dir`` are only read; deleting them, and
    older versions of them, is up to their owner, once this run has finished.  A run that failed is repeated
    with another ``target``.  ``customers`` are few enough to name in a query.
    """
    inputs, customers = Inputs(spark, tables_dir), list(customers)
    report = None
    for name in (*MESSAGE_TABLES, *KEYED_TABLES):
        path = table_path(target, name)
        rows = inputs.table(name)
        (rows.where(~concerns(name, customers)) if customers else rows).write.parquet(path)
        counts = [t.agg(F.count("*").alias(c)) for t, c in ((rows, "rows_before"), (spark.read.parquet(path), "rows_left"))]
        one = counts[0].crossJoin(counts[1]).select(  # one row each, counted from the files' footers
            F.lit(name).alias("table_name"), "rows_before", (F.col("rows_before") - F.col("rows_left")).alias("rows_erased"), "rows_left")
        report = one if report is None else report.unionByName(one)
    return report


def erase_customers(spark: SparkSession, tables_dir: str, customers: Iterable[int] = FREQUENT_BUYERS) -> DataFrame:
    """Rows removed from, and left in, each table when the customers are erased."""
    return erase(spark, tables_dir, customers, run_folder(spark, "erase_customers"))


def _erased_sql(name: str) -> str:
    ids = "|".join(map(str, FREQUENT_BUYERS))
    pattern = f"(^|[^0-9])({ids})([^0-9]|$)"
    test = (f"coalesce(regexp_matches(partitionKey, '{pattern}'), false) OR regexp_matches(CAST(body AS VARCHAR), '{pattern}')"
            if name in MESSAGE_TABLES else f"coalesce(customerid BETWEEN {FREQUENT_BUYERS[0]} AND {FREQUENT_BUYERS[-1]}, false)")
    return (f"SELECT '{name}' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE {test}) AS rows_erased, "
            f"count(*) FILTER (WHERE NOT ({test})) AS rows_left FROM {name}")


ERASE_CUSTOMERS_SQL = "\nUNION ALL\n".join(map(_erased_sql, (*MESSAGE_TABLES, *KEYED_TABLES)))
