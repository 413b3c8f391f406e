"""Keyed tables kept up to date by one plain merge per micro-batch, on Parquet.

Parquet has no ``MERGE``.  Each micro-batch therefore joins its changes with the table as the
micro-batch before it left it, and writes the result as the table of its own batch id
(``batch_id=N``).  A replayed micro-batch does the same again, so it changes nothing, and readers
only ever see tables whose write has committed.  SQL views are pointed at each new table.

A merge writes the whole table.  Where tables are large and changes few, use a table format with
``MERGE INTO`` and give it the same change rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventide.session import file_system
from eventide.streaming.sinks import batch_table, newest_batch

# Merge statements.  {base} is the table so far, {changes} what to merge into it.

_PURCHASE = "struct(customerid, itemid, transactiontime)"
_PURCHASE_TYPE = "STRUCT<customerid: BIGINT, itemid: BIGINT, transactiontime: TIMESTAMP>"
ARRIVALS = (f"STRUCT<lowest: INT, highest: INT, last: STRUCT<place: BIGINT, purchase: {_PURCHASE_TYPE}>, "
            f"newest: STRUCT<time: TIMESTAMP, partition: INT, place: BIGINT, purchase: {_PURCHASE_TYPE}>>")
LEDGER_SCHEMA = f"customerid BIGINT, itemid BIGINT, transactiontime TIMESTAMP, transactionid BIGINT, arrivals {ARRIVALS}"

LEDGER_MERGE_SQL = f"""
WITH latest AS (
  SELECT transactionid, struct(
           min(partition) AS lowest, max(partition) AS highest,
           max(struct(sequenceNumber AS place, {_PURCHASE} AS purchase)) AS last,
           max(struct(transactiontime AS time, partition, sequenceNumber AS place, {_PURCHASE} AS purchase)) AS newest) AS seen
  FROM {{changes}} WHERE transactionid IS NOT NULL GROUP BY transactionid
), joined AS (
  SELECT coalesce(b.transactionid, l.transactionid) AS transactionid, {_PURCHASE.replace("(", "(b.").replace(", ", ", b.")} AS known,
         CASE WHEN b.arrivals IS NULL THEN l.seen WHEN l.seen IS NULL THEN b.arrivals ELSE struct(
           least(b.arrivals.lowest, l.seen.lowest) AS lowest, greatest(b.arrivals.highest, l.seen.highest) AS highest,
           greatest(b.arrivals.last, l.seen.last) AS last, greatest(b.arrivals.newest, l.seen.newest) AS newest) END AS arrivals
  FROM (SELECT * FROM {{base}} WHERE transactionid IS NOT NULL) b FULL JOIN latest l ON b.transactionid = l.transactionid
), decided AS (
  SELECT transactionid, arrivals, CASE WHEN arrivals IS NULL THEN known
           WHEN arrivals.lowest = arrivals.highest THEN arrivals.last.purchase ELSE arrivals.newest.purchase END AS p
  FROM joined
)
SELECT p.customerid, p.itemid, p.transactiontime, transactionid, arrivals FROM decided
UNION ALL
SELECT * FROM {{base}} WHERE transactionid IS NULL
UNION ALL
SELECT customerid, itemid, transactiontime, transactionid, CAST(NULL AS {ARRIVALS}) FROM {{changes}} WHERE transactionid IS NULL
"""
"""Purchases by transactionid: the last-arriving message of an id (highest sequence number;
across partitions, latest time then highest partition) replaces every row with that id, or is
inserted; rows without an id are inserted as they are.  ``arrivals`` keeps what later merges need
to decide the same way, wherever the stream is cut into micro-batches."""

LAST_TIME_MERGE_SQL = """
SELECT coalesce(b.customerid, c.customerid) AS customerid, coalesce(c.last_transaction, b.last_transaction) AS last_transaction
FROM (SELECT * FROM {base} WHERE customerid IS NOT NULL) b
FULL JOIN (SELECT * FROM {changes} WHERE customerid IS NOT NULL) c ON b.customerid = c.customerid
UNION ALL
SELECT customerid, last_transaction FROM {base} WHERE customerid IS NULL
UNION ALL
SELECT customerid, last_transaction FROM {changes} WHERE customerid IS NULL
"""
"""Last purchase per customer, overwritten by each micro-batch's latest even when that is older."""

NEWEST_TIME_MERGE_SQL = """
WITH latest AS (
  SELECT customerid, max(last_transaction) AS last_transaction FROM (
    SELECT customerid, last_transaction FROM {base} UNION ALL SELECT customerid, last_transaction FROM {changes})
  WHERE customerid IS NOT NULL GROUP BY customerid
)
SELECT l.customerid, l.last_transaction
FROM latest l LEFT JOIN (SELECT customerid FROM {base} WHERE customerid IS NOT NULL) b ON b.customerid = l.customerid
UNION ALL
SELECT customerid, last_transaction FROM {base} WHERE customerid IS NULL
UNION ALL
SELECT customerid, last_transaction FROM {changes} WHERE customerid IS NULL
"""
"""Last purchase per customer that never moves backwards; a customer's repeated rows all take it."""

LAST_VIEW_MERGE_SQL = """
SELECT customerid, max(last).t AS last_view_time, max(last).item AS last_item, sum(views) AS views
FROM (SELECT customerid, last, views FROM {changes}
      UNION ALL
      SELECT customerid, named_struct('t', last_view_time, 'item', last_item), views FROM {base})
GROUP BY customerid
"""
"""Last view per customer from per-batch partial results: the latest time (greatest item at
that time) and the summed view count."""


def create_table(rows: DataFrame, root: str) -> None:
    """Write the table as it stands before any micro-batch, unless one is there."""
    if newest_batch(rows.sparkSession, root) is None:
        rows.write.mode("overwrite").parquet(batch_table(root, -1))


def point_view(spark: SparkSession, view: str, *paths: str, columns: str = "*", where: str = "true") -> None:
    """Let the SQL view ``database.name`` show the table at the first path and, of those at others, the rows ``where``.

    Readers see the view's old content until this call and the new one after it.  The database is
    created when absent.
    """
    first, *others = (f"SELECT {columns} FROM parquet.`{path}`" for path in paths)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {view.split('.')[0]}")
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS " + " UNION ALL ".join([first, *(f"{o} WHERE {where}" for o in others)]))


def merge_into(spark: SparkSession, root: str, merge_sql: str, view: str, columns: str = "*",
               keep: int = 5) -> Callable[[DataFrame, int], None]:
    """What ``foreachBatch`` calls to merge a micro-batch's changes into the table at ``root``.

    The newest ``keep`` tables that this run writes stay, so that readers of an earlier one can finish.
    """
    written: list[str] = []
    point_view(spark, view, batch_table(root, newest_batch(spark, root)), columns=columns)

    def merge(changes: DataFrame, batch_id: int) -> None:
        session, target = changes.sparkSession, batch_table(root, batch_id)
        base = session.read.parquet(batch_table(root, newest_batch(session, root, before=batch_id)))
        session.sql(merge_sql, base=base, changes=changes).write.mode("overwrite").parquet(target)
        point_view(session, view, target, columns=columns)
        written.append(target)
        if len(written) > keep:
            fs, old = file_system(session, written.pop(0))
            fs.delete(old, True)
    return merge
