"""Running sales totals over the purchase stream.

Each job reads the purchase hub as a stream, decodes the payload with the schema inferred from
the purchase sample document, optionally joins the static territory file, and keeps an
all-time sum per key in Spark's state store.  The complete result is rewritten by every
micro-batch (see :func:`eventide.streaming.sinks.snapshot_table`), so it can be queried while
the stream runs, and a restart from the checkpoint restores the totals without counting any
message twice.

Plan at scale: partial sums are taken per input partition before the only shuffle (on the
group key), so a state holding a third of all purchases costs one partial row per task, not a
hot partition; the territory file is pinned and broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.payload import DECODED_PURCHASES_SQL, DECODED_VIEWS_SQL, decode_purchases, decode_views
from eventide.operators.enrich import enrich, pin_dimension
from eventide.plans.inputs import Inputs
from eventide.session import run_folder
from eventide.sources.messages import table_stream
from eventide.sources.territories import FULL_FILE, PARSED_TERRITORIES_SQL, PARTIAL_FILE, UNMAPPED_LABEL
from eventide.streaming.sinks import read_snapshot, run_to_end, snapshot_table


# ---- transformations (batch or streaming input) -------------------------------------------

def state_totals(purchases: DataFrame) -> DataFrame:
    """All-time sales per exact state value; null state is its own group."""
    return purchases.groupBy("state").agg(F.sum("totalsaleamount").alias("total_sales"))


def territory_totals(purchases: DataFrame, territories: DataFrame) -> DataFrame:
    """All-time sales per territory; purchases whose state is not listed are dropped."""
    joined = enrich(purchases, territories, on=("state", "state"), how="inner")
    return joined.groupBy("territory").agg(F.sum("totalsaleamount").alias("total_sales"))


def labelled_territory_totals(purchases: DataFrame, territories: DataFrame,
                              label: str = UNMAPPED_LABEL) -> DataFrame:
    """All-time sales per territory, unlisted purchases kept under ``label``.

    The label is applied after grouping, so a territory literally named like the label stays a
    separate row.
    """
    joined = enrich(purchases, territories, on=("state", "state"), how="left")
    totals = joined.groupBy("territory").agg(F.sum("totalsaleamount").alias("total_sales"))
    return totals.select(F.coalesce("territory", F.lit(label)).alias("territory"), "total_sales")


def item_view_counts(views: DataFrame) -> DataFrame:
    """All-time number of views per item; null item is its own group."""
    return views.groupBy("itemid").agg(F.count(F.lit(1)).alias("views"))


# ---- streaming jobs ------------------------------------------------------------------------

def start_running_total(spark: SparkSession, tables_dir: str, folder: str, kind: str,
                        trigger: dict | None = None, source: DataFrame | None = None) -> StreamingQuery:
    """Start one of the running-total streams, writing snapshots to ``folder/result``.

    ``kind`` is ``state``, ``territory``, ``territory_labelled`` or ``item_views``.  The query
    keeps its checkpoint in ``folder/checkpoint``; starting it again with the same folder
    resumes from there.  ``source`` is any stream of hub messages; without it the table is replayed.
    """
    inputs = Inputs(spark, tables_dir)
    if source is None:
        source = table_stream(spark, inputs.path("view_messages" if kind == "item_views" else "purchase_messages"))
    if kind == "item_views":
        views = decode_views(source, inputs.view_schema, with_day=False)
        result = item_view_counts(views)
    else:
        purchases = decode_purchases(source, inputs.purchase_schema, with_local=False)
        if kind == "state":
            result = state_totals(purchases)
        elif kind == "territory":
            result = territory_totals(purchases, pin_dimension(inputs.territories(FULL_FILE)))
        elif kind == "territory_labelled":
            result = labelled_territory_totals(purchases, pin_dimension(inputs.territories(PARTIAL_FILE)))
        else:
            raise ValueError(f"unknown running total {kind!r}")
    return snapshot_table(result, f"{folder}/result", f"{folder}/checkpoint", trigger=trigger)


class LiveTotals:
    """A running-total stream and its newest complete result."""

    def __init__(self, spark: SparkSession, query: StreamingQuery, result_path: str):
        self.spark = spark
        self.query = query
        self.result_path = result_path

    def result(self) -> DataFrame:
        """The totals as of the last finished micro-batch."""
        return read_snapshot(self.spark, self.result_path)

    def stop(self) -> None:
        self.query.stop()


def live_running_total(spark: SparkSession, tables_dir: str, kind: str, folder: str | None = None,
                       trigger: dict | None = None, source: DataFrame | None = None) -> LiveTotals:
    """Start a running-total stream (see :func:`start_running_total`) and return a handle whose
    :meth:`LiveTotals.result` can be queried while it runs.  Reusing ``folder`` resumes it."""
    folder = folder or run_folder(spark, f"live_{kind}")
    query = start_running_total(spark, tables_dir, folder, kind, trigger or {"processingTime": "5 seconds"}, source)
    return LiveTotals(spark, query, f"{folder}/result")


def _finite_running_total(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    folder = run_folder(spark, f"running_{kind}")
    run_to_end(start_running_total(spark, tables_dir, folder, kind))
    return read_snapshot(spark, f"{folder}/result")


def sales_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total sale amount per purchase state, after the whole stream is read."""
    return _finite_running_total(spark, tables_dir, "state")


def sales_by_territory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total sale amount per territory of the full territory file."""
    return _finite_running_total(spark, tables_dir, "territory")


def sales_by_territory_labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total per territory of the partial file, unlisted states as 'No Territory'."""
    return _finite_running_total(spark, tables_dir, "territory_labelled")


def running_view_counts_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of views per item over the view stream."""
    return _finite_running_total(spark, tables_dir, "item_views")


# ---- the same results as DuckDB statements over the raw tables, for tests ----------------

SALES_BY_STATE_SQL = f"""
SELECT state, sum(totalsaleamount) AS total_sales FROM ({DECODED_PURCHASES_SQL}) p GROUP BY state
"""

SALES_BY_TERRITORY_SQL = f"""
SELECT t.territory, sum(p.totalsaleamount) AS total_sales
FROM ({DECODED_PURCHASES_SQL}) p
JOIN ({PARSED_TERRITORIES_SQL}) t ON t.file_name = '{FULL_FILE}' AND p.state = t.state
GROUP BY t.territory
"""

SALES_BY_TERRITORY_LABELLED_SQL = f"""
SELECT coalesce(territory, '{UNMAPPED_LABEL}') AS territory, total_sales FROM (
  SELECT t.territory, sum(p.totalsaleamount) AS total_sales
  FROM ({DECODED_PURCHASES_SQL}) p
  LEFT JOIN (SELECT * FROM ({PARSED_TERRITORIES_SQL}) WHERE file_name = '{PARTIAL_FILE}') t ON p.state = t.state
  GROUP BY t.territory
)
"""

RUNNING_VIEW_COUNTS_BY_ITEM_SQL = f"""
SELECT itemid, count(*) AS views FROM ({DECODED_VIEWS_SQL}) v GROUP BY itemid
"""
