"""Purchases enriched with sales territories: row-level enrichment, quarantine, daily and
ranked territory reports.

The territory file is tiny and fixed; it is pinned once per job and broadcast after a row-count
check, so every report below is a map-side join followed by one aggregation shuffle.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.payload import DECODED_PURCHASES_SQL
from eventide.functions.time import MICROS_PER_SECOND, wall_date, wall_time
from eventide.operators.enrich import enrich, pin_dimension
from eventide.plans.inputs import Inputs
from eventide.plans.sales import SALES_BY_TERRITORY_SQL, territory_totals
from eventide.session import run_folder
from eventide.sources.territories import FULL_FILE, PARSED_TERRITORIES_SQL

_FULL_TERRITORIES_SQL = f"(SELECT state, territory FROM ({PARSED_TERRITORIES_SQL}) WHERE file_name = '{FULL_FILE}')"


def _enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = Inputs(spark, tables_dir)
    return enrich(inputs.purchases(), pin_dimension(inputs.territories(FULL_FILE)), on=("state", "state"))


def purchase_territory_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each purchase message with the territory of every file line listing its state."""
    return _enriched(spark, tables_dir).select(
        "partition", "sequenceNumber", "enqueuedTime", "transactionid", "customerid", "state",
        "totalsaleamount", "territory")


def route_purchases(purchases: DataFrame, territories: DataFrame, enriched_path: str,
                    quarantine_path: str) -> None:
    """Write enriched purchases and quarantined ones (null or unlisted state) to two tables.

    One left join decides both: rows that found a territory line go to ``enriched_path``, the
    others, once each, to ``quarantine_path`` with a reason.  The joined rows are persisted so
    the input is decoded once for both writes.
    """
    dim = territories.withColumn("_listed", F.lit(True))
    joined = enrich(purchases, dim, on=("state", "state"), how="left").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        joined.filter(F.col("_listed")).drop("_listed").write.mode("errorifexists").parquet(enriched_path)
        quarantined = joined.filter(F.col("_listed").isNull()).select(
            "partition", "sequenceNumber", "enqueuedTime", "transactionid", "state", "totalsaleamount",
            F.when(F.col("state").isNull(), "null_state").otherwise("unlisted").alias("reason"))
        quarantined.write.mode("errorifexists").parquet(quarantine_path)
    finally:
        joined.unpersist()


def unmapped_state_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases no territory covers, written to their own table apart from the enriched rows."""
    inputs = Inputs(spark, tables_dir)
    folder = run_folder(spark, "unmapped_state_purchases")
    route_purchases(inputs.purchases(), pin_dimension(inputs.territories(FULL_FILE)),
                    f"{folder}/enriched", f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/quarantine")


def sales_by_territory_local_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases and sales per New York calendar day and territory."""
    e = _enriched(spark, tables_dir).withColumn("local_day", wall_date("enqueuedTime"))
    return e.groupBy("local_day", "territory").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("totalsaleamount").alias("total_sales"))


def approx_amount_quantiles_by_territory(spark: SparkSession, tables_dir: str,
                                         accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile sale amount per territory.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial sketches, so a
    territory holding a third of all purchases costs no more than any other.  Rank error is at
    most n / accuracy.
    """
    e = _enriched(spark, tables_dir).filter(F.col("totalsaleamount").isNotNull())
    q = F.percentile_approx("totalsaleamount", [0.5, 0.9, 0.99], accuracy)
    return e.groupBy("territory").agg(F.count(F.lit(1)).alias("amounts"), q.alias("_q")).select(
        "territory", "amounts", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"))


def top_items_by_sales_per_territory(spark: SparkSession, tables_dir: str, top: int = 5) -> DataFrame:
    """The ``top`` best-selling items by amount in each territory."""
    e = _enriched(spark, tables_dir).filter(F.col("itemid").isNotNull() & F.col("totalsaleamount").isNotNull())
    sales = e.groupBy("territory", "itemid").agg(F.sum("totalsaleamount").alias("sales"))
    w = Window.partitionBy("territory").orderBy(F.col("sales").desc(), F.col("itemid").asc())
    ranked = sales.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top)
    return ranked.select("territory", "rank", "itemid", "sales")


def territory_sales_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each territory's total sales and its share of all territory-mapped sales."""
    inputs = Inputs(spark, tables_dir)
    totals = territory_totals(inputs.purchases(), pin_dimension(inputs.territories(FULL_FILE)))
    grand = F.sum(F.coalesce("total_sales", F.lit(0.0))).over(Window.partitionBy())
    return totals.withColumn("_all", grand).select(
        "territory", "total_sales",
        F.when(F.col("total_sales").isNull() | (F.col("_all") == 0), F.lit(None).cast("double"))
        .otherwise(F.col("total_sales") / F.col("_all")).alias("share"))


def hourly_sales_anomalies(spark: SparkSession, tables_dir: str, spreads: float = 6.0) -> DataFrame:
    """Hours in which a territory's sales lie more than ``spreads`` spreads from what is usual for that hour of the day.

    Usual is the median over all days at the same New York hour, and the spread is the median distance from it;
    single extreme hours move neither.  Hours without a sale count as 0.
    """
    hour = 3600 * MICROS_PER_SECOND
    sold = _enriched(spark, tables_dir).groupBy("territory", F.floor(F.unix_micros("enqueuedTime") / hour).alias("hour")).agg(
        F.coalesce(F.sum("totalsaleamount"), F.lit(0.0)).alias("sales"))
    path = f"{run_folder(spark, 'hourly_sales_anomalies')}/sold"
    sold.write.parquet(path)  # one row per territory and hour, read three times
    sold = spark.read.parquet(path)
    span = sold.agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    grid = sold.select("territory").distinct().crossJoin(F.broadcast(span)).select(  # one row
        F.col("territory").alias("place"), F.explode(F.sequence("first", "last")).alias("at"))
    every = grid.join(sold, F.col("place").eqNullSafe(F.col("territory")) & (F.col("at") == F.col("hour")), "left").select(
        F.col("place").alias("territory"), F.timestamp_micros(F.col("at") * hour).alias("hour_start"), F.coalesce("sales", F.lit(0.0)).alias("sales"))
    local = F.pmod(F.floor(F.unix_micros(wall_time("hour_start")) / hour), F.lit(24))
    same_hour = Window.partitionBy("territory", "local_hour")
    usual = every.withColumn("local_hour", local).withColumn("expected", F.percentile("sales", F.lit(0.5)).over(same_hour))
    spread = usual.withColumn("spread", F.percentile(F.abs(F.col("sales") - F.col("expected")), F.lit(0.5)).over(same_hour))
    return spread.where((F.col("spread") > 0) & (F.abs(F.col("sales") - F.col("expected")) > spreads * F.col("spread"))).select(
        "territory", "hour_start", "sales", "expected", "spread")


_ENRICHED_SQL = f"""
SELECT p.*, t.territory FROM ({DECODED_PURCHASES_SQL}) p JOIN {_FULL_TERRITORIES_SQL} t ON p.state = t.state
"""

PURCHASE_TERRITORY_ENRICHMENT_SQL = f"""
SELECT partition, sequenceNumber, enqueuedTime, transactionid, customerid, state, totalsaleamount, territory
FROM ({_ENRICHED_SQL})
"""

UNMAPPED_STATE_PURCHASES_SQL = f"""
SELECT partition, sequenceNumber, enqueuedTime, transactionid, state, totalsaleamount,
       CASE WHEN state IS NULL THEN 'null_state' ELSE 'unlisted' END AS reason
FROM ({DECODED_PURCHASES_SQL}) p
WHERE state IS NULL OR state NOT IN (SELECT state FROM {_FULL_TERRITORIES_SQL} WHERE state IS NOT NULL)
"""

SALES_BY_TERRITORY_LOCAL_DAY_SQL = f"""
SELECT CAST(timezone('America/New_York', enqueuedTime) AS DATE) AS local_day, territory,
       count(*) AS purchases, sum(totalsaleamount) AS total_sales
FROM ({_ENRICHED_SQL}) GROUP BY 1, 2
"""

TOP_ITEMS_BY_SALES_PER_TERRITORY_SQL = f"""
SELECT territory, CAST(rank AS INTEGER) AS rank, itemid, sales FROM (
  SELECT territory, itemid, sales,
         row_number() OVER (PARTITION BY territory ORDER BY sales DESC, itemid ASC) AS rank
  FROM (SELECT territory, itemid, sum(totalsaleamount) AS sales FROM ({_ENRICHED_SQL})
        WHERE itemid IS NOT NULL AND totalsaleamount IS NOT NULL GROUP BY territory, itemid)
) WHERE rank <= 5
"""

TERRITORY_SALES_SHARE_SQL = f"""
SELECT territory, total_sales,
       CASE WHEN total_sales IS NULL OR sum(coalesce(total_sales, 0)) OVER () = 0 THEN NULL
            ELSE total_sales / sum(coalesce(total_sales, 0)) OVER () END AS share
FROM ({SALES_BY_TERRITORY_SQL})
"""


# ---- enrichment with a replaceable territory file --------------------------------------------

def start_refreshing_enrichment(spark: SparkSession, source: DataFrame, schema, territory_lines: str,
                                file_name: str, folder: str, trigger: dict | None = None):
    """Enrich a purchase stream with a territory file that may be replaced while it runs.

    ``territory_lines`` is a Parquet folder of (file_name, line_no, line) rows.  Every
    micro-batch reads it afresh, so a replaced file applies from the next micro-batch on; rows
    already written keep the mapping of their batch.  Purchases are kept once with a null
    territory when their state is not listed.  Output: decoded purchase columns, ``territory``
    and the ``batch_id`` that enriched them, appended to ``folder/result`` (a replayed batch
    rewrites its own partition).
    """
    from eventide.functions.payload import decode_purchases
    from eventide.sources.territories import territory_rows

    purchases = decode_purchases(source, schema, with_local=False)

    def write(batch: DataFrame, batch_id: int) -> None:
        dim = territory_rows(spark.read.parquet(territory_lines), file_name)
        out = enrich(batch, F.broadcast(dim), on=("state", "state"), how="left").withColumn("batch_id", F.lit(batch_id))
        out.write.mode("overwrite").parquet(f"{folder}/result/batch_id={batch_id}")

    return (purchases.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(**(trigger or {"availableNow": True})).foreachBatch(write).start())


def stream_static_join_with_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The purchase stream enriched with the full territory file, re-read every micro-batch."""
    from eventide.sources.messages import table_stream
    from eventide.streaming.sinks import run_to_end

    inputs = Inputs(spark, tables_dir)
    folder = run_folder(spark, "stream_static_join_with_refresh")
    run_to_end(start_refreshing_enrichment(
        spark, table_stream(spark, inputs.path("purchase_messages")), inputs.purchase_schema,
        inputs.path("territory_file"), FULL_FILE, folder))
    return spark.read.parquet(f"{folder}/result")


# ---- auditing a territory file replacement ---------------------------------------------------

def mapping_changes(parsed: DataFrame, old_file: str, new_file: str) -> DataFrame:
    """States whose set of territories differs between two territory files:
    (state, old_territories, new_territories), each sorted, empty when unlisted."""
    sets = parsed.filter(F.col("file_name").isin(old_file, new_file)).groupBy("state").agg(
        F.sort_array(F.collect_set(F.when(F.col("file_name") == old_file, F.col("territory")))).alias("old_territories"),
        F.sort_array(F.collect_set(F.when(F.col("file_name") == new_file, F.col("territory")))).alias("new_territories"),
        F.max((F.col("file_name") == old_file).cast("int")).alias("_in_old"),
        F.max((F.col("file_name") == new_file).cast("int")).alias("_in_new"))
    changed = (F.col("old_territories") != F.col("new_territories")) | (F.col("_in_old") != F.col("_in_new"))
    return sets.filter(F.col("state").isNotNull() & changed).select("state", "old_territories", "new_territories")


def territory_mapping_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state mapped differently by the full and the partial territory file: both mappings and
    the purchases and sales whose territory would change if one file replaced the other."""
    from eventide.sources.territories import PARTIAL_FILE, parse_territory_lines
    inputs = Inputs(spark, tables_dir)
    changes = mapping_changes(parse_territory_lines(inputs.table("territory_file")), FULL_FILE, PARTIAL_FILE)
    per_state = inputs.purchases().filter(F.col("state").isNotNull()).groupBy("state").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("totalsaleamount").alias("total_sales"))
    return changes.join(per_state, "state", "left").select(
        "state", F.col("old_territories").alias("full_territories"),
        F.col("new_territories").alias("partial_territories"),
        F.coalesce("purchases", F.lit(0)).alias("purchases"), "total_sales")


TERRITORY_MAPPING_CHANGES_SQL = f"""
WITH t AS ({PARSED_TERRITORIES_SQL}),
m AS (
  SELECT state,
         coalesce(list_sort(list_distinct(list(territory) FILTER (WHERE file_name = 'territories_full.txt'
                                                              AND territory IS NOT NULL))), []) AS full_territories,
         coalesce(list_sort(list_distinct(list(territory) FILTER (WHERE file_name = 'territories_partial.txt'
                                                              AND territory IS NOT NULL))), []) AS partial_territories,
         bool_or(file_name = 'territories_full.txt') AS in_full, bool_or(file_name = 'territories_partial.txt') AS in_partial
  FROM t WHERE file_name IN ('territories_full.txt', 'territories_partial.txt') AND state IS NOT NULL GROUP BY state),
p AS (SELECT state, count(*) AS purchases, sum(totalsaleamount) AS total_sales
      FROM ({DECODED_PURCHASES_SQL}) WHERE state IS NOT NULL GROUP BY state)
SELECT m.state, full_territories, partial_territories, coalesce(p.purchases, 0) AS purchases, p.total_sales
FROM m LEFT JOIN p ON m.state = p.state
WHERE full_territories <> partial_territories OR in_full <> in_partial
"""

HOURLY_SALES_ANOMALIES_SQL = f"""
WITH s AS (SELECT territory, time_bucket(INTERVAL 1 HOUR, enqueuedTime) AS h, coalesce(sum(totalsaleamount), 0) AS sales
           FROM ({_ENRICHED_SQL}) GROUP BY ALL),
g AS (SELECT t.territory, x.h FROM (SELECT DISTINCT territory FROM s) t,
             (SELECT unnest(generate_series((SELECT min(h) FROM s), (SELECT max(h) FROM s), INTERVAL 1 HOUR)) AS h) x),
a AS (SELECT g.territory, g.h AS hour_start, coalesce(s.sales, 0) AS sales, hour(timezone('America/New_York', g.h)) AS local
      FROM g LEFT JOIN s ON s.territory IS NOT DISTINCT FROM g.territory AND s.h = g.h),
m AS (SELECT territory, local, median(sales) AS expected FROM a GROUP BY ALL),
e AS (SELECT a.*, m.expected FROM a JOIN m ON m.territory IS NOT DISTINCT FROM a.territory AND m.local = a.local),
p AS (SELECT territory, local, median(abs(sales - expected)) AS spread FROM e GROUP BY ALL)
SELECT e.territory, hour_start, sales, expected, spread
FROM e JOIN p ON p.territory IS NOT DISTINCT FROM e.territory AND p.local = e.local
WHERE spread > 0 AND abs(sales - expected) > 6 * spread
"""
