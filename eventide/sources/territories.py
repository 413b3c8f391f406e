"""Territory files: pipe-delimited ``state|territory`` text with a header line.

The files arrive as lines (file_name, line_no, line).  Parsing is literal: a trailing carriage
return is removed, blank lines and lines equal to the header are skipped, the line is split at
``|`` and the first two pieces are the state and the territory.  Nothing is trimmed,
case-folded or de-duplicated, because the joins match states exactly and a state listed twice
must count twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FULL_FILE = "territories_full.txt"
PARTIAL_FILE = "territories_partial.txt"
UNMAPPED_LABEL = "No Territory"


def parse_territory_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, line) rows to (file_name, line_no, state, territory) rows."""
    clean = lines.withColumn("text", F.regexp_replace("line", "\r$", ""))
    headers = clean.filter(F.col("line_no") == 1).select("file_name", F.col("text").alias("header"))
    body = clean.filter(F.col("line_no") > 1).join(F.broadcast(headers), "file_name", "left")
    body = body.filter((F.col("text") != "") & ~F.col("text").eqNullSafe(F.col("header")))
    pieces = F.split(F.col("text"), r"\|", -1)
    return body.select(
        "file_name",
        F.col("line_no").cast("int").alias("line_no"),
        F.nullif(F.try_element_at(pieces, F.lit(1)), F.lit("")).alias("state"),
        F.nullif(F.try_element_at(pieces, F.lit(2)), F.lit("")).alias("territory"),
    )


def territory_rows(lines: DataFrame, file_name: str) -> DataFrame:
    """The (state, territory) rows of one territory file."""
    parsed = parse_territory_lines(lines.filter(F.col("file_name") == file_name))
    return parsed.select("state", "territory")


def read_delimited(spark: SparkSession, path: str, sep: str = "|") -> DataFrame:
    """A delimited text file with a header, read with Spark's CSV reader (columns as text)."""
    return spark.read.option("header", "true").option("sep", sep).csv(path)


def line_conflicts(parsed: DataFrame) -> DataFrame:
    """Per file and state: states listed more than once, or listed without a territory."""
    grouped = parsed.groupBy("file_name", "state").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("territory").alias("_with_territory"),
        F.sort_array(F.collect_set("territory")).alias("territories"),
    )
    return grouped.filter((F.col("lines") > 1) | (F.col("_with_territory") < F.col("lines"))).select(
        "file_name", "state", "lines", "territories")


# DuckDB statement parsing the same lines, used as a test oracle over table `territory_file`.
PARSED_TERRITORIES_SQL = r"""
SELECT l.file_name, CAST(l.line_no AS INTEGER) AS line_no,
       nullif(string_split(l.text, '|')[1], '') AS state,
       nullif(string_split(l.text, '|')[2], '') AS territory
FROM (SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text FROM territory_file) l
LEFT JOIN (SELECT file_name, regexp_replace(line, '\r$', '') AS header FROM territory_file WHERE line_no = 1) h
  ON l.file_name = h.file_name
WHERE l.line_no > 1 AND l.text <> '' AND l.text IS DISTINCT FROM h.header
"""

TERRITORY_LINE_CONFLICTS_SQL = f"""
SELECT file_name, state, count(*) AS lines,
       coalesce(list_sort(list_distinct(list(territory) FILTER (WHERE territory IS NOT NULL))), []) AS territories
FROM ({PARSED_TERRITORIES_SQL}) p
GROUP BY file_name, state
HAVING count(*) > 1 OR count(territory) < count(*)
"""
