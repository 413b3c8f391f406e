"""How quality filters interact: what each one removes, for every order in which they can run.

A document either passes or fails each of the five filters, so a part of the corpus is described in full by
how many of its documents show each of the 32 patterns.  Spark counts these patterns; the counts of a part
then form a 2x2x2x2x2 tensor, one axis per filter.  A step of an order is a contraction of that tensor that
selects "passes" along the axes of earlier filters, "fails" along its own and "all" along the later ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import table
from eventide.session import run_folder

#: A: too short, B: repetitive vocabulary, C: many capitals, D: markup signs, E: copy of an earlier document.
FILTERS = "ABCDE"
PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
BETWEEN_WORDS = r"[\x20\x09-\x0D]+"


def text_failures(text: Column) -> list[Column]:
    """Whether a text fails each of the filters that look at one document alone, A to D."""
    words = F.array_remove(F.split(text, BETWEEN_WORDS), "")
    return [F.size(words) < 200,
            100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text),
            text.rlike(r"[#$%&*|]")]


def pattern_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, pattern, documents, good, toxic``: documents per part that pass and fail the same filters.

    ``pattern`` has one bit per filter, the first filter's the highest, set where the filter fails.
    The first copy of a text is found by an aggregate that combines early, so that a text held by very
    many documents never gathers in one task; all others fail filter E.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    marked = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.md5(text)).alias("copy_of"), *(
        fails.cast("int").alias(name) for name, fails in zip(FILTERS, text_failures(text))))
    known = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    bits = sum((F.col(name) * 2**(len(FILTERS) - 1 - i) for i, name in enumerate(FILTERS[:-1])), F.lit(0))
    path = run_folder(spark, "filter_audit")
    (marked.join(known, "doc_id", "left")
     .select("doc_id", "part", "copy_of", bits.alias("pattern"), *(F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic")))
     .write.parquet(path))
    rows = spark.read.parquet(path)

    def counted(some: DataFrame) -> DataFrame:
        return some.groupBy("part", "pattern").agg(F.count("*").alias("documents"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))

    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "part", "pattern", "good", "toxic"))
    firsts = counted(rows.groupBy("copy_of").agg(first.alias("first")).select("first.*"))
    values = ("documents", "good", "toxic")
    copies = counted(rows).unionByName(firsts.select("part", "pattern", *((-F.col(c)).alias(c) for c in values)))
    return (copies.withColumn("pattern", F.col("pattern") + 1).unionByName(firsts)
            .groupBy("part", "pattern").agg(*(F.sum(c).alias(c) for c in values)))


def selections() -> tuple[list[tuple[str, int]], dict[str, np.ndarray]]:
    """All steps of all orders, and for each measure what every step selects along every axis."""
    steps = [("".join(order), step) for order in permutations(FILTERS) for step in range(len(FILTERS))]

    def select(earlier, own, later) -> np.ndarray:
        return np.array([[earlier if order.index(f) < step else own if order.index(f) == step else later for f in FILTERS]
                         for order, step in steps])

    return steps, {"kept": select(PASS, PASS, ALL), "removed": select(PASS, FAIL, ALL), "failing": select(ALL, FAIL, ALL),
                   "unique_fails": select(PASS, FAIL, PASS)}


def contract(tensors: np.ndarray, selected: np.ndarray) -> np.ndarray:
    """Documents that each step selects from each of the tensors."""
    return np.einsum("...abcde,sa,sb,sc,sd,se->...s", tensors, *(selected[:, axis] for axis in range(len(FILTERS))))


def step_measures(tensors: np.ndarray) -> dict[str, np.ndarray]:
    """Per part and step: the counts that the audit reports, from ``tensors[part, documents/good/toxic, ...]``."""
    steps, selected = selections()
    documents = {name: contract(tensors[:, 0], chosen) for name, chosen in selected.items()}
    removed, owner = documents["removed"], np.array([FILTERS.index(order[step]) for order, step in steps])
    shares = np.stack([removed[:, owner == f].sum(1) for f in range(len(FILTERS))], 1)
    return {"kept": documents["kept"], "removed": removed, "redundant": documents["failing"] - removed,
            "unique_fails": documents["unique_fails"], "good_lost": contract(tensors[:, 1], selected["removed"]),
            "toxic_lost": contract(tensors[:, 2], selected["removed"]), "shapley": shares[:, owner]}


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part (value of ``lang``; null is an empty string), order of the filters and step.

    ``kept`` and ``removed`` count documents after and at this step, ``redundant`` those that fail its filter
    but were gone before, ``unique_fails`` those that fail no other filter, ``good_lost`` and ``toxic_lost``
    removed documents that are labelled so, and ``shapley`` what the filter removes over all orders together.
    A null text is an empty one.  Of documents with the same text the one with the smallest id passes filter E;
    of rows that repeat id and text, one does.  An id that is labelled repeatedly counts as good or toxic if any
    of its labels says so.  Other columns are not looked at; no documents give no rows.
    """
    cells = pattern_counts(docs, labels).groupBy("part").agg(
        F.collect_list(F.struct("pattern", "documents", "good", "toxic")).alias("cells"))  # 32 at most
    steps, _ = selections()
    orders, places = [order for order, _ in steps], [step + 1 for _, step in steps]
    counts = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, held in zip(batch.column("part").to_pylist(), batch.column("cells").to_pylist()):
                flat = np.zeros((1, 3, 2**len(FILTERS)), np.int64)
                for cell in held:
                    flat[0, :, cell["pattern"]] = cell["documents"], cell["good"], cell["toxic"]
                measures = step_measures(flat.reshape(1, 3, *[2] * len(FILTERS)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(steps)), pa.array(orders), pa.array(places, pa.int32()), *(pa.array(measures[c][0]) for c in counts)],
                    ["part", "filter_order", "step", *counts])

    return cells.mapInArrow(run, "part string, filter_order string, step int, " + ", ".join(f"{c} bigint" for c in counts))


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of all documents, per language."""
    return audit_filters(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
