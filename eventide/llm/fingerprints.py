"""Document fingerprints that say which passages two versions differ in.

A fingerprint is an invertible Bloom lookup table over digests of a text's passages.  Taking one
table from another leaves only the digests that differ; cells holding a single digest give it
up, which frees further cells, until all are known.  When too many differ for the table, the
comparison starts again with a larger one.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from eventide.llm.tables import chunks, id_and_text, table

#: A passage: up to eight words of a line, ending early at a punctuation mark.
PASSAGE = re.compile(r"(?:[^\s.,;:!?]++[^\S\n]*+){1,8}+[.,;:!?]*+|[.,;:!?]++")
#: Cells per part of the table that a fingerprint holds; each digest goes to one cell of each part.
PART_CELLS, PARTS = 8, 3


def passage_digests(text: str) -> set[int]:
    """64-bit digests of the distinct passages of a text."""
    return {xxh3_64_intdigest(p.strip()) for p in set(PASSAGE.findall(text))}


def checksum(digests: np.ndarray) -> np.ndarray:
    """A second number for each digest, by which a cell that holds just one digest is known."""
    return digests * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0x632BE59BD9B4E019) ^ digests >> np.uint64(29)


def add_digests(tables: np.ndarray, rows: np.ndarray, digests: np.ndarray, signs: np.ndarray | np.uint64 = np.uint64(1)) -> None:
    """Add each digest, and its checksum, to its cells in the table of its row.

    ``tables`` has the shape (2, rows, cells); a part has a power of two of cells and sums wrap around.
    """
    cells = tables.shape[2]
    size = cells // PARTS
    values = digests * signs, checksum(digests) * signs
    for part in range(PARTS):
        at = rows * cells + part * size + (digests >> np.uint64(21 * part) & np.uint64(size - 1)).astype(np.int64)
        for table, value in zip(tables, values):
            np.add.at(table.reshape(-1), at, value)


def sketches(digests: list[np.ndarray], size: int) -> np.ndarray:
    """One table with ``size`` cells a part for each array of digests."""
    tables = np.zeros((2, len(digests), PARTS * size), np.uint64)
    if digests:
        add_digests(tables, np.repeat(np.arange(len(digests)), [len(d) for d in digests]), np.concatenate(digests))
    return tables


def peel(rest: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Recover the digests that differ from the differences of tables, for all rows at once.

    Gives row, digest and sign (1: only in the left version, -1 as unsigned: only in the right one) of
    each, and for each row whether all were found; if not, too many differ for the table.
    """
    rest = rest.copy()
    found = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64))]
    open_rows = np.arange(rest.shape[1])
    for _ in range(rest.shape[2]):  # every pass empties a cell, or it is the last
        sums, checks = rest[:, open_rows]
        held = (sums | checks) != 0
        left, right = held & (checksum(sums) == checks), held & (checksum(-sums) == -checks)
        row, cell = np.nonzero(left | right)
        if not len(row):
            break
        sign = np.where(left[row, cell], np.uint64(1), np.uint64(2**64 - 1))
        row, digest = open_rows[row], sums[row, cell] * sign
        order = np.lexsort((digest, row))  # a digest may be alone in several of its cells
        row, digest, sign = row[order], digest[order], sign[order]
        new = np.append(True, (row[1:] != row[:-1]) | (digest[1:] != digest[:-1]))
        row, digest, sign = row[new], digest[new], sign[new]
        add_digests(rest, row, digest, -sign)
        found.append((row, digest, sign))
        open_rows = np.unique(row)
    return *map(np.concatenate, zip(*found)), ~rest.any(axis=(0, 2))


def differences(left: list[np.ndarray], right: list[np.ndarray], first: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Digests only in the left and only in the right version of each pair.

    ``first`` holds the differences of the pairs' fingerprint tables; pairs in which too many passages
    differ are sketched and peeled again in tables four times larger each time.
    """
    out: list = [None] * len(left)
    todo, rest, size = np.arange(len(left)), first, PART_CELLS
    while len(todo):
        rows, digests, signs, solved = peel(rest)
        order = np.argsort(rows, kind="stable")
        ends = np.searchsorted(rows[order], np.arange(len(todo) + 1))
        for i in np.nonzero(solved)[0]:
            own = order[ends[i]:ends[i + 1]]
            out[todo[i]] = digests[own[signs[own] == 1]], digests[own[signs[own] != 1]]
        todo, size = todo[~solved], size * 4
        rest = sketches([left[i] for i in todo], size) - sketches([right[i] for i in todo], size)
    return out


def compare(texts: list[str], pairs: list[tuple[int, int]]) -> tuple[list[str], list[float]]:
    """Fingerprints of the texts, and for each pair of positions the shared passages over all passages.

    A fingerprint is the number of passages and the first table, as text; equal texts have equal
    fingerprints, and two texts without passages have the likeness 1.
    """
    digests = [np.fromiter(passage_digests(t), np.uint64) for t in texts]
    tables = sketches(digests, PART_CELLS)
    cells = np.ascontiguousarray(tables.transpose(1, 2, 0))
    prints = [f"{len(d)}:{base64.b64encode(c.tobytes()).decode()}" for d, c in zip(digests, cells)]
    a, b = np.array(pairs, np.int64).reshape(-1, 2).T
    found = differences([digests[i] for i in a], [digests[i] for i in b], tables[:, a] - tables[:, b])
    likeness = []
    for i, j, (only_left, only_right) in zip(a, b, found):
        total, differing = len(digests[i]) + len(digests[j]), len(only_left) + len(only_right)
        likeness.append((total - differing) / (total + differing) if total else 1.0)
    return prints, likeness


def compare_versions(docs: DataFrame, id_col: str, text_col: str, others: dict[str, str]) -> DataFrame:
    """Fingerprint a text and compare it with other texts of the same row.

    ``others`` maps column names to a prefix; each gives ``<prefix>_fingerprint`` and
    ``<prefix>_likeness`` beside ``doc_id`` and ``fingerprint``.  Null texts are empty ones, and
    each input row gives one row.
    """
    columns = [F.coalesce(F.col(c), F.lit("")).alias(f"text_{i}") for i, c in enumerate([text_col, *others])]
    source = docs.select(F.col(id_col).alias("doc_id"), *columns)
    names = ["doc_id", "fingerprint", *(f"{p}_{x}" for p in others.values() for x in ("fingerprint", "likeness"))]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            place: dict[str, int] = {}  # a text that several rows hold is fingerprinted once
            first, *rest = ([place.setdefault(t, len(place)) for t in c.to_pylist()] for c in batch.columns[1:])
            prints, likeness = compare(list(place), [pair for other in rest for pair in zip(first, other)])
            columns = [batch.column(0), pa.array([prints[i] for i in first], pa.string())]
            for k, other in enumerate(rest):
                columns += [pa.array([prints[i] for i in other], pa.string()),
                            pa.array(likeness[k * len(first):(k + 1) * len(first)], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names)

    ddl = ", ".join(f"{n} {'double' if n.endswith('likeness') else 'string'}" for n in names[1:])
    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, {ddl}")


def with_next_text(docs: DataFrame, rows_per_range: int = 2000) -> DataFrame:
    """``doc_id, text, next_text``: each text with that of the next document by ascending id.

    The last document is followed by the first.  Ids are cut into ranges of about equal numbers of
    rows; the first row of a range also goes to the range before it, so every range is worked on
    by itself and each text is shuffled once.  Rows of equal id follow one another by text, and
    rows without an id come first.
    """
    source = id_and_text(docs)
    ranges = max(1, source.count() // rows_per_range)
    cuts = source.select("doc_id").approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.1 / ranges) if ranges > 1 else []
    infinity = float("inf")
    position = F.coalesce(F.col("doc_id").cast("double"), F.lit(-infinity)).alias("position")
    ranged = Bucketizer(splits=[-infinity, *sorted(set(cuts) or {0.0}), infinity], inputCol="position", outputCol="range") \
        .transform(source.select("doc_id", "text", position)).drop("position")
    firsts = sorted((r[0], r[1]) for r in ranged.groupBy("range").agg(
        F.min(F.struct(F.col("doc_id").isNotNull(), "doc_id")).alias("first")).select("range", "first.doc_id").collect())
    before = [(firsts[i][0], firsts[i][1], firsts[i - 1][0]) for i in range(len(firsts))]
    heads = docs.sparkSession.createDataFrame(before, "range double, first_id bigint, before double")
    own = F.struct(F.col("range"), F.lit(False).alias("borrowed"))
    lent = F.struct(F.col("before").alias("range"), F.lit(True).alias("borrowed"))
    placed = (ranged.join(F.broadcast(heads), "range")
              .select("doc_id", "text", F.explode(F.when(F.col("doc_id").eqNullSafe(F.col("first_id")), F.array(own, lent))
                                                  .otherwise(F.array(own))).alias("place"))
              .select("doc_id", "text", "place.*"))

    def pair(rows: pa.Table) -> pa.Table:
        ordered = sorted(zip(*(rows.column(c).to_pylist() for c in ("borrowed", "doc_id", "text"))),
                         key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2]))
        kept = [r for r in ordered if not r[0]]
        texts = [r[2] for r in kept]
        follower = next(r[2] for r in ordered if r[0])
        return pa.table({"doc_id": pa.array([r[1] for r in kept], rows.schema.field("doc_id").type), "text": texts,
                         "next_text": [*texts[1:], follower]})

    return placed.groupBy("range").applyInArrow(
        pair, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, text string, next_text string")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document, compare it with an edited version and with the next document.

    The edited version has its last half replaced by the start of the next document.
    """
    pairs = with_next_text(table(spark, tables_dir, "documents"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    texts = pairs.withColumn("edited", edited)
    facts = F.struct("doc_id", F.length("text").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    compared = compare_versions(texts.select(facts.alias("facts"), "text", "edited", "next_text"), "facts", "text",
                                {"edited": "edited", "next_text": "next"})
    return compared.select("doc_id.*", "fingerprint", "edited_fingerprint", F.col("edited_likeness").alias("near_edited"),
                           F.col("next_likeness").alias("near_next"))
