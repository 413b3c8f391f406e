"""Ranked lexical search: the best documents for each of many queries, in order of vector length.

1. One pass over the texts keeps, per document, its length and how often it holds each query term.
   These small vectors are stored; all later steps read only them.
2. With the corpus counts known, every entry becomes its impact: high for rare terms and short texts.
3. Vectors are dealt into buckets by length, longest first.  No product can exceed the lengths of
   its two vectors multiplied (Cauchy-Schwarz), so a query skips every bucket, and the end of a
   bucket, that is too short to reach its best documents so far.
4. Inside a bucket the heaviest query terms are multiplied out and the rest is bounded by the lengths
   that remain.  Only documents that can still get in are scored, in whole numbers.

Queries are taken in blocks of bounded size; every block runs against all documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from eventide.llm.tables import chunks, id_and_text, table
from eventide.session import run_folder

#: Documents returned for each query.
TOP = 50
#: Characters of query text in one block.
BLOCK_CHARS = 4_000_000
#: Longest vectors that are scored first, to give every query a score to beat.
LEADERS = 4096
#: Query terms that are multiplied out before the rest is bounded.
FOCUS = 6
#: Parts into which each query's results are dealt before they are ranked together.
PARTS = 64

#: Terms are runs of digits, letters and characters beyond ASCII; only A-Z change to lower case.
FOLD = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return text.translate(FOLD).split()


@dataclass
class Corpus:
    """Counts over all documents with terms: how many there are, their terms, and each query term's weight."""

    documents: int
    terms: int
    weights: np.ndarray

    def impacts(self, n_terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """What an occurrence count is worth in a document of ``n_terms`` terms."""
        length = 100 - 50 + 50 * n_terms * self.documents // self.terms
        return 10**9 * counts // (1000 * counts + 20 * length)


class Query:
    """One query as a vector: the roots of its terms' weights, heaviest first."""

    def __init__(self, terms: list[int], weights: np.ndarray):
        self.terms = np.array(sorted(terms, key=lambda t: (-weights[t], t)), np.int64)
        self.roots = np.sqrt(weights[self.terms].astype(float))
        self.length = float(np.sqrt((self.roots**2).sum()))
        self.rest = float(np.sqrt((self.roots[FOCUS:]**2).sum()))


class Bucket:
    """Document vectors in falling order of length, by document and by term."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, terms: np.ndarray, impacts: np.ndarray,
                 weights: np.ndarray):
        self.ids, self.lengths, self.sizes, self.terms, self.impacts = ids, lengths, sizes, terms, impacts
        self.starts = np.cumsum(sizes) - sizes
        by_term = np.argsort(terms, kind="stable")
        self.rows = np.repeat(np.arange(len(ids)), sizes)[by_term]
        self.values = (np.sqrt(weights[terms].astype(float)) * impacts)[by_term]
        self.places = np.searchsorted(terms[by_term], np.arange(len(weights) + 1))

    def candidates(self, query: Query, least: int) -> np.ndarray:
        """Documents that may score ``least`` or more."""
        slack = 1 + 1e-9  # rounding must not lose a document
        reach = np.searchsorted(-self.lengths, -least / (query.length * slack), "right")
        if not reach:
            return np.empty(0, np.int64)
        product, used = np.zeros(len(self.ids)), np.zeros(len(self.ids))
        for term, root in zip(query.terms[:FOCUS], query.roots):
            here = slice(self.places[term], self.places[term + 1])
            product[self.rows[here]] += root * self.values[here]
            used[self.rows[here]] += self.values[here]**2
        left = np.sqrt(np.maximum(self.lengths[:reach]**2 * slack - used[:reach], 0))
        return np.flatnonzero((product[:reach] + query.rest * left) * slack >= least)

    def scores(self, documents: np.ndarray, query: Query, weights: np.ndarray) -> np.ndarray:
        """Exact scores of some documents."""
        sizes = self.sizes[documents]
        firsts = np.cumsum(sizes) - sizes
        entries = np.repeat(self.starts[documents] - firsts, sizes) + np.arange(sizes.sum())
        own = np.zeros(len(weights), np.int64)
        own[query.terms] = weights[query.terms]
        return np.add.reduceat(own[self.terms[entries]] * self.impacts[entries], firsts)


def best_documents(buckets: Iterable[Bucket], queries: list[Query], weights: np.ndarray, least: np.ndarray,
                   top: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Ids and scores of each query's ``top`` best documents that score at least its entry of ``least``."""
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)
    least = least.copy()
    for bucket in buckets:
        for q, query in enumerate(queries):
            documents = bucket.candidates(query, least[q]) if query.length else []
            if not len(documents):
                continue
            scores = bucket.scores(documents, query, weights)
            good = scores >= least[q]
            ids = np.concatenate([found[q][0], bucket.ids[documents[good]]])
            scores = np.concatenate([found[q][1], scores[good]])
            order = np.lexsort((ids, -scores))[:top]
            found[q] = ids[order], scores[order]
            if len(order) == top:
                least[q] = max(least[q], scores[order[-1]])
    return found


def term_counts(docs: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """``doc_id, n_terms, terms, counts`` of each text that has terms; only numbered terms are listed."""
    known = number.keys()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            sizes, ends, terms, counts = [], [0], [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                held = Counter(terms_of(text))
                sizes.append(held.total())
                shared = held.keys() & known
                terms.extend(number[t] for t in shared)
                counts.extend(held[t] for t in shared)
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32())) for values in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), *lists],
                                             ["doc_id", "n_terms", "terms", "counts"])

    return docs.mapInArrow(run, "doc_id bigint, n_terms bigint, terms array<int>, counts array<int>").where("n_terms > 0")


def _flat(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Sizes of the lists and all their values in a row."""
    return np.diff(column.offsets.to_numpy()).astype(np.int64), column.flatten().to_numpy().astype(np.int64)


def impact_vectors(counted: DataFrame, corpus: Corpus) -> DataFrame:
    """``doc_id, length, terms, impacts`` of each document that can score for some query."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms = _flat(batch.column("terms"))
            counts = _flat(batch.column("counts"))[1]
            impacts = corpus.impacts(np.repeat(batch.column("n_terms").to_numpy(), sizes), counts)
            squares = np.concatenate([[0.0], np.cumsum(corpus.weights[terms] * impacts.astype(float)**2)])
            ends = np.cumsum(sizes)
            lists = [pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(values, pa.int32()))
                     for values in (terms, impacts)]
            # differences of running sums can fall short by rounding, so leave room
            room = squares[-1] * 1e-12
            lengths = np.sqrt(np.where(sizes > 0, squares[ends] - squares[ends - sizes] + room, 0))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths), *lists], ["doc_id", "length", "terms", "impacts"])

    return counted.where("doc_id is not null").mapInArrow(
        run, "doc_id bigint, length double, terms array<int>, impacts array<int>").where("length > 0")


def search_vectors(vectors: DataFrame, ids: list, id_type: DataType, queries: list[Query], weights: np.ndarray,
                   least: np.ndarray, top: int) -> DataFrame:
    """``item_id, doc_id, score`` of the best documents within each partition of ``vectors``, longest first."""
    arrow = to_arrow_type(id_type)

    def buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[Bucket]:
        for batch in chunks(batches, 8 << 20):
            sizes, terms = _flat(batch.column("terms"))
            yield Bucket(batch.column("doc_id").to_numpy(), batch.column("length").to_numpy(), sizes, terms,
                         _flat(batch.column("impacts"))[1], weights)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for item, (documents, scores) in zip(ids, best_documents(buckets(batches), queries, weights, least, top)):
            if len(documents):
                yield pa.RecordBatch.from_arrays([pa.array([item] * len(documents), arrow), pa.array(documents), pa.array(scores)],
                                                 ["item_id", "doc_id", "score"])

    return vectors.mapInArrow(run, f"item_id {id_type.simpleString()}, doc_id bigint, score bigint")


def ranked(found: DataFrame, top: int) -> DataFrame:
    """``item_id, rank, doc_id, score``: the best of all buckets, first within parts so that no task gets all."""
    place = F.row_number().over(Window.partitionBy("item_id", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))).orderBy(F.desc("score"), "doc_id"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return (found.withColumn("place", place).where(F.col("place") <= top).withColumn("rank", rank).where(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))


def search_block(docs: DataFrame, items: dict, id_type: DataType, top: int) -> DataFrame:
    """The ranking for one block of queries, given as their ids with their sets of terms."""
    spark = docs.sparkSession
    number = {term: i for i, term in enumerate(sorted(set().union(*items.values())))}
    path = run_folder(spark, "lexical_search")
    term_counts(docs, number).write.parquet(path)
    counted = spark.read.parquet(path)
    totals = counted.agg(F.count("*").alias("documents"), F.sum("n_terms").alias("terms")).first()
    holders = np.zeros(len(number), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row per query term
        holders[row.term] = row["count"]
    weights = np.array([int(1000 * log((2 * totals.documents + 2) / (2 * df + 1))) for df in holders.tolist()], np.int64)
    vectors = impact_vectors(counted, Corpus(totals.documents, totals.terms or 1, weights))

    ids, queries = list(items), [Query([number[t] for t in terms], weights) for terms in items.values()]
    least = np.ones(len(ids), np.int64)
    numbers = spark.range(0).schema["id"].dataType
    leaders = search_vectors(vectors.orderBy(F.desc("length")).limit(LEADERS), list(range(len(ids))), numbers, queries, weights, least, top)
    for row in ranked(leaders, top).where(F.col("rank") == top).collect():  # one row per query
        least[row.item_id] = row.score
    longest_first = vectors.repartitionByRange(F.desc("length"), "doc_id").sortWithinPartitions(F.desc("length"))
    return ranked(search_vectors(longest_first, ids, id_type, queries, weights, least, top), top)


def search(docs: DataFrame, items: DataFrame, top: int = TOP, id_col: str = "doc_id", text_col: str = "text",
           item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` documents with the highest scores above 0 for each item.

    A score adds up, over the distinct terms that item and document share, the term's rarity times how much
    the document is about it.  Equal scores rank by ascending document id.  Items that repeat an id are one
    item with the terms of all of them; items and texts that are null or without terms find nothing.
    Documents without an id count in the statistics but are not ranked; rows that repeat an id are each
    ranked.  Other columns, whatever their names, are not looked at.
    """
    texts = id_and_text(docs, id_col, text_col).select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    wanted = items.select(F.col(item_id_col).alias("item_id"), F.coalesce(F.col(item_text_col), F.lit("")).alias("text"))
    id_type = wanted.schema["item_id"].dataType
    blocks = ceil((wanted.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK_CHARS)
    result = None
    for block in range(blocks):
        held: dict = {}
        for row in wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():  # BLOCK_CHARS on average
            held.setdefault(row.item_id, set()).update(terms_of(row.text.encode()))
        if any(held.values()):
            part = search_block(texts, held, id_type, top)
            result = part if result is None else result.unionByName(part)
    if result is None:
        return docs.sparkSession.createDataFrame([], f"item_id {id_type.simpleString()}, rank int, doc_id bigint, score bigint")
    return result


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that are closest to each benchmark item."""
    return search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
