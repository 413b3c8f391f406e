"""Near-duplicate documents: MinHash candidates, sequential Bayesian pruning, exact confirmation.

1. Each text becomes its set of word shingles, a MinHash signature, and one bucket key per band.
   Texts with equal sets count as one from here on.
2. Sets that share a bucket, directly or over others, form a candidate group.
3. Inside a group signatures are compared batch by batch.  A pair leaves as soon as the chance
   that it is similar enough, given the matches so far, falls below ``MISS``; what is left is
   confirmed on the full sets.  Pairs already connected are not looked at again.  Large groups
   are worked on in pairs of blocks, so no task holds a whole group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import blake2b
from math import ceil, comb, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import components
from eventide.llm.shingles import mix, shingle_hashes
from eventide.llm.tables import chunks, id_and_text, table
from eventide.session import run_folder

#: Words in a shingle.
WIDTH = 5
#: Signature positions in a band, and the chance that a pair just similar enough shares no band.
ROWS, UNSEEN = 6, 2e-6
#: Signature positions that are compared before the full sets are.
POSITIONS = 168
#: Signature positions compared at a time, and the chance of losing a similar pair that ends a comparison.
BATCH, MISS = 24, 1e-6
#: Documents, and shingles, that one block of a large group holds at most (on average).
BLOCK_DOCS, BLOCK_SHINGLES = 2000, 2_000_000


def bands_for(percent: int) -> int:
    """Bands that a pair of this similarity needs to share one almost surely."""
    return ceil(log(UNSEEN) / log(1 - (min(percent, 99) / 100) ** ROWS))


@lru_cache(maxsize=2)
def _multipliers(positions: int) -> np.ndarray:
    return mix(np.arange(1, positions + 1, dtype=np.uint64)) | np.uint64(1)


def signature(shingles: np.ndarray, positions: int = POSITIONS) -> np.ndarray:
    """Smallest value of the set under each hash function."""
    found = np.full(positions, 2**32 - 1, np.uint64)
    for start in range(0, len(shingles), 256):
        part = shingles[start:start + 256, None] * _multipliers(positions) >> np.uint64(32)
        np.minimum(found, part.min(0), out=found)
    return found.astype(np.uint32)


def set_key(shingles: np.ndarray) -> bytes:
    return blake2b(shingles.tobytes(), digest_size=16).digest()


@lru_cache(maxsize=8)
def least_matches(percent: int) -> list[int]:
    """Matches a pair needs after each batch to stay likely enough to reach the similarity.

    With every similarity equally likely beforehand, the chance of more than t after m matches in
    k positions is that of at most m successes in k + 1 draws of chance t.
    """
    t, needed = percent / 100, []
    for k in range(BATCH, POSITIONS + 1, BATCH):
        tail, m = 0.0, -1
        while tail < MISS:
            m += 1
            tail += comb(k + 1, m) * t**m * (1 - t) ** (k + 1 - m)
        needed.append(m)
    return needed


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the shared part of two sorted sets is at least ``percent`` per cent of their union."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(both) - shared)


def link(sets: list[np.ndarray], percent: int, blocks: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect whatever similar pairs connect, without going in circles.

    With ``blocks``, only pairs from differing blocks are compared.
    """
    signatures, needed = np.array([signature(s) for s in sets]), least_matches(percent)
    group, links = np.arange(len(sets)), []
    order = np.arange(len(sets))
    if len(sets) > 3:  # begin with the set closest to all others: it connects the most at once
        usual = np.sort(signatures, 0)[len(sets) // 2]
        order = np.argsort(-(signatures == usual).sum(1), kind="stable")
    for place, i in enumerate(order):
        rest = order[place + 1:]
        rest = rest[group[rest] != group[i]]
        if blocks is not None:
            rest = rest[blocks[rest] != blocks[i]]
        matches = np.zeros(len(rest), np.int64)
        for batch, least in enumerate(needed):
            here = slice(batch * BATCH, (batch + 1) * BATCH)
            matches += (signatures[rest, here] == signatures[i, here]).sum(1)
            stay = matches >= least
            rest, matches = rest[stay], matches[stay]
            if not len(rest):
                break
        for j in rest[np.argsort(-matches, kind="stable")]:
            if group[i] != group[j] and similar(sets[i], sets[j], percent):
                links.append((int(i), int(j)))
                group[group == group[j]] = group[i]
    return links


def sketch_texts(docs: DataFrame, percent: int) -> DataFrame:
    """``doc_id, n_shingles, set_key, buckets`` of each text; a text without words has no key or buckets."""
    bands = bands_for(percent)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = _multipliers(bands * ROWS)[:ROWS]
        for batch in chunks(batches, 1 << 20):
            sets = shingle_hashes(batch.column("text").to_pylist(), WIDTH)
            signatures = np.array([signature(s, bands * ROWS) for s in sets]).astype(np.uint64).reshape(len(sets), bands, ROWS)
            buckets = mix(mix((signatures * factors).sum(2)) + np.arange(bands, dtype=np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([set_key(s) if len(s) else None for s in sets], pa.binary()),
                 pa.array([b if len(s) else None for s, b in zip(sets, buckets)], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "buckets"])

    return docs.mapInArrow(run, "doc_id bigint, n_shingles bigint, set_key binary, buckets array<bigint>")


def confirm(candidates: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Links ``left, right`` inside candidate groups (``node, n_shingles, candidates``), confirmed on full sets."""
    sizes = candidates.groupBy("candidates").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK_DOCS), F.ceil(F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    placed = (candidates.join(sizes.select("candidates", blocks.alias("blocks")), "candidates")
              .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("node", F.col("node.doc_id").alias("doc_id"), "block",
                      F.xxhash64("candidates", F.least("block", "other"), F.greatest("block", "other")).alias("task")))

    def run(rows: pa.Table) -> pa.Table:
        nodes, block = rows.column("node").to_pylist(), np.array(rows.column("block").to_pylist())
        sets = shingle_hashes(rows.column("text").to_pylist(), WIDTH)
        # ids can repeat with other texts: only the text that the set came from counts
        own = [i for i, (node, s) in enumerate(zip(nodes, sets)) if set_key(s) == node["set_key"]]
        sets, block = [sets[i] for i in own], block[own]
        found = link(sets, percent, block if len(set(block.tolist())) > 1 else None)
        sides = [pa.array([nodes[own[pair[side]]] for pair in found], rows.schema.field("node").type) for side in (0, 1)]
        return pa.table(sides, ["left", "right"])

    kind = "struct<doc_id: bigint, set_key: binary>"
    return placed.join(docs, "doc_id").select("task", "node", "block", "text").groupBy("task").applyInArrow(
        run, f"left {kind}, right {kind}")


def near_duplicates(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row: its group of near copies and whether it stays.

    Two texts are linked when they share at least ``percent`` per cent of their distinct five-word
    shingles; a shorter text is one shingle, and null or empty texts are linked with nothing.
    ``component_id`` is the smallest id reachable over links, and that document is kept.  Rows
    that repeat an id and a text get the same answer; a row without an id is in no group and kept.
    """
    spark = docs.sparkSession
    source = id_and_text(docs, id_col, text_col).select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    path = run_folder(spark, "near_duplicates")
    sketch_texts(source, percent).write.parquet(path)
    sketches = spark.read.parquet(path)
    known = sketches.where("doc_id is not null and set_key is not null")
    sets = known.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.any_value("n_shingles").alias("n_shingles"),
                                        F.any_value("buckets").alias("buckets"))
    nodes = sets.select(F.struct("doc_id", "set_key").alias("node"), "n_shingles", "buckets")
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first != last")
    groups = components(members.join(shared, "bucket").select(F.col("node").alias("left"), F.col("first").alias("right")))
    groups = groups.unionByName(groups.select(F.col("component").alias("node"), "component").distinct())
    candidates = groups.join(nodes.select("node", "n_shingles"), "node").withColumnRenamed("component", "candidates")
    linked = components(confirm(candidates, source.where("doc_id is not null"), percent))
    heads = nodes.select("node").join(linked, "node", "left").select(
        "node.set_key", F.coalesce("component.doc_id", "node.doc_id").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (sketches.select("doc_id", "n_shingles", "set_key").join(heads, "set_key", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_duplicates(table(spark, tables_dir, "documents"))
