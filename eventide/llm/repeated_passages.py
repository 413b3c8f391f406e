"""Removal of passages that repeat across or within documents, by sliding spans of sentences and of words.

A span starts at every sentence and takes in as many of the following ones as it needs to hold two
sentences and ``SPAN_WORDS`` words: a single stock sentence is no passage.  Where sentences are too
long for that, spans of ``RUN_WORDS`` words are taken, dense enough that any ``PASSAGE_WORDS`` words
in a row hold a whole span.  Spans are hashed and joined over the whole corpus.  Where one occurs more than once, only its first occurrence
(smallest document id, then position) stays; the words that any other occurrence covers are cut.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.shingles import POWER_BASE, mix, word_hashes
from eventide.llm.tables import chunks, table, unused_name
from eventide.session import run_folder

#: White space after the end of a sentence; a full stop inside a word or number ends none.
SENTENCE_GAP = re.compile(r"""\s(?:(?<=[.!?]\s)|(?<=[.!?]["')\]”’»]\s))""")
WORD = re.compile(r"\S+")
#: Two or three common sentences hold this many words.
SPAN_WORDS = 20
#: What is shorter, such as an abbreviation with its full stop, does not count as one of the two sentences.
SENTENCE_WORDS = 4
#: Any repeated passage of this many words is found, however it is punctuated and whatever surrounds it.
PASSAGE_WORDS = 51
#: Of so many words in a row, the one with the smallest hash starts a run.
ANCHOR_WORDS = 4
RUN_WORDS = PASSAGE_WORDS - ANCHOR_WORDS + 1
INVERSE_BASE = np.uint64(pow(int(POWER_BASE), -1, 1 << 64))


def sentences_of(text: str) -> list[str]:
    """The sentences of a text, which join to the text again."""
    ends = [m.end() for m in SENTENCE_GAP.finditer(text)]
    return [text[start:end] for start, end in zip([0, *ends], [*ends, len(text)])]


def word_counts(parts: list[str]) -> np.ndarray:
    """Number of words up to the end of each part that has any."""
    return np.cumsum([n for n in (len(part.split()) for part in parts) if n], dtype=np.int64)


def sentence_spans(text: str, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of each span of sentences, which starts after a sentence or a line break."""
    starts = np.unique(np.concatenate([[0], ends[:-1], word_counts(text.split("\n"))[:-1]]))
    counted = np.cumsum(np.diff(ends, prepend=0) >= SENTENCE_WORDS)
    before = np.append(0, counted)[np.searchsorted(ends, starts, "right")]
    last = np.maximum(np.searchsorted(ends, starts + SPAN_WORDS), np.searchsorted(counted, before + 2))
    whole = last < len(ends)
    return starts[whole], ends[last[whole]]


def run_starts(words: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of words start, and the starts of all passages that hold none of the given spans.

    A span counts only with words of the passage on both sides, which show in any surroundings
    where its sentences begin and end.
    """
    passages = np.arange(len(words) - PASSAGE_WORDS + 1)
    nearest = np.append(np.minimum.accumulate(stops[::-1])[::-1], len(words) + PASSAGE_WORDS)
    passages = passages[nearest[np.searchsorted(starts, passages, "right")] >= passages + PASSAGE_WORDS]
    near = np.lib.stride_tricks.sliding_window_view(words, ANCHOR_WORDS)[passages]
    return np.unique(passages + near.argmin(1)), passages


def spans_of(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Per span of a text its hash, and its first word and end.

    Case and white space make no difference to the hash.
    """
    words = word_hashes([" ".join(text.lower().split())])[0]
    if len(words) < SPAN_WORDS:
        return np.empty(0, np.int64), np.empty((0, 2), np.int64)
    ends = word_counts(sentences_of(text))
    starts, stops = sentence_spans(text, ends)
    spans = [starts << 32 | stops]
    if len(starts):  # up to the end of the text, however short its last sentence is
        spans.append(starts[-1:] << 32 | len(words))
    if len(words) >= PASSAGE_WORDS:
        known = ends[np.searchsorted(ends, starts)] == starts
        runs, passages = run_starts(words, starts[known], stops[known])
        edges = passages[(passages == 0) | (passages == len(words) - PASSAGE_WORDS)]
        spans += [runs << 32 | runs + RUN_WORDS, edges << 32 | edges + PASSAGE_WORDS]
    packed = np.unique(np.concatenate(spans))
    first, end = packed >> 32, packed & 0xFFFFFFFF
    powers = np.cumprod(np.full(len(words), POWER_BASE))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers)])
    shifts = np.cumprod(np.full(len(words), INVERSE_BASE))
    return mix((sums[end] - sums[first]) * shifts[first]).view(np.int64), np.stack([first, end], 1)


def cut(text: str, repeated: list[int]) -> tuple[str, int]:
    """The text without the words that the spans of the given numbers cover, and how many sentences lost any."""
    places = [m.start() for m in WORD.finditer(text)] + [len(text)]
    places[0] = 0
    covered = np.zeros(len(places) + 1, np.int64)
    for start, end in spans_of(text)[1][repeated]:
        covered[start] += 1
        covered[end] -= 1
    gone = np.cumsum(covered)[:len(places) - 1] > 0
    edges = np.flatnonzero(np.diff(gone, prepend=True, append=True))
    kept = "".join(text[places[start]:places[end]] for start, end in zip(edges[::2], edges[1::2]))
    sentences = np.searchsorted(word_counts(sentences_of(text)), np.flatnonzero(gone), "right")
    return kept, len(np.unique(sentences))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` with repeated passages cut from the text, and ``removed_sentences``.

    Every row comes back; a text that repeats others throughout ends up empty, and a null text
    stays null.  Rows that repeat an id and a text are one document, and documents without an id
    come before all others.  A column of the name ``removed_sentences`` is replaced.
    """
    spark = docs.sparkSession
    # documents are told apart by id and text, as ids may be null or repeated
    key = F.xxhash64(F.col(id_col), F.col(text_col)).alias("document")

    def hash_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            spans = [spans_of(t)[0] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("document"), batch.column("id"), pa.array(spans, pa.list_(pa.int64()))],
                                             ["document", "id", "spans"])

    path = run_folder(spark, "repeated_passages")
    identifier = docs.schema[id_col].dataType.simpleString()
    (docs.where(F.col(text_col).isNotNull()).select(key, F.col(id_col).alias("id"), F.col(text_col).alias("text"))
     .mapInArrow(hash_spans, f"document bigint, id {identifier}, spans array<bigint>").write.parquet(path))
    spans = spark.read.parquet(path).select("document", "id", F.posexplode("spans").alias("start", "span"))
    place = F.struct("id", "document", "start")
    # most spans occur once: only their hashes are moved to find that out, and places are compared for the rest
    repeated = spans.groupBy("span").count().where("count > 1").select("span")
    first = F.min(place).over(Window.partitionBy("span"))
    later = spans.join(repeated, "span").withColumn("first", first).where(~place.eqNullSafe(F.col("first")))
    # dealt by document first: single numbers take less room on the way than sets of them
    starts = later.select("document", "start").repartition("document").groupBy("document").agg(F.collect_set("start").alias("starts"))
    own = docs.drop("removed_sentences")
    document, places = unused_name("document", own.columns), unused_name("starts", own.columns)
    starts = starts.select(F.col("document").alias(document), F.col("starts").alias(places))

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            done = [(t, 0) if not s else cut(t, s) for t, s in zip(*(batch.column(c).to_pylist() for c in (text_col, places)))]
            texts, removed = zip(*done)
            columns = {n: c for n, c in zip(batch.schema.names, batch.columns) if n not in (document, places)}
            columns |= {text_col: pa.array(texts, pa.string()), "removed_sentences": pa.array(removed, pa.int64())}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in own.schema.fields)
    return own.withColumn(document, key).join(starts, document, "left").mapInArrow(remove, f"{kinds}, removed_sentences bigint")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the passages removed that an earlier document holds."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs)
