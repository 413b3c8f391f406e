"""Quality rules for documents, with repetition measured by suffix arrays.

The words of a text are sorted by what follows them (its suffix array).  Neighbours in that order share the
longest runs of words; the groups of neighbours that share a run (intervals of common prefixes) are the
repeated runs of the text.  A suffix lies in a nest of such intervals, and the innermost one, whose length is
the larger of what it shares with its two neighbours, holds the longest run that begins there and occurs
elsewhere too.  The stretches of all runs that are long enough, laid over each other, are the repeated part
of the text.  All texts of a chunk are sorted together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from eventide.llm.shingles import word_hashes
from eventide.llm.tables import chunks, id_and_text, table

#: Shortest document, in words, and the percentage of words in repeated three-word windows that is too much.
LEAST_WORDS, WINDOW, WINDOW_PERCENT = 50, 3, 50
#: Repeats count from this many words on; a document may consist of them to this percentage.
LEAST_REPEAT, REPEAT_PERCENT = 8, 30
#: A repeat may be this long, in words.
LONGEST_REPEAT = 100

SYMBOLS = b"#*$%&|<>"


def sorted_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array of a sequence, and how many symbols each suffix shares with the next in that order.

    Suffixes are ranked by their first 1, 2, 4, ... symbols until all ranks differ.  The ranks of these
    rounds then tell how far two neighbours agree.
    """
    count = len(symbols)
    order = np.argsort(symbols, kind="stable")
    rounds, key = [], symbols[order]
    while True:
        rank = np.empty(count + 1, np.int64)
        rank[order] = np.cumsum(np.concatenate([[True], key[1:] != key[:-1]])[:count])
        rank[count] = 0  # the end comes before everything
        if not count or rank[order[-1]] == count:
            break
        rounds.append(rank.astype(np.int32))
        after = np.minimum(np.arange(count) + 2**(len(rounds) - 1), count)
        pairs = rank[:count] * (count + 1) + rank[after]
        order = np.argsort(pairs, kind="stable")
        key = pairs[order]
    left, right = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(max(count - 1, 0), np.int64)
    for step in reversed(range(len(rounds))):
        same = rounds[step][left] == rounds[step][right]
        for side in (left, right):
            side[same] = np.minimum(side[same] + 2**step, count)
        shared[same] += 2**step
    return order, shared


def longest_repeats(symbols: np.ndarray) -> np.ndarray:
    """For each place, the length of the longest run that begins there and at another place too."""
    order, shared = sorted_suffixes(symbols)
    longest = np.zeros(len(symbols), np.int64)
    longest[order] = np.maximum(np.concatenate([[0], shared])[:len(order)], np.concatenate([shared, [0]])[:len(order)])
    return longest


def covered(starts: np.ndarray, lengths: np.ndarray, count: int) -> np.ndarray:
    """Which of ``count`` places lie in any of the stretches."""
    edges = np.bincount(starts, minlength=count + 1) - np.bincount(starts + lengths, minlength=count + 1)
    return np.cumsum(edges)[:count] > 0


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values between neighbouring bounds."""
    sums = np.concatenate([[0], np.cumsum(values)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def repeated_lines(text: bytes) -> int:
    """Lines with a word in them that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def measure(texts: list[str]) -> dict[str, np.ndarray]:
    """The measures of each text that the rules look at."""
    hashes, bounds = word_hashes(texts, fold=False)
    sizes = np.diff(bounds)
    _, words = np.unique(hashes, return_inverse=True)
    # words of differing texts differ, so no run is found in two texts
    longest = longest_repeats(np.repeat(np.arange(len(texts)), sizes) * (len(hashes) + 1) + words)
    short, long = np.flatnonzero(longest >= WINDOW), np.flatnonzero(longest >= LEAST_REPEAT)
    encoded = [t.encode() for t in texts]
    data = np.frombuffer(b"".join(encoded), np.uint8)
    ends = np.concatenate([[0], np.cumsum([len(e) for e in encoded], dtype=np.int64)])
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    peaks = np.maximum.reduceat(np.append(longest, 0), bounds[:-1]) if texts else np.empty(0, np.int64)
    return {
        "n_words": sizes,
        "word_chars": per_text((data & 0xC0 != 0x80) & ~blank, ends),
        "n_symbols": per_text(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)), ends),
        "n_dup_lines": np.array([repeated_lines(e) for e in encoded], np.int64),
        "n_repeat_words": per_text(covered(short, np.full(len(short), WINDOW), len(hashes)), bounds),
        "n_repeated": per_text(covered(long, longest[long], len(hashes)), bounds),
        "longest_repeat": np.where(sizes > 0, peaks, 0),
    }


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its measures, ``base_failed`` and ``kept``.

    ``base_failed`` marks documents under ``LEAST_WORDS`` words or with more than ``WINDOW_PERCENT`` per cent of
    their words in three-word windows that occur repeatedly.  Of the others those stay of which repeats of
    ``LEAST_REPEAT`` words or more cover at most ``REPEAT_PERCENT`` per cent (``n_repeated`` words) and whose
    longest repeat has at most ``LONGEST_REPEAT`` words.  Null and empty texts have no words and fail; rows are
    judged one by one, so repeated ones get the same answer; other columns are not looked at.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_repeated", "longest_repeat"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found = measure(batch.column("text").to_pylist())
            failed = (found["n_words"] < LEAST_WORDS) | (100 * found["n_repeat_words"] > WINDOW_PERCENT * found["n_words"])
            kept = ~failed & (100 * found["n_repeated"] <= REPEAT_PERCENT * found["n_words"]) & (found["longest_repeat"] <= LONGEST_REPEAT)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(found[n].astype(np.int64)) for n in names), pa.array(failed), pa.array(kept)],
                ["doc_id", *names, "base_failed", "kept"])

    source = id_and_text(docs, id_col, text_col)
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"{n} bigint" for n in names) + ", base_failed boolean, kept boolean")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every document."""
    return judge_documents(table(spark, tables_dir, "documents"))
