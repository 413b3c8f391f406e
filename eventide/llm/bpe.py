"""Byte-level BPE encoding and decoding with a given rank file.

Each distinct piece of text that the split pattern finds is encoded once per worker.  New pieces
of similar length form one padded matrix of token ids; in every round each row merges its
leftmost pair of lowest rank, and rows without a pair left are taken out.  Pair ranks come from
a hash table in numpy arrays.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import chunks, id_and_text, table

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
                 .replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}")
                 .replace(r"\S", r"\P{White_Space}"))
#: Letters, numbers and white space below U+0250; texts of nothing else are split three times as fast.
LATIN_LETTERS, LATIN_NUMBERS, LATIN_SPACES = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼½¾", "\\t-\\r \x85\xa0"
LATIN_PATTERN = (f"'(?:[stmd]|re|ve|ll)| ?[{LATIN_LETTERS}]+| ?[{LATIN_NUMBERS}]+"
                 f"| ?[^{LATIN_SPACES}{LATIN_LETTERS}{LATIN_NUMBERS}]+|[{LATIN_SPACES}]+(?![^{LATIN_SPACES}])|[{LATIN_SPACES}]+")
NO_PAIR = np.int64(1) << 40
#: Pieces of more bytes than this merge through a heap: a matrix would take quadratic time.
MATRIX_BYTES = 2048
#: Encoded pieces that a worker remembers before it starts afresh.
REMEMBERED = 100_000


class PairRanks:
    """Rank of the token that two neighbouring tokens form, in an open-addressing hash table."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {(ranks[t[:i]] << 32) | ranks[t[i:]]: rank
                 for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.bits = max(4, (2 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, NO_PAIR, np.int64)
        keys, values = np.fromiter(pairs, np.int64, len(pairs)), np.fromiter(pairs.values(), np.int64, len(pairs))
        slots = self._slots(keys)
        while len(keys):
            free = np.flatnonzero(self.keys[slots] == -1)
            _, first = np.unique(slots[free], return_index=True)
            placed = free[first]
            self.keys[slots[placed]], self.ranks[slots[placed]] = keys[placed], values[placed]
            rest = np.ones(len(keys), bool)
            rest[placed] = False
            keys, values, slots = keys[rest], values[rest], (slots[rest] + 1) & (len(self.keys) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the pairs; ``NO_PAIR`` where they form no token.  Negative ids are padding."""
        wanted = np.where((left < 0) | (right < 0), np.int64(-2), (left << 32) | right).ravel()
        slots = self._slots(wanted)
        found = np.full(len(wanted), NO_PAIR)
        open_ = np.flatnonzero(wanted >= 0)
        while len(open_):
            there = self.keys[slots[open_]]
            hit = there == wanted[open_]
            found[open_[hit]] = self.ranks[slots[open_[hit]]]
            open_ = open_[~hit & (there != -1)]
            slots[open_] = (slots[open_] + 1) & (len(self.keys) - 1)
        return found.reshape(left.shape)


class Bpe:
    """Encoder and decoder for one rank file, given as its bytes."""

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in (line.split() for line in rank_file.splitlines() if line.strip())}
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.pairs = PairRanks(ranks)
        self.pieces, self.latin_pieces = regex.compile(SPLIT_PATTERN), re.compile(LATIN_PATTERN)
        self.beyond_latin = re.compile("[^\x00-\u024f]")
        self.known: dict[str, bytes] = {}

    def merge_rows(self, words: list[bytes]) -> list[np.ndarray]:
        """Token ids of byte strings of similar length, all merged side by side in one matrix."""
        lengths = np.array([len(w) for w in words])
        columns = np.arange(lengths.max())
        ids = np.full((len(words), len(columns)), -1, np.int64)
        ids[columns < lengths[:, None]] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        ranks = np.full(ids.shape, NO_PAIR)
        ranks[:, :-1] = self.pairs.find(ids[:, :-1], ids[:, 1:])
        done: list[np.ndarray | None] = [None] * len(words)
        rows = np.arange(len(words))
        while len(rows):
            at = ranks.argmin(1)
            best = ranks[np.arange(len(rows)), at]
            over = best == NO_PAIR
            if over.any():
                for row, merged in zip(rows[over], ids[over]):
                    done[row] = merged[merged >= 0]
                rows, ids, ranks, at, best = (x[~over] for x in (rows, ids, ranks, at, best))
                if not len(rows):
                    break
            each, width = np.arange(len(rows)), ids.shape[1]
            # close the gap after the merged pair: every column right of it moves one to the left
            source = np.minimum(np.arange(width) + (np.arange(width) > at[:, None]), width - 1)
            ids, ranks = np.take_along_axis(ids, source, 1), np.take_along_axis(ranks, source, 1)
            ids[:, -1], ranks[:, -1] = -1, NO_PAIR
            ids[each, at] = best
            after = np.where(at + 1 < width, ids[each, np.minimum(at + 1, width - 1)], -1)
            before = np.where(at > 0, ids[each, np.maximum(at - 1, 0)], -1)
            ranks[each, at] = self.pairs.find(best, after)
            ranks[each[at > 0], at[at > 0] - 1] = self.pairs.find(before, best)[at > 0]
            keep = max(1, int((ids >= 0).sum(1).max()))
            ids, ranks = ids[:, :keep], ranks[:, :keep]
        return done

    def merge_long(self, word: bytes) -> np.ndarray:
        """The same merges for one very long piece, with a heap of pairs: n log n instead of n squared."""
        ids = self.byte_ids[np.frombuffer(word, np.uint8)]
        first = self.pairs.find(ids[:-1], ids[1:]).tolist()
        ids = ids.tolist()
        following, previous = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(rank, i, ids[i], ids[i + 1]) for i, rank in enumerate(first) if rank < NO_PAIR]
        heapq.heapify(heap)
        seen: dict[tuple[int, int], int] = {}

        def offer(i: int, j: int) -> None:
            if i >= 0 and j < len(ids):
                pair = (ids[i], ids[j])
                if pair not in seen:
                    seen[pair] = int(self.pairs.find(np.array([pair[0]]), np.array([pair[1]]))[0])
                if seen[pair] < NO_PAIR:
                    heapq.heappush(heap, (seen[pair], i, *pair))

        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = following[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue  # one of the two was merged meanwhile
            ids[i], ids[j], following[i] = rank, -1, following[j]
            if following[j] < len(ids):
                previous[following[j]] = i
            offer(i, following[i])
            offer(previous[i], i)
        return np.array([i for i in ids if i >= 0])

    def learn(self, pieces: set[str]) -> None:
        """Encode pieces not seen before, those of similar length together."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        groups: dict[int, list[str]] = {}
        for piece in pieces - self.known.keys():
            groups.setdefault((len(piece.encode()) - 1).bit_length(), []).append(piece)
        for bits, group in groups.items():
            step = max(1, (1 << 18) >> bits)
            for start in range(0, len(group), step):
                part = group[start:start + step]
                words = [p.encode() for p in part]
                merged = self.merge_rows(words) if 1 << bits <= MATRIX_BYTES else map(self.merge_long, words)
                self.known.update(zip(part, (m.astype("<u4").tobytes() for m in merged)))

    def split(self, text: str) -> list[str]:
        return (self.pieces if self.beyond_latin.search(text) else self.latin_pieces).findall(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, packed as little-endian unsigned 32-bit integers."""
        split = [self.split(t) for t in texts]
        self.learn(set().union(*split))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(packed, "<u4").tolist()))


@lru_cache(maxsize=2)
def _bpe(rank_file: bytes) -> Bpe:
    return Bpe(rank_file)


def read_ranks(path: str | None = None) -> bytes:
    """The rank file; by default the multilingual one in the folder that TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, rank_file: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``token_ids``: the whole text's ids as packed little-endian 32-bit integers.

    A null or empty text has no tokens.  One row comes out for each row that goes in, repeated
    and null ids included.  Strings of special tokens are ordinary text.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(rank_file)
        for batch in chunks(batches, 1 << 20):
            ids = bpe.encode(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "token_ids"])

    source = id_and_text(docs, id_col, text_col)
    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, token_ids binary")


def decode_ids(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """Adds ``decoded``: the bytes that the packed ids of ``token_ids`` stand for."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(rank_file)
        for batch in chunks(batches):
            texts = [bpe.decode(ids) for ids in batch.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], ["doc_id", "token_ids", "decoded"])

    source = encoded.select("doc_id", "token_ids")
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, token_ids binary, decoded binary")


def token_digests(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Per document its number of tokens and digests of the ids and of the text decoded from them."""
    return decode_ids(encode_texts(docs, rank_file), rank_file).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and round-trip digests of every document."""
    return token_digests(table(spark, tables_dir, "documents"), read_ranks())
