"""Scoring texts with a word bigram model that backs off (Katz).

Counts are discounted by Good-Turing, and what the discounts free goes to the words not seen
after a history, in proportion to their own probability, so that the probabilities after every
history add up to 1.  A text is its words and one end mark.

Word pairs are nearly as many as words, so they travel packed.  Texts are kept in chunks of some
megabytes.  Each chunk asks once for every word and every pair in it; their counts are summed in
groups, stored, and sent back to the chunks that asked.  Frequent histories are split by the second
word, so none of them gathers in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.shingles import mix, word_hashes
from eventide.llm.tables import chunks, held_out_fold, table
from eventide.session import run_folder

#: Counts up to this one are discounted; larger ones are reliable as they are.
DISCOUNTED = 5
#: Stand for the start of a text, as a history, and its end, as a word; they sort first among the words of a chunk.
START, END = 0, 1
#: Bytes of text in a chunk; tokens whose pairs are counted in one group; tokens after which a history is split.
CHUNK_BYTES, GROUP_TOKENS, SPLIT_TOKENS = 8 << 20, 1_500_000, 150_000


def pack(values: np.ndarray) -> bytes:
    """Whole numbers in little space: all lowest bytes first, then the next ones, compressed."""
    return zstandard.compress(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes())


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


def chunk_texts(docs: DataFrame) -> DataFrame:
    """Chunks of the texts of ``doc_id, held_out, text``.

    ``words`` are the sorted distinct words of a chunk, ``counts`` their number in training texts, and
    ``open`` tells which occur in other texts, so that they can precede a pair never seen in training.
    ``tokens`` holds, packed, the place in ``words`` of each token, text after text.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(chunks(batches, CHUNK_BYTES)):
            if not batch.num_rows:
                continue
            hashed = [word_hashes(part.column("text").to_pylist()) for part in chunks([batch], 1 << 20)]
            lengths = np.concatenate([np.diff(bounds) + 1 for _, bounds in hashed])
            tokens = np.concatenate([np.insert(words, bounds[1:], np.uint64(END)) for words, bounds in hashed])
            words, tokens = np.unique(np.append(tokens, np.uint64(START)), return_inverse=True)
            tokens, held = tokens[:-1], np.repeat(np.array(batch.column("held_out").to_pylist(), bool), lengths)
            counts = np.bincount(tokens, ~held, len(words)).astype(np.int64)
            used = np.bincount(tokens, held, len(words)) > 0
            counts[START], used[START] = counts[END], used[END]  # as many texts start as end
            whole = pa.array([0, batch.num_rows], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array([(TaskContext.get().partitionId() << 32) + number], pa.int64()), pa.array([words.view(np.int64)]), pa.array([counts]),
                 pa.array([used]), pa.array([pack(tokens)]), pa.array([lengths.astype(np.int64)]),
                 pa.ListArray.from_arrays(whole, batch.column("held_out")), pa.ListArray.from_arrays(whole, batch.column("doc_id"))],
                ["chunk", "words", "counts", "open", "tokens", "lengths", "held_out", "doc_ids"])

    return docs.mapInArrow(run, "chunk bigint, words array<bigint>, counts array<bigint>, open array<boolean>, tokens binary, lengths array<bigint>, "
                                f"held_out array<boolean>, doc_ids array<{docs.schema['doc_id'].dataType.simpleString()}>")


def discounts(counts: DataFrame, column: str) -> list[float]:
    """Good-Turing discount factor of each count up to ``DISCOUNTED``.

    Where the numbers of rare counts are too few for a factor between 0 and 1, half an occurrence is taken off.
    """
    found = counts.where(F.col(column).between(1, DISCOUNTED + 1)).groupBy(column).count().collect()
    of = {int(r[0]): r["count"] for r in found}
    rare = (DISCOUNTED + 1) * of.get(DISCOUNTED + 1, 0) / of[1] if of.get(1) else 1.0
    factors = []
    for r in range(1, DISCOUNTED + 1):
        usual = (r + 1) * of.get(r + 1, 0) / (r * of[r]) if of.get(r) else 0.0
        factor = (usual - rare) / (1 - rare) if rare < 1 else 0.0
        factors.append(factor if 0 < factor < 1 else 1 - 0.5 / r)
    return factors


def discounted(count: Column, factors: list[float]) -> Column:
    return count * F.coalesce(F.get(F.array(*map(F.lit, factors)), (count - 1).cast("int")), F.lit(1.0))


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """The chunks of the batches, one by one, with their columns as Arrow scalars."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: column[i] for name, column in zip(batch.schema.names, batch.columns)}


def questions(chunk: pa.Scalar, group: np.ndarray, **columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per group, given in order, with its part of each column packed."""
    edges = np.flatnonzero(np.diff(group.astype(np.int64), prepend=-1, append=-1))
    for start, end in zip(edges, edges[1:]):
        yield pa.RecordBatch.from_pydict({"group": [int(group[start])], "chunk": [chunk.as_py()]} | {n: [pack(c[start:end])] for n, c in columns.items()})


def counted(rows: pa.Table, asked: list[np.ndarray], found: dict[str, np.ndarray], **answers: np.ndarray) -> pa.Table:
    """The counts ``found``, followed by one row per question with its part of each of the ``answers`` packed."""
    ends = np.cumsum([len(a) for a in asked])[:-1]
    sent = pa.table({"chunk": rows.column("chunk"), "group": rows.column("group")}
                    | {n: pa.array(map(pack, np.split(a, ends)), pa.binary()) for n, a in answers.items()})
    return pa.concat_tables([pa.table({n: v.astype(np.uint64).view(np.int64) for n, v in found.items()}), sent], promote_options="default")


def count_words(texts: DataFrame, groups: int) -> DataFrame:
    """Training counts of all words of the chunks, which also get numbers, small ones where they are frequent.

    Two kinds of rows: ``word, id, known`` for each word of the training texts and the start mark, and
    ``chunk, group, ids, counts`` with the packed answers to a chunk.
    """
    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            words = row["words"].values.to_numpy().view(np.uint64)
            yield from questions(row["chunk"], (words >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32), words=words, n=row["counts"].values.to_numpy())

    def answer(rows: pa.Table) -> pa.Table:
        asked = [unpack(w) for w in rows.column("words").to_pylist()]
        words, of = np.unique(np.concatenate(asked), return_inverse=True)
        known = np.bincount(of, np.concatenate([unpack(n) for n in rows.column("n").to_pylist()]))
        ids = np.empty(len(words), np.uint64)
        ids[np.argsort(-known, kind="stable")] = np.arange(len(words)) * groups + rows.column("group")[0].as_py()
        seen = known > 0
        return counted(rows, asked, {"word": words[seen], "id": ids[seen], "known": known[seen]}, ids=ids[of], counts=known[of])

    return (texts.select("chunk", "words", "counts").mapInArrow(ask, "group bigint, chunk bigint, words binary, n binary")
            .groupBy("group").applyInArrow(answer, "word bigint, id bigint, known bigint, chunk bigint, group bigint, ids binary, counts binary"))


def answers_by_chunk(answers: DataFrame, name: str, *columns: str) -> DataFrame:
    return answers.where("chunk is not null").groupBy("chunk").agg(F.collect_list(F.struct("group", *columns)).alias(name))


def joined(answers: pa.ListScalar, column: str) -> np.ndarray:
    """The answers to a chunk in the order of its questions."""
    return np.concatenate([unpack(a[column]) for a in sorted(answers.as_py(), key=lambda a: a["group"])])


class Pairs(NamedTuple):
    """Distinct pairs of a chunk, in order of their groups: places of both words, training count, group, and the pair of each token."""

    history: np.ndarray
    word: np.ndarray
    count: np.ndarray
    group: np.ndarray
    of_token: np.ndarray


def pairs_of(row: dict, ids: np.ndarray, known: np.ndarray, groups: int) -> Pairs:
    tokens, lengths = unpack(row["tokens"].as_py()), row["lengths"].values.to_numpy()
    before = np.concatenate([tokens[:1], tokens[:-1]])
    before[np.cumsum(lengths) - lengths] = START
    codes, of_token = np.unique(before << np.uint64(32) | tokens, return_inverse=True)
    count = np.bincount(of_token, np.repeat(~row["held_out"].values.to_numpy(False), lengths), len(codes))
    history, word = (codes >> np.uint64(32)).astype(np.int64), (codes & np.uint64(2**32 - 1)).astype(np.int64)
    part = mix(ids[word]) % (known[history] // np.uint64(SPLIT_TOKENS) + np.uint64(1))
    group = mix(ids[history] + mix(part + np.uint64(1))) % np.uint64(groups)
    order = np.argsort(group, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    return Pairs(history[order], word[order], count[order], group[order], rank[of_token])


def count_pairs(texts: DataFrame, groups: int) -> DataFrame:
    """Training counts of all pairs, given chunks with the answers about their ``words``.

    Two kinds of rows: ``history, word, known, n`` for each pair of the training texts, by the numbers of its
    words, and ``chunk, group, counts`` with the packed answers to a chunk.
    """
    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            ids, known = joined(row["facts"], "ids"), joined(row["facts"], "counts")
            pairs = pairs_of(row, ids, known, groups)
            yield from questions(row["chunk"], pairs.group, history=ids[pairs.history], word=ids[pairs.word], known=known[pairs.word], n=pairs.count)

    def answer(rows: pa.Table) -> pa.Table:
        asked = [unpack(w) for w in rows.column("word").to_pylist()]
        word = np.concatenate(asked)
        history, known, n = (np.concatenate([unpack(v) for v in rows.column(c).to_pylist()]) for c in ("history", "known", "n"))
        _, first, of = np.unique(mix(history) + word, return_index=True, return_inverse=True)
        total = np.bincount(of, n)
        seen = np.flatnonzero(total)
        seen = seen[np.argsort(history[first[seen]], kind="stable")]
        first = first[seen]
        return counted(rows, asked, {"history": history[first], "word": word[first], "known": known[first], "n": total[seen]}, counts=total[of])

    return (texts.mapInArrow(ask, "group bigint, chunk bigint, history binary, word binary, known binary, n binary")
            .groupBy("group").applyInArrow(answer, "history bigint, word bigint, known bigint, n bigint, chunk bigint, group bigint, counts binary"))


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", path: str | None = None) -> DataFrame:
    """Log10 probability of every text under a model of the texts that are not held out.

    Gives ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for each row; the
    base score is that of single words with one added to each count.  A null or empty text is an
    end mark alone.  Without training texts every word is equally unknown.

    The model is written below ``path``, by default a new folder: ``words`` with the count ``known`` of each
    word, ``pairs`` with the count ``n`` of each pair (rows that have a ``history``), and ``histories`` with
    the back-off ``weight`` of each history.
    """
    spark = docs.sparkSession
    path = path or run_folder(spark, "language_model")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.option("compression", "zstd").parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    texts = stored(chunk_texts(docs.select(
        F.col(id_col).alias("doc_id"), held_out.alias("held_out"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))), "texts")
    entries, tokens = texts.agg(F.sum(F.size("words")), F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, b: a + b))).first()
    groups = (tokens or 0) // GROUP_TOKENS + 1
    words = stored(count_words(texts, (entries or 0) // GROUP_TOKENS + 1), "words")
    facts = answers_by_chunk(words, "facts", "ids", "counts")
    words = words.where("word is not null")
    single = words.where(F.col("word") != START)
    total, distinct = single.agg(F.coalesce(F.sum("known"), F.lit(0)), F.count("*")).first()
    of_word = discounts(single, "known")

    def p(known: Column) -> Column:  # one occurrence is set aside, so that something is always left for unseen words
        return discounted(known, of_word) / (total + 1)

    unknown = 1 - (single.agg(F.sum(p(F.col("known")))).first()[0] or 0.0)

    pairs = stored(count_pairs(texts.select("chunk", "tokens", "lengths", "held_out").join(facts, "chunk"), groups), "pairs")
    seen = pairs.where("history is not null")
    of_pair = discounts(seen, "n")
    histories = seen.groupBy("history").agg((F.sum("n") + 1).alias("times"), F.sum(discounted(F.col("n"), of_pair)).alias("kept"), F.sum(p(F.col("known"))).alias("p"))
    weight = (1 - F.col("kept") / F.col("times")) / F.greatest(1 - F.col("p"), F.lit(unknown))
    histories = stored(histories.withColumnRenamed("history", "id").join(words, "id").select("word", weight.alias("weight")), "histories")
    weights = (texts.select("chunk", F.posexplode(F.arrays_zip("words", "open")).alias("place", "w")).where("w.open")
               .select("chunk", "place", F.col("w.words").alias("word")).join(histories, "word")
               .groupBy("chunk").agg(F.collect_list(F.struct("place", "weight")).alias("weights")))

    def discount(n: np.ndarray, factors: list[float]) -> np.ndarray:
        return n * np.array([0.0, *factors, 1.0])[np.minimum(n, DISCOUNTED + 1).astype(np.int64)]

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            known = joined(row["facts"], "counts")
            own = pairs_of(row, joined(row["facts"], "ids"), known, groups)
            n, weight = joined(row["answers"], "counts"), np.ones(len(known))
            if row["weights"].is_valid:
                weight[row["weights"].values.field("place").to_numpy()] = row["weights"].values.field("weight").to_numpy()
            single = np.where(known > 0, discount(known, of_word) / (total + 1), unknown)
            log_p = np.log10(np.where(n > 0, discount(n, of_pair) / (known[own.history] + 1), weight[own.history] * single[own.word]))
            lengths = row["lengths"].values.to_numpy()
            starts, word = np.cumsum(lengths) - lengths, own.word[own.of_token]
            base = np.log10((known + 1) / (total + distinct + 1))
            sums = [np.add.reduceat(values, starts) for values in ((known[word] > 0).astype(np.int64), base[word], log_p[own.of_token])]
            yield pa.RecordBatch.from_arrays(
                [row["doc_ids"].values, row["held_out"].values, pa.array(lengths), pa.array(sums[0]), pa.array(np.full(len(lengths), total, np.int64)),
                 pa.array(sums[1]), pa.array(sums[2])],
                ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return (texts.drop("words", "counts", "open").join(facts, "chunk").join(answers_by_chunk(pairs, "answers", "counts"), "chunk")
            .join(weights, "chunk", "left").mapInArrow(
        score, f"doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of every document; a seventh of the documents, by id, is kept out of the training."""
    return score_texts(table(spark, tables_dir, "documents"), held_out_fold("doc_id", 7, 2))
