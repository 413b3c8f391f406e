"""Language identification of words and documents with a linear-chain conditional random field.

Every word has a potential per language, summed over hashed features (affixes, character
n-grams, the word itself where the lexicon holds it, and the languages whose lexicon does);
neighbouring words are tied by learned transitions.  Forward-backward over runs of words gives
each word's marginal probabilities, so code-switched text is labelled word by word, and a
document gets the language that holds the most of its words.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import bounded_sample, chunks, held_out_fold, id_and_text, table

#: Longer runs of letters, as in scripts without spaces, are several words.
WORD = re.compile(r"[^\W\d_]{1,40}")
BUCKETS = 1 << 16
#: Words that one chain of the random field holds; longer texts are several chains.
CHAIN = 64
REMEMBERED = 100_000
UNDETERMINED = "und"


def words_of(text: str) -> list[str]:
    """The words of a text in lower case; numerals such as fractions are none."""
    return [w for w in WORD.findall(text.lower()) if w.isalpha() or any(map(str.isalpha, w))]


def word_features(word: str, lexicon: dict[str, str]) -> list[int]:
    """Hashed features of one word; ``lexicon`` maps frequent words to the languages that use them."""
    padded = f"<{word}>".encode()
    n = len(padded)
    found = [padded[i:i + 3] for i in range(n - 2)] + [padded[i:i + 2] for i in range(n - 1)]
    found += [b"p" + padded[:4], b"p" + padded[:5], b"s" + padded[-4:], b"s" + padded[-5:]]
    if word in lexicon:
        found += [b"w" + padded, b"l" + lexicon[word].encode()]
    return [crc32(f) % BUCKETS for f in found]


def word_potentials(weights: np.ndarray, features: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of the feature weights of each word; the largest potential of a word is set to 0."""
    sums = np.add.reduceat(weights[features], starts)
    return np.maximum(sums - sums.max(1, keepdims=True), -30)


def forward_backward(potentials: np.ndarray, real: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, ...]:
    """Word marginals of many chains side by side, with the forward and backward messages.

    ``potentials`` is positions x chains x labels, ``real`` marks the positions that hold words
    (always the first ones of a chain), ``transitions`` are log weights.  Messages add up to 1.
    """
    local = np.exp(potentials)
    step, total = np.exp(transitions), np.ones_like(transitions)
    forward, backward = np.empty_like(local), np.ones_like(local)
    ahead = local[0]
    for t in range(len(local)):
        if t:
            ahead = (forward[t - 1] @ step) * local[t]
        forward[t] = ahead / (ahead @ total)
    for t in range(len(local) - 2, -1, -1):
        behind = (local[t + 1] * backward[t + 1]) @ step.T
        backward[t] = np.where(real[t + 1, :, None], behind / (behind @ total), 1)
    marginals = forward * backward
    marginals /= marginals @ total
    return marginals, forward, local * backward


def expected_pairs(forward: np.ndarray, behind: np.ndarray, real: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Expected number of steps between each two labels."""
    step = np.exp(transitions)
    left, right = forward[:-1][real[1:]], behind[1:][real[1:]]
    return (left / np.einsum("na,ab,nb->n", left, step, right, optimize=True)[:, None]).T @ right * step


@dataclass
class LanguageModel:
    """Labels, feature weights (buckets x labels), transition weights and lexicon."""

    labels: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: dict[str, str]

    def __post_init__(self):
        self.rows: dict[str, int] = {}
        self.potentials = np.zeros((REMEMBERED, len(self.labels)), np.float32)

    def __getstate__(self):
        return self.labels, self.weights, self.transitions, self.lexicon

    def __setstate__(self, state):
        self.labels, self.weights, self.transitions, self.lexicon = state
        self.__post_init__()

    def word_rows(self, words: list[str]) -> list[int]:
        """Rows of ``potentials`` that hold the words' potentials, worked out for new words."""
        new = set(words) - self.rows.keys()
        if len(self.rows) + len(new) > len(self.potentials):
            self.rows, new = {}, set(words)
            if len(new) > len(self.potentials):
                self.potentials = np.zeros((2 * len(new), len(self.labels)), np.float32)
        if new:
            features = [word_features(w, self.lexicon) for w in new]
            starts = np.cumsum([0] + [len(f) for f in features[:-1]])
            first = len(self.rows)
            self.potentials[first:first + len(new)] = word_potentials(self.weights, np.concatenate(features), starts)
            self.rows.update(zip(new, range(first, first + len(new))))
        return list(map(self.rows.__getitem__, words))

    def word_marginals(self, texts: list[list[str]]) -> list[np.ndarray]:
        """Per text an array of words x labels with each word's label probabilities."""
        lengths = np.array([len(t) for t in texts])
        flat = np.array(self.word_rows([w for t in texts for w in t]), np.int64)
        chains = -(-lengths // CHAIN)
        first_chain = np.cumsum(chains) - chains
        inside = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        at = inside % CHAIN, np.repeat(first_chain, lengths) + inside // CHAIN
        real = np.zeros((CHAIN, int(chains.sum())), bool)
        real[at] = True
        potentials = np.zeros((*real.shape, len(self.labels)), np.float32)
        potentials[at] = self.potentials[flat]
        marginals = np.empty((len(flat), len(self.labels)), np.float32)
        if len(flat):
            marginals = forward_backward(potentials, real, self.transitions)[0][at]
        return np.split(marginals, np.cumsum(lengths)[:-1])

    def label_words(self, text: str) -> list[tuple[str, str]]:
        """Each word of a text, in lower case, with its most probable language."""
        words = words_of(text)
        return [(w, self.labels[m.argmax()]) for w, m in zip(words, self.word_marginals([words])[0])] if words else []

    def identify(self, texts: list[str]) -> list[tuple[str, float, int]]:
        """Per text its language, the share of its words' probability that language holds, its words."""
        if not self.labels:
            return [(UNDETERMINED, 0.0, len(words_of(t))) for t in texts]
        split = [words_of(t) for t in texts]
        shares = [m.mean(0, dtype=np.float64) if len(m) else None for m in self.word_marginals(split)]
        return [(UNDETERMINED, 0.0, 0) if s is None else (self.labels[int(s.argmax())], min(1.0, float(s.max())), len(w))
                for s, w in zip(shares, split)]


def spliced_chains(texts: list[tuple[str, str]], seed: int) -> tuple[list[str], list[str]]:
    """Words and their languages, with runs from differing documents put after one another.

    Documents carry one language each, so code-switched training text has to be made of them.
    """
    runs, draw = [], random.Random(seed)
    for text, lang in texts:
        words, start = words_of(text), 0
        while start < len(words):
            length = draw.randint(5, 2 * CHAIN)
            runs.append([(w, lang) for w in words[start:start + length]])
            start += length
    draw.shuffle(runs)
    pairs = [p for run in runs for p in run]
    return [w for w, _ in pairs], [lang for _, lang in pairs]


def train(texts: list[tuple[str, str]], rounds: int = 30, rate: float = 0.3, seed: int = 7) -> LanguageModel:
    """Fit the random field to (text, language) pairs by gradient ascent on its likelihood."""
    labels = sorted({lang for text, lang in texts if words_of(text)})
    weights = np.zeros((BUCKETS, len(labels)), np.float32)
    transitions = np.zeros((len(labels), len(labels)), np.float32)
    words, langs = spliced_chains(texts, seed)
    used = {lang: Counter() for lang in labels}
    for word, lang in zip(words, langs):
        used[lang][word] += 1
    total = Counter(words)
    lexicon = {w: "".join(f"{lang} " for lang in labels if used[lang][w] * 10 >= n) for w, n in total.items() if n >= 5}
    if not words:
        return LanguageModel(labels, weights, transitions, lexicon)
    kinds = {w: i for i, w in enumerate(total)}
    features = [word_features(w, lexicon) for w in kinds]
    starts, owner = np.cumsum([0] + [len(f) for f in features[:-1]]), np.repeat(np.arange(len(kinds)), [len(f) for f in features])
    features = np.concatenate(features)
    n = -(-len(words) // CHAIN)
    rows, truth = np.zeros(n * CHAIN, np.int64), np.zeros((n * CHAIN, len(labels)), np.float32)
    rows[:len(words)] = [kinds[w] for w in words]
    truth[np.arange(len(words)), [labels.index(x) for x in langs]] = 1
    # word i stands at position i % CHAIN of chain i // CHAIN
    by_position = lambda x: np.ascontiguousarray(x.reshape(n, CHAIN, *x.shape[1:]).swapaxes(0, 1))
    rows, truth, real = by_position(rows), by_position(truth), by_position(np.arange(n * CHAIN) < len(words))
    true_pairs = np.einsum("tna,tnb->ab", truth[:-1], truth[1:])
    seen, seen_pairs = np.full_like(weights, 1e-6), np.full_like(transitions, 1e-6)
    for _ in range(rounds):
        potentials = word_potentials(weights, features, starts)[rows]
        marginals, forward, behind = forward_backward(potentials, real, transitions)
        missing = (truth - marginals) * real[:, :, None] / len(words)
        for k in range(len(labels)):
            by_kind = np.bincount(rows.ravel(), missing[:, :, k].ravel(), len(kinds))
            slope = np.bincount(features, by_kind[owner], BUCKETS) - 1e-7 * weights[:, k]
            seen[:, k] += slope ** 2
            weights[:, k] += rate * slope / np.sqrt(seen[:, k])
        slope = (true_pairs - expected_pairs(forward, behind, real, transitions)) / len(words)
        seen_pairs += slope ** 2
        transitions += (rate * slope / np.sqrt(seen_pairs)).astype(np.float32)
    return LanguageModel(labels, weights, transitions, lexicon)


def fit(labelled: DataFrame, training_docs: int = 800, id_col: str = "doc_id", text_col: str = "text",
        lang_col: str = "lang") -> LanguageModel:
    """Train on at most ``training_docs`` whole documents that have a text and a language."""
    rows = labelled.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna(subset=["text", "lang"])
    return train([(r.text, r.lang) for r in bounded_sample(rows, training_docs).collect()])


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score, n_words``: language of each whole text and its share of the words.

    A text that is null or has no letters gets ``und`` and the score 0.  Each input row gives one
    row, repeated and null ids included.  Of equally likely languages the first by name is taken.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, 1 << 20):
            langs, scores, words = zip(*model.identify(batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(langs), pa.array(scores, pa.float64()), pa.array(words, pa.int64())],
                ["doc_id", "lang_pred", "score", "n_words"])

    source = id_and_text(docs, id_col, text_col)
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, n_words bigint")


def keep_identified(docs: DataFrame, model: LanguageModel, least_share: float, text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, of whose words one language holds at least ``least_share``.

    Texts that are null or have no letters go.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, 1 << 20):
            found = model.identify([t or "" for t in batch.column(text_col).to_pylist()])
            yield batch.filter(pa.array([lang != UNDETERMINED and share >= least_share for lang, share, _ in found], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a third of the documents, by id, is kept out of the training."""
    docs = table(spark, tables_dir, "documents")
    model = fit(docs.where(~held_out_fold("doc_id", 3, 1)))
    return identify_languages(docs, model).select(
        "doc_id", held_out_fold("doc_id", 3, 1).alias("held_out"), "lang_pred", "score", "n_words")
