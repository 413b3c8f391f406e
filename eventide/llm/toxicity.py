"""Toxicity of documents by multiple-instance learning over their sentences.

Labels exist for documents only.  Each sentence gets a probability from the words in it; a
document is toxic unless all of its sentences are clean (noisy-or).  Training the word weights
through that rule teaches the model which sentences are to blame.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from math import exp, fsum, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import bounded_sample, chunks, held_out_fold, id_and_text, table

WORD = re.compile(r"[^\W\d_]+")
REMEMBERED = 100_000
SENTENCE = re.compile(r"[^.!?\n]*[^\s.!?][^.!?\n]*[.!?]*")


def sentences_of(text: str) -> list[str]:
    """The sentences of a text: runs up to a full stop, other end mark or line end."""
    return [s.strip() for s in SENTENCE.findall(text)]


def features_of(sentence: str) -> set[str]:
    """The words of a sentence and their first letters, which inflected and compound forms share."""
    words = set(WORD.findall(sentence.lower()))
    return words | {f"{w[:n]}*" for w in words for n in (4, 5) if len(w) > n}


class WeightedFeatures(dict):
    """The features of a word that carry a weight, remembered for up to ``REMEMBERED`` words."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights

    def __missing__(self, word: str) -> tuple[str, ...]:
        if len(self) > REMEMBERED:
            self.clear()
        self[word] = found = tuple(f for f in features_of(word) if f in self.weights)
        return found


@dataclass
class ToxicityModel:
    """Log-odds of a sentence without known features, and what each known feature adds to them."""

    base: float
    weights: dict[str, float]

    def __post_init__(self):
        self.words = WeightedFeatures(self.weights)

    def __reduce__(self):
        return ToxicityModel, (self.base, self.weights)

    def sentence_scores(self, sentences: list[str]) -> list[float]:
        # a word counts once in a sentence, however often it occurs
        words, weights = self.words, self.weights
        found = (chain.from_iterable(words[w] for w in set(WORD.findall(s.lower()))) for s in sentences)
        odds = (self.base + fsum(weights[f] for f in features) for features in found)
        return [1 / (1 + exp(-max(-500.0, min(30.0, x)))) for x in odds]

    def score(self, text: str) -> tuple[float, str | None]:
        """Noisy-or of the sentence scores, and the sentence most to blame (the first of equals)."""
        sentences = sentences_of(text) or [""]
        scores = self.sentence_scores(sentences)
        document = 1 - exp(sum(log1p(-p) for p in scores))
        return document, sentences[scores.index(max(scores))] or None


def train(texts: list[tuple[str, int]], rounds: int = 200, rate: float = 0.5, shrink: float = 1e-4,
          min_docs: int = 4) -> ToxicityModel:
    """Fit feature weights to (text, label) pairs by the gradient of the noisy-or likelihood.

    Features of fewer than ``min_docs`` documents get no weight, and ``shrink`` draws weights that
    explain little to zero.  Without labels of both kinds every text gets the labels' share.
    """
    def sentences(text: str) -> list[set[str]]:
        return [features_of(s) for s in sentences_of(text)] or [set()]

    labels = np.array([label for _, label in texts], float)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    if len(set(labels)) < 2:
        return ToxicityModel(float(np.log(share / (1 - share))), {})
    spread = Counter(w for text, _ in texts for w in set().union(*sentences(text)))
    words = {w: i for i, w in enumerate(sorted(w for w, n in spread.items() if n >= min_docs))}
    sentence_of, word_of, doc_of, n = [], [], [], 0
    for doc, (text, _) in enumerate(texts):
        for sentence in sentences(text):  # once more, as the features of all texts at once take much memory
            known = [words[w] for w in sentence if w in words]
            word_of += known
            sentence_of += [n] * len(known)
            doc_of.append(doc)
            n += 1
    sentence_of, word_of, doc_of = (np.array(x, np.int64) for x in (sentence_of, word_of, doc_of))
    weights, seen, base, base_seen = np.zeros(len(words)), np.full(len(words), 1e-8), -4.0, 1e-8
    for _ in range(rounds):
        odds = base + np.bincount(sentence_of, weights[word_of], n)
        p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        clean = np.exp(np.bincount(doc_of, np.log1p(-p), len(texts)))
        # a toxic document credits its sentences as far as they explain it; a clean one blames each
        credit = np.where(labels > 0, clean / np.maximum(1 - clean, 1e-9), -1)[doc_of] * p / len(texts)
        slope = np.bincount(word_of, credit[sentence_of], len(words))
        seen += slope ** 2
        step = rate / np.sqrt(seen)
        weights += step * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * shrink, 0)
        base_seen += credit.sum() ** 2
        base += rate * credit.sum() / np.sqrt(base_seen)
    return ToxicityModel(float(base), {w: float(weights[i]) for w, i in words.items() if weights[i]})


def fit(labelled: DataFrame, training_docs: int = 6000, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic") -> ToxicityModel:
    """Train on at most ``training_docs`` whole documents that have a label; a null text is empty."""
    rows = labelled.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"), F.col(label_col).alias("label")).where("label is not null")
    return train([(r.text, int(r.label)) for r in bounded_sample(rows, training_docs).collect()])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score, worst_sentence`` of each whole text; null and empty texts have no worst sentence.

    Each input row gives one row, repeated and null ids included.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            scores, worst = zip(*map(model.score, batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array(worst, pa.string())],
                                             ["doc_id", "score", "worst_sentence"])

    source = id_and_text(docs, id_col, text_col)
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, score double, worst_sentence string")


def document_toxicity(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document; a third of the documents, by id, is kept out of the training."""
    docs = table(spark, tables_dir, "documents")
    labels = table(spark, tables_dir, "labels").select("doc_id", "toxic").where(~held_out_fold("doc_id", 3, 1))
    model = fit(docs.select("doc_id", "text").join(labels, "doc_id"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out_fold("doc_id", 3, 1).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"), "worst_sentence")
