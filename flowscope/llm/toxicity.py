"""Toxic documents by a chain of linear classifiers.

The labels form a chain.  Each label has a logistic regression over the words of
a text and the probabilities that the models before it gave.  For training,
those probabilities come from models that did not see the document
(out-of-fold), as later models would otherwise trust them too much.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from flowscope.llm.storage import tune_batches
from flowscope.llm.word_hashes import NOT_A_LETTER, hash_words, slices
from flowscope.llm.worker_memory import free

FEATURE_BITS, FOLDS, STEPS = 18, 3, 80
# At most about so many labelled documents train the models.
TRAINING_DOCUMENTS = 12_000
# A word counts if it is in so many of them, and its share of labelled ones is so far from the mean.
LEAST_DOCUMENTS, LEAST_DEVIATIONS = 5, 5.0
THRESHOLD = 0.35


@dataclass(frozen=True)
class Texts:
    """Distinct word features of several texts: ``features[first[i]:first[i + 1]]`` is text i."""
    features: np.ndarray
    first: np.ndarray

    def sums(self, weights: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0.0], np.cumsum(weights[self.features])])
        return total[self.first[1:]] - total[self.first[:-1]]

    def pick(self, rows: np.ndarray) -> "Texts":
        keep = np.repeat(rows, np.diff(self.first))
        return Texts(self.features[keep], np.concatenate([[0], np.cumsum(np.diff(self.first)[rows])]))


@dataclass(frozen=True)
class Chain:
    labels: tuple[str, ...]
    models: tuple[tuple[np.ndarray, np.ndarray], ...]    # weights of words; of earlier labels and the constant

    def probabilities(self, texts: Texts) -> list[np.ndarray]:
        found: list[np.ndarray] = []
        for model in self.models:
            found.append(_predict(model, texts, found))
        return found


def features_of(column: pa.Array) -> Texts:
    words, first = hash_words(column, NOT_A_LETTER)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    both = np.unique(text << FEATURE_BITS | (words >> np.uint64(64 - FEATURE_BITS)).astype(np.int64))
    return Texts(both & ((1 << FEATURE_BITS) - 1), np.searchsorted(both >> FEATURE_BITS, np.arange(len(first))))


def _dense(texts: Texts, earlier: list[np.ndarray]) -> np.ndarray:
    return np.stack([*earlier, np.ones(len(texts.first) - 1)], axis=1)


def _predict(model: tuple[np.ndarray, np.ndarray], texts: Texts, earlier: list[np.ndarray]) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(texts.sums(model[0]) + _dense(texts, earlier) @ model[1], -30, 30)))


def _fit(texts: Texts, earlier: list[np.ndarray], label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Logistic regression over the words whose texts have the label unusually often or rarely.

    Full-batch Adam steps with a small ridge penalty.
    """
    size, dense = 1 << FEATURE_BITS, _dense(texts, earlier)
    n, share = max(len(label), 1), min(max(label.mean(), 1e-9), 1 - 1e-9) if len(label) else 0.5
    per_text = np.diff(texts.first)
    seen = np.bincount(texts.features, minlength=size)
    marked = np.bincount(texts.features, np.repeat(label, per_text), size)
    used = (seen >= LEAST_DOCUMENTS) & (np.abs(marked - seen * share)
                                        >= LEAST_DEVIATIONS * np.sqrt(seen * share * (1 - share)))
    keep = used[texts.features]
    texts = Texts(texts.features[keep], np.concatenate([[0], np.cumsum(keep)])[texts.first])
    per_text = np.diff(texts.first)
    weights = np.zeros(size + dense.shape[1])
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        error = (_predict((weights[:size], weights[size:]), texts, earlier) - label) / n
        slope = np.concatenate([np.bincount(texts.features, np.repeat(error, per_text), size), error @ dense])
        slope += 1e-4 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        weights -= 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-5)
    return weights[:size], weights[size:]


def _extract(labels: tuple[str, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free()
        for batch in batches:
            for part in slices(batch):
                texts = features_of(part.column("text"))
                yield pa.record_batch([pa.ListArray.from_arrays(texts.first.astype(np.int32),
                                                                texts.features.astype(np.int32)),
                                       part.column("fold"), *[part.column(c) for c in labels]],
                                      names=["features", "fold", *labels])
    return run


def train(labelled: DataFrame, labels: tuple[str, ...], training_documents: int = TRAINING_DOCUMENTS) -> Chain:
    """Fit the chain on ``doc_id``, ``text`` and 0/1 ``labels``; rows with a null label are left out.

    At most about ``training_documents`` rows are used, chosen by a hash of
    doc_id, so what is fitted in memory is bounded.  Without any labelled row
    the chain has no models and knows no probability.
    """
    rows = labelled.dropna(subset=list(labels))
    share = min(1.0, training_documents / max(rows.select("doc_id").count(), 1))
    table = (rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
             .select("text", F.pmod(F.xxhash64(F.lit("fold"), "doc_id"), F.lit(FOLDS)).alias("fold"),
                     *[F.col(c).cast("double").alias(c) for c in labels])
             .mapInArrow(_extract(labels), ", ".join(["features array<int>, fold long", *[f"{c} double" for c in labels]]))
             .toArrow().combine_chunks())
    if not table.num_rows:
        return Chain(tuple(labels), ())
    lists = table.column("features").combine_chunks()
    texts = Texts(lists.flatten().to_numpy().astype(np.int64),
                  np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]).astype(np.int64))
    fold, models, earlier = table.column("fold").to_numpy(), [], []
    for label in labels:
        truth = table.column(label).to_numpy()
        models.append(_fit(texts, earlier, truth))
        if label != labels[-1]:
            unseen = np.zeros(len(truth))
            for k in range(FOLDS):
                rest, held = fold != k, fold == k
                model = _fit(texts.pick(rest), [p[rest] for p in earlier], truth[rest])
                unseen[held] = _predict(model, texts.pick(held), [p[held] for p in earlier])
            earlier.append(unseen)
    return Chain(tuple(labels), tuple(models))


def train_on_labels(documents: DataFrame, labels: DataFrame) -> Chain:
    """A chain of ``low_quality``, then ``toxic``, from a table of ``quality`` and ``toxic`` by doc_id."""
    marks = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    return train(documents.select("doc_id", "text").join(marks, "doc_id"), ("low_quality", "toxic"))


def score(documents: DataFrame, chain: Chain) -> DataFrame:
    """Add ``p_<label>`` for each label of the chain; null and empty texts have no words.

    The probabilities are null if the chain had nothing to learn from.

    All columns of ``documents`` are kept; it must have ``text``.
    """
    names = [f"p_{label}" for label in chain.labels]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free()
        for batch in batches:
            for part in slices(batch):
                found = chain.probabilities(features_of(part.column("text")))
                yield pa.record_batch([*part.columns, *map(pa.array, found)], names=[*part.schema.names, *names])

    kept = documents.drop(*names)
    if not chain.models:
        return kept.withColumns({n: F.lit(None).cast("double") for n in names})
    tune_batches(documents.sparkSession)
    return kept.mapInArrow(run, StructType([*kept.schema.fields, *[StructField(n, DoubleType()) for n in names]]))
