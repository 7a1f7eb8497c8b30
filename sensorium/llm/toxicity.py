"""Toxic documents by a chain of linear classifiers over words."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.llm.common import ROW, numbered, slices, word_chunks

BUCKETS = 1 << 18
# Bytes at the beginning of a word that are features of their own.
BEGINNINGS = (4, 6)
# Upper case to lower case, and ASCII signs to spaces, so that words stand alone.
PLAIN = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def classify(
    docs: DataFrame, labels: DataFrame, categories: list[str], sample_rows: int = 8000, folds: int = 3
) -> DataFrame:
    """``row, doc_id`` and a probability per category, for every document.

    ``labels`` has doc_id and a column of 0 and 1 for each of ``categories``.  The categories
    are predicted in their order, and each model sees the probabilities of those before it.
    The chain is fitted on at most ``sample_rows`` labelled documents, picked by hash of
    their ids; rows without a label are left out, and ids with several rows or labels count
    once for each pair.  While fitting, the earlier probabilities come from models that did
    not see the document.  Null and empty texts only have the models' constants.  A category
    without both labels has its only one for all.
    """
    labelled = labels.select(F.col("doc_id").alias("of"), *[F.col(c).cast("double").alias(f"is_{i}") for i, c in enumerate(categories)])
    ids = labelled.dropna().orderBy(F.xxhash64("of"), "of").limit(sample_rows)
    sample = docs.select("doc_id", "text").join(ids, F.col("doc_id") == F.col("of")).limit(2 * sample_rows)
    word_sets, truth = [], []
    for words, *values in (
        sample.select(F.col("text").cast("binary"), *[f"is_{i}" for i in range(len(categories))]).toLocalIterator()
    ):
        word_sets.append(text_features(bytes(words or b"")))
        truth.append(values)
    chain = fit_chain(word_sets, np.array(truth, float).reshape(-1, len(categories)), folds)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.array([score(chain, text_features(t.as_py() or b"")) for t in batch.column("text")])
            columns = [pa.array(c.copy()) for c in found.reshape(-1, len(categories)).T]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), *columns], ["row", "doc_id", *categories])

    texts = numbered(docs.select("doc_id", F.col("text").cast("binary").alias("text"))).select("row", "doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(scored, f"{ROW}, doc_id {kind}, " + ", ".join(f"`{c}` double" for c in categories))


def text_features(text: bytes) -> np.ndarray:
    """The hashed distinct words of a text, and how many of them share a beginning.

    Beginnings stand for inflected forms.  Each counts as one feature from its first word
    on, another from the second and so on in powers of two.
    """
    words = set()
    for chunk in word_chunks(text.translate(PLAIN)):
        words.update(chunk)
    found = list(map(zlib.crc32, words))
    for length in BEGINNINGS:
        for start, n in Counter([w[:length] for w in words if len(w) > length]).items():
            found += [zlib.crc32(start, length + 16 * power) for power in range(min(n.bit_length(), 5))]
    return np.unique(np.array(found, np.int64) % BUCKETS)


def fit_chain(word_sets: list[np.ndarray], truth: np.ndarray, folds: int) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """For each category the weights of words and of earlier probabilities, and the constant."""
    chain, earlier = [], np.zeros((len(word_sets), 0))
    fold = np.arange(len(word_sets)) % folds
    for category in range(truth.shape[1]):
        held_out = np.zeros(len(word_sets))
        if category + 1 < truth.shape[1]:
            for k in range(folds):
                seen = np.flatnonzero(fold != k)
                model = fit([word_sets[i] for i in seen], earlier[seen], truth[seen, category])
                for i in np.flatnonzero(fold == k):
                    held_out[i] = probability(model, word_sets[i], earlier[i])
        chain.append(fit(word_sets, earlier, truth[:, category]))
        earlier = np.column_stack((earlier, held_out))
    return chain


def fit(word_sets, earlier, truth, penalty: float = 5e-4, steps: int = 250):
    """Logistic regression by accelerated gradient steps; the penalty zeroes words without weight."""
    weights, chained = np.zeros(BUCKETS, np.float32), np.zeros(earlier.shape[1])
    if not len(truth) or truth.min() == truth.max():
        return weights, chained, 20.0 * (2 * truth[0] - 1) if len(truth) else -20.0
    columns = np.concatenate(word_sets)
    used, columns = np.unique(columns, return_inverse=True)
    common = np.bincount(columns) >= 5
    rows = np.repeat(np.arange(len(word_sets)), [len(w) for w in word_sets])[common[columns]]
    used, columns = used[common], (np.cumsum(common) - 1)[columns[common[columns]]]
    n, dense = len(truth), np.column_stack((earlier, np.ones(len(truth))))

    def forward(w, d):
        return np.bincount(rows, w[columns], n) + dense @ d

    def backward(r):
        return np.bincount(columns, r[rows], len(used)) / n, dense.T @ r / n

    w, d = np.ones(len(used)), np.ones(dense.shape[1])
    for _ in range(12):  # the largest curvature, by power iteration
        w, d = backward(forward(w, d))
        size = np.sqrt(w @ w + d @ d)
        w, d = w / size, d / size
    step = 3.6 / size
    w, d = np.zeros(len(used)), np.zeros(dense.shape[1])
    at_w, at_d, pace = w, d, 1.0
    for _ in range(steps):
        slope_w, slope_d = backward(1 / (1 + np.exp(-forward(at_w, at_d))) - truth)
        new_w = at_w - step * slope_w
        new_w = np.sign(new_w) * np.maximum(np.abs(new_w) - step * penalty, 0)
        new_d = at_d - step * slope_d
        next_pace = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        lead = (pace - 1) / next_pace
        at_w, at_d = new_w + lead * (new_w - w), new_d + lead * (new_d - d)
        w, d, pace = new_w, new_d, next_pace
    weights[used] = w
    return weights, d[:-1], float(d[-1])


def probability(model, words: np.ndarray, earlier: np.ndarray) -> float:
    weights, chained, constant = model
    total = np.clip(weights[words].sum() + earlier @ chained + constant, -30, 30)
    return float(1 / (1 + np.exp(-total)))


def score(chain, words: np.ndarray) -> list[float]:
    found: list[float] = []
    for model in chain:
        found.append(probability(model, words, np.array(found)))
    return found
