"""Toxicity scores from confirmed toxic examples and unlabelled text.

Most toxic texts carry no label, so unlabelled text is not taken as clean.
The non-negative positive-unlabelled estimator corrects the loss on it for the
share of toxic texts that it must hold, and never lets the corrected part fall
below zero, which would reward over-fitting.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageline.llm.decontaminate import FOLD
from stageline.llm.rows import map_batches
from stageline.llm.words import binary_column, hash_pairs, slices, split_words

#: Bits of a hashed word that choose its weight.
BUCKET_BITS = 18

#: Most toxic and unlabelled texts that a model is fitted on.
TOXIC_SAMPLE = 4000
UNLABELLED_SAMPLE = 16000

#: Standard errors by which a word's shares must differ for the word to be used.
CLEAR = 4

#: Toxic examples that must hold a word, or would if it were as frequent in them as elsewhere.
LEAST_EXAMPLES = 5

STEPS, RATE, SHRINK = 400, 0.05, 1e-5


@dataclass
class Model:
    weights: np.ndarray
    bias: float


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of each text's different words: bounds per text, and buckets."""
    words = split_words(texts, FOLD)
    buckets, text = words.names() >> np.uint64(64 - BUCKET_BITS), words.document()
    once = np.sort(np.unique(hash_pairs(text, buckets), return_index=True)[1])
    return np.searchsorted(text[once], np.arange(len(words.first))), buckets[once].astype(np.int32)


def scores(model: Model, bounds: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """The score of each text, from 0 to 1."""
    total = np.append(0, np.cumsum(model.weights[buckets], dtype=np.float64))
    return 1 / (1 + np.exp(-np.clip(model.bias + total[bounds[1:]] - total[bounds[:-1]], -30, 30)))


def telling(buckets: np.ndarray, known: np.ndarray, n_toxic: int, n_unlabelled: int) -> np.ndarray:
    """Buckets that toxic texts hold clearly more or less often than unlabelled ones."""
    share = [np.bincount(buckets[which], minlength=1 << BUCKET_BITS) / n for which, n in ((known, n_toxic), (~known, n_unlabelled))]
    both = (share[0] * n_toxic + share[1] * n_unlabelled) / (n_toxic + n_unlabelled)
    error = np.sqrt(both * (1 - both) * (1 / n_toxic + 1 / n_unlabelled))
    enough = np.maximum(share[0], share[1]) * n_toxic >= LEAST_EXAMPLES
    return enough & (np.abs(share[0] - share[1]) > CLEAR * error)


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> Model:
    """Minimise the non-negative risk of a linear model by full-batch Adam steps."""
    buckets = np.concatenate([*toxic, *unlabelled]) if toxic or unlabelled else np.zeros(0, np.int32)
    lengths = np.array([len(x) for x in (*toxic, *unlabelled)], np.int64)
    bounds = np.append(0, np.cumsum(lengths))
    text = np.repeat(np.arange(len(lengths)), lengths)
    known = np.arange(len(lengths)) < len(toxic)
    model = Model(np.zeros(1 << BUCKET_BITS), float(np.log(prior / (1 - prior))))
    if not toxic or not unlabelled:
        return model
    use = telling(buckets, known[text], known.sum(), (~known).sum())[buckets]
    buckets, text = buckets[use], text[use]
    bounds = np.searchsorted(text, np.arange(len(lengths) + 1))
    mean, square = np.zeros(len(model.weights) + 1), np.zeros(len(model.weights) + 1)
    for step in range(1, STEPS + 1):
        p = scores(model, bounds, buckets)
        # logistic loss: toxic as positive, and what unlabelled text holds beyond its toxic share as negative
        negative = -np.log1p(-np.minimum(p, 1 - 1e-12))
        rest = negative[~known].mean() - prior * negative[known].mean()
        if rest >= 0:
            slope = np.where(known, prior * (p - 1) / known.sum() - prior * p / known.sum(), p / (~known).sum())
        else:
            slope = np.where(known, prior * p / known.sum(), -p / (~known).sum())
        gradient = np.append(np.bincount(buckets, slope[text], len(model.weights)) + SHRINK * model.weights, slope.sum())
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        change = RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        model = Model(model.weights - change[:-1], model.bias - change[-1])
    return model


def _sampled_features(docs: DataFrame, ids: DataFrame) -> list[np.ndarray]:
    """Features of the documents with the given keys, which are bounded in number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            bounds, buckets = features(batch.column("text"))
            yield pa.RecordBatch.from_arrays([binary_column(buckets.view(np.uint8), bounds * 4)], names=["buckets"])

    chosen = docs.join(F.broadcast(ids), "key").select("text")
    return [np.frombuffer(row[0], np.int32) for row in map_batches(chosen, run, "buckets binary").collect()]


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> Model:
    """Fit a model on the toxic examples in ``labels`` (1) and on any texts of ``docs``.

    At most :data:`TOXIC_SAMPLE` and :data:`UNLABELLED_SAMPLE` texts are used,
    chosen by a hash of their keys.  The share of toxic texts is that among
    the labelled ones.  Rows with a null key, label or text are left out; without
    toxic examples every text gets the score of their share.
    """
    labels = labels.select(F.col(key).alias("key"), F.col(label).cast("double").alias("label")).where("key is not null and label is not null")
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("key is not null and text is not null")
    toxic = labels.where("label = 1").select("key").orderBy(F.xxhash64("key"), "key").limit(TOXIC_SAMPLE)
    others = docs.select("key").orderBy(F.xxhash64("key"), "key").limit(UNLABELLED_SAMPLE)
    prior = labels.agg(F.avg((F.col("label") == 1).cast("double"))).first()[0] or 0.0
    return fit(_sampled_features(docs, toxic), _sampled_features(docs, others), min(max(prior, 1e-4), 0.5))


def score_documents(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and ``score`` of every whole text, from 0 to 1; null texts are scored as empty ones."""
    used = np.flatnonzero(model.weights)
    small = used, model.weights[used], model.bias

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << BUCKET_BITS)
        weights[small[0]] = small[1]
        for batch in slices(batches, "text"):
            found = scores(Model(weights, small[2]), *features(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(found)], names=[key, "score"])

    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return map_batches(source, run, f"`{key}` {source.schema['key'].dataType.simpleString()}, score double")
