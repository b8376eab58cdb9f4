"""The language of every word, and of whole texts, by a linear-chain random field.

A word's score for a language sums learned weights of the word itself, its
first and last letters and its three-byte pieces; learned transitions say how
readily the language changes between words.  The forward-backward algorithm
then weighs every word by its whole text, so code-switched text gets the
language of each part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stageline.llm.decontaminate import FOLD
from stageline.llm.rows import map_batches
from stageline.llm.words import Words, hash_spans, mix, ragged, slices, split_words

#: Bits of a hashed feature that choose its weights.
BUCKET_BITS = 17

#: Matches texts with a word: a character that is neither white space nor made so by :data:`FOLD`.
WORD = r"[^\x09-\x0D\x20-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E]"

#: Most texts of one language that a model is fitted on, and most characters of each.
LANGUAGE_SAMPLE, SAMPLE_LENGTH = 500, 20_000

#: Longest affix in bytes, and bytes of an inner piece.
AFFIX, PIECE = 4, 3

STEPS, SEQUENCES, LENGTH, RATE = 300, 256, 32, 0.05

#: Text handled at once; longer stretches mean fewer steps through the words of a text.
SLICE_BYTES = 4 << 20


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray  # feature x language
    change: np.ndarray  # language x language, as logarithms


def word_features(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashed features of words: all in a row, and where each word's begin."""
    length = end - start
    whole = [hash_spans(data, start, end)]
    for k in range(1, AFFIX + 1):
        size = np.minimum(length, k)
        whole.append(mix(hash_spans(data, start, start + size) + np.uint64(2 * k)))
        whole.append(mix(hash_spans(data, end - size, end) + np.uint64(2 * k + 1)))
    pieces = np.maximum(length - PIECE + 1, 0)
    at = ragged(start, pieces)
    inner = mix(hash_spans(data, at, at + PIECE) + np.uint64(1))
    count = len(whole) + pieces
    begin = np.cumsum(count) - count
    out = np.empty(int(count.sum()), np.uint64)
    for k, feature in enumerate(whole):
        out[begin + k] = feature
    out[ragged(begin + len(whole), pieces)] = inner
    return (out >> np.uint64(64 - BUCKET_BITS)).astype(np.int32), begin


def word_scores(weights: np.ndarray, words: Words) -> np.ndarray:
    """A score per word and language; each different word is looked at once."""
    _, sample, inverse = np.unique(words.names(), return_index=True, return_inverse=True)
    features, begin = word_features(words.data, words.start[sample], words.end[sample])
    return np.add.reduceat(weights[features], begin, axis=0)[inverse] if len(sample) else np.zeros((0, weights.shape[1]))


def messages(scores: np.ndarray, first: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the words up to each word, and those after it, say of its language.

    Texts are taken side by side, the longest first, one word of each at a time.
    """
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    active = np.searchsorted(-counts[order], -np.arange(counts.max(initial=0)))
    step_start = np.append(0, np.cumsum(active))
    place = np.empty(len(scores), np.int64)
    for k, n in enumerate(active.tolist()):
        place[step_start[k] : step_start[k + 1]] = first[order[:n]] + k
    local = np.exp(scores - scores.max(axis=1, keepdims=True))[place]
    moves = np.exp(change - change.max())
    forward = np.empty_like(local)
    before = np.full((len(order), scores.shape[1]), 1.0)
    for k, n in enumerate(active.tolist()):
        now = (before[:n] @ moves if k else before[:n]) * local[step_start[k] : step_start[k + 1]]
        before = now / now.sum(axis=1, keepdims=True)
        forward[step_start[k] : step_start[k + 1]] = before
    backward, after = np.ones_like(local), np.ones((0, scores.shape[1]))
    for k in range(len(active) - 1, -1, -1):
        behind = backward[step_start[k] : step_start[k + 1]]
        behind[: len(after)] = after
        after = (local[step_start[k] : step_start[k + 1]] * behind) @ moves.T
        after /= after.sum(axis=1, keepdims=True)
    back = np.empty_like(place)
    back[place] = np.arange(len(place))
    return forward[back], backward[back]


def posteriors(scores: np.ndarray, first: np.ndarray, change: np.ndarray) -> np.ndarray:
    """How likely each word is of each language, given its whole text."""
    forward, backward = messages(scores, first, change)
    both = forward * backward
    return both / both.sum(axis=1, keepdims=True)


def fit(texts: list[str], languages: list[str]) -> Model:
    """Learn weights and transitions from texts of known languages.

    Training sequences are spans of different texts put side by side, so that
    changes of language occur in them.  Languages without a word are left out.
    """
    words = split_words(pa.array(texts, pa.string()), FOLD)
    names = sorted({x for x, count in zip(languages, words.counts, strict=True) if count})
    n, random = len(names), np.random.default_rng(0)
    model = Model(names, np.zeros((1 << BUCKET_BITS, n)), np.zeros((n, n)))
    if n < 2:
        return model
    place = {name: k for k, name in enumerate(names)}
    truth = np.array([place.get(x, -1) for x in languages], np.int64)[words.document()]
    by_language = [np.flatnonzero(truth == k) for k in range(n)]
    _, sample, inverse = np.unique(words.names(), return_index=True, return_inverse=True)
    features, begin = word_features(words.data, words.start[sample], words.end[sample])
    count = np.diff(np.append(begin, len(features)))
    first = np.arange(SEQUENCES + 1) * LENGTH
    squares, change_squares = np.full(model.weights.shape, 1e-8), np.full((n, n), 1e-8)
    for _ in range(STEPS):
        span = np.cumsum(random.random((SEQUENCES, LENGTH)) < 2 / LENGTH, axis=1)
        speaks = random.integers(0, n, (SEQUENCES, LENGTH + 1))[np.arange(SEQUENCES)[:, None], span]
        starts = random.random((SEQUENCES, LENGTH + 1))[np.arange(SEQUENCES)[:, None], span]
        chosen = np.empty(SEQUENCES * LENGTH, np.int64)
        for k, own in enumerate(by_language):
            at = np.flatnonzero(speaks.ravel() == k)
            chosen[at] = own[((starts.ravel()[at] * len(own)).astype(np.int64) + at % LENGTH) % len(own)]
        word = inverse[chosen]
        used, which = np.unique(word, return_inverse=True)
        at = ragged(begin[used], count[used])
        owner = np.cumsum(count[used]) - count[used]
        scores = np.add.reduceat(model.weights[features[at]], owner, axis=0)[which]
        forward, backward = messages(scores, first, model.change)
        error = forward * backward
        error /= error.sum(axis=1, keepdims=True)
        error[np.arange(len(word)), speaks.ravel()] -= 1
        per_word = np.stack([np.bincount(which, error[:, k], len(used)) for k in range(n)], axis=1)
        spread = np.repeat(per_word, count[used], axis=0)
        touched, where = np.unique(features[at], return_inverse=True)
        slope = np.stack([np.bincount(where, spread[:, k], len(touched)) for k in range(n)], axis=1)
        squares[touched] += slope**2
        model.weights[touched] -= RATE * slope / np.sqrt(squares[touched])
        # expected less observed changes between neighbours
        one, two = (np.arange(len(word)).reshape(SEQUENCES, LENGTH)[:, s].ravel() for s in (slice(None, -1), slice(1, None)))
        local = np.exp(scores - scores.max(axis=1, keepdims=True))
        pair = forward[one][:, :, None] * np.exp(model.change) * (local[two] * backward[two])[:, None, :]
        pair /= pair.sum(axis=(1, 2), keepdims=True)
        seen = np.zeros((n, n))
        np.add.at(seen, (speaks.ravel()[one], speaks.ravel()[two]), 1)
        slope = pair.sum(axis=0) - seen
        change_squares += slope**2
        model.change -= 10 * RATE * slope / np.sqrt(change_squares)
    return model


def training_sample(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """``text`` and ``lang`` of at most :data:`LANGUAGE_SAMPLE` texts of each language, chosen by a hash of their keys.

    Of a text longer than :data:`SAMPLE_LENGTH`, a stretch of that length is
    taken that begins at a word; the hash says where.  Rows without a word or
    with a null language are left out.
    """
    source = docs.select(F.xxhash64(key).alias("order"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    source = source.where(F.col("text").rlike(WORD) & F.col("lang").isNotNull())

    def first(rows: DataFrame, *order: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
        return rows.withColumn("place", place).where(F.col("place") <= LANGUAGE_SAMPLE).drop("place")

    # chosen without their texts, and again with them, as rows may share a key
    chosen = first(source.select("lang", "order"), "order").distinct()
    source = source.join(F.broadcast(chosen), ["lang", "order"])
    room = F.greatest(F.length("text") - SAMPLE_LENGTH, F.lit(0)) + 1
    rest = F.substring("text", F.pmod("order", room).cast("int") + 1, F.length("text"))
    found = F.regexp_instr(rest, F.lit(WORD))
    # behind the last word of a long text, the sample is taken from its first one
    rest = F.when(found > 0, F.substring(rest, found, F.lit(SAMPLE_LENGTH))).otherwise(F.substring("text", F.regexp_instr("text", F.lit(WORD)), F.lit(SAMPLE_LENGTH)))
    sample = source.select("order", "lang", F.when(room > 1, rest).otherwise(F.col("text")).alias("text"))
    return first(sample, "order", "text").select("text", "lang")


def train(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> Model:
    """Fit a model on :func:`training_sample`; an empty one gives a model without languages."""
    rows = training_sample(docs, key, text, lang).sort("lang", "text").collect()
    return fit([row["text"] for row in rows], [row["lang"] for row in rows])


def label_texts(texts: pa.Array, model: Model) -> tuple[Words, np.ndarray]:
    """The words of texts and the likelihood of each language for every word."""
    words = split_words(texts, FOLD)
    return words, posteriors(word_scores(model.weights, words), words.first, model.change)


def predict(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key, ``lang_pred`` and ``score`` of every whole text, and ``shares``, the part of each language.

    ``score`` is the share of the likeliest language over all words.  Null
    texts and texts without a letter are ``und`` with the score 0.
    """
    names = model.languages

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            words, likely = label_texts(batch.column("text"), model)
            total = np.zeros((len(words.start) + 1, len(names)))
            np.cumsum(likely, axis=0, out=total[1:])
            shares = np.diff(total[words.first], axis=0) / np.maximum(words.counts, 1)[:, None]
            lists = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1) * len(names), pa.int32()), pa.array(shares.reshape(-1)))
            yield pa.RecordBatch.from_arrays([batch.column("key"), lists, batch.column("letters")], names=["key", "shares", "letters"])

    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    if not names:
        return source.select(F.col("key").alias(key), F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.create_map().cast("map<string, double>").alias("shares"))
    out = map_batches(source, run, f"key {source.schema['key'].dataType.simpleString()}, shares array<double>, letters boolean")
    best, known = F.array_max("shares"), F.array(*map(F.lit, names))
    found = F.col("letters") & (best > 0)
    return out.select(
        F.col("key").alias(key),
        F.when(found, F.element_at(known, F.array_position("shares", best).cast("int"))).otherwise("und").alias("lang_pred"),
        F.when(found, F.least(best, F.lit(1.0))).otherwise(0.0).alias("score"),
        F.map_from_arrays(known, "shares").alias("shares"),
    )
