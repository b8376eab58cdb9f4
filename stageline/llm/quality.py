"""Quality rules: fixed limits first, then robust multivariate outliers.

Every document becomes a short vector of transformed text statistics.  Per
language and source, a minimum-covariance-determinant estimate finds the centre
and spread of the most concentrated part of the documents, which outliers
cannot pull away; documents far from it by Mahalanobis distance are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageline.llm.rows import map_batches, packed, unpacked
from stageline.llm.words import SPACE, Words, field, hash_spans, mix, slices, split_words
from stageline.plans.materialize import materialize

SYMBOLS = "#*$%&|<>"

#: Words in the windows that count as repeated.
REPEAT_WINDOW = 8

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Per byte: is it a symbol; is it the first byte of a character inside a word.
MARKS = np.isin(np.arange(256), list(SYMBOLS.encode()))
BEGINS = ((np.arange(256) & 0xC0) != 0x80) & ~SPACE

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between consecutive bounds."""
    return np.diff(np.append(0, np.cumsum(flags, dtype=np.int64))[bounds])


def window_names(names: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each window of ``size`` words inside one text, and the word it starts at."""
    if len(names) < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = np.zeros(len(names) - size + 1, np.uint64)
    for k in range(size):
        out = out * _STEP + names[k : k + len(out)]
    room = np.repeat(first[1:], np.diff(first))[: len(out)] - np.arange(len(out)) >= size
    start = np.flatnonzero(room)
    return mix(out[start]), start


def _twice(names: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    ordered = np.sort(names)
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(repeated):
        return np.zeros(len(names), bool)
    at = np.minimum(np.searchsorted(repeated, names), len(repeated) - 1)
    return repeated[at] == names


def _repeat_words(words: Words) -> np.ndarray:
    names, start = window_names(words.names(), words.first, REPEAT_WINDOW)
    start = start[_twice(names ^ mix(words.document()[start].astype(np.uint64) * _STEP))]
    inside = np.zeros(len(words.start), bool)
    for k in range(REPEAT_WINDOW):
        inside[start + k] = True
    return _per_text(inside, words.first)


def _dup_lines(words: Words) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    breaks = np.flatnonzero(words.data == 10)
    start = np.unique(np.concatenate((words.offsets[:-1], breaks + 1)))
    start = start[start < len(words.data)]
    end = np.append(start[1:], len(words.data))
    end = end - (words.data[end - 1] == 10)
    filled = np.append(0, np.cumsum(~SPACE[words.data]))
    keep = filled[end] > filled[start]
    start, end = start[keep], end[keep]
    text = np.searchsorted(words.offsets, start, side="right") - 1
    names = hash_spans(words.data, start, end) ^ mix(text.astype(np.uint64) * _STEP)
    first = np.zeros(len(names), bool)
    first[np.unique(names, return_index=True)[1]] = True
    return np.bincount(text[~first], minlength=len(words.offsets) - 1)


def statistics_of(texts: pa.Array) -> list[np.ndarray]:
    """The columns of :data:`STATISTICS` for a batch of texts."""
    words = split_words(texts)
    return [words.counts, _per_text(BEGINS[words.data], words.offsets), _per_text(MARKS[words.data], words.offsets), _dup_lines(words), _repeat_words(words)]


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows as a struct column ``row``, each beside the :data:`STATISTICS` of its whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "row.text_"):
            counts = [pa.array(c, pa.int64()) for c in statistics_of(field(batch, "row.text_"))]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *counts], names=["row", *STATISTICS])

    rows = packed(docs, text)
    counted = map_batches(rows, run, f"row {rows.schema['row'].dataType.simpleString()}, {', '.join(f'{c} bigint' for c in STATISTICS)}")
    return counted.select(unpacked(docs, text), *STATISTICS)


def base_failed() -> Column:
    """Too short, or too much of the text lies in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


#: Words added to each text before its rates are taken, so that short texts vary no more than long ones.
PRIOR_WORDS = 50

#: Mean characters of the added words.
PRIOR_LENGTH = 5

#: Width of the cells in which like vectors are counted, and least standard deviation of each axis.
CELLS = (0.02, 0.04, 0.04, 0.04)
LEAST_SPREAD = (0.05, 0.1, 0.1, 0.1)

#: Share of a group's documents that the estimate rests on.
CORE = 0.75

#: The estimate of the wider group counts as much as so many documents of a group's own.
PRIOR_DOCUMENTS = 100

#: Of documents spread like the core, one in ten thousand lies beyond the limit.
TAIL = 1e-4


def vector() -> list[Column]:
    """Transformed statistics: log mean word length, and square roots of three rates."""
    words = F.col("n_words") + F.lit(PRIOR_WORDS)
    rates = [F.sqrt(F.col(c) / words) for c in ("n_symbols", "n_dup_lines", "n_repeat_words")]
    return [F.log((F.col("word_chars") + F.lit(PRIOR_WORDS * PRIOR_LENGTH)) / words), *rates]


def chi_square(x: float, degrees: int) -> float:
    """Distribution function for an even number of degrees of freedom."""
    terms = np.cumprod([1.0, *((x / 2) / np.arange(1, degrees // 2))])
    return float(1 - np.exp(-x / 2) * terms.sum())


def chi_square_quantile(share: float, degrees: int) -> float:
    low, high = 0.0, 1e3
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square(middle, degrees) < share else (low, middle)
    return high


def least_determinant(points: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centre and covariance of the densest :data:`CORE` of weighted points.

    From each of two robust starts, concentration steps keep the nearest
    points and estimate again until the determinant stops falling.
    """
    size, axes = weights.sum(), points.shape[1]
    floor = np.diag(np.square(LEAST_SPREAD))
    scale = CORE / chi_square(chi_square_quantile(CORE, axes), axes + 2)
    order = np.argsort(points, axis=0)
    half = [order[np.searchsorted(np.cumsum(weights[o]), size / 2), k] for k, o in enumerate(order.T)]
    middle = points[half, range(axes)]
    spread = np.average(np.abs(points - middle), axis=0, weights=weights)
    best: tuple = (np.inf, middle, floor)
    for start in (floor, floor + np.diag(spread**2)):
        centre, cov, least = middle, start, np.inf
        for _ in range(50):
            gap = points - centre
            near = np.argsort(np.einsum("ij,jk,ik->i", gap, np.linalg.inv(cov), gap), kind="stable")
            taken = np.cumsum(weights[near])
            part = np.clip(CORE * size - (taken - weights[near]), 0, weights[near])
            centre = np.average(points[near], axis=0, weights=part)
            gap = points[near] - centre
            cov = scale * (gap * part[:, None]).T @ gap / part.sum() + floor
            volume = np.linalg.det(cov)
            if volume >= least * (1 - 1e-9):
                break
            least = volume
        if least < best[0]:
            best = (least, centre, cov)
    return best[1], best[2]


def _estimate(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
    points = np.array(cells["cell"].tolist(), dtype=float) * CELLS
    centre, cov = least_determinant(points, cells["n"].to_numpy(float))
    return pd.DataFrame([[*key, cells["n"].sum(), centre.tolist(), cov.ravel().tolist()]])


def _inverted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        batch["inverse"] = [np.linalg.inv(np.reshape(c, (len(CELLS), -1))).ravel().tolist() for c in batch["cov"]]
        yield batch.drop(columns="cov")


def estimates(counted: DataFrame, groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Per group: the centre and inverse covariance its documents are measured by.

    Groups of the first column, of the first two and so on are estimated each,
    and so are all documents.  A group's own estimate is then mixed with that of
    the wider group around it: the more documents it has, the less the wider one
    counts, see :data:`PRIOR_DOCUMENTS`.

    Like vectors are counted before they are shuffled, in cells finer than the
    least spread, so a group's size in one task follows the variety of its
    vectors and not its number of documents.
    """
    keys = [f"group{k}" for k in range(len(groups))]
    values = [F.col("row").getField(g).cast("string").alias(k) for g, k in zip(groups, keys, strict=True)]
    cell = F.array(*(F.round(v / F.lit(w)).cast("int") for v, w in zip(vector(), CELLS, strict=True)))
    cells = counted.where(~base_failed()).select(*values, cell.alias("cell")).groupBy(*keys, "cell").agg(F.count("*").alias("n"))
    cells = materialize(cells, "cells")

    def level(depth: int) -> DataFrame:
        own = [F.col(k) if k in keys[:depth] else F.lit(None).cast("string").alias(k) for k in keys]
        return cells.groupBy(*keys[:depth], "cell").agg(F.sum("n").alias("n")).select(F.lit(depth).alias("depth"), *own, "cell", "n")

    levels = reduce(DataFrame.unionAll, map(level, range(len(keys) + 1)))
    named = ", ".join(f"{k} string" for k in keys)
    fitted = levels.groupBy("depth", *keys).applyInPandas(_estimate, f"depth int, {named}, size bigint, centre array<double>, cov array<double>")
    fitted = materialize(fitted, "fitted")

    share = F.col("size") / (F.col("size") + PRIOR_DOCUMENTS)
    every = fitted.where("depth = 0").first()  # one row for all documents
    wide = [F.array(*map(F.lit, every[c])) if every else F.col(c) for c in ("centre", "cov")]
    mixed = None
    for depth in range(1, len(keys) + 1):
        own = fitted.where(F.col("depth") == depth).drop("depth")
        if mixed is not None:
            around = mixed.select(*(F.col(k).alias(f"wide_{k}") for k in keys[: depth - 1]), F.col("centre").alias("wide_centre"), F.col("cov").alias("wide_cov"))
            own = own.join(around, [F.col(k).eqNullSafe(F.col(f"wide_{k}")) for k in keys[: depth - 1]])
            wide = [F.col("wide_centre"), F.col("wide_cov")]
        both = (F.zip_with(c, w, lambda a, b: share * a + (1 - share) * b).alias(c) for c, w in zip(("centre", "cov"), wide, strict=True))
        mixed = own.select(*keys, "size", *both)
    out = mixed.select(*keys, "centre", "cov").mapInPandas(_inverted, f"{named}, centre array<double>, inverse array<double>")
    return materialize(out, "estimates")


def judge(docs: DataFrame, text: str = "text", groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Every row as ``row``, with its :data:`STATISTICS`, ``base_failed``, ``distance`` and ``kept``.

    ``distance`` is the squared Mahalanobis distance from the group's robust
    centre.  Null and empty texts have no words and fail the base rules; null
    languages and sources are groups of their own; repeated rows are judged
    each.  An empty table gives an empty result.
    """
    counted = with_statistics(docs, text)
    fitted = estimates(counted, groups)
    keys = [F.col("row").getField(g).cast("string").eqNullSafe(F.col(f"group{k}")) for k, g in enumerate(groups)]
    gap = [v - F.col("centre")[k] for k, v in enumerate(vector())]
    size = len(gap)
    distance = sum((gap[i] * gap[j] * F.col("inverse")[i * size + j] for i in range(size) for j in range(size)), F.lit(0.0))
    limit = chi_square_quantile(1 - TAIL, size)
    measured = counted.join(fitted, keys, "left").withColumns({"base_failed": base_failed(), "distance": distance})
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= limit, F.lit(True))
    return measured.select("row", *STATISTICS, "base_failed", "distance", kept.alias("kept"))


def keep_good(docs: DataFrame, text: str = "text", groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """The rows that pass the rules, with their own columns."""
    return judge(docs, text, groups).where("kept").select("row.*")
