"""Exact removal of repeated passages by recompression.

Words are recompressed in rounds: runs of one word get a name, then, round by
round, neighbouring symbols are joined to a named pair where a hash puts the
left one in the left half of all names and the right one in the right half.
Names are hashes of what they stand for, so every task gives equal text equal
names, and whether a symbol forms depends on a few words around it only.
Equal passages therefore hold equal symbols wherever they occur.

Neighbouring windows that hold the same symbol form a stretch, named by all its
words.  Stretches that occur in an earlier document are repeats as a whole.
Only where one symbol has different surroundings are its windows compared one
by one, and only those of the first document with each surrounding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageline.llm.rows import map_batches, packed, unpacked
from stageline.llm.saved import Saved
from stageline.llm.words import field, hash_pairs, mix, ragged, slices, split_words, text_column

#: Rounds of pairing.
ROUNDS = 5

#: Most words that may decide on a symbol which windows are grouped by.
CONTEXT = 8

_STEP = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_STEP), -1, 2**64))


@dataclass
class Symbols:
    """The symbols of one round; each is determined by the words from ``low`` to ``high``."""

    names: np.ndarray
    text: np.ndarray
    low: np.ndarray
    high: np.ndarray


def name_runs(names: np.ndarray, text: np.ndarray) -> Symbols:
    """Name each longest run of one word; the words beside it decide where it ends."""
    new = np.ones(len(names), bool)
    new[1:] = (names[1:] != names[:-1]) | (text[1:] != text[:-1])
    start = np.flatnonzero(new)
    end = np.append(start[1:], len(names))
    return Symbols(mix(names[start] + (end - start).astype(np.uint64) * _STEP), text[start], start - 1, end + 1)


def name_pairs(symbols: Symbols, number: int, first: np.ndarray) -> Symbols:
    """Join neighbours of one text whose names fall into the left and the right half."""
    names, text = symbols.names, symbols.text
    right = (mix(names + np.uint64(number)) & np.uint64(1)).astype(bool)
    same = text[1:] == text[:-1]
    joined = np.zeros(len(names) + 1, bool)  # with the symbol before
    joined[1:-1] = ~right[:-1] & right[1:] & same
    begins = ~joined[:-1]
    pair = joined[1:]
    follower = np.append(same, False)
    leader = np.insert(same, 0, False)[: len(names)]
    low, high = symbols.low.copy(), symbols.high.copy()
    # a left symbol looks at the one after it, a right symbol at the one before it
    looks = np.flatnonzero(~right & follower)
    high[looks] = symbols.high[looks + 1]
    alone = ~right & ~follower
    high[alone] = first[text[alone] + 1] + 1
    looks = np.flatnonzero(right & begins & leader)
    low[looks] = symbols.low[looks - 1]
    alone = right & begins & ~leader
    low[alone] = first[text[alone]] - 1
    out = names.copy()
    at = np.flatnonzero(pair)
    out[at] = mix(names[at] * _STEP + names[at + 1] + np.uint64(number))
    return Symbols(out[begins], text[begins], low[begins], high[begins])


@dataclass
class Stretches:
    """Runs of neighbouring windows that hold the same symbol.

    ``text``, ``start`` and ``count`` of the windows, ``symbol`` and ``name``:
    hashes of the words that determine the symbol, and of all words of the
    windows.
    """

    text: np.ndarray
    start: np.ndarray
    count: np.ndarray
    symbol: np.ndarray
    name: np.ndarray


def prefix_hashes(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What :func:`span_names` needs to hash any span of words at once."""
    powers = np.ones(len(names) + 1, np.uint64)
    powers[1:] = _STEP
    powers = np.multiply.accumulate(powers)
    sums = np.zeros(len(names) + 1, np.uint64)
    np.cumsum(names * powers[:-1], out=sums[1:])
    back = np.full(len(names) + 1, _INVERSE, np.uint64)
    back[0] = 1
    return sums, np.multiply.accumulate(back)


def span_names(hashes: tuple[np.ndarray, np.ndarray], start: np.ndarray, end: np.ndarray) -> np.ndarray:
    sums, back = hashes
    return mix((sums[end] - sums[start]) * back[start] + (end - start).astype(np.uint64))


def leftmost_least(values: np.ndarray, width: int) -> np.ndarray:
    """For every position, where the least of the next ``width`` values first stands."""
    at, size = np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        later = np.append(at[step:], np.full(min(step, len(at)), len(values) - 1))[: len(at)]
        at = np.where(values[later] < values[at], later, at)
        size += step
    return at


def stretches(names: np.ndarray, first: np.ndarray, window: int) -> Stretches:
    """Group the windows of every text by the symbol that each determines.

    Of the symbols inside a window, the one of the highest round counts, and
    of several the one with the least name.
    """
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    start = np.flatnonzero(np.repeat(first[1:], np.diff(first)) - np.arange(len(names)) >= window)
    if not len(start):
        none = np.zeros(0, np.int64)
        return Stretches(none, none, none, none.astype(np.uint64), none.astype(np.uint64))
    reach = max(min(CONTEXT, window // 2), 1)
    symbols = Symbols(names, text, np.arange(len(names)), np.arange(1, len(names) + 1))
    rank, high = np.zeros(len(names), np.uint64), np.zeros(len(names), np.int64)
    for number in range(ROUNDS + 2):
        if number:
            symbols = name_runs(names, text) if number == 1 else name_pairs(symbols, number, first)
        short = np.flatnonzero((symbols.high - symbols.low <= reach) & (symbols.low >= 0))
        at = symbols.low[short]
        rank[at] = (mix(symbols.names[short]) >> np.uint64(8)) + (np.uint64(ROUNDS + 1 - number) << np.uint64(56))
        high[at] = symbols.high[short]
    low = leftmost_least(rank, window - reach + 1)[start]
    new = np.ones(len(start), bool)
    new[1:] = (np.diff(start) != 1) | (text[start[1:]] != text[start[:-1]]) | (low[1:] != low[:-1])
    at = np.flatnonzero(new)
    count = np.diff(np.append(at, len(start)))
    start, low = start[at], low[at]
    hashes = prefix_hashes(names)
    return Stretches(text[start], start, count, span_names(hashes, low, high[low]), span_names(hashes, start, start + count + window - 1))


def _listed(batch: pa.RecordBatch, column: str, text: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which (row, value) pairs stand in a column of lists."""
    lists = batch.column(column)
    known = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    if not len(known):
        return np.zeros(len(values), bool)
    return np.isin(hash_pairs(text, values), hash_pairs(np.repeat(np.arange(len(lengths)), lengths), known))


def _all_stretches(docs: DataFrame, window: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"))
            found = stretches(words.names(), words.first, window)
            once = np.unique(hash_pairs(found.text, found.name), return_index=True)[1]
            hashes = [pa.array(column[once].view(np.int64)) for column in (found.symbol, found.name)]
            yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(found.text[once])), *hashes], names=["key", "symbol", "name"])

    return map_batches(docs, run, f"key {docs.schema['key'].dataType.simpleString()}, symbol bigint, name bigint")


def _single_windows(docs: DataFrame, window: int) -> DataFrame:
    """The windows of the listed stretches of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"))
            names = words.names()
            found = stretches(names, words.first, window)
            open_ones = _listed(batch, "open", found.text, found.name)
            start = ragged(found.start[open_ones], found.count[open_ones])
            text = np.repeat(found.text[open_ones], found.count[open_ones])
            windows = span_names(prefix_hashes(names), start, start + window).view(np.int64)
            once = np.unique(hash_pairs(text, windows), return_index=True)[1]
            yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(text[once])), pa.array(windows[once])], names=["key", "window"])

    return map_batches(docs, run, f"key {docs.schema['key'].dataType.simpleString()}, window bigint")


def repeated_windows(docs: DataFrame, window: int, saved: Saved) -> DataFrame:
    """Per key: the stretches and the single windows that an earlier document holds too.

    Stretches of different documents are equal where both symbol and name are;
    within one document the name, a hash of all words, tells them apart.
    """
    rows = saved.table(_all_stretches(docs.where("key is not null"), window), "stretches")
    range_of = [F.min("key").alias("first"), F.max("key").alias("last"), F.min("name").alias("low"), F.max("name").alias("high")]
    repeated = rows.groupBy("symbol").agg(*range_of).where("first != last or low != high")
    repeated = repeated.select("symbol", "first", (F.col("low") != F.col("high")).alias("varied"))
    hits = saved.table(rows.join(repeated, "symbol").select("key", "symbol", "name", "first", "varied"), "hits")
    saved.drop("stretches")

    varied = hits.where("varied").select("key", "symbol", "name")
    firsts = varied.groupBy("symbol", "name").agg(F.min("key").alias("first"))
    varied = varied.join(firsts, ["symbol", "name"]).select("key", "name", (F.col("key") == F.col("first")).alias("open"))
    plain = hits.where("not varied and key != first").select("key", "name", F.lit(False).alias("open"))
    marked = varied.unionAll(plain).groupBy("key").agg(
        F.collect_list(F.when(~F.col("open"), F.col("name"))).alias("stretches"), F.collect_list(F.when(F.col("open"), F.col("name"))).alias("open")
    )
    marked = saved.table(marked, "marked")
    saved.drop("hits")

    windows = _single_windows(docs.join(marked.where("size(open) > 0").select("key", "open"), "key"), window)
    windows = saved.table(windows, "windows")
    firsts = windows.groupBy("window").agg(F.min("key").alias("first"), F.max("key").alias("last")).where("first != last")
    later = windows.join(firsts, "window").where("key != first").groupBy("key").agg(F.collect_list("window").alias("windows"))
    out = saved.table(marked.select("key", "stretches").join(later, "key", "left").where("size(stretches) > 0 or windows is not null"), "repeats")
    saved.drop("marked", "windows")
    return out


def _cut(batch: pa.RecordBatch, window: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The texts without their repeated words, and how many words each had and lost."""
    words = split_words(field(batch, "row.text_"))
    names = words.names()
    found = stretches(names, words.first, window)
    known = _listed(batch, "stretches", found.text, found.name)
    repeated = np.zeros(len(names) + window, bool)
    repeated[ragged(found.start[known], found.count[known])] = True
    start, text = ragged(found.start, found.count), np.repeat(found.text, found.count)
    windows = span_names(prefix_hashes(names), start, start + window).view(np.int64)
    repeated[start[_listed(batch, "windows", text, windows)]] = True
    again = np.ones(len(start), bool)
    again[np.unique(hash_pairs(text, windows), return_index=True)[1]] = False
    repeated[start[again]] = True
    total = np.append(np.zeros(window, np.int64), np.cumsum(repeated))
    removed = (total[window : len(names) + window] - total[: len(names)] > 0) if len(names) else np.zeros(0, bool)
    # a removed word goes with the white space after it
    until = np.append(words.start[1:], len(words.data))
    until = np.minimum(until, words.offsets[1:][words.document()]) if len(names) else until[:0]
    keep = np.ones(len(words.data), bool)
    keep[ragged(words.start[removed], until[removed] - words.start[removed])] = False
    offsets = np.append(0, np.cumsum(keep))[words.offsets]
    lost = np.diff(np.append(0, np.cumsum(removed))[words.first])
    return text_column(words.data[keep], offsets), words.counts, lost


def remove_repeats(docs: DataFrame, window: int = 20, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every word that lies in a window of words which also starts earlier.

    Earlier means in a document of a smaller key, or before in the same one.
    Returns every row as ``row`` with its text cut, ``n_words`` and
    ``n_removed``.  A null text stays null and has no words.  Rows of one key
    or of a null key are not compared with each other.  Names have 64 bits, so
    two different windows are taken for equal once in 10^19 pairs.
    """
    spark = docs.sparkSession
    saved = Saved(spark)
    repeats = repeated_windows(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), window, saved)
    rows = packed(docs, text)
    marked = rows.join(repeats, F.col("row").getField(f"{key}_") == F.col("key"), "left").select("row", "stretches", "windows")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "row.text_"):
            cut, n_words, n_removed = _cut(batch, window)
            yield pa.RecordBatch.from_arrays([batch.column("row"), cut, pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())], names=["row", "cut", "n_words", "n_removed"])

    short = rows.schema["row"].dataType.simpleString()
    out = map_batches(marked, run, f"row {short}, cut string, n_words bigint, n_removed bigint")
    cut = F.when(F.col("row.text_").isNotNull(), F.col("cut"))
    return out.select(unpacked(docs, text, cut), "n_words", "n_removed")
