"""Find and remove benchmark passages in training text, even with words replaced.

Spaced seeds hash some words of a short span and ignore the others at fixed
places.  The masks are chosen so that any 20 words with up to four replaced still
agree with the original at one of them; shorter items have masks of their own.
The seeds of benchmark and documents are joined, and each hit names a position in
a document and one in an item; the two texts are then compared word by word along
that alignment.

Most seeds of the documents are never joined: a filter of fixed size, made from
the benchmark's seeds, goes to every task and lets only likely ones pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageline.llm.rows import map_batches, packed, unpacked
from stageline.llm.saved import Saved
from stageline.llm.words import binary_column, field, mix, slices, split_words

#: A 1 takes part in the hash, a 0 is ignored.
MASKS = ("1101111", "111010011", "11001100011")

#: Words that must align, or the whole item if it is shorter, and the share of them that must be equal.
OVERLAP = 20
SIMILARITY = 0.8

#: In items of fewer words than :data:`OVERLAP` replaced words can hit all of these masks.
SHORT_MASKS = (*MASKS, "1111", "11011")
#: Shorter items are looked for as they are, by a mask as long as the item.
LEAST_MASKED = 8

#: Letters in lower case, ASCII punctuation as white space.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[ord("A") : ord("Z") + 1] += 32
FOLD[[b for b in range(33, 127) if not chr(b).isalnum()]] = 32

_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Each seed sets two of so many bits (as a power of two): 4 MB in all.
_FILTER_BITS = 25


def seeds(names: np.ndarray, first: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """The masked hash at every word where the mask fits into one text, and those words."""
    room = np.repeat(first[1:], np.diff(first)) - np.arange(len(names)) >= len(mask)
    start = np.flatnonzero(room)
    count = max(len(names) - len(mask) + 1, 0)
    out = np.full(count, len(mask), np.uint64)
    for k in (k for k, bit in enumerate(mask) if bit == "1"):
        out = out * _STEP + names[k : k + count]
    return mix(out[start]), start


def masks_for(words: int) -> tuple[str, ...]:
    """The masks by which an item of so many words is found."""
    if words < LEAST_MASKED:
        return ("1" * words,) if words else ()
    return MASKS if words >= OVERLAP else SHORT_MASKS


class SeedFilter:
    """Tells which seeds can't be the benchmark's, and which masks its items need."""

    def __init__(self, seeds_of_items: DataFrame):
        self.masks = sorted(row.mask for row in seeds_of_items.select("mask").distinct().collect())
        places = F.array(*(F.shiftrightunsigned("seed", 64 - k * _FILTER_BITS).bitwiseAND((1 << _FILTER_BITS) - 1) + 1 for k in (1, 2)))
        bits = seeds_of_items.select(F.explode(places).alias("place"))
        parts = bits.groupBy(F.bitmap_bucket_number("place").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
        self.bits = np.zeros((1 << _FILTER_BITS) // 8, np.uint8)
        for part, held in parts.collect():
            self.bits[(part - 1) * len(held) : part * len(held)] = np.frombuffer(held, np.uint8)

    def passing(self, seed: np.ndarray) -> np.ndarray:
        """Where the seeds are that may be the benchmark's."""
        left = np.arange(len(seed))
        for k in (1, 2):
            place = (seed[left] >> np.uint64(64 - k * _FILTER_BITS)) & np.uint64((1 << _FILTER_BITS) - 1)
            left = left[(self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0]
        return left

    def search(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All words of the texts and where each text's begin; per passing seed its text, the seed and its first word."""
        words = split_words(texts, FOLD)
        names, found = words.names(), [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        for mask in self.masks:
            seed, at = seeds(names, words.first, mask)
            passing = self.passing(seed)
            found.append((seed[passing], at[passing]))
        seed, at = (np.concatenate(part) for part in zip(*found, strict=True))
        text = np.searchsorted(words.first, at, side="right") - 1
        order = np.argsort(text, kind="stable")
        return names, words.first, text[order], seed[order], (at - words.first[text])[order]


def item_words(benchmark: DataFrame, item: str, text: str) -> DataFrame:
    """``item`` and ``words``, the hashes of an item's words; items without a word are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"), FOLD)
            yield pa.RecordBatch.from_arrays([batch.column("item"), binary_column(words.names().view(np.uint8), words.first * 8)], ["item", "words"])

    rows = benchmark.select(F.col(item).alias("item"), F.col(text).alias("text"))
    found = map_batches(rows, run, f"item {rows.schema['item'].dataType.simpleString()}, words binary")
    return found.where(F.length("words") > 0).withColumn("number", F.monotonically_increasing_id())


def item_seeds(items: DataFrame) -> DataFrame:
    """``number`` of the item, ``mask``, ``seed`` and ``place``, the seed's first word in the item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, words in zip(batch.column("number").to_pylist(), batch.column("words").to_pylist(), strict=True):
                names = np.frombuffer(words, np.uint64)
                for mask in masks_for(len(names)):
                    seed, at = seeds(names, np.array([0, len(names)]), mask)
                    columns = [pa.repeat(value, len(seed)) for value in (number, mask)]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(seed.view(np.int64)), pa.array(at, pa.int64())], ["number", "mask", "seed", "place"])

    return map_batches(items.select("number", "words"), run, "number long, mask string, seed long, place long")


def suspects(rows: DataFrame, text: str, known: SeedFilter) -> DataFrame:
    """Rows with a seed that may be the benchmark's, the hashes of their words, and these seeds."""
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in rows.schema)}, words binary, seeds array<struct<seed: bigint, at: bigint>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            names, first, owner, seed, at = known.search(field(batch, text))
            which, start = np.unique(owner, return_index=True)
            if not len(which):
                continue
            words = [pa.py_buffer(names[first[k] : first[k + 1]].tobytes()).to_pybytes() for k in which]
            pairs = pa.StructArray.from_arrays([pa.array(seed.view(np.int64)), pa.array(at, pa.int64())], ["seed", "at"])
            lists = pa.ListArray.from_arrays(pa.array(np.append(start, len(owner)), pa.int32()), pairs)
            kept = batch.take(pa.array(which))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(words, pa.binary()), lists], [*batch.schema.names, "words", "seeds"])

    return map_batches(rows, run, schema).withColumn("ref", F.monotonically_increasing_id())


def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aligned words of documents and items: where they agree well enough, and how much of that is equal."""
    for batch in batches:
        rows, out = [], []
        for k, (ours, theirs, size) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("ours", "theirs", "size")), strict=True)):
            equal = np.frombuffer(ours, np.uint64) == np.frombuffer(theirs, np.uint64)
            needed = min(OVERLAP, size)
            total = np.append(0, np.cumsum(equal))
            good = np.flatnonzero(total[needed:] - total[:-needed] >= SIMILARITY * needed)
            if len(good):
                a, b = int(good[0]), int(good[-1]) + needed
                rows.append(k)
                out.append((a, b - a, int(total[b] - total[a])))
        if rows:
            found = [pa.array(c, pa.int64()) for c in zip(*out, strict=True)]
            same = [batch.column(c).take(pa.array(rows)) for c in ("ref", "number", "begin")]
            yield pa.RecordBatch.from_arrays([*same, *found], ["ref", "number", "begin", "skipped", "n_compared", "n_equal"])


def overlaps(found: DataFrame, items: DataFrame, seeds_of_items: DataFrame) -> DataFrame:
    """Join the seeds of suspects and items, and verify each alignment that a hit gives."""
    hits = found.select("ref", F.inline("seeds")).join(seeds_of_items, "seed")
    aligned = hits.select("ref", "number", (F.col("at") - F.col("place")).alias("shift")).distinct()
    both = aligned.join(found.select("ref", "words"), "ref").join(items.select("number", F.col("words").alias("item_words")), "number")
    size, length = (F.expr(f"length({c}) div 8") for c in ("item_words", "words"))
    both = both.select("*", size.alias("size"), F.greatest("shift", F.lit(0)).alias("begin"), F.least(size + F.col("shift"), length).alias("end"))

    def part(words: str, begin: str) -> str:
        return f"substring({words}, cast(({begin}) * 8 + 1 as int), cast((end - begin) * 8 as int))"

    pairs = both.where(f"end - begin >= least({OVERLAP}, size)").selectExpr(
        "ref", "number", "begin", "size", f"{part('words', 'begin')} as ours", f"{part('item_words', 'begin - shift')} as theirs"
    )
    return map_batches(pairs, compare, "ref long, number long, begin long, skipped long, n_compared long, n_equal long")


class Benchmark:
    """The items of a benchmark and their seeds, written once."""

    def __init__(self, saved: Saved, benchmark: DataFrame, item: str, text: str):
        self.items = saved.table(item_words(benchmark, item, text), "items")
        self.seeds = saved.table(item_seeds(self.items), "seeds")
        self.filter = SeedFilter(self.seeds)

    def overlaps(self, found: DataFrame) -> DataFrame:
        return overlaps(found, self.items, self.seeds)


def find_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id") -> DataFrame:
    """One row per benchmark passage in a document.

    Returns the key, the item, ``first_word`` (from 0; punctuation separates
    words), ``n_compared`` and ``n_equal``.  Null and empty texts hold no
    passage and are none; items under :data:`LEAST_MASKED` words are found only
    as they are, a single word wherever it stands.  Repeated documents and items
    are reported each.  Other columns are not read.
    """
    saved = Saved(docs.sparkSession)
    known = Benchmark(saved, benchmark, item, "text")
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    found = saved.table(suspects(rows, "text", known.filter).drop("text"), "suspects")
    return (
        known.overlaps(found)
        .join(found.select("ref", F.col("key").alias(key)), "ref")
        .join(known.items.select("number", F.col("item").alias(item)), "number")
        .select(key, item, (F.col("begin") + F.col("skipped")).alias("first_word"), "n_compared", "n_equal")
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents without a benchmark passage, with all their columns; repeated rows are judged alike."""
    saved = Saved(docs.sparkSession)
    known = Benchmark(saved, benchmark, benchmark.columns[0], "text")
    rows = packed(docs, text)

    def unsuspected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "row.text_"):
            keep = np.ones(batch.num_rows, bool)
            keep[known_filter.search(field(batch, "row.text_"))[2]] = False
            yield batch.filter(pa.array(keep))

    known_filter = known.filter
    found = saved.table(suspects(rows, "row.text_", known_filter), "suspects")
    cleared = found.join(known.overlaps(found).select("ref").distinct(), "ref", "left_anti").select("row")
    return map_batches(rows, unsuspected, rows.schema).unionAll(cleared).select(unpacked(docs, text)).select("row.*")
