"""Near-duplicate documents by the weighted Jaccard similarity of their word shingles.

A text is a multiset of five-word shingles.  BagMinHash draws, for every
shingle and every doubling of its weight, a Poisson process whose points have a
time, a signature component and a weight; a point counts where its weight is
within the shingle's own, and each component keeps its earliest point.  Two
texts agree in a component with a probability equal to their weighted Jaccard
similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageline.llm.rows import map_batches
from stageline.llm.saved import Saved
from stageline.llm.words import binary_column, mix, slices, split_words

#: Words in a shingle; shorter texts are one shingle.
SHINGLE = 5

SIMILARITY = 0.8

#: Of text pairs just SIMILARITY alike, all but three in a million share a band.
BANDS, ROWS = 24, 4
COMPONENTS = BANDS * ROWS

_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different shingles of each text: text, hash and how often it occurs, ordered by both."""
    words = split_words(texts)
    names, counts = words.names(), words.counts
    size = np.minimum(counts, SHINGLE)
    last = np.repeat(words.first[1:] - np.maximum(size, 1), counts)
    start = np.flatnonzero(np.arange(len(names)) <= last)
    text = np.repeat(np.arange(len(counts)), counts)[start]
    out = mix(size[text].astype(np.uint64) * _STEP)
    for k in range(SHINGLE):
        more = size[text] > k
        out[more] = out[more] * _STEP + names[start[more] + k]
    out = mix(out)
    order = np.lexsort((out, text))
    text, out = text[order], out[order]
    new = np.ones(len(out), bool)
    new[1:] = (text[1:] != text[:-1]) | (out[1:] != out[:-1])
    at = np.flatnonzero(new)
    return text[at], out[at], np.diff(np.append(at, len(out)))


def _times(k: int) -> np.uint64:
    return np.uint64(k * int(_STEP) % 2**64)


def signatures(text: np.ndarray, names: np.ndarray, weights: np.ndarray, n_texts: int) -> np.ndarray:
    """The earliest point of each component, for ``n_texts`` weighted sets; infinity for an empty set."""
    earliest = np.full((n_texts, COMPONENTS), np.inf)
    flat = earliest.reshape(-1)
    low, doubling = 0, 0
    while len(names):
        # weights in (low, high]: one process per shingle that reaches into them
        high = max(2 * low, 1)
        pace = -1.0 / ((high - low) * COMPONENTS)
        seed, row, weight = mix(names + _times(doubling + 1)), text, weights
        time, step = np.zeros(len(names)), 0
        while len(seed):
            step += 1
            draw = mix(seed + _times(step))
            time += pace * np.log(((draw >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53)
            place = row * COMPONENTS + ((draw & np.uint64(2047)).astype(np.int64) * COMPONENTS >> 11)
            if high > 1:
                level = (mix(draw) >> np.uint64(32)).astype(np.int64) * (high - low) >> 32
                counts = low + level < weight
                np.minimum.at(flat, place[counts], time[counts])
            else:
                np.minimum.at(flat, place, time)
            alive = np.flatnonzero(time <= earliest.max(axis=1)[row])
            seed, row, time = seed[alive], row[alive], time[alive]
            weight = weight[alive] if high > 1 else weight
        reach = weights > high
        text, names, weights = text[reach], names[reach], weights[reach]
        low, doubling = high, doubling + 1
    return earliest


def occurrences(text: np.ndarray, names: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every single occurrence: sets of these overlap as the multisets do."""
    times = np.arange(int(weights.sum())) - np.repeat(np.cumsum(weights) - weights, weights)
    return np.repeat(text, weights), mix(np.repeat(names, weights) + times.astype(np.uint64) * _STEP)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two sets of occurrences, each sorted."""
    if not len(a) or not len(b):
        return 0.0
    at = np.minimum(np.searchsorted(a, b), len(a) - 1)
    shared = int((a[at] == b).sum())
    return shared / (len(a) + len(b) - shared)


def signed(docs: DataFrame) -> DataFrame:
    """Per text with a word: bands, a byte of each signature component, and the shingles.

    ``content`` names the multiset of shingles, so equal texts are alike in it.
    ``shingles`` holds the sorted occurrences, 32 bits of each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            text, names, weights = shingles(batch.column("text"))
            if not len(text):
                continue
            earliest = signatures(text, names, weights, batch.num_rows).view(np.uint64)
            bands = np.tile(np.arange(BANDS, dtype=np.uint64), (batch.num_rows, 1))
            for k in range(ROWS):
                bands = mix(bands * _STEP + earliest[:, k::ROWS])
            row, single = occurrences(text, names, weights)
            content = [np.zeros(batch.num_rows, np.uint64) for _ in range(2)]
            for k, total in enumerate(content):
                np.add.at(total, row, mix(single + _times(k + 1)))
            order = np.lexsort((single >> np.uint64(32), row))
            bounds = np.searchsorted(row, np.arange(batch.num_rows + 1))
            filled = pa.array(np.diff(bounds) > 0)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key"),
                    binary_column(np.stack(content, axis=1).reshape(-1).view(np.uint8), np.arange(batch.num_rows + 1) * 16),
                    pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1) * BANDS, pa.int32()), pa.array(bands.reshape(-1).view(np.int64))),
                    binary_column((mix(earliest) >> np.uint64(56)).astype(np.uint8).reshape(-1), np.arange(batch.num_rows + 1) * COMPONENTS),
                    binary_column((single[order] >> np.uint64(32)).astype("<u4").view(np.uint8), bounds * 4),
                ],
                names=["key", "content", "bands", "signature", "shingles"],
            ).filter(filled)

    kind = docs.schema["key"].dataType.simpleString()
    return map_batches(docs, run, f"key {kind}, content binary, bands array<bigint>, signature binary, shingles binary")


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs (a, b) whose shingles are similar enough."""
    for batch in batches:
        left, right = batch.column("left"), batch.column("right")
        keep = [similarity(np.frombuffer(a.as_py(), "<u4"), np.frombuffer(b.as_py(), "<u4")) >= SIMILARITY for a, b in zip(left, right, strict=True)]
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


#: Texts of one bucket that a task compares with as many others.
BLOCK = 500

#: Of pairs just SIMILARITY alike, one in a million agrees in a smaller share of its components.
LEAST_AGREEMENT = 0.6


def _compare_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between differently labelled texts of two blocks of a bucket."""
    rows = rows.reset_index(drop=True)
    keys, sets = rows["key"].tolist(), [np.frombuffer(v, "<u4") for v in rows["shingles"]]
    marks = np.frombuffer(b"".join(rows["signature"]), np.uint8).reshape(len(rows), COMPONENTS)
    label, own = pd.factorize(rows["label"])[0], rows["own"].to_numpy()
    one, two, band = rows["one"].iloc[0], rows["two"].iloc[0], rows["band"].iloc[0]
    bands, links = np.array(rows["bands"].tolist()), []
    for k in np.flatnonzero(own == one):
        near = (own == two) & (label != label[k])
        near[: k + 1] &= one != two
        others = np.flatnonzero(near)
        first = (bands[others] == bands[k]).argmax(axis=1)
        others = others[bands[k, first] == band]  # a pair is compared in the first band it shares
        for j in others[(marks[others] == marks[k]).mean(axis=1) >= LEAST_AGREEMENT]:
            if label[j] != label[k] and similarity(sets[k], sets[j]) >= SIMILARITY:
                links.append((keys[k], keys[j]))
                label[label == label[j]] = label[k]
    return pd.DataFrame(links, columns=["a", "b"])


def components(links: DataFrame, saved: Saved) -> DataFrame:
    """``key`` and ``label``, the least key it is linked to over any number of links (a, b).

    Large-star and small-star steps in turn hang every key on the least one
    near it until nothing moves.
    """
    edges, before = saved.table(links.where("a != b").distinct(), "edges"), None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        small = down.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
        edges = saved.table(small.select("e.*").where("a != b").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            out = saved.table(edges.select(F.col("a").alias("key"), F.col("b").alias("label")), "labels")
            saved.drop("edges")
            return out
        before = now


def classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The class of every document: the least key of those it is linked to by near copies.

    Texts of equal shingles count as one.  Within a band, every text is first
    compared with the one that shares most bands with others; where a band
    still holds several classes, all its texts of different classes are
    compared block by block, so no link is lost and no pair is written out.

    Returns the key and ``class_id``.  Null and empty texts are alone in their
    class, a null key has the class null, repeated rows fall into one class.
    """
    spark = docs.sparkSession
    saved = Saved(spark)
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    signs = saved.table(signed(source.where("key is not null")), "signs")
    copies = saved.table(signs.groupBy("content").agg(F.min("key").alias("first"), F.count("*").alias("n")), "copies")

    firsts = signs.select("key", "content", F.explode("bands").alias("band")).join(copies.select(F.col("first").alias("key"), "content"), ["key", "content"], "left_semi")
    bands = saved.table(firsts.select("band", "key").distinct(), "bands")
    shared = bands.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = saved.table(bands.join(shared, "band"), "members")
    saved.drop("bands")
    known = members.groupBy("key").agg(F.sum("size").alias("known"))
    vectors = signs.select("key", "bands", "signature", "shingles").join(known, "key").dropDuplicates(["key"])
    vectors = saved.table(vectors, "vectors")

    ranked = members.join(vectors.select("key", "known"), "key")
    order = F.struct("known", F.xxhash64("key"), "key")
    leads = ranked.groupBy("band").agg(F.max(order).getField("key").alias("lead"))
    pairs = members.join(leads, "band").where("key != lead").select(F.col("key").alias("a"), F.col("lead").alias("b")).distinct()
    sets = vectors.select("key", "shingles")
    both = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    kind = source.schema["key"].dataType.simpleString()
    links = saved.table(map_batches(both, _alike, f"a {kind}, b {kind}"), "links")
    labels = components(links, saved)

    named = members.where("size > 2").join(labels, "key", "left").withColumn("label", F.coalesce("label", "key"))
    mixed = named.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high").select("band")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("key"), blocks).cast("int")
    spread = named.join(mixed, "band").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    spread = spread.select("band", "key", "label", "own", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))
    rest = spread.join(vectors.drop("known"), "key").groupBy("band", "one", "two").applyInPandas(_compare_block, f"a {kind}, b {kind}")
    rest = saved.table(rest, "rest")
    if not rest.isEmpty():
        labels = components(links.unionAll(rest), saved)
    saved.drop("members", "vectors", "links", "rest")

    named = copies.join(labels.withColumnRenamed("key", "first"), "first", "left")
    named = named.select("content", F.coalesce("label", "first").alias("label"), "n").where("n > 1 or label != first")
    out = signs.select("key", "content").join(named, "content").groupBy("key").agg(F.min("label").alias("label"))
    out = saved.table(out, "classes")
    saved.drop("signs", "copies", "labels")
    return source.select("key").join(out, "key", "left").select(F.col("key").alias(key), F.coalesce("label", "key").alias("class_id"))


def keep_first(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each class, that with the least key, with all its columns."""
    later = classes(docs, key, text).where(f"class_id != `{key}`").select(key)
    return docs.join(later, key, "left_anti").select(docs.columns)
