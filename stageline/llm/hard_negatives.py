"""Mine hard negatives for contrastive training from labelled vectors.

For an anchor, positives are the rows of its label with the highest inner
product.  Its hard negatives are rows of other labels that score almost as high
as a positive, within set shares of the positive's score.

Each vector is cut into segments, whose means and deviations are stored.  The
inner product of two segments of length m is m times the product of their means,
give or take m times the product of their deviations, so sums over the segments
bound a score from both sides.  Pairs that the bounds of a few long segments
can't exclude are tried with more and shorter ones, and only what is left is
scored exactly.

Anchors and rows are packed into blocks.  A grid of tasks compares each block of
anchors with each block of rows and passes on the best rows of each anchor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stageline.llm.rows import map_batches
from stageline.llm.saved import Saved

#: Vectors in a block; a task holds two blocks and their scores.
BLOCK = 2048
#: Numbers of segments per vector, tried one after another.
LEVELS = (4, 16)
#: If more pairs than this share are left, one product of the whole blocks is cheaper than one per pair.
DENSE = 1 / 16

BLOCK_NAMES = ["ids", "labels", "vectors", "summaries", "windows"]


def usable(rows: DataFrame, key: str, vector: str, label: str, scale: float) -> DataFrame:
    """``id``, ``label`` (hashed) and ``vector`` (scaled and rounded down) of the rows that take part."""
    components = F.transform(F.col(vector), lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("double"))
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    present = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)
    row = F.struct(F.xxhash64(F.col(label).cast("string")).alias("label"), components.alias("vector"))
    return present.groupBy(F.col(key).cast("long").alias("id")).agg(F.min(row).alias("row")).select("id", "row.*")


def matrix(column: pa.Array, width: int, rest: float = 0) -> np.ndarray:
    """A list column as a matrix; short lists end in ``rest``."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    out = np.full((len(column), width), float(rest))
    out[np.arange(width) < lengths[:, None]] = values
    return out


def summarise(vectors: np.ndarray) -> np.ndarray:
    """Per level: each segment's mean, then each one's deviation, both times the root of its length."""
    parts = []
    for count in LEVELS:
        edges = np.linspace(0, vectors.shape[1], count + 1).astype(int)
        pieces = [vectors[:, a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]
        roots = [math.sqrt(piece.shape[1]) for piece in pieces]
        parts += [piece.mean(axis=1) * root if root else np.zeros(len(piece)) for piece, root in zip(pieces, roots, strict=True)]
        parts += [piece.std(axis=1) * root if root else np.zeros(len(piece)) for piece, root in zip(pieces, roots, strict=True)]
    return np.stack(parts, axis=1)


def pack(rows: DataFrame, width: int, windows: int) -> DataFrame:
    """Blocks of vectors as binary columns; ``windows`` is the number of score windows per row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(start, BLOCK)
                vectors = matrix(batch.column("vector"), width)
                parts = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "label")]
                spans = matrix(batch.column("windows"), 2 * windows, np.nan) if windows else np.zeros(0)
                values = [*parts, vectors, summarise(vectors), spans]
                yield pa.RecordBatch.from_arrays([pa.array([v.tobytes()], pa.binary()) for v in values], BLOCK_NAMES)

    return map_batches(rows, run, ", ".join(f"{name} binary" for name in BLOCK_NAMES))


@dataclass
class Block:
    """Some vectors, and for anchors the least and greatest score looked for in each of their windows."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    summaries: np.ndarray
    windows: np.ndarray

    @classmethod
    def read(cls, row: dict, prefix: str) -> Block:
        ids, labels = (np.frombuffer(row[prefix + c], np.int64) for c in ("ids", "labels"))
        rest = (np.frombuffer(row[prefix + c]).reshape(len(ids), -1) for c in ("vectors", "summaries", "windows"))
        return cls(ids, labels, *rest)


def bounds(anchors: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest score that the summaries of one level allow."""
    half = anchors.shape[1] // 2
    middle, spread = anchors[:, :half] @ rows[:, :half].T, anchors[:, half:] @ rows[:, half:].T
    slack = 0.5 + 1e-9 * (np.abs(middle) + spread)  # scores are whole numbers; sums of doubles may be slightly off
    return middle - spread - slack, middle + spread + slack


def scores(anchors: Block, rows: Block, wanted: np.ndarray, floor: np.ndarray, ceiling: np.ndarray) -> np.ndarray:
    """Exact scores of the wanted pairs that can lie between ``floor`` and ``ceiling``; the others are -inf."""
    start = 0
    for count in LEVELS:
        a, r = (np.flatnonzero(wanted.any(axis=axis)) for axis in (1, 0))
        if not len(a):
            break
        part = slice(start, start + 2 * count)
        low, high = bounds(anchors.summaries[a, part], rows.summaries[r, part])
        wanted[np.ix_(a, r)] &= (high >= floor[a, None]) & (low <= ceiling[a, None])
        start += 2 * count
    if wanted.mean() > DENSE:
        return np.where(wanted, anchors.vectors @ rows.vectors.T, -np.inf)
    out = np.full(wanted.shape, -np.inf)
    a, r = np.nonzero(wanted)
    for k in range(0, len(a), 1 << 16):
        i, j = a[k : k + (1 << 16)], r[k : k + (1 << 16)]
        out[i, j] = np.einsum("ij,ij->i", anchors.vectors[i], rows.vectors[j])
    return out


class Best:
    """The best rows found so far for each window of one block of anchors; ties go to the smaller id."""

    def __init__(self, anchors: Block, keep: int, same_label: bool):
        self.anchors, self.keep, self.same_label = anchors, keep, same_label
        self.least, self.most = anchors.windows[:, 0::2], anchors.windows[:, 1::2]
        self.found = [(np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))] * self.least.shape[1]
        self.worst = np.full(self.least.shape, -np.inf)

    def add(self, rows: Block) -> None:
        same = self.anchors.labels[:, None] == rows.labels
        wanted = same & (self.anchors.ids[:, None] != rows.ids) if self.same_label else ~same
        floors = np.maximum(self.least, self.worst)
        used = self.least <= self.most
        floor = np.where(used, floors, np.inf).min(axis=1)
        ceiling = np.where(used, self.most, -np.inf).max(axis=1)
        score = scores(self.anchors, rows, wanted, floor, ceiling)
        for w in range(self.least.shape[1]):
            self._add_window(w, np.where((score >= floors[:, w, None]) & (score <= self.most[:, w, None]), score, -np.inf), rows.ids)

    def _add_window(self, w: int, score: np.ndarray, ids: np.ndarray) -> None:
        if score.shape[1] > self.keep:
            last = np.partition(score, -self.keep, axis=1)[:, -self.keep]
            a, r = np.nonzero((score >= last[:, None]) & (score > -np.inf))
        else:
            a, r = np.nonzero(score > -np.inf)
        old = self.found[w]
        anchor, value, row = (np.concatenate(pair) for pair in zip(old, (a, score[a, r], ids[r]), strict=True))
        order = np.lexsort((row, -value, anchor))
        anchor, value, row = anchor[order], value[order], row[order]
        rank = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
        top = rank < self.keep
        self.found[w] = anchor[top], value[top], row[top]
        full = rank == self.keep - 1
        self.worst[anchor[full], w] = value[full]

    def rows(self) -> pa.RecordBatch:
        """What was found: anchor, number of the window, row and score."""
        parts = [(self.anchors.ids[a], np.full(len(a), w), row, value.astype(np.int64)) for w, (a, value, row) in enumerate(self.found)]
        columns = [np.concatenate(column) for column in zip(*parts, strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor", "window", "row", "score"])


def search(anchors: DataFrame, rows: DataFrame, grid: tuple[int, int], keep: int, same_label: bool) -> DataFrame:
    """Per anchor and window: the ``keep`` best rows of the same label, or of the others, with their ``rank``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, current = None, None
        for batch in batches:
            for k in range(batch.num_rows):
                pair = {name: batch.column(name)[k].as_buffer() for name in batch.schema.names}
                if current is None or not current.equals(pair["a_ids"]):
                    if best:
                        yield best.rows()
                    current, best = pa.py_buffer(pair["a_ids"].to_pybytes()), Best(Block.read(pair, "a_"), keep, same_label)
                best.add(Block.read(pair, "r_"))
        if best:
            yield best.rows()

    def spread(blocks: DataFrame, prefix: str, own: int) -> DataFrame:
        """Give each block a number within its own side of the grid and a copy for every number of the other."""
        number = F.pmod(F.xxhash64("ids"), F.lit(grid[own])).cast("int").alias(axes[own])
        copies = F.explode(F.sequence(F.lit(0), F.lit(grid[1 - own] - 1))).alias(axes[1 - own])
        return blocks.select(*(F.col(c).alias(prefix + c) for c in BLOCK_NAMES), number, copies)

    axes = ["across", "down"]
    pairs = spread(anchors, "a_", 0).join(spread(rows, "r_", 1), axes).drop(*axes)
    found = map_batches(pairs, run, "anchor long, window long, row long, score long")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def mine(
    rows: DataFrame,
    anchors: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 3,
    shares: tuple[int, int] = (50, 95),
    scale: float = 256,
) -> DataFrame:
    """Hard negatives of every row for which ``anchors``, a condition on ``key``, holds.

    Components are multiplied by ``scale`` and rounded down, so that scores are
    whole numbers; they are exact below 2^53.  Per anchor and positive, the
    negatives are the best rows of other labels whose score is between the two
    ``shares`` (per cent) of the positive's.  Returns ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``.

    Rows without an id, a label or a vector, and vectors with a null or
    non-finite component, take no part.  Of rows that share an id one does.  The
    shorter of two vectors counts as ending in zeros.  Ties go to the smaller id.
    """
    saved = Saved(rows.sparkSession)
    vectors = saved.table(usable(rows, key, vector, label, scale), "vectors")
    asked = vectors.withColumnRenamed("id", key).where(anchors).withColumnRenamed(key, "id")
    count, width = vectors.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    grid = tuple(max(1, math.isqrt(n) // 32) for n in (asked.count(), count))
    blocks = saved.table(pack(vectors, width, 0), "blocks")

    everything = F.array(F.lit(float("-inf")), F.lit(float("inf"))).alias("windows")
    near = saved.table(search(pack(asked.select("*", everything), width, 1), blocks, grid, positives, True), "positives")
    window = F.array(F.col("score") * shares[0] / 100, F.floor(F.col("score") * shares[1] / 100).cast("double"))
    windows = near.groupBy(F.col("anchor").alias("id")).agg(F.array_sort(F.collect_list(F.struct("rank", window.alias("window")))).alias("w"))
    asked = asked.join(windows.select("id", F.expr("flatten(w.window)").alias("windows")), "id")
    far = search(pack(asked, width, positives), blocks, grid, negatives, False)
    positive = near.select("anchor", (F.col("rank") - 1).alias("window"), F.col("row").alias("positive_id"), F.col("score").alias("positive_score"))
    return far.join(positive, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"),
        "positive_id",
        F.col("rank").cast("int").alias("rank"),
        F.col("row").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
