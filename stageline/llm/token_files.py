"""Token ids in directly addressable files.

Ids are split into chunks of eight bits.  Level 0 holds the lowest chunk of
every id; a bitmap beside it marks the ids that go on, whose next chunks form
level 1, and so on.  A rank directory counts the marks before every 512th bit,
so any id can be read by position with one look per level and no decoding of
its neighbours.  Frequent small ids cost one byte.

A token file is a folder: ``segments`` holds one row per stretch of documents
in key order, ``index`` where each segment's ids start.  Both are Parquet, so
Spark commits, retries and reads them on any file system.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from stageline.llm.bpe import shared_encoder
from stageline.llm.rows import map_batches
from stageline.llm.words import binary_column, slices, split_words

#: Bits between two entries of the rank directory.
RANK_BITS = 512

LEVELS = "levels array<struct<chunks: binary, more: binary, ranks: binary>>"


def pack_ids(ids: np.ndarray) -> list[dict[str, bytes]]:
    """Split unsigned 32-bit ids into levels of chunks with their bitmaps and rank directories."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        more = rest > 0xFF
        counts = np.add.reduceat(more, np.arange(0, len(more), RANK_BITS), dtype=np.uint32) if len(more) else np.zeros(0, np.uint32)
        levels.append({
            "chunks": (rest & 0xFF).astype(np.uint8).tobytes(),
            "more": np.packbits(more, bitorder="little").tobytes(),
            "ranks": (np.cumsum(counts, dtype=np.uint32) - counts).astype("<u4").tobytes(),
        })
        if not more.any():
            return levels
        rest = rest[more] >> np.uint32(8)


def unpack_ids(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a segment."""
    above = np.zeros(0, np.uint32)
    for level in reversed(levels):
        ids = np.frombuffer(level["chunks"], np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(ids), bitorder="little").astype(bool)
        ids[more] |= above << np.uint32(8)
        above = ids
    return above


def id_at(levels: list[dict[str, bytes]], position: int) -> int:
    """One id, read by its position in the segment."""
    value = 0
    for depth, level in enumerate(levels):
        value |= level["chunks"][position] << (8 * depth)
        byte, bit = divmod(position, 8)
        if not level["more"][byte] >> bit & 1:
            break
        block = position // RANK_BITS
        before = int.from_bytes(level["more"][block * RANK_BITS // 8 : byte], "little").bit_count()
        before += (level["more"][byte] & ((1 << bit) - 1)).bit_count()
        position = int.from_bytes(level["ranks"][4 * block : 4 * block + 4], "little") + before
    return value


def write_token_file(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode every text, append ``end_id`` to each, and write the ids in key order.

    The tokenizer must treat white space as a separator that leaves no token,
    so each different word of a batch is encoded once.  Null texts count as
    empty; rows with equal keys are ordered by their text, null keys come
    first, and other columns are not read.
    """
    spark, name = docs.sparkSession, uuid4().hex
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = source.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = shared_encoder(tokenizer, name), TaskContext.get().partitionId()
        for number, batch in enumerate(slices(batches, "text")):
            words = split_words(batch.column("text"))
            ids, counts = encoder.fragments(words.data, words.start, words.end)
            ends = np.append(0, np.cumsum(counts))[words.first]
            ids = np.insert(ids, ends[1:], end_id)
            starts = ends + np.arange(len(ends))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([part], pa.int32()),
                    pa.array([number], pa.int32()),
                    pa.array([len(ids)], pa.int64()),
                    pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("key")),
                    pa.array([starts[:-1]], pa.list_(pa.int64())),
                    pa.array([pack_ids(ids)], pa.list_(pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())]))),
                ],
                names=["part", "number", "n_ids", "keys", "starts", "levels"],
            )

    ordered = source.repartitionByRange("key").sortWithinPartitions("key", "text")
    schema = f"part int, number int, n_ids bigint, keys array<{kind}>, starts array<bigint>, {LEVELS}"
    map_batches(ordered, run, schema).write.parquet(f"{path}/segments")
    sizes = spark.read.parquet(f"{path}/segments").select("part", "number", "n_ids")
    with_starts(sizes).write.parquet(f"{path}/index")


def with_starts(sizes: DataFrame) -> DataFrame:
    """Add ``start``, the ids before each segment.

    Segments are summed up by the range of keys they lie in, so that only one
    row for each range, as many as there were tasks, is ordered as a whole.
    """

    def before(window: WindowSpec, ids: str) -> Column:
        return F.coalesce(F.sum(ids).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    ranges = sizes.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    ranges = ranges.select("part", before(Window.orderBy("part"), "part_ids").alias("part_start"))
    inside = before(Window.partitionBy("part").orderBy("number"), "n_ids")
    return sizes.withColumn("inside", inside).join(ranges, "part").select(
        "part", "number", "n_ids", (F.col("part_start") + F.col("inside")).alias("start")
    )


def _segments(spark: SparkSession, path: str, index: DataFrame) -> DataFrame:
    """Segments with what the index says of them; the index is one short row per segment."""
    return spark.read.parquet(f"{path}/segments").join(index.drop("n_ids"), ["part", "number"])


def read_token_file(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """One row per document: its key, ``start`` among all ids, ``n_tokens`` and ``ids`` (little-endian, 32 bits)."""
    joined = _segments(spark, path, spark.read.parquet(f"{path}/index")).select("keys", "starts", "levels", "start")
    kind = joined.schema["keys"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                ids = unpack_ids(batch.column("levels")[k].as_py())
                starts = np.append(batch.column("starts")[k].values.to_numpy(), len(ids))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("keys")[k].values,
                        pa.array(starts[:-1] + batch.column("start")[k].as_py(), pa.int64()),
                        pa.array(np.diff(starts), pa.int64()),
                        binary_column(ids.astype("<u4").view(np.uint8), starts * 4),
                    ],
                    names=[key, "start", "n_tokens", "ids"],
                )

    return map_batches(joined, run, f"`{key}` {kind}, start bigint, n_tokens bigint, ids binary")


def read_ids_at(spark: SparkSession, path: str, positions: list[int]) -> DataFrame:
    """The ids at the given positions among all ids of the file: ``position``, ``id``."""
    wanted = spark.createDataFrame([(p,) for p in positions], "position bigint")
    index = spark.read.parquet(f"{path}/index")
    hits = index.join(F.broadcast(wanted), F.col("position").between(F.col("start"), F.col("start") + F.col("n_ids") - 1))
    hits = hits.groupBy("part", "number", "start").agg(F.collect_list("position").alias("positions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = [id_at(row["levels"], p - row["start"]) for p in row["positions"]]
                yield pa.RecordBatch.from_arrays([pa.array(row["positions"], pa.int64()), pa.array(found, pa.int64())], names=["position", "id"])

    return map_batches(_segments(spark, path, hits).select("levels", "start", "positions"), run, "position bigint, id bigint")
