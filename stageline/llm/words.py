"""Words of many texts at once, as numpy arrays.

A word is a maximal run of characters other than the space and the control
characters tab to carriage return.  The helpers work on the UTF-8 buffer of an
Arrow column, so a batch of texts costs a few passes over its bytes and no
Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_MULTIPLY = np.uint64(0x9E3779B97F4A7C15)
_FINISH = np.uint64(0xD6E8FEB86659FD93)
_LANES = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [2**64 - 1], dtype=np.uint64)

#: Bytes of text handled at once; bounds the size of the arrays below.
SLICE_BYTES = 1 << 20


@dataclass
class Words:
    """The words of a batch of texts; document i owns words first[i] to first[i + 1]."""

    data: np.ndarray  # UTF-8 bytes of all texts
    offsets: np.ndarray  # where each text starts in data, and the end
    start: np.ndarray  # byte position of each word
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def names(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_spans(self.data, self.start, self.end)

    def document(self) -> np.ndarray:
        """The document each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers; different numbers stay different."""
    x = (x ^ (x >> np.uint64(32))) * _FINISH
    return x ^ (x >> np.uint64(29))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, read eight bytes at a time."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    lanes = np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    length = end - start
    out = mix(length.astype(np.uint64) * _MULTIPLY)
    todo, done = np.flatnonzero(length > 0), 0
    while len(todo):
        left = length[todo] - done
        lane = lanes[start[todo] + done] & _LANES[np.minimum(left, 8)]
        out[todo] = mix((out[todo] ^ lane) * _MULTIPLY)
        todo, done = todo[left > 8], done + 8
    return out


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its texts; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, fold: np.ndarray | None = None) -> Words:
    """Find the words of every text; ``fold`` replaces each byte first."""
    data, offsets = text_buffer(texts)
    data = data if fold is None else fold[data]
    inside = ~SPACE[data]
    before = np.empty(len(data), bool)
    before[:1], before[1:] = False, inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    start = np.flatnonzero(inside & ~before)
    after = np.empty(len(data), bool)
    after[-1:], after[:-1] = False, inside[1:]
    edges = offsets[1:][offsets[1:] > 0] - 1
    after[edges] = False
    end = np.flatnonzero(inside & ~after) + 1
    return Words(data, offsets, start, end, np.searchsorted(start, offsets))


def field(batch: pa.RecordBatch, column: str) -> pa.Array:
    """A column, or with ``a.b`` a field of a struct column."""
    name, _, inner = column.partition(".")
    values = batch.column(name)
    return pc.struct_field(values, inner) if inner else values


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 0) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``limit`` bytes of a text or binary column; rows stay whole."""
    for batch in batches:
        if not batch.num_rows:
            continue
        values = field(batch, column)
        size = np.cumsum(pc.fill_null(pc.binary_length(values), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        group = size // (limit or SLICE_BYTES)
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b > a:
                yield batch.slice(a, b - a)


def ragged(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Indexes of all items of the runs that begin at ``start``."""
    length = length.astype(np.int64)
    total = np.cumsum(length)
    return np.repeat(start - (total - length), length) + np.arange(total[-1] if len(total) else 0)


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column whose values lie one after another in ``data``; offsets count bytes."""
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    )


def text_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A text column whose values lie one after another in ``data``."""
    return binary_column(data, offsets).cast(pa.string())


def hash_pairs(row: np.ndarray, value: np.ndarray) -> np.ndarray:
    """One hash of a row number and a 64-bit value."""
    return mix(value.view(np.uint64) ^ mix((row.astype(np.uint64) + np.uint64(1)) * _MULTIPLY))
