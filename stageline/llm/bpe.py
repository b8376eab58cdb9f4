"""Byte-pair encoding and decoding of whole documents.

A byte pair that occurs inside no token of the vocabulary can never be merged,
so a text may be cut between such bytes without changing its tokens.  Texts
are cut there wherever the second byte is white space, which is also where the
tokenizer's own split pattern starts afresh.  Each different fragment of a
batch is then encoded once, and the ids are put together again.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stageline.llm.rows import map_batches
from stageline.llm.words import SPACE, binary_column, hash_spans, ragged, slices, text_buffer

#: Fragments whose ids a Python worker remembers before it starts afresh; each takes about 32 bytes.
REMEMBERED = 3_000_000

#: Fragments that the tokenizer gets at once; its results take far more memory than the ids.
AT_ONCE = 5000


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves; the others follow from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes that each id of a byte-level vocabulary decodes to."""
    alphabet, out = byte_alphabet(), []
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    for k in range(tokenizer.get_vocab_size(with_added_tokens=True)):
        token = tokenizer.id_to_token(k) or ""
        out.append(token.encode() if token in special else bytes(alphabet[c] for c in token))
    return out


def never_joined(tokens: list[bytes]) -> np.ndarray:
    """A 256 x 256 table: True where the byte pair occurs inside no token."""
    free = np.ones((256, 256), dtype=bool)
    for token in tokens:
        free[list(token[:-1]), list(token[1:])] = False
    return free


class FragmentEncoder:
    """Encodes fragments with a tokenizer and remembers their ids."""

    def __init__(self, tokenizer: Tokenizer):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores
        self.tokenizer = tokenizer
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.forget()

    def forget(self) -> None:
        self.names = np.zeros(0, np.uint64)  # sorted hashes of all fragments met
        self.where = np.zeros(0, np.int64)  # place in the pool, and number of ids in the low 24 bits
        self.pool = np.zeros(1 << 20, np.uint32)
        self.used = 0

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, texts: list[str]) -> np.ndarray:
        """Put the ids of new fragments into the pool; returns where they are."""
        found = self.encode(texts)
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum()))
        if self.used + len(ids) > len(self.pool):
            self.pool = np.concatenate((self.pool[: self.used], np.zeros(max(len(ids), len(self.pool)), np.uint32)))
        self.pool[self.used : self.used + len(ids)] = ids
        at = self.used + np.cumsum(lengths) - lengths
        self.used += len(ids)
        return (at << 24) | lengths

    def fragments(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all fragments, one after another, and how many each has."""
        if not len(start):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        names, sample, inverse = np.unique(hash_spans(data, start, end), return_index=True, return_inverse=True)
        if len(self.names) > REMEMBERED:
            self.forget()
        at = np.searchsorted(self.names, names)
        new = np.append(self.names, np.uint64(0))[at] != names
        new |= at == len(self.names)
        if new.any():
            texts = [data[a:b].tobytes().decode("utf-8") for a, b in zip(start[sample[new]].tolist(), end[sample[new]].tolist(), strict=True)]
            learned = [self._learn(texts[k : k + AT_ONCE]) for k in range(0, len(texts), AT_ONCE)]
            self.names = np.insert(self.names, at[new], names[new])
            self.where = np.insert(self.where, at[new], np.concatenate(learned))
            at += np.cumsum(new) - new
        where = self.where[at][inverse]
        length = where & 0xFFFFFF
        return self.pool[ragged(where >> 24, length)], length


@lru_cache(maxsize=1)
def shared_encoder(path: str, run: str) -> FragmentEncoder:
    """The encoder of one run in this Python worker: later tasks know the fragments of earlier ones, other runs start afresh."""
    return FragmentEncoder(Tokenizer.from_file(path))


def encode_batches(batches: Iterator[pa.RecordBatch], column: str, path: str, run: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Encode a text column: pieces of the batches, their ids, and each row's first position in them."""
    encoder = shared_encoder(path, run)
    tokens = token_bytes(encoder.tokenizer)
    free = never_joined(tokens)
    length = np.fromiter(map(len, tokens), np.int64, len(tokens))
    pool, at = np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(length) - length
    for batch in slices(batches, column):
        data, offsets = text_buffer(batch.column(column))
        cut = np.zeros(len(data), bool)
        cut[1:] = free[data[:-1], data[1:]] & SPACE[data[1:]]
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        start = np.flatnonzero(cut)
        ids, counts = encoder.fragments(data, start, np.append(start[1:], len(data)))
        ends = np.append(0, np.cumsum(counts))
        rows = ends[np.searchsorted(start, offsets)]
        if not np.array_equal(pool[ragged(at[ids], length[ids])], data):  # two fragments of one hash
            whole = encoder.encode([text or "" for text in batch.column(column).to_pylist()])
            rows = np.append(0, np.cumsum(list(map(len, whole))))
            ids = np.array([i for one in whole for i in one], np.uint32)
        yield batch, ids, rows


def encode_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text with a byte-level BPE tokenizer file.

    Returns the key, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit
    integers).  Null texts count as empty and have no ids; the text of a
    special token becomes that token, as the tokenizer file says.  Rows that
    repeat are encoded like any others; no other column is read or returned.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids, rows in encode_batches(batches, "text", tokenizer, name):
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(np.diff(rows), pa.int64()), binary_column(ids.astype("<u4").view(np.uint8), rows * 4)],
                names=[key, "n_tokens", "ids"],
            )

    name = uuid4().hex
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    return map_batches(source, run, f"`{key}` {kind}, n_tokens bigint, ids binary")


def decode_documents(encoded: DataFrame, tokenizer: str, key: str = "doc_id") -> DataFrame:
    """Decode ``ids`` to ``decoded``, special tokens included; other columns of the key's row are kept.

    Bytes that form no character become U+FFFD.  Null ids give an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_bytes(Tokenizer.from_file(tokenizer))
        length = np.fromiter(map(len, tokens), np.int64, len(tokens))
        pool, at = np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(length) - length
        for batch in slices(batches, "ids"):
            column = batch.column("ids")
            texts = []
            for value in column:
                ids = np.frombuffer(value.as_py() or b"", "<u4")
                texts.append(pool[ragged(at[ids], length[ids])].tobytes().decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "decoded"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return map_batches(encoded, run, f"{schema}, decoded string")
