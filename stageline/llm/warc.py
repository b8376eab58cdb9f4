"""Web archives in WARC form, each record compressed on its own with a shared dictionary.

A file begins with a skippable Zstandard frame that holds the dictionary, which
is built from the file's first records; every record is a frame of its own, so
it can be read from its offset.  Spark's text writer commits the files: the
line end that it adds after each record is wrapped in a one-byte skippable
frame, which readers pass over.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageline.llm.rows import map_batches
from stageline.llm.saved import Saved

#: Payloads of fewer bytes are stored again rather than referred to.
LEAST_REVISIT = 1000

#: Size of a dictionary, and of the records that it is built from.
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 4 << 20

DICTIONARY_FRAME, LINE_END = 0x184D2A5D, struct.pack("<II", 0x184D2A50, 1)


def record_bytes(page: dict, captured: str) -> bytes:
    """A response record, or a revisit record without the payload."""
    revisit = page["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['html'])}\r\n\r\n".encode()
    body = http if revisit else http + page["html"]
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<urn:page:{page['page_id']}>"),
        ("WARC-Date", captured),
        ("WARC-Target-URI", " ".join((page["url"] or "").split())),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(page["digest"])).decode()),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(body))),
    ]
    if revisit:
        fields += [
            ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            ("WARC-Refers-To", f"<urn:page:{page['refers_to']}>"),
        ]
    return "WARC/1.1\r\n".encode() + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + body + b"\r\n\r\n"


def build_dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the records themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def compress(records: Iterator[bytes]) -> Iterator[bytes]:
    """The frames of one file: the dictionary, then every record."""
    held, size, writer = [], 0, None

    def start() -> tuple[bytes, zstandard.ZstdCompressor]:
        dictionary = build_dictionary(held)
        frame = struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary
        return frame, zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True)

    for record in records:
        if writer is None:
            held.append(record)
            size += len(record)
            if size < SAMPLE_BYTES:
                continue
            frame, writer = start()
            yield frame
            yield from map(writer.compress, held)
            held = []
        else:
            yield writer.compress(record)
    if held:
        frame, writer = start()
        yield frame
        yield from map(writer.compress, held)


def decompress(data: memoryview) -> Iterator[bytes]:
    """The records of a file."""
    at, reader = 0, zstandard.ZstdDecompressor()
    while at < len(data):
        magic, size = struct.unpack_from("<II", data, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if magic == DICTIONARY_FRAME:
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(data[at + 8 : at + 8 + size])))
            at += 8 + size
            continue
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            part = data[at : at + 16384]
            if not len(part):
                raise ValueError("the last record of the archive is cut off")
            parts.append(frame.decompress(part))
            at += len(part)
        at -= len(frame.unused_data)
        yield b"".join(parts)


def read_record(record: bytes) -> dict:
    """Header fields and payload of a record."""
    head, _, body = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = body[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = next(line[16:] for line in http.decode().split("\r\n") if line.startswith("Content-Length: "))

    def page(name: str) -> int | None:
        return int(fields[name][10:-1]) if name in fields else None

    return {
        "page_id": page("WARC-Record-ID"),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "payload_bytes": int(length),
        "payload_digest": base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex(),
        "refers_to": page("WARC-Refers-To"),
        "payload": None if fields["WARC-Type"] == "revisit" else payload,
    }


def write_archive(pages: DataFrame, path: str, captured: str = "1970-01-01T00:00:00Z") -> None:
    """Write (page_id, url, html) as a folder of archive files.

    Of pages with one payload of :data:`LEAST_REVISIT` bytes or more, that
    with the largest page_id is stored and the others refer to it.  Null html
    and urls are empty; rows that repeat a page_id are stored each.  Other
    columns are not read.
    """
    saved = Saved(pages.sparkSession)
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("html")).withColumn("digest", F.sha1("html"))
    large = pages.where(F.octet_length("html") >= LEAST_REVISIT).select("page_id", "digest")
    stored = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")).where("least < refers_to")
    revisits = large.join(stored, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()
    revisits = saved.table(revisits, "revisits")
    records = pages.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "digest", "refers_to")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (record_bytes(batch.slice(k, 1).to_pylist()[0], captured) for batch in batches for k in range(batch.num_rows))
        for frame in compress(rows):
            yield pa.RecordBatch.from_arrays([pa.array([frame + LINE_END], pa.binary())], names=["frame"])

    frames = map_batches(records, run, "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", "\n").text(path)
    saved.drop("revisits")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archive files in a folder; revisits have no payload."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                held, size = [], 0
                for record in decompress(memoryview(content.as_buffer())):
                    held.append(read_record(record))
                    size += len(record)
                    if size > SAMPLE_BYTES:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, schema)

    schema = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
    ])
    files = spark.read.format("binaryFile").load(path).select("content")
    return map_batches(files, run, "page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, refers_to bigint, payload binary")
