"""Parse and serialize WARC records (ISO 28500), and read and write archives as DataFrames."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring

RECORD_END = b"\r\n\r\n"
STREAMING_THRESHOLD_BYTES = 32 * 1024 * 1024

_RECORDS_PER_BATCH = 256
_READ_BYTES = 1024 * 1024
# Spark's text reader splits streamed archives on this delimiter. It occurs in every record but never
# at the end of a complete archive, so rejoining the chunks with it restores the original bytes.
_SPLIT_DELIMITER = RECORD_END[:-1]


class Message(NamedTuple):
    """A WARC or HTTP message: a start line, header fields and a body."""

    first_line: str
    fields: dict[str, str]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> Message:
        """Parse a message, unfolding continuation lines and joining repeated fields with commas."""
        header, _, body = data.partition(RECORD_END)
        if b"\n\n" in header:
            header, _, body = data.partition(b"\n\n")
        text = header.decode(errors="replace").replace("\r\n", "\n")
        first_line, *lines = text.replace("\n ", " ").replace("\n\t", " ").split("\n")
        fields: dict[str, str] = {}
        for name, colon, value in (line.partition(":") for line in lines):
            if colon:
                prefix = f"{fields[name]}, " if name in fields else ""
                fields[name] = prefix + value.strip()
        return cls(first_line, fields, body)

    def by_lower_name(self) -> dict[str, str]:
        """Return the header fields keyed by lowercase name for case-insensitive lookup."""
        return {name.lower(): value for name, value in self.fields.items()}


def format_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting empty fields and adding ``Content-Length``."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value)
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), RECORD_END, block, RECORD_END])


def digest(data: bytes) -> str:
    """Return the conventional WARC digest: Base32-encoded SHA-1."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def is_digest_mismatch(expected: str | None, data: bytes) -> bool:
    """Return whether a Base16/32/64 digest uses a supported algorithm and does not match ``data``."""
    algorithm, _, value = (expected or "").partition(":")
    if (algorithm := algorithm.lower().replace("-", "")) not in (
        "md5",
        "sha1",
        "sha256",
        "sha512",
    ):
        return False
    actual, value = (
        hashlib.new(algorithm, data).digest(),
        value.upper().rstrip("=").encode(),
    )
    encoders = (base64.b16encode, base64.b32encode, base64.b64encode)
    return all(encode(actual).upper().rstrip(b"=") != value for encode in encoders)


def read_warc(
    spark: SparkSession, path: str, max_whole_bytes: int = STREAMING_THRESHOLD_BYTES
) -> DataFrame:
    """Read plain or gzipped archives into one row per ``record``, with the file URI as ``path``.

    ``.gz`` files larger than ``max_whole_bytes`` are streamed, so they have no size limit. Other
    files are loaded fully into memory and are limited to 2 GB.

    A corrupt file yields the records before the corruption, followed by one null record. If a
    streamed file cannot be decompressed, Spark can't distinguish corruption from a read failure.
    It retries and then fails, unless ``spark.sql.files.ignoreCorruptFiles`` is set.
    """
    file_path = col("_metadata.file_path").alias("path")
    is_large = col("_metadata.file_size") > max_whole_bytes
    is_streamed = col("_metadata.file_name").endswith(".gz") & is_large
    whole_files = (
        spark.read.format("binaryFile")
        .load(path)
        .where(~is_streamed)
        .select(file_path, "content")
    )
    # Gzip files are not splittable, so a single task receives all of a file's chunks in order.
    chunks = spark.read.text(path, lineSep=_SPLIT_DELIMITER.decode()).where(is_streamed)
    chunks = chunks.select(file_path, col("value").cast("binary"))
    return whole_files.union(chunks).mapInArrow(
        _split_files, "path string, record binary"
    )


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write each non-null ``record`` to a new directory, with one archive per task."""
    # The text sink writes string bytes unchanged and appends the record terminator via lineSep.
    unterminated = substring("record", 1, F.length("record") - len(RECORD_END)).cast(
        "string"
    )
    rows = records.where(col("record").isNotNull()).select(unterminated)
    rows.write.text(path, compression=compression, lineSep=RECORD_END.decode())


class _ChunkStream(io.RawIOBase):
    """A readable stream over one file's chunks, joined by ``_SPLIT_DELIMITER``."""

    def __init__(self, chunks: Iterator[bytes]):
        self._pieces = chunks
        self._unread = memoryview(next(chunks))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if not self._unread and (chunk := next(self._pieces, None)) is not None:
            self._unread = memoryview(_SPLIT_DELIMITER + chunk)
        size = min(len(buffer), len(self._unread))
        buffer[:size], self._unread = self._unread[:size], self._unread[size:]
        return size


def _split_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    for file_path, file_chunks in groupby(chunks, itemgetter(0)):
        stream = io.BufferedReader(_ChunkStream(map(itemgetter(1), file_chunks)))
        is_gzipped = stream.peek(2).startswith(b"\x1f\x8b")
        records = _split_records(
            gzip.GzipFile(fileobj=stream, mode="rb") if is_gzipped else stream
        )
        while batch_records := list(islice(records, _RECORDS_PER_BATCH)):
            columns = [
                pa.repeat(file_path, len(batch_records)),
                pa.array(batch_records, pa.binary()),
            ]
            yield pa.record_batch(columns, ["path", "record"])


def _split_records(stream: BinaryIO) -> Iterator[bytes | None]:
    try:
        first_line = b""
        for first_line in stream:
            if not first_line.strip():
                continue
            header_lines = [first_line]
            while header_lines[-1].strip():
                header_lines.append(stream.readline())
            length = int(
                Message.parse(b"".join(header_lines)).by_lower_name()["content-length"]
            )
            block = _read_up_to(stream, length)
            if len(block) != length or not first_line.startswith(b"WARC/"):
                raise ValueError("not a whole record")
            yield b"".join([*header_lines, block, RECORD_END])
        if first_line.strip():
            raise EOFError("the last record has no end")
    except (EOFError, KeyError, OSError, ValueError, zlib.error):
        yield None


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length cannot cause an oversized allocation."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, _READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)
