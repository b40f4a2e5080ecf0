"""Read and write web archive files (WARC, ISO 28500), with one row per record.

The ``record`` column holds the raw bytes: the header, a blank line and the content block.
"""

import gzip
import hashlib
import io
import re
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.llm.tasks import map_partition_rows, map_slices

HeaderFields = list[tuple[str, str]]

_RECORD_END = "\r\n\r\n"
_RECORD_SCHEMA = "file string, position long, record binary"
_RECORDS_PER_BATCH = 64
_BLANK_LINE = re.compile(rb"\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*([0-9]{1,9})\s*$")


def scan_records(spark: SparkSession, path: str) -> DataFrame:
    """Read uncompressed or ``.gz`` files as rows of ``file``, ``position`` in it and ``record``.

    Files of any size are streamed in chunks, with only a few records in memory at a time. Spark
    splits uncompressed files, so a shuffle is needed to restore their chunk order. Truncated
    records are returned as is, but a corrupt ``.gz`` file fails the job.
    """

    def parse_chunks(chunks: Iterator[tuple]) -> Iterator[tuple]:
        for file, rows in groupby(chunks, itemgetter(0)):
            stream = io.BufferedReader(_ReassembledStream(chunk for _, chunk in rows))
            for position, record in enumerate(_iter_records(stream)):
                yield file, position, record

    def read_chunks(condition: str) -> DataFrame:
        raw_chunks = spark.read.text(path, lineSep=_RECORD_END).filter(condition)
        return raw_chunks.selectExpr(
            "_metadata.file_path AS file",
            "binary(value) AS piece",
            "struct(_metadata.file_block_start, monotonically_increasing_id()) AS place",
        )

    is_gzipped = "endswith(_metadata.file_name, '.gz')"
    plain_chunks = (
        read_chunks(f"NOT {is_gzipped}")
        .repartition("file")
        .sortWithinPartitions("file", "place")
    )
    gzip_records, plain_records = (
        map_partition_rows(
            df.drop("place"), parse_chunks, _RECORD_SCHEMA, _RECORDS_PER_BATCH
        )
        for df in (read_chunks(is_gzipped), plain_chunks)
    )
    return gzip_records.union(plain_records)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read records like :func:`scan_records`, but from small or corrupt files.

    A truncated file yields whatever can be read. Each file is loaded fully into a task's memory
    and must be smaller than 2 GB.
    """

    def parse_files(files: list[tuple]) -> Iterator[tuple]:
        for file, content in files:
            stream = io.BytesIO(content)
            is_gzipped = content.startswith(b"\x1f\x8b")
            for position, record in enumerate(
                _iter_records(gzip.open(stream) if is_gzipped else stream)
            ):
                yield file, position, record

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return map_slices(files, parse_files, _RECORD_SCHEMA)


def write_text_records(records: DataFrame, path: str) -> None:
    """Write UTF-8 text records, such as derivatives, to a new directory of gzipped WARC files."""
    texts = records.filter("record IS NOT NULL").select(col("record").cast("string"))
    texts.write.text(path, compression="gzip", lineSep=_RECORD_END)


def split_message(message: bytes) -> tuple[str, HeaderFields, bytes]:
    """Split a WARC record or HTTP message into its first line, header fields and body."""
    header, *body = _BLANK_LINE.split(message, maxsplit=1)
    text = header.decode(errors="replace")
    if "\n " in text or "\n\t" in text:
        text = _HEADER_CONTINUATION.sub(" ", text)
    first_line, *lines = text.split("\n")
    parts = (line.partition(":") for line in lines)
    fields = [(name.strip(), value.strip()) for name, colon, value in parts if colon]
    return first_line.strip(), fields, b"".join(body)


def fields_to_dict(fields: HeaderFields) -> dict[str, str]:
    """Map lowercase field names to values, keeping the first occurrence of duplicates."""
    return {name.lower(): value for name, value in reversed(fields)}


def build_record(fields: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """A record with those of the fields that have a value, and its ``Content-Length``."""
    header = "".join(f"{name}: {value}\r\n" for name, value in fields if value)
    return f"WARC/1.1\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode() + block


def digest(content: bytes) -> str:
    return f"sha1:{b32encode(hashlib.sha1(content).digest()).decode()}"


def matches_digest(content: bytes, expected_digest: str | None) -> bool | None:
    """Check ``content`` against a base32 or hex digest; return ``None`` if it can't be checked."""
    algorithm, _, value = (
        (expected_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, content).digest()
    return value.rstrip("=") in (
        actual.hex(),
        b32encode(actual).decode().lower().rstrip("="),
    )


class _ReassembledStream(io.RawIOBase):
    """A byte stream that reassembles a file from chunks split on blank lines."""

    def __init__(self, chunks: Iterator[bytes]) -> None:
        self._pieces = chunks
        self._current = io.BytesIO(next(chunks))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        bytes_read = self._current.readinto(buffer)
        if not bytes_read and (chunk := next(self._pieces, None)) is not None:
            self._current = io.BytesIO(_RECORD_END.encode() + chunk)
            return self._current.readinto(buffer)
        return bytes_read


def _iter_records(stream: BinaryIO) -> Iterator[bytes]:
    header_lines: list[bytes] = []
    try:
        for line in stream:
            if header_lines or line.startswith(b"WARC/"):
                header_lines.append(line)
            if header_lines and not line.strip():
                length_match = _CONTENT_LENGTH.search(header := b"".join(header_lines))
                yield header + stream.read(int(length_match[1]) if length_match else 0)
                header_lines = []
    except (EOFError, gzip.BadGzipFile, zlib.error):
        # Emit a malformed stub record so a corrupt file is not mistaken for a complete one.
        header_lines = header_lines or [b"WARC/"]
    if header_lines:
        yield b"".join(header_lines)
