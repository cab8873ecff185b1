"""Parse and build WARC records, and read and write WARC files as DataFrames of binary records."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, substring

from feeledger.llm.support.arrays import SLICE_BYTES

RECORD_END = b"\r\n\r\n"
_HEAD_END = re.compile(rb"\n\r?\n")
_FOLDED_LINE = re.compile(r"\r?\n[ \t]+")

Headers = list[tuple[str, str]]


class Message:
    """A parsed WARC record or HTTP response. Both consist of a start line, headers, a blank line and a body."""

    def __init__(self, data: bytes):
        separator = _HEAD_END.search(data)
        header_bytes, self.body = (
            (data[: separator.start()], data[separator.end() :])
            if separator
            else (data, b"")
        )
        first_line, *header_lines = _FOLDED_LINE.sub(
            " ", header_bytes.decode(errors="replace")
        ).split("\n")
        fields = (line.partition(":") for line in header_lines)
        self.first_line = first_line.strip()
        self.headers: Headers = [
            (name.strip(), value.strip()) for name, colon, value in fields if colon
        ]
        self._values = {name.lower(): value for name, value in reversed(self.headers)}

    def get(self, name: str, default: str | None = None) -> str | None:
        """Return the first value of a header. `name` must be lowercase."""
        return self._values.get(name, default)

    def declared_length(self) -> int | None:
        """Return the block length from Content-Length, or None if this is not a valid WARC record."""
        length = self.get("content-length", "")
        return (
            int(length)
            if self.first_line.startswith("WARC/")
            and re.fullmatch("[0-9]{1,10}", length)
            else None
        )


def build_warc_record(headers: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is None and adding Content-Length."""
    header_lines = [f"{name}: {value}" for name, value in headers if value is not None]
    return (
        "\r\n".join(
            ["WARC/1.1", *header_lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + RECORD_END
    )


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_matches(declared_digest: str | None, data: bytes) -> bool | None:
    """Check a base32 or hex digest against `data`. Return None if the digest is missing or its algorithm is unknown."""
    algorithm, _, expected = (declared_digest or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    return expected == actual.hex() or expected.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one row per `record`, with its `file` and uncompressed `file_offset`.

    A task loads one file at a time, and each file must be under 2 GB. Unrecognised bytes between records
    are returned as separate rows. A file with a truncated or corrupt gzip stream ends with a null record.
    """

    def split_into_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"file": pa.string(), "file_offset": pa.int64(), "record": pa.binary()}
        )
        for batch in batches:
            for file_path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
                rows = []
                for offset, record in _iter_records(
                    gzip.open(stream) if stream.peek(2)[:2] == b"\x1f\x8b" else stream
                ):
                    if rows and offset - rows[0]["file_offset"] > SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                    rows.append(
                        {"file": file_path, "file_offset": offset, "record": record}
                    )
                yield pa.RecordBatch.from_pylist(rows, schema)

    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return files_df.mapInArrow(
        split_into_records, "file string, file_offset bigint, record binary"
    )


def write_warc_files(
    records_df: DataFrame, path: str, compression: str = "gzip"
) -> None:
    """Write the non-null `record` values to a new directory, one WARC file per partition."""
    unterminated_record = substring(
        "record", 1, F.length("record") - len(RECORD_END)
    ).cast("string")
    records_df.filter(isnotnull("record")).select(unterminated_record).write.text(
        path, compression, RECORD_END.decode()
    )


def _iter_records(stream: BinaryIO) -> Iterator[tuple[int, bytes | None]]:
    offset, header_bytes = 0, bytearray()
    try:
        while line := stream.readline():
            if header_bytes and line.startswith(b"WARC/"):
                yield offset, bytes(header_bytes)
                header_bytes.clear()
            if not header_bytes:
                offset = stream.tell() - len(line)
            if line.strip():
                header_bytes += line
            elif header_bytes:
                length = Message(bytes(header_bytes)).declared_length() or 0
                block = stream.read(length)
                yield offset, bytes(header_bytes + line) + block + (
                    RECORD_END if len(block) == length else b""
                )
                header_bytes.clear()
        if header_bytes:
            yield offset, bytes(header_bytes)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield offset, None
