"""Read and write WARC (ISO 28500) files and records, and parse the HTTP responses they contain."""

import gzip
import hashlib
import io
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length, substring

from gavelcast.llm.tasks import map_rows

RECORD_END = b"\r\n\r\n"

# A body that exceeds this size when decompressed is reported as malformed.
MAX_DECOMPRESSED_BYTES = 128 * 1024 * 1024

_HEADER_END_RE = re.compile(rb"\r?\n\r?\n")
_HEADER_FIELD_RE = re.compile(r"^([^\s:][^:\r\n]*):(.*(?:\n[ \t].*)*)", re.MULTILINE)
_CONTENT_LENGTH_RE = re.compile(rb"content-length:\s*([0-9]{1,18})\s*", re.IGNORECASE)


class MalformedRecordError(ValueError):
    """Raised when a WARC record or HTTP response cannot be parsed; the message gives the reason."""


class Message(NamedTuple):
    """A parsed message: start line, ordered header fields, headers keyed by lower-case name, and body."""

    first_line: str
    fields: list[tuple[str, str]]
    named: dict[str, str]
    body: bytes


def parse_message(raw: bytes) -> Message:
    header, *body = _HEADER_END_RE.split(raw, maxsplit=1)
    if not body:
        raise MalformedRecordError("the headers do not end")
    try:
        text = header.decode()
    except UnicodeDecodeError:
        text = header.decode("latin-1")
    first_line, _, lines = text.partition("\n")
    fields = [
        (name, " ".join(map(str.strip, value.splitlines())).strip())
        for name, value in _HEADER_FIELD_RE.findall(lines)
    ]
    return Message(
        first_line.strip(),
        fields,
        {name.lower(): value for name, value in reversed(fields)},
        body[0],
    )


def parse_record(raw: bytes | None) -> Message:
    """A WARC record, whose body is the block that its ``Content-Length`` delimits."""
    if not raw or not raw.startswith(b"WARC/"):
        raise MalformedRecordError("not a WARC record")
    record = parse_message(raw)
    length = record.named.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length) or int(length) > len(record.body):
        raise MalformedRecordError("the block is cut short or has no length")
    return record._replace(body=record.body[: int(length)])


def format_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialise a WARC record, omitting empty fields and adding the block's ``Content-Length``."""
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return b"".join(
        [
            f"WARC/1.1\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode(),
            block,
            RECORD_END,
        ]
    )


def digest(content: bytes) -> str:
    return "sha1:" + b32encode(hashlib.sha1(content).digest()).decode()


def digest_matches(expected: str, content: bytes) -> bool | None:
    """Verify an ``algorithm:value`` digest in base 16 or 32; return None if the algorithm is unsupported."""
    algorithm, _, value = expected.lower().replace("sha-", "sha").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, content).digest()
    return value == actual.hex() or value.rstrip("=") == b32encode(
        actual
    ).decode().lower().rstrip("=")


def extract_payload(response: Message) -> bytes:
    """Return the HTTP body with chunked transfer encoding removed, which is what the payload digest covers."""
    if "chunked" not in response.named.get("transfer-encoding", "").lower():
        return response.body
    stream, chunks = io.BytesIO(response.body), []
    while size_match := re.fullmatch(
        rb"([0-9A-Fa-f]{1,15})[ \t]*(;.*)?\r?\n", stream.readline()
    ):
        chunks.append(stream.read(int(size_match[1], 16)))
        stream.readline()
    # Some crawlers de-chunk the body but keep the Transfer-Encoding header.
    return b"".join(chunks) if chunks else response.body


def decompress_payload(payload: bytes, content_encoding: str) -> bytes:
    """Decompress a payload according to its content encoding."""
    if content_encoding in ("", "identity"):
        return payload
    if content_encoding not in ("gzip", "x-gzip", "deflate"):
        raise MalformedRecordError(
            f"the content coding {content_encoding} is not supported"
        )
    for wbits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(wbits)
        try:
            content = decompressor.decompress(payload, MAX_DECOMPRESSED_BYTES)
        except zlib.error:
            continue
        if decompressor.eof:
            return content
    raise MalformedRecordError("the compressed body is damaged or too large")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into ``file``, ``number`` and raw ``record`` columns, one task per file.

    A task loads its whole file into memory, so files are limited to 2 GB; crawls usually write 1 GB. A corrupt
    gzip file fails the job, while a truncated final record is returned as is.
    """

    def split_files(files: Iterator[tuple]) -> Iterator[tuple]:
        for file, content in files:
            stream = (
                gzip.open(io.BytesIO(content))
                if content[:2] == b"\x1f\x8b"
                else io.BytesIO(content)
            )
            yield from (
                (file, number, record)
                for number, record in enumerate(_iter_records(stream))
            )

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return map_rows(files, split_files, "file string, number long, record binary")


def write_records(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the non-null ``record`` values to a new directory, as one WARC file per partition."""
    unterminated = substring(
        "record", 1, octet_length("record") - len(RECORD_END)
    ).cast("string")
    writer = records.where("record IS NOT NULL").select(unterminated).write
    writer.text(path, compression=compression, lineSep=RECORD_END.decode())


def _iter_records(stream: io.BufferedIOBase) -> Iterator[bytes]:
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        header_lines, length = [line], 0
        while (line := stream.readline()).strip(b"\r\n"):
            header_lines.append(line)
            if length_match := _CONTENT_LENGTH_RE.fullmatch(line):
                length = int(length_match[1])
        block = stream.read(length)
        yield b"".join(
            [*header_lines, line, block, RECORD_END if len(block) == length else b""]
        )
