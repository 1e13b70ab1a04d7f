"""Parse and serialize WARC records (ISO 28500), and decode the HTTP responses they contain."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

RECORD_END = "\r\n\r\n"

_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_CHARSET_PATTERN = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
# HTML requires a page to declare its encoding within this many bytes.
_CHARSET_SNIFF_BYTES = 1024
_GZIP_OR_ZLIB_WBITS = zlib.MAX_WBITS | 32


class Message(NamedTuple):
    """A WARC or HTTP message: start line, headers in their original order and case, and body."""

    first_line: str
    headers: list[tuple[str, str]]
    body: bytes

    def get(self, name: str) -> str | None:
        """Return the first value of a header, matching its name case-insensitively."""
        lower_name = name.lower()
        return next(
            (value for key, value in self.headers if key.lower() == lower_name), None
        )


def parse_message(raw: bytes) -> Message:
    head, *body = _BLANK_LINE_PATTERN.split(raw, maxsplit=1)
    first_line, *lines = _HEADER_FOLD_PATTERN.sub(
        " ", head.decode(errors="replace")
    ).split("\n")
    fields = (line.partition(":") for line in lines)
    headers = [(name.strip(), value.strip()) for name, colon, value in fields if colon]
    return Message(first_line.strip(), headers, b"".join(body))


def parse_record(raw: bytes) -> Message:
    """Parse a record up to its Content-Length. Raise ``ValueError`` if malformed or truncated."""
    record = parse_message(raw)
    length = _block_length(record)
    if len(record.body) < length:
        raise ValueError("the block is shorter than its Content-Length")
    return record._replace(body=record.body[:length])


def format_record(headers: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a WARC record, omitting null headers and adding Content-Length."""
    fields = [*headers, ("Content-Length", str(len(block)))]
    lines = (f"{name}: {value}" for name, value in fields if value is not None)
    escaped = (line.replace("\r", "%0D").replace("\n", "%0A") for line in lines)
    return (
        ("\r\n".join(["WARC/1.1", *escaped]) + RECORD_END).encode()
        + block
        + RECORD_END.encode()
    )


def split_records(stream: BinaryIO) -> Iterator[bytes]:
    """Split an uncompressed stream into records. Corrupt sections yield unparseable records."""
    lines: list[bytes] = []
    while line := stream.readline():
        if line.strip():
            lines.append(line)
        elif lines:
            head, lines = b"".join([*lines, line]), []
            try:
                length = _block_length(parse_message(head))
            except ValueError:
                yield head
            else:
                block = stream.read(length)
                yield head + block + (
                    RECORD_END.encode() if len(block) == length else b""
                )
    if lines:
        yield b"".join(lines)


def digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def digest_matches(declared_digest: str | None, content: bytes) -> bool | None:
    """Verify a Base32 or hex digest. Return ``None`` if it is missing or unsupported."""
    algorithm, _, value = (
        (declared_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, content).digest()
    encoded_digests = actual.hex(), base64.b32encode(actual).decode().lower().rstrip(
        "="
    )
    return value.rstrip("=") in encoded_digests


def decode_http_body(response: Message, max_bytes: int) -> str:
    """Decode an HTTP response body to text, handling its transfer and content encodings."""
    body = response.body
    if "chunked" in (response.get("Transfer-Encoding") or "").lower():
        body = b"".join(_iter_http_chunks(body))
    content_encoding = (response.get("Content-Encoding") or "identity").lower()
    if content_encoding in ("gzip", "x-gzip", "deflate"):
        body = _inflate(body, max_bytes)
    elif content_encoding != "identity":
        raise ValueError(f"unsupported content coding {content_encoding}")
    content_type = (response.get("Content-Type") or "").encode()
    charset_match = _CHARSET_PATTERN.search(content_type) or _CHARSET_PATTERN.search(
        body, 0, _CHARSET_SNIFF_BYTES
    )
    try:
        text = body.decode(
            charset_match[1].decode() if charset_match else "utf-8", "replace"
        )
    except LookupError:
        text = body.decode(errors="replace")
    return text.removeprefix("﻿")


def _block_length(record: Message) -> int:
    length = record.get("Content-Length") or ""
    if not record.first_line.startswith("WARC/") or not length.isdecimal():
        raise ValueError("not a WARC record")
    return int(length)


def _iter_http_chunks(body: bytes) -> Iterator[bytes]:
    position = 0
    while (end := body.find(b"\r\n", position)) >= 0:
        size = int(body[position:end].partition(b";")[0], 16)
        if size <= 0:
            return
        yield body[end + 2 : end + 2 + size]
        position = end + size + 4


def _inflate(body: bytes, max_bytes: int) -> bytes:
    decompressor = zlib.decompressobj(_GZIP_OR_ZLIB_WBITS)
    try:
        content = decompressor.decompress(body, max_bytes + 1)
    except zlib.error as error:
        raise ValueError(f"the body does not inflate: {error}") from error
    if len(content) > max_bytes:
        raise ValueError(f"the body inflates to more than {max_bytes} bytes")
    return content
