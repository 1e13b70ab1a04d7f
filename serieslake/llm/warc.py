"""Convert WARC response records into linked metadata (WAT) and plain-text (WET) records."""

import gzip
import io
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, substring

from serieslake.llm import warc_format
from serieslake.llm.batches import MAX_SLICE_BYTES, map_slices
from serieslake.llm.html_page import ParsedPage, parse_html
from serieslake.llm.warc_format import Message

_DERIVATIVE_COLUMNS = {
    "warc_type": "string",
    "record_id": "string",
    "refers_to": "string",
    "target_uri": "string",
    "block_digest": "string",
    "source_payload_digest": "string",
    "source_intact": "boolean",
    "error": "string",
    "record": "binary",
}
_HTML_MEDIA_TYPES = ("text/html", "application/xhtml+xml")
_GZIP_MAGIC = b"\x1f\x8b"


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one (``path``, ``record``) row per record.

    Each task holds one raw file in memory and decompresses it record by record. A truncated or
    corrupt gzip stream produces a null record to flag the data loss.
    """

    def split_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for records in _batch_records(_iter_file_records(content.as_buffer())):
                    columns = [
                        pa.repeat(file_path, len(records)),
                        pa.array(records, pa.binary()),
                    ]
                    yield pa.record_batch(columns, names=["path", "record"])

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(split_files, "path string, record binary")


def build_derivatives(
    records: DataFrame, max_inflated_bytes: int = 64 << 20
) -> DataFrame:
    """Build a ``metadata`` row per response ``record``, plus a ``conversion`` row if it has text.

    Each row contains the serialized derived ``record`` and its main fields. Both records reference
    the response in ``WARC-Refers-To`` and keep its target URI and date. The metadata is JSON with
    all WARC and HTTP headers, the digests, and the page's title, meta tags and links. Record IDs
    are deterministic, so task retries and duplicate rows produce identical records.
    ``source_intact`` indicates whether the response's declared digests match, and is null if it
    has none.

    Other record types are skipped. A null or malformed record produces one row with only ``error``
    set. A body that cannot be decoded, or exceeds ``max_inflated_bytes`` when decompressed,
    produces a metadata row with an ``error``. An empty page produces an empty conversion. No
    shuffle is required.
    """

    def derive_batch(batch: pa.RecordBatch) -> list:
        sources = batch["record"].to_pylist()
        rows = [
            row
            for raw in sources
            for row in _iter_derivatives(raw or b"", max_inflated_bytes)
        ]
        return [[row.get(name) for row in rows] for name in _DERIVATIVE_COLUMNS]

    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _DERIVATIVE_COLUMNS.items()
    )
    return map_slices(
        records.select(col("record").cast("binary")), derive_batch, schema
    )


def write_archives(derivatives: DataFrame, path: str) -> None:
    """Write gzipped WARC files to a new directory, partitioned by ``warc_type``."""
    unterminated = substring(
        "record", 1, length("record") - len(warc_format.RECORD_END)
    )
    rows = derivatives.dropna(subset="record").select(
        "warc_type", unterminated.cast("string")
    )
    rows.write.partitionBy("warc_type").text(
        path, "gzip", lineSep=warc_format.RECORD_END
    )


def _iter_file_records(content: pa.Buffer) -> Iterator[bytes | None]:
    stream = io.BufferedReader(pa.BufferReader(content))
    try:
        is_gzipped = stream.peek(2).startswith(_GZIP_MAGIC)
        yield from warc_format.split_records(
            gzip.open(stream) if is_gzipped else stream
        )
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield None


def _batch_records(records: Iterable[bytes | None]) -> Iterator[list[bytes | None]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record or b"")
        if batch_bytes >= MAX_SLICE_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _iter_derivatives(raw: bytes, max_inflated_bytes: int) -> Iterator[dict]:
    try:
        source = warc_format.parse_record(raw)
    except ValueError as error:
        yield {"error": str(error)}
        return
    if source.get("WARC-Type") != "response":
        return
    if not source.get("WARC-Record-ID"):
        yield {"error": "the response has no WARC-Record-ID"}
        return
    response = _parse_response(source)
    declared_digest = source.get("WARC-Payload-Digest")
    shared_fields = {
        "refers_to": source.get("WARC-Record-ID"),
        "target_uri": source.get("WARC-Target-URI"),
        "date": source.get("WARC-Date"),
        "source_payload_digest": declared_digest or warc_format.digest(response.body),
        "source_intact": _verify_digests(source, response),
    }
    try:
        page = _extract_page(response, max_inflated_bytes)
    except ValueError as error:
        page, shared_fields["error"] = None, str(error)
    envelope = _build_metadata_envelope(
        source, response, shared_fields["source_payload_digest"], page
    )
    metadata_json = json.dumps(
        {"Envelope": envelope}, ensure_ascii=False, separators=(",", ":")
    )
    metadata = _build_linked_record(
        shared_fields, "metadata", "application/json", metadata_json
    )
    yield metadata
    if page:
        content_type = "text/plain; charset=utf-8"
        yield _build_linked_record(
            shared_fields, "conversion", content_type, page.text, metadata["record_id"]
        )


def _parse_response(source: Message) -> Message:
    """Parse a record's HTTP response. For other protocols, treat the whole block as the payload."""
    if source.body.startswith(b"HTTP/"):
        return warc_format.parse_message(source.body)
    return Message(
        "", [("Content-Type", source.get("Content-Type") or "")], source.body
    )


def _verify_digests(source: Message, response: Message) -> bool | None:
    checks = {
        warc_format.digest_matches(source.get("WARC-Block-Digest"), source.body),
        warc_format.digest_matches(source.get("WARC-Payload-Digest"), response.body),
    }
    return min(checks - {None}, default=None)


def _extract_page(response: Message, max_inflated_bytes: int) -> ParsedPage | None:
    media_type = (
        (response.get("Content-Type") or _HTML_MEDIA_TYPES[0])
        .partition(";")[0]
        .strip()
        .lower()
    )
    if media_type not in (*_HTML_MEDIA_TYPES, "text/plain"):
        return None
    text = warc_format.decode_http_body(response, max_inflated_bytes)
    return (
        parse_html(text)
        if media_type in _HTML_MEDIA_TYPES
        else ParsedPage(text, None, [], [])
    )


def _build_metadata_envelope(
    source: Message, response: Message, payload_digest: str, page: ParsedPage | None
) -> dict:
    response_metadata = {
        "Response-Message": dict(
            zip(("Version", "Status", "Reason"), response.first_line.split(maxsplit=2))
        ),
        "Headers": _group_headers_by_name(response),
        "Entity-Length": len(response.body),
        "Entity-Digest": payload_digest,
    }
    if page:
        head = {"Title": page.title, "Metas": page.metas}
        response_metadata["HTML-Metadata"] = {"Head": head, "Links": page.links}
    return {
        "Format": source.first_line,
        "WARC-Header-Metadata": _group_headers_by_name(source),
        "Payload-Metadata": {"HTTP-Response-Metadata": response_metadata},
    }


def _group_headers_by_name(message: Message) -> dict[str, str | list[str]]:
    """Map each header name to its value, or to a list of values if the header is repeated."""
    grouped: dict[str, list[str]] = {}
    for name, value in message.headers:
        grouped.setdefault(name, []).append(value)
    return {
        name: values if len(values) > 1 else values[0]
        for name, values in grouped.items()
    }


def _build_linked_record(
    shared_fields: dict,
    warc_type: str,
    content_type: str,
    content: str,
    metadata_id: str | None = None,
) -> dict:
    block = content.encode(errors="replace")
    block_digest = warc_format.digest(block)
    record_key = f"{shared_fields['refers_to']} {warc_type} {block_digest}"
    record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>"
    headers = [
        ("WARC-Type", warc_type),
        ("WARC-Record-ID", record_id),
        ("WARC-Date", shared_fields["date"]),
        ("WARC-Target-URI", shared_fields["target_uri"]),
        ("WARC-Refers-To", shared_fields["refers_to"]),
        ("WARC-Block-Digest", block_digest),
        ("Source-Payload-Digest", shared_fields["source_payload_digest"]),
        ("Metadata-Record-ID", metadata_id),
        ("Content-Type", content_type),
    ]
    return shared_fields | {
        "warc_type": warc_type,
        "record_id": record_id,
        "block_digest": block_digest,
        "record": warc_format.format_record(headers, block),
    }
