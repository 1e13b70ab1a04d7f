"""Tests for derived WARC records, using synthetic pages and responses, including malformed ones."""

import base64
import gzip
import hashlib
import json

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from serieslake.llm.html_page import parse_html
from serieslake.llm.warc import build_derivatives, read_archives, write_archives
from serieslake.llm.warc_format import digest, format_record, parse_record
from tests.rows import collect_sorted_tuples

PAGE = (
    "<!DOCTYPE html><title>Rates &amp; prices</title><meta name=robots content='all'>"
    '<script src="/s.js">var t="</p>";</script><style>p{}</style><!-- <p>no</p> -->'
    '<h1>Pre<b>ç</b>os</h1><p title="a>b">1 < 2\n  <A HREF="/x?a=1&amp;b">more</A> text<br>end'
)
TEXT = "Preços\n1 < 2 more text\nend"


def response(
    record_number: int, body: bytes, *http_headers: str, **warc_overrides: str | None
) -> bytes:
    http_head = "\r\n".join(
        ["HTTP/1.1 200 OK", *(http_headers or ["Content-Type: text/html"])]
    )
    warc_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:test:{record_number}>",
        "WARC-Date": "2024-03-01T12:00:00Z",
        "WARC-Target-URI": f"https://pages.example/{record_number}",
        "WARC-Payload-Digest": digest(body),
    } | {name.replace("_", "-"): value for name, value in warc_overrides.items()}
    return format_record(warc_headers.items(), f"{http_head}\r\n\r\n".encode() + body)


def run_build_derivatives(spark, records, **options):
    table = pa.table(
        {"record": pa.array(records, pa.binary()), "error": [0] * len(records)}
    )
    return build_derivatives(
        spark.createDataFrame(table, "record binary, error long"), **options
    )


def test_derived_records_reference_response_and_preserve_headers_and_digests(spark):
    source = response(
        1, PAGE.encode(), "Set-Cookie: a", "Set-Cookie: b", "X-Long: one\r\n two"
    )
    rows = collect_sorted_tuples(
        run_build_derivatives(spark, [source]), "warc_type", "record"
    )
    conversion, metadata = (parse_record(bytes(record)) for _, record in rows)
    for record in (conversion, metadata):
        assert record.get("WARC-Refers-To") == "<urn:test:1>"
        assert record.get("WARC-Target-URI") == "https://pages.example/1"
        assert record.get("WARC-Date") == "2024-03-01T12:00:00Z"
        assert record.get("Source-Payload-Digest") == digest(PAGE.encode())
        assert (
            base64.b32decode(record.get("WARC-Block-Digest")[5:])
            == hashlib.sha1(record.body).digest()
        )
    assert conversion.body.decode() == TEXT
    assert conversion.get("Metadata-Record-ID") == metadata.get("WARC-Record-ID")
    envelope = json.loads(metadata.body)["Envelope"]
    assert envelope["WARC-Header-Metadata"] == dict(parse_record(source).headers)
    http_metadata = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert http_metadata["Headers"] == {"Set-Cookie": ["a", "b"], "X-Long": "one two"}
    assert http_metadata["HTML-Metadata"] == {
        "Head": {
            "Title": "Rates & prices",
            "Metas": [{"name": "robots", "content": "all"}],
        },
        "Links": [
            {"path": "SCRIPT@/src", "url": "/s.js"},
            {"path": "A@/href", "url": "/x?a=1&b", "text": "more"},
        ],
    }


def test_decodes_http_encodings_and_charsets(spark):
    compressed = gzip.compress(PAGE.encode())
    chunked = b"5;x\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    records = [
        response(1, chunked, "Transfer-Encoding: chunked", "Content-Encoding: gzip"),
        response(
            2, PAGE.encode("latin-1"), "content-type: TEXT/HTML; charset=ISO-8859-1"
        ),
        response(3, f"<meta charset=cp1252>{PAGE}".encode("cp1252")),
        response(
            4, TEXT.encode("utf-8-sig"), "Content-Type: text/plain; charset=nonsense"
        ),
    ]
    conversions = collect_sorted_tuples(
        run_build_derivatives(spark, records).filter("warc_type = 'conversion'"),
        "record",
    )
    assert [parse_record(bytes(record)).body.decode() for (record,) in conversions] == [
        TEXT
    ] * 4


def test_handles_malformed_records_and_edge_cases(spark):
    records = [
        None,
        b"",
        response(1, PAGE.encode())[:-20],
        response(2, b"", WARC_Record_ID=None),
        response(3, b"GET /", WARC_Type="request"),
        response(
            4, b"\x89PNG", "Content-Type: image/png", WARC_Payload_Digest="sha1:WRONG"
        ),
        response(5, gzip.compress(bytes(5000)), "Content-Encoding: gzip"),
        *[response(6, b"", WARC_Target_URI=None, WARC_Payload_Digest=None)] * 2,
    ]
    derived_df = run_build_derivatives(spark, records, max_inflated_bytes=1000)
    assert collect_sorted_tuples(
        derived_df, "refers_to", "warc_type", "source_intact", "error"
    ) == [
        *[(None, None, None, "not a WARC record")] * 2,
        (None, None, None, "the block is shorter than its Content-Length"),
        (None, None, None, "the response has no WARC-Record-ID"),
        ("<urn:test:4>", "metadata", False, None),
        ("<urn:test:5>", "metadata", True, "the body inflates to more than 1000 bytes"),
        *[("<urn:test:6>", "conversion", None, None)] * 2,
        *[("<urn:test:6>", "metadata", None, None)] * 2,
    ]
    assert derived_df.select("record_id").dropna().distinct().count() == 4
    assert run_build_derivatives(spark, []).isEmpty()


def test_archive_read_convert_write_round_trip(spark, tmp_path):
    warc_like_body = b"WARC/1.1\r\nContent-Length: 1\r\n\r\n" * 50_000
    records = [
        response(1, PAGE.encode()),
        response(2, warc_like_body, "Content-Type: text/plain"),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "in/b.warc").write_bytes(b"junk\r\n\r\n" + response(3, b"<p>x"))
    (tmp_path / "in/c.warc.gz").write_bytes(gzip.compress(records[0])[:40])
    derived_df = build_derivatives(read_archives(spark, str(tmp_path / "in")))
    assert derived_df.filter("error IS NOT NULL").count() == 2
    write_archives(derived_df, str(tmp_path / "out"))
    written_records = collect_sorted_tuples(
        read_archives(spark, str(tmp_path / "out")), "record"
    )
    assert len(written_records) == 6 and written_records == collect_sorted_tuples(
        derived_df.dropna(subset="record"), "record"
    )


@given(st.text("<>/!-='\" apscript&;#x0"))
def test_parses_arbitrary_markup(html):
    assert "\n\n" not in parse_html(html).text


@pytest.mark.parametrize("opening", ["<a ", "<!--", "<script>", '<a href="', "<a = "])
def test_parses_unclosed_markup_in_linear_time(opening):
    assert parse_html(f"kept{opening * 200_000}").text == "kept"
