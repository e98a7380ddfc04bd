"""Tests for WARC derivatives, using synthetic records that include deliberately malformed ones."""

import gzip
import hashlib
import json
from base64 import b32encode
from email import message_from_bytes

import pytest

from gavelcast.llm.warc import read_records, write_records
from gavelcast.llm.warc_derivatives import build_derivatives
from gavelcast.session import create_local_df
from tests.llm.corpus import with_conflicting_columns

PAGE = b"""<title>A &amp; B</title><meta name=author content="N. N."><script src="s.js">hidden()</script>
<p>Caf\xc3\xa9 <a href="/menu?a=1&amp;b=2">the  menu</a><br>next line<img src=cup.png>"""


def sha1(content: bytes) -> str:
    return f"sha1:{b32encode(hashlib.sha1(content).digest()).decode()}"


def record(
    body: bytes, *headers: str, kind: str = "response", payload: bytes | None = None
) -> bytes:
    block = (
        "\r\n".join(
            ["HTTP/1.1 200 OK", *(headers or ["Content-Type: text/html"]), "", ""]
        ).encode()
        + body
    )
    warc_header = f"WARC/1.0\r\nWARC-Type: {kind}\r\nwarc-record-id: <urn:made-up:{len(block)}>\r\n"
    warc_header += "WARC-Date: 2024-01-01T00:00:00Z\r\nWARC-Target-URI: http://site.example/\r\nX-Note: folded\r\n  over\r\n"
    warc_header += f"WARC-Block-Digest: {sha1(block)}\r\nWARC-Payload-Digest: {sha1(payload or body)}\r\n"
    return (
        f"{warc_header}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def opened(raw: bytes) -> tuple:
    """Parse a record into headers and block, asserting that the declared length and digest match the block."""
    warc_header, block = (
        raw.removeprefix(b"WARC/1.1\r\n")
        .removesuffix(b"\r\n\r\n")
        .split(b"\r\n\r\n", 1)
    )
    headers = message_from_bytes(warc_header)
    assert (int(headers["Content-Length"]), headers["WARC-Block-Digest"]) == (
        len(block),
        sha1(block),
    )
    return headers, block


@pytest.fixture
def derive(spark):
    def build_derivatives_df(*records):
        return build_derivatives(
            with_conflicting_columns(
                create_local_df(spark, enumerate(records), "n int, record binary")
            ),
            "n",
        )

    return build_derivatives_df


def test_derivatives_reference_source_response_and_preserve_headers_and_digests(derive):
    source = record(PAGE, "Content-Type: text/html", "Set-Cookie: a", "Set-Cookie: b")
    rows = derive(source).collect()
    (metadata_headers, metadata), (conversion_headers, text) = (
        opened(row.record) for row in rows
    )
    assert text.decode() == "A & B\nCafé the menu\nnext line"
    assert (
        conversion_headers["WARC-Metadata-Record-ID"]
        == metadata_headers["WARC-Record-ID"]
        != conversion_headers["WARC-Record-ID"]
    )
    for row, headers, record_type in zip(
        rows, (metadata_headers, conversion_headers), ("metadata", "conversion")
    ):
        assert (row.record_type, headers["WARC-Type"], row.source_digests_match) == (
            record_type,
            record_type,
            True,
        )
        assert (
            headers["WARC-Refers-To"] == row.refers_to
            and row.refers_to.encode() in source
        )
        assert headers["WARC-Target-URI"] == "http://site.example/"
        assert headers["WARC-Refers-To-Payload-Digest"] == sha1(PAGE)

    envelope = json.loads(metadata)["Envelope"]
    response = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert envelope["WARC-Header-Metadata"]["X-Note"] == "folded over"
    assert (
        envelope["Payload-Metadata"]["Block-Digest"]
        == envelope["WARC-Header-Metadata"]["WARC-Block-Digest"]
    )
    assert (
        response["Response-Message"]["Status"],
        response["Headers"]["Set-Cookie"],
    ) == ("200", ["a", "b"])
    assert response["HTML-Metadata"]["Head"] == {
        "Title": "A & B",
        "Metas": [{"name": "author", "content": "N. N."}],
    }
    assert [link["url"] for link in response["HTML-Metadata"]["Links"]] == [
        "s.js",
        "/menu?a=1&b=2",
        "cup.png",
    ]


def test_decodes_http_encodings_and_charsets(derive):
    compressed = gzip.compress(b"<p>packed")
    chunked = b"4;note\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        compressed[:4],
        len(compressed) - 4,
        compressed[4:],
    )
    encoding_headers = "Content-Encoding: gzip", "Transfer-Encoding: chunked"
    cases = {
        "packed": record(
            chunked, "Content-Type: text/html", *encoding_headers, payload=compressed
        ),
        "<é>": record(b"<\xe9>", "Content-Type: text/plain; charset=ISO-8859-1"),
        "ñ": record(b"<meta charset=latin1>\xf1"),
        "é": record("é".encode(), "Content-Type: text/html; charset=unheard-of"),
        "": record(b""),
        "\n".join(["long"] * 100_000): record(b"<p>long" * 100_000),
    }
    conversions = (
        derive(*cases.values())
        .where("record_type = 'conversion' AND source_digests_match")
        .collect()
    )
    assert [opened(row.record)[1].decode() for row in conversions] == list(cases)


def test_reports_malformed_records_without_failing_job(derive):
    image = record(b"\x89PNG", "Content-Type: image/png")
    tampered = record(b"page").replace(b"page", b"PAGE")
    invalid_gzip = record(
        b"not packed", "Content-Type: text/html", "Content-Encoding: gzip"
    )
    unparseable = None, b"junk", record(PAGE)[:-20]
    rows = derive(
        *unparseable, record(PAGE, kind="request"), image, image, invalid_gzip, tampered
    ).collect()
    assert [
        (row.origin, row.record_type, row.source_digests_match, bool(row.problem))
        for row in rows
    ] == [
        *[(origin, None, None, True) for origin in (0, 1, 2)],
        *[(origin, "metadata", True, origin == 6) for origin in (4, 5, 6)],
        *[(7, record_type, False, False) for record_type in ("metadata", "conversion")],
    ]
    assert rows[3].record == rows[4].record and derive().collect() == []


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_records_round_trip_through_files(spark, derive, tmp_path, compression):
    derived = derive(
        record(PAGE),
        record(b"WARC/1.0\r\n\r\n\xff", "Content-Type: text/plain"),
        record(b""),
        None,
    )
    write_records(derived, str(tmp_path / "out"), compression)
    stored = read_records(spark, str(tmp_path / "out")).select("record").collect()
    assert sorted(stored) == sorted(derived.select("record").dropna().collect())
