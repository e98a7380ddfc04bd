"""Derive metadata (WAT) and plain-text (WET) records from the response records of a crawl."""

import codecs
import json
import re
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from gavelcast.llm.markup import (
    BLOCK_TAGS,
    parse_attributes,
    normalise_block_text,
    tokenize_html,
)
from gavelcast.llm.tasks import map_rows
from gavelcast.llm.warc import (
    MalformedRecordError,
    Message,
    digest,
    digest_matches,
    format_record,
    decompress_payload,
    parse_message,
    parse_record,
    extract_payload,
)

DERIVATIVES_SCHEMA = """
    record_type string, record_id string, refers_to string, target_uri string, block_digest string,
    source_payload_digest string, source_digests_match boolean, problem string, record binary
"""

HTML_TYPES = ("text/html", "application/xhtml+xml")

# The attribute that holds each element's link URL.
LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "form": "action",
    "iframe": "src",
    "img": "src",
    "link": "href",
    "script": "src",
}

_LINE_BREAK_TAGS = BLOCK_TAGS | {f"/{name}" for name in BLOCK_TAGS} | {"br"}
_CHARSET_RE = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.ASCII | re.IGNORECASE)


def build_derivatives(records: DataFrame, origin_col: str | None = None) -> DataFrame:
    """Build a ``metadata`` record for each response in the raw ``record`` column, plus a ``conversion`` for text.

    Both reference the response in ``WARC-Refers-To`` and carry its target URI, date and payload digest; the
    conversion also references its metadata record. The metadata is JSON with all the response's WARC and HTTP
    headers and digests, and a page's title, meta tags and links. The conversion is the visible text, one line per
    block. The output has an ``origin`` column, copied from ``origin_col``, followed by :data:`DERIVATIVES_SCHEMA`.

    Other record types are skipped. A null or malformed record yields one row with only ``origin`` and ``problem``
    set, and a response with unparseable HTTP content yields its metadata record with ``problem`` set. An empty page
    yields an empty conversion, and long pages are not truncated. Ids are deterministic, so reruns and duplicate
    rows produce identical records. There is no shuffle; other columns are ignored, and empty input gives no rows.
    """
    input_df = records.select(
        (col(origin_col) if origin_col else lit(None).cast("string")).alias("origin"),
        "record",
    )

    def derive_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for origin, raw in rows:
            try:
                yield from [
                    (origin, *row) for row in _derive_records(parse_record(raw))
                ]
            except MalformedRecordError as error:
                yield origin, *[None] * 7, str(error), None

    return map_rows(
        input_df, derive_rows, f"origin {input_df.dtypes[0][1]}, {DERIVATIVES_SCHEMA}"
    )


def _derive_records(record: Message) -> Iterator[tuple]:
    headers = record.named
    if headers.get("warc-type", "").lower() != "response":
        return
    if not (refers_to := headers.get("warc-record-id")):
        raise MalformedRecordError("the response has no record id")

    payload, http_metadata, text, error = _parse_response(record)
    declared_digests = [
        (headers.get("warc-block-digest"), record.body),
        (headers.get("warc-payload-digest"), payload),
    ]
    digest_checks = {
        digest_matches(value, content) for value, content in declared_digests if value
    } - {None}
    block_digest, payload_digest = (
        value or digest(content) for value, content in declared_digests
    )
    payload_metadata = {
        "Actual-Content-Type": headers.get("content-type"),
        "Actual-Content-Length": len(record.body),
        "Block-Digest": block_digest,
        "Payload-Digest": payload_digest,
        "HTTP-Response-Metadata": http_metadata,
    }
    envelope = {
        "Format": record.first_line,
        "WARC-Header-Metadata": _headers_to_dict(record),
        "Payload-Metadata": payload_metadata,
    }
    blocks = {"metadata": ("application/json", json.dumps({"Envelope": envelope}))}
    if text is not None:
        blocks["conversion"] = ("text/plain; charset=utf-8", text)

    target_uri = headers.get("warc-target-uri")
    date = headers.get("warc-date")
    metadata_record_id = None
    for record_type, (content_type, content) in blocks.items():
        block = content.encode(errors="replace")
        record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, refers_to + block_digest + record_type).urn}>"
        derived_digest = digest(block)
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": target_uri,
            "WARC-Refers-To": refers_to,
            "WARC-Refers-To-Payload-Digest": payload_digest,
            "WARC-Metadata-Record-ID": metadata_record_id,
            "WARC-Truncated": (
                headers.get("warc-truncated") if record_type == "conversion" else None
            ),
            "WARC-Block-Digest": derived_digest,
            "Content-Type": content_type,
        }
        digests = (
            derived_digest,
            payload_digest,
            all(digest_checks) if digest_checks else None,
        )
        yield record_type, record_id, refers_to, target_uri, *digests, error, format_record(
            fields, block
        )
        metadata_record_id = record_id


def _parse_response(
    record: Message,
) -> tuple[bytes, dict | None, str | None, str | None]:
    """Parse a record's HTTP response into its payload, HTTP metadata, plain text and error message."""
    payload, metadata = record.body, None
    try:
        if not record.body.startswith(b"HTTP/"):
            raise MalformedRecordError("the block is no HTTP response")
        response = parse_message(record.body)
        payload = extract_payload(response)
        status = dict(
            zip(("Version", "Status", "Reason"), response.first_line.split(maxsplit=2))
        )
        metadata = {
            "Response-Message": status,
            "Headers": _headers_to_dict(response),
            "Entity-Length": len(payload),
        }

        content_type = response.named.get("content-type") or record.named.get(
            "warc-identified-payload-type", ""
        )
        media_type = content_type.partition(";")[0].strip().lower()
        if media_type not in (*HTML_TYPES, "text/plain"):
            return payload, metadata, None, None
        text = _decode_content(
            decompress_payload(
                payload, response.named.get("content-encoding", "").lower()
            ),
            content_type,
        )
    except MalformedRecordError as error:
        return payload, metadata, None, str(error)
    if media_type in HTML_TYPES:
        text, metadata["HTML-Metadata"] = _parse_page(text)
    return payload, metadata, text, None


def _decode_content(content: bytes, content_type: str) -> str:
    """Decode content using its byte order mark, header charset or in-document charset, falling back to UTF-8."""
    if content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return content.decode("utf-16", "replace")
    charset_match = _CHARSET_RE.search(content_type) or _CHARSET_RE.search(
        content[:1024].decode("latin-1")
    )
    encoding = (
        charset_match[1]
        if charset_match and not content.startswith(codecs.BOM_UTF8)
        else "utf-8-sig"
    )
    try:
        return content.decode(encoding, "replace")
    except (LookupError, UnicodeError):
        return content.decode("utf-8", "replace")


def _parse_page(html: str) -> tuple[str, dict]:
    lines = []
    fragments = []
    head = {"Metas": []}
    links = []
    for tag, attributes, hidden_text, text in tokenize_html(html):
        if tag in _LINE_BREAK_TAGS:
            if fragments:
                lines.append(normalise_block_text(fragments))
                fragments = []
        elif tag in LINK_ATTRIBUTES:
            if url := parse_attributes(attributes).get(LINK_ATTRIBUTES[tag]):
                anchor = {"text": normalise_block_text([text])} if tag == "a" else {}
                links.append(
                    {
                        "path": f"{tag.upper()}@/{LINK_ATTRIBUTES[tag]}",
                        "url": url,
                        **anchor,
                    }
                )
        elif tag == "meta":
            head["Metas"].append(parse_attributes(attributes))
        elif tag == "title" and "Title" not in head:
            lines.append(head.setdefault("Title", normalise_block_text([hidden_text])))
        if text:
            fragments.append(text)
    return "\n".join(filter(None, [*lines, normalise_block_text(fragments)])), {
        "Head": head,
        "Links": links,
    }


def _headers_to_dict(message: Message) -> dict[str, str | list[str]]:
    """Convert header fields to a JSON-serialisable dict, collecting the values of a repeated header into a list."""
    headers: dict[str, list[str]] = {}
    for name, value in message.fields:
        headers.setdefault(name, []).append(value)
    return {
        name: values if len(values) > 1 else values[0]
        for name, values in headers.items()
    }
