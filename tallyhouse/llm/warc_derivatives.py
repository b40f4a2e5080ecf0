"""Derive metadata and plain-text conversion records from WARC responses.

Records are converted within their input partition, without a shuffle. Output record ids are
derived deterministically from the response, so a retried task writes identical bytes.
"""

import json
import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.llm import markup
from tallyhouse.llm.tasks import map_slices
from tallyhouse.llm.warc import (
    build_record,
    fields_to_dict,
    digest,
    matches_digest,
    split_message,
)

# Payloads that expand beyond this size are treated as decompression bombs.
_MAX_DECOMPRESSED_BYTES = 1 << 28
_DERIVED_SCHEMA = """record_type string, record_id string, refers_to string, target_uri string,
    source_payload_digest string, source_is_intact boolean, block_digest string, problem string,
    record binary"""
_STATUS_LINE = re.compile(r"HTTP/[0-9.]+ +([0-9]{3})")
_CHARSET = re.compile(r"""(?i)charset\s*=\s*["']?([\w-]+)""")


@dataclass
class _ParsedPage:
    text: str
    title: str | None = None
    links: list[str] = field(default_factory=list)


def derive_records(records: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Convert each WARC response in the ``record`` column into linked derived records.

    The ``metadata`` record is JSON with all WARC and HTTP headers in their original order, plus the
    status, title and links. The ``conversion`` record holds the visible text, one block per line.
    Both reference the response by id, URI and date, and include its digests.

    Returns one row per derived record, passing through the ``carry`` columns. ``source_is_intact``
    indicates whether the response's digests match, and is null if it has none. Non-text or
    undecodable payloads produce only the metadata record. A null or malformed record produces one
    row with only ``problem`` set. Other record types are skipped, and duplicate records are not
    deduplicated. Empty input produces an empty result.
    """

    def derive_rows(rows: list[tuple]) -> Iterator[tuple]:
        for *carry_values, record in rows:
            for derived in _derive_from_record(record or b""):
                yield *carry_values, *derived

    inputs = records.select(*carry, col("record").cast("binary"))
    carry_fields = [f"`{name}` {dtype}" for name, dtype in inputs.dtypes[:-1]]
    return map_slices(inputs, derive_rows, ", ".join([*carry_fields, _DERIVED_SCHEMA]))


def _derive_from_record(record: bytes) -> Iterator[tuple]:
    version, warc_fields, block = split_message(record)
    warc_headers = fields_to_dict(warc_fields)
    length = warc_headers.get("content-length", "")
    source_id = warc_headers.get("warc-record-id")
    is_complete = re.fullmatch("[0-9]{1,18}", length) and int(length) <= len(block)
    if not (version.startswith("WARC/") and source_id and is_complete):
        yield *[None] * 7, "malformed record", None
        return
    if warc_headers.get("warc-type") != "response":
        return

    block = block[: int(length)]
    status_line, http_fields, payload = split_message(block)
    if not (status := _STATUS_LINE.match(status_line)):
        http_fields, payload = [], block
    digest_checks = {
        matches_digest(block, warc_headers.get("warc-block-digest")),
        matches_digest(payload, warc_headers.get("warc-payload-digest")),
    } - {None}
    is_intact = all(digest_checks) if digest_checks else None
    payload_digest = warc_headers.get("warc-payload-digest") or digest(payload)
    try:
        page, problem = (
            _parse_page(
                payload, fields_to_dict(http_fields) if status else warc_headers
            ),
            None,
        )
    except ValueError as error:
        page, problem = None, str(error)

    metadata = {
        "warc_headers": warc_fields,
        "http_status": status and int(status[1]),
        "http_headers": http_fields,
        "payload_length": len(payload),
        "payload_digest": payload_digest,
        "title": page and page.title,
        "links": page.links if page else [],
    }
    contents = {"metadata": ("application/json", json.dumps(metadata))}
    if page:
        contents["conversion"] = ("text/plain; charset=utf-8", page.text)
    ids = {
        record_type: f"<urn:uuid:{uuid5(NAMESPACE_URL, record_type + source_id)}>"
        for record_type in contents
    }
    uri = warc_headers.get("warc-target-uri") or None
    date = warc_headers.get("warc-date")
    for record_type, (content_type, text) in contents.items():
        new_block = text.encode(errors="replace")
        block_digest = digest(new_block)
        fields = [
            ("WARC-Type", record_type),
            ("WARC-Record-ID", ids[record_type]),
            ("WARC-Date", date),
            ("WARC-Target-URI", uri),
            ("WARC-Refers-To", source_id),
            (
                "WARC-Concurrent-To",
                ids.get("conversion") if record_type == "metadata" else None,
            ),
            ("WARC-Block-Digest", block_digest),
            ("Source-Block-Digest", warc_headers.get("warc-block-digest")),
            ("Source-Payload-Digest", payload_digest),
            ("Content-Type", content_type),
        ]
        new_record = build_record(fields, new_block)
        yield record_type, ids[
            record_type
        ], source_id, uri, payload_digest, is_intact, block_digest, problem, new_record


def _parse_page(payload: bytes, headers: dict[str, str]) -> _ParsedPage:
    content_type = headers.get("content-type", "text/html").lower()
    is_html = "html" in content_type
    if not is_html and not content_type.startswith("text/"):
        raise ValueError("payload is not text")
    try:
        content = _decode_payload(payload, headers)
    except (ValueError, zlib.error) as error:
        raise ValueError("payload can't be unpacked") from error
    charset_match = _CHARSET.search(content_type) or _CHARSET.search(
        content[:1024].decode("latin-1")
    )
    try:
        text = content.decode(
            charset_match[1] if charset_match else "utf-8", errors="replace"
        )
    except (LookupError, UnicodeError):
        text = content.decode(errors="replace")
    text = text.removeprefix("\N{BYTE ORDER MARK}")
    return _parse_html(text) if is_html else _ParsedPage(text)


def _decode_payload(payload: bytes, headers: dict[str, str]) -> bytes:
    if "chunked" in headers.get("transfer-encoding", "").lower():
        payload = b"".join(_iter_http_chunks(payload))
    if headers.get("content-encoding", "").lower() in ("", "identity"):
        return payload
    decompressor = zlib.decompressobj(32 + zlib.MAX_WBITS)  # Auto-detect gzip or zlib.
    content = decompressor.decompress(payload, _MAX_DECOMPRESSED_BYTES)
    if not decompressor.eof:
        raise ValueError("the stream doesn't end")
    return content


def _iter_http_chunks(payload: bytes) -> Iterator[bytes]:
    position = 0
    while True:
        start = payload.index(b"\n", position) + 1
        if (size := int(payload[position:start].partition(b";")[0], 16)) <= 0:
            return
        yield payload[start : start + size]
        position = payload.index(b"\n", start + size) + 1


def _parse_html(html: str) -> _ParsedPage:
    blocks: list[list[str]] = []
    links, is_in_block = [], False
    for tag, raw_attributes, text in markup.iter_tags(html):
        if tag in ("a", "A"):
            links.append(markup.parse_attributes(raw_attributes).get("href"))
        elif tag and tag.lstrip("/").lower() not in markup.INLINE_TAGS:
            is_in_block = False
        if text:
            if not is_in_block:
                blocks.append([])
            blocks[-1].append(text)
            is_in_block = True
    lines = filter(None, (markup.normalize_text("".join(block)) for block in blocks))
    return _ParsedPage("\n".join(lines), markup.title(html), list(filter(None, links)))
