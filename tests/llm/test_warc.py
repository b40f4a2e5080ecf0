"""Tests for derivative records and WARC file I/O. All archived responses are synthetic."""

import gzip
import json
from random import Random

import pyarrow as pa
import pytest

from tallyhouse.llm import warc
from tallyhouse.llm.warc_derivatives import derive_records
from tallyhouse.session import settings
from tests.llm.support import with_conflicting_columns
from tests.support import rows_of

PAGE = """<html><title>Caf&eacute;</title><script>var x = "</p>";</script><!-- <p>no</p> -->
<p>Caf\xe9 <b>cr</b>\xe8me &amp;\n tea<br><A title="a > b" HREF='/menu?a=1&amp;b=2'>menu</a>"""
TEXT = "Café crème & tea\nmenu"


def make_response_record(
    name: str, payload: bytes, *http_headers: str, kind: str = "response"
) -> bytes:
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + payload
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:test:{name}>",
        "WARC-Date": "2024-05-06T07:08:09Z",
        "WARC-Target-URI": f"https://example.org/{name}",
        "WARC-Block-Digest": warc.digest(block),
        "WARC-Payload-Digest": warc.digest(payload),
    }
    return warc.build_record(fields.items(), block)


def run_derive_records(spark, records: list[bytes | None]):
    table = pa.table({"n": pa.array(range(len(records)), pa.int64())})
    table = with_conflicting_columns(
        table.append_column("record", pa.array(records, pa.binary()))
    )
    return derive_records(spark.createDataFrame(table), carry=["n"])


def test_derived_records_reference_source_and_preserve_headers(spark):
    source = make_response_record(
        "a", PAGE.encode(), "Set-Cookie: x", "Set-Cookie: y,\r\n z"
    )
    conversion, metadata = sorted(run_derive_records(spark, [source]).collect())
    (_, meta_fields, meta_block), (_, text_fields, text_block) = (
        warc.split_message(row.record) for row in (metadata, conversion)
    )

    assert text_block.decode() == TEXT
    assert json.loads(meta_block) == {
        "warc_headers": [list(field) for field in warc.split_message(source)[1]],
        "http_status": 200,
        "http_headers": [["Set-Cookie", "x"], ["Set-Cookie", "y, z"]],
        "payload_length": len(PAGE.encode()),
        "payload_digest": warc.digest(PAGE.encode()),
        "title": "Café",
        "links": ["/menu?a=1&b=2"],
    }
    for fields, block in (
        (dict(meta_fields), meta_block),
        (dict(text_fields), text_block),
    ):
        assert fields["WARC-Refers-To"] == "<urn:test:a>"
        assert fields["WARC-Target-URI"] == "https://example.org/a"
        assert fields["Source-Payload-Digest"] == warc.digest(PAGE.encode())
        assert fields["WARC-Block-Digest"] == warc.digest(block)
        assert fields["Content-Length"] == str(len(block))
    assert (
        dict(meta_fields)["WARC-Concurrent-To"]
        == conversion.record_id
        != metadata.record_id
    )
    assert warc.digest(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_handles_compressed_corrupt_and_unsupported_records(spark):
    gzipped = gzip.compress(PAGE.encode("latin-1"))
    chunked = b"5;x=y\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        gzipped[:5],
        len(gzipped) - 5,
        gzipped[5:],
    )
    encoding_headers = ["Transfer-Encoding: chunked", "Content-Encoding: gzip"]
    records = [
        make_response_record(
            "packed",
            chunked,
            *encoding_headers,
            "Content-Type: text/html; charset=ISO-8859-1",
        ),
        make_response_record(
            "long",
            b"<i>" * 100_000 + b"<a" * 100_000,
            "Content-Type: text/html; charset=x",
        ),
        make_response_record("altered", b"one", "Content-Type: text/plain").replace(
            b"one", b"two"
        ),
        make_response_record("image", b"\x89PNG", "Content-Type: image/png"),
        make_response_record("cut", chunked[:20], *encoding_headers),
        make_response_record("request", b"", kind="request"),
        make_response_record("short", b"whole")[:-1],
        b"",
        None,
    ]
    rows = run_derive_records(spark, [*records, records[2]]).collect()

    texts = {
        r.n: warc.split_message(r.record)[2]
        for r in rows
        if r.record_type == "conversion"
    }
    assert texts == {0: TEXT.encode(), 1: b"", 2: b"two", 9: b"two"}
    assert {row.n for row in rows if row.source_is_intact is False} == {2, 9}
    assert {row.n: row.problem for row in rows if row.n not in texts} == {
        3: "payload is not text",
        4: "payload can't be unpacked",
        **dict.fromkeys([6, 7, 8], "malformed record"),
    }
    assert run_derive_records(spark, []).isEmpty()


def test_warc_files_round_trip_byte_for_byte(spark, tmp_path):
    warc_like_payload = b"x\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    sources = [
        make_response_record(f"{n}", warc_like_payload * n, "Content-Type: text/plain")
        for n in range(20)
    ]
    gzip_members = [gzip.compress(record + b"\r\n\r\n") for record in sources]
    (tmp_path / "crawl.warc.gz").write_bytes(
        b"".join(gzip_members) + gzip_members[0][:12]
    )

    crawl_df = warc.read_records(spark, str(tmp_path / "crawl.warc.gz"))
    assert rows_of(crawl_df, "position", "record")[:-1] == list(enumerate(sources))
    derived_df = derive_records(crawl_df)
    warc.write_text_records(derived_df, str(tmp_path / "derived"))
    written_rows = rows_of(
        warc.read_records(spark, str(tmp_path / "derived")), "record"
    )
    assert [(None,), *written_rows] == rows_of(derived_df, "record") and len(
        written_rows
    ) == 40


def test_scan_reassembles_binary_records_across_splits(spark, tmp_path):
    rng = Random(5)
    fragments = [
        b"\r",
        b"\n",
        b"\r\n",
        b"\r\n\r\n",
        b"\xff\x00",
        make_response_record("inner", b""),
        b"x" * 300,
    ]
    payloads = (b"".join(rng.choices(fragments, k=n)) for n in range(150))
    sources = [
        *(make_response_record("outer", payload) for payload in payloads),
        warc.build_record([], b""),
    ]
    terminated_records = [record + b"\r\n\r\n" for record in sources]
    (tmp_path / "a.warc").write_bytes(b"".join(terminated_records))
    (tmp_path / "b.warc").write_bytes(
        b"".join(terminated_records[:9]) + sources[9][:-1]
    )
    (tmp_path / "c.warc.gz").write_bytes(
        b"".join(map(gzip.compress, terminated_records))
    )
    (tmp_path / "d.warc.gz").write_bytes(gzip.compress(b"".join(terminated_records)))
    (tmp_path / "empty.warc").write_bytes(b"")

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20011"}):
        actual = rows_of(warc.scan_records(spark, str(tmp_path)))
    expected_files = [sources, [*sources[:9], sources[9][:-1]], sources, sources]
    assert [row[1:] for row in actual] == [
        row for file in expected_files for row in enumerate(file)
    ]


def test_scan_raises_on_truncated_gzip_file(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(make_response_record("a", b"text"))[:-20]
    )
    with pytest.raises(Exception, match="cut.warc.gz"):
        warc.scan_records(spark, str(tmp_path)).count()
