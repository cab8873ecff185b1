"""Tests for WARC processing. All responses, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import json
import time

import pytest

from feeledger.llm.warc.derivatives import derive_records
from feeledger.llm.warc.pages import parse_html
from feeledger.llm.warc.records import (
    Message,
    build_warc_record,
    read_warc_files,
    write_warc_files,
)
from tests.llm.corpus import with_conflicting_columns

PAGE_HTML = (
    '<html><head><title>Tea &amp; cake</title><script>var t="</p>";</script></head><body><!-- <p>ad</p> -->'
    '<p>Caf&eacute; <b>au</b>\n lait<br>2 < 3<p><a title="a > b" class=x>plain</a> <A HREF="/menu?a=1&amp;b=2">menu</A>'
)
PAGE_TEXT = "Tea & cake\nCafé au lait\n2 < 3\nplain menu"


def sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_response_record(
    name: str, body: bytes, *headers: str, kind: str = "response"
) -> bytes:
    block = "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:test:{name}>",
        "WARC-Date": "2020-02-03T04:05:06Z",
        "WARC-Target-URI": f"https://example.org/{name}",
        "WARC-Block-Digest": sha1(block),
        "WARC-Payload-Digest": sha1(body),
    }
    return build_warc_record(fields.items(), block)


def get_record_block(record: bytes) -> bytes:
    message = Message(bytes(record))
    block = message.body[: message.declared_length()]
    assert message.body == block + b"\r\n\r\n" and message.get(
        "warc-block-digest"
    ) == sha1(block)
    return block


GZIPPED_PAGE = gzip.compress(PAGE_HTML.encode())
SOURCES = {
    "page": make_response_record(
        "page",
        PAGE_HTML.encode(),
        "Content-Type: text/html",
        "Vary: a",
        "Vary: b",
        "X-Folded: one\r\n two",
    ),
    "chunked": make_response_record(
        "chunked",
        b"a\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n"
        % (GZIPPED_PAGE[:10], len(GZIPPED_PAGE) - 10, GZIPPED_PAGE[10:]),
        "Transfer-Encoding: chunked",
        "Content-Encoding: gzip",
    ),
    "latin": make_response_record(
        "latin", b"<p>na\xefve", "Content-Type: text/html; charset=ISO-8859-1"
    ),
    "empty": make_response_record("empty", b""),
    "long": make_response_record("long", b"<p>word" * 400_000),
    "image": make_response_record(
        "image", b"\x89PNG\r\n\r\nWARC/1.1\r\n\xff", "Content-Type: image/png"
    ),
    "altered": make_response_record("altered", b"right").replace(b"right", b"wrong"),
    "request": make_response_record("request", b"", kind="request"),
    "cut": make_response_record("cut", b"body")[:-10],
    "null": None,
}


@pytest.fixture(scope="module")
def derived(spark):
    rows = [*SOURCES.items(), ("again", SOURCES["page"])]
    records_df = with_conflicting_columns(
        spark.createDataFrame(rows, "name string, record binary")
    ).selectExpr("*", "1 AS problem")
    return {
        (row.name, row.warc_type): row for row in derive_records(records_df).collect()
    }


def test_derived_records_reference_source_response(derived):
    metadata, conversion = (
        Message(bytes(derived["page", warc_type].record))
        for warc_type in ("metadata", "conversion")
    )
    for record in (metadata, conversion):
        assert record.get("warc-refers-to") == "<urn:test:page>"
        assert record.get("warc-target-uri") == "https://example.org/page"
        assert record.get("warc-date") == "2020-02-03T04:05:06Z"
    assert (
        metadata.get("warc-concurrent-to")
        == conversion.get("warc-record-id")
        != metadata.get("warc-record-id")
    )
    assert derived["again", "metadata"].record == derived["page", "metadata"].record
    assert derived["page", "conversion"].source_payload_digest == sha1(
        PAGE_HTML.encode()
    )


def test_metadata_preserves_headers_and_validates_digests(derived):
    page, altered = (
        json.loads(get_record_block(derived[name, "metadata"].record))["Envelope"]
        for name in ("page", "altered")
    )
    assert page["WARC-Header-Metadata"] == dict(Message(SOURCES["page"]).headers)
    http = page["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert http["Headers"] == {
        "Content-Type": "text/html",
        "Vary": ["a", "b"],
        "X-Folded": "one two",
    }
    assert http["HTML-Metadata"] == {
        "Head": {"Title": "Tea & cake"},
        "Links": [{"url": "/menu?a=1&b=2"}],
    }
    assert (
        http["Entity-Digest-Valid"] and page["Payload-Metadata"]["Block-Digest-Valid"]
    )
    assert altered["Payload-Metadata"]["Block-Digest-Valid"] is False


def test_conversion_records_contain_full_text(derived):
    texts = {
        name: get_record_block(row.record).decode()
        for (name, warc_type), row in derived.items()
        if warc_type == "conversion"
    }
    assert texts.pop("long").split("\n") == ["word"] * 400_000
    assert texts == {
        "page": PAGE_TEXT,
        "again": PAGE_TEXT,
        "chunked": PAGE_TEXT,
        "latin": "naïve",
        "empty": "",
        "altered": "wrong",
    }


def test_reports_conversion_errors(derived):
    assert {key: row.problem for key, row in derived.items() if row.problem} == {
        ("image", "metadata"): "not text",
        ("cut", None): "record is cut short",
        ("null", None): "not a WARC record",
    }
    assert not any(name == "request" for name, _ in derived)


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_write_read_round_trip_preserves_records(spark, tmp_path, compression):
    records = [record for name, record in SOURCES.items() if name != "cut"]
    output_dir = str(tmp_path / "out")
    write_warc_files(
        spark.createDataFrame(zip(records, strict=True), "record binary"),
        output_dir,
        compression,
    )
    assert sorted(
        row.record for row in read_warc_files(spark, output_dir).collect()
    ) == sorted(filter(None, records))


def test_reader_recovers_from_invalid_bytes_and_flags_truncated_file(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(b"stray\n" + SOURCES["latin"])
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(SOURCES["empty"]) + gzip.compress(SOURCES["page"])[:40]
    )
    actual = read_warc_files(spark, str(tmp_path)).collect()
    assert {row.record for row in actual} == {
        b"stray\n",
        SOURCES["latin"],
        SOURCES["empty"],
        None,
    }


@pytest.mark.parametrize(
    "opening", ["<a ", "<p '", "<!--", "<script ", "<title ", '<a href="']
)
def test_parses_unclosed_markup_in_linear_time(opening):
    start_time = time.process_time()
    parse_html(opening * 100_000)
    assert time.process_time() - start_time < 5


def test_handles_empty_input(spark):
    assert derive_records(spark.createDataFrame([], "record binary")).isEmpty()
