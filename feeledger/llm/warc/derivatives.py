"""Metadata and plain-text records derived from crawled responses, as in WAT and WET files."""

import json
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, inline, lit

from feeledger.llm.support.arrays import sliced_udf
from feeledger.llm.support.frames import columns_except
from feeledger.llm.warc.pages import Page, read_page
from feeledger.llm.warc.records import (
    Headers,
    Message,
    build_warc_record,
    digest,
    digest_matches,
)

_DERIVED_RECORD_TYPE = pa.struct(
    {
        "warc_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "block_digest": pa.string(),
        "source_payload_digest": pa.string(),
        "problem": pa.string(),
        "record": pa.binary(),
    }
)


def derive_records(records_df: DataFrame) -> DataFrame:
    """Replace each response in the `record` column with a `metadata` and a `conversion` record.

    The conversion record contains the page's full visible text. The metadata record contains JSON
    with all WARC and HTTP headers, the digests and their validity, and the page's title and links.
    Both reference the response and keep its target URI and date, and the metadata also references the
    conversion. Their ids are derived from the response id, so duplicate rows and reruns produce
    identical records.

    Adds the columns `warc_type`, `record_id`, `refers_to`, `target_uri`, `block_digest`,
    `source_payload_digest` and `problem`. An empty page produces an empty conversion. A non-text or
    undecodable response produces only metadata, with the error in `problem`. A record that is null,
    truncated, unrecognised or missing its id produces one row with only `problem` set. Other record
    types are dropped.
    """

    def derive_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_derive_from_response(record) for record in batch.to_pylist()],
            pa.list_(_DERIVED_RECORD_TYPE),
        )

    passthrough_columns = columns_except(records_df, _DERIVED_RECORD_TYPE.names)
    derived = sliced_udf(derive_batch, pa.list_(_DERIVED_RECORD_TYPE))(
        coalesce("record", lit(b""))
    )
    return records_df.select(*passthrough_columns, derived.alias("record")).select(
        *passthrough_columns, inline("record")
    )


def _derive_from_response(record: bytes) -> list[dict]:
    source = Message(record)
    length = source.declared_length()
    if length is None:
        return [{"problem": "not a WARC record"}]
    if len(source.body) < length:
        return [{"problem": "record is cut short"}]
    if source.get("warc-type", "").lower() != "response":
        return []
    if not source.get("warc-record-id"):
        return [{"problem": "record has no id"}]

    block = source.body[:length]
    response = Message(block)
    page = None
    problem = None
    try:
        if not response.first_line.startswith("HTTP/"):
            raise ValueError("not an HTTP response")
        page = read_page(response)
    except ValueError as exc:
        problem = str(exc)
    payload_digest = source.get("warc-payload-digest") or digest(response.body)
    common_fields = {"source_payload_digest": payload_digest, "problem": problem}

    conversions = (
        [
            _build_derived_record(
                source, "conversion", "text/plain; charset=utf-8", page.text, []
            )
        ]
        if page
        else []
    )
    envelope = json.dumps(
        _build_envelope(source, block, response, payload_digest, page),
        ensure_ascii=False,
    )
    concurrent_to_headers = [
        ("WARC-Concurrent-To", conversion["record_id"]) for conversion in conversions
    ]
    metadata = _build_derived_record(
        source, "metadata", "application/json", envelope, concurrent_to_headers
    )
    return [row | common_fields for row in (metadata, *conversions)]


def _build_envelope(
    source: Message,
    block: bytes,
    response: Message,
    payload_digest: str,
    page: Page | None,
) -> dict:
    payload_metadata = {
        "Actual-Content-Length": len(block),
        "Block-Digest-Valid": digest_matches(source.get("warc-block-digest"), block),
    }
    if response.first_line.startswith("HTTP/"):
        status_parts = response.first_line.split(None, 2)
        payload_metadata["HTTP-Response-Metadata"] = {
            "Response-Message": dict(
                zip(("Version", "Status", "Reason"), status_parts, strict=False)
            ),
            "Headers": _headers_to_dict(response.headers),
            "Entity-Length": len(response.body),
            "Entity-Digest": payload_digest,
            "Entity-Digest-Valid": digest_matches(
                source.get("warc-payload-digest"), response.body
            ),
            "HTML-Metadata": page
            and {
                "Head": {"Title": page.title},
                "Links": [{"url": link} for link in page.links],
            },
        }
    headers = _headers_to_dict(source.headers)
    return {
        "Envelope": {
            "Format": source.first_line,
            "WARC-Header-Metadata": headers,
            "Payload-Metadata": payload_metadata,
        }
    }


def _headers_to_dict(headers: Headers) -> dict[str, str | list[str]]:
    """Map each header name to its value, or to a list of values if the header is repeated."""
    values_by_name: dict[str, list[str]] = {}
    for name, value in headers:
        values_by_name.setdefault(name, []).append(value)
    return {
        name: values[0] if len(values) == 1 else values
        for name, values in values_by_name.items()
    }


def _build_derived_record(
    source: Message,
    warc_type: str,
    content_type: str,
    content: str,
    extra_headers: Headers,
) -> dict:
    block = content.encode(errors="replace")
    refers_to = source.get("warc-record-id")
    target_uri = source.get("warc-target-uri")
    record_uuid = uuid.uuid5(uuid.NAMESPACE_URL, f"{refers_to}#{warc_type}")
    record_id = f"<{record_uuid.urn}>"
    block_digest = digest(block)
    headers = [
        ("WARC-Type", warc_type),
        ("WARC-Record-ID", record_id),
        ("WARC-Refers-To", refers_to),
        *extra_headers,
        ("WARC-Target-URI", target_uri),
        ("WARC-Date", source.get("warc-date")),
        ("WARC-Truncated", source.get("warc-truncated")),
        ("WARC-Block-Digest", block_digest),
        ("Content-Type", content_type),
    ]
    return {
        "warc_type": warc_type,
        "record_id": record_id,
        "refers_to": refers_to,
        "target_uri": target_uri,
        "block_digest": block_digest,
        "record": build_warc_record(headers, block),
    }
