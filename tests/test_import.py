"""Test both import pipelines, from files to published tables, against manually calculated results."""

import os

import pytest
from feeledger.ingest.multiline import parse_multiline_ledger_records
from feeledger.ingest.records import parse_ledger_records
from feeledger.maintenance.purge import purge_double_postings
from feeledger.posting.ledgers import append_postings
from tests.sample_exports import LEDGER_FILE
from tests.support import parse_date, table, collect_sorted


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "in box"
    input_dir.mkdir()
    return input_dir


def test_multiline_parser_preserves_records_with_malformed_quotes(spark):
    remarks = [
        '12" ruler',
        '"never closed',
        '"closed\nwith",more fields',
        '"open\n12" ruler",x',
    ]
    files = [
        LEDGER_FILE.replace("month first", remark).splitlines() for remark in remarks
    ]
    rows = [
        (upload_id, "2024-07-01", *row)
        for upload_id, texts in enumerate(files)
        for row in enumerate(texts, 1)
    ]
    lines = table(spark, "ledger_export", rows)
    records = parse_multiline_ledger_records(lines)
    assert collect_sorted(records) == collect_sorted(parse_ledger_records(lines))
    assert records.filter("reason IS NULL").count() == 16 * len(remarks)
