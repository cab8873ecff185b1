"""Test that repairs restore what a clean import would have stored and skip ambiguous cases.

All malformed records in these tests are synthetic.
"""

import csv
import io
from decimal import Decimal

import pytest

from feeledger import Warehouse, adopt_tables
from feeledger.audits.ledgers import (
    find_detail_head_mismatches,
    find_header_detail_mismatches,
)
from feeledger.ingest.records import parse_ledger_records
from feeledger.maintenance.blank_heads import repost_blank_heads
from feeledger.maintenance.details import drop_repeated_details, repair_detail_heads
from feeledger.maintenance.duplicates import merge_duplicate_masters
from feeledger.maintenance.rejects import repair_rejected_records
from feeledger.maintenance.repost import repost_unknown_branches
from feeledger.posting.ledgers import append_postings
from feeledger.schemas import DETAIL_TABLES, LEDGER_FIELDS, LEDGER_TABLES, LEDGERS
from tests.support import parse_date, table, collect_sorted, write_tables

VALID_RECORD = '7,2024-7-25,24,25,G,RCPT,V1,N1,A1,on,C,"Arts, ""New""",P,D,B,R1,Tuition Fee,0,1250.50,0,0,0,0,0,0,0,ok'


def changed(**overrides) -> str:
    """Return VALID_RECORD with the given fields overridden, omitting any set to None."""
    record = (
        dict(zip(LEDGER_FIELDS, next(csv.reader([VALID_RECORD])), strict=True))
        | overrides
    )
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        value for value in record.values() if value is not None
    )
    return buffer.getvalue()


def make_ledger_records_df(spark, csv_lines):
    return parse_ledger_records(
        table(
            spark,
            "ledger_export",
            [(1, "2024-08-01", *row) for row in enumerate(csv_lines, 7)],
        )
    )


def test_repairs_unambiguous_format_errors(spark):
    cases = [
        (changed(sr_no=" 7.00"), "sr_no", VALID_RECORD, "1250.50"),
        (changed(trandate="25/07/2024 10:30"), "date", VALID_RECORD, "1250.50"),
        (changed(trandate="45498"), "date", VALID_RECORD, "1250.50"),
        (changed(paid_amount="1,250.50"), "amount", VALID_RECORD, "1250.50"),
        (
            changed(paid_amount="(12,50,000)"),
            "amount",
            changed(paid_amount="-1250000"),
            "-1250000",
        ),
        (changed(remarks=None), "fields", changed(remarks=""), "1250.50"),
        (
            VALID_RECORD + ", 2nd notice",
            "fields",
            changed(remarks="ok, 2nd notice"),
            "1250.50",
        ),
        (
            changed(sr_no="7.0", trandate="25/7/2024", paid_amount="1,250.50"),
            "sr_no, date, amount",
            VALID_RECORD,
            "1250.50",
        ),
    ]
    repaired_df = repair_rejected_records(
        make_ledger_records_df(spark, [VALID_RECORD, *[case[0] for case in cases]])
    )
    assert [
        row[1:]
        for row in collect_sorted(
            repaired_df, "line_no", "repairs", "mended_text", "trandate", "amount"
        )
    ] == [
        (repairs, text, parse_date("2024-07-25"), Decimal(amount))
        for _, repairs, text, amount in cases
    ]


def test_repair_does_not_swap_day_and_month_of_parseable_date(spark):
    repaired_df = repair_rejected_records(
        make_ledger_records_df(spark, [changed(sr_no="7.0", trandate="7/8/2024")])
    )
    assert collect_sorted(repaired_df, "repairs", "trandate") == [
        ("sr_no", parse_date("2024-07-08"))
    ]


def test_proposes_no_repair_for_ambiguous_records(spark):
    ambiguous_records = [
        changed(sr_no="7.5"),
        changed(trandate="30/02/2024"),
        changed(trandate="10724"),
        changed(trandate="25/07/2024", paid_amount="12O"),
        changed(paid_amount="12,50"),
        changed(paid_amount="0,125"),
        changed(paid_amount="(1,250"),
        changed(batch=None, remarks=""),
        changed(due_amount=None, remarks=""),
        VALID_RECORD.replace("1250.50", "1,250.50"),
        VALID_RECORD.replace("Tuition Fee", "Tuition, Fee"),
        "Total,,,5",
        '"',
    ]
    repaired_df = repair_rejected_records(
        make_ledger_records_df(spark, ambiguous_records)
    )
    assert collect_sorted(
        repaired_df, "repairs", "mended_text", "trandate", "amount"
    ) == [(None,) * 4] * len(ambiguous_records)


def collect_resolved_postings(warehouse: Warehouse) -> list[list[tuple]]:
    """Collect the master tables and both ledgers, with ids resolved to the values they reference."""
    snapshot = warehouse.snapshot()
    heads_df = snapshot.read("feetypes").selectExpr("id AS headid", "f_name", "br_id")
    results = [
        collect_sorted(snapshot.read("feecategory")),
        collect_sorted(heads_df.drop("headid")),
    ]
    for ledger in LEDGERS:
        details_df = snapshot.read(ledger.detail_table).withColumnRenamed(
            ledger.parent_id, "id"
        )
        postings_df = (
            snapshot.read(ledger.header_table)
            .join(details_df, "id", "full")
            .join(heads_df, "headid", "left")
        )
        results.append(collect_sorted(postings_df.drop("id", "headid")))
    return results


def test_repair_detail_heads_changes_only_headid(warehouse, messy_dir):
    before = adopt_tables(warehouse, messy_dir, (*DETAIL_TABLES, "feetypes")).snapshot()
    assert not repair_detail_heads(warehouse).isEmpty()
    after = warehouse.snapshot()
    mismatches_df = find_detail_head_mismatches(
        after.read_all(DETAIL_TABLES), after.read("feetypes")
    )
    assert set(collect_sorted(mismatches_df, "right_headid")) == {(None,)}
    assert repair_detail_heads(warehouse).isEmpty()
    for name in DETAIL_TABLES:
        assert collect_sorted(after.read(name).drop("headid")) == collect_sorted(
            before.read(name).drop("headid")
        )
        assert warehouse.snapshot().folders(name) == after.folders(name)


def test_deduplicates_details_only_if_result_reconciles_with_header(
    warehouse, messy_dir
):
    before = adopt_tables(warehouse, messy_dir, LEDGER_TABLES).snapshot()
    assert collect_sorted(drop_repeated_details(warehouse)) == [
        ("collection", -1, 2, 100),
        ("financial", -1, 2, 100),
    ]
    after = warehouse.snapshot()
    for ledger in LEDGERS:
        old_df = before.read(ledger.detail_table)
        new_df = after.read(ledger.detail_table)
        assert (
            collect_sorted(old_df.exceptAll(new_df), ledger.parent_id) == [(-1,), (-1,)]
            and new_df.exceptAll(old_df).isEmpty()
        )
    assert (
        find_header_detail_mismatches(after.read_all(LEDGER_TABLES))
        .filter("header_id = -1")
        .isEmpty()
    )
    assert drop_repeated_details(warehouse).isEmpty()


def test_merge_duplicate_masters_remaps_foreign_keys(spark, warehouse, tmp_path):
    tables = {
        "branches": [(1, "North"), (5, "North"), (2, ""), (3, "")],
        "fee_modules": [(1, "academic"), (4, "academic")],
        "feecategory": [("Regular", 1), ("Regular", None)],
        "feetypes": [
            {"id": 10 + branch, "f_name": "Bus", "br_id": branch, "fee_headtype": 1}
            for branch in (1, 2, 5)
        ],
        "financialtran": [
            {"id": 1, "brid": 1, "moduleid": 1, "amount": 7},
            {"id": 2, "brid": 99, "amount": 1},
        ],
        "financialtrandetail": [
            {"financialtranid": 1, "brid": 1, "moduleid": 4, "headid": 11, "amount": 3}
        ]
        * 2,
    }
    adopt_tables(
        warehouse, write_tables(tmp_path / "data", tables), {*tables, *LEDGER_TABLES}
    )
    assert collect_sorted(merge_duplicate_masters(warehouse)) == [
        ("branches", 1, 5, "North", 1, 7, 2, 6),
        ("fee_modules", 1, 4, "academic", 1, 7, 0, 0),
        ("feetypes", 11, 15, "Bus", 0, 0, 2, 6),
    ]
    assert merge_duplicate_masters(warehouse).isEmpty()
    assert collect_sorted(warehouse.read("branches"), "id") == [(2,), (3,), (5,)]
    assert collect_sorted(warehouse.read("fee_modules")) == [(4, "academic")]
    assert collect_sorted(warehouse.read("feecategory"), "br_id") == [(None,), (5,)]
    assert collect_sorted(
        warehouse.read("feetypes"), "id", "br_id", "fee_headtype"
    ) == [(12, 2, 4), (15, 5, 4)]
    assert collect_sorted(
        warehouse.read("financialtran"), "id", "brid", "moduleid"
    ) == [(1, 5, 4), (2, 99, None)]
    assert (
        collect_sorted(
            warehouse.read("financialtrandetail"),
            "brid",
            "moduleid",
            "headid",
            "amount",
        )
        == [(5, 4, 15, 3)] * 2
    )
