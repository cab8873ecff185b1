"""Test that incremental loads are order-independent, idempotent and recover from crashes."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from feeledger import adopt_tables
from feeledger.cli import main
from feeledger.functions.amounts import gross_amount
from feeledger.maintenance.purge import archive_table, purge_double_postings
from feeledger.maintenance.students import (
    STUDENTS_TABLE_NAME,
    get_current_students,
    merge_students,
)
from feeledger.maintenance.vouchers import CURRENT_LINES_TABLE, merge_vouchers
from feeledger.operators import running
from feeledger.plans.sql import build_query
from feeledger.posting import masters
from feeledger.posting.ledgers import append_postings, get_header_id_high_water_mark
from feeledger.schemas import (
    LEDGER_TABLES,
    LEDGERS,
    LOOKUP_TABLES,
    MASTER_TABLES,
    VOUCHER_KEY,
)
from feeledger.sources.tables import read_staging
from feeledger.streaming import sightings, totals
from feeledger.streaming.runs import read_staging_stream
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    with_crash_after_write,
    parse_date,
    make_staging_line,
    run_sql,
    make_staging_df,
    collect_sorted,
)


def merge_out_of_order_with_crash(merge_fn, warehouse, lines, table_name: str) -> None:
    """Merge later uploads first, simulate a crash, then merge the rest twice, replaying one already merged upload."""
    merge_fn(warehouse, lines.filter("upload_id IN (8, 300)"))
    before = collect_sorted(warehouse.read(table_name))
    with pytest.raises(SimulatedCrash):
        merge_fn(with_crash_after_write(warehouse, table_name), lines)
    assert collect_sorted(warehouse.read(table_name)) == before
    for _ in range(2):
        merge_fn(warehouse, lines.filter("upload_id <> 300"))


def test_incremental_voucher_merge_matches_reference_sql(spark, warehouse, messy_dir):
    merge_out_of_order_with_crash(
        merge_vouchers, warehouse, read_staging(spark, messy_dir), CURRENT_LINES_TABLE
    )
    columns = (
        "upload_id",
        "sr_no",
        *VOUCHER_KEY,
        "entrymode",
        "f_name",
        gross_amount(),
    )
    current_lines = warehouse.read(CURRENT_LINES_TABLE).select(*columns)
    assert_same_rows(
        current_lines.collect(),
        run_sql(build_query("upsert_corrected_vouchers"), messy_dir)[1],
    )


def test_voucher_merge_rewrites_only_partitions_with_superseded_lines(spark, warehouse):
    q1_fields = {"trandate": "2024-01-01"}
    q3_fields = {"trandate": "2024-07-01"}
    merge_vouchers(
        warehouse,
        make_staging_df(
            spark,
            [
                make_staging_line(voucherno="V1", **q1_fields),
                make_staging_line(voucherno="V2", **q3_fields),
            ],
        ),
    )
    before = warehouse.snapshot()
    updates = [
        make_staging_line(upload_id=2, voucherno="V1", **q1_fields),
        make_staging_line(upload_id=2, voucherno="V3", **q3_fields),
    ]
    merge_vouchers(warehouse, make_staging_df(spark, updates))
    assert warehouse.unused_folders() == before.folders(CURRENT_LINES_TABLE, {"2024q1"})
    assert collect_sorted(
        warehouse.read(CURRENT_LINES_TABLE), "voucherno", "upload_id"
    ) == [("V1", 2), ("V2", 1), ("V3", 2)]


def test_incremental_student_merge_matches_reference_sql(spark, warehouse, messy_dir):
    merge_out_of_order_with_crash(
        merge_students, warehouse, read_staging(spark, messy_dir), STUDENTS_TABLE_NAME
    )
    assert_same_rows(
        get_current_students(warehouse).collect(),
        run_sql(build_query("student_master_upsert"), messy_dir)[1],
    )


def test_student_merge_appends_deltas_and_compaction_deduplicates(spark, warehouse):
    merge_students(
        warehouse,
        make_staging_df(
            spark, [make_staging_line(admno=f"A{n}", status="old") for n in range(700)]
        ),
    )
    merge_students(
        warehouse,
        make_staging_df(
            spark,
            [
                make_staging_line(admno=f"A{n}", status="new", sr_no=2)
                for n in range(690, 710)
            ]
            * 3,
        ),
    )
    assert (
        warehouse.read(STUDENTS_TABLE_NAME).count() == 700 + 20
        and not warehouse.unused_folders()
    )
    before_compaction = collect_sorted(get_current_students(warehouse))
    assert collect_sorted(
        get_current_students(warehouse).groupBy("status").count()
    ) == [("new", 20), ("old", 690)]
    main(["compact", warehouse.root.path])
    assert (
        warehouse.read(STUDENTS_TABLE_NAME).count() == 710
        and collect_sorted(get_current_students(warehouse)) == before_compaction
    )


def test_range_partitioned_fee_type_numbering_matches_reference_sql(
    spark, as_if_large, warehouse, messy_dir, monkeypatch
):
    monkeypatch.setattr(running, "SMALL_RANGE_ROWS", 0)
    with adopt_tables(
        warehouse, messy_dir, LOOKUP_TABLES + MASTER_TABLES
    ).change() as transaction:
        masters.sync_fee_types(transaction, read_staging(spark, messy_dir))
    _, expected = run_sql(build_query("sync_fee_types"), messy_dir)
    assert_same_rows(
        warehouse.read("feetypes").collect(), [row[:-1] for row in expected]
    )


@pytest.mark.parametrize("sync", [masters.sync_fee_categories, masters.sync_fee_types])
def test_master_sync_is_idempotent(spark, warehouse, messy_dir, sync):
    adopt_tables(warehouse, messy_dir, LOOKUP_TABLES + MASTER_TABLES)
    for expect_empty in (False, True):
        with warehouse.change() as transaction:
            assert (
                sync(transaction, read_staging(spark, messy_dir)).isEmpty()
                == expect_empty
            )


def test_append_postings_assigns_new_header_ids_and_is_idempotent(
    spark, as_if_large, warehouse, messy_dir
):
    before = adopt_tables(
        warehouse, messy_dir, LOOKUP_TABLES + MASTER_TABLES + LEDGER_TABLES
    ).snapshot()
    for _ in range(2):
        append_postings(warehouse, read_staging(spark, messy_dir))
    after = warehouse.snapshot()
    assert after.version == before.version + 1
    for name in LEDGER_TABLES:
        assert (
            after.schema(name) == before.schema(name)
            and before.read(name).exceptAll(after.read(name)).isEmpty()
        )
    for ledger in LEDGERS:
        new_headers = (
            after.read(ledger.header_table)
            .exceptAll(before.read(ledger.header_table))
            .collect()
        )
        assert (
            len({row.id for row in new_headers})
            == len({row.transid for row in new_headers})
            == len(new_headers)
        )
        max_parent_id = (
            before.read(ledger.detail_table).agg(F.max(ledger.parent_id)).first()[0]
        )
        assert (
            min(row.id for row in new_headers)
            > get_header_id_high_water_mark(before, ledger)
            >= max_parent_id
        )


def test_purge_archives_removed_rows_and_is_idempotent(warehouse, messy_dir):
    before = adopt_tables(warehouse, messy_dir, LEDGER_TABLES).snapshot()
    purge_log = purge_double_postings(warehouse)
    assert purge_double_postings(warehouse).isEmpty()
    for name in LEDGER_TABLES:
        retained = warehouse.read(name)
        archived = warehouse.read(archive_table(name))
        assert collect_sorted(retained.unionByName(archived)) == collect_sorted(
            before.read(name)
        )
    for ledger in LEDGERS:
        purged_ids = [
            row.id for row in purge_log.filter(col("ledger") == ledger.name).collect()
        ]
        assert (
            purged_ids
            and warehouse.read(ledger.detail_table)
            .filter(col(ledger.parent_id).isin(purged_ids))
            .isEmpty()
        )


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends staging lines to a directory and returns a streaming DataFrame over it."""

    def append_and_read_stream(*lines):
        df = make_staging_df(spark, lines)
        input_dir = str(tmp_path / "arriving")
        df.write.mode("append").parquet(input_dir)
        return read_staging_stream(spark, input_dir, df.schema)

    return append_and_read_stream


def test_balances_recover_from_crash_before_and_after_commit(warehouse, deliver):
    def make_payment(date: str, amount: int) -> dict:
        return make_staging_line(
            admno="A", entrymode="RCPT", trandate=date, paid_amount=amount
        )

    totals.track_student_balances(
        deliver(make_payment("2024-03-01", 5)), warehouse
    ).awaitTermination()
    stream = deliver(make_payment("2024-03-01", 7), make_payment("1970-01-01", 100))
    with pytest.raises(StreamingQueryException):
        totals.track_student_balances(
            stream, with_crash_after_write(warehouse, totals.STUDENT_BALANCES)
        ).awaitTermination()
    totals.track_student_balances(stream, warehouse).awaitTermination()

    # Delete the checkpoint's commit log entry so Spark replays the micro-batch, as if it crashed before writing it.
    commits_dir = (
        Path(warehouse.stream_checkpoint(totals.STUDENT_BALANCES).removeprefix("file:"))
        / "commits"
    )
    for file_name in ("1", ".1.crc"):
        (commits_dir / file_name).unlink()
    totals.track_student_balances(stream, warehouse).awaitTermination()
    assert collect_sorted(totals.read_student_balances(warehouse)) == [
        ("A", 3, -112, parse_date("2024-03-01"), parse_date("2024-03-01"), 12)
    ]


def test_reversal_matches_late_arriving_receipt(spark, tmp_path, deliver):
    def make_entry(mode: str, date: str) -> dict:
        return make_staging_line(
            entrymode=mode, receiptid="R1", admno=None, trandate=date, paid_amount=None
        )

    output_dir = str(tmp_path / "alerts")
    checkpoint_dir = str(tmp_path / "progress")
    dates = ("2023-12-31", "2024-01-01", "2024-01-31", "2024-02-01", "2034-01-01")
    reversals = [make_entry("REVRCPT", date) for date in dates]
    for batch in (
        reversals,
        [make_entry("RCPT", "2024-01-01")] * 2,
        [make_entry("RCPT", "2024-01-01"), *reversals],
    ):
        alerts = sightings.reversed_receipts(deliver(*batch))
        sightings.append_to_folder(
            alerts, output_dir, checkpoint_dir
        ).awaitTermination()
    assert collect_sorted(spark.read.parquet(output_dir), "reversed_date") == [
        (parse_date("2024-01-01"),),
        (parse_date("2024-01-31"),),
    ]
