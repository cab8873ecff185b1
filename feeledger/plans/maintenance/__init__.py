"""Maintenance jobs that upsert, correct and deduplicate stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit, nullif

from feeledger.audits.ledgers import find_detail_head_mismatches
from feeledger.functions.amounts import gross_amount, to_money
from feeledger.ingest.records import parse_ledger_records
from feeledger.maintenance import (
    dates,
    details,
    duplicates,
    names,
    purge,
    receipts,
    rejects,
    students,
    vouchers,
)
from feeledger.operators.stack import union_with_label
from feeledger.plans.workspace import create_warehouse, publish_and_read
from feeledger.schemas import DETAIL_TABLES, LEDGER_TABLES, MASTER_TABLES, VOUCHER_KEY
from feeledger.sources.tables import read_staging, read_table
from feeledger.sources.warehouse import Warehouse
from feeledger.streaming.replay import split_into_batches


def upsert_corrected_vouchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the uploads in two batches, keeping only the latest version of each voucher."""
    warehouse = create_warehouse(spark, data_dir)
    for batch in split_into_batches(read_staging(spark, data_dir), 2):
        vouchers.merge_vouchers(warehouse, batch)
    return warehouse.read(vouchers.CURRENT_LINES_TABLE).select(
        "upload_id",
        "sr_no",
        *VOUCHER_KEY,
        "entrymode",
        "f_name",
        to_money(gross_amount()).alias("amount"),
    )


def student_master_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the uploads in two batches, and return one current record per student."""
    warehouse = create_warehouse(spark, data_dir)
    for batch in split_into_batches(read_staging(spark, data_dir), 2):
        students.merge_students(warehouse, batch)
    return students.get_current_students(warehouse)


def student_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each student's effective-dated history of status, fee category and branch."""
    return students.student_history(read_staging(spark, data_dir))


def purge_double_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive duplicate posted headers and their details, and log what was removed."""
    return purge.purge_double_postings(
        create_warehouse(spark, data_dir, *LEDGER_TABLES)
    )


def drop_duplicate_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate posted details where that reconciles them to their header, and log what was removed."""
    return details.drop_repeated_details(
        create_warehouse(spark, data_dir, *LEDGER_TABLES)
    )


def repair_detail_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct fee type references in posted details, and return the repaired and unresolved mismatches."""
    warehouse = create_warehouse(spark, data_dir, *DETAIL_TABLES, "feetypes")
    repaired = details.repair_detail_heads(warehouse)
    snapshot = warehouse.snapshot()
    unresolved = find_detail_head_mismatches(
        snapshot.read_all(DETAIL_TABLES), snapshot.read("feetypes")
    )
    return union_with_label("outcome", {"repaired": repaired, "open": unresolved})


def merge_duplicate_masters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate branches, modules and fee types, and update the foreign keys in both ledgers."""
    warehouse = create_warehouse(
        spark, data_dir, "branches", "fee_modules", *MASTER_TABLES, *LEDGER_TABLES
    )
    return duplicates.merge_duplicate_masters(warehouse)


def backfill_missing_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill blank receipt numbers from their vouchers, write the lines, and report the outcome per blank."""
    backfilled = receipts.backfill_receipts(read_staging(spark, data_dir))
    stored = publish_and_read("ledger_staging", backfilled)
    return stored.filter(isnotnull("candidates")).select(
        "upload_id",
        "sr_no",
        *VOUCHER_KEY,
        "f_name",
        "candidates",
        nullif("receiptid", lit("")).alias("filled_receiptid"),
    )


def recover_rounded_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose the original value of each receipt number rounded by a spreadsheet, with supporting evidence."""
    return receipts.recover_rounded_receipts(read_staging(spark, data_dir))


def recover_bad_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a date for each voucher dated 1970-01-01 or after its upload, based on adjacent vouchers."""
    return dates.propose_date_corrections(read_staging(spark, data_dir))


def standardize_staged_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct misspelled fee heads, branches and accounts, write the lines, and return the corrections."""
    lines = read_staging(spark, data_dir)
    branches = read_table(spark, data_dir, "branches")
    with create_warehouse(spark, data_dir).change() as txn:
        corrections = txn.append(
            "name_corrections", names.propose_corrections(lines, branches)
        )
        txn.append("ledger_staging", names.apply_corrections(lines, corrections))
    return corrections
