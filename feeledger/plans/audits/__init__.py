"""Data quality audit jobs for exports, staged lines and posted ledgers."""

from pyspark.sql import DataFrame, SparkSession

from feeledger.audits import (
    exports,
    headers,
    ledgers,
    lookups,
    receipts,
    totals,
    uploads,
    values,
)
from feeledger.ingest.records import (
    get_valid_records,
    parse_ledger_records,
    parse_simple_records,
)
from feeledger.schemas import (
    DETAIL_TABLES,
    LEDGER_TABLES,
    LOOKUP_TABLES,
    MASTER_TABLES,
    SIMPLE_CONTROL_SUMS,
)
from feeledger.sources.tables import read_staging, read_table, read_tables


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged lines and sum five amounts, per upload and overall."""
    return totals.compute_control_totals(read_staging(spark, data_dir))


def simple_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid records in the simple exports and sum their amounts, per upload and overall."""
    records = get_valid_records(
        parse_simple_records(read_table(spark, data_dir, "simple_export"))
    )
    return totals.compute_control_totals(records, SIMPLE_CONTROL_SUMS)


def posted_check_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the dues, concessions and scholarships in the posted financial ledger."""
    return totals.posted_check_totals(read_table(spark, data_dir, "financialtran"))


def reconcile_staged_posted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each upload's staged amounts to the ledgers, with a reason for any unposted amount."""
    return totals.reconcile(
        read_staging(spark, data_dir), read_table(spark, data_dir, "branches")
    )


def control_vs_posted_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each upload's control totals with the check totals of the headers it posts."""
    return totals.compare_control_to_posted(
        read_staging(spark, data_dir), read_table(spark, data_dir, "entry_modes")
    )


def unposted_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts left unposted because of an unknown entry mode or the wrong amount column."""
    return totals.find_unposted_amounts(read_staging(spark, data_dir))


def missing_receipt_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find collection headers with no receipt number, which may combine several vouchers."""
    return headers.find_missing_receipts(read_staging(spark, data_dir))


def dropped_detail_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts included in a header but dropped from its details, with the reason."""
    return headers.find_dropped_details(
        read_staging(spark, data_dir), read_table(spark, data_dir, "branches")
    )


def mixed_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find headers whose lines have inconsistent entry modes, branches, academic years or vouchers."""
    return headers.find_inconsistent_headers(read_staging(spark, data_dir))


def unbalanced_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fund transfers whose outgoing and incoming amounts differ."""
    return headers.unbalanced_transfers(read_staging(spark, data_dir))


def receipt_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find receipt numbers shared by multiple students, and flag those that look rounded."""
    return receipts.find_receipt_collisions(read_staging(spark, data_dir))


def duplicate_payment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students who paid the same amount twice within three days, under two receipts."""
    return receipts.find_duplicate_payments(read_staging(spark, data_dir))


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each reversal to its original entry, and check whether the amounts net to zero."""
    return receipts.match_reversals(read_staging(spark, data_dir))


def header_detail_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posted headers with missing or mismatched details, and orphaned details."""
    return ledgers.find_header_detail_mismatches(
        read_tables(spark, data_dir, LEDGER_TABLES)
    )


def detail_head_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posted details that reference the wrong fee type, and report the correct one."""
    details = read_tables(spark, data_dir, DETAIL_TABLES)
    return ledgers.find_detail_head_mismatches(
        details, read_table(spark, data_dir, "feetypes")
    )


def import_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export's unknown branches, unknown entry modes and new master values before import."""
    staged = get_valid_records(
        parse_ledger_records(read_table(spark, data_dir, "ledger_export"))
    )
    return exports.build_preflight_report(
        staged, **read_tables(spark, data_dir, ("branches", *MASTER_TABLES))
    )


def export_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export's date formats, and count the dates that may have day and month swapped."""
    return exports.date_forms(read_table(spark, data_dir, "ledger_export"))


def export_repair_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the old and new value of every entry mode, receipt number and amount changed during staging."""
    return exports.find_repaired_values(read_table(spark, data_dir, "ledger_export"))


def lookup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or duplicate branches, modules and modes in the lookup tables, and the affected lines."""
    return lookups.find_lookup_errors(
        read_staging(spark, data_dir), **read_tables(spark, data_dir, LOOKUP_TABLES)
    )


def serial_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing or duplicate serial numbers in each upload."""
    return uploads.find_serial_gaps(read_staging(spark, data_dir))


def upload_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of uploads that contain the same lines, which would be posted twice."""
    return uploads.find_upload_overlaps(read_staging(spark, data_dir))


def late_entry_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving lines changed each month's billed and paid totals."""
    return uploads.compute_restatements(read_staging(spark, data_dir))


def voucher_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the inserts, updates and deletes that later uploads made within existing vouchers."""
    return uploads.find_voucher_changes(read_staging(spark, data_dir))


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each staged text column: blanks, distinct values, most frequent value, overlong values."""
    return values.profile_columns(read_staging(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys among the staged accounts, roll numbers, vouchers, receipts and fee heads."""
    return values.find_hot_keys(read_staging(spark, data_dir))


def unknown_branch_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged branch names missing from the branches table, and suggest the closest match."""
    return values.find_unknown_branches(
        read_staging(spark, data_dir), read_table(spark, data_dir, "branches")
    )


def fee_head_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the spelling variants of each fee head and identify the canonical spelling."""
    return values.cluster_head_spellings(read_staging(spark, data_dir))
