"""Reporting jobs for accounts, billing and the posted ledgers."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from feeledger.reports import accounts, billing, books, estimates, networks
from feeledger.schemas import LEDGER_TABLES
from feeledger.sources.tables import read_staging, read_table, read_tables

YEAR_END = datetime.date(2024, 6, 30)


def student_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a statement for each account, with the running balance after each voucher."""
    return accounts.build_account_statements(read_staging(spark, data_dir))


def year_end_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's closing balance per academic year and carry it forward."""
    return accounts.year_end_balances(read_staging(spark, data_dir))


def payment_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each account's credits to its charges in FIFO order, and report the payment delay."""
    return accounts.allocate_payments(read_staging(spark, data_dir))


def receivables_ageing(
    spark: SparkSession, data_dir: str, as_of: datetime.date = YEAR_END
) -> DataFrame:
    """Bucket each account's outstanding charges by their age on the `as_of` date."""
    return accounts.age_receivables(read_staging(spark, data_dir), as_of)


def top_debtors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten accounts by outstanding balance in each branch and academic year."""
    return accounts.top_debtors(read_staging(spark, data_dir))


def fee_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the control totals by year, branch, department and program, with subtotals."""
    return billing.fee_rollup(read_staging(spark, data_dir))


def aid_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize aid recipient counts and amounts by quota and fee category."""
    return billing.aid_summary(read_staging(spark, data_dir))


def collection_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each branch's cumulative collections by month against the year's billing."""
    return billing.collection_curve(read_staging(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the billed and paying students of each intake cohort in subsequent years."""
    return billing.cohort_retention(read_staging(spark, data_dir))


def unbilled_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students never billed for a fee head charged to most students in their program."""
    return billing.unbilled_heads(read_staging(spark, data_dir))


def off_tariff_dues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dues that differ from the amount billed to most students in the same group."""
    return billing.off_tariff_dues(read_staging(spark, data_dir))


def collection_day_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each branch's day book of posted collections, with monthly and 30-day totals."""
    return books.day_book(
        read_table(spark, data_dir, "commonfeecollection"),
        read_table(spark, data_dir, "branches"),
    )


def trial_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the posted debits and credits by year, branch and module, with subtotals."""
    return books.trial_balance(
        **read_tables(spark, data_dir, ("financialtran", "financialtrandetail"))
    )


def head_demand_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare posted demand with posted collections by year, branch and fee head."""
    return books.demand_and_collection(read_tables(spark, data_dir, LEDGER_TABLES))


def monetary_unit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic audit sample of posted collections, weighted by amount."""
    return books.monetary_unit_sample(
        read_table(spark, data_dir, "commonfeecollection")
    )


def approx_paying_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of paying students by branch and month, with subtotals."""
    return estimates.estimate_paying_students(read_staging(spark, data_dir))


def approx_receipt_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of posted collections by branch and year."""
    return estimates.estimate_receipt_quantiles(
        read_table(spark, data_dir, "commonfeecollection")
    )


def linked_student_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by shared roll numbers into connected components for review."""
    return networks.find_linked_accounts(read_staging(spark, data_dir))


def suspense_transfer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts reachable from the suspense account through chains of fund transfers."""
    return networks.find_reachable_accounts(read_staging(spark, data_dir))
