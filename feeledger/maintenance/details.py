"""Repair posted ledger details where the correction is unambiguous."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit

from feeledger.audits.ledgers import find_detail_head_mismatches
from feeledger.functions.amounts import total
from feeledger.operators.joins import Lookup, lookup_join
from feeledger.operators.stack import union_with_label
from feeledger.schemas import DETAIL_TABLES, LEDGERS, Ledger
from feeledger.sources.warehouse import Transaction, Warehouse

HEAD_REPAIR_LOG = "head_repair_log"
REPEATED_DETAIL_LOG = "repeated_detail_log"


def repair_detail_heads(warehouse: Warehouse) -> DataFrame:
    """Set each detail's `headid` to the fee type for its head and branch, and return this run's log.

    Only `headid` changes, so totals are unaffected. Details with no matching fee type are left
    unchanged. Both detail tables and the log are committed atomically.
    """
    with warehouse.change() as draft:
        mismatches = find_detail_head_mismatches(
            draft.read_all(DETAIL_TABLES), draft.read("feetypes")
        )
        log = draft.append(
            HEAD_REPAIR_LOG, mismatches.filter(isnotnull("right_headid"))
        )
        draft.concurrently(
            *[partial(_update_head_ids, draft, ledger, log) for ledger in LEDGERS]
        )
    return log


def _update_head_ids(draft: Transaction, ledger: Ledger, log: DataFrame) -> None:
    join_keys = ["headid", "_head", "brid"]
    corrections = log.filter(col("ledger") == ledger.name).withColumnRenamed(
        "head_name", "_head"
    )
    if corrections.isEmpty():
        return
    details = draft.read(ledger.detail_table).withColumn(
        "_head", coalesce(ledger.head_name, lit(""))
    )
    joined = lookup_join(
        details, corrections.select(*join_keys, "right_headid"), join_keys
    )
    draft.clear(ledger.detail_table)
    draft.append(
        ledger.detail_table,
        joined.withColumn("headid", coalesce("right_headid", "headid")),
    )


def find_duplicate_details(
    headers: DataFrame, details: DataFrame, ledger: Ledger
) -> DataFrame:
    """Return headers that balance once exact duplicate details are dropped, with the count and amount to remove.

    Duplicates are excluded if the header needs them to balance, or if they explain only part of a discrepancy.
    """
    duplicate_count = col("copies") - 1
    duplicate_totals = (
        details.groupBy(*details.columns)
        .agg(count("*").alias("copies"))
        .groupBy(col(ledger.parent_id).alias("id"))
        .agg(
            total("amount").alias("without_copies"),
            F.sum(duplicate_count).alias("details_removed"),
            total(duplicate_count * col("amount")).alias("amount_removed"),
        )
        .filter(col("details_removed") > 0)
    )
    header_amounts = headers.select("id", col("amount").alias("without_copies"))
    return duplicate_totals.join(header_amounts, header_amounts.columns).select(
        col("id").alias("header_id"), "details_removed", "amount_removed"
    )


def drop_repeated_details(warehouse: Warehouse) -> DataFrame:
    """Remove the duplicates found by `find_duplicate_details` from both ledgers, and return this run's log."""
    with warehouse.change() as draft:
        duplicates_by_ledger = {
            ledger.name: find_duplicate_details(
                draft.read(ledger.header_table), draft.read(ledger.detail_table), ledger
            )
            for ledger in LEDGERS
        }
        log = draft.append(
            REPEATED_DETAIL_LOG, union_with_label("ledger", duplicates_by_ledger)
        )
        draft.concurrently(
            *[partial(_deduplicate_details, draft, ledger, log) for ledger in LEDGERS]
        )
    return log


def _deduplicate_details(draft: Transaction, ledger: Ledger, log: DataFrame) -> None:
    header_ids = log.filter(col("ledger") == ledger.name).select(
        col("header_id").alias(ledger.parent_id)
    )
    if header_ids.isEmpty():
        return
    details = draft.read(ledger.detail_table)
    header_lookup = Lookup(header_ids)
    unaffected = header_lookup.join(details, header_ids.columns, "left_anti")
    deduplicated = header_lookup.join(
        details, header_ids.columns, "left_semi"
    ).distinct()
    draft.clear(ledger.detail_table)
    draft.append(ledger.detail_table, unaffected.unionByName(deduplicated))
