"""Backfill the branch id and details of postings whose branch was unknown when they were posted."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feeledger.functions.modes import has_mode
from feeledger.maintenance.names import correct_branches
from feeledger.operators.blanks import fill_blanks
from feeledger.operators.joins import lookup_join
from feeledger.posting.headers import (
    HEADER_KEY,
    AGGREGATION_INPUT_COLUMNS,
    aggregate_headers_with_heads,
    select_ledger_lines,
    hash_header_key,
)
from feeledger.posting.ledgers import append_details, build_headers
from feeledger.posting.lookups import UNKNOWN_BRANCH_ID, Lookups, build_head_lookup
from feeledger.posting.masters import sync_fee_categories, sync_fee_types
from feeledger.reports.books import with_detail_totals
from feeledger.schemas import LEDGERS, Ledger
from feeledger.sources.scratch import materialize, scratch_scope
from feeledger.sources.warehouse import Transaction, Warehouse

REPOST_LOG = "repost_log"


def repost_unknown_branches(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Backfill `brid` and details for headers whose branch can now be resolved, and return this run's log.

    `lines` are the staged lines of complete, previously posted uploads. A branch resolves if it has
    since been added to the master table, or if its name is corrected in `lines`. Headers keep their
    ids and amounts. The masters, both ledgers and the log are committed atomically.
    """
    with warehouse.change() as draft:
        lookups = Lookups.of(draft)
        sync_fee_types(draft, lines, lookups)
        if draft.has("feecategory"):
            sync_fee_categories(draft, lines, lookups)
        logs = draft.concurrently(
            *[
                partial(_repost_ledger, draft, ledger, lines, lookups)
                for ledger in LEDGERS
            ]
        )
        return draft.append(REPOST_LOG, reduce(DataFrame.union, logs))


def repost_misspelt_branches(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Fuzzy-match unknown branch names to known ones, then run `repost_unknown_branches`."""
    with scratch_scope(warehouse.spark):
        return repost_unknown_branches(
            warehouse, correct_branches(lines, warehouse.read("branches"))
        )


def _repost_ledger(
    draft: Transaction, ledger: Ledger, lines: DataFrame, lookups: Lookups
) -> DataFrame:
    is_unknown_branch = col("brid") == UNKNOWN_BRANCH_ID
    unresolved_headers = draft.read(ledger.header_table).filter(is_unknown_branch)
    # A real branch may have the same id as UNKNOWN_BRANCH_ID, but its headers will already have details.
    ids_with_details = (
        draft.read(ledger.detail_table)
        .filter(is_unknown_branch)
        .select(col(ledger.parent_id).alias("id"))
        .distinct()
    )
    pending_headers = materialize(
        unresolved_headers.join(ids_with_details, "id", "left_anti"), "waiting-headers"
    )

    pending_lines = select_ledger_lines(
        _filter_lines_by_headers(pending_headers, lines, ledger), ledger
    ).select(*AGGREGATION_INPUT_COLUMNS)
    totals = aggregate_headers_with_heads(materialize(pending_lines, "waiting-lines"))
    rebuilt_headers = build_headers(totals, lookups).filter("branch_known")
    header_ids = pending_headers.select("transid", "id")
    resolved_headers = materialize(
        rebuilt_headers.withColumn("transid", hash_header_key()).join(
            header_ids, "transid"
        ),
        "placed-headers",
    )

    details = append_details(
        draft,
        ledger,
        resolved_headers,
        lookups,
        build_head_lookup(draft.read("feetypes")),
    )
    if not resolved_headers.filter(~is_unknown_branch).isEmpty():
        updated_headers = unresolved_headers.drop("brid").join(
            resolved_headers.select("id", "brid"), "id", "left"
        )
        draft.delete(ledger.header_table, is_unknown_branch)
        draft.append(
            ledger.header_table, updated_headers.fillna(UNKNOWN_BRANCH_ID, ["brid"])
        )
    return (
        with_detail_totals(
            {ledger.header_table: resolved_headers, ledger.detail_table: details},
            ledger,
        )
        .filter(~is_unknown_branch | (col("details") > 0))
        .select(*HEADER_KEY, "id", "brid", "amount", "details", "detail_amount")
    )


def _filter_lines_by_headers(
    headers: DataFrame, lines: DataFrame, ledger: Ledger
) -> DataFrame:
    """Return the lines that match a stored header on document, student and date, so only those are aggregated."""
    documents = headers.select(ledger.document, "admno", ledger.date).distinct()
    join_keys = [ledger.staged_document, "admno", "trandate"]
    return lookup_join(
        fill_blanks(lines.filter(has_mode(*ledger.modes))),
        documents.toDF(*join_keys),
        join_keys,
        "left_semi",
    )
