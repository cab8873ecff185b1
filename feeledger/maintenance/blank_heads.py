"""Backfill detail rows that were dropped for a blank fee head, once clerks have entered a correction."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, max_by, when

from feeledger.functions.amounts import to_money, total
from feeledger.operators.joins import Lookup, lookup_join
from feeledger.posting.headers import (
    GROUPING_COLUMNS,
    HEADER_KEY,
    AGGREGATION_INPUT_COLUMNS,
    aggregate_headers_with_heads,
    select_postable_lines,
    hash_header_key,
)
from feeledger.posting.ledgers import build_details, select_ledger_columns
from feeledger.posting.lookups import UNKNOWN_BRANCH_ID, Lookups, build_head_lookup
from feeledger.posting.masters import sync_fee_types
from feeledger.schemas import LEDGERS, Ledger
from feeledger.sources.scratch import materialize
from feeledger.sources.warehouse import Transaction, Warehouse

CORRECTIONS_TABLE = "head_corrections"
CORRECTED_DETAILS_TABLE = "corrected_details"

_LINE_KEY = ("upload_id", "sr_no")
_DETAIL_KEY = ("id", "f_name")


def correct_heads(lines_df: DataFrame, corrections_df: DataFrame) -> DataFrame:
    """Return all lines, filling each blank fee head from its latest correction and adding a `corrected` flag.

    `corrections_df` has `correction_id`, `upload_id`, `sr_no` and `f_name`. A blank `f_name` reverts earlier corrections.
    """
    fee_head = col("f_name")
    latest_df = corrections_df.groupBy(*_LINE_KEY).agg(
        max_by(fee_head, "correction_id").alias("f_name")
    )
    blank_df = lookup_join(
        lines_df.filter(fee_head.isNull() | (fee_head == "")).drop("f_name"),
        materialize(latest_df, "heads"),
        _LINE_KEY,
    )
    non_blank_df = lines_df.filter(fee_head != "").withColumn("corrected", lit(False))
    return non_blank_df.unionByName(
        blank_df.withColumn("corrected", fee_head.isNotNull() & (fee_head != ""))
    )


def repost_blank_heads(
    warehouse: Warehouse, lines_df: DataFrame, corrections_df: DataFrame
) -> DataFrame:
    """Apply fee head corrections to posted details and return the details that include corrected lines.

    `lines_df` must contain every staged line that was posted. Headers, and details never affected by a
    correction, are unchanged. Corrections accumulate across runs, so they can arrive in batches, be
    replayed or revert earlier ones. Fee types and details are committed in the same transaction.
    """
    with warehouse.change() as draft:
        incoming_df = corrections_df.select("correction_id", *_LINE_KEY, "f_name")
        draft.append(
            CORRECTIONS_TABLE,
            (
                incoming_df.subtract(draft.read(CORRECTIONS_TABLE))
                if draft.has(CORRECTIONS_TABLE)
                else incoming_df
            ),
        )
        corrected_df = correct_heads(lines_df, draft.read(CORRECTIONS_TABLE))
        lookups = Lookups.of(draft)
        previous_report_df = (
            draft.read(CORRECTED_DETAILS_TABLE)
            if draft.has(CORRECTED_DETAILS_TABLE)
            else None
        )
        affected_headers_df, _ = draft.concurrently(
            partial(
                _find_affected_headers,
                select_postable_lines(corrected_df),
                previous_report_df,
                lookups,
            ),
            partial(sync_fee_types, draft, corrected_df, lookups),
        )
        head_lookup = build_head_lookup(draft.read("feetypes"))
        steps = [
            partial(
                _repost_details,
                draft,
                ledger,
                affected_headers_df,
                previous_report_df,
                lookups,
                head_lookup,
            )
            for ledger in LEDGERS
        ]
        report_df = reduce(DataFrame.union, draft.concurrently(*steps))
        draft.adopt(CORRECTED_DETAILS_TABLE, report_df.schema)
        return draft.append(CORRECTED_DETAILS_TABLE, report_df)


def _find_affected_headers(
    keyed: DataFrame, earlier: DataFrame | None, lookups: Lookups
) -> DataFrame:
    """Return headers with a currently or previously corrected line, including all their fee heads.

    Only the lines that belong to these headers are aggregated.
    """
    is_corrected = col("corrected")
    keys_df = keyed.filter(is_corrected).select(*GROUPING_COLUMNS)
    keys_df = materialize(
        (
            keys_df
            if earlier is None
            else keys_df.union(earlier.select(*GROUPING_COLUMNS))
        ).distinct(),
        "keys",
    )
    affected_lines_df = lookup_join(
        keyed.select(*AGGREGATION_INPUT_COLUMNS, is_corrected),
        keys_df,
        GROUPING_COLUMNS,
        "left_semi",
    )
    totals_df = aggregate_headers_with_heads(
        materialize(affected_lines_df, "affected-lines"),
        lead_through="branch_name",
        lines=count_if(is_corrected),
        added_amount=total("amount", is_corrected),
    )
    headers_df = lookups.with_branch(totals_df, col("lead.branch_name")).withColumn(
        "transid", hash_header_key()
    )
    matched_branch_id = when(col("branch_known"), col("brid")).alias("listed_as")
    return materialize(
        headers_df.select(*HEADER_KEY, "transid", matched_branch_id, "heads"), "headers"
    )


def _repost_details(
    draft: Transaction,
    ledger: Ledger,
    parents: DataFrame,
    earlier: DataFrame | None,
    lookups: Lookups,
    heads: Lookup,
) -> DataFrame:
    in_ledger = col("ledger") == ledger.name
    crdr_columns = ["crdr"] if "crdr" in ledger.header_columns else []
    headers_df = draft.read(ledger.header_table).select(
        "transid", "id", "brid", *crdr_columns, col("amount").alias("whole")
    )
    # A real branch may have the same id as the unknown-branch sentinel.
    is_known_branch = (col("brid") != UNKNOWN_BRANCH_ID) | (
        col("listed_as") == UNKNOWN_BRANCH_ID
    )
    affected_headers_df = lookup_join(
        headers_df, parents.filter(in_ledger), ["transid"], "inner"
    ).withColumn("branch_known", is_known_branch)
    expected_df = materialize(
        build_details(affected_headers_df, lookups, heads), "details"
    )

    corrected_df = expected_df.filter(col("lines") > 0)
    affected_keys_df = corrected_df.select(*_DETAIL_KEY)
    if earlier is not None:
        affected_keys_df = affected_keys_df.union(
            earlier.filter(in_ledger).select("id", "head_name")
        ).distinct()
    _replace_details(draft, ledger, Lookup(affected_keys_df), expected_df)

    details_df = draft.read(ledger.detail_table).select(
        col(ledger.parent_id).alias("id"), "amount"
    )
    details_df = lookup_join(details_df, corrected_df.select("id"), ["id"], "left_semi")
    return corrected_df.join(
        details_df.groupBy("id").agg(total("amount").alias("sum")), "id"
    ).select(
        "id",
        *HEADER_KEY,
        col("f_name").alias("head_name"),
        *("headid", "moduleid", "brid", "lines", "added_amount", "amount"),
        to_money(col("whole") - col("sum")).alias("header_gap"),
    )


def _replace_details(
    draft: Transaction, ledger: Ledger, affected_keys: Lookup, expected_df: DataFrame
) -> None:
    """Sync the details for `affected_keys` with `expected_df`. The table is rewritten only for updates or deletes."""
    key_columns = [ledger.parent_id, ledger.head_name]
    compare_columns = [*_DETAIL_KEY, "amount"]
    details_df = draft.read(ledger.detail_table)
    expected_df = affected_keys.join(expected_df, _DETAIL_KEY, "left_semi")
    existing_df = (
        affected_keys.named(*key_columns)
        .join(details_df, key_columns, "left_semi")
        .select(*key_columns, "amount")
        .toDF(*compare_columns)
    )
    existing_df = materialize(existing_df, "stored-details")
    outdated_df = materialize(
        existing_df.join(expected_df, compare_columns, "left_anti").toDF(
            *key_columns, "amount"
        ),
        "outdated-details",
    )
    if not outdated_df.isEmpty():
        draft.clear(ledger.detail_table)
        draft.append(
            ledger.detail_table,
            lookup_join(details_df, outdated_df, outdated_df.columns, "left_anti"),
        )
    inserts_df = expected_df.join(
        existing_df, compare_columns, "left_anti"
    ).withColumnRenamed("id", ledger.parent_id)
    draft.append(
        ledger.detail_table,
        select_ledger_columns(
            inserts_df, ledger, ledger.parent_id, "upload_id", *ledger.detail_columns
        ),
    )
