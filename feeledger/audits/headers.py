"""Checks for issues masked by header aggregation: merged vouchers, inconsistent lines and dropped details."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    inline,
    isnull,
    sort_array,
    struct,
    when,
)

from feeledger import rules
from feeledger.functions.amounts import to_money, total
from feeledger.functions.modes import has_mode
from feeledger.operators.blanks import fill_blanks
from feeledger.operators.grouping import aggregate_in_bounded_tasks
from feeledger.operators.joins import lookup_join
from feeledger.posting.headers import (
    GROUPING_COLUMNS,
    HEADER_KEY,
    aggregate_headers_with_heads,
    select_ledger_lines,
    select_postable_lines,
)
from feeledger.posting.lookups import Lookups
from feeledger.schemas import COLLECTION_LEDGER
from feeledger.sources.scratch import materialize


def find_missing_receipts(lines: DataFrame) -> DataFrame:
    """Return collection headers with no receipt number, and the number of vouchers merged into each."""
    return (
        select_ledger_lines(
            lines.filter(isnull("receiptid") | (col("receiptid") == "")),
            COLLECTION_LEDGER,
        )
        .groupBy("upload_id", "admno", "rollno", "trandate")
        .agg(
            F.min("sr_no").alias("first_sr_no"),
            count("*").alias("lines"),
            count_distinct("voucherno").alias("vouchers"),
            total("amount").alias("amount"),
        )
    )


def find_dropped_details(lines: DataFrame, branches: DataFrame) -> DataFrame:
    """Return fee heads that contribute to a header total but produce no detail row, with the reason."""
    is_unknown_branch = ~col("branch_known")
    is_blank_head = col("f_name") == ""
    headers = aggregate_headers_with_heads(
        select_postable_lines(lines),
        "branch_name",
        lines=count("*"),
        first_sr_no=F.min("sr_no"),
    )
    reason = when(is_unknown_branch, "unknown_branch").otherwise("blank_head")
    return (
        Lookups(branches)
        .with_branch(headers, col("lead.branch_name"))
        .select(*HEADER_KEY, "branch_known", "lead.branch_name", inline("heads"))
        .filter(is_unknown_branch | is_blank_head)
        .select(
            *HEADER_KEY,
            "f_name",
            reason.alias("reason"),
            "branch_name",
            "lines",
            "first_sr_no",
            "amount",
        )
    )


def find_inconsistent_headers(lines: DataFrame) -> DataFrame:
    """Return headers whose lines differ in entry mode, branch, academic year or voucher.

    Inconsistent headers are identified first, so the expensive distinct counts run only on their lines.
    """
    distinct_count_columns = {
        "branch_count": "branch_name",
        "year_count": "acadyear",
        "voucher_count": "voucherno",
    }
    keyed_lines = select_postable_lines(lines)
    attributes = struct("entrymode", *distinct_count_columns.values())

    def find_inconsistent_keys(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*GROUPING_COLUMNS)
            .agg((F.min(attributes) != F.max(attributes)).alias("mixed"))
            .filter("mixed")
        )

    def summarize_headers(df: DataFrame) -> DataFrame:
        return df.groupBy(*HEADER_KEY).agg(
            sort_array(collect_set("entrymode")).alias("modes"),
            *[
                count_distinct(column).alias(name)
                for name, column in distinct_count_columns.items()
            ],
            count("*").alias("lines"),
        )

    inconsistent_keys = materialize(
        aggregate_in_bounded_tasks(
            keyed_lines, GROUPING_COLUMNS, find_inconsistent_keys
        ),
        "mixed-headers",
    )
    affected_lines = lookup_join(
        keyed_lines.select(
            *GROUPING_COLUMNS, "entrymode", *distinct_count_columns.values()
        ),
        inconsistent_keys,
        GROUPING_COLUMNS,
        "left_semi",
    )
    return aggregate_in_bounded_tasks(
        materialize(affected_lines, "mixed-lines"), GROUPING_COLUMNS, summarize_headers
    )


def unbalanced_transfers(lines: DataFrame) -> DataFrame:
    """Return transfer vouchers whose outgoing and incoming legs do not net to zero."""
    amount = col("fund_transfer_amount")
    outflow = total(-amount, amount < 0)
    inflow = total(amount, amount > 0)
    return (
        fill_blanks(lines.filter(has_mode(rules.TRANSFER_MODE)))
        .groupBy("upload_id", "voucherno", "trandate")
        .agg(
            outflow.alias("moved_out"),
            inflow.alias("moved_in"),
            to_money(inflow - outflow).alias("difference"),
            count("*").alias("lines"),
            count_distinct("admno").alias("accounts"),
        )
        .filter(col("difference") != 0)
    )
