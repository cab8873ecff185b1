"""Aggregate staged lines into headers for the collection and financial ledgers.

Both ledgers use the same key columns here. `document` is the receipt number for a collection and
the voucher number for a financial entry. Financial entries have a blank roll number in their key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    lit,
    octet_length,
    sha2,
    struct,
    substring,
    when,
)

from feeledger import rules
from feeledger.functions.amounts import sum_columns, total
from feeledger.functions.modes import concession_type, has_mode
from feeledger.operators.blanks import fill_blanks
from feeledger.operators.grouping import aggregate_in_bounded_tasks
from feeledger.schemas import COLLECTION_LEDGER, FINANCIAL_LEDGER, Ledger

HEADER_KEY = ("ledger", "upload_id", "document", "admno", "rollno", "trandate")

# The header key with its highest-cardinality columns first, so most sort comparisons short-circuit.
GROUPING_COLUMNS = ("admno", "document", "trandate", "upload_id", "rollno", "ledger")

# Omits the columns that are constant within a ledger; partitioning on them would cause an extra shuffle.
_PARTITION_KEY = ("admno", "document", "trandate", "upload_id")

# A header takes its mode, branch, module and years from its lead line: the first in this sort order.
LEAD_SORT_COLUMNS = (
    "sr_no",
    "entrymode",
    "branch_name",
    "f_name",
    "acadyear",
    "financialyear",
)

# The only line columns required to aggregate headers.
AGGREGATION_INPUT_COLUMNS = (
    *GROUPING_COLUMNS,
    *LEAD_SORT_COLUMNS,
    "amount",
    "concession_amount",
    "scholarship_amount",
)


def _build_posting_columns(ledger: Ledger) -> dict[str, Column]:
    return {
        "ledger": lit(ledger.name),
        "document": col(ledger.staged_document),
        "rollno": col("rollno") if "rollno" in ledger.key else lit(""),
        "amount": sum_columns(ledger.amounts),
    }


def select_ledger_lines(lines: DataFrame, ledger: Ledger) -> DataFrame:
    """Filter staged lines to the ledger's entry modes, and add the header key and posting `amount`."""
    return fill_blanks(lines.filter(has_mode(*ledger.modes))).withColumns(
        _build_posting_columns(ledger)
    )


def with_header_key(lines: DataFrame) -> DataFrame:
    """Add the ledger-specific key columns and `amount` to every line; null if its mode matches no ledger."""
    collection_columns = _build_posting_columns(COLLECTION_LEDGER)
    financial_columns = _build_posting_columns(FINANCIAL_LEDGER)
    is_collection = has_mode(*rules.COLLECTION_MODES)
    is_financial = has_mode(*rules.FINANCIAL_MODES)
    return fill_blanks(lines).withColumns(
        {
            name: when(is_collection, collection_columns[name]).when(
                is_financial, financial_columns[name]
            )
            for name in collection_columns
        }
    )


def select_postable_lines(lines: DataFrame) -> DataFrame:
    """Filter to lines that post to either ledger, and add the header key and `amount`."""
    return with_header_key(lines.filter(has_mode(*rules.POSTED_MODES)))


def lead_line(through: str = LEAD_SORT_COLUMNS[-1]) -> Column:
    """Return an aggregate for the group's first line: a `lead` struct of the sort columns up to and including `through`."""
    return F.min(
        struct(*LEAD_SORT_COLUMNS[: LEAD_SORT_COLUMNS.index(through) + 1])
    ).alias("lead")


def aggregate_headers(
    keyed_lines: DataFrame, lead_through: str = LEAD_SORT_COLUMNS[-1]
) -> DataFrame:
    """Aggregate lines to one row per header, with its `lead` line, `amount` and `typeofconcession`."""
    aid_type = concession_type(F.sum("concession_amount"), F.sum("scholarship_amount"))
    aggs = [
        lead_line(lead_through),
        total("amount").alias("amount"),
        aid_type.alias("typeofconcession"),
    ]
    return aggregate_in_bounded_tasks(
        keyed_lines, _PARTITION_KEY, lambda df: df.groupBy(*GROUPING_COLUMNS).agg(*aggs)
    )


def aggregate_fee_heads(
    keyed_lines: DataFrame,
    lead_through: str = LEAD_SORT_COLUMNS[-1],
    **extra_aggs: Column
) -> DataFrame:
    """Aggregate lines to one row per header and fee head, with its `lead` line, `amount` and any `extra_aggs`."""
    aliased_aggs = [expr.alias(name) for name, expr in extra_aggs.items()]
    return keyed_lines.groupBy(*GROUPING_COLUMNS, "f_name").agg(
        lead_line(lead_through), total("amount").alias("amount"), *aliased_aggs
    )


def aggregate_headers_with_heads(
    keyed_lines: DataFrame,
    lead_through: str = LEAD_SORT_COLUMNS[-1],
    **extra_aggs: Column
) -> DataFrame:
    """Aggregate like `aggregate_headers`, adding a `heads` array of `f_name`, `amount` and any `extra_aggs`.

    Lines are pre-aggregated by fee head, so the array has one entry per head regardless of the line count.
    """
    aid_aggs = {
        name: F.sum(name) for name in ("concession_amount", "scholarship_amount")
    }

    def aggregate(df: DataFrame) -> DataFrame:
        return (
            aggregate_fee_heads(df, lead_through, **aid_aggs, **extra_aggs)
            .groupBy(*GROUPING_COLUMNS)
            .agg(
                F.min("lead").alias("lead"),
                total("amount").alias("amount"),
                concession_type(*aid_aggs.values()).alias("typeofconcession"),
                collect_list(struct("f_name", "amount", *extra_aggs)).alias("heads"),
            )
        )

    return aggregate_in_bounded_tasks(keyed_lines, _PARTITION_KEY, aggregate)


def hash_header_key() -> Column:
    """Hash the header key into a `transid` that is deterministic across runs and retries."""
    key_columns = [col(name).cast("string") for name in HEADER_KEY]
    lengths = [octet_length(name).cast("string") for name in ("document", "admno")]
    return substring(sha2(concat_ws("|", *lengths, *key_columns), 256), 1, 32)
