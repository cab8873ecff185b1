"""Control totals, check totals, and reconciliation of staged and posted amounts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, when

from feeledger import rules
from feeledger.functions.amounts import gross_amount, to_money, total
from feeledger.functions.modes import has_mode
from feeledger.operators.blanks import fill_blanks
from feeledger.operators.grouping import aggregate_in_bounded_tasks
from feeledger.posting.headers import (
    GROUPING_COLUMNS,
    aggregate_headers,
    lead_line,
    select_ledger_lines,
    with_header_key,
)
from feeledger.posting.lookups import Lookups
from feeledger.schemas import (
    AMOUNT_COLUMNS,
    FINANCIAL_LEDGER,
    LEDGER_CONTROL_SUMS,
    LEDGERS,
)

CHECK_MEASURES = ("due", "concession", "scholarship")


def control_sum_aggregates(control_sums: Mapping[str, str]) -> list[Column]:
    """Return aggregate expressions for an export format's five control sums. Each is null for empty input."""
    return [
        to_money(F.sum(column)).alias(name) for name, column in control_sums.items()
    ]


def compute_control_totals(
    lines: DataFrame, control_sums: Mapping[str, str] = LEDGER_CONTROL_SUMS
) -> DataFrame:
    """Return the record count and control sums per upload, plus a grand total row with a null `upload_id`."""
    upload_totals = (
        fill_blanks(lines)
        .groupBy("upload_id")
        .agg(count("*").alias("total_records"), *control_sum_aggregates(control_sums))
    )
    grand_total = upload_totals.agg(
        coalesce(F.sum("total_records"), lit(0)).alias("total_records"),
        *control_sum_aggregates({name: name for name in control_sums}),
    )
    return upload_totals.unionByName(grand_total, allowMissingColumns=True)


def classify_check_measure() -> Column:
    """Classify a financial header as a due, concession or scholarship, or null if none applies."""
    mode = col("entrymode")
    side = col("crdr")
    aid_type = col("typeofconcession")
    is_aid = (mode == rules.AID_MODE_NUMBER) & (side == rules.CREDIT)
    return (
        when((mode == rules.DUE_MODE_NUMBER) & (side == rules.DEBIT), "due")
        .when(is_aid & (aid_type == rules.CONCESSION_TYPE), "concession")
        .when(is_aid & (aid_type == rules.SCHOLARSHIP_TYPE), "scholarship")
    )


def posted_check_totals(financial_headers: DataFrame) -> DataFrame:
    """Sum the dues, concessions and scholarships in the financial ledger. A measure with no rows is null."""
    due_and_aid_headers = financial_headers.filter(
        col("entrymode").isin(rules.DUE_MODE_NUMBER, rules.AID_MODE_NUMBER)
    )
    return due_and_aid_headers.agg(
        *[
            to_money(
                F.sum(when(classify_check_measure() == measure, col("amount")))
            ).alias(f"posted_{measure}")
            for measure in CHECK_MEASURES
        ]
    )


def compare_control_to_posted(lines: DataFrame, entry_modes: DataFrame) -> DataFrame:
    """Compare each upload's due, concession and scholarship control totals with the totals it would post."""
    control_totals = (
        lines.groupBy("upload_id")
        .agg(*[total(f"{measure}_amount").alias(measure) for measure in CHECK_MEASURES])
        .unpivot("upload_id", list(CHECK_MEASURES), "measure", "control_total")
    )
    headers = aggregate_headers(
        select_ledger_lines(lines, FINANCIAL_LEDGER), lead_through="entrymode"
    )
    posted_totals = (
        Lookups(entry_modes=entry_modes)
        .with_mode_code(headers)
        .groupBy("upload_id", classify_check_measure().alias("measure"))
        .agg(total("amount").alias("posted_total"), count("*").alias("headers"))
    )
    return (
        control_totals.join(posted_totals, ["upload_id", "measure"], "left")
        .fillna(0, ["posted_total", "headers"])
        .withColumn("gap", to_money(col("control_total") - col("posted_total")))
    )


def reconcile(lines: DataFrame, branches: DataFrame) -> DataFrame:
    """Break down each upload's staged total into posted and dropped amounts, in a single scan.

    A staged amount is posted to a collection or financial header, or dropped because its entry mode is
    unknown or it is in the other ledger's column. A header amount is posted to a detail, or dropped
    because of an unknown branch or a blank fee head.
    """
    aggregates = [
        lead_line(through="branch_name"),
        F.sum("gross").alias("gross"),
        F.sum("amount").alias("amount"),
        total("amount", col("blank_head")).alias("headless"),
    ]
    keyed_lines = with_header_key(lines).withColumns(
        {"gross": gross_amount(), "blank_head": col("f_name") == ""}
    )
    headers = aggregate_in_bounded_tasks(
        keyed_lines,
        GROUPING_COLUMNS,
        lambda df: df.groupBy(*GROUPING_COLUMNS).agg(*aggregates),
    )
    ledger, amount = col("ledger"), col("amount")
    is_routed = ledger.isNotNull()
    is_known_branch = col("branch_known")
    return (
        Lookups(branches)
        .with_branch(headers, col("lead.branch_name"))
        .groupBy("upload_id")
        .agg(
            total("gross").alias("staged_amount"),
            total(amount, ledger == rules.COLLECTION).alias("collection_amount"),
            total(amount, ledger == rules.FINANCIAL).alias("financial_amount"),
            total("gross", ~is_routed).alias("unrouted_amount"),
            total(col("gross") - amount, is_routed).alias("other_family_amount"),
            total(amount, is_routed & ~is_known_branch).alias("unknown_branch_amount"),
            total("headless", is_routed & is_known_branch).alias("blank_head_amount"),
            total(amount - col("headless"), is_routed & is_known_branch).alias(
                "detail_amount"
            ),
        )
    )


def find_unposted_amounts(lines: DataFrame) -> DataFrame:
    """Return amounts not posted to any ledger, grouped by upload, entry mode and column, with the reason."""
    has_unposted_amount = is_unposted = lit(False)
    for ledger in LEDGERS:
        is_outside_ledger = ~has_mode(*ledger.modes)
        has_unposted_amount |= is_outside_ledger & (
            greatest(*map(F.abs, ledger.amounts)) > 0
        )
        is_unposted |= is_outside_ledger & col("amount_column").isin(*ledger.amounts)
    reason = when(has_mode(*rules.POSTED_MODES), "other_family").otherwise("unrouted")
    return (
        lines.fillna("", ["entrymode"])
        .filter(has_unposted_amount)
        .unpivot(
            ["upload_id", "entrymode", "sr_no"],
            list(AMOUNT_COLUMNS),
            "amount_column",
            "amount",
        )
        .filter(is_unposted & (col("amount") != 0))
        .groupBy("upload_id", "entrymode", "amount_column", reason.alias("reason"))
        .agg(
            count("*").alias("lines"),
            total("amount").alias("amount"),
            F.min("sr_no").alias("first_sr_no"),
        )
    )
