"""Checks for receipt number collisions, duplicate payments and reversals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    datediff,
    isnull,
    lit,
    replace,
    struct,
    when,
)

from feeledger import rules
from feeledger.functions.amounts import collection_amount, total
from feeledger.functions.fields import looks_rounded
from feeledger.functions.modes import has_mode
from feeledger.operators.blanks import fill_blanks
from feeledger.operators.joins import lookup_join
from feeledger.operators.running import max_before, with_running_aggregates
from feeledger.sources.scratch import materialize

DUPLICATE_WITHIN_DAYS = 3

_RECEIPTED_MODES = rules.ORDINARY_MODES + rules.REVERSAL_MODES


def find_receipt_collisions(lines: DataFrame) -> DataFrame:
    """Return receipt numbers shared by multiple accounts, excluding transfers, where sharing is expected."""
    receipt_lines = fill_blanks(
        lines.filter(has_mode(*_RECEIPTED_MODES) & (col("receiptid") != ""))
    )
    shared_receipts = (
        receipt_lines.groupBy("receiptid")
        .agg((F.min("admno") < F.max("admno")).alias("shared"))
        .filter("shared")
    )
    return (
        lookup_join(
            receipt_lines,
            materialize(shared_receipts, "shared-receipts"),
            ["receiptid"],
            "left_semi",
        )
        .groupBy("receiptid")
        .agg(
            count_distinct("admno").alias("accounts"),
            count_distinct("voucherno").alias("vouchers"),
            F.min("trandate").alias("first_date"),
            F.max("trandate").alias("last_date"),
            total(collection_amount()).alias("amount"),
        )
        .withColumn("looks_rounded", looks_rounded(col("receiptid")))
    )


def find_duplicate_payments(
    lines: DataFrame, within_days: int = DUPLICATE_WITHIN_DAYS
) -> DataFrame:
    """Return payments that repeat the same student and amount within `within_days` under a different receipt.

    A receipt that is resent unchanged in another upload counts only once.
    """
    is_individual_account = ~col("admno").isin("", rules.POOLED_ACCOUNT)
    payments = (
        lines.filter(
            has_mode("RCPT") & (col("receiptid") != "") & is_individual_account
        )
        .groupBy("admno", "receiptid", "trandate", "upload_id")
        .agg(total("paid_amount").alias("amount"))
        .filter(col("amount") > 0)
        .drop("upload_id")
        .distinct()
    )
    sort_columns = ("amount", "trandate", "receiptid")
    return (
        with_running_aggregates(
            payments, ["admno"], sort_columns, earlier=max_before(struct(*sort_columns))
        )
        .filter(col("earlier.amount") == col("amount"))
        .select(
            *payments.columns,
            col("earlier.receiptid").alias("earlier_receiptid"),
            col("earlier.trandate").alias("earlier_date"),
        )
        .filter(col("earlier_receiptid") != col("receiptid"))
        .filter(datediff("trandate", "earlier_date") <= within_days)
    )


def match_reversals(lines: DataFrame) -> DataFrame:
    """Match each reversal to the latest entry it can reverse, and report whether they net to zero.

    This is an as-of join implemented as a window over daily totals, so even a heavily reused receipt
    number puts at most two rows per date in a window partition.
    """
    is_reversal = has_mode(*rules.REVERSAL_MODES)
    is_reversible = has_mode(*rules.ORDINARY_MODES) & (col("receiptid") != "")
    entries = (
        fill_blanks(lines.filter(is_reversal | is_reversible))
        .groupBy("entrymode", "receiptid", "admno", "trandate")
        .agg(total(collection_amount()).alias("amount"))
    )
    as_of_window = Window.partitionBy(
        "admno", "receiptid", replace("entrymode", lit("REV"))
    ).orderBy("trandate")
    original = F.max(when(~is_reversal, struct("trandate", "amount"))).over(
        as_of_window
    )
    outcome = (
        when(isnull("original"), "unmatched")
        .when(col("amount") + col("original.amount") == 0, "cancels")
        .otherwise("differs")
    )
    return (
        entries.withColumn("original", original)
        .filter(is_reversal)
        .select(
            *entries.columns,
            col("original.trandate").alias("original_date"),
            col("original.amount").alias("original_amount"),
            outcome.alias("outcome"),
        )
    )
