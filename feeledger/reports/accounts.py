"""Accounts receivable reports: statements, year-end balances, payment allocation and ageing.

Lines may be heavily skewed towards one account. A window therefore spans a whole account only after
its lines are aggregated to one row per day or year, or a count shows that the account is small.
"""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    isnotnull,
    lead,
    least,
    lit,
    posexplode,
    row_number,
    when,
)

from feeledger.functions.amounts import (
    sum_columns,
    debit_and_credit,
    to_money,
    net_amount,
    share,
    total,
)
from feeledger.operators.blanks import fill_blanks
from feeledger.operators.running import (
    SMALL_RANGE_ROWS,
    sum_before,
    with_skew_aware_running_aggregates,
)

TOP_DEBTORS = 10

# Ageing bands as inclusive (min_days, max_days) ranges.
AGE_BANDS = {
    "days_0_30": (0, 30),
    "days_31_90": (31, 90),
    "days_91_365": (91, 365),
    "days_over_365": (366, None),
}


def _with_net_amount(lines: DataFrame) -> DataFrame:
    return fill_blanks(lines).withColumn("net", net_amount())


def _aggregate_daily_movements(lines: DataFrame) -> DataFrame:
    return (
        _with_net_amount(lines)
        .groupBy("admno", "trandate")
        .agg(*debit_and_credit(col("net")))
    )


def build_account_statements(lines: DataFrame) -> DataFrame:
    """Return each account's entries, numbered chronologically, with a running balance."""
    order_cols = ("trandate", "voucherno", "entrymode")
    movement = col("debit") - col("credit")
    entries = (
        _with_net_amount(lines)
        .groupBy("admno", *order_cols)
        .agg(*debit_and_credit(col("net")))
    )
    running_aggs = {
        "entries": sum_before(lit(1)),
        "brought_forward": sum_before(movement),
    }
    return with_skew_aware_running_aggregates(
        entries,
        fill_blanks(lines),
        ["admno"],
        order_cols,
        SMALL_RANGE_ROWS,
        **running_aggs,
    ).select(
        "admno",
        *order_cols,
        (col("entries") + 1).alias("entry_no"),
        "debit",
        "credit",
        to_money(col("brought_forward") + movement).alias("balance"),
    )


def year_end_balances(lines: DataFrame) -> DataFrame:
    """Return the opening balance, movements by type and closing balance per account and academic year."""
    reductions = sum_columns(
        ["concession_amount", "scholarship_amount", "write_off_amount"]
    ) - col("rev_concession_amount")
    movement = col("charged") + col("refunded") - col("reduced") - col("collected")
    return (
        fill_blanks(lines)
        .groupBy("admno", "acadyear")
        .agg(
            total("due_amount").alias("charged"),
            total(reductions).alias("reduced"),
            total(
                sum_columns(["paid_amount", "adjusted_amount", "fund_transfer_amount"])
            ).alias("collected"),
            total("refund_amount").alias("refunded"),
        )
        .withColumn(
            "closing",
            to_money(
                F.sum(movement).over(Window.partitionBy("admno").orderBy("acadyear"))
            ),
        )
        .withColumn("opening", to_money(col("closing") - movement))
        .select(
            "admno",
            "acadyear",
            "opening",
            "charged",
            "reduced",
            "collected",
            "refunded",
            "closing",
        )
    )


def allocate_payments(lines: DataFrame) -> DataFrame:
    """Allocate each account's daily credits to its daily debits in FIFO order.

    Cumulative debit and credit totals form one sorted sequence of boundaries. Each interval between
    adjacent boundaries matches the earliest debit and the earliest credit whose cumulative totals
    cover it. This avoids joining debits to credits.
    """
    date_window = Window.partitionBy("admno").orderBy("trandate")
    sides = ("debit", "credit")
    boundaries = (
        _aggregate_daily_movements(lines)
        .withColumns(
            {
                side: when(col(side) > 0, to_money(F.sum(side).over(date_window)))
                for side in sides
            }
        )
        .select("admno", "trandate", posexplode(array(*sides)).alias("side", "end"))
        .filter(isnotnull("end"))
    )
    descending_window = Window.partitionBy("admno").orderBy(col("end").desc())
    is_debit = col("side") == sides.index("debit")
    date = col("trandate")
    return (
        boundaries.select(
            "admno",
            F.min(when(is_debit, date)).over(descending_window).alias("debit_date"),
            F.min(when(~is_debit, date)).over(descending_window).alias("credit_date"),
            to_money(col("end") - lead("end", default=0).over(descending_window)).alias(
                "amount"
            ),
        )
        .withColumn("days", datediff("credit_date", "debit_date"))
        .filter((col("amount") > 0) & isnotnull("days"))
    )


def age_receivables(lines: DataFrame, as_of: datetime.date) -> DataFrame:
    """Return each debtor's outstanding charges by age band as of a date. Credits settle the oldest first."""
    account_window = Window.partitionBy("admno")
    cumulative_unpaid = F.sum("debit").over(account_window.orderBy("trandate")) - F.sum(
        "credit"
    ).over(account_window)
    age = datediff(lit(as_of), "trandate")
    band_totals = [
        total(
            "open",
            age >= min_days if max_days is None else age.between(min_days, max_days),
        ).alias(name)
        for name, (min_days, max_days) in AGE_BANDS.items()
    ]
    return (
        _aggregate_daily_movements(lines.filter(col("trandate") <= as_of))
        .withColumn("open", least("debit", to_money(cumulative_unpaid)))
        .filter(col("open") > 0)
        .groupBy("admno")
        .agg(
            total("open").alias("outstanding"),
            *band_totals,
            F.min("trandate").alias("oldest_open"),
        )
    )


def top_debtors(lines: DataFrame, top_n: int = TOP_DEBTORS) -> DataFrame:
    """Return the `top_n` debtors per branch and academic year, with their share of the group's debt.

    The ranking is computed separately from the totals so that Spark applies the limit before the shuffle.
    """
    group_cols = ["branch_name", "acadyear"]
    debtors = (
        _with_net_amount(lines)
        .groupBy(*group_cols, "admno")
        .agg(total("net").alias("owed"))
        .filter(col("owed") > 0)
    )
    rank = row_number().over(
        Window.partitionBy(*group_cols).orderBy(col("owed").desc(), "admno")
    )
    return (
        debtors.withColumn("place", rank)
        .filter(col("place") <= top_n)
        .join(
            debtors.groupBy(*group_cols).agg(F.sum("owed").alias("all_owed")),
            group_cols,
        )
        .select(
            *group_cols,
            "place",
            "admno",
            "owed",
            share(col("owed"), col("all_owed")).alias("share"),
        )
    )
