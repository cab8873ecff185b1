"""Accounting reports over the posted ledgers. `tables` maps ledger table names to DataFrames."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    nullif,
    unix_date,
)

from feeledger import rules
from feeledger.functions.amounts import to_money, total
from feeledger.functions.dates import month_start
from feeledger.operators.joins import lookup_join, salted_join
from feeledger.operators.running import sum_before, with_running_aggregates
from feeledger.operators.stack import union_with_label
from feeledger.operators.subtotals import with_subtotals
from feeledger.schemas import COLLECTION_LEDGER, FINANCIAL_LEDGER, Ledger

SAMPLE_INTERVAL = Decimal("1000000.00")
SAMPLE_START = Decimal("500000.00")


def day_book(collections: DataFrame, branches: DataFrame) -> DataFrame:
    """Return each branch's daily collections and reversals, with month-to-date and rolling 30-day totals."""
    is_ordinary = col("inactive").eqNullSafe(0)
    is_reversal = col("inactive").eqNullSafe(1)
    mtd_window = Window.partitionBy("brid", month_start("paiddate")).orderBy("paiddate")
    rolling_window = (
        Window.partitionBy("brid").orderBy(unix_date("paiddate")).rangeBetween(-29, 0)
    )
    metrics = {
        "headers": count("*"),
        "ordinary_amount": total("amount", is_ordinary),
        "reversal_amount": total("amount", is_reversal),
        "other_amount": total("amount", ~is_ordinary & ~is_reversal),
        "day_amount": total("amount"),
    }
    daily_totals = (
        collections.groupBy("brid", "paiddate")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .withColumn("last_30_days", to_money(F.sum("day_amount").over(rolling_window)))
        .withColumn("month_to_date", to_money(F.sum("day_amount").over(mtd_window)))
    )
    branch_names = branches.select(col("id").alias("brid"), "branch_name")
    return lookup_join(daily_totals, branch_names, ["brid"]).select(
        "brid", "paiddate", "branch_name", *metrics, "month_to_date", "last_30_days"
    )


def trial_balance(
    financialtran: DataFrame, financialtrandetail: DataFrame
) -> DataFrame:
    """Return the financial ledger's debits and credits by year, branch and module, with subtotals."""
    rollup_cols = ("acadyear", "brid", "moduleid")
    is_debit = col("crcd").eqNullSafe(rules.DEBIT)
    is_credit = col("crcd").eqNullSafe(rules.CREDIT)
    totals_by_side = (
        financialtrandetail.groupBy(
            col("financialtranid").alias("id"), "brid", "moduleid", "crcd"
        )
        .agg(count("*").alias("details"), total("amount").alias("amount"))
        .join(financialtran.select("id", "acadyear"), "id", "left")
        .fillna("", ["acadyear"])
        .groupBy(*rollup_cols, "crcd")
        .agg(F.sum("details").alias("details"), total("amount").alias("amount"))
    )
    return with_subtotals(
        totals_by_side,
        rollup_cols,
        F.sum("details").alias("details"),
        total("amount", is_debit).alias("debit"),
        total("amount", is_credit).alias("credit"),
        total("amount", ~is_debit & ~is_credit).alias("unclassified"),
    ).withColumn("balance", to_money(col("debit") - col("credit")))


def demand_and_collection(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return billed, waived and collected amounts and account counts per year, branch and fee head."""

    def join_details_to_headers(ledger: Ledger, side: Column) -> DataFrame:
        headers = tables[ledger.header_table].select(
            "id", "admno", col(ledger.year).alias("acadyear")
        )
        details = tables[ledger.detail_table].select(
            col(ledger.parent_id).alias("id"),
            "brid",
            col(ledger.head_name).alias("head_name"),
            side.alias("side"),
            "amount",
        )
        return salted_join(details, headers, ["id"], "inner")

    details = union_with_label(
        "ledger",
        {
            rules.FINANCIAL: join_details_to_headers(FINANCIAL_LEDGER, col("crcd")),
            rules.COLLECTION: join_details_to_headers(COLLECTION_LEDGER, lit("")),
        },
    )
    demand = total("amount", col("side") == rules.DEBIT)
    relief = total("amount", col("side") == rules.CREDIT)
    collected = total("amount", col("ledger") == rules.COLLECTION)
    return (
        details.fillna("")
        .groupBy("acadyear", "brid", "head_name")
        .agg(
            demand.alias("demand"),
            relief.alias("relief"),
            collected.alias("collected"),
            to_money(demand - relief - collected).alias("remaining"),
            count_distinct(nullif("admno", lit(""))).alias("accounts"),
        )
    )


def with_detail_totals(tables: Mapping[str, DataFrame], ledger: Ledger) -> DataFrame:
    """Return a ledger's headers with their detail row count (`details`) and total (`detail_amount`)."""
    detail_totals = (
        tables[ledger.detail_table]
        .groupBy(col(ledger.parent_id).alias("id"))
        .agg(count("*").alias("details"), total("amount").alias("detail_amount"))
    )
    return (
        tables[ledger.header_table]
        .join(detail_totals, "id", "left")
        .fillna(0, ["details", "detail_amount"])
    )


def monthly_postings(
    tables: Mapping[str, DataFrame], ledger: Ledger, id_watermark: int
) -> DataFrame:
    """Summarize a ledger's headers and details by branch and month. Header ids above `id_watermark` count as new."""
    return (
        with_detail_totals(tables, ledger)
        .groupBy("brid", month_start(ledger.date).alias("month_start"))
        .agg(
            count("*").alias("headers"),
            count_if(col("id") > id_watermark).alias("new_headers"),
            total("amount").alias("amount"),
            F.sum("details").alias("details"),
            total("detail_amount").alias("detail_amount"),
        )
    )


def monetary_unit_sample(
    collections: DataFrame,
    interval: Decimal = SAMPLE_INTERVAL,
    start: Decimal = SAMPLE_START,
) -> DataFrame:
    """Select an audit sample of the headers containing every `interval`-th monetary unit, accumulated in id order."""
    if not 0 < start <= interval:
        raise ValueError("the start must lie above 0 and within the first interval")

    def count_sample_points(running_total_col: str) -> Column:
        return call_function(
            "div", col(running_total_col) + (interval - start), lit(interval)
        )

    abs_amount = F.abs("amount")
    headers = collections.select("id", "admno", "paiddate", "amount")
    return (
        with_running_aggregates(headers, [], ["id"], before=sum_before(abs_amount))
        .withColumn("running_total", to_money(col("before") + abs_amount))
        .withColumn(
            "hits", count_sample_points("running_total") - count_sample_points("before")
        )
        .filter(col("hits") > 0)
        .drop("before")
    )
