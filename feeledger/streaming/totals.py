"""Incremental aggregates over a stream of staged lines.

The target table is the only state. Each micro-batch is aggregated to the table's schema and upserted
into it, so there is no watermark and late-arriving lines are always counted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, max_by, to_date, when
from pyspark.sql.streaming import StreamingQuery

from feeledger import rules
from feeledger.functions.amounts import collection_amount, to_money, net_amount, total
from feeledger.functions.dates import quarter_label
from feeledger.functions.modes import has_mode
from feeledger.operators.blanks import fill_blanks
from feeledger.operators.upsert import MergedTable, upsert
from feeledger.sources.warehouse import Transaction, Warehouse
from feeledger.streaming.runs import publish_each_batch

DAILY_COLLECTIONS = "daily_collections"
STUDENT_BALANCES = "student_balances"
LATE_THRESHOLD_DAYS = 45


def track_daily_collections(
    lines: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain daily collection totals per branch, including the portion that arrived late."""
    is_late = datediff(to_date("uploaded_at"), "trandate") > LATE_THRESHOLD_DAYS
    collections_df = fill_blanks(
        lines.filter(has_mode(*rules.COLLECTION_MODES))
    ).select(
        "branch_name",
        "trandate",
        lit(1).alias("lines"),
        collection_amount().alias("amount"),
        is_late.cast("int").alias("late_lines"),
        when(is_late, collection_amount()).alias("late_amount"),
    )

    def upsert_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        upsert(
            transaction,
            DAILY_COLLECTIONS,
            batch_df,
            _aggregate_by_day,
            quarter_label("trandate"),
        )

    return publish_each_batch(
        collections_df, warehouse, DAILY_COLLECTIONS, upsert_batch, trigger_interval
    )


def _aggregate_by_day(bookings: DataFrame) -> DataFrame:
    return bookings.groupBy("branch_name", "trandate").agg(
        F.sum("lines").alias("lines"),
        total("amount").alias("amount"),
        F.sum("late_lines").alias("late_lines"),
        total("late_amount").alias("late_amount"),
    )


def track_student_balances(
    lines: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain each account's balance and the date and amount of its latest payment."""
    is_payment = has_mode("RCPT") & (col("paid_amount") > 0)
    balance_changes_df = fill_blanks(lines).select(
        "admno",
        lit(1).alias("lines"),
        net_amount().alias("balance"),
        col("trandate").alias("last_date"),
        when(is_payment, col("trandate")).alias("last_paid_date"),
        when(is_payment, col("paid_amount")).alias("last_paid_amount"),
    )
    return publish_each_batch(
        balance_changes_df,
        warehouse,
        STUDENT_BALANCES,
        BALANCE_TABLE.upsert,
        trigger_interval,
    )


def read_student_balances(warehouse: Warehouse) -> DataFrame:
    """Return one row per account, as of the latest micro-batch."""
    return BALANCE_TABLE.read(warehouse.snapshot())


def _aggregate_by_account(movements: DataFrame) -> DataFrame:
    """Aggregate by account, summing payments per date before taking the latest, as a date may span batches."""
    common_aggs = [
        F.sum("lines").alias("lines"),
        total("balance").alias("balance"),
        F.max("last_date").alias("last_date"),
    ]
    return (
        movements.groupBy("admno", "last_paid_date")
        .agg(
            *common_aggs, to_money(F.sum("last_paid_amount")).alias("last_paid_amount")
        )
        .groupBy("admno")
        .agg(
            *common_aggs,
            F.max("last_paid_date").alias("last_paid_date"),
            max_by("last_paid_amount", "last_paid_date").alias("last_paid_amount"),
        )
    )


BALANCE_TABLE = MergedTable(STUDENT_BALANCES, _aggregate_by_account)
