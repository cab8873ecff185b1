"""Streaming jobs that replay historical data, with restarts, and return the final result."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger import rules
from feeledger.functions.amounts import total
from feeledger.operators.stack import union_with_label
from feeledger.plans.workspace import create_warehouse
from feeledger.reports.books import with_detail_totals
from feeledger.schemas import (
    AMOUNT_COLUMNS,
    LEDGER_TABLES,
    LEDGERS,
    LINE_CONTENT_COLUMNS,
    Ledger,
)
from feeledger.sources.scratch import new_scratch_path
from feeledger.sources.tables import read_staging, read_table
from feeledger.streaming import sightings, totals
from feeledger.streaming.replay import replay_exports, replay_lines


def stream_daily_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily collections per branch, assigning late-arriving lines to their transaction date."""
    warehouse = create_warehouse(spark, data_dir)
    columns = (
        "uploaded_at",
        "trandate",
        "entrymode",
        "branch_name",
        *rules.COLLECTION_AMOUNTS,
    )
    replay_lines(
        read_staging(spark, data_dir),
        columns,
        lambda lines: totals.track_daily_collections(lines, warehouse),
    )
    return warehouse.read(totals.DAILY_COLLECTIONS)


def stream_student_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each account's balance and latest payment."""
    warehouse = create_warehouse(spark, data_dir)
    columns = ("trandate", "entrymode", "admno", *AMOUNT_COLUMNS)
    replay_lines(
        read_staging(spark, data_dir),
        columns,
        lambda lines: totals.track_student_balances(lines, warehouse),
    )
    return totals.read_student_balances(warehouse)


def stream_distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream of lines, regardless of how often or how late duplicates arrive."""
    return _replay_as_stream(
        read_staging(spark, data_dir), LINE_CONTENT_COLUMNS, sightings.distinct_lines
    )


def stream_reversed_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each receipt reversed within 30 days, once both entries have arrived."""
    columns = ("trandate", "entrymode", "admno", "receiptid", "f_name", "paid_amount")
    return _replay_as_stream(
        read_staging(spark, data_dir), columns, sightings.reversed_receipts
    )


def _replay_as_stream(
    lines: DataFrame,
    columns: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    scratch_dir = new_scratch_path(lines.sparkSession, "stream")
    output_dir = f"{scratch_dir}/output"
    checkpoint_dir = f"{scratch_dir}/checkpoint"
    replay_lines(
        lines,
        columns,
        lambda stream: sightings.append_to_folder(
            transform(stream), output_dir, checkpoint_dir
        ),
    )
    return lines.sparkSession.read.schema(transform(lines).schema).parquet(output_dir)
