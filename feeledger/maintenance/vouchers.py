"""Maintain the current lines table, where a resent or corrected voucher replaces its earlier version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from feeledger.functions.dates import quarter_label
from feeledger.operators.blanks import fill_blanks
from feeledger.operators.joins import lookup_join
from feeledger.operators.stack import union_with_label
from feeledger.operators.upsert import (
    log_uploads,
    collect_partition_values,
    filter_unprocessed_uploads,
)
from feeledger.schemas import VOUCHER_KEY
from feeledger.sources.scratch import materialize
from feeledger.sources.warehouse import Transaction, Warehouse

CURRENT_LINES_TABLE = "current_lines"
MERGED_UPLOADS_TABLE = "merged_uploads"

_TASKS_PER_QUARTER = 16


def merge_vouchers(warehouse: Warehouse, lines: DataFrame) -> None:
    """Merge complete uploads into the current lines table. The merge is idempotent and order-independent.

    Each voucher keeps only the lines from its highest upload ID. Lines without a voucher number
    cannot be matched and are all retained. The table is partitioned by quarter: only the keys of
    affected partitions are read, and only partitions with superseded lines are rewritten.
    """
    with warehouse.change() as txn:
        new_lines = filter_unprocessed_uploads(txn, lines, MERGED_UPLOADS_TABLE)
        if new_lines is not None:
            txn.concurrently(
                lambda: _upsert_vouchers(txn, new_lines),
                lambda: log_uploads(txn, new_lines, MERGED_UPLOADS_TABLE),
            )


def _upsert_vouchers(txn: Transaction, lines: DataFrame) -> None:
    incoming = fill_blanks(lines)
    quarter = quarter_label("trandate")
    stored = (
        txn.read(CURRENT_LINES_TABLE, collect_partition_values(incoming, quarter))
        if txn.has(CURRENT_LINES_TABLE)
        else incoming.limit(0)
    )

    resent = materialize(_find_resent_vouchers(stored, incoming), "resent-vouchers")
    if txn.has(CURRENT_LINES_TABLE):
        stale_partitions = collect_partition_values(
            resent.filter(col("stored_upload") < col("latest_upload")), quarter
        )
        incoming = incoming.unionByName(txn.read(CURRENT_LINES_TABLE, stale_partitions))
        txn.clear(CURRENT_LINES_TABLE, stale_partitions)

    is_current = col("upload_id") == coalesce("latest_upload", "upload_id")
    current = lookup_join(incoming, resent.drop("stored_upload"), VOUCHER_KEY).filter(
        is_current
    )
    txn.append(
        CURRENT_LINES_TABLE,
        current.select(lines.columns),
        quarter,
        tasks_per_part=_TASKS_PER_QUARTER,
    )


def _find_resent_vouchers(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return vouchers that have multiple versions, with their latest and stored upload IDs."""
    upload_id = col("upload_id")
    return (
        union_with_label("origin", {"stored": stored, "incoming": incoming})
        .filter(col("voucherno") != "")
        .groupBy(*VOUCHER_KEY)
        .agg(
            F.min(upload_id).alias("first_upload"),
            F.max(upload_id).alias("latest_upload"),
            F.max(when(col("origin") == "stored", upload_id)).alias("stored_upload"),
        )
        .filter(col("first_upload") < col("latest_upload"))
        .drop("first_upload")
    )
