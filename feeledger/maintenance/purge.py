"""Deduplicate headers that were posted more than once."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from feeledger.operators.joins import Lookup, lookup_join
from feeledger.operators.stack import union_with_label
from feeledger.schemas import LEDGERS, Ledger
from feeledger.sources.scratch import materialize
from feeledger.sources.warehouse import Transaction, Warehouse

PURGE_LOG = "purge_log"

# The columns that differ between two postings of the same document.
_POSTING_COLUMNS = ("id", "transid", "upload_id")


def archive_table(table: str) -> str:
    """Return the name of the archive table for rows removed from a ledger table."""
    return f"{table}_archive"


def find_duplicate_postings(headers: DataFrame, ledger: Ledger) -> DataFrame:
    """Return the `id` and `amount` of each duplicate header, with the lowest id in its group as `kept_id`.

    Headers without a document number may match by coincidence, so they are never treated as duplicates.
    """
    content = struct(
        *[column for column in headers.columns if column not in _POSTING_COLUMNS]
    )
    numbered_headers = headers.filter(col(ledger.document) != "").select(
        "id", "amount", content.alias("content")
    )
    duplicate_groups = (
        numbered_headers.groupBy("content")
        .agg(F.min("id").alias("kept_id"), count("*").alias("copies"))
        .filter(col("copies") > 1)
        .drop("copies")
    )
    return (
        lookup_join(
            numbered_headers,
            materialize(duplicate_groups, "repeated-headers"),
            ["content"],
            "inner",
        )
        .filter(col("id") != col("kept_id"))
        .select("id", "kept_id", "amount")
    )


def purge_double_postings(warehouse: Warehouse) -> DataFrame:
    """Move duplicate headers and their details to archive tables, and return this run's log.

    Both ledgers, their archives and the log are committed atomically.
    """
    with warehouse.change() as draft:
        logs = draft.concurrently(
            *[partial(_purge_ledger, draft, ledger) for ledger in LEDGERS]
        )
        log = reduce(DataFrame.union, logs)
        if draft.has(PURGE_LOG):
            _update_kept_ids(
                draft, draft.read(PURGE_LOG), log.select("ledger", "id", "kept_id")
            )
        return draft.append(PURGE_LOG, log)


def restore_archived_duplicates(draft: Transaction, delete_condition: Column) -> None:
    """Restore archived duplicates before the ledger rows matching `delete_condition` are permanently deleted.

    For each header to be deleted, its remaining archived duplicate with the lowest id is restored along
    with its details. Archived rows that match the condition are deleted, so they can never be restored.
    """
    if not draft.has(PURGE_LOG):
        return
    log = draft.read(PURGE_LOG)
    is_retained = ~delete_condition.eqNullSafe(True)
    replacements = {}
    archived_ids = {}
    for ledger in LEDGERS:
        _align_archive_schemas(draft, ledger)
        ids_to_delete = (
            draft.read(ledger.header_table)
            .filter(delete_condition)
            .select(col("id").alias("kept_id"))
        )
        retained_ids = (
            draft.read(archive_table(ledger.header_table))
            .filter(is_retained)
            .select("id")
        )
        duplicates = log.filter(col("ledger") == ledger.name).join(
            retained_ids, "id", "left_semi"
        )
        candidates = duplicates.groupBy("kept_id").agg(F.min("id").alias("heir"))
        replacements[ledger.name] = materialize(
            candidates.join(ids_to_delete, "kept_id", "left_semi"), "heirs"
        )
        ids_to_restore = Lookup(replacements[ledger.name].select("heir"))
        for table, join_key in (
            (ledger.header_table, "id"),
            (ledger.detail_table, ledger.parent_id),
        ):
            archived = draft.read(archive_table(table)).filter(is_retained)
            draft.clear(archive_table(table))
            draft.append(
                archive_table(table),
                ids_to_restore.named(join_key).join(archived, [join_key], "left_anti"),
            )
            draft.append(
                table,
                ids_to_restore.named(join_key).join(archived, [join_key], "left_semi"),
            )
        archived_ids[ledger.name] = draft.read(
            archive_table(ledger.header_table)
        ).select("id")
    remaining_log = log.join(
        union_with_label("ledger", archived_ids), ["ledger", "id"], "left_semi"
    )
    _update_kept_ids(draft, remaining_log, union_with_label("ledger", replacements))


def _update_kept_ids(
    draft: Transaction, log: DataFrame, replacements: DataFrame
) -> None:
    """Overwrite the log with `kept_id` remapped to its replacement, so it always references a header in the ledger."""
    joined = lookup_join(
        log, replacements.toDF("ledger", "kept_id", "successor"), ["ledger", "kept_id"]
    )
    draft.clear(PURGE_LOG)
    draft.append(
        PURGE_LOG, joined.withColumn("kept_id", coalesce("successor", "kept_id"))
    )


def _align_archive_schemas(draft: Transaction, ledger: Ledger) -> None:
    """Add any ledger table columns that existing archive tables are missing, such as `upload_id`."""
    for table in (ledger.header_table, ledger.detail_table):
        for field in draft.schema(table) if draft.has(archive_table(table)) else ():
            draft.add_column(archive_table(table), field.name, field.dataType)


def _purge_ledger(draft: Transaction, ledger: Ledger) -> DataFrame:
    _align_archive_schemas(draft, ledger)
    duplicates = materialize(
        find_duplicate_postings(draft.read(ledger.header_table), ledger),
        "double-postings",
    )
    duplicate_ids = Lookup(duplicates.select("id"))
    has_duplicates = not duplicates.isEmpty()
    writes = {}
    for table, join_key in (
        (ledger.header_table, "id"),
        (ledger.detail_table, ledger.parent_id),
    ):
        df = draft.read(table)
        writes[archive_table(table)] = duplicate_ids.named(join_key).join(
            df, [join_key], "left_semi"
        )
        if has_duplicates:
            writes[table] = duplicate_ids.named(join_key).join(
                df, [join_key], "left_anti"
            )
            draft.clear(table)
    archived_details = draft.append_all(writes)[archive_table(ledger.detail_table)]
    detail_counts = archived_details.groupBy(col(ledger.parent_id).alias("id")).agg(
        count("*").alias("details_removed")
    )
    log = duplicates.join(detail_counts, "id", "left").fillna(0, ["details_removed"])
    return log.select(lit(ledger.name).alias("ledger"), "*")
