"""Retract or replace an upload that was imported by mistake, such as a duplicate export."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feeledger.audits.uploads import find_upload_overlaps
from feeledger.ingest.formats import LEDGER_EXPORT, ExportFormat
from feeledger.ingest.importer import import_into, with_posted_figures
from feeledger.ingest.records import get_valid_records
from feeledger.maintenance.purge import restore_archived_duplicates
from feeledger.operators.stack import union_with_label
from feeledger.sources.exports import Upload, find_uploads
from feeledger.sources.warehouse import Transaction, Snapshot, Warehouse

RESENT_OVERLAP_THRESHOLD = 0.8


def find_resent_uploads(
    warehouse: Warehouse, min_overlap: float = RESENT_OVERLAP_THRESHOLD
) -> list[int]:
    """Return the ids of published full exports that share at least `min_overlap` of their lines with one earlier upload."""
    overlaps = find_upload_overlaps(
        get_valid_records(warehouse.read(LEDGER_EXPORT.records_table))
    )
    resent = (
        overlaps.filter(col("share_of_later") >= min_overlap)
        .select("later_upload")
        .distinct()
    )
    return sorted(upload_id for (upload_id,) in resent.collect())


def retract_uploads(
    warehouse: Warehouse,
    upload_ids: Collection[int],
    export_format: ExportFormat = LEDGER_EXPORT,
) -> None:
    """Atomically delete the records and postings of published uploads from all tables.

    Their control totals move to the retracted uploads table, which prevents the same files from
    being imported again. Retraction is idempotent. If a purge kept one of their headers and archived
    a duplicate from another upload, that duplicate is restored. Master rows are retained, since
    other uploads may now reference them.
    """
    with warehouse.change() as draft:
        _retract(draft, upload_ids, export_format)


def replace_upload(
    warehouse: Warehouse,
    upload_id: int,
    path: str,
    new_id: int,
    export_format: ExportFormat = LEDGER_EXPORT,
) -> list[Upload]:
    """Retract an upload, import its corrected export as `new_id`, and return any newly imported uploads.

    Both steps run in one commit, so readers see the old postings or the new ones, never both or neither.
    If the import fails, the old upload is retained. The operation is idempotent.
    """
    uploads = find_uploads(warehouse.spark, path, new_id)
    with warehouse.change() as draft:
        _retract(draft, [upload_id], export_format)
        imported = import_into(draft, uploads, export_format)
        if draft.changed and not imported:
            raise ValueError(f"upload {new_id} exists already, so nothing was replaced")
    return imported


def _retract(
    draft: Transaction, upload_ids: Collection[int], export_format: ExportFormat
) -> None:
    upload_filter = col("upload_id").isin(list(upload_ids))
    published_ids, retracted_ids = (
        (
            {row.upload_id for row in draft.read(table).filter(upload_filter).collect()}
            if draft.has(table)
            else set()
        )
        for table in (export_format.uploads_table, export_format.retracted_table)
    )
    if unknown_ids := set(upload_ids) - published_ids - retracted_ids:
        raise LookupError(
            f"there is no published upload {', '.join(map(str, sorted(unknown_ids)))}"
        )
    if not published_ids:
        return
    draft.append(
        export_format.retracted_table,
        draft.read(export_format.uploads_table).filter(upload_filter),
    )
    if export_format.name == LEDGER_EXPORT.name:
        restore_archived_duplicates(draft, upload_filter)
    ingest_tables = (
        export_format.uploads_table,
        export_format.records_table,
        export_format.quarantine_table,
    )
    tables = (*ingest_tables, *export_format.posted_figures)
    draft.concurrently(
        *[partial(draft.delete, table, upload_filter) for table in tables]
    )


def summarize_uploads(
    snapshot: Snapshot, export_format: ExportFormat = LEDGER_EXPORT
) -> DataFrame:
    """Return each upload's `status` (published or retracted), with its row count and total amount per table."""
    tables_by_status = {
        "published": export_format.uploads_table,
        "retracted": export_format.retracted_table,
    }
    uploads_by_status = {
        status: snapshot.read(table).select("upload_id")
        for status, table in tables_by_status.items()
        if snapshot.has(table)
    }
    return with_posted_figures(
        union_with_label("status", uploads_by_status), snapshot, export_format
    )
