"""The export file register, which tracks each file's upload ID or rejection reason."""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import reduce
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, regexp_replace

from feeledger.ingest.formats import ExportFormat
from feeledger.posting.ledgers import POSTED_UPLOADS_TABLE
from feeledger.sources.exports import Upload
from feeledger.sources.warehouse import Transaction, Snapshot


class RegisterEntry(NamedTuple):
    """A file's import outcome: its `upload_id` if imported, or the `reason` if rejected."""

    path: str
    file_name: str
    length: int
    upload_id: int | None
    reason: str | None


_REGISTER_SCHEMA = pa.schema(
    zip(
        RegisterEntry._fields,
        (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()),
        strict=True,
    )
)


def select_uploads_to_import(
    candidates: Sequence[Upload],
    snapshot: Snapshot,
    export_format: ExportFormat,
    max_reserved_id: int = 0,
) -> tuple[list[Upload], list[RegisterEntry]]:
    """Return the uploads to import, each with a unique ID, and the new register entries.

    A file keeps the ID in its name if that ID is available. Otherwise it gets one greater than all used
    IDs and `max_reserved_id`. An unchanged file that is already registered gets no duplicate entry.
    """
    entries = _find_related_entries(candidates, snapshot, export_format)
    used_ids, retracted_ids = _get_used_and_retracted_ids(
        candidates, snapshot, export_format
    )
    id_generator = _generate_upload_ids(snapshot, export_format, max_reserved_id)
    accepted_uploads = []
    existing_count = len(entries)
    for upload in candidates:
        file_key = upload.path, upload.file_name, upload.length
        # A retracted file can only be re-imported under an explicitly assigned ID.
        ignored_ids = retracted_ids - {upload.upload_id} if upload.dictated else set()
        imported_entries = [
            entry
            for entry in entries
            if entry.reason is None and entry.upload_id not in ignored_ids
        ]
        if any(entry[:3] == file_key for entry in imported_entries):
            continue
        if reason := _get_rejection_reason(upload, imported_entries, used_ids):
            rejection = RegisterEntry(*file_key, None, reason)
            entries += [] if rejection in entries else [rejection]
            continue
        upload_id = (
            next(id_generator)
            if upload.upload_id is None or upload.upload_id in used_ids
            else upload.upload_id
        )
        used_ids.add(upload_id)
        accepted_uploads.append(replace(upload, upload_id=upload_id))
        entries.append(RegisterEntry(*file_key, upload_id, None))
    return accepted_uploads, entries[existing_count:]


def record(
    transaction: Transaction,
    entries: Sequence[RegisterEntry],
    export_format: ExportFormat,
) -> None:
    """Append entries to the register, tagged with the warehouse `version` that publishes them."""
    entries_df = transaction.spark.createDataFrame(
        pa.Table.from_pylist([entry._asdict() for entry in entries], _REGISTER_SCHEMA)
    )
    transaction.append(
        export_format.files_table,
        entries_df.withColumn("version", lit(transaction.version + 1)).coalesce(1),
    )


def get_rejected_files(snapshot: Snapshot, export_format: ExportFormat) -> DataFrame:
    """Return the `path` and latest `reason` of each rejected file that has not since been imported."""
    grouped_files = snapshot.read(export_format.files_table).groupBy("path", "length")
    return (
        grouped_files.agg(max_by("reason", "version").alias("reason"))
        .drop("length")
        .dropna()
    )


def _get_rejection_reason(
    upload: Upload, imported_entries: Sequence[RegisterEntry], used_ids: set[int]
) -> str | None:
    """Return a rejection reason if importing an unregistered file could create duplicate postings."""
    if upload.dictated:
        return (
            f"upload {upload.upload_id} exists already"
            if upload.upload_id in used_ids
            else None
        )
    for entry in imported_entries:
        if entry.path == upload.path:
            return f"changed since it was imported as upload {entry.upload_id}"
        if upload.path.startswith(f"{entry.path}/") or entry.path.startswith(
            f"{upload.path}/"
        ):
            return f"shares files with upload {entry.upload_id}"
        if (entry.file_name, entry.length) == (upload.file_name, upload.length):
            return f"same name and length as upload {entry.upload_id}"
    if upload.upload_id in used_ids and all(
        entry.upload_id != upload.upload_id for entry in imported_entries
    ):
        return f"upload {upload.upload_id} was imported from a file that is not in the register"
    return None


def _find_related_entries(
    candidates: Sequence[Upload], snapshot: Snapshot, export_format: ExportFormat
) -> list[RegisterEntry]:
    """Return entries matching a candidate's name or ID, its ancestor directories or the files it contains."""
    if not candidates or not snapshot.has(export_format.files_table):
        return []
    is_related = (
        col("file_name").isin(
            {name for upload in candidates for name in upload.path.split("/")}
        )
        | col("upload_id").isin({upload.upload_id for upload in candidates} - {None})
        | regexp_replace("path", "/[^/]*$", "").isin(
            {upload.path for upload in candidates}
        )
    )
    return [
        RegisterEntry(*row)
        for row in snapshot.read(export_format.files_table)
        .filter(is_related)
        .drop("version")
        .collect()
    ]


def _get_used_and_retracted_ids(
    candidates: Sequence[Upload], snapshot: Snapshot, export_format: ExportFormat
) -> tuple[set[int], set[int]]:
    """Return the used IDs (candidate IDs that already exist, plus all retracted IDs) and the retracted IDs."""

    def collect_ids(table: str, condition: Column) -> set[int]:
        rows = (
            snapshot.read(table).filter(condition).select("upload_id").collect()
            if snapshot.has(table)
            else []
        )
        return {upload_id for (upload_id,) in rows}

    is_candidate = col("upload_id").isin(
        {upload.upload_id for upload in candidates} - {None}
    )
    retracted_ids = collect_ids(export_format.retracted_table, lit(True))
    return (
        collect_ids(export_format.uploads_table, is_candidate) | retracted_ids,
        retracted_ids,
    )


def _generate_upload_ids(
    snapshot: Snapshot, export_format: ExportFormat, max_reserved_id: int
) -> Iterator[int]:
    log_tables = filter(
        snapshot.has,
        (
            export_format.uploads_table,
            export_format.retracted_table,
            POSTED_UPLOADS_TABLE,
        ),
    )
    id_dfs = [snapshot.read(table).select("upload_id") for table in log_tables]
    max_used_id = (
        reduce(DataFrame.union, id_dfs).agg(F.max("upload_id")).first()[0]
        if id_dfs
        else None
    )
    yield from count(max(max_used_id or 0, max_reserved_id) + 1)
