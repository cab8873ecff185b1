"""Watch a directory and import exports as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feeledger.ingest.formats import LEDGER_EXPORT, ExportFormat
from feeledger.ingest.importer import UPLOADS_PER_COMMIT, import_uploads
from feeledger.sources.exports import Upload, find_uploads
from feeledger.sources.filesystem import Location
from feeledger.sources.warehouse import Warehouse
from feeledger.streaming.runs import MAX_FILE_AGE, start

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def watch_exports(
    input_path: str,
    warehouse: Warehouse,
    export_format: ExportFormat = LEDGER_EXPORT,
    trigger_interval: str | None = None,
    max_files_per_trigger: int = UPLOADS_PER_COMMIT,
) -> StreamingQuery:
    """Import each upload that arrives in `input_path` exactly once, even across restarts.

    The stream contains only the paths of new files. The batch importer reads them in parallel and
    skips uploads that are already registered, so reprocessing a micro-batch is idempotent. Rejected
    uploads are registered with the rejection reason. Move completed uploads into the directory; do
    not write them in place.
    """
    landing_dir = Location(warehouse.spark, str(input_path)).absolute()

    def import_batch(files_df: DataFrame, _batch_id: int) -> None:
        uploads: list[Upload] = []
        for (path,) in sorted(files_df.collect()):
            if not (uploads and path.startswith(f"{uploads[-1].path}/")):
                uploads += find_uploads(warehouse.spark, path)
        import_uploads(uploads, warehouse, export_format)

    stream_df = (
        warehouse.spark.readStream.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=max_files_per_trigger,
            maxFileAge=MAX_FILE_AGE,
        )
        .load(landing_dir.path)
        .select("path")
    )
    checkpoint_path = warehouse.stream_checkpoint(f"{export_format.name}_exports")
    return start(
        stream_df.writeStream.foreachBatch(import_batch),
        checkpoint_path,
        trigger_interval,
    )
