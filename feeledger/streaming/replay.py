"""Replay historical data through an incremental job to backfill it or test restart recovery."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from feeledger.ingest.formats import ExportFormat
from feeledger.ingest.importer import import_uploads
from feeledger.sources.archive import restore_exports
from feeledger.sources.filesystem import Location
from feeledger.sources.scratch import new_scratch_path
from feeledger.sources.warehouse import Warehouse
from feeledger.streaming.imports import watch_exports
from feeledger.streaming.runs import read_staging_stream


def split_into_batches(lines_df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split lines into roughly equal batches by upload ID range, keeping each upload in a single batch."""
    upload_id = col("upload_id")
    percentiles = [i / num_batches for i in range(1, num_batches)]
    bounds = (
        lines_df.agg(percentile_approx(upload_id, percentiles)).first()[0]
        if percentiles
        else None
    )
    batches = []
    for bound in sorted(set(bounds or [])):
        batches.append(lines_df.filter(upload_id <= bound))
        lines_df = lines_df.filter(upload_id > bound)
    return [*batches, lines_df]


def replay_lines(
    lines_df: DataFrame,
    columns: Sequence[str],
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Write the query's input `columns` to a landing directory in batches, restarting the query after each."""
    spark = lines_df.sparkSession
    landing_dir = new_scratch_path(spark, "arriving-lines")
    for batch_df in split_into_batches(lines_df, num_batches):
        projected_df = batch_df.select(*columns)
        projected_df.write.mode("append").parquet(landing_dir)
        start_query(
            read_staging_stream(spark, landing_dir, projected_df.schema)
        ).awaitTermination()


def replay_exports(
    archive_df: DataFrame,
    warehouse: Warehouse,
    export_format: ExportFormat,
    num_batches: int = 2,
) -> None:
    """Replay archived uploads into a landing directory out of order, restarting the import stream for each batch."""
    spark = warehouse.spark
    exports = Location(
        spark, restore_exports(archive_df, new_scratch_path(spark, "exports"))
    ).children()
    landing_dir = Location(spark, new_scratch_path(spark, "arriving-exports"))
    landing_dir.make_folder()
    if not exports:
        import_uploads([], warehouse, export_format)
    for batch_index in range(num_batches):
        for export in exports[batch_index::num_batches]:
            export.move_to(landing_dir / export.name)
        watch_exports(landing_dir.path, warehouse, export_format).awaitTermination()
