"""Helpers for reading staged lines as a stream and starting streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from feeledger.sources.warehouse import Transaction, Warehouse

MAX_BYTES_PER_BATCH = 256 * 1024**3

# By default, the file source ignores files over a week older than the newest, and moving a file preserves its mtime.
MAX_FILE_AGE = "36500d"


def read_staging_stream(
    spark: SparkSession,
    input_path: str,
    schema: StructType,
    max_bytes_per_trigger: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream staged lines from the Parquet files arriving in `input_path`."""
    reader = spark.readStream.options(
        maxBytesPerTrigger=max_bytes_per_trigger, maxFileAge=MAX_FILE_AGE
    )
    return reader.schema(schema).parquet(input_path)


def start(
    writer: DataStreamWriter, checkpoint_path: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a query with a processing-time trigger, or an `availableNow` trigger if no interval is given."""
    configured_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return configured_writer.option("checkpointLocation", checkpoint_path).start()


def publish_each_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    apply_batch: Callable[[Transaction, DataFrame], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Apply each micro-batch of a stream to the warehouse exactly once.

    The batch ID is committed atomically with the batch's changes, so a batch that Spark replays
    after a failure is detected and skipped.
    """
    counter_name = f"{stream_name}.last_batch"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.change() as txn:
            last_batch_id = txn.counters.get(counter_name, -1)
            if batch_id < last_batch_id:
                raise RuntimeError(
                    f"the checkpoint of {stream_name} is at batch {batch_id}, behind its table at {last_batch_id}"
                )
            if batch_id > last_batch_id:
                apply_batch(txn, batch_df)
                txn.set_counter(counter_name, batch_id)

    return start(
        stream_df.writeStream.foreachBatch(commit_batch),
        warehouse.stream_checkpoint(stream_name),
        trigger_interval,
    )
