"""Stateful streaming queries: deduplication and matching receipts to their reversals.

A line can be resent, and a receipt can arrive, arbitrarily late, so there is no watermark and state
grows without bound. State is kept off-heap in RocksDB unless the session configures another store.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_sub,
    datediff,
    explode,
    floor,
    sequence,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from feeledger.functions.modes import has_mode
from feeledger.operators.blanks import fill_blanks
from feeledger.schemas import LINE_CONTENT_COLUMNS
from feeledger.sources.settings import is_local, session_settings
from feeledger.streaming.runs import start

REVERSAL_WINDOW_DAYS = 30

_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream.

    Streaming deduplication shuffles every input row, so each Arrow batch is deduplicated before the
    shuffle. Otherwise all copies of a heavily repeated line would go to one task and cause skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(
        deduplicate_batches, stream_df.schema.simpleString()
    ).dropDuplicates()


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Emit the content columns of each distinct line on its first arrival."""
    return deduplicate_stream(fill_blanks(lines.select(*LINE_CONTENT_COLUMNS)))


def reversed_receipts(
    lines: DataFrame, within_days: int = REVERSAL_WINDOW_DAYS
) -> DataFrame:
    """Join receipts to reversals dated up to `within_days` later, emitting each pair once both arrive.

    Both sides are deduplicated before the join so that a frequently reused receipt number does not
    accumulate duplicates under one key. The join key also includes the week, which spreads such a
    hot key over time and compares a reversal only with receipts from the weeks in its window.
    """
    join_keys = ["admno", "receiptid", "f_name"]

    def get_distinct_entries(
        mode: str, date_alias: str, amount_alias: str
    ) -> DataFrame:
        mode_df = fill_blanks(lines.filter(has_mode(mode) & (col("receiptid") != "")))
        return deduplicate_stream(
            mode_df.select(
                *join_keys,
                col("trandate").alias(date_alias),
                col("paid_amount").alias(amount_alias)
            )
        )

    def to_epoch_week(date: Column) -> Column:
        return floor(unix_date(date) / 7)

    reversed_date = col("reversed_date")
    lookback_weeks = sequence(
        to_epoch_week(date_sub(reversed_date, within_days)),
        to_epoch_week(reversed_date),
    )
    receipts_df = get_distinct_entries("RCPT", "paid_date", "paid_amount").withColumn(
        "week", to_epoch_week(col("paid_date"))
    )
    reversals_df = get_distinct_entries(
        "REVRCPT", "reversed_date", "reversed_amount"
    ).withColumn("week", explode(lookback_weeks))
    return (
        receipts_df.join(reversals_df, [*join_keys, "week"])
        .filter(datediff(reversed_date, "paid_date").between(0, within_days))
        .drop("week")
    )


def append_to_folder(
    stream_df: DataFrame,
    output_path: str,
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet directory with exactly-once semantics across restarts."""
    spark = stream_df.sparkSession
    defaults = dict(_STATE_STORE_DEFAULTS)
    if is_local(spark):
        # State partitions are never coalesced, and a single machine gains nothing from 200 state stores.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    missing_settings = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    with session_settings(spark, missing_settings):
        return start(
            stream_df.writeStream.format("parquet").option("path", output_path),
            checkpoint_path,
            trigger_interval,
        )
