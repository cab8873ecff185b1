"""DataFrame helpers for materializing results, numbering rows and selecting columns."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    split,
    struct,
    xxhash64,
)

from feeledger.sources.scratch import materialize, new_scratch_path, scratch_scope
from feeledger.sources.settings import session_settings

# Each step materializes its output, so its shuffle files can be deleted as soon as it finishes.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# `monotonically_increasing_id` stores the row number in this many low bits, with the partition id above them.
_ROW_BITS = 33


@contextmanager
def workspace(
    spark: SparkSession, label: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scope that deletes intermediate tables on exit. Yield a function that saves one result outside it."""
    result_path = new_scratch_path(spark, label)

    def save_result(df: DataFrame) -> DataFrame:
        df.write.parquet(result_path)
        return spark.read.schema(df.schema).parquet(result_path)

    with scratch_scope(spark), session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        yield save_result


def with_row_id(df: DataFrame, name: str, by: Sequence[str] = ()) -> DataFrame:
    """Add a unique row id and materialize the result so that ids are stable across retries."""
    return materialize(df.withColumn(name, monotonically_increasing_id()), name, by)


def with_global_rank(df: DataFrame, *order_by: Column | str) -> tuple[DataFrame, int]:
    """Return the sorted, materialized rows with a consecutive zero-based `rank`, and the row count.

    Range partitions are sorted independently. Only their row counts are collected to the driver.
    """
    sorted_df = with_row_id(
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by), "rank"
    )
    partition_id = shiftright("rank", _ROW_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (
                row_counts.get(index, 0)
                for index in range(max(row_counts, default=0) + 1)
            ),
            initial=0,
        )
    )
    partition_offset = split(lit(",".join(map(str, offsets))), ",").cast(
        "array<bigint>"
    )[partition_id]
    return (
        sorted_df.withColumn(
            "rank", partition_offset + col("rank").bitwiseAND((1 << _ROW_BITS) - 1)
        ),
        offsets[-1],
    )


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` across all cores regardless of data size, for small but compute-heavy inputs."""
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(num_partitions, *keys)


def named(name: str) -> Column:
    """Return the column with this exact name, quoted so that dots are treated literally."""
    return col("`" + name.replace("`", "``") + "`")


def columns_except(df: DataFrame, exclude: Iterable[str]) -> list[Column]:
    excluded_names = {name.lower() for name in exclude}
    return [named(name) for name in df.columns if name.lower() not in excluded_names]


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def fingerprint(*columns: Column | str) -> Column:
    """Return a 128-bit hash of the columns, wide enough to distinguish trillions of values."""
    return struct(
        xxhash64(*columns).alias("high"), xxhash64(lit(1), *columns).alias("low")
    )


def floor_div(dividend: Column | str, divisor: Column | int) -> Column:
    """Return the exact integer quotient of two non-negative integers."""
    return call_function("div", dividend, lit(divisor))
