"""Aggregations with bounded memory use, regardless of table size."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from feeledger.operators.joins import detect_hot_keys

TASK_ROWS_SETTING = "spark.feeledger.taskRows"
DEFAULT_TASK_ROWS = 250_000


def aggregate_in_bounded_tasks(
    df: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `aggregate`, which must group by at least `keys`, with a bounded number of rows per task.

    To aggregate strings, structs or arrays, Spark sorts a whole input split, which takes many times its
    on-disk size. Large tables are therefore repartitioned by key first, and all groupings reuse that
    shuffle. Only hot keys that would exceed the per-task limit still use map-side aggregation.

    This counts `df` and scans its keys, so materialize it first if it is expensive to compute.
    """
    spark = df.sparkSession
    row_count = df.count()
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    if row_count <= rows_per_task:
        return aggregate(df)
    num_partitions = max(
        math.ceil(row_count / rows_per_task), spark.sparkContext.defaultParallelism
    )
    is_hot, skew_factor = detect_hot_keys(
        df, keys, harmless=rows_per_task, tasks=num_partitions
    )
    if not skew_factor:
        return aggregate(df.repartition(num_partitions, *keys))
    return aggregate(df.filter(~is_hot).repartition(num_partitions, *keys)).union(
        aggregate(df.filter(is_hot))
    )
