"""Running aggregates over series that may be too large for a single task."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from feeledger.operators.joins import detect_hot_keys
from feeledger.sources.scratch import materialize

SMALL_RANGE_ROWS = 100_000

_SLICE_COLUMN = "_slice"
_SERIES_COLUMN = "_series"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` over all preceding or following rows, with a function to merge partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def window(self, partition_by: Sequence[str], order: Sequence[str]) -> WindowSpec:
        direction = desc if self.looks_ahead else asc
        return (
            Window.partitionBy(*partition_by)
            .orderBy(*map(direction, order))
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def within(self, partition_by: Sequence[str], order: Sequence[str]) -> Column:
        return self.aggregate(self.value).over(self.window(partition_by, order))


def sum_before(value: Column) -> RunningAggregate:
    """Return the running sum over all preceding rows, or 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def max_before(value: Column) -> RunningAggregate:
    """Return the running maximum over all preceding rows, or null if there are none."""
    return RunningAggregate(value, F.max, greatest)


def min_after(value: Column) -> RunningAggregate:
    """Return the running minimum over all following rows, or null if there are none."""
    return RunningAggregate(value, F.min, least, looks_ahead=True)


def with_running_aggregates(
    rows: DataFrame,
    series: Sequence[str],
    order: Sequence[str],
    at_most: int | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates, equivalent to a window partitioned by `series` and ordered by `order`.

    Unlike a plain window, no task has to process a whole series. Rows are range-partitioned, each
    partition is aggregated locally, and subtotals from the series' other partitions are merged in.
    Range partitioning is skipped if `at_most`, a known upper bound on the row count, is within `SMALL_RANGE_ROWS`.

    `order` must be unique within a series. If `series` is empty, the whole table is one series.
    """

    def build_columns(
        build_expr: Callable[[str, RunningAggregate], Column],
    ) -> list[Column]:
        return [build_expr(name, agg).alias(name) for name, agg in aggregates.items()]

    if at_most is not None and at_most <= SMALL_RANGE_ROWS:
        single_partition = rows.coalesce(1).withColumn(
            _SLICE_COLUMN, spark_partition_id()
        )
        return single_partition.select(
            *rows.columns,
            *_build_window_columns([_SLICE_COLUMN, *series], order, aggregates),
        )

    # Range boundaries are sampled, so materialize the result: both reads below must see the same partitioning.
    partitioned = rows.repartitionByRange(*series, *order).withColumn(
        _SLICE_COLUMN, spark_partition_id()
    )
    if not series:
        partitioned, series = partitioned.withColumn(_SERIES_COLUMN, lit(0)), [
            _SERIES_COLUMN
        ]
    materialized = materialize(partitioned, "ranges")
    slice_keys = [_SLICE_COLUMN, *series]

    # Each boundary splits at most one series, so at most two series per partition need a carry-over value.
    carry_columns = build_columns(
        lambda name, agg: agg.aggregate(col(name)).over(
            agg.window(series, [_SLICE_COLUMN])
        )
    )
    carry_overs = (
        materialized.groupBy(*slice_keys)
        .agg(*build_columns(lambda _, agg: agg.aggregate(agg.value)))
        .select(
            struct(*slice_keys).alias("_piece"),
            struct(*carry_columns).alias("_carry"),
            count("*").over(Window.partitionBy(*series)).alias("_pieces"),
        )
        .filter(col("_pieces") > 1)
    )

    local_columns = build_columns(lambda _, agg: agg.within(slice_keys, order))
    return (
        materialized.withColumns(
            {"_local": struct(*local_columns), "_piece": struct(*slice_keys)}
        )
        .join(broadcast(carry_overs), "_piece", "left")
        .select(
            *rows.columns,
            *build_columns(
                lambda name, agg: agg.merge(col("_local")[name], col("_carry")[name])
            ),
        )
    )


def with_skew_aware_running_aggregates(
    rows: DataFrame,
    source: DataFrame,
    series: Sequence[str],
    order: Sequence[str],
    harmless: int = 0,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over many series, using `with_running_aggregates` only for the hot ones.

    Hot series are range-partitioned and materialized, while the rest need a single shuffle. They are
    detected in `source`, the table that `rows` was aggregated from, reading only the `series` columns.
    A series with at most `harmless` rows in `source` is not split, regardless of its share.
    """
    is_hot, skew_factor = detect_hot_keys(source, series, harmless)
    window_columns = _build_window_columns(series, order, aggregates)
    if not skew_factor:
        return rows.select("*", *window_columns)
    return (
        rows.filter(~is_hot)
        .select("*", *window_columns)
        .union(
            with_running_aggregates(rows.filter(is_hot), series, order, **aggregates)
        )
    )


def _build_window_columns(
    series: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> list[Column]:
    return [
        agg.merge(agg.within(series, order), lit(None)).alias(name)
        for name, agg in aggregates.items()
    ]
