"""Range sharding along a Hilbert curve over several metadata columns.

Rows that are close in all columns are close on the curve, so each file spans a narrow range of every
column and a filter on any of them can skip most files.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    grouping_id,
    lit,
    struct,
    when,
)

from feeledger.llm.support.arrays import flatten_lists
from feeledger.llm.support.frames import (
    columns_except,
    floor_div,
    named,
    with_global_rank,
)
from feeledger.operators.running import sum_before, with_running_aggregates
from feeledger.sources.scratch import scratch_scope

_INDEX_BITS = 63


def assign_hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    tiebreak_col: str = "doc_id",
    bits: int = 6,
) -> DataFrame:
    """Add `curve_index`, `shard` (zero-based) and `slot` (the row's position in its shard, contiguous from 0).

    Each dimension (numeric, string or date) is quantized into at most `2 ** bits` cells of roughly equal
    row counts. The curve is then split by rank, so shard sizes differ by at most one row even
    if a single value spans several shards. The result is materialized in curve order.

    Nulls sort first in each dimension. Rows in the same cell are ordered by `tiebreak_col`, and duplicate
    rows get adjacent slots. If there are fewer rows than shards, some shards are empty.
    """
    if num_shards < 1 or not 0 < bits * len(dimensions) <= _INDEX_BITS:
        raise ValueError(
            f"there must be at least one shard, and 1 to {_INDEX_BITS} bits over all dimensions"
        )

    @arrow_udf("bigint")
    def compute_curve_index(cells: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(flatten_lists(cells)[0].reshape(-1, len(dimensions)), bits)
        )

    indexed = df.select(
        struct(*columns_except(df, ["curve_index", "shard", "slot"])).alias("row"),
        named(tiebreak_col).alias("tie"),
        compute_curve_index(array(*_quantize_dimensions(df, dimensions, bits))).alias(
            "curve_index"
        ),
    )
    ranked, row_count = with_global_rank(indexed, "curve_index", "tie")
    shard = floor_div(col("rank") * num_shards, max(row_count, 1))
    slot = col("rank") - floor_div(shard * row_count + num_shards - 1, num_shards)
    return ranked.select(
        "row.*", "curve_index", shard.cast("int").alias("shard"), slot.alias("slot")
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 200_000) -> None:
    """Write the output of `assign_hilbert_shards` to a new directory as Parquet partitioned by shard, without a shuffle."""
    ordered = sharded.sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").option(
        "maxRecordsPerFile", rows_per_file
    ).parquet(path)


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of coordinates using Skilling's transform (AIP Conf. Proc. 707, 2004)."""
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    # The interleaved bits now form the Gray code of the index.
    index = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def _quantize_dimensions(
    df: DataFrame, dimensions: Sequence[str], bits: int
) -> list[Column]:
    """Return one column per dimension with the exact quantile of the row's value, scaled to `bits` bits."""
    value_cols = [f"value_{axis}" for axis in range(len(dimensions))]
    counts = (
        df.select(*map(named, dimensions))
        .toDF(*value_cols)
        .groupingSets([[name] for name in value_cols], *value_cols)
        .agg(grouping_id().alias("axis"), count("*").alias("count"))
    )
    total_rows = max(df.count(), 1)
    with scratch_scope(df.sparkSession):
        running_counts = with_running_aggregates(
            counts, ["axis"], value_cols, before=sum_before(col("count"))
        )
        midrank_cell = floor_div(
            (2 * col("before") + col("count")) * 2**bits, 2 * total_rows
        )
        edges = (
            running_counts.groupBy("axis", midrank_cell.alias("cell"))
            .agg(*[F.min(name).alias(name) for name in value_cols])
            .collect()
        )

    def quantize(value: Column, name: str) -> Column:
        dimension_edges = sorted(
            (edge["cell"], edge[name]) for edge in edges if edge[name] is not None
        )
        return _bisect_cell(value, [(0, None), *dimension_edges])

    return [
        quantize(named(dimension), name)
        for dimension, name in zip(dimensions, value_cols, strict=True)
    ]


def _bisect_cell(value: Column, edges: list[tuple[int, object]]) -> Column:
    """Build a binary search for the last cell whose lower edge is at most `value`. Null maps to the first cell."""
    if len(edges) == 1:
        return lit(edges[0][0])
    mid = len(edges) // 2
    return when(
        value >= lit(edges[mid][1]), _bisect_cell(value, edges[mid:])
    ).otherwise(_bisect_cell(value, edges[:mid]))
