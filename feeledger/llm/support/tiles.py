"""Pairwise comparison of unsettled members with the rest of their group, in tiles of bounded size."""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from feeledger.operators.joins import lookup_join
from feeledger.sources.scratch import materialize


def compare_in_tiles(
    members_df: DataFrame,
    block_fraction: Column,
    compare: Callable[[pa.Table, pa.Table, bool], pa.Table],
    schema: str,
) -> DataFrame:
    """Call `compare(left, right, same_block)` to cover each pair in a group once, unless both members are settled.

    `members_df` has the columns `group`, `member` and `settled`, and `block_fraction` is the fraction
    of a block that a member occupies. A tile is a pair of blocks, and `same_block` is true when a block
    is paired with itself. Fully settled groups are skipped, and large groups are parallelised by tile.
    """
    is_settled = col("settled")

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, block_fraction).otherwise(0))).cast("int")

    block_counts_df = (
        members_df.groupBy("group")
        .agg(
            count_blocks(~is_settled).alias("open_blocks"),
            count_blocks(is_settled).alias("settled_blocks"),
            count("*").alias("n"),
        )
        .filter((col("open_blocks") > 0) & (col("n") > 1))
        .drop("n")
    )
    open_blocks = col("open_blocks")
    settled_blocks = col("settled_blocks")
    member_hash = F.hash("member")
    block_id = when(
        is_settled, open_blocks + pmod(member_hash, settled_blocks)
    ).otherwise(pmod(member_hash, open_blocks))
    partner_count = when(is_settled, open_blocks).otherwise(
        open_blocks + settled_blocks
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        low, high = tile["low"][0], tile["high"][0]
        left, right = (
            tile.filter(pc.equal(tile["block"], side)) for side in (low, high)
        )
        return compare(left, right, low == high)

    return (
        lookup_join(
            members_df, materialize(block_counts_df, "tiles"), ["group"], "inner"
        )
        .select(
            *members_df.columns,
            block_id.alias("block"),
            explode(sequence(lit(0), partner_count - 1)).alias("partner")
        )
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .groupBy("group", "low", "high")
        .applyInArrow(compare_tile, schema)
    )
