"""Aggregate at every level of a hierarchy."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, grouping_id


def with_subtotals(
    df: DataFrame, levels: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return a rollup whose first column, `depth`, is the number of levels each row is grouped by.

    Each input row is replicated once per depth, so pre-aggregate to the finest level.
    """
    depth = (len(levels) - bit_count(grouping_id())).alias("depth")
    totals = df.rollup(*levels).agg(depth, *aggregates)
    return totals.select("depth", *[name for name in totals.columns if name != "depth"])
