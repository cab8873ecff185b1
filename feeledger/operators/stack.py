"""Helpers for assembling report tables."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit


def union_with_label(
    label_column: str, tables: Mapping[str, DataFrame] | Mapping[int, DataFrame]
) -> DataFrame:
    """Union the tables by name, prepending a `label_column` that identifies each row's source table."""
    return reduce(
        DataFrame.unionByName,
        [df.select(lit(key).alias(label_column), "*") for key, df in tables.items()],
    )


def create_values_df(
    spark: SparkSession, column: str, dtype: str, values: Sequence
) -> DataFrame:
    """Create a single-column DataFrame of `values`. Left-join a report to it to ensure every value has a row."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values)).cast(f"array<{dtype}>")).alias(column)
    )
