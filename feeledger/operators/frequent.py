"""Find frequent column values in a single scan using fixed-size sketches."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    spark_partition_id,
    try_divide,
)

# Six counters per potentially frequent value keep the error below half the requested share.
_COUNTERS_PER_VALUE = 6
# Sketches are first merged in this many groups, so that no task receives one from every input split.
_MERGE_GROUPS = 256


def find_frequent_values(df: DataFrame, min_share: float) -> DataFrame:
    """Find the values in each column that occur in at least `min_share` of the rows.

    All columns must have the same type. Returns `column_name`, `value`, its estimated row count
    (`estimate`) and the exact `total` row count. There are no false negatives. Estimates never
    undercount, and overcount by less than half of `min_share` of the total.
    """
    max_frequent_values = math.ceil(1 / min_share)
    num_counters = lit(_COUNTERS_PER_VALUE * max_frequent_values)

    def estimate_top_k(name: str) -> Column:
        merged_sketch = call_function("approx_top_k_combine", col(name), num_counters)
        return call_function(
            "approx_top_k_estimate", merged_sketch, lit(2 * max_frequent_values)
        ).alias(name)

    # Group the final merge by a constant to handle empty input: merging zero sketches raises an error.
    return (
        df.withColumn("_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("_group")
        .agg(
            count("*").alias("total"),
            *[
                call_function("approx_top_k_accumulate", col(name), num_counters).alias(
                    name
                )
                for name in df.columns
            ],
        )
        .groupBy(lit(0).alias("_all"))
        .agg(F.sum("total").alias("total"), *map(estimate_top_k, df.columns))
        .unpivot("total", df.columns, "column_name", "_commonest")
        .select("column_name", inline("_commonest").alias("value", "estimate"), "total")
        .filter(try_divide("estimate", "total") >= min_share)
    )
