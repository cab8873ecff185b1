"""Lookup joins for large tables that handle hot keys and lookups too large to broadcast."""

import math
from collections.abc import Sequence
from copy import copy

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DateType, NumericType

from feeledger.operators.frequent import find_frequent_values

BROADCAST_LIMIT_SETTING = "spark.feeledger.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_FIELD_OVERHEAD_BYTES = 16
_MIN_HOT_KEY_SHARE = 0.0005
# Salted keys are hash-partitioned, so each task needs several salts to balance the load.
_SALTS_PER_TASK = 8
_NARROW_COLUMNS = 8
_CHUNK_ROWS = 1000


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum estimated size, in bytes, of a table that can be broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def estimate_table_size(df: DataFrame) -> tuple[int, int]:
    """Return the row count and estimated in-memory size in bytes. Scans the table."""
    row_bytes = lit(_FIELD_OVERHEAD_BYTES * (len(df.columns) + 1)).cast("bigint")
    for field in df.schema:
        if not isinstance(field.dataType, NumericType | DateType | BooleanType):
            row_bytes += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    row_count, total_bytes = df.agg(F.count("*"), F.sum(row_bytes)).first()
    return row_count, total_bytes or 0


class Lookup:
    """A lookup table with few rows per key, whose size is estimated once and reused across joins.

    Small tables are broadcast. Larger ones use a shuffle join with hot keys salted. Size estimation
    scans the table, so materialize it first if it is expensive to compute. The scan is skipped if
    `at_most`, a known upper bound in bytes, is within the broadcast limit.
    """

    def __init__(self, table: DataFrame, at_most: int | None = None):
        self.table = table
        self.size = (
            at_most
            if at_most is not None and _can_broadcast(table, at_most)
            else estimate_table_size(table)[1]
        )

    def named(self, *columns: str) -> "Lookup":
        """Return a copy with renamed columns, reusing the size estimate."""
        renamed = copy(self)
        renamed.table = self.table.toDF(*columns)
        return renamed

    def join(self, df: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
        """Join `df`, as the left side, to the lookup table."""
        return _broadcast_or_salted_join(df, self.table, self.size, keys, how)


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table that is used only once. See `Lookup`."""
    return Lookup(lookup).join(df, keys, how)


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of `df` to spread them across tasks.

    Only keys found by `detect_hot_keys` are salted, and only their lookup rows are replicated per salt.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the repeated lookup rows")
    is_hot, skew_factor = detect_hot_keys(df, keys)
    if not skew_factor:
        return df.join(lookup, list(keys), how)
    num_salts = math.ceil(_SALTS_PER_TASK * skew_factor)
    salted = df.withColumn(
        "_salt", when(is_hot, pmod(_row_hash(df, keys), num_salts)).otherwise(0)
    )
    replicated = lookup.withColumn(
        "_salt", _explode_range(when(is_hot, num_salts).otherwise(1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def detect_hot_keys(
    df: DataFrame, keys: Sequence[str], harmless: int = 0, tasks: int | None = None
) -> tuple[Column, float]:
    """Return a predicate matching the hot keys of `df`, and the skew factor. Scans the key columns.

    The skew factor is the hottest key's row count divided by the average rows per task, or 0 if no key
    is hot. A key is hot if its estimated row count exceeds `harmless` and is at least half that average,
    so there are at most a few thousand. `tasks` defaults to the number of shuffle partitions.
    """
    tasks = tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = xxhash64(
        *[col(key).try_cast(df.schema[key].dataType.simpleString()) for key in keys]
    )
    frequent_keys = find_frequent_values(
        df.select(key_hash.alias("key")), max(0.5 / tasks, _MIN_HOT_KEY_SHARE)
    )
    hot_keys = [key for key in frequent_keys.collect() if key.estimate > harmless]
    return key_hash.isin([key.value for key in hot_keys]), tasks * max(
        (key.estimate / key.total for key in hot_keys), default=0
    )


def _row_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a hash that varies across rows with the same key and is stable across task retries.

    Including the input partition ID spreads even exact duplicates. Narrow tables also hash their non-key
    columns for a better distribution. Wide tables do not, as that would prevent column pruning.
    """
    non_key_columns = [
        name for name, dtype in df.dtypes if name not in keys and "double" not in dtype
    ]
    return F.hash(
        spark_partition_id(),
        *(non_key_columns if len(non_key_columns) <= _NARROW_COLUMNS else []),
    )


def chunked_cross_join(df: DataFrame, entries: DataFrame) -> DataFrame:
    """Cross join `df` with a small table of `entries`, such as the branches.

    Entries are grouped into chunks of about a thousand, so row size does not grow with their number.
    Deduplicate `df` first: the output row count is the product of both input row counts.
    """
    entry_count, size_bytes = estimate_table_size(entries)
    num_chunks = max(1, math.ceil(entry_count / _CHUNK_ROWS))
    chunks = entries.groupBy(
        pmod(F.hash(*entries.columns), num_chunks).alias("_pack")
    ).agg(collect_list(struct(*entries.columns)).alias("_entries"))
    replicated = df.withColumn("_pack", _explode_range(lit(num_chunks)))
    return _broadcast_or_salted_join(
        replicated, chunks, size_bytes, ["_pack"], "inner"
    ).select(*df.columns, inline("_entries"))


def _can_broadcast(table: DataFrame, size_bytes: int) -> bool:
    return size_bytes <= get_broadcast_limit(table.sparkSession)


def _broadcast_or_salted_join(
    df: DataFrame, lookup: DataFrame, size_bytes: int, keys: Sequence[str], how: str
) -> DataFrame:
    if _can_broadcast(lookup, size_bytes):
        return df.join(broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, how)


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0), count - 1))
