"""Partition and sort staged lines for efficient lookups by entry mode, date or student."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, sha1, spark_partition_id, when
from pyspark.sql.types import StructType

from feeledger import rules
from feeledger.operators.blanks import fill_blanks

MODE_PARTITION_COLUMN = "mode_folder"


def _to_partition_value(mode: Column) -> Column:
    """Return a path-safe partition value. Non-posted modes are hashed, as they may be blank, too long or oddly cased."""
    return when(mode.isin(*rules.POSTED_MODES), mode).otherwise(
        concat(lit("other-"), sha1(mode))
    )


def write_by_mode(lines_df: DataFrame, path: str) -> DataFrame:
    """Write lines to a new directory, partitioned by entry mode and sorted by date and student.

    Mode filters use partition pruning. Each file covers one range of dates and students, so its
    statistics allow data skipping. Range partitioning also spreads skewed modes across proportionally more tasks.
    """
    sort_columns = (MODE_PARTITION_COLUMN, "trandate", "admno")
    filled_df = fill_blanks(lines_df)
    (
        filled_df.withColumns(
            {
                MODE_PARTITION_COLUMN: _to_partition_value(col("entrymode")),
                "source": spark_partition_id(),
            }
        )
        .repartitionByRange(*sort_columns, "sr_no", "source")
        .drop("source")
        .sortWithinPartitions(*sort_columns)
        .write.partitionBy(MODE_PARTITION_COLUMN)
        .parquet(path)
    )
    return read_by_mode(lines_df.sparkSession, path, schema=filled_df.schema)


def read_by_mode(
    spark: SparkSession,
    path: str,
    mode: str | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Read the stored lines, scanning only the partition for `mode` if one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(
            StructType(list(schema)).add(MODE_PARTITION_COLUMN, "string")
        )
    lines_df = reader.parquet(path)
    if mode is not None:
        lines_df = lines_df.filter(
            col(MODE_PARTITION_COLUMN) == _to_partition_value(lit(mode))
        )
    return lines_df.drop(MODE_PARTITION_COLUMN)
