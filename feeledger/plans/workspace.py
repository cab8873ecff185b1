"""Scratch warehouses and directories for the built-in jobs."""

from pyspark.sql import DataFrame, SparkSession

from feeledger.sources.archive import restore_exports
from feeledger.sources.scratch import new_scratch_path
from feeledger.sources.tables import adopt_tables, read_table
from feeledger.sources.warehouse import Warehouse


def create_warehouse(spark: SparkSession, data_dir: str, *tables: str) -> Warehouse:
    """Create a scratch warehouse containing only the given tables from `data_dir`."""
    return adopt_tables(
        Warehouse(spark, new_scratch_path(spark, "warehouse")), data_dir, tables
    )


def create_export_folder(spark: SparkSession, data_dir: str, archive_table: str) -> str:
    """Restore an archive table's uploads as export files in a new directory, and return its path."""
    return restore_exports(
        read_table(spark, data_dir, archive_table), new_scratch_path(spark, "exports")
    )


def publish_and_read(table: str, df: DataFrame) -> DataFrame:
    """Write `df` as the only table of a new warehouse, and read it back."""
    warehouse = Warehouse(
        df.sparkSession, new_scratch_path(df.sparkSession, "warehouse")
    )
    with warehouse.change() as txn:
        txn.append(table, df)
    return warehouse.read(table)
