"""Read tables from a data directory: either a warehouse or one `<table>.parquet` file or directory per table."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from feeledger.schemas import STAGING_COLUMNS
from feeledger.sources.warehouse import Warehouse


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read the named tables. Warehouse tables are all read from the same snapshot."""
    snapshot = Warehouse(spark, data_dir).snapshot()
    if snapshot.version:
        return snapshot.read_all(names)
    return {name: spark.read.parquet(_parquet_path(data_dir, name)) for name in names}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_tables(spark, data_dir, [name])[name]


def read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed export lines that most jobs take as input, excluding a warehouse's rejected records."""
    snapshot = Warehouse(spark, data_dir).snapshot()
    if snapshot.has("ledger_records"):
        return (
            snapshot.read("ledger_records")
            .filter(isnull("reason"))
            .select(*STAGING_COLUMNS)
        )
    return read_table(spark, data_dir, "ledger_staging")


def adopt_tables(
    warehouse: Warehouse,
    data_dir: str,
    names: Iterable[str],
    refresh: Collection[str] = (),
) -> Warehouse:
    """Initialize the named warehouse tables as shallow clones of the tables in `data_dir`.

    Source files are read in place and never modified. Existing tables are skipped unless they are
    listed in `refresh`.
    """
    spark, txn = warehouse.spark, warehouse.begin()
    source_snapshot = Warehouse(spark, data_dir).snapshot()
    tables_to_clone = [name for name in names if name in refresh or not txn.has(name)]
    for name in tables_to_clone:
        if source_snapshot.version:
            txn.adopt(name, source_snapshot.schema(name), source_snapshot.folders(name))
        else:
            path = _parquet_path(data_dir, name)
            txn.adopt(name, spark.read.parquet(path).schema, [path])
    if tables_to_clone:
        txn.publish()
    return warehouse


def _parquet_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"
