"""Crash recovery drill: interrupt an import, restart it and record the state visible to readers."""

from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from feeledger.functions.amounts import to_money, total
from feeledger.ingest.importer import import_uploads
from feeledger.operators.stack import create_values_df, union_with_label
from feeledger.schemas import COLLECTION_LEDGER, LEDGER_TABLES, MASTER_TABLES
from feeledger.sources.exports import find_uploads
from feeledger.sources.warehouse import Snapshot, Warehouse


class SimulatedCrash(Exception):
    """Raised to simulate a crash during the drill's first run."""


def run_recovery_drill(exports_path: str, warehouse: Warehouse) -> DataFrame:
    """Import the same exports three times into a new warehouse and return table totals for each run.

    The first run crashes after writing the last upload's master tables and collection headers.
    The second must complete the import from persisted state, and the third must be a no-op.
    """
    spark, root = warehouse.spark, warehouse.root.path
    uploads = find_uploads(spark, exports_path)

    def inject_crash(table: str) -> None:
        if table == COLLECTION_LEDGER.header_table:
            raise SimulatedCrash

    snapshots = {}
    import_uploads(uploads[:-1], warehouse)
    with suppress(SimulatedCrash):
        import_uploads(
            uploads, Warehouse(spark, root, writers=1, on_write=inject_crash)
        )
    snapshots[1] = warehouse.snapshot()
    for run in (2, 3):
        import_uploads(uploads, Warehouse(spark, root))
        snapshots[run] = warehouse.snapshot()
    return union_with_label(
        "run",
        {run: compute_table_totals(snapshot) for run, snapshot in snapshots.items()},
    )


def compute_table_totals(snapshot: Snapshot) -> DataFrame:
    """Return row counts for a snapshot's two master and four ledger tables, plus total amounts for the ledgers."""
    tables = MASTER_TABLES + LEDGER_TABLES

    def read_amounts(table: str) -> DataFrame:
        amount = col("amount") if table in LEDGER_TABLES else lit(0)
        return snapshot.read(table).select(to_money(amount).alias("amount"))

    amounts_df = union_with_label(
        "table_name",
        {table: read_amounts(table) for table in tables if snapshot.has(table)},
    )
    totals_df = amounts_df.groupBy("table_name").agg(
        count("*").alias("row_count"), total("amount").alias("amount")
    )
    table_names_df = create_values_df(snapshot.spark, "table_name", "string", tables)
    return (
        table_names_df.join(totals_df, "table_name", "left")
        .fillna(0)
        .withColumn(
            "amount", when(col("table_name").isin(*LEDGER_TABLES), col("amount"))
        )
    )
