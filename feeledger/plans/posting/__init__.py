"""Jobs that sync the master tables and post to the ledgers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from feeledger.ingest.records import get_valid_records, parse_simple_records
from feeledger.operators.stack import union_with_label
from feeledger.plans.workspace import create_warehouse, publish_and_read
from feeledger.posting import ledgers, masters
from feeledger.posting.headers import aggregate_headers, select_ledger_lines
from feeledger.posting.lookups import Lookups, build_head_lookup
from feeledger.reports.books import monthly_postings
from feeledger.schemas import (
    COLLECTION_LEDGER,
    FINANCIAL_LEDGER,
    LEDGER_TABLES,
    LEDGERS,
    LOOKUP_TABLES,
    Ledger,
)
from feeledger.sources.tables import read_staging, read_table, read_tables


def sync_fee_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the staged fee categories missing from each branch, and return the master with new rows flagged."""
    warehouse = create_warehouse(spark, data_dir, "branches", "feecategory")
    existing = warehouse.read("feecategory")
    with warehouse.change() as txn:
        added = masters.sync_fee_categories(txn, read_staging(spark, data_dir))
    return _union_with_added_flag(existing, added)


def sync_fee_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the staged fee heads missing from each branch, and return the master with new rows flagged."""
    warehouse = create_warehouse(spark, data_dir, "branches", "fee_modules", "feetypes")
    existing = warehouse.read("feetypes")
    with warehouse.change() as txn:
        added = masters.sync_fee_types(txn, read_staging(spark, data_dir))
    return _union_with_added_flag(existing, added)


def _union_with_added_flag(existing: DataFrame, added: DataFrame) -> DataFrame:
    return existing.withColumn("added", lit(False)).unionByName(
        added.withColumn("added", lit(True))
    )


def post_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post receipts, journal entries, refunds, their reversals and transfers as collection headers."""
    return _post_headers(spark, data_dir, COLLECTION_LEDGER)


def post_collection_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the fee types, then post one detail row per collection header and fee head."""
    return _post_details(spark, data_dir, COLLECTION_LEDGER, "branches")


def post_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post dues, scholarships, concessions and their reversals as financial headers."""
    return _post_headers(spark, data_dir, FINANCIAL_LEDGER)


def post_financial_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the fee types, then post one detail row per financial header and fee head."""
    return _post_details(spark, data_dir, FINANCIAL_LEDGER, "branches", "entry_modes")


def _post_headers(spark: SparkSession, data_dir: str, ledger: Ledger) -> DataFrame:
    totals = aggregate_headers(
        select_ledger_lines(read_staging(spark, data_dir), ledger)
    )
    headers = ledgers.build_headers(
        totals, Lookups(**read_tables(spark, data_dir, LOOKUP_TABLES))
    )
    return publish_and_read(
        ledger.header_table,
        ledgers.select_ledger_columns(
            headers, ledger, *ledger.key, *ledger.header_columns
        ),
    )


def _post_details(
    spark: SparkSession, data_dir: str, ledger: Ledger, *parent_lookups: str
) -> DataFrame:
    warehouse = create_warehouse(
        spark, data_dir, *parent_lookups, "fee_modules", "feetypes"
    )
    lines = read_staging(spark, data_dir)
    with warehouse.change() as txn:
        lookups = Lookups.of(txn)
        masters.sync_fee_types(txn, lines, lookups)
        parent_headers = ledgers.build_parent_headers(lines, ledger, lookups)
        details = ledgers.build_details(
            parent_headers, lookups, build_head_lookup(txn.read("feetypes"))
        )
        txn.append(
            ledger.detail_table,
            ledgers.select_ledger_columns(
                details, ledger, *ledger.key, *ledger.detail_columns
            ),
        )
    return warehouse.read(ledger.detail_table)


def append_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post the staged lines to the existing ledgers, and summarize the ledgers by branch and month."""
    warehouse = create_warehouse(
        spark, data_dir, *LOOKUP_TABLES, "feetypes", *LEDGER_TABLES
    )
    initial_snapshot = warehouse.snapshot()
    ledgers.append_postings(warehouse, read_staging(spark, data_dir))
    updated_tables = warehouse.snapshot().read_all(LEDGER_TABLES)
    return union_with_label(
        "ledger",
        {
            ledger.name: monthly_postings(
                updated_tables,
                ledger,
                ledgers.get_header_id_high_water_mark(initial_snapshot, ledger),
            )
            for ledger in LEDGERS
        },
    )
