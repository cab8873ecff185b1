"""Ingestion jobs that parse exports and write the staged lines."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, length

from feeledger.functions.amounts import gross_amount, total
from feeledger.functions.dates import month_start
from feeledger.ingest import multiline, records
from feeledger.ingest.drill import run_recovery_drill
from feeledger.operators.blanks import fill_blanks
from feeledger.plans.workspace import (
    create_export_folder,
    create_warehouse,
    publish_and_read,
)
from feeledger.schemas import SIMPLE_FIELDS
from feeledger.sources import database, layout
from feeledger.sources.exports import find_uploads
from feeledger.sources.scratch import new_scratch_path
from feeledger.sources.tables import read_staging, read_table


def ledger_multiline_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the full exports, reassembling records whose quoted remarks span multiple lines."""
    return multiline.parse_multiline_records(
        read_table(spark, data_dir, "ledger_export")
    )


def staging_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged lines organized by mode, date and student, and summarize them by mode and month."""
    stored = layout.write_by_mode(
        read_staging(spark, data_dir), new_scratch_path(spark, "staging-by-mode")
    )
    return stored.groupBy(
        "entrymode", month_start("trandate").alias("month_start")
    ).agg(
        count("*").alias("lines"),
        count_distinct("admno").alias("accounts"),
        F.min("trandate").alias("first_date"),
        F.max("trandate").alias("last_date"),
        total(gross_amount()).alias("amount"),
    )


def load_staging_database(
    spark: SparkSession, data_dir: str, target: database.DatabaseConfig | None = None
) -> DataFrame:
    """Load the staged lines into a new database table, then read it back and summarize each upload."""
    table = f"ledger_staging_{uuid.uuid4().hex[:12]}"
    lines = fill_blanks(read_staging(spark, data_dir))
    loaded = database.load_table(
        lines, target or database.resolve_database_config(spark), table
    )
    return loaded.groupBy("upload_id").agg(
        count("*").alias("lines"),
        F.min("trandate").alias("first_date"),
        F.max("trandate").alias("last_date"),
        total(gross_amount()).alias("amount"),
        F.sum(length("f_name")).alias("head_chars"),
        F.sum(length("remarks")).alias("remark_chars"),
    )
