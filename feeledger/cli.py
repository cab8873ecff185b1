"""Command-line interface. See `python -m feeledger --help`."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feeledger.ingest.formats import (
    LEDGER_EXPORT,
    MULTILINE_LEDGER_EXPORT,
    SIMPLE_EXPORT,
    ExportFormat,
)
from feeledger.ingest.importer import UPLOADS_PER_COMMIT, import_uploads, upload_summary
from feeledger.ingest.records import get_valid_records
from feeledger.ingest.register import get_rejected_files
from feeledger.maintenance.blank_heads import repost_blank_heads
from feeledger.maintenance.details import drop_repeated_details, repair_detail_heads
from feeledger.maintenance.duplicates import merge_duplicate_masters
from feeledger.maintenance.purge import purge_double_postings
from feeledger.maintenance.repost import (
    repost_misspelt_branches,
    repost_unknown_branches,
)
from feeledger.maintenance.retract import (
    replace_upload,
    find_resent_uploads,
    retract_uploads,
)
from feeledger.maintenance.students import STUDENT_TABLE
from feeledger.plans.catalog import JOBS
from feeledger.posting.database import post_to_database
from feeledger.posting.lookups import Lookups
from feeledger.schemas import LEDGER_TABLES, LOOKUP_TABLES
from feeledger.sources.database import resolve_database_config, copy_tables, load_table
from feeledger.sources.exports import find_uploads
from feeledger.sources.scratch import scratch_scope
from feeledger.sources.settings import get_or_create_session
from feeledger.sources.tables import adopt_tables, read_staging, read_table, read_tables
from feeledger.sources.warehouse import ConcurrentPublishError, Snapshot, Warehouse
from feeledger.streaming.imports import watch_exports
from feeledger.streaming.totals import BALANCE_TABLE

FORMATS = {
    "ledger": LEDGER_EXPORT,
    "multiline": MULTILINE_LEDGER_EXPORT,
    "simple": SIMPLE_EXPORT,
}
REPAIRS = {
    "double-postings": purge_double_postings,
    "repeated-details": drop_repeated_details,
    "detail-heads": repair_detail_heads,
    "duplicate-masters": merge_duplicate_masters,
    "unknown-branches": lambda warehouse: repost_unknown_branches(
        warehouse, _read_staged_lines(warehouse)
    ),
    "misspelt-branches": lambda warehouse: repost_misspelt_branches(
        warehouse, _read_staged_lines(warehouse)
    ),
}


def init(spark: SparkSession, args: argparse.Namespace) -> None:
    """Initialize a warehouse with the lookup and master tables from a data folder or JDBC URL."""
    warehouse = Warehouse(spark, args.warehouse)
    tables = (*LEDGER_EXPORT.needs, *(LEDGER_TABLES if args.with_ledgers else ()))
    sources = dict(args.source)
    refresh_tables = LOOKUP_TABLES if args.refresh_lookups else ()
    if sources.keys() - tables:
        raise ValueError(f"a source can be given only for {', '.join(tables)}")
    if args.data.startswith("jdbc:"):
        database = resolve_database_config(spark, args.data)
        copy_tables(
            warehouse,
            database,
            {table: sources.get(table, table) for table in tables},
            refresh_tables,
        )
    else:
        adopt_tables(warehouse, args.data, tables, refresh_tables)
    status(spark, args)


def import_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import an export file or a folder of exports, and show totals for the new uploads."""
    warehouse = Warehouse(spark, args.warehouse)
    export_format = _resolve_export_format(args)
    uploads = find_uploads(spark, args.exports, args.upload_id)
    imported_ids = [
        upload.upload_id
        for upload in import_uploads(
            uploads, warehouse, export_format, args.uploads_per_commit
        )
    ]
    print(f"{len(imported_ids)} imported, {len(uploads) - len(imported_ids)} skipped")
    _print_refused_files(warehouse.snapshot(), export_format)
    if imported_ids:
        summary = upload_summary(warehouse.snapshot(), export_format).filter(
            col("upload_id").isin(imported_ids)
        )
        summary.orderBy("upload_id").show(len(imported_ids), truncate=False)


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Watch a folder and import exports as they arrive."""
    watch_exports(
        args.exports,
        Warehouse(spark, args.warehouse),
        _resolve_export_format(args),
        args.every,
    ).awaitTermination()


def retract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retract published uploads from a warehouse."""
    warehouse = Warehouse(spark, args.warehouse)
    export_format = FORMATS[args.format]
    if args.resent and export_format.name != LEDGER_EXPORT.name:
        raise ValueError("only full exports can be recognised as resent")
    upload_ids = sorted(
        {*args.upload_ids, *(find_resent_uploads(warehouse) if args.resent else ())}
    )
    retract_uploads(warehouse, upload_ids, export_format)
    print(f"{len(upload_ids)} retracted: {upload_ids}")


def replace(spark: SparkSession, args: argparse.Namespace) -> None:
    """Atomically retract an upload and import its corrected export under a new upload ID."""
    new_uploads = replace_upload(
        Warehouse(spark, args.warehouse),
        args.upload_id,
        args.export,
        args.new_id,
        _resolve_export_format(args),
    )
    print(f"{len(new_uploads)} replaced")


def correct_heads(spark: SparkSession, args: argparse.Namespace) -> None:
    """Post details for blank fee heads from a Parquet table of corrections, and show or write the affected rows."""
    warehouse = Warehouse(spark, args.warehouse)
    _write_output(
        repost_blank_heads(
            warehouse,
            _read_staged_lines(warehouse),
            spark.read.parquet(args.corrections),
        ),
        args,
    )


def post(spark: SparkSession, args: argparse.Namespace) -> None:
    """Post staged lines from a warehouse or data folder to existing database tables."""
    lookups = Lookups(**read_tables(spark, args.data, LOOKUP_TABLES))
    post_to_database(
        read_staging(spark, args.data),
        resolve_database_config(spark, args.url),
        lookups,
        dict(args.table),
    )


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the batches of the student and balance tables to speed up reads."""
    with Warehouse(spark, args.warehouse).change() as transaction:
        for table in (STUDENT_TABLE, BALANCE_TABLE):
            if transaction.has(table.name):
                table.compact(transaction)
    status(spark, args)


def repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Permanently repair one type of error in a warehouse's ledgers, and show or write the repair log."""
    _write_output(REPAIRS[args.fault](Warehouse(spark, args.warehouse)), args)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in job on a warehouse or data folder, and show or write its result."""
    with scratch_scope(spark):
        _write_output(JOBS[args.job](spark, args.data), args)


def read(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show a table from a warehouse or data folder, or copy it to a folder or database."""
    _write_output(read_table(spark, args.data, args.table), args)


def status(spark: SparkSession, args: argparse.Namespace) -> None:
    """List a warehouse's tables, rejected files and unused folders."""
    warehouse = Warehouse(spark, args.warehouse)
    snapshot = warehouse.snapshot()
    if not snapshot.version:
        raise LookupError(f"there is no warehouse at {warehouse.root.path}")
    print(f"version {snapshot.version}")
    for table in snapshot.table_names():
        print(f"{table:30} {snapshot.read(table).count():>15,} rows")
    for export_format in (LEDGER_EXPORT, SIMPLE_EXPORT):
        _print_refused_files(snapshot, export_format)
    for folder in warehouse.unused_folders():
        print(f"unused: {folder}")


def _print_refused_files(snapshot: Snapshot, export_format: ExportFormat) -> None:
    if snapshot.has(export_format.files_table):
        for path, reason in (
            get_rejected_files(snapshot, export_format)
            .orderBy("path")
            .toLocalIterator()
        ):
            print(f"not imported: {path}: {reason}")


def _read_staged_lines(warehouse: Warehouse) -> DataFrame:
    return get_valid_records(warehouse.read(LEDGER_EXPORT.records_table))


def _resolve_export_format(args: argparse.Namespace) -> ExportFormat:
    return FORMATS[args.format].written_with(
        args.preamble_lines, args.date_form, args.extra_date_form
    )


def _write_output(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    elif args.database:
        url, table = args.database
        load_table(df, resolve_database_config(df.sparkSession, url), table)
    else:
        df.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="feeledger", description="Import, post and check student fee ledgers."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action, *positional_args: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command_parser.set_defaults(action=action)
        for argument in positional_args:
            command_parser.add_argument(argument)
        return command_parser

    init_parser = add_command("init", init, "data", "warehouse")
    init_parser.add_argument(
        "--with-ledgers",
        action="store_true",
        help="also take over the four posted ledger tables",
    )
    init_parser.add_argument(
        "--refresh-lookups",
        action="store_true",
        help="read branches, modules and modes anew",
    )
    init_parser.add_argument(
        "--source",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "FROM"),
        help="read TABLE from another table or an aliased subquery of the database",
    )

    import_parser = add_command("import", import_files, "exports", "warehouse")
    import_parser.add_argument(
        "--upload-id",
        type=int,
        help="import a single export under this number, whatever its name",
    )
    import_parser.add_argument(
        "--uploads-per-commit", type=int, default=UPLOADS_PER_COMMIT
    )
    watch_parser = add_command("watch", watch, "exports", "warehouse")
    watch_parser.add_argument(
        "--every",
        help="keep looking this often, as in '5 minutes', instead of stopping when done",
    )
    replace_parser = add_command("replace", replace, "export", "warehouse")
    replace_parser.add_argument("upload_id", type=int, help="the upload to take back")
    replace_parser.add_argument(
        "new_id", type=int, help="an unused number for the corrected export"
    )
    for subparser in (import_parser, watch_parser, replace_parser):
        subparser.add_argument(
            "--preamble-lines", type=int, help="how many title lines open each file"
        )
        subparser.add_argument(
            "--date-form",
            action="append",
            default=[],
            help="accept only such dates, as in d/M/yyyy",
        )
        subparser.add_argument(
            "--extra-date-form",
            action="append",
            default=[],
            help="accept also, say, 'd MMMM yyyy'",
        )
    retract_parser = add_command("retract", retract, "warehouse")
    retract_parser.add_argument("upload_ids", type=int, nargs="*")
    retract_parser.add_argument(
        "--resent",
        action="store_true",
        help="retract the exports that repeat an earlier one",
    )
    for subparser in (import_parser, watch_parser, replace_parser, retract_parser):
        subparser.add_argument("--format", choices=FORMATS, default="ledger")

    repair_parser = add_command("repair", repair, "warehouse")
    repair_parser.add_argument("fault", choices=REPAIRS)
    correct_heads_parser = add_command(
        "correct-heads", correct_heads, "corrections", "warehouse"
    )
    for subparser in (
        repair_parser,
        correct_heads_parser,
        add_command("run", run, "job", "data"),
        add_command("read", read, "table", "data"),
    ):
        output_group = subparser.add_mutually_exclusive_group()
        output_group.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )
        output_group.add_argument(
            "--output", help="write all rows to this new Parquet folder"
        )
        output_group.add_argument(
            "--database",
            nargs=2,
            metavar=("JDBC_URL", "TABLE"),
            help="append all rows to this table",
        )

    add_command("post", post, "data", "url").add_argument(
        "--table",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "NAME"),
        help="the database's name for TABLE",
    )
    add_command("compact", compact, "warehouse")
    add_command("status", status, "warehouse")
    subparsers.add_parser("jobs", help="List the ready-made jobs.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:28} {inspect.getdoc(job)}")
        return
    if args.command == "run" and args.job not in JOBS:
        parser.error(f"there is no job {args.job}; `feeledger jobs` lists them")
    try:
        args.action(get_or_create_session(), args)
    except (
        AnalysisException,
        ConcurrentPublishError,
        FileNotFoundError,
        LookupError,
        ValueError,
    ) as error:
        parser.exit(1, f"feeledger: {error}\n")
