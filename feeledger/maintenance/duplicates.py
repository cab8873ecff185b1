"""Merge branches, modules and fee types that are duplicated under multiple ids."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from feeledger.functions.amounts import total
from feeledger.maintenance.purge import archive_table
from feeledger.operators.joins import Lookup
from feeledger.operators.stack import union_with_label
from feeledger.schemas import DETAIL_TABLES, LEDGER_TABLES
from feeledger.sources.scratch import materialize
from feeledger.sources.warehouse import Transaction, Warehouse

MERGE_LOG = "master_merges"

# The primary key of each master table, and the master table that each foreign key references.
_MASTER_ID_COLUMNS = {"branches": "id", "fee_modules": "moduleid", "feetypes": "id"}
_LEDGER_REFERENCES = {
    "brid": "branches",
    "moduleid": "fee_modules",
    "headid": "feetypes",
}
_MASTER_REFERENCES = {"br_id": "branches", "fee_headtype": "fee_modules"}


def merge_duplicate_masters(warehouse: Warehouse) -> DataFrame:
    """Keep the highest id for each name, remap all foreign keys to it, and return this run's log.

    Fee types are duplicates if they share a name and, after branches are merged, a branch. Blank
    names are never merged. The log maps each removed id to its replacement, with the count and amount
    of headers and details that referenced it. Masters, ledgers, their archives and the log are
    committed atomically.
    """
    with warehouse.change() as draft:
        merges = {
            "branches": _build_merge_lookup(
                draft.read("branches"), "id", "branch_name"
            ),
            "fee_modules": _build_merge_lookup(
                draft.read("fee_modules"), "moduleid", "module_name"
            ),
        }
        fee_types = _remap_foreign_keys(
            draft.read("feetypes"), {"br_id": "branches"}, merges
        )
        merges["feetypes"] = _build_merge_lookup(fee_types, "id", "f_name", "br_id")
        id_mappings = union_with_label(
            "master", {master: lookup.table for master, lookup in merges.items()}
        )
        log = id_mappings.join(
            _summarize_references(draft), ["master", "removed_id"], "left"
        ).fillna(0)

        tasks = [partial(draft.append, MERGE_LOG, log)]
        if not id_mappings.isEmpty():
            ledger_tables = (
                *LEDGER_TABLES,
                *filter(draft.has, map(archive_table, LEDGER_TABLES)),
            )
            tasks += [
                partial(_rewrite_table, draft, table, _MASTER_REFERENCES, merges)
                for table in (*_MASTER_ID_COLUMNS, "feecategory")
            ]
            tasks += [
                partial(_rewrite_table, draft, table, _LEDGER_REFERENCES, merges)
                for table in ledger_tables
            ]
        return draft.concurrently(*tasks)[0]


def _build_merge_lookup(
    master: DataFrame, id_column: str, name_column: str, *scope_columns: str
) -> Lookup:
    named_rows = master.filter(col(name_column) != "").dropna(
        subset=[name_column, *scope_columns]
    )
    merges = named_rows.select(
        id_column,
        F.max(id_column).over(Window.partitionBy(name_column, *scope_columns)),
        name_column,
    )
    merges = merges.toDF("removed_id", "kept_id", "name").filter(
        col("removed_id") != col("kept_id")
    )
    return Lookup(materialize(merges, "merges"))


def _remap_foreign_keys(
    df: DataFrame, references: Mapping[str, str], merges: Mapping[str, Lookup]
) -> DataFrame:
    for column in sorted(references.keys() & df.columns):
        joined = (
            merges[references[column]]
            .named(column, "kept_id", "name")
            .join(df, [column])
        )
        df = joined.withColumn(column, coalesce("kept_id", column)).select(df.columns)
    return df


def _rewrite_table(
    draft: Transaction,
    table: str,
    references: Mapping[str, str],
    merges: Mapping[str, Lookup],
) -> None:
    df = draft.read(table)
    if id_column := _MASTER_ID_COLUMNS.get(table):
        df = (
            merges[table]
            .named(id_column, "kept_id", "name")
            .join(df, [id_column], "left_anti")
        )
    draft.clear(table)
    draft.append(table, _remap_foreign_keys(df, references, merges))


def _summarize_references(draft: Transaction) -> DataFrame:
    """Return the count and total amount of headers and details for each master id that the ledgers reference."""

    def unpivot_references(table: str) -> DataFrame:
        df = draft.read(table).withColumn("is_detail", lit(table in DETAIL_TABLES))
        foreign_keys = [
            col(column).alias(master)
            for column, master in _LEDGER_REFERENCES.items()
            if column in df.columns
        ]
        return df.unpivot(["is_detail", "amount"], foreign_keys, "master", "removed_id")

    is_detail = col("is_detail")
    return (
        reduce(DataFrame.union, map(unpivot_references, LEDGER_TABLES))
        .groupBy("master", "removed_id")
        .agg(
            count_if(~is_detail).alias("headers"),
            total("amount", ~is_detail).alias("header_amount"),
            count_if(is_detail).alias("details"),
            total("amount", is_detail).alias("detail_amount"),
        )
    )
