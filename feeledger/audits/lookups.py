"""Checks for the lookup tables that control how staged lines are posted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from feeledger import rules
from feeledger.functions.modes import has_mode, listed_mode, module_of
from feeledger.operators.joins import lookup_join
from feeledger.operators.stack import union_with_label


def find_lookup_errors(
    lines: DataFrame,
    branches: DataFrame,
    fee_modules: DataFrame,
    entry_modes: DataFrame,
) -> DataFrame:
    """Return lookup keys in postable lines that match no ID (`unlisted`) or multiple IDs (`ambiguous`).

    Posting resolves both silently, using a default or the highest ID (reported as `chosen_id`) respectively.
    """
    lookup_tables = {
        "branches": branches.select("branch_name", "id"),
        "fee_modules": fee_modules.select("module_name", "moduleid"),
        "entry_modes": entry_modes.select("entry_modename", "entrymodeno"),
    }
    lookup_keys = (
        union_with_label(
            "lookup",
            {table: df.toDF("name", "id") for table, df in lookup_tables.items()},
        )
        .filter(col("name") != "")
        .groupBy("lookup", "name")
        .agg(count_distinct("id").alias("ids"), F.max("id").alias("chosen_id"))
    )
    referenced_keys = (
        lines.filter(has_mode(*rules.POSTED_MODES))
        .fillna("")
        .groupBy(
            col("branch_name").alias("branches"),
            module_of(col("f_name")).alias("fee_modules"),
            listed_mode(col("entrymode")).alias("entry_modes"),
        )
        .agg(count("*").alias("lines"))
        .unpivot("lines", list(lookup_tables), "lookup", "name")
        .groupBy("lookup", "name")
        .agg(F.sum("lines").alias("lines"))
    )
    problem = when(col("ids") == 0, "unlisted").otherwise("ambiguous")
    return (
        lookup_join(referenced_keys, lookup_keys, ["lookup", "name"])
        .fillna(0, ["ids"])
        .filter(col("ids") != 1)
        .select("lookup", "name", problem.alias("problem"), "ids", "chosen_id", "lines")
    )
