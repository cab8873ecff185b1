"""Append missing rows to the fee category and fee head masters, so that every value exists for every branch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_set,
    explode,
    isnull,
    lit,
    lower,
    posexplode,
    size,
    when,
)

from feeledger.operators.running import sum_before, with_running_aggregates
from feeledger.posting.lookups import Lookups
from feeledger.sources.scratch import materialize
from feeledger.sources.warehouse import Transaction

# The category and collection id assigned to every fee type.
FEE_TYPE_CATEGORY = 1
FEE_TYPE_COLLECTION = 1


def get_distinct_values(lines: DataFrame, column: str) -> DataFrame:
    """Return a column's distinct non-blank values, regardless of entry mode."""
    return lines.filter(col(column) != "").select(column).distinct()


def find_missing_categories(
    lines: DataFrame, feecategory: DataFrame, lookups: Lookups
) -> DataFrame:
    """Pair each category in `lines` with every branch and return the pairs missing from the master."""
    required = get_distinct_values(lines, "fee_category").withColumn(
        "br_id", lookups.every_branch()
    )
    return required.withColumn("br_id", explode("br_id")).join(
        feecategory, ["fee_category", "br_id"], "left_anti"
    )


def find_missing_fee_types(
    lines: DataFrame, feetypes: DataFrame, lookups: Lookups
) -> DataFrame:
    """Return the rows missing from the fee head master for `lines`, ready to append.

    Existing sequence numbers are preserved. Heads without one get the next numbers in case-insensitive
    alphabetical order. New ids continue from the current maximum, ordered by sequence number, head and
    branch. Heads are numbered before being exploded to one row per missing branch.
    """
    is_unnumbered = isnull("seq_id")
    missing_count = size("branches")
    staged = get_distinct_values(lines, "f_name").withColumn("staged", lit(True))
    heads = materialize(
        feetypes.unionByName(staged, allowMissingColumns=True)
        .groupBy("f_name")
        .agg(
            *[F.max(name).alias(name) for name in ("staged", "id", "seq_id")],
            collect_set("br_id").alias("present")
        )
        .withColumn("branches", array_except(lookups.every_branch(), "present"))
        .drop("present"),
        "heads",
    )
    max_id, max_seq_id, max_rows = (
        heads.agg(F.max("id"), F.max("seq_id"), F.sum(missing_count + 1))
        .fillna(0)
        .first()
    )
    sort_name = when(is_unnumbered, lower("f_name"))

    # New heads sort after existing ones, so a single ordering yields both the sequence numbers and the ids.
    heads_with_offsets = with_running_aggregates(
        heads.filter("staged").withColumns(
            {"unnumbered": is_unnumbered, "sort_name": sort_name}
        ),
        series=[],
        order=["unnumbered", "seq_id", "sort_name", "f_name"],
        at_most=max_rows,
        rows_before=sum_before(missing_count),
        heads_before=sum_before(is_unnumbered.cast("int")),
    )
    return heads_with_offsets.select(
        "*", posexplode("branches").alias("place", "br_id")
    ).select(
        (col("rows_before") + col("place") + max_id + 1).alias("id"),
        lit(FEE_TYPE_CATEGORY).alias("fee_category"),
        "f_name",
        lit(FEE_TYPE_COLLECTION).alias("collection_id"),
        "br_id",
        coalesce("seq_id", col("heads_before") + max_seq_id + 1)
        .cast("int")
        .alias("seq_id"),
        col("f_name").alias("fee_type_ledger"),
        lookups.module_id(col("f_name")).alias("fee_headtype"),
    )


def sync_fee_categories(
    draft: Transaction, lines: DataFrame, lookups: Lookups | None = None
) -> DataFrame:
    """Append the missing rows to the stored category master and return them."""
    missing = find_missing_categories(
        lines, draft.read("feecategory"), lookups or Lookups.of(draft)
    )
    return draft.append("feecategory", missing)


def sync_fee_types(
    draft: Transaction, lines: DataFrame, lookups: Lookups | None = None
) -> DataFrame:
    """Append the missing rows to the stored fee head master and return them."""
    return draft.append(
        "feetypes",
        find_missing_fee_types(
            lines, draft.read("feetypes"), lookups or Lookups.of(draft)
        ),
    )
