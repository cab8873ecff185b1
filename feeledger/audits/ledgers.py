"""Integrity checks for the posted ledgers. `tables` maps the four ledger table names to DataFrames."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, when

from feeledger.functions.amounts import to_money, total
from feeledger.operators.joins import lookup_join
from feeledger.operators.stack import union_with_label
from feeledger.posting.lookups import get_head_ids
from feeledger.schemas import LEDGERS, Ledger


def find_header_detail_mismatches(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find headers with no details, headers that differ from their detail total, and orphaned details.

    Uses a union and a single aggregation instead of a full outer join, so details are pre-aggregated
    map-side no matter how many a header has.
    """

    def union_headers_and_details(ledger: Ledger) -> DataFrame:
        headers = tables[ledger.header_table].select(
            col("id").alias("header_id"), col("amount").alias("header")
        )
        details = tables[ledger.detail_table].select(
            col(ledger.parent_id).alias("header_id"), col("amount").alias("detail")
        )
        return headers.unionByName(details, allowMissingColumns=True)

    problem = (
        when(isnull("header_amount"), "no_header")
        .when(col("details") == 0, "no_details")
        .when(col("header_amount") != col("detail_amount"), "amount_differs")
    )
    return (
        union_with_label(
            "ledger",
            {ledger.name: union_headers_and_details(ledger) for ledger in LEDGERS},
        )
        .groupBy("ledger", "header_id")
        .agg(
            to_money(F.max("header")).alias("header_amount"),
            count("detail").alias("details"),
            total("detail").alias("detail_amount"),
        )
        .select(
            "ledger",
            "header_id",
            problem.alias("problem"),
            "header_amount",
            "details",
            "detail_amount",
        )
        .filter(isnotnull("problem"))
    )


def find_detail_head_mismatches(
    tables: Mapping[str, DataFrame], fee_types: DataFrame
) -> DataFrame:
    """Find details whose fee type does not match their fee head and branch, with the expected fee type ID."""
    details = union_with_label(
        "ledger",
        {
            ledger.name: tables[ledger.detail_table].select(
                "headid", col(ledger.head_name).alias("head_name"), "brid", "amount"
            )
            for ledger in LEDGERS
        },
    )
    detail_totals = (
        details.fillna("")
        .groupBy("ledger", "headid", "head_name", "brid")
        .agg(count("*").alias("details"), total("amount").alias("amount"))
    )
    fee_types = fee_types.fillna("")
    fee_types_by_id = fee_types.select(col("id").alias("headid"), "f_name", "br_id")
    problem = (
        when(isnull("f_name"), "unknown_id")
        .when(col("f_name") != col("head_name"), "other_head")
        .when(~col("br_id").eqNullSafe(col("brid")), "other_branch")
    )
    mismatches = (
        lookup_join(detail_totals, fee_types_by_id, ["headid"])
        .withColumn("problem", problem)
        .filter(isnotnull("problem"))
    )
    expected_ids = get_head_ids(fee_types).toDF("head_name", "brid", "right_headid")
    return lookup_join(mismatches, expected_ids, ["head_name", "brid"]).select(
        "ledger",
        "headid",
        "head_name",
        "brid",
        "problem",
        "details",
        "amount",
        "right_headid",
    )
