"""Approximate metrics computed from fixed-size sketches, so that only sketches are shuffled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    min_by,
    percentile_approx,
)

from feeledger.functions.dates import month_start
from feeledger.functions.modes import has_mode
from feeledger.operators.joins import lookup_join
from feeledger.sources.scratch import materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2^14 registers give a standard error of about 0.8%.
_SKETCH_BITS = 14
_RANK_ACCURACY = 10_000
# The quantile sketch uses doubles, which are accurate to the cent for amounts below this limit.
_EXACT_DOUBLE_LIMIT = 10**13


def estimate_paying_students(lines: DataFrame) -> DataFrame:
    """Estimate the number of distinct paying students per branch and month, per branch, per month and overall."""
    payments = lines.filter(
        has_mode("RCPT") & (col("paid_amount") > 0) & (col("admno") != "")
    )
    return (
        payments.fillna("", ["branch_name"])
        .groupBy("branch_name", month_start("trandate").alias("month_start"))
        .agg(
            count("*").alias("lines"),
            hll_sketch_agg("admno", _SKETCH_BITS).alias("sketch"),
        )
        .cube("branch_name", "month_start")
        .agg(
            F.sum("lines").alias("lines"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("payers"),
        )
    )


def estimate_receipt_quantiles(collections: DataFrame) -> DataFrame:
    """Return the min, max and approximate quantiles of ordinary collection amounts per branch and year."""
    group_cols = ["brid", "acadamicyear"]
    amounts = (
        collections.filter(col("inactive") == 0)
        .fillna("", ["acadamicyear"])
        .select(*group_cols, "amount")
    )
    percentiles = percentile_approx("amount", list(QUANTILES.values()), _RANK_ACCURACY)
    estimates = materialize(
        amounts.groupBy(*group_cols).agg(
            count("*").alias("headers"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            *[percentiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        ),
        "quantiles",
    )
    if estimates.filter(
        greatest(*map(F.abs, QUANTILES)) >= _EXACT_DOUBLE_LIMIT
    ).isEmpty():
        return estimates
    nearest_amounts = [
        min_by("amount", F.abs(col("amount") - col(name))).alias(name)
        for name in QUANTILES
    ]
    exact_cols = [name for name in estimates.columns if name not in QUANTILES]
    return (
        lookup_join(amounts, estimates, group_cols)
        .groupBy(*exact_cols)
        .agg(*nearest_amounts)
    )
