"""Rank concession, write-off, refund and journal vouchers by anomaly score."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log1p,
    percentile,
    sqrt,
    struct,
    when,
)

from feeledger import rules
from feeledger.functions.amounts import gross_amount, total
from feeledger.functions.modes import has_mode
from feeledger.operators.blanks import fill_blanks
from feeledger.operators.joins import lookup_join, salted_join
from feeledger.operators.running import sum_before, with_running_aggregates
from feeledger.sources.scratch import materialize

# Concessions, write-offs, refunds and journal entries.
REVIEWED_MODES = ("CONCESSION", "REVDUE", "PMT", "JV")
SIGNALS = ("branch", "head", "student")
MIN_PEERS = 20

_VOUCHER_GROUP_KEY = ("upload_id", "voucherno", "admno", "trandate", "entrymode")
# Allow about 25% variation even when all peers have the same amount.
_MIN_SPREAD = 0.25
_IQR_PER_STDDEV = 1.349


def score_vouchers(lines: DataFrame) -> DataFrame:
    """Return each reviewed voucher with its `score`, `main_signal` and `review_rank` (1 is most anomalous).

    Three log-scale robust z-scores compare a voucher with others of the same mode and main fee head.
    `branch_score` compares its amount within its branch, `head_score` compares its most anomalous
    line with all lines of that head, and `student_score` compares its share of the student's total
    billed amount. The overall score is the Euclidean norm of the three.
    """
    head_totals = materialize(
        fill_blanks(lines.filter(has_mode(*REVIEWED_MODES)))
        .groupBy(*_VOUCHER_GROUP_KEY, "f_name")
        .agg(
            total(gross_amount()).alias("amount"),
            F.min(struct("sr_no", "branch_name")).alias("lead"),
        ),
        "reviewed-heads",
    )
    vouchers = (
        _with_robust_z_score(
            head_totals, _log_abs_amount("amount"), ["f_name"], "head_score"
        )
        .groupBy(*_VOUCHER_GROUP_KEY)
        .agg(
            F.min("lead")["branch_name"].alias("branch_name"),
            F.max(struct(F.abs("amount"), "f_name"))["f_name"].alias("f_name"),
            total("amount").alias("amount"),
            F.max("head_score").alias("head_score"),
        )
    )
    billed_totals = (
        lines.filter(has_mode("DUE"))
        .groupBy("admno")
        .agg(total("due_amount").alias("billed"))
    )
    vouchers = materialize(
        salted_join(vouchers, billed_totals, ["admno"]).fillna(0, ["billed"]),
        "reviewed-vouchers",
    )

    is_student_account = ~col("admno").isin("", rules.POOLED_ACCOUNT)
    vouchers = _with_robust_z_score(
        vouchers, _log_abs_amount("amount"), ["f_name", "branch_name"], "branch_score"
    )
    log_billed_ratio = when(
        is_student_account, _log_abs_amount("amount") - _log_abs_amount("billed")
    )
    vouchers = _with_robust_z_score(
        vouchers, log_billed_ratio, ["f_name"], "student_score"
    )

    score_columns = [f"{signal}_score" for signal in SIGNALS]
    strongest_signal = greatest(
        *[
            struct(col(f"{s}_score").alias("score"), lit(s).alias("signal"))
            for s in SIGNALS
        ]
    )
    scored = vouchers.select(
        *_VOUCHER_GROUP_KEY,
        "branch_name",
        "f_name",
        "amount",
        *score_columns,
        F.round(sqrt(sum(col(name) ** 2 for name in score_columns)), 4).alias("score"),
        strongest_signal["signal"].alias("main_signal"),
    )
    order = ["lower_score", *_VOUCHER_GROUP_KEY]
    ranked = with_running_aggregates(
        scored.withColumn("lower_score", -col("score")),
        [],
        order,
        ahead=sum_before(lit(1)),
    )
    return ranked.select((col("ahead") + 1).alias("review_rank"), *scored.columns)


def _log_abs_amount(column: str) -> Column:
    return log1p(F.abs(column))


def _with_robust_z_score(
    df: DataFrame, value: Column, peer_keys: Sequence[str], output_column: str
) -> DataFrame:
    """Add the robust z-score of `value` within its peer group, defined by entry mode and `peer_keys`.

    Groups with too few peers fall back to a coarser group by dropping the last key, until only the
    mode remains. Values are first rounded to a few thousand distinct values, so exact quartiles
    need little memory regardless of group size.
    """
    rounded = df.withColumn("_value", F.round(value, 2))
    quartiles = percentile("_value", [0.25, 0.5, 0.75])
    # Safe to broadcast: one row for each of the four reviewed modes.
    mode_quartiles = rounded.groupBy("entrymode").agg(quartiles.alias("_usual"))
    joined = rounded.join(broadcast(mode_quartiles), "entrymode")
    baseline = col("_usual")
    for depth in range(1, len(peer_keys) + 1):
        group_keys = ["entrymode", *peer_keys[:depth]]
        peer_quartiles = rounded.groupBy(*group_keys).agg(
            when(count("_value") >= MIN_PEERS, quartiles).alias("_nearer")
        )
        joined = lookup_join(
            joined, materialize(peer_quartiles.dropna(), "peer-quartiles"), group_keys
        )
        joined = joined.withColumn("_usual", coalesce("_nearer", baseline)).drop(
            "_nearer"
        )
    spread = greatest((baseline[2] - baseline[0]) / _IQR_PER_STDDEV, lit(_MIN_SPREAD))
    z_score = (col("_value") - baseline[1]) / spread
    # Dampen negative z-scores: unusually low amounts are anomalous too, but cause no financial loss.
    weighted_score = greatest(z_score, log1p(-z_score), lit(0.0))
    return joined.withColumn(output_column, F.round(weighted_score, 4)).drop(
        "_value", "_usual"
    )
