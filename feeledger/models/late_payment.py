"""Predict which bills will receive no payment within the grace period, based on account payment history."""

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    last,
    least,
    lit,
    log1p,
    some,
    struct,
    unix_date,
    when,
)

from feeledger import rules
from feeledger.functions.amounts import total
from feeledger.functions.modes import has_mode
from feeledger.operators.blanks import fill_blanks
from feeledger.sources.scratch import materialize

GRACE_DAYS = 30

_NUM_HASHED_FEATURES = 512
_CATEGORICAL_FEATURES = ("main_head", "last_outcome")
_HISTORY_FEATURES = ("late_rate", "mean_log_wait")
_NUMERIC_FEATURES = (
    "log_due",
    "log_heads",
    "no_history",
    *_HISTORY_FEATURES,
    *[f"{name}_if_full_bill" for name in _HISTORY_FEATURES],
)

# Single-head bills, such as fines, tend to be paid immediately, so they are less predictive than multi-head bills.
_SINGLE_HEAD_WEIGHT = 0.2
# Smooth short histories with a prior: a fractional bill per account, paid after the typical delay.
_PRIOR_WEIGHT = 0.4
_PRIOR_LOG_WAIT = 2.5


def build_bill_features(lines: DataFrame) -> DataFrame:
    """Return one row per account and bill date with `due`, the `late` label and the model features.

    Features use only the bill's own lines and earlier bills. To avoid label leakage, an earlier
    bill is included only if its grace period ended before the current bill date.
    """
    is_due = has_mode("DUE")
    day = unix_date("bill_date")
    daily_activity = (
        fill_blanks(
            lines.filter(
                has_mode("DUE", "RCPT") & ~col("admno").isin("", rules.POOLED_ACCOUNT)
            )
        )
        .groupBy("admno", col("trandate").alias("bill_date"))
        .agg(
            total("due_amount", is_due).alias("due"),
            count_if(is_due).alias("heads"),
            F.max(when(is_due, struct("due_amount", "f_name")))["f_name"].alias(
                "main_head"
            ),
            some(~is_due & (col("paid_amount") > 0)).alias("paid"),
        )
    )
    account_window = Window.partitionBy("admno")
    next_payment_day = F.min(when(col("paid"), day)).over(
        account_window.orderBy(desc("bill_date"))
    )
    history_window = account_window.orderBy("day").rangeBetween(
        Window.unboundedPreceding, -GRACE_DAYS - 1
    )
    has_multiple_heads = col("heads") > 1
    weight = when(has_multiple_heads, 1.0).otherwise(_SINGLE_HEAD_WEIGHT)
    total_weight = F.sum(weight).over(history_window) + _PRIOR_WEIGHT
    features = {
        "log_due": log1p("due"),
        "log_heads": log1p("heads"),
        "no_history": total_weight.isNull().cast("double"),
        "last_outcome": last("late").over(history_window).cast("string"),
        "late_rate": F.sum(weight * col("late").cast("int")).over(history_window)
        / total_weight,
        "mean_log_wait": F.sum(weight * (log1p("wait") - _PRIOR_LOG_WAIT)).over(
            history_window
        )
        / total_weight,
    }
    return (
        daily_activity.withColumn(
            "wait", least(next_payment_day - day, lit(GRACE_DAYS + 1))
        )
        .filter(col("due") > 0)
        .withColumns({"late": col("wait") > GRACE_DAYS, "day": day})
        .withColumns(features)
        .withColumns(
            {
                f"{name}_if_full_bill": when(has_multiple_heads, col(name))
                for name in _HISTORY_FEATURES
            }
        )
        .select(
            "admno",
            "bill_date",
            "due",
            "late",
            *_CATEGORICAL_FEATURES,
            *_NUMERIC_FEATURES,
        )
        .fillna(0, list(_NUMERIC_FEATURES))
    )


def score_bills(
    lines: DataFrame,
    train_before: datetime.date,
    score_from: datetime.date,
    score_to: datetime.date,
) -> DataFrame:
    """Fit a logistic regression on earlier bills and score later bills with their probability of being `late`."""
    if (score_from - train_before).days < GRACE_DAYS:
        raise ValueError(
            "the outcomes of the last bills to learn from would lie in the period to score"
        )
    bills = materialize(build_bill_features(lines), "bills")
    training_df = bills.filter(col("bill_date") < train_before).withColumn(
        "label", col("late").cast("double")
    )
    scoring_df = bills.filter(col("bill_date").between(score_from, score_to))
    output_columns = ("admno", "bill_date", "due", "late")

    training_count, late_count = training_df.agg(count("*"), count_if("late")).first()
    if late_count in (0, training_count):
        return scoring_df.select(
            *output_columns, lit((late_count + 1) / (training_count + 2)).alias("score")
        )
    model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(
        _with_features(training_df)
    )
    return model.transform(_with_features(scoring_df)).select(
        *output_columns, vector_to_array(col("probability"))[1].alias("score")
    )


def _with_features(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES,
        inputCols=list(_CATEGORICAL_FEATURES),
        outputCol="categories",
    )
    assembler = VectorAssembler(
        inputCols=[*_NUMERIC_FEATURES, "categories"], outputCol="features"
    )
    return assembler.transform(hasher.transform(df))
