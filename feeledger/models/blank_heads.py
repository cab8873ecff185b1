"""Predict the fee head of a line from its amount and other attributes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    struct,
    xxhash64,
)

from feeledger.functions.amounts import gross_amount
from feeledger.operators.blanks import fill_blanks
from feeledger.operators.joins import lookup_join
from feeledger.sources.scratch import materialize

# Feature sets to match on, from exact fee rates down to the empty fallback, which always matches.
CONTEXTS = (
    ("entrymode", "program", "fee_category", "acadyear", "size"),
    ("program", "acadyear", "size"),
    ("entrymode", "size"),
    ("entrymode", "program", "fee_category", "acadyear", "magnitude"),
    ("entrymode", "program", "magnitude"),
    ("entrymode", "magnitude"),
    ("entrymode",),
    (),
)

_FEATURE_COLUMNS = sorted({name for context in CONTEXTS for name in context})
_LOG10_BIN_SCALE = 40
# Pseudocount added to each context's total, which lowers the confidence of rare contexts.
_CONFIDENCE_SMOOTHING = 2


def fit_head_model(lines: DataFrame) -> DataFrame:
    """Return the most frequent fee head and its confidence for each context seen in labelled lines.

    Fees follow fixed rates, so frequency counts work better than curve fitting. The model remains a DataFrame.
    """
    return (
        _with_features(lines.filter(col("f_name") != ""))
        .groupBy(*_FEATURE_COLUMNS, "f_name")
        .agg(count("*").alias("lines"))
        .withColumn("context", _explode_context_hashes())
        .groupBy("context", "f_name")
        .agg(F.sum("lines").alias("lines"))
        .groupBy("context")
        .agg(
            F.max(struct("lines", "f_name"))["f_name"].alias("head"),
            (F.max("lines") / (F.sum("lines") + _CONFIDENCE_SMOOTHING)).alias(
                "confidence"
            ),
        )
    )


def predict_heads(lines: DataFrame, model: DataFrame) -> DataFrame:
    """Add `proposed_head` and `confidence` from the highest-confidence context, ignoring `f_name`."""
    lines_with_features = _with_features(lines)
    contexts = (
        lines_with_features.select(*_FEATURE_COLUMNS)
        .distinct()
        .withColumn("context", _explode_context_hashes())
    )
    predictions = (
        lookup_join(contexts, materialize(model, "head-model"), ["context"], "inner")
        .groupBy(*_FEATURE_COLUMNS)
        .agg(
            F.max(struct("confidence", col("head").alias("proposed_head"))).alias(
                "best"
            )
        )
        .select(*_FEATURE_COLUMNS, "best.*")
    )
    return lookup_join(
        lines_with_features,
        materialize(predictions, "head-proposals"),
        _FEATURE_COLUMNS,
    ).select(*lines.columns, "proposed_head", "confidence")


def _with_features(lines: DataFrame) -> DataFrame:
    magnitude = floor(log10(col("size") + 1) * _LOG10_BIN_SCALE)
    return (
        fill_blanks(lines)
        .withColumn("size", F.abs(gross_amount()))
        .withColumn("magnitude", magnitude)
    )


def _explode_context_hashes() -> Column:
    return explode(
        array(
            *[xxhash64(lit(level), *context) for level, context in enumerate(CONTEXTS)]
        )
    )
