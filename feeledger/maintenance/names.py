"""Correct misspelt fee heads, branches and accounts before they reach the masters and ledgers.

Corrections are proposed and applied in separate steps, so that a clerk can review or edit them in between.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    levenshtein,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    some,
    struct,
    upper,
    when,
)

from feeledger.audits.values import cluster_head_spellings
from feeledger.functions.fields import normalize_name
from feeledger.operators.joins import chunked_cross_join, lookup_join
from feeledger.operators.stack import union_with_label
from feeledger.posting.lookups import get_branch_ids
from feeledger.sources.scratch import materialize

CORRECTED_COLUMNS = ("f_name", "branch_name", "admno")
MAX_BRANCH_EDIT_DISTANCE = 2
# Two heads one edit apart may both be valid, unless one is at least this many times as frequent.
TYPO_FREQUENCY_RATIO = 10

_LABEL_PATTERN = r"(?<![^\s(-])(?:\p{L}|[ivx]+)(?![^\s)])"


def propose_corrections(lines: DataFrame, branches: DataFrame) -> DataFrame:
    """Return a `corrected` value and a count of `lines` for each misspelt `written` value, by `column_name`.

    - A head maps to its most frequent spelling if it differs only in case or whitespace, or is rare
      and one edit away.
    - An unknown branch maps to a known branch name within an edit distance of two.
    - Accounts that differ only in case or whitespace map to the upper-case form without spaces if
      it occurs in the data, and otherwise to the most frequent form.

    Ambiguous values are returned with a null `corrected`. This happens when two names tie on edit
    distance, or when the edit would change a number or a label, as in `Sem 7` or `Campus C`.
    """
    proposals = {
        "f_name": _find_misspelt_heads(lines),
        "branch_name": _find_misspelt_branches(lines, branches),
        "admno": _find_account_variants(lines),
    }
    return union_with_label(
        "column_name",
        {
            column: df.toDF("written", "corrected", "lines")
            for column, df in proposals.items()
        },
    )


def apply_corrections(lines: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return all lines with stored corrections applied. Values with conflicting corrections are left unchanged."""
    unique_correction = when(
        F.min("corrected") == F.max("corrected"), F.min("corrected")
    ).alias("corrected")
    for column in CORRECTED_COLUMNS:
        mapping = (
            corrections.filter(col("column_name") == column)
            .groupBy(col("written").alias(column))
            .agg(unique_correction)
        )
        lines = _apply_column_corrections(lines, column, mapping)
    return lines


def correct_branches(lines: DataFrame, branches: DataFrame) -> DataFrame:
    """Return all lines with only branch names corrected, using the same rules as `propose_corrections`."""
    corrections = _find_misspelt_branches(lines, branches).drop("lines")
    return _apply_column_corrections(
        lines, "branch_name", materialize(corrections, "branch-corrections")
    )


def _apply_column_corrections(
    lines: DataFrame, column: str, corrections: DataFrame
) -> DataFrame:
    return (
        lookup_join(lines, corrections, [column])
        .withColumn(column, coalesce("corrected", column))
        .select(lines.columns)
    )


def _find_misspelt_branches(lines: DataFrame, branches: DataFrame) -> DataFrame:
    name = col("branch_name")
    known_names = get_branch_ids(branches).select("branch_name")
    unknown_names = (
        lines.filter(name != "")
        .groupBy(name)
        .agg(count("*").alias("lines"))
        .join(known_names, "branch_name", "anti")
    )
    distance = levenshtein(
        lower(name), lower("listed"), threshold=MAX_BRANCH_EDIT_DISTANCE
    )
    first_nearest = F.min(struct("distance", "listed"))["listed"]
    last_nearest = F.max(struct(-col("distance"), "listed"))["listed"]
    return (
        chunked_cross_join(unknown_names, known_names.toDF("listed"))
        .withColumn("distance", distance)
        .filter(col("distance") >= 0)
        .groupBy(name, "lines")
        .agg(when(first_nearest == last_nearest, first_nearest).alias("nearest"))
        .select(
            name,
            when(_labels_match(name, col("nearest")), col("nearest")).alias(
                "corrected"
            ),
            "lines",
        )
    )


def _find_misspelt_heads(lines: DataFrame) -> DataFrame:
    name = col("f_name")
    canonical_name = col("main_name")
    spellings = materialize(
        cluster_head_spellings(lines).filter(col("spellings") > 1), "head-spellings"
    )
    candidates = spellings.filter(
        (name == canonical_name) | (col("lines") >= TYPO_FREQUENCY_RATIO)
    ).select(canonical_name, name, "lines")
    distance = levenshtein(
        normalize_name(name), normalize_name(col("other")), threshold=1
    )
    is_canonical = normalize_name(col("other")) == normalize_name(canonical_name)
    is_typo = (col("edits") == 1) & (
        col("lines") * TYPO_FREQUENCY_RATIO <= col("other_lines")
    )
    is_unambiguous = (col("edits") == 0) | (
        ~col("has_rival") & _labels_match(name, canonical_name)
    )
    return (
        lookup_join(
            spellings.filter(name != canonical_name),
            candidates.toDF("main_name", "other", "other_lines"),
            ["main_name"],
        )
        .withColumn("edits", distance)
        .filter(is_typo | (is_canonical & (col("edits") == 0)))
        .groupBy(name, canonical_name, "lines")
        .agg(
            F.min(when(is_canonical, col("edits"))).alias("edits"),
            some(~is_canonical).alias("has_rival"),
        )
        .filter(isnotnull("edits"))
        .select(name, when(is_unambiguous, canonical_name), "lines")
    )


def _labels_match(left: Column, right: Column) -> Column:
    """Check that two names have the same digits and, if both have any, the same standalone letters or Roman numerals."""
    left_digits, right_digits = (
        regexp_replace(name, r"\P{Nd}", "") for name in (left, right)
    )
    left_labels, right_labels = (
        regexp_extract_all(lower(name), lit(_LABEL_PATTERN), 0)
        for name in (left, right)
    )
    return (left_digits == right_digits) & (
        (left_labels == right_labels) | (size(left_labels) * size(right_labels) == 0)
    )


def _find_account_variants(lines: DataFrame) -> DataFrame:
    line_counts = (
        lines.filter(col("admno") != "").groupBy("admno").agg(count("*").alias("lines"))
    )
    accounts = materialize(
        line_counts.withColumn("plain", normalize_name(col("admno"))), "accounts"
    )
    sort_key = struct(col("admno") != upper("plain"), -col("lines"), "admno")
    canonical_accounts = (
        accounts.groupBy("plain")
        .agg(F.min(sort_key)["admno"].alias("main"), count("*").alias("variants"))
        .filter(col("variants") > 1)
    )
    return (
        lookup_join(
            accounts,
            materialize(canonical_accounts, "main-accounts"),
            ["plain"],
            "inner",
        )
        .filter(col("admno") != col("main"))
        .select("admno", "main", "lines")
    )
