"""Derive a ledger line's posting attributes from its entry mode and fee head."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, translate, when

from feeledger import rules


def canonical_mode(mode: Column) -> Column:
    """Normalize the ASCII casing of known entry modes, leaving unknown modes unchanged."""
    upper_mode = translate(mode, string.ascii_lowercase, string.ascii_uppercase)
    return (
        when(mode.isin(*rules.POSTED_MODES), mode)
        .when(upper_mode == rules.TRANSFER_MODE.upper(), rules.TRANSFER_MODE)
        .when(upper_mode.isin(*rules.POSTED_MODES), upper_mode)
        .otherwise(mode)
    )


def has_mode(*modes: str) -> Column:
    """Return whether a staged line has one of the given entry modes."""
    return col("entrymode").isin(*modes)


def inactive_flag(mode: Column) -> Column:
    """Return 0 for an ordinary collection, 1 for a reversal and null for a transfer."""
    return when(mode.isin(*rules.ORDINARY_MODES), 0).when(
        mode.isin(*rules.REVERSAL_MODES), 1
    )


def listed_mode(mode: Column) -> Column:
    """Return the mode's lookup name in the entry mode table."""
    return when(
        mode.isin(*rules.AID_REVERSAL_MODES), rules.AID_REVERSAL_LOOKUP_NAME
    ).otherwise(mode)


def module_of(head: Column) -> Column:
    """Map a fee head to its module name using case-sensitive keyword matching."""
    keyword_matches = [
        when(head.contains(keyword), module)
        for keyword, module in rules.MODULE_BY_KEYWORD.items()
    ]
    return coalesce(*keyword_matches, lit(rules.DEFAULT_MODULE))


def concession_type(concession: Column, scholarship: Column) -> Column:
    """Return a voucher's aid type from its two totals. Concession takes precedence if both are positive."""
    return when(concession > 0, rules.CONCESSION_TYPE).when(
        scholarship > 0, rules.SCHOLARSHIP_TYPE
    )
