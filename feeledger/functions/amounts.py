"""Exact decimal arithmetic on the amount columns of a ledger line."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from feeledger import rules
from feeledger.schemas import AMOUNT_COLUMNS, MONEY_TYPE


def sum_columns(columns: Iterable[str]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(operator.add, map(col, columns))


def collection_amount() -> Column:
    """Return a line's contribution to its collection header, keeping the signs from the source file."""
    return sum_columns(rules.COLLECTION_AMOUNTS)


def gross_amount() -> Column:
    """Return the sum of a line's nine amount columns."""
    return sum_columns(AMOUNT_COLUMNS)


def net_amount() -> Column:
    """Return a line's debits minus its credits. A positive result increases the balance owed."""
    credit_columns = [
        name for name in AMOUNT_COLUMNS if name not in rules.DEBIT_AMOUNTS
    ]
    return sum_columns(rules.DEBIT_AMOUNTS) - sum_columns(credit_columns)


def to_money(amount: Column) -> Column:
    """Cast an amount to the money type used by all reports and ledgers."""
    return amount.cast(MONEY_TYPE)


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum an amount over the rows matching `where`, returning 0 if there are none."""
    if isinstance(amount, str):
        amount = col(amount)
    if where is not None:
        amount = when(where, amount)
    return to_money(coalesce(F.sum(amount), lit(0)))


def debit_and_credit(net: Column) -> list[Column]:
    """Aggregate positive net amounts as `debit` and the absolute values of negative ones as `credit`."""
    return [total(net, net > 0).alias("debit"), total(-net, net < 0).alias("credit")]


def share(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` as a double, or null if the denominator is not positive."""
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))
