"""Parse export date formats and derive the calendar periods used to organize tables."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    call_function,
    coalesce,
    concat,
    lit,
    month,
    quarter,
    right,
    trim,
    trunc,
    try_to_date,
    when,
    year,
)

from feeledger import rules

_DATE_TOKEN_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "yy": "[0-9]{2}",
    "MMMM": "[A-Za-z]{3,9}",
    "MMM": "[A-Za-z]{3}",
    "M": "[0-9]{1,2}",
    "d": "[0-9]{1,2}",
}


def _date_format_to_regex(fmt: str) -> str:
    tokens = re.split("[,.]? |[-/.]", fmt)
    if not (
        set(tokens) <= _DATE_TOKEN_PATTERNS.keys()
        and sorted(token[0] for token in tokens) == ["M", "d", "y"]
    ):
        raise ValueError(
            f"{fmt} is not a date form: join d, M, MMM or MMMM, and yyyy with -, /, . or a space"
        )
    if "yy" in tokens[:-1]:
        raise ValueError(f"{fmt} is not a date form: a two-digit year must come last")
    return re.sub(
        "[A-Za-z]+", lambda match: _DATE_TOKEN_PATTERNS[match[0]], re.escape(fmt)
    )


def parse_date_with_format(text: Column, fmt: str) -> Column:
    """Parse `text` as a date in the given format, returning null on failure.

    A regex check runs first because each failed parse incurs the cost of an exception.
    """
    date = when(text.rlike(rf"^{_date_format_to_regex(fmt)}\z"), try_to_date(text, fmt))
    if "yyyy" in fmt:
        return date
    is_previous_century = right(text, lit(2)) > str(rules.LAST_TWO_DIGIT_YEAR)[-2:]
    return add_months(date, when(is_previous_century, -1200).otherwise(0))


def strip_time(text: Column, formats: Sequence[str] = ()) -> Column:
    """Trim a date string and truncate it at the first space that is not part of one of `formats`."""
    text = trim(text)
    word_counts = [
        when(text.rlike(rf"^{_date_format_to_regex(fmt)}(?: |\z)"), fmt.count(" ") + 1)
        for fmt in formats
        if " " in fmt
    ]
    return call_function(
        "substring_index", text, lit(" "), coalesce(*word_counts, lit(1))
    )


def parse_date(
    text: Column, formats: Sequence[str] = rules.LEDGER_DIALECT.date_forms
) -> Column:
    """Parse `text` with the first of `formats` that yields a valid date, or return null."""
    return coalesce(*[parse_date_with_format(text, fmt) for fmt in formats])


def month_start(date: Column | str) -> Column:
    """Return the first day of the date's month."""
    return trunc(date, "month")


def month_index(date: Column | str) -> Column:
    """Return a sequential month number for computing differences in calendar months."""
    return year(date) * 12 + month(date)


def quarter_label(date: Column | str) -> Column:
    """Return the date's calendar quarter as a label, such as `2024q3`."""
    return concat(year(date).cast("string"), lit("q"), quarter(date).cast("string"))
