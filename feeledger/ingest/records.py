"""Parse, cast and validate export records.

The input has one row per line: `upload_id`, `uploaded_at`, `line_no` and `line_text`. An invalid
record never fails its upload; it gets a rejection `reason` and keeps its raw text for quarantine.
"""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    substr,
    trim,
    when,
)

from feeledger.functions import dates, fields
from feeledger.functions.modes import canonical_mode
from feeledger.rules import LEDGER_DIALECT, SIMPLE_DIALECT, Dialect
from feeledger.schemas import (
    AMOUNT_COLUMNS,
    LEDGER_FIELDS,
    LINE_AMOUNT_TYPE,
    SIMPLE_AMOUNT_TYPE,
    SIMPLE_AMOUNT_COLUMNS,
    SIMPLE_FIELDS,
)

POSITION_COLUMNS = ("upload_id", "line_no")


def skip_preamble(lines_df: DataFrame, dialect: Dialect = LEDGER_DIALECT) -> DataFrame:
    """Drop the preamble lines at the start of each export, regardless of their content."""
    return lines_df.filter(~col("line_no").between(1, dialect.preamble_lines))


def drop_blank_lines(lines_df: DataFrame) -> DataFrame:
    """Strip trailing carriage returns and drop blank lines."""
    text = col("line_text")
    return lines_df.withColumn("line_text", fields.strip_carriage_return(text)).filter(
        ~fields.is_blank(text)
    )


def split_fields(records_df: DataFrame, field_names: Iterable[str]) -> DataFrame:
    """Add one string column per field (`''` if empty) and a boolean `malformed` flag."""
    return (
        records_df.select(
            "*",
            _expand_struct(
                fields.parse_csv_record(col("line_text"), list(field_names))
            ),
        )
        .withColumn(fields.MALFORMED, isnotnull(fields.MALFORMED))
        .fillna("", list(field_names))
    )


def split_ledger_fields(
    lines_df: DataFrame, dialect: Dialect = LEDGER_DIALECT
) -> DataFrame:
    """Split full-export records into 27 string columns."""
    return split_fields(
        drop_blank_lines(skip_preamble(lines_df, dialect)), LEDGER_FIELDS
    )


def parse_ledger_records(
    lines_df: DataFrame, dialect: Dialect = LEDGER_DIALECT
) -> DataFrame:
    """Parse, clean and validate full-export records, setting `reason` on rejected ones."""
    return cast_and_validate_ledger_fields(
        split_ledger_fields(lines_df, dialect), dialect
    )


def cast_and_validate_ledger_fields(
    records_df: DataFrame, dialect: Dialect = LEDGER_DIALECT, kept: Iterable[str] = ()
) -> DataFrame:
    """Cast, clean and validate the 27 ledger fields, passing through the extra columns listed in `kept`."""
    records_df = with_parsed_columns(
        records_df,
        sr_no=fields.parse_serial(col("sr_no")),
        trandate=dates.strip_time(col("trandate"), dialect.date_forms),
        entrymode=canonical_mode(col("entrymode")),
        receiptid=fields.expand_receipt(col("receiptid")),
    )
    records_df = with_parsed_columns(
        records_df, trandate=dates.parse_date(col("trandate"), dialect.date_forms)
    )
    records_df = with_parsed_columns(
        records_df,
        **{
            name: fields.parse_amount(col(name), LINE_AMOUNT_TYPE)
            for name in AMOUNT_COLUMNS
        },
    )
    rejection_rules = {
        "sr_no": isnull("sr_no"),
        "date": isnull("trandate"),
        "amount": _any_of(map(isnull, AMOUNT_COLUMNS)),
    }
    return _with_rejection_reason(records_df, rejection_rules, [*LEDGER_FIELDS, *kept])


def parse_simple_records(
    lines_df: DataFrame, dialect: Dialect = SIMPLE_DIALECT
) -> DataFrame:
    """Parse and validate simple-export records, setting `reason` on rejected ones.

    Blank dates are allowed, and no values are repaired.
    """
    text = col("line_text")
    has_bom = (col("line_no") == 1) & text.startswith(fields.BYTE_ORDER_MARK)
    lines_df = lines_df.withColumn(
        "line_text", when(has_bom, substr(text, lit(2))).otherwise(text)
    )

    raw_dates = {
        name: trim(name)
        for name, field_type in SIMPLE_FIELDS.items()
        if field_type == "date"
    }
    records_df = with_parsed_columns(
        split_fields(drop_blank_lines(skip_preamble(lines_df, dialect)), SIMPLE_FIELDS),
        **{
            name: dates.parse_date(raw_date, dialect.date_forms)
            for name, raw_date in raw_dates.items()
        },
        **{f"{name}_given": raw_date != "" for name, raw_date in raw_dates.items()},
        **{
            name: fields.parse_amount(col(name), SIMPLE_AMOUNT_TYPE)
            for name in SIMPLE_AMOUNT_COLUMNS
        },
    )
    rejection_rules = {
        "date": _any_of(col(f"{name}_given") & isnull(name) for name in raw_dates),
        "amount": _any_of(map(isnull, SIMPLE_AMOUNT_COLUMNS)),
    }
    return _with_rejection_reason(records_df, rejection_rules, SIMPLE_FIELDS)


def get_valid_records(records_df: DataFrame) -> DataFrame:
    """Return the records that passed validation, which become the staged lines."""
    return records_df.filter(isnull("reason")).drop("reason", "line_text")


def get_rejected_records(records_df: DataFrame) -> DataFrame:
    """Return the source position, rejection reason and raw text of each rejected record."""
    return records_df.filter(isnotnull("reason")).select(
        *POSITION_COLUMNS, "reason", "line_text"
    )


def _with_rejection_reason(
    records_df: DataFrame,
    rejection_rules: Mapping[str, Column],
    output_columns: Iterable[str],
) -> DataFrame:
    """Set `reason` to the first matching rejection rule. Only rejected records keep their raw text."""
    rejection_rules = {"fields": col(fields.MALFORMED), **rejection_rules}
    reason = coalesce(
        *[when(condition, name) for name, condition in rejection_rules.items()]
    )
    rejected_text = when(isnotnull("reason"), col("line_text")).alias("line_text")
    return records_df.withColumn("reason", reason).select(
        *POSITION_COLUMNS, "uploaded_at", "reason", rejected_text, *output_columns
    )


def with_parsed_columns(records_df: DataFrame, **parsed_columns: Column) -> DataFrame:
    """Add or replace expensive columns so that downstream steps do not re-evaluate them."""
    passthrough_columns = [
        name for name in records_df.columns if name not in parsed_columns
    ]
    return records_df.select(
        *passthrough_columns,
        _expand_struct(
            F.struct(*[expr.alias(name) for name, expr in parsed_columns.items()])
        ),
    )


def _expand_struct(struct: Column) -> Column:
    """Expand a struct into columns, evaluating it once in a separate plan node.

    With a plain select, each downstream filter would repeat the parsing, and codegen would fuse all
    steps into one method too large for the JVM to compile, which runs three times slower.
    """
    return inline(array(struct))


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)
