"""Repair quarantined records that a spreadsheet reformatted but whose values are still unambiguous.

Import validation stays strict. Repaired lines are proposals for a clerk to review and submit as a new upload.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    date_add,
    date_format,
    forall,
    get,
    isnotnull,
    lit,
    regexp_replace,
    replace,
    size,
    struct,
    transform,
    when,
    year,
)

from feeledger.functions import dates, fields
from feeledger.functions.amounts import gross_amount, to_money
from feeledger.ingest.records import (
    POSITION_COLUMNS,
    split_fields,
    cast_and_validate_ledger_fields,
    with_parsed_columns,
)
from feeledger.rules import LAST_TWO_DIGIT_YEAR, LEDGER_DIALECT, Dialect
from feeledger.schemas import AMOUNT_COLUMNS, LEDGER_FIELDS, LINE_AMOUNT_TYPE

# Day zero for spreadsheet serial dates, which appear when a cell has lost its date format.
SPREADSHEET_EPOCH = datetime.date(1899, 12, 30)

_SERIAL_DATE_PATTERN = r"^[0-9]{5}\z"
_PLAUSIBLE_YEAR_RANGE = (LAST_TWO_DIGIT_YEAR - 99, LAST_TWO_DIGIT_YEAR)
_ZERO_FRACTION_PATTERN = r"^ *([0-9]+)\.0+ *\z"
# Matches thousands separators and Indian digit grouping, as in 1,00,000, but not a decimal comma.
_GROUPED_DIGITS_PATTERN = (
    r"^ *[(+-]?[1-9][0-9]{0,2}(?:,[0-9]{2,3}){0,4},[0-9]{3}(?:\.[0-9]*)?\)? *\z"
)
_ACCOUNTING_NEGATIVE_PATTERN = r"^ *\(([0-9.]+)\) *\z"


def repair_rejected_records(
    records: DataFrame, dialect: Dialect = LEDGER_DIALECT
) -> DataFrame:
    """Return each rejected record from full exports, with a `mended_text` that passes validation where possible.

    `repairs` lists the repairs applied, and `trandate` and `amount` are the values that would be staged.
    All four columns are null if the record is still invalid. The possible repairs are:

    - `fields`: the remark is missing or is split by an unquoted comma;
    - `sr_no`: an integer serial number is formatted as a decimal, as in `12.0`;
    - `date`: the date only parses as day-first, or is a spreadsheet serial date;
    - `amount`: the amount has digit separators, or uses parentheses for a negative value.
    """
    rejects = records.filter(isnotnull("reason")).select(
        *POSITION_COLUMNS,
        "uploaded_at",
        col("reason").alias("rejected_for"),
        "line_text",
    )
    parsed = _extract_fields(
        with_parsed_columns(rejects, values=fields.split_csv_values(col("line_text")))
    )
    repaired = with_parsed_columns(
        parsed,
        written=struct("sr_no", "trandate", *AMOUNT_COLUMNS),
        sr_no=regexp_replace("sr_no", _ZERO_FRACTION_PATTERN, "$1"),
        trandate=_repair_date(col("trandate"), dialect),
        **{name: _repair_amount(col(name)) for name in AMOUNT_COLUMNS},
    )
    csv_line = array_join(transform(array(*LEDGER_FIELDS), fields.csv_field), ",")
    proposals = with_parsed_columns(
        repaired,
        repairs=_describe_repairs(),
        line_text=when(_is_aligned(), csv_line).otherwise(""),
    )

    passthrough_columns = ["rejected_for", "repairs", "mended_text"]
    lines = proposals.withColumn("mended_text", col("line_text")).select(
        *POSITION_COLUMNS, "uploaded_at", "line_text", *passthrough_columns
    )
    validated = cast_and_validate_ledger_fields(
        split_fields(lines, LEDGER_FIELDS), dialect, passthrough_columns
    )
    result_columns = ("repairs", "mended_text", "trandate", "amount")
    return validated.withColumn("amount", to_money(gross_amount())).select(
        *POSITION_COLUMNS,
        col("rejected_for").alias("reason"),
        *[
            when(validated["reason"].isNull(), col(name)).alias(name)
            for name in result_columns
        ],
    )


def _extract_fields(records: DataFrame) -> DataFrame:
    """Expand `values` into the export's columns, joining everything after the last amount into the remark."""
    *leading_fields, remark_field = LEDGER_FIELDS
    remark = array_join(F.slice("values", len(LEDGER_FIELDS), size("values")), ",")
    return records.withColumns(
        {
            **{name: get("values", index) for index, name in enumerate(leading_fields)},
            remark_field: remark,
        }
    )


def _is_aligned() -> Column:
    """Check that the amounts are in their expected columns.

    A record with the wrong field count passes only if it has nine non-blank amounts between a
    non-numeric head and a non-numeric remark. Otherwise a fee could be posted as a payment.
    """

    def is_non_numeric(text: Column) -> Column:
        return fields.parse_decimal(_repair_amount(text), LINE_AMOUNT_TYPE).isNull()

    all_populated = forall(
        array("f_name", *AMOUNT_COLUMNS), lambda value: ~fields.is_blank(value)
    )
    remark_start = coalesce(get("values", len(LEDGER_FIELDS) - 1), lit(""))
    return (size("values") == len(LEDGER_FIELDS)) | (
        all_populated & is_non_numeric(col("f_name")) & is_non_numeric(remark_start)
    )


def _repair_date(text: Column, dialect: Dialect) -> Column:
    date_text = dates.strip_time(text, dialect.date_forms)
    serial_date = when(
        date_text.rlike(_SERIAL_DATE_PATTERN),
        date_add(lit(SPREADSHEET_EPOCH), date_text.try_cast("int")),
    )
    fallback_date = coalesce(
        dates.parse_date_with_format(date_text, "d/M/yyyy"),
        when(year(serial_date).between(*_PLAUSIBLE_YEAR_RANGE), serial_date),
    )
    is_unparseable = dates.parse_date(date_text, dialect.date_forms).isNull()
    return coalesce(
        when(is_unparseable, date_format(fallback_date, dialect.date_forms[0])), text
    )


def _repair_amount(text: Column) -> Column:
    without_separators = when(
        text.rlike(_GROUPED_DIGITS_PATTERN), replace(text, lit(","))
    ).otherwise(text)
    return regexp_replace(without_separators, _ACCOUNTING_NEGATIVE_PATTERN, "-$1")


def _describe_repairs() -> Column:
    def has_changed(*names: str) -> Column:
        return array(*names) != array(*[col("written")[name] for name in names])

    repair_conditions = {
        "fields": size("values") != len(LEDGER_FIELDS),
        "sr_no": has_changed("sr_no"),
        "date": has_changed("trandate"),
        "amount": has_changed(*AMOUNT_COLUMNS),
    }
    return concat_ws(
        ", ", *[when(condition, name) for name, condition in repair_conditions.items()]
    )
