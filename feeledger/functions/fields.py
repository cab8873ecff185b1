"""Split CSV export records into fields and parse numeric values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_csv,
    get,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring,
    transform,
    trim,
    when,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
MALFORMED = "malformed"

_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": MALFORMED}
# Spark's CSV parser is limited to 20,480 fields and treats two characters as end-of-input or end-of-line markers.
_SAFE_RECORD_BYTES = 20_000
_PARSER_MARKERS = ("\x00", "\uffff")
_FIELD_AFTER_COMMA = r',((?:"(?:[^"]++|"")*+)?[^,]*+)'
_QUOTED_FIELD = r'^"((?:[^"]++|"")*+)"?'
_QUOTED_FIELD_PREFIX = r'"(?:[^"]++|"")*+'
_FIELD = rf"(?:{_QUOTED_FIELD_PREFIX})?+[^,]*+"
_TEXT_AFTER_QUOTE = (
    rf'^(?:(?:{_QUOTED_FIELD_PREFIX}"|(?!")[^,]*+),)*+{_QUOTED_FIELD_PREFIX}"[^,]'
)

_MANTISSA = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
# Exponents of five or more digits would stall a cast. Such values either overflow or evaluate to 0.
_DECIMAL = rf"^{_MANTISSA}(?:[eE][+-]?0*[0-9]{{1,4}})?\z"
_ZERO_OR_UNDERFLOW = (
    rf"^(?:[+-]?(?:0++\.?0*+|\.0++)[eE][+-]?[0-9]++|{_MANTISSA}[eE]-0*+[0-9]{{5,}})\z"
)


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    without_last_byte = substring(line.cast("binary"), 1, octet_length(line) - 1).cast(
        "string"
    )
    return when(line.endswith("\r"), without_last_byte).otherwise(line)


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only spaces."""
    return trim(text) == ""


def normalize_name(name: Column) -> Column:
    """Lowercase a name and remove all whitespace for comparison."""
    return regexp_replace(lower(name), r"\p{IsWhite_Space}", "")


def parse_csv_record(text: Column, field_names: Sequence[str]) -> Column:
    """Parse a CSV record into a struct of strings, with `malformed` set if the field count is wrong.

    Spark's CSV parser fails the job on records that exceed its field limit, drops a byte-order mark
    from each task's first record, misreads two rare characters and a trailing opening quote, and keeps
    a field's quotes when text follows the closing one. Potentially affected records fall back to regex
    parsing, so the result is always consistent with `split_csv_values`.
    """

    def to_struct(values: Column) -> Column:
        malformed = when(size(values) != len(field_names), text).alias(MALFORMED)
        return struct(
            *[get(values, index).alias(name) for index, name in enumerate(field_names)],
            malformed,
        )

    schema = ", ".join(f"`{name}` string" for name in (*field_names, MALFORMED))
    needs_fallback = (
        (octet_length(text) > _SAFE_RECORD_BYTES)
        | text.startswith(BYTE_ORDER_MARK)
        | text.endswith(',"')
    )
    needs_fallback |= text.contains('"') & text.rlike(_TEXT_AFTER_QUOTE)
    for marker in _PARSER_MARKERS:
        needs_fallback |= text.contains(marker)
    regex_parsed = transform(array(split_csv_values(text)), to_struct)[0]
    return when(needs_fallback, regex_parsed).otherwise(
        from_csv(text, schema, _CSV_OPTIONS)
    )


def split_csv_values(record: Column) -> Column:
    """Split a CSV record into any number of unquoted values. An unclosed quote consumes the rest of the record."""

    def unquote(field: Column) -> Column:
        content = replace(regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), lit('"'))
        suffix = regexp_replace(field, _QUOTED_FIELD, "")
        return when(field.startswith('"'), concat(content, suffix)).otherwise(field)

    fields = regexp_extract_all(concat(lit(","), record), lit(_FIELD_AFTER_COMMA))
    return when(record.contains('"'), transform(fields, unquote)).otherwise(
        split(record, ",")
    )


def has_field_count(record: Column, count: int) -> Column:
    """Return whether a record has exactly `count` fields."""
    return record.rlike(rf"^(?:{_FIELD},){{{count - 1}}}{_FIELD}\z")


def ends_inside_quotes(record: Column) -> Column:
    """Return whether the last field starts with an unclosed quote. A mid-field quote does not start quoting."""
    return record.contains('"') & record.rlike(
        rf"^(?:{_FIELD},)*+{_QUOTED_FIELD_PREFIX}\z"
    )


def csv_field(value: Column) -> Column:
    """Format a value as a CSV field, quoting it only if it contains a comma, quote or line break."""
    quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
    return when(value.rlike(r'[,"\r\n]'), quoted).otherwise(value)


def parse_serial(text: Column) -> Column:
    """Parse a serial number of 1 to 18 digits, returning null if invalid."""
    digits = trim(text)
    return when(digits.rlike(r"^[0-9]{1,18}\z"), digits.try_cast("bigint"))


def parse_decimal(text: Column, decimal_type: str) -> Column:
    """Parse a decimal, rounding half away from zero. Return null on invalid input or overflow."""
    trimmed = trim(text)
    value = when(trimmed.rlike(_DECIMAL), trimmed.try_cast(decimal_type))
    return coalesce(
        value, when(trimmed.rlike(_ZERO_OR_UNDERFLOW), lit(0).cast(decimal_type))
    )


def parse_amount(text: Column, decimal_type: str) -> Column:
    """Parse an amount as a decimal, returning 0 if blank and null on invalid input or overflow."""
    is_zero_or_blank = trim(text).isin("0", "0.00", "")
    return when(is_zero_or_blank, lit(0).cast(decimal_type)).otherwise(
        parse_decimal(text, decimal_type)
    )


def expand_receipt(receipt: Column) -> Column:
    """Expand a receipt number that a spreadsheet saved in scientific notation, such as `4.51E+11`."""
    digits = when(
        receipt.contains("E+"), parse_decimal(receipt, "decimal(38,0)").cast("string")
    )
    return coalesce(digits, receipt)


def looks_rounded(receipt: Column) -> Column:
    """Return whether a long receipt number has only zeros after the six significant digits a spreadsheet keeps."""
    return receipt.rlike(r"^[0-9]{6}0{6,}\z")
