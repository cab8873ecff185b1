"""Test CSV record splitting and field parsing. All inputs are synthetic, and many are deliberately malformed."""

import random
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from feeledger.functions import dates, fields, modes
from tests.support import parse_date


def assert_column_results(spark, column_fn, expected: dict) -> None:
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert dict(df.select("text", column_fn(col("text"))).collect()) == expected


def reference_split_record(record: str) -> list[str]:
    """Split a CSV record character by character, as a reference for the Spark parsers."""
    values, state = [""], "start"
    for character in record:
        if character == "," and state != "quoted":
            values.append("")
            state = "start"
        elif character == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif character == '"' and state == "closed":
            values[-1] += character
            state = "quoted"
        else:
            values[-1] += character
            state = "quoted" if state == "quoted" else "plain"
    return values


def test_csv_parsing_matches_reference_on_random_records(spark):
    rng = random.Random(7)
    alphabet = '""",,,a \\\r\n#\té\0\ufeff\uffff'
    records = {
        "".join(rng.choices(alphabet, k=rng.randint(1, 10))) for _ in range(20_000)
    }
    text_col = col("text")
    df = spark.createDataFrame([(record,) for record in records], "text string").select(
        text_col,
        fields.split_csv_values(text_col),
        fields.parse_csv_record(text_col, ["a", "b", "c"]),
    )
    for record, values, parsed in df.collect():
        expected = reference_split_record(record)
        assert values == expected, repr(record)
        assert (parsed.malformed is None) == (len(expected) == 3), repr(record)
        if len(expected) == 3:
            assert [value or "" for value in parsed[:3]] == expected, repr(record)


def test_excess_fields_are_flagged_malformed_and_long_fields_are_not_truncated(spark):
    long_text = "x," * 50_000
    assert_column_results(
        spark,
        lambda text: fields.parse_csv_record(text, ["a", "b"])["malformed"].isNotNull(),
        {long_text: True},
    )
    assert_column_results(
        spark,
        lambda text: fields.parse_csv_record(text, ["a", "b"])["b"],
        {f'1,"{long_text}"': long_text},
    )
    assert_column_results(
        spark,
        lambda text: fields.parse_csv_record(text, ["a", "b"])["b"],
        {'1,"' + 'x""' * 50_000: 'x"' * 50_000},
    )


def test_csv_parsing_is_independent_of_record_length(spark):
    fee_heads = {
        '"Lab" Fee': "Lab Fee",
        'Lab "Fee"': 'Lab "Fee"',
        '"a""b" "c"': 'a"b "c"',
        '"x" ': "x ",
        '"a,b"': "a,b",
    }
    expected = {
        f"1,{raw},{'x' * length}": parsed
        for raw, parsed in fee_heads.items()
        for length in (1, 19_000, 21_000)
    }
    assert_column_results(
        spark,
        lambda text: fields.parse_csv_record(text, ["a", "b", "c"])["b"],
        expected,
    )


def test_bom_is_preserved_in_first_record_of_task(spark):
    assert_column_results(
        spark,
        lambda text: fields.parse_csv_record(text, ["a", "b"])["a"],
        {"\ufeffDUE,1": "\ufeffDUE"},
    )


def test_amounts_round_half_away_from_zero(spark):
    valid = {
        "": "0",
        "  ": "0",
        " 12 ": "12",
        "+.5": "0.50",
        "5.": "5",
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.00499999999999999999999999999999999999999999": "1",
        "1.5e2": "150",
        "15E-3": "0.02",
        "9999999999.994": "9999999999.99",
        "0E+99": "0",
        "7E-2000000000": "0",
    }
    overflowing = ["9999999999.995", "1E+10", "1E+2147483647"]
    invalid = [
        *overflowing,
        "1,000",
        "(5)",
        "NaN",
        "1d",
        "-",
        ".",
        "1e",
        "\t1",
        "1\r",
        "٣",
    ]
    expected = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert_column_results(
        spark, lambda text: fields.parse_amount(text, "decimal(12,2)"), expected
    )


def test_parse_serial_accepts_only_ascii_digits(spark):
    invalid = dict.fromkeys(["", "-1", "+1", "1.0", "9" * 19, "٣", "1\r"])
    assert_column_results(
        spark, fields.parse_serial, {" 007 ": 7, "0": 0, "9" * 18: 10**18 - 1} | invalid
    )


def test_receipt_ids_are_expanded_only_from_uppercase_scientific_notation(spark):
    expanded = {
        "4.51E+11": "451000000000",
        " 4.515E+2 ": "452",
        "-2.5E+0": "-3",
        "1E+37": "1" + "0" * 37,
        "0E+50": "0",
    }
    unchanged = ["4.51e+11", "4.51E11", "4.51E-2", "RE+7", "1E+38", "007", " ", ""]
    assert_column_results(
        spark, fields.expand_receipt, expanded | {text: text for text in unchanged}
    )


def test_parses_default_date_formats(spark):
    third_of_february = "2024-2-3 2024/02/03 3-2-2024 03.2.2024 2/3/2024 2/3/24 3-FEB-2024 03-feb-24".split()
    edge_cases = {
        " 2024-02-03 9:30 AM": "2024-02-03",
        "1-Jan-69": "2069-01-01",
        "1/1/70": "1970-01-01",
        "2/29/96": "1996-02-29",
    }
    invalid = [
        "",
        *"25/4/2024 2023-02-29 3-2-24 3-February-2024 2024-02-03T09 0000-01-01 45325 2024-2".split(),
    ]
    expected = dict.fromkeys(third_of_february, parse_date("2024-02-03")) | {
        text: parse_date(date) for text, date in edge_cases.items()
    }
    assert_column_results(
        spark,
        lambda text: dates.parse_date(dates.strip_time(text)),
        expected | dict.fromkeys(invalid),
    )


def test_dates_with_spaces_and_month_names_require_explicit_formats(spark):
    formats = ["yyyy-M-d", "d MMM yyyy", "d MMMM yyyy", "MMMM d, yyyy"]
    raw_dates = ["5 Apr 2020", " 05 APRIL 2020 10:30 AM", "april 5, 2020"]
    expected = dict.fromkeys([*raw_dates, "2020-04-05 10:30"], parse_date("2020-04-05"))
    invalid = dict.fromkeys(
        ["31 April 2020", "5 Aprile 2020", "5 April 20200", "5 April"]
    )
    assert_column_results(
        spark,
        lambda text: dates.parse_date(dates.strip_time(text, formats), formats),
        expected | invalid,
    )
    assert_column_results(
        spark,
        lambda text: dates.parse_date(dates.strip_time(text)),
        dict.fromkeys(raw_dates),
    )


@pytest.mark.parametrize("form", ["dd/MM/yyyy", "d/M", "d/d/yyyy", "yy-M-d", ""])
def test_rejects_unsupported_date_formats(spark, form):
    with pytest.raises(ValueError, match="not a date form"):
        dates.parse_date(col("text"), [form])


def test_canonical_mode_normalizes_ascii_case_only(spark):
    normalized = {
        "FUNDTRANSFER": "Fundtransfer",
        "rcpt": "RCPT",
        "RevConcession": "REVCONCESSION",
    }
    assert_column_results(
        spark,
        modes.canonical_mode,
        normalized
        | {text: text for text in ["DUE", " due", "ſcholarship", "opening", ""]},
    )


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (modes.module_of, {"Mess Fine": "academicmisc", "Messaging": "hostel"}),
        (modes.module_of, {"library fine": "academic", "": "academic"}),
        (modes.inactive_flag, {"RCPT": 0, "REVJV": 1, "Fundtransfer": None}),
        (
            modes.listed_mode,
            {"REVCONCESSION": "SCHOLARSHIPREV/REVCONCESSION", "REVDUE": "REVDUE"},
        ),
    ],
)
def test_classification(spark, function, expected):
    assert_column_results(spark, function, expected)
