"""Pre-import checks for export files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    day,
    get,
    lit,
    month,
    posexplode,
    to_date,
    when,
)

from feeledger import rules
from feeledger.functions import dates, fields
from feeledger.functions.amounts import gross_amount, total
from feeledger.ingest.records import (
    POSITION_COLUMNS,
    get_valid_records,
    split_ledger_fields,
    cast_and_validate_ledger_fields,
)
from feeledger.operators.joins import lookup_join
from feeledger.operators.stack import union_with_label
from feeledger.schemas import AMOUNT_COLUMNS

MONTH_FIRST_FORMS = ("M/d/yyyy", "M/d/yy")

# The importer rejects this format, but a match indicates that a file's slash-separated dates are day-first.
DAY_FIRST_SLASH_FORM = "d/M/yyyy"


def build_preflight_report(
    staged_lines: DataFrame,
    branches: DataFrame,
    feecategory: DataFrame,
    feetypes: DataFrame,
) -> DataFrame:
    """Report each upload's unknown branches and entry modes, and the fee heads and categories it would add."""
    column_by_finding = {
        "unknown_branch": "branch_name",
        "unrouted_mode": "entrymode",
        "new_head": "f_name",
        "new_category": "fee_category",
    }
    lookup_values = union_with_label(
        "finding",
        {
            finding: table.select(col(column_by_finding[finding]).alias("found_value"))
            for finding, table in (
                ("unknown_branch", branches),
                ("new_head", feetypes),
                ("new_category", feecategory),
            )
        },
    )
    finding = col("finding")
    value = col("found_value")
    is_allowed = when(
        finding == "unrouted_mode", value.isin(*rules.POSTED_MODES)
    ).otherwise((finding != "unknown_branch") & (value == ""))
    candidates = (
        staged_lines.withColumn("amount", gross_amount())
        .unpivot(
            ["upload_id", "line_no", "amount"],
            [col(column).alias(name) for name, column in column_by_finding.items()],
            "finding",
            "found_value",
        )
        .filter(~is_allowed)
        .groupBy("upload_id", "finding", "found_value")
        .agg(
            count("*").alias("lines"),
            F.min("line_no").alias("first_line"),
            total("amount").alias("amount"),
        )
    )
    known_values = lookup_values.filter(value != "").distinct()
    return lookup_join(
        candidates, known_values, ["finding", "found_value"], "left_anti"
    ).select(candidates.columns)


def date_forms(lines: DataFrame) -> DataFrame:
    """Profile each export's date formats, counting ambiguous day/month dates and dates after the upload.

    `lines` must include `uploaded_at`. Records are counted even if another field is invalid.
    """
    formats = (*rules.LEDGER_DIALECT.date_forms, DAY_FIRST_SLASH_FORM)
    parsed_dates = {
        fmt: dates.parse_date_with_format(col("text"), fmt) for fmt in formats
    }
    matched_format = coalesce(
        *[when(date.isNotNull(), fmt) for fmt, date in parsed_dates.items()],
        lit("unreadable"),
    )
    date = col("date")
    record_count = col("records")
    is_ambiguous = (
        col("date_form").isin(*MONTH_FIRST_FORMS)
        & (day(date) <= 12)
        & (day(date) != month(date))
    )
    return (
        split_ledger_fields(lines)
        .filter(~col(fields.MALFORMED))
        .groupBy(
            "upload_id",
            to_date("uploaded_at").alias("arrived"),
            dates.strip_time(col("trandate")).alias("text"),
        )
        .agg(count("*").alias("records"))
        .withColumns(
            {"date": coalesce(*parsed_dates.values()), "date_form": matched_format}
        )
        .groupBy("upload_id", "date_form")
        .agg(
            F.sum(record_count).alias("records"),
            F.sum(when(is_ambiguous, record_count).otherwise(0)).alias("ambiguous"),
            F.sum(when(date > col("arrived"), record_count).otherwise(0)).alias(
                "after_upload"
            ),
            F.min(date).alias("first_date"),
            F.max(date).alias("last_date"),
        )
    )


def find_repaired_values(lines: DataFrame) -> DataFrame:
    """Return the raw (`written`) and cleaned (`staged`) version of each value that staging changes.

    Covers entry mode case normalization, receipt numbers expanded from scientific notation, and amounts
    rounded to cents. Formatting-only differences in a number or date are ignored.
    """
    text_columns = ("entrymode", "receiptid")
    records = split_ledger_fields(lines).withColumn(
        "written", array(*text_columns, *AMOUNT_COLUMNS)
    )
    field_values = get_valid_records(
        cast_and_validate_ledger_fields(records, kept=["written"])
    ).select(
        *POSITION_COLUMNS,
        array(*text_columns).alias("texts"),
        array(*AMOUNT_COLUMNS).alias("amounts"),
        posexplode("written"),
    )
    raw_value, position = col("col"), col("pos")
    text = get("texts", position)
    amount = get("amounts", position - len(text_columns))
    is_changed = coalesce(
        text != raw_value, fields.parse_amount(raw_value, "decimal(38,27)") != amount
    )
    return field_values.filter(is_changed).select(
        *POSITION_COLUMNS,
        get(lit([*text_columns, *AMOUNT_COLUMNS]), position).alias("field"),
        raw_value.alias("written"),
        coalesce(text, amount.cast("string")).alias("staged"),
    )
