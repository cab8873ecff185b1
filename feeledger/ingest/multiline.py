"""Reassemble CSV records with line breaks in quoted fields, without reading a whole file in one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    isnotnull,
    isnull,
    lit,
    octet_length,
    replace,
    some,
    struct,
    when,
)

from feeledger.functions import fields
from feeledger.ingest.records import (
    skip_preamble,
    split_fields,
    cast_and_validate_ledger_fields,
)
from feeledger.operators.joins import lookup_join
from feeledger.operators.running import max_before, with_running_aggregates
from feeledger.rules import LEDGER_DIALECT, Dialect
from feeledger.schemas import LEDGER_FIELDS
from feeledger.sources.scratch import materialize

BLOCK_LINES = 20_000

_BLOCK_KEYS = ("upload_id", "block")
_LINE_COLUMNS = ("upload_id", "uploaded_at", "line_no", "line_text")


def join_lines(
    lines_df: DataFrame,
    dialect: Dialect = LEDGER_DIALECT,
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Merge the lines after the preamble into records with `first_line`, `last_line`, `closed` and `text`.

    A line with an odd number of quotes toggles the quote state, opening or closing a multiline record.
    A line preceded by an odd number of toggles therefore continues the record opened by the latest one.
    Blocks of lines are processed independently, given only the quote state at the start of each block.
    """
    line_no = col("line_no")
    text = fields.strip_carriage_return(col("line_text"))
    quote_count = octet_length("line_text") - octet_length(
        replace("line_text", lit('"'))
    )
    body_df = lines_df.filter(line_no > dialect.preamble_lines).select(
        "upload_id",
        "uploaded_at",
        (line_no - line_no % block_lines).alias("block"),
        line_no,
        text.alias("text"),
        when(quote_count % 2 == 1, line_no).alias("toggle"),
    )

    preceding_window = (
        Window.partitionBy(*_BLOCK_KEYS)
        .orderBy(line_no)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = (
        count("toggle").over(preceding_window) + isnotnull("open_since").cast("int")
    ) % 2 == 1
    record_start = coalesce(F.max("toggle").over(preceding_window), col("open_since"))
    assigned_df = lookup_join(
        body_df,
        materialize(_find_continuation_blocks(body_df), "open-records"),
        _BLOCK_KEYS,
    ).withColumn("first_line", when(is_continuation, record_start).otherwise(line_no))

    is_single_line = (col("first_line") == line_no) & isnull("toggle")
    single_line_df = assigned_df.filter(is_single_line).select(
        "upload_id",
        "uploaded_at",
        "first_line",
        line_no.alias("last_line"),
        lit(True).alias("closed"),
        "text",
    )
    multiline_df = (
        assigned_df.filter(~is_single_line)
        .groupBy("upload_id", "first_line")
        .agg(
            F.min("uploaded_at").alias("uploaded_at"),
            F.max(line_no).alias("last_line"),
            (count("toggle") % 2 == 0).alias("closed"),
            array_join(
                array_sort(collect_list(struct(line_no, "text")))["text"], "\n"
            ).alias("text"),
        )
    )
    return single_line_df.filter(~fields.is_blank(col("text"))).unionByName(
        multiline_df
    )


def parse_multiline_records(
    lines_df: DataFrame, dialect: Dialect = LEDGER_DIALECT
) -> DataFrame:
    """Return one row per reassembled record, with a variable-length `fields` array of strings."""
    records_df = join_lines(lines_df, dialect)
    return records_df.withColumn("fields", fields.split_csv_values(col("text"))).drop(
        "uploaded_at", "text"
    )


def parse_multiline_ledger_records(
    lines_df: DataFrame, dialect: Dialect = LEDGER_DIALECT
) -> DataFrame:
    """Parse and validate full exports, preserving quoted line breaks. Each record keeps its first line number.

    This is stricter than `join_lines`, so a stray quote cannot cause a record to be lost. A multiline
    record must begin on a line that starts with a serial number and ends inside a quoted field, and runs
    to the first line that ends outside quotes. No intermediate line may be a complete record, and the
    result must have the expected field count. Otherwise each line is parsed separately. Complete
    single-line records are not shuffled.
    """
    text = col("line_text")
    body_df = (
        skip_preamble(lines_df, dialect)
        .select(*_LINE_COLUMNS)
        .withColumn("line_text", fields.strip_carriage_return(text))
    )
    has_serial = text.rlike('^[ "]*+[0-9]')
    opens_record = has_serial & fields.ends_inside_quotes(text)
    is_complete = (
        has_serial & fields.has_field_count(text, len(LEDGER_FIELDS)) & ~opens_record
    )
    closes_record = ~opens_record & ~fields.ends_inside_quotes(concat(lit('"'), text))
    fragments_df = materialize(
        body_df.filter(~is_complete).withColumns(
            {"opens": opens_record, "closes": closes_record}
        ),
        "fragments",
    )
    records_df = body_df.filter(is_complete).unionByName(
        _merge_fragments(fragments_df).filter(~fields.is_blank(text))
    )
    return cast_and_validate_ledger_fields(
        split_fields(records_df, LEDGER_FIELDS), dialect
    )


def _merge_fragments(fragments_df: DataFrame) -> DataFrame:
    """Merge fragments that form a complete record into one row, keeping the rest as separate lines."""
    line_no = col("line_no")
    first_line = col("first_line")
    record_keys = ["upload_id", "first_line"]
    last_event = max_before(
        when(col("opens") | col("closes"), struct(line_no, "opens"))
    )
    assigned_df = with_running_aggregates(
        fragments_df, ["upload_id"], ["line_no"], event=last_event
    ).withColumn(
        "first_line",
        when(col("opens"), line_no).when(col("event.opens"), col("event.line_no")),
    )
    assigned_df = materialize(assigned_df, "fragments")
    # Complete records are excluded from the fragments, so a gap in line numbers means one interrupts the span.
    is_closed_and_contiguous = some("closes") & (
        count("*") == F.max(line_no) - F.min(line_no) + 1
    )
    spans_df = (
        assigned_df.filter(first_line.isNotNull())
        .groupBy(*record_keys)
        .agg(is_closed_and_contiguous.alias("unbroken"))
        .filter("unbroken")
    )
    text = array_join(
        array_sort(collect_list(struct(line_no, "line_text")))["line_text"], "\n"
    )
    merged_df = materialize(
        lookup_join(assigned_df, spans_df, record_keys, "left_semi")
        .groupBy(*record_keys)
        .agg(F.min("uploaded_at").alias("uploaded_at"), text.alias("line_text"))
        .filter(fields.has_field_count(col("line_text"), len(LEDGER_FIELDS))),
        "joined-records",
    )
    unmerged_df = lookup_join(
        assigned_df, merged_df.select(*record_keys), record_keys, "left_anti"
    )
    return unmerged_df.select(*_LINE_COLUMNS).unionByName(
        merged_df.withColumnRenamed("first_line", "line_no")
    )


def _find_continuation_blocks(body_df: DataFrame) -> DataFrame:
    """Return the blocks that start mid-record, with that record's first line number as `open_since`."""
    preceding_window = (
        Window.partitionBy("upload_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_open = F.sum("toggles").over(preceding_window) % 2 == 1
    return (
        body_df.groupBy(*_BLOCK_KEYS)
        .agg(count("toggle").alias("toggles"), F.max("toggle").alias("last_toggle"))
        .select(
            *_BLOCK_KEYS,
            when(is_open, F.max("last_toggle").over(preceding_window)).alias(
                "open_since"
            ),
        )
        .filter(isnotnull("open_since"))
    )
