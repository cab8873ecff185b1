"""Repair receipt numbers that are blank in an export or were rounded by a spreadsheet."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    every,
    floor,
    isnotnull,
    left,
    length,
    lit,
    regexp_extract,
    repeat,
    some,
    struct,
    try_add,
    when,
)

from feeledger import rules
from feeledger.functions.fields import looks_rounded
from feeledger.functions.modes import has_mode
from feeledger.operators.joins import lookup_join
from feeledger.operators.running import max_before, min_after, with_running_aggregates
from feeledger.schemas import VOUCHER_KEY
from feeledger.sources.scratch import materialize

_RECEIPT_NUMBER_TYPE = "decimal(38,0)"


def backfill_receipts(lines: DataFrame) -> DataFrame:
    """Return all lines, backfilling blank receipts on collection lines whose voucher has exactly one receipt number.

    `candidates` is null on lines that needed no backfill. Otherwise it counts the distinct
    receipt numbers on the voucher's collection lines, across all uploads.
    """
    is_collection = has_mode(*rules.COLLECTION_MODES)
    receipt = col("receiptid")
    has_receipt = receipt != ""
    candidate_receipts = (
        lines.filter(is_collection & (col("voucherno") != ""))
        .select(*VOUCHER_KEY, receipt)
        .fillna("")
        .distinct()
        .groupBy(*VOUCHER_KEY)
        .agg(
            count_if(has_receipt).alias("candidates"),
            F.max(receipt).alias("offer"),
            every(has_receipt).alias("whole"),
        )
        .filter(~col("whole") & (col("candidates") > 0))
        .drop("whole")
    )
    candidate_count = when(is_collection & ~has_receipt, coalesce("candidates", lit(0)))
    return (
        lookup_join(
            lines.fillna(""),
            materialize(candidate_receipts, "receipt-offers"),
            VOUCHER_KEY,
        )
        .withColumn("candidates", candidate_count)
        .withColumn(
            "receiptid", when(col("candidates") == 1, col("offer")).otherwise(receipt)
        )
        .select(*lines.columns, "candidates")
    )


def recover_rounded_receipts(lines: DataFrame) -> DataFrame:
    """Propose the original number for each voucher whose receipt was rounded to six significant digits.

    A proposal always rounds to the corrupted number. `evidence` gives its source, in priority order:

    - `same_voucher`: found on another line or a resent version of the voucher;
    - `both_neighbours`: inferred from the offset between receipt and voucher numbers, which is the
      same for the previous and next intact vouchers;
    - `counterpart`: the only matching number on the student's entries that this one reverses,
      or on its reversals;
    - `nearest_neighbour`: inferred from the offset of the nearer neighbour only.

    Receipts are matched as strings, so there is no maximum length. Only the neighbour rules use
    arithmetic, which is limited to 38 digits. `proposed_receiptid` and `evidence` are null if no rule applies.
    """
    receipt = col("receiptid")
    is_rounded = col("rounded")
    entries = materialize(
        lines.filter(receipt.rlike(r"^[1-9][0-9]{11,}\z"))
        .fillna("")
        .groupBy(*VOUCHER_KEY, receipt)
        .agg(
            every(has_mode(*rules.REVERSAL_MODES)).alias("reverses"),
            count("*").alias("lines"),
        )
        .withColumns(
            {"rounded": looks_rounded(receipt), "stem": _round_to_six_digits(receipt)}
        ),
        "receipt-entries",
    )
    intact_entries = entries.filter(~is_rounded)
    voucher_key = [*VOUCHER_KEY, "stem"]
    student_key = ["admno", "reverses", "stem"]
    neighbours = materialize(_propose_from_neighbours(entries), "neighbours")
    rounded_entries = materialize(
        lookup_join(
            entries.filter(is_rounded), neighbours, ["voucherno", "reverses", "stem"]
        ),
        "damaged",
    )

    # Only intact entries with the same student and receipt series can be evidence for a rounded entry.
    affected_keys = rounded_entries.select("admno", "stem").distinct()
    related_entries = materialize(
        lookup_join(intact_entries, affected_keys, affected_keys.columns, "inner"),
        "related",
    )
    voucher_matches = _find_unambiguous_receipts(
        related_entries.filter(col("voucherno") != ""), voucher_key, "same_voucher"
    )
    recovered = rounded_entries.select(
        *student_key, col("both_neighbours").alias("receiptid")
    )
    counterpart_entries = (
        related_entries.select(recovered.columns)
        .union(recovered)
        .withColumn("reverses", ~col("reverses"))
    )
    counterpart_matches = _find_unambiguous_receipts(
        counterpart_entries, student_key, "counterpart"
    )

    evidence_columns = (
        "same_voucher",
        "both_neighbours",
        "counterpart",
        "nearest_neighbour",
    )
    return lookup_join(
        lookup_join(rounded_entries, counterpart_matches, student_key),
        voucher_matches,
        voucher_key,
    ).select(
        *VOUCHER_KEY,
        receipt,
        "lines",
        coalesce(*evidence_columns).alias("proposed_receiptid"),
        coalesce(*[when(isnotnull(name), name) for name in evidence_columns]).alias(
            "evidence"
        ),
    )


def _round_to_six_digits(number: Column) -> Column:
    """Round a long numeric string to six significant digits and pad it with zeros, as a spreadsheet does."""
    significant_digits = floor((left(number, lit(7)).try_cast("int") + 5) / 10)
    return concat(
        significant_digits.cast("string"), repeat(lit("0"), length(number) - 6)
    )


def _find_unambiguous_receipts(
    entries: DataFrame, key_columns: list[str], output_column: str
) -> DataFrame:
    """Return the keys that have exactly one distinct receipt number, with that number in `output_column`."""
    unique_receipt = when(F.min("receiptid") == F.max("receiptid"), F.min("receiptid"))
    return (
        entries.groupBy(*key_columns)
        .agg(unique_receipt.alias(output_column))
        .filter(isnotnull(output_column))
    )


def _propose_from_neighbours(entries: DataFrame) -> DataFrame:
    """Infer the original numbers of rounded receipts from the nearest intact vouchers in the same series.

    A series consists of receipts that round to the same value and share a voucher prefix. Reversals
    are excluded because they reuse an earlier receipt number.
    """
    serial, offset = col("serial"), col("lead")
    voucher_pattern = r"^([^0-9]*)([0-9]+)\z"
    vouchers = (
        entries.filter(~col("reverses") & col("voucherno").rlike(voucher_pattern))
        .groupBy("stem", "voucherno", "reverses")
        .agg(
            some("rounded").alias("rounded"),
            F.max(
                when(~col("rounded"), col("receiptid").try_cast(_RECEIPT_NUMBER_TYPE))
            ).alias("number"),
        )
        .withColumns(
            {
                "letters": regexp_extract("voucherno", voucher_pattern, 1),
                "serial": regexp_extract("voucherno", voucher_pattern, 2).try_cast(
                    _RECEIPT_NUMBER_TYPE
                ),
            }
        )
        .withColumn("lead", col("number") - serial)
    )
    known_offset = when(offset.isNotNull(), struct(serial, offset))
    with_neighbours = with_running_aggregates(
        vouchers,
        ["stem", "letters"],
        ["serial", "voucherno"],
        before=max_before(known_offset),
        after=min_after(known_offset),
    )
    next_is_nearer = col("after.serial") - serial < serial - col("before.serial")
    nearest_offset = when(next_is_nearer, col("after.lead")).otherwise(
        coalesce("before.lead", "after.lead")
    )
    proposed_receipt = try_add(serial, nearest_offset).cast("string")
    return with_neighbours.filter(
        col("rounded") & (_round_to_six_digits(proposed_receipt) == col("stem"))
    ).select(
        "voucherno",
        "reverses",
        "stem",
        when(col("before.lead") == col("after.lead"), proposed_receipt).alias(
            "both_neighbours"
        ),
        proposed_receipt.alias("nearest_neighbour"),
    )
