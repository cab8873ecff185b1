"""Checks for upload completeness, overlap between uploads, and changes made by later uploads."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    inline,
    lag,
    lead,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from feeledger.functions.amounts import gross_amount, to_money, total
from feeledger.functions.dates import month_index, month_start
from feeledger.operators.blanks import fill_blanks
from feeledger.operators.joins import lookup_join
from feeledger.operators.running import max_before, sum_before, with_running_aggregates
from feeledger.schemas import LINE_CONTENT_COLUMNS, VOUCHER_KEY
from feeledger.sources.scratch import materialize

SERIAL_BLOCK_SIZE = 10_000


def find_serial_gaps(
    lines: DataFrame, block_size: int = SERIAL_BLOCK_SIZE
) -> DataFrame:
    """Return the ranges of missing or duplicate serial numbers in each upload."""
    start = col("from_sr_no")
    end = col("to_sr_no")
    is_duplicate = col("repeated")
    runs = with_running_aggregates(
        _find_serial_runs(lines, block_size),
        series=["upload_id"],
        order=["from_sr_no"],
        repeated_before=sum_before(when(is_duplicate, end - start + 1)),
        reached=max_before(end),
    ).fillna(0, ["reached"])
    missing_ranges = runs.filter(start - col("reached") > 1).select(
        "upload_id",
        (col("reached") + 1).alias("from_sr_no"),
        (start - 1).alias("to_sr_no"),
        lit("missing").alias("problem"),
        lit(0).cast("bigint").alias("lines"),
    )
    duplicate_ranges = (
        runs.filter(is_duplicate)
        .groupBy("upload_id", (start - col("repeated_before")).alias("run"))
        .agg(
            F.min(start).alias("from_sr_no"),
            F.max(end).alias("to_sr_no"),
            F.sum("lines").alias("lines"),
        )
        .withColumn("problem", lit("repeated"))
    )
    return missing_ranges.unionByName(duplicate_ranges.drop("run"))


def _find_serial_runs(lines: DataFrame, block_size: int) -> DataFrame:
    """Return runs of consecutive serial numbers that are all unique or all duplicated, split at block boundaries."""
    serial = col("sr_no")
    partition_columns = ("upload_id", "block", "repeated")
    return (
        lines.filter(serial >= 1)
        .groupBy("upload_id", serial)
        .agg(count("*").alias("lines"))
        .withColumns(
            {"block": serial - serial % block_size, "repeated": col("lines") > 1}
        )
        .withColumn(
            "run",
            serial
            - row_number().over(Window.partitionBy(*partition_columns).orderBy(serial)),
        )
        .groupBy(*partition_columns, "run")
        .agg(
            F.min(serial).alias("from_sr_no"),
            F.max(serial).alias("to_sr_no"),
            F.sum("lines").alias("lines"),
        )
        .drop("block", "run")
    )


def find_upload_overlaps(lines: DataFrame) -> DataFrame:
    """Return pairs of uploads with lines in common, and the overlap as a fraction of the later upload.

    Lines are first counted by the set of uploads that contain them, so pairs are generated once per
    distinct set rather than once per line.
    """
    uploads = col("uploads")
    upload_sets = materialize(
        fill_blanks(lines.filter(col("voucherno") != ""))
        .groupBy("admno", *[name for name in LINE_CONTENT_COLUMNS if name != "admno"])
        .agg(sort_array(collect_set("upload_id")).alias("uploads"))
        .groupBy(uploads)
        .agg(count("*").alias("contents")),
        "upload-sets",
    ).select("*", posexplode(uploads).alias("place", "later_upload"))
    upload_sizes = upload_sets.groupBy("later_upload").agg(
        F.sum("contents").alias("size")
    )
    return (
        upload_sets.filter(col("place") > 0)
        .repartition("later_upload")
        .withColumn("earlier_upload", explode(F.slice(uploads, 1, col("place"))))
        .groupBy("earlier_upload", "later_upload")
        .agg(F.sum("contents").alias("shared"))
        .join(upload_sizes, "later_upload")
        .select(
            "earlier_upload",
            "later_upload",
            "shared",
            (col("shared") / col("size")).alias("share_of_later"),
        )
    )


def compute_restatements(lines: DataFrame) -> DataFrame:
    """Return each transaction month's incremental and cumulative due and paid totals by arrival month."""
    cumulative_window = Window.partitionBy("month_start").orderBy("arrival_month")
    return (
        lines.groupBy(
            month_start("trandate").alias("month_start"),
            month_start("uploaded_at").alias("arrival_month"),
        )
        .agg(
            count("*").alias("lines"),
            total("due_amount").alias("due"),
            total("paid_amount").alias("paid"),
        )
        .select(
            "month_start",
            "arrival_month",
            (month_index("arrival_month") - month_index("month_start")).alias(
                "lag_months"
            ),
            "lines",
            "due",
            "paid",
            to_money(F.sum("due").over(cumulative_window)).alias("due_known"),
            to_money(F.sum("paid").over(cumulative_window)).alias("paid_known"),
        )
    )


def find_voucher_changes(lines: DataFrame) -> DataFrame:
    """Return the fee heads added, removed or changed between consecutive uploads of the same voucher.

    Only vouchers that appear in multiple uploads are aggregated by fee head. Each of their lines
    contributes to the new amount of its own version and to the old amount of the next version.
    """
    version_key = (*VOUCHER_KEY, "upload_id")
    voucher_lines = fill_blanks(lines.filter(col("voucherno") != "")).withColumn(
        "amount", gross_amount()
    )
    version_window = Window.partitionBy(*VOUCHER_KEY).orderBy("upload_id")
    resent_vouchers = (
        voucher_lines.select(*version_key)
        .distinct()
        .withColumns(
            {
                "previous": lag("upload_id").over(version_window),
                "next": lead("upload_id").over(version_window),
            }
        )
        .dropna(how="all", subset=["previous", "next"])
    )

    def build_diff_side(is_new: bool, earlier_column: str, later_column: str) -> Column:
        return struct(
            lit(is_new).alias("is_new"),
            col(earlier_column).alias("previous_upload_id"),
            col(later_column).alias("upload_id"),
        )

    diff_sides = array(
        build_diff_side(True, "previous", "upload_id"),
        build_diff_side(False, "upload_id", "next"),
    )
    is_new, amount, old_amount, new_amount = map(
        col, ("is_new", "amount", "old_amount", "new_amount")
    )
    change_kind = (
        when(old_amount.isNull(), "added")
        .when(new_amount.isNull(), "removed")
        .otherwise("changed")
    )
    diff_key = (*version_key, "f_name", "previous_upload_id")
    return (
        lookup_join(
            voucher_lines,
            materialize(resent_vouchers, "resent-vouchers"),
            version_key,
            "inner",
        )
        .select(*VOUCHER_KEY, "f_name", amount, inline(diff_sides))
        .dropna(subset=["upload_id", "previous_upload_id"])
        .groupBy(*diff_key)
        .agg(
            to_money(F.sum(when(~is_new, amount))).alias("old_amount"),
            to_money(F.sum(when(is_new, amount))).alias("new_amount"),
        )
        .filter(~old_amount.eqNullSafe(new_amount))
        .select(*diff_key, change_kind.alias("change_kind"), old_amount, new_amount)
    )
