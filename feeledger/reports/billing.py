"""Reports on billing, aid and collection by branch, program and cohort, and on billing anomalies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    first,
    isnotnull,
    lit,
    max_by,
    nullif,
    some,
    when,
)

from feeledger.functions.amounts import to_money, share, total
from feeledger.functions.dates import month_index, month_start
from feeledger.functions.modes import has_mode
from feeledger.operators.blanks import fill_blanks
from feeledger.operators.joins import lookup_join
from feeledger.operators.running import sum_before, with_running_aggregates
from feeledger.operators.subtotals import with_subtotals
from feeledger.sources.scratch import materialize

STANDARD_HEAD_PERCENT = 80

_ROLLUP_AMOUNTS = ("due", "paid", "concession", "scholarship", "refund")


def fee_rollup(lines: DataFrame) -> DataFrame:
    """Roll up the control totals by year, branch, department and program, with exact student counts."""
    rollup_cols = ("acadyear", "branch_name", "department", "program")
    per_account = (
        fill_blanks(lines)
        .groupBy(*rollup_cols, nullif("admno", lit("")).alias("account"))
        .agg(
            count("*").alias("lines"),
            *[F.sum(f"{name}_amount").alias(name) for name in _ROLLUP_AMOUNTS],
        )
    )
    return with_subtotals(
        per_account,
        rollup_cols,
        F.sum("lines").alias("lines"),
        count_distinct("account").alias("accounts"),
        *[total(name).alias(name) for name in _ROLLUP_AMOUNTS],
    )


def aid_summary(lines: DataFrame) -> DataFrame:
    """Return the recipient count, total aid and median aid per year, quota and fee category."""
    group_cols = ["acadyear", "category", "fee_category"]
    net_aid = (
        col("concession_amount")
        + col("scholarship_amount")
        - col("rev_concession_amount")
    )
    aid = col("aid")
    account_count = col("accounts")
    aided_count = col("aided")
    histogram = (
        fill_blanks(lines.filter(col("admno") != ""))
        .groupBy(*group_cols, "admno")
        .agg(F.sum("due_amount").alias("due"), total(net_aid).alias("aid"))
        .groupBy(*group_cols, aid)
        .agg(
            count("*").alias("accounts"),
            count_if(aid > 0).alias("aided"),
            total("due").alias("due"),
            total(aid).alias("all_aid"),
        )
    )
    ranked = with_running_aggregates(
        histogram, group_cols, ["aid"], below=sum_before(aided_count)
    )
    summary = materialize(
        ranked.groupBy(*group_cols).agg(
            F.sum(account_count).alias("accounts"),
            F.sum(aided_count).alias("aided"),
            total("due").alias("due"),
            total("all_aid").alias("aid"),
        ),
        "aid-groups",
    )
    medians = (
        lookup_join(
            ranked.filter(aid > 0),
            summary.select(*group_cols, aided_count.alias("all_aided")),
            group_cols,
        )
        .filter(2 * col("below") < col("all_aided"))
        .groupBy(*group_cols)
        .agg(F.max(aid).alias("median_aid"))
    )
    return summary.withColumn("aid_share", share(aid, col("due"))).join(
        medians, group_cols, "left"
    )


def collection_curve(lines: DataFrame) -> DataFrame:
    """Return cumulative billing and collections by month for each branch and academic year."""
    ytd_window = Window.partitionBy("branch_name", "acadyear").orderBy("month_start")
    prior_year_window = (
        Window.partitionBy("branch_name")
        .orderBy(month_index("month_start"))
        .rangeBetween(-12, -12)
    )
    return (
        fill_blanks(lines)
        .groupBy(
            "branch_name", "acadyear", month_start("trandate").alias("month_start")
        )
        .agg(total("due_amount").alias("due"), total("paid_amount").alias("paid"))
        .withColumns(
            {
                f"{name}_to_date": to_money(F.sum(name).over(ytd_window))
                for name in ("due", "paid")
            }
        )
        .withColumns(
            {
                "collected_share": share(col("paid_to_date"), col("due_to_date")),
                "paid_year_before": to_money(F.sum("paid").over(prior_year_window)),
            }
        )
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Count billed and paying students per cohort and year. A student's cohort is their first billed year."""
    cohort_size = first("billed").over(Window.partitionBy("cohort").orderBy("acadyear"))
    return (
        lines.filter((col("admno") != "") & (col("acadyear") != ""))
        .groupBy("admno", "acadyear")
        .agg(
            some(has_mode("DUE")).alias("is_billed"),
            (F.sum("paid_amount") > 0).alias("pays"),
        )
        .filter("is_billed")
        .withColumn("cohort", F.min("acadyear").over(Window.partitionBy("admno")))
        .groupBy("cohort", "acadyear")
        .agg(count("*").alias("billed"), count_if("pays").alias("paying"))
        .select(
            "cohort", "acadyear", cohort_size.alias("cohort_size"), "billed", "paying"
        )
        .withColumn("retention", col("billed") / col("cohort_size"))
    )


def unbilled_heads(
    lines: DataFrame, min_billed_percent: int = STANDARD_HEAD_PERCENT
) -> DataFrame:
    """Find students not billed a fee head that at least `min_billed_percent` of their program was billed that year."""
    class_cols = ["acadyear", "program"]
    key_cols = [*class_cols, "f_name", "admno"]
    dues = lines.filter(has_mode("DUE"))
    for name in key_cols:
        dues = dues.filter(col(name) != "")
    billed = materialize(dues.select(key_cols).distinct(), "billed-heads")
    students = billed.drop("f_name").distinct()
    class_sizes = students.groupBy(*class_cols).agg(count("*").alias("class_size"))
    standard_heads = (
        billed.groupBy(*class_cols, "f_name")
        .agg(count("*").alias("billed_members"))
        .join(class_sizes, class_cols)
        .filter(100 * col("billed_members") >= min_billed_percent * col("class_size"))
    )
    expected = lookup_join(
        students, materialize(standard_heads, "standard-heads"), class_cols, "inner"
    )
    return expected.join(billed, key_cols, "left_anti").select(
        *key_cols, "class_size", "billed_members"
    )


def off_tariff_dues(lines: DataFrame) -> DataFrame:
    """Find dues that differ from the majority amount for their year, program, fee category and fee head."""
    group_cols = ["acadyear", "program", "fee_category", "f_name"]
    dues = fill_blanks(lines.filter(has_mode("DUE") & (col("f_name") != "")))
    tariffs = (
        dues.groupBy(*group_cols, "due_amount")
        .agg(count("*").alias("lines"))
        .groupBy(*group_cols)
        .agg(
            when(
                2 * F.max("lines") > F.sum("lines"), max_by("due_amount", "lines")
            ).alias("tariff")
        )
        .filter(isnotnull("tariff"))
    )
    return (
        lookup_join(dues, materialize(tariffs, "tariffs"), group_cols, "inner")
        .filter(col("due_amount") != col("tariff"))
        .select(
            "upload_id", "sr_no", "admno", "acadyear", "f_name", "due_amount", "tariff"
        )
        .withColumn("difference", to_money(col("due_amount") - col("tariff")))
    )
