"""Mine frequent itemsets of fee heads that are billed together."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, lit, size, sort_array, try_divide

from feeledger.functions.modes import has_mode
from feeledger.operators.joins import lookup_join
from feeledger.schemas import VOUCHER_KEY
from feeledger.sources.scratch import materialize

MIN_SUPPORT_PERCENT = 1
MIN_SUPPORT_COUNT = 2


def find_head_bundles(
    lines: DataFrame, min_support_percent: int = MIN_SUPPORT_PERCENT
) -> DataFrame:
    """Return every set of two or more fee heads that appears in at least `min_support_percent` of bills.

    An infrequent head cannot be in a frequent itemset, so these are dropped before baskets are
    built. This keeps the basket small even for a placeholder voucher with many misspelled heads.
    """
    billed_heads = materialize(
        lines.filter(has_mode("DUE") & (col("f_name") != ""))
        .select(*VOUCHER_KEY, "f_name")
        .fillna("")
        .distinct(),
        "billed-heads",
    )
    bill_count = billed_heads.select(*VOUCHER_KEY).distinct().count()
    min_count = max(-(-bill_count * min_support_percent // 100), MIN_SUPPORT_COUNT)
    frequent_heads = (
        billed_heads.groupBy("f_name")
        .count()
        .filter(col("count") >= min_count)
        .select("f_name")
    )
    baskets = materialize(
        lookup_join(billed_heads, frequent_heads, ["f_name"], "left_semi")
        .groupBy(*VOUCHER_KEY)
        .agg(collect_list("f_name").alias("items"))
        .filter(size("items") > 1)
        .select("items"),
        "baskets",
    )
    basket_count = baskets.count()
    if basket_count < min_count:
        itemsets = baskets.limit(0).withColumn("freq", lit(0).cast("bigint"))
    else:
        # Subtract 0.5 so that floating-point error cannot raise the threshold when FPGrowth rounds up.
        itemsets = (
            FPGrowth(minSupport=(min_count - 0.5) / basket_count)
            .fit(baskets)
            .freqItemsets
        )
    return itemsets.filter(size("items") > 1).select(
        sort_array("items").alias("heads"),
        col("freq").alias("bills"),
        try_divide("freq", lit(bill_count)).alias("support"),
    )
