"""Propose date corrections for vouchers with invalid transaction dates."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    struct,
    to_date,
    when,
)

from feeledger.operators.running import max_before, min_after, with_running_aggregates
from feeledger.schemas import VOUCHER_KEY

# Sentinel value that a lenient loader stores for an unparseable date.
EPOCH = datetime.date(1970, 1, 1)


def propose_date_corrections(lines: DataFrame) -> DataFrame:
    """Return each upload's vouchers dated at the epoch or after the upload date, with a `proposed_date`.

    Exports list vouchers mostly in date order, so the proposal comes from the previous and next
    validly dated vouchers by serial number. Late entries are older than their position suggests,
    so the later of the two dates is used. `neighbours_agree` flags the safe cases where both match.
    """
    date = col("trandate")
    problem = col("problem")
    problem_type = when(date == EPOCH, "epoch").when(
        date > to_date(F.max("uploaded_at")), "after_upload"
    )
    vouchers = (
        lines.fillna("")
        .groupBy("upload_id", *VOUCHER_KEY)
        .agg(
            problem_type.alias("problem"),
            F.min("sr_no").alias("first_sr_no"),
            count("*").alias("lines"),
        )
    )
    order_columns = ("first_sr_no", "trandate", "voucherno", "admno")
    valid_date = when(problem.isNull(), struct("first_sr_no", date))
    prev_date = col("before.trandate")
    next_date = col("after.trandate")
    return (
        with_running_aggregates(
            vouchers,
            ["upload_id"],
            order_columns,
            before=max_before(valid_date),
            after=min_after(valid_date),
        )
        .filter(problem.isNotNull())
        .select(
            *vouchers.columns,
            greatest(prev_date, next_date).alias("proposed_date"),
            coalesce(prev_date == next_date, lit(False)).alias("neighbours_agree"),
        )
    )
