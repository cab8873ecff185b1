"""Forecast monthly receipts for each branch."""

import datetime
from math import fsum
from statistics import median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, date_sub, greatest, lit, posexplode

from feeledger.functions.amounts import total
from feeledger.functions.dates import month_index
from feeledger.posting.lookups import get_branch_ids
from feeledger.sources.scratch import materialize

HISTORY_MONTHS = 30
HORIZON_MONTHS = 6

# Weight of each month in a branch's share, relative to the following month.
_MONTHLY_DECAY = 0.85


def forecast_receipts(
    lines: DataFrame,
    branches: DataFrame,
    first_month: datetime.date,
    history_months: int = HISTORY_MONTHS,
    horizon_months: int = HORIZON_MONTHS,
) -> DataFrame:
    """Return `forecast` and `actual` receipts for each listed branch and month, starting at `first_month`.

    Branches share billing terms, so seasonality is much clearer in their total than in any one branch.
    The total is forecast from the same months of earlier years and year-over-year growth, then allocated
    by each branch's recent share. Data from `first_month` onwards does not affect the forecast.
    """
    month, paid = col("month"), col("paid")
    origin = lit(first_month.replace(day=1))
    in_date_range = col("trandate").between(
        add_months(origin, -history_months),
        date_sub(add_months(origin, horizon_months), 1),
    )
    daily_receipts = materialize(
        lines.filter(in_date_range)
        .groupBy("branch_name", "trandate")
        .agg(total("paid_amount").alias("paid"))
        .join(get_branch_ids(branches), "branch_name", "left_semi")
        .withColumn("month", month_index("trandate") - month_index(origin)),
        "daily-receipts",
    )
    received = greatest(paid.cast("double"), lit(0.0))
    weight = F.sum(received * F.pow(lit(_MONTHLY_DECAY), -month))
    history = daily_receipts.filter(month < 0)
    monthly_rows = (
        history.groupBy(month)
        .agg(total(paid, paid > 0).alias("received"), weight.alias("weight"))
        .collect()
    )
    totals = {row.month: float(row.received) for row in monthly_rows}
    forecast_totals = lit(
        [
            _forecast_seasonal_total(totals, target_month)
            for target_month in range(horizon_months)
        ]
    )
    return (
        history.groupBy("branch_name")
        .agg(
            (weight / (fsum(row.weight for row in monthly_rows) or 1.0)).alias("share")
        )
        .select("*", posexplode(forecast_totals).alias("month", "expected"))
        .join(
            daily_receipts.groupBy("branch_name", month).agg(
                total(paid).alias("actual")
            ),
            ["branch_name", "month"],
            "left",
        )
        .select(
            "branch_name",
            add_months(origin, month).alias("month_start"),
            "actual",
            F.round(col("share") * col("expected"), 2).alias("forecast"),
        )
        .fillna(0, ["actual"])
    )


def _forecast_seasonal_total(totals: dict[int, float], target_month: int) -> float:
    """Forecast total receipts across branches for `target_month`, from the `totals` of months before 0.

    Takes the growth-adjusted median of the same month in earlier years. With an even number of values,
    the matching month of the other term (six months apart) breaks the tie. This preserves annual
    peaks in full while rejecting one-off spikes.
    """
    if not totals:
        return 0.0
    # Include a no-growth prior of 1.0 so that a short history does not depend on a single ratio.
    growth = median(
        [
            1.0,
            *(
                amount / totals[month - 12]
                for month, amount in totals.items()
                if totals.get(month - 12)
            ),
        ]
    )

    def get_growth_adjusted_totals(month_offset: int) -> list[float]:
        matching_months = [
            month
            for month in range(min(totals), 0)
            if (target_month - month) % 12 == month_offset
        ]
        return [
            totals.get(month, 0.0) * growth ** ((target_month - month) / 12)
            for month in matching_months
        ]

    same_month_totals = get_growth_adjusted_totals(0)
    tiebreaker = median(get_growth_adjusted_totals(6) or totals.values())
    return median(
        same_month_totals
        if len(same_month_totals) % 2
        else [*same_month_totals, tiebreaker]
    )
