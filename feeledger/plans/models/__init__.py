"""Machine learning jobs that train on the staged lines."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from feeledger.functions.amounts import gross_amount, to_money
from feeledger.models import (
    anomalies,
    blank_heads,
    bundles,
    forecast,
    late_payment,
    segments,
)
from feeledger.sources.tables import read_staging, read_table


def late_payment_model(
    spark: SparkSession,
    data_dir: str,
    learn_before: datetime.date = datetime.date(2023, 6, 1),
    score_from: datetime.date = datetime.date(2023, 7, 1),
    score_to: datetime.date = datetime.date(2024, 5, 31),
) -> DataFrame:
    """Train on earlier bills, and predict each later bill's probability of no payment within 30 days."""
    return late_payment.score_bills(
        read_staging(spark, data_dir), learn_before, score_from, score_to
    )


def collection_forecast(
    spark: SparkSession,
    data_dir: str,
    first_month: datetime.date = datetime.date(2024, 1, 1),
) -> DataFrame:
    """Forecast each branch's monthly receipts for six months, and return them alongside the actuals."""
    branches = read_table(spark, data_dir, "branches")
    return forecast.forecast_receipts(
        read_staging(spark, data_dir), branches, first_month
    )


def blank_head_model(
    spark: SparkSession,
    data_dir: str,
    learn_before: datetime.date = datetime.date(2024, 1, 1),
) -> DataFrame:
    """Train on labeled lines dated before `learn_before`, and predict a fee head for each unlabeled or later line."""
    lines = read_staging(spark, data_dir)
    in_training_period = col("trandate") < learn_before
    lines_to_score = lines.filter(
        ~in_training_period | isnull("f_name") | (col("f_name") == "")
    )
    return blank_heads.predict_heads(
        lines_to_score, blank_heads.fit_head_model(lines.filter(in_training_period))
    ).select(
        "upload_id",
        "sr_no",
        "trandate",
        "f_name",
        to_money(gross_amount()).alias("amount"),
        "proposed_head",
    )


def payer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into four segments by payment, aid and fines."""
    return segments.segment_payers(read_staging(spark, data_dir))


def voucher_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank concessions, write-offs, refunds and journal entries by anomaly score."""
    return anomalies.score_vouchers(read_staging(spark, data_dir))


def fee_head_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the fee structures in use: frequent itemsets of fee heads billed together."""
    return bundles.find_head_bundles(read_staging(spark, data_dir))
