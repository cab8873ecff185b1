"""Evaluate models and data repairs on held-out data and check for data leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from feeledger.functions.fields import looks_rounded
from feeledger.functions.modes import has_mode
from feeledger.maintenance.dates import EPOCH, propose_date_corrections
from feeledger.maintenance.receipts import recover_rounded_receipts
from feeledger.models.anomalies import REVIEWED_MODES, score_vouchers
from feeledger.models.blank_heads import fit_head_model, predict_heads
from feeledger.models.forecast import forecast_receipts
from feeledger.models.late_payment import score_bills
from feeledger.models.segments import SHARE_COLUMNS, segment_payers
from feeledger.plans import models
from feeledger.plans.catalog import JOBS
from feeledger.plans.sql import list_sql_jobs
from feeledger.schemas import AMOUNT_COLUMNS, VOUCHER_KEY
from feeledger.sources.tables import read_staging, read_table
from tests.support import (
    assert_same_rows,
    parse_date,
    make_staging_line,
    run_sql,
    make_staging_df,
    table,
    collect_sorted,
)


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.mark.parametrize("job", sorted(JOBS.keys() - list_sql_jobs()))
def test_non_sql_jobs_return_same_schema_on_messy_and_empty_tables(
    spark, messy_dir, empty_dir, job
):
    messy_result = JOBS[job](spark, messy_dir)
    empty_result = JOBS[job](spark, empty_dir)
    assert messy_result.dtypes == empty_result.dtypes
    assert messy_result.collect() and not empty_result.collect()


def test_late_payment_model_meets_auc_and_calibration_thresholds(spark, sample):
    sql = """
        SELECT admno, trandate, sum(due_amount) AS due, NOT EXISTS (
          FROM ledger_staging p WHERE p.admno = b.admno AND p.entrymode = 'RCPT' AND p.paid_amount > 0
            AND p.trandate - b.trandate BETWEEN 0 AND 30)
        FROM ledger_staging b
        WHERE entrymode = 'DUE' AND admno NOT IN ('', 'SUSPENSE') AND trandate BETWEEN '2023-07-01' AND '2024-05-31'
        GROUP BY admno, trandate HAVING due > 0"""
    rows = models.late_payment_model(spark, sample).collect()
    assert_same_rows([row[:4] for row in rows], run_sql(sql, sample)[1])
    is_late = np.array([row.late for row in rows])
    scores = np.array([row.score for row in rows])
    assert (scores[is_late][:, None] > scores[~is_late]).mean() > 0.75
    assert scores.mean() == pytest.approx(is_late.mean(), abs=0.04)


def test_bill_scores_do_not_leak_future_data(spark, sample):
    lines = read_staging(spark, sample)
    bill_date = (
        lines.where("entrymode = 'DUE' AND trandate >= '2024-01-01'")
        .agg(F.mode("trandate", True))
        .first()[0]
    )
    is_bill_line = (col("trandate") == bill_date) & (col("entrymode") == "DUE")

    def compute_scores(df):
        return dict(
            score_bills(df, parse_date("2023-06-01"), bill_date, bill_date)
            .select("admno", "score")
            .collect()
        )

    full_data_scores = compute_scores(lines)
    point_in_time_scores = compute_scores(
        lines.where((col("trandate") < bill_date) | is_bill_line)
    )
    assert full_data_scores and full_data_scores == pytest.approx(point_in_time_scores)


def test_forecast_outperforms_mean_baseline_without_leakage(spark, sample):
    lines = read_staging(spark, sample)
    history = lines.where("trandate BETWEEN '2021-07-01' AND '2023-12-31'")
    monthly_means = dict(
        history.groupBy("branch_name").agg(F.sum("paid_amount") / 30).collect()
    )
    forecasts = models.collection_forecast(spark, sample)
    rows = forecasts.collect()
    total_abs_error = sum(abs(float(row.actual) - row.forecast) for row in rows)
    assert total_abs_error < 0.5 * float(
        sum(abs(row.actual - monthly_means[row.branch_name]) for row in rows)
    )
    assert (
        len(rows) == 6 * len({row.branch_name for row in rows})
        and min(row.forecast for row in rows) >= 0
    )

    history_only_forecasts = forecast_receipts(
        history, read_table(spark, sample, "branches"), parse_date("2024-01-01")
    )
    assert_same_rows(
        history_only_forecasts.drop("actual").collect(),
        forecasts.drop("actual").collect(),
    )


def test_forecast_is_robust_to_single_day_outlier(spark, sample):
    lines = read_staging(spark, sample)
    branches = read_table(spark, sample, "branches")
    factor = when(col("trandate") == parse_date("2023-01-16"), 500).otherwise(1)
    baseline_total, outlier_total = (
        forecast_receipts(history, branches, parse_date("2024-01-01"))
        .agg(F.sum("forecast"))
        .first()[0]
        for history in (
            lines,
            lines.withColumn("paid_amount", col("paid_amount") * factor),
        )
    )
    assert outlier_total != baseline_total and outlier_total == pytest.approx(
        baseline_total, rel=0.05
    )


def test_forecast_preserves_annual_seasonal_peak(spark):
    months = [f"{2021 + (6 + n) // 12}-{(6 + n) % 12 + 1:02}" for n in range(30)]
    days = [f"{month}-{n:02}" for month in months for n in range(1, 21)]
    lines = [
        make_staging_line(branch_name="North", trandate=date, paid_amount=5)
        for date in days
    ]
    lines += [
        make_staging_line(
            branch_name="North", trandate=f"{year}-03-31", paid_amount=90_000
        )
        for year in (2022, 2023)
    ]
    forecasts = forecast_receipts(
        make_staging_df(spark, lines),
        table(spark, "branches", [(1, "North")]),
        parse_date("2024-01-01"),
    )
    assert [row[1] for row in collect_sorted(forecasts, "month_start", "forecast")] == [
        100,
        100,
        90_100,
        100,
        100,
        100,
    ]


def test_fee_head_model_meets_holdout_accuracy_without_label_leakage(spark, sample):
    lines = read_staging(spark, sample)
    predictions = models.blank_head_model(spark, sample).where(
        "trandate >= '2024-01-01'"
    )
    assert (
        predictions.where("f_name <> ''")
        .selectExpr("avg(int(f_name = proposed_head))")
        .first()[0]
        > 0.85
    )

    masked_lines = lines.where("trandate >= '2024-01-01'").withColumn("f_name", lit(""))
    masked_predictions = predict_heads(
        masked_lines, fit_head_model(lines.where("trandate < '2024-01-01'"))
    )
    columns = ("upload_id", "sr_no", "proposed_head")
    assert collect_sorted(masked_predictions, *columns) == collect_sorted(
        predictions, *columns
    )


def test_fee_head_model_predicts_null_without_training_labels(spark):
    lines = make_staging_df(
        spark, [make_staging_line(f_name=None), make_staging_line(f_name=None)]
    )
    assert collect_sorted(
        predict_heads(lines, fit_head_model(lines)), "proposed_head"
    ) == [(None,), (None,)]


def test_payer_clustering_converges_with_low_inertia(spark, sample):
    accounts = models.payer_segments(spark, sample).toPandas()
    features = accounts[list(SHARE_COLUMNS)].to_numpy()
    labels = accounts.segment.to_numpy()
    assert set(labels) == {0, 1, 2, 3} and features.min() >= 0 and features.max() <= 1
    squared_distances = (
        (features[:, None] - [features[labels == k].mean(axis=0) for k in range(4)])
        ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() > 0.98
    assert (
        squared_distances[np.arange(len(features)), labels].sum()
        < 0.3 * ((features - features.mean(axis=0)) ** 2).sum()
    )


def test_payer_features_are_clipped_and_identical_profiles_share_segment(spark):
    lines = [
        make_staging_line(
            admno=admno, due_amount=10, paid_amount=30, concession_amount=-1
        )
        for admno in ("A", "B", "")
    ]
    lines += [
        make_staging_line(admno="C", due_amount=8, f_name="Late Fine"),
        make_staging_line(admno="C", scholarship_amount=2),
        make_staging_line(admno="D"),
    ]
    segments = collect_sorted(segment_payers(make_staging_df(spark, lines)))
    assert segments == [("A", 1, 0, 0, 1), ("B", 1, 0, 0, 1), ("C", 0, 0.25, 0.5, 0)]


def test_injected_anomalies_rank_first_with_expected_signal(spark):
    def make_concession_lines(
        voucher: str, amount: int, branch="North", head="Tuition", billed=0
    ) -> list[dict]:
        common_fields = {"admno": voucher, "branch_name": branch, "f_name": head}
        return [
            make_staging_line(
                entrymode="CONCESSION",
                voucherno=voucher,
                concession_amount=amount,
                **common_fields,
            ),
            make_staging_line(
                entrymode="DUE", due_amount=billed or 20 * amount, **common_fields
            ),
        ]

    lines = make_concession_lines(
        "branch", 1000, branch="South"
    ) + make_concession_lines("student", 1000, billed=900)
    lines += make_concession_lines("head", 600) + make_concession_lines(
        "head", 400, head="Library"
    )
    lines += [make_staging_line(entrymode="JV", voucherno=None, admno=None)]
    for n in range(60):
        lines += make_concession_lines(f"N{n}", 970 + n) + make_concession_lines(
            f"S{n}", 45 + n % 10, branch="South"
        )
        lines += make_concession_lines(f"L{n}", 45 + n % 10, head="Library")
    ranked = collect_sorted(
        score_vouchers(make_staging_df(spark, lines)),
        "review_rank",
        "voucherno",
        "main_signal",
        "score",
    )
    assert [rank for rank, *_ in ranked] == list(range(1, 185))
    assert {row[1:3] for row in ranked[:3]} == {
        (signal, signal) for signal in ("branch", "head", "student")
    }
    assert ranked[2][3] > 5 * ranked[3][3]


def test_vouchers_inflated_tenfold_rank_among_top_anomalies(spark, sample):
    is_injected = has_mode(*REVIEWED_MODES) & (pmod(xxhash64("voucherno"), 50) == 1)
    inflated_amounts = {
        name: col(name) * when(is_injected, 10).otherwise(1) for name in AMOUNT_COLUMNS
    }
    ranked = score_vouchers(read_staging(spark, sample).withColumns(inflated_amounts))
    ranks = np.array(ranked.where(is_injected).select("review_rank").collect())
    assert len(ranks) > 10 and (ranks <= 0.05 * ranked.count()).mean() > 0.85


def test_recovers_artificially_rounded_receipt_ids(spark, sample):
    receipt_id = col("receiptid")
    is_held_out = (
        receipt_id.rlike("^[0-9]{12}$")
        & ~looks_rounded(receipt_id)
        & (pmod(xxhash64("voucherno"), 20) == 0)
    )
    rounded_id = F.round(receipt_id.try_cast("bigint"), -6).cast("string")
    lines = read_staging(spark, sample).fillna("")
    ground_truth = lines.where(is_held_out).select(
        *VOUCHER_KEY, rounded_id.alias("receiptid"), receipt_id.alias("true")
    )
    proposals = recover_rounded_receipts(
        lines.withColumn(
            "receiptid", when(is_held_out, rounded_id).otherwise(receipt_id)
        )
    )
    rows = (
        ground_truth.distinct()
        .join(proposals, ground_truth.columns[:4], "left")
        .collect()
    )
    assert len(rows) > 100
    assert np.mean([row.proposed_receiptid == row.true for row in rows]) > 0.95
    assert all(
        row.proposed_receiptid == row.true
        for row in rows
        if row.evidence == "both_neighbours"
    )


def test_receipt_recovery_reports_each_evidence_type(spark, as_if_large):
    entries = [
        ("RCPT", "V1", "A", "451000000101"),
        ("RCPT", "V2", "B", "451000000000"),
        ("RCPT", "V3", "C", "451000000103"),
        ("RCPT", "V4", "D", "451000000000"),
        ("REVRCPT", "V5", "B", "451000000000"),
        ("RCPT", "V6", "E", "452000000000"),
        ("RCPT", "V6", "E", "451999999876"),
        ("RCPT", None, "F", "451000000000"),
        ("RCPT", "V7", "G", "9" * 6 + "0" * 40),
        *[
            ("RCPT", f"W{n}", "H", "123456".ljust(n - 1, "0") + last_digit)
            for n in (37, 38, 50)
            for last_digit in "07"
        ],
        *[
            ("RCPT", f"X{10**25 + n}", f"I{n}", str(999999 * 10**32 + n % 2 * n))
            for n in (1, 2, 3)
        ],
    ]
    lines = [
        make_staging_line(
            entrymode=mode, voucherno=voucher, admno=admno, receiptid=receipt_id
        )
        for mode, voucher, admno, receipt_id in entries
    ]
    assert collect_sorted(
        recover_rounded_receipts(make_staging_df(spark, lines)),
        "voucherno",
        "proposed_receiptid",
        "evidence",
    ) == [
        ("", None, None),
        ("V2", "451000000102", "both_neighbours"),
        ("V4", "451000000104", "nearest_neighbour"),
        ("V5", "451000000102", "counterpart"),
        ("V6", "451999999876", "same_voucher"),
        ("V7", None, None),
        *[
            (f"W{n}", "123456".ljust(n - 1, "0") + "7", "same_voucher")
            for n in (37, 38, 50)
        ],
        (f"X{10**25 + 2}", str(999999 * 10**32 + 2), "both_neighbours"),
    ]


def test_recovers_dates_masked_with_epoch(spark, sample):
    join_keys = ["upload_id", "voucherno", "admno"]
    valid_date_filter = (
        "voucherno <> '' AND trandate BETWEEN '2000-01-01' AND uploaded_at"
    )
    lines = read_staging(spark, sample).where(valid_date_filter).fillna("")
    is_held_out = pmod(xxhash64("voucherno"), 30) == 0
    proposals = propose_date_corrections(
        lines.withColumn(
            "trandate", when(is_held_out, EPOCH).otherwise(col("trandate"))
        )
    )
    rows = (
        lines.where(is_held_out)
        .select(*join_keys, col("trandate").alias("true"))
        .distinct()
        .join(proposals, join_keys)
        .collect()
    )
    assert len(rows) > 100
    assert (
        np.mean([abs((row.proposed_date - row.true).days) <= 3 for row in rows]) > 0.9
    )
    assert (
        np.mean([row.proposed_date == row.true for row in rows if row.neighbours_agree])
        > 0.95
    )
