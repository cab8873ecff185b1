"""Test that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from feeledger.plans.audits import approx_heavy_keys
from feeledger.plans.reports import approx_paying_students, approx_receipt_quantiles
from feeledger.reports.estimates import estimate_receipt_quantiles
from tests.support import run_sql, table


@pytest.fixture(params=["sample", "messy", "empty"])
def data_dir(request, data_root, messy_dir, empty_dir) -> str:
    return {"sample": str(data_root / "sf0.1"), "messy": messy_dir, "empty": empty_dir}[
        request.param
    ]


def index_by_key(rows) -> dict:
    values_by_key = {tuple(row[:2]): tuple(row[2:]) for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def test_approx_paying_students_within_error_bounds(spark, data_dir):
    sql = """
        SELECT coalesce(branch_name, '') AS branch, CAST(date_trunc('month', trandate) AS DATE) AS month,
          count(*) AS lines, count(DISTINCT admno)
        FROM ledger_staging WHERE entrymode = 'RCPT' AND paid_amount > 0 AND admno <> ''
        GROUP BY CUBE (branch, month) HAVING lines > 0"""
    exact = index_by_key(run_sql(sql, data_dir)[1])
    estimated = index_by_key(approx_paying_students(spark, data_dir).collect())
    assert estimated.keys() == exact.keys()
    for key, (line_count, payer_count) in exact.items():
        assert estimated[key] == (
            line_count,
            pytest.approx(payer_count, rel=0.05, abs=2),
        )


def test_approx_receipt_quantiles_within_error_bounds(spark, data_dir):
    sql = """
        SELECT brid, coalesce(acadamicyear, ''), list(amount ORDER BY amount)
        FROM commonfeecollection WHERE inactive = 0 GROUP BY ALL"""
    exact = index_by_key(run_sql(sql, data_dir)[1])
    estimated = index_by_key(approx_receipt_quantiles(spark, data_dir).collect())
    assert estimated.keys() == exact.keys()
    for key, (amounts,) in exact.items():
        count, min_amount, max_amount, *quantiles = estimated[key]
        assert (count, min_amount, max_amount, quantiles) == (
            len(amounts),
            amounts[0],
            amounts[-1],
            sorted(quantiles),
        )
        for probability, amount in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_quantiles_preserve_decimal_precision_for_large_amounts(spark):
    amounts = [Decimal(f"{n}00000000000000000.0{n}") for n in (1, 2, 3)]
    headers = table(
        spark,
        "commonfeecollection",
        [{"brid": 1, "inactive": 0, "amount": amount} for amount in amounts],
    )
    assert estimate_receipt_quantiles(headers).select("p50", "p99").first() == (
        amounts[1],
        amounts[2],
    )


def test_approx_heavy_keys_within_error_bounds(spark, data_dir):
    sql = """
        SELECT name, coalesce(value, ''), count(*), (SELECT count(*) FROM ledger_staging)
        FROM ledger_staging UNPIVOT INCLUDE NULLS (value FOR name IN (admno, rollno, voucherno, receiptid, f_name))
        GROUP BY 1, 2"""
    exact = index_by_key(run_sql(sql, data_dir)[1])
    estimated = index_by_key(approx_heavy_keys(spark, data_dir).collect())
    assert {
        key for key, (line_count, total) in exact.items() if 1000 * line_count >= total
    } <= estimated.keys()
    for key, estimate in estimated.items():
        line_count, total = exact[key]
        assert 2000 * line_count >= total and estimate == (
            pytest.approx(line_count, abs=total / 2000),
            total,
        )
