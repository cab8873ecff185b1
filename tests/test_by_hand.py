"""Test reports, audits and models on small datasets with manually calculated expected results."""

import pytest

from feeledger.plans.catalog import JOBS
from tests.support import parse_date, make_staging_line, collect_sorted, write_tables


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job: str, lines=(), **tables):
        return JOBS[job](
            spark, write_tables(tmp_path, {"ledger_staging": lines, **tables})
        )

    return run_job


def test_receivables_ageing_applies_credits_fifo_and_buckets_remainder(run):
    # These charges are 400, 366, 365, 91, 90, 31, 30 and -1 days old on 30 June 2024.
    dates = "2023-05-27 2023-06-30 2023-07-01 2024-03-31 2024-04-01 2024-05-30 2024-05-31 2024-07-01".split()
    lines = [
        make_staging_line(admno="A", trandate=date, due_amount=10 * 2**n)
        for n, date in enumerate(dates)
    ]
    lines += [
        make_staging_line(
            admno="A", trandate="2024-06-30", paid_amount=12, concession_amount=3
        )
    ]
    lines += [
        make_staging_line(admno="B", due_amount=5),
        make_staging_line(admno="B", paid_amount=5),
        make_staging_line(admno=None, refund_amount=7),
    ]
    assert collect_sorted(run("receivables_ageing", lines)) == [
        ("", 7, 0, 0, 7, 0, parse_date("2024-01-01")),
        ("A", 1255, 640, 160 + 320, 40 + 80, 15, parse_date("2023-06-30")),
    ]


def test_aid_summary_counts_accounts_and_uses_lower_median(run):
    grants = {"A": 10, "B": 20, "C": 30, "D": 45, "E": 0, "": 999}
    lines = [
        make_staging_line(admno=admno, due_amount=100, scholarship_amount=aid)
        for admno, aid in grants.items()
    ]
    lines += [
        make_staging_line(admno="D", concession_amount=5),
        make_staging_line(admno="E", rev_concession_amount=10),
    ]
    lines += [make_staging_line(admno="A", category="Merit")]
    assert collect_sorted(run("aid_summary", lines)) == [
        ("", "", "", 5, 4, 500, 100, 0.2, 20),
        ("", "Merit", "", 1, 0, 0, 0, None, None),
    ]


def test_reversal_matches_latest_prior_entry_of_corresponding_mode(run):
    entries = [
        *[
            ("RCPT", "R1", day, paid)
            for day, paid in ((1, 70), (5, 60), (5, 40), (9, 1))
        ],
        *[("REVRCPT", "R1", day, -100) for day in (4, 5)],
        ("REVJV", "R1", 9, -1),
        ("PMT", "", 1, 8),
        ("REVPMT", None, 2, -8),
    ]
    lines = [
        make_staging_line(
            entrymode=mode,
            receiptid=receipt_id,
            trandate=f"2024-01-0{day}",
            paid_amount=paid,
        )
        for mode, receipt_id, day, paid in entries
    ]
    assert [
        (row[0], *row[4:]) for row in collect_sorted(run("reversal_matching", lines))
    ] == [
        ("REVJV", -1, None, None, "unmatched"),
        ("REVPMT", -8, None, None, "unmatched"),
        ("REVRCPT", -100, parse_date("2024-01-01"), 70, "differs"),
        ("REVRCPT", -100, parse_date("2024-01-05"), 100, "cancels"),
    ]


def test_serial_gaps_and_duplicates_are_reported_as_ranges(run):
    serials_by_upload = {1: [0, 0, 3, 4, 4, 5, 5, 5, 6, 10**12], 2: [2, 1, 3]}
    lines = [
        make_staging_line(upload_id=upload_id, sr_no=serial)
        for upload_id, serials in serials_by_upload.items()
        for serial in serials
    ]
    assert collect_sorted(run("serial_gap_audit", lines)) == [
        (1, 1, 2, "missing", 0),
        (1, 4, 5, "repeated", 5),
        (1, 7, 10**12 - 1, "missing", 0),
    ]


def test_monetary_unit_sample_uses_absolute_amounts(run):
    amounts = {4: 499_999, 7: 1, 8: 0, 9: -2_100_000, 11: 899_999}
    headers = [
        {"id": header_id, "amount": amount}
        for header_id, amount in reversed(amounts.items())
    ]
    sample = collect_sorted(
        run("monetary_unit_sample", commonfeecollection=headers),
        "id",
        "amount",
        "running_total",
        "hits",
    )
    assert sample == [(7, 1, 500_000, 1), (9, -2_100_000, 2_600_000, 2)]


def test_forecast_includes_actuals_for_known_branches_with_history(run):
    receipts = [
        *[
            ("North", date, paid)
            for date, paid in (("2021-07-01", 1), ("2024-01-01", 5), ("2024-01-31", -2))
        ],
        *[("North", date, 9) for date in ("2024-06-30", "2024-07-01")],
        ("South", "2023-12-31", None),
        ("East", "2021-06-30", 4),
        ("East", "2024-02-01", 4),
        ("Unlisted", "2023-01-01", 4),
    ]
    lines = [
        make_staging_line(branch_name=branch, trandate=date, paid_amount=paid)
        for branch, date, paid in receipts
    ]
    forecasts = run(
        "collection_forecast",
        lines,
        branches=enumerate(["North", "North", "South", "East"]),
    )
    expected_actuals = {"North": [3, 0, 0, 0, 0, 9], "South": [0] * 6}
    assert collect_sorted(forecasts.drop("forecast")) == [
        (branch, parse_date(f"2024-0{month}-01"), paid)
        for branch, amounts in expected_actuals.items()
        for month, paid in enumerate(amounts, 1)
    ]


def test_fee_heads_are_predicted_for_all_unlabelled_lines_and_labelled_lines_from_2024(
    run,
):
    lines = [
        make_staging_line(sr_no=1, trandate="2023-12-31", f_name="Tuition Fee"),
        *[
            make_staging_line(
                sr_no=2,
                trandate="2022-05-05",
                f_name=None,
                due_amount=5,
                refund_amount=None,
                write_off_amount=2,
            )
        ]
        * 2,
        make_staging_line(
            sr_no=3, trandate="2024-01-01", f_name="Unseen Fee", paid_amount=-1
        ),
    ]
    assert collect_sorted(
        run("blank_head_model", lines), "sr_no", "f_name", "amount", "proposed_head"
    ) == [
        *[(2, "", 7, "Tuition Fee")] * 2,
        (3, "Unseen Fee", -1, "Tuition Fee"),
    ]
