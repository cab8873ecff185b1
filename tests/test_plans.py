"""Test that physical plans avoid unnecessary reads and shuffles."""

import re

import pytest
from feeledger.ingest.records import get_valid_records, parse_ledger_records
from feeledger.plans.catalog import JOBS
from feeledger.plans.sql import build_query
from feeledger.posting.headers import aggregate_headers, select_ledger_lines
from feeledger.posting.ledgers import build_details, build_parent_headers
from feeledger.posting.lookups import Lookups, build_head_lookup
from feeledger.reports import accounts
from feeledger.schemas import LEDGERS, LOOKUP_TABLES
from feeledger.sources.exports import find_uploads, open_lines
from feeledger.sources.settings import session_settings
from feeledger.sources.tables import read_staging, read_table, read_tables
from tests.sample_exports import LEDGER_FILE
from tests.support import assert_same_rows, get_physical_plan, run_sql

JVM_HUGE_METHOD_LIMIT = 8000


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return str(data_root / "sf0.001")


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_export_is_parsed_once_with_codegen_and_no_shuffle(spark, tmp_path, capsys):
    (tmp_path / "1.csv").write_text(LEDGER_FILE)
    aqe_disabled = session_settings(spark, {"spark.sql.adaptive.enabled": "false"})
    with aqe_disabled, open_lines(
        spark, find_uploads(spark, str(tmp_path))
    ) as lines_df:
        staging_df = get_valid_records(parse_ledger_records(lines_df))
        plan = get_physical_plan(staging_df)
        staging_df.explain("codegen")
    assert count_shuffles(plan) == 0 and plan.count("from_csv(") == 1
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < JVM_HUGE_METHOD_LIMIT


@pytest.mark.parametrize("ledger", LEDGERS, ids=lambda ledger: ledger.name)
def test_header_aggregation_shuffles_once_and_pushes_down_mode_filter(
    spark, sample, ledger
):
    plan = get_physical_plan(
        aggregate_headers(select_ledger_lines(read_staging(spark, sample), ledger))
    )
    assert count_shuffles(plan) == 1 and "partial_sum" in plan
    assert "PushedFilters: [In(entrymode" in plan and "remarks" not in plan


@pytest.mark.parametrize("ledger", LEDGERS, ids=lambda ledger: ledger.name)
def test_details_scan_staging_once_and_aggregate_before_joining(
    spark, sample, as_if_large, ledger
):
    lookups = Lookups(**read_tables(spark, sample, LOOKUP_TABLES))
    parent_headers = build_parent_headers(read_staging(spark, sample), ledger, lookups)
    plan = get_physical_plan(
        build_details(
            parent_headers,
            lookups,
            build_head_lookup(read_table(spark, sample, "feetypes")),
        )
    )
    assert plan.count("ledger_staging.parquet") == 1
    bottom_up_operators = re.findall(
        r"^\(\d+\) \w*?(Aggregate|Exchange|Join)", plan, re.MULTILINE
    )
    assert bottom_up_operators[:6] == ["Aggregate", "Exchange", "Aggregate"] * 2


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        ("posted_check_totals", "In(entrymode"),
        ("missing_receipt_audit", "In(entrymode"),
        ("missing_receipt_audit", "Or(IsNull(receiptid),EqualTo(receiptid,))"),
        ("unbalanced_transfers", "EqualTo(entrymode,Fundtransfer)"),
        ("receivables_ageing", "LessThanOrEqual(trandate,2024-06-30)"),
        ("approx_paying_students", "GreaterThan(paid_amount,0.00)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, sample, job, pushed):
    plan = get_physical_plan(JOBS[job](spark, sample))
    assert pushed in re.search("PushedFilters: .*", plan)[0] and "remarks" not in plan


@pytest.mark.parametrize(
    "job",
    [
        "payment_allocation",
        "receivables_ageing",
        "student_history",
        "year_end_balances",
    ],
)
def test_account_windows_share_one_shuffle_after_aggregation(spark, sample, job):
    assert count_shuffles(get_physical_plan(JOBS[job](spark, sample))) == 2


def test_statement_without_skew_shuffles_twice_and_skips_materialization(spark, sample):
    plan = get_physical_plan(JOBS["student_statement"](spark, sample))
    assert (
        count_shuffles(plan) == 2
        and plan.count("Location:") == 1
        and "ledger_staging.parquet" in plan
    )


def test_statement_with_skew_is_range_partitioned_and_matches_sql(
    spark, sample, scalable_plans, monkeypatch
):
    monkeypatch.setattr(accounts, "SMALL_RANGE_ROWS", 10)
    result = JOBS["student_statement"](spark, sample)
    assert any("/ranges-" in path for path in result.inputFiles())
    assert_same_rows(
        result.collect(), run_sql(build_query("student_statement"), sample)[1]
    )


def test_top_debtors_applies_window_group_limit_before_shuffle(spark, sample):
    assert "row_number(), 10, Partial" in get_physical_plan(
        JOBS["top_debtors"](spark, sample)
    )
