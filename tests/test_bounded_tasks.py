"""Tests that large tables are repartitioned before sorting and produce the same results as small tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, spark_partition_id, when

from feeledger.operators.grouping import TASK_ROWS_SETTING, aggregate_in_bounded_tasks
from feeledger.plans.catalog import JOBS
from feeledger.plans.sql import build_query
from feeledger.sources.settings import session_settings
from tests.support import assert_same_rows, get_physical_plan, run_sql

TASK_ROWS = 100


@pytest.fixture
def small_tasks(spark):
    with session_settings(spark, {TASK_ROWS_SETTING: str(TASK_ROWS)}):
        yield


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def get_sorts_and_shuffles(plan: str) -> list[str]:
    """Return the plan's Sort and Exchange operators, ordered from the first scan upwards."""
    return re.findall(r"^\(\d+\) (Sort|Exchange)\b", plan, re.MULTILINE)


def test_task_size_is_bounded_and_hot_key_stays_distributed(spark, small_tasks):
    key = when(col("id") % 2 == 0, -1).when(col("id") > 10, col("id") % 1000)
    skewed_df = spark.range(0, 4000, numPartitions=4).select(key.alias("key"))

    def count_by_key_and_task(df):
        return (
            df.withColumn("task", spark_partition_id()).groupBy("key", "task").count()
        )

    counts_df = aggregate_in_bounded_tasks(skewed_df, ["key"], count_by_key_and_task)
    assert [row["count"] for row in counts_df.filter("key = -1").collect()] == [500] * 4
    task_sizes = [
        size
        for _, size in counts_df.filter("key IS DISTINCT FROM -1")
        .groupBy("task")
        .sum("count")
        .collect()
    ]
    assert sum(task_sizes) == 2000 and max(task_sizes) <= TASK_ROWS


@pytest.mark.parametrize(
    "job",
    [
        "student_master_upsert",
        "mixed_header_audit",
        "reconcile_staged_posted",
        "dropped_detail_audit",
        "post_financials",
        "append_postings",
    ],
)
def test_staging_lines_are_repartitioned_before_sorting(
    spark, messy_dir, small_tasks, written_plans, job
):
    result_df = JOBS[job](spark, messy_dir)
    operators_per_plan = [
        get_sorts_and_shuffles(plan)
        for plan in [*written_plans, get_physical_plan(result_df)]
        if "ledger_staging.parquet" in plan
    ]
    assert {
        operators[0] for operators in operators_per_plan if "Sort" in operators
    } == {"Exchange"}
    assert_same_rows(result_df.collect(), run_sql(build_query(job), messy_dir)[1])
