import os
import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from feeledger import Warehouse
from feeledger.operators.joins import BROADCAST_LIMIT_SETTING
from feeledger.sources.settings import session_settings, get_or_create_session
from tests.messy_tables import make_messy_tables
from tests.sample_exports import LOOKUPS
from tests.support import get_physical_plan, write_tables

LARGE_DATA_CONF = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_or_create_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.session.timeZone": "UTC",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample data for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


def fail_on_unscalable_plans(monkeypatch) -> None:
    """Fail any Parquet write or collect that uses a Cartesian product, nested loop join or row-at-a-time Python UDF."""

    def with_plan_check(action):
        def wrapper(target, *args, **kwargs):
            plan = get_physical_plan(
                target if isinstance(target, DataFrame) else target._df
            )
            assert not re.findall(
                "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
            )
            return action(target, *args, **kwargs)

        return wrapper

    monkeypatch.setattr(
        DataFrameWriter, "parquet", with_plan_check(DataFrameWriter.parquet)
    )
    monkeypatch.setattr(DataFrame, "collect", with_plan_check(DataFrame.collect))


@pytest.fixture
def scalable_plans(monkeypatch):
    fail_on_unscalable_plans(monkeypatch)


@pytest.fixture
def as_if_large(spark, scalable_plans):
    """Force small tables through the large-data code paths: no broadcast joins or partition coalescing."""
    with session_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), make_messy_tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def lookups_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("lookups"), LOOKUPS)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
