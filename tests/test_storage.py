"""Test that staging rows round-trip through Parquet partitioned by entry mode and through a database."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from feeledger.operators.blanks import fill_blanks
from feeledger.sources import database, layout
from feeledger.sources.tables import read_staging, read_table
from tests.support import (
    SimulatedCrash,
    get_physical_plan,
    make_staging_df,
    collect_sorted,
)


@pytest.fixture(scope="module")
def embedded(spark, tmp_path_factory):
    return database.create_embedded_database(
        spark, str(tmp_path_factory.mktemp("database"))
    )


def test_layout_by_mode(spark, messy_dir, tmp_path):
    staging_df = read_staging(spark, messy_dir)
    output_dir = tmp_path / "by-mode"
    assert collect_sorted(
        layout.write_by_mode(staging_df, str(output_dir))
    ) == collect_sorted(fill_blanks(staging_df))
    for file in output_dir.glob("*/*.parquet"):
        columns = pq.read_table(file).to_pydict()
        sort_keys = list(zip(columns["trandate"], columns["admno"], strict=True))
        assert len(set(columns["entrymode"])) == 1 and sort_keys == sorted(sort_keys)
    for mode in ("DUE", "due", ""):
        mode_df = layout.read_by_mode(spark, str(output_dir), mode)
        assert (
            "(mode_folder"
            in get_physical_plan(mode_df)
            .partition("PartitionFilters")[2]
            .partition("\n")[0]
        )
        assert collect_sorted(mode_df) == collect_sorted(
            fill_blanks(staging_df).filter(col("entrymode") == mode)
        )


def test_database_round_trip_preserves_staging_rows(spark, embedded, messy_dir):
    staging_df = fill_blanks(read_staging(spark, messy_dir))
    assert collect_sorted(
        database.load_table(staging_df, embedded, "staged", batch_rows=100)
    ) == collect_sorted(staging_df)


def test_database_round_trip_preserves_nulls(spark, embedded, messy_dir):
    headers_df = read_table(spark, messy_dir, "financialtran")
    assert collect_sorted(
        database.load_table(headers_df, embedded, "headers")
    ) == collect_sorted(headers_df)


def test_deduplicates_rows_committed_by_retried_tasks(spark, embedded, monkeypatch):
    database.load_table(spark.range(2), embedded, "numbers")
    original_insert = database._insert

    def insert_twice(*args):
        original_insert(*args)
        original_insert(*args)

    monkeypatch.setattr(database, "_insert", insert_twice)
    database.load_table(
        spark.range(20).select((col("id") % 2).alias("id")), embedded, "numbers"
    )
    assert collect_sorted(
        database.read_loaded_table(spark, embedded, "numbers").groupBy("id").count()
    ) == [(0, 11), (1, 11)]


def test_subsequent_load_accepts_longer_strings_and_nulls(spark, embedded):
    for values in (["short"], ["long " * 4000, None]):
        database.load_table(
            spark.createDataFrame(zip(values, strict=True), "f_name string"),
            embedded,
            "heads",
        )
    assert collect_sorted(
        database.read_loaded_table(spark, embedded, "heads"), "f_name"
    ) == [(None,), ("long " * 4000,), ("short",)]


def test_failed_load_rolls_back_inserted_rows(spark, embedded, monkeypatch):
    database.load_table(spark.range(2), embedded, "kept")
    original_insert = database._insert

    def insert_and_fail(*args):
        original_insert(*args)
        raise SimulatedCrash

    monkeypatch.setattr(database, "_insert", insert_and_fail)
    with pytest.raises(SimulatedCrash):
        database.load_table(spark.range(50), embedded, "kept")
    assert database.read_loaded_table(spark, embedded, "kept").count() == 2
