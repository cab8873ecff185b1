"""Test atomic multi-table publishing and scratch storage for intermediate tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, md5, nullif

from feeledger import Warehouse, adopt_tables
from feeledger.sources.scratch import materialize, scratch_scope
from feeledger.sources.settings import session_settings
from feeledger.sources.warehouse import ConcurrentPublishError
from tests.support import collect_sorted


def id_parity():
    return (col("id") % 2).cast("string")


def test_writes_are_atomic_and_snapshots_are_isolated(spark, warehouse):
    with warehouse.change() as txn:
        txn.append("a", spark.range(2))
    before = warehouse.snapshot()
    with warehouse.change() as txn:
        txn.clear("a")
        txn.append_all({"a": spark.range(5), "b": spark.range(1)})
        assert txn.read("a").count() == 5
        assert warehouse.snapshot().table_names() == ["a"]
    assert (
        warehouse.read("a").count(),
        warehouse.read("b").count(),
        before.read("a").count(),
    ) == (5, 1, 2)


def test_concurrent_publish_is_rejected(spark, warehouse):
    first_txn = warehouse.begin()
    second_txn = warehouse.begin()
    first_txn.append("a", spark.range(1))
    second_txn.append("a", spark.range(9))
    first_txn.publish()
    with pytest.raises(ConcurrentPublishError):
        second_txn.publish()
    assert warehouse.read("a").count() == 1


def test_append_preserves_table_schema(spark, warehouse):
    with warehouse.change() as txn:
        txn.append("a", spark.range(1))
        txn.append("a", spark.range(1).select(lit("extra"), lit(7).alias("id")))
    assert warehouse.read("a").dtypes == [("id", "bigint")]
    assert collect_sorted(warehouse.read("a")) == [(0,), (7,)]


def test_partition_overwrite_preserves_other_partition_files(spark, warehouse):
    (warehouse.root / "notes" / "not-a-table").make_folder()
    with warehouse.change() as txn:
        txn.append("a", spark.range(4), id_parity())
    before = warehouse.snapshot()
    with warehouse.change() as txn:
        txn.clear("a", {"1"})
        txn.append("a", spark.range(9, 10), id_parity())
    assert collect_sorted(warehouse.read("a")) == [(0,), (2,), (9,)]
    assert warehouse.snapshot().folders("a", {"0"}) == before.folders("a", {"0"})
    assert warehouse.unused_folders() == before.folders("a", {"1"})


def test_writes_to_adopted_table_do_not_modify_source(spark, warehouse, tmp_path):
    with warehouse.change() as txn:
        txn.append("a", spark.range(2), id_parity())
    clone = adopt_tables(
        Warehouse(spark, str(tmp_path / "copy")), warehouse.root.path, ["a"]
    )
    with clone.change() as txn:
        txn.append("a", spark.range(5, 6))
    assert (collect_sorted(clone.read("a")), collect_sorted(warehouse.read("a"))) == (
        [(0,), (1,), (5,)],
        [(0,), (1,)],
    )
    with pytest.raises(ValueError, match="parts"):
        clone.begin().clear("a", {"0"})

    with clone.change() as txn:
        txn.delete("a", nullif("id", lit(0)) == 1)
    assert (collect_sorted(clone.read("a")), collect_sorted(warehouse.read("a"))) == (
        [(0,), (5,)],
        [(0,), (1,)],
    )


def test_delete_rewrites_only_files_with_matching_rows(spark, warehouse, tmp_path):
    with warehouse.change() as txn:
        txn.append("a", spark.range(0, 40, numPartitions=4))
    before = warehouse.snapshot()
    for id_to_delete in (3, 25, 4, 99):
        with warehouse.change() as txn:
            txn.delete("a", col("id") == id_to_delete)
    replaced_files = set(before.read("a").inputFiles()) - set(
        warehouse.read("a").inputFiles()
    )
    unused_filenames = {
        Path(path).name
        for path in warehouse.unused_folders()
        if path.endswith(".parquet")
    }
    assert len(replaced_files) == 2 and unused_filenames == {
        Path(path).name for path in replaced_files
    }
    clone = adopt_tables(
        Warehouse(spark, str(tmp_path / "copy")), warehouse.root.path, ["a"]
    )
    assert (
        collect_sorted(clone.read("a"))
        == collect_sorted(warehouse.read("a"))
        == collect_sorted(before.read("a").filter("id NOT IN (3, 4, 25)"))
    )
    assert before.read("a").count() == 40


def test_default_codec_compresses_digests_and_session_codec_overrides_it(
    spark, warehouse
):
    digests_df = spark.range(0, 20_000, numPartitions=1).withColumn(
        "transid", md5(col("id").cast("string"))
    )

    def write_digests(table_name: str) -> Path:
        with warehouse.change() as txn:
            return Path(
                txn.append(table_name, digests_df)
                .inputFiles()[0]
                .removeprefix("file://")
            )

    assert write_digests("a").stat().st_size < 22 * 20_000
    with session_settings(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        assert (
            pq.read_metadata(write_digests("b")).row_group(0).column(1).compression
            == "SNAPPY"
        )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def materialize_to_file(df) -> Path:
        return Path(materialize(df, "numbers").inputFiles()[0].removeprefix("file://"))

    outer_file = materialize_to_file(spark.range(1))
    with scratch_scope(spark):
        inner_file = materialize_to_file(spark.range(1))
        assert inner_file.exists() and inner_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert outer_file.exists() and not inner_file.exists()
