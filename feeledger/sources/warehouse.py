"""A Parquet warehouse with atomic multi-table commits.

Jobs only write to new directories. A versioned manifest lists each table's directories, and readers
use the latest manifest, so a single rename commits a job's writes to all tables. Output from an
interrupted job is not in any manifest and is never read. When a delete rewrites some of a
directory's files, the manifest lists the remaining files instead of the directory.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, spark_partition_id
from pyspark.sql.types import DataType, StructType

from feeledger.sources.filesystem import Location
from feeledger.sources.scratch import scratch_scope
from feeledger.sources.settings import get_parquet_codec

_PARTITION_COLUMN = "part"
_UNPARTITIONED = ""
_WRITE_NAME_PATTERN = re.compile("[0-9]{8}-[0-9a-f]{32}")


class ConcurrentPublishError(RuntimeError):
    """Another job committed first. None of this transaction's writes are visible, so the job is safe to retry."""


class Warehouse:
    """A collection of tables under one root directory.

    `writers` is the number of independent tables a job writes concurrently. `on_write` is called
    with the table name after each write, before the transaction commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        writers: int = 4,
        on_write: Callable[[str], None] | None = None,
    ):
        self.spark = spark
        self.root = Location(spark, str(root)).absolute()
        self.writers = writers
        self.on_write = on_write
        self.manifests = self.root / "_manifests"

    def _latest_manifest(self) -> dict:
        manifest_files = self.manifests.children()
        if not manifest_files:
            return {"version": 0, "tables": {}, "counters": {}}
        return json.loads(manifest_files[-1].read_text())

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest committed version, isolated from later commits."""
        return Snapshot(self, self._latest_manifest())

    def read(self, table: str) -> DataFrame:
        return self.snapshot().read(table)

    def begin(self) -> Transaction:
        """Begin a transaction on the latest committed version."""
        return Transaction(self, self._latest_manifest())

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Yield a transaction and commit it if the block succeeds and made changes.

        Intermediate tables created inside the block are always deleted.
        """
        txn = self.begin()
        with scratch_scope(self.spark):
            yield txn
            if txn.changed:
                txn.publish()

    def unused_folders(self) -> list[str]:
        """List paths the latest version does not reference: superseded, orphaned or still being written."""
        snapshot = self.snapshot()
        referenced_paths = {
            path for table in snapshot.table_names() for path in snapshot.folders(table)
        }
        referenced_parents = {path.rpartition("/")[0] for path in referenced_paths}
        candidates = []
        for table_dir in self.root.children():
            for write_dir in table_dir.children():
                if _WRITE_NAME_PATTERN.fullmatch(write_dir.name):
                    candidates += (
                        write_dir.children()
                        if write_dir.path in referenced_parents
                        else [write_dir]
                    )
        return [
            location.path
            for location in candidates
            if location.path not in referenced_paths
        ]

    def stream_checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, under the warehouse root so it stays with the tables."""
        return (self.root / "_streams" / stream_name).path


class Snapshot:
    """A consistent view of all tables at one version."""

    def __init__(self, warehouse: Warehouse, manifest: dict):
        self.spark = warehouse.spark
        self.version: int = manifest["version"]
        self.counters: dict[str, int] = manifest["counters"]
        self._warehouse = warehouse
        self._tables: dict[str, dict] = manifest["tables"]

    def has(self, table: str) -> bool:
        return table in self._tables

    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def _entry(self, table: str) -> dict:
        if not self.has(table):
            raise LookupError(
                f"the warehouse at {self._warehouse.root.path} has no table {table}"
            )
        return self._tables[table]

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(self._entry(table)["schema"])

    def folders(
        self, table: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return a table's data paths, optionally pruned to `partitions`. External paths are always included."""
        entry = self._entry(table)
        managed_paths = [
            (self._warehouse.root / path).path
            for path, partition in entry["folders"].items()
            if partitions is None or partition in partitions
        ]
        return entry["adopted"] + managed_paths

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        return self._read(table, self.folders(table, partitions))

    def _read(self, table: str, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self.schema(table)).parquet(*paths)

    def read_all(self, tables: Iterable[str]) -> dict[str, DataFrame]:
        return {table: self.read(table) for table in tables}


class Transaction(Snapshot):
    """A transaction that reads its own writes. Other readers see them only after `publish`."""

    changed = False

    def adopt(self, table: str, schema: StructType, paths: Sequence[str] = ()) -> None:
        """Create or replace a table, either empty or referencing existing Parquet data without copying it."""
        external_paths = [Location(self.spark, path).absolute().path for path in paths]
        self._tables[table] = {
            "schema": schema.jsonValue(),
            "adopted": external_paths,
            "folders": {},
        }
        self.changed = True

    def add_column(self, table: str, name: str, data_type: DataType) -> None:
        """Add a column to the table schema if it is missing. It is null for existing rows."""
        schema = self.schema(table)
        if name not in schema.names:
            self._entry(table)["schema"] = schema.add(name, data_type).jsonValue()
            self.changed = True

    def append(
        self,
        table: str,
        df: DataFrame,
        partition_expr: Column | None = None,
        tasks_per_part: int = 1,
    ) -> DataFrame:
        """Append rows to a table and return them as read from storage.

        A new table takes the schema of `df`; an existing table keeps its own. `partition_expr` assigns
        each row an alphanumeric partition value, so partitions can be read and overwritten individually.
        Increase `tasks_per_part` for skewed partitions; Spark splits very large ones further.
        """
        if not self.has(table):
            self.adopt(table, df.schema)
        schema = self.schema(table)
        df = df.select(
            [col(field.name).cast(field.dataType.simpleString()) for field in schema]
        )
        write_dir = f"{table}/{self.version + 1:08d}-{uuid.uuid4().hex}"
        target = self._warehouse.root / write_dir
        codec = get_parquet_codec(self.spark)
        if partition_expr is None:
            df.write.option("compression", codec).parquet(target.path)
            partition_by_path = {write_dir: _UNPARTITIONED}
        else:
            keyed_df = df.withColumns(
                {
                    _PARTITION_COLUMN: partition_expr,
                    "_task": spark_partition_id() % tasks_per_part,
                }
            )
            rebalanced_df = keyed_df.hint("rebalance", _PARTITION_COLUMN, "_task").drop(
                "_task"
            )
            rebalanced_df.write.option("compression", codec).partitionBy(
                _PARTITION_COLUMN
            ).parquet(target.path)
            partition_by_path = {
                f"{write_dir}/{child.name}": child.name.partition("=")[2]
                for child in target.children()
            }
        self._tables[table]["folders"].update(partition_by_path)
        self.changed = True
        if self._warehouse.on_write:
            self._warehouse.on_write(table)
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(target.path)
        )

    def append_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Append to several tables concurrently and return the written rows by table name."""
        writes = [partial(self.append, table, df) for table, df in tables.items()]
        return dict(zip(tables, self.concurrently(*writes), strict=True))

    def concurrently(self, *steps: Callable[[], Any]) -> list:
        """Run steps that write to different tables in parallel, so small writes do not leave the cluster idle."""
        if self._warehouse.writers == 1:
            return [step() for step in steps]
        with ThreadPoolExecutor(self._warehouse.writers) as pool:
            futures = [
                pool.submit(
                    copy_context().run, inheritable_thread_target(self.spark)(step)
                )
                for step in steps
            ]
        return [future.result() for future in futures]

    def clear(self, table: str, partitions: Collection[str] | None = None) -> None:
        """Truncate a table, or only the given partitions. Earlier snapshots are unaffected."""
        entry = self._entry(table)
        self.changed = True
        if partitions is None:
            entry.update(adopted=[], folders={})
        elif entry["adopted"] or _UNPARTITIONED in entry["folders"].values():
            raise ValueError(f"{table} is not stored in parts")
        else:
            entry["folders"] = {
                path: partition
                for path, partition in entry["folders"].items()
                if partition not in partitions
            }

    def delete(self, table: str, condition: Column) -> None:
        """Delete rows matching `condition`, rewriting only the affected files (or the whole table if any are external)."""
        entry = self._entry(table)
        if any(entry["folders"].values()):
            raise ValueError(f"{table} is stored in parts")
        root = self._warehouse.root
        relative_path = regexp_extract("path", "[^/]+/[^/]+/[^/]+$", 0)
        paths_df = (
            self.read(table)
            .filter(condition)
            .select(col("_metadata.file_path").alias("path"))
            .distinct()
        )
        affected_files = {path for (path,) in paths_df.select(relative_path).collect()}
        affected_dirs, managed_paths = {
            path.rpartition("/")[0] for path in affected_files
        }, []
        for path in entry["folders"]:
            managed_paths += (
                [f"{path}/{child.name}" for child in (root / path).children()]
                if path in affected_dirs
                else [path]
            )
        if affected_files.issubset(managed_paths):
            rewrite_df = self._read(
                table, [(root / path).path for path in affected_files]
            )
            entry["folders"] = {
                path: _UNPARTITIONED
                for path in managed_paths
                if path not in affected_files
            }
        else:
            rewrite_df = self.read(table)
            self.clear(table)
        if affected_files:
            self.append(table, rewrite_df.filter(~condition.eqNullSafe(True)))

    def set_counter(self, name: str, value: int) -> None:
        """Set a counter that is committed atomically with the tables, such as the last ID used or batch applied."""
        self.counters[name] = value
        self.changed = True

    def publish(self) -> None:
        """Commit the transaction, making all of its writes visible atomically."""
        version = self.version + 1
        manifest = {
            "version": version,
            "tables": self._tables,
            "counters": self.counters,
        }
        pending_file = self._warehouse.manifests / f"_pending-{uuid.uuid4().hex}"
        pending_file.create_text(json.dumps(manifest))
        try:
            pending_file.move_to(self._warehouse.manifests / f"{version:08d}.json")
        except FileExistsError as exc:
            raise ConcurrentPublishError(
                f"version {version} was published by another job"
            ) from exc
        self.version, self.changed = version, False
