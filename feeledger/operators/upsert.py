"""Incrementally upsert new rows into stored tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from feeledger.operators.joins import lookup_join
from feeledger.sources.scratch import materialize
from feeledger.sources.warehouse import Transaction, Snapshot


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table with one row per key, for updates that would otherwise rewrite every partition.

    Each batch is appended with one row per changed key, and batches are merged at read time. `combine`
    reduces rows to one per key and must be associative and commutative.
    """

    name: str
    combine: Callable[[DataFrame], DataFrame]

    def upsert(self, draft: Transaction, changes: DataFrame) -> None:
        draft.append(self.name, self.combine(changes))

    def read(self, snapshot: Snapshot) -> DataFrame:
        return self.combine(snapshot.read(self.name))

    def compact(self, draft: Transaction) -> None:
        """Replace the stored batches with their merged rows to speed up reads without changing results."""
        merged = self.read(draft)
        draft.clear(self.name)
        draft.append(self.name, merged)


def collect_partition_values(df: DataFrame, partition_expr: Column) -> set[str]:
    """Collect the distinct partition values in `df`. These are calendar quarters, so the result is always small."""
    return {value for (value,) in df.select(partition_expr).distinct().collect()}


def upsert(
    draft: Transaction,
    table: str,
    changes: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    partition_expr: Column,
) -> None:
    """Merge changes into a table with one row per key, rewriting only the affected partitions.

    `combine` reduces rows with the table's schema to one per key and must be associative and
    commutative. `partition_expr` must depend only on the key.
    """
    changes = combine(changes)
    if draft.has(table):
        changes = materialize(changes, "changes")
        affected_partitions = collect_partition_values(changes, partition_expr)
        changes = combine(draft.read(table, affected_partitions).unionByName(changes))
        draft.clear(table, affected_partitions)
    draft.append(table, changes, partition_expr)


def filter_unprocessed_uploads(
    draft: Transaction, lines: DataFrame, log: str
) -> DataFrame | None:
    """Return lines from uploads not yet recorded in the `log` table, or None if all are recorded."""
    if not draft.has(log):
        return lines
    lines = lookup_join(lines, draft.read(log), ["upload_id"], "left_anti")
    return None if lines.isEmpty() else lines


def log_uploads(draft: Transaction, lines: DataFrame, log: str) -> None:
    """Record the upload IDs in the `log` table so that they are not reprocessed once committed."""
    draft.append(log, lines.select("upload_id").distinct())
