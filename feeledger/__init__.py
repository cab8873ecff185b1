"""Import, post, audit and report on student fee ledgers with Spark."""

from feeledger.sources.tables import adopt_tables
from feeledger.sources.warehouse import Warehouse
from feeledger.streaming.imports import watch_exports

__all__ = [
    "Warehouse",
    "adopt_tables",
    "watch_exports",
]
