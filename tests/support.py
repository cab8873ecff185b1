"""Helpers for building small test tables and comparing results."""

import datetime
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from feeledger.schemas import (
    AMOUNT_COLUMNS,
    LEDGER_FIELDS,
    MONEY_TYPE,
    TABLE_SCHEMAS,
    TEXT_COLUMNS,
)
from feeledger.sources.warehouse import Warehouse

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
    MONEY_TYPE: pa.decimal128(29, 2),
}


def _parse_schema(ddl: str) -> dict[str, str]:
    return dict(column.split() for column in ddl.split(", "))


_EXPORT_SCHEMA = _parse_schema(
    "upload_id bigint, uploaded_at timestamp_ntz, line_no bigint, line_text string"
)
LAYOUTS = {
    "ledger_export": _EXPORT_SCHEMA,
    "simple_export": _EXPORT_SCHEMA,
    "ledger_staging": {
        "upload_id": "bigint",
        "uploaded_at": "timestamp_ntz",
        **LEDGER_FIELDS,
    },
    "head_corrections": _parse_schema(
        "correction_id bigint, upload_id bigint, sr_no bigint, f_name string"
    ),
    **{name: _parse_schema(columns) for name, columns in TABLE_SCHEMAS.items()},
}


def parse_date(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def make_staging_line(**values) -> dict:
    """Build a staging line, using defaults for any columns not given."""
    defaults = dict.fromkeys(TEXT_COLUMNS, "") | dict.fromkeys(AMOUNT_COLUMNS, 0)
    return (
        defaults
        | {
            "upload_id": 1,
            "uploaded_at": "2024-02-01",
            "sr_no": 1,
            "trandate": "2024-01-01",
        }
        | values
    )


def _cast_value(value, data_type: str):
    if value is None:
        return None
    if data_type.startswith("decimal"):
        return Decimal(str(value))
    if isinstance(value, str) and data_type == "date":
        return parse_date(value)
    if isinstance(value, str) and data_type == "timestamp_ntz":
        return datetime.datetime.fromisoformat(value)
    return value


def make_arrow_table(table_name: str, rows) -> pa.Table:
    """Build an Arrow table with the named table's schema from tuples or dicts. Columns omitted from a dict are null."""
    schema = LAYOUTS[table_name]
    records = [
        row if isinstance(row, dict) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    return pa.table(
        {
            column: pa.array(
                [_cast_value(record.get(column), data_type) for record in records],
                _ARROW_TYPES[data_type],
            )
            for column, data_type in schema.items()
        }
    )


def table(spark: SparkSession, table_name: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_staging_df(spark: SparkSession, lines) -> DataFrame:
    return table(spark, "ledger_staging", lines)


def write_tables(data_dir: Path, tables: dict) -> str:
    """Write every known table to `data_dir` as Parquet and return the path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in LAYOUTS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, optionally selecting only `columns`."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    return tuple(value) if isinstance(value, list) else value


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, comparing doubles to ten significant digits."""
    actual, expected = (
        Counter(tuple(map(_normalize_value, row)) for row in rows)
        for rows in (actual, expected)
    )
    unexpected = list(actual - expected)[:3]
    missing = list(expected - actual)[:3]
    assert not unexpected and not missing, f"unexpected {unexpected}\nmissing {missing}"


def run_sql(sql: str, data_dir) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in LAYOUTS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Calls the JVM directly because capturing `explain` output is not thread-safe."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


class SimulatedCrash(Exception):
    pass


def with_crash_after_write(warehouse: Warehouse, table_name: str) -> Warehouse:
    """Return a warehouse with the same root that raises `SimulatedCrash` right after writing rows for `table_name`."""

    def on_write(written_table: str) -> None:
        if written_table == table_name:
            raise SimulatedCrash

    return Warehouse(warehouse.spark, warehouse.root.path, on_write=on_write)


def connected_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        smaller, larger = sorted((components[src], components[dst]), key=len)
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components
