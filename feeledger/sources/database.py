"""JDBC utilities for reading from and writing to a relational database."""

import secrets
import tempfile
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StructField, StructType

from feeledger.schemas import LEDGER_TABLES, TABLE_SCHEMAS
from feeledger.sources.filesystem import Location
from feeledger.sources.scratch import new_scratch_path
from feeledger.sources.settings import is_local
from feeledger.sources.warehouse import Warehouse

URL_SETTING = "spark.feeledger.jdbc.url"
CONNECTIONS_SETTING = "spark.feeledger.jdbc.connections"
BATCH_ROWS = 50_000

_LOAD_METADATA_COLUMNS = ("load_id", "load_slice", "load_attempt")


@dataclass(frozen=True)
class DatabaseConfig:
    """JDBC URL, connection properties (such as the user) and number of parallel connections."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def read_options(self) -> dict[str, str]:
        """Return JDBC read options. Without a fetch size, some databases return the entire result set at once."""
        return {"fetchsize": str(BATCH_ROWS), **self.properties}


def resolve_database_config(
    spark: SparkSession, url: str | None = None
) -> DatabaseConfig:
    """Build the config from `url` or the session settings. Local mode falls back to an embedded database."""
    url = url or spark.conf.get(URL_SETTING, None)
    if url:
        return DatabaseConfig(
            url,
            connections=int(
                spark.conf.get(CONNECTIONS_SETTING, str(DatabaseConfig.connections))
            ),
        )
    if not is_local(spark):
        raise RuntimeError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )
    folder = Location(spark, new_scratch_path(spark, "database")).absolute()
    if not folder.path.startswith("file:"):
        return create_embedded_database(
            spark, tempfile.mkdtemp(prefix="feeledger-database-")
        )
    folder.make_folder()
    return create_embedded_database(spark, folder.path.removeprefix("file:"))


def create_embedded_database(spark: SparkSession, folder: str) -> DatabaseConfig:
    """Configure an embedded Derby database for local mode. It is accessible only from the driver JVM."""
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{folder}/derby.log"
    )
    return DatabaseConfig(f"jdbc:derby:{folder}/fees;create=true", connections=4)


def copy_tables(
    warehouse: Warehouse,
    database: DatabaseConfig,
    sources: Mapping[str, str],
    refresh: Collection[str] = (),
) -> None:
    """Initialize lookup, master or ledger tables in the warehouse by copying them from a database.

    `sources` maps each warehouse table to a source table or aliased subquery. Existing tables are
    skipped unless they are listed in `refresh`.
    """
    with warehouse.change() as txn:
        for name, source in sources.items():
            if name in refresh or not txn.has(name):
                source_df = fetch_table(warehouse.spark, database, name, source)
                txn.adopt(name, source_df.schema)
                txn.append(name, source_df)


def fetch_table(
    spark: SparkSession, database: DatabaseConfig, name: str, source: str
) -> DataFrame:
    """Read `source` and cast it to the schema of table `name`. Ledger reads are partitioned by ID range."""
    schema = StructType.fromDDL(TABLE_SCHEMAS[name])
    properties = database.read_options()
    df = spark.read.jdbc(database.url, source, properties=properties)
    if name in LEDGER_TABLES:
        id_column = {column.lower(): column for column in df.columns}[schema[0].name]
        min_id, max_id = get_id_range(spark, database, source, schema[0].name)
        df = spark.read.jdbc(
            database.url,
            source,
            id_column,
            min_id,
            max_id,
            database.connections,
            properties=properties,
        )
    return df.select(
        [col(column.name).cast(column.dataType).alias(column.name) for column in schema]
    )


def get_id_range(
    spark: SparkSession, database: DatabaseConfig, source: str, column: str
) -> tuple[int, ...]:
    """Return the minimum and maximum of an integer column, or (0, 0) if it has no values."""
    with connect(spark, database) as connection:
        quoted_column = connection.columns(source)[column]
        return connection.numbers(
            f"SELECT MIN({quoted_column}), MAX({quoted_column}) FROM {source}"
        )[0]


def load_table(
    rows: DataFrame, database: DatabaseConfig, table: str, batch_rows: int = BATCH_ROWS
) -> DataFrame:
    """Batch-insert rows into a table, creating it if needed, and return them as read from the database.

    A new table uses exact decimals and the database's unbounded text type, regardless of the initial
    data. Spark retries a task that fails just after committing, so rows are tagged with `load_id`,
    `load_slice` and `load_attempt`, then deduplicated to one attempt per partition. If the load
    ultimately fails, its committed partitions are deleted.
    """
    spark = rows.sparkSession
    load_id = secrets.randbits(63)
    expected_count = rows.count()
    options = {"batchsize": str(batch_rows), **database.properties}
    try:
        _insert(
            _with_load_metadata(rows.repartition(database.connections), load_id),
            database,
            table,
            options,
        )
        loaded_count = _deduplicate_load_attempts(spark, database, table, load_id)
        if loaded_count != expected_count:
            raise RuntimeError(
                f"{table} holds {loaded_count} rows of load {load_id}, but {expected_count} were sent"
            )
    except Exception:
        with connect(spark, database) as connection:
            if load_id_col := connection.columns(table).get("load_id"):
                connection.execute(
                    f"DELETE FROM {table} WHERE {load_id_col} = {load_id}"
                )
        raise
    return (
        read_loaded_table(spark, database, table)
        .filter(col("load_id") == load_id)
        .drop(*_LOAD_METADATA_COLUMNS)
    )


def read_loaded_table(
    spark: SparkSession, database: DatabaseConfig, table: str
) -> DataFrame:
    """Read a table written by `load_table` in parallel, partitioned on the evenly distributed `load_slice`."""
    return spark.read.jdbc(
        database.url,
        table,
        column="load_slice",
        lowerBound=0,
        upperBound=database.connections,
        numPartitions=database.connections,
        properties=database.read_options(),
    )


def _with_load_metadata(rows: DataFrame, load_id: int) -> DataFrame:
    def append_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        for batch in batches:
            for name, value in zip(
                _LOAD_METADATA_COLUMNS,
                (load_id, context.partitionId(), context.taskAttemptId()),
                strict=True,
            ):
                batch = batch.append_column(
                    name, pa.repeat(pa.scalar(value, pa.int64()), len(batch))
                )
            yield batch

    return rows.mapInArrow(
        append_metadata,
        StructType(
            [
                *rows.schema,
                *[StructField(name, LongType()) for name in _LOAD_METADATA_COLUMNS],
            ]
        ),
    )


def _insert(
    rows: DataFrame, database: DatabaseConfig, table: str, options: dict[str, str]
) -> None:
    rows.write.jdbc(database.url, table, mode="append", properties=options)


def _deduplicate_load_attempts(
    spark: SparkSession, database: DatabaseConfig, table: str, load_id: int
) -> int:
    """Keep only the task attempt with the most rows per partition, and return the load's remaining row count."""
    with connect(spark, database) as connection:
        load_id_col, partition_col, attempt_col = map(
            connection.columns(table).get, _LOAD_METADATA_COLUMNS
        )
        from_where_sql = f"FROM {table} WHERE {load_id_col} = {load_id}"
        attempts_by_partition = defaultdict(list)
        row_counts = connection.numbers(
            f"SELECT {partition_col}, COUNT(*), {attempt_col} {from_where_sql} GROUP BY {partition_col}, {attempt_col}"
        )
        for partition_id, *count_and_attempt in row_counts:
            attempts_by_partition[partition_id].append(count_and_attempt)
        duplicate_ids = [
            str(attempt_id)
            for attempts in attempts_by_partition.values()
            for _, attempt_id in sorted(attempts)[:-1]
        ]
        if duplicate_ids:
            connection.execute(
                f"DELETE {from_where_sql} AND {attempt_col} IN ({', '.join(duplicate_ids)})"
            )
    return sum(max(attempts)[0] for attempts in attempts_by_partition.values())


class Connection:
    """Driver-side JDBC connection for statements that involve no bulk data transfer."""

    def __init__(self, connection):
        self._connection = connection
        self._statement = connection.createStatement()

    def execute(self, sql: str) -> None:
        self._statement.executeUpdate(sql)

    def numbers(self, sql: str) -> list[tuple[int, ...]]:
        """Fetch a small result set of integer columns. NULL is returned as 0."""
        result_set = self._statement.executeQuery(sql)
        rows = []
        column_indexes = range(1, result_set.getMetaData().getColumnCount() + 1)
        while result_set.next():
            rows.append(tuple(map(result_set.getLong, column_indexes)))
        return rows

    def columns(self, table: str) -> dict[str, str]:
        """Map lowercase column names to quoted SQL identifiers. Return an empty dict if the table is unreadable."""
        try:
            metadata = self._statement.executeQuery(
                f"SELECT * FROM {table} WHERE 1 = 0"
            ).getMetaData()
        except Py4JJavaError:
            return {}
        quote = self._connection.getMetaData().getIdentifierQuoteString()
        names = map(metadata.getColumnLabel, range(1, metadata.getColumnCount() + 1))
        return {name.lower(): f"{quote}{name}{quote}" for name in names}

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Run the block in a transaction, committing on success and rolling back on error."""
        self._connection.setAutoCommit(False)
        try:
            yield
            self._connection.commit()
        except BaseException:
            self._connection.rollback()
            raise
        finally:
            self._connection.setAutoCommit(True)


@contextmanager
def connect(spark: SparkSession, database: DatabaseConfig) -> Iterator[Connection]:
    properties = spark._jvm.java.util.Properties()
    properties.update(database.properties)
    connection = spark._jvm.java.sql.DriverManager.getConnection(
        database.url, properties
    )
    try:
        yield Connection(connection)
    finally:
        connection.close()
