"""Store intermediate tables in the shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from feeledger.sources.filesystem import Location
from feeledger.sources.settings import get_parquet_codec, is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if configured_dir:
        return configured_dir.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="feeledger-"))
    return sc.getCheckpointDir()


def _get_scratch_root(spark: SparkSession) -> str:
    return (
        _scope.get()
        or f"{_get_checkpoint_dir(spark)}/feeledger-{spark.sparkContext.applicationId}"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path. Outside a `scratch_scope` it is not cleaned up, as results may still read it."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit. DataFrames backed by them must not be used afterwards."""
    with Location(spark, _get_scratch_root(spark)).temporary_folder() as temp_dir:
        token = _scope.set(temp_dir.path)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(
    df: DataFrame, prefix: str, partition_by: Sequence[str] = (), compact: bool = False
) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, avoiding recomputation and keeping results stable.

    `partition_by` lists low-cardinality columns to partition on, enabling partition pruning.
    `compact` uses the codec from `get_parquet_codec`, trading a slightly slower write for less disk space.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    writer = (
        df.write.option("compression", get_parquet_codec(df.sparkSession))
        if compact
        else df.write
    )
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
