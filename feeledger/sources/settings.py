"""Spark session creation and temporary configuration overrides."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# An import plans many queries, so enlarge the codegen cache and disable per-column call site capture.
_DEFAULT_SPARK_CONF = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_or_create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session or create one. Master, memory and partition settings come from the launcher."""
    return (
        SparkSession.builder.appName("feeledger")
        .config(map={**_DEFAULT_SPARK_CONF, **(settings or {})})
        .getOrCreate()
    )


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the configured Parquet codec, defaulting to zstd, which unlike snappy also compresses hashes and IDs."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks share the driver's process and disk."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
