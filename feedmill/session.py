"""Spark session setup for the CLI."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The legacy default, INT96, has no column statistics, which prevents data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SINGLE_MACHINE_DEFAULTS = {
    "spark.ui.showConsoleProgress": "false",
    # Each sort and aggregation in each task starts by zeroing a memory page, 64 MB by default.
    "spark.buffer.pageSize": "4m",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session in local mode if `local_cores` is set, else on the spark-submit master."""
    builder = SparkSession.builder.appName("feedmill").config(map=DEFAULTS)
    if local_cores:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config(map=SINGLE_MACHINE_DEFAULTS)
            .config("spark.sql.shuffle.partitions", local_cores)
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `defaults` for the config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
