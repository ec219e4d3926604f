"""Control DataFrame evaluation through caching, materialization and repartitioning."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    lit,
    octet_length,
    struct,
    to_json,
    zeroifnull,
)
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    StringType,
    StructField,
    StructType,
)

from feedmill.sources.scratch import create_owned_scratch_folder
from feedmill.sources.storage import OwnFolder

_ROW_OVERHEAD_BYTES = 32
_SLOT_BYTES = 8

# With this many input splits per core, task scheduling balances out uneven split sizes.
_SPLITS_PER_CORE = 4
_MAX_TASKS_PER_SPLIT = 8


class MeasuredFrame(NamedTuple):
    """A DataFrame with its row count, estimated uncompressed size and any requested aggregates."""

    rows: DataFrame
    row_count: int
    byte_count: int
    totals: dict[str, Any]
    folder: OwnFolder | None = None

    def release(self) -> None:
        """Delete the scratch files of a materialized DataFrame, which must not be read again."""
        if self.folder:
            self.folder.remove()


def with_column_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated only once per row.

    Catalyst inlines a regular column's expression into every filter that references it, but does
    not inline the output of a generator.
    """
    return rows.withColumn(name, expr).withColumn(name, explode(array(name)))


def repartition_small_scan(
    df: DataFrame, key: str, splits_per_core: float = _SPLITS_PER_CORE
) -> DataFrame:
    """Repartition a scan by a unique `key` if it has too few input splits to keep all cores busy.

    Use this when rows cost far more to process than to shuffle. Large inputs are left unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_splits = df.rdd.getNumPartitions()
    if not 0 < num_splits < splits_per_core * parallelism:
        return df
    return df.repartition(
        max(num_splits, min(parallelism, _MAX_TASKS_PER_SPLIT * num_splits)), key
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a cached copy of `rows` for reuse across actions. Lost partitions are recomputed."""
    # Pack each row into one struct to avoid the cache's expensive per-column compression.
    packed_df = rows.select(struct("*").alias("row")).persist()
    try:
        yield packed_df.select("row.*")
    finally:
        packed_df.unpersist()


def measure(rows: DataFrame, **totals: Column) -> MeasuredFrame:
    """Compute the row count, size and `totals` of a DataFrame that is cheap to recompute."""
    return _build_measured_frame(
        rows, rows.agg(*_metric_expressions(rows, totals)).first().asDict()
    )


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, **totals: Column
) -> MeasuredFrame:
    """Truncate the lineage of `rows` by writing it to shared scratch storage and reading it back.

    Metrics are collected during the write. The data is read back with the `spark` session, if given.
    """
    spark = spark or rows.sparkSession
    folder = create_owned_scratch_folder(spark, "rows")
    path = f"{folder.path}/rows"
    observation = Observation()
    rows.observe(observation, *_metric_expressions(rows, totals)).write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    return _build_measured_frame(materialized_df, observation.get)._replace(
        folder=folder
    )


def _build_measured_frame(rows: DataFrame, metrics: dict[str, Any]) -> MeasuredFrame:
    return MeasuredFrame(
        rows, metrics.pop("row_count"), metrics.pop("byte_count") or 0, metrics
    )


def _metric_expressions(
    rows: DataFrame, extra_metrics: dict[str, Column]
) -> list[Column]:
    sizes = [size for field in rows.schema for size in _field_byte_sizes(rows, field)]
    fixed_size = (
        sum(size for size in sizes if isinstance(size, int)) + _ROW_OVERHEAD_BYTES
    )
    row_size = sum(
        (size for size in sizes if not isinstance(size, int)), lit(fixed_size)
    )
    metrics = {"row_count": count("*"), "byte_count": F.sum(row_size), **extra_metrics}
    return [expr.alias(name) for name, expr in metrics.items()]


def _field_byte_sizes(
    parent: DataFrame | Column, field: StructField
) -> Iterator[Column | int]:
    """Yield the fixed and variable components of a top-level or nested field's size in bytes."""
    yield _SLOT_BYTES
    if isinstance(field.dataType, StructType):
        for nested_field in field.dataType:
            yield from _field_byte_sizes(parent[field.name], nested_field)
    elif isinstance(field.dataType, (StringType, BinaryType)):
        yield zeroifnull(octet_length(parent[field.name]))
    elif not isinstance(field.dataType, AtomicType):
        yield zeroifnull(octet_length(to_json(parent[field.name])))
