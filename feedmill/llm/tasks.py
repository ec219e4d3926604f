"""Helpers for running this package's Python code in Spark tasks on size-bounded batches."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedmill.sources.shipping import ship_package

MEGABYTE = 2**20

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * MEGABYTE

BatchIterator = Iterator[pa.RecordBatch]


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size unless already configured.

    Spark's default lets a batch of documents grow to 64 MB, and each task holds several copies of
    it off-heap. The limit is read at execution time, so it must remain set on the session.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def map_batches(
    df: DataFrame, func: Callable[[BatchIterator], BatchIterator], schema: str
) -> DataFrame:
    """Prepare the workers and apply `func` with `mapInArrow`."""
    prepare_workers(df.sparkSession)

    def process_partition(batches: BatchIterator) -> BatchIterator:
        yield from func(batches)
        # Python workers are reused across tasks, and Arrow would otherwise retain freed memory.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    key_cols: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply any callable to each group with `applyInArrow`. The caller must keep groups small."""
    prepare_workers(df.sparkSession)

    def process_group(group: pa.Table) -> pa.Table:
        return func(group)

    return df.groupBy(*key_cols).applyInArrow(process_group, schema)


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    key_cols: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames on `key_cols` and apply `func` to each pair; see `map_groups`."""
    prepare_workers(left_df.sparkSession)

    def process_cogroup(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return func(left_group, right_group)

    return (
        left_df.groupBy(*key_cols)
        .cogroup(right_df.groupBy(*key_cols))
        .applyInArrow(process_cogroup, schema)
    )


def map_records(
    df: DataFrame,
    func: Callable[[Iterator[dict]], Iterable[dict]],
    schema: str,
    size_fn: Callable[[dict], int] = lambda record: 1024,
) -> DataFrame:
    """Stream each partition's rows through `func` as dicts.

    `size_fn` estimates the size of an output record in bytes. Numeric and boolean array columns
    are passed as NumPy arrays.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: BatchIterator) -> BatchIterator:
        results = func(record for batch in batches for record in _records(batch))
        for records in batch_by_weight(results, size_fn, 4 * MEGABYTE):
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return map_batches(df, process_partition, schema)


def _records(batch: pa.RecordBatch) -> Iterator[dict]:
    def convert_column(column: pa.Array) -> Iterable:
        is_primitive_list = pa.types.is_list(column.type) and pa.types.is_primitive(
            column.values.type
        )
        return (
            column.to_numpy(zero_copy_only=False)
            if is_primitive_list
            else column.to_pylist()
        )

    names = batch.column_names
    return (dict(zip(names, row)) for row in zip(*map(convert_column, batch.columns)))


def batch_by_weight[T](
    items: Iterable[T], weight_fn: Callable[[T], int], max_weight: int
) -> Iterator[list[T]]:
    """Batch consecutive items up to a total of `max_weight`. An oversized item gets its own batch."""
    batch, batch_weight = [], 0
    for item in items:
        if batch and batch_weight + weight_fn(item) > max_weight:
            yield batch
            batch, batch_weight = [], 0
        batch.append(item)
        batch_weight += weight_fn(item)
    if batch:
        yield batch


def sanitize_text(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit("")).alias(
        col_name
    )


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and a sanitized, non-null `text`."""
    return documents.select(col("doc_id").cast("bigint"), sanitize_text())


def rebatch_by_text_size(batches: BatchIterator, target_bytes: int) -> BatchIterator:
    """Split and merge `batches` to `target_bytes` of `text` each, overshooting by at most one row."""
    buffered, remaining_bytes = [], target_bytes
    for batch in batches:
        # Add a fixed per-row overhead so that empty texts cannot make a batch unbounded.
        cum_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + 64, dtype=np.int64
        )
        start = consumed_bytes = 0
        while (
            last := np.searchsorted(cum_bytes, consumed_bytes + remaining_bytes)
        ) < len(batch):
            yield pa.concat_batches([*buffered, batch[start : last + 1]])
            buffered = []
            remaining_bytes = target_bytes
            start = last + 1
            consumed_bytes = cum_bytes[last]
        if start < len(batch):
            buffered.append(batch[start:])
            remaining_bytes -= cum_bytes[-1] - consumed_bytes
    if buffered:
        yield pa.concat_batches(buffered)


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a vocabulary file under the TOKENIZER_DIR directory."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)
