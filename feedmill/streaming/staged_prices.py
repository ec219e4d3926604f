"""Streaming upsert of staged price files into the wide price table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, year

from feedmill.functions.times import floor_div
from feedmill.jobs.staged_files import REJECTED_FILE, get_rejected_files
from feedmill.operators.evaluation import cached
from feedmill.operators.price_files import (
    parse_valid_records,
    validate_price_files,
    filter_staging_objects,
)
from feedmill.schemas import (
    BIGINT,
    STAGED_OBJECT,
    TIMESTAMP,
    TRACKED_TICKERS,
    columns,
    wide_price_schema,
)
from feedmill.sources.staging import stream_staged_files
from feedmill.sources.tables import AppendTable, KeyedTable, stream_table
from feedmill.streaming.running import StreamJob, StreamRun

# Row lineage, which also sets upsert precedence: each date keeps the newest file's last record.
_LINEAGE_SCHEMA = columns(updated_at=TIMESTAMP, object_id=BIGINT, record_no=BIGINT)


def merge_staged_files(
    spark: SparkSession,
    objects: str,
    table: str,
    refused: str,
    run: StreamRun,
    tickers: tuple[str, ...] = TRACKED_TICKERS,
) -> StreamJob:
    """Upsert each valid price file in `objects` into `table` by date, regardless of arrival order.

    `objects` is either a table with one row per file, or a glob pattern with a `*` over filesystem
    directories. Invalid files are recorded in the `refused` table.
    """
    price_table = merged_price_table(spark, table, tickers)
    quarantine_table = AppendTable(spark, refused, REJECTED_FILE).create_if_absent()

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(validate_price_files(batch_df, tickers)) as files_df:
            quarantine_table.append(get_rejected_files(files_df), load_id)
            price_table.merge(
                parse_valid_records(
                    files_df, ["updated_at", "object_id"], tickers
                ).dropna(subset="Date")
            )

    if "*" in objects:
        objects_df = stream_staged_files(spark, objects, run.batch_limit)
    else:
        objects_df = stream_table(spark, objects, STAGED_OBJECT, run.batch_limit)
    return StreamJob(filter_staging_objects(objects_df), write_batch, run)


def merged_price_table(
    spark: SparkSession, path: str, tickers: tuple[str, ...] = TRACKED_TICKERS
) -> KeyedTable:
    """Return the target table of `merge_staged_files`, partitioned by decade."""
    schema = columns(wide_price_schema(tickers), _LINEAGE_SCHEMA)
    decade = floor_div(year("Date"), 10)
    return KeyedTable(
        spark, path, schema, ["Date"], struct(*_LINEAGE_SCHEMA.names), decade
    )
