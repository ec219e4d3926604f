"""Helpers for building small test inputs and collecting results."""

import datetime
import json
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedmill.operators.joins import BROADCAST_LIMIT_SETTING, ROWS_PER_TASK_SETTING

# Settings that force the large-input code paths on small inputs.
LARGE_INPUT_SETTINGS = {BROADCAST_LIMIT_SETTING: "-1", ROWS_PER_TASK_SETTING: "7"}

# Ten minutes before midnight UTC, so that short time ranges span two dates.
BASE_TIME = datetime.datetime(2023, 4, 27, 23, 50, tzinfo=datetime.UTC)


def at(seconds: float) -> datetime.datetime:
    """Return the timestamp `seconds` after `BASE_TIME`."""
    return BASE_TIME + datetime.timedelta(seconds=seconds)


def make_delivery(
    delivery_id: int,
    published: float,
    delivered: float,
    payload,
    message: int | None = None,
):
    """Build a delivery row from a payload given as bytes, text or a JSON-serializable value."""
    serialized = payload if isinstance(payload, (bytes, str)) else json.dumps(payload)
    return {
        "delivery_id": delivery_id,
        "message_id": delivery_id if message is None else message,
        "publish_time": at(published),
        "delivered_at": at(delivered),
        "payload": serialized if isinstance(serialized, bytes) else serialized.encode(),
    }


def make_response(response_id: int, received: float, text: str | None, **tweet_fields):
    """Build a feed response row containing a tweet."""
    return {
        "response_id": response_id,
        "connection_id": 1,
        "received_at": at(received),
        "data": {"id": str(response_id), "text": text, **tweet_fields},
    }


def make_quote(
    quote_id: int,
    symbol: str,
    day: datetime.date,
    price: float | None,
    fetched: float = 0,
):
    """Build a quote row with the adjusted close as its only price."""
    return {
        "quote_id": quote_id,
        "symbol": symbol,
        "trade_date": day,
        "adj_close": price,
        "fetched_at": at(fetched),
    }


def make_df(spark: SparkSession, rows: list, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from dicts or tuples. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_rows(path, rows: list, schema: StructType) -> None:
    """Atomically write rows to a single Parquet file."""
    path = Path(path)
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(_to_arrow_table(rows, schema), temp_path)
    temp_path.rename(path)


def read_rows(path) -> list[dict]:
    """Read the rows of a Parquet file or directory without Spark."""
    return pq.read_table(path, partitioning=None).to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, optionally selecting only `columns`."""
    rows = collect_dicts(df.select(*columns) if columns else df)
    return Counter(
        tuple(
            tuple(value) if isinstance(value, list) else value for value in row.values()
        )
        for row in rows
    )


def snapshot_files(directory) -> dict[Path, bytes]:
    """Return the contents of every file under `directory`, keyed by path."""
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


def reference_tokenize(text: str) -> list[str]:
    """Tokenize `text` without Spark."""
    return regex.findall(r"[\p{L}\p{N}_]+", text.lower())


def _to_arrow_table(rows: list, schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
