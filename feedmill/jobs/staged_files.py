"""Validate and recover price files left in staging by earlier loads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, inline, size

from feedmill.operators.evaluation import cached, materialize
from feedmill.operators.price_files import (
    parse_valid_records,
    validate_price_files,
    unpivot_price_files,
)
from feedmill.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    STAGED_OBJECT,
    STRING,
    TRACKED_TICKERS,
    columns,
    wide_price_schema,
)
from feedmill.sources.tables import SnapshotTable

REJECTED_RECORD = columns(
    object_id=BIGINT,
    bucket_name=STRING,
    object_name=STRING,
    record_no=BIGINT,
    record=STRING,
)
REJECTED_FILE = columns(STAGED_OBJECT, reason=STRING)
LONG_PRICE = columns(
    object_id=BIGINT, record_no=BIGINT, trade_date=DATE, symbol=STRING, adj_close=DOUBLE
)


def validate_files(
    objects: DataFrame, rejects: str, tickers: tuple[str, ...] = TRACKED_TICKERS
) -> DataFrame:
    """Overwrite `rejects` with all invalid records and return a validation summary per file."""
    validated_files = materialize(
        validate_price_files(objects, tickers).drop("body", "records")
    ).rows
    invalid_records = validated_files.select("*", inline("faults"))
    SnapshotTable(objects.sparkSession, rejects, REJECTED_RECORD).replace(
        invalid_records
    )
    return validated_files.select(
        "object_id",
        "status",
        "record_count",
        size("faults").cast("bigint").alias("bad_records"),
        get("faults", 0)["record_no"].alias("first_bad_record"),
    )


def load_files(
    objects: DataFrame,
    table: str,
    refused: str,
    tickers: tuple[str, ...] = TRACKED_TICKERS,
) -> DataFrame:
    """Overwrite `table` with the records of all valid price files and return it.

    Invalid price files are skipped entirely and listed in `refused` with the rejection reason.
    """
    spark = objects.sparkSession
    price_table = SnapshotTable(
        spark, table, columns(columns(bucket_name=STRING), wide_price_schema(tickers))
    )
    with cached(validate_price_files(objects, tickers)) as validated_files:
        SnapshotTable(spark, refused, REJECTED_FILE).replace(
            get_rejected_files(validated_files)
        )
        price_table.replace(
            parse_valid_records(validated_files, ["bucket_name"], tickers)
        )
    return price_table.read()


def recover_long_prices(objects: DataFrame, table: str) -> DataFrame:
    """Overwrite `table` with every price that can be parsed by header name and return it."""
    price_table = SnapshotTable(objects.sparkSession, table, LONG_PRICE)
    price_table.replace(unpivot_price_files(objects))
    return price_table.read()


def get_rejected_files(validated_files: DataFrame) -> DataFrame:
    """Return the files that failed validation, with their status as the `reason`."""
    return validated_files.filter(col("status") != "ok").withColumnRenamed(
        "status", "reason"
    )
