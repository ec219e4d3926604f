"""Validate and parse staged price files, given as one row per file with its contents in `body`.

Each file is validated within its own row, so all-or-nothing validation needs no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    get,
    lit,
    nullif,
    posexplode,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)

from feedmill.functions import csv_text
from feedmill.operators.evaluation import repartition_small_scan, with_column_once
from feedmill.schemas import TRACKED_TICKERS, wide_price_schema
from feedmill.sources.staging import PRICE_FILE, STAGING_PREFIX


def filter_staging_objects(objects: DataFrame) -> DataFrame:
    """Return the objects in staging buckets."""
    return objects.filter(col("bucket_name").startswith(STAGING_PREFIX))


def validate_price_files(
    objects: DataFrame, tickers: tuple[str, ...] = TRACKED_TICKERS
) -> DataFrame:
    """Validate each price file, adding `status`, `record_count` and `faults`.

    The status is the first of 'empty', 'header_mismatch' and 'bad_records' that applies, else 'ok'.
    `faults` lists the invalid records with their 1-based numbers, excluding the header. Contents
    are stored only once: in `records` if the file is 'ok', and otherwise in `body`.
    """

    def validate_record(record: Column, index: Column) -> Column:
        numbered_record = struct(
            (index + 1).cast("bigint").alias("record_no"), record.alias("record")
        )
        return when(~csv_text.is_price_record(record, len(tickers)), numbered_record)

    status = (
        when(col("header").isNull(), "empty")
        .when(col("header") != lit(wide_price_schema(tickers).names), "header_mismatch")
        .when(size("faults") > 0, "bad_records")
        .otherwise("ok")
    )
    invalid_records = array_compact(transform("records", validate_record))
    return with_column_once(
        _split_header_and_records(objects), "faults", invalid_records
    ).withColumns(
        {
            "status": status,
            "record_count": size("records").cast("bigint"),
            "records": when(status == "ok", col("records")),
            "body": when(status != "ok", col("body")),
        }
    )


def parse_valid_records(
    validated_files: DataFrame,
    extra_cols: list[str],
    tickers: tuple[str, ...] = TRACKED_TICKERS,
) -> DataFrame:
    """Parse the records of 'ok' files into the wide price schema, plus `record_no` and `extra_cols`."""
    # In a valid record, quotes and commas appear only as cell delimiters.
    cells = split(replace(col("record"), lit('"')), ",")
    typed_cols = [
        nullif(get("cells", index), lit("")).try_cast(field.dataType).alias(field.name)
        for index, field in enumerate(wide_price_schema(tickers).fields)
    ]
    records = _explode_records(
        validated_files.filter(col("status") == "ok"), extra_cols
    )
    return records.withColumn("cells", cells).select(
        *extra_cols, "record_no", *typed_cols
    )


def unpivot_price_files(objects: DataFrame) -> DataFrame:
    """Unpivot all price files to one row per numeric cell, with the column header as `symbol`."""
    files = _split_header_and_records(objects).filter(get("header", 0) == "Date")
    records = _explode_records(files, ["object_id", "header"])
    dated_records = (
        with_column_once(records, "fields", csv_text.fields(col("record")))
        .filter(size("fields") == size("header"))
        .withColumn("trade_date", csv_text.parse_date(get("fields", 0)))
        .filter(col("trade_date").isNotNull())
    )
    cells = dated_records.select("*", posexplode("fields").alias("position", "cell"))
    price_cells = cells.filter(col("position") > 0)
    return (
        with_column_once(price_cells, "adj_close", csv_text.parse_decimal(col("cell")))
        .filter(col("adj_close").isNotNull())
        .select(
            "object_id",
            "record_no",
            "trade_date",
            get("header", "position").alias("symbol"),
            "adj_close",
        )
    )


def _split_header_and_records(objects: DataFrame) -> DataFrame:
    files = filter_staging_objects(objects).filter(col("object_name") == PRICE_FILE)
    files = repartition_small_scan(files, "object_id")
    files = with_column_once(files, "lines", csv_text.split_records("body"))
    files = with_column_once(files, "header", csv_text.fields(get("lines", 0)))
    return files.withColumn("records", F.slice("lines", 2, size("lines"))).drop("lines")


def _explode_records(files: DataFrame, extra_cols: list[str]) -> DataFrame:
    return files.select(
        *extra_cols, posexplode("records").alias("index", "record")
    ).select(
        *extra_cols, (col("index") + 1).cast("bigint").alias("record_no"), "record"
    )
