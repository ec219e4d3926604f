"""Write staged CSV files, read them with strict validation, and find orphaned ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, split, try_element_at, when, xxhash64
from pyspark.sql.types import StructType

from feedmill.sources.storage import OwnFolder
from feedmill.sources.tables import file_stream_reader

# The name prefix of staging folders and the name of the price file inside them.
STAGING_PREFIX = "the_demo_"
PRICE_FILE = "stock_data.csv"

# Multiline CSV is not splittable, so keep each file small enough for one task.
RECORDS_PER_FILE = 500_000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "timeZone": "UTC",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def create_staging_folder(spark: SparkSession, staging_root: str) -> OwnFolder:
    """Create a staging folder owned exclusively by this run."""
    return OwnFolder.create(spark, staging_root, STAGING_PREFIX)


def write_csv(rows: DataFrame, folder: OwnFolder, name: str, **options: str) -> None:
    """Write `rows` as CSV files with headers, overwriting any earlier attempt by this run."""
    writer = rows.write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE, **options
    )
    writer.mode("overwrite").csv(f"{folder.path}/{name}")


def read_csv(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Read multiline CSV files, failing on a header mismatch or a malformed record."""
    strict = {
        "mode": "FAILFAST",
        "enforceSchema": "false",
        "enableDateTimeParsingFallback": "false",
        "unescapedQuoteHandling": "RAISE_ERROR",
    }
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, **strict, multiLine="true", **options
    )
    return reader.csv(path)


def read_staged_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read the files matching a glob pattern, one row per file, in the `STAGED_OBJECT` schema.

    The bucket name is the file's parent folder. Spark stages prices as part files in a folder named
    after the price file, so each of those counts as a price file in the bucket one level up.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return _to_staged_objects(reader.load(pattern))


def stream_staged_files(
    spark: SparkSession, pattern: str, files_per_batch: int | None = None
) -> DataFrame:
    """Streaming version of `read_staged_files`. Skips files deleted concurrently by their load."""
    reader = (
        file_stream_reader(spark, files_per_batch)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    return _to_staged_objects(reader.option("ignoreMissingFiles", True).load(pattern))


def _to_staged_objects(files: DataFrame) -> DataFrame:
    parts = split("path", "/")
    name, parent, grandparent = (
        try_element_at(parts, lit(-depth)) for depth in (1, 2, 3)
    )
    is_part_file = parent == PRICE_FILE
    return files.select(
        xxhash64("path").alias("object_id"),
        when(is_part_file, grandparent).otherwise(parent).alias("bucket_name"),
        when(is_part_file, parent).otherwise(name).alias("object_name"),
        col("modificationTime").alias("updated_at"),
        col("content").cast("string").alias("body"),
    )
