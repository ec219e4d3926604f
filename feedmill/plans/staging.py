"""Plans that process files left in staging."""

from pyspark.sql import DataFrame, SparkSession

from feedmill.jobs import staged_files
from feedmill.plans.inputs import STAGED
from feedmill.reports.staging import staging_buckets
from feedmill.schemas import wide_price_schema
from feedmill.sources.scratch import create_scratch_folder
from feedmill.streaming.running import StreamRun
from feedmill.streaming.staged_prices import merge_staged_files, merged_price_table


def staging_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staging buckets orphaned by failed loads."""
    return staging_buckets(STAGED.read(spark, data_dir))


def staged_csv_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each staged price file and report any rejection reasons."""
    rejects_path = f"{create_scratch_folder(spark, 'validate')}/rejects"
    return staged_files.validate_files(STAGED.read(spark, data_dir), rejects_path)


def staged_csv_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all staged price files into one table, accepting or rejecting each file in full."""
    output_dir = create_scratch_folder(spark, "bulk")
    return staged_files.load_files(
        STAGED.read(spark, data_dir), f"{output_dir}/table", f"{output_dir}/refused"
    )


def staged_csv_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover prices from staged files by header name and unpivot them to long format."""
    table_path = f"{create_scratch_folder(spark, 'long')}/table"
    return staged_files.recover_long_prices(STAGED.read(spark, data_dir), table_path)


def stream_staged_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged price files into the wide price table by date as they arrive."""
    output_dir = create_scratch_folder(spark, "merge-files")
    run = StreamRun.over_stored_input(f"{output_dir}/checkpoint")
    merge_staged_files(
        spark,
        STAGED.path(data_dir),
        f"{output_dir}/table",
        f"{output_dir}/refused",
        run,
    ).wait()
    merged = merged_price_table(spark, f"{output_dir}/table").read()
    return merged.select(*wide_price_schema().names, "object_id")
