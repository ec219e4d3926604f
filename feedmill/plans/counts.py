"""Plans over the count table."""

from pyspark.sql import DataFrame, SparkSession

from feedmill.jobs import count_tables
from feedmill.plans.inputs import ARCHIVE, COUNTS
from feedmill.reports import counts
from feedmill.sources.scratch import create_scratch_folder
from feedmill.sources.tables import AppendTable


def count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the count table with the raw table per day and source."""
    return counts.reconcile_counts(
        COUNTS.read(spark, data_dir), ARCHIVE.read(spark, data_dir)
    )


def count_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in the count table and the raw tweets created during each gap."""
    return counts.outage_report(
        COUNTS.read(spark, data_dir), ARCHIVE.read(spark, data_dir)
    )


def count_gap_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill outages in a copy of the count table from the raw table; return the added rows."""
    table_path = f"{create_scratch_folder(spark, 'gaps')}/table"
    AppendTable(spark, table_path, COUNTS.schema).append(COUNTS.read(spark, data_dir))
    return count_tables.fill_outages(ARCHIVE.read(spark, data_dir), table_path)


def count_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the count table by hour and day, with each source's share."""
    table_path = f"{create_scratch_folder(spark, 'rollup')}/table"
    return count_tables.roll_up_counts(COUNTS.read(spark, data_dir), table_path)


def source_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly spikes in a source's volume relative to the preceding day."""
    return counts.volume_spikes(COUNTS.read(spark, data_dir))
